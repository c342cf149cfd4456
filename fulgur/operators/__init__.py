"""DataFrame -> DataFrame building blocks.  They work on batch and, where
stated, on streaming input."""
