"""End-to-end jobs.  Each takes a Spark session and a folder holding the
tables (``strike_topic.parquet``, ``strike_archive.parquet``, ...), runs one
job over the whole tables and returns its result as a lazy DataFrame."""
