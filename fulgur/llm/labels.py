"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the fifth of all documents that models never learn from, chosen
    by the checksum of ``doc_id`` as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    per_class: int) -> list[tuple[str | None, int]]:
    """(text, label) of up to ``per_class`` documents of each class, held-out ones
    excepted; the same ones in every run.

    ``per_class`` bounds what reaches the driver.  Labels other than 0 and 1
    and rows without a doc_id are ignored.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .select("doc_id", F.col(label).cast("int").alias("label"),
                     F.xxhash64("doc_id").alias("draw")))
    first = lambda value: known.where(F.col("label") == value).orderBy("draw", "doc_id").limit(per_class)
    drawn = first(1).unionByName(first(0))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    found = sorted(rows.collect(), key=lambda row: (row.draw, row.doc_id, row.label, row.text or ""))
    return [(row.text, row.label) for row in found]
