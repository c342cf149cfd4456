"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fulgur.session import fresh_dir


#: For rows of megabytes: Parquet else looks at the size of a row group only every hundred rows.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def stored(df: DataFrame, name: str, **options: int) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    Its rows are computed once, and a lost executor only costs a new read.
    ``options`` are those of the Parquet writer.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def single_row_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run in here send Python one row at a time, so that a task holds only one of a few megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 1)
    try:
        yield
    finally:
        spark.conf.set(name, before)
