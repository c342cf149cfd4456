"""The stored tables: events, counts and events waiting to be published.

Each table is a folder of Parquet files read with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fulgur import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "strike_topic": schemas.TOPIC,
    "strike_archive": schemas.ARCHIVE,
    "strike_panes": schemas.PANES,
    "outgoing_events": schemas.OUTGOING,
    "events": schemas.SHARED_EVENTS,
}


def table_path(tables: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return f"{tables.rstrip('/')}/{name}.parquet"


# Tables whose rows carry per-row parsing or geometry work.
WIDE_WORK_TABLES = {"strike_topic", "strike_archive", "events", "outgoing_events"}


def read_table(spark: SparkSession, tables: str, name: str, spread_out: bool = False) -> DataFrame:
    """Read one table of a folder with its declared schema.  ``spread_out``
    spreads a scan of a table with per-row parsing work over the cores (see
    :func:`spread`), for tables that were written as one large row group."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables, name))
    return spread(df) if spread_out and name in WIDE_WORK_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the cluster has cores.

    A table written as one large row group is read by one task, which then
    parses every payload alone.  Such a scan is redistributed round-robin;
    a scan of a large table already has more splits than cores and is left
    as it is, so this costs nothing at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
