"""Topics: Kafka, or offline a folder of Parquet files with the Kafka columns.

A recorded topic keeps an ``arrival`` column (broker append time) next to
the Kafka source columns, so that late data can be replayed in arrival
order.  A live Kafka source has no such column; there the arrival of a
record is the processing time of its micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulgur import schemas

TOPIC_COLUMNS = [f.name for f in schemas.TOPIC.fields]
KAFKA_COLUMNS = TOPIC_COLUMNS[:-1]


def read_topic(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Read a topic as a batch.

    ``fmt="kafka"`` passes ``options`` (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``...) to Spark's Kafka source; its
    records get ``arrival`` equal to their record time.
    """
    if fmt == "kafka":
        df = spark.read.format("kafka").options(**options).load()
        return df.select(*KAFKA_COLUMNS, F.col("timestamp").alias("arrival"))
    return spark.read.schema(schemas.TOPIC).options(**options).format(fmt).load(path)


def read_topic_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                      starting: str = "earliest", **options: str) -> DataFrame:
    """Read a topic without end.

    For Kafka, ``starting`` becomes ``startingOffsets`` (``earliest`` or
    ``latest``) and ``arrival`` is the processing time of the micro-batch.
    A folder source replays the files present, then picks up new ones.
    """
    if fmt == "kafka":
        df = (spark.readStream.format("kafka")
              .option("startingOffsets", starting).options(**options).load())
        return df.select(*KAFKA_COLUMNS, F.current_timestamp().alias("arrival"))
    folder, extra = stream_location(spark, path)
    return (spark.readStream.schema(schemas.TOPIC).options(**extra).options(**options)
            .format(fmt).load(folder))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether some path matches ``pattern``, which may hold wildcards."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return found is not None and len(found) > 0


def stream_location(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """A file stream source reads a folder; a topic recorded as one file is
    read through its parent folder with a file-name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, {}
    return str(hpath.getParent()), {"pathGlobFilter": hpath.getName()}


def topic_records_frame(df: DataFrame, topic: str, partitions: int = 1) -> DataFrame:
    """Shape keyed records (``key``, ``value``, ``timestamp``) as topic rows.

    The partition follows the key, as a producer's default partitioner does.
    Offsets only tell the rows apart here; :func:`append_topic` numbers them anew.
    """
    part = F.when(F.col("key").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(F.col("key")), F.lit(partitions))).cast("int")
    return (df.select("key", F.col("value").cast("binary").alias("value"), "timestamp")
            .withColumn("offset", F.monotonically_increasing_id())
            .select("key", "value", F.lit(topic).alias("topic"), part.alias("partition"),
                    "offset", "timestamp", F.lit(0).alias("timestampType"),
                    F.col("timestamp").alias("arrival")))


def with_offsets(records: DataFrame, last: DataFrame) -> DataFrame:
    """``records`` numbered without gaps in each topic partition, after its ``last`` offset.

    Each task sorts its own rows by partition and numbers them; the counts of
    the tasks before it, one row per task and partition, give where its numbers start.
    The rows are checkpointed, so that a task done again cannot change the order.
    """
    rows = (records.drop("offset").withColumn("_task", F.spark_partition_id()).sortWithinPartitions("partition")
            .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    before = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_task", "partition").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
              .join(last, "partition", "left")
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.coalesce("last", F.lit(-1)) + 1))
    return (rows.join(starts.select("_task", "partition", "_first", "_start"), ["_task", "partition"])
            .withColumn("offset", F.col("_start") + F.col("_row") - F.col("_first")).select(*TOPIC_COLUMNS))


def append_topic(records: DataFrame, path: str | None = None, fmt: str = "parquet",
                 **options: str) -> None:
    """Append records to a topic.

    Kafka takes ``key``, ``value`` and ``topic`` and sets the record time itself, so an
    ingest of such a topic should go by the payload's time.  A folder keeps every
    topic column, ``timestamp`` included, and each partition's offsets go on after the
    greatest one it holds.
    """
    if fmt == "kafka":
        (records.select("key", "value", "topic").write.format("kafka")
         .options(**options).save())
        return
    spark = records.sparkSession
    held = (spark.read.schema(schemas.TOPIC).format(fmt).load(path) if path_exists(spark, path)
            else spark.createDataFrame([], schemas.TOPIC))
    last = held.groupBy("partition").agg(F.max("offset").alias("last"))
    with_offsets(records, last).write.mode("append").format(fmt).options(**options).save(path)
