"""Jobs that learn from stored data: a ground-strike classifier that scores
the topic, and a forecast of hourly ground-strike counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.operators import learn as M
from fulgur.operators import stored_counts as C
from fulgur.operators.records import RECORD_ID, distinct_records, parse_topic
from fulgur.session import apply_defaults
from fulgur.sources.store import read_table


def ground_strike_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train on stored events with a known flag (power, coordinates and
    payload time only), then score every topic event with integer power."""
    apply_defaults(spark)
    archive = read_table(spark, tables, "strike_archive").where(
        F.col("struckTheGround").isNotNull())
    train = archive.select(
        *M.strike_features(F.col("power"), F.col("coordinates.longitude"),
                           F.col("coordinates.latitude"), F.col("timestamp")),
        F.col("struckTheGround").cast("double").alias("label"))
    model = M.fit_ground_classifier(train)
    parsed = parse_topic(read_table(spark, tables, "strike_topic"))
    scorable = (F.col("is_event") & F.col("power").isNotNull()).alias("scorable")
    events = distinct_records(
        parsed.select(*RECORD_ID, scorable,
                      *M.strike_features(F.col("power"), F.col("longitude"),
                                         F.col("latitude"), F.col("timestamp"))),
        "scorable", *M.FEATURES).where(F.col("scorable"))
    return M.ground_probability(model, events).select("partition", "offset", "p_ground")


def strike_rate_forecast(spark: SparkSession, tables: str, horizon: int = 24) -> DataFrame:
    """Forecast the next ``horizon`` hourly ground-strike counts from the
    current counts of the stored hourly windows."""
    apply_defaults(spark)
    hourly = C.hourly(C.current_counts(read_table(spark, tables, "strike_panes")))
    return M.seasonal_forecast(hourly.select("from", "strikes"), horizon)
