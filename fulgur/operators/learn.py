"""Learning on stored strikes: a ground-strike classifier and a count forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.functions.windows import DAY_MS, HOUR_MS

FEATURES = ["log_power", "negative_power", "zero_power", "has_power", "lat", "abs_lat",
            "lon_sin", "lon_cos", "has_coords", "hour_sin", "hour_cos"]


def strike_features(power: Column, lon: Column, lat: Column, t: Column) -> list[Column]:
    """Numeric features of an event: power on a log scale (with sign and
    presence flags), position and time of day; missing values become 0 with
    a presence flag."""
    p = power.cast("double")
    has_coords = lon.isNotNull() & lat.isNotNull()
    hour = F.pmod(t, F.lit(DAY_MS)).cast("double") / HOUR_MS * (2 * 3.141592653589793 / 24)
    return [
        F.coalesce(F.log10(F.abs(p) + 1.0), F.lit(0.0)).alias("log_power"),
        F.coalesce((p < 0).cast("double"), F.lit(0.0)).alias("negative_power"),
        F.coalesce((p == 0).cast("double"), F.lit(0.0)).alias("zero_power"),
        p.isNotNull().cast("double").alias("has_power"),
        F.when(has_coords, lat / 90.0).otherwise(0.0).alias("lat"),
        F.when(has_coords, F.abs(lat) / 90.0).otherwise(0.0).alias("abs_lat"),
        F.when(has_coords, F.sin(F.radians(lon))).otherwise(0.0).alias("lon_sin"),
        F.when(has_coords, F.cos(F.radians(lon))).otherwise(0.0).alias("lon_cos"),
        has_coords.cast("double").alias("has_coords"),
        F.coalesce(F.sin(hour), F.lit(0.0)).alias("hour_sin"),
        F.coalesce(F.cos(hour), F.lit(0.0)).alias("hour_cos"),
    ]


def fit_ground_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``label`` on :data:`FEATURES`.  Training
    is distributed: gradients are tree-aggregated over the partitions."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25,
                               regParam=1e-4)
    return Pipeline(stages=[assembler, scaler, model]).fit(labelled)


def ground_probability(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Add ``p_ground``, the model's probability of a ground strike."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(events)
    return scored.withColumn("p_ground", vector_to_array("probability")[1]).drop(
        "raw", "features", "rawPrediction", "probability", "prediction")


def seasonal_forecast(hourly: DataFrame, horizon: int = 24, half_life_days: float = 7.0) -> DataFrame:
    """Forecast the ``horizon`` hours after the last stored hour.

    Each future hour gets the mean count of the same hour of day over the
    whole history (a missing hour counts 0), in which a day weighs half as
    much as one ``half_life_days`` later, scaled by the ratio of the last
    day's total to the mean daily total: a seasonal profile with a level
    adjustment.  An empty history gives no rows.
    """
    first_from, last_from = hourly.agg(F.min("from")).scalar(), hourly.agg(F.max("from")).scalar()
    # Days before the last stored hour: 0 for the last 24 hours.
    age = lambda start: F.floor((last_from - start) / DAY_MS)
    weight = lambda days: F.pow(F.lit(0.5), days / F.lit(half_life_days))
    past = hourly.select(F.pmod("from", F.lit(DAY_MS)).alias("slot"), "strikes", age(F.col("from")).alias("age"))
    slots = (past.groupBy("slot")
             .agg(F.sum(F.col("strikes") * weight(F.col("age"))).alias("weighted"),
                  F.sum(F.when(F.col("age") == 0, F.col("strikes"))).alias("last_day")))
    # All days' weights are a geometric series.
    weights = (1 - weight(age(first_from) + 1)) / (1 - 0.5 ** (1 / half_life_days))
    mean_day = slots.agg(F.sum("weighted")).scalar() / F.col("weights")
    last_day = slots.agg(F.sum("last_day")).scalar()
    future = (hourly.sparkSession.range(1, horizon + 1)
              .select((last_from + F.col("id") * HOUR_MS).alias("from"), F.col("id").cast("int").alias("h"),
                      weights.alias("weights"))
              .where(F.col("from").isNotNull())
              .withColumn("slot", F.pmod("from", F.lit(DAY_MS))))
    profile = F.coalesce(F.col("weighted"), F.lit(0.0)) / F.col("weights")
    level = F.when(mean_day > 0, last_day / mean_day).otherwise(F.lit(1.0))
    return (future.join(slots.select("slot", "weighted"), "slot", "left")
            .select("from", (F.col("from") + (HOUR_MS - 1)).alias("to"), "h",
                    (profile * level).alias("forecast"), profile.alias("profile")))
