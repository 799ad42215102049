"""Predict the duration of a ride between two stations."""

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ridelake.analytics.flows import get_rides_between_stations
from ridelake.analytics.trips import with_duration_seconds
from ridelake.functions.geo import distance_km, parse_point
from ridelake.functions.times import is_weekend, wall_clock
from ridelake.operators.joins import lookup
from ridelake.session import materialize
from ridelake.sources.operational import Source

# Shorter rides are false starts; longer ones are leisure rides rather than point-to-point trips.
SHORTEST_SECONDS, LONGEST_SECONDS = 60, 3600


def build_duration_examples(source: Source) -> DataFrame:
    """Build features and the ``actual_seconds`` target for each trip.

    Duration outliers and trips with missing station coordinates are excluded.
    """
    rides = get_rides_between_stations(source, parse_point("gpscoord").alias("point"))
    trips = with_duration_seconds(
        rides.filter("start_point IS NOT NULL AND end_point IS NOT NULL")
    )
    trips = trips.filter(col("seconds").between(SHORTEST_SECONDS, LONGEST_SECONDS))
    vehicles = lookup(
        source["vehicles"], source["bikelots"], "bikelotid", row_id="vehicleid"
    )
    enriched = lookup(
        trips, vehicles.select("vehicleid", "biketypeid"), "vehicleid", row_id="rideid"
    )
    return enriched.select(
        "rideid",
        "starttime",
        col("seconds").alias("actual_seconds"),
        distance_km("start_point", "end_point").alias("km"),
        is_weekend("starttime").alias("weekend"),
        expr("coalesce(string(biketypeid), 'unknown') AS bike_type"),
    )


def predict_durations(source: Source, cutoff: date) -> DataFrame:
    """Train on trips before ``cutoff`` and return ``predicted_seconds`` for the remaining trips.

    Bike type and weekends have a multiplicative rather than additive effect, so the model is linear
    in log duration. The log transform also keeps detours from inflating predictions.
    """
    examples = build_duration_examples(source).withColumn(
        "past", col("starttime") < wall_clock(cutoff)
    )
    examples = materialize(examples.drop("starttime"))
    # Unlocking and docking take about as long as riding a quarter of a kilometre.
    examples = examples.selectExpr(
        "*", "ln(actual_seconds) AS label", "ln(km + 0.25) AS log_km"
    )
    train = examples.filter("past")
    test = examples.filter("NOT past")
    if not train.isEmpty():
        predictions = _build_regression_pipeline().fit(train).transform(test)
    else:
        log_midpoint = math.log(SHORTEST_SECONDS * LONGEST_SECONDS) / 2
        predictions = test.withColumn("prediction", lit(log_midpoint))
    clamped_seconds = (
        f"least(greatest(exp(prediction), {SHORTEST_SECONDS}), {LONGEST_SECONDS})"
    )
    return predictions.selectExpr(
        "rideid", "actual_seconds", f"{clamped_seconds} AS predicted_seconds"
    )


def _build_regression_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="bike_type", outputCol="type_index", handleInvalid="keep"
            ),
            OneHotEncoder(inputCol="type_index", outputCol="type_flags"),
            VectorAssembler(
                inputCols=["km", "log_km", "weekend", "type_flags"], outputCol="terms"
            ),
            LinearRegression(featuresCol="terms", solver="normal", regParam=1e-4),
        ]
    )
