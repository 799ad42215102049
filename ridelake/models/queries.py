"""Entry points that train and apply each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelake.models.churn import predict_churn
from ridelake.models.duration import predict_durations
from ridelake.models.forecast import forecast_demand
from ridelake.models.station_clusters import cluster_stations
from ridelake.models.weather_effect import estimate_weather_effects
from ridelake.sources.operational import Source
from ridelake.warehouse.weather import parse_valid_reports

# Train/test split: models train on data before this date and predict from this date onwards.
CUTOFF = date(2023, 1, 1)


def ride_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual durations for rides on or after the cutoff."""
    return predict_durations(Source.folder(spark, data_dir), cutoff)


def daily_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    last_day: date = date(2023, 6, 30),
) -> DataFrame:
    """Return forecast and actual ride starts per postcode and day."""
    return forecast_demand(Source.folder(spark, data_dir), cutoff, last_day)


def weather_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of temperature and wet weather on hourly demand."""
    source = Source.folder(spark, data_dir)
    return estimate_weather_effects(
        source, parse_valid_reports(source["weather_files"])
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by hourly arrival profile."""
    return cluster_stations(Source.folder(spark, data_dir))


def rider_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the churn probability and actual outcome for each active rider."""
    return predict_churn(Source.folder(spark, data_dir), cutoff)
