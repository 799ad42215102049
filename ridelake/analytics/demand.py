"""Ride demand by time and weather."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour, when

from ridelake.functions.times import hour_start, is_weekend
from ridelake.operators.joins import lookup
from ridelake.sources.links import with_station
from ridelake.sources.operational import Source
from ridelake.warehouse.dates import build_ride_calendar
from ridelake.warehouse.weather import (
    NEUTRAL,
    REPORT_KEY,
    UNKNOWN,
    build_report_file_name,
)


def station_zipcodes(source: Source) -> DataFrame:
    """Return the distinct raw zip codes of all stations."""
    return source["stations"].select("zipcode").distinct()


def get_rides_from_zipcode(source: Source, zipcode: str, day: date) -> DataFrame:
    """Return rides on ``day`` whose raw start zip code equals ``zipcode``, sorted by start time."""
    return (
        with_station(source.during((day, day))["rides"], source, "start", "zipcode")
        .filter(col("start_zipcode") == zipcode)
        .select("rideid", "starttime", "endtime", "startlockid", "endlockid")
        .orderBy("starttime")
    )


def compute_hourly_profile(rides: DataFrame) -> DataFrame:
    """Aggregate ride starts by hour for weekdays and weekends, including days with no rides."""

    def classify_day_type(date_col: str) -> Column:
        return (
            when(is_weekend(date_col), "weekend").otherwise("weekday").alias("day_type")
        )

    day_counts = (
        build_ride_calendar(rides, whole_days=True)
        .groupBy(classify_day_type("date"))
        .count()
    )
    hour_grid = day_counts.selectExpr(
        "day_type", "explode(sequence(0, 23)) AS hour", "count AS days"
    )
    ride_counts = (
        rides.filter("starttime IS NOT NULL")
        .groupBy(classify_day_type("starttime"), hour("starttime").alias("hour"))
        .agg(count("*").alias("ride_count"))
    )
    profile = hour_grid.join(ride_counts, ["day_type", "hour"], "left").fillna(
        0, ["ride_count"]
    )
    return profile.selectExpr("*", "ride_count / days AS rides_per_day")


def with_weather_join_key(
    rides: DataFrame, source: Source, how: str = "inner"
) -> DataFrame:
    """Add the weather report join key: each ride's start zip code and start hour."""
    rides_with_station = with_station(rides, source, "start", "zipcode", how=how)
    rides_with_zipcode = rides_with_station.withColumnRenamed(
        "start_zipcode", "zipcode"
    )
    return rides_with_zipcode.withColumn("hour_start", hour_start("starttime"))


def join_ride_weather(source: Source, reports: DataFrame) -> DataFrame:
    """Left join rides to the weather at their start, defaulting the weather type to ``UNKNOWN``."""
    rides = with_weather_join_key(source["rides"], source, how="left")
    return lookup(rides, reports, REPORT_KEY, row_id="rideid").selectExpr(
        "rideid",
        "zipcode",
        f"coalesce(weather_type, '{UNKNOWN}') AS weather_type",
        "sky",
        "temp_k",
    )


def count_hourly_starts(source: Source) -> DataFrame:
    """Return the ``ride_count`` for each start zip code and hour with at least one ride."""
    rides = with_weather_join_key(
        source["rides"].filter("starttime IS NOT NULL"), source
    )
    return rides.groupBy(*REPORT_KEY).agg(count("*").alias("ride_count"))


def count_rides_per_weather_report(source: Source, reports: DataFrame) -> DataFrame:
    """Add the ``ride_count`` for each weather report's zip code and hour, defaulting to 0."""
    return reports.join(count_hourly_starts(source), REPORT_KEY, "left").fillna(
        0, ["ride_count"]
    )


def compute_weather_demand_rates(source: Source, reports: DataFrame) -> DataFrame:
    """Compute rides per reported hour by zip code and weather type.

    Also returns each rate's ratio to the neutral-weather rate for the same zip code.
    """
    rates = (
        count_rides_per_weather_report(source, reports)
        .groupBy("zipcode", "weather_type")
        .agg(count("*").alias("hours"), F.sum("ride_count").alias("ride_count"))
        .selectExpr("*", "ride_count / hours AS rides_per_hour")
    )
    neutral_rate_expr = f"max(IF(weather_type = '{NEUTRAL}', rides_per_hour, NULL))"
    ratio_expr = (
        f"try_divide(rides_per_hour, {neutral_rate_expr} OVER (PARTITION BY zipcode))"
    )
    return rates.withColumn("ratio_to_neutral", expr(ratio_expr))


def find_missing_weather_hours(source: Source, validated_files: DataFrame) -> DataFrame:
    """Find ``absent`` or ``unusable`` reports to backfill for zip codes and hours with rides."""
    required_hours = count_hourly_starts(source).filter("zipcode != ''")
    expected_files = required_hours.withColumn(
        "file_name", build_report_file_name(*REPORT_KEY)
    )
    return (
        expected_files.join(
            validated_files.select("file_name", "status"), "file_name", "left"
        )
        .filter("NOT (status <=> 'ok')")
        .withColumn("reason", expr("IF(status IS NULL, 'absent', 'unusable')"))
        .select(*REPORT_KEY, "file_name", "reason", "ride_count")
    )
