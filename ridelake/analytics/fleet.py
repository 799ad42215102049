"""Vehicle utilization, relocation and wear metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, percentile_approx, year

from ridelake.analytics.trips import with_duration_seconds
from ridelake.functions.times import elapsed
from ridelake.operators.intervals import (
    compute_daily_peak_concurrency,
    find_overlapping_pairs,
)
from ridelake.operators.joins import lookup
from ridelake.operators.ordered import with_previous, with_rank
from ridelake.session import materialize
from ridelake.sources.links import vehicle_types, with_stations
from ridelake.sources.operational import Source

# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000


def get_consecutive_rides(source: Source) -> DataFrame:
    """Return rides with their stations and the end details of the vehicle's ``previous`` ride.

    Rides with a null vehicle ID or start time are excluded.
    """
    rides = source["rides"].filter("vehicleid IS NOT NULL AND starttime IS NOT NULL")
    return with_previous(
        with_stations(rides, source, how="left"),
        "vehicleid",
        order=["starttime", "rideid"],
        carry=["rideid", "end_stationid", "endtime"],
        origin=rides,
    )


def find_relocations(source: Source) -> DataFrame:
    """Find rides whose start station differs from the vehicle's previous end station."""
    relocations = get_consecutive_rides(source).filter(
        "start_stationid != previous.end_stationid"
    )
    return relocations.selectExpr(
        "rideid",
        "previous.rideid AS previous_rideid",
        "vehicleid",
        "previous.end_stationid AS from_stationid",
        "start_stationid AS to_stationid",
        "previous.endtime AS left_at",
        "starttime AS found_at",
    )


def find_overlapping_rides(rides: DataFrame) -> DataFrame:
    """Find pairs of overlapping rides on the same vehicle and flag duplicate bookings."""
    valid_rides = rides.filter("vehicleid IS NOT NULL AND starttime < endtime")
    pairs = find_overlapping_pairs(
        valid_rides, "vehicleid", "starttime", "endtime", "rideid"
    )
    match_conditions = [
        f"earlier.{name} <=> later.{name}" for name in rides.columns if name != "rideid"
    ]
    return pairs.select(
        least("earlier.rideid", "later.rideid").alias("first_rideid"),
        greatest("earlier.rideid", "later.rideid").alias("second_rideid"),
        "vehicleid",
        elapsed("later.starttime", least("earlier.endtime", "later.endtime")).alias(
            "overlap_us"
        ),
        expr(" AND ".join(match_conditions)).alias("same_booking"),
    )


def compute_usage_since_maintenance(source: Source) -> DataFrame:
    """Compute each vehicle's ride time since its last maintenance, ranked within its bike type."""
    maintenance_dates = source["vehicles"].select("vehicleid", "lastmaintenanceon")
    join_condition = "lastmaintenanceon IS NULL OR starttime > lastmaintenanceon"
    rides = with_duration_seconds(source["rides"])
    usage = (
        lookup(
            rides,
            maintenance_dates,
            "vehicleid",
            "left_semi",
            row_id="rideid",
            where=join_condition,
        )
        .groupBy("vehicleid")
        .agg(count("*").alias("ride_count"), F.sum("seconds").alias("ride_seconds"))
    )
    fleet = (
        vehicle_types(source)
        .select("vehicleid", "bike_type")
        .join(usage, "vehicleid", "left")
    )
    totals = materialize(fleet.fillna(0, ["ride_count", "ride_seconds"]))
    return with_rank(
        totals, "bike_type", "ride_seconds", "wear_rank", row_id="vehicleid"
    )


def compute_peak_concurrency(rides: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent rides and when it is first reached."""
    peaks = compute_daily_peak_concurrency(
        rides.filter("starttime < endtime"), "starttime", "endtime"
    )
    return peaks.withColumnRenamed("peak", "peak_rides")


def estimate_duration_quantiles(source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 ride duration per bike type and year."""
    bike_types = vehicle_types(source).select("vehicleid", "bike_type")
    quantiles = percentile_approx("seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        lookup(
            with_duration_seconds(source["rides"]),
            bike_types,
            "vehicleid",
            row_id="rideid",
        )
        .groupBy("bike_type", year("starttime").alias("year"))
        .agg(count("*").alias("ride_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )
