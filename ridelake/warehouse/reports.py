"""Reports on the star schema.

The lock and client dimensions grow with the network. Where possible, facts are pre-aggregated by
join key so that the join processes one row per lock or client instead of one per ride.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    when,
)

from ridelake.functions.text import extract_city
from ridelake.functions.times import SECOND, month_start, interval_to_units
from ridelake.operators.joins import lookup
from ridelake.operators.keys import first_per_key
from ridelake.operators.totals import sum_by
from ridelake.warehouse.locks import NO_LOCK
from ridelake.warehouse.store import StarSchema
from ridelake.warehouse.weather import UNKNOWN_SK

# Inclusive start and end dates of the two default comparison periods.
SPRING_AND_SUMMER_HOLIDAY = (
    (date(2021, 3, 1), date(2021, 4, 30)),
    (date(2021, 7, 1), date(2021, 8, 31)),
)

# Month numbers for each season.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}


def join_facts_with_dates(star: StarSchema) -> DataFrame:
    """Join the facts to the date dimension on their start date.

    Facts partitioned by month are also joined on the month, so date filters can prune partitions.
    """
    facts = star.fact_rides
    dim_date = star.dim_date.withColumn("start_month", month_start("date"))
    join_keys = [
        name
        for name in ("date_sk", "start_month", "year", "month")
        if name in facts.columns
    ]
    return lookup(facts, dim_date, join_keys, "inner", row_id="ride_sk")


def join_facts_with_clients(star: StarSchema, *columns: str) -> DataFrame:
    """Enrich the facts with the given columns from the client dimension."""
    client_attributes = star.dim_clients.select("client_sk", *columns)
    return lookup(star.fact_rides, client_attributes, "client_sk", row_id="ride_sk")


def start_locks(star: StarSchema, *columns: str) -> DataFrame:
    """Select the given lock dimension columns, keyed by ``start_lock_sk``."""
    return star.dim_locks.selectExpr("lock_sk AS start_lock_sk", *columns)


def rides_by_weekday(star: StarSchema) -> DataFrame:
    """Count rides per weekday (Monday to Friday), busiest first."""
    weekday_rides = join_facts_with_dates(star).filter("day_of_week < 5")
    counts = weekday_rides.groupBy(col("weekday").alias("day")).agg(
        _count("number_of_rides")
    )
    return counts.orderBy(desc("number_of_rides"))


def sum_distance_by(star: StarSchema, *calendar_columns: str) -> DataFrame:
    """Return the total distance in km, grouped and sorted by the given calendar columns."""
    grouped = join_facts_with_dates(star).groupBy(*calendar_columns)
    return grouped.agg(F.sum("distance").alias("distance_travelled")).orderBy(
        *calendar_columns
    )


def distance_in_periods(
    star: StarSchema, periods: Sequence[tuple[date, date]] = SPRING_AND_SUMMER_HOLIDAY
) -> DataFrame:
    """Return the total distance in km for each inclusive date range, scanning the facts once."""
    period_filters = [
        f"date BETWEEN DATE '{start}' AND DATE '{end}'" for start, end in periods
    ]
    total_exprs = [
        f"""struct(DATE '{start}' AS period_start, DATE '{end}' AS period_end,
                   sum(distance) FILTER (WHERE {condition}) AS total_distance)"""
        for (start, end), condition in zip(periods, period_filters)
    ]
    period_facts = join_facts_with_dates(star).filter(" OR ".join(period_filters))
    return period_facts.selectExpr(f"inline(array({', '.join(total_exprs)}))")


def rides_by_weather(star: StarSchema) -> DataFrame:
    """Count rides per weather class, excluding unknown weather."""
    known_weather_rides = star.fact_rides.filter(f"weather_sk != {UNKNOWN_SK}")
    counts = known_weather_rides.groupBy("weather_sk").agg(_count("number_of_rides"))
    return star.dim_weather.select("weather_sk", "weather_type").join(
        counts, "weather_sk"
    )


def busiest_month_by_zipcode(star: StarSchema) -> DataFrame:
    """Return the month with the most ride starts per postcode, breaking ties by earliest month."""
    month_columns = ["month", "month_name"]
    per_lock = (
        join_facts_with_dates(star)
        .groupBy("start_lock_sk", *month_columns)
        .agg(_count("rides"))
    )
    per_zipcode = (
        per_lock.join(start_locks(star, "station_zipcode"), "start_lock_sk")
        .groupBy("station_zipcode", *month_columns)
        .agg(F.sum("rides").alias("no_of_rides"))
    )
    busiest_months = first_per_key(
        per_zipcode, ["station_zipcode"], ["-no_of_rides", "month"]
    )
    return busiest_months.selectExpr(
        "station_zipcode", "month_name AS month", "no_of_rides"
    )


def rides_by_residence_city(star: StarSchema) -> DataFrame:
    """Count rides by the city in the client's address, busiest first."""
    per_client = star.fact_rides.groupBy("client_sk").agg(_count("rides"))
    return (
        per_client.join(star.dim_clients, "client_sk")
        .groupBy(extract_city("address").alias("residence_city"))
        .agg(F.sum("rides").alias("ride_count"))
        .orderBy(desc("ride_count"))
    )


def lock_usage(star: StarSchema, count_endpoints: bool = False) -> DataFrame:
    """Rank locks by descending usage for maintenance planning, omitting unused locks.

    By default, a ride counts twice for each distinct lock it uses. With ``count_endpoints``, each
    start and each end counts once instead.
    """
    endpoints = array("start_lock_sk", "end_lock_sk")
    lock_keys, weight = (
        (endpoints, 1) if count_endpoints else (array_distinct(endpoints), 2)
    )
    usage = (
        star.fact_rides.select(explode(lock_keys).alias("lock_sk"))
        .groupBy("lock_sk")
        .agg((count("*") * weight).alias("usage_count"))
    )
    return (
        usage.join(star.dim_locks.filter("lockid IS NOT NULL"), "lock_sk")
        .select("lockid", "station_address", "usage_count")
        .orderBy(desc("usage_count"))
    )


def cancellation_effect(star: StarSchema) -> DataFrame:
    """Count ride starts per station address up to and after their client version's end date."""
    end_dates = star.dim_clients.filter("scd_end IS NOT NULL").select(
        "client_sk", "scd_end"
    )
    per_lock = (
        lookup(
            join_facts_with_dates(star),
            end_dates,
            "client_sk",
            "inner",
            row_id="ride_sk",
        )
        .groupBy("start_lock_sk")
        .agg(
            expr("count_if(date <= scd_end) AS up_to"),
            expr("count_if(date > scd_end) AS past"),
        )
    )
    return _aggregate_effect_by_station(star, per_lock)


def compute_closing_effect(
    star: StarSchema, closed_clients: DataFrame, end_date: date
) -> DataFrame:
    """Compute :func:`cancellation_effect` as if the open versions of ``closed_clients`` had ended.

    Facts are pre-aggregated by lock, and also by ``clientid`` for rides after ``end_date``.
    """
    clientid_after_end = when(col("date") > end_date, col("clientid")).alias("clientid")
    counts = (
        join_facts_with_dates(star)
        .groupBy("start_lock_sk", clientid_after_end)
        .agg(_count("rides"))
    )
    per_lock = (
        counts.join(
            closed_clients.selectExpr("clientid", "true AS closed"), "clientid", "left"
        )
        .groupBy("start_lock_sk")
        .agg(
            expr("sum(IF(closed, 0, rides)) AS up_to"),
            expr("sum(IF(closed, rides, 0)) AS past"),
        )
    )
    return _aggregate_effect_by_station(star, per_lock)


def _aggregate_effect_by_station(star: StarSchema, per_lock: DataFrame) -> DataFrame:
    return (
        per_lock.join(start_locks(star, "station_address"), "start_lock_sk")
        .filter(col("station_address") != NO_LOCK["station_address"])
        .groupBy("station_address")
        .agg(
            F.sum("up_to").alias("rides_before_end"),
            F.sum("past").alias("rides_after_end"),
        )
        .selectExpr("*", "rides_after_end - rides_before_end AS effect_on_station")
        .orderBy(desc("effect_on_station"), desc("rides_after_end"))
    )


def popular_days_by_season(star: StarSchema) -> DataFrame:
    """Count rides per day of the year across all years, busiest first within each season."""
    season = coalesce(
        *(when(col("month").isin(*months), name) for name, months in SEASONS.items())
    )
    grouped = join_facts_with_dates(star).groupBy(
        "month", "day_of_month", season.alias("season")
    )
    return grouped.agg(_count("ride_count")).orderBy("season", desc("ride_count"))


def round_trip_share(star: StarSchema) -> DataFrame:
    """Return the percentage of rides per weekday that end at their start lock, highest first."""
    round_trip_count = expr(
        "count_if(start_lock_sk = end_lock_sk) AS same_location_rides"
    )
    return (
        join_facts_with_dates(star)
        .groupBy("weekday")
        .agg(_count("total_rides"), round_trip_count)
        .selectExpr(
            "*", "100D * same_location_rides / total_rides AS same_location_percentage"
        )
        .orderBy(desc("same_location_percentage"))
    )


def filter_facts(star: StarSchema, weather_sk: int, zipcode: str) -> DataFrame:
    """Filter the facts by weather class and start postcode."""
    locks = start_locks(star, "station_zipcode").filter(
        col("station_zipcode") == zipcode
    )
    facts = join_facts_with_dates(star).filter(col("weather_sk") == weather_sk)
    key_columns = [
        "ride_sk",
        "weather_sk",
        "client_sk",
        "start_lock_sk",
        "clientid",
        "start_lockid",
    ]
    matched_facts = lookup(facts, locks, "start_lock_sk", "left_semi", row_id="ride_sk")
    return matched_facts.select(*key_columns, "date_sk", "date")


def summary_cube(star: StarSchema) -> DataFrame:
    """Build a cube of ride totals by year, start district and weather. Null marks a subtotal.

    Facts are pre-aggregated by client, so far fewer rows are expanded into the eight grouping sets.
    For large inputs, those rows are expanded and aggregated within the client's partition, so they
    are never shuffled.
    """
    districts = start_locks(star, "station_district")
    facts = lookup(
        join_facts_with_dates(star),
        districts,
        "start_lock_sk",
        "inner",
        row_id="ride_sk",
    )
    facts = lookup(facts, star.dim_weather, "weather_sk", "inner", row_id="ride_sk")
    dimensions = ["year", "station_district", "weather_type"]
    derived_measures = {
        "rides": lit(1),
        "seconds": interval_to_units("duration", SECOND),
    }
    measures = [*derived_measures, "distance"]
    partial_sums = sum_by(
        facts.withColumns(derived_measures),
        ["clientid"],
        measures,
        row_id="ride_sk",
        finer=dimensions,
    )
    expanded = partial_sums.withColumn(
        "subset", explode(lit(list(range(2 ** len(dimensions)))))
    )
    masked_dimensions = {
        dim: expr(f"IF(getbit(subset, {bit}) = 1, {dim}, NULL)")
        for bit, dim in enumerate(dimensions)
    }
    per_client = expanded.withColumns(masked_dimensions).groupBy(
        "subset", *dimensions, "clientid"
    )
    per_cell = per_client.agg(*(F.sum(name).alias(name) for name in measures)).groupBy(
        "subset", *dimensions
    )
    cube = per_cell.agg(
        F.sum("rides").alias("ride_count"),
        count("clientid").alias("client_count"),
        F.sum("seconds").alias("total_seconds"),
        F.sum("distance").cast("decimal(20,2)").alias("total_distance"),
    )
    return cube.drop("subset").withColumn("year", col("year").cast("int"))


def _count(name: str) -> Column:
    return count("*").alias(name)
