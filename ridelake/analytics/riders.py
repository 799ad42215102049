"""Rider counts, activity and retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    when,
    year,
)

from ridelake.functions.times import month_start
from ridelake.sources.links import rides_with_user, with_station
from ridelake.sources.operational import Source
from ridelake.warehouse.clients import replay_clients
from ridelake.warehouse.locks import clean_zipcode

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def get_user_rides(source: Source) -> DataFrame:
    """Return the rides that have a start time and a user."""
    return rides_with_user(source).filter("starttime IS NOT NULL")


def compute_cohort_retention(source: Source) -> DataFrame:
    """Compute monthly rider retention, with cohorts defined by month of first ride.

    Rides are first deduplicated by user and month, so each window partition holds at most one
    row per month.
    """
    user_months = (
        get_user_rides(source)
        .select("userid", month_start("starttime").alias("month"))
        .distinct()
    )
    cohort_counts = (
        user_months.selectExpr(
            "month", "min(month) OVER (PARTITION BY userid) AS cohort_month"
        )
        .selectExpr(
            "cohort_month", "int(months_between(month, cohort_month)) AS months_since"
        )
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_riders"))
    )
    # Every cohort member is active in the first month, so the maximum equals the cohort size.
    cohort_size_expr = (
        "max(active_riders) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return cohort_counts.selectExpr("*", cohort_size_expr).selectExpr(
        "*", "active_riders / cohort_size AS retention"
    )


def compute_subscription_renewals(
    subscriptions: DataFrame, grace_days: int = 30
) -> DataFrame:
    """Compute renewal counts and rates for annual subscriptions by type and expiry year.

    A subscription counts as renewed if its user starts a later one, of any type, no more than
    ``grace_days`` after expiry. Duplicates are dropped, as are subscriptions whose grace period
    ends after the latest ``validfrom`` in the data.
    """
    distinct_subscriptions = (
        subscriptions.filter("userid IS NOT NULL AND validfrom IS NOT NULL")
        .select("userid", "subscriptiontypeid", "validfrom")
        .distinct()
    )
    next_start_expr = """min(validfrom) OVER (PARTITION BY userid ORDER BY validfrom DESC
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    periods = distinct_subscriptions.selectExpr(
        "*", "add_months(validfrom, 12) AS expiry", f"{next_start_expr} AS next_pass"
    )
    deadline = date_add("expiry", grace_days)
    is_renewed = col("next_pass") <= deadline
    return (
        periods.filter(deadline <= subscriptions.agg(F.max("validfrom")).scalar())
        .groupBy("subscriptiontypeid", year("expiry").alias("year"))
        .agg(count("*").alias("expired"), count_if(is_renewed).alias("renewed"))
        .selectExpr("*", "renewed / expired AS renewal_rate")
    )


def count_rides_around_address_changes(
    source: Source, window_days: int = 90
) -> DataFrame:
    """Count a client's rides in the ``window_days`` before and after an address or country change.

    Change events are unioned with rides and aggregated per user and day, so both totals can be
    computed as window sums.
    """
    address_changes = replay_clients(source).filter("scd_version > 1")
    events = address_changes.selectExpr(
        "clientid AS userid", "scd_start AS day", "true AS moved"
    ).union(get_user_rides(source).selectExpr("userid", "date(starttime)", "false"))
    daily_activity = events.groupBy("userid", "day").agg(
        bool_or("moved").alias("moved"), expr("count_if(NOT moved) AS rides")
    )
    user_window = Window.partitionBy("userid").orderBy(unix_date("day"))
    return daily_activity.select(
        "userid",
        when(col("moved"), col("day")).alias("moved_on"),
        (
            F.sum("rides").over(user_window.rangeBetween(-window_days, 0))
            - col("rides")
        ).alias("rides_before"),
        (
            F.sum("rides").over(user_window.rangeBetween(0, window_days)) - col("rides")
        ).alias("rides_after"),
    ).filter("moved_on IS NOT NULL")


def estimate_riders_by_zipcode(source: Source) -> DataFrame:
    """Estimate distinct riders per start zip code and year.

    Rows with a null year hold the totals across all years. These are computed by merging the
    yearly HyperLogLog sketches, so the rides are scanned only once.
    """
    yearly_sketches = (
        with_station(
            get_user_rides(source),
            source,
            "start",
            clean_zipcode("zipcode").alias("zipcode"),
        )
        .groupBy(col("start_zipcode").alias("zipcode"), year("starttime").alias("year"))
        .agg(
            count("*").alias("rides"),
            hll_sketch_agg("userid", _HLL_LG_CONFIG_K).alias("riders"),
        )
    )
    return yearly_sketches.groupingSets(
        [["zipcode", "year"], ["zipcode"]], "zipcode", "year"
    ).agg(
        F.sum("rides").alias("ride_count"),
        hll_sketch_estimate(hll_union_agg("riders")).alias("approx_riders"),
    )
