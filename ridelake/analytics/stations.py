"""Station-level traffic, vehicle inventory and lock health metrics.

Rides are aggregated per period before running totals are computed, so window partition size is
bounded by the time range rather than by a station's ride volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ridelake.analytics.fleet import get_consecutive_rides
from ridelake.functions.times import MINUTE, SECOND, date_of, elapsed, time_bucket
from ridelake.operators.joins import lookup
from ridelake.operators.ordered import compute_median_bounds
from ridelake.operators.totals import repartition_by_input_size, sum_by
from ridelake.sources.links import locks_at_stations
from ridelake.sources.operational import Source


def get_lock_events(rides: DataFrame) -> DataFrame:
    """Unpivot rides into departure and arrival events, dropping those with a null timestamp.

    Each event has a ``lockid``, a timestamp ``at`` and an ``arrives`` flag.
    """
    unpivot_expr = "stack(2, startlockid, starttime, false, endlockid, endtime, true)"
    return rides.selectExpr(
        "rideid", f"{unpivot_expr} AS (lockid, at, arrives)"
    ).filter("at IS NOT NULL")


def aggregate_station_traffic(
    rides: DataFrame, source: Source, *period_cols: Column, finer: Sequence[str] = ()
) -> DataFrame:
    """Count ``departures`` and ``arrivals`` per known station and period.

    ``period_cols`` derive the period from the event timestamp ``at``. ``finer`` lists additional
    :func:`get_lock_events` columns to group by within each period.
    """
    locks = locks_at_stations(source)
    events = lookup(get_lock_events(rides), locks, "lockid", "inner", row_id="rideid")
    group_keys = events.select("stationid", *period_cols).columns
    measures = {
        "departures": expr("int(NOT arrives)"),
        "arrivals": expr("int(arrives)"),
    }
    flagged_events = events.withColumns(measures).select(
        "rideid", "stationid", *period_cols, *finer, *measures
    )
    return sum_by(
        flagged_events, group_keys, list(measures), row_id="rideid", finer=finer
    )


def compute_daily_balance(source: Source) -> DataFrame:
    """Compute each station's daily and cumulative net vehicle inflow from rides."""
    daily_traffic = _aggregate_daily_traffic(source).selectExpr(
        "*", "arrivals - departures AS net"
    )
    running_net_expr = (
        "sum(net) OVER (PARTITION BY stationid ORDER BY date) AS running_net"
    )
    return daily_traffic.selectExpr("*", running_net_expr)


def compute_inventory_requirements(source: Source) -> DataFrame:
    """Compute the start-of-day vehicles and free locks each station needs to serve all rides.

    Requirements come from the minimum and maximum of the day's running balance; only simultaneous
    events are netted. If their sum exceeds the station's ``locks``, no opening inventory covers
    the whole day and ``needs_visit`` is set. The running balance is computed within each minute
    first, so each station-day window partition holds at most one row per minute.
    """
    minute_cols = date_of("at").alias("date"), time_bucket("at", MINUTE).alias("minute")
    traffic_by_timestamp = aggregate_station_traffic(
        source["rides"], source, *minute_cols, finer=["at"]
    )
    running_net_expr = "sum(arrivals - departures) OVER (PARTITION BY stationid, date, minute ORDER BY at)"
    minute_balances = (
        traffic_by_timestamp.selectExpr("*", f"{running_net_expr} AS level")
        .groupBy("stationid", "date", "minute")
        .agg(
            expr("sum(arrivals - departures) AS net"),
            F.min("level").alias("low"),
            F.max("level").alias("high"),
        )
    )
    opening_balance_expr = (
        "sum(net) OVER (PARTITION BY stationid, date ORDER BY minute) - net"
    )
    daily_requirements = (
        repartition_by_input_size(minute_balances, "stationid", "date")
        .selectExpr("*", f"{opening_balance_expr} AS opening")
        .groupBy("stationid", "date")
        .agg(
            expr("greatest(-min(opening + low), 0) AS vehicles_needed"),
            expr("greatest(max(opening + high), 0) AS free_locks_needed"),
        )
    )
    requirements_with_capacity = lookup(
        daily_requirements, _count_locks_by_station(source), "stationid", row_id="date"
    )
    return requirements_with_capacity.selectExpr(
        "*", "vehicles_needed + free_locks_needed > locks AS needs_visit"
    )


def compute_dwell_times(source: Source) -> DataFrame:
    """Compute the count and median duration of vehicle dwell periods between rides per station."""
    dwell_periods = get_consecutive_rides(source).filter(
        "start_stationid = previous.end_stationid AND previous.endtime <= starttime"
    )
    dwell_times = dwell_periods.withColumn(
        "seconds", elapsed("previous.endtime", "starttime", SECOND)
    )
    return compute_median_bounds(
        dwell_times, ["start_stationid"], "seconds"
    ).selectExpr(
        "start_stationid AS stationid",
        "row_count AS stays",
        "(lower_middle + upper_middle) / 2 AS median_seconds",
    )


def compute_lock_inactivity(source: Source) -> DataFrame:
    """Compute each lock's ``last_used`` date and its estimated ``missed_uses`` since then.

    Missed uses are the station's traffic on later days divided by its lock count. An idle lock at
    a busy station is probably broken, which a usage ranking would not reveal.
    """
    last_used_dates = (
        get_lock_events(source["rides"])
        .groupBy("lockid")
        .agg(F.max(date_of("at")).alias("last_used"))
    )
    daily_usage = _aggregate_daily_traffic(source).selectExpr(
        "stationid", "date AS last_used", "departures + arrivals AS uses"
    )
    # Never-used locks join to a sentinel row whose null date sorts as earlier than any real date.
    sentinel_rows = _count_locks_by_station(source).selectExpr("*", "0L AS uses")
    later_uses_expr = (
        "sum(uses) OVER (PARTITION BY stationid ORDER BY last_used DESC) - uses"
    )
    missed_uses_expr = (
        f"({later_uses_expr}) / max(locks) OVER (PARTITION BY stationid) AS missed_uses"
    )
    missed_uses = daily_usage.unionByName(
        sentinel_rows, allowMissingColumns=True
    ).selectExpr("*", missed_uses_expr)
    locks = locks_at_stations(source).join(last_used_dates, "lockid", "left")
    lock_inactivity = lookup(
        locks, missed_uses, ["stationid", "last_used"], row_id="lockid", null_safe=True
    )
    return lock_inactivity.select("lockid", "stationid", "last_used", "missed_uses")


def _aggregate_daily_traffic(source: Source) -> DataFrame:
    return aggregate_station_traffic(
        source["rides"], source, date_of("at").alias("date")
    )


def _count_locks_by_station(source: Source) -> DataFrame:
    return locks_at_stations(source).groupBy("stationid").agg(count("*").alias("locks"))
