"""Operators for timestamp and date intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    struct,
)

from ridelake.functions.times import DAY, MINUTE, elapsed, time_bucket
from ridelake.operators.joins import SkewAwareJoiner


def resolve_interval_overlaps(
    versions: DataFrame, key: str, start: str, end: str, priority: str
) -> DataFrame:
    """Split versions into non-overlapping ``valid_from``/``valid_to`` date ranges per key.

    Each key's timeline is split at every start and end, and each segment yields the covering
    version with the lowest ``priority`` value. A range join to the result therefore matches at
    most one row. End dates are inclusive and null means open-ended. Assumes few versions per key,
    such as one per day and tariff.
    """
    version_sql = f"""struct({priority} AS priority, {start} AS opens,
                         coalesce({end}, DATE '9999-12-31') + 1 AS stops,
                         struct(* EXCEPT ({key})) AS row)"""
    timelines = (
        versions.selectExpr(key, f"{version_sql} AS version")
        .filter("version.opens < version.stops")
        .groupBy(key)
        .agg(sort_array(collect_list("version")).alias("ranked"))
        .selectExpr(
            key, "ranked", "sort_array(array_union(ranked.opens, ranked.stops)) AS cuts"
        )
    )
    segments_sql = """transform(slice(cuts, 2, size(cuts)), (stop, at) -> struct(
        get(filter(ranked, v -> v.opens < stop AND stop <= v.stops), 0).row AS row,
        cuts[at] AS valid_from,
        stop - 1 AS valid_to))"""
    segments = timelines.selectExpr(key, f"inline({segments_sql})").filter(
        "row IS NOT NULL"
    )
    return segments.select(key, "row.*", "valid_from", "valid_to")


def merge_intervals(
    intervals: DataFrame, key: str, start: str, end: str, weight: str, gap: int
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` microseconds apart and sum their weights.

    Intervals that start in the same gap-sized time bucket always merge, so pre-aggregating limits
    the window input to one row per key and bucket, even for hot keys. Merging incrementally gives
    the same result as merging all intervals at once.
    """
    aggregations = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        F.sum(weight).alias(weight),
    ]
    buckets = intervals.groupBy(key, time_bucket(start, gap + 1).alias("_slot")).agg(
        *aggregations
    )
    key_window = Window.partitionBy(key).orderBy("_slot")
    prev_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn("_opens", elapsed(prev_max_end, start) > gap)
    with_run_ids = flagged.withColumn("_run", count_if("_opens").over(key_window))
    return with_run_ids.groupBy(key, "_run").agg(*aggregations).drop("_run")


def find_overlapping_pairs(
    intervals: DataFrame, key: str, start: str, end: str, row_id: str
) -> DataFrame:
    """Return each key's overlapping interval pairs as ``earlier`` and ``later`` structs.

    Intervals must be non-empty, and two overlap when one starts inside the other. Each interval
    is exploded into the time buckets it covers and joined only to intervals that start in them,
    so the cost scales with the number of overlaps rather than the rows per key. Intervals of a
    day or more use daily buckets, and hot buckets are salted across tasks.
    """
    fine_width, coarse_width = 15 * MINUTE, DAY
    row_struct = struct(*intervals.columns)
    bounds = intervals.select(
        key,
        row_struct.alias("_row"),
        time_bucket(start, 1).alias("_a"),
        time_bucket(end, 1).alias("_z"),
    )
    covered_buckets = bounds.selectExpr(
        "*", f"IF(_z - _a < {coarse_width}, {fine_width}L, {coarse_width}L) AS _width"
    )
    covered_buckets = covered_buckets.selectExpr(
        key,
        "_width",
        "explode(sequence(_a DIV _width, (_z - 1) DIV _width)) AS _slot",
        "_row AS earlier",
    )
    start_buckets = bounds.selectExpr(
        "*", f"explode(array({fine_width}L, {coarse_width}L)) AS _width"
    )
    start_buckets = start_buckets.selectExpr(
        key, "_width", "_a DIV _width AS _slot", "_row AS later"
    )
    overlap_sql = f"""(earlier.{start}, earlier.{row_id}) < (later.{start}, later.{row_id})
                 AND later.{start} < earlier.{end}"""
    joiner = SkewAwareJoiner(
        covered_buckets, [key, "_width", "_slot"], row_id=f"earlier.{row_id}"
    )
    # Force a sort-merge join: Spark's size estimate ignores exploded rows, so a broadcast is unsafe.
    pairs = joiner.salted_join(start_buckets.hint("merge"), "inner", where=overlap_sql)
    return pairs.select(key, "earlier", "later")


def compute_daily_peak_concurrency(
    intervals: DataFrame, start: str, end: str
) -> DataFrame:
    """Return the ``peak`` concurrency per ``date`` and the time it is first reached, ``peak_at``.

    Intervals must be non-empty and are end-exclusive. Those that cross midnight are carried over
    as new starts, so days can be processed independently. The running count is computed within
    each minute, and the daily window processes only one summary row per minute.
    """
    dated_intervals = intervals.selectExpr(
        f"{start} AS opens",
        f"{end} AS closes",
        f"date({start}) AS first_day",
        f"date({end} - INTERVAL 1 MICROSECOND) AS last_day",
    )
    events = dated_intervals.selectExpr(
        "last_day", "stack(2, opens, 1L, closes, -1L) AS (at, change)"
    )
    carryover_events = (
        dated_intervals.filter("first_day < last_day")
        .groupBy("first_day", "last_day")
        .agg(count("*").alias("change"))
        .selectExpr("explode(sequence(first_day + 1, last_day)) AS day", "change")
        .selectExpr("CAST(day AS timestamp_ntz) AS at", "change")
    )
    deltas = (
        events.filter("date(at) <= last_day")
        .drop("last_day")
        .unionByName(carryover_events)
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", time_bucket("at", MINUTE))
    )
    # Negate the running count so that the minimum (depth, at) pair is the earliest peak.
    minute_peaks = (
        deltas.selectExpr(
            "*", "-sum(change) OVER (PARTITION BY minute ORDER BY at) AS depth"
        )
        .groupBy("minute")
        .agg(F.sum("change").alias("change"), expr("min(struct(depth, at)) AS best"))
        .selectExpr(
            "date(best.at) AS date", "minute", "change", "best.depth", "best.at"
        )
    )
    opening_count_sql = "sum(change) OVER (PARTITION BY date ORDER BY minute) - change"
    return (
        minute_peaks.selectExpr("date", "at", f"depth - ({opening_count_sql}) AS depth")
        .groupBy("date")
        .agg(expr("min(struct(depth, at)) AS best"))
        .selectExpr("date", "-best.depth AS peak", "best.at AS peak_at")
    )
