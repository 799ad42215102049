"""Reconcile source rides against the warehouse, the document collection and the graph.

The three stores differ by design: the warehouse skips invalid rides, the export omits the oldest
rides and duplicates one day, and the graph only has edges to existing nodes. Each store's expected
contents are therefore derived from the source using that store's own rules, and only deviations
from them are reported as findings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, least, lit, when

from ridelake.documents.collection import Collection
from ridelake.documents.export import SLICES
from ridelake.functions.times import (
    elapsed,
    epoch_micros,
    hour_start,
    on_days,
    parse_time,
    interval_to_units,
)
from ridelake.graph.store import RIDE_EDGES, GraphStore
from ridelake.operators.joins import lookup
from ridelake.operators.keys import union_with_labels
from ridelake.operators.packed import PackedLookupChain
from ridelake.session import materialize
from ridelake.sources.operational import Source
from ridelake.sources.tables import Table
from ridelake.warehouse import facts
from ridelake.warehouse.preview import build_preview_key_lookups
from ridelake.warehouse.store import Warehouse

_COUNT_COLUMNS = ("facts", "documents", "nodes", "edges")
RIDE_TRACE_SCHEMA = {
    "rideid": "bigint",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "skip_reason": "string",
    "status": "string",
}

# Times in microseconds that must match across all copies of a ride. Each store supplies those it has.
_TIME_COLUMNS = ("start_us", "end_us", "start_hour_us", "duration_us")
# Sentinel values that cannot collide with a real time.
_NO_TIME = -(2**63) + 1
_UNREADABLE_TIME = -(2**63) + 2


def reconcile_stores(
    source: Source,
    warehouse: Warehouse,
    collection: Collection,
    graph: GraphStore,
    findings_path: str,
    disjoint: bool = False,
) -> DataFrame:
    """Return the :func:`trace_rides` result and overwrite ``findings_path`` with its non-``ok`` rows."""
    trace_df = materialize(trace_rides(source, warehouse, collection, graph, disjoint))
    Table(source.spark, findings_path, RIDE_TRACE_SCHEMA).replace(
        trace_df.filter("status != 'ok'")
    )
    return trace_df


def trace_rides(
    source: Source,
    warehouse: Warehouse,
    collection: Collection,
    graph: GraphStore,
    disjoint: bool = False,
) -> DataFrame:
    """Return one row per ride id in the source or any store, with stored counts and a ``status``.

    The status is the first match of ``surplus`` (more records than expected), ``missing`` (fewer),
    ``altered`` (a stored time differs from the source) and ``ok``. ``skip_reason`` explains why no
    fact is expected for a ride. Stored rows without a numeric id are grouped under a null id. Set
    ``disjoint`` if the collection was exported without overlapping slices. No store is modified,
    and all four inputs are combined in a single aggregation.
    """
    combined_df = union_with_labels(
        "origin",
        source=_expected_records(source, disjoint),
        fact_rules=_expected_facts(source),
        warehouse=_stored_facts(warehouse),
        collection=_stored_documents(collection),
        graph=_stored_nodes(graph),
    )
    count_exprs = [
        f"nvl(sum({name}), 0) AS {name}"
        for c in _COUNT_COLUMNS
        for name in (c, f"due_{c}")
    ]
    is_altered = " OR ".join(f"min({c}) != max({c})" for c in _TIME_COLUMNS)
    agg_exprs = [
        *count_exprs,
        "max(skip_reason) AS skip_reason",
        f"{is_altered} AS altered",
    ]
    is_surplus, is_missing = (
        " OR ".join(f"{c} {op} due_{c}" for c in _COUNT_COLUMNS) for op in "><"
    )
    status_expr = f"""CASE WHEN {is_surplus} THEN 'surplus'
                      WHEN {is_missing} THEN 'missing'
                      WHEN altered THEN 'altered'
                      ELSE 'ok' END"""

    def aggregate_by_ride(df: DataFrame) -> DataFrame:
        return _with_source_times(df).groupBy("rideid").agg(*map(F.expr, agg_exprs))

    # Each input has about one row per id, so map-side aggregation would only widen the shuffled rows.
    # Null ids may be heavily skewed, so those rows are partially aggregated before the shuffle.
    with_id_df = combined_df.filter("rideid IS NOT NULL").repartition("rideid")
    trace_df = aggregate_by_ride(with_id_df).union(
        aggregate_by_ride(combined_df.filter("rideid IS NULL"))
    )
    return trace_df.withColumn("status", F.expr(status_expr)).select(*RIDE_TRACE_SCHEMA)


def _expected_records(source: Source, disjoint: bool) -> DataFrame:
    """Return each source ride's timestamps and its expected document, node and edge counts."""
    locks_df = source["station_locks"].filter("stationid IS NOT NULL").select("lockid")
    users_df = source["riders"].select("userid")
    subscriptions_df = lookup(
        source["subscriptions"],
        users_df,
        "userid",
        "left_semi",
        row_id="subscriptionid",
    )
    edge_targets = {
        "startlockid": locks_df,
        "endlockid": locks_df,
        "vehicleid": source["vehicles"].select("vehicleid"),
        "subscriptionid": subscriptions_df.select("subscriptionid"),
    }
    rides_df = source["rides"]
    lookup_chain = PackedLookupChain(source["rides"], "rideid")
    for join_key, ids_df in edge_targets.items():
        rides_df = lookup_chain(
            rides_df,
            ids_df.toDF(join_key).withColumn(f"has_{join_key}", lit(True)),
            join_key,
        )
    slice_count = _count_true(
        [on_days("starttime", *date_range) for date_range in SLICES]
    )
    return rides_df.select(
        "rideid",
        (least(slice_count, lit(1)) if disjoint else slice_count).alias(
            "due_documents"
        ),
        lit(1).alias("due_nodes"),
        _count_true([col(f"has_{join_key}") for join_key in edge_targets]).alias(
            "due_edges"
        ),
        "starttime",
        "endtime",
    )


def _with_source_times(df: DataFrame) -> DataFrame:
    """Derive all time columns for source rows, which are shuffled with only a start and end time."""
    time_exprs = {
        "start_us": epoch_micros("starttime"),
        "end_us": epoch_micros("endtime"),
        "start_hour_us": epoch_micros(hour_start("starttime")),
        "duration_us": elapsed("starttime", "endtime"),
    }
    sentinel = when(col("origin") == "source", _NO_TIME)
    return df.withColumns(
        {name: coalesce(name, time_exprs[name], sentinel) for name in _TIME_COLUMNS}
    )


def _expected_facts(source: Source) -> DataFrame:
    validated_df = facts.validate_rides(
        facts.resolve_ride_keys(source["rides"], build_preview_key_lookups(source))
    )
    return validated_df.selectExpr(
        "ride_sk AS rideid", "int(reason IS NULL) AS due_facts", "reason AS skip_reason"
    )


def _stored_facts(warehouse: Warehouse) -> DataFrame:
    return warehouse.fact_rides.by_month().select(
        col("ride_sk").alias("rideid"),
        lit(1).alias("facts"),
        *_build_time_columns(
            start_hour_us=epoch_micros("hour_start"),
            duration_us=interval_to_units("duration"),
        ),
    )


def _stored_documents(collection: Collection) -> DataFrame:
    raw_end = col("endtime")
    end_us = coalesce(
        epoch_micros(parse_time(raw_end)), when(raw_end.isNotNull(), _UNREADABLE_TIME)
    )
    time_cols = _build_time_columns(start_us=epoch_micros("starttime"), end_us=end_us)
    return collection.read().select("rideid", lit(1).alias("documents"), *time_cols)


def _stored_nodes(graph: GraphStore) -> DataFrame:
    # Graph ids are strings, so "007" and "7" are different ids.
    numeric_id = col("ride_id").try_cast("bigint")
    return graph.rides.read().select(
        when(numeric_id.cast("string") == col("ride_id"), numeric_id).alias("rideid"),
        lit(1).alias("nodes"),
        _count_true([isnotnull(target) for target in RIDE_EDGES.values()]).alias(
            "edges"
        ),
        *_build_time_columns(
            start_us=epoch_micros("start_time"), end_us=epoch_micros("end_time")
        ),
    )


def _build_time_columns(**time_exprs: Column) -> list[Column]:
    return [
        coalesce(expr, lit(_NO_TIME)).alias(name) for name, expr in time_exprs.items()
    ]


def _count_true(conditions: list[Column]) -> Column:
    return sum(when(condition, 1).otherwise(0) for condition in conditions)
