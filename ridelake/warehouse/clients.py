"""SCD Type 2 client dimension that tracks changes to each rider's address and country.

Each version has one row per subscription type of the rider and is valid from ``scd_start`` to
``scd_end``, inclusive. The old and new versions therefore overlap on the day of a change, and
the older version takes precedence.
"""

from collections.abc import Callable, Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from ridelake.functions.text import format_postal_address
from ridelake.functions.times import date_of, wall_clock
from ridelake.operators.intervals import resolve_interval_overlaps
from ridelake.operators.joins import lookup, filter_new_keys
from ridelake.operators.keys import last_per_key, with_surrogate_keys
from ridelake.session import run_in_parallel, materialize
from ridelake.sources.buckets import BucketPruner
from ridelake.sources.links import subscription_owners
from ridelake.sources.operational import Source
from ridelake.sources.schemas import RIDER_DETAILS_SCHEMA, empty_frame, literal_frame
from ridelake.sources.tables import PatchableTable, Table
from ridelake.warehouse.store import KEY_CHANGES_SCHEMA, ClientDimension

# Sentinel end date for active versions.
SCD_OPEN_END_DATE = date(2040, 1, 1)
# A change in these columns creates a new version. They are compared as structs, which is null-safe.
TRACKED_COLUMNS = ("address", "country_code")

_CHANGE_ORDER = ("changed_at", "updateid")


class MoveResult(StrEnum):
    """Outcome of a client address change."""

    MOVED = "was moved"
    SAME_ADDRESS = "already had the address"
    NO_ACTIVE_ROW = "has no active row"


def select_client_details(riders: DataFrame, *extra_cols: str) -> DataFrame:
    """Map riders to the dimension's columns. Email addresses are not copied to the warehouse."""
    return riders.select(
        col("userid").alias("clientid"),
        "name",
        F.expr("string(NULL) AS email"),
        format_postal_address("street", "number", "zipcode", "city").alias("address"),
        "country_code",
        *extra_cols,
    )


def get_client_tariffs(source: Source) -> DataFrame:
    """Return one row per user and subscription type, with the user's ``first_day`` as a client.

    ``first_day`` is the date of the user's first ride, falling back to ``last_ride_date``. Despite
    its name, that column is the start date of their earliest subscription of that type.
    """
    first_rides = (
        source["rides"]
        .groupBy("subscriptionid")
        .agg(F.min("starttime").alias("ridden"))
    )
    tariffs = (
        source["subscriptions"]
        .filter("userid IS NOT NULL")
        .join(first_rides, "subscriptionid", "left")
        .groupBy("userid", "subscriptiontypeid")
        .agg(
            F.min("ridden").alias("ridden"), F.min("validfrom").alias("last_ride_date")
        )
    )
    return tariffs.selectExpr(
        "userid AS clientid",
        "string(subscriptiontypeid) AS subscription_type",
        "last_ride_date",
        "coalesce(date(min(ridden) OVER (PARTITION BY userid)), last_ride_date) AS first_day",
    )


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each user."""
    return last_per_key(updates, ["userid"], _CHANGE_ORDER)


def get_daily_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change per user and ``day``, limiting each user to one row per day."""
    dated_updates = updates.withColumn("day", date_of("changed_at"))
    return last_per_key(dated_updates, ["userid", "day"], _CHANGE_ORDER)


def get_source_as_of(source: Source, day: date) -> Source:
    """Return the source with riders as of the start of ``day``, applying all earlier changes."""
    changed = get_latest_changes(
        source["rider_updates"].filter(col("changed_at") < wall_clock(day))
    )
    unchanged = source["riders"].join(changed, "userid", "left_anti")
    return source.replace(
        riders=unchanged.unionByName(changed.select("userid", *RIDER_DETAILS_SCHEMA))
    )


def with_client_keys(df: DataFrame, after: int = 0) -> DataFrame:
    """Add a ``client_sk`` surrogate key that increases with each client's version number."""
    order_by = ["scd_version", "subscription_type"]
    return with_surrogate_keys(df, "client_sk", "clientid", order_by, after)


def find_changed_clients(source: Source, day: date) -> DataFrame:
    """Return the ``clientid`` of riders whose first version a merge on ``day`` would close."""
    changes = get_latest_changes(
        source["rider_updates"].filter(col("changed_at") < wall_clock(day))
    )
    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    before = select_client_details(source["riders"]).selectExpr(
        "clientid", f"{tracked_struct} AS before"
    )
    after = select_client_details(changes).selectExpr(
        "clientid", f"{tracked_struct} AS after"
    )
    return before.join(after, "clientid").filter("before != after").select("clientid")


def find_changes(
    dim_clients: DataFrame, source: Source, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return ``clientid`` and ``is_new`` for new subscribers and those with tracked changes.

    Only IDs and 128-bit hashes are shuffled, not history, text columns or rides.
    """
    hash_expr = (
        f"substring(unhex(sha2(to_json(struct({', '.join(tracked)})), 256)), 1, 16)"
    )
    incoming = select_client_details(source["riders"]).selectExpr(
        "clientid", f"{hash_expr} AS offered"
    )
    active_by_client = dim_clients.filter("scd_active").groupBy("clientid")
    existing = active_by_client.agg(F.expr(f"max_by({hash_expr}, client_sk) AS stored"))
    subscribers = source["subscriptions"].selectExpr("userid AS clientid").distinct()
    return (
        incoming.join(existing, "clientid", "left")
        .filter("NOT (offered <=> stored)")
        .join(subscribers, "clientid", "left_semi")
        .selectExpr("clientid", "stored IS NULL AS is_new")
    )


def load_clients(
    dim_clients: ClientDimension,
    source: Source,
    run_date: date,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    *,
    label: str = "",
    tariffs: DataFrame | None = None,
) -> None:
    """Merge the source's riders into the dimension using SCD Type 2.

    New clients are inserted as version 1. When a client's ``tracked`` columns change, their active
    rows are closed on ``run_date`` and the next version starts on that date. Other changes to
    existing clients are ignored. Rows without a start date are rejected.

    Only clients returned by :func:`find_changes` are read in full and written. If there are none,
    no rides are read and no rows are written. A ``label`` makes the merge idempotent. Pass
    ``tariffs`` to reuse tariffs already computed for this source.
    """
    if dim_clients.has(label):
        return
    if dim_clients.read().isEmpty():
        dim_clients.replace(
            with_client_keys(_build_initial_versions(source, tariffs)), label
        )
        return
    changes = materialize(find_changes(dim_clients.read(), source, tracked))
    if changes.isEmpty():
        if label:
            dim_clients.patch(empty_frame(source.spark, dim_clients.schema), label)
        return
    pruned_clients = dim_clients.read(BucketPruner(changes, "clientid"))
    existing, max_key = run_in_parallel(
        source.spark,
        lambda: materialize(pruned_clients.join(changes, "clientid", "left_semi")),
        lambda: dim_clients.highest("client_sk"),
    )
    incoming = _build_initial_versions(
        filter_source_by_users(source, changes.selectExpr("clientid AS userid")),
        tariffs,
    )
    incoming = filter_new_keys(
        incoming, dim_clients.rejects(), *dim_clients.reject_schema
    )
    merged = with_client_keys(
        _merge_client_rows(existing, incoming, run_date, tracked), max_key
    )
    dim_clients.change(
        materialize(merged), _get_key_changes_after_closing(existing, run_date), label
    )


def _build_initial_versions(source: Source, tariffs: DataFrame | None) -> DataFrame:
    tariffs = get_client_tariffs(source) if tariffs is None else tariffs
    snapshot = select_client_details(source["riders"]).join(tariffs, "clientid")
    return snapshot.selectExpr(
        "* EXCEPT (first_day)",
        "first_day AS scd_start",
        f"DATE '{SCD_OPEN_END_DATE}' AS scd_end",
        "1 AS scd_version",
        "true AS scd_active",
        "IF(first_day IS NULL, 'no_start_date', NULL) AS reason",
    )


def _merge_client_rows(
    existing: DataFrame, incoming: DataFrame, run_date: date, tracked: Sequence[str]
) -> DataFrame:
    """Merge existing and incoming rows using a window per client, so each input is read once."""
    run_date_sql = f"DATE '{run_date}'"
    tracked_struct = f"struct({', '.join(tracked)})"
    combined = existing.unionByName(incoming, allowMissingColumns=True).selectExpr(
        "*",
        "client_sk IS NULL AS offered",
        f"""max(IF(client_sk IS NOT NULL AND scd_active,
                   struct(client_sk, scd_version, scd_start, {tracked_struct} AS details), NULL))
            OVER (PARTITION BY clientid) AS active""",
        f"""max(IF(client_sk IS NULL AND reason IS NULL, {tracked_struct}, NULL))
            OVER (PARTITION BY clientid) AS details""",
    )
    has_changed = "coalesce(active.details != details, false)"
    should_open = f"offered AND {has_changed}"
    should_close = f"NOT offered AND scd_active AND {has_changed}"
    next_start = f"""IF(active.scd_version = 1 OR active.scd_start <= {run_date_sql}, {run_date_sql},
                        raise_error('The run date lies before a change already merged'))"""
    updates = {
        "scd_start": f"IF({should_open}, {next_start}, scd_start)",
        "scd_version": f"IF({should_open}, active.scd_version + 1, scd_version)",
        "scd_end": f"IF({should_close}, {run_date_sql}, scd_end)",
        "scd_active": f"scd_active AND NOT ({should_close})",
    }
    rows_to_write = combined.filter(
        f"NOT offered OR active IS NULL OR {has_changed} OR reason IS NOT NULL"
    )
    return rows_to_write.withColumns(
        {name: F.expr(expr) for name, expr in updates.items()}
    )


def build_rider_versions(riders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per user and version, equivalent to running a merge at the end of every day.

    ``opened_on`` is null for version 1, which comes from ``riders`` or else from the first change.
    """
    snapshots = riders.unionByName(get_daily_changes(updates), allowMissingColumns=True)
    client_window = Window.partitionBy("clientid").orderBy(asc_nulls_first("day"))
    changes = (
        select_client_details(snapshots, "day")
        .withColumn("before", lag(struct(*TRACKED_COLUMNS)).over(client_window))
        .filter(~col("before").eqNullSafe(struct(*TRACKED_COLUMNS)))
    )
    closed_on = lead("day").over(client_window)
    return changes.withColumns(
        {
            "opened_on": F.expr("IF(before IS NULL, NULL, day)"),
            "scd_end": coalesce(closed_on, lit(SCD_OPEN_END_DATE)),
            "scd_version": row_number().over(client_window),
            "scd_active": closed_on.isNull(),
        }
    ).drop("before", "day")


def build_client_rows(versions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Build dimension rows, without surrogate keys, from rider versions and client tariffs."""
    joined = versions.join(tariffs.filter("first_day IS NOT NULL"), "clientid")
    client_rows = joined.withColumn("scd_start", coalesce("opened_on", "first_day"))
    return client_rows.drop("opened_on", "first_day")


def replay_clients(source: Source) -> DataFrame:
    """Rebuild the full dimension history, without surrogate keys, from riders and their changes."""
    versions = build_rider_versions(source["riders"], source["rider_updates"])
    return build_client_rows(versions, get_client_tariffs(source))


def rebuild_clients(dim_clients: Table, source: Source, label: str = "") -> None:
    """Overwrite the dimension with its replayed history. Keys are reassigned, so reload facts."""
    dim_clients.replace(with_client_keys(replay_clients(source)), label)


def overwrite_addresses(dim_clients: PatchableTable, corrections: DataFrame) -> None:
    """Overwrite ``address`` on active rows (SCD Type 1), given one correction per ``clientid``."""
    corrected = corrections.selectExpr("clientid", "address AS corrected")
    client_rows = dim_clients.read(BucketPruner(corrected, "clientid")).join(
        corrected, "clientid"
    )
    address = F.expr("IF(scd_active, coalesce(corrected, address), address)")
    dim_clients.patch(client_rows.withColumn("address", address))


def correct_address(dim_clients: PatchableTable, clientid: int, address: str) -> None:
    """Overwrite the address on one client's active rows. No-op for an unknown client."""
    if not _read_client_history(dim_clients, clientid).filter("scd_active").isEmpty():
        schema = {"clientid": "bigint", "address": "string"}
        correction = literal_frame(dim_clients.spark, schema, [(clientid, address)])
        overwrite_addresses(dim_clients, correction)


def move_client(
    dim_clients: ClientDimension, clientid: int, address: str, run_date: date
) -> MoveResult:
    """Close a client's active rows on ``run_date`` and insert new versions with the new address.

    The address is compared and stored exactly as given. Only this client's rows are written, with
    closed and new rows in a single write. Existing facts keep their surrogate keys.
    """
    existing = materialize(_read_client_history(dim_clients, clientid))
    active = existing.filter("scd_active")
    (is_same_address,) = active.agg(
        bool_and(col("address").eqNullSafe(address))
    ).first()
    if is_same_address is not False:
        return MoveResult.SAME_ADDRESS if is_same_address else MoveResult.NO_ACTIVE_ROW
    effective_date = lit(run_date)
    end_date = when(col("scd_active"), effective_date).otherwise(col("scd_end"))
    closed = existing.withColumns({"scd_end": end_date, "scd_active": lit(False)})
    new_versions = active.drop("client_sk").withColumns(
        {
            "address": lit(address),
            "scd_version": col("scd_version") + 1,
            "scd_start": effective_date,
            "scd_end": lit(SCD_OPEN_END_DATE),
            "last_ride_date": effective_date,
        }
    )
    client_rows = closed.unionByName(new_versions, allowMissingColumns=True)
    keyed_rows = with_client_keys(client_rows, dim_clients.highest("client_sk"))
    dim_clients.change(keyed_rows, _get_key_changes_after_closing(existing, run_date))
    return MoveResult.MOVED


def _read_client_history(dim_clients: PatchableTable, clientid: int) -> DataFrame:
    client = literal_frame(dim_clients.spark, {"clientid": "bigint"}, [(clientid,)])
    return client_history(dim_clients.read(BucketPruner(client, "clientid")), clientid)


def _get_key_changes_after_closing(existing: DataFrame, run_date: date) -> DataFrame:
    """Return the periods affected by closing active rows. See :func:`find_key_change_periods`."""
    period_exprs = ["clientid", f"DATE '{run_date}' + 1", "scd_end"]
    return (
        existing.filter("scd_active")
        .selectExpr(*period_exprs)
        .toDF(*KEY_CHANGES_SCHEMA)
    )


def find_key_change_periods(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return periods covering every date for which a client's key was changed or removed."""
    old_spans = build_client_timelines(before, "client_sk").selectExpr(
        "clientid", "inline(spans)"
    )
    overlap_condition = "s.client_sk = client_sk AND s.valid_from <= valid_to AND valid_from <= s.valid_to"
    matched = old_spans.join(
        build_client_timelines(after, "client_sk"), "clientid", "left"
    ).withColumn("kept", F.expr(f"get(filter(spans, s -> {overlap_condition}), 0)"))
    changed_periods_expr = """stack(2, valid_from, coalesce(kept.valid_from - 1, valid_to),
                              kept.valid_to + 1, valid_to)"""
    return (
        matched.selectExpr("clientid", changed_periods_expr)
        .toDF(*KEY_CHANGES_SCHEMA)
        .filter("first_day <= last_day")
    )


def filter_source_by_user(source: Source, userid: int) -> Source:
    """Filter the source to the rows needed to build one user's history."""
    return _narrowed(source, lambda df: df.filter(col("userid") == userid))


def filter_source_by_users(source: Source, users: DataFrame) -> Source:
    """Filter the source to the rows needed to build the history of each ``userid`` in ``users``."""
    return _narrowed(source, lambda df: df.join(users, "userid", "left_semi"))


def _narrowed(source: Source, user_filter: Callable[[DataFrame], DataFrame]) -> Source:
    def read_table(name: str) -> DataFrame:
        if name == "rides":
            subscription_ids = materialize(
                user_filter(source["subscriptions"]).select("subscriptionid")
            )
            return lookup(
                source[name],
                subscription_ids,
                "subscriptionid",
                "left_semi",
                row_id="rideid",
            )
        return (
            user_filter(source[name])
            if "userid" in source[name].columns
            else source[name]
        )

    return Source(source.spark, read_table)


def client_history(
    dim_clients: DataFrame, clientid: int, active_only: bool = False
) -> DataFrame:
    """Return one client's rows, optionally only the active ones."""
    client_rows = dim_clients.filter(col("clientid") == clientid)
    return client_rows.filter("scd_active") if active_only else client_rows


def build_client_timelines(
    dim_clients: DataFrame,
    *attribute_cols: str,
    rank: str = "struct(scd_version, subscription_type)",
) -> DataFrame:
    """Collect non-overlapping validity periods and their attributes as ``spans`` per ``clientid``.

    Where rows overlap, the lowest ``rank`` takes precedence: by default, the lowest version and
    then subscription type. A client has at most one span per day, however often they have changed.
    """
    ranked = dim_clients.selectExpr(
        "clientid", "scd_start", "scd_end", f"{rank} AS rank", *attribute_cols
    )
    spans = resolve_interval_overlaps(
        ranked, "clientid", "scd_start", "scd_end", "rank"
    )
    span = struct("valid_from", "valid_to", *attribute_cols)
    return spans.groupBy("clientid").agg(collect_list(span).alias("spans"))


def join_subscription_timelines(
    subscriptions: DataFrame, timelines: DataFrame
) -> DataFrame:
    """Add ``clientid`` and ``spans`` to each subscription, so rides need only one join."""
    owners = subscription_owners(subscriptions).withColumnRenamed("userid", "clientid")
    return lookup(owners, timelines, "clientid", row_id="subscriptionid")


def get_span_on_date(date_expr: str) -> Column:
    """Return the element of ``spans`` valid on the date given by a SQL expression, or null."""
    return F.expr(
        f"get(filter(spans, s -> s.valid_from <= {date_expr} AND {date_expr} <= s.valid_to), 0)"
    )


def get_ride_addresses(source: Source) -> DataFrame:
    """Return each ride with its rider's version, address and country as of the ride date."""
    attribute_cols = ("scd_version", "address", "country_code")
    owners = join_subscription_timelines(
        source["subscriptions"],
        build_client_timelines(replay_clients(source), *attribute_cols),
    )
    rides = lookup(source["rides"], owners, "subscriptionid", row_id="rideid")
    rides_with_span = rides.withColumn("span", get_span_on_date("date(starttime)"))
    return rides_with_span.select(
        "rideid", "clientid", *(f"span.{name}" for name in attribute_cols)
    )
