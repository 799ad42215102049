"""Transform rides into facts (five dimension keys, duration and distance) or rejected records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, expr, lit, struct

from ridelake.functions.geo import distance_km, parse_point
from ridelake.functions.times import (
    HOUR,
    date_of,
    time_bucket_start,
    time_bucket,
    interval_to_units,
)
from ridelake.operators.joins import (
    LookupChain,
    lookup,
    materialize_if_small,
    prune_lookup_table,
    filter_new_keys,
)
from ridelake.operators.keys import last_per_key
from ridelake.operators.packed import (
    PackedLookupChain,
    is_integer,
    pack_table,
    pack_to_avoid_shuffle,
)
from ridelake.operators.sizing import inputs_fit_broadcast
from ridelake.session import run_in_parallel, materialize
from ridelake.sources.buckets import BucketPruner, bucket_count
from ridelake.sources.links import join_subscriptions, locks_at_stations
from ridelake.sources.operational import SALT_COLUMN, Source
from ridelake.warehouse.clients import (
    get_span_on_date,
    join_subscription_timelines,
    build_client_timelines,
)
from ridelake.warehouse.fact_table import FactTable
from ridelake.warehouse.locks import UNKNOWN_POINT
from ridelake.warehouse.store import Warehouse
from ridelake.warehouse.weather import (
    UNKNOWN_SK,
    read_reports_for_rides,
    pack_weather_periods,
    with_weather,
)

# Rejection reasons and their SQL conditions. The first matching reason is reported.
REJECTION_RULES = {
    "missing_time": "duration IS NULL",
    "no_start_station": "start_lock_sk IS NULL",
    "no_subscription": "subscribed IS NULL",
    "start_after_end": "duration < INTERVAL 0 SECONDS",
    "no_date": "date_sk IS NULL",
    "no_client": "client_sk IS NULL",
    "no_end_lock": "end_lock_sk IS NULL",
}
# Matches rides that can be rejected for one of the first two reasons without any lookup.
_INCOMPLETE_RIDE_CONDITION = (
    "starttime IS NULL OR endtime IS NULL OR startlockid IS NULL"
)
# Ride columns that are not needed to build facts.
_UNUSED_COLUMNS = ("startpoint", "endpoint", "vehicleid")
_SPAN_FIELDS = ("valid_from", "valid_to", "client_sk")

_FACT_SELECT_EXPRS = (
    "rideid AS ride_sk",
    "date_sk",
    f"coalesce(weather_sk, {UNKNOWN_SK}) AS weather_sk",
    "client_sk",
    "start_lock_sk",
    "end_lock_sk",
    "clientid",
    "startlockid AS start_lockid",
    "endlockid AS end_lockid",
    "duration",
    "distance",
)


class KeyLookups(NamedTuple):
    """Lookup tables used to resolve a ride's dimension keys."""

    dates: DataFrame  # date, date_sk
    locks: DataFrame  # lockid, lock_sk, station_coordinates
    start_locks: (
        DataFrame  # same as locks, plus the raw zipcode used as the weather join key
    )
    subscriptions: DataFrame  # subscriptionid, userid
    client_lines: (
        DataFrame  # clientid, spans (array of valid_from, valid_to, client_sk)
    )
    weather: DataFrame | None  # zipcode, hour_start, weather_sk


def read_key_lookups(warehouse: Warehouse, source: Source) -> KeyLookups:
    """Read the key lookup tables for the source's rides from the current dimensions.

    For a small batch of rides, large tables are first pruned to the rows the batch needs, and
    only the buckets containing its clients are scanned.
    """
    rides = source["rides"]
    subscriptions = prune_lookup_table(source["subscriptions"], rides, "subscriptionid")
    client_ids = rides.join(subscriptions, "subscriptionid").selectExpr(
        "userid AS clientid"
    )
    pruner = (
        BucketPruner(client_ids, "clientid") if inputs_fit_broadcast(rides) else None
    )
    clients = prune_lookup_table(
        warehouse.dim_clients.read(pruner), client_ids, "clientid"
    )
    return build_key_lookups(
        source.replace(subscriptions=subscriptions),
        read_reports_for_rides(warehouse.weather_reports.read(), rides),
        warehouse.dim_date.read(),
        warehouse.dim_weather.read(),
        warehouse.dim_locks.read(),
        build_client_timelines(clients, "client_sk"),
    )


def build_key_lookups(
    source: Source,
    reports: DataFrame,
    dim_date: DataFrame,
    dim_weather: DataFrame,
    dim_locks: DataFrame,
    client_timelines: DataFrame,
) -> KeyLookups:
    """Build key lookup tables for the source's rides from valid weather reports and dimensions."""
    return KeyLookups(
        dates=dim_date,
        locks=dim_locks,
        start_locks=_get_locks_with_raw_zipcode(dim_locks, source),
        subscriptions=source["subscriptions"],
        client_lines=client_timelines,
        weather=lookup(reports, dim_weather, "weather_type", row_id="file_name"),
    )


def _get_locks_with_raw_zipcode(dim_locks: DataFrame, source: Source) -> DataFrame:
    """Join locks to the source's raw postcode, since the dimension stores only the cleaned one."""

    def prune_to_start_locks(locks: DataFrame) -> DataFrame:
        return prune_lookup_table(
            locks, source["rides"].selectExpr("startlockid AS lockid"), "lockid"
        )

    pruned_source = source.replace(
        station_locks=prune_to_start_locks(source["station_locks"])
    )
    zipcodes = locks_at_stations(pruned_source, "zipcode")
    return prune_to_start_locks(
        lookup(prune_to_start_locks(dim_locks), zipcodes, "lockid", row_id="lockid")
    )


def resolve_ride_keys(
    rides: DataFrame, lookups: KeyLookups, null_unknown_distance: bool = False
) -> DataFrame:
    """Look up dimension keys, returning exactly one row per ride.

    A missing end lock or station location defaults to (0,0), which adds thousands of kilometres to
    the distance. With ``null_unknown_distance``, the distance is null instead.
    """
    end_locks, start_locks, weather_periods = run_in_parallel(
        rides.sparkSession,
        lambda: _alias_lock_columns(lookups.locks, "end", null_unknown_distance),
        lambda: _alias_lock_columns(
            lookups.start_locks, "start", null_unknown_distance, "zipcode"
        ),
        lambda: (
            None if lookups.weather is None else pack_weather_periods(lookups.weather)
        ),
    )
    rides = rides.drop(*_UNUSED_COLUMNS).withColumn(
        "duration", expr("endtime - starttime")
    )
    complete_rides = rides.filter(f"NOT ({_INCOMPLETE_RIDE_CONDITION})").withColumn(
        "hour", time_bucket("starttime", HOUR)
    )

    # Each lookup may shuffle, so keep rows narrow: run the lookups that add the least data first,
    # and replace the timestamps with an hour bucket and a duration.
    lock_keys = ["start_lock_sk", "end_lock_sk"]
    lookup_chain = PackedLookupChain(
        complete_rides.drop("starttime", "endtime"), "rideid", varying=lock_keys
    )
    enriched = _with_clients(lookup_chain, lookups)
    start_hour = time_bucket_start("hour", HOUR)
    enriched = enriched.withColumn("date", date_of(start_hour))
    enriched = enriched.withColumn(
        "client_sk", get_span_on_date("date")["client_sk"]
    ).drop("spans", "date")
    enriched = lookup_chain(enriched, end_locks, "endlockid", null_safe=True)
    enriched = lookup_chain(enriched, start_locks, "startlockid")
    enriched = enriched.withColumn("distance", _compute_ride_distance())
    if weather_periods is None:
        enriched = enriched.selectExpr("*", "bigint(NULL) AS weather_sk")
    else:
        enriched = with_weather(
            enriched,
            weather_periods,
            "weather_sk",
            lookup_chain,
            via=lambda df: df.join(start_locks, "startlockid"),
        )

    def with_date_columns(df: DataFrame) -> DataFrame:
        return df.withColumns({"hour_start": start_hour, "date": date_of(start_hour)})

    enriched = lookup_chain(
        with_date_columns(enriched),
        lookups.dates.select("date", "date_sk"),
        "date",
        via=with_date_columns,
    )
    incomplete_rides = rides.filter(_INCOMPLETE_RIDE_CONDITION).select(
        "rideid", "duration"
    )
    return enriched.unionByName(incomplete_rides, allowMissingColumns=True)


def _with_clients(lookup_chain: LookupChain, lookups: KeyLookups) -> DataFrame:
    """Add ``subscribed``, ``clientid`` and the client's ``spans`` to the lookup chain's rides."""
    rides = lookup_chain.origin
    if (packed_result := _with_packed_clients(rides, lookups)) is not None:
        return packed_result
    owners = join_subscription_timelines(lookups.subscriptions, lookups.client_lines)
    return join_subscriptions(
        rides, owners.withColumn("subscribed", lit(True)), by_ride=lookup_chain
    )


def _with_packed_clients(rides: DataFrame, lookups: KeyLookups) -> DataFrame | None:
    """Add the same columns as :func:`_with_clients` using two packed lookup tables.

    Return None unless this avoids shuffling the rides and both tables can be packed.
    """
    subscriptions = lookups.subscriptions.selectExpr(
        "subscriptionid", "bigint(userid) AS clientid", "true AS subscribed"
    )
    # Flatten the first span: most clients have only one, so they share an empty "later" array.
    timelines = lookups.client_lines.selectExpr(
        "clientid",
        *(f"get(spans, 0).{name} AS {name}" for name in _SPAN_FIELDS),
        "slice(spans, 2, array_size(spans)) AS later",
    )
    if SALT_COLUMN in rides.columns or not is_integer(rides, "subscriptionid"):
        return None
    if inputs_fit_broadcast(
        subscriptions.join(timelines, "clientid")
    ) or inputs_fit_broadcast(rides):
        return None
    packed_owners = pack_table(subscriptions, "subscriptionid", varying=["clientid"])
    packed_clients = packed_owners and pack_table(
        timelines, "clientid", varying=_SPAN_FIELDS
    )
    if not packed_clients:
        return None
    spans = concat(array(struct(*_SPAN_FIELDS)), "later")
    return (
        packed_clients.join(packed_owners.join(rides))
        .withColumn("spans", spans)
        .drop(*_SPAN_FIELDS, "later")
    )


def _alias_lock_columns(
    locks: DataFrame, prefix: str, null_unknown_point: bool, *extra_cols: str
) -> DataFrame:
    """Select lock keys and coordinates, aliased with a ``start`` or ``end`` prefix."""
    coords_col = "station_coordinates"
    point = parse_point(
        f"nullif({coords_col}, '{UNKNOWN_POINT}')" if null_unknown_point else coords_col
    )
    aliases = [
        f"{prefix}lockid",
        f"{prefix}_lock_sk",
        f"{prefix}_lat",
        f"{prefix}_lon",
        *extra_cols,
    ]
    projected = locks.select(
        "lockid", "lock_sk", point["lat"], point["lon"], *extra_cols
    )
    return materialize_if_small(projected.toDF(*aliases))


def _compute_ride_distance() -> Column:
    points = (
        f"struct({prefix}_lat AS lat, {prefix}_lon AS lon)"
        for prefix in ("start", "end")
    )
    return distance_km(*points).cast("decimal(10,2)")


def select_valid_facts(resolved: DataFrame) -> DataFrame:
    """Select valid facts from resolved rides. These filters let Spark use inner joins."""
    is_valid = " AND ".join(
        f"NOT ({condition})" for condition in REJECTION_RULES.values()
    )
    return resolved.filter(is_valid).selectExpr(*_FACT_SELECT_EXPRS)


def validate_rides(resolved: DataFrame) -> DataFrame:
    """Select fact columns for all resolved rides, with a rejection ``reason`` (null if valid)."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    return resolved.selectExpr(
        *_FACT_SELECT_EXPRS, "hour_start", f"CASE {when_clauses} END AS reason"
    )


def filter_new_rides(source: Source, facts: DataFrame) -> Source:
    """Filter the source to rides not yet loaded, keeping only the columns needed for facts.

    The result is materialized so that a few new rides in a large input are treated as a small
    batch. If the loaded IDs can be packed, the anti join avoids shuffling a large input.
    """
    loaded_ids = facts.selectExpr("ride_sk AS rideid")
    incoming = source["rides"].drop(*_UNUSED_COLUMNS)
    if packed := pack_to_avoid_shuffle(incoming, loaded_ids, "rideid"):
        new_rides = packed.join(incoming, "left_anti", null_safe=True)
    else:
        new_rides = filter_new_keys(incoming, loaded_ids, "rideid")
    return source.replace(rides=materialize(new_rides))


def load_facts(
    warehouse: Warehouse,
    source: Source,
    null_unknown_distance: bool = False,
    *,
    label: str = "",
    load_run: int | None = None,
    fan_in: int = 8,
) -> None:
    """Incrementally load new rides into the fact table and record rejected rides.

    To detect already loaded rides, only the IDs in the incoming rides' hash buckets are read. A
    rejected ride is retried whenever it reappears, and is recorded again only if the reason
    changes. A ``label`` makes the load idempotent. ``load_run`` defaults to the next run number.
    Previous loads are compacted in tiers of ``fan_in``.
    """
    facts = warehouse.fact_rides
    if facts.has(label):
        return
    facts.compact(fan_in)
    previous_load_count = facts.appends()
    pruner = BucketPruner(source["rides"], "rideid")
    if previous_load_count:
        source = filter_new_rides(source, facts.ride_keys(pruner))
        lookups = read_key_lookups(warehouse, source)
    else:
        versions = warehouse.versions()
        lookups, _ = run_in_parallel(
            source.spark,
            lambda: read_key_lookups(warehouse, source),
            lambda: warehouse.settle(versions),
        )
    rides, subscriptions = source.rides_and_subscriptions()
    if SALT_COLUMN in rides.columns:
        lookups = lookups._replace(subscriptions=subscriptions)
    validated = validate_rides(resolve_ride_keys(rides, lookups, null_unknown_distance))
    new_rows = filter_new_keys(
        validated, _get_latest_rejections(facts.rejects(pruner)), "ride_sk", "reason"
    )
    rows_to_write = new_rows.withColumn(
        "load_run", lit(load_run or previous_load_count + 1)
    )
    facts.append(rows_to_write, label, bucket_count(rides))


def get_unresolved_rejections(fact_rides: FactTable) -> DataFrame:
    """Return rejected rides that have not been loaded since, with their latest rejection reason."""
    unresolved = filter_new_keys(
        _get_latest_rejections(fact_rides.rejects()), fact_rides.ride_keys(), "ride_sk"
    )
    return unresolved.selectExpr("ride_sk AS rideid", "reason")


def _get_latest_rejections(rejects: DataFrame) -> DataFrame:
    return last_per_key(rejects, ["ride_sk"], ["load_run"])


def with_duration_in_micros(facts: DataFrame) -> DataFrame:
    """Replace ``duration`` with ``duration_us`` for readers that do not support interval types."""
    converted = facts.withColumn("duration", interval_to_units("duration"))
    return converted.withColumnRenamed("duration", "duration_us")
