"""Common joins between the operational tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from ridelake.operators.joins import LookupChain, lookup
from ridelake.operators.packed import PackedLookupChain
from ridelake.operators.sizing import can_broadcast, prevent_broadcast
from ridelake.sources.operational import SALT_COLUMN, Source


def locks_at_stations(source: Source, *columns: Column | str) -> DataFrame:
    """Inner-join locks to stations, adding the given station columns or expressions."""
    stations = source["stations"].select("stationid", *columns)
    return lookup(
        source["station_locks"], stations, "stationid", "inner", row_id="lockid"
    )


def with_station(
    rides: DataFrame,
    source: Source,
    side: str,
    *columns: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Add the id and ``columns`` of each ride's ``start`` or ``end`` station.

    The new columns are prefixed with ``side``. Rides with no matching station are dropped unless
    ``how`` is ``left``.
    """
    return _join_lock_stations(rides, locks_at_stations(source, *columns), [side], how)


def with_stations(
    rides: DataFrame, source: Source, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Add both the start and end station to each ride. See :func:`with_station`."""
    return _join_lock_stations(
        rides, locks_at_stations(source, *columns), ["start", "end"], how
    )


def _join_lock_stations(
    rides: DataFrame, locks: DataFrame, sides: list[str], how: str
) -> DataFrame:
    joined = rides
    lookup_chain = LookupChain(rides, "rideid")
    for side in sides:
        join_key = f"{side}lockid"
        aliases = [
            join_key if name == "lockid" else f"{side}_{name}" for name in locks.columns
        ]
        joined = lookup_chain(joined, locks.toDF(*aliases), join_key, how)
    return joined


def vehicle_types(source: Source) -> DataFrame:
    """Return vehicles with their lot's ``biketypeid`` and its description as ``bike_type``."""
    bike_types = source["bike_types"].withColumnRenamed(
        "biketypedescription", "bike_type"
    )
    lots = lookup(source["bikelots"], bike_types, "biketypeid", row_id="bikelotid")
    return lookup(source["vehicles"], lots, "bikelotid", row_id="vehicleid")


def subscription_owners(subscriptions: DataFrame) -> DataFrame:
    """Select each subscription's ``userid`` and the keys needed to join it to rides."""
    join_keys = [
        name
        for name in subscriptions.columns
        if name in ("subscriptionid", SALT_COLUMN)
    ]
    return subscriptions.select(*join_keys, "userid")


def join_subscriptions(
    rides: DataFrame,
    lookup_df: DataFrame,
    how: str = "left",
    by_ride: LookupChain | None = None,
) -> DataFrame:
    """Join DataFrames derived from the pair returned by ``Source.rides_and_subscriptions``.

    If the source has salted its hot subscriptions, the bucketed rides are joined without a shuffle.
    Otherwise this is a regular lookup, using the ``by_ride`` chain if provided.
    """
    if SALT_COLUMN not in rides.columns + lookup_df.columns:
        return (by_ride or LookupChain(rides, "rideid"))(
            rides, lookup_df, "subscriptionid", how
        )
    hinted_df = (
        broadcast(lookup_df)
        if can_broadcast(lookup_df)
        else prevent_broadcast(lookup_df)
    )
    return rides.join(hinted_df, ["subscriptionid", SALT_COLUMN], how).drop(SALT_COLUMN)


def rides_with_user(
    source: Source, how: str = "inner", in_place: bool = False
) -> DataFrame:
    """Return rides with their subscription's ``userid``. Use a ``left`` join to keep all rides.

    With ``in_place``, a packed lookup is used if it avoids shuffling the rides.
    """
    rides, subscriptions = source.rides_and_subscriptions()
    lookup_chain = (
        PackedLookupChain(rides, "rideid", varying=["userid"]) if in_place else None
    )
    return join_subscriptions(
        rides, subscription_owners(subscriptions).dropna(), how, lookup_chain
    )
