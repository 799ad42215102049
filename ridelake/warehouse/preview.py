"""Preview the result of an initial load as views over the source, for reports without a warehouse.

Rides are validated with the same rules as in a load. Source IDs are used as the surrogate keys
for locks and clients, which avoids generating keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ridelake.operators.joins import lookup
from ridelake.sources.operational import Period, Source
from ridelake.warehouse.clients import SCD_OPEN_END_DATE, select_client_details
from ridelake.warehouse.dates import build_ride_calendar
from ridelake.warehouse.facts import KeyLookups, select_valid_facts, resolve_ride_keys
from ridelake.warehouse.locks import build_lock_rows
from ridelake.warehouse.store import StarSchema
from ridelake.warehouse.weather import parse_valid_reports, build_weather_classes

_NO_LOCK_SK = -(2**63)


def build_preview_key_lookups(
    source: Source, weather_files: DataFrame | None = None
) -> KeyLookups:
    """Build key lookups for an initial load. Without weather files, all weather is unknown."""
    weather = None
    if weather_files is not None:
        reports = parse_valid_reports(weather_files)
        weather = lookup(
            reports,
            build_weather_classes(source.spark),
            "weather_type",
            row_id="file_name",
        )
    # A client's first version starts on or before their first ride, so date.min is a safe start.
    span_fields = f"DATE '{date.min}' AS valid_from, DATE '{SCD_OPEN_END_DATE}' AS valid_to, userid AS client_sk"
    client_spans = source["riders"].selectExpr(
        "userid AS clientid", f"array(struct({span_fields})) AS spans"
    )
    locks = build_lock_rows(source).withColumn(
        "lock_sk", expr(f"coalesce(lockid, {_NO_LOCK_SK})")
    )
    return KeyLookups(
        dates=build_ride_calendar(source.outermost_rides()),
        locks=locks.drop("zipcode"),
        start_locks=locks,
        subscriptions=source["subscriptions"],
        client_lines=client_spans,
        weather=weather,
    )


def build_preview_star(
    source: Source,
    weather_files: DataFrame | None = None,
    periods: Sequence[Period] = (),
) -> StarSchema:
    """Build a preview star schema with one row per client, without tariff or start date.

    If ``periods`` of (first day, last day) are given, only rides starting within them are read.
    """
    rides, subscriptions = (
        source.during(*periods) if periods else source
    ).rides_and_subscriptions()
    key_lookups = build_preview_key_lookups(source, weather_files)._replace(
        subscriptions=subscriptions
    )
    clients = select_client_details(source["riders"]).withColumn(
        "client_sk", col("clientid")
    )
    return StarSchema(
        dim_date=key_lookups.dates,
        dim_weather=build_weather_classes(source.spark),
        dim_locks=key_lookups.locks,
        dim_clients=clients.withColumn("scd_end", lit(SCD_OPEN_END_DATE)),
        fact_rides=select_valid_facts(resolve_ride_keys(rides, key_lookups)),
    )
