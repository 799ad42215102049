"""The lock dimension: one row per docking slot, with cleaned station attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ridelake.functions.text import (
    default_if_empty,
    format_street_address,
    strip,
    title_case,
)
from ridelake.operators.joins import filter_new_keys
from ridelake.operators.keys import with_surrogate_keys
from ridelake.sources.links import locks_at_stations
from ridelake.sources.operational import Source
from ridelake.sources.schemas import literal_frame
from ridelake.sources.tables import Table

# Defaults for missing station attributes. Stored values are in Dutch.
UNKNOWN_TEXT = "Onbekend"
UNKNOWN_ZIPCODE = "0000"
UNKNOWN_POINT = "(0,0)"
# Default dimension row referenced by rides without an end lock.
NO_LOCK = {
    "station_address": "Geen locatie",
    "station_zipcode": UNKNOWN_ZIPCODE,
    "station_district": UNKNOWN_TEXT,
    "station_coordinates": UNKNOWN_POINT,
    "station_type": "Geen slot",
}


def clean_zipcode(zipcode: Column | str) -> Column:
    """Trim a postcode for grouping in reports, using a default if it is empty."""
    return strip(default_if_empty(zipcode, UNKNOWN_ZIPCODE))


def clean_name(name: Column | str) -> Column:
    """Trim and title-case an address, district or rack type, using a default if it is empty."""
    return title_case(strip(default_if_empty(name, UNKNOWN_TEXT)))


def build_lock_rows(source: Source) -> DataFrame:
    """Build dimension rows without surrogate keys, plus the raw ``zipcode`` for weather joins."""
    locks = locks_at_stations(
        source,
        "zipcode",
        clean_name(format_street_address("street", "number")).alias("station_address"),
        clean_zipcode("zipcode").alias("station_zipcode"),
        clean_name("district").alias("station_district"),
        default_if_empty("gpscoord", UNKNOWN_POINT).alias("station_coordinates"),
        clean_name("type").alias("station_type"),
    )
    locks = locks.withColumnRenamed("stationlocknr", "station_lock_nr").drop(
        "stationid"
    )
    no_lock_row = literal_frame(
        source.spark, dict.fromkeys(NO_LOCK, "string"), [NO_LOCK.values()]
    )
    return locks.unionByName(no_lock_row, allowMissingColumns=True)


def load_locks(dim_locks: Table, source: Source) -> None:
    """Append new locks. Existing rows are never updated, even if their station changes."""
    new_locks = filter_new_keys(build_lock_rows(source), dim_locks.read(), "lockid")
    keyed_locks = with_surrogate_keys(
        new_locks, "lock_sk", "lockid", after=dim_locks.highest("lock_sk")
    )
    dim_locks.append(keyed_locks.withColumn("load_run", lit(dim_locks.appends() + 1)))
