"""Warehouse table schemas and storage locations."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import run_in_parallel
from ridelake.sources.schemas import literal_frame
from ridelake.sources.tables import PatchableTable, TableWithQuarantine, Table
from ridelake.warehouse.fact_table import FactTable

# The first column of each star schema table is its primary key.
DIM_DATE_SCHEMA = {
    "date_sk": "bigint",
    "date": "date",
    "day_of_month": "smallint",
    "month": "smallint",
    "year": "smallint",
    "day_of_week": "smallint",
    "day_of_year": "smallint",
    "weekday": "string",
    "month_name": "string",
    "quarter": "smallint",
}
DIM_WEATHER_SCHEMA = {
    "weather_sk": "bigint",
    "weather_type": "string",
    "weather_description": "string",
}
DIM_LOCKS_SCHEMA = {
    "lock_sk": "bigint",
    "lockid": "bigint",
    "station_lock_nr": "int",
    "station_address": "string",
    "station_zipcode": "string",
    "station_district": "string",
    "station_coordinates": "string",
    "station_type": "string",
    "load_run": "int",
}
DIM_CLIENTS_SCHEMA = {
    "client_sk": "bigint",
    "clientid": "bigint",
    "name": "string",
    "email": "string",
    "address": "string",
    "country_code": "string",
    "subscription_type": "string",
    "scd_start": "date",
    "scd_end": "date",
    "scd_version": "int",
    "scd_active": "boolean",
    "last_ride_date": "date",
}

WEATHER_REPORTS_SCHEMA = {
    "file_name": "string",
    "zipcode": "string",
    "hour_start": "timestamp_ntz",
    "sky": "string",
    "temp_k": "double",
    "rain_1h": "double",
    "wind_speed": "double",
    "weather_type": "string",
}
# Parquet data skipping works on integers but not timestamp_ntz, so also store the hour as a bigint.
_STORED_REPORT_SCHEMA = {
    "file_name": "string",
    "hour": "bigint",
    **WEATHER_REPORTS_SCHEMA,
}
_WEATHER_FOLDER_SCHEMA = {
    "folder": "string",
    "files": "bigint",
    "empty_files": "bigint",
}

# Quarantine table schemas for rows rejected during a load.
_REJECTED_FILE_SCHEMA = {"file_name": "string"}
_REJECTED_CLIENT_SCHEMA = {"clientid": "bigint", "subscription_type": "string"}

# An inclusive date range in which a client's rides now map to a different dimension row.
KEY_CHANGES_SCHEMA = {"clientid": "bigint", "first_day": "date", "last_day": "date"}

PRIMARY_KEYS = {
    "dim_date": "date_sk",
    "dim_weather": "weather_sk",
    "dim_locks": "lock_sk",
    "dim_clients": "client_sk",
    "fact_rides": "ride_sk",
}
# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "date_sk": "dim_date",
    "weather_sk": "dim_weather",
    "client_sk": "dim_clients",
    "start_lock_sk": "dim_locks",
    "end_lock_sk": "dim_locks",
}


class StarSchema(NamedTuple):
    """The four dimensions and the fact table used by reports, in that order."""

    dim_date: DataFrame
    dim_weather: DataFrame
    dim_locks: DataFrame
    dim_clients: DataFrame
    fact_rides: DataFrame

    def sql(self, statement: str) -> DataFrame:
        """Register the five tables as temporary views and run a Spark SQL statement."""
        for name, df in self._asdict().items():
            df.createOrReplaceTempView(name)
        return self.fact_rides.sparkSession.sql(statement)


class TableVersions(NamedTuple):
    """Versions of the tables whose new rows can make stored facts stale."""

    weather_reports: int = 0
    shifts: int = 0
    retired: int = 0


class ClientDimension(PatchableTable):
    """SCD Type 2 client dimension that tracks changes affecting stored facts.

    ``shifts`` records the date ranges for which a client's surrogate key has changed. ``retired``
    holds the keys of removed versions, each with the attributes of the version that replaced it.
    Retired keys are never reused.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, DIM_CLIENTS_SCHEMA, _REJECTED_CLIENT_SCHEMA, entity="clientid"
        )
        self.shifts = Table(spark, f"{path}_shifts", KEY_CHANGES_SCHEMA)
        self.retired = Table(spark, f"{path}_retired", DIM_CLIENTS_SCHEMA)

    def change(
        self, new_versions: DataFrame, key_changes: DataFrame, label: str = ""
    ) -> None:
        """Upsert client versions, writing ``key_changes`` first so no restatement misses them."""
        self.shifts.compact(keep=lambda df: df.distinct())
        self.shifts.append(key_changes)
        self.patch(new_versions, label)

    def with_retired(self, since_version: int = 0) -> DataFrame:
        """Return current rows plus one per key added to ``retired`` after ``since_version``."""
        current = self.read()
        if self.retired.version() <= since_version:
            return current
        retired = self.retired.since(since_version).dropDuplicates(["client_sk"])
        return current.unionByName(retired.join(current, "client_sk", "left_anti"))

    def highest(self, column: str) -> int:
        """Return the maximum of a key column across current and retired rows, or 0 if empty."""
        return max(super().highest(column), self.retired.highest(column))


class Warehouse:
    """The star schema tables and weather reports, stored under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.dim_date = Table(spark, f"{path}/dim_date", DIM_DATE_SCHEMA)
        self.dim_weather = Table(spark, f"{path}/dim_weather", DIM_WEATHER_SCHEMA)
        self.dim_locks = Table(spark, f"{path}/dim_locks", DIM_LOCKS_SCHEMA)
        self.dim_clients = ClientDimension(spark, f"{path}/dim_clients")
        self.fact_rides = FactTable(spark, f"{path}/fact_rides")
        self.weather_reports = TableWithQuarantine(
            spark,
            f"{path}/weather_reports",
            _STORED_REPORT_SCHEMA,
            _REJECTED_FILE_SCHEMA,
        )
        self.weather_folders = Table(
            spark, f"{path}/weather_folders", _WEATHER_FOLDER_SCHEMA
        )
        self._settled = Table(
            spark, f"{path}/settled", dict.fromkeys(TableVersions._fields, "bigint")
        )

    def star(self) -> StarSchema:
        """Read the stored star schema. The facts include ``start_month`` for partition pruning.

        Each table's files are listed before those of the tables it references, so concurrent
        writes cannot leave a reader with dangling foreign keys.
        """
        retired_watermark = (
            self.settled().retired if self.dim_clients.retired.exists() else 0
        )
        facts = self.fact_rides.by_month().drop("hour_start", "revision")
        non_scd_dims = (
            table.read() for table in (self.dim_date, self.dim_weather, self.dim_locks)
        )
        return StarSchema(
            *non_scd_dims, self.dim_clients.with_retired(retired_watermark), facts
        )

    def versions(self) -> TableVersions:
        """Return the current versions of the tables that can make stored facts stale."""
        tables = (
            self.weather_reports,
            self.dim_clients.shifts,
            self.dim_clients.retired,
        )
        return TableVersions(*(table.version() for table in tables))

    def settled(self) -> TableVersions:
        """Return the table versions that all stored facts are known to be consistent with."""
        return TableVersions(*self._settled.read().first() or ())

    def settle(self, versions: TableVersions) -> None:
        """Record that all stored facts are consistent with the given table versions."""
        self._settled.replace(
            literal_frame(self.spark, self._settled.schema, [versions])
        )

    def stream_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint directory. A reset changes it, so the stream starts over."""
        return f"{self.path}/streams/{stream_name}-{self.fact_rides.generation()}"

    def reset(self) -> None:
        """Truncate all tables, clearing the facts before the dimensions they reference."""
        self.fact_rides.clear()
        self.weather_folders.clear()
        remaining_tables = [
            self.dim_date,
            self.dim_weather,
            self.dim_locks,
            self.weather_reports,
        ]
        remaining_tables += [
            self.dim_clients,
            self.dim_clients.shifts,
            self.dim_clients.retired,
        ]
        run_in_parallel(self.spark, *(table.clear for table in remaining_tables))
