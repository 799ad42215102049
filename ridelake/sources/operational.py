"""Storage-independent access to the input tables."""

from collections.abc import Callable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from ridelake.functions.times import date_of, on_days
from ridelake.sources.database import Database
from ridelake.sources.files import literal_pattern, stream_parquet
from ridelake.sources.schemas import INPUT_SCHEMAS, to_ddl

# An inclusive (start, end) date range.
Period = tuple[date, date]
# The extra join key in sources that salt their hot subscriptions to reduce skew.
SALT_COLUMN = "subscription_salt"


class SchemaMismatch(ValueError):
    """Raised when a source table's columns or types differ from its declared schema."""


class Source:
    """Provides input tables by name, as in ``source["rides"]``. Each is opened on first access."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    @classmethod
    def folder(cls, spark: SparkSession, path: str, check: bool = False) -> "Source":
        """Create a source from a folder with one ``<table>.parquet`` file or subfolder per table.

        With ``check``, schemas are read from the files and must match the declared schemas.
        """

        def open_table(name: str) -> DataFrame:
            location = f"{literal_pattern(path)}/{name}.parquet"
            if check:
                return _validate_schema(name, spark.read.parquet(location))
            return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(location)

        return cls(spark, open_table)

    @classmethod
    def database(cls, database: Database) -> "Source":
        """Create a source from a database whose tables must match the declared schemas."""
        return cls(
            database.spark, lambda name: _validate_schema(name, database.read(name))
        )

    def reopened(self) -> "Source":
        """Return a copy of this source that reopens its tables to pick up newly added files."""
        return Source(self.spark, self._open_table)

    def replace(self, **tables: DataFrame) -> "Source":
        """Return a source with the given tables overridden, such as riders as of a later date."""
        return Source(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def during(self, *periods: Period) -> "Source":
        """Return a source with rides filtered to those starting in any of the given periods."""
        in_periods = reduce(or_, (on_days("starttime", *period) for period in periods))
        return self.replace(rides=self["rides"].filter(in_periods))

    def on_dates(self, calendar: DataFrame) -> "Source":
        """Return a source with rides filtered to those starting on a ``date`` in ``calendar``."""
        # There are fewer than four million possible dates, so broadcasting is always safe.
        dates = broadcast(calendar.select("date").distinct())
        join_condition = date_of("starttime") == col("date")
        return self.replace(
            rides=self["rides"].join(dates, join_condition, "left_semi")
        )

    def outermost_rides(self) -> DataFrame:
        """Return a set of rides that includes the earliest and latest by start time."""
        return self["rides"]

    def rides_and_subscriptions(self) -> tuple[DataFrame, DataFrame]:
        """Return both tables in the most efficient layout for ``links.join_subscriptions``."""
        return self["rides"], self["subscriptions"]


def stream_table(
    spark: SparkSession, path: str, name: str, **options: object
) -> DataFrame:
    """Stream ``<table>.parquet`` as its files arrive. ``options`` are passed to the file source."""
    return stream_parquet(
        spark, f"{path}/{name}.parquet", INPUT_SCHEMAS[name], **options
    )


def _validate_schema(name: str, df: DataFrame) -> DataFrame:
    expected = set(INPUT_SCHEMAS[name].items())
    actual = set(df.dtypes)
    if expected != actual:
        raise SchemaMismatch(
            f"{name} lacks {sorted(expected - actual)} and has undeclared {sorted(actual - expected)}"
        )
    return df.select(*INPUT_SCHEMAS[name])
