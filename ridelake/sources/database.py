"""JDBC reads and transactional writes for PostgreSQL and Apache Derby."""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from ridelake.sources.dialects import DERBY, POSTGRESQL, TableDefinition

# Spark config prefixes for the warehouse database and the operational source database.
SETTING_PREFIX = "spark.ridelake.jdbc."
SOURCE_SETTING_PREFIX = "spark.ridelake.source.jdbc."

# Rows per JDBC insert batch.
BATCH_SIZE = 1000
_READ_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


class Database:
    """JDBC client for parallel reads and atomic loads.

    ``connections`` limits the number of connections per table. ``options`` are Spark JDBC options,
    such as ``user`` and ``password``.
    """

    def __init__(
        self, spark: SparkSession, url: str, connections: int = 8, **options: str
    ):
        self.spark = spark
        self.url = url
        self.connections = int(connections)
        self.dialect = DERBY if url.startswith("jdbc:derby:") else POSTGRESQL
        self._options = options

    @classmethod
    def from_settings(
        cls, spark: SparkSession, url: str | None = None, prefix: str = SETTING_PREFIX
    ) -> "Database | None":
        """Build a client from the Spark config under ``prefix``. Return None if no URL is set."""
        settings = {
            name.removeprefix(prefix): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(prefix)
        }
        if url:
            settings["url"] = url
        return cls(spark, **settings) if "url" in settings else None

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and return its result, which should be small."""
        options = _READ_OPTIONS | self._options
        return self.spark.read.load(
            format="jdbc", url=self.url, query=statement, **options
        )

    def read(self, table: str) -> DataFrame:
        """Read a full table, partitioned by :meth:`key_ranges`, and lowercase its column names."""
        df = self._scan(table, self.key_ranges(table))
        return df.toDF(*(name.lower() for name in df.columns))

    def key_ranges(self, table: str) -> list[str]:
        """Return predicates that partition a table evenly on its first column, an integer key.

        The boundaries are quantiles, so gaps and outlier ids do not cause skew. Computing them
        costs a count and one scan of the key's index. Every row matches exactly one predicate,
        including rows inserted later and rows with a null key.
        """
        key_field, bounds = self.schema(table)[0], []
        with self._connection() as connection:
            count = _fetch_scalar(connection, f"SELECT COUNT(*) FROM {table}")
            step = max(math.ceil(count / self.connections), 1)
            while (
                isinstance(key_field.dataType, IntegralType)
                and (len(bounds) + 1) * step < count
            ):
                sql = self.dialect.key_after(
                    table, key_field.name, max(bounds, default=None), step
                )
                if (bound := _fetch_scalar(connection, sql)) is None:
                    break
                bounds.append(bound)
        if not bounds:
            return ["1 = 1"]
        key = f'"{key_field.name}"'
        inner_ranges = [
            f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} <= {bounds[0]} OR {key} IS NULL",
            *inner_ranges,
            f"{key} > {bounds[-1]}",
        ]

    def schema(self, table: str) -> StructType:
        """Return a table's schema, with column names as stored in the database."""
        return self._scan(table).schema

    def has_table(self, table: str) -> bool:
        """Return whether a table with this unquoted name exists in the connection's schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def create(self, definition: TableDefinition, df: DataFrame) -> None:
        """Atomically create and load a table, including its constraints and indexes.

        Constraints are added after the load, which is several times faster than per-row checks.
        """
        schema, dialect = dict(df.dtypes), self.dialect
        with self.staged(definition.name, df, definition.lengths) as staging_table:
            (staged_count,) = self.query(
                f"SELECT COUNT(*) n FROM {staging_table}"
            ).first()
            if staged_count > df.select(definition.key).distinct().count():
                column_exprs = {name: f'"{name}"' for name in schema}
                load_sql = [
                    dialect.create_table(definition.name, schema, definition.lengths)
                ]
                load_sql.append(
                    dialect.insert(definition.name, staging_table, schema, column_exprs)
                )
            else:
                load_sql = [dialect.rename_table(staging_table, definition.name)]
            self.execute(*load_sql, *dialect.add_constraints(definition, schema))

    def insert(self, table: str, df: DataFrame) -> None:
        """Atomically insert rows, which must have unique keys."""
        with self.transaction() as txn:
            txn.insert(table, df)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Collect changes across tables, then apply them in order in one transaction on exit."""
        with ExitStack() as staging_tables:
            txn = Transaction(self, staging_tables)
            yield txn
            self.execute(*txn.statements)

    def execute(self, *statements: str) -> None:
        """Run statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def staged(
        self, table: str, df: DataFrame, lengths: Mapping[str, int] | None = None
    ) -> Iterator[str]:
        """Write ``df`` to a temporary staging table and yield its name.

        Spark tasks commit independently, so staging is needed to apply the rows in one transaction.
        """
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        self.execute(
            self.dialect.create_table(staging_table, dict(df.dtypes), lengths or {})
        )
        try:
            df.write.format("jdbc").mode("append").options(
                url=self.url,
                dbtable=staging_table,
                batchsize=BATCH_SIZE,
                numPartitions=self.connections,
                **self._options,
            ).save()
            yield staging_table
        finally:
            if self.has_table(staging_table):
                self.execute(f"DROP TABLE {staging_table}")

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        options = _READ_OPTIONS | self._options
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._options)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


class Transaction:
    """Stages rows in the database and collects the SQL statements that apply them."""

    def __init__(self, database: Database, staging_tables: ExitStack):
        self.statements: list[str] = []
        self._database = database
        self._staging_tables = staging_tables

    def insert(self, table: str, df: DataFrame, **derived_columns: str) -> None:
        """Insert rows with unique keys. Columns are matched by name; unmatched ones are skipped.

        ``derived_columns`` maps extra columns the table may have to SQL expressions over ``df``.
        """
        exprs = {name: f'"{name}"' for name in df.columns} | derived_columns
        target_columns = self._database.schema(table).names
        values = {
            name: exprs[name.lower()]
            for name in target_columns
            if name.lower() in exprs
        }
        staging_table = self._stage(table, df)
        dialect = self._database.dialect
        self.statements.append(
            dialect.insert(table, staging_table, dict(df.dtypes), values)
        )

    def update(self, table: str, key: str, df: DataFrame) -> None:
        """Update the rows that match on ``key``, setting only the columns present in ``df``."""
        staging_table = self._stage(table, df)
        dialect = self._database.dialect
        self.statements.append(
            dialect.update(table, staging_table, dict(df.dtypes), key)
        )

    def delete(self, table: str, key: str, df: DataFrame) -> None:
        """Delete the rows whose ``key`` appears in ``df``."""
        staging_table = self._stage(table, df.select(key))
        self.statements.append(self._database.dialect.delete(table, staging_table, key))

    def _stage(self, table: str, df: DataFrame) -> str:
        return self._staging_tables.enter_context(self._database.staged(table, df))


def _fetch_scalar(connection: JavaObject, sql: str) -> int | None:
    with closing(connection.createStatement()) as statement:
        result = statement.executeQuery(sql)
        return result.getLong(1) if result.next() else None
