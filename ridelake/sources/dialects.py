"""DDL and DML generation for PostgreSQL and Apache Derby.

The builders are pure functions that return SQL strings, so statements can be printed, reviewed and
tested without a connection. Table names are unquoted; column names are quoted.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from ridelake.sources.schemas import Schema

_SQL_TYPES = {"timestamp_ntz": "TIMESTAMP", "double": "DOUBLE PRECISION"}


@dataclass(frozen=True)
class TableDefinition:
    """A table's primary ``key``, constraints and indexes.

    ``references`` maps foreign key columns to their target tables. These columns are NOT NULL even
    if not listed in ``required``. String columns are unbounded unless listed in ``lengths``.
    """

    name: str
    key: str
    references: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = ()
    indexes: Sequence[str] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Dialect:
    """A database's unbounded text type, rename syntax and support for comparing unbounded text."""

    long_text: str
    renaming: str
    compares_long_text: bool

    def create_table(
        self, table: str, schema: Schema, lengths: Mapping[str, int]
    ) -> str:
        """Build a CREATE TABLE statement without constraints."""
        type_map = {**_SQL_TYPES, "string": self.long_text}
        column_types = {
            name: type_map.get(dtype, dtype.upper()) for name, dtype in schema.items()
        }
        column_types |= {name: f"VARCHAR({length})" for name, length in lengths.items()}
        columns = ",\n".join(
            f'    "{name}" {dtype}' for name, dtype in column_types.items()
        )
        return f"CREATE TABLE {table} (\n{columns}\n)"

    def add_constraints(self, definition: TableDefinition, schema: Schema) -> list[str]:
        """Build statements that add NOT NULL and key constraints, and any supported indexes."""
        required = dict.fromkeys(
            [definition.key, *definition.references, *definition.required]
        )
        clauses = [f'ALTER COLUMN "{column}" SET NOT NULL' for column in required]
        clauses.append(f'ADD PRIMARY KEY ("{definition.key}")')
        for column, target in definition.references.items():
            clauses.append(f'ADD FOREIGN KEY ("{column}") REFERENCES {target}')
        return [f"ALTER TABLE {definition.name} {clause}" for clause in clauses] + [
            f'CREATE INDEX {definition.name}_by_{column} ON {definition.name} ("{column}")'
            for column in definition.indexes
            if column in definition.lengths or self.compares([schema[column]])
        ]

    def rename_table(self, table: str, new_name: str) -> str:
        """Build a statement that renames a table."""
        return self.renaming.format(table, new_name)

    def insert(
        self, table: str, staging_table: str, schema: Schema, values: Mapping[str, str]
    ) -> str:
        """Build an INSERT from a staging table. ``values`` maps target columns to SQL expressions.

        A task retried after committing leaves duplicates in the staging table. These are removed
        if the database can compare the rows; otherwise the load fails with a primary key violation.
        """
        quantifier = "DISTINCT" if self.compares(schema.values()) else "ALL"
        return (
            f"INSERT INTO {table} ({_listed(values)}) "
            f"SELECT {quantifier} {', '.join(values.values())} FROM {staging_table}"
        )

    def update(self, table: str, staging_table: str, schema: Schema, key: str) -> str:
        """Build a MERGE that updates the non-key columns of matching rows from a staging table."""
        assignments = ", ".join(
            f'"{name}" = s."{name}"' for name in schema if name != key
        )
        # Derby's MERGE source must be a table, so duplicates from task retries fail its update.
        source = (
            f"(SELECT DISTINCT * FROM {staging_table})"
            if self.compares_long_text
            else staging_table
        )
        return (
            f'MERGE INTO {table} t USING {source} s ON t."{key}" = s."{key}" '
            f"WHEN MATCHED THEN UPDATE SET {assignments}"
        )

    def delete(self, table: str, staging_table: str, key: str) -> str:
        """Build a DELETE for the rows whose keys appear in a staging table."""
        return f'DELETE FROM {table} WHERE "{key}" IN (SELECT "{key}" FROM {staging_table})'

    def key_after(
        self, table: str, key: str, lower_bound: int | None, step: int
    ) -> str:
        """Build a query that scans the index for the key ``step`` rows after ``lower_bound``."""
        condition = "IS NOT NULL" if lower_bound is None else f"> {lower_bound}"
        return (
            f'SELECT "{key}" FROM {table} WHERE "{key}" {condition} ORDER BY "{key}" '
            f"OFFSET {step - 1} ROWS FETCH FIRST 1 ROW ONLY"
        )

    def compares(self, types: Iterable[str]) -> bool:
        """Return whether the database can compare and index all the given Spark types."""
        return self.compares_long_text or "string" not in types


POSTGRESQL = Dialect("TEXT", "ALTER TABLE {} RENAME TO {}", compares_long_text=True)
DERBY = Dialect("CLOB", "RENAME TABLE {} TO {}", compares_long_text=False)


def _listed(columns: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)
