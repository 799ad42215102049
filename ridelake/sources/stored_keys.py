"""An index for checking which keys a large table contains without a scan, whatever its layout."""

from pyspark.sql import DataFrame

from ridelake.session import materialize
from ridelake.sources.buckets import BucketPruner
from ridelake.sources.tables import Table


class KeyIndex(Table):
    """A hash-bucketed index of the values in a table's ``key`` column, stored at ``path``."""

    def __init__(self, table: Table, key: str, path: str):
        super().__init__(table.spark, path, {key: table.schema[key]}, bucket_by=key)
        self.table = table

    def up_to_date(self, pruner: BucketPruner | None = None) -> DataFrame:
        """Refresh the index and return the table's current keys, optionally pruned by bucket.

        Keys written since the last call are indexed first, so none are missed if a load was
        interrupted or never used the index. The result may contain duplicates. Only the table's
        single writer may call this.
        """
        latest_version = self.table.version()
        versions = (
            range(latest_version, self.table.generation() - 1, -1)
            if self.exists()
            else ()
        )
        indexed_version = next(
            (version for version in versions if self.has(f"to{version}")), 0
        )
        if indexed_version < latest_version:
            new_keys = self.table.since(indexed_version).select(*self.schema).distinct()
            # The materialized size sets the bucket count, and zstd compresses plain ids too well.
            materialized_keys = materialize(new_keys, compression="snappy")
            if indexed_version:
                self.compact(keep=DataFrame.distinct)
                self.append(materialized_keys, f"to{latest_version}")
            else:
                self.replace(materialized_keys, f"to{latest_version}")
        return self.read(pruner)
