"""Import JSON array files into a stored collection of ride documents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from ridelake.documents.nesting import DOCUMENT_SCHEMA
from ridelake.functions.parsing import evaluate_once, parse_json
from ridelake.functions.times import date_of, parse_time
from ridelake.operators.joins import filter_new_keys
from ridelake.operators.sizing import repartition_for_parallelism
from ridelake.session import materialize
from ridelake.sources.buckets import BucketPruner, parquet_writer
from ridelake.sources.schemas import FILE_SCHEMA, Schema, to_ddl
from ridelake.sources.stored_keys import KeyIndex
from ridelake.sources.tables import TableWithQuarantine, clustered

STORED_DOCUMENT_SCHEMA = {
    "file_name": "string",
    **DOCUMENT_SCHEMA,
    "starttime": "timestamp_ntz",
}


class Collection(TableWithQuarantine):
    """A document table that quarantines malformed files with their full contents.

    Each document is stored with its start date so that date filters can skip files.
    Imported file names are indexed separately so that imports avoid a full table scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            {**STORED_DOCUMENT_SCHEMA, "start_day": "date"},
            kept=FILE_SCHEMA,
        )
        self.file_names = KeyIndex(self, "file_name", f"{self.path}/file_names")

    def read(self) -> DataFrame:
        """Read all documents."""
        return super().read().drop("start_day")

    def on_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the documents that start between two dates, inclusive."""
        in_date_range = col("start_day").between(start_date, end_date)
        return super().read().filter(in_date_range).drop("start_day")

    def replace_ranges(
        self, documents: DataFrame, gap_documents: DataFrame, label: str = ""
    ) -> None:
        """Overwrite the collection. Each ``file_name`` in ``documents`` must be a start time range.

        Each range is written to its own sorted file without a shuffle. Only ``gap_documents``,
        which fall in a gap between those ranges and may be unordered, are repartitioned by range.
        """
        df, partition_cols = self._filed(documents)
        ranged_df = df.withColumn("range", xxhash64("file_name"))
        if not (
            materialized_df := materialize(self._filed(gap_documents)[0])
        ).isEmpty():
            gap_df = materialized_df.repartitionByRange("starttime", "rideid")
            ranged_df = ranged_df.unionByName(gap_df.withColumn("range", lit(0)))
        sorted_df = ranged_df.drop(*partition_cols).sortWithinPartitions(
            "range", "starttime", "rideid"
        )
        self.save(parquet_writer(sorted_df).partitionBy("range"), "replace", label)

    def _rows_in(
        self, folders: Sequence[str], pruner: BucketPruner | None = None
    ) -> DataFrame:
        return self._section(folders, "{rejected=false,range=*}/", self.schema, pruner)

    def _filed(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        return super()._filed(df.withColumn("start_day", date_of("starttime")))


def parse_timestamp_fields(documents: DataFrame, *fields: str) -> DataFrame:
    """Parse the given fields as timestamps if they are strings. Invalid values become null."""
    string_cols = [
        name for name, dtype in documents.dtypes if name in fields and dtype == "string"
    ]
    return documents.withColumns({name: parse_time(col(name)) for name in string_cols})


def parse_files(files: DataFrame, schema: Schema = DOCUMENT_SCHEMA) -> DataFrame:
    """Parse files into one row per document, with its array ``position`` and a parsed start time.

    A file that is not a single well-formed JSON array of objects yields one row with a ``reason``
    and the raw ``body`` instead. A narrower ``schema`` makes parsing faster.
    """
    json_array = parse_json("body", f"array<struct<{to_ddl(schema)}>>")
    parsed_df = repartition_for_parallelism(files, "file_name").withColumn(
        "elements", evaluate_once(json_array)
    )
    is_valid = "forall(elements, element -> element IS NOT NULL)"
    validated_df = parsed_df.selectExpr(
        "file_name",
        f"IF({is_valid}, elements, NULL) AS elements",
        f"IF({is_valid}, NULL, 'broken') AS reason",
        f"IF({is_valid}, NULL, body) AS body",
    )
    exploded_df = validated_df.selectExpr(
        "* EXCEPT (elements)", "posexplode_outer(elements) AS (position, doc)"
    )
    exploded_df = exploded_df.filter("position IS NOT NULL OR reason IS NOT NULL")
    return parse_timestamp_fields(
        exploded_df.selectExpr("* EXCEPT (doc)", "doc.*"), "starttime"
    )


def read_documents(files: DataFrame, schema: Schema = DOCUMENT_SCHEMA) -> DataFrame:
    """Return the documents from valid files without storing them."""
    return parse_files(files, schema).filter("reason IS NULL").select(*schema)


def import_files(
    collection: Collection, files: DataFrame, in_ranges: bool = False
) -> None:
    """Append the documents from files not yet imported, without deduplicating documents.

    ``in_ranges`` clusters them by start time to speed up later searches.
    """
    imported_files = collection.file_names.up_to_date(BucketPruner(files, "file_name"))
    documents = parse_files(filter_new_keys(files, imported_files, "file_name"))
    documents = filter_new_keys(documents, collection.rejects(), "file_name", "reason")
    if in_ranges:
        # Computing range bounds takes an extra pass, so materialize to avoid parsing JSON twice.
        documents = clustered(materialize(documents), "starttime", "file_name")
    collection.append(documents)
