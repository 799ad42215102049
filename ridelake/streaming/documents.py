"""Streaming ingestion and deduplication of overlapping ride exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from ridelake.documents.collection import STORED_DOCUMENT_SCHEMA, parse_files
from ridelake.session import cached
from ridelake.sources.schemas import FILE_SCHEMA
from ridelake.sources.tables import Table
from ridelake.streaming.batches import IncrementalAggregate, start_foreach_batch

_DEDUPLICATED_DOCUMENT_SCHEMA = {
    **STORED_DOCUMENT_SCHEMA,
    "position": "int",
    "copies": "bigint",
}


class DeduplicatedDocuments:
    """Documents deduplicated by ride id, with copy counts. Keeps the first by file name and position."""

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self._documents = IncrementalAggregate(
            Table(spark, f"{path}/documents", _DEDUPLICATED_DOCUMENT_SCHEMA),
            _deduplicate_documents,
        )
        self.broken_files = Table(spark, f"{path}/broken_files", FILE_SCHEMA)

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of JSON array files."""

        def process_batch(batch_df: DataFrame, label: str) -> None:
            with cached(parse_files(batch_df)) as parsed_df:
                documents_df = parsed_df.filter("rideid IS NOT NULL").withColumn(
                    "copies", lit(1)
                )
                self._documents.upsert(
                    documents_df.select(*_DEDUPLICATED_DOCUMENT_SCHEMA), label
                )
                self.broken_files.compact()
                self.broken_files.append(parsed_df.filter("reason IS NOT NULL"), label)

        return start_foreach_batch(files_df, process_batch, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Return the deduplicated documents."""
        return self._documents.read().drop("position")


def _deduplicate_documents(documents: DataFrame) -> DataFrame:
    value_columns = [
        name
        for name in _DEDUPLICATED_DOCUMENT_SCHEMA
        if name not in ("rideid", "copies")
    ]
    first_document = min_by(
        struct(*value_columns), struct("file_name", "position")
    ).alias("kept")
    deduplicated_df = documents.groupBy("rideid").agg(
        F.sum("copies").alias("copies"), first_document
    )
    return deduplicated_df.select("rideid", "copies", "kept.*")
