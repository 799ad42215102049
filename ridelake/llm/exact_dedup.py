"""Exact deduplication as a stateful stream over an append-only directory of Parquet files.

One streaming query hashes the texts. A second keeps on-disk state, with no TTL, for the first
document seen per digest: its id and its locator (file path and row index). A later document with
the same digest is a candidate duplicate. Both texts are then fetched by locator and compared in
full, so a hash collision never merges different texts. Only candidates' texts are shuffled.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    current_timestamp,
    expr,
    lit,
    regexp_replace,
    sha2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from ridelake.llm.bloom import bloom_prefilter, bloom_join
from ridelake.llm.corpus import (
    WHITESPACE_PATTERN,
    ensure_parquet_source,
    sanitise_text,
    pack_rows,
)
from ridelake.operators.joins import lookup
from ridelake.session import configured, materialize, coalesce_small_output, work_folder
from ridelake.sources.files import ACCEPT_LATE_FILES, literal_pattern, stream_parquet
from ridelake.sources.tables import Table, scan_parquet
from ridelake.streaming.batches import start_foreach_batch

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Batches are large and infrequent, so executors unload the state store between them.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
_LOCATOR_SCHEMA = "struct<file:string,position:bigint>"
_LOCATOR_EXPR = (
    "named_struct('file', _metadata.file_path, 'position', _metadata.row_index)"
)
_INPUT_SCHEMA = f"doc_id bigint, locator {_LOCATOR_SCHEMA}, digest string"
# On a hash collision, ``variant`` stores the text that differs from the first with that digest.
_LOG_SCHEMA = {
    "doc_id": "bigint",
    "locator": _LOCATOR_SCHEMA,
    "digest": "string",
    "first_seen_id": "bigint",
    "variant": "string",
}


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming."""
    return regexp_replace(
        text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))", " "
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


class ExactDeduplicator:
    """Tracks duplicate texts among the ``doc_id``, ``text`` rows of the Parquet path ``source``.

    Files may be added but must not be modified. State, checkpoints and results are stored in the
    shared directory ``target``; a new instance on the same directory resumes from the checkpoints.

    Null text is treated as empty. Identical rows are ordinary duplicates, so one of them is kept.
    A row with a null id is kept only if none of its duplicates has an id. Other columns are not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source.rstrip("/")
        self.target = target
        self.digest = digest
        self.log = Table(spark, f"{target}/log", _LOG_SCHEMA)

    def catch_up(self, **options: object) -> "ExactDeduplicator":
        """Process all available files, then stop. ``options`` are passed to the file source."""
        self._start_digests(None, options).awaitTermination()
        self._start_state(None).awaitTermination()
        return self

    def start(self, every: str, **options: object) -> list[StreamingQuery]:
        """Start processing new files at a trigger interval such as ``"10 minutes"``."""
        return [self._start_digests(every, options), self._start_state(every)]

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for each document processed so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``,
        ``first_seen_id`` (which never changes) and ``locator``. The smallest id in each duplicate
        group is kept, regardless of arrival order.
        """
        log = self.log.read()
        groups = log.groupBy("digest", "variant").agg(
            expr("min(struct(doc_id IS NULL, doc_id, locator)) AS keeper"),
            count("*").alias("group_size"),
        )
        duplicate_groups = materialize(groups.filter("group_size > 1"))
        joined = lookup(
            log,
            duplicate_groups,
            ["digest", "variant"],
            row_id="locator",
            null_safe=True,
        )
        return joined.selectExpr(
            "doc_id",
            "coalesce(keeper.doc_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(keeper.locator = locator, true) AS kept",
            "digest",
            "first_seen_id",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the source rows with all their columns, excluding the duplicates found so far."""
        duplicates = materialize(self.decisions().filter("NOT kept").select("locator"))
        docs = self.spark.read.parquet(literal_pattern(self.source))
        metadata = docs.metadataColumn("_metadata")
        locator = struct(metadata["file_path"], metadata["row_index"]).cast(
            _LOCATOR_SCHEMA
        )
        packed = pack_rows(docs, locator=locator)
        return bloom_join(packed, duplicates, "locator", how="left_anti").select(
            "packed.*"
        )

    def _start_digests(self, every: str | None, options: dict) -> StreamingQuery:
        new_docs = stream_parquet(
            self.spark, self.source, _DOCUMENT_SCHEMA, **options
        ).select(
            "doc_id",
            expr(_LOCATOR_EXPR).alias("locator"),
            self.digest(normalise_whitespace(sanitise_text())).alias("digest"),
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return new_docs.writeStream.trigger(**trigger).start(
            f"{self.target}/arrivals",
            "parquet",
            checkpointLocation=f"{self.target}/progress",
        )

    def _start_state(self, every: str | None) -> StreamingQuery:
        reader = self.spark.readStream.schema(_INPUT_SCHEMA).options(
            **ACCEPT_LATE_FILES
        )
        new_docs = reader.parquet(literal_pattern(f"{self.target}/arrivals"))
        # In a streaming query this is the batch timestamp, which is stable across replays.
        timestamped = new_docs.withColumn("seen", current_timestamp())
        state = timestamped.groupBy("digest").agg(
            expr("min(struct(seen, doc_id, locator)) AS first")
        )
        state_updates = state.selectExpr(
            "digest", "first.doc_id AS first_seen_id", "first.locator AS first_locator"
        )
        events = new_docs.unionByName(state_updates, allowMissingColumns=True)
        with configured(self.spark, _ROCKSDB_STATE_CONF):
            return start_foreach_batch(
                events, self._record, f"{self.target}/state", every
            )

    def _record(self, batch_df: DataFrame, batch_label: str) -> None:
        """Log a micro-batch, which contains new documents and the state rows for their digests."""
        staging_dir = work_folder(self.spark, "batch")
        batch_df.write.parquet(staging_dir)
        events = self.spark.read.schema(batch_df.schema).parquet(staging_dir)
        new_docs = events.filter("locator IS NOT NULL").select(
            "doc_id", "locator", "digest"
        )
        state = events.filter("locator IS NULL").select(
            "digest", "first_seen_id", "first_locator"
        )
        matched = materialize(lookup(new_docs, state, "digest", row_id="locator"))
        compared = self._compare(matched.filter("locator != first_locator"))
        first_seen = matched.filter("locator = first_locator")
        entries = compared.unionByName(first_seen, allowMissingColumns=True)
        self.log.append(coalesce_small_output(entries), batch_label)

    def _compare(self, candidates: DataFrame) -> DataFrame:
        locators = candidates.selectExpr(
            "explode(array(locator, first_locator)) AS locator"
        )
        texts = materialize(self._fetch(locators))
        candidate_texts = candidates.join(texts.hint("merge"), "locator", "left")
        first_texts = texts.toDF("first_locator", "first_text")
        pairs = lookup(
            candidate_texts,
            first_texts,
            "first_locator",
            row_id="locator",
            origin=candidates,
        )
        variant_expr = """CASE
            WHEN text = first_text THEN NULL
            WHEN text != first_text THEN text
            ELSE raise_error('A source file has changed since it was read') END"""
        return pairs.withColumn("variant", expr(variant_expr))

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalised texts at ``locators``, scanning only the files they reference."""
        files = locators.select("locator.file").distinct().collect()
        paths = [unquote(row.file) for row in files]
        if not paths:
            return locators.withColumn("text", lit(""))
        docs = scan_parquet(self.spark, paths, _DOCUMENT_SCHEMA)
        filtered = bloom_prefilter(
            docs.selectExpr(f"{_LOCATOR_EXPR} AS locator", "text"), locators
        )
        return filtered.select(
            "locator", normalise_whitespace(sanitise_text()).alias("text")
        )


def deduplicate(docs: DataFrame) -> ExactDeduplicator:
    """Deduplicate an entire DataFrame by streaming it with fresh state.

    A direct scan of a Parquet file or directory is streamed in place; any other DataFrame is
    written out first. An empty DataFrame produces no decisions.
    """
    spark = docs.sparkSession
    source = ensure_parquet_source(docs, _DOCUMENT_SCHEMA)
    return ExactDeduplicator(
        spark, source, work_folder(spark, "exact-dedup")
    ).catch_up()
