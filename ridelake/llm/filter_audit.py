"""Measure how document filters overlap and how their order affects what each one removes.

Each document gets a bitmask of the filters it fails. Document counts per corpus part and bitmask
are enough to compute the metrics for every filter order, so each text is read only once.

The last filter deduplicates texts, keeping the smallest id, which requires state across
micro-batches. Keyed state stores each text's canonical rows: those with the smallest id so far.
When a smaller id arrives, their counts are retracted and re-added with the duplicate bit set.
"""

import json
import math
import string
from collections.abc import Callable, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from ridelake.llm.corpus import ensure_parquet_source, sanitise_text, split_words
from ridelake.operators.joins import lookup
from ridelake.operators.keys import union_all, union_with_labels
from ridelake.session import materialize, coalesce_small_output, work_folder
from ridelake.sources.buckets import BucketPruner
from ridelake.sources.files import stored_bytes, stream_parquet
from ridelake.sources.tables import Table
from ridelake.streaming.batches import IncrementalAggregate, start_foreach_batch

# A predicate on a document's text and words that is true if the document fails the filter.
Filter = Callable[[Column, Column], Column]

_DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
_COUNT_COLUMNS = ("documents", "good", "toxic")
_COUNTER_SCHEMA = {
    "part": "string",
    "mask": "int",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}
_DEDUP_STATE_SCHEMA = {"digest": "binary", "doc_id": "bigint", **_COUNTER_SCHEMA}
# Split a backlog into roughly this many batches, subject to the minimum batch size.
_TARGET_BATCHES = 4
_MIN_BATCH_BYTES = 64 * 2**20
# The report has one row per step of each permutation, so it grows factorially with this limit.
_MAX_FILTERS = 7


def is_short(text: Column, words: Column) -> Column:
    """Flag documents with fewer than 200 words."""
    return size(words) < 200


def is_repetitive(text: Column, words: Column) -> Column:
    """Flag documents whose distinct word count is less than half their total word count."""
    return 2 * size(array_distinct(words)) < size(words)


def is_shouting(text: Column, words: Column) -> Column:
    """Flag documents in which over 2% of the code points are uppercase A-Z."""
    return 50 * regexp_count(text, lit("[A-Z]")).cast("long") > length(text)


def has_symbols(text: Column, words: Column) -> Column:
    """Flag documents containing symbols typical of leftover markup or advertising."""
    return text.rlike("[#$%&*|]")


TEXT_FILTERS = (is_short, is_repetitive, is_shouting, has_symbols)


class FilterAudit:
    """Audits the ``doc_id``, ``text``, ``source`` rows of the Parquet path ``source``.

    The ``filters`` are lettered from A, and the deduplication filter takes the next letter. Files
    may be added but must not be modified. State, counters and checkpoints are stored in the shared
    directory ``target``; a new instance with the same directory and filters resumes from there.

    Null text is treated as empty, and a null source as the part ``''``. Texts are evaluated without
    truncation and compared by SHA-256 digest. All rows tied on a text's smallest id pass
    deduplication, and identical rows are each counted. A row with a null id is never a duplicate
    and never makes another row one. Other columns are not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        filters: Sequence[Filter] = TEXT_FILTERS,
        fan_in: int = 8,
    ):
        if len(filters) >= _MAX_FILTERS:
            raise ValueError(
                f"At most {_MAX_FILTERS} filters can be audited, with that of copies"
            )
        self.spark = spark
        self.source = source
        self.target = target
        self.filters = filters
        self.holders = Table(
            spark, f"{target}/holders", _DEDUP_STATE_SCHEMA, bucket_by="digest"
        )
        counters = Table(spark, f"{target}/counters", _COUNTER_SCHEMA)
        self.counters = IncrementalAggregate(counters, _sum_counts, fan_in)

    def catch_up(
        self, labels: DataFrame | None = None, **options: object
    ) -> "FilterAudit":
        """Process all available files, then stop. ``options`` are passed to the file source.

        A document counts as good or toxic if, at ingestion time, any row of ``labels`` with its
        ``doc_id`` has ``quality = 1`` or ``toxic = 1`` respectively.
        """
        batch_bytes = max(
            stored_bytes(self.spark, [self.source]) // _TARGET_BATCHES, _MIN_BATCH_BYTES
        )
        options = options or {"maxBytesPerTrigger": batch_bytes}
        new_docs = self._masked(
            stream_parquet(self.spark, self.source, _DOCUMENT_SCHEMA, **options)
        )
        label_flags = None if labels is None else materialize(_aggregate_labels(labels))

        def process_batch(batch_df: DataFrame, batch_label: str) -> None:
            if not self.holders.has(batch_label):
                counts = batch_df.groupBy(*batch_df.columns).agg(
                    count("*").alias("documents")
                )
                self._take_in(materialize(counts), label_flags, batch_label)

        start_foreach_batch(
            new_docs, process_batch, f"{self.target}/progress"
        ).awaitTermination()
        return self

    def report(self) -> DataFrame:
        """Return document counts per ``part``, ``filter_order`` and ``step``, omitting empty parts.

        ``kept`` remain after the step and ``removed`` are dropped by it, of which ``good_lost`` are
        good and ``toxic_lost`` toxic. ``redundant`` fail the step's filter but were dropped
        earlier. ``unique_fails`` fail only this filter, and ``shapley`` is the filter's removal
        count summed over all orders.
        """
        letters = string.ascii_uppercase[: len(self.filters) + 1]
        fails_current = "(cell.mask & own) != 0"
        fails_earlier = "(cell.mask & earlier) != 0"
        is_removed = f"{fails_current} AND NOT {fails_earlier}"
        # Among the filters a document fails, each comes first in the same number of permutations.
        shapley_expr = (
            f"documents * ({math.factorial(len(letters))} DIV bit_count(cell.mask))"
        )
        metrics = {
            "kept": (f"NOT {fails_current} AND NOT {fails_earlier}", "documents"),
            "removed": (is_removed, "documents"),
            "redundant": (f"{fails_current} AND {fails_earlier}", "documents"),
            "unique_fails": ("cell.mask = own", "documents"),
            "good_lost": (is_removed, "good"),
            "toxic_lost": (is_removed, "toxic"),
            "shapley": (fails_current, shapley_expr),
        }
        mask_counts = collect_list(struct("mask", *_COUNT_COLUMNS)).alias("cells")
        steps = (
            self.counters.read()
            .groupBy("part")
            .agg(mask_counts)
            .select("*", _explode_filter_steps(letters))
        )
        metric_exprs = (
            f"aggregate(cells, 0L, (total, cell) -> total + IF({condition}, cell.{value_expr}, 0)) AS {name}"
            for name, (condition, value_expr) in metrics.items()
        )
        return steps.selectExpr("part", "filter_order", "step", *metric_exprs)

    def _masked(self, docs: DataFrame) -> DataFrame:
        """Project each document to its id, part, digest and bitmask of failed filters."""
        texts = docs.withColumn("text", sanitise_text()).withColumn(
            "words", split_words(col("text"))
        )
        failures = (predicate(col("text"), col("words")) for predicate in self.filters)
        bits = (
            when(failed, 2**index).otherwise(0) for index, failed in enumerate(failures)
        )
        return texts.select(
            "doc_id",
            coalesce("source", lit("")).alias("part"),
            unhex(sha2("text", 256)).alias("digest"),
            sum(bits, lit(0)).alias("mask"),
        )

    def _take_in(
        self, new_docs: DataFrame, label_flags: DataFrame | None, batch_label: str
    ) -> None:
        """Update the counters before the state, so a replayed batch sees the same initial state."""
        self.holders.compact(fan_in=self.counters.fan_in, keep=_get_canonical_records)
        state = self.holders.read(BucketPruner(new_docs, "digest"))
        duplicate_texts = materialize(_find_duplicate_texts(new_docs, state))
        joined = lookup(new_docs, duplicate_texts, "digest", row_id="doc_id")
        flagged = materialize(
            _with_label_counts(joined, label_flags, new_docs).selectExpr(
                *_DEDUP_STATE_SCHEMA,
                "coalesce(doc_id > least(held_id, arrived_id), false) AS is_copy",
            )
        )
        superseded_keys = duplicate_texts.filter("arrived_id < held_id").selectExpr(
            "digest", "held_id AS doc_id"
        )
        superseded = lookup(
            state, superseded_keys, ["digest", "doc_id"], "left_semi", row_id="part"
        )
        duplicates = flagged.filter("is_copy").drop("is_copy").unionByName(superseded)
        new_canonical = flagged.filter("NOT is_copy").drop("is_copy")
        changes = [
            new_canonical,
            superseded.withColumns({column: -col(column) for column in _COUNT_COLUMNS}),
            duplicates.withColumn("mask", col("mask") + 2 ** len(self.filters)),
        ]
        self.counters.upsert(union_all(changes), batch_label)
        self.holders.append(new_canonical, batch_label)


def audit_filters(
    docs: DataFrame,
    labels: DataFrame | None = None,
    filters: Sequence[Filter] = TEXT_FILTERS,
) -> DataFrame:
    """Stream an entire DataFrame through a new :class:`FilterAudit` and return its report."""
    spark = docs.sparkSession
    source = ensure_parquet_source(docs, _DOCUMENT_SCHEMA)
    audit = FilterAudit(spark, source, work_folder(spark, "filter-audit"), filters)
    return audit.catch_up(labels).report()


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    flag_exprs = [
        "max(IF(quality = 1, 1, 0)) AS is_good",
        "max(IF(toxic = 1, 1, 0)) AS is_toxic",
    ]
    return labels.groupBy("doc_id").agg(*map(expr, flag_exprs))


def _with_label_counts(
    docs: DataFrame, label_flags: DataFrame | None, origin: DataFrame
) -> DataFrame:
    if label_flags is None:
        return docs.selectExpr("*", "0L AS good", "0L AS toxic")
    return lookup(
        docs, label_flags, "doc_id", row_id="digest", origin=origin
    ).selectExpr(
        "*",
        "documents * nvl(is_good, 0) AS good",
        "documents * nvl(is_toxic, 0) AS toxic",
    )


def _find_duplicate_texts(new_docs: DataFrame, state: DataFrame) -> DataFrame:
    """Find incoming digests with multiple ids, and their smallest id in state and in the batch."""
    ids = union_with_labels("side", held=state, arrived=new_docs)
    id_bounds = ids.groupBy("digest").agg(
        expr("min(doc_id) FILTER (WHERE side = 'held') AS held_id"),
        expr("min(doc_id) FILTER (WHERE side = 'arrived') AS arrived_id"),
        expr("max(doc_id) AS last_id"),
    )
    return id_bounds.filter(
        "arrived_id IS NOT NULL AND least(held_id, arrived_id) < last_id"
    )


def _get_canonical_records(holders: DataFrame) -> DataFrame:
    min_ids = holders.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return holders.join(min_ids, ["digest", "doc_id"], "left_semi")


def _sum_counts(changes: DataFrame) -> DataFrame:
    sums = (F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    return coalesce_small_output(changes.groupBy("part", "mask").agg(*sums))


def _explode_filter_steps(letters: str) -> Column:
    """Generate one row per step of each filter permutation.

    ``own`` is the bit of the step's filter, and ``earlier`` is the bitmask of the preceding ones.
    """
    bits = {letter: 2**index for index, letter in enumerate(letters)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": index + 1,
            "own": bits[letter],
            "earlier": sum(map(bits.get, order[:index])),
        }
        for order in permutations(letters)
        for index, letter in enumerate(order)
    ]
    schema = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    return inline(from_json(lit(json.dumps(steps)), schema))
