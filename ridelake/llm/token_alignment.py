"""Align the tokens of two tokenizers, A and B, for cross-tokenizer distillation.

Token boundaries shared by both tokenizers split the two id sequences into groups that decode to the
same bytes. Within a group, an A token and a B token are linked if their byte spans overlap.
Counting links over a corpus gives the A id that each B id most often maps to.

An alignment is encoded as one step per link: ``=`` advances both sequences and starts a new group,
``a`` advances only A, and ``b`` only B. For example, ``=a=`` is two A tokens aligned to one B
token, followed by a one-to-one group.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    octet_length,
    shiftright,
)

from ridelake.llm.byte_bpe import TOKEN_ID_DTYPE
from ridelake.llm.corpus import apply_arrow_udf, limit_arrow_batch_size, sanitise_text
from ridelake.llm.vocabularies import Vocabulary, WordBatch
from ridelake.operators.joins import SkewAwareJoiner
from ridelake.session import materialize

_BOTH, _ONLY_A, _ONLY_B = b"=ab"
_ALIGNMENT_FIELDS = {"a_ids": pa.binary(), "b_ids": pa.binary(), "steps": pa.string()}
# An id pair is packed into one integer, with the A id shifted left by this many bits.
_ID_BITS = 32
# Tokenize this much text per batch so that most words in a batch are duplicates.
_BATCH_BYTES = 8 * 2**20


class Alignment(NamedTuple):
    """A text's token ids from both tokenizers, and the steps that encode their links."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    steps: np.ndarray

    def linked_pairs(self) -> np.ndarray:
        """Return the packed id pair of each link."""
        a_ids = self.a_ids[np.cumsum(self.steps != _ONLY_B) - 1]
        b_ids = self.b_ids[np.cumsum(self.steps != _ONLY_A) - 1]
        return a_ids.astype(np.int64) << _ID_BITS | b_ids


_EMPTY_ALIGNMENT = Alignment(
    np.empty(0, TOKEN_ID_DTYPE), np.empty(0, TOKEN_ID_DTYPE), np.empty(0, np.uint8)
)


def align_tokens(
    docs: DataFrame, a_vocab: Vocabulary, b_vocab: Vocabulary
) -> DataFrame:
    """Align each row's full text, returning ``doc_id``, packed ``a_ids``/``b_ids`` and ``steps``.

    Both tokenizers encode the text with a leading space and no special tokens. The alignment is
    empty if the text is null or empty, or if either tokenization does not round-trip to the input
    bytes. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            field_values = zip(
                *_align(WordBatch(batch["text"].to_pylist()), a_vocab, b_vocab)
            )
            columns = (
                pa.array(map(np.ndarray.tobytes, values), arrow_type)
                for values, arrow_type in zip(field_values, _ALIGNMENT_FIELDS.values())
            )
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", *_ALIGNMENT_FIELDS]
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    return texts.mapInArrow(
        align_partition, "doc_id long, a_ids binary, b_ids binary, steps string"
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the ``links`` count and ``is_best`` flag for each linked ``a_id`` and ``b_id``.

    ``is_best`` marks the most frequent pair for each B id, including ties. Duplicate rows are
    counted each time. Counts are pre-aggregated before the shuffle, and the result size is bounded
    by the vocabulary sizes.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, link_counts = np.unique(
                _concat_alignments(*batch.columns).linked_pairs(), return_counts=True
            )
            yield pa.record_batch({"pair": pairs, "links": link_counts})

    partial_counts = aligned.select(*_ALIGNMENT_FIELDS).mapInArrow(
        count_pairs, "pair long, links long"
    )
    totals = partial_counts.groupBy(*_unpack_id_pair(col("pair"))).agg(
        F.sum("links").alias("links")
    )
    return totals.selectExpr(
        "*", "links = max(links) OVER (PARTITION BY b_id) AS is_best"
    )


def score_links(
    aligned: DataFrame, counts: DataFrame, max_broadcast_pairs: int = 2**22
) -> DataFrame:
    """Add ``n_best`` and ``count_sum``, the sums of ``is_best`` and ``links`` over a row's links.

    ``counts`` is the output of :func:`count_links` on this or another dataset; pairs missing from
    it score zero. It is broadcast if it has at most ``max_broadcast_pairs`` pairs (24 bytes each).
    Otherwise it is joined to each row's distinct pairs, which gives the same result.
    """
    counts = materialize(counts)
    if counts.count() <= max_broadcast_pairs:
        scored = aligned.select("*", _score_with_broadcast(counts).alias("_scores"))
        return scored.select(*aligned.columns, "_scores.*")
    return _score_with_join(aligned, counts)


def alignment_sizes() -> list[Column]:
    """Return the ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` columns for aligned rows."""
    n_a, n_b = (
        octet_length(ids) / TOKEN_ID_DTYPE.itemsize for ids in ("a_ids", "b_ids")
    )
    n_links = octet_length("steps")
    # A group with n tokens has n - 1 links.
    sizes = {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_a + n_b - n_links,
        "n_links": n_links,
    }
    return [size.cast("long").alias(name) for name, size in sizes.items()]


def format_groups(a_vocab: Vocabulary, b_vocab: Vocabulary) -> Column:
    """Format each row's groups as a string of decimal ids, such as ``a1,a2|b1;a3|b2,b3``."""
    ids = range(max(a_vocab.size, b_vocab.size))
    id_strings = pa.array(
        [f"{sep}{token_id}" for token_id in ids for sep in ",;|"], pa.large_binary()
    )

    def format_alignment(alignment: Alignment) -> bytes:
        a_ids, b_ids, steps = alignment
        a_starts_group = steps[steps != _ONLY_B] == _BOTH
        b_starts_group = steps[steps != _ONLY_A] == _BOTH
        # Offset each A token by the number of B tokens in the preceding groups.
        a_positions = (
            np.arange(len(a_ids))
            + np.flatnonzero(b_starts_group)[np.cumsum(a_starts_group) - 1]
        )
        string_indices = np.full(len(a_ids) + len(b_ids), -1)
        string_indices[a_positions] = 3 * a_ids + a_starts_group
        string_indices[string_indices < 0] = 3 * b_ids + 2 * b_starts_group
        tokens = id_strings.take(string_indices)
        return tokens.buffers()[2][1 : tokens.total_values_length].to_pybytes()

    def format_batch(*columns: pa.Array) -> pa.Array:
        texts = [
            format_alignment(row) if len(row.steps) else b"" for row in _rows(*columns)
        ]
        return pa.array(texts, pa.string())

    return apply_arrow_udf(format_batch, "string", *_ALIGNMENT_FIELDS)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer.clear()
    if buffer:
        yield pa.concat_batches(buffer)


def _align(
    batch: WordBatch, a_vocab: Vocabulary, b_vocab: Vocabulary
) -> Iterator[Alignment]:
    for prefixed_text, a_ids, b_ids in zip(
        batch.texts, a_vocab.ids_of(batch), b_vocab.ids_of(batch)
    ):
        (a_bytes, a_offsets), (b_bytes, b_offsets) = a_vocab.spell(
            a_ids
        ), b_vocab.spell(b_ids)
        if a_bytes == b_bytes == prefixed_text != b" ":
            yield Alignment(
                a_ids,
                b_ids,
                _compute_link_steps(
                    a_offsets, b_offsets, *_find_group_boundaries(a_offsets, b_offsets)
                ),
            )
        else:
            yield _EMPTY_ALIGNMENT


def _find_group_boundaries(
    a_offsets: np.ndarray, b_offsets: np.ndarray
) -> list[np.ndarray]:
    """Return the group boundaries for A and B as token indices, from 0 to the token count."""
    a_index, b_index = (
        dict(zip(offsets.tolist(), range(len(offsets))))
        for offsets in (a_offsets, b_offsets)
    )
    common = sorted(a_index.keys() & b_index.keys())
    return [
        np.fromiter(map(index.get, common), int, len(common))
        for index in (a_index, b_index)
    ]


def _compute_link_steps(
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
    a_boundaries: np.ndarray,
    b_boundaries: np.ndarray,
) -> np.ndarray:
    """Compute the link steps for all groups in one vectorized pass.

    Each group starts with the link between its first A and B tokens. Every token boundary inside
    the group belongs to only one tokenizer and starts another link.
    """
    step_by_offset = np.zeros(a_offsets[-1], np.uint8)
    step_by_offset[a_offsets[a_boundaries[:-1]]] = _BOTH
    step_by_offset[np.delete(a_offsets, a_boundaries)] = _ONLY_A
    step_by_offset[np.delete(b_offsets, b_boundaries)] = _ONLY_B
    return step_by_offset[step_by_offset > 0]


def _unpack_alignment(a_ids: bytes, b_ids: bytes, steps: str) -> Alignment:
    ids = (np.frombuffer(packed, TOKEN_ID_DTYPE) for packed in (a_ids, b_ids))
    return Alignment(*ids, np.frombuffer(steps.encode(), np.uint8))


def _rows(*columns: pa.Array) -> Iterator[Alignment]:
    return map(_unpack_alignment, *(column.to_pylist() for column in columns))


def _concat_alignments(*columns: pa.Array) -> Alignment:
    """Concatenate a batch of alignments into a single alignment."""
    a_ids, b_ids, steps = (column.to_pylist() for column in columns)
    return _unpack_alignment(b"".join(a_ids), b"".join(b_ids), "".join(steps))


def _unpack_id_pair(pair: Column) -> list[Column]:
    ids = {"a_id": shiftright(pair, _ID_BITS), "b_id": pair.bitwiseAND(2**_ID_BITS - 1)}
    return [value.cast("int").alias(name) for name, value in ids.items()]


def _score_with_broadcast(counts: DataFrame) -> Column:
    pair_sql = f"shiftleft(bigint(a_id), {_ID_BITS}) | b_id"
    table = counts.selectExpr(pair_sql, "bigint(is_best)", "links").toArrow()
    pairs, *values = (column.to_numpy() for column in table.columns)
    # Unknown pairs resolve to index -1, so append a zero as their score.
    padded = [np.append(column, 0) for column in values]
    broadcast_scores = counts.sparkSession.sparkContext.broadcast(
        (pd.Index(pairs), padded)
    )

    def score_batch(a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> pa.Array:
        pair_index, scores = broadcast_scores.value
        positions = pair_index.get_indexer(
            _concat_alignments(a_ids, b_ids, steps).linked_pairs()
        )
        row_offsets = np.cumsum([0, *map(len, steps.to_pylist())])
        sums = [
            np.diff(np.append(0, np.cumsum(score[positions]))[row_offsets])
            for score in scores
        ]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return apply_arrow_udf(
        score_batch, "n_best long, count_sum long", *_ALIGNMENT_FIELDS
    )


def _score_with_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    def count_pairs_per_row(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row_ids, *columns in (batch.columns for batch in batches):
            for row_id, alignment in zip(row_ids.to_pylist(), _rows(*columns)):
                pairs, occurrences = np.unique(
                    alignment.linked_pairs(), return_counts=True
                )
                values = [np.full(len(pairs), row_id), pairs, occurrences]
                yield pa.record_batch(values, ["_row", "pair", "times"])

    # Materialize so that the generated row ids are stable across task retries.
    rows = materialize(aligned.withColumn("_row", monotonically_increasing_id()))
    row_pairs = rows.select("_row", *_ALIGNMENT_FIELDS).mapInArrow(
        count_pairs_per_row, "_row long, pair long, times long"
    )
    unpacked_pairs = row_pairs.select("_row", "times", *_unpack_id_pair(col("pair")))
    scores = (
        SkewAwareJoiner(unpacked_pairs, ["a_id", "b_id"], "_row")
        .salted_join(counts.hint("merge"), "inner")
        .groupBy("_row")
        .agg(
            expr("sum(IF(is_best, times, 0)) n_best"),
            expr("sum(times * links) count_sum"),
        )
    )
    return (
        rows.join(scores, "_row", "left")
        .fillna(0, ["n_best", "count_sum"])
        .drop("_row")
    )
