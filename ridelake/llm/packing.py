"""Pack tokenised documents into training sequences using Sum-of-Squares bin packing.

Let N(g) be the number of open sequences with g tokens of free space. Each chunk is placed so as to
minimise the sum of N(g)^2 (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006).
This keeps gaps of every size available, so later chunks can fill them exactly. Chunks are
hash-partitioned into fixed-size groups, and each group is packed independently, longest first.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from ridelake.llm.corpus import limit_arrow_batch_size, sanitise_text, pack_rows
from ridelake.llm.tokens import build_text_encoder

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CHUNK_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``
    (little-endian uint32).

    ``EOS_TOKEN_ID`` is appended to every document, so null or empty text yields one token. Only
    documents longer than ``capacity`` are split, and every chunk after the first is full. Rows with
    a null or duplicate id are also processed. Other columns are ignored, and empty input produces
    no chunks.
    """
    encode = build_text_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                ids = np.append(encode(text), EOS_TOKEN_ID).astype("<u4")
                chunk_ends = range(
                    (len(ids) - 1) % capacity + 1, len(ids) + 1, capacity
                )
                for chunk_idx, end in enumerate(chunk_ends):
                    start = max(end - capacity, 0)
                    chunks.append(
                        (
                            doc_id,
                            chunk_idx,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(chunks, _CHUNK_ARROW_TYPE))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", sanitise_text().alias("text")).mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )


def assign_chunks_to_sequences(
    chunks: DataFrame,
    num_docs: int,
    capacity: int = SEQUENCE_LENGTH,
    group_documents: int = 8192,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, preserving other columns.

    ``num_docs`` is the approximate number of chunked documents. It determines the number of groups,
    so that each task holds the chunks of about ``group_documents`` documents regardless of corpus
    size or duplicate rows and ids. The result is deterministic.
    """
    chunks = chunks.drop("sequence_id", "offset")
    num_groups = max(math.ceil(num_docs / group_documents), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        row_indices = np.repeat(np.arange(len(group)), group["copies"].to_numpy())
        table = pa.Table.from_struct_array(group["packed"]).take(row_indices)
        sequence_ids, offsets = pack_sum_of_squares(
            table["length"].to_pylist(), capacity
        )
        sequence_ids += group["group"][0].as_py() << 32
        return table.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = chunks.selectExpr(
        "*", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    ).schema
    return (
        _assign_groups(chunks, num_groups)
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build training sequences: ``sequence_id``, token ``ids`` and chunk metadata in ``pieces``."""
    assigned = assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer_path, capacity), docs.count(), capacity
    )
    chunk = struct("offset", struct("doc_id", "start", "length").alias("piece"), "ids")
    grouped = assigned.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("parts.piece").alias("pieces")
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in order and return their sequence ids and offsets. Ties use the smallest gap."""
    # Full sequences (gap 0) and new ones (gap == capacity) are excluded from the sum of squares.
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for idx, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {capacity}"
            )
        gaps = np.append(np.flatnonzero(gap_counts[length:]) + length, capacity)
        old_gap_delta = np.where(gaps < capacity, 1 - 2 * gap_counts[gaps], 0)
        new_gap_delta = np.where(gaps > length, 1 + 2 * gap_counts[gaps - length], 0)
        gap = int(gaps[np.argmin(old_gap_delta + new_gap_delta)])
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        sequence_ids[idx], offsets[idx] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _assign_groups(chunks: DataFrame, num_groups: int) -> DataFrame:
    """Hash each distinct chunk to a starting ``group`` and spread its ``copies`` round-robin."""
    chunk_counts = pack_rows(chunks).groupBy("packed").count()
    salt_expr = f"explode(sequence(0, least(count, {num_groups}) - 1)) AS turn"
    return chunk_counts.selectExpr(
        "*", "xxhash64(packed) AS draw", salt_expr
    ).selectExpr(
        "packed",
        "packed.length",
        "draw",
        f"(pmod(draw, {num_groups}) + turn) % {num_groups} AS group",
        f"(count - turn - 1) div {num_groups} + 1 AS copies",
    )
