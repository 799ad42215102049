"""Tests for tokenisation, chunking and sequence packing: round trips and sum-of-squares placement."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm import queries
from ridelake.llm.corpus import read_table
from ridelake.llm.packing import (
    chunk_documents,
    pack_sequences,
    assign_chunks_to_sequences,
    pack_sum_of_squares,
)
from ridelake.llm.tokens import default_tokenizer_path, build_text_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows_of


def ids_of(texts, path=None):
    tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, rng, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    parts = [
        *" \n\t\r\x1c\x85\xa0\u180e\u2003\x00é漢٣²\u0301\U0001f6b2.",
        "  ",
        "'s",
        "'LL",
        "word",
    ]
    texts = [
        "".join(rng.choices([*parts, "<|endoftext|>", "12"], k=30)) for _ in range(2000)
    ]
    texts += ["a" * 100_000, " " * 1_100_000 + "x"]
    encode = build_text_encoder(spark, path)
    assert [encode(text).tolist() for text in texts] == ids_of(texts, path)


def test_every_placement_minimises_the_sum_of_squares(rng):
    def compute_placement_cost(gaps, sequence, length):
        gap_counts = Counter(
            gap - length * (i == sequence) for i, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if 0 < gap < 12)

    lengths, gaps = [rng.randint(1, 12) for _ in range(300)], [12]
    for length, sequence, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        costs = [
            compute_placement_cost(gaps, i, length)
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        assert compute_placement_cost(gaps, sequence, length) == min(costs)
        assert offset == 12 - gaps[sequence] <= 12 - length
        gaps[sequence] -= length
        gaps += [12] * (gaps[-1] < 12)


def test_packing_plan_covers_every_token_once_with_low_padding(spark, corpus_dir):
    texts = dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    tokens_by_doc = {
        doc_id: np.array([*tokens, 0], "<u4")
        for doc_id, tokens in zip(texts, ids_of(texts.values()))
    }
    plan = queries.packed_documents(spark, corpus_dir).collect()

    doc_offsets = Counter()
    sequence_lengths = Counter()
    for row in sorted(plan):
        assert row.start == doc_offsets[row.doc_id] and (
            row.piece == 0 or row.length == 2048
        )
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        doc_offsets[row.doc_id] += row.length
    for row in sorted(plan, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) < 1.03 * doc_offsets.total() / 2048
    )


def test_packing_round_trips_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, " a" * 63),
        (8, " a" * 64),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows * 2))
    unpacked = defaultdict(list)
    for _, packed, chunks in pack_sequences(
        docs_df, default_tokenizer_path(), capacity=64
    ).collect():
        token_ids = np.frombuffer(packed, "<u4").tolist()
        assert len(token_ids) == sum(chunk.length for chunk in chunks) <= 64
        for doc_id, start, length in chunks:
            unpacked[doc_id] += enumerate(token_ids[:length], start)
            token_ids = token_ids[length:]
    for (doc_id, _), expected_ids in zip(rows, ids_of(text for _, text in rows)):
        assert sorted(unpacked[doc_id]) == sorted([*enumerate([*expected_ids, 0])] * 2)
    assert (
        pack_sequences(create_documents_df(spark, []), default_tokenizer_path()).count()
        == 0
    )


def test_groups_use_disjoint_sequences_and_assignment_is_deterministic(spark, rng):
    docs_df = create_documents_df(
        spark,
        [(n, " ".join(generate_words(rng, rng.randrange(300)))) for n in range(200)],
    )

    def collect_assignments(df):
        assigned_df = assign_chunks_to_sequences(
            chunk_documents(df, default_tokenizer_path()), 200, group_documents=50
        )
        return rows_of(assigned_df, "sequence_id", "offset", "doc_id")

    result = collect_assignments(docs_df)
    assert result == collect_assignments(docs_df.repartition(3))
    assert (
        len({row[:2] for row in result}) == 200
        and len({row[0] >> 32 for row in result}) == 4
    )


def test_duplicate_rows_and_null_ids_do_not_skew_groups(spark):
    rows = [(1, "again and again")] * 401 + [(None, f"number {n}") for n in range(399)]
    docs_df = create_documents_df(spark, rows)

    def collect_assignments(df):
        assigned_df = assign_chunks_to_sequences(
            chunk_documents(df, default_tokenizer_path()), 800, group_documents=100
        )
        return rows_of(assigned_df, "sequence_id", "offset", "doc_id", "ids")

    result = collect_assignments(docs_df)
    assert result == collect_assignments(docs_df.repartition(3))
    assert Counter(row[2] for row in result) == {1: 401, None: 399}
    assert max(Counter(row[0] >> 32 for row in result).values()) < 125
