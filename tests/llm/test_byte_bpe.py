"""Tests for byte-level BPE: reference comparison, chunking and lossless round trips."""

import hashlib
import struct
from functools import cache

import pytest
import regex

from ridelake.llm import queries
from ridelake.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    read_ranks,
    split_at_safe_boundaries,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of

# Characters that exercise the branches of the split pattern.
EDGE_CASE_CHARS = [
    *"  \n\t'sStrevmld09.,!a\x1c\x85\xa0\u3000\u0301é漢の。、²\U0001f6b2"
]
EDGE_CASE_CHARS += ["'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def brute_force(ranks):
    @cache
    def encode_pretoken(pretoken):
        parts = [bytes([byte]) for byte in pretoken]
        while pretoken not in ranks:
            pairs = [
                (ranks.get(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
            ]
            _, i = min(
                (pair for pair in pairs if pair[0] is not None), default=(0, None)
            )
            if i is None:
                return [ranks[part] for part in parts]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[pretoken]]

    def encode(text):
        return [
            rank
            for m in regex.findall(SPLIT_PATTERN, text)
            for rank in encode_pretoken(m.encode())
        ]

    return encode


def test_edge_case_rows_match_brute_force_and_round_trip(
    spark, rng, tmp_path, brute_force
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 500)),
        "".join(rng.choices(EDGE_CASE_CHARS, k=3000)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (50, "twice"), (50, "twice")]
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def build_expected_row(doc_id, text):
        token_ids = brute_force(text or "")
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), (text or "").encode()
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result_df = queries.token_round_trips(spark, str(tmp_path))
    assert_same_rows(result_df.collect(), (build_expected_row(*row) for row in rows))
    plan = get_physical_plan(result_df)
    assert "Exchange" not in plan and plan.count("apply(") == 2


def test_splitting_at_every_safe_boundary_preserves_token_ids(
    spark, rng, ranks, brute_force
):
    bpe = ByteBpe(spark, ranks, chunk_chars=1)
    for _ in range(500):
        text = "".join(
            rng.choices(
                [*EDGE_CASE_CHARS, " " * 1023], [50] * len(EDGE_CASE_CHARS) + [1], k=40
            )
        )
        assert bpe.ids_of(text).tolist() == brute_force(text)
    assert max(map(len, split_at_safe_boundaries("漢字かな。" * 10_000, 100))) <= 105


def test_whitespace_run_too_long_for_split_pattern_round_trips(spark, ranks):
    bpe = ByteBpe(spark, ranks)
    text = "a" + " \n" * 700_000 + " b"
    encoded_df = create_documents_df(spark, [(1, text)]).select(
        bpe.encode(packed=True).alias("ids")
    )
    assert encoded_df.select(bpe.decode("ids")).first()[0] == text.encode()


def test_arbitrary_token_ids_decode_to_raw_bytes_or_null(spark, ranks, brute_force):
    bpe = ByteBpe(spark, ranks)
    partial_utf8_ids = [ranks[b"\xf0"], ranks[b"\x9f"]]
    id_arrays_sql = f"array(array{tuple(partial_utf8_ids)}, array(), array(1, NULL), array(-1), array(99999), NULL)"
    decoded_df = spark.sql(f"SELECT explode({id_arrays_sql}) AS ids").select(
        bpe.decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"\xf0\x9f",
        b"",
        None,
        None,
        None,
        None,
    ]
    encoded_df = create_documents_df(spark, [(1, "as an array"), (2, None)]).select(
        bpe.encode()
    )
    assert rows_of(encoded_df) == [((),), (tuple(brute_force("as an array")),)]
    assert rows_of(create_documents_df(spark, []).select(bpe.encode())) == []


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe(spark, {b"a": 0})
