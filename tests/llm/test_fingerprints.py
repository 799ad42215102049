"""Tests for closed-syncmer fingerprints: reference comparison and similarity after known edits."""

import base64
import struct
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from ridelake.llm.fingerprints import (
    extract_anchors,
    characters_of,
    compare_texts,
    decode_fingerprint,
    aligned_jaccard_similarity,
    find_shared_passages,
)
from ridelake.session import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support import get_physical_plan, rows_of
from tests.tables import create_df


def chain_hashes(hashes):
    """Reproduce Spark's xxhash64 over longs, seeding each hash with the previous result."""
    seed = 42
    for value in hashes:
        seed = xxh64_intdigest(struct.pack("<Q", value), seed)
    return seed


def brute_force_fingerprint(text, k=8):
    words = [word.decode() for word in (text or "").encode().split()]
    tokens = [
        token
        for word in words
        for token in (word if len(word.encode()) > 48 else [word])
    ]
    token_hashes = [xxh64_intdigest(token.encode(), 42) for token in tokens]
    anchors = {}
    for i in range(len(token_hashes) - k + 1):
        # Flipping the top bit orders the hashes as signed integers.
        smer_hashes = [
            chain_hashes(token_hashes[start : start + 2]) ^ 2**63
            for start in range(i, i + k - 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.setdefault(chain_hashes(token_hashes[i : i + k]) % 2**32, i)
    return anchors or {chain_hashes(token_hashes) % 2**32: 0}


def compute_alignment_similarity(left, right):
    offset_counts = Counter(
        left[key] - right[key] for key in left.keys() & right.keys()
    )
    matches = max(
        sum(count for count in offset_counts.values() if count > 1), bool(offset_counts)
    )
    return matches / (len(left) + len(right) - matches)


def unpack_fingerprint(fingerprint):
    width = 8 + int(fingerprint[0])
    hex_digits = base64.b64decode(fingerprint[1:], validate=True).hex()
    entries = [hex_digits[i : i + width] for i in range(0, len(hex_digits) - 1, width)]
    return [(int(entry[:8], 16), int(entry[8:], 16)) for entry in entries]


def compare_text_pairs(spark, pairs, **options):
    pairs_df = create_df(
        spark,
        "id int, text string, other string",
        [(n, *p) for n, p in enumerate(pairs)],
    )
    return compare_texts(
        with_conflicting_columns(pairs_df), "text", ["other"], **options
    )


@pytest.mark.parametrize("k", [5, 8])
def test_anchors_and_similarity_match_brute_force(spark, rng, k):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    ]
    for length in range(80):
        words = generate_words(rng, length)
        pairs.append(
            (" ".join(words), "\n".join(w for w in words * 2 if rng.random() < 0.9))
        )
    unspaced = "".join(rng.choices("漢字かな\U0001f6b2ab", k=200))
    pairs.append((f"some words {unspaced} and more", f"{unspaced[50:]} and more"))
    result_df = compare_text_pairs(spark, pairs, k=k)
    rows = rows_of(result_df, "text", "other", "fingerprint", "near_other")
    for text, other, fingerprint, similarity in rows:
        assert sorted(unpack_fingerprint(fingerprint)) == sorted(
            brute_force_fingerprint(text, k).items()
        )
        assert similarity == pytest.approx(
            compute_alignment_similarity(
                brute_force_fingerprint(text, k), brute_force_fingerprint(other, k)
            )
        )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert compare_text_pairs(spark, []).count() == 0


def test_anchors_are_shift_invariant(spark, rng):
    text_a, text_b, text_c = (" ".join(generate_words(rng, 400)) for _ in range(3))
    pairs = [
        (text_a, text_a),
        (text_a, f"preface {text_a}"),
        (f"{text_a} {text_b}", f"{text_c} {text_a}"),
        (text_a, text_b),
    ]
    similarities = [
        similarity
        for _, similarity in rows_of(
            compare_text_pairs(spark, pairs), "id", "near_other"
        )
    ]
    assert similarities == pytest.approx([1, 1, 1 / 3, 0], abs=0.03)


def test_stored_fingerprints_reproduce_text_similarity(spark, rng):
    text_a, text_b = (" ".join(generate_words(rng, 200)) for _ in range(2))
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (text_a, text_b),
        (text_a, f"{text_b} {text_a}"),
    ]
    fingerprints_df = materialize(
        compare_text_pairs(spark, pairs).drop("text", "other")
    )
    similarity = aligned_jaccard_similarity(
        decode_fingerprint(col("fingerprint")),
        decode_fingerprint(col("other_fingerprint")),
    )
    assert rows_of(fingerprints_df.select("id", similarity)) == rows_of(
        fingerprints_df, "id", "near_other"
    )
    assert fingerprints_df.select(decode_fingerprint(lit(None))).first()[0] is None


def test_fingerprints_are_under_40_percent_of_text_length(spark, data_root):
    docs_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    total_lengths = (F.sum(F.length(name)) for name in ("fingerprint", "text"))
    fingerprint_length, text_length = (
        compare_texts(docs_df, "text").agg(*total_lengths).first()
    )
    assert fingerprint_length < 0.4 * text_length


def test_next_row_similarity_matches_column_similarity(spark, rng):
    words = generate_words(rng, 300)
    texts = [" ".join(words[start:]) for start in (0, 0, 50, 200)] + EDGE_CASE_TEXTS
    window = Window.partitionBy(col("id") < 3).orderBy("id")
    result_df = compare_text_pairs(spark, zip(texts, texts[1:]), in_order=window)
    for row_id, near_next, near_other in rows_of(
        result_df, "id", "near_next", "near_other"
    ):
        assert near_next == (None if row_id in (2, len(texts) - 2) else near_other)


def test_moved_passages_are_located_in_both_texts(spark):
    passage_a, passage_b, gap = (
        [f"{name}{n}" for n in range(60)] for name in ("one", "two", "gap")
    )
    reordered_pair = (
        " ".join(passage_a + gap + passage_b),
        " ".join(["preface", *passage_b, "between", *passage_a]),
    )
    pairs = [
        reordered_pair,
        (" ".join(passage_a), " ".join(passage_b)),
        *zip(*[EDGE_CASE_TEXTS[:-1]] * 2),
    ]
    fingerprints_df = compare_text_pairs(spark, pairs, k=5)
    passages_col = find_shared_passages(
        decode_fingerprint(fingerprints_df.fingerprint),
        decode_fingerprint(fingerprints_df.other_fingerprint),
        5,
    )
    passages, *other_passages = (
        pair_passages
        for _, pair_passages in rows_of(fingerprints_df.select("id", passages_col))
    )
    assert not any(other_passages)
    for (start, other_start, length), (expected_start, expected_offset) in zip(
        passages, [(0, 62), (120, -119)], strict=True
    ):
        assert other_start - start == expected_offset
        assert (
            expected_start <= start <= expected_start + 2
            and expected_start + 58 <= start + length <= expected_start + 60
        )


def test_shared_passages_match_word_for_word(spark, rng):
    word_lists = [generate_words(rng, 300) for _ in range(20)]
    pairs = [
        (" ".join(words), " ".join(w for w in words * 2 if rng.random() < 0.95))
        for words in word_lists
    ]
    passages_col = find_shared_passages(
        extract_anchors(col("text")), extract_anchors(col("other"))
    )
    for text, other, passages in (
        compare_text_pairs(spark, pairs).select("text", "other", passages_col).collect()
    ):
        assert len(passages) > 3
        for start, other_start, length in passages:
            assert text.split()[start:][:length] == other.split()[other_start:][:length]


def test_character_tokenizer_supports_scripts_without_spaces(spark, rng):
    text = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(300))
    full_anchors, suffix_anchors = (
        extract_anchors(lit(part), 8, 3, characters_of) for part in (text, text[30:])
    )
    assert spark.range(1).select(
        aligned_jaccard_similarity(full_anchors, suffix_anchors)
    ).first()[0] == pytest.approx(0.9, abs=0.05)


def test_unspaced_text_stays_similar_after_single_character_edit(spark, rng):
    text, other = (
        "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(3000)) for _ in "ab"
    )
    pairs = [
        (text, f"{text[:-1]}。"),
        (text, f"{text[:1500]}。{text[1500:]}"),
        (text, other),
    ]
    similarities = [
        similarity
        for _, similarity in rows_of(
            compare_text_pairs(spark, pairs), "id", "near_other"
        )
    ]
    assert similarities == pytest.approx([1, 1, 0], abs=0.01)
