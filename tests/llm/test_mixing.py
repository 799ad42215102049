"""Tests for source mixing: hand-computed targets, sampling accuracy and quality weighting."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from ridelake.llm.corpus import row_hash
from ridelake.llm.mixing import MixConfig, mix_sources, sample_documents
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows_of


def test_redistributes_excess_budget_and_completes_epochs(spark, rng, no_broadcast):
    # With sources in code point order, nulls last, the weights are 3, 1, 2, 3, 1 on a 15,000-word budget.
    # "B" and then "é" are capped at twice their size, and the remaining 7,400 words are split 1 : 2 : 1.
    sizes = {"B": 1700, "a": 3000, "z": 2200, "é": 2100, None: 1000}
    targets = {"B": 3400, "a": 1850, "z": 3700, "é": 4200, None: 1850}
    sources = [source for source, size in sizes.items() for _ in range(size // 20)]
    docs_df = create_documents_df(
        spark,
        [(n, " ".join(generate_words(rng, 20)), s) for n, s in enumerate(sources)],
    )
    mix_rows = rows_of(mix_sources(docs_df))

    for source, target in targets.items():
        source_rows = [row for row in mix_rows if sources[row[0]] == source]
        assert {row[1:4] for row in source_rows} == {(20, sizes[source], target)}
        assert abs(sum(row[4] for row in source_rows) - target) <= 10
        epochs = target // sizes[source]
        assert {row[5] for row in source_rows} <= {epochs, min(epochs + 1, 2)}
    assert rows_of(mix_sources(docs_df.repartition(5))) == mix_rows


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "'word' AS text",
        "'web' AS source",
        "array(1, 4, 0, NULL)[int(id % 4)] AS score",
    )
    config = MixConfig(
        {"web": 1}, total_share=0.05, quality=lambda row, words: row["score"]
    )
    sampled_words_df = (
        mix_sources(docs_df, config).groupBy(col("doc_id") % 4).sum("taken")
    )
    low_quality, high_quality, *zero_or_null_quality = (
        words for _, words in rows_of(sampled_words_df)
    )
    assert low_quality + high_quality == 2000 and zero_or_null_quality == [0, 0]
    assert high_quality / low_quality == pytest.approx(3.8, rel=0.15)


def test_sample_matches_planned_copies_for_edge_case_rows(spark, rng):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (9, None, "wordless")
    ]
    rows += [(None, "no id", None), *[(8, "same row", None)] * 3]
    rows += [(n, " ".join(generate_words(rng, 900)), "prose") for n in range(10, 110)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    planned_copies = Counter()
    for row in mix_sources(docs_df).collect():
        assert row.taken == row.copies * row.size and row.copies <= 2
        planned_copies[(row.doc_id, *CONFLICTING_COLUMNS)] += row.copies
    assert (
        Counter(rows_of(sample_documents(docs_df), "doc_id", *CONFLICTING_COLUMNS))
        == planned_copies
    )
    assert mix_sources(create_documents_df(spark, [])).count() == 0


def test_sample_is_prefix_in_sampling_key_order_with_duplicate_rows(spark, rng):
    rows = [
        (n, " ".join(generate_words(rng, rng.randint(1, 60))), "ab"[n % 2])
        for n in range(300)
    ]
    rows += [(500, "one two three four five six seven eight nine ten", "c")] * 1000
    docs_df = create_documents_df(spark, rows).repartition(7)
    hashes = dict(docs_df.select("doc_id", xxhash64(row_hash(), lit(0))).collect())
    mix_rows = mix_sources(docs_df, MixConfig({"a": 1, "b": 2, "c": 4})).collect()

    def sampling_key(row):
        words = row[1].split()
        uniform = ((hashes[row[0]] % 2**64 >> 12) + 0.5) / 2**52
        return -math.log(uniform) / math.log(len(set(words)) + 1, len(words) + 2)

    expected = Counter()
    targets = {row.doc_id: row.target for row in mix_rows}
    for source in "abc":
        source_rows = sorted(
            (row for row in rows if row[2] == source), key=sampling_key
        )
        sizes = [len(text.split()) for _, text, _ in source_rows]
        epochs, remaining_budget = divmod(targets[source_rows[0][0]], sum(sizes))
        for (doc_id, *_), size in zip(source_rows, sizes):
            expected[doc_id, epochs + (size / 2 <= remaining_budget)] += 1
            remaining_budget -= size
    assert Counter((row.doc_id, row.copies) for row in mix_rows) == expected
    assert expected[500, 1] and expected[500, 2]
    assert (
        abs(sum(row.taken for row in mix_rows if row.doc_id == 500) - targets[500]) <= 5
    )
