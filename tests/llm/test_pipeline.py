"""Tests for the corpus pipeline stages, using injected bad records and edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from ridelake.llm.corpus import read_table
from ridelake.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)


def test_each_stage_removes_only_the_injected_rows_it_targets(spark, corpus_dir):
    positive_labels_df = read_table(spark, corpus_dir, "labels").filter("quality = 1")
    long_docs_df = read_table(spark, corpus_dir, "documents").filter("n_chars > 2000")
    high_quality_df = long_docs_df.join(positive_labels_df, "doc_id")
    # Concatenate the start and end of different documents to get clean texts that are not near-duplicates.
    base_texts = list(
        {
            row.text[500:520]: row.text
            for row in high_quality_df.orderBy("doc_id").take(80)
        }.values()
    )
    clean_texts = [
        first[:900] + second[-900:]
        for first, second in zip(base_texts[:30], base_texts[30:])
    ]
    rows = [(n, text, f"source{n % 3}") for n, text in enumerate(clean_texts)]
    # Inject synthetic low-quality rows and duplicates.
    rows += [
        (100, "buy " * 400),
        (101, clean_texts[0].upper().replace(" ", "!! ")),
        (102, None),
    ]
    rows += [
        (200, clean_texts[1]),
        (201, clean_texts[2].replace("\n", " \n")),
        (300, f"{clean_texts[3]} Tail."),
    ]

    docs_df, id_counts_by_stage = (
        with_conflicting_columns(create_documents_df(spark, rows)),
        [],
    )
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    assert sorted(id_counts_by_stage[0].elements()) == [*range(30), 200, 201, 300]
    assert sorted(id_counts_by_stage[1].elements()) == [*range(30), 300]
    assert sorted(id_counts_by_stage[2].elements()) == [*range(30)]
    assert (
        40 <= id_counts_by_stage[3].total() <= 50
        and max(id_counts_by_stage[3].values()) == 2
    )
    assert id_counts_by_stage[4] == id_counts_by_stage[3]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_input_with_only_blank_texts(spark, corpus_dir, name):
    docs_df = create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS[:3]])
    expected = {"quality": 0, "exact_dedup": 2, "near_dedup": 3, "mix": 0, "pack": 3}
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir).count()
        == expected[name]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_duplicates_of_very_long_document(spark, corpus_dir, name):
    # The text is synthetic and has 70,001 tokens.
    docs_df = create_documents_df(spark, [(1, EDGE_CASE_TEXTS[-1])] * 4)
    expected = {
        "quality": 0,
        "exact_dedup": 1,
        "near_dedup": 1,
        "mix": 6,
        "pack": 4 * 35,
    }
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir).count()
        == expected[name]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(0).selectExpr("id doc_id", "1 quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
