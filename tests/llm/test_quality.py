"""Tests for the quality classifier: held-out accuracy, reference formulas and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from ridelake.llm import queries
from ridelake.llm.corpus import read_table
from ridelake.llm.quality import (
    STATISTICS,
    fit_quality_model,
    train_quality_model,
    text_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import rows_of
from tests.tables import create_df


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels_df = read_table(spark, corpus_dir, "labels")
    flip_held_out_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    rows = (
        queries.quality_scores(spark, str(tmp_path)).join(labels_df, "doc_id").collect()
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert len(is_correct) > 5 and np.mean(is_correct) > 0.9


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    np_rng = np.random.default_rng(5)
    num_features = len(STATISTICS)
    class_samples = [
        9 + np_rng.normal(size=(n, num_features)) * scale
        for n, scale in ((39, 1.3), (59, 1))
    ]
    points = np.vstack(class_samples)
    priors = (0.4, 0.6)
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = np.average(covariances, 0, priors)
    densities = []
    for samples, covariance, prior in zip(class_samples, covariances, priors):
        shrunk_cov = 0.8 * (0.7 * covariance + 0.3 * pooled_cov) + 0.2 * np.diag(
            points.var(axis=0)
        )
        deviations = points - samples.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )

    rows = [(n, int(n >= 39), point) for n, point in enumerate(points.tolist())]
    train_df = spark.createDataFrame(
        rows, "id int, quality int, statistics array<double>"
    )
    model = fit_quality_model(train_df, pooling=0.3, shrinkage=0.2)
    scores = [
        s for _, s in rows_of(train_df.select("id", model.score(col("statistics"))))
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize(
    "labels, share", [([], 1 / 2), ([(4, 1), (4, 1), (5, None), (0, 0)], 3 / 4)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    )
    model = train_quality_model(
        docs_df, create_df(spark, "doc_id bigint, quality int", labels)
    )
    scores = [
        s for _, s in rows_of(docs_df.select("doc_id", model.score(text_statistics())))
    ]
    assert scores == pytest.approx([0] * 3 + [share] * 4)
    assert rows_of(model.keep_good(docs_df)) == rows_of(docs_df)[3:]


def test_text_statistics_match_hand_computed_values(spark):
    text = "Go go go, 42 $!\nrepeated line\nrepeated line"
    (actual,) = (
        create_documents_df(spark, [(1, text)]).select(text_statistics()).first()
    )
    bytes_saved = max(43 - len(zlib.compress(text.encode(), 1)), 0)
    ratios = [
        1 / 93,
        2 / 93,
        1 / 93,
        2 / 93,
        6.5 / 19,
        2 / 19,
        0,
        2 / 19,
        1 / 5,
        bytes_saved / 93,
    ]
    assert actual == pytest.approx([np.log(10), np.log(85 / 19), *np.sqrt(ratios)])


def test_two_class_model_handles_edge_case_texts_and_empty_table(
    spark, corpus_dir, tmp_path
):
    model = train_quality_model(
        *(read_table(spark, corpus_dir, t) for t in ("documents", "labels"))
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    )
    scores = [
        s for _, s in rows_of(docs_df.select("doc_id", model.score(text_statistics())))
    ]
    assert (
        scores[:3] == [0, 0, 0]
        and all(0 <= s <= 1 for s in scores)
        and scores[-1] < 0.3
    )

    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{corpus_dir}/labels.parquet")
    assert queries.quality_scores(spark, str(tmp_path)).collect() == []
