"""Tests for the effect of training and tree edges on main-text extraction, using synthetic pages."""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from ridelake.llm import main_text, queries
from ridelake.llm.main_text import MainTextExtractor, train_extractor
from ridelake.llm.page_names import WORDS_PER_NAME, hash_name_words
from ridelake.llm.tree_model import Forest, TreeModel
from tests.llm.sites import extract_layout, generate_site_page
from tests.support import rows_of
from tests.tables import create_df


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write ``labelled_pages`` and ``pages`` tables with disjoint layouts and return their directory."""
    rng = random.Random(21)
    path = tmp_path_factory.mktemp("sites")
    labelled = [generate_site_page(rng) for _ in range(200)]
    train_layouts = {extract_layout(markup) for markup, _ in labelled}
    held_out = [
        page
        for page in (generate_site_page(rng) for _ in range(300))
        if extract_layout(page[0]) not in train_layouts
    ]
    for name, pages in {"labelled_pages": labelled, "pages": held_out}.items():
        rows = [(page_id, *page) for page_id, page in enumerate(pages)]
        df = create_df(
            spark, "page_id bigint, html string, main_text string, url string", rows
        )
        df.coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_training_and_edges_both_improve_accuracy_on_held_out_layouts(
    spark, folder, monkeypatch
):
    labelled_df = spark.read.parquet(f"{folder}/labelled_pages.parquet")
    pages_df = spark.read.parquet(f"{folder}/pages.parquet")
    expected = rows_of(pages_df, "page_id", "main_text")

    def compute_exact_match_rate(texts_df):
        return len(set(rows_of(texts_df, "page_id", "text")) & set(expected)) / len(
            expected
        )

    def evaluate_extractor(extractor):
        return compute_exact_match_rate(
            pages_df.withColumn("text", extractor.main_text())
        )

    trained_accuracy = compute_exact_match_rate(
        queries.taught_page_texts(spark, folder)
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            main_text,
            "Forest",
            lambda parents, *args: Forest(np.full_like(parents, -1), *args),
        )
        unary_model = train_extractor(labelled_df, "main_text").model
    extractor_without_edges = MainTextExtractor(
        replace(unary_model, couplings=np.zeros((2, 2, 2)))
    )

    assert trained_accuracy > 0.75
    assert trained_accuracy > evaluate_extractor(MainTextExtractor()) + 0.15
    assert trained_accuracy > evaluate_extractor(extractor_without_edges) + 0.15


def test_fit_maximises_brute_force_log_posterior():
    np_rng = np.random.default_rng(4)
    l2_strength = 0.5
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    kinds = np_rng.integers(0, 2, 7)
    features = np_rng.normal(size=(7, 3))
    word_ids = np_rng.integers(0, 4, (7, 2))
    labels = np_rng.integers(0, 2, 7)
    prior_model = TreeModel(
        np_rng.normal(size=(2, 3)), np_rng.normal(size=(2, 2, 2)), np.zeros(4)
    )
    fitted_model = prior_model.fitted(
        Forest(parents, kinds, features, word_ids), labels, l2_strength, tolerance=1e-7
    )
    prior_params, fitted_params = (
        np.concatenate(list(vars(model).values()), axis=None)
        for model in (prior_model, fitted_model)
    )

    def log_posterior(params):
        weights = params[:6].reshape(2, 3)
        couplings = params[6:14].reshape(2, 2, 2)
        unary = (features * weights[kinds]).sum(1) + (
            params[14:][word_ids] * (word_ids > 0)
        ).sum(1)

        def score(state):
            return (
                unary @ state
                + couplings[kinds, state[parents], state][parents >= 0].sum()
            )

        scores = [score(np.array(state)) for state in product((0, 1), repeat=7)]
        return (
            score(labels)
            - np.logaddexp.reduce(scores)
            - l2_strength / 2 * sum((params - prior_params) ** 2)
        )

    perturbations = 1e-3 * np.vstack(
        [np.eye(len(fitted_params)), -np.eye(len(fitted_params))]
    )
    assert max(
        log_posterior(fitted_params + delta) for delta in perturbations
    ) < log_posterior(fitted_params)


def test_name_word_hashes_ignore_case_and_separators():
    assert hash_name_words("lezersBrief") == hash_name_words(
        "has-foto lezers_brief-12 #BRIEF"
    )
    assert hash_name_words("c4") != hash_name_words("c5")
    assert hash_name_words("") == hash_name_words("12 #-") == [0] * WORDS_PER_NAME
    assert (
        hash_name_words("реклама")[0]
        and len(hash_name_words("a b c d e f g h")) == WORDS_PER_NAME
    )
