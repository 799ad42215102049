"""Tests for language identification: held-out documents, non-Latin scripts and edge-case rows."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import queries
from ridelake.llm.corpus import read_table
from ridelake.llm.language import TrigramEncoder, count_trigrams, train_language_model
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import rows_of


def predict_languages(spark, model, texts):
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    return [
        prediction
        for _, prediction in rows_of(docs_df.select("doc_id", model.predict()))
    ]


def test_profile_is_weighted_sum_of_trigram_vectors(rng):
    encoder = TrigramEncoder(dimensions=64)
    text = "".join(rng.choices("abcdefghijklmnoé ", k=9000))
    letter_vectors = {
        letter: 1 - 2 * encoder.letter(ord(letter)).astype(int) for letter in set(text)
    }
    expected = np.zeros(64)
    for (a, b, c), count in Counter(zip(f" {text}", text, f"{text[1:]} ")).items():
        trigram_vector = (
            np.roll(letter_vectors[a], 2)
            * np.roll(letter_vectors[b], 1)
            * letter_vectors[c]
        )
        expected += (b != " ") * math.ceil(math.sqrt(count)) * trigram_vector
    profiles = encoder.bundle(*count_trigrams(["", text.upper()]), 2)
    assert not profiles[0].any() and profiles[1].tolist() == expected.tolist()


def test_held_out_accuracy(spark, corpus_dir):
    predictions_df = queries.document_languages(spark, corpus_dir)
    rows = predictions_df.join(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    ).collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_non_latin_scripts_ties_and_texts_without_letters(spark):
    training_samples = [
        ("καλη μερα φιλε", "el"),
        ("добрый день друг", "ru"),
        ("добрый день друг", "uk"),
    ]
    training_samples += [(None, "de"), ("123", "fr"), ("unlabelled", None)]
    docs_df = create_documents_df(
        spark, [(None, text, None, lang) for text, lang in training_samples]
    )
    model = train_language_model(docs_df)
    predictions = predict_languages(
        spark, model, ["ΜΕΡΑ!", "день " * 100_000, None, "", "4 + \U0001f6b2"]
    )
    assert model.languages == ["el", "ru", "uk"]
    assert [lang for lang, _ in predictions[:2]] == ["el", "ru"] and predictions[
        2:
    ] == [("und", 0)] * 3
    assert predict_languages(
        spark, train_language_model(create_documents_df(spark, [])), ["text"]
    ) == [("und", 0)]
    assert predict_languages(spark, model, []) == []
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(docs_df, max_languages=2)


def test_predicts_nearest_prototype_and_ignores_held_out_labels(spark, tmp_path):
    texts = [
        "the cat sat",
        "der hund und die katze",
        "le chat et le chien",
        "and the dog",
    ] * 6
    rows = [
        (n, text, None, ["en", "de", "fr", "en"][n % 4]) for n, text in enumerate(texts)
    ]
    held_out_ids = {n for n in range(len(rows)) if zlib.crc32(str(n).encode()) % 4 == 2}
    mislabelled_rows = [
        (*row[:3], "xx") if row[0] in held_out_ids else row for row in rows
    ]
    create_documents_df(spark, mislabelled_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def compute_unit_profile(text):
        (profile,) = TrigramEncoder().bundle(*count_trigrams([text]), 1)
        return profile / np.linalg.norm(profile)

    training_rows = [row for row in rows if row[0] not in held_out_ids]
    prototypes = {
        lang: compute_unit_profile(
            " ".join(text for _, text, _, label in training_rows if label == lang)
        )
        for lang in ("de", "en", "fr")
    }
    for doc_id, *actual in rows_of(queries.document_languages(spark, str(tmp_path))):
        cosine, lang = max(
            (prototype @ compute_unit_profile(texts[doc_id]), lang)
            for lang, prototype in prototypes.items()
        )
        assert actual == [doc_id in held_out_ids, lang, pytest.approx(cosine)]
