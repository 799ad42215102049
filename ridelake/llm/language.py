"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. An n-gram is the product of its letter vectors,
each rotated by its position, and a text's profile is the sum of its n-grams. A language's prototype
is the profile of all its training texts, and documents are classified by highest cosine similarity
(Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016). N-grams are weighted
by the square root of their frequency so that a few common ones do not dominate.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from ridelake.llm.corpus import apply_arrow_udf, limit_arrow_batch_size, sanitise_text

UNDETERMINED = "und"

_SPACE = ord(" ")
_LETTER_BITS = 21
_LETTERS_PER_GRAM = 3
# Texts and n-grams are processed in tiles of these sizes to bound memory use per task.
_TILE_TEXTS = 1024
_TILE_GRAMS = 2048


@dataclass(frozen=True)
class TrigramEncoder:
    """Letter trigram encoder. Vectors are derived from the seed, so any script is supported."""

    dimensions: int = 2048
    seed: int = 0

    def bundle(
        self,
        rows: np.ndarray,
        trigrams: np.ndarray,
        counts: np.ndarray,
        num_profiles: int,
    ) -> np.ndarray:
        """Aggregate counts of distinct (row, trigram) pairs into ``num_profiles`` profiles."""
        order = np.argsort(trigrams, kind="stable")
        rows = rows[order]
        weights = np.ceil(np.sqrt(counts[order]))
        unique_trigrams, columns = np.unique(trigrams[order], return_inverse=True)
        profiles = np.zeros((num_profiles, self.dimensions))
        for start in range(0, len(unique_trigrams), _TILE_GRAMS):
            vectors = self.bind(unique_trigrams[start : start + _TILE_GRAMS])
            tile_slice = slice(*columns.searchsorted([start, start + _TILE_GRAMS]))
            tile = np.zeros((num_profiles, len(vectors)), np.float32)
            tile[rows[tile_slice], columns[tile_slice] - start] = weights[tile_slice]
            profiles += tile @ vectors
        return profiles

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Encode each trigram as a vector, using XOR on sign bits in place of multiplication."""
        bits = np.zeros((len(trigrams), self.dimensions), np.uint8)
        for position in range(_LETTERS_PER_GRAM):
            code_points = (trigrams >> (_LETTER_BITS * position)) % 2**_LETTER_BITS
            letters, inverse = np.unique(code_points, return_inverse=True)
            bits ^= np.roll(
                [self.letter(code_point) for code_point in letters], position, axis=1
            )[inverse]
        return (1 - 2 * bits.view(np.int8)).astype(np.float32)

    def letter(self, code_point: int) -> np.ndarray:
        """Return the bit vector for a code point, where a set bit represents -1."""
        digest = hashlib.shake_128(f"{self.seed} {code_point}".encode()).digest(
            -(-self.dimensions // 8)
        )
        return np.unpackbits(np.frombuffer(digest, np.uint8), count=self.dimensions)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one unit-length prototype per language, sorted by language."""

    encoder: TrigramEncoder
    languages: Sequence[str]
    prototypes: np.ndarray

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct of the nearest language ``lang_pred`` and its cosine ``score`` in [0, 1].

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no
        languages. Ties resolve to the first language in sort order.
        """
        return apply_arrow_udf(
            self._predict,
            "struct<lang_pred:string,score:double>",
            sanitise_text(text_col),
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if self.languages else 0, _TILE_TEXTS):
            batch = texts[start : start + _TILE_TEXTS].to_pylist()
            profiles = self.encoder.bundle(*count_trigrams(batch), len(batch))
            nonzero_rows = np.flatnonzero(profiles.any(axis=1))
            similarities = _l2_normalise(profiles[nonzero_rows]) @ self.prototypes.T
            predictions[start + nonzero_rows] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[start + nonzero_rows] = similarities.max(axis=1).clip(0, 1)
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    encoder: TrigramEncoder = TrigramEncoder(),
    max_languages: int = 2000,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    Only the prototypes are collected to the driver. Raises ``ValueError`` if there are more than
    ``max_languages``. Other columns are not read. Empty input yields a model with no languages.
    """

    def count_batch_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts_by_lang.setdefault(lang, []).append(text)
            rows, trigrams, counts = count_trigrams(
                [" ".join(texts) for texts in texts_by_lang.values()]
            )
            langs = pa.array(texts_by_lang, pa.string()).take(rows)
            yield pa.record_batch({"lang": langs, "gram": trigrams, "n": counts})

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            columns = (
                column.to_numpy()
                for column in (langs.indices, batch["gram"], batch["n"])
            )
            profiles = encoder.bundle(*columns, len(langs.dictionary))
            yield pa.record_batch({"lang": langs.dictionary, "profile": list(profiles)})

    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", sanitise_text().alias("text")
    )
    counts = labelled.mapInArrow(
        count_batch_trigrams, "lang string, gram bigint, n bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    partial_profiles = totals.mapInArrow(
        build_partial_profiles, "lang string, profile array<double>"
    )
    by_dimension = partial_profiles.select("lang", posexplode("profile")).groupBy(
        "lang", "pos"
    )
    sums_by_lang = by_dimension.agg(F.sum("col").alias("value")).groupBy("lang")
    prototypes = sums_by_lang.agg(
        expr("sort_array(collect_list(struct(pos, value))).value AS profile")
    )
    rows = prototypes.orderBy("lang").take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(f"The lang column holds more than {max_languages} languages")
    profiles = np.array([row.profile for row in rows]).reshape(-1, encoder.dimensions)
    return LanguageModel(encoder, [row.lang for row in rows], _l2_normalise(profiles))


def count_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, packed code points and count of each text's distinct trigrams.

    Texts are lower-cased and one trigram is centred on each letter. Non-letters count as spaces.
    """
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    char_map = np.full(code_points.max() + 1, _SPACE, np.int64)
    letters = [
        code_point
        for code_point in np.flatnonzero(np.bincount(code_points))
        if chr(code_point).isalpha()
    ]
    char_map[letters] = letters
    counts_per_text = []
    for chars in np.split(
        char_map[code_points], np.cumsum([len(text) for text in padded])[:-1]
    ):
        trigrams = (
            chars[:-2] << 2 * _LETTER_BITS | chars[1:-1] << _LETTER_BITS | chars[2:]
        )
        counts_per_text.append(
            np.unique(trigrams[chars[1:-1] != _SPACE], return_counts=True)
        )
    trigrams, counts = zip(*counts_per_text)
    rows = np.repeat(
        np.arange(len(texts)), [len(text_trigrams) for text_trigrams in trigrams]
    )
    return rows, np.concatenate(trigrams), np.concatenate(counts)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
