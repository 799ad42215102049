"""Classify text quality using regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over twelve language-independent text statistics. Its
covariance is shrunk towards the pooled covariance and the overall variances (Friedman, "Regularized
discriminant analysis", 1989), so a single outlier feature does not get a good text misclassified.
Spark aggregates the moments of all labelled rows; only those sums are collected to the driver.
"""

import math
import operator
import unicodedata
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ridelake.llm.bloom import bloom_prefilter
from ridelake.llm.corpus import apply_arrow_udf, sanitise_text
from ridelake.session import materialize

THRESHOLD = 0.3
# Counts are log-transformed and ratios are square-root-transformed to stabilise their variances.
STATISTICS = (
    "words",
    "word_length",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "top_word_share",
    "echoed_word_share",
    "repeated_word_share",
    "repeated_line_share",
    "compressible_share",
)

_PLAIN, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
# ASCII characters that Unicode classifies as punctuation but that are rare in prose.
_RARE_PUNCTUATION = "!#%&*/@[\\]_{}"
# Pseudocounts for additive smoothing, which pull the ratios of short texts towards typical values.
_EXTRA_CHARACTERS = 50
_EXTRA_WORDS = 10
_EXTRA_LINES = 2
_TYPICAL_WORD_LENGTH = 5
_TYPICAL_SHORT_SHARE = 0.35


@dataclass(frozen=True)
class Gaussian:
    """A per-class Gaussian, with the inverse Cholesky factor of its covariance precomputed."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian from a mean, a covariance matrix and a class prior."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            math.log(prior) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Compute log(prior * density), up to a constant, using the Mahalanobis distance."""
        return self.log_scale - 0.5 * np.square(
            (points - self.mean) @ self.whitening.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian each for low- and high-quality text."""

    bad: Gaussian
    good: Gaussian

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it has no words."""
        return apply_arrow_udf(self._score, "double", statistics)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, preserving all columns."""
        return docs.filter(self.score(text_statistics()) >= threshold)

    def _score(self, statistics: pa.Array) -> pa.Array:
        features = statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return pa.array(
            np.where(features[:, 0] > 0, np.exp(-np.logaddexp(0, -log_odds)), 0)
        )


def text_statistics(text: str = "text") -> Column:
    """Compute the ``STATISTICS`` of the full text as an array, treating null as empty."""
    return apply_arrow_udf(
        _compute_batch_statistics, "array<double>", sanitise_text(text)
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``quality`` in ``labels``."""
    labelled = bloom_prefilter(docs, labels.select(col("doc_id").cast("long")))
    features = materialize(
        labelled.select("doc_id", text_statistics().alias("statistics"))
    )
    return fit_quality_model(
        features.join(labels.select("doc_id", "quality"), "doc_id")
    )


def fit_quality_model(
    examples: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit a model on all rows with ``statistics`` and a ``quality`` label of 0 or 1.

    Rows with any other label or no words are excluded, and duplicate rows each count. If a class
    has no rows, every text with words is scored as the smoothed fraction of high-quality rows.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("Pooling lies in [0, 1] and shrinkage in (0, 1]")
    moments = _compute_moments(examples)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    overall_stats = _mean_and_covariance(moments.sum(axis=0))
    class_stats = [
        _mean_and_covariance(sums) if sums[0, 0] else overall_stats for sums in moments
    ]
    pooled_cov = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_stats)
    )
    variances = np.diag(np.maximum(overall_stats[1].diagonal(), 1e-4))
    gaussians = []
    for prior, (mean, covariance) in zip(priors, class_stats):
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        gaussians.append(
            Gaussian.of(
                mean, (1 - shrinkage) * blended_cov + shrinkage * variances, prior
            )
        )
    return QualityModel(*gaussians)


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products x x^T per class, where x is the statistics vector with a leading 1."""
    terms = ["1D", *(f"statistics[{idx}]" for idx in range(len(STATISTICS)))]
    rows, columns = np.triu_indices(len(terms))
    sums = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(rows, columns)
    )
    valid_examples = examples.filter("quality IN (0, 1) AND statistics[0] > 0")
    moments = np.zeros((2, len(terms), len(terms)))
    for label, values in (
        valid_examples.groupBy("quality").agg(expr(f"array({sums})")).collect()
    ):
        moments[int(label), rows, columns] = moments[int(label), columns, rows] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _compute_batch_statistics(batch: pa.Array) -> pa.Array:
    texts = batch.to_pylist()
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
    kinds = np.bincount(code_points)
    unique_code_points = np.flatnonzero(kinds)
    kinds[unique_code_points] = [
        _classify_character(chr(code_point)) for code_point in unique_code_points
    ]
    kinds_per_text = np.split(
        kinds[code_points], np.cumsum([len(text) for text in texts])
    )
    return pa.array(
        map(_compute_text_statistics, texts, kinds_per_text), pa.list_(pa.float64())
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM" or character.isspace():
        return _UPPER if category == "Lu" else _PLAIN
    if category[0] == "P" and character not in _RARE_PUNCTUATION:
        return _PUNCTUATION
    return _DIGIT if category[0] == "N" else _SYMBOL


def _compute_text_statistics(text: str, kinds: np.ndarray) -> list[float]:
    words = text.split()
    lines = list(filter(None, text.splitlines()))
    encoded = text.encode()
    word_counts = Counter(words)
    smoothed_word_count = len(words) + _EXTRA_WORDS
    short_word_count = sum(
        count
        for word, count in word_counts.items()
        if len(word) <= 3 and word[0].isalpha()
    )
    ratios = [
        *np.bincount(kinds, minlength=_SYMBOL + 1)[_UPPER:]
        / (len(text) + _EXTRA_CHARACTERS),
        (short_word_count + _TYPICAL_SHORT_SHARE * _EXTRA_WORDS) / smoothed_word_count,
        max(word_counts.values(), default=0) / smoothed_word_count,
        sum(map(operator.eq, words, words[1:])) / smoothed_word_count,
        (len(words) - len(word_counts)) / smoothed_word_count,
        (len(lines) - len(set(lines))) / (len(lines) + _EXTRA_LINES),
        max(len(encoded) - len(zlib.compress(encoded, 1)), 0)
        / (len(encoded) + _EXTRA_CHARACTERS),
    ]
    mean_word_length = (
        sum(map(len, words)) + _TYPICAL_WORD_LENGTH * _EXTRA_WORDS
    ) / smoothed_word_count
    return [math.log1p(len(words)), math.log(mean_word_length), *map(math.sqrt, ratios)]
