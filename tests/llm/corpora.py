"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\x00",
    "x",
    "\U0001f6b2 İẞ\u00a0\u2003é",
    "ab " * 70_000,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = """
    _metadata _salt address block copies digest identity key kept locator packed piece row_hash
    row_id score set size statistics target weight word0 words
""".split()


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate words from a vocabulary of a few frequent short words and many rare long ones."""
    syllables = "ka lo mi nu pe ra si tu va wen dor fal gim hes".split()
    return [
        (
            rng.choice(["a", "of", "the", "to", "in"])
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and optional ``source`` and ``lang``."""
    return create_df(
        spark, "doc_id bigint, text string, source string, lang string", rows
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a string column whose value is its own name."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
