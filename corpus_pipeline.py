"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last returns rows of ``docs`` with all columns unchanged, regardless of their
names. Empty input produces empty output. Text is never truncated, and null text is treated as
empty. Duplicate rows are valid input: the two deduplication stages keep one copy, and the other
stages process every copy.
"""

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.corpus import read_table
from ridelake.llm.exact_dedup import deduplicate
from ridelake.llm.jaccard_join import drop_near_duplicates
from ridelake.llm.mixing import sample_documents
from ridelake.llm.quality import train_quality_model
from ridelake.llm.queries import packing_plan, training_labels
from ridelake.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Documents with no words are also dropped.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return model.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return deduplicate(docs).kept_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID per group and documents with no words."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their ID."""
    return sample_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into 2,048-token sequences."""
    return packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
