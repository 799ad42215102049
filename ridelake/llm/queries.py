"""Entry points that run corpus jobs on a directory with ``documents``, ``labels`` and ``pages``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, when

from ridelake.functions.parsing import evaluate_once
from ridelake.llm import quality, token_alignment
from ridelake.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe, read_ranks
from ridelake.llm.corpus import read_table
from ridelake.llm.exact_dedup import deduplicate
from ridelake.llm.filter_audit import audit_filters
from ridelake.llm.fingerprints import compare_texts
from ridelake.llm.jaccard_join import find_similarity_groups
from ridelake.llm.language import train_language_model
from ridelake.llm.main_text import MainTextExtractor, train_extractor
from ridelake.llm.mixing import mix_sources
from ridelake.llm.packing import (
    chunk_documents,
    pack_sequences,
    assign_chunks_to_sequences,
)
from ridelake.llm.tokens import default_tokenizer_path
from ridelake.llm.url_filter import Rule, classify_urls
from ridelake.llm.vocabularies import Vocabulary
from ridelake.session import materialize

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace changes."""
    decisions = deduplicate(read_table(spark, data_dir, "documents")).decisions()
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return _extract_main_texts(pages, train_extractor(pages))


def taught_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on the ``labelled_pages`` table."""
    extractor = train_extractor(
        read_table(spark, data_dir, "labelled_pages"), "main_text"
    )
    return _extract_main_texts(read_table(spark, data_dir, "pages"), extractor)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document so it can be compared later without its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return compare_texts(docs, "text").drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity of five-word shingles."""
    return find_similarity_groups(read_table(spark, data_dir, "documents")).drop(
        "row_hash"
    )


def blocklist_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each page's normalised URL against the ``blocklist`` table in ``data_dir``."""
    pages, blocklist = (
        read_table(spark, data_dir, name) for name in ("pages", "blocklist")
    )
    return classify_urls(pages, blocklist).drop("rule")


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL by the host and path rules, falling back to ``blocklist``."""
    blocked_urls = (
        read_table(spark, data_dir, "blocklist") if blocklist is None else blocklist
    )
    return classify_urls(read_table(spark, data_dir, "pages"), blocked_urls, URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = docs.select("doc_id", "held_out", model.predict().alias("best"))
    return predictions.select("doc_id", "held_out", "best.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a 2,048-token sequence."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packed sequence's token ids and the document chunks they came from."""
    return pack_sequences(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained on the labels of 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    features = materialize(
        docs.select("doc_id", quality.text_statistics().alias("statistics"))
    )
    model = quality.fit_quality_model(
        features.join(training_labels(spark, data_dir), "doc_id")
    )
    scored = features.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        model.score(col("statistics")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    vocab_a, vocab_b = _load_vocabulary_pair(spark, tokenizer_dir)
    alignments = token_alignment.align_tokens(
        read_table(spark, data_dir, "documents"), vocab_a, vocab_b
    )
    aligned = materialize(alignments, compression="zstd")
    scored = token_alignment.score_links(aligned, token_alignment.count_links(aligned))
    digest = sha2(token_alignment.format_groups(vocab_a, vocab_b), 256)
    return scored.select(
        "doc_id",
        *token_alignment.alignment_sizes(),
        "n_best",
        "count_sum",
        when(col("steps") != "", digest).otherwise("").alias("groups_sha256"),
    )


def token_links(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Count overlaps for each pair of token ids from two tokenizers, to map between them."""
    docs, (vocab_a, vocab_b) = read_table(
        spark, data_dir, "documents"
    ), _load_vocabulary_pair(spark, tokenizer_dir)
    return token_alignment.count_links(
        token_alignment.align_tokens(docs, vocab_a, vocab_b)
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes from each source, for every filter ordering."""
    return audit_filters(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str = "") -> DataFrame:
    """Encode each document as token ids using a multilingual byte-level BPE."""
    bpe = _load_multilingual_bpe(spark, tokenizer_dir)
    return read_table(spark, data_dir, "documents").select(
        "doc_id", bpe.encode().alias("ids")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Compute digests of each document's byte-level BPE token ids and their decoded bytes."""
    bpe = _load_multilingual_bpe(spark, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", evaluate_once(bpe.encode(packed=True)).alias("ids")
    ).select(
        "doc_id",
        (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ``doc_id`` and ``quality`` pairs in the training split."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return labels.select("doc_id", "quality").distinct()


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign chunks to sequences, replacing token ids with a checksum to avoid shuffling them."""
    chunks = chunk_documents(docs, default_tokenizer_path())
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), docs.count()
    )


def _extract_main_texts(pages: DataFrame, extractor: MainTextExtractor) -> DataFrame:
    texts = pages.select("page_id", "url", extractor.main_text().alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def _load_vocabulary_pair(spark: SparkSession, tokenizer_dir: str) -> list[Vocabulary]:
    filenames = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return [
        Vocabulary.from_file(spark, _tokenizer_path(tokenizer_dir, name))
        for name in filenames
    ]


def _load_multilingual_bpe(spark: SparkSession, tokenizer_dir: str) -> ByteBpe:
    return ByteBpe(
        spark, read_ranks(_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    )


def _tokenizer_path(tokenizer_dir: str, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
