"""Tests for streaming deduplication: restarts, digest collisions and edge-case rows."""

import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from ridelake.llm.exact_dedup import ExactDeduplicator, deduplicate
from ridelake.sources.tables import VersionedOutput
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def write_batch(folder, name, rows):
    folder.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text"]), folder / f"{name}.parquet"
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark, no_broadcast):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "a\t\r\nb",
        "a\nb",
        " a b",
        "a\u00a0b",
        "A b",
    ]
    rows = [
        *enumerate(texts),
        (-(2**62), "x"),
        (50, "twice"),
        (50, "twice"),
        (None, "a  b"),
    ]
    rows += [(None, "no id")]
    job = deduplicate(with_conflicting_columns(create_documents_df(spark, rows)))
    expected = list(brute_force_dedup(rows))
    assert_same_rows(
        job.decisions().select(*DECISION_COLUMNS, "digest").collect(), expected
    )
    assert_same_rows(
        job.kept_documents().select("doc_id", *CONFLICTING_COLUMNS).collect(),
        [(row[0], *CONFLICTING_COLUMNS) for row in expected if row[3]],
    )


def test_digest_collisions_do_not_merge_texts_across_crash_and_restarts(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in box [1]"
    original_save = VersionedOutput.save
    first_batch = [(5, "aa"), (6, "bb"), (7, "bb"), (8, "ccc")]
    second_batch = [(1, "bb"), (2, "dd"), (3, "ccc"), (9, "aa")]

    def run_job():
        # Use the text length as the digest to force collisions between different texts.
        job = ExactDeduplicator(
            spark, str(input_dir), f"{tmp_path}/out", lambda t: F.hex(length(t))
        )
        return job.catch_up()

    def save_and_crash(*args):
        original_save(*args)
        raise InterruptedError("power cut")

    write_batch(input_dir, "early", first_batch)
    assert rows_of(run_job().decisions().filter("kept"), "doc_id") == [(5,), (6,), (8,)]
    write_batch(input_dir, "late", second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedOutput, "save", save_and_crash)
        run_job()
    decisions_df = run_job().decisions()
    assert rows_of(decisions_df, *DECISION_COLUMNS) == sorted(
        row[:4] for row in brute_force_dedup(first_batch + second_batch)
    )
    assert set(rows_of(decisions_df, "first_seen_id")) == {(5,), (8,)}


def test_empty_input_produces_no_decisions(spark):
    assert deduplicate(create_documents_df(spark, [])).decisions().count() == 0


@pytest.mark.parametrize(
    "folders, options, ids",
    [
        (["lang=de", "lang=en"], {}, [1, 2, 3, 4]),
        (["2023", "2024"], {"recursiveFileLookup": True}, [1, 2, 3, 4]),
        (["", ""], {"pathGlobFilter": "train*"}, [3, 4]),
    ],
)
def test_respects_input_partitions_and_reader_options(
    spark, tmp_path, folders, options, ids
):
    rows = [(1, "one"), (2, "two"), (3, "one"), (4, "four")]
    write_batch(tmp_path / folders[0], "test", rows[:2])
    write_batch(tmp_path / folders[1], "train", rows[2:])
    docs_df = spark.read.options(**options).parquet(str(tmp_path))
    job = deduplicate(docs_df)
    expected = sorted(brute_force_dedup(row for row in rows if row[0] in ids))

    assert job.source.endswith(tmp_path.name) == (not options)
    assert rows_of(job.decisions(), *DECISION_COLUMNS, "digest") == expected
    expected_df = docs_df.filter(
        col("doc_id").isin([row[0] for row in expected if row[3]])
    )
    assert rows_of(job.kept_documents()) == rows_of(expected_df)
