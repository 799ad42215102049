"""Tests for the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from ridelake.llm import jaccard_join, link_counts
from ridelake.llm.components import flatten
from ridelake.llm.divide_skip import InvertedIndex, merge_similar
from ridelake.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of
from tests.tables import create_df


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(sets, threshold_percent=75):
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return words


def generate_near_duplicates(rng):
    """Generate varied near-duplicates, a chain, a shared passage and a pair at the threshold."""
    base = generate_words(rng, 90)
    passage = generate_words(rng, 40)
    chain = generate_words(rng, 200)
    texts = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(150)]
    texts += [passage + generate_words(rng, rng.randrange(4, 30)) for _ in range(60)]
    texts += [chain[start : start + 60] for start in range(0, 140, 7)]
    texts += [
        list("abcdefgh"),
        list("ABCDEFG"),
        list("stuvwxy"),
        list("stuvwx"),
        ["É"],
        ["é"],
    ]
    rng.shuffle(texts)
    return (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + [" few\twords", "FEW words\n"]
    )


def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(rng):
    sample_sizes = rng.sample(range(1, 400), 80)
    sets = [
        {int(rng.paretovariate(0.5)) % 300 for _ in range(size)}
        for size in sample_sizes
    ]
    index = InvertedIndex([np.array(sorted(tokens)) for tokens in sets])
    for query_id, query_set in enumerate(sets):
        candidate_mask = bytearray(rng.random() < 0.8 for _ in range(query_id))
        for min_overlap in (1, 5, 20, 35):
            overlaps = [
                (n, len(query_set & sets[n]))
                for n in range(query_id)
                if candidate_mask[n]
            ]
            expected = [
                (n, overlap) for n, overlap in overlaps if overlap >= min_overlap
            ]
            assert list(index.search(query_id, min_overlap, candidate_mask)) == expected


@pytest.mark.parametrize("percent", [50, 75, 80, 100])
def test_merge_similar_matches_brute_force(rng, percent):
    sets = [
        set(rng.sample(range(400), n))
        for n in sorted(rng.choices(range(200, 350), k=90))
    ]
    set_ids = np.arange(len(sets))
    labels = merge_similar(
        [np.array(sorted(tokens)) for tokens in sets], set_ids, set_ids, percent
    )
    assert labels.tolist() == brute_force_components(sets, percent)


def test_flatten_resolves_shuffled_chain_and_star_graphs(spark, rng):
    chain = rng.sample(range(60), 60)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(100, 200)]
    result_df = flatten(create_df(spark, "node bigint, parent bigint", edges))
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 200), 999]
    ]
    assert rows_of(result_df) == expected


@pytest.mark.parametrize("chunk_shingles", [2**19, 10_000])
def test_groups_match_brute_force_with_and_without_block_splitting(
    spark, rng, no_broadcast, chunk_shingles
):
    texts = generate_near_duplicates(rng)
    shingle_sets = list(map(shingles, texts))
    labels = brute_force_components(shingle_sets)
    groups_df = find_similarity_groups(
        create_documents_df(spark, enumerate(texts)), chunk_shingles=chunk_shingles
    )
    assert rows_of(
        groups_df, "doc_id", "n_shingles", "component_id", "component_size", "kept"
    ) == [
        (n, len(shingle_sets[n]), label, labels.count(label), n == label)
        for n, label in enumerate(labels)
    ]


def test_splitting_templated_texts_by_signature_preserves_components(
    spark, rng, monkeypatch
):
    original_split_blocks = jaccard_join.split_blocks
    block_counts = []

    def split_blocks_spy(members_df, *args):
        split_df = original_split_blocks(members_df, *args)
        block_counts.extend(
            df.select("block").distinct().count() for df in (members_df, split_df)
        )
        return split_df

    monkeypatch.setattr(jaccard_join, "split_blocks", split_blocks_spy)
    sentences = [
        " ".join(generate_words(rng, rng.randrange(10, 20))) for _ in range(10)
    ]
    texts = [" ".join(rng.sample(sentences, 5)) for _ in range(600)]
    labels = brute_force_components(list(map(shingles, texts)))
    groups_df = find_similarity_groups(
        create_documents_df(spark, enumerate(texts)), chunk_shingles=20_000
    )
    assert rows_of(groups_df, "doc_id", "component_id") == list(enumerate(labels))
    assert 50 < len(set(labels)) < 550 and block_counts[0] < block_counts[1]


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, no_broadcast):
    rows = [(1, "one row many times")] * 3000 + [(2, " ")] * 3 + [(3, "another text")]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert rows_of(deduplicated_df, "doc_id", "text") == rows[2999:]
    assert "partial_first(packed" in get_physical_plan(deduplicated_df)


def test_link_counts_match_brute_force(spark, rng, no_broadcast):
    texts = generate_near_duplicates(rng)
    shingle_sets = list(map(shingles, texts))
    expected_counts = [
        sum(4 * len(a & b) >= 3 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    groups_df = find_similarity_groups(docs_df, chunk_shingles=10_000, count_links=True)
    assert rows_of(groups_df, "doc_id", "n_links") == list(enumerate(expected_counts))


def test_link_counting_skips_search_for_highly_similar_texts(spark, rng, monkeypatch):
    original_search = link_counts._search
    tile_counts = []

    def search_spy(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_search(tiles_df, *args)

    monkeypatch.setattr(link_counts, "_search", search_spy)
    base = generate_words(rng, 200)
    docs_df = create_documents_df(
        spark, [(n, " ".join(apply_random_edits(rng, base, 2))) for n in range(300)]
    )
    groups_df = find_similarity_groups(docs_df, count_links=True)
    assert rows_of(groups_df, "n_links") == [(299,)] * 300 and tile_counts == [0]
    assert find_similarity_groups(
        create_documents_df(spark, []), count_links=True
    ).isEmpty()


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, rng):
    text_a, text_b, text_c = (" ".join(generate_words(rng, 50)) for _ in range(3))
    rows = [
        (4, text_a),
        (4, text_a),
        (None, text_a),
        (9, f"{text_a} more"),
        (9, text_b),
        (None, text_c),
    ]
    rows += [(None, text_c), (6, None), (7, "")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [(4, text_a), (9, text_b), (None, text_c), (6, None), (7, "")]
    assert_same_rows(
        deduplicated_df.collect(),
        [(*row, None, None, *CONFLICTING_COLUMNS) for row in expected],
    )
