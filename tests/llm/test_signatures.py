"""Check that signature blocking keeps all similar pairs and scales near-linearly on templated text."""

from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from ridelake.llm.signatures import split_blocks, build_tile_plans
from ridelake.session import materialize


def generate_templated_shingles(rng, count, sentences=40, drawn=8):
    """Generate shingle sets for texts built from a shared pool of sentences.

    Each set holds the shingles of its sentences, plus four for each sentence boundary.
    """
    shingle_sets = []
    for _ in range(count):
        sentence_ids = rng.sample(range(1, sentences + 1), drawn)
        sentence_shingles = {
            100 * sentence_id + i
            for sentence_id in sentence_ids
            for i in range(8 + sentence_id % 7)
        }
        boundary_shingles = {
            -10_000 * a - 10 * b - i
            for a, b in zip(sentence_ids, sentence_ids[1:])
            for i in range(4)
        }
        shingle_sets.append(sentence_shingles | boundary_shingles)
    return shingle_sets


def split(spark, shingle_sets, threshold_percent, capacity, label="node"):
    """Put all sets in one block, each with weight 1, and return the members before and after splitting."""
    table = pa.table(
        {"node": range(len(shingle_sets)), "shingles": list(map(sorted, shingle_sets))}
    )
    df = spark.createDataFrame(table)
    shingles_df = materialize(df.selectExpr("*", "bigint(size(shingles)) AS size"))
    members_df = shingles_df.selectExpr(
        "0L AS block", "node", f"{label} AS label", "1L AS weight"
    )
    return members_df, split_blocks(
        members_df, shingles_df, threshold_percent, capacity
    )


def compute_tiling_cost(members_df, capacity):
    return build_tile_plans(members_df, capacity).groupBy().sum("cost").first()[0] or 0


@pytest.mark.parametrize("percent", [75, 90])
def test_every_similar_pair_shares_a_block(spark, rng, percent):
    shingle_sets = generate_templated_shingles(rng, 700, sentences=9, drawn=4)
    # Add sets that share one phrase and nothing else, then a pair with exactly 75% Jaccard similarity.
    shingle_sets += [{*range(10**6, 10**6 + 60), 2 * 10**6 + n} for n in range(25)]
    shingle_sets += [set(range(3 * 10**6, 3 * 10**6 + size)) for size in (30, 40)]
    members_df, split_df = split(spark, shingle_sets, percent, 10)
    blocks_by_node = defaultdict(set)
    for row in split_df.collect():
        blocks_by_node[row.node].add(row.block)
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        (a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= percent * len(x | y)
    ]
    assert len(similar_pairs) > 300 and all(
        blocks_by_node[a] & blocks_by_node[b] for a, b in similar_pairs
    )
    assert compute_tiling_cost(split_df, 10) < compute_tiling_cost(members_df, 10) / 5


def test_cost_scales_near_linearly_on_templated_sets(spark, rng):
    small_cost, large_cost = (
        compute_tiling_cost(
            split(spark, generate_templated_shingles(rng, n), 75, 400)[1], 400
        )
        for n in (4000, 16000)
    )
    assert large_cost < 5 * small_cost and large_cost < 10 * 16000


def test_block_of_two_dense_similar_clusters_is_not_split(spark, rng):
    cluster_shingles = range(200, 208), range(300, 308)
    shingle_sets = [
        {*rng.sample(range(100), 97), *cluster_shingles[n % 2]} for n in range(80)
    ]
    members_df, split_df = split(spark, shingle_sets, 75, 10, label="node % 2")
    assert sorted(split_df.collect()) == sorted(members_df.collect())
