"""An exact n-gram Jaccard self-join that groups near duplicates without enumerating all pairs.

1. Prune documents with too many unique shingles to match any other. Counting shingles in a subset
   of the hash range rules out most documents; the rest continue with their full shingle sets.
2. Deduplicate documents with identical sets into a single node.
3. Apply prefix filtering: similar nodes share one of their rarest shingles. Merge those shingles'
   posting lists into blocks keyed by their smallest set, so every similar pair shares a block.
   Lists with little overlap stay separate if merging them would exceed task capacity.
4. Run a T-occurrence search in each block and return a spanning forest of its edges.
5. Hash-partition oversized blocks into chunks in two rounds, replicating the smallest set to every
   chunk. This connects a dense component, or one built around a shared passage, in linear time.
6. If more than one chunk remains outside a block's largest component, as with templated text,
   split the block by exact multi-shingle signatures.
7. Compare any nodes still outside a block's largest component against every chunk.

No step caps or samples candidates. Shingles are compared by their 64-bit hashes.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    min_by,
    monotonically_increasing_id,
    nvl,
    row_number,
    struct,
    xxhash64,
)

from ridelake.functions.parsing import evaluate_once
from ridelake.llm.bloom import BlockedBloomFilter, bloom_prefilter
from ridelake.llm.components import flatten
from ridelake.llm.corpus import WHITESPACE_PATTERN, row_hash, sanitise_text, pack_rows
from ridelake.llm.divide_skip import merge_similar
from ridelake.llm.link_counts import count_neighbours
from ridelake.llm.shingles import shingle_set, sort_sets_by_size
from ridelake.llm.signatures import MEMBER_COLUMNS, split_blocks, build_tile_plans
from ridelake.operators.joins import lookup
from ridelake.session import configured, materialize

# The prefilter's share of the hash range, as a multiple of the fraction of a set that may differ.
_PREFILTER_MARGIN = 1.5
# Fixed overhead added to each node's shingle count, which also bounds the nodes per chunk.
_NODE_WEIGHT = 1024
_MIN_CHUNK_WEIGHT = 64 * _NODE_WEIGHT
# Each step is written to shared storage, so its shuffle files can be deleted as soon as it ends.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_similarity_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    chunk_shingles: int = 2**19,
    count_links: bool = False,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent``. Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``, ``kept``
    and ``row_hash`` for each row. ``component_id`` is the component's smallest id, and ``kept``
    flags one row with that id. ``chunk_shingles`` is the approximate maximum chunk size and does
    not affect results. Empty input returns an empty DataFrame.

    ``count_links`` adds ``n_links``, each row's exact neighbour count. This takes linear time for
    a component of close copies, but each less similar member is compared with its whole component.

    Texts that are null or have no words are never linked. Duplicate rows count as separate copies.
    Null ids sort last. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity is a percentage above 0")
    texts = docs.select(
        "doc_id", row_hash().alias("row_hash"), sanitise_text().alias("text")
    )
    prefilter_set = shingle_set(
        col("text"), words, _PREFILTER_MARGIN * (1 - percent / 100)
    )
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        profiles = materialize(
            texts.withColumn("set", prefilter_set).select(
                "doc_id",
                "row_hash",
                "set.*",
                monotonically_increasing_id().alias("row_id"),
            )
        )
        nodes = materialize(_find_candidate_nodes(profiles, percent))
        sets = materialize(_build_shingle_sets(texts, nodes, words))
        roots = _find_components(
            materialize(_build_prefix_index(sets, percent)),
            sets,
            percent,
            chunk_shingles,
        )
        nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
            "root", nvl("parent", "node")
        )
        count_cols = []
        if count_links:
            nodes_with_roots, count_cols = _with_link_counts(
                nodes_with_roots, sets, percent, chunk_shingles
            ), ["n_links"]
        return _assign_component_ids(
            profiles.drop("shingles"), nodes_with_roots, count_cols
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row per component from :func:`find_similarity_groups`, preserving all columns.

    Only candidates for removal are shuffled, and each task deduplicates identical rows first.
    """
    duplicates = find_similarity_groups(docs, words, percent).filter(
        "component_size > 1"
    )
    keep_flags = duplicates.groupBy(
        _build_row_key(col("row_hash")).alias("identity")
    ).agg(bool_or("kept").alias("once"), bool_and("kept").alias("all"))
    duplicate_keys = materialize(keep_flags.filter("NOT all").drop("all"))
    has_words = sanitise_text().rlike(f"[^{WHITESPACE_PATTERN}]")
    packed = pack_rows(docs, identity=_build_row_key(row_hash()), has_words=has_words)
    bloom = BlockedBloomFilter(duplicate_keys.select("identity"))
    candidates, unmatched = bloom.split(packed, only=packed["has_words"])
    # Repeated rows with words are always in duplicate_keys, so this drops no row that must be kept.
    flagged = candidates.dropDuplicates(["identity"]).join(
        duplicate_keys, "identity", "left"
    )
    deduplicated = flagged.filter("nvl(once, true)")
    return deduplicated.select("packed.*").union(unmatched.select("packed.*"))


def _build_row_key(hash_value: Column) -> Column:
    return struct("doc_id", hash_value.alias("row_hash"))


def _find_candidate_nodes(profiles: DataFrame, percent: int) -> DataFrame:
    """Return one ``node`` per distinct set, pruning sets with too many unique shingles to match."""
    postings = profiles.select("row_id", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("length"), F.min("row_id").alias("row_id")
    )
    unique_counts = (
        shingle_stats.filter("length = 1")
        .groupBy("row_id")
        .agg(count("*").alias("own"))
    )
    candidates = profiles.join(unique_counts, "row_id", "left").filter(
        f"size > 0 AND 100 * (size - coalesce(own, 0)) >= {percent} * size"
    )
    return candidates.groupBy("digest").agg(
        F.min("row_id").alias("node"),
        min_by("row_hash", "row_id").alias("row_hash"),
        count("*").alias("copies"),
    )


def _build_shingle_sets(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    candidate_texts = bloom_prefilter(texts, nodes.select("row_hash"))
    sets = candidate_texts.select(
        "row_hash", evaluate_once(shingle_set(col("text"), words)).alias("set")
    )
    distinct_sets = sets.select("row_hash", "set.*").dropDuplicates(
        ["row_hash", "digest"]
    )
    return distinct_sets.join(nodes, ["row_hash", "digest"]).select(
        "node", "size", "shingles"
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``list``, ``smallest``, ``node`` and ``weight`` per distinct posting list and member.

    Prefix filter: if a set requires an overlap of T, any match must share a shingle outside its
    T - 1 most frequent. Positional filter: if the rarest shared shingle has rank p, the overlap is
    at most p, so a set is pruned from a list if p is too low even for the list's smallest set.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    prefix_postings = materialize(
        lookup(postings, shared_shingles, "shingle", "inner", row_id="node")
        .withColumn("place", row_number().over(frequency_window))
        .filter(f"100L * place >= {percent} * size")
        .drop("count")
    )
    list_stats = prefix_postings.groupBy("shingle").agg(
        F.min(struct("size", "node")).alias("smallest"),
        count("*").alias("nodes"),
        bit_xor(xxhash64("node")).alias("list"),
    )
    return (
        lookup(
            prefix_postings,
            list_stats.filter("nodes > 1"),
            "shingle",
            "inner",
            row_id="node",
        )
        .filter(f"{100 + percent}L * place >= {percent} * (size + smallest.size)")
        .selectExpr(
            "list",
            "smallest.node AS smallest",
            "node",
            f"size + {_NODE_WEIGHT} AS weight",
        )
        .distinct()
    )


def _find_components(
    prefix_index: DataFrame, sets: DataFrame, percent: int, chunk_shingles: int
) -> DataFrame:
    """Search all blocks and map each linked ``node`` to its component's minimum as ``parent``."""
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged_lists = materialize(
        prefix_index.groupBy("smallest", "node", "weight").count()
    )
    weight_per_partition = (
        merged_lists.agg(F.sum("weight")).first()[0] or 0
    ) // num_partitions
    capacity = min(max(weight_per_partition, _MIN_CHUNK_WEIGHT), chunk_shingles)
    members = _assign_blocks(prefix_index, merged_lists, capacity)
    num_chunks = least(ceil(F.sum("weight") / capacity), count("*")).alias("chunks")
    oversized_blocks = materialize(
        members.groupBy("block").agg(num_chunks).filter("chunks > 1")
    )
    members_with_chunks = lookup(
        members, oversized_blocks, "block", row_id="node"
    ).fillna({"chunks": 1})
    roots = flatten(_search(_assign_chunks(members_with_chunks), sets, percent))
    if oversized_blocks.isEmpty():
        return roots
    members_with_roots = members_with_chunks.filter("chunks > 1").join(
        roots, "node", "left"
    )
    labelled = materialize(
        members_with_roots.withColumn("label", nvl("parent", "node")).select(
            MEMBER_COLUMNS
        )
    )
    pending_tasks = _build_pending_tasks(labelled, sets, percent, capacity)
    return flatten(roots.unionByName(_search(pending_tasks, sets, percent)))


def _assign_blocks(
    prefix_index: DataFrame, merged_lists: DataFrame, capacity: int
) -> DataFrame:
    """Assign nodes to blocks; ``merged_lists`` counts each node's posting lists per smallest set.

    Blocks over capacity are partitioned twice, so merging their lists must more than halve the
    total weight to be worthwhile.
    """
    skip_merge_expr = (
        f"sum(weight) > {capacity} AND sum(weight * count) <= 2 * sum(weight) AS apart"
    )
    unmerged_keys = materialize(
        merged_lists.groupBy("smallest").agg(expr(skip_merge_expr)).filter("apart")
    )
    columns = ["smallest", "node", "weight"]
    if unmerged_keys.isEmpty():
        return merged_lists.selectExpr("smallest AS block", *columns)
    flagged = lookup(prefix_index, unmerged_keys, "smallest", row_id="node")
    return materialize(
        flagged.selectExpr("IF(apart, list, smallest) AS block", *columns).distinct()
    )


def _assign_chunks(members: DataFrame) -> DataFrame:
    replicated = members.selectExpr(
        "*", "explode(IF(chunks > 1, array(0L, 1L), array(0L))) AS deal"
    )
    hash_bucket_expr = "array(pmod(xxhash64(block, deal, node), chunks))"
    chunk_expr = f"explode(IF(node = smallest, sequence(0, chunks - 1), {hash_bucket_expr})) AS chunk"
    return replicated.selectExpr("*", chunk_expr).selectExpr(
        "array(block, deal, chunk) AS task", "node", "node AS label", "node AS side"
    )


def _build_pending_tasks(
    members: DataFrame, sets: DataFrame, percent: int, capacity: int
) -> DataFrame:
    """Build tasks covering every similar pair in a block that is not already connected."""

    def join_plans(blocks: DataFrame, plans: DataFrame) -> DataFrame:
        return lookup(blocks, plans, "block", "inner", row_id="node")

    plans = materialize(build_tile_plans(members, capacity))
    tasks = _build_chunk_pairs(join_plans(members, plans.filter("rest_chunks = 1")))
    blocks_to_split = plans.filter("rest_chunks > 1").select("block")
    if blocks_to_split.isEmpty():
        return tasks
    sub_blocks = split_blocks(
        materialize(join_plans(members, blocks_to_split)), sets, percent, capacity
    )
    planned_sub_blocks = join_plans(
        sub_blocks, materialize(build_tile_plans(sub_blocks, capacity))
    )
    single_chunk_tasks = planned_sub_blocks.filter("chunks = 1").selectExpr(
        "array(block)", "node", "label", "node AS side"
    )
    return tasks.union(single_chunk_tasks).union(
        _build_chunk_pairs(planned_sub_blocks.filter("chunks > 1"))
    )


def _build_chunk_pairs(nodes: DataFrame) -> DataFrame:
    """Pair each chunk of nodes outside a block's largest component with each chunk of the block."""
    non_core_nodes = nodes.filter("label != core").selectExpr(
        "*",
        "pmod(xxhash64(node), rest_chunks) AS i",
        "explode(sequence(0, chunks - 1)) AS j",
    )
    all_nodes = nodes.selectExpr(
        "*",
        "explode(sequence(0, rest_chunks - 1)) AS i",
        "pmod(xxhash64(node), chunks) AS j",
    )
    columns = ["array(block, i, j) AS task", "node", "label"]
    return non_core_nodes.selectExpr(*columns, "0L AS side").union(
        all_nodes.selectExpr(*columns, "1L")
    )


def _search(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return edges from each label to the minimum label of its component within each task."""

    def find_edges(table: pa.Table) -> pa.Table:
        table, sorted_sets = sort_sets_by_size(table)
        labels = table["label"].to_numpy()
        roots = merge_similar(sorted_sets, labels, table["side"].to_numpy(), percent)
        return pa.table(
            {"node": labels[roots != labels], "parent": roots[roots != labels]}
        )

    tasks_with_sets = tasks.join(sets.hint("merge"), "node")
    return tasks_with_sets.groupBy("task").applyInArrow(
        find_edges, "node bigint, parent bigint"
    )


def _with_link_counts(
    nodes_with_roots: DataFrame, sets: DataFrame, percent: int, capacity: int
) -> DataFrame:
    weights = sets.selectExpr("node", f"size + {_NODE_WEIGHT} AS weight")
    nodes = materialize(nodes_with_roots.join(weights, "node"))
    multi_node_roots = nodes.filter("root != node").select("root").distinct()
    members = materialize(
        lookup(nodes, multi_node_roots, "root", "inner", row_id="node")
    )
    nodes_with_counts = nodes.join(
        count_neighbours(members, sets, percent, capacity), "node", "left"
    )
    return materialize(
        nodes_with_counts.withColumn("n_links", expr("copies - 1 + nvl(partners, 0)"))
    )


def _assign_component_ids(
    profiles: DataFrame, nodes_with_roots: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Assign each row its component and its node's ``count_cols`` (0 for rows without a node)."""
    joined = lookup(
        profiles,
        nodes_with_roots.select("digest", "root", *count_cols),
        "digest",
        row_id="row_id",
    )
    rows = materialize(
        joined.withColumn("root", coalesce("root", "row_id")).drop("digest")
    )
    components = rows.groupBy("root").agg(
        expr("min(struct(doc_id IS NULL, doc_id, row_hash, row_id)) AS first"),
        count("*").alias("rows"),
    )
    return lookup(
        rows, components.filter("rows > 1"), "root", row_id="row_id"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(rows, 1) AS component_size",
        "coalesce(first.row_id = row_id, true) AS kept",
        "row_hash",
        *(f"coalesce({name}, 0) AS {name}" for name in count_cols),
    )
