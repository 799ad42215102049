"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit within its target. To fill the remainder,
each document gets an exponentially distributed sampling key divided by its quality, and documents
are selected in key order until the target is reached (Efraimidis and Spirakis, "Weighted random
sampling with a reservoir", 2006).

Sizes are pre-aggregated into narrow key bands, so only the band where a source's budget runs out
needs sorting. The result is one cutoff per source, which is applied without shuffling the text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from ridelake.llm.corpus import row_hash, sanitise_text, pack_rows, split_words
from ridelake.operators.joins import lookup
from ridelake.operators.ordered import with_row_number
from ridelake.session import materialize

# Log-spaced bands keep each band's expected share of a source under 0.04%, for any weights.
_BAND_EXPR = "floor(1024 * ln(key))"
_MIN_QUALITY = 1e-9


def word_variety(row: Column, words: Column) -> Column:
    """Score lexical diversity from 0 (repetitive) to 1, roughly independent of text length."""
    return log(size(array_distinct(words)) + 1) / log(size(words) + 2)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order, nulls last. The total budget is
    ``total_share`` times the corpus word count. Each source is capped at ``max_epochs`` times its
    own word count, and the excess is redistributed to the other sources by weight.
    ``quality`` takes a struct of a document's columns and its words, and returns a sampling weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    total_share: float = 1.5
    max_epochs: int = 2
    quality: Callable[[Column, Column], Column] = word_variety
    seed: int = 0


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` for each
    input row, with sizes in words. Documents are never split, so a source misses its target by at
    most half a document, regardless of length. The result is deterministic.

    Null text has size 0, and a null source is treated as its own source. Rows with the same id,
    text and quality are sampled consecutively, for as long as they fit. Rows with a null or
    non-positive quality are sampled last. Other columns are ignored, and empty input produces
    empty output.
    """
    keyed = materialize(_with_sampling_key(docs, config).drop("packed"))
    return _with_copies(
        keyed, _compute_sampling_cutoffs(keyed, config), keyed
    ).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def sample_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row, with all its columns, once per copy selected by :func:`mix_sources`."""
    rows = _with_sampling_key(docs, config)
    keyed = materialize(rows.drop("packed"))
    sampled = _with_copies(rows, _compute_sampling_cutoffs(keyed, config), keyed)
    return sampled.selectExpr("packed", "explode(array_repeat(0, copies))").select(
        "packed.*"
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``."""
    weighted = _with_weights(sources, config.weights)
    weight = col("weight")
    max_size = col("source_size") * config.max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_size
        total_size, capped_size, uncapped_weight = weighted.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_size)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (config.total_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_scale <= scale:
            return weighted.withColumn("target", least(weight * scale, max_size)).drop(
                "weight"
            )
        scale = next_scale


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = when(lit(False), 0.0)
        for name, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(name), float(value))
        return materialize(sources).withColumn("weight", weight.otherwise(0.0))
    ordered = with_row_number(sources, "place", asc_nulls_last("source"))
    weight_array = lit([float(value) for value in weights])
    weight_idx = expr(f"int((place - 1) % {len(weights)})")
    return ordered.withColumn("weight", weight_array[weight_idx]).drop("place")


def _with_sampling_key(docs: DataFrame, config: MixConfig) -> DataFrame:
    rows = pack_rows(docs, words=split_words(sanitise_text()), row_hash=row_hash())
    hash_bits = shiftrightunsigned(xxhash64("row_hash", lit(config.seed)), 12)
    quality = nanvl(
        config.quality(col("packed"), col("words")).cast("double"), lit(0.0)
    )
    weight = least(greatest(quality, lit(_MIN_QUALITY)), lit(1 / _MIN_QUALITY))
    return rows.select(
        "packed",
        "packed.doc_id",
        "packed.source",
        "row_hash",
        size("words").cast("long").alias("size"),
        (-log((hash_bits + 0.5) / 2**52) / weight).alias("key"),
    )


def _compute_sampling_cutoffs(keyed: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and the cutoff band and key of its partial epoch.

    If the cutoff falls among duplicate rows, ``tie`` holds their ``key`` and the number that fit
    the budget (``fitting``).
    """
    banded = keyed.withColumn("band", expr(_BAND_EXPR))
    band_sizes = materialize(
        banded.groupBy("source", "band").agg(F.sum("size").alias("size"))
    )
    source_sizes = band_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = compute_source_targets(source_sizes, config).selectExpr(
        "*", "int(floor(target / greatest(source_size, 1))) AS epochs"
    )
    band_budgets = lookup(band_sizes, budgets, "source", row_id="band", null_safe=True)
    remaining = (
        col("target")
        - col("epochs") * col("source_size")
        - _cumulative_size_before("band")
    )
    cutoff_bands = materialize(
        band_budgets.withColumn("room", remaining)
        .filter("room > 0 AND room <= size")
        .select("source", "band", "room")
    )
    cutoff_band_rows = lookup(
        banded,
        cutoff_bands,
        ["source", "band"],
        "inner",
        row_id="row_hash",
        null_safe=True,
    )
    key_sizes = cutoff_band_rows.groupBy("source", "band", "room", "key").agg(
        F.sum("size").alias("size"), count("*").alias("repeats")
    )
    # Include a row if at least half of it fits in the remaining budget.
    fit_count_expr = """IF(size = 0, IF(room >= 0, repeats, 0),
                    least(repeats, floor(room * repeats / size + 0.5)))"""
    is_partial = "fitting BETWEEN 1 AND repeats - 1"
    cutoff_keys = (
        key_sizes.withColumn("room", col("room") - _cumulative_size_before("key"))
        .withColumn("fitting", expr(fit_count_expr))
        .groupBy(col("source").alias("cut_source"), col("band").alias("last_band"))
        .agg(
            expr("max(key) FILTER (WHERE fitting = repeats) AS last_key"),
            expr(f"max(struct(key, fitting)) FILTER (WHERE {is_partial}) AS tie"),
        )
    )
    cutoffs = budgets.join(cutoff_keys, expr("source <=> cut_source"), "left").drop(
        "cut_source"
    )
    return materialize(cutoffs)


def _cumulative_size_before(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order_col)) - col(
        "size"
    )


def _with_copies(rows: DataFrame, cutoffs: DataFrame, keyed: DataFrame) -> DataFrame:
    joined = lookup(
        rows, cutoffs, "source", row_id="row_hash", origin=keyed, null_safe=True
    )
    flagged = joined.withColumn(
        "is_drawn", expr(f"{_BAND_EXPR} < last_band OR key <= last_key")
    )
    if not cutoffs.filter("tie IS NOT NULL").isEmpty():
        is_tied = expr("key <=> tie.key")
        flagged = flagged.filter(~is_tied).unionByName(
            _sample_tied_rows(flagged.filter(is_tied))
        )
    return flagged.withColumn("copies", expr("epochs + IF(is_drawn, 1, 0)"))


def _sample_tied_rows(tied_rows: DataFrame) -> DataFrame:
    """Select as many tied rows as fit each source's budget, numbering each partition separately."""
    rows = materialize(tied_rows.withColumn("task", spark_partition_id()))
    partition_counts = rows.groupBy("source", "task").agg(count("*").alias("size"))
    offsets = partition_counts.withColumn(
        "before", _cumulative_size_before("task")
    ).drop("size")
    joined = lookup(rows, offsets, ["source", "task"], row_id="task", null_safe=True)
    row_num = expr(
        "before + row_number() OVER (PARTITION BY source, task ORDER BY key)"
    )
    return joined.withColumn("is_drawn", row_num <= col("tie.fitting")).drop(
        "task", "before"
    )
