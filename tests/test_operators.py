"""Test generic operators against brute force on skewed data (one key has at least 1/3 of rows)."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from statistics import median_high, median_low

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from ridelake.functions.times import MINUTE
from ridelake.operators import intervals, keys, ordered
from ridelake.operators.joins import lookup, filter_new_keys
from ridelake.operators.regression import fit_least_squares
from ridelake.operators.sizing import input_bytes
from ridelake.operators.spatial import join_nearest_site
from ridelake.session import configured
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    assert_same_rows,
    get_physical_plan,
    rows_of,
    override_conf,
)
from tests.tables import create_df

ORIGIN = datetime(1969, 12, 30)
SPAN_SCHEMA = "id int, key int, start timestamp_ntz, end timestamp_ntz"


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def spans(rng):
    """Generate intervals on a five-minute grid so many are adjacent, identical or end at midnight."""
    rows = []
    for span_id in range(400):
        start = ORIGIN + timedelta(minutes=5 * rng.randrange(2000))
        duration = timedelta(
            minutes=rng.choice([5, 5, 10, 15, 60] * 20 + [1440, 20_000])
        )
        rows.append(
            (span_id, rng.choice([0, rng.randrange(8)]), start, start + duration)
        )
    late_start = datetime(1970, 3, 1)
    return rows + [
        (400 + n, 9, late_start, late_start + timedelta(days=2)) for n in range(2)
    ]


def group_by_key(rows, key_index=1):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_index]].append(row)
    return groups


@pytest.mark.parametrize("small_side", ["table", "rows", "neither"])
def test_lookup_returns_same_rows_for_each_join_strategy(spark, rng, small_side):
    left = [(n, rng.choice([None, 5, rng.randrange(6000)])) for n in range(6000)]
    right = {key: f"{rng.random()}" for key in [None, *range(5, 30_000, 2)]}
    df = create_df(spark, "id int, key int", left)
    lookup_df = create_df(spark, "key bigint, value string", right.items())
    threshold = {
        "table": input_bytes(lookup_df),
        "rows": input_bytes(df),
        "neither": -1,
    }[small_side]

    with override_conf(spark, BROADCAST_THRESHOLD_KEY, threshold):
        joined_df = lookup(df, lookup_df, "key", row_id="id", null_safe=True)
        assert_same_rows(
            joined_df.collect(), [(n, key, right.get(key)) for n, key in left]
        )
        assert ("_salt" in get_physical_plan(joined_df)) == (small_side == "neither")
        assert ("LeftSemi" in get_physical_plan(joined_df)) == (small_side == "rows")
        unmatched_rows = lookup(
            df, lookup_df, "key", "left_anti", row_id="id"
        ).collect()
        assert_same_rows(
            unmatched_rows,
            [(n, key) for n, key in left if key is None or key not in right],
        )
        new_rows = filter_new_keys(df, lookup_df, "key").collect()
        assert_same_rows(new_rows, [(n, key) for n, key in left if key not in right])


def test_lookup_distributes_hot_and_null_keys_evenly_across_partitions(
    spark, no_broadcast
):
    df = spark.range(60_000).selectExpr("id", "array(7, NULL, id)[int(id % 3)] AS key")
    lookup_df = spark.range(60_000).selectExpr("id AS key", "-id AS value")
    with override_conf(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup(df, lookup_df, "key", row_id="id")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 1.2 * 60_000 / 8


def test_broadcast_decision_uses_decoded_size_after_projection_and_filter(
    spark, tmp_path
):
    wide_df = spark.range(2000).selectExpr("id AS key", "repeat('x', 50000) AS note")
    wide_df.coalesce(1).write.parquet(f"{tmp_path}/wide")
    lookup_df = spark.read.parquet(f"{tmp_path}/wide")
    df = spark.range(10**6).selectExpr("id", "id % 2000 AS key")

    def is_broadcast(right_df):
        return "BroadcastExchange" in get_physical_plan(
            lookup(df, right_df, "key", row_id="id")
        )

    with override_conf(spark, BROADCAST_THRESHOLD_KEY, 2 * input_bytes(lookup_df)):
        assert not is_broadcast(lookup_df)
        assert is_broadcast(lookup_df.select("key"))
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, input_bytes(lookup_df) // 10):
        assert is_broadcast(lookup_df.filter("key < 5").select("key"))


def test_surrogate_keys_are_unique_increasing_and_independent_of_partitioning(spark):
    df = spark.range(100_000).selectExpr(
        "nullif(id DIV 4, 0) AS entity", "id % 4 AS version"
    )

    def assign_keys(num_partitions):
        shuffled_df = df.repartition(num_partitions)
        return rows_of(
            keys.with_surrogate_keys(shuffled_df, "sk", "entity", ["version"], after=50)
        )

    result = assign_keys(1)
    assert result == assign_keys(5)
    assert len({key for _, _, key in result if key > 50}) == 100_000
    assert all(a[2] < b[2] for a, b in zip(result, result[1:]) if a[0] == b[0])


def test_previous_row_is_found_across_blocks(spark, spans):
    df = create_df(spark, SPAN_SCHEMA, spans)
    lagged_df = ordered.with_previous(df, "key", ["start", "id"], ["id"])
    expected = []
    for group in group_by_key(spans).values():
        ids = [row[0] for row in sorted(group, key=lambda row: (row[2], row[0]))]
        expected += zip(ids, [None, *ids])
    assert_same_rows(lagged_df.select("id", "previous.id").collect(), expected)


def test_with_previous_distributes_rows_with_same_key_and_start_across_partitions(
    spark,
):
    df = spark.range(60_000).selectExpr(
        "id", "IF(id % 9 = 0, id, -1) AS key", "0 AS start"
    )
    with override_conf(spark, "spark.sql.adaptive.enabled", "false"):
        lagged_df = ordered.with_previous(df, "key", ["start", "id"], ["id"])
        partition_counts = (
            lagged_df.groupBy(spark_partition_id()).agg(F.count("previous")).collect()
        )
    assert sum(size for _, size in partition_counts) == 53_332
    assert max(size for _, size in partition_counts) < 2 * 60_000 / 8


def test_row_numbers_are_global_and_materialized_in_few_files(spark):
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": 300,
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, many_partitions_conf):
        numbered_df = ordered.with_row_number(df, "place", desc("value"))
    assert rows_of(numbered_df) == [(value, 5000 - value) for value in range(5000)]
    assert len(numbered_df.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_median_bounds_and_ranks_match_brute_force(spark, rng):
    values = [
        (
            n,
            rng.choice([None, 1, rng.randrange(40)]),
            rng.choice([0, rng.randrange(-9000, 30_000)]),
        )
        for n in range(600)
    ]
    df = create_df(spark, "id int, key int, value bigint", values)
    groups = {
        key: [row[2] for row in group] for key, group in group_by_key(values).items()
    }

    assert_same_rows(
        ordered.compute_median_bounds(df, ["key"], "value").collect(),
        [(k, len(v), median_low(v), median_high(v)) for k, v in groups.items()],
    )
    assert_same_rows(
        ordered.with_rank(df, "key", "value", "rank", row_id="id").collect(),
        [
            (n, key, v, 1 + sum(other > v for other in groups[key]))
            for n, key, v in values
        ],
    )


def test_resolve_interval_overlaps_assigns_each_day_its_top_priority_version(
    spark, rng
):
    days = [date(2020, 1, 1) + timedelta(days=n) for n in range(12)]
    versions = []
    for key in range(60):
        change_dates = sorted(rng.choices(days, k=rng.randrange(4))) + [None]
        initial_spans = [(rng.choice(days), change_dates[0]) for _ in range(3)]
        spans = [
            *initial_spans,
            *zip(change_dates, change_dates[1:]),
            sorted(rng.sample(days, 2)),
        ]
        versions += [
            (n, key, *span) for n, span in enumerate(rng.sample(spans, len(spans) - 1))
        ]
    df = create_df(spark, "priority int, key int, start date, end date", versions)
    result = intervals.resolve_interval_overlaps(
        df, "key", "start", "end", "priority"
    ).collect()

    expected = {}
    for priority, key, start, end in reversed(versions):
        expected.update(
            {(key, day): priority for day in days if start <= day <= (end or date.max)}
        )
    actual = [
        (span.key, day, span.priority)
        for span in result
        for day in days
        if span.valid_from <= day <= span.valid_to
    ]
    assert_same_rows(
        actual, [(*key_and_day, priority) for key_and_day, priority in expected.items()]
    )


def test_merge_intervals_is_independent_of_input_batching(spark, spans):
    expected = []
    for key, group in group_by_key(spans).items():
        merged = []
        for _, _, start, end in sorted(group, key=lambda row: row[2]):
            if merged and start - merged[-1][2] <= timedelta(minutes=15):
                merged[-1] = (
                    key,
                    merged[-1][1],
                    max(end, merged[-1][2]),
                    merged[-1][3] + 1,
                )
            else:
                merged.append((key, start, end, 1))
        expected += merged

    def merge(df):
        return intervals.merge_intervals(
            df, "key", "start", "end", "weight", 15 * MINUTE
        )

    df = create_df(spark, SPAN_SCHEMA, spans).withColumn("weight", lit(1))
    partially_merged_df = merge(df.filter("id < 200")).union(
        merge(df.filter("id >= 200"))
    )
    assert_same_rows(merge(partially_merged_df).collect(), expected)


def test_overlapping_pairs_are_returned_exactly_once(spark, spans):
    df = create_df(spark, SPAN_SCHEMA, spans)
    pairs_df = intervals.find_overlapping_pairs(df, "key", "start", "end", "id")
    assert_same_rows(
        map(sorted, pairs_df.select("earlier.id", "later.id").collect()),
        [
            (a[0], b[0])
            for a, b in combinations(spans, 2)
            if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]
        ],
    )


def test_pairs_of_identical_intervals_are_distributed_across_partitions(spark):
    end = ORIGIN + timedelta(minutes=1)
    duplicates_df = create_df(
        spark, SPAN_SCHEMA, [(n, 1, ORIGIN, end) for n in range(600)]
    )
    with override_conf(spark, "spark.sql.adaptive.enabled", "false"):
        pairs_df = intervals.find_overlapping_pairs(
            duplicates_df, "key", "start", "end", "id"
        )
        partition_sizes = [
            size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == math.comb(600, 2)
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_daily_peak_concurrency_counts_intervals_crossing_midnight(spark, spans):
    timestamps = {row[2] for row in spans} | {
        ORIGIN + timedelta(days=n) for n in range(70)
    }
    expected = {}
    for timestamp in sorted(timestamps):
        concurrency = sum(start <= timestamp < end for _, _, start, end in spans)
        if concurrency > expected.get(timestamp.date(), (0,))[0]:
            expected[timestamp.date()] = (concurrency, timestamp)
    peaks_df = intervals.compute_daily_peak_concurrency(
        create_df(spark, SPAN_SCHEMA, spans), "start", "end"
    )
    assert_same_rows(
        peaks_df.collect(), [(day, *peak) for day, peak in expected.items()]
    )


def test_join_nearest_site_handles_pole_and_antimeridian(spark, rng):
    def generate_points(count):
        town = [(50 + rng.gauss(0, 0.01), 3 + rng.gauss(0, 0.01)) for _ in range(count)]
        pole = [
            (90 - abs(rng.gauss(0, 0.02)), rng.uniform(-180, 180)) for _ in range(count)
        ]
        antimeridian = [
            (rng.gauss(0, 0.01), rng.gauss(0, 0.01) % 360 - 180) for _ in range(count)
        ]
        return [
            (n, *point)
            for n, point in enumerate(
                town + pole + antimeridian + [(50.0, 3.0)] * count
            )
        ]

    def haversine_metres(a, b):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
        term = math.sin((lat_b - lat_a) / 2) ** 2
        term += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        return math.floor(2 * 6_371_000 * math.asin(math.sqrt(term)) + 0.5)

    def create_points_df(id_column, rows):
        coords_df = create_df(spark, f"{id_column} int, lat double, lon double", rows)
        return coords_df.selectExpr(id_column, "struct(lat, lon) AS point")

    points = generate_points(150)
    sites = generate_points(15)
    expected = []
    for point_id, *point in points:
        distance, site = min(
            (haversine_metres(point, site_point), site) for site, *site_point in sites
        )
        expected.append(
            (point_id, site, distance) if distance <= 500 else (point_id, None, None)
        )
    result_df = join_nearest_site(
        create_points_df("id", points),
        create_points_df("site", sites),
        500,
        row_id="id",
        tie_break=["site"],
    )
    assert_same_rows(result_df.collect(), expected)
    assert min(Counter(site is None for _, site, _ in expected).values()) > 50


def test_least_squares_matches_numpy_and_detects_collinear_features(spark, rng):
    data = np.array(
        [[rng.gauss(1000, 3), rng.randrange(2), rng.random()] for _ in range(200)]
    )
    df = create_df(spark, "a double, b double, y double", data.tolist()).repartition(3)
    fit = fit_least_squares(df, ["a", "b"], "y")
    expected = np.linalg.lstsq(np.c_[np.ones(200), data[:, :2]], data[:, 2])[0]
    assert fit.unique and fit.observations == 200
    assert [fit.intercept, *fit.slopes.values()] == pytest.approx(expected)

    collinear_df = df.selectExpr("*", "0.1 * a - b + 3 AS mixed", "16.85D AS constant")
    assert not fit_least_squares(collinear_df, ["a", "b", "mixed"], "y").unique
    assert not fit_least_squares(collinear_df, ["a", "constant"], "y").unique
    assert not fit_least_squares(df.filter("false"), ["a"], "y").unique
