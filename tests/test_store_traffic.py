"""Tests for shuffle and write behaviour when building the graph store."""

import gzip

from ridelake.graph.extracts import EXTRACT_SCHEMAS, build_source_extracts
from ridelake.plans.graph import build_graph
from tests.large_network import (
    BROADCAST_THRESHOLD_BYTES,
    generate_rides,
    generate_subscribers,
)
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    get_physical_plan,
    rows_of,
    override_conf,
)
from tests.tables import make_ride


def test_ride_extract_looks_up_users_without_shuffle(spark, source_of):
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, BROADCAST_THRESHOLD_BYTES):
        rides_df = build_source_extracts(
            source_of(rides=generate_rides(), **generate_subscribers())
        )["rides.csv"]
        assert "Exchange hashpartitioning" not in get_physical_plan(rides_df)
    expected = [(n, n % 1000 if n < 2000 else None) for n in range(2100)]
    assert rows_of(rides_df, "rideid", "userid") == expected


def test_graph_is_built_from_compressed_extracts(source_of, tmp_path):
    graph = build_graph(
        source_of(rides=[make_ride(7, "2021-03-01 10:00")]), str(tmp_path)
    )
    assert rows_of(graph.rides.read(), "ride_id", "user_id") == [("7", "1")]
    (part_file,) = tmp_path.glob("extracts/rides.csv/*/part-*")
    header, line = gzip.decompress(part_file.read_bytes()).decode().splitlines()
    assert header == EXTRACT_SCHEMAS["rides.csv"].header and line.startswith("7,")
