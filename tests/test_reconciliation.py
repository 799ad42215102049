"""Tests for reconciling stores with deliberately injected faults."""

from datetime import date

from pyspark.sql.functions import expr, lit

from ridelake.cli import main
from ridelake.plans.documents import migrate_rides
from ridelake.plans.graph import build_graph
from ridelake.plans.reconciliation import RIDE_TRACE_SCHEMA
from ridelake.plans.warehouse import load_warehouse
from ridelake.sources.tables import Table
from tests.support import rows_of
from tests.tables import make_ride, make_small_network, write_tables


def test_reconcile_reports_only_unexpected_discrepancies(spark, source_of, tmp_path):
    baseline_rides = [
        make_ride(1, "2019-09-22 10:00"),
        make_ride(2, None),
        make_ride(3, "2015-01-01", vehicleid=9),
    ]
    later_rides = {n: make_ride(n, "2024-01-01 10:00") for n in range(4, 10)}
    source = source_of(rides=[*baseline_rides, *(later_rides[n] for n in range(4, 9))])
    warehouse = load_warehouse(source, None, f"{tmp_path}/dw", date(2024, 1, 1))
    collection = migrate_rides(source, f"{tmp_path}/documents")
    graph = build_graph(source, f"{tmp_path}/graph")

    collection.append(collection.read().filter("rideid = 4"))
    nodes_df = graph.rides.read().withColumn(
        "user_id", expr("IF(ride_id = '5', NULL, user_id)")
    )
    unmatched_df = nodes_df.filter("ride_id = '1'").withColumn("ride_id", lit("01"))
    graph.rides.replace(nodes_df.union(unmatched_df))
    del later_rides[6]
    later_rides[7] = make_ride(7, "2024-01-01 10:00", seconds=600.000001)
    current_source_dir = write_tables(
        tmp_path / "in",
        **make_small_network(rides=[*baseline_rides, *later_rides.values()]),
    )

    store_args = [
        "--warehouse",
        warehouse.path,
        "--collection",
        collection.path,
        "--graph",
        graph.path,
    ]
    main(
        [
            "reconcile",
            "--source",
            current_source_dir,
            *store_args,
            "--findings",
            f"{tmp_path}/findings",
        ]
    )
    assert rows_of(Table(spark, f"{tmp_path}/findings", RIDE_TRACE_SCHEMA).read()) == [
        (None, 0, 0, 1, 4, None, "surplus"),
        (4, 1, 2, 1, 4, None, "surplus"),
        (5, 1, 1, 1, 3, None, "missing"),
        (6, 1, 1, 1, 4, None, "surplus"),
        (7, 1, 1, 1, 4, None, "altered"),
        (9, 0, 0, 0, 0, None, "missing"),
    ]
