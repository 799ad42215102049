"""Command-line interface: ``python -m ridelake COMMAND``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from ridelake.analytics import queries as analytics_queries
from ridelake.documents import queries as document_queries
from ridelake.documents import search
from ridelake.documents.collection import Collection, import_files
from ridelake.graph import paths
from ridelake.graph import queries as graph_queries
from ridelake.graph.extracts import EXTRACT_SCHEMAS
from ridelake.graph.store import Graph, GraphStore
from ridelake.models import queries as model_queries
from ridelake.plans import queries as plan_queries
from ridelake.plans.documents import migrate_rides
from ridelake.plans.graph import build_graph, load_delivery
from ridelake.plans.reconciliation import reconcile_stores
from ridelake.plans.staging import stage_source
from ridelake.plans.warehouse import deliver_late, load_warehouse
from ridelake.session import build_session, run_folder
from ridelake.sources.database import SOURCE_SETTING_PREFIX, Database
from ridelake.sources.files import read_files
from ridelake.sources.folders import SUCCESS_MARKER
from ridelake.sources.operational import Source, stream_table
from ridelake.sources.staging import StagedSource
from ridelake.streaming import queries as streaming_queries
from ridelake.streaming.warehouse import (
    start_client_versions,
    start_fact_load,
    start_weather_reports,
)
from ridelake.warehouse import clients, publish, quality, reports, spot_checks, weather
from ridelake.warehouse import queries as warehouse_queries
from ridelake.warehouse.database_load import load_database_facts
from ridelake.warehouse.layout import cluster_facts, read_clustered_star
from ridelake.warehouse.store import StarSchema, Warehouse

REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "rides_by_weekday": reports.rides_by_weekday,
    "distance_by_weekday": lambda star: reports.sum_distance_by(
        star, "day_of_week", "weekday"
    ),
    "distance_by_quarter": lambda star: reports.sum_distance_by(star, "quarter"),
    "distance_by_month": lambda star: reports.sum_distance_by(star, "month"),
    "distance_in_periods": reports.distance_in_periods,
    "rides_by_weather": reports.rides_by_weather,
    "busiest_month_by_zipcode": reports.busiest_month_by_zipcode,
    "rides_by_residence_city": reports.rides_by_residence_city,
    "lock_usage": reports.lock_usage,
    "cancellation_effect": reports.cancellation_effect,
    "popular_days_by_season": reports.popular_days_by_season,
    "round_trip_share": reports.round_trip_share,
    "ride_summary_cube": reports.summary_cube,
    "constraint_violations": quality.constraint_violations,
    "table_sizes": quality.table_sizes,
}

_QUERY_MODULES = (
    warehouse_queries,
    document_queries,
    graph_queries,
    analytics_queries,
    streaming_queries,
    model_queries,
    plan_queries,
)
# All public functions that take a SparkSession and a directory of input tables.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}

# Commands with one subcommand per query, mapped to (description, query functions by name).
_QUERY_COMMANDS: dict[str, tuple[str, dict[str, Callable[..., DataFrame]]]] = {
    "query": ("Run one of the listed queries on a folder of <table>.parquet.", QUERIES),
    "check": (
        "Trace rides, facts or a client through a stored warehouse.",
        {
            "rides": spot_checks.traced_rides,
            "facts": spot_checks.traced_facts,
            "client": clients.client_history,
            "ride": spot_checks.stored_ride,
            "months": quality.month_summary,
        },
    ),
    "search": (
        "Search a stored document collection.",
        {
            "period": search.first_in_period,
            "bike-type": search.with_bike_type,
            "long-rides": search.longer_than,
            "startpoints": search.count_by_startpoint,
        },
    ),
    "paths": (
        "Query a stored graph.",
        {
            "top-vehicles": paths.top_vehicles,
            "destinations": paths.destination_districts,
            "connections": paths.district_connections,
            "idle-vehicles": paths.idle_vehicles,
        },
    ),
}

_OUTPUT_HELP = "a new Parquet folder; without it, 50 rows are shown"
_SOURCE_HELP = (
    "a folder of <table>.parquet, staged:FOLDER for a staging folder, or a jdbc: url"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "schema":
        print(publish.schema_script())
    else:
        spark = SparkSession.getActiveSession() or build_session()
        print(f"Intermediate results go to {run_folder(spark)}", file=sys.stderr)
        args.run(spark, args)


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the operational tables to a staging folder."""
    stage_source(_open_source(spark, args.source), args.target, args.buckets)


def _run_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or incrementally update the star schema."""
    load_warehouse(
        _open_source(spark, args.source),
        args.weather,
        args.target,
        args.run_date,
        weather_folders=args.weather_folders,
        run_id=args.run_id,
        reset=args.reset,
        whole_days=args.whole_days,
        calendar_until=args.calendar_until,
        null_unknown_distance=args.null_unknown_distance,
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a stored warehouse."""
    warehouse = _open_warehouse(spark, args.warehouse)
    star = read_clustered_star(warehouse) if args.clustered else warehouse.star()
    _write_or_show(REPORTS[args.name](star), args.output)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the five tables of a stored warehouse."""
    _write_or_show(
        _open_warehouse(spark, args.warehouse).star().sql(args.statement), args.output
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new files from a folder of <table>.parquet into an existing warehouse."""
    start_query = {"rides": start_fact_load, "rider_updates": start_client_versions}[
        args.table
    ]
    stream_df = stream_table(spark, args.tables, args.table)
    source = Source.folder(spark, args.tables)
    warehouse = _open_warehouse(spark, args.warehouse)
    start_query(stream_df, source, warehouse, args.every).awaitTermination()


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest late-arriving rider updates and weather reports, and restate the stored facts."""
    warehouse = _open_warehouse(spark, args.warehouse)
    updates = (
        Source.folder(spark, args.changes)["rider_updates"] if args.changes else None
    )
    weather_files = read_files(spark, args.weather) if args.weather else None
    source = _open_source(spark, args.source)
    months = deliver_late(
        warehouse, source, updates, weather_files, args.run_id, args.everything
    )
    print(
        "Rewritten months:", ", ".join(f"{month:%Y-%m}" for month in months) or "none"
    )


def _run_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest weather reports from new dated subfolders."""
    warehouse = _open_warehouse(spark, args.warehouse)
    if args.every:
        start_weather_reports(
            args.folders, warehouse, args.every, args.marker
        ).awaitTermination()
    else:
        folders = weather.ingest_new_folders(warehouse, args.folders, args.marker)
        print("New folders:", ", ".join(folders) or "none")


def _run_move_client(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record a client's address change as a new version (SCD Type 2)."""
    dim_clients = _open_warehouse(spark, args.warehouse).dim_clients
    outcome = clients.move_client(
        dim_clients, args.clientid, args.address, args.run_date
    )
    print(f"Client {args.clientid} {outcome}.")


def _run_correct_client(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the address on a client's active rows without adding a version (SCD Type 1)."""
    dim_clients = _open_warehouse(spark, args.warehouse).dim_clients
    clients.correct_address(dim_clients, args.clientid, args.address)


def _run_cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of the fact table clustered by month and postcode."""
    cluster_facts(_open_warehouse(spark, args.warehouse))


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync a warehouse to a relational database."""
    star = _open_warehouse(spark, args.warehouse).star()
    database = Database.from_settings(spark, args.url)
    if not database.has_table("fact_rides"):
        publish.publish(star, database)
    # An initial publish that was interrupted and resumed may have left stale dimension rows.
    for table, counts in publish.synchronize(star, database).items():
        print(
            f"{table}:",
            ", ".join(f"{n} {kind}" for kind, n in counts.items()) or "up to date",
        )


def _run_load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new rides directly into a database star schema and list the skipped rides."""
    source_db = Database.from_settings(spark, prefix=SOURCE_SETTING_PREFIX)
    address = args.source or (source_db and source_db.url)
    target_db = Database.from_settings(spark, args.url)
    if not (address and target_db):
        raise SystemExit(
            "Name both databases, by --source and --url or in the settings."
        )
    weather_files = read_files(spark, args.weather) if args.weather else None
    _write_or_show(
        load_database_facts(_open_source(spark, address), weather_files, target_db),
        args.output,
    )


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile a stored warehouse, collection and graph against the source, ride by ride."""
    graph = GraphStore(spark, args.graph)
    graph.rides.require()
    stores = (
        _open_warehouse(spark, args.warehouse),
        _open_collection(spark, args.collection),
        graph,
    )
    source = _open_source(spark, args.source)
    results = reconcile_stores(source, *stores, args.findings, args.disjoint)
    results.groupBy("status").count().orderBy("status").show()


def _documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate rides to a document collection."""
    migrate_rides(
        _open_source(spark, args.source), args.target, args.disjoint, args.run_id
    )


def _run_import_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a folder of JSON array files into a document collection."""
    import_files(
        Collection(spark, args.target), read_files(spark, args.files), in_ranges=True
    )


def _run_graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or update the property graph."""
    build_graph(_open_source(spark, args.source), args.target, args.run_id)


def _run_import_extracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder with the five CSV extracts into the property graph."""
    store = GraphStore(spark, args.target)
    store.delivery(args.delivery).stage_files(
        {name: f"{args.files}/{name}" for name in EXTRACT_SCHEMAS}
    )
    load_delivery(store, args.delivery)


def _run_query(
    question: Callable, spark: SparkSession, args: argparse.Namespace
) -> None:
    """Run a query function, resolving its datasets and other arguments from the CLI options."""
    kwargs = {}
    for name in inspect.signature(question).parameters:
        if name == "spark":
            kwargs[name] = spark
        elif name in _INPUTS:
            kwargs[name] = _INPUTS[name][1](spark, getattr(args, name))
        else:
            kwargs[name] = getattr(args, name)
    _write_or_show(question(**kwargs), args.output)


def _open_source(spark: SparkSession, address: str) -> Source:
    if address.startswith("jdbc:"):
        return Source.database(
            Database.from_settings(spark, address, SOURCE_SETTING_PREFIX)
        )
    if address.startswith("staged:"):
        return StagedSource(spark, address.removeprefix("staged:"))
    return Source.folder(spark, address, check=True)


def _open_warehouse(spark: SparkSession, path: str) -> Warehouse:
    warehouse = Warehouse(spark, path)
    warehouse.fact_rides.require()
    return warehouse


def _open_collection(spark: SparkSession, path: str) -> Collection:
    return Collection(spark, path).require()


def _open_graph(spark: SparkSession, path: str) -> Graph:
    store = GraphStore(spark, path)
    store.rides.require()
    return store.graph()


# Query parameters that refer to stored datasets, mapped to (CLI option, loader function).
_INPUTS: dict[str, tuple[str, Callable[[SparkSession, str], object]]] = {
    "data_dir": ("--tables", lambda spark, path: path),
    "source": ("--source", _open_source),
    "star": ("--warehouse", lambda *args: _open_warehouse(*args).star()),
    "dim_clients": (
        "--warehouse",
        lambda *args: _open_warehouse(*args).dim_clients.read(),
    ),
    "facts": ("--warehouse", lambda *args: _open_warehouse(*args).fact_rides),
    "collection": ("--collection", _open_collection),
    "documents": ("--collection", lambda *args: _open_collection(*args).read()),
    "graph": ("--graph", _open_graph),
}


def _add_query_options(subparser: argparse.ArgumentParser, question: Callable) -> None:
    """Bind a query function to a subparser and add an option for each of its parameters."""
    subparser.set_defaults(run=partial(_run_query, question))
    subparser.add_argument("--output", help=_OUTPUT_HELP)
    for name, parameter in inspect.signature(question).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if name in _INPUTS:
            subparser.add_argument(
                _INPUTS[name][0], dest=name, metavar="PATH", required=True
            )
        elif param_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif name != "spark":
            parse = (
                param_type.fromisoformat
                if param_type in (date, datetime, time)
                else param_type
            )
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag, type=parse, default=parameter.default, required=required
            )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridelake", description="Bike-share analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *required_flags: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for flag in required_flags:
            help_text = _SOURCE_HELP if flag == "--source" else None
            command.add_argument(flag, required=True, help=help_text)
        return command

    stage = add_command("stage", _stage, "--source", "--target")
    stage.add_argument(
        "--buckets", type=int, help="tasks that join rides and subscriptions"
    )
    warehouse = add_command("warehouse", _run_warehouse, "--source", "--target")
    warehouse.add_argument("--weather", help="a folder of hourly JSON reports")
    warehouse.add_argument(
        "--weather-folders", help="a folder of dated subfolders of reports"
    )
    warehouse.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    warehouse.add_argument(
        "--run-id", default="", help="a run of this name is made only once"
    )
    warehouse.add_argument(
        "--reset", action="store_true", help="empty the warehouse first"
    )
    warehouse.add_argument(
        "--whole-days", action="store_true", help="always load the last day"
    )
    warehouse.add_argument(
        "--calendar-until", type=date.fromisoformat, help="for rides to come"
    )
    warehouse.add_argument(
        "--null-unknown-distance", action="store_true", help="never measure from (0,0)"
    )
    report = add_command("report", _run_report, "--warehouse")
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--clustered", action="store_true", help="read the facts laid out by month"
    )
    sql = add_command("sql", _run_sql, "--warehouse")
    sql.add_argument("statement")
    stream = add_command("stream", _run_stream, "--tables", "--warehouse")
    stream.add_argument("table", choices=["rides", "rider_updates"])
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when up to date"
    )
    restate = add_command(
        "restate", _run_restate, "--source", "--warehouse", "--run-id"
    )
    restate.add_argument(
        "--changes", help="a folder with the late rider_updates.parquet"
    )
    restate.add_argument("--weather", help="a folder of late hourly JSON reports")
    restate.add_argument(
        "--everything", action="store_true", help="check all facts, not the late"
    )
    ingest_weather = add_command("weather", _run_weather, "--folders", "--warehouse")
    ingest_weather.add_argument(
        "--marker", default=SUCCESS_MARKER, help="the file that completes a subfolder"
    )
    ingest_weather.add_argument(
        "--every", help="such as '1 hour'; without it, stop when up to date"
    )
    correct_client = add_command(
        "correct-client", _run_correct_client, "--warehouse", "--address"
    )
    move_client = add_command(
        "move-client", _run_move_client, "--warehouse", "--address"
    )
    move_client.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    add_command("cluster", _run_cluster, "--warehouse")
    add_command("publish", _run_publish, "--warehouse", "--url")
    load_db = add_command("load-database", _run_load_database)
    load_db.add_argument(
        "--source", help=f"{_SOURCE_HELP}; by default, that in the settings"
    )
    load_db.add_argument(
        "--url", help="the warehouse's database; by default, that in the settings"
    )
    load_db.add_argument("--weather", help="a folder of hourly JSON reports")
    store_flags = ("--warehouse", "--collection", "--graph")
    reconcile = add_command(
        "reconcile", _run_reconcile, "--source", *store_flags, "--findings"
    )
    reconcile.add_argument(
        "--disjoint", action="store_true", help="no ride was exported twice"
    )
    documents = add_command("documents", _documents, "--source", "--target")
    documents.add_argument(
        "--disjoint", action="store_true", help="export no ride twice"
    )
    add_command("import-documents", _run_import_documents, "--files", "--target")
    graph = add_command("graph", _run_graph, "--source", "--target")
    add_command(
        "import-extracts", _run_import_extracts, "--files", "--target", "--delivery"
    )
    for group, (description, queries) in _QUERY_COMMANDS.items():
        group_parser = commands.add_parser(
            group, help=description, description=description
        )
        subcommands = group_parser.add_subparsers(metavar="name", required=True)
        for name, query in queries.items():
            doc = inspect.getdoc(query)
            command = subcommands.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            _add_query_options(command, query)
    commands.add_parser("list", help="List the queries.")
    commands.add_parser("schema", help="Print the star schema as a PostgreSQL script.")

    for command in (correct_client, move_client):
        command.add_argument("--clientid", type=int, required=True)
    for command in (documents, graph):
        command.add_argument(
            "--run-id", default="initial", help="same id resumes, new id updates"
        )
    for command in (report, sql, load_db):
        command.add_argument("--output", help=_OUTPUT_HELP)
    return parser
