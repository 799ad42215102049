"""Entry points that run the staging and multi-store jobs on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from ridelake.analytics.demand import get_rides_from_zipcode
from ridelake.functions.times import date_of
from ridelake.plans.documents import migrate_rides
from ridelake.plans.graph import build_graph
from ridelake.plans.reconciliation import reconcile_stores
from ridelake.plans.staging import stage_source
from ridelake.plans.warehouse import load_warehouse
from ridelake.session import run_in_parallel, work_folder
from ridelake.sources.links import rides_with_user
from ridelake.sources.operational import Source
from ridelake.warehouse.dates import build_ride_calendar
from ridelake.warehouse.facts import with_duration_in_micros
from ridelake.warehouse.queries import MERGE_DATE


def _create_staged_source(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> Source:
    return stage_source(
        Source.folder(spark, data_dir), work_folder(spark, "staging"), buckets
    )


def load_staged_facts(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Stage the operational tables, build the warehouse from staging and return its facts."""
    staged_source = _create_staged_source(spark, data_dir, buckets)
    weather_files = Source.folder(spark, data_dir)["weather_files"]
    warehouse = load_warehouse(
        staged_source, weather_files, work_folder(spark, "warehouse"), MERGE_DATE
    )
    return with_duration_in_micros(warehouse.fact_rides.read()).drop("load_run")


def staged_rides_from_zipcode(
    spark: SparkSession,
    data_dir: str,
    zipcode: str = "2660",
    day: date = date(2022, 11, 27),
) -> DataFrame:
    """Stage the operational tables and query them for the rides from one zip code on one day."""
    return get_rides_from_zipcode(_create_staged_source(spark, data_dir), zipcode, day)


def staged_riders_per_day(
    spark: SparkSession,
    data_dir: str,
    month_name: str = "July",
    weekday: str = "Sunday",
) -> DataFrame:
    """Stage the operational tables and count daily rides and riders for a month and weekday."""
    staged_source = _create_staged_source(spark, data_dir)
    calendar_df = build_ride_calendar(staged_source.outermost_rides(), whole_days=True)
    dates_df = calendar_df.filter(
        (col("month_name") == month_name) & (col("weekday") == weekday)
    )
    rides_df = rides_with_user(staged_source.on_dates(dates_df), "left")
    return rides_df.groupBy(date_of("starttime").alias("date")).agg(
        count("*").alias("ride_count"), count_distinct("userid").alias("rider_count")
    )


def reconcile_ride_stores(
    spark: SparkSession, data_dir: str, facts_before: date = MERGE_DATE
) -> DataFrame:
    """Build the collection, the graph and a lagging warehouse, then reconcile every ride."""
    source = Source.folder(spark, data_dir)
    work_dir = work_folder(spark, "stores")
    stores = run_in_parallel(
        spark,
        lambda: load_warehouse(
            source,
            source["weather_files"],
            f"{work_dir}/star",
            MERGE_DATE,
            rides_before=facts_before,
        ),
        lambda: migrate_rides(source, f"{work_dir}/collection"),
        lambda: build_graph(source, f"{work_dir}/graph"),
    )
    return reconcile_stores(source, *stores, f"{work_dir}/findings")
