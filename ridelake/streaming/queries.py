"""Entry points that run each streaming job over all available input and return its result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridelake.graph.queries import IDLE_UNTIL
from ridelake.plans.warehouse import load_dimensions
from ridelake.session import work_folder
from ridelake.sources.operational import Source, stream_table
from ridelake.streaming.documents import DeduplicatedDocuments
from ridelake.streaming.rides import HourlyFlow, Journeys, VehiclePositions
from ridelake.streaming.warehouse import start_client_versions, start_fact_load
from ridelake.streaming.weather import RideWeather
from ridelake.warehouse.clients import load_clients
from ridelake.warehouse.facts import with_duration_in_micros
from ridelake.warehouse.queries import MERGE_DATE, create_warehouse


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions, stream the rides into the fact table, and return the facts."""
    source = Source.folder(spark, data_dir)
    warehouse = create_warehouse(spark)
    load_dimensions(warehouse, source, source["weather_files"], MERGE_DATE)
    start_fact_load(
        stream_table(spark, data_dir, "rides"), source, warehouse
    ).awaitTermination()
    facts_df = with_duration_in_micros(warehouse.fact_rides.read())
    return facts_df.drop("client_sk", "start_lock_sk", "end_lock_sk", "load_run")


def stream_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the client dimension, apply the stream of rider updates, and return the dimension."""
    source = Source.folder(spark, data_dir)
    warehouse = create_warehouse(spark)
    load_clients(warehouse.dim_clients, source, MERGE_DATE)
    updates_df = stream_table(spark, data_dir, "rider_updates")
    start_client_versions(updates_df, source, warehouse).awaitTermination()
    return warehouse.dim_clients.read().drop("email")


def stream_ride_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ride and weather report streams, and return the matched rides."""
    job = RideWeather(spark, work_folder(spark, "ride-weather"))
    rides_df, weather_files_df = (
        stream_table(spark, data_dir, name) for name in ("rides", "weather_files")
    )
    job.start(
        rides_df, weather_files_df, Source.folder(spark, data_dir)
    ).awaitTermination()
    return job.read()


def stream_document_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived exports and return deduplicated rides, each with its first vehicle id."""
    job = DeduplicatedDocuments(spark, work_folder(spark, "documents"))
    job.start(stream_table(spark, data_dir, "ride_archive")).awaitTermination()
    first_vehicle_expr = "get(vehicle_info, 0).vehicleid AS vehicleid"
    return job.read().selectExpr("* EXCEPT (vehicle_info)", first_vehicle_expr)


def stream_station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rides and return departures and arrivals per station and hour."""
    job = HourlyFlow(spark, work_folder(spark, "hourly-flow"))
    rides_df = stream_table(spark, data_dir, "rides")
    job.start(rides_df, Source.folder(spark, data_dir)).awaitTermination()
    return job.read()


def stream_vehicle_positions(
    spark: SparkSession, data_dir: str, now: datetime = IDLE_UNTIL
) -> DataFrame:
    """Stream the rides and return each vehicle's last known position and idle time."""
    job = VehiclePositions(spark, work_folder(spark, "positions"))
    rides_df = stream_table(spark, data_dir, "rides")
    job.start(rides_df, Source.folder(spark, data_dir)).awaitTermination()
    return job.read(now)


def stream_subscription_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the ride stream by subscription and return the resulting journeys."""
    job = Journeys(spark, work_folder(spark, "journeys"))
    job.start(stream_table(spark, data_dir, "rides")).awaitTermination()
    return job.read()
