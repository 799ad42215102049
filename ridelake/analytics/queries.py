"""Entry points for demand, station, fleet and rider queries over a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelake.analytics import demand, fleet, flows, network, riders, stations, trips
from ridelake.sources.operational import Source
from ridelake.warehouse.weather import validate_weather_files, parse_valid_reports


def station_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zip codes that have a station and therefore require weather reports."""
    return demand.station_zipcodes(Source.folder(spark, data_dir))


def rides_from_zipcode_on_day(
    spark: SparkSession,
    data_dir: str,
    zipcode: str = "2660",
    day: date = date(2022, 11, 27),
) -> DataFrame:
    """Return the rides that start in ``zipcode`` on ``day``."""
    return demand.get_rides_from_zipcode(Source.folder(spark, data_dir), zipcode, day)


def weekday_weekend_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly ride demand on weekdays and weekends."""
    return demand.compute_hourly_profile(Source.folder(spark, data_dir)["rides"])


def ride_weather_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ride with the weather at its start."""
    source = Source.folder(spark, data_dir)
    return demand.join_ride_weather(
        source, parse_valid_reports(source["weather_files"])
    )


def weather_demand_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rides per reported hour, so that common and rare weather types are comparable."""
    source = Source.folder(spark, data_dir)
    return demand.compute_weather_demand_rates(
        source, parse_valid_reports(source["weather_files"])
    )


def missing_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unusable weather reports for zip codes and hours with rides."""
    source = Source.folder(spark, data_dir)
    return demand.find_missing_weather_hours(
        source, validate_weather_files(source["weather_files"])
    )


def top_destination_by_station_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent destination district per station and hour."""
    return flows.get_top_destinations(Source.folder(spark, data_dir))


def station_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ride count and median duration per origin-destination station pair."""
    return flows.build_flow_matrix(Source.folder(spark, data_dir))


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily net vehicle inflow for planning rebalancing."""
    return stations.compute_daily_balance(Source.folder(spark, data_dir))


def station_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicles and free locks each station needs at midnight to meet daily demand."""
    return stations.compute_inventory_requirements(Source.folder(spark, data_dir))


def station_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median vehicle dwell time between rides at each station."""
    return stations.compute_dwell_times(Source.folder(spark, data_dir))


def dormant_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lock's missed uses since it was last used, to identify broken locks."""
    return stations.compute_lock_inactivity(Source.folder(spark, data_dir))


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` routes between stations by ride count."""
    routes = flows.get_busiest_routes(Source.folder(spark, data_dir), limit)
    return routes.withColumnRenamed("ride_count", "approx_rides")


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations with PageRank, weighting routes by ride count."""
    return network.compute_station_pagerank(Source.folder(spark, data_dir))


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations connected by regular traffic into service areas."""
    return network.find_service_areas(Source.folder(spark, data_dir))


def fastest_station_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest travel time to each station from the nearest city hub."""
    return network.find_fastest_paths(Source.folder(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities from ride traffic and compare them with official districts."""
    return network.detect_communities(Source.folder(spark, data_dir))


def ride_point_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's distance and speed from its start and end coordinates."""
    return trips.compute_point_distances(Source.folder(spark, data_dir)["rides"])


def nearest_station_for_lockless_rides(
    spark: SparkSession, data_dir: str, radius_m: int = 500
) -> DataFrame:
    """Find the station nearest to the end point of each ride that has no end lock."""
    return trips.find_nearest_stations(Source.folder(spark, data_dir), radius_m)


def vehicle_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle relocations between consecutive rides."""
    return fleet.find_relocations(Source.folder(spark, data_dir))


def overlapping_vehicle_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping rides on the same vehicle."""
    return fleet.find_overlapping_rides(Source.folder(spark, data_dir)["rides"])


def vehicle_use_since_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vehicles of each type by ride time since their last maintenance."""
    return fleet.compute_usage_since_maintenance(Source.folder(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of concurrent rides for fleet sizing."""
    return fleet.compute_peak_concurrency(Source.folder(spark, data_dir)["rides"])


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 ride duration per bike type and year."""
    return fleet.estimate_duration_quantiles(Source.folder(spark, data_dir))


def rider_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rider retention, with cohorts defined by month of first ride."""
    return riders.compute_cohort_retention(Source.folder(spark, data_dir))


def subscription_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewal rate per subscription type and expiry year."""
    return riders.compute_subscription_renewals(
        Source.folder(spark, data_dir)["subscriptions"]
    )


def riding_around_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's rides before and after an address change."""
    return riders.count_rides_around_address_changes(Source.folder(spark, data_dir))


def approx_riders_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct riders per start zip code."""
    return riders.estimate_riders_by_zipcode(Source.folder(spark, data_dir))
