"""Graph analytics with stations as nodes and ride routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from ridelake.analytics.flows import (
    ROUTE_KEYS,
    get_rides_between_stations,
    count_rides_by_route,
    compute_route_durations,
)
from ridelake.operators import networks
from ridelake.operators.joins import lookup
from ridelake.operators.keys import first_per_key
from ridelake.session import materialize
from ridelake.sources.operational import Source
from ridelake.warehouse.locks import clean_name

# Edges with fewer rides than this are treated as noise.
MIN_ROUTE_RIDES = 3


def compute_station_pagerank(source: Source) -> DataFrame:
    """Compute each station's PageRank ``score``, weighting routes by ride count."""
    edges = materialize(count_rides_by_route(source).toDF("src", "dst", "weight"))
    return networks.page_rank(_build_station_nodes(source), edges).toDF(
        "stationid", "score"
    )


def find_service_areas(source: Source, min_rides: int = MIN_ROUTE_RIDES) -> DataFrame:
    """Find service areas: connected components over edges with at least ``min_rides`` rides."""
    edges = _build_undirected_edges(source).filter(col("weight") >= min_rides)
    components = networks.connected_components(_build_station_nodes(source), edges)
    return components.toDF("stationid", "area_id", "area_size")


def find_fastest_paths(source: Source, min_rides: int = MIN_ROUTE_RIDES) -> DataFrame:
    """Find the shortest travel time from any hub to each station.

    A hub is the station with the most departures in its city. Paths use only routes with at
    least ``min_rides`` rides, with the median duration as the edge cost.
    """
    edges = materialize(
        compute_route_durations(source, min_seconds=1)
        .filter("start_stationid != end_stationid")
        .selectExpr(
            "start_stationid AS src",
            "end_stationid AS dst",
            "row_count",
            "lower_middle AS cost",
        )
    )
    station_cities = (
        source["stations"]
        .filter("cityid IS NOT NULL")
        .selectExpr("stationid AS node", "cityid")
    )
    departures = edges.groupBy(col("src").alias("node")).agg(
        F.sum("row_count").alias("rides")
    )
    hubs = first_per_key(
        departures.join(station_cities, "node"), ["cityid"], ["-rides", "node"]
    )
    paths = networks.shortest_paths(hubs, edges.filter(col("row_count") >= min_rides))
    return (
        _build_station_nodes(source)
        .join(paths, "node", "left")
        .selectExpr(
            "node AS stationid", "origin AS hub_stationid", "total AS travel_seconds"
        )
    )


def detect_communities(source: Source, resolution: float = 1.0) -> DataFrame:
    """Detect densely connected station communities and compare them with official districts.

    Detection runs within each service area, because on a multi-city graph the communities would
    simply be the cities. Returns each station's ``area_id``, ``community_id``, ``community_size``
    and cleaned ``district``, its community's most common district (``community_district``), and
    whether the two districts match.
    """
    edges = materialize(_build_undirected_edges(source))
    frequent_edges = edges.filter(col("weight") >= MIN_ROUTE_RIDES)
    components = networks.connected_components(
        _build_station_nodes(source), frequent_edges
    )
    regions = materialize(components.selectExpr("node", "component AS region"))
    node_communities = regions.join(
        networks.communities(regions, edges, resolution), "node"
    )
    districts = source["stations"].select(
        "stationid", clean_name("district").alias("district")
    )
    station_communities = node_communities.toDF(
        "stationid", "area_id", "community_id", "community_size"
    )
    members = station_communities.join(districts, "stationid")
    top_districts = (
        members.groupBy("community_id", "district")
        .count()
        .groupBy("community_id")
        .agg(expr("min_by(district, struct(-count, district)) AS community_district"))
    )
    enriched_members = lookup(
        members, top_districts, "community_id", row_id="stationid"
    )
    return enriched_members.selectExpr(
        "*", "district = community_district AS matches_district"
    )


def _build_station_nodes(source: Source) -> DataFrame:
    return source["stations"].selectExpr("stationid AS node")


def _build_undirected_edges(source: Source) -> DataFrame:
    """Build one edge per station pair, with the total rides in both directions as ``weight``."""
    endpoints = [least(*ROUTE_KEYS).alias("src"), greatest(*ROUTE_KEYS).alias("dst")]
    return (
        get_rides_between_stations(source)
        .groupBy(*endpoints)
        .agg(count("*").alias("weight"))
    )
