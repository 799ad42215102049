"""Cluster stations by hourly arrivals to distinguish home, work and leisure usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit

from ridelake.session import materialize
from ridelake.sources.links import with_station
from ridelake.sources.operational import Source

_HOURS = range(24)
_MAX_ITERATIONS = 1000


def build_arrival_profiles(source: Source, min_arrivals: int) -> DataFrame:
    """Build a ``profile`` of 24 hourly arrival shares per station with at least ``min_arrivals``."""
    rides = with_station(source["rides"].filter("endtime IS NOT NULL"), source, "end")
    shares_sql = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in _HOURS)
    return (
        rides.selectExpr("end_stationid AS stationid", "hour(endtime) AS hour")
        .groupBy("stationid")
        .agg(count("*").alias("arrivals"), expr(f"array({shares_sql}) AS profile"))
        .filter(col("arrivals") >= min_arrivals)
    )


def cluster_stations(
    source: Source, num_clusters: int = 3, min_arrivals: int = 50
) -> DataFrame:
    """Return each station's k-means ``cluster`` and its profile's distance to the centroid."""
    profiles = materialize(build_arrival_profiles(source, min_arrivals))
    num_clusters = len(profiles.select("profile").distinct().take(num_clusters))
    if num_clusters > 1:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster", initSteps=5, tol=1e-12, seed=1
        )
        model = kmeans.setMaxIter(_MAX_ITERATIONS).fit(vectors)
        if model.summary.numIter == _MAX_ITERATIONS:
            raise RuntimeError(
                f"The clusters have not settled after {_MAX_ITERATIONS} steps"
            )
        assignments = materialize(model.transform(vectors).drop("features"))
    else:
        assignments = profiles.withColumn("cluster", lit(0))
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = assignments.groupBy("cluster").agg(
        expr(f"array({means_sql}) AS centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of stations.
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        "stationid",
        "arrivals",
        "cluster",
        f"sqrt({squared_distance_sql}) AS centre_distance",
    )
