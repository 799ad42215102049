"""Station, vehicle and journey views, maintained incrementally from a stream of rides."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from ridelake.analytics.stations import aggregate_station_traffic
from ridelake.functions.times import MINUTE, SECOND, elapsed, hour_start, wall_clock
from ridelake.operators.intervals import merge_intervals
from ridelake.operators.joins import lookup
from ridelake.operators.keys import last_per_key
from ridelake.operators.totals import repartition_by_input_size
from ridelake.session import materialize
from ridelake.sources.operational import Source
from ridelake.sources.tables import Table
from ridelake.streaming.batches import IncrementalAggregate, start_foreach_batch

# Maximum gap between consecutive rides in the same journey.
JOURNEY_GAP = 15 * MINUTE

_FLOW_SCHEMA = {
    "stationid": "bigint",
    "hour_start": "timestamp_ntz",
    "departures": "bigint",
    "arrivals": "bigint",
}
_POSITION_SCHEMA = {
    "vehicleid": "bigint",
    "ride_count": "bigint",
    "last_rideid": "bigint",
    "last_endtime": "timestamp_ntz",
    "endpoint": "string",
    "stationid": "bigint",
}
_JOURNEY_SCHEMA = {
    "subscriptionid": "bigint",
    "journey_start": "timestamp_ntz",
    "journey_end": "timestamp_ntz",
    "ride_count": "bigint",
}


class HourlyFlow:
    """Departure and arrival counts per station and clock hour."""

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self._counts = IncrementalAggregate(
            Table(spark, f"{path}/counts", _FLOW_SCHEMA), _sum_hourly_counts
        )

    def start(
        self, rides_df: DataFrame, source: Source, every: str | None = None
    ) -> StreamingQuery:
        """Start processing a stream of rides. ``source`` provides the locks and stations."""

        def process_batch(batch_df: DataFrame, label: str) -> None:
            counts_df = aggregate_station_traffic(
                batch_df, source.reopened(), hour_start("at").alias("hour_start")
            )
            self._counts.upsert(counts_df, label)

        return start_foreach_batch(rides_df, process_batch, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Return the hourly counts over all committed batches."""
        return self._counts.read()


def _sum_hourly_counts(hours: DataFrame) -> DataFrame:
    # Each partial aggregate has at most one row per station and hour, so there is no key skew.
    group_keys = ("stationid", "hour_start")
    return (
        repartition_by_input_size(hours, *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )


class VehiclePositions:
    """The end position of each vehicle's latest ride.

    State is bounded by the fleet size, so it is kept in Spark's state store. Each batch emits only
    the updated vehicles.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self._positions = IncrementalAggregate(
            Table(spark, f"{path}/positions", _POSITION_SCHEMA), _get_latest_positions
        )

    def start(
        self, rides_df: DataFrame, source: Source, every: str | None = None
    ) -> StreamingQuery:
        """Start processing a stream of rides. ``source`` provides the locks."""
        last_ride_expr = "struct(endtime AS last_endtime, rideid AS last_rideid, endpoint, endlockid)"
        vehicles_df = (
            rides_df.filter("vehicleid IS NOT NULL AND endtime IS NOT NULL")
            .groupBy("vehicleid")
            .agg(count("*").alias("ride_count"), expr(f"max({last_ride_expr}) AS last"))
            .select("vehicleid", "ride_count", "last.*")
        )

        def process_batch(batch_df: DataFrame, label: str) -> None:
            locks_df = source.reopened()["station_locks"].withColumnRenamed(
                "lockid", "endlockid"
            )
            # Evaluating a stateful batch commits its state, so materialize it to evaluate it once.
            positions_df = lookup(
                materialize(batch_df), locks_df, "endlockid", row_id="vehicleid"
            )
            self._positions.upsert(positions_df.select(*_POSITION_SCHEMA), label)

        return start_foreach_batch(vehicles_df, process_batch, self._checkpoint, every)

    def read(self, now: datetime) -> DataFrame:
        """Return each vehicle's latest position and its ``idle_seconds`` as of ``now``."""
        idle_seconds = greatest(
            elapsed("last_endtime", wall_clock(now), SECOND), lit(0)
        )
        return self._positions.read().withColumn("idle_seconds", idle_seconds)


def _get_latest_positions(positions: DataFrame) -> DataFrame:
    return last_per_key(positions, ["vehicleid"], ["ride_count"])


class Journeys:
    """Rides sessionized into journeys per subscription. A late ride can merge two journeys."""

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self._journeys = IncrementalAggregate(
            Table(spark, f"{path}/journeys", _JOURNEY_SCHEMA), _merge_journey_legs
        )

    def start(self, rides_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing a stream of rides."""
        legs_df = rides_df.filter("subscriptionid IS NOT NULL AND starttime <= endtime")
        legs_df = legs_df.selectExpr(
            "subscriptionid", "starttime", "endtime", "1L"
        ).toDF(*_JOURNEY_SCHEMA)
        return start_foreach_batch(
            legs_df, self._journeys.upsert, self._checkpoint, every
        )

    def read(self) -> DataFrame:
        """Return the journeys built from all committed batches."""
        return self._journeys.read()


def _merge_journey_legs(legs: DataFrame) -> DataFrame:
    return merge_intervals(legs, *_JOURNEY_SCHEMA, gap=JOURNEY_GAP)
