"""Streaming join of rides and weather reports, independent of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.analytics.demand import with_weather_join_key
from ridelake.functions.times import HOUR, time_bucket
from ridelake.operators.joins import build_key_range_filter, lookup
from ridelake.session import run_in_parallel, materialize
from ridelake.sources.operational import Source
from ridelake.sources.tables import Table
from ridelake.streaming.batches import start_foreach_batch
from ridelake.warehouse.weather import parse_valid_reports

# Parquet data skipping works on integers but not timestamp_ntz, so also store an integer hour.
_KEY = {"zipcode": "string", "hour_start": "timestamp_ntz", "hour": "bigint"}
_RIDE = {"rideid": "bigint", **_KEY}
_REPORT = {**_KEY, "weather_type": "string", "temp_k": "double"}


class RideWeather:
    """A stream-stream join that stores matched rides, pending rides and reports under one path.

    Each batch joins new rides to all reports, and new reports to pending rides. Every ``fan_in``
    batches, the tables are compacted in time order and matched rides are dropped from the pending
    table. A batch scans only the hours it affects, so a late row adds one range to the scan.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 8):
        self._checkpoint = f"{path}/checkpoint"
        self._fan_in = fan_in
        self.pairs = Table(spark, f"{path}/pairs", {**_RIDE, **_REPORT})
        self.waiting = Table(spark, f"{path}/waiting_rides", _RIDE)
        self.reports = Table(spark, f"{path}/seen_reports", _REPORT)

    def start(
        self,
        rides_df: DataFrame,
        weather_files_df: DataFrame,
        source: Source,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start joining the two streams. ``source`` provides the locks and stations."""
        events_df = rides_df.select("rideid", "starttime", "startlockid").unionByName(
            weather_files_df, allowMissingColumns=True
        )

        def process_batch(batch_df: DataFrame, label: str) -> None:
            if not self.reports.has(label):
                self._compact()
            reports_df = parse_valid_reports(
                batch_df.filter("rideid IS NULL").repartition("file_name")
            )
            keyed_rides_df = with_weather_join_key(
                batch_df.filter("starttime IS NOT NULL"), source.reopened()
            )
            hour = time_bucket("hour_start", HOUR)
            reports_df, keyed_rides_df = reports_df.withColumn(
                "hour", hour
            ), keyed_rides_df.withColumn("hour", hour)
            new_rides_df, _ = run_in_parallel(
                source.spark,
                lambda: materialize(keyed_rides_df.select(*_RIDE).dropna()),
                lambda: self.reports.append(
                    reports_df.sortWithinPartitions("hour"), label
                ),
            )
            self._pair(new_rides_df, self.reports.labelled(label), label)

        return start_foreach_batch(events_df, process_batch, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Return one row per matched ride, with its weather report."""
        return self.pairs.read().drop("hour")

    def _pair(self, rides_df: DataFrame, reports_df: DataFrame, label: str) -> None:
        stored_reports_df = _filter_to_batch_hours(self.reports.read(), rides_df)
        late_matches_df = _match(
            _filter_to_batch_hours(self.waiting.read(), reports_df), reports_df
        )
        self.pairs.append(
            _match(rides_df, stored_reports_df).unionByName(late_matches_df), label
        )
        unmatched_df = _match(rides_df, stored_reports_df, "left_anti")
        self.waiting.append(unmatched_df.sortWithinPartitions("hour"), label)

    def _compact(self) -> None:
        def get_unmatched_rides(rides_df: DataFrame) -> DataFrame:
            return _match(
                rides_df,
                _filter_to_batch_hours(self.reports.read(), rides_df),
                "left_anti",
            )

        self.waiting.compact(
            "hour", "rideid", fan_in=self._fan_in, keep=get_unmatched_rides
        )
        self.reports.compact("hour", "zipcode", fan_in=self._fan_in)
        self.pairs.compact("hour", "rideid", fan_in=self._fan_in)


def _match(rides_df: DataFrame, reports_df: DataFrame, how: str = "inner") -> DataFrame:
    return lookup(rides_df, reports_df, list(_KEY), how, row_id="rideid")


def _filter_to_batch_hours(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter stored rows to ranges covering the batch's hours, which may include nearby hours."""
    return stored_df.filter(build_key_range_filter(batch_df, "hour")("hour"))
