"""Search newly built or imported ride documents."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
)

from ridelake.documents.collection import Collection, parse_timestamp_fields
from ridelake.documents.nesting import DOCUMENT_SCHEMA
from ridelake.functions.nested import nested_contains
from ridelake.functions.times import MILLISECOND, month_start, time_bucket, wall_clock


def filter_by_start_time(
    documents: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the documents with ``start <= starttime < end``."""
    starttime = col("starttime")
    return documents.filter(
        (starttime >= wall_clock(start)) & (starttime < wall_clock(end))
    )


def get_earliest_documents(documents: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` documents ordered by start time, then ride id."""
    sort_cols = [asc_nulls_last("starttime"), asc_nulls_last("rideid")]
    return documents.orderBy(*sort_cols).limit(limit)


def first_in_period(
    collection: Collection, start: datetime, end: datetime, limit: int
) -> DataFrame:
    """Return the earliest stored documents in a period, skipping files outside its date range."""
    candidates = collection.on_days(start.date(), end.date())
    return get_earliest_documents(filter_by_start_time(candidates, start, end), limit)


def with_bike_type(documents: DataFrame, description: str) -> DataFrame:
    """Return the documents in which any nested bike type has exactly this description."""
    field_path = "vehicle_info.bike_lot.bike_type.biketypedescription"
    return documents.filter(nested_contains(field_path, description))


def longer_than(documents: DataFrame, milliseconds: int) -> DataFrame:
    """Return documents whose ``duration_ms`` exceeds a threshold, using times truncated to ms."""
    parsed_df = parse_timestamp_fields(
        documents.withColumn("ended", col("endtime")), "starttime", "ended"
    )
    duration = time_bucket("ended", MILLISECOND) - time_bucket("starttime", MILLISECOND)
    duration_df = parsed_df.withColumn("duration_ms", duration).drop("ended")
    return duration_df.filter(col("duration_ms") > milliseconds)


def count_by_startpoint(documents: DataFrame) -> DataFrame:
    """Count documents per exact start point string, sorted by descending count."""
    counts = documents.groupBy("startpoint").agg(count("*").alias("ride_count"))
    return counts.orderBy(desc("ride_count"))


def find_duplicates(documents: DataFrame) -> DataFrame:
    """Find rides imported more than once and list the fields that differ between copies.

    Comparing each field's min and max avoids a self-join. Fields are wrapped in a struct so that
    nulls are included in the comparison.
    """
    diff_exprs = ", ".join(
        f"IF(min(struct({name})) != max(struct({name})), '{name}', NULL)"
        for name in DOCUMENT_SCHEMA
        if name != "rideid"
    )
    return (
        documents.filter("rideid IS NOT NULL")
        .groupBy("rideid")
        .agg(
            count("*").alias("copies"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
            expr(f"concat_ws(',', {diff_exprs}) AS differing_fields"),
        )
        .filter("copies > 1")
    )


def summarise_by_month(documents: DataFrame) -> DataFrame:
    """Summarise document counts, distinct rides and nested field coverage by start month."""
    has_type = (
        "exists(vehicle_info, v -> exists(v.bike_lot, lot -> size(lot.bike_type) > 0))"
    )
    return documents.groupBy(month_start("starttime").alias("month")).agg(
        count("*").alias("documents"),
        count_distinct("rideid").alias("ride_count"),
        count("vehicle_info").alias("with_vehicle"),
        count_if(expr(has_type)).alias("with_bike_type"),
        F.min("starttime").alias("first_start"),
        F.max("starttime").alias("last_start"),
    )
