"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from ridelake.operators.joins import filter_new_keys
from ridelake.sources.schemas import empty_frame
from ridelake.sources.tables import Table
from ridelake.warehouse.store import DIM_DATE_SCHEMA

# English names in calendar order, hardcoded because date formatting uses the session time zone.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = tuple(
    "January February March April May June July August September October November December".split()
)


def get_ride_time_bounds(rides: DataFrame) -> DataFrame:
    """Return a single row with the latest and earliest ride start times."""
    return rides.selectExpr(
        "max(starttime) AS max_starttime", "min(starttime) AS min_starttime"
    )


def build_ride_calendar(
    rides: DataFrame, whole_days: bool = False, until: date | None = None
) -> DataFrame:
    """Build one row per day from the first ride start to the last, keyed from 1 in date order.

    Dates are generated in 24-hour steps from the first start time. Unless ``whole_days`` is set,
    the last date is therefore omitted if the last ride starts at an earlier time of day than the
    first. If ``until`` is given, the calendar extends to at least that date.
    """
    spark = rides.sparkSession
    max_start, min_start = get_ride_time_bounds(rides).first()
    if min_start is None:
        return empty_frame(spark, DIM_DATE_SCHEMA)
    span = max_start.date() - min_start.date() if whole_days else max_start - min_start
    if until is not None:
        span = max(span, until - min_start.date())
    dates = spark.range(span.days + 1, numPartitions=1).selectExpr(
        "id + 1 AS date_sk", f"DATE '{min_start.date()}' + int(id) AS date"
    )
    return dates.selectExpr(
        "*",
        "smallint(dayofmonth(date)) AS day_of_month",
        "smallint(month(date)) AS month",
        "smallint(year(date)) AS year",
        "smallint(weekday(date)) AS day_of_week",
        "smallint(dayofyear(date)) AS day_of_year",
        f"array{WEEKDAYS}[weekday(date)] AS weekday",
        f"array{MONTHS}[month(date) - 1] AS month_name",
        "smallint(quarter(date)) AS quarter",
    )


def load_dates(
    dim_date: Table,
    rides: DataFrame,
    whole_days: bool = False,
    until: date | None = None,
) -> None:
    """Append missing dates to the dimension, with surrogate keys above the current maximum."""
    dates = build_ride_calendar(rides, whole_days, until)
    if dim_date.exists():
        dates = filter_new_keys(dates, dim_date.read(), "date")
        first_new_date = dates.agg(F.min("date")).first()[0]
        if first_new_date is None:
            return
        next_key = dim_date.highest("date_sk") + 1
        dates = dates.withColumn(
            "date_sk", datediff("date", lit(first_new_date)) + next_key
        )
    dim_date.append(dates)
