"""Hourly weather report ingestion and classification into four weather classes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    get,
    isnull,
    lit,
    lower,
    regexp_extract,
    struct,
    try_element_at,
    when,
)

from ridelake.functions.parsing import (
    get_json_number,
    get_json_string,
    evaluate_once,
    parse_json,
)
from ridelake.functions.times import HOUR, parse_time, time_bucket
from ridelake.operators.joins import (
    LookupChain,
    build_key_range_filter,
    lookup,
    materialize_if_small,
    filter_new_keys,
)
from ridelake.operators.keys import first_per_key
from ridelake.operators.sizing import (
    can_broadcast,
    inputs_fit_broadcast,
    repartition_for_parallelism,
)
from ridelake.session import materialize
from ridelake.sources.folders import SUCCESS_MARKER, read_folders, list_ready_folders
from ridelake.sources.schemas import literal_frame
from ridelake.sources.tables import TableWithQuarantine, Table
from ridelake.warehouse.store import (
    DIM_WEATHER_SCHEMA,
    WEATHER_REPORTS_SCHEMA,
    Warehouse,
)

# Stored class names (in Dutch), with their surrogate keys and descriptions.
UNPLEASANT = "onaangenaam"
PLEASANT = "aangenaam"
NEUTRAL = "neutraal"
UNKNOWN = "weertype onbekend"
UNKNOWN_SK = 4
WEATHER_CLASSES = (
    (1, UNPLEASANT, "neerslag"),
    (2, PLEASANT, "+15 C en de zon schijnt"),
    (3, NEUTRAL, "niet aangenaam noch onaangenaam"),
    (UNKNOWN_SK, UNKNOWN, ""),
)

FREEZING_K = 273.15
PLEASANT_ABOVE_K = 288.15

# A weather report is keyed by a station's raw postcode and a clock hour.
REPORT_KEY = ["zipcode", "hour_start"]
# Number of consecutive hours of a postcode's reports packed into one lookup row.
_HOURS_PER_ROW = 30 * 24

_FILE_NAME_PATTERN = r"\A([^_]+)_(\d{4}-\d\d-\d\d)_(\d\d)h\.json\z"
# Leaf fields are variants so that their JSON type can be checked instead of coerced.
_REPORT_JSON_SCHEMA = """struct<
    weather: array<struct<main: variant>>,
    main: struct<temp: variant>,
    rain: struct<`1h`: variant>,
    wind: struct<speed: variant>
>"""
# Only the first weather entry has to be an object.
_LENIENT_REPORT_JSON_SCHEMA = _REPORT_JSON_SCHEMA.replace(
    "struct<main: variant>", "variant"
)


def build_weather_classes(spark: SparkSession) -> DataFrame:
    """Build the rows of the weather dimension."""
    return literal_frame(spark, DIM_WEATHER_SCHEMA, WEATHER_CLASSES)


def load_weather_classes(dim_weather: Table) -> None:
    """Seed the weather dimension with the four classes unless it is already loaded."""
    if not dim_weather.appends():
        dim_weather.append(build_weather_classes(dim_weather.spark))


def classify_weather(sky: Column, temp_k: Column) -> Column:
    """Classify rain or snow as unpleasant, clear sky above 15 Celsius as pleasant, else neutral."""
    return (
        when(sky.contains("rain") | (sky == "snow"), UNPLEASANT)
        .when((sky == "clear") & (temp_k > PLEASANT_ABOVE_K), PLEASANT)
        .otherwise(NEUTRAL)
    )


def build_report_file_name(zipcode_col: str, hour_start_col: str) -> Column:
    """Build a report's file name from the given postcode and hour columns."""
    day = col(hour_start_col).cast("date").cast("string")
    return format_string("%s_%s_%02dh.json", zipcode_col, day, F.hour(hour_start_col))


def parse_file_name_hour() -> Column:
    """Parse the report hour from ``file_name``, or return null if the name is invalid."""
    day, hour = (
        regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (2, 3)
    )
    return parse_time(concat(day, lit("T"), hour, lit(":00:00")))


def validate_weather_files(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Set each file's ``status`` to ``bad_name``, ``bad_body`` or ``ok``, and parse valid files.

    The postcode and hour come from the file name, because timestamps inside a report can be stale.
    ``passthrough_cols`` are additional input columns to retain in the output.
    """
    retained_cols = ["file_name", *passthrough_cols]
    strict_df = repartition_for_parallelism(files_df, "file_name").withColumn(
        "strict", evaluate_once(parse_json("body", _REPORT_JSON_SCHEMA))
    )
    lenient_report = parse_json("body", _LENIENT_REPORT_JSON_SCHEMA).try_cast(
        _REPORT_JSON_SCHEMA
    )
    report = when(col("strict.weather").isNull(), lenient_report).otherwise(
        col("strict")
    )
    parsed_df = strict_df.withColumn("report", evaluate_once(report))
    sky = get_json_string(get("report.weather", 0)["main"])
    fields = struct(
        regexp_extract("file_name", _FILE_NAME_PATTERN, 1).alias("zipcode"),
        parse_file_name_hour().alias("hour_start"),
        lower(sky).alias("sky"),
        get_json_number("report.main.temp").alias("temp_k"),
        get_json_number("report.rain.`1h`").alias("rain_1h"),
        get_json_number("report.wind.speed").alias("wind_speed"),
    )
    extracted_df = parsed_df.select(
        *retained_cols, evaluate_once(fields).alias("read")
    ).select(*retained_cols, "read.*")
    validated_df = extracted_df.withColumns(
        {
            "weather_type": classify_weather(col("sky"), col("temp_k")),
            "status": expr("""CASE WHEN hour_start IS NULL THEN 'bad_name'
                        WHEN sky IS NULL OR temp_k IS NULL THEN 'bad_body'
                        ELSE 'ok' END"""),
        }
    )
    report_cols = [name for name in WEATHER_REPORTS_SCHEMA if name != "file_name"]
    return validated_df.selectExpr(
        *retained_cols,
        "status",
        *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in report_cols),
    )


def parse_valid_reports(files_df: DataFrame) -> DataFrame:
    """Return the valid reports: at most one per postcode and hour, as file names are unique."""
    return validate_weather_files(files_df).filter("status = 'ok'").drop("status")


def ingest_weather(reports_table: TableWithQuarantine, files_df: DataFrame) -> None:
    """Append new reports and quarantine invalid files.

    With a ``folder`` column, file names may repeat and the first valid copy is kept. Earlier
    appends get tiered compaction ordered by hour, so a small batch reads only the hours it covers.
    """
    reports_table.compact("hour", "file_name")
    existing_df = read_reports_for_rides(
        reports_table.read(), files_df.select(parse_file_name_hour().alias("starttime"))
    )
    new_files_df = filter_new_files(files_df, existing_df)
    if "folder" in files_df.columns:
        candidates_df = validate_weather_files(new_files_df, "folder")
        validated_df = first_per_key(
            candidates_df, ["file_name"], ["status != 'ok'", "folder"]
        )
    else:
        validated_df = validate_weather_files(new_files_df)
    staged_df = validated_df.withColumns(
        {
            "hour": time_bucket("hour_start", HOUR),
            "reason": expr("nullif(status, 'ok')"),
        }
    )
    reports_table.append(
        filter_new_keys(staged_df, reports_table.rejects(), "file_name", "reason")
    )


def filter_new_files(files_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return files whose name is not yet stored, without shuffling bodies when few are new."""
    if inputs_fit_broadcast(existing_df) or inputs_fit_broadcast(files_df):
        return filter_new_keys(files_df, existing_df, "file_name")
    new_names_df = materialize(
        filter_new_keys(files_df.select("file_name"), existing_df, "file_name")
    )
    if not can_broadcast(new_names_df):
        return filter_new_keys(files_df, existing_df, "file_name")
    return lookup(
        files_df,
        new_names_df,
        "file_name",
        "left_semi",
        row_id="file_name",
        null_safe=True,
    )


def ingest_new_folders(
    warehouse: Warehouse, root: str, marker: str = SUCCESS_MARKER
) -> list[str]:
    """Ingest the new, complete dated subfolders of ``root`` and return their names.

    Previously ingested folders are not listed again. The next run completes an interrupted one.
    """
    ingested_folders = [
        name for (name,) in warehouse.weather_folders.read().select("folder").collect()
    ]
    if new_folders := list_ready_folders(root, ingested_folders, marker):
        ingest_folders(warehouse, read_folders(warehouse.spark, root, new_folders))
    return new_folders


def ingest_folders(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Ingest reports from whole subfolders, then log each folder's total and empty file counts."""
    batch_df = materialize(files_df)
    folder_log = warehouse.weather_folders
    ingest_weather(warehouse.weather_reports, batch_df)
    counts_df = batch_df.groupBy("folder").agg(
        count("*").alias("files"), count_if(col("body") == "").alias("empty_files")
    )
    folder_log.compact()
    folder_log.append(filter_new_keys(counts_df, folder_log.read(), "folder"))


def get_file_statuses(reports_table: TableWithQuarantine) -> DataFrame:
    """Return every ingested file with its ``status`` and, for valid files, its readings."""
    valid_df = reports_table.read().drop("hour").withColumn("status", lit("ok"))
    rejected_df = reports_table.rejects().withColumnRenamed("reason", "status")
    return rejected_df.unionByName(valid_df, allowMissingColumns=True)


def read_reports_for_rides(reports_df: DataFrame, rides_df: DataFrame) -> DataFrame:
    """Return the reports the rides may need, pruning by hour for a small batch of rides.

    Reports stored with a null ``hour`` are always included.
    """
    if inputs_fit_broadcast(reports_df) or not inputs_fit_broadcast(rides_df):
        return reports_df
    hours_df = rides_df.select(time_bucket("starttime", HOUR).alias("hour"))
    return reports_df.filter(
        build_key_range_filter(hours_df, "hour")("hour") | isnull("hour")
    )


def pack_weather_periods(classified_df: DataFrame) -> DataFrame:
    """Pack reports into one map from hour to ``weather_sk`` per postcode and period.

    This takes about half the space of one row per report. Duplicate reports go into extra rows.
    """
    row_number_expr = "row_number() OVER (PARTITION BY zipcode, period, hour ORDER BY weather_sk) AS turn"
    hourly_df = classified_df.select(
        "zipcode", time_bucket("hour_start", HOUR).alias("hour"), "weather_sk"
    )
    # Repartition once so that the window and the aggregation share a single shuffle.
    partitioned_df = _with_period(hourly_df.dropna(subset="hour")).repartition(
        "zipcode", "period"
    )
    numbered_df = partitioned_df.selectExpr("*", row_number_expr)
    by_hour = expr(
        "map_from_entries(collect_list(struct(hour, weather_sk))) AS by_hour"
    )
    return materialize_if_small(
        numbered_df.groupBy("zipcode", "period", "turn").agg(by_hour).drop("turn")
    )


def with_weather(
    df: DataFrame,
    periods_df: DataFrame,
    output_col: str,
    lookup_chain: LookupChain,
    via: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the weather key from :func:`pack_weather_periods` by ``zipcode`` and ``hour`` bucket.

    ``via`` derives those two columns for the source rows of ``lookup_chain``.
    """
    join_keys = ["zipcode", "period"]
    joined_df = lookup_chain(
        _with_period(df),
        periods_df,
        join_keys,
        via=lambda source_df: _with_period(via(source_df)),
    )
    return joined_df.withColumn(output_col, try_element_at("by_hour", "hour")).drop(
        "period", "by_hour"
    )


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", expr(f"hour DIV {_HOURS_PER_ROW}"))


def count_files_per_class(dim_weather_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add a ``file_count`` to the weather dimension. Invalid files count as unknown weather."""
    class_name = coalesce("weather_type", lit(UNKNOWN)).alias("weather_type")
    counts_df = validate_weather_files(files_df).groupBy(class_name).count()
    return dim_weather_df.join(counts_df, "weather_type", "left").selectExpr(
        *DIM_WEATHER_SCHEMA, "coalesce(count, 0) AS file_count"
    )
