"""Write, read and validate the five CSV extracts used to load the graph."""

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import PurePath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    substring_index,
    to_csv,
    when,
)

from ridelake.functions.parsing import parse_csv_fields, evaluate_once
from ridelake.functions.times import parse_time
from ridelake.operators.keys import union_all
from ridelake.operators.sizing import repartition_for_parallelism
from ridelake.session import run_in_parallel
from ridelake.sources.files import literal_pattern
from ridelake.sources.links import rides_with_user, vehicle_types
from ridelake.sources.operational import Source
from ridelake.sources.schemas import (
    FEED_SCHEMAS,
    Schema,
    conform_to_schema,
    to_ddl,
    string_schema,
)
from ridelake.sources.tables import VersionedOutput, TableWithQuarantine, Table


class ExtractSchema(NamedTuple):
    """An extract's CSV header, required fields and timestamp fields."""

    header: str
    required: tuple[str, ...]
    times: tuple[str, ...] = ()

    @property
    def schema(self) -> Schema:
        """An all-string schema, which preserves leading zeros in IDs."""
        return string_schema(self.header)


EXTRACT_SCHEMAS = {
    "stations.csv": ExtractSchema(
        "stationid,objectid,stationnr,type,street,number,zipcode,district,gpscoord,"
        "additionalinfo,labelid,cityid",
        required=("stationid", "district"),
    ),
    "locks.csv": ExtractSchema(
        "lockid,stationid,stationlocknr", required=("lockid", "stationid")
    ),
    "vehicles.csv": ExtractSchema(
        "vehicleid,serialnumber,vehicletype,city,lastmaintenanceon",
        required=("vehicleid",),
        times=("lastmaintenanceon",),
    ),
    "users.csv": ExtractSchema(
        "userid,email,street,number,zipcode,city,country_code", required=("userid",)
    ),
    "rides.csv": ExtractSchema(
        "rideid,starttime,endtime,startlockid,endlockid,vehicleid,userid",
        required=("rideid",),
        times=("starttime", "endtime"),
    ),
}

# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep them small.
_RECORDS_PER_FILE = 250_000
# The source writes only numbers and timestamps to these, so they have no multiline records.
_SINGLE_LINE_EXTRACTS = ("locks.csv", "rides.csv")
# Without a custom nullValue, the CSV reader also parses quoted empty strings as null.
_MISSING_FIELD_SENTINEL = uuid.uuid4().hex


def parse_extract_time(field: str) -> Column:
    """Parse a timestamp field with a space or ``T`` between the date and the time."""
    return parse_time(col(field), separators=" T")


def build_source_extracts(source: Source) -> Mapping[str, DataFrame]:
    """Build each extract from the operational tables, joining in lookup fields where needed."""
    vehicles = vehicle_types(source).selectExpr(
        "*", "bike_type AS vehicletype", "NULL AS city"
    )
    return {
        "stations.csv": source["stations"],
        "locks.csv": source["station_locks"],
        "vehicles.csv": vehicles,
        "users.csv": source["riders"],
        "rides.csv": rides_with_user(source, "left", in_place=True),
    }


def export_extracts(
    source: Source, target: str, label: str = "", compression: str = "none"
) -> dict[str, str]:
    """Overwrite the five extracts under ``target`` and return each one's output directory.

    ``compression`` is a codec such as ``gzip``.
    """

    def write_extract(name: str, df: DataFrame) -> str:
        output = VersionedOutput(source.spark, f"{target}/{name}")
        writer = conform_to_schema(df, EXTRACT_SCHEMAS[name].schema).write.format("csv")
        writer = writer.options(
            **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
        )
        output.save(writer.option("compression", compression), "replace", label)
        return output.folders()[-1]

    extracts = build_source_extracts(source)
    output_dirs = run_in_parallel(
        source.spark, *(partial(write_extract, *item) for item in extracts.items())
    )
    return dict(zip(extracts, output_dirs))


def read_exported_records(
    spark: SparkSession, extract_dirs: Mapping[str, str]
) -> DataFrame:
    """Read the ``id`` and raw text of every ``record`` written by :func:`export_extracts`."""

    def read_records(name: str, path: str) -> DataFrame:
        lines = spark.read.text(literal_pattern(path), lineSep="\n")
        records = (
            lines if name in _SINGLE_LINE_EXTRACTS else _merge_multiline_records(lines)
        )
        return records.filter(col("value") != EXTRACT_SCHEMAS[name].header).select(
            lit(name).alias("file_name"),
            substring_index("value", ",", 1).try_cast("bigint").alias("id"),
            col("value").alias("record"),
        )

    return union_all(read_records(*item) for item in extract_dirs.items())


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into CSV records. A line starts a record if prior quotes in its file balance."""
    with_position = lines.selectExpr(
        "value",
        "_metadata.file_path AS file",
        "array(_metadata.file_block_start, monotonically_increasing_id()) AS place",
    )
    window = Window.partitionBy("file").orderBy("place")
    quote_count = regexp_count("value", lit('"'))
    flagged = with_position.withColumn(
        "begins", (F.sum(quote_count).over(window) - quote_count) % 2 == 0
    )
    numbered = flagged.withColumn("number", count_if("begins").over(window))
    sorted_lines = sort_array(collect_list(struct("place", "value")))["value"]
    return numbered.groupBy("file", "number").agg(
        array_join(sorted_lines, "\n").alias("value")
    )


def read_extract(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read and validate an extract from a CSV file or directory, like :func:`parse_extract`.

    ``lineid`` increases monotonically within a file. A header that does not match the extract's
    schema raises an error.
    """
    spec = EXTRACT_SCHEMAS[name]
    reader = spark.read.schema(
        to_ddl({**spec.schema, "_corrupt_record": "string"})
    ).options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=_MISSING_FIELD_SENTINEL,
        enforceSchema=False,
    )
    csv_line = to_csv(
        struct(*spec.schema), {key: str(value) for key, value in _CSV_OPTIONS.items()}
    )
    records = reader.csv(literal_pattern(path))
    return records.withColumn("lineid", monotonically_increasing_id()).select(
        "lineid",
        coalesce("_corrupt_record", csv_line).alias("line"),
        *spec.schema,
        _get_reject_reason(spec, malformed="_corrupt_record IS NOT NULL").alias(
            "reason"
        ),
    )


def parse_extract(lines: DataFrame, name: str) -> DataFrame:
    """Parse one extract's lines into field columns and a reject ``reason`` (null if valid).

    The reason is the first match among ``header``, ``malformed``, ``missing_key`` and
    ``bad_time``.
    """
    spec = EXTRACT_SCHEMAS[name]
    extract_lines = repartition_for_parallelism(
        lines.filter(f"file_name = '{name}'"), "lineid"
    )
    fields = [
        f"get(fields, {position}) AS {field}"
        for position, field in enumerate(spec.schema)
    ]
    parsed = extract_lines.withColumn(
        "fields", evaluate_once(parse_csv_fields("line"))
    ).selectExpr("*", *fields)
    error_reason = _get_reject_reason(
        spec, malformed=f"NOT (array_size(fields) <=> {len(fields)})"
    )
    reason = when(col("line") == spec.header, "header").otherwise(error_reason)
    return parsed.withColumn("reason", reason).drop("file_name", "fields")


def _get_reject_reason(spec: ExtractSchema, malformed: str) -> Column:
    missing_key = " OR ".join(f"{name} IS NULL" for name in spec.required)
    reason = when(expr(malformed), "malformed").when(expr(missing_key), "missing_key")
    for name in spec.times:
        reason = reason.when(
            isnotnull(name) & isnull(parse_extract_time(name)), "bad_time"
        )
    return reason


class ExtractBatch:
    """A batch of extracts, each parsed once into a staging table with invalid lines quarantined."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._strays = Table(
            spark, f"{path}/unknown_files", FEED_SCHEMAS["graph_lines"]
        )
        self._tables = {
            name: TableWithQuarantine(
                spark,
                f"{path}/{PurePath(name).stem}",
                {"lineid": "bigint", **spec.schema},
                kept={"lineid": "bigint", "line": "string"},
            )
            for name, spec in EXTRACT_SCHEMAS.items()
        }

    def stage_lines(self, lines: DataFrame) -> None:
        """Stage the batch from a DataFrame of ``lineid``, ``file_name`` and ``line``."""
        self._stage(lambda name: parse_extract(lines, name))
        self._strays.replace(lines.filter(~col("file_name").isin(*EXTRACT_SCHEMAS)))

    def stage_files(self, paths: Mapping[str, str]) -> None:
        """Stage the batch from one CSV file or directory per extract."""
        self._stage(lambda name: read_extract(self.spark, name, paths[name]))

    def records(self, name: str) -> DataFrame:
        """Return the valid records of one extract."""
        return self._tables[name].read()

    def rejects(self) -> DataFrame:
        """Return the rejected lines with their ``reason``."""
        unknown_file_lines = self._strays.read().withColumn(
            "reason", lit("unknown_file")
        )
        quarantined = (
            t.rejects().withColumn("file_name", lit(n)) for n, t in self._tables.items()
        )
        return union_all([unknown_file_lines, *quarantined])

    def statuses(self) -> DataFrame:
        """Return each line's ``status``: ``ok`` or its reject reason."""
        valid_dfs = (
            self.records(name).selectExpr(
                "lineid", f"'{name}' AS file_name", "'ok' AS status"
            )
            for name in EXTRACT_SCHEMAS
        )
        rejected_df = self.rejects().selectExpr(
            "lineid", "file_name", "reason AS status"
        )
        return union_all([rejected_df, *valid_dfs])

    def _stage(self, parse: Callable[[str], DataFrame]) -> None:
        def stage_extract(name: str) -> None:
            rejected_line = expr("IF(reason IS NULL, NULL, line)")
            self._tables[name].replace(parse(name).withColumn("line", rejected_line))

        run_in_parallel(
            self.spark, *(partial(stage_extract, name) for name in EXTRACT_SCHEMAS)
        )
