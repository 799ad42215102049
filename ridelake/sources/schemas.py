"""Schema definitions for all input tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# An ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]


def string_schema(column_names: str) -> Schema:
    """Build a schema of string columns from comma-separated names."""
    return dict.fromkeys(column_names.split(","), "string")


RIDER_DETAILS_SCHEMA = string_schema(
    "name,email,street,number,zipcode,city,country_code"
)
FILE_SCHEMA = string_schema("file_name,body")

# Tables in the operational database. The first column of each table is its primary key.
OPERATIONAL_SCHEMAS: Mapping[str, Schema] = {
    "rides": {
        "rideid": "bigint",
        "startpoint": "string",
        "endpoint": "string",
        "starttime": "timestamp_ntz",
        "endtime": "timestamp_ntz",
        "vehicleid": "bigint",
        "subscriptionid": "bigint",
        "startlockid": "bigint",
        "endlockid": "bigint",
    },
    "stations": {
        "stationid": "bigint",
        **string_schema(
            "objectid,stationnr,type,street,number,zipcode,district,gpscoord"
        ),
        "additionalinfo": "string",
        "labelid": "bigint",
        "cityid": "bigint",
    },
    "station_locks": {
        "lockid": "bigint",
        "stationlocknr": "int",
        "stationid": "bigint",
    },
    "riders": {"userid": "bigint", **RIDER_DETAILS_SCHEMA},
    "subscriptions": {
        "subscriptionid": "bigint",
        "userid": "bigint",
        "subscriptiontypeid": "bigint",
        "validfrom": "date",
    },
    "vehicles": {
        "vehicleid": "bigint",
        "serialnumber": "string",
        "bikelotid": "bigint",
        "lastmaintenanceon": "timestamp_ntz",
    },
    "bikelots": {"bikelotid": "bigint", "deliverydate": "date", "biketypeid": "bigint"},
    "bike_types": {"biketypeid": "bigint", "biketypedescription": "string"},
}

# Change feeds and raw files that have been consolidated into tables.
FEED_SCHEMAS: Mapping[str, Schema] = {
    "rider_updates": {
        "updateid": "bigint",
        "userid": "bigint",
        "changed_at": "timestamp_ntz",
        **RIDER_DETAILS_SCHEMA,
    },
    "weather_files": FILE_SCHEMA,
    "ride_archive": FILE_SCHEMA,
    "graph_lines": {"lineid": "bigint", "file_name": "string", "line": "string"},
}

INPUT_SCHEMAS: Mapping[str, Schema] = {**OPERATIONAL_SCHEMAS, **FEED_SCHEMAS}


def primary_key(table: str) -> str:
    """Return the primary key column of an operational table."""
    return next(iter(OPERATIONAL_SCHEMAS[table]))


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def literal_frame(
    spark: SparkSession, schema: Schema, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame of literals, without the Python worker ``createDataFrame`` needs."""
    args = {
        f"{name}{i}": value
        for i, row in enumerate(rows)
        for name, value in zip(schema, row)
    }
    values = ", ".join(
        "("
        + ", ".join(f"CAST(:{name}{i} AS {dtype})" for name, dtype in schema.items())
        + ")"
        for i in range(len(rows))
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS constants({', '.join(schema)})", args
    )
