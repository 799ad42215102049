"""Helpers for building small input tables."""

import tempfile
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.schemas import INPUT_SCHEMAS, Schema, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    """Create an Arrow table from rows, filling missing columns with nulls."""
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(folder: Path, base_dir: Path | None = None, **rows: list[dict]) -> str:
    """Write every input table, appending the rows passed under its name to any in ``base_dir``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        base_rows = (
            pq.read_table(base_dir / f"{name}.parquet").to_pylist() if base_dir else []
        )
        pq.write_table(
            create_arrow_table(schema, base_rows + rows.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a Parquet-backed DataFrame from tuples, so that Spark has size statistics for it."""
    schema = dict(column.split() for column in schema_ddl.split(","))
    path = Path(tempfile.mkdtemp(prefix="ridelake-test-"), "rows.parquet")
    pq.write_table(
        create_arrow_table(schema, [dict(zip(schema, row)) for row in rows]), path
    )
    return spark.read.schema(to_ddl(schema)).parquet(str(path))


def make_ride(
    rideid: int, start: str | None, seconds: float | None = 600, **overrides: object
) -> dict:
    """Build a ride row, defaulting to subscription 1, vehicle 1, start lock 1 and end lock 3."""
    starttime = start and datetime.fromisoformat(start)
    endtime = (
        starttime + timedelta(seconds=seconds)
        if start and seconds is not None
        else None
    )
    defaults = {"vehicleid": 1, "subscriptionid": 1, "startlockid": 1, "endlockid": 3}
    return {
        "rideid": rideid,
        "starttime": starttime,
        "endtime": endtime,
        **defaults,
        **overrides,
    }


def make_rider(userid: int, **overrides: object) -> dict:
    """Build a synthetic rider row."""
    address = {"street": "Kade", "number": "1", "zipcode": "2000", "city": "Stad"}
    return {
        "userid": userid,
        "name": "Rider",
        **address,
        "country_code": "BE",
        **overrides,
    }


def change(updateid: int, userid: int, changed_at: str, **overrides: object) -> dict:
    """Build a rider update record holding the rider's state after the change."""
    return make_rider(
        userid,
        updateid=updateid,
        changed_at=datetime.fromisoformat(changed_at),
        **overrides,
    )


def weather_file(name: str, sky: str = "Clear", temp: float = 280) -> dict:
    """Build a weather file row whose report has only the required fields."""
    body = f'{{"weather": [{{"main": "{sky}"}}], "main": {{"temp": {temp}}}}}'
    return {"file_name": name, "body": body}


def make_small_network(**tables: list[dict]) -> dict[str, list[dict]]:
    """Build input tables for a two-station network with one subscribed rider.

    Locks 1 and 2 are at station 1. Lock 3 is at station 2, one degree to the east.
    """
    west = {
        "stationid": 1,
        "street": "A",
        "zipcode": "2000",
        "district": "W",
        "gpscoord": "(0,1)",
    }
    east = {
        "stationid": 2,
        "street": "B",
        "zipcode": "2100",
        "district": "E",
        "gpscoord": "(0,2)",
    }
    return {
        "stations": [west, east],
        "station_locks": [
            {"lockid": n, "stationid": 1 if n < 3 else 2} for n in (1, 2, 3)
        ],
        "riders": [make_rider(1)],
        "subscriptions": [{"subscriptionid": 1, "userid": 1, "subscriptiontypeid": 1}],
        "vehicles": [{"vehicleid": 1}],
        **tables,
    }
