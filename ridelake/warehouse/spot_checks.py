"""Spot checks that trace selected rides and facts through a stored warehouse."""

from datetime import date

from pyspark.sql import DataFrame

from ridelake.analytics.demand import get_rides_from_zipcode
from ridelake.operators.joins import lookup
from ridelake.session import materialize
from ridelake.sources.buckets import BucketPruner
from ridelake.sources.operational import Source
from ridelake.sources.schemas import literal_frame
from ridelake.warehouse.fact_table import FactTable
from ridelake.warehouse.reports import filter_facts
from ridelake.warehouse.store import StarSchema


def traced_rides(
    star: StarSchema, source: Source, zipcode: str, day: date
) -> DataFrame:
    """Return the source rides for a start postcode and day, left-joined to their facts."""
    rides = materialize(get_rides_from_zipcode(source, zipcode, day).select("rideid"))
    facts = star.fact_rides.selectExpr("ride_sk AS rideid", "weather_sk", "client_sk")
    return _with_client(star, lookup(rides, facts, "rideid", row_id="rideid"))


def traced_facts(star: StarSchema, weather_sk: int, zipcode: str) -> DataFrame:
    """Return the facts for a weather class and start postcode, joined to their client version."""
    facts = filter_facts(star, weather_sk, zipcode)
    return _with_client(
        star, facts.selectExpr("ride_sk AS rideid", "weather_sk", "client_sk")
    )


def stored_ride(facts: FactTable, rideid: int) -> DataFrame:
    """Look up a ride's fact row by ID, along with any loads that rejected it and their reasons."""
    ride_key_df = literal_frame(facts.spark, {"ride_sk": "bigint"}, [(rideid,)])
    rejections = facts.rejects(BucketPruner(ride_key_df, "ride_sk")).join(
        ride_key_df, "ride_sk"
    )
    return facts.find(ride_key_df).unionByName(rejections, allowMissingColumns=True)


def _with_client(star: StarSchema, facts: DataFrame) -> DataFrame:
    versions = star.dim_clients.select("client_sk", "clientid", "scd_version")
    return lookup(materialize(facts), versions, "client_sk", row_id="rideid").drop(
        "client_sk"
    )
