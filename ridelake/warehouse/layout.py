"""A copy of the fact table, partitioned and clustered for date and postcode filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ridelake.operators.joins import lookup
from ridelake.sources.tables import Table, clustered
from ridelake.warehouse.fact_table import FACT_RIDES_SCHEMA
from ridelake.warehouse.reports import join_facts_with_dates, start_locks
from ridelake.warehouse.store import StarSchema, Warehouse

CLUSTERED_FACTS_SCHEMA = {
    **FACT_RIDES_SCHEMA,
    "date": "date",
    "station_zipcode": "string",
    "year": "int",
    "month": "int",
}


def get_clustered_fact_table(warehouse: Warehouse) -> Table:
    """Return the table written by :func:`cluster_facts`."""
    path = f"{warehouse.path}/clustered_facts"
    return Table(
        warehouse.spark, path, CLUSTERED_FACTS_SCHEMA, partition_by=["year", "month"]
    )


def cluster_facts(warehouse: Warehouse) -> None:
    """Write facts partitioned by start month and sorted by start postcode.

    Large partitions are split across multiple files.
    """
    star = warehouse.star()
    zipcodes = start_locks(star, "station_zipcode")
    facts = lookup(
        join_facts_with_dates(star), zipcodes, "start_lock_sk", row_id="ride_sk"
    )
    facts = facts.withColumns(
        {name: col(name).cast("int") for name in ("year", "month")}
    )
    sorted_facts = clustered(
        facts, "year", "month", "station_zipcode", "date", "ride_sk"
    )
    get_clustered_fact_table(warehouse).replace(sorted_facts)


def read_clustered_star(warehouse: Warehouse) -> StarSchema:
    """Return the star schema with the last clustered fact snapshot, for reports on a few months."""
    facts = get_clustered_fact_table(warehouse).read().drop("date", "station_zipcode")
    return warehouse.star()._replace(fact_rides=facts)


def summarize_layout(facts: DataFrame) -> DataFrame:
    """Return the row count and date range of the clustered facts per month and postcode."""
    return facts.groupBy("year", "month", "station_zipcode").agg(
        count("*").alias("ride_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
