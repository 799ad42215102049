"""Tests for relational databases: balanced reads, constraints, direct loads and replica sync."""

from datetime import date

import duckdb
import pytest
from pyspark.sql.functions import spark_partition_id
from ridelake.sources.dialects import TableDefinition
from tests.support import rows_of
from tests.tables import change

# Simulates another tool's star schema: different upper-case names, different keys, a duplicate date.
EXTERNAL_STAR_SQL = """
    CREATE TABLE dim_date (date_sk INT PRIMARY KEY, date DATE);
    INSERT INTO dim_date VALUES (70, '2024-01-01'), (71, '2024-01-01');
    CREATE TABLE dim_weather (weather_sk INT PRIMARY KEY, weather_type VARCHAR(30));
    INSERT INTO dim_weather VALUES (9, 'weertype onbekend');
    CREATE TABLE dim_locks (lock_sk INT PRIMARY KEY, lockid INT, station_coordinates VARCHAR(30));
    INSERT INTO dim_locks VALUES (11, 1, '(0,1)'), (13, 3, '(0,2)');
    CREATE TABLE dim_clients (client_sk INT, clientid INT, scd_start DATE, scd_end DATE);
    INSERT INTO dim_clients VALUES (6, 1, '2020-01-01', NULL), (5, 1, '2023-01-01', '2024-01-01');
    CREATE TABLE fact_rides (
        ride_sk INT PRIMARY KEY, distance DECIMAL(10, 2), date_sk INT, weather_sk INT,
        client_sk INT, start_lock_sk INT, end_lock_sk INT,
        duration_us BIGINT CONSTRAINT short_rides CHECK (duration_us < 1000000000));
    INSERT INTO fact_rides (ride_sk) VALUES (1)
"""


def test_outlier_ids_do_not_skew_read_partitions(spark, database):
    ids_df = spark.range(900).selectExpr(
        "CASE id WHEN 0 THEN -9e17 WHEN 1 THEN 9e17 ELSE id END"
    )
    database.create(
        TableDefinition("numbers", "id"),
        ids_df.toDF("id").selectExpr("bigint(id) AS id"),
    )
    partition_counts_df = database.read("numbers").groupBy(spark_partition_id()).count()
    assert rows_of(partition_counts_df) == [(0, 300), (1, 300), (2, 300)]


def test_reads_rows_with_null_duplicate_or_string_keys_exactly_once(database):
    values = [None, None, 1, *[7] * 9, 8]
    values_sql = ", ".join(f"({value or 'NULL'})" for value in values)
    database.execute(
        "CREATE TABLE loose (id INT)", f"INSERT INTO loose VALUES {values_sql}"
    )
    database.execute(
        "CREATE TABLE named (id CHAR(1))", "INSERT INTO named VALUES ('a'), ('b')"
    )
    assert rows_of(database.read("loose")) == list(zip(values))
    assert rows_of(database.read("named")) == [("a",), ("b",)]
