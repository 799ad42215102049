"""Entry points that run document jobs and searches on a folder of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridelake.documents import search, shards
from ridelake.documents.collection import (
    Collection,
    parse_timestamp_fields,
    import_files,
    parse_files,
    read_documents,
)
from ridelake.documents.export import read_export
from ridelake.documents.nesting import (
    DOCUMENT_SCHEMA,
    RIDE_FIELDS,
    build_nested_documents,
)
from ridelake.operators.keys import union_with_labels
from ridelake.plans.documents import export_rides, migrate_rides
from ridelake.session import work_folder
from ridelake.sources.operational import Source
from ridelake.sources.schemas import Schema

# Default search parameters.
PERIOD_START = datetime(2015, 9, 22)
PERIOD_END = datetime(2019, 1, 23)
BIKE_TYPE = "E-Bike"
LONG_RIDE_MS = 3_600_000


def _read_archived_documents(
    spark: SparkSession, data_dir: str, fields: Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return read_documents(Source.folder(spark, data_dir)["ride_archive"], fields)


def build_ride_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested document per ride."""
    return build_nested_documents(Source.folder(spark, data_dir))


def export_ride_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ride documents as sliced JSON array files and read them back."""
    export = export_rides(Source.folder(spark, data_dir), work_folder(spark, "export"))
    return parse_timestamp_fields(read_export(export), "starttime", "endtime").select(
        "slice", *DOCUMENT_SCHEMA
    )


def migrate_rides_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate rides to a document collection and summarise it by month."""
    collection = migrate_rides(
        Source.folder(spark, data_dir), work_folder(spark, "collection")
    )
    return search.summarise_by_month(collection.read())


def import_ride_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archived export files into a collection and return its documents."""
    collection = Collection(spark, work_folder(spark, "collection"))
    import_files(collection, Source.folder(spark, data_dir)["ride_archive"])
    return collection.read()


def shard_ride_documents(
    spark: SparkSession, data_dir: str, shard_count: int = 3
) -> DataFrame:
    """Import the archive, shard it by start time, and summarise the shards."""
    table = shards.get_shard_table(spark, work_folder(spark, "shards"))
    shards.write_shards(import_ride_documents(spark, data_dir), table, shard_count)
    return shards.summarise_shards(table)


def documents_in_period(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    limit: int = 10,
) -> DataFrame:
    """Return the earliest archived documents that start within a period."""
    period_df = search.filter_by_start_time(
        _read_archived_documents(spark, data_dir), start, end
    )
    return search.get_earliest_documents(period_df, limit)


def documents_by_bike_type(
    spark: SparkSession, data_dir: str, description: str = BIKE_TYPE
) -> DataFrame:
    """Return the archived documents with the given bike type."""
    return search.with_bike_type(_read_archived_documents(spark, data_dir), description)


def long_ride_documents(
    spark: SparkSession, data_dir: str, milliseconds: int = LONG_RIDE_MS
) -> DataFrame:
    """Return the archived rides that exceed a duration threshold, one hour by default."""
    return search.longer_than(
        _read_archived_documents(spark, data_dir, RIDE_FIELDS), milliseconds
    )


def documents_by_startpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived documents per start point, sorted by descending count."""
    return search.count_by_startpoint(
        _read_archived_documents(spark, data_dir, RIDE_FIELDS)
    )


def search_stored_collection(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    limit: int = 10,
    description: str = BIKE_TYPE,
    milliseconds: int = LONG_RIDE_MS,
) -> DataFrame:
    """Import the archive in two batches, then run the four searches on the stored collection."""
    collection = Collection(spark, work_folder(spark, "collection"))
    files = Source.folder(spark, data_dir)["ride_archive"]
    for batch_filter in ("hash(file_name) < 0", "hash(file_name) >= 0"):
        import_files(collection, files.filter(batch_filter), in_ranges=True)
    documents = collection.read()
    return union_with_labels(
        "search",
        period=search.first_in_period(collection, start, end, limit),
        bike_type=search.with_bike_type(documents, description),
        long_ride=search.longer_than(documents, milliseconds),
        startpoint=search.count_by_startpoint(documents),
    ).drop("file_name")


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rides in the archive and list the fields that differ between copies."""
    return search.find_duplicates(
        parse_files(Source.folder(spark, data_dir)["ride_archive"])
    )
