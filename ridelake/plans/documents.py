"""Migrate the operational rides to a document collection."""

from ridelake.documents.collection import Collection, parse_timestamp_fields
from ridelake.documents.export import (
    export_documents,
    partition_by_time_range,
    is_in_slice_overlap,
    read_export,
    slice_documents,
)
from ridelake.documents.nesting import build_nested_documents
from ridelake.sources.operational import Source
from ridelake.sources.tables import VersionedOutput


def export_rides(
    source: Source,
    target: str,
    disjoint: bool = False,
    run_id: str = "",
    compression: str = "none",
    by_time: bool = False,
) -> VersionedOutput:
    """Build nested ride documents and overwrite the sliced JSON export in ``target``.

    With ``by_time``, the files are range-partitioned by start time.
    """
    export = VersionedOutput(source.spark, target)
    if export.has(run_id):
        return export
    if by_time:
        documents_df = build_nested_documents(
            source, lambda df: partition_by_time_range(df, source["rides"])
        )
    else:
        documents_df = build_nested_documents(source)
    slices = slice_documents(documents_df, disjoint=disjoint)
    export_documents(slices, export, label=run_id, compression=compression)
    return export


def migrate_rides(
    source: Source, target: str, disjoint: bool = False, run_id: str = "initial"
) -> Collection:
    """Export the rides and load the files into a collection range-partitioned by start time.

    A restart with the same ``run_id`` skips completed steps. A new ``run_id`` overwrites the
    collection. Rides on a day where two slices overlap are stored twice, unless ``disjoint`` is set.
    The JSON array files are gzipped, as uncompressed text would dominate the output size. The
    rides are sorted only once, during the export, and the collection reuses those ranges.
    """
    export = export_rides(
        source, f"{target}/export", disjoint, run_id, "gzip", by_time=True
    )
    collection = Collection(source.spark, f"{target}/documents")
    documents_df = parse_timestamp_fields(read_export(export), "starttime")
    in_overlap = is_in_slice_overlap()
    non_overlap_df = documents_df.filter(~in_overlap.eqNullSafe(True))
    collection.replace_ranges(non_overlap_df, documents_df.filter(in_overlap), run_id)
    return collection
