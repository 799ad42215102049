"""Tests that imports skip previously imported files without scanning the full collection."""

from pathlib import Path

from ridelake.documents.collection import Collection, import_files
from tests.support import rows_of
from tests.tables import create_df


def test_import_scans_only_documents_from_previous_import(spark, tmp_path, monkeypatch):
    collection = Collection(spark, str(tmp_path))
    scanned_folders = set()
    original_rows_in = Collection._rows_in

    def import_rides(*ride_ids):
        files = [
            (f"{ride_id}.json", f'[{{"rideid": {ride_id}}}]') for ride_id in ride_ids
        ]
        import_files(
            collection, create_df(spark, "file_name string, body string", files)
        )

    def spy_rows_in(*args):
        df = original_rows_in(*args)
        scanned_folders.update(Path(file).parents[1].name for file in df.inputFiles())
        return df

    import_rides(1, 2)
    import_rides(2, 3)
    with monkeypatch.context() as patch:
        patch.setattr(Collection, "_rows_in", spy_rows_in)
        import_rides(1, 3, 4)

    assert scanned_folders == {Path(collection.folders()[1]).name}
    assert rows_of(collection.read(), "rideid") == [(1,), (2,), (3,), (4,)]
