"""Test document linking, storage and cleanup on the local filesystem."""

from datetime import datetime
from functools import partial

import pytest

from claimloom.plans.documents import jobs
from claimloom.plans.documents.store import DocumentStore
from claimloom.session import create_small_dataframe
from claimloom.sources.files import find_files, list_files
from claimloom.sources.jdbc import DatabaseTable
from tests.brute_force import read_sheet_grid
from tests.sample_files import build_workbook
from tests.support import collect_sorted_rows

NOW = datetime(2025, 3, 31, 23)
FILES = {
    "progress_notes_100_1.pdf": b"note",
    "_100_.PDF": b"",
    "scan_Lab Documents_007_2.pdf": b"\x00\xff",
    "note_200_1.pdf": b"no order",
    "100_1.pdf": b"bad name",
}


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "share" / "in"
    (inbox_dir / "old").mkdir(parents=True)
    for name, content in {**FILES, "old/note_100_5.pdf": b"deeper"}.items():
        (inbox_dir / name).write_bytes(content)
    return inbox_dir


@pytest.fixture
def orders(spark):
    return create_small_dataframe(
        spark,
        [(9, "100"), (5, "100"), (11, " 100"), (3, "007"), (4, "7")],
        "order_id long, account string",
    )


def test_uploads_from_edited_manifest_with_column_mapping(
    spark, inbox, database, tmp_path
):
    table, rows = DatabaseTable(spark, database, "documents"), [
        ["max_order_id", "full_path", "filename"]
    ]
    with table._connection() as connection:
        connection.execute(
            'CREATE TABLE documents (id INT GENERATED ALWAYS AS IDENTITY, "order id" BIGINT, document BLOB, '
            "document_type CLOB, update_time TIMESTAMP, isactive INT, documentpath CLOB)"
        )
    store = DocumentStore(
        table,
        assign_ids=False,
        mapping={"order_id": "order id", "file_bytes": "document"},
    )

    def upload(content: bytes):
        (tmp_path / "edited.xlsx").write_bytes(content)
        manifest_df = list_files(spark, str(tmp_path))
        share_root = str(inbox.parent)
        return jobs.upload_from_manifest(
            manifest_df,
            partial(find_files, root=share_root),
            store,
            f"{tmp_path}/out",
            NOW,
        )

    rows += [
        ["77", "in/note_200_1.pdf", "a"],
        [None, "in/100_1.pdf", "b"],
        ["5", "in/gone.pdf", "c"],
    ]
    assert collect_sorted_rows(
        upload(build_workbook(Sheet1=rows)), "filename", "reason"
    ) == [("b", "no_order"), ("c", "no_file")]
    assert collect_sorted_rows(
        store.read(), "order_id", "file_bytes", "documentpath"
    ) == [(77, b"no order", "a")]
    with pytest.raises(ValueError, match="does not have the columns"):
        upload(build_workbook(Sheet1=[row[1:] for row in rows]))
