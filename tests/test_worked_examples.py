"""Test queries on a small back-office dataset against hand-calculated expected rows. All data is synthetic."""

from datetime import date, datetime, timedelta

import pytest

from claimloom.plans.documents import queries as documents
from claimloom.plans.reports import queries as reports
from claimloom.plans.vectors import edits
from claimloom.plans.worklist import queries as worklist
from claimloom.session import create_small_dataframe
from tests.awkward_data import write_tables
from tests.sample_files import pdf
from tests.support import collect_sorted_rows


def march_timestamp(day: int, second: float = 0) -> datetime:
    return datetime(2025, 3, 1) + timedelta(days=day - 1, seconds=second)


FIRST = "north_2025-03-03.xls"
RESENT = "north_2025-03-03 (1).xls"
SECOND = "north_2025-03-10.xls"
DOE = "Doe, Jane [000-00-0001/ 101]"
ROE = "Roe, Sam [None /900]"
FIRST_REPORT = [
    {0: "Acme"},
    {0: DOE, 4: "01/02/1980", 6: " p1", 12: "1-A", 14: "30"},
    {0: "North Clinic", 4: "Dr One"},
    {9: "01/05/25-01/06/25"},
    {0: "01/05/25", 1: "111", 14: "R1"},
]
SECOND_REPORT = [
    {0: "12/31/24", 1: "000"},
    {0: "Beta"},
    {0: DOE, 6: "P1", 12: "2 - B", 14: "31"},
    {0: "South Clinic", 4: "Dr One", 9: "01/05/25-01/05/25"},
    {0: "01/05/25", 1: "111 "},
    {0: "01/09/25", 1: "222", 2: "25"},
    {0: "02/30/25", 1: "222", 9: "02/01/25-02/02/25"},
    {0: ROE, 12: "3-C"},
]
REPORTS_BY_FILE = {FIRST: FIRST_REPORT, RESENT: FIRST_REPORT, SECOND: SECOND_REPORT}

TABLES = {
    "report_rows": [
        (name, idx, list(map(row.get, range(15))))
        for name, rows in REPORTS_BY_FILE.items()
        for idx, row in enumerate(rows)
    ],
    "insurers": [(1, "Acme"), (2, "Beta")],
    "patient_insurance": [
        (10, 1, 1, "P1", *[None] * 6),
        (11, 2, 99, "P2", *[None] * 6),
    ],
    "care_orders": [
        (
            1,
            "101",
            10,
            march_timestamp(30),
            2113,
            None,
        ),  # has documents, but shares its account with order 2
        (2, " 101", 10, march_timestamp(30), 2113, None),
        (
            3,
            "102",
            10,
            march_timestamp(27),
            2113,
            None,
        ),  # on the inclusive lower bound of the date range (midnight)
        (4, "103", 10, march_timestamp(33), 2113, None),  # future-dated
        (
            5,
            "104",
            10,
            march_timestamp(27, -1),
            2113,
            None,
        ),  # one second before the lower bound
        (6, "104", 10, march_timestamp(30), 2113, None),  # no matching procedure
        (7, "104", 11, march_timestamp(30), 2113, None),  # no matching insurer
        (8, None, 10, march_timestamp(31), 2113, None),
        (9, "104", 10, march_timestamp(31), 7, None),
    ],
    "order_procedures": [
        (order_id, "111", None) for order_id in (1, 2, 2, 3, 4, 5, 7, 8, 9)
    ],
    "order_documents": [
        (
            1,
            1,
            pdf("a \\(b\\)", "c"),
            None,
            march_timestamp(31),
            1,
            "progress_notes_101_1.pdf",
        ),
        (2, 1, b"scan", None, march_timestamp(31), 1, "x_555_1.pdf"),
        (3, 1, b"scan", None, march_timestamp(31), 0, "progress_notes_555_1.pdf"),
        (4, 404, b"scan", None, march_timestamp(31), 1, "progress_notes_101_2.pdf"),
    ],
    "folder_files": [
        ("notes/processed/progress_notes_101_1.pdf", march_timestamp(2), b"ab"),
        ("notes/processed/x_102_1.PDF", march_timestamp(2), b""),
        (".sync", march_timestamp(9), b"a"),
    ],
    "download_log": [
        (1, "robot", "print", march_timestamp(5), "101", None, None, None, None, None),
        (
            2,
            "robot",
            "print",
            march_timestamp(5, 1),
            "102",
            None,
            None,
            None,
            None,
            None,
        ),
        (
            3,
            "robot",
            "poll",
            march_timestamp(5, 3),
            None,
            None,
            None,
            "a.pdf",
            march_timestamp(5, 2),
            9,
        ),
        (
            4,
            "robot",
            "poll",
            march_timestamp(5, 4),
            None,
            None,
            None,
            "a.pdf",
            march_timestamp(5, 2),
            9,
        ),
        (
            5,
            "robot",
            "print",
            march_timestamp(6),
            "103",
            "Referrals",
            "x",
            None,
            None,
            None,
        ),
    ],
    "load_sheets": [
        ("f", "file1", 0, ["id", "IntegerType", "False"]),
        ("f", "file1", 1, ["note", "StringType"]),
    ],
    "feed_lines": [
        ("f.txt", n, "f", text)
        for n, text in enumerate(["id,note", '1,"a,b"', ",x", " 2,y,z", ""], 1)
    ],
}

MARCH_DATES = {day: date(2025, 3, day) for day in range(1, 32)}
FIRST_AND_RESENT_FILES = (FIRST, RESENT)


@pytest.fixture(scope="module")
def office_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("office")
    write_tables(data_dir, TABLES)
    return str(data_dir)


def test_extracts_claim_headers(spark, office_dir):
    headers_df = reports.claim_headers(spark, office_dir).where(
        f"source_file = '{SECOND}'"
    )
    assert collect_sorted_rows(
        headers_df,
        "rownumber",
        "heading",
        "claim_id",
        "age_days",
        "firstname",
        "patientid",
    ) == [
        (2, "Beta", "2-B", 31, "Doe", " 101"),
        (7, "02/30/25", "3-C", None, "Roe", "900"),
    ]


@pytest.fixture
def lists(spark):
    return create_small_dataframe(
        spark, [(1, [2, 10, 3, 2, 1]), (2, [])], "vec_id long, items array<int>"
    )


def test_search_lists(lists):
    assert collect_sorted_rows(
        edits.search_lists(lists, head=3, counted=2, sought=3)
    ) == [
        (1, 2, 1, "2,10,3", "1,2,3,10,2", "1,2,2,3,10", 2, 2),
        (2, None, None, "", "", "", 0, None),
    ]


def test_edit_lists(lists):
    assert collect_sorted_rows(
        edits.edit_lists(lists, append=3, prepend=99, extend=[1, 2], remove=1, pop_at=3)
    ) == [
        (1, "99,2,10,3,2,1,3,1,2", 3, "99,2,10,2,3,1,2", ""),
        (2, "99,3,1,2", None, "99,3,2", ""),
    ]


def test_derive_lists(lists):
    assert collect_sorted_rows(edits.derive_lists(lists, factor=11, partners=2)) == [
        (1, "4,100,9,4,1", "22,110,33,22,11", "2,10,2", "2,0,2,1,10,0,10,1,2,0,2,1"),
        (2, "", "", "", ""),
    ]


def test_edit_maps(spark):
    maps_df = spark.range(1).selectExpr(
        "map('a', '1', 'b', '2', 'c', '3') AS entries", "map('d', 'wins') AS overrides"
    )
    assert collect_sorted_rows(
        edits.edit_maps(
            maps_df, look_up="a", put={"a": "new", "d": "loses"}, delete="b"
        )
    ) == [("1", "a", "new"), ("1", "c", "3"), ("1", "d", "wins")]
