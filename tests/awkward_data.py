"""Generate a small dataset in which nearly every row is an edge case.

Rows are sampled from short lists of edge-case values to force key collisions, ties and exact
boundary values. All names, identity numbers, passwords and corrupt files are synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimloom.plans.reports.layout import CLAIM_LINE_COLUMNS
from claimloom.sources.datasets import SCHEMAS
from tests.sample_files import pdf, build_workbook

OTHER_SCHEMAS = {
    "documents": "doc_id long, text string",
    "customer": "c_custkey long, c_name string, c_acctbal double, c_mktsegment string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "events": "event_id long, user_id long, event_type string, props string",
    "pages": "page_id long, url string, html string",
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}

ACCOUNTS = [
    *["100"] * 5,
    "0100",
    " 100",
    "100 ",
    "7\xa0",
    "\t8",
    "9",
    "10",
    "11",
    "12",
    "",
    " ",
    "a1",
    "x'1",
    None,
]
POLICIES = ["P1", " p1\t", "P2", "p3", "P4\xa0", "P5", "PENDING", "", " ", None]
INSURERS = ["Acme Health", " ACME health\xa0", "Béta Santé", "", None]
PATIENTS = [
    "Doe, Jane [000-00-0001/ 100]",
    "DOE , jane [None /0100 ] a|b\nsecond line",
    "Roe-Poe, Sam 𝒜 [000-00-0001\xa0/7]",
    "Roe, Sam [None\t/55]",
    " , _ [000-00-0002/56",
    "Zoë, Ann² [000-00-0003/57]",
    "O'Neil, Pat [000-00-0004/58]",
    "Doe, Mary-Jo [000-00-0005/59]",
    "Doe, Jo [None/60]",
    "Doe, Al [000-00-0006/٦١]",
]
SERVICE_DATES = [
    "01/05/24",
    "01/06/24",
    "02/29/24",
    "02/29/23",
    "12/31/99",
    "00/10/24",
    "01/05/24\n",
    "1/5/24",
    "01/05/2024",
]
RANGES = [
    "01/05/24-01/05/24",
    " 01/06/24\xa0- 12/31/99\n",
    "02/30/24 - 03/01/24",
    "03/01/24-01/01/24",
    "01/05/24  - 01/06/24",
]
REPORT_FILES = [
    "north_2025-03-03.xls",
    "north_2025-03-03 (1).xls",
    "north_2025-02-24.xls",
    "north_2025-03-17.v2.xls",
    "a_b_2025-02-24",
    "_2025-01-06.xls",
    "south_2025-02-30.xls",
    "2025-03-03.xls",
    "50% a=b_2025-03-03_final.xls",
]
TEXTS = [
    None,
    "",
    " \xa0\n",
    "o",
    "swiss",
    "aaaa",
    "Aa b",
    "abcdef",
    "abcdefg",
    "eee. eee. eee.. . ",
    "ßig xRay été\x1cnot a\x85a  level Level 1a",
    "😀a😀 ée 𝒜oo😀😀z",
    "a\\b $1 100% {0} a\\b",
]
LABELS = [
    None,
    "",
    " \xa0",
    "***",
    "X-Ray: Chest (2)",
    "Écho " + "long label " * 9,
    "a" * 59 + " b",
]


def _generate_report(rng: random.Random, num_rows: int) -> list[list[str | None]]:
    def sample_or_none(probability: float, values: list) -> str | None:
        return rng.choice(values) if rng.random() < probability else None

    rows = []
    for _ in range(num_rows):
        cells = [None] * 17
        cells[0] = rng.choice(
            [*PATIENTS, *SERVICE_DATES, *SERVICE_DATES[:4], *INSURERS, None, None, None]
        )
        cells[1] = rng.choice(
            ["99213", " 99213", "A1", "a1", "B2", "C3", "D4", "E5", " ", None]
        )
        cells[2] = rng.choice(["25", " 25", "", None])
        cells[4] = rng.choice(["01/02/1980", " 01/02/1980", "Dr One", "", None, None])
        cells[6] = rng.choice([*POLICIES, "unknown 1"])
        cells[9] = sample_or_none(0.25, RANGES)
        cells[12] = sample_or_none(
            0.3,
            [
                f"{rng.randrange(25)}-A",
                f"\xa0{rng.randrange(25)} - Bx",
                "  1-A",
                "no 2-A",
                "3-a",
            ],
        )
        cells[14] = rng.choice(
            [
                "0",
                "30",
                " 31 ",
                "90",
                "120",
                "121",
                "999999999",
                "1234567890",
                "-4",
                "",
                None,
            ]
        )
        rows.append(cells[: rng.choice([0, 5, 13, 15, 15, 15, 15, 15, 15, 17])])
    return rows


def _generate_report_rows(rng: random.Random) -> list[tuple]:
    rows = [("north_2025-03-10.xls", 0, ["a report without claims"])]
    for name in REPORT_FILES:
        # After each gap, row indices resume just before a block boundary. Some gaps skip entire blocks.
        row_indices = [
            start + offset
            for start in (0, 16_370, 65_520, 2**33 - 9)
            for offset in range(30)
        ]
        rows += [
            (name, row_idx, cells)
            for row_idx, cells in zip(
                row_indices, _generate_report(rng, 120), strict=True
            )
            if rng.random() < 0.9
        ]
    original_rows = [row[1:] for row in rows if row[0] == "north_2025-02-24.xls"]
    rows += [
        ("north_2025-02-24 (1).xls", *row) for row in [*original_rows, (99, ["", None])]
    ]
    rows += [
        ("north_2025-02-24 (2).xls", row_idx + 1, cells)
        for row_idx, cells in original_rows
    ]
    for name, length in [("fits_2025-01-06.xls", 4000), ("too_long.xls", 4001)]:
        rows += [
            (name, 0, ["😀" * length]),
            (name, 1, [*[None] * 12, "1-A"]),
            (name, 2, ["unused " * 900]),
        ]
    rng.shuffle(rows)
    return rows


def _generate_workbooks(rng: random.Random) -> dict[str, bytes]:
    header = [name.upper() for name in CLAIM_LINE_COLUMNS]
    settings = [
        ["db.example.invalid", "server"],
        [None, "user"],
        ["later", "user"],
        ["made-up", "password"],
    ]
    settings += [["billing", "databasename"], ["t", "tablename"], ["1", "port"]]
    report_names = [
        "a.xlsx",
        "a.XLSX",
        "_b.v2.txt",
        "50% #c é",
        "old/d.xlsx",
        "e:f.xlsx",
    ]
    return {
        **{
            f"reports/{name}": build_workbook(
                Claims=_generate_report(rng, 60), Other=[["ignored"]]
            )
            for name in report_names
        },
        "reports/blank.xlsx": build_workbook(Sheet1=[]),
        "reports/cut.xlsx": build_workbook(Sheet1=[["x"]])[:200],
        "reports/~$lock.xlsx": b"",
        "processed/full.xlsx": build_workbook(
            Sheet1=[header, header, [], header, ["", " "]]
        ),
        "processed/some.xlsx": build_workbook(
            Sheet1=[["FileName", None, "CPT"], ["other", None, "😀" * 4000], ["only"]]
        ),
        "processed/only_header.xlsx": build_workbook(Sheet1=[["unknown"]]),
        "processed/no_header.xlsx": build_workbook(Sheet1=[[], ["1"]]),
        "processed/unknown.xlsx": build_workbook(Sheet1=[["cpt", " dos"], ["1"]]),
        "processed/repeated.xlsx": build_workbook(
            Sheet1=[["cpt", "CPT"], ["1" * 4001]]
        ),
        "processed/untitled.xlsx": build_workbook(Sheet1=[["cpt"], ["1"], ["2", "3"]]),
        "processed/long.xlsx": build_workbook(Sheet1=[["cpt"], ["1"], ["2" * 4001]]),
        "processed/upper.XLSX": build_workbook(Sheet1=[["cpt"], ["1"]]),
        "processed/text.xlsx": b"not a workbook",
        "accounts/titled.xlsx": build_workbook(
            List=[
                ["x", "Account_no", "Account_no"],
                *[["1", account, "2"] for account in ACCOUNTS],
            ]
        ),
        "accounts/untitled.xlsx": build_workbook(
            List=[[], ["9"], [None, "8"], ["7"], ["9 "]]
        ),
        "accounts/cut.xlsx": b"PK",
        "control/ok.xlsx": build_workbook(
            readme=[["x"]], server=[["value", "parameter", "value"], *settings]
        ),
        "control/incomplete.xlsx": build_workbook(
            server=[["value", "parameter"], *settings[:3], *settings[4:]]
        ),
        "control/only_header.xlsx": build_workbook(server=[["parameter", "value"]]),
        "control/no_value.xlsx": build_workbook(
            server=[["Value", "parameter"], *settings]
        ),
        "control/no_sheet.xlsx": build_workbook(
            Server=[["value", "parameter"], *settings]
        ),
    }


def _generate_folder_files(rng: random.Random) -> dict[str, bytes]:
    names = [
        f"progress_notes_{account}_{series}.pdf"
        for account in ("100", "0100", "7", "9")
        for series in (1, 3, "02", 11)
    ]
    names += [
        "progress_notes_1.pdf",
        "progress_notes__1.pdf",
        "progress_notes_10_1.PDF",
        "progress_notes_100_" + "9" * 30 + ".pdf",
    ]
    names += [
        "_100_.pdf",
        ".x_8_final.Pdf",
        "100_1.pdf",
        "a_12a_1.pdf",
        "a_٣_1.pdf",
        "a_100_1.pdf.crdownload",
        "a_404_1.pdf",
    ]
    names += [
        "é 50%+#2:_11_1.pdf",
        "a\nb_12_1.pdf",
        "referrals_Referrals_100_2.pdf",
        ".sync",
        "..a",
        "a.",
        ".a.b",
        "LOCK",
        ".pdf",
    ]
    paths = [f"notes/processed/{name}" for name in names]
    paths += [
        f"{folder}a_{n}_1.pdf"
        for folder in ("", "notes/processed/old/", "notes/processed2/")
        for n in (100, 9)
    ]
    paths += [
        "temp/.hidden",
        "temp/subfolder/b.tar.gz",
        "temp/subfolder/keep/c",
        "templates/d.PDF",
    ]
    return {path: rng.choice([b"", pdf("one"), pdf("two")]) for path in paths}


def _generate_chart_page(rng: random.Random, page_type: str) -> str | None:
    def repeat_up_to(generate, max_count: int) -> str:
        return "".join(generate() for _ in range(rng.randint(0, max_count)))

    def make_lookup_row() -> str:
        name = rng.choice(
            ["Jo&nbsp;", " <b>A</b>\n &amp;lt; B", "", "<span>in</span>ner"]
        )
        css_class = rng.choice(["patientName", '"a patientName"', "other"])
        return f"<tr><td class={css_class}><SPAN ID='xpatientFName1'>{name}</SPAN></td></tr>"

    def make_encounter_row() -> str:
        visit_date = rng.choice(
            [
                "03/12/2025",
                "03/11/2025",
                "03/27/2025",
                "03/28/2025",
                "02/30/2025",
                "3/12/2025",
                "",
            ]
        )
        status = rng.choice(["CHK", " C<i>HK</i> ", "chk", "CHK&#45;OUT", ""])
        cells = [
            f'<td><span title="a > b" ng-bind="enc.date">{visit_date}</span></td>',
            "<td ng-click='viewEncClick(1)'>Lab<br>&amp; draw</td>",
            f"<td><span ng-bind=::enc.status>{status}</span><span ng-bind='enc.status'>CHK</span></td>",
        ]
        row = f"<tr>{''.join(cell for cell in cells if rng.random() < 0.85)}</tr>"
        return rng.choice(
            [row, row, row, f"<!-- {row} -->", f"<script>var row = `{row}`;</script>"]
        )

    def make_label(texts: list) -> str:
        return (
            ""
            if (text := rng.choice(texts)) is None
            else f"<ul><li>{text}</li><li>second</li></ul>"
        )

    def make_link() -> str:
        id_attr = rng.choice(
            [
                "id=patientdocsTreeLink1",
                "id='patientdocsTreeLink12'",
                'data-id="x" id="fax1"',
                "",
            ]
        )
        return f"<li><a {id_attr}><img src=a.png>{make_label(LABELS)}</a></li>"

    def make_folder() -> str:
        title = make_label(
            [
                "Referrals",
                "Old  Referrals and Lab\nDocuments",
                "referrals",
                "IS_Radiology",
                "",
                None,
            ]
        )
        link_lists = repeat_up_to(
            lambda: rng.choice(
                ['<ul class="a final-dox">{}</ul>'] * 3 + ["<ul>{}</ul>"]
            ).format(repeat_up_to(make_link, 3)),
            2,
        )
        nested = f"<div><ul class=final-dox>{make_link()}</ul></div>"
        return rng.choice(["<div>{}</div>", "{}"]).format(
            f"<a context-menu='menuOptions'>{title}</a>{link_lists}{nested}"
        )

    body_generators = {
        "lookup": lambda: f"<span id=patientFNameHint>x</span><table>{repeat_up_to(make_lookup_row, 4)}</table>",
        "encounters": lambda: "".join(
            f"<table id=Encounter-lookupTbl{n}>{repeat_up_to(make_encounter_row, 6)}</table>"
            for n in (21, 2)
        ),
        "documents": lambda: repeat_up_to(make_folder, 6),
    }
    return (
        f"<!DOCTYPE html><body>1 < 2 {body_generators[page_type]()}"
        if rng.random() < 0.9
        else None
    )


def _generate_download_log(rng: random.Random) -> list[tuple]:
    # The timestamps extend into the hour skipped by the DST transition in the session time zone.
    def random_timestamp() -> datetime:
        offset = timedelta(
            seconds=30 * rng.randrange(45) + rng.choice([0, 0, 0.5, 1]),
            microseconds=rng.choice([0, 0, 1]),
        )
        return datetime(2025, 3, 9, 1, 49) + offset

    rows = []
    for log_id in range(700):
        folder = rng.choice(["shared", "shared", f"station{rng.randrange(9)}"])
        logged_at = random_timestamp()
        if rng.random() < 0.35:
            request = [
                rng.choice(ACCOUNTS),
                rng.choice([None, None, "Referrals", " IS_Radiology", "Other", ""]),
                rng.choice(LABELS),
            ]
            rows.append(
                (log_id, folder, "print", logged_at, *request, None, None, None)
            )
        else:
            recent_ts = logged_at.replace(second=0, microsecond=0) + timedelta(
                seconds=rng.choice([-60, 0, 0, 60])
            )
            created_at = rng.choice(
                [recent_ts, recent_ts, recent_ts, datetime(2025, 3, 1), None]
            )
            name = rng.choice(
                ["a.pdf", "a.pdf", "a.pdf", "b.PDF", "a.pdf.crdownload", None]
            )
            rows.append(
                (
                    log_id,
                    folder,
                    "poll",
                    logged_at,
                    None,
                    None,
                    None,
                    name,
                    created_at,
                    rng.choice([0, 1, 2, 3, None]),
                )
            )
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    return rows


def _generate_feeds(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    string_type = "StringType"
    int_type = "IntegerType"
    specs = {
        "eligibility": [
            ["member_no", string_type, "False", "policy_no"],
            ["acct", string_type, "True", "account"],
            ["payer", int_type, "False", "insurance_id"],
            ["grp", string_type, "True", "group_no"],
            ["remark", string_type, "True", "notapplicable"],
            ["ordinal", int_type, "True", " "],
            ["copay", int_type, "True", "copay_cents"],
            ["member_name", string_type, "True"],
        ],
        "chained": [
            ["a", string_type, "False", "b"],
            ["b", int_type, "False", "notapplicable"],
            ["c", string_type, "True", "x.y z"],
        ],
        "clashing": [["a", string_type, "True", "b"], ["b", string_type, "True", "c"]],
        "untyped": [["a", "DoubleType", "False", None]],
        "portless": [["a", int_type, "True", None]],
        "unused": [["a", string_type, "True", None]],
        "unspecified": [],
    }
    sheet_rows = []
    for feed, spec in specs.items():
        parameters = [
            [name, "made-up"] for name in ("server", "user", "password", "databasename")
        ]
        parameters += [
            ["tablename", f"{feed}_import"],
            ["tablename", "later"],
            [] if feed == "portless" else ["port"],
        ]
        for sheet, rows in [("server", parameters), ("file1", spec)]:
            sheet_rows += [
                (feed, sheet, 3 * row_idx, cells) for row_idx, cells in enumerate(rows)
            ]

    texts = [
        "P1",
        " p1",
        "new 1",
        '"a,b"',
        '"say \\"hi\\", ok"',
        '"a\\\\b"',
        '""',
        "",
        " ",
        'a"b',
        "#é😀",
    ]
    numbers = [
        "1",
        "1",
        "2",
        '"2"',
        "+3",
        "-2147483648",
        "2147483648",
        "000000000000007",
        " 1",
        "1.0",
        "1e2",
        "٣",
        "",
    ]
    lines = []
    for feed in ["eligibility"] * 4 + [
        "chained",
        "clashing",
        "untyped",
        "portless",
        "unspecified",
        "unlisted",
    ]:
        name = f"{feed}_2025-0{rng.choice([2, 3])}-{len(lines)}.txt"
        for line_no in range(1, 50):
            fields = [
                rng.choice(numbers if position in (1, 2, 5, 6) else texts)
                for position in range(10)
            ]
            lines.append(
                (
                    name,
                    line_no,
                    feed,
                    ",".join(fields[: rng.choice([0, 1, 3, 8, 8, 8, 8, 10])]),
                )
            )
    rng.shuffle(sheet_rows)
    return lines, sheet_rows


def _generate_embedding(rng: random.Random) -> list | None:
    dim = rng.choice([0, 1, 3, 4, 16, 20, 64, 64, 256])
    values = [rng.randint(-dim, dim - 1) / 128 for _ in range(dim)]
    if values and rng.random() < 0.4:
        values[-1] = rng.choice(
            [None, float("nan"), float("-inf"), 1000.0, 1000.5, 3e38, dim / 128]
        )
    return values if rng.random() < 0.95 else None


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    boundary_ts = datetime(2025, 3, 27)
    timestamps = [
        None,
        boundary_ts - timedelta(microseconds=1),
        datetime(2024, 12, 29),
        datetime(2025, 3, 9, 2, 30, 0, 123456),
    ]
    timestamps += [
        boundary_ts + timedelta(days=days) for days in (0, 0, 1, 4, 4.99, 5, 30)
    ]
    files, (feed_lines, load_sheets) = _generate_folder_files(rng), _generate_feeds(rng)
    filenames = [path.rpartition("/")[2] for path in files]
    notes = [
        None,
        b"",
        pdf("one"),
        pdf("two"),
        pdf(),
        pdf(""),
        pdf("a \\(b\\) \\\\( \\n", "é\r\x85 end\\", "x) Tj y"),
    ]
    amounts = [
        None,
        0.0,
        0.125,
        0.375,
        2.675,
        -0.004,
        0.995,
        9.999,
        -1234567.891,
        2.0**50 + 0.25,
        1e18,
        float("nan"),
        float("inf"),
    ]

    def make_rows(num_rows: int, *column_values: list) -> list[tuple]:
        return [(3 * i, *map(rng.choice, column_values)) for i in range(num_rows)]

    order_ids = [None, *range(0, 930, 3), *[0] * 100]
    page_types = ["lookup", "encounters", "documents"]
    return {
        "report_rows": _generate_report_rows(rng),
        "workbook_files": [
            (path, boundary_ts, content)
            for path, content in _generate_workbooks(rng).items()
        ],
        "care_orders": make_rows(
            300,
            ACCOUNTS,
            [None, 1, *range(0, 60, 3)],
            timestamps,
            [2113, 2113, 7, None],
            [0, 1, 2, None],
        ),
        "patient_insurance": make_rows(
            90,
            [None, *range(50)],
            [None, 0, 3, 3, 6, 12, 99],
            POLICIES,
            TEXTS,
            INSURERS,
            [1, None],
            [7, None],
            TEXTS,
            timestamps,
        ),
        "insurers": [(3 * i, name) for i, name in enumerate(INSURERS)],
        "order_procedures": [
            row[1:]
            for row in make_rows(
                500, order_ids, ["A1", " A1", "B2", "", None], ["25", None]
            )
        ],
        "order_documents": make_rows(
            250,
            order_ids,
            notes,
            ["x", None],
            timestamps,
            [1, 1, 0, None],
            [*filenames[:20], None],
        ),
        "folder_files": [
            (path, rng.choice(timestamps[1:3]), content)
            for path, content in files.items()
        ],
        "chart_pages": [
            (*row, _generate_chart_page(rng, row[2]))
            for row in make_rows(150, ACCOUNTS[:-1], page_types, timestamps[1:3])
        ],
        "download_log": _generate_download_log(rng),
        "feed_lines": feed_lines,
        "load_sheets": load_sheets,
        "documents": list(enumerate(TEXTS)),
        "customer": make_rows(80, TEXTS, amounts, TEXTS),
        "embeddings": [
            (vec_id, _generate_embedding(rng), rng.choice([None, *range(6)]))
            for vec_id in range(120)
        ],
        "events": 2 * make_rows(20, [None, 5], [None, "view", ""], [None, "{}"]),
        "pages": [
            (0, None, None),
            (1, "a", ""),
            (
                2,
                "b",
                "<html lang=en><nav><a>x</a><a href='/y?a&amp;b'></a></nav><p>1<p>2",
            ),
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write each raw table to a Parquet file in `output_dir`."""
    for name, rows in tables.items():
        columns = [
            column.split() for column in (SCHEMAS | OTHER_SCHEMAS)[name].split(", ")
        ]
        schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns})
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=schema),
            output_dir / f"{name}.parquet",
        )
