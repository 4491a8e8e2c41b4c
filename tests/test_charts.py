"""Test chart page queries against a brute-force reference that uses the standard library's HTML parser."""

import itertools
from datetime import timedelta

from claimloom.plans.charts import jobs, queries
from claimloom.plans.documents.names import DOCUMENT_TYPES, DocumentType
from claimloom.plans.worklist.duckdb_sql import ACCOUNT_WORKLIST
from claimloom.session import create_small_dataframe
from claimloom.sources.datasets import SCHEMAS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)


def pages(data_dir: str, page_kind: str) -> list[tuple]:
    return run_sql(
        f"SELECT page_id, account, html FROM chart_pages WHERE page_kind = '{page_kind}' ORDER BY captured_at, page_id",
        data_dir,
    )


def get_latest_pages(data_dir: str, page_kind: str) -> list[tuple]:
    return list({page[1]: page for page in pages(data_dir, page_kind)}.values())


def get_checked_out_encounters(data_dir: str) -> list[tuple]:
    return [
        (account, page_id, position, visit_type, visit_date)
        for page_id, account, html in get_latest_pages(data_dir, "encounters")
        for position, _, visit_type, visit_date in [
            row for row in brute_force.encounters(html) if row[1] == "CHK"
        ][:1]
    ]


def select_preferred(data_dir: str) -> list[tuple]:
    preferred = []
    for (page_id, account, html), doc_type in itertools.product(
        get_latest_pages(data_dir, "documents"), DOCUMENT_TYPES
    ):
        candidates = [
            (link_id != "patientdocsTreeLink1", position, link_id, label)
            for position, _, folder, link_id, label in brute_force.extract_document_links(
                html
            )
            if doc_type.folder_text in (folder or "")
            and (link_id or "").startswith("patientdocsTreeLink")
        ]
        for _, position, link_id, label in sorted(candidates)[:1]:
            base_name = (
                brute_force.slug(brute_force.slug(label)[:60])
                if label
                else doc_type.default_base
            )
            preferred.append(
                (account, doc_type.folder_text, page_id, position, link_id, base_name)
            )
    return preferred


def test_page_encounters(spark, data_dir):
    expected = [
        (page_id, position, account, *rest)
        for page_id, account, html in pages(data_dir, "encounters")
        for position, *rest in brute_force.encounters(html)
    ]
    assert_same_rows(queries.page_encounters(spark, data_dir), expected)


def test_page_document_links(spark, data_dir):
    expected = [
        (page_id, position, account, *rest)
        for page_id, account, html in pages(data_dir, "documents")
        for position, *rest in brute_force.extract_document_links(html)
    ]
    assert_same_rows(queries.page_document_links(spark, data_dir), expected)


def test_first_lookup_hit(spark, data_dir):
    lookup_results = [
        (account, page_id, brute_force.extract_lookup_names(html))
        for page_id, account, html in get_latest_pages(data_dir, "lookup")
    ]
    expected = [
        (*page, len(hits), hits[0] if hits else None) for *page, hits in lookup_results
    ]
    assert_same_rows(queries.first_lookup_hit(spark, data_dir), expected)


def test_first_checked_encounter(spark, data_dir):
    assert_same_rows(
        queries.first_checked_encounter(spark, data_dir),
        get_checked_out_encounters(data_dir),
    )


def test_preferred_documents(spark, data_dir):
    assert_same_rows(
        queries.preferred_documents(spark, data_dir), select_preferred(data_dir)
    )


def test_encounters_before_orders(spark, data_dir):
    encounters = {
        account: brute_force.encounters(html)
        for _, account, html in get_latest_pages(data_dir, "encounters")
    }
    expected = []
    for order_id, account, _, created_at, *_ in read_table_rows(
        data_dir, "care_orders"
    ):
        if created_at:
            start, end = created_at.date() - timedelta(days=15), created_at.date()
            statuses = [
                row[1]
                for row in encounters.get(account and account.strip(), [])
                if row[3] and start <= row[3] <= end
            ]
            expected.append(
                (
                    order_id,
                    f"{start:%m/%d/%Y}",
                    f"{end:%m/%d/%Y}",
                    len(statuses),
                    statuses.count("CHK"),
                )
            )
    assert_same_rows(queries.encounters_before_orders(spark, data_dir), expected)


def test_plan_fetches_reports_missing_documents(spark, tmp_path):
    html = "<a context-menu=menuOptions><li>Scans</li></a><ul class=final-dox><a id=patientdocsTreeLink7></a></ul>"
    pages_df = create_small_dataframe(
        spark, [(1, "5", "documents", None, html)], SCHEMAS["chart_pages"]
    )
    accounts_df = create_small_dataframe(spark, [("5",), ("6",)], "account string")
    pending_files_df = create_small_dataframe(
        spark, [("in/scan_Scan_5_1.pdf",)], "file_path string"
    )

    plan_df = jobs.plan_fetches(
        accounts_df,
        pages_df,
        pending_files_df,
        str(tmp_path),
        [DocumentType("Scan", "Scans", "scan")],
    )

    assert collect_sorted_rows(plan_df) == [("5", "Scans", 1, 1, "scan_Scan_5_2.pdf")]
    not_found_df = spark.read.parquet(str(tmp_path / "not_found"))
    assert collect_sorted_rows(not_found_df, "account", "doc_type") == [
        ("5", "progress_notes"),
        ("6", "Scans"),
        ("6", "progress_notes"),
    ]
