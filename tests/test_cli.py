"""Test the CLI entry points with JSON configs, as a scheduler would run them. All connection values are fake."""

import json
import logging
import re
import shutil
from datetime import date

import pytest

from claimloom import cli
from claimloom.config import Config
from claimloom.plans.worklist.duckdb_sql import ACCOUNT_WORKLIST
from claimloom.sources.datasets import SCHEMAS, read_table
from claimloom.sources.jdbc import DatabaseTable
from tests.sample_files import build_workbook
from tests.support import assert_matches_sql, collect_sorted_rows

# Job name -> (job-specific settings, glob pattern for the expected output).
JOBS = {
    "flatten-reports": ({}, "output/claim_lines/*/_SUCCESS"),
    "convert-reports": ({}, "output/a_processed.xlsx"),
    "extract-cells": ({}, "output/cells/*/_SUCCESS"),
    "stage-workbooks": ({}, "target/*/_SUCCESS"),
    "stage-reports": ({}, "target/*/_SUCCESS"),
    "merge-claims": ({}, "target/*/_SUCCESS"),
    "plan-documents": (
        {
            "document_types": [
                {
                    "search_term": "Ref",
                    "folder_text": "Referrals",
                    "default_base": "ref",
                }
            ]
        },
        "output/plan/*/_SUCCESS",
    ),
    "link-documents": ({}, "output/manifest/*/manifest_1_of_1.xlsx"),
    "file-prints": ({}, "output/moves/*/_SUCCESS"),
    "ingest-documents": (
        {"load_time": "2025-03-31T23:00"},
        "output/tidy_plan/*/_SUCCESS",
    ),
    "resume-upload": ({}, "target/*/_SUCCESS"),
    "plan-tidying": ({"backup_folder": "kept"}, "output/tidy_plan/*/_SUCCESS"),
    "plan-purge": ({"folders": ["temp", "temp/"]}, "output/purge_plan/*/_SUCCESS"),
    "latest-orders": ({}, "output/latest_orders/*/_SUCCESS"),
    "load-feeds": ({}, "output/outcomes/*/_SUCCESS"),
    "merge-policies": ({"feed": "eligibility"}, "target/*/_SUCCESS"),
    "register-policies": ({"feed": "eligibility"}, "target/000000002.*/_SUCCESS"),
    "scrape-pages": (
        {"rules": {"link": {"select": [{"tag": "a"}], "fields": {"text": {}}}}},
        "output/records/*/_SUCCESS",
    ),
    "query": (
        {"query": "worklist.worklist_funnel"},
        "output/worklist_funnel/*/_SUCCESS",
    ),
    **{
        name: ({}, "target/*/_SUCCESS")
        for name in cli.get_jobs()
        if re.match("stream-(?!scores)", name)
    },
}


@pytest.fixture(scope="module")
def landing(awkward_dir, tmp_path_factory) -> dict[str, str]:
    landing_dirs = {name: str(tmp_path_factory.mktemp(name)) for name in SCHEMAS}
    for name, landing_dir in landing_dirs.items():
        shutil.copy(f"{awkward_dir}/{name}.parquet", landing_dir)
    return landing_dirs


@pytest.fixture
def run(spark, awkward_dir, landing, database, tmp_path, caplog):
    # The CLI changes the log level; caplog restores it after the test.
    caplog.set_level(logging.INFO, "claimloom")

    def run_job(job: str, **settings) -> int:
        paths = {
            name: str(tmp_path / name)
            for name in ("output", "target", "rejects", "history", "checkpoint")
        }
        defaults = {
            "data": awkward_dir,
            "landing": landing,
            "today": "2025-03-31",
            "database": {"url": database.url},
        }
        (tmp_path / "job.json").write_text(json.dumps(paths | defaults | settings))
        return cli.main([job, str(tmp_path / "job.json")])

    return run_job


@pytest.mark.parametrize("job", JOBS)
def test_job_succeeds_and_writes_output(run, tmp_path, job):
    settings, pattern = JOBS[job]
    assert run(job, **settings) == 0
    assert list(tmp_path.glob(pattern))


def test_saved_model_reproduces_scores(spark, run, tmp_path):
    assert run("predict-prior-auth", test_from="2025-03-28", use_notes=False) == 0
    (model_path,) = tmp_path.glob("output/model/*")
    assert (
        run(
            "score-prior-auth",
            model=str(model_path),
            use_notes=False,
            output=str(tmp_path / "later"),
        )
        == 0
    )
    original_df, rescored_df = (
        spark.read.parquet(str(tmp_path / folder / "scores"))
        for folder in ("output", "later")
    )
    assert collect_sorted_rows(rescored_df, "order_id", "score") == collect_sorted_rows(
        original_df, "order_id", "score"
    )


def test_orders_become_overdue_without_new_input(spark, run, tmp_path):
    for day in ("2025-03-30", "2025-03-31"):
        assert run("stream-overdue-orders", today=day) == 0
        assert (
            run(
                "export-table",
                kept_by="stream-overdue-orders",
                output=str(tmp_path / day),
            )
            == 0
        )
        overdue_df = spark.read.parquet(str(tmp_path / day / "export"))
        assert max(collect_sorted_rows(overdue_df, "due_day")) == (
            date.fromisoformat(day),
        )


def test_worklist_reads_orders_over_jdbc(spark, run, awkward_dir, database, tmp_path):
    DatabaseTable(spark, database, "orders").replace(
        read_table(spark, awkward_dir, "care_orders").withColumnRenamed(
            "order_id", "Order ID"
        )
    )
    source = {
        "url": database.url,
        "table": "orders",
        "split": {"column": "Order ID"},
        "mapping": {"Order ID": "order_id"},
    }

    assert (
        run(
            "worklist",
            tables={"care_orders": source},
            practice_id=7,
            today="2025-04-06",
            lookback_days=10,
        )
        == 0
    )

    accounts_df = spark.read.parquet(str(tmp_path / "output/accounts")).drop("run")
    assert_matches_sql(accounts_df, ACCOUNT_WORKLIST.replace("2113", "7"), awkward_dir)


def test_load_feed_reads_text_files_using_control_workbook(
    spark, run, database, tmp_path
):
    parameters = [
        [name, "made_up"]
        for name in ("server", "user", "password", "databasename", "port")
    ]
    spec = [
        ["datatype", "columnname", "tablecolumn", "nullable"],
        ["IntegerType", "a", "id", "False"],
        ["StringType", "b"],
    ]
    control_path = tmp_path / "control.xlsx"
    control_path.write_bytes(
        build_workbook(
            server=[["parameter", "value"], *parameters, ["tablename", "loaded"]],
            second=spec,
        )
    )
    (tmp_path / "feed.txt").write_text('b;;a\r1;;"x;;y"\rbad;;z\n2\n3;;;z\n')

    feed_path = str(tmp_path / "feed.txt")
    workbook_settings = {"control_workbook": str(control_path), "spec_sheet": "second"}
    assert (
        run("load-feed", feed="f", files=feed_path, delimiter=";;", **workbook_settings)
        == 0
    )

    assert collect_sorted_rows(
        DatabaseTable(spark, database, "loaded").read(), "id", "b"
    ) == [(1, "x;;y"), (2, None), (3, ";z")]


def test_copy_table_logs_row_count_or_failure(spark, run, database, caplog):
    source, target = (
        {"url": database.url, "table": name} for name in ("numbers", "copied")
    )
    assert run("copy-table", source=source, target=target) == 1
    assert "copy-table failed" in caplog.text

    DatabaseTable(spark, database, "numbers").replace(spark.range(3))
    assert run("copy-table", source=source, target=target, mapping={"id": "ID"}) == 0
    assert "copied 3 rows in" in caplog.text


def test_missing_setting_and_rejected_upload_exit_with_error(run, caplog):
    assert run("plan-purge") == 1
    assert "the config needs 'folders'" in caplog.text
    assert run("ingest-documents", strict=True) == 1


def test_reads_password_from_environment(spark, monkeypatch):
    monkeypatch.setenv("BILLING_PASSWORD", "made-up")
    address = {"host": "db.example.invalid", "port": 1433, "database": "b"}
    settings = address | {"user": "u", "password_env": "BILLING_PASSWORD"}
    properties = Config(spark, settings).database().properties
    assert (properties["user"], properties["password"]) == ("u", "made-up")
