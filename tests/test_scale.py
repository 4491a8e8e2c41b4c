"""Tests for the query plan properties needed to scale to large and skewed tables."""

import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from claimloom.operators.joins import lookup
from claimloom.operators.ranking import number_rows
from claimloom.plans.charts import queries as charts
from claimloom.plans.documents import queries as documents
from claimloom.plans.downloads import log
from claimloom.plans.downloads import queries as downloads
from claimloom.plans.reports import queries as reports
from claimloom.plans.reports.flatten import flatten_claims
from claimloom.plans.scraping.queries import configured_page_scrape
from claimloom.plans.texts import queries as texts
from claimloom.plans.worklist import queries as worklists
from claimloom.plans.worklist.orders import OrderBook, worklist
from claimloom.sources.datasets import REPORTING_DAY, read_table
from tests.support import get_executed_plan, collect_sorted_rows, sql_settings

# Settings that make Spark plan small tables as if they were large.
LARGE_SCALE_CONF = {
    "autoBroadcastJoinThreshold": -1,
    "adaptive.coalescePartitions.enabled": False,
    "adaptive.forceOptimizeSkewedJoin": False,
    "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "adaptive.advisoryPartitionSizeInBytes": "10k",
    "shuffle.partitions": 32,
    "maxMetadataStringLength": 1000,
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with sql_settings(spark, LARGE_SCALE_CONF):
        yield


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(
            df.groupBy(spark_partition_id()).agg(count(to_json(struct("*"))))
        )
    ]
    return max(sizes) / sum(sizes)


def test_lookup_splits_skewed_key_when_joining_an_aggregate(spark):
    skewed_df = spark.range(0, 120_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.1


def test_single_large_claim_is_distributed_across_partitions(spark):
    cells = array(lit("01/05/24"), *[lit(None)] * 11, when(col("id") == 0, "1-A"))
    grid_df = spark.range(60_000).select(
        lit("all.xls").alias("source_file"),
        col("id").alias("row_idx"),
        cells.alias("cells"),
    )
    flattened_df = flatten_claims(grid_df, block_rows=256)
    assert collect_sorted_rows(flattened_df.groupBy("claimdetails").count()) == [
        ("1-A", 60_000)
    ]
    assert max_partition_fraction(flattened_df) < 0.1


def test_match_prints_distributes_skewed_folder_without_a_join(spark):
    log_df = spark.range(200_000).selectExpr(
        "id AS log_id",
        "'shared' AS folder",
        "if(id % 2 = 0, 'print', 'poll') AS log_kind",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id) AS logged_at",
        "logged_at AS created_at",
        "'100' AS account",
        "'a.pdf' AS file_name",
    )
    matched_df = log.match_prints(log_df)
    assert "Join" not in get_executed_plan(matched_df.groupBy("file_name").count())
    assert max_partition_fraction(matched_df) < 0.1


def test_row_numbers_are_stable_after_executor_loss(spark):
    numbered_df = number_rows(
        spark.range(5000).selectExpr("sha1(string(id)) AS text"), ["text"], "number"
    )
    expected = collect_sorted_rows(numbered_df)
    # Unregister the shuffle outputs, as the scheduler does when an executor is lost.
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(numbered_df) == expected
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_flatten_claims_scans_and_shuffles_grid_once(spark, sample_dir):
    plan = get_executed_plan(
        flatten_claims(read_table(spark, sample_dir, "report_rows"))
    )
    assert (
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
        plan.count("- Exchange"),
    ) == (1, 1, 3)


def test_worklist_pushes_down_filters_and_prunes_file_bytes(spark, sample_dir):
    plan = get_executed_plan(worklist(OrderBook.read(spark, sample_dir), REPORTING_DAY))
    assert "EqualTo(practice_id,2113)" in plan
    assert "GreaterThanOrEqual(creation_date,2025-03-27T00:00)" in plan
    assert "file_bytes" not in plan


def test_narrowed_order_book_filters_related_tables_with_few_false_positives(
    spark, sample_dir
):
    book = OrderBook.read(spark, sample_dir)
    filtered_book = book.narrowed(col("order_id") % 50 == 0)
    for name, join_key in [
        ("procedures", "order_id"),
        ("documents", "order_id"),
        ("policies", "map_id"),
    ]:
        matched_count = (
            getattr(book, name)
            .join(filtered_book.orders, join_key, "left_semi")
            .count()
        )
        assert (
            0
            < matched_count
            <= getattr(filtered_book, name).count()
            <= matched_count + 3
        )


@pytest.mark.parametrize(
    "query",
    [
        charts.page_encounters,
        charts.page_document_links,
        charts.first_lookup_hit,
        charts.first_checked_encounter,
        charts.preferred_documents,
        charts.encounters_before_orders,
        configured_page_scrape,
    ],
)
def test_pages_are_parsed_once_and_never_shuffled(spark, sample_dir, query):
    _, upstream_plan = get_executed_plan(query(spark, sample_dir)).split(
        "scrape_pages("
    )
    assert "Exchange" not in upstream_plan


@pytest.mark.parametrize(
    "query",
    [
        reports.service_date_faults,
        reports.claim_coverage_check,
        reports.claim_turnover,
        worklists.worklist_history,
        downloads.settled_files,
        texts.title_case_acronym,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, query
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert not [
        operator
        for operator in ("Python", "NestedLoop", "Cartesian", "SinglePartition")
        if operator in plan
    ]
