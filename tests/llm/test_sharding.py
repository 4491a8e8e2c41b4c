"""Tests for shard assignment, checked against a global running sum."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, when

from claimloom.llm.duckdb_sql import BALANCED_SHARDS
from claimloom.llm.queries import balanced_shards
from claimloom.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
    sql_settings,
)

NO_COALESCE_CONF = {"adaptive.coalescePartitions.enabled": False}


def test_sample_shards_match_global_running_sum_without_python_udfs(spark, sample_dir):
    with sql_settings(spark, NO_COALESCE_CONF):
        sharded_df = balanced_shards(spark, sample_dir)
        assert_matches_sql(
            sharded_df.select("doc_id", "size", "shard", "slot"),
            BALANCED_SHARDS,
            sample_dir,
        )
        assert not [
            operator
            for operator in ("SinglePartition", "Arrow", "Pandas")
            if operator in get_executed_plan(sharded_df)
        ]
    expected = [
        (doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in read_sample_documents(sample_dir)
    ]
    assert collect_sorted_rows(
        sharded_df, "doc_id", "text_crc32", "law", "grown_shard"
    ) == sorted(expected)


def test_tie_breaking_is_independent_of_row_order_within_partitions(spark):
    df = spark.range(200, numPartitions=2).selectExpr(
        "7 AS doc_id", "id", "map('of', id) AS tags"
    )
    ascending_rows, descending_rows = (
        collect_sorted_rows(
            assign_shards(
                df.sortWithinPartitions("id", ascending=ascending), 4, "doc_id"
            ),
            "id",
            "shard",
            "slot",
        )
        for ascending in (True, False)
    )
    assert ascending_rows == descending_rows


def test_skewed_key_is_split_evenly_across_shards(spark):
    df = spark.range(6000).select(when(col("id") % 3 > 0, col("id")).alias("doc_id"))
    with sql_settings(spark, NO_COALESCE_CONF):
        assignments = collect_sorted_rows(
            assign_shards(df, 12, lit(2**40)), "shard", "slot"
        )
    assert assignments == [(shard, slot) for shard in range(12) for slot in range(500)]


def test_edge_case_rows_preserve_columns_and_are_written_in_order(spark, tmp_path):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "a"), *enumerate(EDGE_CASE_TEXTS), (9, "b"), (9, "b")])
    )
    sharded_df = assign_shards(
        docs_df.withColumn("shard", lit("old")), 4, stored_size()
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df
    )
    assignments = collect_sorted_rows(sharded_df, "shard", "slot")
    row_counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard, row_count in row_counts.items()
        for slot in range(row_count)
    ]

    write_shards(docs_df, str(tmp_path / "shards"), 4, stored_size())
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == [None, *range(10), 9]


def test_shard_spanning_multiple_range_partitions_is_written_as_ordered_files(
    spark, tmp_path
):
    docs_df = spark.range(3000).selectExpr(
        "id * 7 % 3000 AS doc_id", "repeat('x', int(id % 50)) AS text"
    )
    with sql_settings(spark, NO_COALESCE_CONF):
        assert [
            row.doc_id for row in assign_shards(docs_df, 3, stored_size()).collect()
        ] == list(range(3000))
        write_shards(docs_df, str(tmp_path / "shards"), 3, stored_size())

    files_by_shard = [
        sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")) for shard in range(3)
    ]
    shards = [
        [row for file in files for row in pq.read_table(file).to_pylist()]
        for files in files_by_shard
    ]
    assert min(map(len, files_by_shard)) > 1
    assert [row["doc_id"] for rows in shards for row in rows] == list(range(3000))
    assert all(
        [row["slot"] for row in rows] == list(range(len(rows))) for rows in shards
    )
    sizes = [sum(len(row["text"]) + 1 for row in rows) for rows in shards]
    assert all(abs(size - sum(sizes) / 3) <= 50 for size in sizes)


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 16, stored_size()).isEmpty()
