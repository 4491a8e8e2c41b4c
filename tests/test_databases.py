"""Test JDBC copies, lookups and loads against an embedded database. All passwords are fake."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id
from claimloom.plans.databases.queries import balanced_copy_ranges
from claimloom.session import create_small_dataframe
from claimloom.sources.datasets import read_table
from claimloom.sources.jdbc import Database, DatabaseTable, JdbcPartitioning
from tests.support import collect_sorted_rows, read_table_rows


def test_jdbc_read_partitions_are_balanced(spark, database):
    ids_df = spark.range(400).selectExpr(
        "id AS `Even Id`", "nullif(id * id * id, 0) AS `Gappy Id`"
    )
    DatabaseTable(spark, database, "ids").replace(ids_df)
    for partitioning in (
        JdbcPartitioning("Even Id", [1, 10], balance=False, connections=4),
        JdbcPartitioning("Gappy Id", connections=4),
    ):
        df = DatabaseTable(spark, database, "ids", partitioning).read()
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
        ]
        assert sum(partition_sizes) == 400
        assert partition_sizes == pytest.approx([100] * 4, abs=3)


def test_duplicates_from_task_retry_are_not_published(spark, database, monkeypatch):
    table = DatabaseTable(spark, database, "t")
    staging_tables = []
    original_send = table._send

    def send_with_simulated_retry(df, staging_table):
        result = original_send(df, staging_table)
        if not staging_tables:
            df.limit(1).write.jdbc(database.url, staging_table, "append")
        staging_tables.append(staging_table)
        return result

    monkeypatch.setattr(table, "_send", send_with_simulated_retry)
    table.append(spark.range(3), "batch")
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert [
        DatabaseTable(spark, database, name).exists() for name in staging_tables
    ] == [False, False]


def test_append_matches_columns_by_name_and_rolls_back_on_rejected_row(spark, database):
    writer = create_small_dataframe(spark, [], "ID int, CODE string").write.option(
        "createTableColumnTypes", "CODE VARCHAR(3)"
    )
    writer.jdbc(database.url, "codes")
    table = DatabaseTable(spark, database, "codes")
    table.append(
        create_small_dataframe(spark, [("abc", 1), (None, 2)], "code string, id int"),
        "fits",
    )
    with pytest.raises(Py4JJavaError, match="truncation"):
        table.append(
            create_small_dataframe(
                spark, [("ok", 3), ("too long", 4)], "code string, id int"
            ),
            "does-not-fit",
        )
    assert collect_sorted_rows(table.read()) == [(1, "abc"), (2, None)]
    assert table.batches() == ["fits"]


def test_read_defaults_to_balanced_primary_key_partitions(spark, database):
    table = DatabaseTable(spark, database, "keyed")
    with table._connection() as connection:
        connection.execute("CREATE TABLE keyed (kind INT, id BIGINT PRIMARY KEY)")
    table.append(
        spark.range(800).selectExpr("1 AS kind", f"if(id < 8, id, {2**62} + id) AS id"),
        "all",
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            table.read().groupBy(spark_partition_id()).count()
        )
    ]
    assert partition_sizes == [100] * 8


def test_exists_raises_on_locked_table(spark, database):
    table = DatabaseTable(spark, database, "busy")
    with table._connection() as connection:
        connection.execute(
            "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '1')"
        )
        with connection.transaction():
            connection.execute("CREATE TABLE busy (id INT)")
            with pytest.raises(Py4JJavaError, match="lock"):
                table.exists()


def test_prevents_sql_and_connection_string_injection(spark, database):
    with pytest.raises(ValueError, match="table name"):
        DatabaseTable(spark, database, "t; DROP TABLE u")
    with pytest.raises(ValueError, match="host name"):
        Database.sql_server("db;encrypt=false", 1, "billing", {})
    server = Database.sql_server(
        "db.example.invalid", "1433", "a};b", {"password": "made-up"}
    )
    assert server.url.startswith(
        "jdbc:sqlserver://db.example.invalid:1433;databaseName={a}};b};encrypt=true"
    )
    assert "made-up" not in repr(server)


def test_balanced_copy_ranges(spark, data_dir):
    ids = sorted(row[0] for row in read_table_rows(data_dir, "patient_insurance"))
    ranges = collect_sorted_rows(balanced_copy_ranges(spark, data_dir))
    offset = 0
    for _, lower_bound, upper_bound, count in ranges:
        assert (lower_bound, upper_bound) == (ids[offset], ids[offset + count - 1])
        assert abs(count - len(ids) / 8) <= 0.01 * len(ids) + 1
        offset += count
    assert (len(ranges), offset) == (8, len(ids))
