"""Tests for file shares, text files and stored tables."""

import atexit
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from claimloom.operators.ranking import last_per_key
from claimloom.session import (
    new_scratch_path,
    get_shared_folder,
    create_small_dataframe,
)
from claimloom.sources import files, hadoop
from claimloom.sources.jdbc import DatabaseTable
from claimloom.sources.stored import (
    LISTING_PARALLELISM_KEY,
    LISTING_TASKS_PER_CORE,
    BatchTable,
    KeyedTable,
    Run,
)
from tests.support import collect_sorted_rows

FILES_SCHEMA = "file_path string, file_bytes binary"
SHARE_FILES = {
    "top.gz": b"plain",
    "a/_x": b"",
    "a/.y": b"1",
    "a/é 50%25+#?:*.pdf": b"22",
    "a/b/c/deep": b"333",
    "ab/z": b"4",
}


def test_files_round_trip_through_write_list_and_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BATCH_BYTES", 2)
    root = str(tmp_path / "my share #1")
    assert files.write_files(
        create_small_dataframe(spark, list(SHARE_FILES.items()), FILES_SCHEMA), root
    ) == len(SHARE_FILES)

    all_files_df = files.with_file_bytes(
        files.list_files(spark, f"file://{root}", recursive=True)
    )
    assert collect_sorted_rows(
        all_files_df, "file_path", "file_bytes", "byte_count"
    ) == sorted((path, content, len(content)) for path, content in SHARE_FILES.items())
    direct_children_df = files.list_files(spark, root, ["a", "a/", "missing"])
    assert collect_sorted_rows(direct_children_df, "file_path") == [
        ("a/.y",),
        ("a/_x",),
        ("a/é 50%25+#?:*.pdf",),
    ]


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    files_df = spark.range(24, numPartitions=1).selectExpr(
        "string(id) AS file_path",
        "binary(rpad(string(id), 1048576, 'x')) AS file_bytes",
    )
    map_in_arrow = type(files_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 8 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, write, schema):
        return map_in_arrow(
            df, lambda batches: write(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", checked_map_in_arrow)
    assert files.write_files(files_df, str(tmp_path)) == 24
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [1 << 20] * 24


def test_list_files_raises_on_missing_share(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no share"):
        files.list_files(spark, str(tmp_path / "unmounted"))


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="leave the output folder"):
        files.write_files(
            create_small_dataframe(spark, [("a/../../x", b"")], FILES_SCHEMA),
            str(tmp_path / "out"),
        )
    assert list(tmp_path.rglob("*")) == [tmp_path / "out"]


def test_paginated_listing_returns_all_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "PAGE_ENTRIES", 7)
    for i in range(50):
        (tmp_path / f"{i:02d}").write_bytes(b"x" * i)
    listing = collect_sorted_rows(
        files.list_files(spark, str(tmp_path)), "file_path", "byte_count"
    )
    assert listing == [(f"{i:02d}", i) for i in range(50)]


def test_find_files_returns_only_files_inside_share(spark, tmp_path):
    (tmp_path / "share" / "a").mkdir(parents=True)
    for path in ("secret", "share/a/x"):
        (tmp_path / path).write_bytes(b"1")
    names = ["a/x", "a/x", "a", "gone", "a/../../secret", None]
    paths_df = create_small_dataframe(
        spark, [(name,) for name in names], "file_path string"
    )
    assert collect_sorted_rows(
        files.find_files(paths_df, str(tmp_path / "share")), "file_path"
    ) == [("a/x",)]


def test_partitioned_report_round_trips_exactly(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        list(zip(["a/b: 5%é", "", "007", "_x", "007"], range(5))),
        "name string, id int",
    )
    assert collect_sorted_rows(
        Run(str(tmp_path)).save("report", df, folder_per="name")
    ) == collect_sorted_rows(df)


def test_partition_discovery_parallelism_is_capped(spark, tmp_path):
    sc = spark.sparkContext
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_KEY)
    max_tasks = LISTING_TASKS_PER_CORE * sc.defaultParallelism
    df = spark.range(max_tasks + 40).selectExpr("string(id) AS name", "id")
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        assert collect_sorted_rows(
            Run(str(tmp_path)).save("report", df, folder_per="name")
        ) == collect_sorted_rows(df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(tmp_path.name)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert max(tracker.getStageInfo(stage).numTasks for stage in stages) == max_tasks
    assert spark.conf.get(LISTING_PARALLELISM_KEY) == original_parallelism


@pytest.fixture(params=["parquet", "database"])
def table(request, spark, tmp_path, database):
    return (
        BatchTable(spark, str(tmp_path / "t"))
        if request.param == "parquet"
        else DatabaseTable(spark, database, "t")
    )


def test_append_is_idempotent_per_batch_id(spark, table):
    assert not table.exists()
    for batch_id, num_rows in [("first", 2), ("empty", 0), ("first", 5), ("second", 1)]:
        table.append(spark.range(num_rows), batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]
    assert sorted(table.batches()) == ["empty", "first", "second"]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append(spark.range(1), "first")
    failing_df = spark.range(0, 100, 1, 4).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("made up")).alias("id")
    )
    for write in (
        lambda: table.append(failing_df, "second"),
        lambda: table.replace(failing_df),
    ):
        with pytest.raises(Exception, match="made up"):
            write()
    assert collect_sorted_rows(table.read()) == [(0,)]

    table.append(spark.range(1, 2), "second")
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_replace_allows_schema_change(spark, table):
    table.append(spark.range(3), "first")
    assert table.replace(spark.range(1).select(lit("x").alias("New Name"))) == 1
    assert [row.asDict() for row in table.read().collect()] == [{"New Name": "x"}]
    assert table.batches() == []


def test_writer_caches_listing_and_detects_commits_from_other_writers(
    spark, tmp_path, monkeypatch
):
    writer = BatchTable(spark, str(tmp_path))
    other_writer = BatchTable(spark, str(tmp_path))
    writer.append(spark.range(1), "first")
    with monkeypatch.context() as patch:
        patch.delattr(hadoop, "names_in")
        writer.append(spark.range(1), "second")
    other_writer.append(spark.range(1), "third")
    writer.append(spark.range(5), "third")
    assert (writer.batches(), writer.read().count()) == (
        ["first", "second", "third"],
        3,
    )


def test_batch_table_rejects_plain_parquet_directory(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="not a table of batches"):
        BatchTable(spark, str(tmp_path / "plain")).exists()


def test_snapshots_limit_files_read_and_keep_replays_idempotent(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        lambda df: last_per_key(df, ["id"], ["version"]),
        snapshot_every=2,
    )
    for version in [1, 2, 3, 4, 5, 2]:
        table.upsert(
            spark.range(version, version + 2, 1, 1).withColumn("version", lit(version)),
            f"v{version}",
        )
    assert collect_sorted_rows(table.read()) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
    ]
    assert table.batches() == ["v1", "v2", "v3", "v4", "v5"]
    assert all("snapshot" in path.split("/")[-2] for path in table.read().inputFiles())


def test_small_upserts_do_not_trigger_snapshot_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), lambda df: df.distinct(), snapshot_every=2)
    for batch_id, num_rows in enumerate([100_000, 1, 2]):
        table.upsert(spark.range(num_rows), str(batch_id))
    assert not list(tmp_path.glob("*.snapshot.*"))


def _make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_session_requires_shared_checkpoint_dir():
    configured_session = _make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(_make_fake_session("yarn", {}))


def test_local_session_removes_only_its_own_temp_dir_on_exit(tmp_path, monkeypatch):
    with ExitStack() as exit_stack:
        monkeypatch.setattr(atexit, "register", exit_stack.callback)
        configured_dir = Path(
            get_shared_folder(
                _make_fake_session("local", {"spark.checkpoint.dir": str(tmp_path)})
            )
        )
        temp_dir = Path(get_shared_folder(_make_fake_session("local", {})))
        (temp_dir / "part").write_bytes(b"1")
    assert configured_dir.exists() and not temp_dir.exists()
