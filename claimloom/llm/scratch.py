"""Materialize intermediate results as Parquet tables on shared storage, so they survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from claimloom.session import new_scratch_path, sql_setting
from claimloom.sources.hadoop import resolve

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to a new table that is not cleaned up, for results that are read after a job returns."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


class ScratchDir:
    """A temporary directory for one job's intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        filesystem, directory = resolve(self._spark, self._folder)
        filesystem.delete(directory, True)

    def path(self) -> str:
        """Return a new, unused path in the scratch directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to a scratch table and return a DataFrame that reads from it."""
        return _write_and_reload(df, self.path())


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Shuffle cleanup is enabled because the shuffle files are never reused."""
    spark = df.sparkSession
    with sql_setting(spark, SHUFFLE_CLEANUP_CONF, True):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
