"""Path operations that must use the same Hadoop FileSystem as Spark."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path and their total size in bytes."""
    filesystem, hadoop_path = resolve(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.createNewFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a folder's direct children, or an empty set if it does not exist."""
    filesystem, hadoop_path = resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return set()
    return {status.getPath().getName() for status in filesystem.listStatus(hadoop_path)}


def glob_file_names(spark: SparkSession, pattern: str) -> set[str]:
    """Return the names of the files matching a glob pattern."""
    filesystem, hadoop_path = resolve(spark, pattern)
    return {
        status.getPath().getName()
        for status in filesystem.globStatus(hadoop_path) or []
        if status.isFile()
    }
