"""Inventory and purge planning for the document share. Plans only list actions; files are never modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from claimloom.functions import paths
from claimloom.sources.files import with_file_size

SCRATCH_FOLDERS = ("temp", "temp/subfolder")


def build_file_inventory(files: DataFrame, output_folder: str = "output") -> DataFrame:
    """Return every file with its path components, size and processed output path."""
    return (
        with_file_size(files)
        .withColumn("file_name", paths.path_basename("file_path"))
        .select(
            "file_path",
            paths.folder_of("file_path").alias("folder"),
            "file_name",
            paths.stem_of("file_name").alias("stem"),
            paths.extension_of("file_name").alias("extension"),
            paths.join_path(
                output_folder, paths.processed_file_name("file_name")
            ).alias("output_path"),
            "byte_count",
            "created_at",
        )
    )


def get_latest_pdfs(files: DataFrame) -> DataFrame:
    """Return each folder's PDF count and most recently created PDF, breaking ties by greatest path."""
    return (
        files.where(paths.is_pdf("file_path"))
        .groupBy(paths.folder_of("file_path").alias("folder"))
        .agg(
            F.max(struct("created_at", "file_path")).alias("newest"),
            count("*").alias("pdf_files"),
        )
        .select("folder", "newest.file_path", "newest.created_at", "pdf_files")
    )


def purge_plan(files: DataFrame, folders: Sequence[str] = SCRATCH_FOLDERS) -> DataFrame:
    """Mark every file directly inside `folders` for deletion, without recursing into subfolders."""
    return with_file_size(
        files.where(paths.is_direct_child("file_path", *folders))
    ).select(
        "file_path",
        paths.folder_of("file_path").alias("folder"),
        "byte_count",
        lit("delete").alias("file_action"),
    )
