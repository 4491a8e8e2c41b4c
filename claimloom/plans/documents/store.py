"""Document table storage and checks. Content is compared by digest, so raw bytes are never a shuffle key."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    octet_length,
    sha2,
    unhex,
    when,
)

from claimloom.functions.dates import timestamp_ntz_lit
from claimloom.functions.strings import trimmed
from claimloom.operators.joins import lookup, prefilter_by_key
from claimloom.operators.ranking import first_per_key, number_rows
from claimloom.plans.documents.names import extract_account
from claimloom.session import truncate_lineage
from claimloom.sources.files import with_file_bytes
from claimloom.sources.stored import Table


class DocumentStore:
    """A document table. Disable `assign_ids` if the table generates its own IDs or has no ID column.

    `mapping` maps canonical column names to the table's column names where they differ.
    """

    def __init__(
        self,
        table: Table,
        assign_ids: bool = True,
        mapping: Mapping[str, str] | None = None,
    ):
        self.table = table
        self.assign_ids = assign_ids
        self.mapping = mapping or {}
        self._highest_id = 0

    def add(self, linked: DataFrame, load_time: datetime, batch_name: str) -> None:
        """Atomically append the loadable files in `linked`. IDs are assigned without shuffling the files."""
        files = linked.where("load_state = 'loadable'")
        columns = {
            "order_id": col("max_order_id"),
            "file_bytes": col("file_bytes"),
            "document_type": col("filename"),
            "update_time": timestamp_ntz_lit(load_time),
            "isactive": lit(1),
            "documentpath": col("filename"),
        }
        if self.assign_ids:
            files = number_rows(files, [], "serial")
            columns = {"document_id": col("serial") + self._last_id(), **columns}
        output_cols = [
            expr.alias(self.mapping.get(name, name)) for name, expr in columns.items()
        ]
        self.table.append(with_file_bytes(files).select(*output_cols), batch_name)

    def read(self) -> DataFrame:
        """Read the stored documents with canonical column names."""
        stored = self.table.read()
        reverse_mapping = {
            table_col.lower(): name for name, table_col in self.mapping.items()
        }
        return stored.toDF(
            *[
                reverse_mapping.get(table_col.lower(), table_col)
                for table_col in stored.columns
            ]
        )

    def _last_id(self) -> int:
        if self.table.exists():
            # Filter on the high-water mark so later micro-batches skip rows that were already scanned.
            new_rows = self.read().where(col("document_id") > self._highest_id)
            self._highest_id = (
                new_rows.agg(F.max("document_id")).first()[0] or self._highest_id
            )
        return self._highest_id


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Replace `file_bytes` with its `byte_count` and `sha256` digest."""
    fingerprint_cols = {
        "byte_count": octet_length("file_bytes").cast("long"),
        "sha256": sha2("file_bytes", 256),
    }
    return documents.withColumns(fingerprint_cols).drop("file_bytes")


def mark_already_stored(linked: DataFrame, documents: DataFrame) -> DataFrame:
    """Set `load_state` to 'already_stored' for files that match a stored document by name and content.

    Apply `with_fingerprints` to the files first. A matched file takes the order ID of its earliest match.
    """
    join_keys = ["filename", "sha256"]
    candidates = prefilter_by_key(
        documents.withColumnRenamed("documentpath", "filename"), linked, "filename"
    )
    stored = with_fingerprints(candidates).select(*join_keys, "document_id", "order_id")
    joined = linked.join(
        first_per_key(stored, join_keys, ["document_id"]), join_keys, "left"
    )
    is_new = col("document_id").isNull()
    return joined.withColumns(
        {
            "load_state": when(is_new, col("load_state")).otherwise("already_stored"),
            "max_order_id": when(is_new, col("max_order_id")).otherwise(
                col("order_id")
            ),
        }
    ).drop("document_id", "order_id")


def find_duplicate_documents(documents: DataFrame) -> DataFrame:
    """Return documents that duplicate an earlier one's content, flagging whether both belong to the same order."""
    non_empty = documents.where(octet_length("file_bytes") > 0).select(
        "document_id", "order_id", "file_bytes"
    )
    digests = truncate_lineage(
        with_fingerprints(non_empty).withColumn("sha256", unhex("sha256"))
    )
    originals = digests.groupBy("sha256").agg(
        F.min("document_id").alias("first_document_id"),
        min_by("order_id", "document_id").alias("first_order_id"),
        count("*").alias("copies"),
    )
    duplicates = lookup(digests, originals.where("copies > 1"), ["sha256"], "inner")
    return duplicates.where("document_id > first_document_id").selectExpr(
        "document_id",
        "first_document_id",
        "byte_count",
        "coalesce(order_id = first_order_id, false) AS same_order",
    )


def find_misfiled_documents(documents: DataFrame, orders: DataFrame) -> DataFrame:
    """Return active documents whose order is unknown or does not belong to the account in their file name."""
    active = documents.where("isactive = 1").withColumn(
        "named_account", extract_account("documentpath")
    )
    order_accounts = orders.select(
        "order_id",
        trimmed("account").alias("order_account"),
        lit(True).alias("is_known"),
    )
    fault = F.expr(
        """CASE WHEN is_known IS NULL THEN 'unknown_order'
                WHEN named_account <> coalesce(order_account, '') THEN 'other_account' END"""
    )
    misfiled = (
        lookup(active, order_accounts, ["order_id"])
        .withColumn("fault", fault)
        .where("fault IS NOT NULL")
    )
    return misfiled.select(
        "document_id", "order_id", "named_account", "order_account", "fault"
    )
