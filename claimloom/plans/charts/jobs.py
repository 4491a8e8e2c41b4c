"""Job that builds a document fetch plan from a worklist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from claimloom.operators.joins import prefilter_by_key
from claimloom.plans.charts.selection import select_documents
from claimloom.plans.documents.names import (
    DOCUMENT_TYPES,
    PROGRESS_NOTES,
    DocumentType,
    assign_unique_file_names,
)
from claimloom.session import truncate_lineage
from claimloom.sources.stored import Run


def plan_fetches(
    accounts: DataFrame,
    pages: DataFrame,
    pending_files: DataFrame,
    output: str,
    doc_types: Sequence[DocumentType] = DOCUMENT_TYPES,
) -> DataFrame:
    """Select documents for the given distinct accounts and assign names that do not collide with pending files.

    Pages are prefiltered, so few pages of other accounts are parsed. Writes `plan` and `not_found`
    (account and document type pairs with no match in the chart) under `output`, and returns `plan`.
    """
    run = Run(output)
    accounts = truncate_lineage(accounts)
    # Use an inner join: Spark would push a semi-join below the parsing step and shuffle whole pages.
    selected = truncate_lineage(
        select_documents(prefilter_by_key(pages, accounts, "account"), doc_types).join(
            accounts, "account"
        )
    )

    type_names = lit(
        [PROGRESS_NOTES, *[doc_type.folder_text for doc_type in doc_types]]
    )
    requested = accounts.withColumn("doc_type", explode(type_names))
    run.save(
        "not_found", requested.join(selected, ["account", "doc_type"], "left_anti")
    )

    named = assign_unique_file_names(
        selected, pending_files, ["account", "doc_type"], few_per_prefix=True
    )
    return run.save(
        "plan", named.select("account", "doc_type", "page_id", "item_no", "file_name")
    )
