"""Select records from each account's latest chart pages.

Each selection depends on a single page, so it is applied to that page's record array before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    get,
    inline,
    lit,
    sequence,
    struct,
    to_date,
)

from claimloom.functions import let
from claimloom.functions.dates import date_window
from claimloom.functions.strings import trimmed
from claimloom.operators.joins import lookup
from claimloom.plans.charts.pages import (
    parse_encounters,
    parse_links,
    parse_lookup_hits,
    extract_from_latest_pages,
)
from claimloom.plans.documents.names import (
    DOCUMENT_TYPES,
    PROGRESS_NOTES,
    DocumentType,
    base_name,
    name_prefix,
)

# The status of a checked-out visit, and the IDs of the links that open a chart document.
CHECKED_OUT = "CHK"
DOCUMENT_LINK = "patientdocsTreeLink"
PREFERRED_LINK = "patientdocsTreeLink1"

ENCOUNTER_LOOKBACK_DAYS = 15


def get_first_lookup_hits(pages: DataFrame) -> DataFrame:
    """Return each account's first lookup hit and a `hits` count that identifies empty and ambiguous lookups."""
    lookup_hits = extract_from_latest_pages(pages, "lookup", parse_lookup_hits())
    return lookup_hits.selectExpr(
        "account",
        "page_id",
        "size(found) AS hits",
        "get(found, 0).first_name AS first_name",
    )


def get_first_checked_out_encounters(pages: DataFrame) -> DataFrame:
    """Return each account's first checked-out encounter in page order, whose progress note is to be fetched."""
    checked_out = F.filter(
        parse_encounters(), lambda encounter: encounter["enc_status"] == CHECKED_OUT
    )
    selected = extract_from_latest_pages(
        pages, "encounters", F.slice(checked_out, 1, 1)
    )
    return selected.select("account", "page_id", inline("found")).drop("enc_status")


def select_preferred_links(
    pages: DataFrame, doc_types: Sequence[DocumentType] = DOCUMENT_TYPES
) -> DataFrame:
    """Return the link to fetch and its file's `base_name` for each account and document type.

    Searches the folders whose label contains the type's `folder_text` for the preferred link,
    falling back to the first document link. Types with neither produce no row.
    """

    def select_link(links: Column, doc_type: DocumentType) -> Column:
        folder_links = F.filter(
            links, lambda link: link["folder_label"].contains(doc_type.folder_text)
        )
        candidates = F.filter(
            folder_links, lambda link: link["link_id"].startswith(DOCUMENT_LINK)
        )
        preferred = F.filter(
            folder_links, lambda link: link["link_id"] == PREFERRED_LINK
        )
        type_fields = [
            lit(value).alias(name) for name, value in doc_type._asdict().items()
        ]
        return struct(
            *type_fields, coalesce(get(preferred, 0), get(candidates, 0)).alias("link")
        )

    selected_links = let(
        parse_links(),
        lambda links: array(*[select_link(links, doc_type) for doc_type in doc_types]),
    )
    return (
        extract_from_latest_pages(pages, "documents", selected_links)
        .select("account", "page_id", inline("found"))
        .where("link IS NOT NULL")
        .select(
            "account",
            "folder_text",
            "page_id",
            "link.link_no",
            "link.link_id",
            base_name("link.link_label", col("default_base")).alias("base_name"),
            "search_term",
        )
    )


def select_documents(
    pages: DataFrame, doc_types: Sequence[DocumentType] = DOCUMENT_TYPES
) -> DataFrame:
    """Return the progress note and chart documents to fetch per account, each with its file name `prefix`."""
    progress_notes = get_first_checked_out_encounters(pages).select(
        "account",
        lit(PROGRESS_NOTES).alias("doc_type"),
        "page_id",
        col("encounter_no").alias("item_no"),
        name_prefix(lit(None), lit(None), "account").alias("prefix"),
    )
    chart_documents = select_preferred_links(pages, doc_types).select(
        "account",
        "folder_text",
        "page_id",
        "link_no",
        name_prefix("base_name", "search_term", "account"),
    )
    return progress_notes.union(chart_documents)


def find_lookback_encounters(
    orders: DataFrame, pages: DataFrame, lookback_days: int = ENCOUNTER_LOOKBACK_DAYS
) -> DataFrame:
    """Return each dated order's lookback window and its account's encounter counts within that window.

    Visits are pre-aggregated by the few order dates whose window includes them. Each order then
    joins to at most one row, avoiding a fan-out to all of its account's visits.
    """
    counts_by_day = (
        extract_from_latest_pages(pages, "encounters", parse_encounters())
        .select("account", inline("found"))
        .withColumn(
            "day",
            explode(sequence("visit_date", date_add("visit_date", lookback_days))),
        )
        .groupBy("account", "day")
        .agg(
            count("*").alias("encounters"),
            count_if(col("enc_status") == CHECKED_OUT).alias("checked"),
        )
    )
    dated_orders = orders.where("creation_date IS NOT NULL").select(
        "order_id",
        trimmed("account").alias("account"),
        to_date("creation_date").alias("day"),
    )
    from_text, to_text = date_window("day", lookback_days)
    return (
        lookup(dated_orders, counts_by_day, ["account", "day"])
        .select(
            "order_id",
            from_text.alias("from_text"),
            to_text.alias("to_text"),
            "encounters",
            "checked",
        )
        .fillna(0, ["encounters", "checked"])
    )
