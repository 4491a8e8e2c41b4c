"""Parse records from the three kinds of chart page: patient lookups, encounters and document trees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, flatten, inline, struct, transform

from claimloom.functions import evaluate_once
from claimloom.functions.dates import parse_us_date
from claimloom.functions.html import Rule, SelectorStep, scrape
from claimloom.operators.ranking import last_per_key

# Extraction rules for the chart system's HTML.
LOOKUP_HITS_RULE = Rule(
    [
        SelectorStep("td", contains={"class": "patientName"}),
        SelectorStep("span", contains={"id": "patientFName"}),
    ],
    {"first_name": Rule()},
)
ENCOUNTER_ROWS_RULE = Rule(
    [SelectorStep("table", equals={"id": "Encounter-lookupTbl2"}), SelectorStep("tr")],
    {
        "status": Rule([SelectorStep("span", contains={"ng-bind": "enc.status"})]),
        "type": Rule([SelectorStep("td", contains={"ng-click": "viewEncClick"})]),
        "date": Rule([SelectorStep("span", contains={"ng-bind": "enc.date"})]),
    },
)
CHART_FOLDERS_RULE = Rule(
    [SelectorStep("a", equals={"context-menu": "menuOptions"})],
    {
        "label": Rule([SelectorStep("li")]),
        "links": Rule(
            [
                SelectorStep("ul", contains={"class": "final-dox"}, sibling=True),
                SelectorStep("a"),
            ],
            {"id": Rule(attribute="id"), "label": Rule([SelectorStep("li")])},
        ),
    },
)


def filter_pages_by_kind(pages: DataFrame, page_kind: str) -> DataFrame:
    """Return all captured pages of one kind: 'lookup', 'encounters' or 'documents'."""
    return pages.where(col("page_kind") == page_kind)


def extract_from_latest_pages(
    pages: DataFrame, page_kind: str, parse_expr: Column
) -> DataFrame:
    """Return `parse_expr` as `found` for each account's latest page of one kind, even if the result is empty.

    Pages are parsed in the scan stage, so only the small extracted values are shuffled.
    """
    parsed = filter_pages_by_kind(pages, page_kind).select(
        "account", "captured_at", "page_id", evaluate_once(parse_expr).alias("found")
    )
    return last_per_key(parsed, ["account"], ["captured_at", "page_id"]).drop(
        "captured_at"
    )


def parse_lookup_hits() -> Column:
    """Parse a lookup page into an array of matching patients."""
    return scrape("html", LOOKUP_HITS_RULE)


def parse_encounters() -> Column:
    """Parse a page's encounters, numbered from 1. Table rows without a status are skipped."""
    rows = F.filter(
        scrape("html", ENCOUNTER_ROWS_RULE), lambda row: row["status"].isNotNull()
    )
    return transform(
        rows,
        lambda row, index: struct(
            (index + 1).alias("encounter_no"),
            row["status"].alias("enc_status"),
            row["type"].alias("visit_type"),
            parse_us_date(row["date"]).alias("visit_date"),
        ),
    )


def parse_links() -> Column:
    """Parse a page's document links. Links and folders are each numbered from 1 across the whole page."""

    def extract_folder_links(folder: Column, index: Column) -> Column:
        folder_fields = [
            (index + 1).alias("folder_no"),
            folder["label"].alias("folder_label"),
        ]
        return transform(
            folder["links"],
            lambda link: struct(
                *folder_fields,
                link["id"].alias("link_id"),
                link["label"].alias("link_label")
            ),
        )

    links = flatten(transform(scrape("html", CHART_FOLDERS_RULE), extract_folder_links))
    return transform(links, lambda link, index: link.withField("link_no", index + 1))


def encounters(pages: DataFrame) -> DataFrame:
    """Return one row per encounter on the given pages."""
    exploded = pages.select("page_id", "account", inline(parse_encounters()))
    return exploded.select(
        "page_id", "encounter_no", "account", "enc_status", "visit_type", "visit_date"
    )


def extract_document_links(pages: DataFrame) -> DataFrame:
    """Return one row per document link on the given pages."""
    exploded = pages.select("page_id", "account", inline(parse_links()))
    return exploded.select(
        "page_id",
        "link_no",
        "account",
        "folder_no",
        "folder_label",
        "link_id",
        "link_label",
    )
