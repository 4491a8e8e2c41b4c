"""Raw back-office tables, stored as `<name>.parquet` in a single data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

# As-of date for the predefined queries. Jobs take the date as an argument.
REPORTING_DAY = date(2025, 3, 31)

SCHEMAS = {
    "report_rows": "source_file string, row_idx long, cells array<string>",
    "workbook_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "care_orders": (
        "order_id long, account string, map_id long, creation_date timestamp_ntz, practice_id long, "
        "prior_auth int"
    ),
    "patient_insurance": (
        "map_id long, patient_id long, insurance_id long, policy_no string, group_no string, "
        "insurance_type string, ordinal int, practice_id long, created_by string, creation_date timestamp_ntz"
    ),
    "insurers": "insurance_id long, insurer_name string",
    "order_procedures": "order_id long, cpt string, mods string",
    "order_documents": (
        "document_id long, order_id long, file_bytes binary, document_type string, "
        "update_time timestamp_ntz, isactive int, documentpath string"
    ),
    "folder_files": "file_path string, created_at timestamp_ntz, file_bytes binary",
    "chart_pages": "page_id long, account string, page_kind string, captured_at timestamp_ntz, html string",
    "download_log": (
        "log_id long, folder string, log_kind string, logged_at timestamp_ntz, account string, "
        "search_term string, doc_label string, file_name string, created_at timestamp_ntz, size_bytes long"
    ),
    "feed_lines": "source_file string, line_no long, feed string, line_text string",
    "load_sheets": "feed string, sheet string, row_idx long, cells array<string>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
