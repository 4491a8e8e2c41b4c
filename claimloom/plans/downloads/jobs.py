"""End-to-end job for filing the bots' downloads. It only writes a plan; no files are moved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimloom.functions.paths import join_path
from claimloom.operators.joins import lookup
from claimloom.operators.ranking import first_per_key
from claimloom.plans.documents.linking import UPLOAD_FOLDER, highest_orders
from claimloom.plans.downloads.log import (
    DOWNLOAD_KEY,
    match_prints,
    assign_print_file_names,
    prints,
    settle_downloads,
)
from claimloom.session import truncate_lineage
from claimloom.sources.stored import Run


def file_prints(
    download_log: DataFrame,
    pending_files: DataFrame,
    orders: DataFrame,
    output: str,
    upload_folder: str = UPLOAD_FOLDER,
) -> DataFrame:
    """Assign each download to its earliest matching print event, name it, and link it to the account's highest order ID.

    Each event is 'filed', 'timed_out' (no download) or 'taken' (download assigned to an earlier event). Only filed events
    get a file name. Writes `filing`, `moves` (into `upload_folder`) and `unfiled` under `output`, and returns `filing`.
    """
    run = Run(output)
    requests = (
        prints(download_log)
        .where("account IS NOT NULL")
        .drop("account", *DOWNLOAD_KEY)
        .distinct()
    )
    matched = truncate_lineage(match_prints(download_log).join(requests, "log_id"))
    first_matches = truncate_lineage(
        first_per_key(
            matched.where("file_name IS NOT NULL"),
            DOWNLOAD_KEY,
            ["logged_at", "log_id"],
        )
    )

    download_status = settle_downloads(download_log).select(
        *DOWNLOAD_KEY, (col("outcome") == "settled").alias("settled")
    )
    filed = (
        lookup(
            first_matches,
            highest_orders(orders).toDF("account", "order_id"),
            ["account"],
        )
        .join(download_status, list(DOWNLOAD_KEY), "left")
        .join(
            assign_print_file_names(first_matches, pending_files).selectExpr(
                "log_id", "file_name AS new_name"
            ),
            "log_id",
        )
        .selectExpr(
            "log_id", "new_name", "coalesce(settled, false) AS settled", "order_id"
        )
    )
    outcomes = matched.join(filed, "log_id", "left").selectExpr(
        "log_id",
        "CASE WHEN file_name IS NULL THEN 'timed_out' WHEN new_name IS NULL THEN 'taken' ELSE 'filed' END AS outcome",
        "concat(folder, '/', file_name) AS source_path",
        *filed.columns[1:],
    )
    outcomes = run.save("filing", outcomes)
    is_filed = col("outcome") == "filed"
    run.save(
        "moves",
        outcomes.where(is_filed).select(
            "source_path", join_path(upload_folder, "new_name").alias("destination")
        ),
    )
    run.save(
        "unfiled", outcomes.where(~is_filed).selectExpr("log_id", "outcome AS reason")
    )
    return outcomes
