"""Assign the smallest unused counters per key, filling gaps first.

Probing 1, 2, 3, ... for a free counter is sequential. Instead, the k-th request for a key is joined
to that key's k-th free counter. Counters are partitioned into pages, so a skewed key with a third of
all requests or used counters is spread over many tasks; only its per-page counts go to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from claimloom.operators.blocks import block_index
from claimloom.operators.ranking import number_rows


def assign_free_counters(
    requests: DataFrame,
    used: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    counter_col: str,
    page_size: int = 8192,
    few_per_key: bool = False,
) -> DataFrame:
    """Assign each request, sorted by `order_by`, the smallest unused positive counter for its key.

    `used` must hold distinct pairs of a non-null `key_col` and a positive `counter_col`. Set
    `few_per_key` to skip the distributed sort when each key is known to have few requests.
    """
    if few_per_key:
        ranked = requests.withColumn(
            "_turn", row_number().over(Window.partitionBy(key_col).orderBy(*order_by))
        )
    else:
        ranked = number_rows(requests, [key_col, *order_by], "_turn")
    used = used.select(
        key_col,
        block_index(col(counter_col) - 1, page_size).alias("_page"),
        counter_col,
    )
    used_by_page = used.groupBy(key_col, "_page").agg(
        collect_list(counter_col).alias("_used")
    )

    page_start = col("_page") * page_size
    candidates = sequence(page_start + 1, least(page_start + page_size, "_highest"))
    free_on_page = array_except(
        candidates, coalesce("_used", array().cast("array<long>"))
    )
    free_counters = (
        _pages_needed(ranked, used, key_col, counter_col, page_size)
        .repartition(key_col, "_page")
        .join(used_by_page, [key_col, "_page"], "left")
        .select(
            key_col,
            (col("_first_turn") + page_start - col("_used_before")).alias("_turn"),
            posexplode(free_on_page).alias("_offset", counter_col),
        )
        .select(key_col, (col("_turn") + col("_offset")).alias("_turn"), counter_col)
    )
    return ranked.join(free_counters, [key_col, "_turn"]).select(
        *requests.columns, counter_col
    )


def _pages_needed(
    ranked: DataFrame, used: DataFrame, key_col: str, counter_col: str, page_size: int
) -> DataFrame:
    """Return each key's counter pages, up to the page that covers its last request.

    `_used_before` is the number of used counters on earlier pages, and `_highest` is an upper
    bound on the counters needed from the page.
    """
    request_ranks = ranked.select(key_col, lit(0).cast("long").alias("_page"), "_turn")
    page_counts = (
        request_ranks.unionByName(used, allowMissingColumns=True)
        .groupBy(key_col, "_page")
        .agg(
            count(counter_col).alias("_size"),
            count("_turn").alias("_wanted"),
            F.min("_turn").alias("_turn"),
        )
    )
    page_window = Window.partitionBy(key_col).orderBy("_page")
    running_totals = page_counts.select(
        key_col,
        "_size",
        col("_page").alias("_from"),
        lead("_page").over(page_window).alias("_next"),
        F.min("_turn").over(page_window).alias("_first_turn"),
        F.sum("_size").over(page_window).alias("_used_so_far"),
        F.sum(col("_size") + col("_wanted")).over(page_window).alias("_highest"),
    )
    last_page = least(col("_next") - 1, block_index(col("_highest") - 1, page_size))
    used_on_page = when(col("_page") == col("_from"), col("_size")).otherwise(0)
    return (
        running_totals.where(
            col("_first_turn").isNotNull() & (col("_from") <= last_page)
        )
        .withColumn("_page", explode(sequence("_from", last_page)))
        .select(
            key_col,
            "_page",
            "_first_turn",
            "_highest",
            (col("_used_so_far") - used_on_page).alias("_used_before"),
        )
    )
