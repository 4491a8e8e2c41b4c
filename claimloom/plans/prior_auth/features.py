"""Order features, as distinct rows of (`order_id`, `feature`).

Features stay in long format until the model's vocabulary is fixed, so an order's unbounded number
of notes is never collected into a single value.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from claimloom.functions import evaluate_once
from claimloom.functions.dates import timestamp_ntz_lit
from claimloom.functions.pdf import extract_pdf_text
from claimloom.functions.strings import trim_to_null
from claimloom.functions.text import count_literal
from claimloom.operators.joins import lookup
from claimloom.plans.documents.names import PROGRESS_NOTES

# Constant feature present on every order eligible for scoring. Its weight is the model's intercept.
BASELINE_FEATURE = "baseline"


def extract_note_texts(documents: DataFrame) -> DataFrame:
    """Extract the text and line count of each active progress note. Scanned notes have no text."""
    notes = documents.where(
        (col("isactive") == 1) & col("documentpath").startswith(f"{PROGRESS_NOTES}_")
    )
    line_count = (
        coalesce(count_literal("note_text", "\n") + 1, lit(0))
        .cast("int")
        .alias("line_count")
    )
    texts = notes.withColumn("note_text", evaluate_once(extract_pdf_text("file_bytes")))
    return texts.select("document_id", "order_id", line_count, "note_text")


def build_note_features(documents: DataFrame) -> DataFrame:
    """Build word features from each order's notes, plus the baseline feature for orders with note text."""
    words = array_distinct(regexp_extract_all(lower("note_text"), lit(r"\p{L}+"), 0))
    features = array_append(
        transform(words, lambda word: _prefixed_feature("word", word)), BASELINE_FEATURE
    )
    return (
        extract_note_texts(documents)
        .dropna()
        .select("order_id", explode(features).alias("feature"))
    )


def build_procedure_features(procedures: DataFrame, with_baseline: bool) -> DataFrame:
    """Build procedure code features, optionally adding the baseline feature for orders with a procedure."""
    features = [
        _prefixed_feature("cpt", trim_to_null("cpt")),
        *([lit(BASELINE_FEATURE)] if with_baseline else []),
    ]
    return procedures.select("order_id", explode(array(*features)).alias("feature"))


def build_insurer_features(orders: DataFrame, policies: DataFrame) -> DataFrame:
    """Build an insurer feature from each order's policy."""
    insured_orders = lookup(orders, policies, ["map_id"], "inner")
    return insured_orders.select(
        "order_id",
        _prefixed_feature("insurer", col("insurance_id").cast("string")).alias(
            "feature"
        ),
    )


def build_order_features(
    orders: DataFrame,
    procedures: DataFrame,
    policies: DataFrame,
    documents: DataFrame | None = None,
) -> DataFrame:
    """Build all features for each order.

    The baseline feature marks the orders to score: those with note text or, if `documents` is None, a procedure.
    """
    features = build_procedure_features(procedures, documents is None).union(
        build_insurer_features(orders, policies)
    )
    if documents is not None:
        features = features.union(build_note_features(documents))
    return features.dropna().distinct()


def split_orders(orders: DataFrame, test_start_date: date) -> DataFrame:
    """Assign `split_name`: labeled orders are 'train' before `test_start_date`, else 'test'; the rest are 'open'."""
    is_labeled = col("prior_auth").isin(0, 1)
    split_name = when(
        is_labeled & (col("creation_date") < timestamp_ntz_lit(test_start_date)),
        "train",
    ).when(is_labeled, "test")
    return orders.select(
        "order_id", "prior_auth", split_name.otherwise("open").alias("split_name")
    )


def _prefixed_feature(prefix: str, value: Column) -> Column:
    return concat(lit(f"{prefix}:"), value)
