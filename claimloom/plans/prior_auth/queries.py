"""Predefined prediction queries over the orders in a data directory. The current month is held out for testing."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.prior_auth.features import extract_note_texts, build_order_features
from claimloom.plans.prior_auth.jobs import train_and_score
from claimloom.session import new_scratch_path
from claimloom.sources.datasets import REPORTING_DAY, read_table


def progress_note_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of every active progress note."""
    return extract_note_texts(read_table(spark, data_dir, "order_documents"))


def predict_prior_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the prior-authorization probability of each order with a note, from notes, procedures and insurer."""
    return _predict(spark, data_dir, read_table(spark, data_dir, "order_documents"))


def predict_prior_auth_at_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the prior-authorization probability from procedures and insurer only, before documents are fetched."""
    return _predict(spark, data_dir, None)


def _predict(
    spark: SparkSession, data_dir: str, documents: DataFrame | None
) -> DataFrame:
    orders, procedures, policies = (
        read_table(spark, data_dir, name)
        for name in ("care_orders", "order_procedures", "patient_insurance")
    )
    features = build_order_features(orders, procedures, policies, documents)
    return train_and_score(
        orders,
        features,
        new_scratch_path(spark, "prior-auth"),
        REPORTING_DAY.replace(day=1),
    )
