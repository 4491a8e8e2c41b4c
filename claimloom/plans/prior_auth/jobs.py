"""Jobs that train, save, apply and evaluate the prior-authorization model."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from claimloom.plans.prior_auth import model
from claimloom.plans.prior_auth.features import split_orders
from claimloom.session import truncate_lineage, create_small_dataframe
from claimloom.sources.stored import Run

log = logging.getLogger(__name__)


def train_and_score(
    orders: DataFrame, features: DataFrame, output_dir: str, test_start_date: date
) -> DataFrame:
    """Train on labeled orders created before `test_start_date`, then score all orders with the saved model.

    Writes `model`, `scores` and `quality` (ROC AUC on the held-out test orders) under `output_dir`,
    and returns the scores.
    """
    run = Run(output_dir)
    features = truncate_lineage(features)
    splits = split_orders(orders, test_start_date)
    weights = run.save(
        "model", model.train(features, splits.where("split_name = 'train'"))
    )
    scores = run.save("scores", splits.join(model.score(features, weights), "order_id"))

    auc = model.area_under_curve(scores.where("split_name = 'test'"))
    log.info("area under the ROC curve on test orders: %s", auc)
    run.save(
        "quality",
        create_small_dataframe(orders.sparkSession, [(auc,)], "area_under_roc double"),
    )
    return scores.drop("prior_auth")


def apply_model(
    orders: DataFrame, features: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score the orders with a previously saved model, then write and return `scores`."""
    scores = model.score(features, orders.sparkSession.read.parquet(model_dir))
    return Run(output_dir).save("scores", scores.join(orders, "order_id", "left_semi"))
