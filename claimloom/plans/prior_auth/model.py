"""A logistic regression model, stored as a (`feature`, `weight`) table so it is easy to inspect and query."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    exp,
    lit,
    pmod,
    when,
    xxhash64,
)

from claimloom.operators.joins import lookup
from claimloom.plans.prior_auth.features import BASELINE_FEATURE
from claimloom.session import truncate_lineage, create_small_dataframe

WEIGHTS_SCHEMA = "feature string, weight double"

# Size of the hashed feature vectors, regardless of vocabulary size. The few features that collide share a weight.
NUM_HASH_FEATURES = 1 << 17
# Most words are noise. Keep those whose chi-squared statistic against the label is significant at the 1% level.
MIN_WORD_CHI_SQUARED = 6.63
# Precision of the Gaussian prior on each weight, so that regularization weakens as the training set grows.
PRIOR_PRECISION = 2.0


def train(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit feature weights on the orders in `labels`, whose `prior_auth` is 0 or 1.

    Falls back to an intercept-only model (smoothed log-odds) if a class is missing or no feature is informative.
    """
    is_baseline = col("feature") == BASELINE_FEATURE
    eligible_orders = labels.join(features.where(is_baseline), "order_id", "left_semi")
    examples = truncate_lineage(
        features.join(eligible_orders.select("order_id", "prior_auth"), "order_id")
    )
    total_count, positive_count = (
        examples.where(is_baseline)
        .selectExpr("count(*)", "count_if(prior_auth = 1)")
        .first()
    )
    if 0 < positive_count < total_count:
        selected_features = truncate_lineage(
            _select_informative_features(examples, total_count, positive_count)
        )
        if not selected_features.isEmpty():
            return _fit(
                examples, selected_features, penalty=PRIOR_PRECISION / total_count
            )
    return create_small_dataframe(
        features.sparkSession,
        [
            (
                BASELINE_FEATURE,
                math.log((positive_count + 1) / (total_count - positive_count + 1)),
            )
        ],
        WEIGHTS_SCHEMA,
    )


def _fit(
    examples: DataFrame, selected_features: DataFrame, penalty: float
) -> DataFrame:
    """Fit on hashed feature vectors, then map each feature to the coefficient at its hash index."""
    spark = examples.sparkSession
    terms = selected_features.withColumn("term", xxhash64("feature"))
    orders = lookup(examples, terms, ["feature"]).groupBy("order_id", "prior_auth")
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="terms", outputCol="features"
    )
    vectors = hashing_tf.transform(orders.agg(collect_list("term").alias("terms")))
    estimator = LogisticRegression(
        labelCol="prior_auth",
        regParam=penalty,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    model = estimator.fit(truncate_lineage(vectors.select("features", "prior_auth")))

    nonzero_weights = [
        (index, weight)
        for index, weight in enumerate(model.coefficients.toArray().tolist())
        if weight
    ]
    # For integer terms, `HashingTF` uses the same hash function as `F.hash`.
    feature_indices = terms.select(
        "feature", pmod(F.hash("term"), lit(NUM_HASH_FEATURES)).alias("place")
    )
    weights = feature_indices.join(
        create_small_dataframe(spark, nonzero_weights, "place int, weight double"),
        "place",
    ).drop("place")
    return weights.union(
        create_small_dataframe(
            spark, [(BASELINE_FEATURE, model.intercept)], WEIGHTS_SCHEMA
        )
    )


def _select_informative_features(
    examples: DataFrame, total_count: int, positive_count: int
) -> DataFrame:
    """Select all non-constant procedure and insurer features, and the words that pass the chi-squared test."""
    positive_rate = positive_count / total_count
    counts = examples.groupBy("feature").agg(
        count("*").alias("orders"), F.sum("prior_auth").alias("positives")
    )
    order_count = col("orders")
    chi_squared = (col("positives") - order_count * positive_rate) ** 2 / (
        order_count
        * (1 - order_count / total_count)
        * positive_rate
        * (1 - positive_rate)
    )
    feature_scores = counts.select(
        "feature", when(order_count < total_count, chi_squared).alias("strength")
    ).dropna()
    is_selected = ~col("feature").startswith("word:") | (
        col("strength") >= MIN_WORD_CHI_SQUARED
    )
    return feature_scores.where(is_selected).select("feature")


def score(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict a probability, `score`, for each order with the baseline feature. Unknown features are ignored."""
    # Sum fixed-point weights: integer addition is associative, so identical features give identical scores.
    scaled_weights = weights.select(
        "feature", F.round(col("weight") * 1e6).cast("long").alias("weight")
    )
    return (
        lookup(features, scaled_weights, ["feature"], "inner")
        .groupBy("order_id")
        .agg(
            F.sum("weight").alias("log_odds"),
            bool_or(col("feature") == BASELINE_FEATURE).alias("eligible"),
        )
        .where("eligible")
        .select("order_id", (1 / (1 + exp(col("log_odds") / -1e6))).alias("score"))
    )


def area_under_curve(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of `score` against `prior_auth` (0.5 is random, 1 is perfect), or None if a class is missing."""
    if predictions.select("prior_auth").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="prior_auth"
    ).evaluate(predictions)
