"""Test sketch estimates against exact results and evaluate predictions on held-out orders."""

import os
from collections import defaultdict
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql.functions import collect_list, count_distinct, expr, sort_array

from claimloom.plans.prior_auth import model, queries
from claimloom.plans.prior_auth.duckdb_sql import PROGRESS_NOTE_TEXT
from claimloom.plans.prior_auth.features import build_order_features
from claimloom.plans.prior_auth.jobs import train_and_score
from claimloom.plans.reports.duckdb_sql import REPORT_CTES
from claimloom.plans.reports.queries import approx_claim_age_quantiles
from claimloom.plans.worklist.orders import OrderBook, estimate_ordering_accounts
from claimloom.plans.worklist.queries import approx_distinct_accounts
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)


def test_age_quantile_rank_error_is_within_half_percent(spark, data_dir):
    sql = f"""WITH {REPORT_CTES} SELECT report_date, list(age_days ORDER BY age_days) FROM headers
              WHERE report_date IS NOT NULL AND age_days IS NOT NULL GROUP BY ALL"""
    ages_by_date = dict(run_sql(sql, data_dir))
    estimates = collect_sorted_rows(approx_claim_age_quantiles(spark, data_dir))
    assert {day: count for day, count, *_ in estimates} == {
        day: len(ages) for day, ages in ages_by_date.items()
    }
    for day, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in [
                age
                for rank, age in enumerate(ages_by_date[day], 1)
                if abs(rank - probability * count) <= 0.005 * count + 1
            ]


def test_distinct_accounts_at_every_grain(spark, data_dir):
    accounts_by_group = defaultdict(list)
    for _, account, _, created_at, practice_id, _ in read_table_rows(
        data_dir, "care_orders"
    ):
        if created_at and practice_id is not None:
            for group in [
                ("month", practice_id, created_at.date().replace(day=1)),
                ("practice", practice_id, None),
                ("all", None, None),
            ]:
                accounts_by_group[group].append((account or "").strip())
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_distinct_accounts(spark, data_dir))
    }
    assert estimates == {
        group: (
            len(accounts),
            pytest.approx(len(set(accounts) - {""}), rel=0.05, abs=2),
        )
        for group, accounts in accounts_by_group.items()
    }


@pytest.mark.parametrize("size", [0, 600_000])
def test_merged_sketches_do_not_double_count_accounts(spark, size):
    orders_df = spark.range(size).selectExpr(
        "string(id div 3) AS account",
        "id % 3 AS practice_id",
        "localtimestamp() AS creation_date",
    )
    total_df = estimate_ordering_accounts(orders_df).where("grain = 'all'")
    assert collect_sorted_rows(total_df, "order_count", "accounts") == [
        (size, pytest.approx(size / 3, rel=0.05))
    ]


PREDICTIONS = [
    pytest.param(
        queries.predict_prior_auth,
        f"({PROGRESS_NOTE_TEXT}) WHERE line_count > 0",
        0.68,
        id="with notes",
    ),
    pytest.param(
        queries.predict_prior_auth_at_intake, "order_procedures", 0.6, id="at intake"
    ),
]


def area_under_curve(scores: list[tuple], labels: dict) -> float:
    test_set = pd.DataFrame(
        [
            (score, labels[order_id])
            for order_id, split, score in scores
            if split == "test"
        ]
    )
    positive_ranks = test_set[0].rank()[test_set[1] == 1]
    num_positives = test_set[1].sum()
    return (positive_ranks.mean() - (num_positives + 1) / 2) / (
        len(test_set) - num_positives
    )


@pytest.mark.parametrize(("query", "eligible", "least_area"), PREDICTIONS)
def test_scores_all_eligible_orders_and_meets_min_auc(
    spark, data_dir, sample_dir, query, eligible, least_area
):
    scored_df = query(spark, data_dir)
    splits_sql = f"""SELECT order_id, CASE WHEN prior_auth IN (0, 1) AND creation_date < '2025-03-01' THEN 'train'
                                       WHEN prior_auth IN (0, 1) THEN 'test' ELSE 'open' END AS split_name
                 FROM care_orders WHERE order_id IN (SELECT order_id FROM {eligible})"""
    assert_matches_sql(scored_df.drop("score"), splits_sql, data_dir)
    assert all(0 <= score <= 1 for *_, score in collect_sorted_rows(scored_df))
    if data_dir == sample_dir:
        labels = {row[0]: row[-1] for row in read_table_rows(data_dir, "care_orders")}
        assert area_under_curve(collect_sorted_rows(scored_df), labels) >= least_area


@pytest.mark.parametrize(
    ("query", "least_area"),
    [(queries.predict_prior_auth, 0.82), (queries.predict_prior_auth_at_intake, 0.7)],
)
def test_larger_training_set_improves_auc(spark, query, least_area):
    larger_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {row[0]: row[-1] for row in read_table_rows(larger_dir, "care_orders")}
    assert (
        area_under_curve(collect_sorted_rows(query(spark, larger_dir)), labels)
        >= least_area
    )


def test_no_label_leakage_and_identical_features_score_equally(
    spark, sample_dir, tmp_path
):
    order_book = OrderBook.read(spark, sample_dir)
    split_date = date(2025, 3, 1)
    features_df = build_order_features(
        order_book.orders, order_book.procedures, order_book.policies
    )
    flipped_labels_df = order_book.orders.withColumn(
        "prior_auth",
        expr("if(creation_date < '2025-03-01', prior_auth, 1 - prior_auth)"),
    )

    scored_df = train_and_score(
        order_book.orders, features_df, str(tmp_path), split_date
    )

    assert collect_sorted_rows(
        train_and_score(
            flipped_labels_df, features_df, str(tmp_path / "flipped"), split_date
        )
    ) == collect_sorted_rows(scored_df)
    profiles_df = features_df.groupBy("order_id").agg(
        sort_array(collect_list("feature")).alias("profile")
    )
    score_counts_df = (
        scored_df.join(profiles_df, "order_id")
        .groupBy("profile")
        .agg(count_distinct("score").alias("n"))
    )
    assert set(collect_sorted_rows(score_counts_df, "n")) == {(1,)}
    labels = {row[0]: row[-1] for row in read_table_rows(sample_dir, "care_orders")}
    reported_auc = spark.read.parquet(str(tmp_path / "quality")).first().area_under_roc
    assert reported_auc == pytest.approx(
        area_under_curve(collect_sorted_rows(scored_df), labels), abs=1e-3
    )


def test_empty_training_set_gives_neutral_scores(spark, awkward_dir, tmp_path):
    order_book = OrderBook.read(spark, awkward_dir)
    features_df = build_order_features(
        order_book.orders,
        order_book.procedures,
        order_book.policies,
        order_book.documents,
    )
    scored_df = train_and_score(
        order_book.orders, features_df, str(tmp_path), datetime(2000, 1, 1)
    )
    assert set(collect_sorted_rows(scored_df, "score")) == {(0.5,)}


def test_weakest_feature_affects_score_in_large_feature_set(spark):
    labels_df = spark.range(40).selectExpr(
        "id AS order_id", "int(id % 2) AS prior_auth"
    )
    strong_df = spark.range(140_000).selectExpr(
        "id % 2 * 2 + 1 AS order_id", "concat('cpt:', id div 2) AS feature"
    )
    weak_df = spark.range(2).selectExpr("5 + 95 * id", "'cpt:weak'")
    features_df = strong_df.union(weak_df).union(
        spark.range(102).selectExpr("id", "'baseline'")
    )
    scores = dict(
        collect_sorted_rows(
            model.score(features_df, model.train(features_df, labels_df))
        )
    )
    assert scores[100] > scores[101]
