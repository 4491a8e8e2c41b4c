"""Tests for text statistics against brute-force counts, and learned decision lists against ground-truth rules."""

import random

from pyspark.sql.functions import expr, rand, xxhash64

from claimloom.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from claimloom.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    with_statistics,
)
from claimloom.llm.queries import quality_verdicts
from claimloom.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows, run_sql

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_sample_counts_are_exact_and_low_quality_documents_are_rejected(
    spark, sample_dir
):
    texts, labels = dict(read_sample_documents(sample_dir)), dict(
        run_sql("SELECT doc_id, quality FROM labels", sample_dir)
    )
    result_rows = collect_sorted_rows(quality_verdicts(spark, sample_dir))
    label_matches = []
    assert len(result_rows) == len(texts)
    for doc_id, *counts, base_failed, kept, rejected_by in result_rows:
        assert tuple(counts) == brute_force.text_counts(texts[doc_id])
        assert base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert kept == (not base_failed and rejected_by is None)
        if doc_id in labels and not base_failed:
            label_matches.append(kept == labels[doc_id])
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_computes_edge_case_statistics_without_shuffle_or_python_udfs(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "b\t",
        "\n",
        "\r\n",
        "#<",
        "😀\xa0",
        "\x0b\x0c",
        "\x85\x1c",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        *("".join(rng.choices(fragments, k=150)) for _ in range(100)),
    ]
    docs = [*enumerate(texts), (None, "x"), (3, "one")]
    stats_df = with_statistics(with_conflicting_columns(documents(spark, docs)))
    assert stats_df.columns[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert collect_sorted_rows(stats_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (n, *brute_force.text_counts(text)) for n, text in docs
    )
    plan = get_executed_plan(
        apply_quality_rules(stats_df, DecisionList(())).where("kept").select("doc_id")
    )
    assert not [
        operator for operator in ("Exchange", "Arrow", "Pandas") if operator in plan
    ]


def test_learns_conjunctions_from_noisy_labels_and_generalises_to_held_out_rows(spark):
    df = spark.range(0, 12_000, 1, 4).select(
        "id", *[rand(seed).alias(name) for seed, name in enumerate("xyz")]
    )
    true_label = expr("(x > 0.6 AND y <= 0.3) OR z > 0.9")
    noisy_label = true_label != (xxhash64("id") % 50 == 0)
    decision_list = learn_decision_list(df.where("id < 8000"), list("xyz"), noisy_label)
    assert sorted(
        sorted({condition.statistic for condition in rule.conditions})
        for rule in decision_list.rules[:2]
    ) == [["x", "y"], ["z"]]
    assert (
        df.where("id >= 8000")
        .where(decision_list.rejected_by().isNotNull() != true_label)
        .count()
        < 80
    )


def test_reports_first_matching_rule_and_null_matches_no_rule(spark):
    broad_rule, narrow_rule = (
        Rule((Condition("x", True, threshold),), 1, 0) for threshold in (1.0, 5.0)
    )
    df = create_small_dataframe(spark, [(None,), (1.0,), (2.0,), (9.0,)], "x double")
    assert collect_sorted_rows(
        df.select("x", DecisionList((narrow_rule, broad_rule)).rejected_by())
    ) == [(None, None), (1.0, None), (2.0, "x > 1.0"), (9.0, "x > 5.0")]


def test_only_base_rules_apply_without_usable_labels(spark):
    stats_df = with_statistics(
        documents(
            spark, [(1, generate_text(1, 20)), (2, generate_text(2, 19)), (3, None)]
        )
    )
    labels_df = create_small_dataframe(
        spark, [(1, None), (None, 0), (9, 0)], "doc_id long, quality int"
    )
    rules = learn_quality_rules(stats_df, labels_df)
    assert collect_sorted_rows(
        apply_quality_rules(stats_df, rules), "doc_id", "kept"
    ) == [(1, True), (2, False), (3, False)]
    assert apply_quality_rules(stats_df.limit(0), rules).isEmpty()
