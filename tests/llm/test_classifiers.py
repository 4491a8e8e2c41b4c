"""Tests for the toxicity and quality classifiers on held-out documents. The insults are synthetic test data."""

import os
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm.examples import collect_labelled_sample
from claimloom.llm.factorisation import SparseExamples, FactorisationMachine
from claimloom.llm.quality_classifier import QualityTrainingConfig, train_quality
from claimloom.llm.queries import quality_scores, toxicity_scores
from claimloom.llm.toxicity import drop_toxic, fit_toxicity, train_toxicity
from claimloom.llm.words import TokenizedTexts
from claimloom.session import create_small_dataframe
from claimloom.sources.datasets import read_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, run_sql

INSULTS = ("blockhead", "nincompoop", "scoundrel")
EDGE_CASE_LABELS = [
    (0, 1),
    (0, 1),
    (1, 0),
    (3, 1),
    (3, 0),
    (8, 1),
    (2, None),
    (None, 1),
    (99, 0),
]
QUERIES = [
    pytest.param(quality_scores, "quality", 3, 1, id="quality"),
    pytest.param(toxicity_scores, "toxic", 5, 0, id="toxicity"),
]


@pytest.fixture(scope="module")
def insult_model():
    texts = [
        f"{generate_text(n, 20 + n)} {INSULTS[n % 3] if n % 4 == 0 else ''} {generate_text(-n, 20)}"
        for n in range(400)
    ]
    return fit_toxicity(pa.array(texts), (np.arange(400) % 4 == 0).astype(int))


@pytest.mark.parametrize(("query", "label", "folds", "fold"), QUERIES)
def test_held_out_accuracy_and_per_class_recall(spark, query, label, folds, fold):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_rows, labels = collect_sorted_rows(query(spark, data_dir)), dict(
        run_sql(f"SELECT doc_id, {label} FROM labels", data_dir)
    )

    assert [row[:1] for row in scored_rows] == run_sql(
        "SELECT doc_id FROM documents ORDER BY ALL", data_dir
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    ]
    assert np.mean([true_label == predicted for true_label, predicted in pairs]) >= 0.98
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == class_label
                    for true_label, predicted in pairs
                    if true_label == class_label
                ]
            )
            >= 0.88
        )


@pytest.mark.parametrize(("query", "label", "folds", "fold"), QUERIES)
def test_scores_are_independent_of_held_out_labels_language_source_and_partitioning(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    flipped_label_expr = f"if(crc32(binary(string(doc_id))) % {folds} = {fold}, 1 - {label}, {label}) AS {label}"
    read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    no_metadata_df = read_table(spark, sample_dir, "documents").drop("lang", "source")
    no_metadata_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        dict(collect_sorted_rows(query(spark, data_dir), "doc_id", "score"))
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-5)


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
@pytest.mark.parametrize("labels", [[], EDGE_CASE_LABELS])
def test_edge_case_texts_and_labels_produce_valid_probabilities(spark, train, labels):
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")])
    )
    model = train(
        docs_df,
        create_small_dataframe(spark, labels, "doc_id long, verdict int"),
        "verdict",
    )
    scored_rows = collect_sorted_rows(docs_df.select("text", model.score()))
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 2 and len(
        set(scored_rows)
    ) == len(EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert dict(scored_rows)[None] == dict(scored_rows)[""]
    assert docs_df.limit(0).select(model.score()).isEmpty()


def test_toxicity_model_generalises_to_unseen_misspellings(insult_model):
    texts = [
        f"{generate_text(word, 60)} {word}"
        for word in ("blokhead", "NINCOMPOOOP!", "scoundrels", "s.c.o.u.n.d.r.e.l")
    ]
    assert insult_model.chances(pa.array(texts)).min() > 0.5
    assert (
        insult_model.chances(
            pa.array([generate_text(f"clean{n}", 60) for n in range(200)])
        ).max()
        < 0.5
    )


def test_merging_tokenized_batches_preserves_distinct_words():
    texts = pa.array(["b a b", None, "", "c a", "d", "a a"])
    tokenized = TokenizedTexts.joined(
        [
            TokenizedTexts.of(batch).each_once()
            for batch in (texts[:2], texts[2:2], texts[2:])
        ]
    )
    words_per_text = np.split(
        tokenized.vocabulary.to_numpy(zero_copy_only=False)[tokenized.codes],
        tokenized.offsets[1:-1],
    )
    assert [" ".join(sorted(words)) for words in words_per_text] == [
        "a b",
        "",
        "",
        "a c",
        "d",
        "a",
    ]
    assert tokenized.vocabulary.equals(tokenized.vocabulary.unique())


def test_fit_does_not_hold_all_subwords_in_memory():
    # Nearly four million subwords, whose IDs and weights alone would take 90 MB.
    texts = pa.array(
        [
            " ".join(f"{1000 * text_idx + word_idx:010d}" for word_idx in range(1000))
            for text_idx in range(110)
        ]
    )
    tracemalloc.start()
    try:
        fit_toxicity(texts, np.zeros(len(texts), int))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 60 << 20


def test_model_trained_on_empty_data_predicts_non_toxic():
    model = fit_toxicity(pa.array([], pa.string()), np.empty(0, int))
    assert model.chances(pa.array(EDGE_CASE_TEXTS)).max() < 0.5
    assert model.chances(pa.array([None], pa.string())).max() < 0.5


def test_drop_toxic_removes_toxic_rows_and_preserves_columns(spark, insult_model):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "you scoundrel"), (1, "ba de"), (2, None), (None, "")])
    )
    clean_docs = [(None, ""), (1, "ba de"), (2, None)]
    assert collect_sorted_rows(drop_toxic(docs_df, insult_model)) == [
        (*doc, *CONFLICTING_COLUMNS) for doc in clean_docs
    ]


def test_labelled_sample_respects_row_and_size_limits_without_truncating_texts(spark):
    docs_df = documents(
        spark, [*[(n, f"{n:0100d}") for n in range(100)], (100, "x" * 5000)]
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id >= 97) AS verdict")
    assert (
        sorted(
            collect_labelled_sample(docs_df, labels_df, "verdict", 20, 4000)[
                "label"
            ].to_pylist()
        )
        == [0] * 10 + [1] * 3
    )
    assert (
        list(
            map(
                len,
                collect_labelled_sample(docs_df, labels_df, "verdict", 20, 550)[
                    "text"
                ].to_pylist(),
            )
        )
        == [100] * 5
    )


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(0, 0.3, (5, 20)))
    features = rng.choice(20, 7, replace=False)
    values = rng.normal(size=7)
    terms = (model.parameters[:, features] * values).T
    margin = (
        0.3
        + terms[:, 0].sum()
        + sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
    )
    probabilities = model.chances(SparseExamples(features, values, np.array([0, 0, 7])))
    assert probabilities == pytest.approx(1 / (1 + np.exp(-np.array([0.3, margin]))))


def test_quality_model_learns_word_metadata_interactions(spark):
    rows = [
        (
            n,
            f"{('price', 'proof')[n % 2]} {generate_text(n, 3)}",
            ("shop", "paper")[n // 2 % 2],
        )
        for n in range(1200)
    ]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, genre string"
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 4 IN (0, 3)) AS quality")
    model = train_quality(
        docs_df,
        labels_df.where("doc_id < 1000"),
        training=QualityTrainingConfig(metadata=("genre",)),
    )
    scored_df = (
        docs_df.where("doc_id >= 1000")
        .join(labels_df, "doc_id")
        .select("quality", model.score())
    )
    assert (
        np.mean(
            [label == (score >= 0.5) for label, score in collect_sorted_rows(scored_df)]
        )
        >= 0.95
    )
