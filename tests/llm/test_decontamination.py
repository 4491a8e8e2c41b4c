"""Tests for benchmark overlap detection, checked against a brute-force comparison of all window pairs."""

import random
from itertools import combinations

import pytest

from claimloom.llm import decontamination
from claimloom.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    mark_contaminated,
)
from claimloom.llm.queries import benchmark_contamination
from claimloom.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
    with_words_replaced,
)
from tests.support import collect_sorted_rows, run_sql

PARAMETRIZE_SEED_FREQUENCY = pytest.mark.parametrize(
    "seeds", [SpacedSeeds(), SpacedSeeds(common_from=1)], ids=["rare", "common"]
)


def make_benchmark_df(spark, texts):
    return create_small_dataframe(
        spark, list(enumerate(texts)), "item_id long, text string"
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(brute_force.normalize_words(text))
        for (text,) in run_sql("SELECT text FROM benchmark", sample_dir)
    ]
    normalized_texts = {
        doc_id: " ".join(brute_force.normalize_words(text))
        for doc_id, text in read_sample_documents(sample_dir)
    }
    expected = sorted(
        (doc_id, any(item in text for item in items))
        for doc_id, text in normalized_texts.items()
    )
    assert any(contaminated for _, contaminated in expected)
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )


@PARAMETRIZE_SEED_FREQUENCY
def test_matches_all_two_word_and_no_three_word_substitutions(spark, seeds):
    item = generate_text("item", 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs_df = documents(
        spark,
        [
            (n, f"ba ba ba {with_words_replaced(item, positions)}")
            for n, positions in enumerate(substitutions)
        ],
    )
    overlaps_df = find_benchmark_overlaps(
        docs_df, make_benchmark_df(spark, [item] * 3), seeds
    )
    assert collect_sorted_rows(overlaps_df.drop("text_hash")) == [
        (n, 0, 3, 16)
        for n, positions in enumerate(substitutions)
        if len(positions) == 2
    ]


@PARAMETRIZE_SEED_FREQUENCY
def test_excerpts_of_long_and_short_items_match_brute_force(spark, seeds):
    rng = random.Random(4)
    items = [
        *(generate_text(f"item{size}", size) for size in (3, 6, 7, 12, 13, 14, 40)),
        "",
        None,
    ]
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 100_000]
    for i in range(300):
        words = rng.choice(items[:7]).split()
        excerpt = words[rng.choice([0, 0, 1, 2]) :]
        mutated = with_words_replaced(
            " ".join(excerpt),
            rng.choices(range(len(excerpt)), k=rng.choice([0, 0, 2, 9])),
        )
        reformatted = mutated.upper().replace(" ", ",\n- ") if i % 3 == 0 else mutated
        texts.append(
            f"{generate_text(i, rng.choice([0, 9]))} {reformatted} {generate_text(-i, rng.choice([0, 9]))}"
        )
    expected = [
        (n, sum(brute_force.overlaps(text, item) for item in items))
        for n, text in enumerate(texts)
    ]
    marked_df = mark_contaminated(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items), seeds
    )
    assert collect_sorted_rows(marked_df, "doc_id", "n_items") == expected


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    original_index = decontamination._index
    max_posting_list_sizes = []

    def index_spy(items):
        max_posting_list_sizes.append(
            max(
                collect_sorted_rows(
                    original_index(items).groupBy("seed").count(), "count"
                )
            )
        )
        return original_index(items)

    monkeypatch.setattr(decontamination, "_index", index_spy)
    phrase = "which one of the following statements is true of"
    items = [f"a{n} b{n} {phrase} c{n} d{n}" for n in range(500)]
    docs = [
        (n, f"so a{n} x {phrase} y {'d' if n % 50 == 0 else 'z'}{n}")
        for n in range(500)
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, docs), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(overlaps_df.drop("text_hash")) == [
        (n, n, 1, 14) for n in range(0, 500, 50)
    ]
    assert max_posting_list_sizes == [(1,)]


@PARAMETRIZE_SEED_FREQUENCY
def test_window_is_attributed_to_first_matching_item(spark, seeds):
    prefix = generate_text("opening", 13)
    suffixes = [generate_text(f"ending{n}", 10) for n in range(5)]
    docs_df = documents(spark, [(1, prefix), (2, f"{prefix} {suffixes[3]}")])
    overlaps_df = find_benchmark_overlaps(
        docs_df,
        make_benchmark_df(spark, [f"{prefix} {suffix}" for suffix in suffixes]),
        seeds,
    )
    assert collect_sorted_rows(overlaps_df.drop("text_hash")) == [
        (1, 0, 0, 13),
        (2, 0, 0, 15),
        (2, 3, 3, 23),
    ]


def test_drop_contaminated_checks_full_text_of_each_row_independently(spark):
    item = generate_text("item", 20)
    halves = [" ".join(item.split()[:10]), " ".join(item.split()[10:])]
    clean_docs = [
        (None, "ba"),
        (1, "de"),
        (2, halves[0]),
        (3, halves[1]),
        (4, None),
        (4, None),
    ]
    docs_df = documents(
        spark,
        [*clean_docs, (None, item), (1, item), (5, f"{EDGE_CASE_TEXTS[-1]} {item}")],
    ).coalesce(1)
    decontaminated_df = drop_contaminated(
        with_conflicting_columns(docs_df), make_benchmark_df(spark, [item])
    )
    assert collect_sorted_rows(decontaminated_df) == [
        (*doc, *CONFLICTING_COLUMNS) for doc in clean_docs
    ]


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, []), make_benchmark_df(spark, [generate_text(1, 20)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(1, 20))]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))
