"""Tests for repeated passages: the index against naive search, and the full job against brute-force window counts."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.queries import repeated_passages
from claimloom.llm.repeats import mark_repeats, remove_repeats
from claimloom.llm.run_index import RunIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows


def assert_repeats_match_reference(spark, docs, width, **options):
    marked_rows = mark_repeats(documents(spark, docs), width, **options).collect()
    expected = brute_force.repeated_spans([text for _, text in docs], width)
    assert sort_rows(
        (*row[:2], [tuple(span) for span in row.repeats]) for row in marked_rows
    ) == sort_rows((*doc, spans) for doc, spans in zip(docs, expected))


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=14).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_match_at_another_position(strings):
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    expected = [
        max(
            (
                n
                for n in range(len(suffix) + 1)
                if sum(other.startswith(suffix[:n]) for other in suffixes) > 1
            ),
            default=0,
        )
        for suffix in suffixes
    ]
    assert RunIndex(strings).matching_statistics().tolist() == expected


def test_duplicate_texts_add_few_index_runs():
    text = generate_text(1, 60).encode()
    assert RunIndex([text] * 100).runs <= RunIndex([text]).runs + 100


def test_sample_repeats_match_brute_force(spark, sample_dir):
    assert_same_rows(
        repeated_passages(spark, sample_dir),
        brute_force.expected_repeat_report(read_sample_documents(sample_dir), 200),
    )


def test_edge_case_texts_ids_and_matches_at_length_threshold(spark):
    exact_text, short_text, split_text = (
        generate_text(seed, 90).encode("ascii", "ignore").decode() for seed in "abc"
    )
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"<{exact_text[:200]}>"),
        (21, f"[{exact_text[:200]}]"),
        (22, f"<{short_text[:199]}>"),
        (23, f"[{short_text[:199]}]"),
        (24, split_text[:150]),
        (25, split_text[150:300]),
        (26, split_text[:300]),
        (27, "y" * 200),
        (28, "z" * 201),
        (29, EDGE_CASE_TEXTS[-1][100_000:100_900]),
        *[(30, generate_text("twice", 80))] * 2,
        (30, generate_text("same id", 80)),
        (None, generate_text("no id", 80)),
        (None, exact_text[:200]),
    ]
    assert_repeats_match_reference(spark, docs, 200)


@pytest.mark.parametrize("width", [1, 12])
def test_oversized_groups_are_split_without_losing_matches(spark, width):
    rng = random.Random(width)
    docs = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    assert_repeats_match_reference(spark, [*docs, (99, "c")], width, index_bytes=40)


def test_line_shared_by_all_documents_causes_no_missed_matches(spark):
    line = generate_text("line", 28)
    docs = [
        (n, f"{generate_text(n % 40, 5)} {line} {generate_text(f'after{n}', 30)}")
        for n in range(300)
    ]
    assert_repeats_match_reference(spark, docs, 200, index_bytes=4096)


def test_remove_repeats_preserves_multibyte_characters_and_other_columns(spark):
    shared = generate_text("shared", 60)
    docs = [
        (1, f"one ä{shared}ä end"),
        (2, f"two Ĥ{shared}ö stop"),
        (3, f" {shared}\n"),
        (4, None),
        (5, " "),
    ]
    deduplicated_df = remove_repeats(with_conflicting_columns(documents(spark, docs)))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(deduplicated_df) == [
        (*doc, *CONFLICTING_COLUMNS)
        for doc in [(1, "one  end"), (2, "two  stop"), (4, None), (5, " ")]
    ]


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
