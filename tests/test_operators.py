"""Test generic operators against in-memory reference implementations, using small partitions to force edge cases."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.operators.columns import cast_to_string, rename_columns
from claimloom.operators.components import find_connected_groups
from claimloom.operators.gram import gram_matrix
from claimloom.operators.joins import semi_join, anti_join, lookup
from claimloom.operators.ranking import balanced_ranges, number_rows
from claimloom.operators.series import assign_free_counters
from claimloom.session import create_small_dataframe
from tests.support import assert_same_rows, collect_sorted_rows, sql_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with sql_settings(
        spark,
        {
            "adaptive.coalescePartitions.enabled": False,
            "execution.arrow.maxRecordsPerBatch": 16,
        },
    ):
        yield


def test_null_join_keys_match_only_when_enabled(spark):
    df = create_small_dataframe(spark, [(1,), (1,), (2,), (None,)], "key int")
    lookup_df = create_small_dataframe(
        spark, [(1, "one"), (None, "none")], "key int, name string"
    )
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"], null_is_key=True))[0] == (
        None,
        "none",
    )
    assert collect_sorted_rows(semi_join(lookup_df, df, ["key"])) == [(1, "one")]
    assert collect_sorted_rows(anti_join(df, lookup_df, ["key"])) == [(None,), (2,)]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_are_globally_ordered_across_partitions(spark, size):
    texts = [str(number) for number in range(size)]
    numbered_df = number_rows(
        create_small_dataframe(spark, [(text,) for text in texts], "text string"),
        ["text"],
        "number",
    )
    assert collect_sorted_rows(numbered_df, "number", "text") == list(
        enumerate(sorted(texts), start=1)
    )


@pytest.mark.parametrize("size", [0, 1, 3, 7, 8, 9, 15, 100, 60_000])
def test_ranges_are_balanced_for_skewed_ids(spark, size):
    ids_df = spark.range(size).selectExpr("id * id * id - 5 AS id")
    ranges = collect_sorted_rows(balanced_ranges(ids_df, "id", 8))
    assert [number for number, *_ in ranges] == list(range(1, min(size, 8) + 1))
    assert all(
        previous[2] < current[1] for previous, current in itertools.pairwise(ranges)
    )
    assert sum(count for *_, count in ranges) == size
    assert all(abs(count - size / 8) <= 0.01 * size + 1 for *_, count in ranges)


@given(
    st.lists(st.sampled_from("aaabcd"), min_size=30),
    st.sets(
        st.tuples(st.sampled_from("aabe"), st.integers(1, 25) | st.just(2**62)),
        min_size=25,
    ),
    st.sampled_from([1, 3, 8]),
)
def test_assigns_lowest_unused_counter_per_key(spark, keys, used, page_size):
    requests_df = create_small_dataframe(
        spark, list(enumerate(keys)), "turn int, key string"
    )
    assigned_df = assign_free_counters(
        requests_df,
        create_small_dataframe(spark, list(used), "key string, n long"),
        "key",
        ["turn"],
        "n",
        page_size,
    )
    allocated, expected = set(used), []
    for position, key in enumerate(keys):
        counter = next(
            number for number in itertools.count(1) if (key, number) not in allocated
        )
        allocated.add((key, counter))
        expected.append((position, key, counter))
    assert collect_sorted_rows(assigned_df) == expected


def _expected_components(edges: list[tuple]) -> list[tuple]:
    components, first_member_by_link = {member: {member} for member, _ in edges}, {}
    for member, link in edges:
        if link is not None:
            merged = (
                components[member]
                | components[first_member_by_link.setdefault(link, member)]
            )
            components |= dict.fromkeys(merged, merged)
    return [
        (member, min(component), len(component))
        for member, component in components.items()
    ]


@pytest.mark.parametrize("as_member", [int, str])
def test_connected_components_handle_long_chains_and_hot_keys(spark, as_member):
    rng = random.Random(3)
    chain_edges = [(member, member + step) for member in range(1000) for step in (0, 1)]
    hot_link_edges = [(member, -1) for member in range(2000, 2500)]
    hot_member_edges = [
        edge for link in range(3000, 3200) for edge in [(9999, link), (link, link)]
    ]
    random_edges = [
        (rng.randrange(5000, 5400), rng.choice([None, rng.randrange(5000, 5300)]))
        for _ in range(900)
    ]
    edges = [
        (as_member(member), link)
        for member, link in chain_edges
        + hot_link_edges
        + hot_member_edges
        + random_edges
    ]
    edges_df = create_small_dataframe(
        spark,
        [*edges, (None, 5), (None, -1)],
        f"member {'long' if as_member is int else 'string'}, link int",
    )

    components_df = find_connected_groups(edges_df, "member", "link", edges_per_task=64)

    assert_same_rows(components_df, _expected_components(edges))
    assert Counter(size for *_, size in _expected_components(edges))[1000] == 1000


def test_isolated_members_form_singleton_components(spark):
    edges_df = create_small_dataframe(
        spark, [(1, None), (1, None), (2, 7)], "member long, link int"
    )
    assert collect_sorted_rows(find_connected_groups(edges_df, "member", "link")) == [
        (1, 1, 1),
        (2, 2, 1),
    ]


def test_gram_matrix_pads_short_rows(spark):
    vectors = [[float(row - column) for column in range(row % 6)] for row in range(200)]
    padded = np.array([vector + [0] * (5 - len(vector)) for vector in vectors])
    gram_df = gram_matrix(
        create_small_dataframe(
            spark, [(vector,) for vector in vectors], "v array<double>"
        ),
        "v",
    )
    assert_same_rows(
        gram_df,
        [(*index, float(value)) for index, value in np.ndenumerate(padded.T @ padded)],
    )


def test_rename_columns_chains_mappings_and_rejects_collisions(spark):
    df = create_small_dataframe(spark, [], "a int, b int")
    assert rename_columns(df, {"a": "x", "x": "New Name", "unknown": "b"}).columns == [
        "New Name",
        "b",
    ]
    with pytest.raises(ValueError, match="same name"):
        rename_columns(df, {"a": "b"})


def test_cast_to_string(spark):
    df = create_small_dataframe(
        spark,
        [(7, True, float("nan"), "", " ", None)],
        "a long, b boolean, c double, `d.e` string, f string, g int",
    )
    assert collect_sorted_rows(cast_to_string(df)) == [
        ("7", "True", None, None, " ", None)
    ]
    assert collect_sorted_rows(cast_to_string(df, missing_text="nan")) == [
        ("7", "True", "nan", None, " ", "nan")
    ]
