"""Tests for near-duplicate detection against all-pairs comparison, and connected components against union-find."""

import random

import pytest

from claimloom.llm import similar_sets
from claimloom.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from claimloom.llm.queries import near_duplicates
from claimloom.llm.scratch import ScratchDir
from claimloom.llm.stars import connected_components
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
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def tiled(monkeypatch) -> list[tuple[int, int]]:
    """Record the row counts before and after replication for each blockwise comparison."""
    row_counts = []
    original_tiles = similar_sets._tiles

    def tiles_spy(oversized_buckets_df):
        row_counts.append(
            (oversized_buckets_df.count(), original_tiles(oversized_buckets_df).count())
        )
        return original_tiles(oversized_buckets_df)

    monkeypatch.setattr(similar_sets, "_tiles", tiles_spy)
    return row_counts


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicate_groups(
        read_sample_documents(sample_dir), 3, 85
    )
    assert not all(kept for *_, kept in expected)
    assert_same_rows(near_duplicates(spark, sample_dir), expected)


def test_edge_case_texts_and_pairs_at_similarity_threshold(spark):
    words = [f"w{i}" for i in range(102)]
    other_words = [f"v{i}" for i in range(102)]
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, " ".join(words)),
        (31, " ".join(words[:87])),
        (32, " ".join(other_words)),
        (33, " ".join(other_words[:86])),
        (34, "Two  WORDS"),
        (35, "two\nwords"),
        (36, "words two"),
        (37, "É"),
        (38, "é"),
        (-(2**63), with_words_replaced(EDGE_CASE_TEXTS[-1], [5, 500])),
        *[(2**63 - 1, "ONE")] * 2,
    ]
    groups_df = find_near_duplicate_groups(documents(spark, docs), MinHash(3, 0.85))
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(docs, 3, 85))
    assert collect_sorted_rows(
        groups_df.where("doc_id IN (31, 33)"), "component_id"
    ) == [(30,), (33,)]


def test_buckets_larger_than_block_size_match_brute_force(spark):
    rng = random.Random(1)
    original = generate_text("crowd", 150)
    variants = [
        with_words_replaced(original, rng.sample(range(150), rng.randint(1, 5)), n)
        for n in range(150)
    ]
    revisions = [
        with_words_replaced(generate_text("chain", 150), range(0, 5 * n, 5))
        for n in range(30)
    ]
    texts = [*variants, *revisions, *[variants[0]] * 100]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, docs), MinHash(block_members=16)
    )
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(docs, 5, 80))


def test_documents_sharing_only_boilerplate_skip_blockwise_comparison(spark, tiled):
    docs = [
        (n, f"{generate_text('boilerplate', 100)} {generate_text(n % 198, 28)} end{n}")
        for n in range(200)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, docs), MinHash(block_members=16)
    )
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(docs, 5, 80))
    member_count, _ = tiled[-1]
    assert member_count == 4


def test_long_revision_chain_is_compared_only_within_buckets(spark, tiled):
    # Each revision shifts by 10 words. Every hundredth shifts by 12, putting its similarity just below the threshold.
    starts = [10 * n + 2 * (n // 100) for n in range(400)]
    revisions = [
        " ".join(f"w{i}" for i in range(start, start + 100)) for start in starts
    ]
    docs = list(
        enumerate([*revisions, *(f"{revisions[150]} end{n}" for n in range(40))])
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, docs), MinHash(block_members=4)
    )
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(docs, 5, 80))
    assert collect_sorted_rows(groups_df.where("kept"), "doc_id") == [
        (0,),
        (100,),
        (200,),
        (300,),
    ]
    _, replicated_count = tiled[-1]
    assert replicated_count < len(docs) ** 2 / 4 / 5


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs = [
        (7, with_words_replaced(text, [9])),
        (7, "other"),
        *[(3, text)] * 2,
        (8, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, docs))
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (*doc, *CONFLICTING_COLUMNS)
        for doc in [(None, text), (3, text), (7, "other"), (8, None)]
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95])
def test_lsh_bands_meet_target_false_negative_rate(threshold):
    minhash = MinHash(threshold=threshold)
    assert (1 - threshold**minhash.band_rows) ** minhash.bands <= minhash.miss_chance
    assert 0 < minhash.least_agreement < threshold * minhash.hashes


def test_connected_components_handles_chains_hubs_and_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(300, 600)],
        (700, 700),
        (800, 801),
        (801, 800),
    ]
    roots = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchDir(spark, "test") as scratch:
        components_df = connected_components(
            create_small_dataframe(spark, [*edges, (5, None)], "node long, other long"),
            scratch,
        )
        assert_same_rows(
            components_df,
            [(node, root) for node, root in roots.items() if node != root],
        )
