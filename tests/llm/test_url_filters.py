"""Tests for URL lists against hand-written cases, and rule mining against brute force. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from claimloom.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlListEntry,
    MiningConfig,
    classify_urls,
    mine_block_rules,
)
from claimloom.session import create_small_dataframe
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows

LISTINGS = [
    UrlListEntry(BLOCK, "net"),
    UrlListEntry(ALLOW, "example.net", "/en/"),
    UrlListEntry(ALLOW, "org", "/fr/"),
]
LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "tokens array<string>, key string, support long, confidence double"


def test_longest_matching_list_entry_takes_precedence_with_mined_rules_as_fallback(
    spark,
):
    expected = [
        (
            "HTTP://A.Example.NET/en/x?q=/de/#y",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
            None,
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK, None),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK, None),
        ("http://example.net?to=http://a.net/", "example.net", "", None, ALLOW, None),
        ("http://É.magnet/\n", "É.magnet", "/\n", None, ALLOW, None),
        ("http://a.net:80/", "a.net:80", "/", None, ALLOW, None),
        (
            "http://free.org/fr/spins",
            "free.org",
            "/fr/spins",
            "org/fr/",
            ALLOW,
            "host:free path:spins",
        ),
        *[
            (
                "http://free.org/SPINS",
                "free.org",
                "/SPINS",
                None,
                BLOCK,
                "host:free path:spins",
            )
        ]
        * 2,
        ("http://spins.org/free", "spins.org", "/free", None, ALLOW, None),
        ("free.net/spins", "", "", None, ALLOW, None),
        ("", "", "", None, ALLOW, None),
        (None, "", "", None, ALLOW, None),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [row[:1] for row in expected], "url string")
    )
    rules_df = create_small_dataframe(
        spark, [(["host:free", "path:spins"], "path:spins", 5, 1.0)], RULES_SCHEMA
    )
    classified_df = classify_urls(
        pages_df.withColumn("host", lit("old")), LISTINGS, rules_df
    )
    assert collect_sorted_rows(classified_df) == sort_rows(
        (row[0], *CONFLICTING_COLUMNS, *row[1:]) for row in expected
    )


def test_list_entry_ignores_host_case_and_rejects_invalid_verdict(spark):
    pages_df = create_small_dataframe(
        spark, [("http://ads.example.com/",), ("http://example.com/",)], "url string"
    )
    classified_df = classify_urls(
        pages_df,
        [UrlListEntry(BLOCK, "Ads.Example.COM")],
        create_small_dataframe(spark, [], RULES_SCHEMA),
    )
    assert collect_sorted_rows(classified_df, "host", "verdict") == [
        ("ads.example.com", BLOCK),
        ("example.com", ALLOW),
    ]
    with pytest.raises(ValueError, match="verdict"):
        UrlListEntry("blocked", "example.com")


def test_mined_rules_equal_minimal_itemsets_meeting_support_and_confidence(spark):
    rng, examples = random.Random(6), []
    for _ in range(400):
        tokens = set(rng.sample("abcdefghijklmnop", rng.randint(1, 13)))
        examples.append(
            (
                sorted(tokens),
                {"a", "b"} <= tokens
                or {"c", "h", "p"} <= tokens
                or rng.random() < 0.03,
            )
        )
    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, is_blocked in examples:
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations([f"path:{token}" for token in tokens], size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if is_blocked else [])
    candidates = [
        itemset
        for itemset, support in blocked_counts.items()
        if support >= 10 and support / total_counts[itemset] >= 0.9
    ]
    minimal_itemsets = [
        itemset
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    ]

    rows = [(f"x:///{'/'.join(tokens)}", is_blocked) for tokens, is_blocked in examples]
    rules_df = mine_block_rules(
        create_small_dataframe(spark, [*rows, ("x:///a/b", None)], LABELLED_URL_SCHEMA),
        MiningConfig(min_count=10),
    )

    assert {("path:a", "path:b"), ("path:c", "path:h", "path:p")} <= set(
        minimal_itemsets
    )
    assert_same_rows(
        rules_df.drop("key"),
        [
            (
                list(itemset),
                blocked_counts[itemset],
                blocked_counts[itemset] / total_counts[itemset],
            )
            for itemset in minimal_itemsets
        ],
    )


def test_repeated_long_url_does_not_cause_itemset_explosion(spark):
    url = "http://a.test/" + "/".join(f"part{i}" for i in range(40))
    labelled_urls = [*[(url, True)] * 3, ("http://a.test/", False), (None, True)]
    rules_df = mine_block_rules(
        create_small_dataframe(spark, labelled_urls, LABELLED_URL_SCHEMA)
    )
    assert collect_sorted_rows(rules_df, "tokens") == sorted(
        ([f"path:part{i}"],) for i in range(40)
    )


def test_empty_tables(spark):
    empty_df = create_small_dataframe(spark, [], LABELLED_URL_SCHEMA)
    assert classify_urls(empty_df, [], mine_block_rules(empty_df)).isEmpty()
