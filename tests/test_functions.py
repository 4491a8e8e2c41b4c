"""Test column functions against the equivalent Python string and list operations."""

import math
import posixpath
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, concat, lit, reverse, struct

from claimloom.functions import arrays, dates, maps, matrices, paths, strings, text
from claimloom.plans.documents import names
from claimloom.session import create_small_dataframe
from tests.brute_force import slug


def evaluate(spark, expr, schema: str, *columns: list) -> list:
    return [
        value
        for (value,) in create_small_dataframe(spark, list(zip(*columns)), schema)
        .select(expr)
        .collect()
    ]


def random_texts(alphabet: str, count: int = 400) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


TEXT_CASES = {
    "trimmed": (strings.trimmed, str.strip),
    "slugify": (strings.slugify, slug),
    "words": (text.words, str.split),
    "characters": (text.characters, list),
    "split_at": (lambda s: text.split_at(s, ". "), lambda s: s.split(". ")),
    "count_literal": (lambda s: text.count_literal(s, "éé"), lambda s: s.count("éé")),
    "count_vowels": (text.count_vowels, lambda s: sum(char in "aeiou" for char in s)),
    "palindromes": (
        text.palindromes,
        lambda s: [word for word in s.split() if word == word[::-1]],
    ),
    "first_unique": (
        text.first_unique_character,
        lambda s: next((c for c, n in Counter(s).items() if n == 1), None),
    ),
    "title_case": (
        text.title_case,
        lambda s: " ".join(word[0].upper() + word[1:] for word in s.split()),
    ),
    "acronym": (text.acronym, lambda s: "".join(word[0].upper() for word in s.split())),
    "distinct_pieces": (
        text.distinct_pieces,
        lambda s: ". ".join(dict.fromkeys(s.split(". "))),
    ),
    "distinct_words": (
        text.distinct_words,
        lambda s: " ".join(dict.fromkeys(s.split())),
    ),
    "folder_of": (paths.folder_of, lambda s: s.rpartition("/")[0]),
    "stem_of": (
        lambda s: paths.stem_of(paths.path_basename(s)),
        lambda s: posixpath.splitext(posixpath.basename(s))[0],
    ),
    "extension_of": (
        lambda s: paths.extension_of(paths.path_basename(s)),
        lambda s: posixpath.splitext(s)[1],
    ),
}


@pytest.mark.parametrize(("function", "plain"), TEXT_CASES.values(), ids=TEXT_CASES)
def test_text_functions(spark, function, plain):
    texts = random_texts("aaeAéééßŉİǆΣ😀́1_/\\$...   \t\n\r\x85\xa0 　")
    assert evaluate(spark, function("s"), "s string", [*texts, None]) == [
        *map(plain, texts),
        None,
    ]


@given(
    st.lists(
        st.floats(-1.7e308, 1.7e308)
        | st.integers(-(10**6), 10**6).map(lambda n: n / 1000),
        min_size=300,
    )
)
def test_fixed_decimals_matches_python_formatting(spark, numbers):
    large_values = [
        math.nextafter(2.0**power, direction)
        for power in range(62, 1024, 3)
        for direction in (0, math.inf)
    ]
    numbers = [*numbers, *large_values, 2.0**63, 1e23, math.nextafter(math.inf, 0)]
    numbers = [
        *numbers,
        -0.0,
        *(thousandths / 1000 for thousandths in range(5, 3000, 10)),
    ]
    formatted = evaluate(
        spark,
        text.fixed_decimals("x", 10),
        "x double",
        [*numbers, None, math.nan, -math.inf],
    )
    assert formatted == [*(f"{number:10.2f}" for number in numbers), None, None, None]


def test_fill_template_inserts_values_verbatim(spark):
    expr = text.fill_template("{{{}}} {} {n}%", "s", "n", n="n")
    assert evaluate(spark, expr, "s string, n int", ["{0} %s", None], [1, 2]) == [
        "{{0} %s} 1 1%",
        None,
    ]
    with pytest.raises(ValueError, match="format the value first"):
        text.fill_template("{0:>3}", "s")


def test_parse_us_date_requires_valid_zero_padded_dates(spark):
    date_strings = [
        "02/29/2024",
        "02/29/2023",
        "2/1/2024",
        "01/01/0000",
        "13/01/2024",
        "01/01/2024 ",
        None,
    ]
    assert evaluate(spark, dates.parse_us_date("s"), "s string", date_strings) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]
    two_digit_year_dates = evaluate(
        spark, dates.parse_us_date("s", "20"), "s string", ["12/31/99", "02/29/00"]
    )
    assert two_digit_year_dates == [date(2099, 12, 31), date(2000, 2, 29)]


def test_file_name_round_trips_account_and_series(spark):
    labels = random_texts("aZ9_ .é", 100)
    file_name = concat(
        names.name_prefix(
            names.base_name("s", lit("x")), lit(" IS_Radiology"), lit("007")
        ),
        lit("_12.pdf"),
    )
    parsed = array(names.extract_account(file_name), names.extract_series(file_name))
    assert evaluate(spark, parsed, "s string", labels) == [["007", "12"]] * len(labels)


LIST_CASES = {
    "item_at": (
        lambda a: arrays.item_at(a, -2),
        lambda a: a[-2] if len(a) > 1 else None,
    ),
    "count_of": (lambda a: arrays.count_of(a, 1), lambda a: a.count(1)),
    "position_of": (
        lambda a: arrays.position_of(a, 1),
        lambda a: a.index(1) if 1 in a else None,
    ),
    "insert_at": (lambda a: arrays.insert_at(a, 2, 9), lambda a: [*a[:2], 9, *a[2:]]),
    "remove_at": (lambda a: arrays.remove_at(a, 2), lambda a: a[:2] + a[3:]),
    "remove_first": (
        lambda a: arrays.remove_first(a, 1),
        lambda a: [x for i, x in enumerate(a) if x != 1 or 1 in a[:i]],
    ),
    "multiples_of": (
        lambda a: arrays.multiples_of(a, 2),
        lambda a: [x for x in a if x % 2 == 0],
    ),
    "paired_with": (
        lambda a: arrays.paired_with(a, arrays.index_range(2)),
        lambda a: [[x, y] for x in a for y in (0, 1)],
    ),
    "add_vectors": (
        lambda a: arrays.add_vectors(a, lit([5, 6])),
        lambda a: [x + y for x, y in zip(a, (5, 6))],
    ),
}


@pytest.mark.parametrize(("function", "plain"), LIST_CASES.values(), ids=LIST_CASES)
def test_array_functions(spark, function, plain):
    lists = [[int(digit) - 2 for digit in digits] for digits in random_texts("012345")]
    assert evaluate(spark, function("a"), "a array<int>", [*lists, None]) == [
        *map(plain, lists),
        None,
    ]


def test_scatter(spark):
    indexes = [
        [2, 0, 1],
        [0, 0, 1],
        [-1, -3, 2],
        [0, 1, 3],
        [0, -4, 1],
        [0, 1],
        [0, None, 1],
    ]
    result = evaluate(
        spark, arrays.scatter(lit([10, 20, 30]), "i"), "i array<long>", indexes
    )
    assert result == [[20, 30, 10], [20, 30, 0], [20, 0, 30], None, None, None, None]


def test_scatter_handles_empty_and_large_arrays(spark):
    lists = [[], list(range(200_000))]
    assert evaluate(
        spark, arrays.scatter("a", reverse("a")), "a array<int>", lists
    ) == [[], lists[1][::-1]]


def test_matrix_functions_match_numpy(spark):
    rng = np.random.default_rng(2)
    pairs = [
        (rng.integers(-9, 9, (n, k)), rng.integers(-9, 9, (k, m)))
        for n, k, m in rng.integers(1, 5, (60, 3))
    ]
    expr = struct(
        matrices.multiply("a", "b"), matrices.transpose("a"), matrices.trace("a")
    )
    columns = [[matrix.tolist() for matrix in operands] for operands in zip(*pairs)]
    assert evaluate(
        spark, expr, "a array<array<int>>, b array<array<int>>", *columns
    ) == [
        ((a @ b).tolist(), a.T.tolist(), a.trace() if len(a) == len(a.T) else None)
        for a, b in pairs
    ]


def test_empty_and_ragged_matrices(spark):
    expr = struct(matrices.trace("a"), matrices.transpose("a"))
    result = evaluate(spark, expr, "a array<array<int>>", [[], [[1, 2], [3]], None])
    assert result == [(0.0, []), (None, [[1, 3], [2, None]]), (None, None)]


def test_map_functions(spark):
    expr = maps.merge_maps(
        maps.delete_keys(maps.put_entries("m", {"a": "new"}), "b"),
        maps.create_string_map({"c": lit(9), "a": lit(None)}),
    )
    result = evaluate(
        spark,
        expr,
        "m map<string, string>",
        [{}, {"a": "1", "b": "2", "c": "3", "d": None}, None],
    )
    assert result == [{"a": "new", "c": "9"}, {"a": "new", "c": "9", "d": None}, None]
