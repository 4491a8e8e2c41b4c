"""Column functions for text. Characters are Unicode code points, and positions are 0-based."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    call_function,
    ceil,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    lpad,
    ltrim,
    octet_length,
    overlay,
    repeat,
    replace,
    reverse,
    sequence,
    split,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from claimloom.functions import ColumnOrName, as_column
from claimloom.functions.strings import escape_regex

VOWELS = "aeiou"

# Number of nine-digit groups needed for the largest double, which has 309 digits.
DOUBLE_GROUPS = 35
BILLION = 10**9


def words(text: ColumnOrName) -> Column:
    """Split text into non-empty words on Unicode whitespace, keeping punctuation."""
    return array_remove(split(text, r"(?U)\s+"), "")


def characters(text: ColumnOrName) -> Column:
    """Split text into an array of characters. Empty text returns an empty array."""
    return when(as_column(text) == "", array()).otherwise(split(text, ""))


def split_at(text: ColumnOrName, separator: str) -> Column:
    """Split text on a literal separator, keeping empty segments."""
    return split(text, escape_regex(separator))


def count_literal(text: ColumnOrName, literal: str) -> Column:
    """Count non-overlapping occurrences of a non-empty literal, scanning left to right."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(literal)))
    return (removed_bytes / len(literal.encode())).cast("long")


def count_vowels(text: ColumnOrName) -> Column:
    """Count the lowercase ASCII vowels."""
    return sum((count_literal(text, vowel) for vowel in VOWELS), lit(0))


def distinct_vowels(text: ColumnOrName) -> Column:
    """Return the distinct lowercase ASCII vowels in the text, in alphabetical order."""
    return concat(
        *[
            repeat(lit(vowel), as_column(text).contains(vowel).cast("int"))
            for vowel in VOWELS
        ]
    )


def palindromes(text: ColumnOrName) -> Column:
    """Return the words that are palindromes, preserving order and duplicates."""
    return F.filter(words(text), lambda word: word == reverse(word))


def first_unique_character(text: ColumnOrName) -> Column:
    """Return the first character that occurs only once, or null if there is none."""

    def occurs_once(char: Column) -> Column:
        # The search stops at the second occurrence, so frequent characters are cheap to check.
        return octet_length(
            call_function("substring_index", text, char, lit(2))
        ) == octet_length(text)

    return get(F.filter(array_distinct(characters(text)), occurs_once), 0)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each word and join with single spaces. Unlike `initcap`, the other letters keep their case."""
    return array_join(
        transform(words(text), lambda word: overlay(word, _initial(word), 1, 1)), " "
    )


def acronym(text: ColumnOrName) -> Column:
    """Concatenate the uppercased first character of each word."""
    return array_join(transform(words(text), _initial), "")


def _initial(word: Column) -> Column:
    return upper(substring(word, 1, 1))


def distinct_pieces(text: ColumnOrName, separator: str = ". ") -> Column:
    """Deduplicate delimited segments (sentences by default), keeping the first occurrence of each."""
    return array_join(array_distinct(split_at(text, separator)), separator)


def distinct_words(text: ColumnOrName) -> Column:
    """Deduplicate words, keeping the first occurrence of each, and join with single spaces."""
    return array_join(array_distinct(words(text)), " ")


def replace_at(text: ColumnOrName, position: int, replacement: str) -> Column:
    """Replace the character at `position`, leaving the text unchanged if the position is out of range."""
    replaced = overlay(text, lit(replacement), position + 1, 1)
    return when(substring(text, position + 1, 1) != "", replaced).otherwise(
        as_column(text)
    )


def fill_template(
    template: str, *positional_cols: ColumnOrName, **named_cols: ColumnOrName
) -> Column:
    """Substitute column values verbatim for '{}', '{1}' or '{name}'. Return null if any referenced value is null."""
    cols_by_field = {
        **{str(index): col for index, col in enumerate(positional_cols)},
        **named_cols,
    }
    positional_iter = iter(positional_cols)
    parts = [lit("")]
    for literal, field, format_spec, conversion in string.Formatter().parse(template):
        if format_spec or conversion:
            raise ValueError("format the value first, for instance with fixed_decimals")
        parts.append(lit(literal))
        if field is not None:
            parts.append(
                as_column(
                    cols_by_field[field] if field else next(positional_iter)
                ).cast("string")
            )
    return concat(*parts)


def fixed_decimals(number: ColumnOrName, width: int, decimals: int = 2) -> Column:
    """Format a double in fixed-point notation, rounding its exact value half to even.

    The result is right-aligned to `width` and never truncated. Non-finite values return null.
    Spark's `round`, `bround` and '%f' all round the shortest decimal representation instead, so they turn
    2.675, which is stored as 2.67499..., into 2.68.
    """
    if decimals < 1:
        raise ValueError("at least one decimal is needed")
    number = as_column(number)
    magnitude = F.abs(number)
    pattern = lit("0." + "0" * decimals)
    fraction = call_function("format_number", magnitude % 1, pattern)
    int_part = floor(magnitude) + substring(fraction, 1, 1).cast("long")
    digits = when(
        magnitude < 2.0**63,
        concat(int_part.cast("string"), substring(fraction, 2, decimals + 1)),
    ).when(
        magnitude < float("inf"),
        concat(_large_double_digits(magnitude), lit("." + "0" * decimals)),
    )
    signed = concat(
        when(number.cast("string").startswith("-"), "-").otherwise(""), digits
    )
    return lpad(signed, greatest(length(signed), lit(width)), " ")


def _large_double_digits(magnitude: Column) -> Column:
    """Return the decimal digits of a double >= 2**63 by expressing it as a 64-bit integer times a power of 512.

    The product is computed in nine-digit groups. Because 512 divides a billion, carries never cascade.
    """
    exponent = ceil((log2(magnitude) - 62) / 9).cast("int")
    mantissa = (magnitude / F.pow(lit(512), exponent)).cast("long")

    def shift_right(value: Column, num_groups: int = 1) -> Column:
        return call_function("div", value, lit(BILLION**num_groups))

    def multiply_by_512(groups: Column, _: Column) -> Column:
        lower_groups = F.slice(
            array_prepend(groups, lit(0).cast("long")), 1, DOUBLE_GROUPS
        )
        return zip_with(
            groups,
            lower_groups,
            lambda group, lower: group * 512 % BILLION + shift_right(lower * 512),
        )

    groups = concat(
        array(*[shift_right(mantissa, n) % BILLION for n in range(3)]),
        lit([0] * (DOUBLE_GROUPS - 3)),
    )
    groups = aggregate(sequence(lit(1), exponent), groups, multiply_by_512)
    padded = transform(
        reverse(groups), lambda group: lpad(group.cast("string"), 9, "0")
    )
    return ltrim(array_join(padded, ""), lit("0"))
