"""Predefined text queries over the `documents` and `customer` tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    count,
    get,
    inline,
    length,
    lit,
    posexplode,
    reverse,
    struct,
)

from claimloom.functions import text
from claimloom.functions.strings import null_if_empty
from claimloom.sources.datasets import read_table


def _select_document_columns(
    spark: SparkSession, data_dir: str, *columns: Column, **named_columns: Column
) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id",
        *columns,
        *[column.alias(name) for name, column in named_columns.items()]
    )


def palindrome_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse each document, check whether it is a palindrome and list its palindromic words."""
    return _select_document_columns(
        spark,
        data_dir,
        reversed_text=reverse("text"),
        is_palindrome=reverse("text") == col("text"),
        palindromes=array_join(text.palindromes("text"), " "),
    )


def letter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vowels and other characters in each document, and list its distinct vowels."""
    vowel_count = text.count_vowels("text")
    return _select_document_columns(
        spark,
        data_dir,
        vowels=vowel_count,
        other_chars=length("text") - vowel_count,
        distinct_vowels=text.distinct_vowels("text"),
    )


def character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's count and first position per document. Counts are aggregated before any shuffle."""
    characters = _select_document_columns(
        spark, data_dir, posexplode(text.characters("text")).alias("pos", "ch")
    )
    return characters.groupBy("doc_id", "ch").agg(
        count("*").alias("occurrences"), F.min("pos").alias("first_pos")
    )


def count_occurrences(
    spark: SparkSession, data_dir: str, substrings: Sequence[str] = ("a", "ee", ". ")
) -> DataFrame:
    """Count the occurrences of each literal substring in each document."""
    counts = [
        struct(
            lit(substring).alias("needle"),
            text.count_literal("text", substring).alias("occurrences"),
        )
        for substring in substrings
    ]
    return _select_document_columns(spark, data_dir, inline(array(*counts)))


def first_unique_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-repeating character in each document and its position."""
    unique_chars = _select_document_columns(
        spark, data_dir, col("text"), ch=text.first_unique_character("text")
    )
    return unique_chars.select(
        "doc_id", "ch", (F.position("ch", "text") - 1).alias("char_pos")
    )


def title_case_acronym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document to title case and build its acronym."""
    return _select_document_columns(
        spark,
        data_dir,
        title_text=text.title_case("text"),
        acronym=text.acronym("text"),
    )


def dedupe_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each document's sentences and, separately, its words."""
    return _select_document_columns(
        spark,
        data_dir,
        distinct_sentences=text.distinct_pieces("text"),
        distinct_words=text.distinct_words("text"),
    )


def split_and_splice(
    spark: SparkSession, data_dir: str, separator: str = "o", position: int = 6
) -> DataFrame:
    """Split each document on a literal, slice it at `position`, and replace the character there with its index."""
    parts = text.split_at("text", separator)
    return _select_document_columns(
        spark,
        data_dir,
        pieces=array_size(parts),
        second_piece=get(parts, 1),
        head_text=F.substring("text", 1, position),
        last_char=null_if_empty(F.substring("text", -1, 1)),
        spliced=text.replace_at("text", position, str(position)),
    )


def format_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render label templates for each customer and format the balance to a fixed width."""
    return read_table(spark, data_dir, "customer").select(
        "c_custkey",
        text.fill_template("{1} {0} {2}", "c_name", "c_mktsegment", "c_custkey").alias(
            "positional_text"
        ),
        text.fill_template("{a} {a} {c}", a="c_name", c="c_mktsegment").alias(
            "named_text"
        ),
        text.fixed_decimals("c_acctbal", width=10).alias("amount_text"),
    )
