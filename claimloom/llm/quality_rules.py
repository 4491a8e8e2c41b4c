"""Quality filtering on text statistics, using two fixed rules and a decision list learned from labels.

All statistics and rules are row-level Spark expressions, so evaluating a corpus takes one scan and no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_add,
    try_divide,
    when,
    xxhash64,
)

from claimloom.functions import let
from claimloom.llm.decision_lists import (
    CoveringConfig,
    DecisionList,
    learn_decision_list,
)
from claimloom.llm.findings import struct_excluding

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Features available to rules in addition to the word count, as (numerator, denominator) columns.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "line_length": ("n_words", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add count and `RATIOS` columns computed over the full text. All are 0 for null or blank text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Blank lines are ignored;
    `n_dup_lines` counts lines that duplicate an earlier one. `n_stutters` counts words equal to the previous
    word, and `n_repeat_words` counts words covered by an 8-gram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    words = array_remove(split(text, r"\s+"), "")
    lines = F.filter(split(text, "\n"), lambda x: x.rlike(r"\S"))
    counts = _count_columns(col("words"), col("lines"), col("characters"))
    ratios = {
        name: coalesce(try_divide(*operands), lit(0.0))
        for name, operands in RATIOS.items()
    }
    return (
        docs.select(
            struct_excluding(docs, *counts, *ratios),
            words.alias("words"),
            lines.alias("lines"),
        )
        .withColumn("characters", array_join("words", ""))
        # Emit the counts from a generator so they are evaluated once, however many filters reference them.
        .select(
            "row",
            inline(
                array(
                    struct(
                        *[
                            count.cast("long").alias(name)
                            for name, count in counts.items()
                        ]
                    )
                )
            ),
        )
        .select("row.*", *counts)
        .withColumns(ratios)
    )


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    config: CoveringConfig = CoveringConfig(),
) -> DecisionList:
    """Learn rules that reject label 0 from all rows of `statistics` whose `doc_id` has a label."""
    targets = labels.select(
        "doc_id", (col(label).cast("int") == 0).alias("bad")
    ).distinct()
    examples = statistics.select("doc_id", "n_words", *RATIOS).join(targets, "doc_id")
    return learn_decision_list(examples, ["n_words", *RATIOS], col("bad"), config)


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `base_failed` (too short or repetitive), `rejected_by` (the matching learned rule) and `kept` columns.

    Each row is evaluated independently, regardless of its id.
    """
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    evaluated = statistics.withColumns(
        {"base_failed": base_failed, "rejected_by": rules.rejected_by()}
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def _count_columns(
    words: Column, lines: Column, characters: Column
) -> dict[str, Column]:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(characters, f"[^{char_class}]+", ""))

    return {
        "n_words": size(words),
        "word_chars": length(characters),
        "n_symbols": count_chars(SYMBOLS),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("0-9"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_distinct_words": size(array_distinct(words)),
        "n_stutters": size(
            F.filter(words, lambda word, pos: word == get(words, pos - 1))
        ),
        "n_repeat_words": _count_repeated_window_words(words),
    }


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Most texts take the fast path: if all n-gram hashes are distinct, nothing repeats. Otherwise the n-grams
    are sorted to find exact duplicates.
    """
    start_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))

    def ngram_at(pos: Column) -> Column:
        return F.slice(words, pos + 1, REPEAT_WINDOW)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, idx - 1)["words"],
                get(sorted_ngrams, idx + 1)["words"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda pos, idx: least(get(starts, idx + 1) - pos, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), try_add)

    hashes = transform(start_words, lambda _, pos: xxhash64(ngram_at(pos)))
    ngrams = transform(
        start_words,
        lambda _, pos: struct(
            array_join(ngram_at(pos), " ").alias("words"), pos.alias("at")
        ),
    )
    exact_count = let(let(sort_array(ngrams), find_repeat_starts), count_covered_words)
    return when(size(array_distinct(hashes)) == size(start_words), 0).otherwise(
        exact_count
    )
