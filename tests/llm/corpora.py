"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom.session import create_small_dataframe
from tests.support import run_sql

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yi zo äl én".split()

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "key",
    "tie",
    "part",
    "first",
    "node",
    "group",
    "digest",
    "anchor",
    "start",
    "bytes",
    "base",
    "text_hash",
    "words",
    "lines",
    "seed",
    "label",
    "draw",
    "bin",
    "load",
    "rest",
    "tokens",
    "present",
    "a.b",
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate `num_words` synthetic words. The output is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def with_words_replaced(text: str, positions: Iterable[int], tag: object = "") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"changed{tag}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\xa0",
    "\0",
    "İ ẞ 😀 漢字 ",
    "x" * 70_000,
    generate_text("long", 60_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def read_sample_documents(sample_dir: str) -> list[tuple[int, str]]:
    return run_sql("SELECT doc_id, text FROM documents", sample_dir)
