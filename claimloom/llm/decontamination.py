"""Detect benchmark passages in training documents using spaced seeds, which tolerate word substitutions.

A mask such as 1011000111 hashes the words at its 1 positions and ignores the rest (Ma, Tromp and Li, 2002).
Documents and benchmark items are joined on these hashes, and the words around each hit are compared. A Bloom
filter of the benchmark's hashes removes nearly all of the corpus before the join.

A boilerplate phrase shared by many items would cause a many-to-many join with every document that contains it.
Such common seeds are extended to full masks, which cover all the words required for an overlap, so each hit joins
to at most one item per mask.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_add,
    when,
    xxhash64,
    zip_with,
)

from claimloom.functions import let
from claimloom.llm.findings import TEXT_KEY, struct_excluding, text_key, join_findings
from claimloom.llm.ragged import iter_slices, window_hashes
from claimloom.llm.scratch import ScratchDir, materialize
from claimloom.llm.words import TokenizedTexts
from claimloom.operators.joins import lookup

BLOOM_PROBES = 4
BLOOM_BITS_PER_SEED = 64
BLOOM_MAX_BITS = 1 << 29

FULL_MASKS = "array<array<struct<at: int, span: int, places: array<int>>>>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced seed matching.

    An overlap is a run of `window` words shared by a document and an item, with at most `substitutions` mismatches.
    Case, punctuation and whitespace are ignored. Items shorter than the window must match exactly and in full, and
    items shorter than every mask are too short to distinguish from chance matches. Masks that could miss an overlap
    raise a ValueError. A seed is common if it occurs at least `common_from` times in the benchmark; this threshold
    affects only performance.
    """

    masks: tuple[str, ...] = ("1111101", "1011000111")
    window: int = 13
    substitutions: int = 2
    common_from: int = 128

    def __post_init__(self):
        if not all(
            mask[:1] == mask[-1:] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("a mask must start and end with 1, and fit the window")
        alignments = [
            {start + offset for offset in offsets}
            for offsets in self.ones
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(alignment.isdisjoint(substituted) for alignment in alignments):
                raise ValueError(
                    f"these masks miss a window whose words {substituted} were replaced"
                )

    @property
    def ones(self) -> list[list[int]]:
        """The offsets of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a hit within its window."""
        return self.window - min(map(len, self.masks))

    def full_masks(self, offsets: list[int]) -> Iterator[dict]:
        """Yield every possible alignment of an overlap around a seed hit.

        Each has a start (`at`), a length (`span`) and the non-seed positions that must also match (`places`).
        """
        for span in range(offsets[-1] + 1, self.window + 1):
            for start in range(self.lead + offsets[-1] + 1 - span, self.lead + 1):
                unchecked = [
                    pos
                    for pos in range(start, start + span)
                    if pos - self.lead not in offsets
                ]
                min_matches = (
                    max(len(unchecked) - self.substitutions, 0)
                    if span == self.window
                    else len(unchecked)
                )
                yield from (
                    {"at": start, "span": span, "places": positions}
                    for positions in combinations(unchecked, min_matches)
                )


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the overlapping word range (`first_word` to `end_word`) per text (`doc_id`, `text_hash`) and `item_id`.

    `benchmark` must have `item_id` and `text` columns. Null texts never match. A window that matches several items
    is attributed to the smallest id (nulls first), which avoids many-to-many output for widely shared passages.
    """
    with ScratchDir(docs_df.sparkSession, "decontamination") as scratch:
        item_seeds_df = _extract_seeds(
            benchmark.select(col("item_id").cast("long"), col("text").alias("text")),
            seeds,
        )
        item_seeds_df = scratch.table(
            item_seeds_df.withColumn("span", least("words", lit(seeds.window)))
        )
        common_df = (
            item_seeds_df.groupBy("seed")
            .agg((count("*") >= seeds.common_from).alias("common"))
            .where("common")
        )
        common_df = scratch.table(common_df)
        index_df = scratch.table(
            _index(_extend_common_seeds(item_seeds_df, common_df, seeds, col("span")))
        )

        hits_df = _extract_seeds(
            docs_df.select(*text_key(), col("text").alias("text")),
            seeds,
            _build_bloom_filter(item_seeds_df),
        )
        candidates_df = _extend_common_seeds(hits_df, common_df, seeds).join(
            index_df, "seed"
        )
        overlaps_df = (
            candidates_df.withColumn("at", explode(_matching_windows(seeds)))
            .groupBy(
                *TEXT_KEY,
                (col("position") - seeds.lead + col("at")).alias("start"),
                "span",
            )
            .agg(F.min(struct("item_id"))["item_id"].alias("item_id"))
            .groupBy(*TEXT_KEY, "item_id")
            .agg(
                F.min("start").alias("first_word"),
                F.max(col("start") + col("span")).alias("end_word"),
            )
        )
        return materialize(overlaps_df, "overlaps")


def mark_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add the number of overlapping benchmark items (`n_items`) and a `contaminated` flag to each document.

    Each row is evaluated on its own text, even if its id is duplicated or null.
    """
    counts_df = (
        find_benchmark_overlaps(docs_df, benchmark, seeds)
        .groupBy(*TEXT_KEY)
        .agg(count("*").alias("n_items"))
    )
    flagged_df = join_findings(docs_df, counts_df).withColumn(
        "contaminated", col("n_items").isNotNull()
    )
    return flagged_df.withColumn("n_items", coalesce("n_items", lit(0)))


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows whose text overlaps any benchmark item."""
    contaminated_df = (
        find_benchmark_overlaps(docs_df, benchmark, seeds).select(*TEXT_KEY).distinct()
    )
    keyed_df = docs_df.select(struct_excluding(docs_df), *text_key())
    return lookup(
        keyed_df, contaminated_df, TEXT_KEY, "left_anti", null_is_key=True
    ).select("row.*")


def _extract_seeds(
    texts_df: DataFrame, seeds: SpacedSeeds, bloom: np.ndarray | None = None
) -> DataFrame:
    """Return a row per `mask` and `position` with its `seed`, context word hashes (`around`) and word count (`words`).

    Columns other than `text` are passed through. In `around`, positions outside the text are padded with 0.
    """
    context_offsets = np.arange(-seeds.lead, seeds.window)

    def apply_masks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = TokenizedTexts.of(batch["text"]).folded()
        hashes, text_starts = tokens.spaced_hashes(seeds.window)
        for mask_index, mask_offsets in enumerate(seeds.ones):
            seed_hashes = window_hashes(hashes, mask_offsets)
            positions = np.flatnonzero(
                (hashes[: len(seed_hashes)] != 0) & (hashes[mask_offsets[-1] :] != 0)
            )
            positions = (
                positions
                if bloom is None
                else _probe_bloom_filter(bloom, seed_hashes, positions)
            )
            row_indices = np.searchsorted(text_starts, positions, "right") - 1
            list_offsets = np.arange(len(positions) + 1, dtype=np.int32) * len(
                context_offsets
            )
            columns = {
                "mask": np.full(len(positions), mask_index, np.int32),
                "seed": seed_hashes[positions].view(np.int64),
                "position": (positions - text_starts[row_indices]).astype(np.int32),
                "around": pa.ListArray.from_arrays(
                    list_offsets,
                    hashes[positions[:, None] + context_offsets].ravel().view(np.int64),
                ),
                "words": tokens.counts[row_indices].astype(np.int32),
            }
            passthrough = batch.drop_columns("text").take(row_indices)
            yield pa.record_batch(
                [*passthrough.columns, *columns.values()],
                [*passthrough.column_names, *columns],
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield from apply_masks(batch[row_slice])

    passthrough_ddl = texts_df.drop("text").schema.toDDL()
    return texts_df.mapInArrow(
        process_partition,
        f"{passthrough_ddl}, mask int, seed long, position int, around array<long>, words int",
    )


def _extend_common_seeds(
    df: DataFrame, common_df: DataFrame, seeds: SpacedSeeds, span: Column | None = None
) -> DataFrame:
    """Explode each row with a common seed into one row per full mask that fits its text and `span`.

    The full mask's hash replaces `seed`. Other rows keep their original seed.
    """
    context = col("around")

    def is_applicable(full_mask: Column) -> Column:
        in_bounds = (context[full_mask["at"]] != 0) & (
            context[full_mask["at"] + full_mask["span"] - 1] != 0
        )
        return in_bounds if span is None else in_bounds & (full_mask["span"] == span)

    def hash_full_mask(full_mask: Column) -> Column:
        return xxhash64(
            "seed",
            "mask",
            full_mask,
            transform(full_mask["places"], lambda pos: context[pos]),
        )

    full_masks = from_json(
        lit(json.dumps([list(seeds.full_masks(offsets)) for offsets in seeds.ones])),
        FULL_MASKS,
    )
    extended_seeds = when(
        col("common"),
        transform(F.filter(full_masks[col("mask")], is_applicable), hash_full_mask),
    )
    return lookup(df, common_df, ["seed"]).withColumn(
        "seed", explode(extended_seeds.otherwise(array("seed")))
    )


def _index(items: DataFrame) -> DataFrame:
    """Index the items' context word hashes (`in_item`) by `seed`.

    A full mask match already proves an overlap, so only the first item is kept for each extended seed.
    """
    first_item = F.min(struct("item_id", col("around").alias("in_item"), "span")).alias(
        "first"
    )
    return (
        items.groupBy("seed", when(isnull("common"), col("around")))
        .agg(first_item)
        .select("seed", "first.*")
    )


def _matching_windows(seeds: SpacedSeeds) -> Column:
    """Return the start offsets of the matching windows within a hit's context."""
    span = col("span")
    max_mismatches = when(span == seeds.window, seeds.substitutions).otherwise(0)

    def mismatch_cost(doc_word: Column, item_word: Column) -> Column:
        return when((doc_word == 0) | (item_word == 0), seeds.window).otherwise(
            (doc_word != item_word).cast("int")
        )

    def find_matching_starts(costs: Column) -> Column:
        starts = sequence(lit(0), size(costs) - span)
        return F.filter(
            starts,
            lambda at: aggregate(F.slice(costs, at + 1, span), lit(0), try_add)
            <= max_mismatches,
        )

    return let(zip_with("around", "in_item", mismatch_cost), find_matching_starts)


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the items' seeds as a byte array. Hitting the size cap only adds false positives."""
    num_bits = min(
        1 << (max(items.count(), 1) * BLOOM_BITS_PER_SEED).bit_length(), BLOOM_MAX_BITS
    )
    low = col("seed").bitwiseAND(0xFFFFFFFF)
    high = shiftrightunsigned("seed", 32)
    bit_indices = array(
        *[
            (low + probe * high).bitwiseAND(num_bits - 1)
            for probe in range(BLOOM_PROBES)
        ]
    )
    bitset_words = items.select(explode(bit_indices).alias("bit")).groupBy(
        shiftright("bit", 6).alias("cell")
    )
    bitset_words = bitset_words.agg(
        bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits")
    ).toArrow()
    bloom = np.zeros(num_bits // 64, "<i8")
    bloom[bitset_words["cell"].to_numpy()] = bitset_words["bits"].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(
    bloom: np.ndarray, seed_hashes: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """Return the indices in `at` whose seed hash may be in the Bloom filter."""
    for probe in range(BLOOM_PROBES):
        candidates = seed_hashes[at]
        bit_indices = (
            (candidates + probe * (candidates >> 32)) & (8 * len(bloom) - 1)
        ).view(np.int64)
        at = at[
            (bloom[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)) & 1 == 1
        ]
    return at
