"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

A corpus is too large for a single index. As in prefix-free parsing, texts are split into content-defined phrases
and only the dictionary of distinct phrases is indexed. Identical windows always fall in phrases with the same
anchor, so the dictionary is partitioned by anchor and each partition is indexed independently without missing matches.

A phrase that occurs more than once is a duplicate in full, and a phrase with a unique anchor cannot match anything.
An anchor group too large for one index is split again with longer anchors, up to the full window size.
Phrases are identified by their anchor and a 64-bit digest; the indexes compare the actual bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from claimloom.functions import named
from claimloom.llm.findings import TEXT_KEY, struct_excluding, text_key, join_findings
from claimloom.llm.phrases import split_phrases
from claimloom.llm.ragged import iter_rows
from claimloom.llm.run_index import MAX_SYMBOLS, RunIndex
from claimloom.llm.scratch import ScratchDir, materialize
from claimloom.operators.joins import lookup

MIN_BYTES = 200
INDEX_BYTES = 128 << 10

# A passage is a slice of a text starting at byte offset `base`.
PASSAGE_KEY = [*TEXT_KEY, "base"]
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def mark_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Add a `repeats` column with the sorted, maximal [`start`, `end`) spans of repeated UTF-8 bytes.

    A byte is repeated if it is part of a substring of `min_bytes` bytes that also occurs elsewhere, including in the
    same text or overlapping itself. Every occurrence is marked. Duplicate rows count as repeats of each other, and a
    null ID is treated like any other ID. `index_bytes` controls the index size and does not affect the result.
    """
    if not 0 < min_bytes <= MAX_SYMBOLS // 8 or not 0 < index_bytes <= MAX_SYMBOLS // 4:
        raise ValueError(
            f"min_bytes may be from 1 to {MAX_SYMBOLS // 8}, and index_bytes up to twice that"
        )
    passages = docs.select(
        *text_key(), lit(0).alias("base"), col("text").cast("binary").alias("bytes")
    )
    with ScratchDir(docs.sparkSession, "repeats") as scratch:
        spans = reduce(
            DataFrame.union,
            _find_repeated_spans(passages, min_bytes, index_bytes, scratch),
        )
        spans = spans.groupBy(*TEXT_KEY).agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        bounds = spans.withColumns(
            {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
        )
        repeats = materialize(
            bounds.select(
                *TEXT_KEY, _merge_spans(col("starts"), col("ends")).alias("repeats")
            ),
            "repeats",
        )
    return join_findings(docs, repeats).withColumn(
        "repeats", coalesce("repeats", array().cast(SPANS_SCHEMA))
    )


def remaining_bytes(text: Column, repeats: Column) -> Column:
    """Return the bytes of `text` outside the repeated spans. The result may contain partial UTF-8 characters."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(pieces) for pieces in _remaining_pieces(texts, repeats)],
            pa.binary(),
        )

    return remove_spans(text.cast("binary"), repeats)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Remove repeated spans from `text`, along with any character split by a span boundary.

    Documents left blank by the removal are dropped. Documents without repeats are unchanged, even if `text` is null.
    """

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        pieces = _remaining_pieces(texts, repeats)
        return pa.array(
            [
                "".join(piece.decode(errors="ignore") for piece in text)
                for text in pieces
            ],
            pa.string(),
        )

    marked = mark_repeats(
        docs.select("doc_id", "text", struct_excluding(docs, "text")),
        min_bytes,
        index_bytes,
    )
    has_no_repeats = size("repeats") == 0
    # Mark the UDF nondeterministic so the optimizer does not duplicate it into the filter below.
    marked = marked.withColumn(
        "rest", remove_spans.asNondeterministic()(col("text").cast("binary"), "repeats")
    )
    retained = marked.where(has_no_repeats | col("rest").rlike(r"\S"))
    text = when(has_no_repeats, col("text")).otherwise(col("rest")).alias("text")
    return retained.select("row.*", text).select(*map(named, docs.columns))


def _remaining_pieces(texts: pa.Array, repeats: pa.Array) -> Iterator[list[bytes]]:
    for text, spans in zip(texts, repeats.to_pylist()):
        content = text.as_py() or b""
        bounds = [
            0,
            *(bound for span in spans for bound in (span["start"], span["end"])),
            len(content),
        ]
        yield [content[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _find_repeated_spans(
    passages: DataFrame, window: int, index_bytes: int, scratch: ScratchDir
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans whose union covers exactly the repeated windows."""
    slack = window // 2
    while True:
        phrases = scratch.table(
            split_phrases(passages, window, anchor_bytes=window - slack)
        )
        shared_anchors = (
            phrases.groupBy("anchor").count().where("count > 1").select("anchor")
        )
        phrases = scratch.table(
            lookup(phrases, shared_anchors, ["anchor"], "left_semi")
        )
        first_occurrence = F.min(struct(*PASSAGE_KEY, "start", "length")).alias("first")
        dictionary = scratch.table(
            phrases.groupBy("anchor", "digest").agg(
                count("*").alias("uses"), first_occurrence
            )
        )

        duplicate_keys = dictionary.where("uses > 1").select("anchor", "digest")
        duplicate_phrases = lookup(
            phrases, duplicate_keys, ["anchor", "digest"], "left_semi"
        )
        yield duplicate_phrases.selectExpr(
            *TEXT_KEY, "base + start AS start", "base + start + length AS end"
        )

        is_oversized = ((F.sum("first.length") > index_bytes) & lit(slack > 0)).alias(
            "crowded"
        )
        anchor_groups = (
            dictionary.groupBy("anchor")
            .agg(count("*").alias("members"), is_oversized)
            .where("members > 1")
        )
        candidates = lookup(
            dictionary.select("anchor", "first.*"), anchor_groups, ["anchor"], "inner"
        )
        candidates = scratch.table(_phrases_to_passages(candidates, passages))
        yield scratch.table(
            _find_long_matches(candidates.where("NOT crowded"), window, index_bytes)
        )

        passages = candidates.where("crowded").select(*PASSAGE_KEY, "bytes")
        slack = slack // 4
        if passages.isEmpty():
            return


def _phrases_to_passages(phrases: DataFrame, passages: DataFrame) -> DataFrame:
    """Extract each phrase as a passage, keeping its `anchor` and `crowded` (oversized anchor group) columns."""
    locations = phrases.groupBy(*PASSAGE_KEY).agg(
        collect_list(struct("anchor", "crowded", "start", "length")).alias("at")
    )

    def extract_passage(phrase: Column) -> Column:
        content = substring("bytes", phrase["start"] + 1, phrase["length"]).alias(
            "bytes"
        )
        base = (col("base") + phrase["start"]).alias("base")
        return struct(
            base,
            content,
            phrase["anchor"].alias("anchor"),
            phrase["crowded"].alias("crowded"),
        )

    joined = lookup(passages, locations, PASSAGE_KEY, "inner", null_is_key=True)
    return joined.select(*TEXT_KEY, inline(transform("at", extract_passage)))


def _find_long_matches(phrases: DataFrame, window: int, index_bytes: int) -> DataFrame:
    """Index blocks of complete anchor groups and return the spans covered by matches of at least `window` bytes."""

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        block, block_bytes = [], 0
        for _, anchor_group in groupby(
            iter_rows(batches), key=lambda phrase: phrase[0]
        ):
            for phrase in anchor_group:
                block.append(phrase)
                block_bytes += len(phrase[-1])
            if block_bytes >= index_bytes:
                yield block
                block, block_bytes = [], 0
        if block:
            yield block

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            _, doc_ids, text_hashes, bases, strings = zip(*block)
            phrase_indices, starts, ends = RunIndex(strings).long_matches(window)
            key_arrays = [
                pa.array(column, pa.int64()).take(phrase_indices)
                for column in (doc_ids, text_hashes)
            ]
            bounds = [
                pa.array(np.array(bases)[phrase_indices] + offsets, pa.int32())
                for offsets in (starts, ends)
            ]
            yield pa.record_batch([*key_arrays, *bounds], [*TEXT_KEY, "start", "end"])

    # Deduplicate, since duplicate input rows produce extra copies of their phrases.
    partitioned = (
        phrases.select("anchor", *PASSAGE_KEY, "bytes")
        .repartition("anchor")
        .distinct()
        .sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(
        find_matches, "doc_id long, text_hash long, start int, end int"
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans. With both arrays sorted, a start past the previous end marks a gap."""
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
