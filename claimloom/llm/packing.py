"""Packing tokenized documents into training sequences by hierarchical best fit.

The task that tokenizes a block of documents also packs it, best fit by decreasing length, and seals the bins
that are nearly full. The others become the items of the next round, in fewer groups, and so on up a tree.
Those rounds move only a number and a size per bin, and the tokens of sealed bins are never shuffled.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from claimloom.llm.ragged import (
    flatten_bytes,
    counts_to_offsets,
    local_indices,
    iter_slices,
)
from claimloom.llm.scratch import ScratchDir, materialize
from claimloom.llm.tokenizing import TOKEN_DTYPE, Encoder, load_encoder
from claimloom.operators.joins import lookup

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids"]
BINNED_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, bin long, offset long, load long"
BINS_PER_TASK = 1 << 36
ENCODE_BATCH_BYTES = 4 << 20
PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingConfig:
    """Sequences hold `capacity` tokens, and `end_id` closes each document.

    A bin filled to the share `sealed_from` is final. A task packs `block_tokens` at a time, and later rounds
    pack groups of about `group_bins`.
    """

    capacity: int = 2048
    end_id: int = 0
    sealed_from: float = 0.995
    block_tokens: int = 16_000_000
    group_bins: int = 200_000

    def __post_init__(self):
        if min(self.capacity, self.block_tokens, self.group_bins) < 1:
            raise ValueError("sizes must be positive")

    @property
    def sealed_load(self) -> int:
        """The fewest tokens in a sealed bin."""
        return math.ceil(self.sealed_from * self.capacity)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Per piece: `doc_id`, `piece`, `start`, `length`, `ids` (32 bits each), `sequence_id` and `offset`.

    Only a document longer than a sequence is cut: into full pieces, after a first one that takes the remainder.
    A null or empty text is its end id alone. Every row is packed, also a repeated one or one without an id.
    Which pieces share a sequence depends on how the input is partitioned.
    """
    pieces = materialize(
        _pack_blocks(docs, load_encoder(tokenizer_path), packing), "pieces"
    )
    is_sealed = col("load") >= packing.sealed_load
    with ScratchDir(docs.sparkSession, "packing") as scratch:
        underfull = pieces.where(~is_sealed & (col("offset") == 0)).select(
            "bin", "load"
        )
        moves = materialize(_merge_bins(underfull, packing, scratch), "moves")
    moved = lookup(pieces.where(~is_sealed), moves, ["bin"]).select(
        *PIECE_COLUMNS,
        coalesce("into", "bin"),
        col("offset") + coalesce("shift", lit(0)),
    )
    return (
        pieces.where(is_sealed)
        .select(*PIECE_COLUMNS, col("bin").alias("sequence_id"), "offset")
        .union(moved)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its `input_ids`, and the `doc_ids` and `lengths` of its pieces in order."""

    @arrow_udf("array<int>")
    def token_ids(parts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(parts.flatten())
        ends = (
            offsets[counts_to_offsets(parts.value_lengths().to_numpy())]
            // TOKEN_DTYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            ends.astype(np.int32), data.view(TOKEN_DTYPE).astype(np.int32)
        )

    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids(col("parts.ids")).alias("input_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each item, largest first, where it leaves the least room.

    Returns per item its bin (named by the item that opened it), its offset there and the bin's final load.
    """
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    bins_with_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        place = bisect_left(rooms, size)
        if place == len(rooms):
            room, chosen = capacity, item
        else:
            room = rooms[place]
            chosen = bins_with_room[room].pop()
            if not bins_with_room[room]:
                del rooms[place]
        bins[item], offsets[item] = chosen, capacity - room
        if not bins_with_room.setdefault(room - size, []):
            insort(rooms, room - size)
        bins_with_room[room - size].append(chosen)
    return bins, offsets, np.bincount(bins, sizes).astype(np.int64)[bins]


def _pack_blocks(
    docs: DataFrame, encoder: Encoder, packing: PackingConfig
) -> DataFrame:
    """The pieces with their first `bin`, their `offset` in it and its `load`."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, tokens = [], 0
        for batch in batches:
            for part in iter_slices(batch["text"], ENCODE_BATCH_BYTES):
                ids, offsets = encoder.encode(batch["text"][part])
                held.append(
                    _split_documents(batch["doc_id"][part], ids, offsets, packing)
                )
                tokens += len(ids) + len(offsets)
                if tokens >= packing.block_tokens:
                    yield pa.Table.from_batches(held)
                    held, tokens = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_bin = TaskContext.get().partitionId() * BINS_PER_TASK
        for block in blocks(batches):
            bins, offsets, loads = best_fit_decreasing(
                block["length"].to_numpy(), packing.capacity
            )
            binned = pa.table(
                [*block.columns, first_bin + bins, offsets, loads],
                [*PIECE_COLUMNS, "bin", "offset", "load"],
            )
            yield from binned.to_batches(PIECES_PER_BATCH)
            first_bin += len(block)
        # The worker lives on for other jobs, and Arrow would keep a block's worth of memory all that time.
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8("text").alias("text"),
    )
    return texts.mapInArrow(pack, BINNED_PIECE_SCHEMA)


def _split_documents(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, packing: PackingConfig
) -> pa.RecordBatch:
    """Close each document with the end id, and cut it from its end into pieces that fit a sequence."""
    ids = np.insert(ids, offsets[1:], packing.end_id)
    totals = np.diff(offsets) + 1
    counts = -(-totals // packing.capacity)
    owners = np.repeat(np.arange(len(counts)), counts)
    numbers = local_indices(counts_to_offsets(counts))
    ends = totals[owners] - (counts[owners] - 1 - numbers) * packing.capacity
    starts = np.maximum(ends - packing.capacity, 0)
    edges = (counts_to_offsets(ends - starts) * TOKEN_DTYPE.itemsize).astype(np.int32)
    stored = pa.Array.from_buffers(
        pa.binary(), len(owners), [None, pa.py_buffer(edges), pa.py_buffer(ids)]
    )
    return pa.record_batch(
        [doc_ids.take(owners), numbers.astype(np.int32), starts, ends - starts, stored],
        PIECE_COLUMNS,
    )


def _merge_bins(
    bins: DataFrame, packing: PackingConfig, scratch: ScratchDir
) -> DataFrame:
    """For each `bin` that joins another, the one it ends up `into` and the `shift` of its offsets.

    Rounds end when all open bins have met in one group, or when a round has merged none.
    """
    moves = bins.limit(0).selectExpr("bin", "bin AS into", "0L AS shift")
    for level in count():
        open_bins, smallest = bins.agg(F.count("*"), F.min("load")).first()
        if open_bins < 2 or 2 * smallest > packing.capacity:
            break
        groups = math.ceil(open_bins / packing.group_bins)
        with_room = bins.where(col("load") + smallest <= packing.capacity)
        merged = scratch.table(_merge_round(with_room, groups, level, packing.capacity))
        moved = merged.where("bin <> into").drop("load")
        onward = lookup(moves, moved.toDF("into", "further", "more"), ["into"])
        onward = onward.selectExpr(
            "bin",
            "coalesce(further, into) AS into",
            "shift + coalesce(more, 0) AS shift",
        )
        moves = scratch.table(onward.union(moved))
        if groups == 1 or moved.isEmpty():
            break
        bins = merged.where(
            (col("bin") == col("into")) & (col("load") < packing.sealed_load)
        )
    return moves


def _merge_round(bins: DataFrame, groups: int, level: int, capacity: int) -> DataFrame:
    """Best fit within each group of bins. The bin that opens a merged one gives it its number."""

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by("bin")
        names = group["bin"].to_numpy()
        into, shifts, loads = best_fit_decreasing(group["load"].to_numpy(), capacity)
        return pa.table(
            {"bin": names, "into": names[into], "shift": shifts, "load": loads}
        )

    grouped = bins.select(
        "bin", "load", pmod(xxhash64("bin", lit(level)), lit(groups)).alias("group")
    )
    return grouped.groupBy("group").applyInArrow(
        merge, "bin long, into long, shift long, load long"
    )
