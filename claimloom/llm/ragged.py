"""Task-local utilities for ragged arrays: variable-length lists stored as a flat array plus start offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the last axis. Empty lists sum to 0."""
    totals = np.zeros(
        (*values.shape[:-1], len(offsets) - 1), np.result_type(values, np.float32)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[..., non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=-1, dtype=totals.dtype
    )
    return totals


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    values = np.sort(values)
    return values[run_starts(values)]


def window_hashes(hashes: np.ndarray, positions: Iterable[int]) -> np.ndarray:
    """Return one hash per complete sliding window, combining the elements at the given relative positions."""
    positions = list(positions)
    combined = np.zeros(max(len(hashes) - max(positions), 0), np.uint64)
    for pos in positions:
        combined += hashes[pos : pos + len(combined)]
        combined *= HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each about `target_bytes` in size, to limit a task's memory use."""
    starts = counts_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*run_starts(starts // target_bytes).tolist(), len(texts)]
        )
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of a partition's record batches as a tuple."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])
