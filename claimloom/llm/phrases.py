"""Content-defined chunking of texts into overlapping phrases, so that identical windows share a shuffle key.

The anchor (minimizer) of a byte window is the smallest hash among its fixed-length substrings, so identical
windows have the same anchor regardless of position. A phrase is a run of consecutive windows with the same
anchor, and each window belongs to exactly one phrase.

A run can contain duplicate windows only if its anchor recurs: one occurrence leaves the sliding window and
an equal hash replaces it. Runs are split at the first recurrence, so a phrase with a unique anchor cannot
contain a duplicated window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from claimloom.llm.ragged import (
    distinct,
    flatten_bytes,
    counts_to_offsets,
    local_indices,
    run_starts,
    iter_slices,
)

WINDOWS_PER_BATCH = 1 << 15
RANDOM_ODD_VALUES = np.random.default_rng(0).integers(
    0, 2**64, 256, np.uint64
) | np.uint64(1)


def split_phrases(
    passages: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Split `bytes` into one row per phrase, with the other input columns plus `anchor`, `digest`, `start` and `length`."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["bytes"]):
                text_idx, columns = _compute_phrases(
                    *flatten_bytes(batch["bytes"][chunk]), window_bytes, anchor_bytes
                )
                passthrough = batch.drop_columns("bytes")[chunk].take(text_idx)
                yield pa.record_batch(
                    [*passthrough.columns, *columns.values()],
                    [*passthrough.column_names, *columns],
                )

    passthrough_schema = passages.drop("bytes").schema.toDDL()
    return passages.mapInArrow(
        split_partition,
        f"{passthrough_schema}, anchor long, digest long, start int, length int",
    )


def _compute_phrases(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the index of each phrase's source text, and the phrase columns."""
    change_points, anchors, recurrences = _find_anchor_changes(
        data, window_bytes, anchor_bytes
    )
    starts = distinct(np.concatenate([change_points, offsets[offsets < len(data)]]))
    first_recurrences = recurrences[run_starts(np.searchsorted(starts, recurrences))]
    starts = distinct(np.concatenate([starts, first_recurrences]))
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    run_ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx + 1] - window_bytes + 1
    )

    # Periodic text can keep the same anchor indefinitely, so split long runs further.
    n_phrases = np.maximum(-((starts - run_ends) // window_bytes), 0)
    starts = (
        np.repeat(starts, n_phrases)
        + local_indices(counts_to_offsets(n_phrases)) * window_bytes
    )
    ends = (
        np.minimum(np.repeat(run_ends, n_phrases), starts + window_bytes)
        + window_bytes
        - 1
    )
    text_idx = np.repeat(text_idx, n_phrases)

    content = data.tobytes()
    digests = [
        xxh3_64_intdigest(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return text_idx, {
        "anchor": anchors[np.searchsorted(change_points, starts, "right") - 1].view(
            np.int64
        ),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "start": (starts - offsets[text_idx]).astype(np.int32),
        "length": (ends - starts).astype(np.int32),
    }


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, the new anchors, and the positions just after a recurrence."""
    batch_results = [
        (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
    ]
    for batch_start in range(0, len(data) - window_bytes + 1, WINDOWS_PER_BATCH):
        hashes = RANDOM_ODD_VALUES.take(
            data[batch_start : batch_start + WINDOWS_PER_BATCH + window_bytes]
        )
        for multiplier, shift in zip(RANDOM_ODD_VALUES, _doubling_shifts(anchor_bytes)):
            hashes = hashes[:-shift] * multiplier + hashes[shift:]
        minima = hashes
        for shift in _doubling_shifts(window_bytes - anchor_bytes + 1):
            minima = np.minimum(minima[:-shift], minima[shift:])
        starts = run_starts(minima)
        recurrences = np.flatnonzero(hashes[: len(minima) - 1] == minima[1:])
        batch_results.append(
            (batch_start + starts, minima[starts], batch_start + recurrences + 1)
        )
    positions, anchors, recurrences = map(np.concatenate, zip(*batch_results))
    starts = run_starts(anchors)
    return positions[starts], anchors[starts], recurrences


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one element to `width` by repeated doubling."""
    covered = 1
    while covered < width:
        yield (shift := min(covered, width - covered))
        covered += shift
