"""A run-length Burrows-Wheeler index over one task's block of strings (Gagie, Navarro and Prezza, 2018).

The suffix array is sampled only at the run boundaries of the Burrows-Wheeler transform (BWT), so the index size
is proportional to the number of runs, which is small for repetitive text.
"""

from collections.abc import Sequence

import numpy as np

from claimloom.llm.ragged import counts_to_offsets, run_starts

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_SYMBOLS = (1 << POSITION_BITS) - 256


class RunIndex:
    """Index of concatenated strings starting at `offsets`. Each ends with a unique sentinel that no match can cross."""

    def __init__(self, strings: Sequence[bytes]):
        self.offsets = counts_to_offsets([len(string) + 1 for string in strings])
        if self.offsets[-1] > MAX_SYMBOLS:
            raise ValueError(
                f"an index holds at most {MAX_SYMBOLS} bytes and end marks"
            )
        text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(
            np.int32
        ) + len(strings)
        text[self.offsets[1:] - 1] = np.arange(len(strings))

        suffix_array = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        self.first_rows = run_starts(bwt)
        self.last_rows = np.append(self.first_rows[1:], len(text)) - 1
        symbols = bwt[self.first_rows]
        first_samples = suffix_array[self.first_rows]
        last_samples = suffix_array[self.last_rows]

        # The LF mapping keeps each run contiguous and orders the runs by symbol.
        run_order = (
            np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols)))
            & 0xFFFFFFFF
        )
        run_lengths = self.last_rows - self.first_rows + 1
        self.moves = np.empty(len(symbols), np.int64)
        self.moves[run_order] = (
            counts_to_offsets(run_lengths[run_order])[:-1] - self.first_rows[run_order]
        )

        # Only run boundaries get new neighbours under LF. Compute their longest common prefix (LCP) from the samples.
        same_symbol = symbols[run_order[:-1]] == symbols[run_order[1:]]
        prev_runs = run_order[:-1][same_symbol]
        next_runs = run_order[1:][same_symbol]
        lcp = 1 + _common_prefix_lengths(
            text, last_samples[prev_runs], first_samples[next_runs]
        )
        self.match_above, self.match_below = np.zeros((2, len(symbols)), np.int32)
        self.match_above[next_runs] = self.match_below[prev_runs] = lcp

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self.first_rows)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        All strings are traversed backwards in one vectorized pass. The longest match for a suffix is in the row
        directly above or below it. Within a run, the LF mapping keeps that neighbour adjacent and extends the
        match by one.
        """
        lengths = np.diff(self.offsets) - 1
        rows = np.argsort(-lengths, kind="stable")
        ends = self.offsets[1:][rows] - 1
        lcp_above, lcp_below = np.zeros((2, len(rows)), np.int32)
        match_lengths = np.zeros(self.offsets[-1], np.int32)
        active_counts = np.searchsorted(
            -lengths[rows], -np.arange(lengths.max()), "left"
        )
        for step, count in enumerate(active_counts.tolist(), start=1):
            rows = rows[:count]
            runs = np.searchsorted(self.last_rows, rows)
            lcp_above = np.where(
                rows == self.first_rows[runs],
                self.match_above[runs],
                lcp_above[:count] + 1,
            )
            lcp_below = np.where(
                rows == self.last_rows[runs],
                self.match_below[runs],
                lcp_below[:count] + 1,
            )
            match_lengths[ends[:count] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self.moves[runs]
        return match_lengths

    def long_matches(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, start and end of spans covered by matches of at least `min_length`. Spans may overlap."""
        is_long = self.matching_statistics() >= min_length
        starts, stops = np.flatnonzero(np.diff(is_long, prepend=False)).reshape(-1, 2).T
        string_ids = np.searchsorted(self.offsets, starts, "right") - 1
        return (
            string_ids,
            starts - self.offsets[string_ids],
            stops - 1 + min_length - self.offsets[string_ids],
        )


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling."""
    positions = np.arange(len(text))
    ranks = text.astype(np.int64)
    prefix_length = 1
    sorted_ranks = np.zeros(len(text), np.int64)
    while True:
        keys = ranks << POSITION_BITS
        keys[:-prefix_length] |= ranks[prefix_length:]
        keys <<= POSITION_BITS
        keys |= positions
        keys.sort()
        suffix_array = keys & ((1 << POSITION_BITS) - 1)
        keys >>= POSITION_BITS
        np.cumsum(keys[1:] != keys[:-1], out=sorted_ranks[1:])
        if sorted_ranks[-1] == len(text) - 1:
            return suffix_array
        ranks[suffix_array] = sorted_ranks
        prefix_length *= 2


def _common_prefix_lengths(
    text: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of distinct suffixes."""
    lengths = np.zeros(len(left_starts), np.int32)
    active_pairs = np.arange(len(left_starts))
    offset = 0
    while len(active_pairs):
        matching = np.flatnonzero(
            text[offset:][left_starts] == text[offset:][right_starts]
        )
        active_pairs = active_pairs[matching]
        left_starts = left_starts[matching]
        right_starts = right_starts[matching]
        offset += 1
        lengths[active_pairs] = offset
    return lengths
