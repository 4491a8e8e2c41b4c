"""Tokenized batches of text, dictionary-encoded so that each distinct word is processed only once."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from claimloom.llm.ragged import distinct, counts_to_offsets, parent_indices

NOT_LETTERS_OR_DIGITS = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch in which text `i` has the words `vocabulary[codes[offsets[i]:offsets[i + 1]]]`, all non-empty."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace. Null texts produce no words."""
        return cls.of_lists(pc.ascii_split_whitespace(pc.fill_null(texts, "")))

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> Self:
        """Build a batch from pre-tokenized texts."""
        encoded = word_lists.flatten().dictionary_encode()
        offsets = counts_to_offsets(word_lists.value_lengths().to_numpy())
        return cls._without_empty(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )

    @classmethod
    def joined(cls, batches: Sequence[Self]) -> Self:
        """Concatenate batches in order, merging their vocabularies."""
        encoded = pa.concat_arrays(
            [batch.vocabulary for batch in batches]
        ).dictionary_encode()
        vocab_offsets = counts_to_offsets([len(batch.vocabulary) for batch in batches])
        codes = np.concatenate(
            [
                encoded.indices.to_numpy()[offset:][batch.codes]
                for offset, batch in zip(vocab_offsets, batches)
            ]
        )
        return cls(
            encoded.dictionary,
            codes,
            counts_to_offsets(np.concatenate([batch.counts for batch in batches])),
        )

    @classmethod
    def _without_empty(
        cls, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> Self:
        empty_indices = np.flatnonzero(codes == pc.index(vocabulary, "").as_py())
        return cls(
            vocabulary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    def folded(self) -> Self:
        """Lowercase the words and remove punctuation and symbols, dropping words that become empty."""
        # Trimming is much cheaper than the regex and leaves few words that still need it.
        trimmed = pc.ascii_trim(pc.utf8_lower(self.vocabulary), string.punctuation)
        needs_cleaning = pc.invert(pc.utf8_is_alnum(trimmed))
        cleaned = pc.replace_substring_regex(
            trimmed.filter(needs_cleaning), NOT_LETTERS_OR_DIGITS, ""
        )
        encoded = pc.replace_with_mask(
            trimmed, needs_cleaning, cleaned
        ).dictionary_encode()
        return self._without_empty(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def distinct_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word code) pairs as two parallel arrays."""
        pairs = distinct(parent_indices(self.offsets) << 32 | self.codes)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def each_once(self) -> Self:
        """Deduplicate the words within each text, returning them in vocabulary order."""
        text_indices, codes = self.distinct_pairs()
        offsets = np.searchsorted(text_indices, np.arange(len(self.offsets)))
        return type(self)(self.vocabulary, codes.astype(np.int32), offsets)

    def vocabulary_hashes(self, vocab_slice: slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash of each word in the vocabulary, or in a slice of it."""
        words = (
            self.vocabulary[vocab_slice]
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def spaced_hashes(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all word hashes, with `padding` zeros before and after each text, and each text's start offset."""
        starts = self.offsets + np.arange(1, len(self.offsets) + 1) * padding
        hashes = np.zeros(starts[-1], np.uint64)
        hashes[
            np.arange(len(self.codes)) + (parent_indices(self.offsets) + 1) * padding
        ] = self.vocabulary_hashes()[self.codes]
        return hashes, starts[:-1]
