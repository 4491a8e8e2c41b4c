"""Encode texts to exactly the token IDs that a `tokenizers` definition produces, without adding special tokens."""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from claimloom.llm.ragged import distinct, flatten_bytes, counts_to_offsets

TOKEN_DTYPE = np.dtype("<u4")

# BPE merging in `tiktoken` is quadratic in word length, so longer words fall back to the original tokenizer.
LONG_WORD_BYTES = 512

# The byte-level pre-tokenization regex, and the bytes that map to their own code point in byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def default_tokenizer_path() -> str:
    """Return the path of the byte-level tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encoder for any tokenizer. It is serialized with the task closure, so executors do not need the tokenizer file."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and their offsets. Null texts produce no tokens."""
        encoded = [self._ids_of(text or "") for text in texts.to_pylist()]
        return np.concatenate([np.empty(0, TOKEN_DTYPE), *encoded]), counts_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )


class ByteLevelEncoder(Encoder):
    """A much faster encoder for plain byte-level BPE that produces identical token IDs.

    These tokenizers never merge a word with the whitespace after it, so each distinct word in a batch is
    encoded once. Token IDs follow merge order, so they can serve as ranks for the faster BPE in `tiktoken`.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        unprintable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_decoder = {256 + i: byte for i, byte in enumerate(unprintable_bytes)}
        added_tokens = {
            rank: token.content
            for rank, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in self._tokenizer.get_vocab().items()
            if rank not in added_tokens
        }
        self._merger = tiktoken.Encoding(
            "merger",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._added = list(added_tokens.values())
        self._token_bytes = np.zeros(max(*ranks.values(), *added_tokens) + 1, np.int32)
        self._token_bytes[[*ranks.values(), *added_tokens]] = [
            *map(len, ranks),
            *(len(text.encode()) for text in self._added),
        ]

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether the definition is a plain byte-level BPE tokenizer that this encoder supports."""
        model = definition["model"]
        pre_tokenizer = definition["pre_tokenizer"] or {}
        if (
            definition["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or "merges" not in model
        ):
            return False
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        added_tokens = {token["content"]: token for token in definition["added_tokens"]}
        return (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and merged_ids == sorted(set(merged_ids))
            and len(merged_ids) + 256 == len(model["vocab"].keys() - added_tokens)
            and not any(
                token["lstrip"] or token["rstrip"] or text.split() != [text]
                for text, token in added_tokens.items()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and their offsets. Null texts produce no tokens."""
        data, offsets = flatten_bytes(texts)
        word_offsets = distinct(
            np.concatenate(
                [offsets, _word_ends(data, np.flatnonzero(data <= ord(" ")))]
            )
        )
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        dict_array = words.dictionary_encode()
        encoded, encoded_offsets = flatten_bytes(
            self._encode_words(dict_array.dictionary).take(dict_array.indices)
        )
        return (
            encoded.view(TOKEN_DTYPE),
            encoded_offsets[np.searchsorted(word_offsets, offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs. Words whose boundaries survive concatenation are encoded in one call."""
        data, offsets = flatten_bytes(words)
        is_long = np.diff(offsets) > LONG_WORD_BYTES
        is_chunk_boundary = np.ones(len(offsets), bool)
        is_chunk_boundary[
            np.searchsorted(
                offsets, _word_ends(data, offsets[1:-1][~is_long[1:] & ~is_long[:-1]])
            )
        ] = False
        chunks = [np.empty(0, TOKEN_DTYPE)]
        for start, end in pairwise(np.flatnonzero(is_chunk_boundary).tolist()):
            text = str(data[offsets[start] : offsets[end]], "utf-8")
            if is_long[start] or any(token in text for token in self._added):
                chunks.append(self._ids_of(text))
            else:
                chunks.append(self._merger.encode_to_numpy(text, disallowed_special=()))
        ids = np.concatenate(chunks)
        encoded_offsets = (
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
            * TOKEN_DTYPE.itemsize
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(encoded_offsets), pa.py_buffer(ids)],
        )


def load_encoder(path: str) -> Encoder:
    """Load a tokenizer from a JSON file and return the fastest encoder that supports it."""
    definition = Path(path).read_text("utf-8")
    return (
        ByteLevelEncoder(definition)
        if ByteLevelEncoder.suits(json.loads(definition))
        else Encoder(definition)
    )


def _word_ends(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Filter `positions` to spaces and line feeds that are guaranteed not to follow other whitespace.

    In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    positions = positions[np.searchsorted(positions, 3) :] - 3
    third_last, second_last, last, current = (
        data[shift:][positions] for shift in range(4)
    )
    follows_word = (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    return (
        positions[follows_word & ((current == ord(" ")) | (current == ord("\n")))] + 3
    )
