"""Tests for sequence packing, checked for an exact round trip against the reference tokenizer."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from claimloom.llm.queries import packed_pieces
from claimloom.llm.tokenizing import (
    ByteLevelEncoder,
    default_tokenizer_path,
    load_encoder,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [*" \n\t\r\x85\xa0 　\x1c'aé1.😀", "  ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(default_tokenizer_path())


def encode_texts(encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def expected_token_ids(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def expected_pieces(tokenizer, docs, capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), ids in zip(
        docs, expected_token_ids(tokenizer, [text for _, text in docs])
    ):
        ids = np.array([*ids, 0], "<u4")
        spans = pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        pieces += [
            (doc_id, n, start, end - start, ids[start:end].tobytes())
            for n, (start, end) in enumerate(spans)
        ]
    return pieces


def check_contiguous_and_count_tokens(placements: list[tuple]) -> list[int]:
    """Assert that pieces are contiguous from offset 0 in each sequence and return the token count per sequence."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    return [sum(lengths) for lengths in lengths_by_sequence.values()]


@settings(max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_byte_level_encoder_matches_reference_tokenizer(tokenizer, encoder, texts):
    assert isinstance(encoder, ByteLevelEncoder)
    assert encode_texts(encoder, texts) == expected_token_ids(tokenizer, texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "Two  Words\n", generate_text(1, 50)]
    assert encode_texts(load_encoder(path), texts) == expected_token_ids(
        Tokenizer.from_file(path), texts
    )


def test_best_fit_decreasing_picks_bin_with_least_remaining_capacity():
    bins, offsets, loads = best_fit_decreasing(np.array([1, 7, 4, 5]), 10)
    assert (bins.tolist(), offsets.tolist(), loads.tolist()) == (
        [3, 1, 3, 3],
        [9, 0, 5, 0],
        [10, 7, 10, 10],
    )


def test_sample_is_packed_losslessly_with_high_fill_rate(spark, sample_dir, tokenizer):
    pieces = collect_sorted_rows(packed_pieces(spark, sample_dir))
    expected = expected_pieces(tokenizer, read_sample_documents(sample_dir), 2048)
    assert [piece[:5] for piece in pieces] == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    token_counts = check_contiguous_and_count_tokens(
        [(sequence_id, offset, length) for *_, length, _, sequence_id, offset in pieces]
    )
    assert max(token_counts) <= 2048 and sum(token_counts) >= 0.99 * 2048 * len(
        token_counts
    )


def test_packs_all_edge_case_rows(spark, tokenizer):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " a" * 2047),
        (21, " a" * 2048),
        (21, " a" * 2048),
        (None, "no id"),
    ]
    pieces_df = pack_documents(
        with_conflicting_columns(documents(spark, docs)), default_tokenizer_path()
    )
    assert collect_sorted_rows(pieces_df.drop("sequence_id", "offset")) == sort_rows(
        expected_pieces(tokenizer, docs, 2048)
    )
    assert (
        max(
            check_contiguous_and_count_tokens(
                collect_sorted_rows(pieces_df, "sequence_id", "offset", "length")
            )
        )
        == 2048
    )


def test_underfilled_bins_are_merged_hierarchically_and_assembled(spark, tokenizer):
    rng = random.Random(3)
    docs = [(doc_id, generate_text(doc_id, rng.randint(0, 6))) for doc_id in range(300)]
    config = PackingConfig(capacity=256, block_tokens=1, group_bins=4)
    sequences_df = assemble_sequences(
        pack_documents(
            documents(spark, docs).repartition(40), default_tokenizer_path(), config
        )
    )

    unpacked, rows = {}, sequences_df.collect()
    for row in rows:
        spans = pairwise(accumulate(row.lengths, initial=0))
        unpacked |= {
            doc_id: row.input_ids[start:end]
            for doc_id, (start, end) in zip(row.doc_ids, spans)
        }
    assert unpacked == {
        doc_id: [*ids, 0]
        for doc_id, ids in enumerate(expected_token_ids(tokenizer, dict(docs).values()))
    }
    token_counts = sorted(len(row.input_ids) for row in rows)
    assert token_counts[-1] <= 256 < token_counts[0] + token_counts[1]


def test_empty_input(spark):
    assert assemble_sequences(
        pack_documents(documents(spark, []), default_tokenizer_path())
    ).isEmpty()
