"""A toxicity classifier: averaged subword embeddings trained jointly with a linear softmax layer.

Each text is a bag of its distinct words and their character n-grams, hashed into embedding buckets.
An out-of-vocabulary misspelling shares most of its n-grams with the original word (Joulin et al., 2017).

A single insult in a thousand words must be able to dominate the average. Each embedding is therefore scaled by
its subword's association with toxic texts (following Wang and Manning, 2012), and most embeddings stay at zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from claimloom.functions import ColumnOrName
from claimloom.llm.examples import collect_labelled_sample
from claimloom.llm.optimising import minimise
from claimloom.llm.ragged import (
    counts_to_offsets,
    parent_indices,
    iter_slices,
    segment_sums,
    window_hashes,
)
from claimloom.llm.words import TokenizedTexts

CLEAN, TOXIC = 0, 1
SIGNS = (-1, 1)
SCORE_BATCH_BYTES = 4 << 20
SUBWORD_BATCH_BYTES = 64 << 10

# A subword needs this minimum count in toxic texts and this minimum smoothed association (0 to 1) to get an embedding.
MIN_TOXIC_COUNT = 3
MIN_ASSOCIATION = 0.05
ASSOCIATION_SMOOTHING = 10


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Model and training hyperparameters. `max_examples` and `max_bytes` limit the labelled sample.

    Every bag is padded with `padding` zero vectors so that one spurious n-gram cannot dominate a very short text.
    """

    buckets: int = 1 << 21
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (3, 4, 5, 6)
    padding: int = 3000
    decay: float = 1e-2
    steps: int = 50
    max_examples: int = 8000
    max_bytes: int = 24 << 20


@dataclass(frozen=True)
class _SubwordBags:
    """Bags of subwords as two sparse matrices: text-by-word (`words`) and word-by-subword (`holders`, `subwords`)."""

    words: TokenizedTexts
    holders: np.ndarray
    subwords: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls,
        words: TokenizedTexts,
        bucket_index: np.ndarray,
        config: ToxicityTrainingConfig,
    ) -> Self:
        """Build the bags, mapping buckets through `bucket_index`. Buckets mapped to -1 only count towards bag sizes."""
        word_indices = [np.empty(0, np.intp)]
        subword_indices = [np.empty(0, np.intp)]
        counts = np.zeros(len(words.vocabulary), np.int64)
        for word_codes, buckets in _iter_subwords(words, config):
            np.add.at(counts, word_codes, 1)
            selected = np.flatnonzero(bucket_index[buckets] >= 0)
            word_indices.append(word_codes[selected])
            subword_indices.append(bucket_index[buckets[selected]])
        sizes = segment_sums(counts[words.codes], words.offsets) + max(
            config.padding, 1
        )
        return cls(
            words, np.concatenate(word_indices), np.concatenate(subword_indices), sizes
        )

    def totals(self, subword_values: np.ndarray) -> np.ndarray:
        """Sum per-subword values within each bag."""
        word_values = np.bincount(
            self.holders, subword_values[self.subwords], len(self.words.vocabulary)
        )
        return segment_sums(word_values[self.words.codes], self.words.offsets)

    def spread(self, text_values: np.ndarray, num_subwords: int) -> np.ndarray:
        """Sum per-text values for each subword. This is the transpose of `totals`."""
        return np.bincount(
            self.subwords,
            _sum_by_word(self.words, text_values)[self.holders],
            num_subwords,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the selected `buckets`, their `embeddings`, and per-class softmax `weights` and `biases`."""

    shape: ToxicityTrainingConfig
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts are scored on the biases alone."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.chances(texts))

        return toxicity(text)

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Predict the toxicity probability of each text in a batch."""
        bucket_index = _build_bucket_index(self.buckets, self.shape.buckets)
        probabilities = np.empty(len(texts))
        for chunk in iter_slices(texts, SCORE_BATCH_BYTES):
            probabilities[chunk] = _toxic_probability(
                self._margins(
                    _SubwordBags.of(
                        _distinct_words(texts[chunk]), bucket_index, self.shape
                    )
                )
            )
        return probabilities

    def _margins(self, bags: _SubwordBags) -> np.ndarray:
        """Compute toxic minus clean logits. The linear layer commutes with averaging, so it is applied first."""
        subword_margins = self.embeddings @ (self.weights[TOXIC] - self.weights[CLEAN])
        return (
            bags.totals(subword_margins) / bags.sizes
            + self.biases[TOXIC]
            - self.biases[CLEAN]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of documents whose `label` is 0 or 1. With no examples, it flags nothing."""
    sample = collect_labelled_sample(
        docs, labels, label, training.max_examples, training.max_bytes
    )
    return fit_toxicity(sample["text"], sample["label"].to_numpy(), training)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores below the threshold. Each row is scored independently."""
    return docs.where(model.score() < threshold)


def fit_toxicity(
    texts: pa.Array,
    labels: np.ndarray,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer by minimising L2-regularised cross-entropy."""
    words = _distinct_words(texts)
    buckets, associations = _select_toxic_buckets(words, labels, training)
    bags = _SubwordBags.of(
        words, _build_bucket_index(buckets, training.buckets), training
    )
    # Averaging divides each embedding by the bag size, so scale the parameters by the mean bag size to compensate.
    scales = (associations * (bags.sizes.mean() if len(texts) else 1)).astype(
        np.float32
    )[:, None]

    def build_model(params: np.ndarray) -> ToxicityModel:
        param_matrix = params[2:].reshape(-1, training.dimensions)
        return ToxicityModel(
            training,
            buckets,
            param_matrix[2:] * scales,
            param_matrix[:2],
            params[:2] + [0.5, -0.5],
        )

    initial_params = np.zeros(2 + (2 + len(buckets)) * training.dimensions, np.float32)
    weight_decay = np.full_like(initial_params, training.decay)
    softmax_slice = slice(2, 2 + 2 * training.dimensions)
    initial_params[softmax_slice], weight_decay[softmax_slice] = (
        np.random.default_rng(0).normal(0, 0.5, 2 * training.dimensions),
        1,
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        margins = model._margins(bags)
        errors = _toxic_probability(margins) - labels
        logit_grads = np.outer(
            SIGNS, bags.spread(errors / bags.sizes, len(buckets))
        ).astype(np.float32)
        grads = [
            errors.sum() * np.array(SIGNS),
            logit_grads @ model.embeddings,
            logit_grads.T @ model.weights * scales,
        ]
        cross_entropy = (np.logaddexp(0, margins) - labels * margins).sum()
        l2_grad = weight_decay * params
        return (
            cross_entropy + l2_grad @ params / 2,
            np.concatenate(grads, axis=None, dtype=np.float32) + l2_grad,
        )

    return build_model(minimise(objective, initial_params, training.steps))


def _distinct_words(texts: pa.Array) -> TokenizedTexts:
    """Return each text's distinct normalised words, tokenizing one slice of the texts at a time."""
    return TokenizedTexts.joined(
        [
            TokenizedTexts.of(texts[chunk]).folded().each_once()
            for chunk in list(iter_slices(texts)) or [slice(0)]
        ]
    )


def _sum_by_word(words: TokenizedTexts, text_values: np.ndarray) -> np.ndarray:
    """Sum per-text values for each vocabulary word."""
    totals = np.zeros(len(words.vocabulary))
    np.add.at(
        totals, words.codes, np.repeat(text_values.astype(totals.dtype), words.counts)
    )
    return totals


def _select_toxic_buckets(
    words: TokenizedTexts, labels: np.ndarray, config: ToxicityTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets overrepresented in toxic texts and their association scores, where 1 means toxic only."""
    toxic_doc_freq = _sum_by_word(words, labels == TOXIC)
    doc_freq = _sum_by_word(words, np.ones(len(labels)))
    toxic_counts, total_counts = np.zeros((2, config.buckets))
    for word_codes, buckets in _iter_subwords(words, config):
        np.add.at(toxic_counts, buckets, toxic_doc_freq[word_codes])
        np.add.at(total_counts, buckets, doc_freq[word_codes])
    prior = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    candidates = np.flatnonzero(toxic_counts >= MIN_TOXIC_COUNT)
    smoothed_rates = (toxic_counts[candidates] + ASSOCIATION_SMOOTHING * prior) / (
        total_counts[candidates] + ASSOCIATION_SMOOTHING
    )
    associations = (smoothed_rates - prior) / (1 - prior)
    return (
        candidates[associations >= MIN_ASSOCIATION],
        associations[associations >= MIN_ASSOCIATION],
    )


def _toxic_probability(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax, which is the sigmoid of the logit difference."""
    return np.exp(-np.logaddexp(0, -margins))


def _build_bucket_index(selected_buckets: np.ndarray, num_buckets: int) -> np.ndarray:
    bucket_index = np.full(num_buckets, -1, np.int32)
    bucket_index[selected_buckets] = np.arange(len(selected_buckets))
    return bucket_index


def _iter_subwords(
    words: TokenizedTexts, config: ToxicityTrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word codes and hash buckets of all subwords: whole words and the character n-grams of `<word>`.

    Each word has dozens of subwords, so they are yielded in small batches.
    """

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * config.buckets >> 32).view(np.int64)

    for chunk in iter_slices(words.vocabulary, SUBWORD_BATCH_BYTES):
        yield np.arange(chunk.start, chunk.stop, dtype=np.int32), to_buckets(
            words.vocabulary_hashes(chunk)
        )
        delimited_words = [
            f"<{word}>"
            for word in words.vocabulary[chunk].to_numpy(zero_copy_only=False)
        ]
        code_points = np.frombuffer(
            "".join(delimited_words).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        word_codes = chunk.start + parent_indices(
            counts_to_offsets([len(word) for word in delimited_words])
        ).astype(np.int32)
        for length in config.gram_lengths:
            ngram_hashes = window_hashes(code_points, range(length))
            within_word = np.flatnonzero(
                word_codes[: len(ngram_hashes)] == word_codes[length - 1 :]
            )
            yield word_codes[within_word], to_buckets(ngram_hashes[within_word])
