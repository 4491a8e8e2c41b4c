"""Quality classifier: a factorisation machine over hashed words, structural features and metadata."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, lit, xxhash64

from claimloom.functions import ColumnOrName, as_column
from claimloom.llm.examples import collect_labelled_sample
from claimloom.llm.factorisation import SparseExamples, FactorisationMachine
from claimloom.llm.ragged import (
    counts_to_offsets,
    parent_indices,
    iter_slices,
    segment_sums,
)
from claimloom.llm.words import TokenizedTexts

# The fraction of a text's words matching each pattern is used as a structural feature.
WORD_TYPE_PATTERNS = {
    "without letters": r"^\PL+$",
    "in capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "with symbols": r"[#*$%&|<>@^~=_{}\[\]\\]",
    "with digits": r"[0-9]",
    "ending a sentence": r"[.!?]$",
}
NUM_STATISTICS = len(WORD_TYPE_PATTERNS) + 6
MAX_Z_SCORE = 4


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Model and training hyperparameters. `max_examples` and `max_bytes` limit the size of the labelled sample.

    `metadata` lists columns or expressions to use as categorical features. Null is a category of its own.
    """

    metadata: tuple[ColumnOrName, ...] = ()
    buckets: int = 1 << 17
    rank: int = 8
    steps: int = 1000
    max_examples: int = 8000
    max_bytes: int = 24 << 20


@dataclass(frozen=True)
class _FeatureExtractor:
    """Converts texts to sparse examples. Words and metadata share the hash buckets; statistics are indexed after them."""

    buckets: int
    means: np.ndarray
    deviations: np.ndarray

    def of(self, texts: pa.Array, categories: pa.Array) -> SparseExamples:
        words = TokenizedTexts.of(texts)
        rows = np.arange(len(texts))
        word_rows, codes = words.distinct_pairs()
        word_buckets = (words.vocabulary_hashes() % np.uint64(self.buckets)).view(
            np.int64
        )[codes]
        z_scores = (_structural_features(texts, words) - self.means) / self.deviations
        category_rows = np.repeat(rows, categories.value_lengths().to_numpy())
        row_idx, features, values = (
            np.concatenate(parts)
            for parts in zip(
                (
                    word_rows,
                    word_buckets,
                    1 / np.sqrt(np.bincount(word_rows)[word_rows]),
                ),
                (
                    category_rows,
                    categories.flatten().to_numpy() % self.buckets,
                    np.ones(len(category_rows)),
                ),
                (
                    np.repeat(rows, NUM_STATISTICS),
                    np.tile(self.buckets + np.arange(NUM_STATISTICS), len(rows)),
                    z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE).ravel(),
                ),
            )
        )
        order = np.argsort(row_idx, kind="stable")
        return SparseExamples(
            features[order],
            values[order].astype(np.float32),
            counts_to_offsets(np.bincount(row_idx)),
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine with its feature extractor and metadata columns."""

    metadata: tuple[ColumnOrName, ...]
    features: _FeatureExtractor
    machine: FactorisationMachine

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is high quality. Null text is scored as empty, from its statistics."""
        extractor, model = self.features, self.machine

        @arrow_udf("double")
        def quality_udf(texts: pa.Array, categories: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for chunk in iter_slices(texts):
                scores[chunk] = model.chances(
                    extractor.of(texts[chunk], categories[chunk])
                )
            return pa.array(scores)

        return quality_udf(text, _hash_categorical_features(self.metadata))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a model on a bounded sample of the documents whose `label` is 0 or 1. If there are none, every score is 0.5."""
    categories_col = _hash_categorical_features(training.metadata).alias("categories")
    sample = collect_labelled_sample(
        docs, labels, label, training.max_examples, training.max_bytes, categories_col
    )
    texts = sample["text"]
    categories = sample["categories"]
    chunks = list(iter_slices(texts)) or [slice(0, 0)]

    # The sample is in random order, so its first chunk is enough to estimate means and standard deviations.
    statistics = _structural_features(
        texts[chunks[0]], TokenizedTexts.of(texts[chunks[0]])
    )
    statistics = statistics if len(statistics) else np.zeros((1, NUM_STATISTICS))
    extractor = _FeatureExtractor(
        training.buckets,
        statistics.mean(axis=0),
        np.maximum(statistics.std(axis=0), 0.05),
    )
    examples = SparseExamples.joined(
        [extractor.of(texts[chunk], categories[chunk]) for chunk in chunks]
    )
    model = FactorisationMachine.fit(
        examples,
        sample["label"].to_numpy(),
        training.buckets + NUM_STATISTICS,
        training.rank,
        training.steps,
    )
    return QualityModel(training.metadata, extractor, model)


def _hash_categorical_features(metadata: tuple[ColumnOrName, ...]) -> Column:
    hashes = [
        xxhash64(lit(idx), as_column(column).cast("string"))
        for idx, column in enumerate(metadata)
    ]
    return array(*hashes).cast("array<long>")


def _structural_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Compute each text's word type ratios, length statistics, and word and line repetition ratios."""
    lines = TokenizedTexts.of_lists(pc.split_pattern(pc.fill_null(texts, ""), "\n"))
    counts = np.maximum(words.counts, 1)

    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        return (
            segment_sums(
                vocab_values.to_numpy(zero_copy_only=False)[words.codes], words.offsets
            )
            / counts
        )

    row_idx = parent_indices(words.offsets)
    adjacent_repeat_rows = row_idx[1:][
        (words.codes[1:] == words.codes[:-1]) & (row_idx[1:] == row_idx[:-1])
    ]
    return np.column_stack(
        [
            *(
                mean_per_text(pc.match_substring_regex(words.vocabulary, pattern))
                for pattern in WORD_TYPE_PATTERNS.values()
            ),
            np.log1p(words.counts),
            np.log1p(mean_per_text(pc.utf8_length(words.vocabulary))),
            np.log1p(words.counts / np.maximum(lines.counts, 1)),
            np.bincount(adjacent_repeat_rows, minlength=len(counts)) / counts,
            _duplicate_ratio(words),
            _duplicate_ratio(lines),
        ]
    )


def _duplicate_ratio(tokens: TokenizedTexts) -> np.ndarray:
    """Return the fraction of each text's tokens (words or lines) that duplicate an earlier one."""
    row_idx, _ = tokens.distinct_pairs()
    return (
        tokens.counts - np.bincount(row_idx, minlength=len(tokens.counts))
    ) / np.maximum(tokens.counts, 1)
