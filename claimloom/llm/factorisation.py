"""A factorisation machine (Rendle, 2010): linear feature weights plus low-rank pairwise interactions.

Feature pairs are never enumerated. For each factor, the interaction term is (sum(v * x)**2 - sum((v * x)**2)) / 2,
so the cost per example is linear in its number of non-zero features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from claimloom.llm.ragged import counts_to_offsets, parent_indices, segment_sums


@dataclass(frozen=True)
class SparseExamples:
    """Examples in CSR format: row `i` is the slice `offsets[i]:offsets[i + 1]` of `features` and `values`."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence[Self]) -> Self:
        """Concatenate batches of examples in order."""
        features, values, counts = zip(
            *[
                (batch.features, batch.values, np.diff(batch.offsets))
                for batch in batches
            ]
        )
        return cls(
            np.concatenate(features),
            np.concatenate(values),
            counts_to_offsets(np.concatenate(counts)),
        )

    def __getitem__(self, rows: slice) -> Self:
        offsets = self.offsets[rows.start : rows.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return type(self)(
            self.features[entries], self.values[entries], offsets - offsets[0]
        )


@dataclass
class FactorisationMachine:
    """A binary classifier. `parameters[0]` holds the linear weights, and the remaining rows hold the latent factors."""

    bias: float
    parameters: np.ndarray

    def chances(self, examples: SparseExamples) -> np.ndarray:
        """Predict the probability of label 1 for each example."""
        return self._forward(examples)[0]

    def _forward(
        self, examples: SparseExamples
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(examples.features, axis=1) * examples.values
        term_sums = segment_sums(terms, examples.offsets)
        sum_of_squares = segment_sums(
            np.einsum("ij,ij->j", terms[1:], terms[1:]), examples.offsets
        )
        logits = (
            self.bias
            + term_sums[0]
            + ((term_sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2
        )
        return np.exp(-np.logaddexp(0, -logits.astype(np.float64))), terms, term_sums

    @classmethod
    def fit(
        cls,
        examples: SparseExamples,
        labels: np.ndarray,
        num_features: int,
        rank: int,
        num_steps: int,
        batch_size: int = 32,
        learning_rate: float = 0.2,
        weight_decay: float = 1e-3,
    ) -> Self:
        """Minimise the logistic loss with mini-batch AdaGrad. The examples should already be shuffled."""
        rng = np.random.default_rng(0)
        model = cls(0.0, np.zeros((1 + rank, num_features), np.float32))
        if not len(labels):
            return model
        model.parameters[1:] = rng.normal(0, 0.02, (rank, num_features))
        # Initialise the AdaGrad accumulators to 1 so that a feature seen in only one example does not take a full step.
        grad_sq_sum = np.ones_like(model.parameters)
        bias_grad_sq_sum = 1.0
        for start in np.resize(
            np.arange(0, len(labels), batch_size), num_steps
        ).tolist():
            rows = slice(start, start + batch_size)
            errors, active_features, gradient = model._gradient(
                examples[rows], labels[rows]
            )
            gradient += weight_decay * model.parameters[:, active_features]
            grad_sq_sum[:, active_features] += gradient**2
            model.parameters[:, active_features] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sum[:, active_features])
            )
            bias_grad_sq_sum += errors.sum() ** 2
            model.bias -= float(
                learning_rate * errors.sum() / np.sqrt(bias_grad_sq_sum)
            )
        return model

    def _gradient(
        self, examples: SparseExamples, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the prediction errors, the batch's active features, and the loss gradient for those features."""
        probabilities, terms, term_sums = self._forward(examples)
        errors = probabilities - labels
        row_indices = parent_indices(examples.offsets)
        entry_grads = term_sums.take(row_indices, axis=1) - terms
        entry_grads[0] = 1
        entry_grads *= errors[row_indices] * examples.values
        active_features, inverse_indices = np.unique(
            examples.features, return_inverse=True
        )
        return (
            errors,
            active_features,
            np.array([np.bincount(inverse_indices, row) for row in entry_grads]),
        )
