"""Classifier chains of logistic regression models over sparse word features.

Each classifier predicts one category from the word features and the probabilities output by the preceding
classifiers. At inference time those are predictions on unseen texts, so training uses out-of-fold predictions too.
In-sample predictions would be nearly perfect, leaking the labels and causing later classifiers to overweight them.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Each classifier uses at most this many word features: those most predictive of its category.
FEATURES_PER_CLASSIFIER = 2_000
# Z-score threshold: a word's count in positive rows must exceed its expected count by this many standard deviations.
MIN_EXCESS = 3
RIDGE_PENALTY = 0.05

_NEWTON_STEPS = 12
_GRADIENT_STEPS = 25
# A Newton step need not be exact, because the next one corrects it.
_RESIDUAL_TOLERANCE = 0.1


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: `values[i]` is at row `rows[i]`, column `features[i]`."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def select(self, row_mask: np.ndarray) -> "SparseRows":
        entry_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask) - 1).astype(np.int32)[self.rows[entry_mask]]
        return SparseRows(
            int(row_mask.sum()),
            rows,
            self.features[entry_mask],
            self.values[entry_mask],
        )


@dataclass(frozen=True)
class BinaryClassifier:
    words: np.ndarray
    word_weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float

    def predict(
        self, examples: SparseRows, vocabulary: np.ndarray, prev_probs: np.ndarray
    ) -> np.ndarray:
        """Return the positive-class probability for each row.

        `vocabulary` maps feature indices to words, and `prev_probs` has one column per preceding classifier.
        """
        weights = np.zeros(len(vocabulary))
        is_known = np.isin(vocabulary, self.words)
        weights[is_known] = self.word_weights[
            np.searchsorted(self.words, vocabulary[is_known])
        ]
        word_logits = np.bincount(
            examples.rows, weights[examples.features] * examples.values, examples.n_rows
        )
        return _sigmoid(
            word_logits + prev_probs @ self.earlier_weights + self.intercept
        )


def predict_chain(
    classifiers: list[BinaryClassifier], examples: SparseRows, vocabulary: np.ndarray
) -> np.ndarray:
    """Return predicted probabilities, with one column per classifier."""
    probabilities = np.zeros((examples.n_rows, len(classifiers)))
    for index, classifier in enumerate(classifiers):
        probabilities[:, index] = classifier.predict(
            examples, vocabulary, probabilities[:, :index]
        )
    return probabilities


def fit_chain(
    examples: SparseRows, vocabulary: np.ndarray, targets: np.ndarray, folds: np.ndarray
) -> tuple[list[BinaryClassifier], np.ndarray]:
    """Fit one classifier per column of the boolean `targets` and return them with the out-of-fold probabilities."""
    classifiers = []
    oof_probs = np.zeros(targets.shape)
    for index, target in enumerate(targets.T):
        prev_probs = oof_probs[:, :index]
        for fold in np.unique(folds):
            holdout = folds == fold
            classifier = _fit_classifier(
                examples.select(~holdout),
                vocabulary,
                prev_probs[~holdout],
                target[~holdout],
            )
            oof_probs[holdout, index] = classifier.predict(
                examples.select(holdout), vocabulary, prev_probs[holdout]
            )
        classifiers.append(_fit_classifier(examples, vocabulary, prev_probs, target))
    return classifiers, oof_probs


def _fit_classifier(
    examples: SparseRows,
    vocabulary: np.ndarray,
    prev_probs: np.ndarray,
    target: np.ndarray,
) -> BinaryClassifier:
    if target.all() or not target.any():
        return BinaryClassifier(
            vocabulary[:0],
            np.zeros(0),
            np.zeros(prev_probs.shape[1]),
            np.inf if target.any() else -np.inf,
        )
    selected, log_lift = _select_features(examples, vocabulary, target)
    feature_to_column = np.full(len(vocabulary), -1)
    feature_to_column[selected] = np.arange(len(selected))
    entries = np.flatnonzero(feature_to_column[examples.features] >= 0)
    rows = examples.rows[entries].astype(np.intp)
    columns = feature_to_column[examples.features[entries]]
    # Scale by log-lift so the ridge penalty shrinks weak features more than strong ones.
    values = examples.values[entries] * log_lift[columns]
    dense = np.column_stack([prev_probs, np.ones(examples.n_rows)])

    def matvec(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, values * weights[columns], examples.n_rows)
            + dense @ weights[len(selected) :]
        )

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.bincount(columns, values * vector[rows], len(selected)), vector @ dense]
        )

    weights = _fit_logistic_regression(
        matvec, rmatvec, len(selected) + dense.shape[1], target
    )
    return BinaryClassifier(
        vocabulary[selected],
        weights[: len(selected)] * log_lift,
        weights[len(selected) : -1],
        weights[-1],
    )


def _select_features(
    examples: SparseRows, vocabulary: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most overrepresented in positive rows (by z-score) and their log-lift, sorted by word."""
    total_counts = np.bincount(examples.features, minlength=len(vocabulary))
    pos_counts = np.bincount(
        examples.features[target[examples.rows]], minlength=len(vocabulary)
    )
    candidates = np.flatnonzero(pos_counts > 1)
    total_counts = total_counts[candidates]
    pos_counts = pos_counts[candidates]
    pos_rate = target.mean()
    z_scores = (pos_counts - pos_rate * total_counts) / np.sqrt(
        total_counts * pos_rate * (1 - pos_rate)
    )
    top_k = np.argsort(-z_scores, kind="stable")[
        : min(FEATURES_PER_CLASSIFIER, np.count_nonzero(z_scores > MIN_EXCESS))
    ]
    top_k = top_k[np.argsort(vocabulary[candidates[top_k]])]
    return candidates[top_k], np.log(
        (pos_counts[top_k] + 1) / (pos_rate * total_counts[top_k] + 1)
    )


def _fit_logistic_regression(
    matvec: Callable, rmatvec: Callable, n_weights: int, target: np.ndarray
) -> np.ndarray:
    """Fit ridge-penalized logistic regression using Newton's method.

    The design matrix `X` is implicit: `matvec(v)` computes `X @ v` and `rmatvec(v)` computes `X.T @ v`.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(target, -1, 1) * matvec(weights)).sum()
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(n_weights)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(matvec(weights))
        curvature = probabilities * (1 - probabilities)
        gradient = rmatvec(probabilities - target) + RIDGE_PENALTY * weights
        step = _solve_conjugate_gradient(
            lambda vector: rmatvec(curvature * matvec(vector)) + RIDGE_PENALTY * vector,
            gradient,
        )
        weights = min(
            (weights - step / 2**n_halvings for n_halvings in range(4)), key=loss
        )
    return weights


def _solve_conjugate_gradient(matvec: Callable, rhs: np.ndarray) -> np.ndarray:
    """Approximately solve a positive definite linear system using the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        if (residual_norm_sq := residual @ residual) <= _RESIDUAL_TOLERANCE**2 * (
            rhs @ rhs
        ):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
