"""A second-order factorization machine over sparse binary features.

The logit of a feature set is a bias, plus a weight per feature, plus the dot product of the factor vectors of each
feature pair. The pairwise terms equal half of (the square of the sum minus the sum of the squares), so scoring
is linear rather than quadratic in the size of the set.
"""

from dataclasses import dataclass

import numpy as np

from cartilha.llm.batches import lengths_to_offsets
from cartilha.llm.classifiers.training import sigmoid


@dataclass(frozen=True)
class FeatureSets:
    """Feature sets in compressed sparse row (CSR) layout: set i is ``members[bounds[i]:bounds[i + 1]]``."""

    members: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def holders(self, num_features: int) -> list[np.ndarray]:
        """Build an inverted index: element i lists the sets that contain feature i."""
        row_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)[
            np.argsort(self.members, kind="stable")
        ]
        return np.split(
            row_indices, np.cumsum(np.bincount(self.members, minlength=num_features))
        )[:-1]

    def numbered_by(self, vocabulary: np.ndarray) -> "FeatureSets":
        """Map features to their indices in the sorted ``vocabulary``, dropping unknown features."""
        indices = np.searchsorted(vocabulary, self.members)
        is_known = np.append(vocabulary, -1)[indices] == self.members
        return FeatureSets(indices[is_known], lengths_to_offsets(is_known)[self.bounds])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one scalar or vector per member, within each set."""
        totals = np.zeros((len(self.sizes), *values.shape[1:]))
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(values, self.bounds[:-1][is_nonempty])
        return totals


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Penalties are scaled per feature by the square root of its frequency."""

    rank: int = 4
    sweeps: int = 10
    weight_penalty: float = 0.05
    factor_penalty: float = 0.8
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        sets: FeatureSets,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        num_features: int,
        config: TrainingConfig,
    ) -> "FactorizationMachine":
        """Minimise the weighted log loss, plus an L1 penalty on the weights and an L2 penalty on the factors.

        The linear weights are fitted first, so the factors only model the residual. This keeps the thousands of
        spurious feature pairs in a long text from dominating the prediction.
        """
        optimizer = _CoordinateDescent(
            sets, labels, sample_weights, num_features, config
        )
        for _ in range(config.sweeps):
            optimizer.sweep_weights()
        optimizer.start_factors()
        for _ in range(config.sweeps):
            if not optimizer.sweep_factors():
                break
            optimizer.sweep_weights()
        return optimizer.machine()

    def probabilities(self, sets: FeatureSets) -> np.ndarray:
        """Predict the probability of label 1 for each set."""
        return sigmoid(self.log_odds(sets))

    def log_odds(self, sets: FeatureSets) -> np.ndarray:
        factor_sums = sets.sums(self.factors[sets.members])
        linear_terms = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        return (
            self.bias
            + sets.sums(linear_terms[sets.members])
            + 0.5 * np.square(factor_sums).sum(axis=1)
        )


class _CoordinateDescent:
    """Takes Newton steps one feature at a time. The logit is linear in a feature's weight and in its factor vector."""

    # Maximum change to any logit per step, since the quadratic approximation only holds locally.
    _LONGEST_STEP = 1.5

    # Offset added to the factor penalty scale, since rare features also have spurious co-occurrences.
    _RARE_PAIR_GUARD = 10

    # The factors are considered to have decayed to zero once interactions change no logit by more than this.
    _NEGLIGIBLE = 1e-4

    def __init__(
        self,
        sets: FeatureSets,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        num_features: int,
        config: TrainingConfig,
    ):
        self._sets = sets
        self._labels = labels
        self._importance = sample_weights
        self._training = config
        self._holders = sets.holders(num_features)
        # Spurious label correlation grows with the square root of a feature's frequency, so scale its penalty to match.
        self._scales = np.sqrt(
            [1 + sample_weights[rows].sum() for rows in self._holders]
        )
        self._bias = 0.0
        self._weights = np.zeros(num_features)
        self._factors = np.zeros((num_features, config.rank))
        self._log_odds = np.zeros(len(labels))
        self._pooled = np.zeros((len(labels), config.rank))

    def machine(self) -> FactorizationMachine:
        return FactorizationMachine(self._bias, self._weights, self._factors)

    def sweep_weights(self) -> None:
        """Update the bias, then each weight in the active set, largest gradient-to-penalty ratio first."""
        gradients, hessians = self._errors(slice(None))
        step = np.clip(
            -gradients.sum() / (hessians.sum() + 0.1),
            -self._LONGEST_STEP,
            self._LONGEST_STEP,
        )
        self._bias += step
        self._log_odds += step

        gradients = np.repeat(self._errors(slice(None))[0], self._sets.sizes)
        penalties = self._training.weight_penalty * self._scales
        gradient_ratios = (
            np.abs(np.bincount(self._sets.members, gradients, len(self._weights)))
            / penalties
        )
        active = np.flatnonzero((gradient_ratios > 1) | (self._weights != 0))
        for feature in active[np.argsort(-gradient_ratios[active], kind="stable")]:
            rows = self._holders[feature]
            weight = self._weights[feature]
            gradients, hessians = self._errors(rows)
            hessian = hessians.sum() + 0.01
            unpenalised = weight - gradients.sum() / hessian
            soft_thresholded = np.sign(unpenalised) * max(
                abs(unpenalised) - penalties[feature] / hessian, 0
            )
            step = min(
                max(soft_thresholded - weight, -self._LONGEST_STEP), self._LONGEST_STEP
            )
            self._weights[feature] += step
            self._log_odds[rows] += step

    def start_factors(self) -> None:
        """Initialise the factors with small random values, since all zeros is a stationary point."""
        self._factors = np.random.default_rng(self._training.seed).normal(
            0, 0.01, self._factors.shape
        )
        self._pooled = self._sets.sums(self._factors[self._sets.members])
        self._log_odds = self.machine().log_odds(self._sets)

    def sweep_factors(self) -> bool:
        """Update each factor vector and return whether the factors are still non-negligible."""
        identity = np.eye(self._training.rank)
        penalties = self._training.factor_penalty * (
            self._scales + self._RARE_PAIR_GUARD
        )
        for rows, factor, penalty in zip(self._holders, self._factors, penalties):
            other_factor_sums = self._pooled[rows] - factor
            gradients, hessians = self._errors(rows)
            hessian = (
                other_factor_sums.T * hessians
            ) @ other_factor_sums + penalty * identity
            step = -np.linalg.solve(
                hessian, gradients @ other_factor_sums + penalty * factor
            )
            step /= max(
                np.abs(other_factor_sums @ step).max(initial=0) / self._LONGEST_STEP, 1
            )
            factor += step
            self._pooled[rows] += step
            self._log_odds[rows] += other_factor_sums @ step
        return np.square(self._pooled).sum(axis=1).max(initial=0) > self._NEGLIGIBLE

    def _errors(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of each set's loss with respect to its logit."""
        probs = sigmoid(self._log_odds[rows])
        sample_weights = self._importance[rows]
        return sample_weights * (probs - self._labels[rows]), sample_weights * probs * (
            1 - probs
        )
