"""Reference logistic regression, fitted on individual rows by Newton's method to check Spark's fit."""

from collections.abc import Sequence

import numpy as np

CATEGORICAL_FEATURES = ("shipping_mode", "region", "category_name")


class ReferenceModel:
    """Logistic regression fitted on ``train_lines``, with categorical levels from ``lines``."""

    def __init__(self, lines: Sequence[dict], train_lines: Sequence[dict]) -> None:
        self.levels = {
            name: sorted({line[name] for line in lines})
            for name in CATEGORICAL_FEATURES
        }
        self.indicators = [
            (name, level)
            for name in CATEGORICAL_FEATURES
            for level in self.levels[name][1:]
        ]
        raw_features = self._raw(train_lines)
        self.means = raw_features.mean(axis=0)
        self.scales = np.where(
            np.ptp(raw_features, axis=0) > 0, raw_features.std(axis=0), 1.0
        )

        self._design = self._with_intercept(train_lines)
        self._labels = np.array([line["actual"] for line in train_lines])
        self._weights = (len(train_lines) / (2 * np.bincount(self._labels)))[
            self._labels
        ]
        self.optimum = np.zeros(self._design.shape[1])
        penalty = np.diag([1.0] * (len(self.optimum) - 1) + [0.0])
        for _ in range(30):
            probs = 1 / (1 + np.exp(-self._design @ self.optimum))
            gradient = self._design.T @ (self._weights * (probs - self._labels))
            hessian = (
                self._design.T * (self._weights * probs * (1 - probs)) @ self._design
            )
            self.optimum -= np.linalg.solve(
                hessian + penalty, gradient + penalty @ self.optimum
            )

    def features(self, lines: Sequence[dict]) -> np.ndarray:
        return (self._raw(lines) - self.means) / self.scales

    def probabilities(self, lines: Sequence[dict]) -> np.ndarray:
        return 1 / (1 + np.exp(-self._with_intercept(lines) @ self.optimum))

    def objective(self, coefficients: np.ndarray) -> float:
        """Return the L2-regularised training loss. The last coefficient is the intercept."""
        log_odds = self._design @ coefficients
        losses = np.logaddexp(0, log_odds) - self._labels * log_odds
        return self._weights @ losses + coefficients[:-1] @ coefficients[:-1] / 2

    def _raw(self, lines: Sequence[dict]) -> np.ndarray:
        return np.array(
            [
                [
                    line["days_scheduled"],
                    *(line[name] == level for name, level in self.indicators),
                ]
                for line in lines
            ]
        )

    def _with_intercept(self, lines: Sequence[dict]) -> np.ndarray:
        return np.column_stack([self.features(lines), np.ones(len(lines))])
