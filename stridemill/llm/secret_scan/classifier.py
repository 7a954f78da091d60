"""Secret classifier: a trained network with probability calibration and decision thresholds."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.errors import DataQualityError
from stridemill.layout import SEED
from stridemill.llm.optimizer import Weights
from stridemill.llm.secret_scan import network
from stridemill.llm.secret_scan.rules import Finding


@dataclass(frozen=True)
class SecretClassifier:
    """Predicts the probability that a finding is a secret; ``thresholds`` apply to (standalone, assigned) values."""

    weights: Weights
    calibration: tuple[float, float]
    thresholds: tuple[float, float]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        min_recall: float = 0.99,
        max_examples: int = 20_000,
        steps: int = 700,
        seed: int = SEED,
    ) -> "SecretClassifier":
        """Train on rows of ``before``, ``candidate``, ``after`` and ``is_secret``, ignoring unlabelled rows.

        At most ``max_examples`` distinct rows are sampled by hash, up to half per label. A quarter
        of the candidates is held out to calibrate the logits (Platt, 1999) and to tune the
        thresholds, each of which is lowered from 0.5 as far as needed to reach ``min_recall``.
        """
        feature_columns = [
            F.coalesce(F.col(name).cast("binary"), F.lit(b"")).alias(name)
            for name in Finding._fields
        ]
        sample = balanced_sample(
            findings.select(*feature_columns, F.col("is_secret").cast("boolean")),
            max_examples // 2,
        )
        table = sample.withColumn(
            "held_out", F.pmod(F.hash("candidate"), F.lit(4)) == 0
        ).toArrow()
        table = table.sort_by([(name, "ascending") for name in sample.columns])
        examples = [Finding(**row) for row in table.select(Finding._fields).to_pylist()]
        labels = table["is_secret"].to_numpy()
        held_out = table["held_out"].to_numpy()
        if len(set(zip(labels, held_out))) < 4:
            raise DataQualityError(
                "too few labelled findings to train and calibrate on both labels"
            )
        train_examples, validation_examples = (
            [examples[i] for i in np.flatnonzero(mask)]
            for mask in (~held_out, held_out)
        )

        weights = network.train(train_examples, labels[~held_out], steps, seed)
        logits = network.predict_logits(weights, validation_examples)
        validation_labels = labels[held_out]
        slope, intercept = _fit_platt_scaling(logits, validation_labels)
        probabilities = network.sigmoid(slope * logits + intercept)
        is_assigned = _follows_assignment(validation_examples)
        thresholds = tuple(
            _threshold_for_recall(
                probabilities[validation_labels & (is_assigned == group)], min_recall
            )
            for group in (0, 1)
        )
        return cls(weights, (slope, intercept), thresholds)

    def judge(self, findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
        """Return each finding's calibrated probability and whether it meets its threshold."""
        slope, intercept = self.calibration
        probabilities = network.sigmoid(
            slope * network.predict_logits(self.weights, findings) + intercept
        )
        return (
            probabilities,
            probabilities >= np.array(self.thresholds)[_follows_assignment(findings)],
        )


def balanced_sample(findings: DataFrame, max_per_label: int) -> DataFrame:
    """Sample up to ``max_per_label`` distinct rows per ``is_secret`` value, independently of partitioning."""
    distinct = findings.distinct().orderBy(F.xxhash64(*findings.columns))
    return (
        distinct.where("is_secret")
        .limit(max_per_label)
        .union(distinct.where("NOT is_secret").limit(max_per_label))
    )


def _follows_assignment(findings: Sequence[Finding]) -> np.ndarray:
    return np.array(
        [
            bool(re.search(rb"""[:=] *["']?\Z""", finding.before))
            for finding in findings
        ],
        int,
    )


def _threshold_for_recall(positive_scores: np.ndarray, min_recall: float) -> float:
    max_false_negatives = int((1 - min_recall) * len(positive_scores))
    return float(np.sort(positive_scores)[max_false_negatives:].min(initial=0.5))


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to the logits by Newton's method, smoothing the targets to keep the fit finite."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    design = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(30):
        predicted = network.sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (predicted * (1 - predicted))[:, None]
        ) + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])
