"""Trains and calibrates the classifier that scores candidate PII spans."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exists, explode, lit, pmod, xxhash64

from examlake.llm.expressions import text_or_empty
from examlake.llm.pii import boosting
from examlake.llm.pii.candidates import PII_KINDS, features, find_candidates

# One in this many texts is held out for calibration.
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class SpanModel:
    """Gradient-boosted trees with Platt scaling coefficients and decision thresholds.

    Attributes:
        thresholds: Minimum probability for a candidate to be selected, by PII kind.
    """

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability_sql(self, features_sql: str) -> str:
        """Return SQL for a candidate's calibrated probability, given its feature array as SQL."""
        margin = " + ".join(
            boosting.tree_to_sql(tree, features_sql) for tree in self.trees
        )
        return f"1 / (1 + exp({-self.intercept!r}D + {-self.slope!r}D * ({margin})))"


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept with Newton's method.

    Platt's label smoothing keeps the coefficients finite on separable data.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = boosting.sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def _best_threshold(probs: np.ndarray, labels: np.ndarray, miss_cost: float) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the Bayes-optimal one."""
    thresholds = np.linspace(0.05, 0.95, 19)
    predictions = probs >= thresholds[:, None]
    costs = miss_cost * (labels & ~predictions).sum(axis=1) + (
        predictions & ~labels
    ).sum(axis=1)
    return float(
        thresholds[np.lexsort((abs(thresholds - 1 / (1 + miss_cost)), costs))[0]]
    )


def fit_span_model(
    labelled_df: DataFrame, max_candidates: int = 50_000, miss_cost: float = 2.0
) -> SpanModel:
    """Train a model on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is labelled positive if it exactly matches a ground-truth span; null ``spans`` is
    treated as empty. A quarter of the texts is held out for calibration and threshold tuning.

    Args:
        max_candidates: Maximum size of the hash-based sample collected to the driver for training.
        miss_cost: Cost of a false negative (missed redaction) relative to a false positive.

    Raises:
        ValueError: If the training or holdout split lacks positive or negative candidates.
    """
    candidate = col("candidate")

    def matches_candidate(span):
        same_offsets = (span.start == candidate.start) & (span.end == candidate.end)
        return same_offsets & (span.kind == candidate.kind)

    text_hash = xxhash64(text_or_empty()).alias("lot")
    sample = (
        labelled_df.select(
            text_hash,
            "spans",
            explode(find_candidates(text_or_empty())).alias("candidate"),
        )
        .select(
            xxhash64("lot", candidate).alias("order"),
            pmod("lot", lit(_HOLDOUT_MODULUS)) == 0,
            candidate.kind,
            features(candidate),
            coalesce(exists("spans", matches_candidate), lit(False)),
        )
        .orderBy("order")
        .take(max_candidates)
    )
    if len({(is_holdout, label) for _, is_holdout, _, _, label in sample}) < 4:
        raise ValueError("too few labelled candidates to fit and calibrate a model")
    _, is_holdout, kinds, feature_matrix, labels = map(np.array, zip(*sample))
    trees = boosting.fit(feature_matrix[~is_holdout], labels[~is_holdout])

    kinds, feature_matrix, labels = (
        kinds[is_holdout],
        feature_matrix[is_holdout],
        labels[is_holdout],
    )
    margins = sum(boosting.predict(tree, feature_matrix) for tree in trees)
    slope, intercept = _platt_scaling(margins, labels)
    probs = boosting.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _best_threshold(probs[kinds == kind], labels[kinds == kind], miss_cost)
        for kind in PII_KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)
