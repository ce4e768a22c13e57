"""Group effects with shrinkage: how far a student, test or question deviates from the baseline.

A group's effect is its mean residual after adding ``prior`` pseudo-observations with residual 0.
This shrinks small groups towards 0, and an unseen group's effect is exactly 0. Effects are stored
in DataFrames rather than as model coefficients, so they scale to any number of groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from examlake.operators.joins import skew_join


class GroupEffect:
    """The effect of ``keys`` on ``target``, relative to the training data's ``expected`` column."""

    def __init__(
        self, train_df: DataFrame, keys: Sequence[str], target: str, prior: float
    ):
        self._keys = keys
        self._prior = prior
        self._residual = col(target) - col("expected")
        self._sums = train_df.groupBy(*keys).agg(
            F.sum(self._residual).alias("_sum"), count(self._residual).alias("_count")
        )

    def _add(
        self, df: DataFrame, excluded_residual: Column, excluded_count: int
    ) -> DataFrame:
        effect = (col("_sum") - excluded_residual) / (
            col("_count") - excluded_count + self._prior
        )
        return (
            skew_join(df, self._sums, self._keys)
            .withColumn("expected", col("expected") + coalesce(effect, lit(0.0)))
            .drop("_sum", "_count")
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the group effect to ``expected`` for rows that were not used in training."""
        return self._add(df, lit(0.0), 0)

    def add_to_training(self, train_df: DataFrame) -> DataFrame:
        """Add the leave-one-out group effect to each training row's ``expected``."""
        return self._add(train_df, self._residual, 1)


def add_effects(
    train_df: DataFrame, holdout_df: DataFrame, target: str, **priors: float
) -> tuple[DataFrame, DataFrame]:
    """Fit an effect per ``priors`` column in order, adding it to ``expected`` in both DataFrames."""
    for key, prior in priors.items():
        effect = GroupEffect(train_df, [key], target, prior)
        train_df = effect.add_to_training(train_df)
        holdout_df = effect.add_to(holdout_df)
    return train_df, holdout_df
