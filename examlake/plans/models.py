"""Entry points for fitting models to an export."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from examlake.models import behaviour, forecast, navigation, predictions, rasch
from examlake.plans.sandbox import FORECAST_START, LAST_LOAD, TRAINING_CUTOFF
from examlake.sources.tables import Export


def calibrate_ability_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate student ability and question difficulty on a common scale with a Rasch model."""
    return rasch.calibrate_ability_difficulty(Export(spark, data_dir))


def page_completion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the submission probability and expected remaining visits from each page."""
    return navigation.page_completion_chance(Export(spark, data_dir))


def predict_answer_correctness(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each answer given at or after ``cutoff`` is correct."""
    return predictions.predict_answer_correctness(Export(spark, data_dir), cutoff)


def predict_attempt_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the duration of each attempt submitted at or after ``cutoff``."""
    return predictions.predict_attempt_time(Export(spark, data_dir), cutoff)


def predict_non_submission(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    last_load: datetime = LAST_LOAD,
) -> DataFrame:
    """Predict the non-submission risk of each attempt started between ``cutoff`` and ``last_load``."""
    return predictions.predict_non_submission(
        Export(spark, data_dir), cutoff, last_load
    )


def cluster_student_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into four groups by test-taking behaviour."""
    return behaviour.cluster_student_behaviour(Export(spark, data_dir))


def detect_unusual_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attempts by how anomalous they are for their test and student."""
    return behaviour.detect_unusual_attempts(Export(spark, data_dir))


def forecast_hourly_load(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual hourly traffic for the week starting on ``first_day``."""
    return forecast.forecast_hourly_load(Export(spark, data_dir), first_day)
