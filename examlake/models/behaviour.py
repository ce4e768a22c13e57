"""Clusters students by test-taking behaviour and detects anomalous attempts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    least,
    lit,
    log,
    log1p,
    max_by,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from examlake.functions.times import micros_to_seconds, visit_duration_micros
from examlake.models.effects import GroupEffect
from examlake.operators import ordered
from examlake.operators.joins import skew_join
from examlake.operators.quantiles import medians
from examlake.reports import blocks
from examlake.rules import LOGIN_TTL, is_valid_visit
from examlake.schema import ATTEMPT_KEY, TEST_QUESTION_KEY
from examlake.session import run_concurrently
from examlake.sources.scratch import materialize
from examlake.sources.tables import Tables

TRAITS = ["median_visit_s", "visits_per_question", "share_right"]
SIGNALS = ["pace", "navigation", "logins", "accuracy"]
# With this many visits or answers, about half of a signal's variance is sampling noise.
_TYPICAL_EVIDENCE = 10


def student_traits(tables: Tables) -> DataFrame:
    """Return the pace, revisit rate and accuracy of each student with both visits and answers."""
    session_log = tables.session_log
    durations = blocks.visits(session_log).withColumn(
        "length_us", visit_duration_micros()
    )
    pace = medians(durations, ["student_id"], "length_us")
    page_counts = (
        session_log.filter(is_valid_visit())
        .groupBy("student_id")
        .agg(count_distinct(*TEST_QUESTION_KEY).alias("pages"))
    )
    accuracy = (
        blocks.grade_answers(tables.answer, tables.choice)
        .groupBy("student_id")
        .agg(avg(col("is_right").cast("int")).alias("share_right"))
    )
    return (
        pace.join(page_counts, "student_id")
        .join(accuracy, "student_id")
        .select(
            "student_id",
            micros_to_seconds("median").alias("median_visit_s"),
            (col("size") / col("pages")).alias("visits_per_question"),
            "share_right",
        )
    )


def _standardise_features(df: DataFrame, columns: list[str]) -> Column | None:
    """Return the columns as a vector of z-scores, or None if every column is constant."""
    stats = df.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in columns
        )
    ).first()
    if not any(has_variance for _, _, has_variance in stats):
        return None
    scaled = (
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(columns, stats)
    )
    return array_to_vector(array(*scaled))


def cluster_student_behaviour(
    tables: Tables, styles: int = 4, restarts: int = 3
) -> DataFrame:
    """Return each student's traits and k-means ``cluster_id``, using ``styles`` clusters.

    K-means can converge to a poor local optimum, so the best of ``restarts`` runs is kept.
    """
    students = materialize(student_traits(tables))
    features = _standardise_features(students, TRAITS)
    if features is None:
        return students.withColumn("cluster_id", lit(0))
    features_df = students.withColumn("features", features)
    estimators = [
        KMeans(k=styles, maxIter=100, tol=0.01, seed=seed, predictionCol="cluster_id")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        tables.spark, lambda kmeans: kmeans.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _attempt_signals(tables: Tables) -> DataFrame:
    """Return the ``value`` of each measurable ``signal`` for attempts with visits or answers.

    ``evidence`` is the sample size: the number of visits or answers behind the value.
    """
    # Minute-resolution clocks report many zero-duration visits, but the mean stays unbiased.
    # Cap durations at the login TTL to limit the impact of tabs left open.
    mean_duration = avg(least(visit_duration_micros(), lit(LOGIN_TTL)))
    visits = (
        blocks.visits(tables.session_log)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            count("*").alias("visits"),
            log1p(micros_to_seconds(mean_duration)).alias("pace"),
            log(count("*") / count_distinct("question_id")).alias("navigation"),
        )
    )
    correct = count_if("is_right")
    incorrect = count_if(~col("is_right"))
    answers = (
        blocks.grade_answers(tables.answer, tables.choice)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            count("*").alias("answers"),
            log((correct + 1) / (incorrect + 1)).alias("accuracy"),
        )
    )
    logins = tables.user_session_log.groupBy(*ATTEMPT_KEY).agg(
        log1p(count_distinct("session_timestamp")).alias("logins")
    )
    sample_size = when(col("signal") == "accuracy", col("answers")).otherwise(
        col("visits")
    )
    return (
        visits.join(answers, ATTEMPT_KEY, "full")
        .join(logins, ATTEMPT_KEY, "left")
        .fillna({"logins": 0.0})
        .unpivot([*ATTEMPT_KEY, "visits", "answers"], SIGNALS, "signal", "value")
        .select(*ATTEMPT_KEY, "signal", "value", sample_size.alias("evidence"))
        .dropna()
    )


def _with_review_rank(scored: DataFrame) -> DataFrame:
    """Rank by ``unusualness`` descending. Ties share a rank, so only distinct values are sorted."""
    counts = (
        scored.groupBy("unusualness").count().withColumn("falling", -col("unusualness"))
    )
    chunk = floor(col("falling") * 100)
    cumulative = ordered.apply_chunked_window(
        counts, [], ["falling"], chunk, so_far=ordered.running_sum("count")
    )
    rank = (col("so_far") - col("count") + 1).alias("review_rank")
    return skew_join(scored, cumulative, ["unusualness"], "inner").select(
        rank, *scored.columns
    )


def detect_unusual_attempts(tables: Tables) -> DataFrame:
    """Rank every attempt by anomaly score, with ``review_rank`` 1 as the most unusual.

    Each signal is compared with the value expected from the test's other attempts and the
    student's other attempts. Residuals based on few visits or answers are down-weighted.
    ``<signal>_z`` is the resulting z-score: negative for a faster pace, fewer revisits, fewer
    logins or lower accuracy, and null if the signal could not be measured.
    ``unusualness`` is the L2 norm of the four z-scores, and ``main_signal`` names the signal with
    the largest absolute z-score.
    """
    signals = materialize(_attempt_signals(tables))
    means = signals.groupBy("signal").agg(avg("value").alias("expected"))
    # Safe to broadcast: the means, like the standard deviations below, have one row per signal.
    signals = signals.join(broadcast(means), "signal")
    for key, prior in (("test_id", 5), ("student_id", 1)):
        signals = GroupEffect(signals, ["signal", key], "value", prior).add_to_training(
            signals
        )
    weight = sqrt(col("evidence") / (col("evidence") + _TYPICAL_EVIDENCE))
    residual = (col("value") - col("expected")) * weight
    residuals = materialize(
        signals.select(*ATTEMPT_KEY, "signal", residual.alias("surprise"))
    )

    stddevs = residuals.groupBy("signal").agg(stddev_pop("surprise").alias("spread"))
    # A constant signal's standard deviation is only floating-point noise, so don't divide by it.
    z = when(col("spread") > 1e-9, col("surprise") / col("spread")).otherwise(0.0)
    scored = materialize(
        residuals.join(broadcast(stddevs), "signal")
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.round(sqrt(F.sum(z * z)), 6).alias("unusualness"),
            max_by("signal", struct(F.round(F.abs(z), 6), "signal")).alias(
                "main_signal"
            ),
            *(
                F.max(when(col("signal") == name, z)).alias(f"{name}_z")
                for name in SIGNALS
            ),
        )
    )
    return _with_review_rank(scored)
