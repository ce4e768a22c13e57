"""Predictive models for answers and attempts.

Each model trains on data before ``cutoff`` and scores the data from then on. Predictions are
returned with the actual outcomes, so every run doubles as a holdout evaluation.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    least,
    lit,
    log1p,
    when,
)

from examlake.functions.nulls import all_not_null
from examlake.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    micros_to_hours,
    sum_durations,
    visit_duration_micros,
)
from examlake.models.effects import add_effects
from examlake.operators.joins import HotKeySalter, skew_join
from examlake.reports import blocks
from examlake.rules import LOGIN_TTL, is_submitted
from examlake.schema import ATTEMPT_KEY, END_TIME, PAGE_KEY, START_TIME
from examlake.sources.scratch import materialize, staged
from examlake.sources.tables import Tables

EARLY_WINDOW = 10 * MINUTE


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _smoothed_rate(label_col: str) -> Column:
    """Aggregate the Laplace-smoothed positive rate, strictly between 0 and 1 even with no rows."""
    return (coalesce(F.sum(label_col), lit(0)) + 1) / (count("*") + 2)


def _test_limits(tables: Tables) -> DataFrame:
    """Return each test's declared question count and time limit, with invalid values as null."""
    deadline = col("deadline") * HOUR
    return tables.test.select(
        "test_id",
        when(col("total_questions") > 0, col("total_questions")).alias("paper_size"),
        when((deadline > 0) & (deadline < float("inf")), deadline).alias("allowed_us"),
    )


def predict_answer_correctness(tables: Tables, cutoff: datetime) -> DataFrame:
    """Predict the probability that each answer from ``cutoff`` on is correct, based on earlier
    answers to the same question and by the same student."""
    answers = blocks.grade_answers(tables.answer, tables.choice).withColumn(
        "mark", col("is_right").cast("int")
    )
    is_training = col("answer_timestamp") < lit(cutoff)
    base_rate = answers.filter(is_training).agg(_smoothed_rate("mark")).first()[0]
    answers = answers.withColumn("expected", lit(base_rate))
    _, scored = add_effects(
        answers.filter(is_training),
        answers.filter(~is_training),
        "mark",
        question_id=5,
        student_id=5,
    )
    # Apply the effects on the log-odds scale so the probability stays between 0 and 1.
    logit = F.log(lit(base_rate / (1 - base_rate))) + (col("expected") - base_rate) / (
        base_rate * (1 - base_rate)
    )
    return scored.select(*PAGE_KEY, "is_right", _sigmoid(logit).alias("chance_right"))


def predict_attempt_time(tables: Tables, cutoff: datetime) -> DataFrame:
    """Predict the active hours needed for each attempt submitted from ``cutoff`` on.

    The estimate is the typical time per question times the question count, scaled by test and
    student pace factors. It is fitted on a log scale to limit the impact of abandoned tabs.
    """
    active_times = (
        blocks.visits(tables.session_log)
        .groupBy(*ATTEMPT_KEY)
        .agg(sum_durations(visit_duration_micros()).alias("active_us"))
    )
    submitted = blocks.submitted_attempts(tables.test_assignment).join(
        active_times, ATTEMPT_KEY
    )
    attempts = materialize(
        skew_join(submitted, _test_limits(tables), ["test_id"])
    ).withColumn("log_time", F.log(col("active_us") + SECOND))
    is_training = col("submission_date") < lit(cutoff)

    # Each test uses the first non-null baseline: question count, time limit, then a constant.
    baselines = [F.log("paper_size"), F.log("allowed_us"), lit(0.0)]
    mean_ratios = (avg(col("log_time") - baseline) for baseline in baselines)
    ratios = attempts.filter(is_training).agg(*mean_ratios).first()
    estimates = [
        baseline + ratio
        for baseline, ratio in zip(baselines, ratios)
        if ratio is not None
    ]
    attempts = attempts.withColumn(
        "expected", coalesce(*estimates, F.log(lit(LOGIN_TTL)))
    )
    _, scored = add_effects(
        attempts.filter(is_training),
        attempts.filter(~is_training),
        "log_time",
        test_id=20,
        student_id=1,
    )
    return scored.select(
        *ATTEMPT_KEY,
        micros_to_hours("active_us").alias("active_hrs"),
        micros_to_hours(exp("expected")).alias("predicted_hrs"),
    )


def _early_activity(tables: Tables, started_before: datetime) -> DataFrame:
    """Summarise the first ten minutes of each attempt that began before ``started_before``."""
    log = tables.stays
    totals = materialize(
        blocks.attempt_totals(log).select(*ATTEMPT_KEY, "first_start", "log_rows")
    )
    attempt_starts = totals.filter(col("first_start") < lit(started_before))
    salter = HotKeySalter(totals.select(*ATTEMPT_KEY, col("log_rows").alias("count")))
    since_start = elapsed("first_start", END_TIME)
    early_stats = (
        salter.scatter(
            log.filter(all_not_null(*ATTEMPT_KEY)).select(
                *PAGE_KEY, START_TIME, END_TIME
            )
        )
        .join(salter.replicate(attempt_starts), [*ATTEMPT_KEY, "salt"])
        .filter((since_start <= EARLY_WINDOW) & (col(END_TIME) >= col(START_TIME)))
        .groupBy(*ATTEMPT_KEY)
        .agg(
            count_distinct(START_TIME).alias("visits"),
            count_distinct("question_id").alias("pages"),
            F.max(since_start).alias("busy_us"),
        )
    )
    attempts = (
        blocks.attempts(tables.test_assignment)
        .join(attempt_starts, ATTEMPT_KEY)
        .join(early_stats, ATTEMPT_KEY, "left")
        .fillna(0, ["visits", "pages", "busy_us"])
    )
    return skew_join(attempts, _test_limits(tables), ["test_id"])


def _dropout_features() -> list[Column]:
    """Return the features for predicting dropout, derived from ``_early_activity`` columns."""
    visits = col("visits")
    pages = col("pages")
    active_time = col("busy_us")
    progress = least(coalesce(pages / col("paper_size"), lit(0.5)), lit(1.0))
    is_unfinished = (progress < 1).cast("double")
    pace = (active_time + MINUTE) / (visits + 1)
    idle_time = EARLY_WINDOW - active_time
    time_needed = (active_time + MINUTE) / (pages + 1) * col("paper_size")
    return [
        col("expected"),
        progress,
        is_unfinished,
        is_unfinished * idle_time / EARLY_WINDOW,
        is_unfinished * log1p(idle_time / pace),
        F.log(pace / MINUTE),
        coalesce(F.log(time_needed / col("allowed_us")), lit(0.0)),
        (visits - pages) / (visits + 1),
    ]


def predict_non_submission(
    tables: Tables, cutoff: datetime, last_load: datetime
) -> DataFrame:
    """Predict the ``risk`` that each attempt started from ``cutoff`` until ``last_load`` is never
    submitted, based on its first ten minutes and the student's earlier attempts."""
    attempts = materialize(_early_activity(tables, last_load)).withColumn(
        "label", (~is_submitted()).cast("int")
    )
    is_training = col("first_start") < lit(cutoff)
    base_rate, num_classes = (
        attempts.filter(is_training)
        .agg(_smoothed_rate("label"), count_distinct("label"))
        .first()
    )
    attempts = attempts.withColumn("expected", lit(base_rate))
    train_df, scored = add_effects(
        attempts.filter(is_training),
        attempts.filter(~is_training),
        "label",
        student_id=4,
    )
    # Fall back to the smoothed rate unless the training data contains both classes.
    risk = col("expected")
    if num_classes == 2:
        feature_cols = _dropout_features()
        features = array_to_vector(array(*feature_cols)).alias("features")
        with staged(train_df) as staged_df:
            model = LogisticRegression(regParam=0.005).fit(
                staged_df.select("label", features)
            )
        weighted = (
            feature * float(weight)
            for feature, weight in zip(feature_cols, model.coefficients)
        )
        risk = _sigmoid(sum(weighted, lit(model.intercept)))
    return scored.select(
        *ATTEMPT_KEY, (~is_submitted()).alias("unsubmitted"), risk.alias("risk")
    )
