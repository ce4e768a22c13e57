"""Grading reports: scores, rankings, and test and question quality metrics.

A test may have millions of attempts, but its question count bounds the number of distinct scores.
Ranks and quartiles are therefore computed from each test's score histogram, which avoids sorting
the attempts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    avg,
    ceil,
    col,
    count_if,
    floor,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from examlake.ingest import checks
from examlake.operators import ordered
from examlake.operators.joins import skew_join
from examlake.operators.keyed import merge
from examlake.reports import blocks
from examlake.rules import is_submitted
from examlake.schema import ATTEMPT_KEY, CHOICE, PAGE_KEY, TEST_QUESTION_KEY
from examlake.sources.tables import Tables

COEFFICIENT_DECIMALS = 9


def _to_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that products neither overflow nor lose precision."""
    return col(count_col).cast("decimal(19, 0)")


def _scaled_covariance(n: str, sum_xy: str, sum_x: str, sum_y: str) -> Column:
    """Compute the covariance times ``n`` squared from integer sums; exactly 0 for a constant."""
    return (
        _to_decimal(n) * _to_decimal(sum_xy) - _to_decimal(sum_x) * _to_decimal(sum_y)
    ).cast("double")


def _submitted_scores(tables: Tables) -> DataFrame:
    """Return each submitted attempt with its ``score``, which is 0 if it has no answers."""
    return (
        blocks.submitted_attempts(tables.test_assignment)
        .join(blocks.compute_scores(tables.answer, tables.choice), ATTEMPT_KEY, "left")
        .fillna({"score": 0})
    )


def _score_histogram(scores: DataFrame) -> DataFrame:
    """Return the ``count`` per test and score, with the cumulative count (``at_most``) and the
    test's total (``attempts``)."""
    test_window = Window.partitionBy("test_id")
    histogram = scores.groupBy("test_id", "score").count()
    return histogram.withColumns(
        {
            "at_most": F.sum("count").over(test_window.orderBy("score")),
            "attempts": F.sum("count").over(test_window),
        }
    )


def _answers_with_score(tables: Tables) -> DataFrame:
    """Join each answer to the ``score`` of its attempt."""
    return skew_join(
        tables.answer,
        blocks.compute_scores(tables.answer, tables.choice),
        ATTEMPT_KEY,
        "inner",
    )


def paper_keys(tables: Tables) -> DataFrame:
    """Return each test's answer key, with one row per question and correct choice."""
    return tables.question.join(blocks.answer_key(tables.choice), "question_id").select(
        *TEST_QUESTION_KEY, "order_id", col("choice_id").alias("correct_choice_id")
    )


def attempt_scores(tables: Tables) -> DataFrame:
    """Grade every assigned attempt, started or not, against its test's questions."""
    answer_counts = (
        blocks.grade_answers(
            blocks.filter_to_test_questions(tables.answer, tables.question),
            tables.choice,
        )
        .groupBy(*ATTEMPT_KEY)
        .agg(
            blocks.count_questions().alias("answered"),
            blocks.count_questions(col("is_right")).alias("right_answers"),
        )
    )
    graded = blocks.attempts(tables.test_assignment).join(
        answer_counts, ATTEMPT_KEY, "left"
    )
    count_cols = ["questions", "answered", "right_answers"]
    return (
        skew_join(graded, blocks.question_counts_per_test(tables.question), ["test_id"])
        .fillna(0, count_cols)
        .select(*ATTEMPT_KEY, is_submitted().alias("submitted"), *count_cols)
        .withColumn("share_right", try_divide("right_answers", "questions"))
    )


def test_score_distribution(tables: Tables) -> DataFrame:
    """Return the mean, sample standard deviation, range and exact quartiles of submitted scores
    per test."""

    def quantile(q: float) -> Column:
        position = (col("attempts") - 1) * q
        lower, upper = (
            F.min(when(col("at_most") > index, col("score")))
            for index in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * (position - floor(position))

    score, count = col("score"), col("count")
    per_test = (
        _score_histogram(_submitted_scores(tables))
        .groupBy("test_id", "attempts")
        .agg(
            F.sum(score * count).alias("points"),
            F.sum(score * score * count).alias("squares"),
            F.min(score).alias("min_score"),
            quantile(0.25).alias("q1_score"),
            quantile(0.5).alias("median_score"),
            quantile(0.75).alias("q3_score"),
            F.max(score).alias("max_score"),
        )
    )
    n = col("attempts").cast("double")
    variance = try_divide(
        _scaled_covariance("attempts", "squares", "points", "points"), n * (n - 1)
    )
    return per_test.select(
        "test_id",
        "attempts",
        (col("points") / n).alias("mean_score"),
        sqrt(variance).alias("stddev_score"),
        "min_score",
        "q1_score",
        "median_score",
        "q3_score",
        "max_score",
    )


def student_rankings(tables: Tables) -> DataFrame:
    """Return each submitted attempt's score, rank and percentile within its test."""
    scores = _submitted_scores(tables)
    ranked = skew_join(scores, _score_histogram(scores), ["test_id", "score"], "inner")
    return skew_join(ranked, tables.student, ["student_id"]).select(
        *ATTEMPT_KEY,
        "name",
        "score",
        (col("attempts") - col("at_most") + 1).alias("score_rank"),
        (col("at_most") * 100.0 / col("attempts")).alias("score_percentile"),
    )


def student_progress(tables: Tables) -> DataFrame:
    """Number each student's submitted attempts chronologically and score them relative to the test
    mean, adding the previous relative score and a three-attempt moving average."""
    scores = _submitted_scores(tables)
    test_means = scores.groupBy("test_id").agg(avg("score").alias("mean_score"))
    relative_scores = skew_join(scores, test_means, ["test_id"], "inner").withColumn(
        "relative_score", try_divide("score", "mean_score")
    )
    history = ordered.apply_chunked_window(
        relative_scores,
        ["student_id"],
        ["submission_date", "test_id"],
        attempt_no=ordered.position(),
        earlier=ordered.collect_preceding("relative_score", 2),
    )
    recent_scores = array_compact(array_append("earlier", col("relative_score")))
    recent_sum = aggregate(recent_scores, lit(0.0), lambda acc, x: acc + x)
    return history.select(
        "student_id",
        "test_id",
        "attempt_no",
        "submission_date",
        "score",
        "relative_score",
        try_element_at("earlier", lit(-1)).alias("previous_relative_score"),
        try_divide(recent_sum, size(recent_scores)).alias("moving_relative_score"),
    )


def regrade_after_key_change(tables: Tables, landed_choices: DataFrame) -> DataFrame:
    """Return the attempts whose grading would change if ``landed_choices`` were upserted, with
    their old and new scores and the points gained and lost."""
    accepted = checks.accepted_rows(
        checks.check_batch(landed_choices, CHOICE, tables), CHOICE
    )
    old_key = blocks.answer_key(tables.choice).withColumn("was_right", lit(True))
    new_key = blocks.answer_key(merge(tables.choice, accepted, CHOICE))
    join_keys = ["question_id", "choice_id"]
    answer_keys = old_key.join(
        new_key.withColumn("is_right", lit(True)), join_keys, "full"
    )

    was_right = col("was_right").isNotNull()
    is_right = col("is_right").isNotNull()
    return (
        skew_join(tables.answer, answer_keys, join_keys, "inner")
        .groupBy(*ATTEMPT_KEY)
        .agg(
            count_if(was_right).alias("old_score"),
            count_if(is_right).alias("new_score"),
            count_if(is_right & ~was_right).alias("gained"),
            count_if(was_right & ~is_right).alias("lost"),
        )
        .filter(col("gained") + col("lost") > 0)
    )


def choice_distribution(tables: Tables) -> DataFrame:
    """Return how often each choice was selected and the mean score of the students who selected it.

    A wrong choice that is never selected is a weak distractor; one that high-scoring students
    select suggests an error in the answer key.
    """
    join_keys = ["choice_id", "question_id"]
    choice_stats = (
        _answers_with_score(tables)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("picks"), avg("score").alias("mean_picker_score"))
    )
    question_picks = F.sum("picks").over(Window.partitionBy("question_id"))
    return (
        tables.choice.join(choice_stats, join_keys, "left")
        .fillna({"picks": 0})
        .select(
            *join_keys,
            "is_correct",
            "picks",
            try_divide("picks", question_picks).alias("pick_share"),
            "mean_picker_score",
        )
    )


def suspect_answer_keys(tables: Tables, min_picks: int = 5) -> DataFrame:
    """Return questions whose answer key is probably wrong, each with the likely correct choice.

    That choice is not marked correct, but was selected at least ``min_picks`` times, more than
    twice as often as all correct choices combined, and by students with a higher mean score on the
    rest of the test.
    """
    is_correct = col("is_correct").eqNullSafe(1)
    picks = col("picks")
    rest_score = col("mean_picker_score") - is_correct.cast("int")
    correct_picks = F.sum(when(is_correct, picks))
    per_question = (
        choice_distribution(tables)
        .groupBy("question_id")
        .agg(
            F.max(
                when(~is_correct, struct(picks, "choice_id", rest_score.alias("rest")))
            ).alias("rival"),
            correct_picks.alias("keyed_picks"),
            try_divide(
                F.sum(when(is_correct, picks * rest_score)), correct_picks
            ).alias("rest"),
        )
    )
    rest_score_diff = F.round(col("rival.rest") - col("rest"), COEFFICIENT_DECIMALS)
    return per_question.filter(
        (col("rival.picks") >= min_picks)
        & (col("rival.picks") > 2 * col("keyed_picks"))
        & (rest_score_diff.isNull() | (rest_score_diff > 0))
    ).select(
        "question_id",
        col("rival.choice_id").alias("likely_choice_id"),
        col("rival.picks").alias("likely_picks"),
        col("rival.rest").alias("likely_rest_score"),
        "keyed_picks",
        col("rest").alias("keyed_rest_score"),
    )


def question_discrimination(tables: Tables) -> DataFrame:
    """Return each answered question's share of correct answers and its item-rest correlation: the
    correlation between answering it correctly and the score on the rest of the test."""
    item_score = col("is_right").cast("long")
    rest_score = col("score") - item_score
    sums = (
        blocks.grade_answers(_answers_with_score(tables), tables.choice)
        .groupBy(*TEST_QUESTION_KEY)
        .agg(
            F.count("*").alias("answers"),
            F.sum(item_score).alias("marks"),
            F.sum(rest_score).alias("rests"),
            F.sum(rest_score * rest_score).alias("rest_squares"),
            F.sum(item_score * rest_score).alias("products"),
        )
    )
    correlation = try_divide(
        _scaled_covariance("answers", "products", "marks", "rests"),
        sqrt(
            _scaled_covariance("answers", "marks", "marks", "marks")
            * _scaled_covariance("answers", "rest_squares", "rests", "rests")
        ),
    )
    return sums.select(
        *TEST_QUESTION_KEY,
        "answers",
        (col("marks") / col("answers")).alias("share_right"),
        F.round(correlation, COEFFICIENT_DECIMALS).alias("discrimination"),
    )


def test_reliability(tables: Tables) -> DataFrame:
    """Compute each test's internal consistency (KR-20) from its submitted attempts."""
    submitted = blocks.submitted_attempts(tables.test_assignment)
    answer_key = paper_keys(tables).withColumnRenamed("correct_choice_id", "choice_id")
    correct_answers = skew_join(
        tables.answer, answer_key, [*TEST_QUESTION_KEY, "choice_id"], "left_semi"
    )
    correct_answers = (
        correct_answers.join(submitted, ATTEMPT_KEY, "left_semi")
        .select(*PAGE_KEY)
        .distinct()
    )
    # Use grouping sets to count correct answers per attempt and per question in a single pass.
    marginal_counts = correct_answers.groupingSets(
        [ATTEMPT_KEY, TEST_QUESTION_KEY], *PAGE_KEY
    ).count()
    is_attempt_row = col("student_id").isNotNull()
    count = col("count")
    sums = marginal_counts.groupBy("test_id").agg(
        F.sum(when(is_attempt_row, count)).alias("points"),
        F.sum(when(is_attempt_row, count * count)).alias("attempt_squares"),
        F.sum(when(~is_attempt_row, _to_decimal("count") * _to_decimal("count"))).alias(
            "question_squares"
        ),
    )
    per_test = (
        submitted.groupBy("test_id")
        .agg(F.count("*").alias("attempts"))
        .join(blocks.question_counts_per_test(tables.question), "test_id", "left")
        .join(sums, "test_id", "left")
        .fillna(0)
    )
    # Both variances are scaled by the square of the number of attempts.
    total_variance = _scaled_covariance(
        "attempts", "attempt_squares", "points", "points"
    )
    item_variance_sum = (
        _to_decimal("attempts") * _to_decimal("points") - col("question_squares")
    ).cast("double")
    k = col("questions")
    reliability = when(
        k >= 2, k / (k - 1) * (1 - try_divide(item_variance_sum, total_variance))
    )
    return per_test.select(
        "test_id",
        "attempts",
        "questions",
        (total_variance / F.pow("attempts", 2)).alias("score_variance"),
        F.round(reliability, COEFFICIENT_DECIMALS).alias("reliability"),
    )
