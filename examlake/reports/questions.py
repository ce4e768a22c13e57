"""Question statistics: time taken, correct and incorrect answers, navigation and resubmissions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from examlake.functions.messages import extract_valid_events
from examlake.functions.nulls import all_not_null
from examlake.functions.times import (
    DurationFn,
    elapsed,
    micros_to_hours,
    micros_to_seconds,
    visit_duration_micros,
)
from examlake.operators import ordered
from examlake.operators.keyed import top_k
from examlake.operators.quantiles import medians
from examlake.reports import blocks
from examlake.schema import (
    ATTEMPT_KEY,
    END_TIME,
    PAGE_KEY,
    START_TIME,
    TEST_QUESTION_KEY,
    VISIT_COLUMNS,
)
from examlake.sources.tables import Tables

# Values of the change_status column.
PAGE_CHANGED = "Question visited"
PAGE_UNCHANGED = "No changed"

_PAGE_OPEN_ORDER = [START_TIME, "question_id"]
_STAY_ORDER = [*_PAGE_OPEN_ORDER, END_TIME]


def distinct_visits(tables: Tables) -> DataFrame:
    """Deduplicate the session log to one row per question, student and start time."""
    dedup_keys = ["question_id", "student_id", START_TIME]
    return (
        tables.session_log.filter(all_not_null(*dedup_keys))
        .select(*dedup_keys)
        .distinct()
    )


def question_transitions(tables: Tables) -> DataFrame:
    """Return each student's sequence of question visits across tests, labelling page changes."""
    visits = ordered.apply_chunked_window(
        distinct_visits(tables),
        ["student_id"],
        [START_TIME, "question_id"],
        row_num=ordered.position(),
        prev_question_id=ordered.lag("question_id"),
    )
    is_page_change = col("question_id") != col("prev_question_id")
    return visits.select(
        "student_id",
        "row_num",
        "question_id",
        START_TIME,
        "prev_question_id",
        when(is_page_change, PAGE_CHANGED)
        .otherwise(PAGE_UNCHANGED)
        .alias("change_status"),
    )


def _navigation_paths(tables: Tables) -> DataFrame:
    """Return question stays, chunked once for reuse by the per-student and per-attempt windows."""
    stays = tables.reading_log_once().stays.filter(all_not_null("question_id"))
    return ordered.cut(stays, ["student_id"], _STAY_ORDER)


def _with_previous_question(
    paths: DataFrame, partition_by: list[str], order_by: list[str]
) -> DataFrame:
    return ordered.apply_chunked_window(
        paths, partition_by, order_by, before=ordered.lag("question_id")
    )


def _question_arrivals(paths: DataFrame) -> DataFrame:
    """Flag whether each question visit directly follows the student's visit to another question."""
    with_previous = _with_previous_question(
        paths.filter(all_not_null(START_TIME)), ["student_id"], _PAGE_OPEN_ORDER
    )
    is_arrival = (col("question_id") != col("before")).alias("is_arrival")
    return with_previous.select("question_id", is_arrival)


def _summarize_pages(paths: DataFrame) -> DataFrame:
    """Return each page's first start time, last end time and revisit count within its attempt."""
    # Stays with a null start time only contribute to last_end, so partition them separately.
    flagged = paths.withColumn("is_opening", isnotnull(START_TIME))
    # Include the end time in the ordering so that both branches of the chunked window need the
    # same columns and can reuse one shuffle.
    with_previous = _with_previous_question(
        flagged, [*ATTEMPT_KEY, "is_opening"], _STAY_ORDER
    )
    is_page_entry = col("is_opening") & ~col("question_id").eqNullSafe(col("before"))
    return (
        with_previous.withColumn("enters", is_page_entry)
        .groupBy(*PAGE_KEY)
        .agg(
            F.min(START_TIME).alias("first_start"),
            F.max(END_TIME).alias("last_end"),
            greatest(count_if("enters") - 1, lit(0)).alias("returns"),
        )
    )


def _navigation_counts() -> list[Column]:
    return [
        count_if("is_arrival").alias("number_of_times_visited"),
        coalesce(F.sum("returns"), lit(0)).alias("revisit_count"),
    ]


def question_arrivals(tables: Tables) -> DataFrame:
    """Count arrivals and revisits for each question in the session log.

    An arrival is a visit that directly follows a visit to another question in any test. A revisit
    is a return to the question within the same attempt.
    """
    paths = _navigation_paths(tables)
    revisited = _summarize_pages(paths).filter(col("returns") > 0)
    facts = _question_arrivals(paths).unionByName(revisited, allowMissingColumns=True)
    return facts.groupBy("question_id").agg(*_navigation_counts())


def _answer_time_columns(timer: DurationFn = elapsed) -> dict[str, Column]:
    """Return time-on-page and time-to-answer expressions for answers joined to their page times."""
    return {
        "spent_us": timer("first_start", "last_end"),
        "to_answer_us": timer("first_start", "answer_timestamp"),
    }


def time_to_answer(tables: Tables) -> DataFrame:
    """Return each stored answer with its correctness, time on page and time to answer in hours.

    This is the row-level detail for the averages in ``question_stats``.
    """
    with_page_times = tables.answer.join(
        blocks.page_times(tables.stays), PAGE_KEY, "left"
    )
    return blocks.grade_answers(
        with_page_times.withColumns(_answer_time_columns()), tables.choice
    ).select(
        *PAGE_KEY,
        "choice_id",
        "is_right",
        col("first_start").alias("question_start_time"),
        "answer_timestamp",
        micros_to_hours("spent_us").alias("time_spent_hrs"),
        micros_to_hours("to_answer_us").alias("time_to_answer_hrs"),
    )


def question_stats(tables: Tables, timer: DurationFn = elapsed) -> DataFrame:
    """Return each question's hours spent and hours to answer, with counts of correct and incorrect
    answers, arrivals and revisits.

    Durations include only students who answered. Both answer counts are 0 for a question with no
    correct choice.
    """
    paths = _navigation_paths(tables)
    row_num = row_number().over(
        Window.partitionBy(*PAGE_KEY).orderBy("answer_timestamp")
    )
    answers = blocks.grade_answers(tables.answer, tables.choice).withColumn(
        "copy", row_num
    )
    # Avoid double-counting revisits when a page joins to multiple answers.
    revisits = when(col("copy") > 1, 0).otherwise(col("returns"))
    pages = (
        _summarize_pages(paths)
        .join(answers, PAGE_KEY, "full")
        .withColumn("returns", revisits)
    )
    answer_key = blocks.answer_key(tables.choice).withColumn("has_key", lit(True))
    is_answered = col("copy").isNotNull()
    facts = pages.withColumns(
        {
            name: when(is_answered, expr)
            for name, expr in _answer_time_columns(timer).items()
        }
    )
    for df in (_question_arrivals(paths), answer_key):
        facts = facts.unionByName(df, allowMissingColumns=True)

    correct_answer_us = when(col("is_right"), col("to_answer_us"))
    incorrect_count = when(bool_or("has_key"), count_if(~col("is_right"))).otherwise(0)
    per_question = facts.groupBy("question_id").agg(
        micros_to_hours(avg("spent_us")).alias("avg_time_spent_question"),
        micros_to_hours(F.max("spent_us")).alias("max_time_spent_question"),
        micros_to_hours(avg("to_answer_us")).alias("avg_time_to_answer"),
        micros_to_hours(F.max("to_answer_us")).alias("max_time_to_answer"),
        count_if("is_right").alias("no_correct_ans"),
        incorrect_count.alias("no_incorrect_ans"),
        micros_to_hours(avg(correct_answer_us)).alias("avg_time_correct_ans"),
        micros_to_hours(F.max(correct_answer_us)).alias("max_time_correct_ans"),
        *_navigation_counts(),
    )
    count_cols = [
        "no_correct_ans",
        "no_incorrect_ans",
        "number_of_times_visited",
        "revisit_count",
    ]
    all_questions = tables.question.select("question_id")
    return all_questions.join(per_question, "question_id", "left").fillna(0, count_cols)


def question_leaderboards(tables: Tables, k: int = 10) -> DataFrame:
    """Return the top ``k`` questions for each of time spent, correct answers, incorrect answers
    and revisits. Ties are broken by ascending ``question_id``."""
    metrics = {
        "time_spent": "avg_time_spent_question",
        "right": "no_correct_ans",
        "wrong": "no_incorrect_ans",
        "revisited": "revisit_count",
    }
    metric_cols = [
        col(column).cast("double").alias(metric) for metric, column in metrics.items()
    ]
    candidates = (
        question_stats(tables)
        .unpivot("question_id", metric_cols, "metric", "metric_value")
        .filter(col("metric_value") > 0)
    )
    top_questions = top_k(
        candidates, ["metric"], [desc("metric_value"), "question_id"], k
    )
    return top_questions.select("metric", "place", "question_id", "metric_value")


def slowest_questions_per_test(tables: Tables, k: int = 3) -> DataFrame:
    """Return the top ``k`` questions in each test by median time per student."""
    pages = (
        blocks.visits(tables.session_log)
        .groupBy(*PAGE_KEY)
        .agg(F.sum(visit_duration_micros()).alias("time_us"))
    )
    median_times = blocks.filter_to_test_questions(
        medians(pages, TEST_QUESTION_KEY, "time_us"), tables.question
    )
    return top_k(median_times, ["test_id"], [desc("median"), "question_id"], k).select(
        "test_id",
        "place",
        "question_id",
        col("size").alias("students"),
        micros_to_hours("median").alias("median_hrs"),
    )


def approx_question_time_quantiles(tables: Tables, accuracy: int = 1000) -> DataFrame:
    """Return the approximate p50, p90 and p99 visit duration per question, in seconds.

    Runs in a single pass using mergeable sketches, with a relative rank error of at most
    ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        visit_duration_micros(), [p / 100 for p in percentiles], accuracy
    )
    return (
        tables.session_log.filter(
            col("question_id").isNotNull() & (col(END_TIME) >= col(START_TIME))
        )
        .groupBy("question_id")
        .agg(
            count("*").alias("log_rows"),
            *(
                micros_to_seconds(estimates[i]).alias(f"p{p}_s")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def answer_changes(tables: Tables) -> DataFrame:
    """Count resubmissions and answer changes per question from the topic's messages, including
    changes from incorrect to correct and vice versa."""
    events = extract_valid_events(tables.session_messages).filter(
        col("choice_id").isNotNull()
    )
    graded = blocks.grade_answers(
        events.select(*VISIT_COLUMNS, "choice_id").distinct(), tables.choice
    )
    answer_struct = struct(END_TIME, "choice_id", "is_right")
    pages = graded.groupBy(*PAGE_KEY).agg(
        count("*").alias("events"),
        F.min(answer_struct).alias("first"),
        F.max(answer_struct).alias("last"),
    )
    was_right = col("first.is_right")
    is_right = col("last.is_right")
    return pages.groupBy("question_id").agg(
        count("*").alias("answered"),
        count_if(col("events") > 1).alias("resubmitted"),
        count_if(col("first.choice_id") != col("last.choice_id")).alias("changed"),
        count_if(is_right & ~was_right).alias("wrong_to_right"),
        count_if(was_right & ~is_right).alias("right_to_wrong"),
    )
