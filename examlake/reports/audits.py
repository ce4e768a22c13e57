"""Business rule and data quality audits: expired logins, lost writes and invalid test definitions."""

from datetime import datetime
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    translate,
    trim,
    when,
)

from examlake.functions.messages import extract_valid_events
from examlake.functions.times import elapsed, minutes
from examlake.operators.joins import skew_join
from examlake.operators.keyed import latest_per_key
from examlake.operators.ordered import as_of_join
from examlake.reports import blocks
from examlake.rules import BUG_WINDOW_END, LOGIN_TTL
from examlake.schema import (
    ATTEMPT_KEY,
    CATALOG_TABLES,
    END_TIME,
    PAGE_KEY,
    START_TIME,
    STORED_TABLES,
    TEST_QUESTION_KEY,
    TableSpec,
)
from examlake.sources.tables import Tables


def _with_latest_login(df: DataFrame, tables: Tables, time_col: str) -> DataFrame:
    """Add the attempt's latest ``login_time`` as of ``time_col``, dropping rows with a null timestamp."""
    login_time = col("session_timestamp").alias("login_time")
    logins_df = tables.user_session_log.select(*ATTEMPT_KEY, login_time)
    return as_of_join(
        df.filter(col(time_col).isNotNull()),
        logins_df,
        ATTEMPT_KEY,
        time_col,
        "login_time",
    )


def expired_session_actions(tables: Tables) -> DataFrame:
    """Return each answer and submission with the minutes since the attempt's latest login.

    The verdict is ``ok`` while the login is valid, ``bug_window`` in the 15 minutes after expiry when
    a known app bug still accepts actions, ``beyond`` after that, and ``no_login`` without a login.
    """

    def select_actions(
        df: DataFrame, action_type: str, id_col: str, time_col: str
    ) -> DataFrame:
        return df.select(
            lit(action_type).alias("action_type"),
            col(id_col).cast("string").alias("action_id"),
            *ATTEMPT_KEY,
            col(time_col).alias("action_time"),
        )

    answers_df = select_actions(
        tables.answer, "answer", "answer_id", "answer_timestamp"
    )
    submissions_df = select_actions(
        tables.test_assignment, "submission", "assignment_id", "submission_date"
    )
    actions_df = _with_latest_login(
        answers_df.unionByName(submissions_df), tables, "action_time"
    )

    login_age = elapsed("login_time", "action_time")
    verdict = (
        when(login_age.isNull(), "no_login")
        .when(login_age <= LOGIN_TTL, "ok")
        .when(login_age <= BUG_WINDOW_END, "bug_window")
        .otherwise("beyond")
    )
    return actions_df.withColumns(
        {"minutes_since_login": minutes(login_age), "verdict": verdict}
    )


def expired_answer_impact(tables: Tables) -> DataFrame:
    """Return attempts with answers accepted on an expired login, scored with and without those
    answers. An answer with no timestamp or no matching login is not treated as expired.
    """
    answers_df = _with_latest_login(tables.answer, tables, "answer_timestamp")
    expired_df = answers_df.filter(
        elapsed("login_time", "answer_timestamp") > LOGIN_TTL
    )
    impact_df = (
        blocks.grade_answers(expired_df, tables.choice)
        .groupBy(*ATTEMPT_KEY)
        .agg(count("*").alias("expired_answers"), count_if("is_right").alias("points"))
    )
    return impact_df.join(
        blocks.compute_scores(tables.answer, tables.choice), ATTEMPT_KEY
    ).select(
        *ATTEMPT_KEY,
        "expired_answers",
        "score",
        (col("score") - col("points")).alias("score_without_expired"),
    )


def failed_stores(tables: Tables, last_load: datetime) -> DataFrame:
    """Find answers that were sent to the topic but are ``missing`` or ``stale`` in the stored table.

    Only messages before ``last_load`` are checked, since later ones cannot have been loaded yet.
    """
    events_df = extract_valid_events(
        tables.session_messages.filter(col("msg_time") < lit(last_load))
    )
    sent_df = events_df.filter(col("choice_id").isNotNull()).select(
        *PAGE_KEY,
        col("choice_id").alias("sent_choice_id"),
        col(END_TIME).alias("sent_time"),
    )
    stored_df = tables.answer.select(
        *PAGE_KEY,
        col("choice_id").alias("stored_choice_id"),
        col("answer_timestamp").alias("stored_time"),
    )
    failure_type = when(col("stored_choice_id").isNull(), "missing").otherwise("stale")
    return (
        latest_per_key(sent_df, PAGE_KEY, ["sent_time", "sent_choice_id"])
        .join(stored_df, PAGE_KEY, "left")
        .filter(col("stored_time").isNull() | (col("stored_time") < col("sent_time")))
        .select(
            *PAGE_KEY,
            failure_type.alias("problem"),
            "sent_choice_id",
            "sent_time",
            "stored_choice_id",
            "stored_time",
        )
    )


def _flag_owner_mismatch(
    df: DataFrame, lookup_df: DataFrame, key: str, owner_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true when ``lookup_df`` maps the row's ``key`` to a different ``owner_col``."""
    owners_df = lookup_df.groupBy(key).agg(
        F.min(owner_col).alias("_lowest"), F.max(owner_col).alias("_highest")
    )
    is_mismatch = (col("_lowest") != col(owner_col)) | (
        col("_highest") != col(owner_col)
    )
    return (
        skew_join(df, owners_df, [key])
        .withColumn(flag_col, is_mismatch)
        .drop("_lowest", "_highest")
    )


def answer_consistency_audit(tables: Tables) -> DataFrame:
    """Return one row per stored answer and ``issue`` that foreign key checks would not detect.

    The issues are a choice from another question (``foreign_choice``), a question from another test
    (``foreign_question``), a student who was ``not_enrolled``, a timestamp ``after_submission``, and
    a timestamp that matches no end time of a visit to the page (``no_visit``). Ids missing from the
    lookup table are not flagged as mismatches.
    """
    answer_time = col("answer_timestamp")
    visit_ends_df = tables.session_log.select(
        *PAGE_KEY, col(END_TIME).alias("answer_timestamp")
    ).distinct()
    answers_df = tables.answer
    answers_df = _flag_owner_mismatch(
        answers_df, tables.choice, "choice_id", "question_id", "foreign_choice"
    )
    answers_df = _flag_owner_mismatch(
        answers_df, tables.question, "question_id", "test_id", "foreign_question"
    )
    answers_df = skew_join(
        answers_df, blocks.attempts(tables.test_assignment), ATTEMPT_KEY
    )
    answers_df = answers_df.join(
        visit_ends_df.withColumn("visited", lit(True)), visit_ends_df.columns, "left"
    )
    checks = {
        "foreign_choice": col("foreign_choice"),
        "foreign_question": col("foreign_question"),
        "not_enrolled": col("assignment_id").isNull(),
        "after_submission": answer_time > col("submission_date"),
        "no_visit": answer_time.isNotNull() & col("visited").isNull(),
    }
    issues = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return answers_df.select("answer_id", explode(issues).alias("issue"), *PAGE_KEY)


def _find_skipped_pages(tables: Tables) -> DataFrame:
    """Find pages in the topic that were opened before the previous page was answered."""
    page_no = col("order_id").cast("long")
    question_pages_df = tables.question.select(
        *TEST_QUESTION_KEY, page_no.alias("page_no")
    )
    next_pages_df = tables.question.select(
        "test_id", (page_no + 1).alias("page_no")
    ).distinct()
    page_order_df = question_pages_df.join(
        next_pages_df.withColumn("has_previous", lit(True)),
        ["test_id", "page_no"],
        "left",
    )
    pages_df = (
        extract_valid_events(tables.session_messages)
        .groupBy(*PAGE_KEY)
        .agg(
            F.min(START_TIME).alias("opened"),
            F.min(when(col("choice_id").isNotNull(), col(END_TIME))).alias("answered"),
        )
    )
    previous_page_window = (
        Window.partitionBy(*ATTEMPT_KEY).orderBy("page_no").rangeBetween(-1, -1)
    )
    is_allowed = F.min("answered").over(previous_page_window) <= col("opened")
    return (
        skew_join(pages_df, page_order_df, TEST_QUESTION_KEY, "inner")
        .withColumn("allowed", coalesce(is_allowed, lit(False)))
        .filter(col("has_previous") & ~col("allowed"))
    )


def rule_violations(tables: Tables) -> DataFrame:
    """Find exam rule violations: ``page_skipped`` and ``submitted_incomplete``."""

    def select_violations(
        pages_df: DataFrame, violation: str, time_col: str
    ) -> DataFrame:
        return pages_df.select(
            lit(violation).alias("violation"),
            *PAGE_KEY,
            col(time_col).alias("violation_time"),
        )

    submitted_df = blocks.submitted_attempts(tables.test_assignment)
    unanswered_df = blocks.unanswered_pages(
        submitted_df, tables.question, tables.answer
    )
    return select_violations(
        _find_skipped_pages(tables), "page_skipped", "opened"
    ).unionByName(
        select_violations(unanswered_df, "submitted_incomplete", "submission_date")
    )


def _unpivot_issues(df: DataFrame, key: str, **issue_exprs: Column) -> DataFrame:
    """Unpivot ``issue_exprs`` to one row per ``key`` and issue, dropping null values."""
    value_cols = [expr.alias(issue) for issue, expr in issue_exprs.items()]
    issues_df = df.unpivot(key, value_cols, "issue", "found").filter(
        col("found").isNotNull()
    )
    return issues_df.select("issue", col(key).alias("row_id"), "found")


def _find_test_issues(tables: Tables) -> DataFrame:
    test_stats_df = tables.question.groupBy("test_id").agg(
        count("*").alias("questions"),
        count_distinct("order_id").alias("pages"),
        F.min("order_id").alias("first_page"),
        F.max("order_id").alias("last_page"),
    )
    question_count = coalesce("questions", lit(0))
    has_valid_bounds = (col("first_page") == 1) & (col("last_page") == question_count)
    is_sequential = has_valid_bounds & (col("pages") == question_count)
    return _unpivot_issues(
        tables.test.join(test_stats_df, "test_id", "left"),
        "test_id",
        question_count=when(
            ~question_count.eqNullSafe(col("total_questions")), question_count
        ),
        page_order=when(~is_sequential, question_count),
    )


def _find_question_issues(tables: Tables) -> DataFrame:
    counts_df = tables.choice.groupBy("question_id").agg(
        count("*").alias("choices"), count_if(col("is_correct") == 1).alias("correct")
    )
    choice_count = col("choices")
    correct_count = col("correct")
    return _unpivot_issues(
        tables.question.join(counts_df, "question_id", "left").fillna(
            0, ["choices", "correct"]
        ),
        "question_id",
        too_few_choices=when(choice_count < 2, choice_count),
        answer_key=when(correct_count != 1, correct_count),
    )


def _find_account_issues(tables: Tables) -> DataFrame:
    # Lowercase ASCII only: case sensitivity of other letters depends on the mail server.
    normalised_email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    accounts_df = tables.student.filter(normalised_email != "").select(
        "student_id", normalised_email.alias("address")
    )
    duplicate_emails_df = (
        accounts_df.groupBy("address").count().filter(col("count") > 1)
    )
    flagged_accounts_df = skew_join(
        accounts_df, duplicate_emails_df, ["address"], "inner"
    )
    return _unpivot_issues(flagged_accounts_df, "student_id", shared_email=col("count"))


def catalog_audit(tables: Tables) -> DataFrame:
    """Find data quality issues in the catalog tables, with the observed count in ``found``.

    The issues are ``question_count`` and ``page_order`` for tests, ``too_few_choices`` and
    ``answer_key`` for questions, and ``shared_email`` for students.
    """
    issue_dfs = (
        audit(tables)
        for audit in (_find_test_issues, _find_question_issues, _find_account_issues)
    )
    return reduce(DataFrame.unionByName, issue_dfs)


def _unpivot_foreign_keys(tables: Tables, child_spec: TableSpec) -> DataFrame:
    """Unpivot the child table to one row per source row and foreign key, with the key's ``value``."""
    fk_cols = [name for parent_spec in child_spec.parents for name in parent_spec.key]
    # A zero-count placeholder row keeps an empty table's foreign keys in the report.
    placeholder_df = tables.spark.range(0, 1, numPartitions=1).select(
        lit(0).alias("rows")
    )
    return (
        tables.read(child_spec)
        .select(*fk_cols, lit(1).alias("rows"))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .unpivot("rows", fk_cols, "fk_column", "value")
        .withColumn("child_table", lit(child_spec.name))
    )


def _parent_keys(tables: Tables, parent_spec: TableSpec) -> DataFrame:
    (key,) = parent_spec.key
    return tables.read(parent_spec).select(
        lit(key).alias("fk_column"), col(key).alias("value"), lit(True).alias("known")
    )


def foreign_key_audit(tables: Tables) -> DataFrame:
    """Count null and orphaned values for each foreign key in the stored tables and logs.

    Each child table is read once and pre-aggregated by key value before joining to the parent keys.
    """
    group_cols = ["child_table", "fk_column"]
    child_specs = (spec for spec in STORED_TABLES if spec.parents)
    fk_values_df = reduce(
        DataFrame.unionByName,
        (_unpivot_foreign_keys(tables, spec) for spec in child_specs),
    )
    value_counts_df = fk_values_df.groupBy(*group_cols, "value").agg(
        F.sum("rows").alias("rows")
    )
    parent_keys_df = reduce(
        DataFrame.unionByName, (_parent_keys(tables, spec) for spec in CATALOG_TABLES)
    )

    is_null = col("value").isNull()
    is_orphan = ~is_null & col("known").isNull()
    return (
        value_counts_df.join(parent_keys_df, ["fk_column", "value"], "left")
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("child_rows"),
            F.sum(when(is_null, col("rows")).otherwise(0)).alias("null_rows"),
            F.sum(when(is_orphan, col("rows")).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("missing_ids"),
        )
    )


def topic_log_reconciliation(tables: Tables) -> DataFrame:
    """Find visits whose log row count differs from their message count: ``lost``, ``fewer`` or ``extra``.

    Messages that arrived after the log's last write are excluded, as they are not expected in it yet.
    """
    session_log = tables.session_log
    high_watermark = session_log.agg(F.max("processed_time")).scalar()
    events_df = extract_valid_events(
        tables.session_messages.filter(col("msg_time") <= high_watermark)
    )
    message_counts_df = events_df.groupBy("session_id").agg(
        count("*").alias("messages")
    )
    log_counts_df = session_log.groupBy("session_id").agg(count("*").alias("log_rows"))

    message_count = col("messages")
    log_count = col("log_rows")
    finding = (
        when(log_count == 0, "lost")
        .when(log_count < message_count, "fewer")
        .otherwise("extra")
    )
    return (
        message_counts_df.join(log_counts_df, "session_id", "left")
        .fillna({"log_rows": 0})
        .filter(log_count != message_count)
        .withColumn("finding", finding)
    )
