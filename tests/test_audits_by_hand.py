"""Tests for audit and traffic reports, using small datasets with known data quality issues."""

from datetime import timedelta

from examlake.plans import reports
from examlake.reports import audits, traffic
from tests import classroom
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    make_event_json,
    collect_sorted_rows,
    get_sample_export_path,
)


def make_visit_row(
    session_id: int, student_id: int, start: str, end: str, logged: str = "23:00"
) -> tuple:
    return (
        session_id,
        1,
        student_id,
        11,
        utc_timestamp(start),
        utc_timestamp(end),
        utc_timestamp(logged),
    )


def make_message_row(
    offset: int, session_id: int, question_id: int, choice_id, start: str, end: str
) -> tuple:
    return (
        offset,
        0,
        utc_timestamp(end),
        make_event_json(
            session_id,
            1,
            1,
            question_id,
            choice_id,
            utc_timestamp(start),
            utc_timestamp(end),
        ),
    )


def test_rule_violations_flags_skipped_page_and_incomplete_submission(export_of):
    export = export_of(
        question=classroom.TABLES["question"],
        session_messages=[
            make_message_row(1, 1, 11, 111, "10:00", "10:05"),
            make_message_row(2, 2, 12, None, "10:05", "10:06"),
            make_message_row(3, 3, 13, 131, "10:06", "10:07"),
            make_message_row(4, 4, 12, 121, "10:07", "10:08"),
        ],
        answer=[(f"1-1-{q}", 1, 1, q, 10 * q + 1, None) for q in (11, 13)],
        test_assignment=[
            (1, 1, 1, None, utc_timestamp("10:09")),
            (2, 1, 2, None, None),
        ],
    )
    assert_same_rows(
        audits.rule_violations(export),
        [
            ("page_skipped", 1, 1, 13, utc_timestamp("10:06")),
            ("submitted_incomplete", 1, 1, 12, utc_timestamp("10:09")),
        ],
    )


def test_catalog_audit_flags_invalid_tests_and_duplicate_emails(export_of):
    emails = [
        " A@example.org",
        "a@example.org ",
        "É@example.org",
        "é@example.org",
        " ",
        "",
        None,
    ]
    export = export_of(
        test=[(1, 2, 1.0, 1), (2, 5, 1.0, 1)],
        question=[(11, 1, "", 1), (12, 1, "", 3), (21, 2, "", 1)],
        choice=[
            (1, 11, "", 1),
            (2, 11, "", 0),
            (3, 12, "", 1),
            (4, 12, "", 1),
            (5, 21, "", 1),
        ],
        student=[(student_id, "", email) for student_id, email in enumerate(emails)],
    )
    assert_same_rows(
        audits.catalog_audit(export),
        [
            *[("page_order", 1, 2), ("question_count", 2, 1)],
            *[("answer_key", 12, 2), ("too_few_choices", 21, 1)],
            *[("shared_email", 0, 2), ("shared_email", 1, 2)],
        ],
    )


def test_foreign_key_audit_counts_null_and_orphaned_keys(export_of):
    parent_ids = [1, 1, None, 8, 8, 9]
    export = export_of(test=[(1, 1, 1.0, 1)], question=list(enumerate(parent_ids)))
    audit_df = audits.foreign_key_audit(export)
    assert audit_df.count() == 13
    assert collect_sorted_rows(audit_df.filter("child_rows > 0")) == [
        ("question", "test_id", 6, 1, 3, 2)
    ]


def test_consistency_audit_flags_invalid_answers_that_pass_foreign_key_checks(
    export_of,
):
    invalid_answers = [
        ("a", 1, 1, 11, 121, utc_timestamp("10:12")),
        ("b", 1, 1, 21, 211, None),
        ("c", 2, 3, 21, 999, None),
        ("d", 1, 1, 13, 131, utc_timestamp("10:21")),
        ("e", 1, 1, 13, 131, utc_timestamp("10:22")),
    ]
    export = export_of(
        **classroom.TABLES | {"answer": classroom.TABLES["answer"] + invalid_answers}
    )
    assert collect_sorted_rows(
        audits.answer_consistency_audit(export).select("answer_id", "issue")
    ) == [
        *[("a", "foreign_choice"), ("b", "foreign_question"), ("c", "not_enrolled")],
        *[("d", "no_visit"), ("e", "after_submission"), ("e", "no_visit")],
    ]


def test_reconciliation_flags_missing_and_duplicate_visits(export_of):
    messages = [
        make_message_row(offset, session_id, 11, None, "10:00", "10:01")
        for offset, session_id in enumerate([1, 2, 3, 3, 4])
    ]
    unconsumed_message = make_message_row(9, 9, 11, None, "23:00", "23:01")
    log_rows = [
        make_visit_row(session_id, 1, "10:00", "10:01")
        for session_id in (1, 3, 4, 4, 5)
    ]
    export = export_of(
        session_messages=[*messages, unconsumed_message], session_log=log_rows
    )
    expected = [(2, 1, 0, "lost"), (3, 2, 1, "fewer"), (4, 1, 2, "extra")]
    assert_same_rows(audits.topic_log_reconciliation(export), expected)


def test_hourly_ingestion_lag_statistics(export_of):
    end_times = [
        utc_timestamp("10:30") - timedelta(seconds=lag)
        for lag in (-1, 2, 3, 4.5, 2700, 2701)
    ]
    log_rows = [
        (1, 1, 1, 1, None, end, utc_timestamp("10:30")) for end in (*end_times, None)
    ]
    lag_df = traffic.ingestion_lag_hourly(export_of(session_log=log_rows))
    assert_same_rows(lag_df, [(utc_timestamp("10:00"), 7, 1, 1, 3.0, 2701.0, 2701.0)])


OVERLAPPING_VISITS = [
    make_visit_row(1, 1, "10:00", "11:30"),
    make_visit_row(2, 1, "10:40", "11:10"),
    make_visit_row(2, 1, "10:40", "11:10", logged="23:30"),
    make_visit_row(3, 1, "11:30", "12:00"),
    make_visit_row(4, 2, "10:10", "10:40"),
    make_visit_row(5, 2, "10:20", "10:20"),
]


def test_peak_concurrency_carries_over_from_previous_hour(export_of):
    peaks_df = traffic.peak_concurrency(export_of(session_log=OVERLAPPING_VISITS))
    assert collect_sorted_rows(peaks_df) == [
        (utc_timestamp("10:00"), 2, utc_timestamp("10:10")),
        (utc_timestamp("11:00"), 2, utc_timestamp("11:00")),
    ]


def test_adjacent_visits_do_not_overlap(export_of):
    overlaps_df = traffic.overlapping_visits(export_of(session_log=OVERLAPPING_VISITS))
    assert collect_sorted_rows(overlaps_df) == [(1, 3, 2, 2.5, 2.0)]


def test_outage_requires_backlog_from_multiple_students(export_of):
    on_time_rows = [
        make_visit_row(0, 9, time, time, time)
        for time in ("01:00", "06:00", "10:00", "12:00")
    ]
    single_client_backlog = [
        make_visit_row(session_id, 1, "03:00", "03:01", "06:01")
        for session_id in range(10)
    ]
    outage_backlog = [
        make_visit_row(student_id, student_id, "10:10", "10:20", "10:41")
        for student_id in (1, 2, 2, 3)
    ]
    late_row = make_visit_row(4, 4, "10:10", "10:20", "12:00")
    very_late_rows = [
        make_visit_row(student_id, student_id, "11:00", "11:10", "20:00")
        for student_id in range(5)
    ]
    log_rows = [
        *on_time_rows,
        *single_client_backlog,
        *outage_backlog,
        late_row,
        *very_late_rows,
    ]
    outages_df = traffic.ingestion_outages(export_of(session_log=log_rows))
    assert collect_sorted_rows(outages_df) == [
        (utc_timestamp("10:01"), utc_timestamp("10:41"), 40, 5, 4, 3)
    ]


def test_detects_only_the_two_known_outages_in_largest_sample(spark):
    outages = collect_sorted_rows(
        reports.ingestion_outages(spark, get_sample_export_path("sf0.1"))
    )
    assert [f"{start:%d %B}" for start, *_ in outages] == ["12 March", "31 March"]
