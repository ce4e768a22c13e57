"""Generates synthetic exports with data as dirty as the table schemas allow.

IDs come from small pools and timestamps from a coarse grid, so duplicates, ties and exact 30- and
45-minute boundaries are common. Timestamps fall on both sides of the plans' cutoff dates.
"""

import random
from datetime import datetime, timedelta, timezone

from examlake.schema import CATALOG_TABLES
from tests.support import make_event_json

# Too large to be represented exactly as a double, so adjacent IDs would collide.
LARGE_ID = 2**60 + 1
TEST_IDS = [1, 2, 3, -4, LARGE_ID]
STUDENT_IDS = [1, 2, 3, 4, 5, 0, -7, LARGE_ID, LARGE_ID + 1]
UNKNOWN_ID = 999
DAY_BOUNDARIES = [
    datetime(2025, *day, tzinfo=timezone.utc) for day in ((3, 22), (4, 1), (4, 2))
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a@x.example",
    " A@X.example ",
    "É@x.example",
    "é@x.example",
    "two\nlines",
]
# Deliberately malformed message payloads.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[]",
    b"null",
    b"{oops",
    b"\xff\xfe",
    b'{"session_id": "1"}',
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.04):
        return None if self.random() < null_rate else value

    def mostly(self, default, outliers):
        return self.choice(outliers) if self.random() < 0.08 else default

    def minutes(self, *options: float) -> timedelta:
        return timedelta(minutes=self.choice(options))

    def time(self) -> datetime:
        return self.choice(DAY_BOUNDARIES) + self.minutes(*range(-75, 90, 15))

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def with_nulls(self, row: tuple) -> tuple:
        return tuple(map(self.maybe, row))


def tables(seed: int) -> dict[str, list]:
    """Generate random rows for every table in an export, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    # One test has no questions, and one question references a nonexistent test.
    questions_by_test = {
        1: [5, 3, 4, 1, 2],
        2: [6, 7, 8],
        -4: [-9],
        LARGE_ID: [LARGE_ID, LARGE_ID + 1],
        UNKNOWN_ID: [10],
    }
    test_by_question = {
        question_id: test_id
        for test_id, question_ids in questions_by_test.items()
        for question_id in question_ids
    }

    def make_test_row(test_id):
        deadline = rng.choice([None, 0.0, 0.25, 0.5, 1.0, 2.0])
        return (
            test_id,
            rng.choice([None, 1, 3, 5]),
            deadline,
            rng.choice([None, 0, 1, 1, 2]),
        )

    def make_student_row(student_id):
        return student_id, rng.choice(EDGE_CASE_STRINGS), rng.choice(EDGE_CASE_STRINGS)

    def make_question_row(question_id):
        test_id = test_by_question.get(question_id, 77)
        page = questions_by_test.get(test_id, [question_id]).index(question_id) + 1
        return (
            question_id,
            test_id,
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice([page] * 5 + [None, 1, 2]),
        )

    def make_choice_row(choice_id):
        is_correct = rng.choice([int(choice_id % 4 == 0)] * 6 + [None, 0, 1])
        return choice_id, choice_id // 4, rng.choice(EDGE_CASE_STRINGS), is_correct

    def make_attempt_key():
        test_id = rng.choice([1, 1, 1, 2, 2, *TEST_IDS, UNKNOWN_ID])
        return test_id, rng.mostly(rng.choice(STUDENT_IDS), [UNKNOWN_ID])

    def make_assignment_row(assignment_id):
        return (
            assignment_id,
            *make_attempt_key(),
            rng.maybe(rng.time(), 0.1),
            rng.maybe(rng.time(), 0.4),
        )

    def make_event(session_id):
        test_id, student_id = make_attempt_key()
        question_id = rng.mostly(
            rng.choice(questions_by_test.get(test_id, [1])), [6, UNKNOWN_ID]
        )
        choice_id = rng.mostly(
            4 * question_id + rng.choice([0, 1, 1, 2]), [4, 4 * UNKNOWN_ID]
        )
        start = rng.time()
        end = start + rng.minutes(-5, 0, 0.5, 5, 5, 15, 15, 30, 130)
        return session_id, test_id, student_id, question_id, choice_id, start, end

    def make_answer_row():
        _, test_id, student_id, question_id, choice_id, _, end = make_event(0)
        clustered_time = DAY_BOUNDARIES[1] + rng.minutes(-1, 0, 0, 0, 1)
        answer_time = rng.maybe(
            clustered_time if test_id == 1 and student_id % 2 else end
        )
        return (
            f"{student_id}-{test_id}-{question_id}",
            test_id,
            student_id,
            question_id,
            choice_id,
            answer_time,
        )

    def make_arrival_time(event):
        return event[-1] + rng.minutes(-1, 0, 0, 5, 15, 30, 45, 45.001, 1500)

    events = rng.with_repeats([make_event(rng.randrange(250)) for _ in range(300)])
    choice_ids = [
        4 * question_id + k
        for question_id in test_by_question
        if question_id != 7
        for k in range(3)
    ]
    answers = list(
        {row[0]: row for row in (make_answer_row() for _ in range(170))}.values()
    )
    payloads = [make_event_json(*e[:4], rng.maybe(e[4], 0.2), *e[5:]) for e in events]
    # Some landed answers have the same ID and timestamp as a stored answer but a different student.
    conflicting_answers = [
        (row[0], row[1], rng.choice(STUDENT_IDS), *row[3:]) for row in answers[:10]
    ]

    row_builders = (make_test_row, make_student_row, make_question_row, make_choice_row)
    key_pools = (
        [*TEST_IDS, 77, 78],
        [*STUDENT_IDS, UNKNOWN_ID],
        [*test_by_question, 20, 21],
        [*choice_ids, 80, 84, 88],
    )
    catalog = [
        {"entity": spec.name, **dict(zip(spec.columns, rng.with_nulls(build_row(key))))}
        for spec, build_row, pool in zip(CATALOG_TABLES, row_builders, key_pools)
        for key in [*pool, *rng.choices(pool, k=len(pool) // 4)]
    ]
    return {
        "test": list(map(make_test_row, TEST_IDS)),
        "student": list(map(make_student_row, STUDENT_IDS)),
        "question": list(map(make_question_row, test_by_question)),
        "choice": list(map(make_choice_row, choice_ids)),
        "test_assignment": list(map(make_assignment_row, range(70))),
        "answer": answers,
        "session_log": [
            (*rng.with_nulls((*e[:4], *e[5:])), make_arrival_time(e))
            for e in rng.with_repeats(events[20:])
        ],
        "user_session_log": [
            (n, *rng.with_nulls((*make_attempt_key(), rng.time()))) for n in range(200)
        ],
        "session_messages": [
            (
                n // 3,
                n % 3,
                make_arrival_time(e),
                rng.mostly(payload, MALFORMED_PAYLOADS),
            )
            for n, (e, payload) in enumerate(zip(events, payloads))
        ],
        "landing_catalog": rng.with_repeats(catalog),
        "landing_assignment": rng.with_repeats(
            [
                rng.with_nulls(make_assignment_row(rng.randrange(50, 100)))
                for _ in range(40)
            ]
        ),
        "landing_answer": rng.with_repeats(
            [rng.with_nulls(make_answer_row()) for _ in range(100)]
            + answers[-5:]
            + conflicting_answers
        ),
    }
