"""Synthetic dataset of five students and seven attempts, small enough to verify by hand."""

from datetime import timedelta

from tests.support import utc_timestamp, make_event_json

# Question IDs in page order. Question q has a correct choice 10q + 1 and an incorrect one 10q + 2.
QUESTIONS_BY_TEST = {1: [11, 12, 13], 2: [22, 21], 3: [31]}

# (assignment ID, test ID, student ID, submission time, login times)
ASSIGNMENTS = [
    (1, 1, 1, utc_timestamp("10:21"), ["10:00"]),  # goes back and changes an answer
    (2, 1, 2, None, ["10:50", "12:00"]),  # runs out of time in a second sitting
    (3, 1, 3, None, []),  # never starts
    (4, 1, 4, None, ["10:59"]),  # sends an answer that is never stored
    (
        5,
        2,
        1,
        utc_timestamp("00:31", 1),
        ["23:50"],
    ),  # works past midnight on an expired login
    (6, 2, 5, None, ["09:00"]),  # answers everything but does not submit
    (7, 1, 5, utc_timestamp("14:51"), ["14:00"]),  # submits past the deadline
]

# (session ID, test ID, student ID, question ID, choice ID, start time, end time)
EVENTS = [
    (1, 1, 1, 11, 112, utc_timestamp("10:00"), utc_timestamp("10:05")),
    (2, 1, 1, 12, 121, utc_timestamp("10:06"), utc_timestamp("10:10")),
    (3, 1, 1, 11, 111, utc_timestamp("10:10"), utc_timestamp("10:12")),
    (4, 1, 1, 13, 132, utc_timestamp("10:13"), utc_timestamp("10:20")),
    (5, 1, 2, 11, 111, utc_timestamp("10:50"), utc_timestamp("11:10")),
    (6, 1, 2, 12, None, utc_timestamp("12:00"), utc_timestamp("12:15")),
    (7, 1, 4, 11, 112, utc_timestamp("10:59"), utc_timestamp("11:01")),
    (8, 2, 1, 22, 221, utc_timestamp("23:50"), utc_timestamp("00:10", 1)),
    (9, 2, 1, 21, 212, utc_timestamp("00:10", 1), utc_timestamp("00:30", 1)),
    (10, 2, 5, 22, 222, utc_timestamp("09:00"), utc_timestamp("09:10")),
    (11, 2, 5, 21, 211, utc_timestamp("09:10"), utc_timestamp("09:30")),
    (12, 1, 5, 11, 111, utc_timestamp("14:00"), utc_timestamp("14:20")),
    (13, 1, 5, 12, 122, utc_timestamp("14:20"), utc_timestamp("14:30")),
    (14, 1, 5, 13, 131, utc_timestamp("14:30"), utc_timestamp("14:50")),
]
SUPERSEDED_OR_LOST_IDS = {1, 7}
INGESTION_DELAY = timedelta(seconds=5)

_LOGINS = [
    (test_id, student_id, utc_timestamp(t))
    for _, test_id, student_id, _, login_times in ASSIGNMENTS
    for t in login_times
]

TABLES = {
    "test": [(1, 3, 0.5, 1), (2, 2, 1.0, 1), (3, 1, 1.0, 0)],
    "student": [(n, f"Student {n}", f"s{n}@example.org") for n in range(1, 6)],
    "question": [
        (question_id, test_id, f"Question {question_id}", page)
        for test_id, question_ids in QUESTIONS_BY_TEST.items()
        for page, question_id in enumerate(question_ids, start=1)
    ],
    "choice": [
        (10 * question_id + k, question_id, f"Choice {k}", int(k == 1))
        for question_ids in QUESTIONS_BY_TEST.values()
        for question_id in question_ids
        for k in (1, 2)
    ],
    "test_assignment": [
        (*ids, utc_timestamp("00:00"), submitted_at)
        for *ids, submitted_at, _ in ASSIGNMENTS
    ],
    "user_session_log": [(n, *login) for n, login in enumerate(_LOGINS, start=1)],
    "session_log": [
        (*ids, start, end, end + INGESTION_DELAY) for *ids, _, start, end in EVENTS
    ],
    "answer": [
        (
            f"{student_id}-{test_id}-{question_id}",
            test_id,
            student_id,
            question_id,
            choice_id,
            end,
        )
        for session_id, test_id, student_id, question_id, choice_id, _, end in EVENTS
        if choice_id and session_id not in SUPERSEDED_OR_LOST_IDS
    ],
    "session_messages": [
        (e[0], 0, e[-1] + INGESTION_DELAY, make_event_json(*e)) for e in EVENTS
    ],
}
