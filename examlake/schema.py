"""Table definitions for the exam service: schemas, primary keys and foreign keys.

An *attempt* is one student taking one test, a *page* is one question within an attempt, and a
*visit* is one page view. ``session_id`` identifies a visit; logins are in ``user_session_log``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

START_TIME = "session_start_time"
END_TIME = "session_end_time"
ATTEMPT_KEY = ["test_id", "student_id"]
PAGE_KEY = [*ATTEMPT_KEY, "question_id"]
VISIT_COLUMNS = ["session_id", *PAGE_KEY, START_TIME, END_TIME]
TEST_QUESTION_KEY = ["test_id", "question_id"]
# Sort order of an attempt's visits. Client clocks are coarse, so start times need tiebreakers.
VISIT_ORDER = [START_TIME, "session_id", END_TIME, "question_id"]
TOPIC_ORDER = ["msg_time", "msg_partition", "msg_offset"]
# Large keyed tables are partitioned by test id range, so a batch for a few tests touches only a
# few partitions. Range numbers wrap around, which bounds the partition count.
TESTS_PER_RANGE = 64
NUM_TEST_RANGES = 4096


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """Table metadata used by loaders and writers.

    Attributes:
        key: Primary key columns. Empty for append-only logs and fully overwritten tables.
        parents: Referenced tables. Each foreign key column has the same name as the parent's key.
        recency: Columns that order the versions of a key; the greatest value wins. If empty, the
            most recently loaded version wins.
        partition_by: The partition column.
        partition_rule: SQL expression that derives the partition column from the key, if the
            column is not in the schema. It must never evaluate to null.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    parents: tuple[TableSpec, ...] = ()
    recency: tuple[str, ...] = ()
    partition_by: str | None = None
    partition_rule: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain from this table to a root table."""
        return max((parent.depth + 1 for parent in self.parents), default=0)

    def with_columns(self, **column_types: DataType) -> TableSpec:
        """Return a copy of this spec with the given columns appended to the schema."""
        return replace(
            self, schema=StructType([*self.schema, *columns(**column_types)])
        )


def partition_by_test_range(test_id_expr: str = "test_id") -> dict[str, str]:
    """Return ``TableSpec`` arguments that partition by ranges of the given SQL expression."""
    partition_expr = (
        f"coalesce(pmod({test_id_expr} div {TESTS_PER_RANGE}, {NUM_TEST_RANGES}), -1)"
    )
    return {"partition_by": "test_range", "partition_rule": partition_expr}


TEST = TableSpec(
    "test",
    # deadline is the time allowed in hours; status is 1 for active and 0 for inactive.
    columns(test_id=BIGINT, total_questions=INT, deadline=DOUBLE, status=INT),
    key=("test_id",),
)
STUDENT = TableSpec(
    "student",
    columns(student_id=BIGINT, name=STRING, email=STRING),
    key=("student_id",),
)
QUESTION = TableSpec(
    "question",
    columns(question_id=BIGINT, test_id=BIGINT, question_text=STRING, order_id=INT),
    key=("question_id",),
    parents=(TEST,),
)
CHOICE = TableSpec(
    "choice",
    columns(choice_id=BIGINT, question_id=BIGINT, choice_text=STRING, is_correct=INT),
    key=("choice_id",),
    parents=(QUESTION,),
)
ANSWER = TableSpec(
    "answer",
    columns(
        answer_id=STRING,
        test_id=BIGINT,
        student_id=BIGINT,
        question_id=BIGINT,
        choice_id=BIGINT,
        answer_timestamp=TIMESTAMP,
    ),
    key=("answer_id",),
    parents=(TEST, QUESTION, CHOICE, STUDENT),
    recency=("answer_timestamp", "choice_id"),
    # Parse the test id from the key so that all versions of an answer land in the same partition.
    **partition_by_test_range("try_cast(split_part(answer_id, '-', 2) AS bigint)"),
)
TEST_ASSIGNMENT = TableSpec(
    "test_assignment",
    columns(
        assignment_id=BIGINT,
        test_id=BIGINT,
        student_id=BIGINT,
        assignment_date=TIMESTAMP,
        submission_date=TIMESTAMP,
    ),
    key=("assignment_id",),
    parents=(TEST, STUDENT),
)
USER_SESSION_LOG = TableSpec(
    "user_session_log",
    columns(
        user_session_id=BIGINT,
        test_id=BIGINT,
        student_id=BIGINT,
        session_timestamp=TIMESTAMP,
    ),
    key=("user_session_id",),
    parents=(TEST, STUDENT),
)
SESSION_LOG = TableSpec(
    "session_log",
    columns(
        session_id=BIGINT,
        test_id=BIGINT,
        student_id=BIGINT,
        question_id=BIGINT,
        session_start_time=TIMESTAMP,
        session_end_time=TIMESTAMP,
        processed_time=TIMESTAMP,
    ),
    parents=(TEST, STUDENT, QUESTION),
)
# The session log as loaded by a backfill: ids validated and deduplicated to one row per visit.
SESSION_VISIT = replace(
    SESSION_LOG,
    name="session_visit",
    key=("session_id",),
    recency=("processed_time", END_TIME, START_TIME, *PAGE_KEY),
)
SESSION_MESSAGES = TableSpec(
    "session_messages",
    columns(msg_offset=BIGINT, msg_partition=INT, msg_time=TIMESTAMP, msg_value=BINARY),
)


def visit_history_spec(name: str) -> TableSpec:
    """Return the spec of a state table that stores each distinct visit a job has processed."""
    visit_schema = StructType([SESSION_LOG.schema[column] for column in VISIT_COLUMNS])
    return TableSpec(
        name, visit_schema, key=tuple(VISIT_COLUMNS), **partition_by_test_range()
    )


# Listed in dependency order: parent tables before their children.
CATALOG_TABLES = (TEST, STUDENT, QUESTION, CHOICE)
BATCH_TABLES = (*CATALOG_TABLES, ANSWER, TEST_ASSIGNMENT)
LOADABLE_TABLES = (*BATCH_TABLES, USER_SESSION_LOG, SESSION_VISIT)
STORED_TABLES = (*BATCH_TABLES, USER_SESSION_LOG, SESSION_LOG)
