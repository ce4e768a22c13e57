"""Models each test's navigation as an absorbing Markov chain that ends in submitting or stopping.

Spark aggregates the visits into transition counts per test and page pair, giving one linear system
per test. The log is not validated, so a test can contain any number of spurious pages. Every chain
is therefore solved by nested dissection: its transitions are partitioned into blocks, and each
block eliminates the pages that appear in no other block, redirecting their transitions to its
shared pages. Blocks are then merged until no page is shared, and the values are recovered by
back-substitution. A typical test fits in one block and takes one pass.

Elimination only adds, multiplies and divides positive numbers (Grassmann, Taksar and Heyman, 1985),
so it avoids cancellation error, and a zero probability is computed as exactly zero.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    format_string,
    least,
    lit,
    raise_error,
    struct,
    when,
)

from examlake.functions.integers import floor_div
from examlake.operators import ordered
from examlake.operators.joins import skew_join
from examlake.reports import blocks
from examlake.rules import is_submitted
from examlake.schema import ATTEMPT_KEY, START_TIME, TEST_QUESTION_KEY, VISIT_ORDER
from examlake.shipping import ship_library
from examlake.sources.scratch import materialize
from examlake.sources.tables import Tables

BLOCK_PAGES = 512
# Number of blocks merged into one after each pass.
_FAN_IN = 8
# Each block is a dense matrix, so a chain that needs a larger block than this raises an error.
MAX_PAGES_PER_SOLVE = 8192
# Every attempt ends, so each page's computed exit probability must be this close to 1.
TOLERANCE = 1e-9

# A page's value is its rewards plus the values of its next pages, in proportion to their weights.
# The row with a null next_id holds the rewards and the weight of exiting the test.
_VALUE_COLUMNS = ["weight", "submit_chance", "expected_visits"]
_TERMS_SCHEMA = (
    "test_id long, block long, question_id long, next_id long, is_solved boolean, "
    "weight double, submit_chance double, expected_visits double"
)


def page_moves(tables: Tables) -> DataFrame:
    """Count transitions (``moves``) and their ``submissions`` per test, page and ``next_id``.

    ``next_id`` is null for the transition that ends an attempt. ``first_seen`` and ``first_visit``
    are the minimum start time and visit id in each group.
    """
    transitions = ordered.apply_chunked_window(
        blocks.visits(tables.session_log),
        ATTEMPT_KEY,
        VISIT_ORDER,
        next_id=ordered.lead("question_id"),
    )
    # Keep student_id only on final visits, so the join below matches one row per attempt.
    exit_student_id = when(col("next_id").isNull(), col("student_id")).alias(
        "student_id"
    )
    return (
        transitions.groupBy(*TEST_QUESTION_KEY, "next_id", exit_student_id)
        .agg(
            count("*").alias("count"),
            *(F.min(x).alias(x) for x in (START_TIME, "session_id")),
        )
        .join(blocks.submitted_attempts(tables.test_assignment), ATTEMPT_KEY, "left")
        .groupBy(*TEST_QUESTION_KEY, "next_id")
        .agg(
            F.sum("count").alias("moves"),
            F.sum(when(is_submitted(), col("count")).otherwise(0)).alias("submissions"),
            F.min(START_TIME).alias("first_seen"),
            F.min("session_id").alias("first_visit"),
        )
    )


def _assign_page_blocks(transitions: DataFrame, block_pages: int) -> DataFrame:
    """Return each page's ``visits`` and ``block``, assigning blocks in first-seen order."""
    pages = transitions.groupBy(*TEST_QUESTION_KEY).agg(
        F.sum("moves").alias("visits"),
        *(F.min(x).alias(x) for x in ("first_seen", "first_visit")),
    )
    order_by = ["first_seen", "first_visit", "question_id"]
    numbered = ordered.apply_chunked_window(
        pages, ["test_id"], order_by, place=ordered.position()
    )
    block = floor_div(col("place") - 1, block_pages)
    return numbered.select(*TEST_QUESTION_KEY, "visits", block.alias("block"))


def _initial_terms(transitions: DataFrame, pages: DataFrame) -> DataFrame:
    """Assign each transition to the block of its less visited endpoint.

    This way only high-traffic pages are shared across many blocks.
    """
    source_blocks = pages.select(
        *TEST_QUESTION_KEY, struct("visits", "block").alias("home")
    )
    target_blocks = source_blocks.toDF("test_id", "next_id", "next_home")
    return skew_join(
        skew_join(transitions, source_blocks, TEST_QUESTION_KEY),
        target_blocks,
        ["test_id", "next_id"],
    ).select(
        *TEST_QUESTION_KEY,
        "next_id",
        least("home", "next_home")["block"].alias("block"),
        col("moves").cast("double").alias("weight"),
        col("submissions").cast("double").alias("submit_chance"),
        col("moves").cast("double").alias("expected_visits"),
    )


def _eliminate_pages(matrix: np.ndarray, pages: np.ndarray) -> None:
    """Eliminate ``pages`` in place: solve for each and substitute it into rows that reference it.

    ``matrix`` has one row and one column per page, followed by the ``_VALUE_COLUMNS``.
    """
    size = len(matrix)
    fill_in = np.count_nonzero(matrix[pages], axis=1) * np.count_nonzero(
        matrix[:, pages], axis=0
    )
    for page in pages[np.argsort(fill_in, kind="stable")]:
        row = matrix[page]
        row[page] = 0
        row /= row[: size + 1].sum()
        sources = np.flatnonzero(matrix[:, page])
        targets = np.flatnonzero(row)
        matrix[sources[:, None], targets] += matrix[sources, page, None] * row[targets]
        matrix[sources, page] = 0


def _reduce_block(key: tuple, terms: pa.Table, shared: pa.Table) -> pa.Table:
    """Return a block's terms after eliminating all of its pages except the ``shared`` ones."""
    has_next = terms["next_id"].is_valid().to_numpy()
    source_ids = terms["question_id"].to_numpy()
    target_ids = terms["next_id"].drop_null().to_numpy()
    page_ids = np.union1d(source_ids, target_ids)
    if (size := len(page_ids)) > MAX_PAGES_PER_SOLVE:
        raise ValueError(
            f"test {key[0]} has {size} pages that can only be solved together"
        )
    source = np.searchsorted(page_ids, source_ids)
    target = np.full(len(source_ids), size)
    target[has_next] = np.searchsorted(page_ids, target_ids)
    matrix = np.zeros((size, size + len(_VALUE_COLUMNS)))
    for column, name in zip((target, size + 1, size + 2), _VALUE_COLUMNS):
        np.add.at(matrix, (source, column), terms[name].to_numpy())

    is_solved = ~np.isin(page_ids, shared["page"].to_numpy())
    _eliminate_pages(matrix, np.flatnonzero(is_solved))

    source, target = np.nonzero(
        np.column_stack([matrix[:, :size] > 0, np.ones(size, bool)])
    )
    is_exit = target == size
    reduced = {
        "test_id": pa.repeat(key[0], len(source)),
        "block": pa.repeat(key[1], len(source)),
        "question_id": page_ids[source],
        "next_id": pa.array(page_ids[target % size], mask=is_exit),
        "is_solved": is_solved[source],
        "weight": matrix[source, target],
        "submit_chance": matrix[source, size + 1] * is_exit,
        "expected_visits": matrix[source, size + 2] * is_exit,
    }
    return pa.table(reduced)


def _reduce_blocks(terms: DataFrame) -> DataFrame:
    endpoints = explode(array_compact(array("question_id", "next_id"))).alias("page")
    # Both sides of the cogroup derive from one DataFrame, so alias the keys to avoid ambiguity.
    pages_by_block = terms.select(
        *(col(x).alias(x) for x in ("test_id", "block")), endpoints
    ).distinct()
    multi_block_pages = (
        pages_by_block.groupBy("test_id", "page").count().filter(col("count") > 1)
    )
    shared = skew_join(
        pages_by_block, multi_block_pages, ["test_id", "page"], "left_semi"
    )
    cogrouped = terms.groupBy("test_id", "block").cogroup(
        shared.groupBy("test_id", "block")
    )
    return cogrouped.applyInArrow(_reduce_block, _TERMS_SCHEMA)


def _solve_terms(terms: DataFrame) -> DataFrame:
    """Solve for each page's expected total rewards. ``weight`` becomes its exit probability."""
    reduced = materialize(_reduce_blocks(terms))
    solved = reduced.filter("is_solved")
    remaining = reduced.filter("NOT is_solved")
    direct = solved.filter(col("next_id").isNull()).select(
        *TEST_QUESTION_KEY, *_VALUE_COLUMNS
    )
    if remaining.isEmpty():
        return direct
    shared = _solve_terms(
        remaining.withColumn("block", floor_div(col("block"), _FAN_IN))
    )
    next_values = shared.select(*TEST_QUESTION_KEY, struct(*_VALUE_COLUMNS)).toDF(
        "test_id", "next_id", "value"
    )
    indirect = skew_join(solved, next_values, ["test_id", "next_id"], "inner").select(
        *TEST_QUESTION_KEY,
        *((col("weight") * col("value")[name]).alias(name) for name in _VALUE_COLUMNS),
    )
    sums = (F.sum(name).alias(name) for name in _VALUE_COLUMNS)
    return materialize(
        direct.union(indirect).groupBy(*TEST_QUESTION_KEY).agg(*sums).union(shared)
    )


def page_completion_chance(tables: Tables, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """Return, for each visited page, the probability that a student on it eventually submits and
    the expected number of visits until they submit or stop, including the current one.

    ``block_pages`` only affects performance. The job fails if a page's solution is outside
    ``TOLERANCE`` or a chain needs a block of more than ``MAX_PAGES_PER_SOLVE`` pages.
    """
    ship_library(tables.spark)
    transitions = materialize(page_moves(tables))
    pages = materialize(_assign_page_blocks(transitions, block_pages))
    is_accurate = F.abs(col("weight") - 1) <= TOLERANCE
    error = raise_error(format_string("test %d is not solved exactly", "test_id"))
    probability = when(is_accurate, least("submit_chance", lit(1.0))).otherwise(error)
    return pages.join(
        _solve_terms(_initial_terms(transitions, pages)), TEST_QUESTION_KEY, "left"
    ).select(
        *TEST_QUESTION_KEY,
        "visits",
        probability.alias("submit_chance"),
        "expected_visits",
    )
