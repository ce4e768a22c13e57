"""Detect students who repeatedly give the same wrong answers at nearly the same time.

To avoid a full self-join, answers are compared only within a *cell*: a blocking key made of the
test, question, wrong choice and a two-minute time bucket. When a large class takes a test together,
a cell can become dense. Its students are then not paired directly, but regrouped by a second shared
dense cell and, if necessary, a third. Every qualifying pair has either one match in a sparse cell
or three in dense cells, so there are no false negatives. A group that is still large after three
cells consists mostly of true pairs, so the cost scales with the output size.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)

from examlake.functions.integers import floor_div
from examlake.functions.times import SECOND
from examlake.operators.components import symmetrize_edges, connected_components
from examlake.operators.joins import skew_join
from examlake.schema import ATTEMPT_KEY, PAGE_KEY
from examlake.sources.scratch import materialize
from examlake.sources.tables import Tables

MIN_MATCHES = 3
MAX_TIME_GAP = 60 * SECOND
# Cells with more answers than the threshold are dense. TILE_SIZE is a group's target rows per task.
DENSE_CELL_THRESHOLD = 16
TILE_SIZE = 500

_SELECTION_KEY = ["test_id", "question_id", "choice_id"]
_CELL_KEY = [*_SELECTION_KEY, "slot"]
_PAIR_KEY = ["test_id", "student_a", "student_b"]


def _wrong_answers(tables: Tables) -> DataFrame:
    join_keys = ["question_id", "choice_id"]
    distractors = tables.choice.filter(col("is_correct") == 0).select(*join_keys)
    wrong_answers = skew_join(tables.answer, distractors, join_keys, "left_semi")
    return wrong_answers.select(
        *PAGE_KEY, "choice_id", unix_micros("answer_timestamp").alias("time")
    )


def _time_bucket(time: Column) -> Column:
    return floor_div(time, 2 * MAX_TIME_GAP)


def _rename_for_join_side(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {"student_id": f"student_{side}", "time": f"time_{side}"}
    )


def _is_within_time_gap() -> Column:
    return F.abs(col("time_a") - col("time_b")) <= MAX_TIME_GAP


def _explode_to_cells(answers: DataFrame) -> DataFrame:
    """Explode each answer into the two cells within ``MAX_TIME_GAP`` of its timestamp.

    ``is_own`` flags the cell that contains the timestamp.
    """
    time = col("time")
    bucket = explode(
        array(_time_bucket(time - MAX_TIME_GAP), _time_bucket(time + MAX_TIME_GAP))
    )
    is_own = col("slot") == _time_bucket(time)
    return answers.withColumn("slot", bucket).select(
        *PAGE_KEY, time, xxhash64(*_CELL_KEY).alias("group"), is_own.alias("is_own")
    )


def _with_group_size(seats: DataFrame) -> DataFrame:
    """Add each row's group ``size``, dropping singleton groups and those with no ``is_own`` row."""
    sizes = seats.groupBy("group").agg(
        count("*").alias("size"), bool_or("is_own").alias("used")
    )
    pairable_groups = sizes.filter(col("used") & (col("size") > 1)).drop("used")
    return materialize(skew_join(seats, pairable_groups, ["group"], "inner"))


def _pair_up(seats: DataFrame) -> DataFrame:
    """Self-join each group to find student pairs whose answers in its last cell are within
    ``MAX_TIME_GAP``. Each pair is returned once per group."""
    num_tiles = ceil(col("size") / TILE_SIZE)
    probes = seats.filter("is_own").withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    targets = seats.withColumn("tile", pmod(xxhash64("student_id"), num_tiles))
    pairs = _rename_for_join_side(probes, "a").join(
        _rename_for_join_side(targets, "b"), ["test_id", "group", "tile"]
    )
    return pairs.filter(
        (col("student_a") < col("student_b")) & _is_within_time_gap()
    ).select(*_PAIR_KEY)


def _dense_cell_pairs(
    dense_rows: DataFrame, dense_threshold: int
) -> Iterator[DataFrame]:
    """Yield a superset of the pairs that match in at least ``MIN_MATCHES`` dense cells."""
    cell_struct = struct("question_id", "time", "group", "is_own")
    groups = dense_rows
    next_cells = dense_rows.select(*ATTEMPT_KEY, cell_struct.alias("next"))
    for num_cells in range(2, MIN_MATCHES + 1):
        if groups.isEmpty():
            return
        extended = skew_join(groups, next_cells, ATTEMPT_KEY, "inner")
        regrouped = extended.filter(
            col("next.question_id") > col("question_id")
        ).select(
            *ATTEMPT_KEY,
            "next.question_id",
            "next.time",
            xxhash64("group", "next.group").alias("group"),
            (col("is_own") & col("next.is_own")).alias("is_own"),
        )
        with_size = _with_group_size(regrouped)
        is_final = (col("size") <= dense_threshold) | (num_cells == MIN_MATCHES)
        yield _pair_up(with_size.filter(is_final))
        groups = with_size.filter(~is_final)


def find_candidate_pairs(
    wrong_answers: DataFrame, dense_threshold: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Return student pairs that may have at least ``MIN_MATCHES`` matches in ``wrong_answers``."""
    cell_rows = _with_group_size(_explode_to_cells(wrong_answers))
    dense_rows = cell_rows.filter(col("size") > dense_threshold)
    dense_counts = dense_rows.groupBy(*ATTEMPT_KEY).agg(
        count_distinct("question_id").alias("in_crowds")
    )
    sparse_matches = (
        _pair_up(cell_rows.filter(col("size") <= dense_threshold))
        .groupBy(*_PAIR_KEY)
        .count()
    )
    sparse_candidates = skew_join(
        sparse_matches,
        _rename_for_join_side(dense_counts, "a"),
        ["test_id", "student_a"],
    ).filter(col("count") + coalesce("in_crowds", lit(0)) >= MIN_MATCHES)
    dense_attempts = dense_counts.filter(col("in_crowds") >= MIN_MATCHES)
    dense_candidates = _dense_cell_pairs(
        skew_join(dense_rows, dense_attempts, ATTEMPT_KEY, "left_semi"), dense_threshold
    )
    return reduce(
        DataFrame.union, dense_candidates, sparse_candidates.select(*_PAIR_KEY)
    ).distinct()


def suspicious_pairs(
    tables: Tables, dense_threshold: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Return the student pairs in each test with at least ``MIN_MATCHES`` matching wrong answers.

    Cells with more than ``dense_threshold`` answers are treated as dense. The threshold affects
    only performance, not the result.
    """
    answers = materialize(_wrong_answers(tables).filter(col("time").isNotNull()))
    return (
        skew_join(
            find_candidate_pairs(answers, dense_threshold),
            _rename_for_join_side(answers, "a"),
            _PAIR_KEY[:2],
            "inner",
        )
        .join(_rename_for_join_side(answers, "b"), [*_SELECTION_KEY, "student_b"])
        .filter(_is_within_time_gap())
        .groupBy(*_PAIR_KEY)
        .agg(count_distinct("question_id").alias("matches"))
        .filter(col("matches") >= MIN_MATCHES)
    )


def answer_copying_pairs(tables: Tables) -> DataFrame:
    """Return the suspicious pairs with each student's wrong answer count for comparison."""
    wrong_counts = _wrong_answers(tables).groupBy(*ATTEMPT_KEY).count()
    pairs = suspicious_pairs(tables)
    for side in "ab":
        side_counts = _rename_for_join_side(wrong_counts, side).withColumnRenamed(
            "count", f"wrong_{side}"
        )
        pairs = skew_join(pairs, side_counts, ["test_id", f"student_{side}"], "inner")
    return pairs.select(*_PAIR_KEY, "matches", "wrong_a", "wrong_b")


def answer_copying_groups(tables: Tables) -> DataFrame:
    """Group students into connected components of suspicious pairs, within and across tests.

    ``group_id`` is the lowest student id in the component.
    """
    edges = materialize(
        suspicious_pairs(tables).select("student_a", "student_b").distinct()
    )
    components = connected_components(edges, "student_a", "student_b")
    sizes = components.groupBy("component").agg(count("*").alias("group_size"))
    degrees = symmetrize_edges(edges, "student_a", "student_b").groupBy("node").count()
    return skew_join(
        components.join(degrees, "node"), sizes, ["component"], "inner"
    ).select(
        col("node").alias("student_id"),
        col("component").alias("group_id"),
        "group_size",
        col("count").alias("linked_students"),
    )
