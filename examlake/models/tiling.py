"""Partitions answers for training a model with one parameter per student and per question.

The answers are packed once into cached blocks called *tiles*, which are not shuffled again. The
parameters are hash-partitioned into *shards* and addressed by ``shard`` and ``place`` (the index
within the shard). In each pass, every shard sends each tile the values it needs and receives partial
sums back. Both sides know the order of those numbers, so they are shuffled as plain arrays without
ids.

A tile holds whole tests or parts of large ones, so about one value per attempt and one per question
is sent. The assignment of answers to tiles does not affect the sums.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    collect_list,
    dense_rank,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from examlake.operators.joins import skew_join
from examlake.shipping import ship_library
from examlake.sources.scratch import staged

# Maps each answer's ability, difficulty and correctness to its loss and the first and second
# derivatives with respect to ability. The loss may depend only on ability minus difficulty.
LossTermsFn = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

PARAMETER_KEY = ["shard", "place"]
ANSWERS_PER_TILE = 2**18
PARAMETERS_PER_SHARD = 2**16
# A test with more answers is split by student, and also by question if it has many questions.
ANSWERS_PER_PART = 2**14
QUESTIONS_PER_SECTION = 2**7

_SELECTION_KEY = ["question_id", "choice_id"]
_COUNT_COLUMNS = ["answers", "right_answers"]
# ``students`` and ``questions`` index into ``members``. ``bounds`` holds the offsets of ``shards`` in it.
_TILE_SCHEMA = (
    "tile int, students array<int>, questions array<int>, marks array<boolean>, copies array<int>,"
    " shards array<int>, bounds array<int>, nameless array<int>, members array<struct<"
    "shard: int, is_student: boolean, row_id: long, answers: long, right_answers: long>>"
)
_PARTIAL_SUMS_SCHEMA = (
    "shard int, tile int, loss double, gradient array<double>, curvature array<double>"
)


def _bucket(num_buckets: int | Column, *keys: str | Column) -> Column:
    return pmod(xxhash64(*keys), greatest(lit(num_buckets), lit(1))).cast("int")


def _collect_sorted(*columns: str) -> Column:
    """Collect a group's rows into an array of structs, sorted by the first of ``columns``."""
    return sort_array(collect_list(struct(*columns)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _to_numpy_arrays(row: pa.StructScalar, *names: str) -> list[np.ndarray]:
    return [row[name].values.to_numpy(zero_copy_only=False) for name in names]


def _pack_tile(key: tuple[pa.Scalar], answers: pa.Table, picks: pa.Table) -> pa.Table:
    """Join a tile's answers to the graded selections in ``picks`` and pack them into one row."""
    nullable_int_mapper = {pa.int64(): pd.Int64Dtype()}.get
    graded_pdf = pd.merge(
        *(
            side.to_pandas(types_mapper=nullable_int_mapper)
            for side in (answers, picks)
        ),
        on=_SELECTION_KEY,
    )
    if graded_pdf.empty:
        return pa.table({})
    graded_pdf["right_answers"] = graded_pdf["answers"] * graded_pdf["is_right"]
    by_parameter = pd.concat(
        graded_pdf[_COUNT_COLUMNS].assign(
            shard=graded_pdf[f"{kind}_shard"],
            is_student=kind == "student",
            row_id=graded_pdf[f"{kind}_id"],
        )
        for kind in ("student", "question")
    ).groupby(["shard", "is_student", "row_id"], dropna=False)
    members = by_parameter.sum().reset_index()
    student_indices, question_indices = np.split(
        by_parameter.ngroup().to_numpy(np.int32), 2
    )
    shard_ids, shard_offsets = np.unique(members["shard"], return_index=True)
    arrays = {
        "students": pa.array(student_indices),
        "questions": pa.array(question_indices),
        "marks": pa.array(graded_pdf["is_right"]),
        "copies": pa.array(graded_pdf["answers"], pa.int32()),
        "shards": pa.array(shard_ids, pa.int32()),
        "bounds": pa.array(np.append(shard_offsets, len(members)), pa.int32()),
        "nameless": pa.array(np.flatnonzero(members["row_id"].isna()), pa.int32()),
        "members": pa.RecordBatch.from_pandas(members).to_struct_array(),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"tile": pa.array(key), **list_columns})


def _aggregate_tiles(
    terms: LossTermsFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's partial sums per shard, splitting the tile's loss evenly across its shards."""
    for tile in _rows(batches):
        student_indices, question_indices, values = _to_numpy_arrays(
            tile, "students", "questions", "values"
        )
        is_correct, answer_counts, null_id_indices = _to_numpy_arrays(
            tile, "marks", "copies", "nameless"
        )
        weights = np.where(np.isin(student_indices, null_id_indices), 0, answer_counts)
        loss, gradient, curvature = (
            weights * t
            for t in terms(
                values[student_indices], values[question_indices], is_correct
            )
        )
        sum_by_index = partial(np.bincount, minlength=len(values))
        split_by_shard = partial(pa.ListArray.from_arrays, tile["bounds"].values)
        shard_ids = tile["shards"].values
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "tile": pa.repeat(tile["tile"], len(shard_ids)),
                "loss": np.full(len(shard_ids), loss.sum() / len(shard_ids)),
                "gradient": split_by_shard(
                    sum_by_index(student_indices, gradient)
                    - sum_by_index(question_indices, gradient)
                ),
                "curvature": split_by_shard(
                    sum_by_index(student_indices, curvature)
                    + sum_by_index(question_indices, curvature)
                ),
            }
        )


def _aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per parameter with its sums over all tiles and an equal share of the shard's loss."""
    for shard in _rows(batches):
        parameter_indices, gradient, curvature = _to_numpy_arrays(
            shard, "places", "gradient", "curvature"
        )
        parameters = pa.RecordBatch.from_struct_array(shard["parameters"].values)
        yield pa.record_batch(
            {
                "shard": pa.repeat(shard["shard"], len(parameters)),
                **dict(zip(parameters.column_names, parameters.columns)),
                "loss": np.full(
                    len(parameters), shard["loss"].as_py() / len(parameters)
                ),
                "gradient": np.bincount(parameter_indices, gradient),
                "curvature": np.bincount(parameter_indices, curvature),
            }
        )


@dataclass(frozen=True)
class _CachedTable:
    """A cached table with one row per ``key``, partitioned by that key for co-partitioned joins."""

    rows: DataFrame
    key: str
    partitions: int

    def gather(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate ``rows`` per key, co-partitioned so that joining to this table needs no shuffle."""
        grouped = rows.repartition(self.partitions, self.key).groupBy(self.key)
        # Force a sort-merge join: Spark underestimates the size of long arrays and might broadcast them.
        return grouped.agg(*aggregates).hint("merge")


@contextmanager
def _cache_partitioned(
    rows: DataFrame, key: str, partitions: int
) -> Iterator[_CachedTable]:
    cached_df = rows.repartition(partitions, key).persist()
    try:
        # Downstream plans can rely on the partitioning only once the cache is materialized.
        cached_df.count()
        yield _CachedTable(cached_df, key, partitions)
    finally:
        cached_df.unpersist()


@dataclass(frozen=True)
class Tiling:
    """Answers packed into tiles, as created by ``tiled``.

    Attributes:
        roster: One row per parameter, with ``shard``, ``place``, ``is_student``, ``row_id``,
            ``answers`` and ``right_answers``.
    """

    roster: DataFrame
    _tiles: _CachedTable
    _routes: _CachedTable

    def sums(
        self, parameters_df: DataFrame, terms: LossTermsFn, with_nameless: bool = False
    ) -> DataFrame:
        """Add each parameter's ``gradient``, ``curvature`` and share of the ``loss``.

        ``parameters_df`` must have a row with a ``value`` for every parameter. Answers with a null
        student id are excluded unless ``with_nameless`` is set.
        """
        passthrough_cols = [
            name for name in parameters_df.columns if name not in PARAMETER_KEY
        ]
        shard_parameters_df = self._routes.gather(
            parameters_df,
            _collect_sorted("place", *passthrough_cols).alias("parameters"),
        )
        shards_df = self._routes.rows.join(shard_parameters_df, "shard")
        tiles_df = self._tiles.rows.join(self._values_per_tile(shards_df), "tile")
        if with_nameless:
            tiles_df = tiles_df.withColumn("nameless", array().cast("array<int>"))
        partial_sums_df = self._routes.gather(
            tiles_df.mapInArrow(partial(_aggregate_tiles, terms), _PARTIAL_SUMS_SCHEMA),
            F.sum("loss").alias("loss"),
            _collect_sorted("tile", "gradient", "curvature").alias("sums"),
        )
        placeholder_cols = (
            lit(0.0).alias(name) for name in ("loss", "gradient", "curvature")
        )
        return (
            shards_df.join(partial_sums_df, "shard")
            .select(
                "shard",
                "parameters",
                "loss",
                flatten("routes.places").alias("places"),
                flatten("sums.gradient").alias("gradient"),
                flatten("sums.curvature").alias("curvature"),
            )
            .mapInArrow(
                _aggregate_shards,
                parameters_df.select(
                    *PARAMETER_KEY, *passthrough_cols, *placeholder_cols
                ).schema,
            )
        )

    def _values_per_tile(self, shards: DataFrame) -> DataFrame:
        def build_message(route: Column) -> Column:
            values = transform(
                route["places"], lambda index: col("parameters")[index]["value"]
            )
            return struct(route["tile"].alias("tile"), values.alias("values"))

        messages_df = shards.select("shard", inline(transform("routes", build_message)))
        values = flatten(_collect_sorted("shard", "values")["values"])
        return self._tiles.gather(messages_df, values.alias("values"))


def _choose_tile_and_shard_counts(answers: DataFrame) -> tuple[int, int]:
    """Return tile and shard counts that are high enough to bound their size and use all cores."""
    num_parameters = approx_count_distinct("student_id") + approx_count_distinct(
        "question_id"
    )
    min_counts = answers.agg(
        F.count("*") / ANSWERS_PER_TILE, num_parameters / PARAMETERS_PER_SHARD
    ).first()
    num_cores = answers.sparkSession.sparkContext.defaultParallelism
    return tuple(max(math.ceil(count), num_cores) for count in min_counts)


def _find_large_tests(answers: DataFrame) -> DataFrame:
    """Return the tests that must be split, with their numbers of ``parts`` and ``sections``."""
    num_questions = approx_count_distinct("question_id", rsd=0.2)
    split_counts_df = answers.groupBy("test").agg(
        ceil(F.count("*") / ANSWERS_PER_PART).alias("parts"),
        ceil(num_questions / QUESTIONS_PER_SECTION).alias("sections"),
    )
    return split_counts_df.where(col("parts") > 1)


def _assign_tiles(
    answers: DataFrame, large_tests_df: DataFrame, num_tiles: int
) -> DataFrame:
    """Assign each answer to a ``tile``."""
    part = _bucket(col("parts"), "student_id", _bucket(col("sections"), "question_id"))
    tile = _bucket(num_tiles, "test", part).alias("tile")
    return skew_join(answers, large_tests_df, ["test"]).select(
        tile, "student_id", *_SELECTION_KEY
    )


def _pack_tiles(
    answers: DataFrame, picks: DataFrame, num_tiles: int, shards: int
) -> DataFrame:
    """Return one row per tile. Duplicate answers are collapsed into counts to keep tiles small."""
    grouped = answers.repartition(num_tiles, "tile").groupBy(*answers.columns)
    shard_cols = {
        f"{kind}_shard": _bucket(shards, f"{kind}_id")
        for kind in ("student", "question")
    }
    counts_df = grouped.agg(F.count("*").alias("answers")).withColumns(shard_cols)
    # Both sides derive from the same table, so Spark needs fresh aliases to disambiguate their columns.
    counts_df, picks = (side.toDF(*side.columns) for side in (counts_df, picks))
    return (
        counts_df.groupBy("tile")
        .cogroup(picks.groupBy("tile"))
        .applyInArrow(_pack_tile, _TILE_SCHEMA)
    )


def _tile_parameters(tiles_df: DataFrame) -> DataFrame:
    """Return each tile's parameters with their index in the tile (``slot``) and shard (``place``)."""
    members_df = tiles_df.select("tile", posexplode("members").alias("slot", "member"))
    index_in_shard = (
        dense_rank().over(Window.partitionBy("shard").orderBy("is_student", "row_id"))
        - 1
    )
    return members_df.select("tile", "slot", "member.*").withColumn(
        "place", index_in_shard
    )


def _routes(members: DataFrame) -> DataFrame:
    """Build each shard's routing table: the parameter indices each tile needs, in that tile's order."""
    parameter_indices = _collect_sorted("slot", "place")["place"].alias("places")
    per_tile_df = (
        members.repartition("shard").groupBy("shard", "tile").agg(parameter_indices)
    )
    return per_tile_df.groupBy("shard").agg(
        _collect_sorted("tile", "places").alias("routes")
    )


@contextmanager
def tiled(
    answers: DataFrame, grade: Callable[[DataFrame], DataFrame]
) -> Iterator[Tiling]:
    """Pack ``answers`` into tiles that stay cached for the duration of the ``with`` block.

    ``grade`` receives rows with a ``question_id`` and a ``choice_id``. It filters them to those that
    should be used and adds ``is_right``. It sees each selection once per tile, regardless of how
    many students made it.
    """
    ship_library(answers.sparkSession)
    num_tiles, num_shards = _choose_tile_and_shard_counts(answers)
    # Hashing lets a null test id be grouped and joined like any other.
    answers = answers.withColumn("test", xxhash64("test_id"))
    with ExitStack() as stack:
        enter_context = stack.enter_context
        assigned_df = _assign_tiles(
            answers, enter_context(staged(_find_large_tests(answers))), num_tiles
        )
        selections_df = grade(assigned_df.select("tile", *_SELECTION_KEY).distinct())
        packed_df = enter_context(
            staged(_pack_tiles(assigned_df, selections_df, num_tiles, num_shards))
        )
        members_df = enter_context(staged(_tile_parameters(packed_df)))
        counts = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        yield Tiling(
            members_df.groupBy(*PARAMETER_KEY, "is_student", "row_id").agg(*counts),
            enter_context(
                _cache_partitioned(packed_df.drop("members"), "tile", num_tiles)
            ),
            enter_context(_cache_partitioned(_routes(members_df), "shard", num_shards)),
        )
