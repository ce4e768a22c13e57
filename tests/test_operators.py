"""Tests that compare the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from examlake.functions import times
from examlake.functions.integers import floor_div
from examlake.operators import joins, ordered
from examlake.operators.components import connected_components
from examlake.operators.keyed import latest_per_key, top_k
from examlake.operators.numbering import get_max_key, add_sequential_ids
from examlake.operators.quantiles import medians, nearest_rank, values_at_positions
from examlake.operators.thinning import pre_deduplicate
from examlake.schema import BIGINT, TIMESTAMP, columns
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    create_df,
    collect_sorted_rows,
)

quick_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)
# Cover duplicate values, values that share a histogram bucket, and values of any magnitude.
duration_strategy = (
    st.integers(-3, 3) | st.integers(10**9, 10**9 + 9) | st.integers(-(2**61), 2**61)
)


def create_bigint_df(spark, column_names: str, rows):
    return create_df(
        spark, columns(**dict.fromkeys(column_names.split(), BIGINT)), rows
    ).repartition(3)


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


@pytest.mark.parametrize(
    ("chunk_width", "part_rows"), [(1, 999), (7, 1), (1000, 999), (1000, 4)]
)
def test_chunked_window_matches_plain_window_for_any_chunk_size(
    spark, monkeypatch, chunk_width, part_rows
):
    monkeypatch.setattr(ordered, "PART_ROWS", part_rows)
    rng = random.Random(chunk_width)
    rows = [
        (
            rng.choice([1, 1, 2, n]),
            rng.randrange(-20, 20),
            n,
            rng.choice([None, *range(9)]),
        )
        for n in range(200)
    ]
    df = create_bigint_df(spark, "key time serial value", [*rows, (None, 0, 0, 0)])
    chunk = floor_div(col("time"), chunk_width)
    windowed_df = ordered.apply_chunked_window(
        df,
        ["key"],
        ["time", "serial"],
        chunk,
        position=ordered.position(),
        total=ordered.running_sum("serial"),
        first=ordered.first("serial"),
        previous=ordered.lag("serial"),
        following=ordered.lead("serial"),
        highest=ordered.max_before("value"),
        last_two=ordered.collect_preceding("value", 2),
    )
    with_ties_df = ordered.apply_chunked_window(
        df, ["key"], ["time"], chunk, highest=ordered.max_strictly_before("serial")
    )

    expected, expected_with_ties = [], []
    for key, group in group_by_key(rows).items():
        group.sort()
        _, serials, values = map(list, zip(*group))
        for i, row in enumerate(group):
            preceding_max = max((v for v in values[:i] if v is not None), default=None)
            lag_and_lead = [None, *serials, None][i : i + 3 : 2]
            window_values = (
                i + 1,
                sum(serials[: i + 1]),
                serials[0],
                *lag_and_lead,
                preceding_max,
                values[:i][-2:],
            )
            expected.append((key, *row, *window_values))
            earlier_serials = (serial for time, serial, _ in group if time < row[0])
            expected_with_ties.append((key, *row, max(earlier_serials, default=None)))
    assert_same_rows(windowed_df, expected)
    assert_same_rows(with_ties_df, expected_with_ties)


def test_as_of_join_matches_latest_row_with_unbounded_lookback(spark):
    left_rows = [
        (1, utc_timestamp("09:59")),
        (1, utc_timestamp("10:00")),
        (1, utc_timestamp("10:30")),
        (1, utc_timestamp("08:00", 40)),
    ]
    right_rows = [
        (1, utc_timestamp("10:00"), 7),
        (1, utc_timestamp("10:00"), 8),
        (1, utc_timestamp("10:31"), 3),
        (1, None, 9),
        (None, utc_timestamp("09:00"), 9),
    ]
    joined_df = ordered.as_of_join(
        create_df(
            spark,
            columns(key=BIGINT, time=TIMESTAMP),
            [*left_rows, left_rows[2], (2, utc_timestamp("12:00"))],
        ),
        create_df(
            spark, columns(key=BIGINT, marked=TIMESTAMP, mark_id=BIGINT), right_rows
        ),
        ["key"],
        "time",
        "marked",
    )
    assert_same_rows(
        joined_df,
        [
            (1, utc_timestamp("09:59"), None, None),
            (1, utc_timestamp("10:00"), utc_timestamp("10:00"), 8),
            (1, utc_timestamp("10:30"), utc_timestamp("10:00"), 8),
            (1, utc_timestamp("10:30"), utc_timestamp("10:00"), 8),
            (1, utc_timestamp("08:00", 40), utc_timestamp("10:31"), 3),
            (2, utc_timestamp("12:00"), None, None),
        ],
    )


@quick_settings
@given(
    st.lists(st.tuples(st.integers(0, 3), st.none() | duration_strategy), min_size=40)
)
@example([(1, value) for value in range(10**6, 10**6 + 100)] + [(2, None), (3, -5)])
def test_order_statistics_are_exact(spark, rows):
    df = create_bigint_df(spark, "key value", rows)
    non_null_groups = group_by_key(row for row in rows if row[1] is not None)
    sorted_groups = {
        key: sorted(value for (value,) in group)
        for key, group in non_null_groups.items()
    }
    positions = {"p95": nearest_rank(95), "last": lambda size: size}
    assert_same_rows(
        values_at_positions(df, ["key"], "value", positions),
        [
            (key, len(v), v[-(-95 * len(v) // 100) - 1], v[-1])
            for key, v in sorted_groups.items()
        ],
    )
    assert_same_rows(
        medians(df, ["key"], "value"),
        [
            (key, len(v), float(statistics.median(v)))
            for key, v in sorted_groups.items()
        ],
    )


def test_latest_per_key_ranks_null_lowest_and_breaks_ties_by_other_columns(spark):
    rows = [
        (1, 9, None),
        (1, 2, -5),
        (1, 3, -5),
        (2, None, None),
        (None, 1, 1),
        (None, 1, 2),
    ]
    latest_df = latest_per_key(
        create_bigint_df(spark, "key other time", rows), ["key"], ["time"]
    )
    assert_same_rows(latest_df, [(1, 3, -5), (2, None, None), (None, 1, 2)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_on_mixed_int_and_bigint_keys(spark, how):
    left_df = create_bigint_df(
        spark, "key value", [(1, 1), (1, 1), (-2, 2), (3, 3), (None, 4)]
    )
    right_df = create_bigint_df(
        spark, "key other", [(1, 5), (1, 6), (-2, 7), (2**40, 8), (None, 9)]
    )
    int_key_df = left_df.withColumn("key", col("key").cast("int"))
    assert_same_rows(
        joins.skew_join(int_key_df, right_df, ["key"], how),
        int_key_df.join(right_df, "key", how),
    )


def test_salting_distributes_hot_key_and_preserves_join_result(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 100)
    skewed_df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS value")
    salter = joins.HotKeySalter(skewed_df.groupBy("key").count())
    salted_df = salter.scatter(skewed_df)
    replicated_df = salter.replicate(lookup_df)

    assert (
        max(
            n for *_, n in collect_sorted_rows(salted_df.groupBy("key", "salt").count())
        )
        < 150
    )
    assert replicated_df.count() == lookup_df.count() + 10
    joined_df = salted_df.join(replicated_df, ["key", "salt"], "left").drop("salt")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))


def test_small_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 8)
    df = spark.range(-2000, 2000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 100 = 0").selectExpr("int(key) AS key")
    candidate_rows = collect_sorted_rows(joins.bloom_filter(df, keys_df, ["key"]))
    assert set(collect_sorted_rows(keys_df)) <= set(candidate_rows)
    assert len(candidate_rows) == len(set(candidate_rows)) < 500
    assert_same_rows(
        candidate_rows
        + collect_sorted_rows(joins.bloom_filter_complement(df, keys_df, ["key"])),
        df,
    )


def test_top_k_keeps_all_rows_of_groups_smaller_than_k(spark):
    df = create_bigint_df(spark, "key value", [(1, 5), (1, 7), (1, 6), (2, 1)])
    assert collect_sorted_rows(top_k(df, ["key"], [desc("value")], 2)) == [
        (1, 6, 2),
        (1, 7, 1),
        (2, 1, 1),
    ]


def test_pre_deduplicate_keeps_max_row_per_key(spark):
    duplicate_keys_df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "id % 7 AS a", "id % 2 AS key", "id"
    )
    actual = collect_sorted_rows(pre_deduplicate(duplicate_keys_df, ["key"]))
    assert len(actual) == 6
    for key in (0, 1):
        assert max((n % 7, key, n) for n in range(key, 3000, 2)) in actual


def test_sequential_ids_are_consecutive_across_skewed_partitions(spark):
    df = (
        spark.range(0, 1000, numPartitions=7)
        .filter("id < 10 OR id > 600")
        .selectExpr("id % 3 v")
    )
    rows_with_ids = collect_sorted_rows(add_sequential_ids(df, "n", after=2**40))
    assert [n for n, _ in rows_with_ids] == list(range(2**40 + 1, 2**40 + 410))
    assert sorted((v,) for _, v in rows_with_ids) == collect_sorted_rows(df)


def test_get_max_key(spark):
    assert get_max_key(spark.range(0), "id") == 0
    assert get_max_key(spark.range(-9, -3), "id") == -4


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(400, 450)), (7000, 7000)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1100, 1200)) for _ in range(90)]
    edges += [edge[::-1] for edge in edges[:20]]

    component_by_node = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(create_bigint_df(spark, "a b", edges), "a", "b")
    assert_same_rows(
        actual_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def test_datetime_functions_use_utc_before_and_after_epoch(spark):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    timestamps = [
        epoch - timedelta(microseconds=1),
        epoch,
        utc_timestamp("23:59:59.999999"),
        utc_timestamp("00:00", 10**6),
    ]
    df = create_df(spark, columns(t=TIMESTAMP), [(t,) for t in timestamps])
    assert_same_rows(
        df.select(times.utc_date("t"), times.utc_hour("t"), times.hour_start("t")),
        [
            (t.date(), t.hour, t.replace(minute=0, second=0, microsecond=0))
            for t in timestamps
        ],
    )


def test_sum_durations_does_not_overflow(spark):
    assert spark.range(4).agg(times.sum_durations(lit(2**62))).first()[0] == 2.0**64
