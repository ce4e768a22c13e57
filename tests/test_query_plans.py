"""Test physical plan properties that only matter at scale, using small datasets."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, spark_partition_id

from examlake.functions.messages import extract_valid_events
from examlake.gold import daily
from examlake.ingest import checks, deliveries
from examlake.models import rasch
from examlake.operators.joins import skew_join, salted_join
from examlake.operators.keyed import merge
from examlake.reports import blocks, completion, questions, timelines
from examlake.reports.index import DAILY_REPORTS, ON_DEMAND_REPORTS
from examlake.schema import (
    ANSWER,
    ATTEMPT_KEY,
    BATCH_TABLES,
    SESSION_LOG,
    STUDENT,
    TEST,
    VISIT_ORDER,
)
from examlake.session import temporary_settings
from examlake.sources.landing import ExportedLanding
from examlake.sources.scratch import IterationStore
from examlake.sources.tables import Export
from examlake.streaming import alerts
from tests.support import assert_same_rows, write_rows

REPORTS = {**DAILY_REPORTS, **ON_DEMAND_REPORTS}
# These reports compute a global aggregate or sort one row per calendar minute.
SINGLE_PARTITION_REPORTS = {
    "tests_started",
    "tests_completed",
    "tests_incomplete",
    "topic_log_reconciliation",
    "test_stats",
    "peak_concurrency",
    "ingestion_outages",
}


def override_spark_conf(spark, **settings):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in settings.items()
    }
    return temporary_settings(spark, {}, overrides)


def strip_initial_plans(plan: str) -> str:
    """Remove the initial plans that AQE replaced from the query and its subqueries."""
    output_lines, skip_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is None or depth < skip_depth:
            skip_depth = depth if "== Initial Plan ==" in line else None
            output_lines.append(line)
    return "\n".join(output_lines)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's plan with automatic broadcast joins disabled."""

    def explain(df, run: bool = False, mode: str = "simple") -> str:
        if run:
            df.collect()
        df.explain(mode)
        return strip_initial_plans(capsys.readouterr().out)

    with override_spark_conf(spark, autoBroadcastJoinThreshold=-1):
        yield explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_are_distributed_and_avoid_python_udfs(classroom_export, plan_of, name):
    plan = plan_of(REPORTS[name](classroom_export))
    assert not re.search("NestedLoop|Cartesian|Python|Pandas", plan)
    # Apart from Bloom filters, only the bounded hot key list for the wide table is broadcast.
    broadcasts = [
        join for join in re.findall("BroadcastHashJoin.*", plan) if "_word" not in join
    ]
    assert bool(broadcasts) == (name == "test_stats")
    assert ("SinglePartition" in plan) == (name in SINGLE_PARTITION_REPORTS)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, plan_of):
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 1, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = df.groupBy("key").count()
    with override_spark_conf(
        spark,
        adaptive_coalescePartitions_initialPartitionNum=20,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="20k",
        adaptive_advisoryPartitionSizeInBytes="20k",
    ):
        baseline_plan, skew_join_plan = (
            plan_of(
                joined_df.groupBy("key", "count").agg(F.max("value")).groupBy().max(),
                run=True,
            )
            for joined_df in (
                df.join(counts_df, "key"),
                skew_join(df, counts_df, ["key"], "inner"),
            )
        )
    assert "skew=true" in skew_join_plan and "skew=true" not in baseline_plan


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition after the final shuffle.

    All columns are computed so that column pruning cannot change the plan.
    """
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toArrow()["task"]
    return partition_ids.to_pandas().value_counts().max() / len(partition_ids)


@pytest.fixture
def fixed_tasks(spark):
    """Use 30 shuffle partitions and disable automatic broadcast joins and AQE."""
    with override_spark_conf(
        spark,
        adaptive_enabled=False,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=30,
    ):
        yield


def test_salted_join_splits_hot_key_without_aqe(spark, fixed_tasks):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 1, id) AS key", "id")
    lookup_df = (
        spark.range(0, 30_000, 1)
        .where("id % 2 = 1")
        .selectExpr("id AS key", "-id AS value")
    )
    salted_df = salted_join(df, lookup_df, ["key"], ["id"])
    baseline_df = df.join(lookup_df, "key", "left")
    assert (
        get_max_partition_fraction(salted_df)
        < 0.05
        < 0.33
        < get_max_partition_fraction(baseline_df)
    )
    assert_same_rows(salted_df, baseline_df)


def test_visit_timeline_spreads_identical_timestamps_across_partitions(
    spark, tmp_path, fixed_tasks
):
    time_expr = "timestamp_seconds(if(id % 3 = 0, 0, id))"
    id_exprs = "id", "1L", "if(id % 3 = 0, -1, id div 20)", "id % 24"
    log_df = (
        spark.range(450_000)
        .selectExpr(*id_exprs, time_expr, time_expr, time_expr)
        .toDF(*SESSION_LOG.columns)
    )
    log_df.write.parquet(str(tmp_path / "session_log.parquet"))
    timeline_df = timelines.visit_timeline(Export(spark, str(tmp_path)))
    numbered_df = timeline_df.select("session_id", "visit_no")
    assert get_max_partition_fraction(numbered_df) < 0.15
    expected_visit_no = row_number().over(
        Window.partitionBy(*ATTEMPT_KEY).orderBy(*VISIT_ORDER)
    )
    assert numbered_df.exceptAll(
        log_df.select("session_id", expected_visit_no)
    ).isEmpty()


def test_pending_alerts_spread_skewed_attempt_across_partitions(
    spark, lake, fixed_tasks
):
    answer_exprs = (
        "0",
        "id",
        "1L",
        "1L",
        "1L",
        "timestamp_seconds(0)",
        "timestamp(NULL)",
    )
    skewed_df = (
        spark.range(150_000)
        .selectExpr(*answer_exprs)
        .toDF(*alerts.RECENT_EVENTS.columns)
    )
    lake.gold.table(alerts.RECENT_EVENTS).replace(skewed_df)
    assert get_max_partition_fraction(alerts.pending_alerts(lake.gold)) < 0.35


class ReadCountingExport(Export):
    log_reads = 0

    def read(self, spec):
        self.log_reads += spec is SESSION_LOG
        return super().read(spec)


def test_daily_reports_read_session_log_once(spark, classroom_export, lake):
    for job in (
        questions.question_stats,
        lambda tables: daily.publish_reports(tables, lake.gold),
    ):
        result_df = job(tables := ReadCountingExport(spark, classroom_export.folder))
        assert tables.log_reads == 1
        assert not any("session_log" in path for path in result_df.inputFiles())


def test_daily_reports_aggregate_attempts_once_and_do_not_reread_output(
    classroom_export, lake, monkeypatch
):
    monkeypatch.setattr(
        blocks, "attempt_totals", totals_spy := Mock(wraps=blocks.attempt_totals)
    )
    summary_df = daily.publish_reports(classroom_export, lake.gold)
    assert totals_spy.call_count == 1
    assert not summary_df.inputFiles()


def test_question_timeline_scans_session_log_and_answers_once(
    disorderly_export, plan_of
):
    assert (
        plan_of(timelines.question_timeline(disorderly_export), run=True).count(
            "FileScan"
        )
        == 2
    )


def test_question_stats_branches_share_sample_and_reuse_exchanges(
    disorderly_export, plan_of
):
    plan = plan_of(questions.question_stats(disorderly_export), run=True)
    assert len(re.findall(r"FileScan parquet \[[^\]]*session_start_time", plan)) == 3
    assert len(re.findall("ReusedExchange.*_chunk", plan)) == 2


def test_ordered_scan_reads_and_shuffles_input_once(disorderly_export, plan_of):
    plan = plan_of(timelines.visit_timeline(disorderly_export), run=True)
    assert plan.count("FileScan") == 1
    assert re.search("ReusedExchange.*_chunk", plan)


@pytest.mark.parametrize("spec", BATCH_TABLES, ids=lambda spec: spec.name)
def test_check_batch_scans_batch_and_each_parent_table_once(
    disorderly_export, plan_of, spec
):
    batch_df = ExportedLanding(disorderly_export).read(spec)
    plan = plan_of(checks.check_batch(batch_df, spec, disorderly_export), run=True)
    assert plan.count("FileScan") == 1 + len(spec.parents)


def test_claimed_file_log_is_scanned_once_for_all_tables(lake, tmp_path, plan_of):
    def write_landing_files(filename: str) -> None:
        for spec in (TEST, STUDENT):
            write_rows(tmp_path / "bronze" / spec.name / filename, spec.schema, [(1,)])

    write_landing_files("first.parquet")
    deliveries.load_new_files(lake, [TEST, STUDENT])
    write_landing_files("second.parquet")
    deliveries.load_new_files(lake, [TEST])
    unclaimed_df = deliveries._list_unclaimed_files(lake, [TEST, STUDENT], 2)
    assert plan_of(unclaimed_df, run=True).count("FileScan parquet") == 1
    assert_same_rows(
        unclaimed_df.select("table_name", "path"),
        [("student", "student/second.parquet")],
    )


def test_upsert_shuffles_only_target_rows_that_may_match(classroom_export, plan_of):
    target_df = classroom_export.answer
    plan = plan_of(merge(target_df, target_df.where("student_id = 1"), ANSWER))
    assert "SortMergeJoin" not in plan
    assert re.search(r"Union\n[^\n]*BroadcastHashJoin.*LeftAnti", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(classroom_export, plan_of):
    plan = plan_of(completion.tests_completed(classroom_export), mode="formatted")
    assert "IsNotNull(submission_date)" in plan
    assert (
        "ReadSchema: struct<test_id:bigint,student_id:bigint,submission_date:timestamp>"
        in plan
    )


def test_unused_page_metrics_are_pruned(classroom_export, plan_of):
    assert "session_id" not in plan_of(timelines.overtime_submissions(classroom_export))


def test_leaderboards_apply_group_limit_before_shuffle(classroom_export, plan_of):
    plan = plan_of(questions.question_leaderboards(classroom_export))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_event_filters_do_not_reparse_json(classroom_export, plan_of):
    events_df = extract_valid_events(classroom_export.session_messages).where(
        "choice_id > 0 AND test_id = 1"
    )
    assert plan_of(events_df).count("from_json") == 1


def get_shuffle_bytes(node) -> int:
    """Return the total uncompressed shuffle size of an executed plan, in bytes."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return get_shuffle_bytes(node.executedPlan())
    if name.endswith("QueryStage"):
        return get_shuffle_bytes(node.plan())
    node_bytes = node.metrics().apply("dataSize").value() if name == "Exchange" else 0
    children = node.children()
    return node_bytes + sum(
        get_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )


def test_calibration_iteration_does_not_shuffle_answers(spark, export_of, monkeypatch):
    ids = range(400)
    answers = [
        (f"{s}-1-{q}", 1, s, q, q if s > q else -1, None) for s in ids for q in ids
    ]
    export = export_of(answer=answers, choice=[(q, q, None, 1) for q in ids])
    original_advance = IterationStore.advance
    shuffle_sizes = []

    def record_shuffle_and_advance(store, df):
        df.collect()
        shuffle_sizes.append(get_shuffle_bytes(df._jdf.queryExecution().executedPlan()))
        return original_advance(store, df)

    monkeypatch.setattr(IterationStore, "advance", record_shuffle_and_advance)
    with override_spark_conf(spark, autoBroadcastJoinThreshold=-1):
        with pytest.raises(RuntimeError, match="did not converge"):
            rasch.calibrate_ability_difficulty(export, max_passes=2)
    assert len(shuffle_sizes) == 2
    assert 0 < min(shuffle_sizes) and max(shuffle_sizes) < len(answers)
