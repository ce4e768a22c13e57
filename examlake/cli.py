"""Command-line interface with one subcommand per scheduled or manually triggered job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from examlake import schema
from examlake.functions.times import clock_hours
from examlake.gold import activity as gold_activity
from examlake.gold import backfill, daily, from_topic, session_stats
from examlake.ingest import compaction, deliveries, orphans, recovery
from examlake.models import behaviour, forecast, navigation, predictions, rasch
from examlake.reports import audits, grading
from examlake.reports.index import (
    DAILY_REPORTS,
    ON_DEMAND_REPORTS,
    Report,
    index_by_name,
)
from examlake.session import build_session
from examlake.sources.dated_log import DATED_SESSION_LOG
from examlake.sources.files import Folder
from examlake.sources.lake import LAYERS, Lake, open_lake
from examlake.sources.streams import file_stream, kafka_stream
from examlake.sources.tables import Export
from examlake.sources.warehouse import FORMATS
from examlake.streaming import activity, alerts, dedup, ingest, scoreboard, sittings
from examlake.streaming.runner import Runner

Arguments = argparse.Namespace

TABLES = {spec.name: spec for spec in schema.LOADABLE_TABLES}
REPORTS = {
    **DAILY_REPORTS,
    **ON_DEMAND_REPORTS,
    **index_by_name(
        audits.failed_stores,
        grading.regrade_after_key_change,
        rasch.calibrate_ability_difficulty,
        navigation.page_completion_chance,
        behaviour.cluster_student_behaviour,
        behaviour.detect_unusual_attempts,
        predictions.predict_answer_correctness,
        predictions.predict_attempt_time,
        predictions.predict_non_submission,
        forecast.forecast_hourly_load,
    ),
}
STREAMS: dict[str, Callable[[Lake, Arguments, Runner], StreamingQuery]] = {
    "land": lambda lake, args, runner: ingest.land_messages(
        _read_topic(lake, args), lake.bronze, runner
    ),
    "visits": lambda lake, args, runner: ingest.ingest_visits(
        _read_topic(lake, args), lake, runner, args.processed_time or "clock"
    ),
    "replay": lambda lake, args, runner: ingest.replay_topic(
        _read_topic(lake, args), lake.silver, runner, args.processed_time or "arrival"
    ),
    "quarantine": lambda lake, args, runner: ingest.quarantine_messages(
        _read_topic(lake, args), lake.quarantine, runner
    ),
    "answers": lambda lake, _, runner: ingest.load_answers(
        lake.bronze.stream(schema.ANSWER), lake.silver, lake.quarantine, runner
    ),
    "dedup": lambda lake, args, runner: dedup.deduplicate_visits(
        _read_topic(lake, args), lake.gold, runner
    ),
    "hourly": lambda lake, _, runner: activity.track_hourly_activity(
        lake.silver.log(schema.SESSION_LOG).stream(), lake.gold, runner
    ),
    "progress": lambda lake, _, runner: activity.track_attempt_progress(
        lake.silver.log(schema.SESSION_LOG).stream(), lake.silver, lake.gold, runner
    ),
    "sittings": lambda lake, _, runner: sittings.track_sittings(
        lake.silver.log(schema.SESSION_LOG).stream(), lake.gold, runner
    ),
    "alerts": lambda lake, args, runner: alerts.emit_login_alerts(
        _read_topic(lake, args),
        lake.bronze.stream(schema.USER_SESSION_LOG),
        lake.gold,
        runner,
    ),
    "scoreboard": lambda lake, args, runner: scoreboard.track_scoreboard(
        _read_topic(lake, args), lake.silver, lake.gold, runner
    ),
}


def _instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _stamp(text: str) -> ingest.ProcessedTimeMode:
    return text if text in ("clock", "arrival") else _instant(text)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _selected_specs(args: Arguments) -> list[schema.TableSpec]:
    return [spec for spec in TABLES.values() if spec.name in args.tables]


def _read_topic(lake: Lake, args: Arguments) -> DataFrame:
    if args.brokers:
        options = {"startingOffsets": args.starting_offsets, **dict(args.kafka_option)}
        return kafka_stream(lake.silver.spark, args.brokers, args.topic, **options)
    if args.message_files:
        return file_stream(
            Folder(lake.silver.spark, args.message_files), schema.SESSION_MESSAGES
        )
    raise SystemExit("this job reads the topic: give --brokers or --message-files")


def _bind_report_options(report: Report, options: dict[str, object]) -> Report:
    """Bind the ``options`` that match the report's parameters; exit if a required one is missing."""
    _, *parameters = inspect.signature(report).parameters.values()
    kwargs = {
        p.name: options[p.name] for p in parameters if options.get(p.name) is not None
    }
    for parameter in parameters:
        if parameter.default is parameter.empty and parameter.name not in kwargs:
            raise SystemExit(
                f"{report.__name__} needs --{parameter.name.replace('_', '-')}"
            )
    return partial(report, **kwargs)


def _load(lake: Lake, args: Arguments) -> None:
    """Validate newly landed files and merge them into the silver tables, parent tables first."""
    specs = _selected_specs(args)
    if args.only_missing:
        specs = [spec for spec in specs if not lake.silver.table(spec).exists()]
    deliveries.load_new_files(lake, specs)


def _load_as_new(lake: Lake, args: Arguments) -> None:
    """Insert the rows from a table's newly landed files with newly generated keys."""
    deliveries.load_as_new(lake, TABLES[args.table])


def _check(lake: Lake, _: Arguments) -> None:
    """Quarantine newly landed rows that violate a foreign key, without loading anything."""
    pending_files = deliveries.get_pending_files(lake)
    violations_df = orphans.quarantine_orphans(
        pending_files, lake.silver, lake.quarantine, pending_files.batch()
    )
    violations_df.groupBy("child_table", "error_reason").count().show(truncate=False)


def _retry(lake: Lake, args: Arguments) -> None:
    """Load quarantined rows whose parent rows now exist."""
    for spec in _selected_specs(args):
        if spec.parents:
            recovery.retry_orphans(spec, lake.silver, lake.quarantine)


def _repair(lake: Lake, args: Arguments) -> None:
    """Recover answers lost to failed store calls from the landed topic messages."""
    recovery.repair_failed_stores(lake.silver, lake.quarantine, args.last_load)


def _compact(lake: Lake, args: Arguments) -> None:
    """Merge pending changes into the silver tables and compact the session log's small files."""
    for spec in _selected_specs(args):
        lake.silver.table(spec).compact()
    lake.silver.log(DATED_SESSION_LOG).compact()


def _list_unused(lake: Lake, _: Arguments) -> None:
    """Print the directories of obsolete table versions for a retention job to delete."""
    for folder in (*lake.silver.unused_folders(), *lake.gold.unused_folders()):
        print(folder)


def _compact_log(lake: Lake, args: Arguments) -> None:
    """Rewrite the session log partitioned by date, removing duplicate and invalid rows."""
    log_df = lake.silver.dated_session_log
    compaction.compact_session_log(log_df, lake.silver, lake.quarantine, args.since)


def _publish(lake: Lake, args: Arguments) -> None:
    """Publish reports as gold tables (default: the seven daily reports)."""
    corrections_df = deliveries.get_pending_files(lake, [schema.CHOICE]).read(
        schema.CHOICE
    )
    options = {**vars(args), "landed_choices": corrections_df}
    reports = {
        name: _bind_report_options(REPORTS[name], options) for name in args.reports
    }
    daily.publish_reports(lake.silver, lake.gold, reports).show(
        len(reports), truncate=False
    )


def _refresh_sessions(lake: Lake, args: Arguments) -> None:
    """Refresh the published session statistics."""
    session_stats.refresh_session_stats(lake.silver.session_log, lake.gold, args.since)


def _backfill_activity(lake: Lake, args: Arguments) -> None:
    """Backfill daily activity per test for days with new visits, a date range, or all days."""
    days = backfill.days_between(*args.days) if args.days else None
    if args.since and lake.gold.table(backfill.ACTIVITY_BY_DATE).exists():
        days = backfill.days_with_new_visits(lake.silver, args.since)
    backfill.rebuild_activity(lake.silver, lake.gold, days)


def _summarise_activity(lake: Lake, args: Arguments) -> None:
    """Write the daily activity sketches and their daily, weekly and all-time rollup."""
    log_df = lake.silver.dated_session_log
    summaries_df = gold_activity.publish_daily_activity(log_df, lake.gold, args.since)
    lake.gold.publish("activity_rollup", gold_activity.activity_rollup(summaries_df))


def _topic_to_gold(lake: Lake, args: Arguments) -> None:
    """Process all available messages through bronze, silver and gold, then stop."""
    from_topic.topic_to_gold(
        _read_topic(lake, args), lake, args.processed_time or "clock"
    )


def _stream(lake: Lake, args: Arguments) -> None:
    """Run a streaming job until it terminates."""
    trigger_interval = None if args.once else args.every
    runner = Runner(
        f"{lake.checkpoints}/{args.job}", trigger_interval, args.state_partitions
    )
    STREAMS[args.job](lake, args, runner).awaitTermination()


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    add_option = parser.add_argument
    add_option(
        "--reports",
        nargs="+",
        choices=REPORTS,
        default=list(DAILY_REPORTS),
        metavar="NAME",
    )
    add_option(
        "--clock-hours",
        dest="timer",
        action="store_const",
        const=clock_hours,
        help="count changes of the clock hour instead of exact time",
    )
    add_option(
        "--in-visit-order",
        action="store_true",
        help="sum running times in the order visited",
    )
    add_option(
        "--last-load",
        type=_instant,
        help="when answers and assignments were last loaded",
    )
    add_option(
        "--cutoff", type=_instant, help="predictions learn from before this time"
    )
    add_option("--first-day", type=date.fromisoformat, help="the first day to forecast")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="examlake", description=__doc__)
    parser.add_argument(
        "--root", required=True, help="the folder that holds the layers"
    )
    for layer in LAYERS:
        parser.add_argument(
            f"--{layer}", metavar="URI", help=f"instead of <root>/{layer}"
        )
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of silver and gold"
    )
    parser.add_argument(
        "--seed", metavar="URI", help="an export that silver starts out with"
    )
    parser.add_argument("--run-date", type=date.fromisoformat, help="for rejected rows")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    tables_parser = argparse.ArgumentParser(add_help=False)
    batch_tables = [spec.name for spec in schema.BATCH_TABLES]
    tables_parser.add_argument(
        "--tables", nargs="+", choices=TABLES, default=batch_tables
    )
    topic_parser = argparse.ArgumentParser(add_help=False)
    topic_parser.add_argument("--brokers", help="Kafka bootstrap servers")
    topic_parser.add_argument("--topic", default="visits")
    topic_parser.add_argument(
        "--starting-offsets", default="earliest", help="earliest, latest or JSON"
    )
    topic_parser.add_argument(
        "--kafka-option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    topic_parser.add_argument(
        "--message-files", metavar="URI", help="Parquet messages instead of Kafka"
    )
    topic_parser.add_argument(
        "--processed-time", type=_stamp, help="clock, arrival or an instant"
    )
    since_parser = argparse.ArgumentParser(add_help=False)
    since_parser.add_argument(
        "--since", type=_instant, help="the time of the previous run"
    )

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _load, tables_parser)
    load_parser.add_argument(
        "--only-missing", action="store_true", help="only create absent tables"
    )
    surrogate_key_tables = [name for name, spec in TABLES.items() if not spec.recency]
    add_command("load-as-new", _load_as_new).add_argument(
        "table", choices=surrogate_key_tables
    )
    add_command("check", _check)
    add_command("retry", _retry, tables_parser)
    add_command("repair", _repair).add_argument(
        "--last-load", type=_instant, required=True
    )
    add_command("compact", _compact, tables_parser)
    add_command("compact-log", _compact_log, since_parser)
    add_command("list-unused", _list_unused)
    _add_report_options(add_command("publish", _publish))
    add_command("refresh-sessions", _refresh_sessions, since_parser)
    add_command("summarise-activity", _summarise_activity, since_parser)
    backfill_group = add_command(
        "backfill-activity", _backfill_activity
    ).add_mutually_exclusive_group()
    backfill_group.add_argument(
        "--since", type=_instant, help="the time of the previous run"
    )
    backfill_group.add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    add_command("topic-to-gold", _topic_to_gold, topic_parser)
    stream_parser = add_command("stream", _stream, topic_parser)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", default="1 minute", help="the time between micro-batches"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop when no input is waiting"
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        default=200,
        help="fixed by the job's first start",
    )
    return parser


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command in an existing Spark session."""
    locations = {
        layer: getattr(args, layer) for layer in LAYERS if getattr(args, layer)
    }
    seed_locations = (
        Export(spark, args.seed).locations(schema.STORED_TABLES) if args.seed else None
    )
    args.command(
        open_lake(
            spark, args.root, locations, seed_locations, args.format, args.run_date
        ),
        args,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in a new Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("examlake").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)
