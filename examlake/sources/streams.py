"""Streaming sources: the Kafka visit topic, file folders and ordered archive replays."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from examlake.schema import TableSpec
from examlake.sources.files import Folder
from examlake.sources.scratch import new_temporary_folder
from examlake.sources.tables import Export

# Approximate micro-batch size per core when processing a backlog.
BYTES_PER_CORE = 64 * 1024 * 1024
MESSAGES_PER_CORE = 500_000
_MIN_FILE_BYTES = 256 * 1024
# By default, Spark ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def to_messages(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka record columns to the ``session_messages`` column names."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        col("timestamp").alias("msg_time"),
        col("value").alias("msg_value"),
    )


def kafka_stream(
    spark: SparkSession, brokers: str, topic: str, **options: str
) -> DataFrame:
    """Stream the visit topic, starting at the earliest offset unless ``options`` override it.

    Requires Spark's Kafka connector on the cluster.
    """
    source_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": MESSAGES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        **options,
    }
    return to_messages(spark.readStream.load(format="kafka", **source_options))


def file_stream(location: Folder, spec: TableSpec) -> DataFrame:
    """Stream a Parquet file, or a folder's files recursively as they arrive, reading each once."""
    spark = location.spark
    reader = spark.readStream.schema(spec.schema).options(
        recursiveFileLookup=True,
        maxFileAge=_UNLIMITED_FILE_AGE,
        maxBytesPerTrigger=BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    # The file source accepts a single file only as a glob pattern.
    uri = location.uri
    return reader.parquet(f"{uri[:-1]}[{uri[-1]}]" if location.is_file() else uri)


def replay_table(export: Export, spec: TableSpec) -> DataFrame:
    """Replay an archived table as a stream, for jobs that do not depend on row order."""
    return file_stream(Folder(export.spark, export.location(spec.name)), spec)


def _parse_task_number(file_name: str) -> int:
    """Extract the task number from a ``part-<number>-...`` file name."""
    return int(file_name.split("-")[1])


def replay_in_order(
    export: Export,
    spec: TableSpec,
    arrival_columns: Sequence[str],
    min_batches: int = 2,
) -> DataFrame:
    """Replay an archived table as a stream with micro-batches ordered by ``arrival_columns``.

    A watermarked job would drop rows if the archive's files arrived out of order, and would hold
    the entire archive in state if they arrived all at once. The rows are therefore copied into
    files range-partitioned by arrival time, which are streamed oldest first. Storage that cannot
    set file modification times falls back to a single micro-batch, which is still correct.
    """
    spark = export.spark
    total_bytes = Folder(spark, export.location(spec.name)).size()
    max_files_by_size = 1 + total_bytes // (min_batches * _MIN_FILE_BYTES)
    files_per_batch = min(spark.sparkContext.defaultParallelism, max_files_by_size)
    num_batches = max(
        min_batches, math.ceil(total_bytes / (files_per_batch * BYTES_PER_CORE))
    )

    folder = new_temporary_folder(spark)
    # The row id is a tiebreaker, so a burst of rows with one arrival time can span several files.
    df = export.read(spec).withColumn("_serial", monotonically_increasing_id())
    partitioned_df = df.repartitionByRange(
        num_batches * files_per_batch, *arrival_columns, "_serial"
    )
    partitioned_df.drop("_serial").write.option("maxRecordsPerFile", 0).parquet(
        folder.uri
    )
    folder.discard_at_exit()

    reader = spark.readStream.schema(spec.schema).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if folder.date_files(sorted(folder.names(), key=_parse_task_number)):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder.uri)
