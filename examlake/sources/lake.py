"""Storage layers that the jobs of one deployment read from and write to."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from examlake.schema import SESSION_MESSAGES
from examlake.sources.landing import LandingFolders
from examlake.sources.quarantine import Quarantine
from examlake.sources.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold", "errors", "checkpoints")


@dataclass(frozen=True)
class Lake:
    """Raw files, validated tables, published tables, rejected rows and streaming checkpoints."""

    bronze: LandingFolders
    silver: Warehouse
    gold: Warehouse
    quarantine: Quarantine
    checkpoints: str


def open_lake(
    spark: SparkSession,
    root: str,
    locations: Mapping[str, str] | None = None,
    seeds: Mapping[str, str] | None = None,
    table_format: str = "parquet",
    run_date: date | None = None,
) -> Lake:
    """Return a lake with one folder under ``root`` for each of ``LAYERS``.

    Args:
        locations: Location overrides, by layer name.
        seeds: Existing Parquet data used as the initial contents of silver tables, by table name.
        run_date: The date under which rejected rows are stored. Defaults to today.
    """
    layer_uris = {layer: f"{root}/{layer}" for layer in LAYERS} | dict(locations or {})
    # Topic audits read the bronze copy of the topic alongside the silver tables.
    topic_seed = {
        SESSION_MESSAGES.name: f"{layer_uris['bronze']}/{SESSION_MESSAGES.name}"
    }
    return Lake(
        bronze=LandingFolders(spark, layer_uris["bronze"]),
        silver=Warehouse(
            spark, layer_uris["silver"], topic_seed | dict(seeds or {}), table_format
        ),
        gold=Warehouse(spark, layer_uris["gold"], table_format=table_format),
        quarantine=Quarantine(spark, layer_uris["errors"], run_date),
        checkpoints=layer_uris["checkpoints"],
    )
