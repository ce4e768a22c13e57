"""Forecasts hourly visit traffic from its weekly and daily seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    timestamp_micros,
    try_divide,
)

from examlake.functions.integers import floor_div
from examlake.functions.times import HOUR, time_bucket
from examlake.sources.tables import Tables

_HOURS_PER_WEEK = 7 * 24


def _weekly_profile(history: DataFrame, decay: float) -> DataFrame:
    """Return ``forecast_rows`` for each hour-of-week ``slot``.

    ``history`` holds the hourly loads before the forecast starts, so its hours are negative.
    """
    hour = col("hour")
    day = floor_div(col("slot"), 24)
    weight = F.pow(lit(decay), -1 - floor_div(hour, _HOURS_PER_WEEK))
    observed = history.groupBy(pmod(hour, lit(_HOURS_PER_WEEK)).alias("slot")).agg(
        F.sum(weight * col("actual_rows")).alias("load"),
        F.min(hour).alias("first_hour"),
    )
    # Only 168 rows remain regardless of traffic volume, so a single-partition window is safe.
    slots = (
        history.sparkSession.range(_HOURS_PER_WEEK)
        .toDF("slot")
        .join(observed, "slot", "left")
    )
    global_window = Window.partitionBy(lit(0))
    first_day = floor_div(F.min("first_hour").over(global_window), 24)
    # Total weight of this weekday's dates since traffic began, including dates with no traffic.
    exposure = (1 - F.pow(lit(decay), floor_div(day - first_day, 7))) / (1 - decay)

    def mean_daily_load(window: WindowSpec) -> Column:
        return try_divide(
            F.sum("load").over(window), F.sum("exposure").over(window) / 24
        )

    hour_window = Window.partitionBy(col("slot") % 24)
    hourly_share = try_divide(
        F.sum("load").over(hour_window), F.sum("load").over(global_window)
    )
    forecast = (
        coalesce(
            mean_daily_load(Window.partitionBy(day)), mean_daily_load(global_window)
        )
        * hourly_share
    )
    weighted_slots = slots.fillna(0, ["load"]).withColumn("exposure", exposure)
    return weighted_slots.select(
        "slot", coalesce(forecast, lit(0.0)).alias("forecast_rows")
    )


def forecast_hourly_load(
    tables: Tables, first_day: date, days: int = 7, decay: float = 0.85
) -> DataFrame:
    """Return forecast and actual log row counts per UTC hour for ``days`` days from ``first_day``.

    An hour's forecast is its weekday's mean load times that hour's share of the load over all
    days. All rows before ``first_day`` are used for training. Each week is weighted ``decay``
    times as much as the following week; ``decay`` must be between 0 and 1.
    """
    first_hour = (first_day - date(1970, 1, 1)).days * 24
    hour = col("hour")
    end_time = timestamp_micros(lit((first_hour + days * 24) * HOUR))
    hourly_loads = (
        tables.session_log.filter(col("processed_time") < end_time)
        .groupBy((time_bucket("processed_time", HOUR) - first_hour).alias("hour"))
        .agg(count("*").alias("actual_rows"))
    )
    return (
        tables.spark.range(days * 24)
        .select(col("id").alias("hour"), (col("id") % _HOURS_PER_WEEK).alias("slot"))
        .join(_weekly_profile(hourly_loads.filter(hour < 0), decay), "slot")
        .join(hourly_loads, "hour", "left")
        .select(
            timestamp_micros((first_hour + hour) * HOUR).alias("hour_start"),
            coalesce("actual_rows", lit(0)).alias("actual_rows"),
            "forecast_rows",
        )
    )
