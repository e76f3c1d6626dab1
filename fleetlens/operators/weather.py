"""Hourly weather: payload parsing, gap filling, unit conversion and defaults.

The archived payloads hold one JSON document per day with parallel hourly
arrays.  ``from_json`` plus ``inline(arrays_zip(...))`` turns them into rows
without any Python.  The hourly series has one row per hour of the study
period, a bounded size, so its ordered windows run in one partition.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    date_literal,
    hours_between,
    nan_as_null,
    round_half_even,
    ts_literal,
)
from fleetlens.settings import DEFAULT, Settings
from fleetlens.sources.schemas import WEATHER_PAYLOAD_BODY

MEASURES = ("temperature", "precipitation", "snow_indicator", "wind_speed", "visibility")
WEATHER_COLUMNS = ["datetime_hour", *MEASURES, "weather_source"]
OBSERVED_SOURCE = "open_meteo_archive_api"
DEFAULT_SOURCE = "synthetic_template"

# Payload array name -> output column name.
PAYLOAD_READINGS = {
    "temperature_2m": "temperature",
    "precipitation": "precipitation",
    "snowfall": "snowfall",
    "wind_speed_10m": "wind_speed",
    "visibility": "visibility",
}


def parse_weather_payloads(payloads: DataFrame) -> DataFrame:
    """One raw row per hour from the archived payloads.

    Identical repeated payload rows count once.  A null, missing or
    non-numeric reading becomes NULL, also where a payload
    lacks a whole array of readings.  When several payloads cover an hour,
    the latest ``fetched_at`` wins, then the highest ``fetch_id``.
    """
    body = F.from_json(F.col("payload"), WEATHER_PAYLOAD_BODY)
    hourly = body.getField("hourly")
    none = F.array().cast("array<string>")
    arrays = payloads.dropDuplicates().select(
        "fetch_id",
        "fetched_at",
        F.coalesce(hourly.getField("time"), none).alias("time"),
        *[F.coalesce(hourly.getField(src), none).alias(dst) for src, dst in PAYLOAD_READINGS.items()],
    )
    readings = list(PAYLOAD_READINGS.values())
    rows = arrays.select(
        "fetch_id", "fetched_at", F.inline(F.arrays_zip("time", *readings))
    ).select(
        "fetch_id",
        "fetched_at",
        F.concat(F.regexp_replace("time", "T", " "), F.lit(":00"))
        .try_cast("timestamp_ntz")
        .alias("datetime_hour"),
        *[nan_as_null(F.col(c).try_cast("double")).alias(c) for c in readings],
    )
    return (
        rows.where(F.col("datetime_hour").isNotNull())
        .groupBy("datetime_hour")
        .agg(F.max_by(F.struct(*readings), F.struct("fetched_at", "fetch_id")).alias("r"))
        .select("datetime_hour", *[F.col(f"r.{c}").alias(c) for c in readings])
    )


def _interpolated(value: str, position: Column, forward: Window, backward: Window) -> Column:
    """Linear interpolation by row position; end gaps take the nearest value.

    The nearest known value before and after each row come from running
    frames over the ascending and the descending order, both linear in the
    number of rows.
    """
    v = F.col(value)
    known = F.when(v.isNotNull(), F.struct(position.alias("p"), v.alias("v")))
    prev = F.last(known, ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.last(known, ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, 0))
    between = (nxt["v"] - prev["v"]) / (nxt["p"] - prev["p"]).cast("double") * (
        position - prev["p"]
    ).cast("double") + prev["v"]
    return F.coalesce(
        v,
        F.when(prev.isNull(), nxt["v"]).when(nxt.isNull(), prev["v"]).otherwise(between),
    )


def hourly_weather(parsed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Gap-filled, unit-converted hourly weather with a snow flag.

    Temperature, precipitation, snowfall and wind are filled by linear
    interpolation between the nearest known rows; missing visibility is a
    clear-weather default; visibility is converted from metres to miles.
    Values are rounded half to even after the snow flag is set.
    """
    ordered = Window.orderBy("datetime_hour")
    backward = Window.orderBy(F.desc("datetime_hour"))
    with_pos = parsed.withColumn("pos", F.row_number().over(ordered))
    filled = with_pos.select(
        "datetime_hour",
        *[
            _interpolated(c, F.col("pos"), ordered, backward).alias(c)
            for c in ("temperature", "precipitation", "snowfall", "wind_speed")
        ],
        "visibility",
    )
    snow = (F.coalesce(F.col("snowfall"), F.lit(0.0)) > 0) | (
        (F.col("temperature") <= 32) & (F.col("precipitation") > 0)
    )
    visibility_miles = F.coalesce(F.col("visibility"), F.lit(settings.default_visibility_m)) / F.lit(
        settings.metres_per_mile
    )
    return filled.select(
        "datetime_hour",
        round_half_even("temperature", 3).alias("temperature"),
        round_half_even("precipitation", 4).alias("precipitation"),
        F.when(F.coalesce(snow, F.lit(False)), 1).otherwise(0).alias("snow_indicator"),
        round_half_even("wind_speed", 3).alias("wind_speed"),
        round_half_even(visibility_miles, 3).alias("visibility"),
        F.lit(OBSERVED_SOURCE).alias("weather_source"),
    )


def weather_defaults(spark: SparkSession, settings: Settings = DEFAULT) -> DataFrame:
    """Deterministic stand-in covariates for every hour of the weather period.

    A daily temperature wave plus a weekly one, light weekend rush-hour
    precipitation, a daily wind wave and clear or reduced visibility.
    """
    hours = spark.range(1).select(
        F.explode(hours_between(settings.weather_start, settings.weather_last)).alias("datetime_hour")
    )
    h = F.hour("datetime_hour").cast("double")
    d = F.datediff(F.to_date("datetime_hour"), date_literal(settings.weather_start.date())).cast("double")
    two_pi = F.lit(2.0 * math.pi)
    temperature = F.lit(33.0) + F.lit(7.0) * F.sin(two_pi * (h - 6) / 24) + F.lit(4.0) * F.sin(two_pi * d / 7)
    wet = (F.weekday("datetime_hour") >= 5) & F.hour("datetime_hour").isin(8, 9, 17, 18)
    precipitation = F.when(wet, F.lit(0.03)).otherwise(F.lit(0.0))
    return hours.select(
        "datetime_hour",
        round_half_even(temperature, 3).alias("temperature"),
        precipitation.alias("precipitation"),
        F.when((temperature < 32) & wet, 1).otherwise(0).alias("snow_indicator"),
        round_half_even(F.lit(8.0) + F.lit(2.0) * F.cos(two_pi * h / 24), 3).alias("wind_speed"),
        F.when(wet, F.lit(7.0)).otherwise(F.lit(10.0)).alias("visibility"),
        F.lit(DEFAULT_SOURCE).alias("weather_source"),
    )


def observed_is_complete(observed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One-row, one-column frame: does ``observed`` cover every hour with no null measure?"""
    n_hours = int((settings.weather_last - settings.weather_start) / timedelta(hours=1)) + 1
    in_range = F.col("datetime_hour").between(ts_literal(settings.weather_start), ts_literal(settings.weather_last))
    any_null = F.lit(False)
    for c in MEASURES:
        any_null = any_null | F.col(c).isNull()
    return observed.agg(
        (
            (F.count_distinct(F.when(in_range, F.col("datetime_hour"))) == n_hours)
            & (F.count_if(any_null) == 0)
        ).alias("complete")
    )


def choose_weather_source(observed: DataFrame, defaults: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The whole observed table when it is complete, else the whole default table.

    The completeness test is a scalar subquery, so the choice happens inside
    one Spark plan and the two tables are never mixed.
    """
    complete = observed_is_complete(observed, settings).scalar()
    return (
        observed.select(*WEATHER_COLUMNS)
        .where(complete)
        .unionByName(defaults.select(*WEATHER_COLUMNS).where(~complete))
    )

