"""The hourly feature table: demand panel plus weather and calendar covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import calendar_features
from fleetlens.functions.joins import broadcast_if_bounded
from fleetlens.operators.panel import PANEL_COLUMNS
from fleetlens.operators.weather import WEATHER_COLUMNS
from fleetlens.settings import DEFAULT, Settings

CALENDAR_COLUMNS = [
    "is_holiday",
    "is_morning_peak",
    "is_evening_peak",
    "is_night",
    "hour_sin",
    "hour_cos",
    "month",
    "day",
]
FEATURE_COLUMNS = PANEL_COLUMNS + WEATHER_COLUMNS[1:] + CALENDAR_COLUMNS


def hourly_features(panel: DataFrame, weather: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each panel row with the weather of its hour and calendar covariates.

    The weather table has one row per hour of the study period; it is
    broadcast after a size check, so the panel is not shuffled for the join.
    """
    joined = panel.join(broadcast_if_bounded(weather.select(*WEATHER_COLUMNS)), on="datetime_hour", how="left")
    return joined.withColumns(calendar_features("datetime_hour", settings.holidays)).select(*FEATURE_COLUMNS)


def feature_summary(features: DataFrame) -> DataFrame:
    """One row: size, column count, span, worst null rate and main weather source."""
    null_rates = [F.avg(F.col(c).isNull().cast("double")) for c in features.columns]
    worst = F.greatest(*null_rates) if len(null_rates) > 1 else null_rates[0]
    return features.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(features.columns)).cast("int").alias("n_cols"),
        F.min("datetime_hour").alias("datetime_min"),
        F.max("datetime_hour").alias("datetime_max"),
        worst.alias("max_missing_rate"),
        F.mode("weather_source", deterministic=True).alias("weather_source"),
    )
