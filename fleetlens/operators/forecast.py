"""Demand forecasting: time split, lag features, seasonal baselines and blends.

Every window is partitioned by zone and ordered by hour.  A zone's partition
holds one row per hour of the study period, so its size is fixed by the
calendar, not by the trip volume.  Baseline tables are aggregates keyed by
zone and hour of week; they are joined back by key, never matched by position.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import calendar_features, time_parts, ts_literal
from fleetlens.functions.joins import broadcast_if_bounded
from fleetlens.functions.metrics import mae, rmse, smape
from fleetlens.operators.weather import MEASURES
from fleetlens.settings import DEFAULT, Settings

LAG_COLUMNS = ["lag_24", "lag_168", "rolling_24_mean", "rolling_168_mean"]
BASELINE_MODELS = ["zone_hour_mean", "zone_weekday_hour_mean", "recent_week_same_hour"]
DEMAND_FEATURES = [
    "zone_id",
    "hour",
    "weekday",
    "is_weekend",
    "is_holiday",
    "is_morning_peak",
    "is_evening_peak",
    "is_night",
    "hour_sin",
    "hour_cos",
    "temperature",
    "precipitation",
    "snow_indicator",
    "wind_speed",
    "visibility",
    *LAG_COLUMNS,
]


def _shift_days(c, days: int) -> Column:
    return F.timestamp_add("DAY", F.lit(days), F.col(c) if isinstance(c, str) else c)


# -- split -------------------------------------------------------------------


def split_label(settings: Settings = DEFAULT) -> Column:
    h = F.col("datetime_hour")
    cutoff, end = ts_literal(settings.validation_cutoff), ts_literal(settings.period_end)
    return F.when(h < cutoff, "train").when((h >= cutoff) & (h < end), "valid")


def time_split(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Label each row 'train' (before the cutoff) or 'valid' ([cutoff, end))."""
    return features.select("zone_id", "datetime_hour", "pickup_count", split_label(settings).alias("split"))


def training_rows(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return features.where(F.col("datetime_hour") < ts_literal(settings.validation_cutoff))


def validation_rows(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    h = F.col("datetime_hour")
    return features.where((h >= ts_literal(settings.validation_cutoff)) & (h < ts_literal(settings.period_end)))


# -- lag features --------------------------------------------------------------


def add_lag_features(features: DataFrame) -> DataFrame:
    """Day and week lags and trailing means of pickups, per zone in hour order.

    Offsets count rows, so the panel must be dense.  Trailing means exclude
    the current row; one earlier row suffices.  Gaps take the zone's mean over
    all its rows, then the mean over all rows.
    """
    ordered = Window.partitionBy("zone_id").orderBy("datetime_hour")
    zone_mean = F.avg("pickup_count").over(Window.partitionBy("zone_id"))
    overall = features.agg(F.avg("pickup_count")).scalar()
    y = F.col("pickup_count").cast("double")
    raw = {
        "lag_24": F.lag(y, 24).over(ordered),
        "lag_168": F.lag(y, 168).over(ordered),
        "rolling_24_mean": F.avg(y).over(ordered.rowsBetween(-24, -1)),
        "rolling_168_mean": F.avg(y).over(ordered.rowsBetween(-168, -1)),
    }
    return features.withColumns({name: F.coalesce(expr, zone_mean, overall) for name, expr in raw.items()})


# -- seasonal baselines ----------------------------------------------------------


def _mean_table(history: DataFrame, keys: list[str], name: str) -> DataFrame:
    return history.groupBy(*keys).agg(F.avg("pickup_count").alias(name))


def baseline_frame(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Validation rows with the three seasonal baseline predictions, unclipped.

    ``zone_hour_mean``: training mean of the zone and hour of day, else the
    training mean.  ``zone_weekday_hour_mean``: training mean of the zone,
    weekday and hour, else the former.  ``recent_week_same_hour``: the zone's
    training value exactly seven days earlier, else the former.
    """
    train = training_rows(features, settings)
    valid = validation_rows(features, settings)
    overall = train.agg(F.avg("pickup_count")).scalar()
    zone_hour = _mean_table(train, ["zone_id", "hour"], "m_zone_hour")
    zone_weekday_hour = _mean_table(train, ["zone_id", "weekday", "hour"], "m_zone_weekday_hour")
    last_week = train.select(
        "zone_id",
        _shift_days("datetime_hour", 7).alias("datetime_hour"),
        F.col("pickup_count").cast("double").alias("m_last_week"),
    )
    joined = (
        valid.select("zone_id", "datetime_hour", "weekday", "hour", F.col("pickup_count").alias("actual"))
        .join(zone_hour, ["zone_id", "hour"], "left")
        .join(zone_weekday_hour, ["zone_id", "weekday", "hour"], "left")
        .join(last_week, ["zone_id", "datetime_hour"], "left")
    )
    zh = F.coalesce(F.col("m_zone_hour"), overall)
    zwh = F.coalesce(F.col("m_zone_weekday_hour"), zh)
    lw = F.coalesce(F.col("m_last_week"), zwh)
    return joined.select(
        "zone_id",
        "datetime_hour",
        "actual",
        zh.alias("zone_hour_mean"),
        zwh.alias("zone_weekday_hour_mean"),
        lw.alias("recent_week_same_hour"),
    )


def baseline_prediction(baselines: DataFrame, model: str) -> DataFrame:
    """One baseline's validation predictions: ``zone_id, datetime_hour, actual, prediction``."""
    return baselines.select("zone_id", "datetime_hour", "actual", F.col(model).alias("prediction"))


def clipped_baselines(baselines: DataFrame) -> DataFrame:
    """Baseline predictions raised to at least 0, one column per model."""
    return baselines.select(
        "zone_id", "datetime_hour", "actual", *[F.greatest(F.col(m), F.lit(0.0)).alias(m) for m in BASELINE_MODELS]
    )


def leaderboard(clipped: DataFrame) -> DataFrame:
    """MAE, RMSE and SMAPE of each baseline, sorted by MAE.

    All nine measures come from one aggregate over the validation rows; the
    three model rows are then unfolded from that single row.
    """
    per_model = [
        F.struct(
            F.lit(m).alias("model"),
            mae("actual", m).alias("MAE"),
            rmse("actual", m).alias("RMSE"),
            smape("actual", m).alias("SMAPE"),
        )
        for m in BASELINE_MODELS
    ]
    return clipped.agg(F.array(*per_model).alias("rows")).select(F.inline("rows")).orderBy("MAE", "model")


# -- next-day frames ---------------------------------------------------------------


def forecast_hours(area_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every service-area zone times every hour of the forecast day."""
    start = settings.forecast_start
    return area_rows.select(
        "zone_id",
        "zone_name",
        F.explode(
            F.sequence(ts_literal(start), ts_literal(start + timedelta(hours=23)), F.expr("INTERVAL 1 HOUR"))
        ).alias("datetime_hour"),
    )


def seasonal_forecast(history: DataFrame, future: DataFrame) -> DataFrame:
    """Zone-weekday-hour mean over all history, else zone-hour mean, else overall mean."""
    overall = history.agg(F.avg("pickup_count")).scalar()
    zone_hour = _mean_table(history, ["zone_id", "hour"], "m_zone_hour")
    zone_weekday_hour = _mean_table(history, ["zone_id", "weekday", "hour"], "m_zone_weekday_hour")
    framed = future.select(
        "zone_id", "zone_name", "datetime_hour", F.weekday("datetime_hour").alias("weekday"), F.hour("datetime_hour").alias("hour")
    )
    return (
        framed.join(zone_weekday_hour, ["zone_id", "weekday", "hour"], "left")
        .join(zone_hour, ["zone_id", "hour"], "left")
        .select(
            "zone_id",
            "zone_name",
            "datetime_hour",
            F.coalesce(F.col("m_zone_weekday_hour"), F.col("m_zone_hour"), overall).alias("predicted_demand"),
        )
    )


FUTURE_COLUMNS = [
    "zone_id",
    "datetime_hour",
    "hour",
    "weekday",
    "is_weekend",
    "is_holiday",
    "is_morning_peak",
    "is_evening_peak",
    "is_night",
    "hour_sin",
    "hour_cos",
    *MEASURES,
    *LAG_COLUMNS,
]


def future_frame(history: DataFrame, future: DataFrame, weather: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Model features for each zone and hour of the forecast day.

    Lags are the zone's history one and seven days earlier; the trailing means
    are the zone's last 24 and 168 history hours, frozen for the whole day.
    Gaps take the zone's history mean, else 0.
    """
    y = F.col("pickup_count").cast("double")
    lag_24 = history.select("zone_id", _shift_days("datetime_hour", 1).alias("datetime_hour"), y.alias("lag_24"))
    lag_168 = history.select("zone_id", _shift_days("datetime_hour", 7).alias("datetime_hour"), y.alias("lag_168"))
    recent = Window.partitionBy("zone_id").orderBy(F.desc("datetime_hour"))
    trailing = (
        history.select("zone_id", y.alias("y"), F.row_number().over(recent).alias("rn"))
        .groupBy("zone_id")
        .agg(
            F.avg(F.when(F.col("rn") <= 24, F.col("y"))).alias("rolling_24_mean"),
            F.avg(F.when(F.col("rn") <= 168, F.col("y"))).alias("rolling_168_mean"),
            F.avg("y").alias("zone_mean"),
        )
    )
    cal = {**time_parts("datetime_hour"), **calendar_features("datetime_hour", settings.holidays)}
    weather_cols = broadcast_if_bounded(weather.select("datetime_hour", *MEASURES))
    framed = (
        future.select("zone_id", "datetime_hour")
        .withColumns(cal)
        .join(weather_cols, "datetime_hour", "left")
        .join(lag_24, ["zone_id", "datetime_hour"], "left")
        .join(lag_168, ["zone_id", "datetime_hour"], "left")
        .join(trailing, "zone_id", "left")
    )
    filled = {c: F.coalesce(F.col(c), F.col("zone_mean"), F.lit(0.0)) for c in LAG_COLUMNS}
    return framed.withColumns(filled).select(*FUTURE_COLUMNS)


# -- blends -------------------------------------------------------------------


def blend_weights(steps: int = DEFAULT.blend_steps) -> list[float]:
    return [i / steps for i in range(steps + 1)]


def blend_search(frame: DataFrame, actual: str, model: str, baseline: str, steps: int = DEFAULT.blend_steps) -> DataFrame:
    """The blend weight with the lowest MAE of ``w * model + (1 - w) * baseline``.

    All candidate errors come from one aggregate.  Ties go to w = 1 (the model
    alone), then to the smallest w.  One row: ``weight``, ``mae``.
    """
    candidates = [
        F.struct(
            mae(actual, F.lit(w) * F.col(model) + F.lit(1.0 - w) * F.col(baseline)).alias("mae"),
            F.lit(w != 1.0).alias("not_model_only"),
            F.lit(w).alias("weight"),
        )
        for w in blend_weights(steps)
    ]
    best = F.array_sort(F.array(*candidates))[0]
    return frame.agg(best.alias("best")).select(F.col("best.weight").alias("weight"), F.col("best.mae").alias("mae"))


def blended(model, baseline, weight) -> Column:
    w = weight if isinstance(weight, Column) else F.lit(weight)
    m = F.col(model) if isinstance(model, str) else model
    b = F.col(baseline) if isinstance(baseline, str) else baseline
    return w * m + (F.lit(1.0) - w) * b


def blend_metrics(frame: DataFrame, board: DataFrame, actual: str, model: str, baseline: str, weight: Column) -> DataFrame:
    """Errors of the chosen blend, best baseline MAE, model-only MAE and weights."""
    best_baseline = board.agg(F.min("MAE")).scalar()
    b = blended(model, baseline, weight)
    return frame.agg(
        mae(actual, b).alias("MAE"),
        rmse(actual, b).alias("RMSE"),
        smape(actual, b).alias("SMAPE"),
        best_baseline.alias("best_baseline_MAE"),
        mae(actual, model).alias("model_only_MAE"),
        weight.alias("model_weight"),
        (F.lit(1.0) - weight).alias("baseline_weight"),
    ).withColumn("beats_best_baseline", F.col("MAE") <= F.col("best_baseline_MAE"))


def actual_vs_predicted(frame: DataFrame, actual: str, predicted: Column) -> DataFrame:
    """Area-wide actual and predicted totals per hour."""
    return frame.groupBy("datetime_hour").agg(
        F.sum(actual).alias("actual"), F.sum(predicted).alias("predicted")
    )
