"""Day-ahead forecasts of past days, each made from what was known the evening before.

For a day D the study period ends at D's midnight, and its last week decides how much
the model and the seasonal baseline count.  So every day has a history, a model and a
weight of its own, and no trip on or after D can reach its forecast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import ts_literal
from fleetlens.functions.metrics import mae, rmse, smape
from fleetlens.operators import forecast, models
from fleetlens.settings import DEFAULT, Settings

Store = Callable[[DataFrame, str], DataFrame]


def evening_before(day: date, settings: Settings = DEFAULT) -> Settings:
    """The settings of a forecast of ``day`` from everything before it."""
    midnight = datetime.combine(day, time())
    return replace(settings, period_end=midnight, validation_cutoff=midnight - timedelta(days=7), forecast_day=day)


def history(features: DataFrame, settings: Settings) -> DataFrame:
    return features.where(F.col("datetime_hour") < ts_literal(settings.period_end))


def forecast_day(features: DataFrame, weather: DataFrame, area_rows: DataFrame, day: date, store: Store, settings: Settings = DEFAULT) -> DataFrame:
    """``(zone_id, datetime_hour, baseline, prediction)`` for every zone and hour of ``day``.

    The model is a Poisson regression fitted to the history but its last week; the
    weight of its blend with the baseline has the least error over that week.
    ``features`` may reach past ``day``; later rows are not used.  ``store`` keeps a
    table and returns it.
    """
    known = evening_before(day, settings)
    past = history(features, known)
    lagged = forecast.add_lag_features(past)
    model = models.fit_demand_glm(forecast.training_rows(lagged, known), known)
    scored = models.predict_clipped(model, forecast.validation_rows(lagged, known), forecast.DEMAND_FEATURES, "model")
    baseline = forecast.baseline_frame(past, known).select("zone_id", "datetime_hour", "actual", F.col("zone_weekday_hour_mean").alias("baseline"))
    judged = store(baseline.join(scored.select("zone_id", "datetime_hour", "model"), ["zone_id", "datetime_hour"]), f"validation-{day}")
    weight = forecast.blend_search(judged, "actual", "model", "baseline", settings.blend_steps).first()["weight"]

    hours = forecast.forecast_hours(area_rows, known)
    seasonal = forecast.seasonal_forecast(past, hours).select("zone_id", "datetime_hour", F.col("predicted_demand").alias("baseline"))
    frame = forecast.future_frame(past, hours, weather, known)
    ahead = models.predict_clipped(model, frame, forecast.DEMAND_FEATURES, "model").select("zone_id", "datetime_hour", "model")
    met = seasonal.join(ahead, ["zone_id", "datetime_hour"], "left")
    prediction = forecast.blended(F.coalesce("model", "baseline"), "baseline", weight)
    return store(met.select("zone_id", "datetime_hour", "baseline", prediction.alias("prediction")), f"forecast-{day}")


def quantile_ranges(past: DataFrame, hours: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """``(zone_id, datetime_hour, low, high)``: quantiles of the zone's past pickups at that hour on the same kind of day.

    Kinds are working days and weekends.  Zones without such hours take all of the
    zone's hours of the day, then all hours of the history.
    """

    def quantiles(keys: list[str], name: str) -> DataFrame:
        return past.groupBy(*keys).agg(F.percentile("pickup_count", F.array(F.lit(low), F.lit(high))).alias(name))

    framed = hours.select(
        "zone_id", "datetime_hour", F.hour("datetime_hour").alias("hour"), F.when(F.weekday("datetime_hour") >= 5, 1).otherwise(0).alias("is_weekend")
    )
    close = quantiles(["zone_id", "hour", "is_weekend"], "close")
    met = framed.join(close, ["zone_id", "hour", "is_weekend"], "left").join(quantiles(["zone_id", "hour"], "wide"), ["zone_id", "hour"], "left")
    overall = past.agg(F.percentile("pickup_count", F.array(F.lit(low), F.lit(high)))).scalar()
    found = met.withColumn("range", F.coalesce("close", "wide", overall))
    return found.select("zone_id", "datetime_hour", F.col("range")[0].alias("low"), F.col("range")[1].alias("high"))


def with_actuals(features: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` with the pickups counted in each zone and hour, null where there is no such hour yet."""
    actual = features.select("zone_id", "datetime_hour", F.col("pickup_count").cast("long").alias("actual"))
    values = [c for c in days.columns if c not in ("zone_id", "datetime_hour")]
    return days.join(actual, ["zone_id", "datetime_hour"], "left").select("zone_id", "datetime_hour", "actual", *values)


def daily_errors(forecasts: DataFrame) -> DataFrame:
    """MAE, RMSE and SMAPE of baseline and prediction for each forecast day."""
    measures = {"MAE": mae, "RMSE": rmse, "SMAPE": smape}
    errors = [f("actual", c).alias(f"{c}_{name}") for c in ("baseline", "prediction") for name, f in measures.items()]
    return forecasts.groupBy(F.date_format("datetime_hour", "yyyy-MM-dd").alias("date")).agg(*errors).orderBy("date")
