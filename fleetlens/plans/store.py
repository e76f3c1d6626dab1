"""Stored trips and panel hours, one partition for each day, that are loaded day by day."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import ts_literal
from fleetlens.operators import panel
from fleetlens.operators.cleaning import FEEDS, METERED, CleanTrips, area_zone_rows
from fleetlens.settings import DEFAULT, Settings
from fleetlens.sources.schemas import FEED_TIME_COLUMNS
from fleetlens.sources.tables import TripInputs


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time())


class TripStore:
    """Clean trips and the demand panel of a study period under ``folder``.

    A day has a folder of its own in both tables.  Loading it overwrites these two
    and nothing else, also when no trip of the day is left, so a load can be repeated
    at any time: after a failure, or when late trips have come in.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULT):
        self.spark, self.settings = spark, settings
        self.trips_path, self.panel_path = f"{folder.rstrip('/')}/clean_trips", f"{folder.rstrip('/')}/demand_panel"

    def days(self) -> list[date]:
        n = (self.settings.period_end - self.settings.period_start).days
        return [(self.settings.period_start + timedelta(days=i)).date() for i in range(n)]

    def trips(self) -> DataFrame:
        return self.spark.read.parquet(self.trips_path)

    def panel(self) -> DataFrame:
        return self.spark.read.parquet(self.panel_path)

    def build(self, inputs: TripInputs, without: date | None = None) -> None:
        """Store all days of the study period, or all but one, in one go."""
        trips, hours = self._clean(inputs, self.settings), F.to_date("datetime_hour")
        day = F.to_date("pickup_datetime").alias("day")
        kept = trips.select("*", day).where(F.lit(without is None) | (F.col("day") != F.lit(without)))
        kept.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(self.trips_path)
        filled = self._panel(inputs, self.trips(), self.settings).select("*", hours.alias("day"))
        filled = filled.where(F.lit(without is None) | (F.col("day") != F.lit(without)))
        filled.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(self.panel_path)

    def load(self, inputs: TripInputs, day: date) -> None:
        """Store the trips picked up on ``day``, then its panel hours, counted from the stored trips."""
        only = replace(self.settings, period_start=_midnight(day), period_end=_midnight(day + timedelta(days=1)))
        place = f"day={day.isoformat()}"
        self._clean(inputs, only).write.mode("overwrite").parquet(f"{self.trips_path}/{place}")
        stored = self.spark.read.parquet(f"{self.trips_path}/{place}")
        self._panel(inputs, stored, only).write.mode("overwrite").parquet(f"{self.panel_path}/{place}")

    def _clean(self, inputs: TripInputs, settings: Settings) -> DataFrame:
        feeds = {}
        for name in FEEDS:
            # On the raw column, so that the scan skips other days' row groups.
            pickup = F.col(FEED_TIME_COLUMNS[name][0])
            feeds[name] = inputs.feed(name).where((pickup >= ts_literal(settings.period_start)) & (pickup < ts_literal(settings.period_end)))
        return CleanTrips(feeds, inputs.zones, settings).all_feeds()

    def _panel(self, inputs: TripInputs, trips: DataFrame, settings: Settings) -> DataFrame:
        spine = panel.zone_hour_spine(area_zone_rows(inputs.zones, settings.area), settings)
        return panel.demand_panel(spine, panel.hourly_pickup_counts(trips.where(F.col("dataset").isin(*METERED))))

    def daily_report(self) -> DataFrame:
        """Per date of the study period: stored trips of each feed, panel rows and their pickups."""
        dates = self.spark.createDataFrame([(d,) for d in self.days()], "day date")
        feeds = [F.count_if(F.col("dataset") == name).alias(f"{name}_count") for name in FEEDS]
        trips = self.trips().groupBy(F.to_date("pickup_datetime").alias("day")).agg(*feeds)
        hours = self.panel().groupBy(F.to_date("datetime_hour").alias("day"))
        hours = hours.agg(F.count("*").alias("panel_rows"), F.sum("pickup_count").alias("pickup_count"))
        counts = [*(f"{name}_count" for name in FEEDS), "panel_rows", "pickup_count"]
        met = dates.join(trips, "day", "left").join(hours, "day", "left").fillna(0, counts)
        return met.select(F.date_format("day", "yyyy-MM-dd").alias("date"), *counts)
