"""Zone-by-hour pickup counts and the dense demand panel.

Trips are counted per (origin zone, hour) first, with map-side partial
aggregation, so even a zone holding a third of all trips reaches the shuffle
as one partial count per map task and hour.  Only then is the small result
joined to the dense zone-by-hour spine.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import hour_floor, hours_between, time_parts
from fleetlens.settings import DEFAULT, Settings

PANEL_COLUMNS = [
    "zone_id",
    "zone_name",
    "Borough",
    "datetime_hour",
    "date",
    "hour",
    "weekday",
    "is_weekend",
    "pickup_count",
    "yellow_count",
    "green_count",
]


def hourly_pickup_counts(metered_clean: DataFrame) -> DataFrame:
    """Clean metered pickups per origin zone and pickup hour, one count per feed.

    Only cells with at least one trip have a row.
    """
    return (
        metered_clean.groupBy(
            F.col("PULocationID").alias("zone_id"), hour_floor("pickup_datetime").alias("datetime_hour")
        )
        .agg(
            F.count_if(F.col("dataset") == "yellow").alias("yellow_count"),
            F.count_if(F.col("dataset") == "green").alias("green_count"),
        )
        .withColumn("pickup_count", F.col("yellow_count") + F.col("green_count"))
        .select("zone_id", "datetime_hour", "yellow_count", "green_count", "pickup_count")
    )


def zone_hour_spine(area_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every service-area zone times every hour of the study period.

    Hours are generated per zone row with ``explode(sequence(...))``; the
    result has zones x hours rows whatever the trip volume.
    """
    last_hour = settings.period_end - timedelta(hours=1)
    return area_rows.select(
        "zone_id",
        "zone_name",
        "Borough",
        F.explode(hours_between(settings.period_start, last_hour)).alias("datetime_hour"),
    )


def demand_panel(spine: DataFrame, counts: DataFrame) -> DataFrame:
    """Dense panel: the spine left-joined to the counts, empty cells set to 0."""
    joined = spine.join(counts, on=["zone_id", "datetime_hour"], how="left")
    filled = {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("pickup_count", "yellow_count", "green_count")}
    return joined.withColumns(filled).withColumns(time_parts("datetime_hour")).select(*PANEL_COLUMNS)


def panel_summary(panel: DataFrame) -> DataFrame:
    """One row: size, distinct zones, first and last hour, totals and empty cells."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("zone_id").alias("n_zones"),
        F.min("datetime_hour").alias("datetime_min"),
        F.max("datetime_hour").alias("datetime_max"),
        F.sum("pickup_count").alias("total_pickups"),
        F.avg("pickup_count").alias("mean_hourly_pickups"),
        F.count_if(F.col("pickup_count") == 0).alias("zero_demand_rows"),
    )
