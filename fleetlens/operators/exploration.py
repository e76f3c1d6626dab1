"""Exploratory aggregates of the feature table: profiles, top zones, map layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_profile(features: DataFrame) -> DataFrame:
    """Mean pickups per zone-hour by hour of day, zero rows included."""
    return features.groupBy("hour").agg(F.avg("pickup_count").alias("mean_pickups"))


def day_type_profile(features: DataFrame) -> DataFrame:
    """Mean pickups per zone-hour by weekday/weekend and hour of day."""
    day_type = F.when(F.col("is_weekend") == 1, "Weekend").otherwise("Weekday")
    return features.groupBy(day_type.alias("day_type"), "hour").agg(F.avg("pickup_count").alias("mean_pickups"))


def weather_demand(features: DataFrame) -> DataFrame:
    """Area-wide pickups and temperature for each hour."""
    return features.groupBy("datetime_hour").agg(
        F.sum("pickup_count").alias("total_pickups"), F.avg("temperature").alias("temperature")
    )


def zone_totals(panel: DataFrame) -> DataFrame:
    """Total pickups and stored name per zone of the panel."""
    return panel.groupBy("zone_id").agg(
        F.sum("pickup_count").alias("total_pickups"), F.min("zone_name").alias("zone_name")
    )


def top_zones(panel: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` zones with the most pickups, ties to the lower id; rank 1 is the busiest.

    The ordered ``limit`` runs as a top-k on each partition; the rank window
    then sees at most ``k`` rows.
    """
    order = [F.desc("total_pickups"), F.asc("zone_id")]
    top = zone_totals(panel).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "zone_id",
        "zone_name",
        "total_pickups",
    )


def zone_demand_map(area_zones: DataFrame, panel: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per service-area zone: total pickups, share of the busiest zone, map point."""
    totals = zone_totals(panel).select("zone_id", "total_pickups")
    layer = area_zones.select("zone_id").join(totals, "zone_id", "left").withColumn(
        "total_pickups", F.coalesce(F.col("total_pickups"), F.lit(0).cast("bigint"))
    )
    busiest = layer.agg(F.max("total_pickups")).scalar()
    points = centroids.select(F.col("LocationID").alias("zone_id"), "x", "y")
    return layer.join(points, "zone_id", "left").select(
        "zone_id",
        "total_pickups",
        F.when(busiest > 0, F.col("total_pickups") / busiest).otherwise(F.lit(0.0)).alias("scaled"),
        "x",
        "y",
    )


def demand_overview(features: DataFrame) -> DataFrame:
    """One row: total pickups, zone count, peak hour by mean, busiest zone and its total.

    Ties go to the lower hour and the lower zone id.
    """
    hourly = hourly_profile(features)
    peak_hour = hourly.agg(
        F.max_by("hour", F.struct(F.col("mean_pickups"), -F.col("hour")))
    ).scalar()
    return zone_totals(features).agg(
        F.sum("total_pickups").alias("total_pickups"),
        F.count(F.lit(1)).cast("int").alias("n_zones"),
        peak_hour.cast("int").alias("peak_hour"),
        F.max_by(
            F.struct("zone_id", "zone_name", "total_pickups"),
            F.struct(F.col("total_pickups"), -F.col("zone_id")),
        ).alias("top"),
    ).select(
        "total_pickups",
        "n_zones",
        "peak_hour",
        F.col("top.zone_id").alias("top_zone_id"),
        F.col("top.zone_name").alias("top_zone_name"),
        F.col("top.total_pickups").alias("top_zone_pickups"),
    )


def allocation_map(allocation_table: DataFrame, centroids: DataFrame, fleet_size: int) -> DataFrame:
    """Per zone: vehicles of one fleet plan, share of the largest zone count, map point."""
    col = f"vehicles_N{fleet_size}"
    layer = allocation_table.select("zone_id", "zone_name", F.coalesce(F.col(col), F.lit(0).cast("bigint")).alias("vehicles"))
    most = layer.agg(F.max("vehicles")).scalar()
    points = centroids.select(F.col("LocationID").alias("zone_id"), "x", "y")
    return layer.join(points, "zone_id", "left").select(
        "zone_id",
        "zone_name",
        "vehicles",
        F.when(most > 0, F.col("vehicles") / most).otherwise(F.lit(0.0)).alias("scaled"),
        "x",
        "y",
    )


def base_map(assignment: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per zone: its point, its assigned base and the base's point."""
    points = centroids.select(F.col("LocationID").alias("zone_id"), "x", "y")
    base_points = centroids.select(
        F.col("LocationID").alias("assigned_base_id"), F.col("x").alias("base_x"), F.col("y").alias("base_y")
    )
    return (
        assignment.select("zone_id", "zone_name", "assigned_base_id", "assigned_base_name", "dispatch_time_min")
        .join(points, "zone_id", "left")
        .join(base_points, "assigned_base_id", "left")
        .select("zone_id", "zone_name", "x", "y", "assigned_base_id", "assigned_base_name", "base_x", "base_y", "dispatch_time_min")
    )
