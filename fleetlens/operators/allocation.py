"""Fleet allocation: place N extra vehicles across zones to maximise served profit.

Vehicles are placed one at a time, each to the zone with the highest gain
``min(capacity, unmet demand) * avg_profit``, ties to the lowest zone id.  A
zone's k-th vehicle serves ``min(c, d - (k-1)c)`` trips, which never rises
with k, so the one-at-a-time greedy equals taking the N best (zone, k)
slots ordered by gain, zone id and k.  Slots are generated per zone up to
``min(N, ceil(d / c))``, ranked by one ordered ``limit``, and counted per
zone; vehicles beyond the positive-gain slots go to the lowest zone id, as
the greedy's zero-gain ties do.  Nothing loops on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import ts_literal
from fleetlens.settings import DEFAULT, Settings


def dispatch_inputs(forecast: DataFrame, economics: DataFrame, means: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Noon demand with zone profit, revenue and service time, gaps filled and floored.

    Missing zone figures take ``means`` (one row of ``p, r, s``: mean profit,
    price and service minutes over all priced trips, NULLs skipped).
    """
    noon = forecast.where(F.col("datetime_hour") == ts_literal(settings.dispatch_time)).select(
        "zone_id", "zone_name", F.col("predicted_demand").alias("predicted_demand_12pm")
    )
    fill = means.select(F.struct("p", "r", "s")).scalar()
    joined = noon.join(economics, "zone_id", "left")
    return joined.select(
        "zone_id",
        "zone_name",
        "predicted_demand_12pm",
        F.greatest(F.coalesce(F.col("avg_profit"), fill["p"]), F.lit(settings.min_avg_profit)).alias("avg_profit"),
        F.greatest(F.coalesce(F.col("avg_revenue"), fill["r"]), F.lit(settings.min_avg_revenue)).alias("avg_revenue"),
        F.greatest(F.coalesce(F.col("avg_service_time"), fill["s"]), F.lit(settings.min_service_minutes)).alias(
            "avg_service_time"
        ),
    )


def ranked_slots(inputs: DataFrame, max_vehicles: int, settings: Settings = DEFAULT) -> DataFrame:
    """The best ``max_vehicles`` positive-gain slots, ranked 1.. in greedy order.

    Each zone contributes at most ``max_vehicles`` slots, so the ordered limit
    sees at most zones x N rows and the rank window at most N rows.
    """
    capacity = F.lit(60.0) / F.greatest(F.col("avg_service_time"), F.lit(settings.min_service_minutes))
    demand = F.col("predicted_demand_12pm")
    with_cap = inputs.where(demand > 0).withColumn("capacity", capacity)
    n_slots = F.least(F.lit(max_vehicles).cast("long"), F.ceil(demand / F.col("capacity")).cast("long"))
    slots = with_cap.select(
        "zone_id",
        "avg_profit",
        "capacity",
        "predicted_demand_12pm",
        F.explode(F.sequence(F.lit(1).cast("long"), n_slots)).alias("k"),
    )
    remaining = F.col("predicted_demand_12pm") - (F.col("k") - 1) * F.col("capacity")
    served = F.least(F.col("capacity"), remaining)
    scored = slots.select("zone_id", "k", served.alias("served"), (served * F.col("avg_profit")).alias("gain"))
    order = [F.desc("gain"), F.asc("zone_id"), F.asc("k")]
    best = scored.orderBy(*order).limit(max_vehicles)
    return best.withColumn("slot_rank", F.row_number().over(Window.orderBy(*order)))


def allocation_plans(inputs: DataFrame, fleet_sizes, settings: Settings = DEFAULT) -> DataFrame:
    """Vehicles and served trips per (fleet size, zone), for every zone of ``inputs``.

    Returns ``vehicle_count, zone_id, vehicles, served``; each plan sums to its size.
    """
    sizes = sorted({int(n) for n in fleet_sizes})
    slots = ranked_slots(inputs, max(sizes), settings)
    per_zone = slots.groupBy("zone_id").agg(
        *[F.count_if(F.col("slot_rank") <= n).alias(f"v{n}") for n in sizes],
        *[F.sum(F.when(F.col("slot_rank") <= n, F.col("served")).otherwise(0.0)).alias(f"s{n}") for n in sizes],
    )
    # Vehicles placed per fleet size, all in one scalar subquery.
    placed = slots.agg(F.struct(*[F.count_if(F.col("slot_rank") <= n).alias(f"t{n}") for n in sizes])).scalar()
    first_zone = inputs.agg(F.min("zone_id")).scalar()
    zones = inputs.select("zone_id").join(per_zone, "zone_id", "left")
    plans = []
    for n in sizes:
        spare = F.lit(n) - placed[f"t{n}"]
        vehicles = F.coalesce(F.col(f"v{n}"), F.lit(0).cast("bigint")) + F.when(
            F.col("zone_id") == first_zone, spare
        ).otherwise(0)
        plans.append(
            F.struct(
                F.lit(n).alias("vehicle_count"),
                vehicles.cast("bigint").alias("vehicles"),
                F.coalesce(F.col(f"s{n}"), F.lit(0.0)).alias("served"),
            )
        )
    return zones.select("zone_id", F.inline(F.array(*plans))).select("vehicle_count", "zone_id", "vehicles", "served")


def allocate_vehicles(inputs: DataFrame, n: int, settings: Settings = DEFAULT) -> DataFrame:
    """One fleet size's plan: ``zone_id, vehicles, served``."""
    return allocation_plans(inputs, [n], settings).select("zone_id", "vehicles", "served")


def allocation_table(inputs: DataFrame, fleet_sizes, settings: Settings = DEFAULT) -> DataFrame:
    """Zone inputs with one ``vehicles_N<size>`` column per fleet size."""
    sizes = sorted({int(n) for n in fleet_sizes})
    plans = allocation_plans(inputs, sizes, settings)
    wide = plans.groupBy("zone_id").pivot("vehicle_count", sizes).agg(F.first("vehicles"))
    wide = wide.select("zone_id", *[F.col(str(n)).alias(f"vehicles_N{n}") for n in sizes])
    return inputs.select(
        "zone_id", "zone_name", "predicted_demand_12pm", "avg_profit", "avg_service_time"
    ).join(wide, "zone_id", "left")


def allocation_summary(inputs: DataFrame, fleet_sizes, settings: Settings = DEFAULT) -> DataFrame:
    """Per fleet size: added revenue and profit from served demand, and the busiest zone."""
    plans = allocation_plans(inputs, fleet_sizes, settings)
    joined = plans.join(inputs, "zone_id")
    served = F.least(F.col("served"), F.col("predicted_demand_12pm"))
    return joined.groupBy("vehicle_count").agg(
        F.sum(served * F.col("avg_revenue")).alias("estimated_incremental_revenue"),
        F.sum(served * F.col("avg_profit")).alias("estimated_incremental_profit"),
        F.max_by(F.struct("zone_id", "zone_name"), F.struct(F.col("vehicles"), -F.col("zone_id"))).alias("top"),
    ).select(
        F.col("vehicle_count").cast("int").alias("vehicle_count"),
        "estimated_incremental_revenue",
        "estimated_incremental_profit",
        F.col("top.zone_id").alias("top_zone_id"),
        F.col("top.zone_name").alias("top_zone_name"),
    )


def fleet_sensitivity(inputs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Added revenue and profit of the allocation for each sensitivity fleet size."""
    summary = allocation_summary(inputs, settings.sensitivity_fleet_sizes, settings)
    return summary.select(
        F.concat(F.lit("N="), F.col("vehicle_count").cast("string")).alias("parameter"),
        "estimated_incremental_revenue",
        "estimated_incremental_profit",
    )
