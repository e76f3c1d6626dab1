"""Write every stage table of the deterministic flow as its own dataset.

This is the batch pipeline a data team schedules: cleaned feeds (all source
columns, common time names, duration), the cleaning report and raw-input
audit, the demand panel and its summary, hourly weather (observed and chosen),
the feature table and its summary, the exploration tables, baseline predictions and leaderboard, the
OD reference and enriched FHV trips, priced trips and their summary, zone
economics, the fleet plan and its summary, base scenarios, assignment and
selected bases, and the sensitivity table.  Cleaned trips are partitioned by
pickup date, so later jobs that filter on dates read only their partitions.
Model-based results are written by ``publish_results``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import cleaning, exploration, features, panel, pricing, profiling
from fleetlens.plans.flow import TripFlow
from fleetlens.settings import DEFAULT, Settings


def stage_tables(flow: TripFlow) -> dict[str, tuple[DataFrame, list[str]]]:
    """Stage name -> (table, partition columns)."""
    t = flow.trips
    i = flow.inputs
    by_date = F.to_date("pickup_datetime")
    tables: dict[str, tuple[DataFrame, list[str]]] = {}
    for feed in cleaning.FEEDS:
        tables[f"clean_{feed}"] = (t.cleaned[feed].withColumn("pickup_date", by_date), ["pickup_date"])
    tables.update(
        {
            "cleaning_report": (cleaning.cleaning_report(t.raw, t.cleaned), []),
            "data_audit": (
                profiling.data_audit(
                    {"yellow": i.yellow, "green": i.green, "fhv": i.fhv, "taxi_zone_lookup": i.zones, "taxi_zones_shp": i.shapes}
                ),
                [],
            ),
            "demand_panel": (flow.panel, []),
            "panel_summary": (panel.panel_summary(flow.panel), []),
            "hourly_weather_observed": (flow.observed_weather, []),
            "hourly_weather": (flow.weather, []),
            "hourly_features": (flow.feature_table, []),
            "feature_summary": (features.feature_summary(flow.feature_table), []),
            "hourly_profile": (exploration.hourly_profile(flow.features), []),
            "day_type_profile": (exploration.day_type_profile(flow.features), []),
            "weather_demand": (exploration.weather_demand(flow.features), []),
            "top_zones": (exploration.top_zones(flow.panel, 20), []),
            "zone_demand_map": (exploration.zone_demand_map(flow.area_zones, flow.panel, flow.centroids), []),
            "demand_overview": (exploration.demand_overview(flow.features), []),
            "baseline_predictions": (flow.clipped_baselines, []),
            "baseline_leaderboard": (flow.leaderboard, []),
            "seasonal_forecast": (flow.seasonal_forecast, []),
            "blend_metrics": (flow.standin_blend_metrics, []),
            "od_reference": (flow.od_reference, []),
            "fhv_enriched": (flow.enriched_fhv, []),
            "fhv_priced": (flow.priced_trips, []),
            "pricing_summary": (pricing.pricing_summary(flow.priced_trips), []),
            "zone_economics": (flow.zone_economics, []),
            "vehicle_allocation": (flow.allocation, []),
            "allocation_summary": (flow.allocation_summary, []),
            "base_scenarios": (flow.base_scenarios, []),
            "base_assignment": (flow.base_assignment, []),
            "selected_bases": (flow.selected_bases, []),
            "sensitivity": (flow.sensitivity, []),
        }
    )
    return tables


def write_stage_tables(spark: SparkSession, data_dir: str, out_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write every stage table under ``out_dir/<stage>`` (replacing earlier runs); return ``(table, n_rows)``.

    Row counts are read back from the written datasets.
    """
    flow = TripFlow(spark, data_dir, settings)
    manifest = None
    for name, (df, partitions) in stage_tables(flow).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        # Rows of one date go to few tasks, each sized by Spark, so a date gets few files.
        writer = (df.hint("rebalance", *partitions) if partitions else df).write.mode("overwrite")
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer.parquet(path)
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows")
        manifest = row if manifest is None else manifest.unionByName(row)
    return manifest
