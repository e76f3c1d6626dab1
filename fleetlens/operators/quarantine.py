"""Trips that cleaning removes, with every rule that each of them breaks.

The rules are those of ``cleaning``, one by one instead of all at once.  A rule
counts as broken unless it is known to hold, so missing and not-a-number values
never slip through.  Kept and removed trips come from one scan: each trip carries
its list of broken rules, and a trip without any is clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import ts_literal
from fleetlens.operators.cleaning import FEEDS, METERED, to_clean_trip_columns
from fleetlens.settings import DEFAULT, Settings


def rules(dataset: str, settings: Settings = DEFAULT) -> dict[str, Column]:
    """Each rule's name and the condition under which it holds, in reporting order.

    ``in_area`` must say whether the trip starts in the service area.
    """
    pickup, minutes = F.col("pickup_datetime"), F.col("duration_min")
    common = {
        "pickup_time": (pickup >= ts_literal(settings.period_start)) & (pickup < ts_literal(settings.period_end)),
        "duration_not_positive": minutes > 0,
        # A missing duration is not a long one.
        f"duration_over_{settings.max_duration_min:g}": minutes.isNull() | (minutes <= settings.max_duration_min),
        "origin": F.col("in_area"),
    }
    if dataset not in METERED:
        return common
    return common | {
        "distance": F.col("trip_distance") > 0,
        "fare": (F.col("fare_amount") > 0) & (F.col("fare_amount") <= settings.max_fare),
        "total": (F.col("total_amount") > 0) & (F.col("total_amount") <= settings.max_total),
    }


def broken_rules(dataset: str, settings: Settings = DEFAULT) -> Column:
    """Names of the broken rules, joined by ``;``; empty for a clean trip."""
    names = [F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)) for name, holds in rules(dataset, settings).items()]
    return F.array_join(F.array(*names), ";")


def reviewed_trips(standardized: dict[str, DataFrame], area_zones: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every trip of the feeds in the shared trip columns, with ``reasons``, the rules it breaks."""
    area = area_zones.select(F.col("zone_id").alias("PULocationID"), F.lit(True).alias("in_area"))
    out = None
    for feed in FEEDS:
        judged = standardized[feed].join(area, "PULocationID", "left").withColumn("reasons", broken_rules(feed, settings))
        part = to_clean_trip_columns(judged, feed, extra=["reasons"])
        out = part if out is None else out.unionByName(part)
    return out
