"""Where vehicles are: flows between zones, and the fleets and results of dispatching bases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import hour_floor, ts_literal
from fleetlens.operators.pricing import service_minutes
from fleetlens.settings import DEFAULT, Settings

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def zone_vehicle_flow(trips: DataFrame, area_zones: DataFrame, spine: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Vehicles leaving and reaching each zone of ``spine`` in each of its hours, and the difference.

    A trip is two events, one where and when it starts and one where and when it
    ends; both kinds are counted in one aggregation, by zone and hour.
    """
    events = F.array(
        F.struct(F.col("PULocationID").alias("zone_id"), F.col("pickup_datetime").alias("at"), F.lit(True).alias("leaves")),
        F.struct(F.col("DOLocationID").alias("zone_id"), F.col("dropoff_datetime").alias("at"), F.lit(False).alias("leaves")),
    )
    inside = trips.select(F.inline(events)).where(F.col("at") < ts_literal(settings.period_end)).join(area_zones, "zone_id", "left_semi")
    counts = inside.groupBy("zone_id", hour_floor("at").alias("datetime_hour")).agg(
        F.count_if("leaves").alias("departures"), F.count_if(~F.col("leaves")).alias("arrivals")
    )
    filled = spine.select("zone_id", "datetime_hour").join(counts, ["zone_id", "datetime_hour"], "left").fillna(0, ["departures", "arrivals"])
    return filled.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def base_code(code: Column | str) -> Column:
    """A base's licence code without white space at either end, in upper case."""
    return F.upper(F.btrim(code, F.lit(_WHITE_SPACE)))


def base_zone_totals(priced: DataFrame) -> DataFrame:
    """Priced trips summed up per dispatching base and pickup zone: at most bases x zones rows.

    A base with half of all trips reaches the next step as one row per zone.
    """
    return priced.groupBy(base_code("dispatching_base_num").alias("base"), "PULocationID").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("SR_Flag") == 1).alias("shared_trips"),
        F.sum("fhv_price").alias("revenue"),
        F.sum("estimated_profit").alias("profit"),
        F.sum(service_minutes()).alias("minutes"),
        F.count(service_minutes()).alias("timed"),
    )


def dispatch_base_report(totals: DataFrame) -> DataFrame:
    """Trips, money, service time and main pickup zone of each base, from ``base_zone_totals``.

    The main zone is the one with the most trips, ties to the lowest id.
    """
    everywhere = totals.agg(F.sum("trips")).scalar()
    busiest = F.max_by("PULocationID", F.struct("trips", -F.col("PULocationID")))
    return totals.groupBy("base").agg(
        F.sum("trips").alias("trips"),
        (F.sum("trips") / everywhere).alias("trip_share"),
        F.sum("shared_trips").alias("shared_trips"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.try_divide(F.sum("minutes"), F.sum("timed")).alias("avg_service_time"),
        busiest.alias("top_zone_id"),
    )


def base_fleet_peaks(fhv_clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per base and date the most trips under way at once, when that was first so, and the hours driven.

    Trips are cut at midnight.  What changes at one moment is summed up first; then
    peaks are found within each minute, and only minutes, 1,440 for a date, are put
    in order for a whole base, so a base with most of the trips is still many small
    groups.
    """
    end = ts_literal(settings.period_end)
    days = F.sequence(F.to_date("pickup_datetime"), F.to_date("dropoff_datetime"))
    trips = fhv_clean.select(base_code("dispatching_base_num").alias("base"), "pickup_datetime", "dropoff_datetime", F.explode(days).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    cut = trips.select(
        "base",
        "day",
        F.greatest("pickup_datetime", midnight).alias("start"),
        F.least("dropoff_datetime", F.date_add("day", 1).cast("timestamp_ntz"), end).alias("end"),
    ).where("start < end")

    changes = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    key = ["base", "day"]
    moments = cut.select(*key, F.inline(changes)).groupBy(*key, "at").agg(F.sum("change").alias("change"))
    minute = F.date_trunc("minute", "at").alias("minute")
    running = F.sum("change").over(Window.partitionBy(*key, "minute").orderBy("at"))
    # The earliest of the highest: among equal heights the greatest time left until the next day.
    left = F.timestamp_diff("MICROSECOND", F.col("at"), F.date_add("day", 2).cast("timestamp_ntz"))
    within = moments.select("*", minute).withColumn("height", running).groupBy(*key, "minute").agg(
        F.sum("change").alias("change"), F.max(F.struct("height", left.alias("left"), "at")).alias("top")
    )
    before = F.sum("change").over(Window.partitionBy(*key).orderBy("minute")) - F.col("change")
    peak = within.withColumn("before", before).groupBy(*key).agg(
        F.max(F.struct((F.col("before") + F.col("top.height")).alias("height"), F.col("top.left"), F.col("top.at"))).alias("peak")
    )
    hours = cut.groupBy(*key).agg((F.sum(F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end"))) / 3_600_000_000.0).alias("vehicle_hours"))
    met = peak.join(hours.select(F.col("base").alias("_base"), F.col("day").alias("_day"), "vehicle_hours"), F.expr("base <=> _base and day = _day"))
    return met.select(
        "base", F.date_format("day", "yyyy-MM-dd").alias("date"), F.col("peak.height").alias("peak_vehicles"), F.col("peak.at").alias("peak_time"), "vehicle_hours"
    )
