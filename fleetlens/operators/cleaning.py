"""Service-area zones, feed standardisation, cleaning and the cleaning report.

Cleaning is a pure filter plus a broadcast left-semi join against the service
area, so Spark pushes the time and range predicates into the Parquet scan and
never shuffles the trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import minutes_between, nan_to_null, ts_literal
from fleetlens.functions.joins import broadcast_if_bounded
from fleetlens.settings import DEFAULT, Settings
from fleetlens.sources.schemas import FEED_TIME_COLUMNS

FEEDS = ("yellow", "green", "fhv")
METERED = ("yellow", "green")

# Columns of the combined cleaned-trip table, in order.
CLEAN_TRIP_COLUMNS = [
    "dataset",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "duration_min",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "dispatching_base_num",
    "SR_Flag",
]

# Columns of the stacked metered table, in order.
METERED_COLUMNS = [
    "dataset",
    "VendorID",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
]


def service_area_zones(zones: DataFrame, area: str = DEFAULT.area) -> DataFrame:
    """Distinct non-null zone ids whose borough, lower-cased, equals ``area``."""
    return (
        zones.where(F.lower(F.col("Borough")) == F.lit(area.lower()))
        .where(F.col("LocationID").isNotNull())
        .select(F.col("LocationID").alias("zone_id"))
        .distinct()
    )


def area_zone_rows(zones: DataFrame, area: str = DEFAULT.area) -> DataFrame:
    """One row per service-area zone: ``zone_id``, ``zone_name``, ``Borough`` as stored.

    Should a zone id repeat in the lookup, its first name in sort order is kept,
    so the result stays one row per zone.
    """
    return (
        zones.where(F.lower(F.col("Borough")) == F.lit(area.lower()))
        .where(F.col("LocationID").isNotNull())
        .groupBy(F.col("LocationID").alias("zone_id"))
        .agg(F.min(F.struct("Zone", "Borough")).alias("z"))
        .select("zone_id", F.col("z.Zone").alias("zone_name"), F.col("z.Borough").alias("Borough"))
    )


def zone_names(zones: DataFrame) -> DataFrame:
    """``zone_id`` to ``zone_name`` over the whole lookup, one row per id."""
    return (
        zones.where(F.col("LocationID").isNotNull())
        .groupBy(F.col("LocationID").alias("zone_id"))
        .agg(F.min("Zone").alias("zone_name"))
    )


def standardize_feed(trips: DataFrame, dataset: str) -> DataFrame:
    """Common time column names, a feed label and a fractional duration.

    The feed's pickup and drop-off columns become ``pickup_datetime`` and
    ``dropoff_datetime``; NaN in any floating-point column becomes NULL;
    ``duration_min`` is negative when the drop-off is earlier and NULL when
    either time is missing.  No row is dropped.
    """
    pickup, dropoff = FEED_TIME_COLUMNS[dataset]
    out = nan_to_null(trips)
    if pickup != "pickup_datetime" or dropoff != "dropoff_datetime":
        out = out.withColumnsRenamed({pickup: "pickup_datetime", dropoff: "dropoff_datetime"})
    return out.select(
        F.lit(dataset).alias("dataset"),
        "*",
        minutes_between("pickup_datetime", "dropoff_datetime").alias("duration_min"),
    )


def clean_condition(dataset: str, settings: Settings = DEFAULT):
    """Row predicate of the cleaning rules, except the service-area membership.

    A NULL anywhere in a tested column makes the predicate NULL, which a
    filter treats as false, so missing times or amounts fail.
    """
    cond = (
        (F.col("pickup_datetime") >= ts_literal(settings.period_start))
        & (F.col("pickup_datetime") < ts_literal(settings.period_end))
        & (F.col("duration_min") > 0)
        & (F.col("duration_min") <= F.lit(settings.max_duration_min))
    )
    if dataset in METERED:
        cond = (
            cond
            & (F.col("trip_distance") > 0)
            & (F.col("fare_amount") > 0)
            & (F.col("fare_amount") <= F.lit(settings.max_fare))
            & (F.col("total_amount") > 0)
            & (F.col("total_amount") <= F.lit(settings.max_total))
        )
    return cond


def clean_feed(
    standardized: DataFrame, dataset: str, area_zones: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Keep the trips of one standardised feed that pass every cleaning rule.

    ``area_zones`` holds ``zone_id``; it is a broadcast left-semi join, so the
    trips are never shuffled and repeated rows are all kept.  The destination
    is never checked.
    """
    kept = standardized.where(clean_condition(dataset, settings))
    return kept.join(
        area_zones.withColumnRenamed("zone_id", "PULocationID"), on="PULocationID", how="left_semi"
    ).select(*standardized.columns)


def to_clean_trip_columns(cleaned: DataFrame, dataset: str, extra: Sequence[str] = ()) -> DataFrame:
    """Project a cleaned feed onto the combined cleaned-trip columns and those in ``extra``."""
    cols = set(cleaned.columns)
    typed = {
        "trip_distance": "double",
        "fare_amount": "double",
        "total_amount": "double",
        "dispatching_base_num": "string",
        "SR_Flag": "int",
    }
    out = []
    for name in CLEAN_TRIP_COLUMNS:
        if name in cols:
            out.append(F.col(name))
        else:
            out.append(F.lit(None).cast(typed[name]).alias(name))
    return cleaned.select(*out, *extra)


class CleanTrips:
    """Standardised and cleaned trip feeds of one set of raw inputs.

    Holds lazily built DataFrames; nothing runs until a job acts on them.
    """

    def __init__(self, feeds: dict[str, DataFrame], zones: DataFrame, settings: Settings = DEFAULT):
        self.settings = settings
        self.zones = zones
        self.raw = feeds
        self.area = broadcast_if_bounded(service_area_zones(zones, settings.area))
        self.standardized = {name: standardize_feed(df, name) for name, df in feeds.items()}
        self.cleaned = {
            name: clean_feed(df, name, self.area, settings) for name, df in self.standardized.items()
        }

    def metered(self) -> DataFrame:
        """Cleaned yellow and green trips in the combined cleaned-trip columns."""
        return to_clean_trip_columns(self.cleaned["yellow"], "yellow").unionByName(
            to_clean_trip_columns(self.cleaned["green"], "green")
        )

    def fhv(self) -> DataFrame:
        """Cleaned FHV trips with their own columns plus ``duration_min``."""
        return self.cleaned["fhv"].select(
            "dispatching_base_num",
            "pickup_datetime",
            "dropoff_datetime",
            "PULocationID",
            "DOLocationID",
            "SR_Flag",
            "duration_min",
        )

    def anywhere(self) -> DataFrame:
        """Trips of all feeds that pass every rule but the one on their origin, in the combined columns."""
        out = None
        for name in FEEDS:
            part = to_clean_trip_columns(self.standardized[name].where(clean_condition(name, self.settings)), name)
            out = part if out is None else out.unionByName(part)
        return out

    def all_feeds(self) -> DataFrame:
        """All three cleaned feeds in the combined cleaned-trip columns."""
        out = None
        for name in FEEDS:
            part = to_clean_trip_columns(self.cleaned[name], name)
            out = part if out is None else out.unionByName(part)
        return out


def standardized_trips(standardized: dict[str, DataFrame]) -> DataFrame:
    """All feeds, standardised and stacked, before any filtering."""
    cols = ["dataset", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "duration_min"]
    out = None
    for name in FEEDS:
        part = standardized[name].select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def union_metered_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Stack yellow and green by column name; columns a feed lacks become NULL."""
    y = standardize_feed(yellow, "yellow").drop("duration_min")
    g = standardize_feed(green, "green").drop("duration_min")
    return y.unionByName(g, allowMissingColumns=True).select(*METERED_COLUMNS)


def cleaning_report(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Raw, kept and removed rows per feed.

    Each count is a global aggregate over one scan; the feeds are combined as
    one-row frames, so no trip row is shuffled.
    """
    out = None
    for name in FEEDS:
        raw_rows = raw[name].select(F.count(F.lit(1)).alias("raw_rows"))
        clean_rows = cleaned[name].select(F.count(F.lit(1)).alias("clean_rows"))
        row = raw_rows.select(
            F.lit(name).alias("dataset"),
            F.col("raw_rows"),
            clean_rows.scalar().alias("clean_rows"),
        )
        out = row if out is None else out.unionByName(row)
    return out.withColumn("removed_rows", F.col("raw_rows") - F.col("clean_rows"))
