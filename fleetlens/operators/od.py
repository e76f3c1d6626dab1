"""Origin-destination distance and duration estimates.

Observed pairs use exact medians of clean metered trips; other pairs fall
back to the straight-line distance between zone centroids.  Every table here
is keyed by a zone pair, so its size is bounded by the square of the zone
count, never by the trip volume; trips only meet it through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import at_least
from fleetlens.functions.joins import broadcast_if_bounded
from fleetlens.functions.quantiles import grouped_medians
from fleetlens.settings import DEFAULT, Settings

PAIR = ["PULocationID", "DOLocationID"]


def zone_vertices(shapes: DataFrame) -> DataFrame:
    """One row per stored polygon vertex, ring-closing repeats included."""
    rings = shapes.select("OBJECTID", "LocationID", "shape_seq", F.posexplode("rings").alias("ring_index", "ring"))
    return rings.select(
        "OBJECTID",
        "LocationID",
        "shape_seq",
        F.col("ring_index").cast("int").alias("ring_index"),
        F.posexplode("ring").alias("vertex_index", "p"),
    ).select(
        "OBJECTID",
        "LocationID",
        "shape_seq",
        "ring_index",
        F.col("vertex_index").cast("int").alias("vertex_index"),
        F.col("p.x").alias("x"),
        F.col("p.y").alias("y"),
    )


def zone_centroids(shapes: DataFrame) -> DataFrame:
    """Plain mean of each shape's stored vertices; per zone the lowest ``shape_seq`` wins.

    The mean is taken with array functions on each shape row, so no vertex
    row is materialised or shuffled.
    """
    points = F.flatten("rings")
    n = F.size(points).cast("double")
    sum_x = F.aggregate(points, F.lit(0.0), lambda acc, p: acc + p["x"])
    sum_y = F.aggregate(points, F.lit(0.0), lambda acc, p: acc + p["y"])
    per_shape = shapes.where(F.col("LocationID").isNotNull()).select(
        "LocationID", "shape_seq", F.try_divide(sum_x, n).alias("x"), F.try_divide(sum_y, n).alias("y")
    )
    return per_shape.groupBy("LocationID").agg(
        F.min_by(F.struct("x", "y"), "shape_seq").alias("c")
    ).select("LocationID", F.col("c.x").alias("x"), F.col("c.y").alias("y"))


def od_medians(metered_clean: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Trip count and median distance and duration per directed pair.

    Exact medians interpolate between the two middle values of an even count;
    they are computed by ``grouped_medians``, which spreads a hot pair over
    many tasks by value.  ``approximate=True`` uses a fixed-size quantile
    sketch per pair instead, for pairs with very many distinct values.
    """
    keyed = metered_clean.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    if not approximate:
        return grouped_medians(
            keyed,
            PAIR,
            {"historical_distance": "trip_distance", "historical_duration": "duration_min"},
            count_name="n_samples",
        ).select(*PAIR, "n_samples", "historical_distance", "historical_duration")
    dist = F.percentile_approx("trip_distance", 0.5, accuracy)
    dur = F.percentile_approx("duration_min", 0.5, accuracy)
    return keyed.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_samples"),
        dist.alias("historical_distance"),
        dur.alias("historical_duration"),
    )


def pair_statistics(metered_clean: DataFrame) -> DataFrame:
    """Per directed pair: trip count and exact medians of distance, duration and total fare."""
    keyed = metered_clean.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return grouped_medians(
        keyed,
        PAIR,
        {
            "historical_distance": "trip_distance",
            "historical_duration": "duration_min",
            "median_total": "total_amount",
        },
        count_name="n_samples",
    ).select(*PAIR, "n_samples", "historical_distance", "historical_duration", "median_total")


def network_speed(medians: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Median pair speed in mph over plausible pairs; a default when none qualifies."""
    lo, hi = settings.speed_range_mph
    speeds = medians.where((F.col("historical_distance") > 0) & (F.col("historical_duration") > 0)).select(
        (F.col("historical_distance") / (F.col("historical_duration") / F.lit(60.0))).alias("speed")
    )
    return speeds.where(F.col("speed").between(lo, hi)).agg(
        F.coalesce(F.median("speed"), F.lit(settings.default_speed_mph)).alias("speed_mph")
    )


def area_pairs(area_zones: DataFrame, left: str = "PULocationID", right: str = "DOLocationID") -> DataFrame:
    """Every ordered pair of service-area zones, self-pairs included.

    Each zone row expands the (bounded) list of area zone ids; the result has
    zones squared rows.
    """
    ids = area_zones.agg(F.array_sort(F.collect_set("zone_id"))).scalar()
    return area_zones.select(F.col("zone_id").alias(left), F.explode(ids).alias(right))


def pairs_to(area_zones: DataFrame, places: DataFrame) -> DataFrame:
    """Every pair of a service-area zone and a zone of ``places``: zones x zones rows."""
    ids = area_zones.agg(F.array_sort(F.collect_set("zone_id"))).scalar()
    return places.select(F.explode(ids).alias("PULocationID"), "DOLocationID")


def od_pair_universe(area_zones: DataFrame, fhv_clean: DataFrame, medians: DataFrame) -> DataFrame:
    """Distinct union of area x area pairs, clean FHV pairs and observed metered pairs."""
    fhv_pairs = fhv_clean.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).select(*PAIR)
    return area_pairs(area_zones).unionByName(fhv_pairs).unionByName(medians.select(*PAIR)).distinct()


def centroid_distance(settings: Settings = DEFAULT) -> Column:
    """Distance in miles between the joined centroids; NULL if either is unknown."""
    dx = F.col("pu_x") - F.col("do_x")
    dy = F.col("pu_y") - F.col("do_y")
    known = F.col("pu_x").isNotNull() & F.col("do_x").isNotNull()
    straight = F.sqrt(dx * dx + dy * dy) / F.lit(settings.feet_per_mile)
    return F.when(~known, F.lit(None).cast("double")).when(
        F.col("PULocationID") == F.col("DOLocationID"), F.lit(settings.min_distance_miles)
    ).otherwise(F.greatest(straight, F.lit(settings.min_distance_miles)))


def od_fallback_estimates(universe: DataFrame, centroids: DataFrame, speed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Centroid-based distance and duration for each pair; NULL when a centroid is unknown."""
    points = broadcast_if_bounded(centroids.select("LocationID", "x", "y"))
    pu = points.select(F.col("LocationID").alias("PULocationID"), F.col("x").alias("pu_x"), F.col("y").alias("pu_y"))
    do = points.select(F.col("LocationID").alias("DOLocationID"), F.col("x").alias("do_x"), F.col("y").alias("do_y"))
    mph = speed.select("speed_mph").scalar()
    with_cd = universe.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left").select(
        *PAIR, centroid_distance(settings).alias("centroid_distance")
    )
    fb_dist = at_least(F.lit(settings.detour_factor) * F.col("centroid_distance"), settings.min_distance_miles)
    return with_cd.select(*PAIR, "centroid_distance", fb_dist.alias("fallback_distance")).withColumn(
        "fallback_duration",
        at_least(F.col("fallback_distance") / mph * F.lit(60.0), settings.min_duration_min),
    )


def od_reference(universe: DataFrame, medians: DataFrame, fallback: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per needed pair: the medians when well observed, else the centroid fallback."""
    joined = universe.join(medians, PAIR, "left").join(fallback, PAIR, "left")
    observed = (
        (F.coalesce(F.col("n_samples"), F.lit(0)) >= settings.min_od_samples)
        & (F.col("historical_distance") > 0)
        & (F.col("historical_duration") > 0)
    )
    return joined.select(
        *PAIR,
        F.coalesce(F.col("n_samples"), F.lit(0).cast("bigint")).alias("n_samples"),
        F.when(observed, F.col("historical_distance")).otherwise(F.col("fallback_distance")).alias("estimated_distance"),
        F.when(observed, F.col("historical_duration")).otherwise(F.col("fallback_duration")).alias("estimated_duration"),
        F.when(observed, "historical_median").otherwise("centroid_fallback").alias("source"),
        "historical_distance",
        "historical_duration",
        "centroid_distance",
    )


ENRICHED_COLUMNS = [
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "SR_Flag",
    "observed_duration_min",
    "estimated_distance",
    "estimated_od_duration_min",
    "distance_source",
]


def enrich_fhv_trips(fhv_clean: DataFrame, reference: DataFrame) -> DataFrame:
    """Each clean FHV trip with its pair's estimated distance, duration and source.

    The reference is keyed by zone pair and broadcast after a size check, so
    the trips keep their partitioning and their row count.
    """
    est = broadcast_if_bounded(
        reference.select(
            *PAIR,
            "estimated_distance",
            F.col("estimated_duration").alias("estimated_od_duration_min"),
            F.col("source").alias("distance_source"),
        )
    )
    return (
        fhv_clean.withColumnRenamed("duration_min", "observed_duration_min")
        .join(est, PAIR, "left")
        .select(*ENRICHED_COLUMNS)
    )


def travel_time_matrix(area_zones: DataFrame, reference: DataFrame) -> DataFrame:
    """Minutes from every area zone to every area base, zone to base.

    Missing pairs take the median of all non-null estimated durations.
    """
    typical = reference.agg(F.median("estimated_duration")).scalar()
    pairs = area_pairs(area_zones, "zone_id", "base_id")
    est = reference.select(
        F.col("PULocationID").alias("zone_id"), F.col("DOLocationID").alias("base_id"), "estimated_duration"
    )
    return pairs.join(est, ["zone_id", "base_id"], "left").select(
        "zone_id", "base_id", F.coalesce(F.col("estimated_duration"), typical).alias("minutes")
    )
