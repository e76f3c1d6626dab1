"""Fare features, seeded sampling, trip pricing rules and pricing aggregates.

Weather gaps are filled with the median of the measure over the joined trips.
Every trip of an hour shares that hour's weather, so the median is taken over
one row per hour weighted by its trip count: exact, and independent of the
trip volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import hour_floor, round_half_even, time_parts
from fleetlens.functions.joins import broadcast_if_bounded
from fleetlens.functions.quantiles import grouped_medians
from fleetlens.operators.weather import MEASURES
from fleetlens.settings import DEFAULT, Settings

FARE_FEATURES = [
    "distance",
    "duration_min",
    "PULocationID",
    "DOLocationID",
    "hour",
    "weekday",
    "is_weekend",
    *MEASURES,
]
TIME_FEATURES = ["datetime_hour", "hour", "weekday", "is_weekend"]


def _with_time_and_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Adds hour features and the hour's weather, gaps filled by trip-weighted medians."""
    timed = trips.withColumn("datetime_hour", hour_floor("pickup_datetime")).withColumns(
        {k: v for k, v in time_parts("datetime_hour").items() if k != "date"}
    )
    hourly = broadcast_if_bounded(
        weather.select("datetime_hour", *[F.col(m).cast("double").alias(m) for m in MEASURES])
    )
    joined = timed.join(hourly, "datetime_hour", "left")
    per_hour = timed.groupBy("datetime_hour").agg(F.count(F.lit(1)).alias("n_trips")).join(
        hourly, "datetime_hour", "left"
    )
    # All measures' medians in one scalar subquery: one pass over the trips.
    medians = per_hour.agg(
        F.struct(*[F.percentile(F.col(m), 0.5, F.col("n_trips")).alias(m) for m in MEASURES])
    ).scalar()
    fills = {m: F.coalesce(F.col(m), medians[m]) for m in MEASURES}
    return joined.withColumns(fills)


def fare_training_frame(metered_clean: DataFrame, weather: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clean metered trips with fare features and weather, kept to plausible fares."""
    trips = metered_clean.select(
        "pickup_datetime",
        "PULocationID",
        "DOLocationID",
        F.col("trip_distance").alias("distance"),
        "duration_min",
        "total_amount",
    )
    framed = _with_time_and_weather(trips, weather)
    kept = framed.where(
        (F.col("distance") > 0)
        & (F.col("duration_min") > 0)
        & (F.col("total_amount") > 0)
        & (F.col("total_amount") <= F.lit(settings.max_training_total))
    )
    return kept.select(
        "pickup_datetime",
        "PULocationID",
        "DOLocationID",
        "distance",
        "duration_min",
        "total_amount",
        *TIME_FEATURES,
        *MEASURES,
    )


def fare_scoring_frame(enriched_fhv: DataFrame, weather: DataFrame) -> DataFrame:
    """The fare features for each enriched FHV trip; no row is dropped."""
    trips = enriched_fhv.withColumns(
        {
            "distance": F.col("estimated_distance"),
            "duration_min": F.coalesce(F.col("observed_duration_min"), F.col("estimated_od_duration_min")),
        }
    )
    framed = _with_time_and_weather(trips, weather)
    return framed.select(*enriched_fhv.columns, "distance", "duration_min", *TIME_FEATURES, *MEASURES)


def _unit_hash(seed: int, cols: list[str]) -> Column:
    """A deterministic value in [0, 1) per row content and seed."""
    return F.xxhash64(F.lit(seed), *cols).cast("double") / F.lit(2.0**64) + F.lit(0.5)


def sample_fare_trips(
    frame: DataFrame,
    settings: Settings = DEFAULT,
    size: int | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Exactly ``min(size, rows)`` rows drawn without replacement, labelled 'train'/'valid'.

    Rows are ranked by a seeded hash of their content.  Only rows whose hash
    lies below a threshold sized from the row count (with a wide margin) enter
    the exact ordered top-k, so it runs over about ``size`` rows, never the
    whole table.  ``store`` (for example a write to shared storage) receives
    the sample; its size is then checked on the stored rows, and the threshold
    is widened in the rare case that too few rows passed it.  The holdout label
    comes from a second seeded hash, about ``fare_holdout_share`` of rows.
    """
    size = settings.fare_sample_size if size is None else size
    cols = frame.columns
    keyed = frame.withColumn("_draw", _unit_hash(settings.seed, cols))
    part = F.when(_unit_hash(settings.seed + 1, cols) < F.lit(settings.fare_holdout_share), "valid").otherwise("train")
    total = frame.count()
    share = 1.0 if total <= size else min(1.0, size / total * 1.05 + 1000.0 / total)
    while True:
        if share >= 1.0 and total <= size:
            drawn = keyed
        else:
            drawn = keyed.where(F.col("_draw") < F.lit(share)).orderBy("_draw", *cols).limit(size)
        out = drawn.withColumn("part", part).drop("_draw")
        out = store(out) if store is not None else out
        if share >= 1.0 or out.count() >= min(size, total):
            return out
        share = min(1.0, share * 1.5)


def price_expression(
    reference: Column,
    cost: Column,
    sr_flag: Column,
    min_profit_rate: float,
    discount: float,
    settings: Settings = DEFAULT,
) -> Column:
    """Unrounded price: cost floor, discounted taxi fare, shared-ride discount, floor guard.

    1. floor = cost * (1 + min_profit_rate)
    2. p = max(floor, reference * (1 - discount))
    3. p = p * shared_ride_factor when the trip is shared
    4. p = max(p, floor_guard * floor)
    A NULL cost gives a NULL price.
    """
    floor = cost * F.lit(1.0 + min_profit_rate)
    p = F.greatest(floor, reference * F.lit(1.0 - discount))
    shared = F.coalesce(sr_flag == F.lit(settings.shared_ride_flag), F.lit(False))
    p = F.when(shared, p * F.lit(settings.shared_ride_factor)).otherwise(p)
    p = F.greatest(p, F.lit(settings.floor_guard) * floor)
    return F.when(cost.isNotNull(), p)


def trip_cost(miles: Column, minutes: Column, settings: Settings = DEFAULT) -> Column:
    """Operating cost of a trip from its miles and minutes."""
    return F.lit(settings.base_fare) + F.lit(settings.cost_per_mile) * miles + F.lit(settings.cost_per_minute) * minutes


def price_trips(trips: DataFrame, reference_col: str = "taxi_reference_price", settings: Settings = DEFAULT) -> DataFrame:
    """Adds cost, price rounded half to even to cents, profit and profit rate."""
    miles = F.col("estimated_distance")
    minutes = F.coalesce(F.col("observed_duration_min"), F.col("estimated_od_duration_min"))
    priced = trips.withColumn("estimated_cost", trip_cost(miles, minutes, settings))
    price = price_expression(
        F.col(reference_col), F.col("estimated_cost"), F.col("SR_Flag"), settings.min_profit_rate, settings.taxi_discount, settings
    )
    return (
        priced.withColumn("fhv_price", round_half_even(price, 2))
        .withColumn("estimated_profit", F.col("fhv_price") - F.col("estimated_cost"))
        .withColumn("estimated_profit_rate", F.try_divide(F.col("estimated_profit"), F.col("estimated_cost")))
    )


def pair_fare_medians(metered_clean: DataFrame) -> DataFrame:
    """Exact median metered total per (origin, destination) pair."""
    keyed = metered_clean.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return grouped_medians(keyed, ["PULocationID", "DOLocationID"], {"pair_median_total": "total_amount"})


def median_fare_reference(
    enriched_fhv: DataFrame, pair_medians: DataFrame, overall_median, settings: Settings = DEFAULT
) -> DataFrame:
    """Deterministic stand-in for the fare model: the pair's median metered total.

    Pairs without clean metered trips take ``overall_median`` (a value or a
    scalar column); the result is at least the minimum reference fare.  Pair
    medians form a table keyed by zone pair, broadcast to the trips after a
    size check.
    """
    overall = overall_median if isinstance(overall_median, Column) else F.lit(overall_median)
    return enriched_fhv.join(broadcast_if_bounded(pair_medians), ["PULocationID", "DOLocationID"], "left").withColumn(
        "taxi_reference_price",
        F.greatest(F.coalesce(F.col("pair_median_total"), overall), F.lit(settings.min_reference_fare)),
    ).drop("pair_median_total")


def price_means(priced: DataFrame) -> DataFrame:
    """One row: mean profit ``p``, price ``r`` and service minutes ``s`` over priced trips."""
    return priced.agg(
        F.avg("estimated_profit").alias("p"), F.avg("fhv_price").alias("r"), F.avg(service_minutes()).alias("s")
    )


def pricing_summary(priced: DataFrame) -> DataFrame:
    """Trip count and mean reference fare, price, cost and profit rate."""
    return priced.agg(
        F.count(F.lit(1)).alias("fhv_rows"),
        F.avg("taxi_reference_price").alias("avg_taxi_reference_price"),
        F.avg("fhv_price").alias("avg_fhv_price"),
        F.avg("estimated_cost").alias("avg_estimated_cost"),
        F.avg("estimated_profit_rate").alias("avg_estimated_profit_rate"),
    )


def service_minutes() -> Column:
    return F.coalesce(F.col("observed_duration_min"), F.col("estimated_od_duration_min"))


def zone_economics(priced: DataFrame) -> DataFrame:
    """Mean profit, revenue and service time of priced trips per origin zone."""
    return priced.groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.avg("estimated_profit").alias("avg_profit"),
        F.avg("fhv_price").alias("avg_revenue"),
        F.avg(service_minutes()).alias("avg_service_time"),
    )


def _decimal(x: float) -> str:
    return repr(float(x))


def pricing_sensitivity(priced: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Mean unrounded price and profit rate for each (minimum profit, discount) pair.

    All grid points are evaluated in one aggregate over the priced trips, so
    the trips are scanned once and never multiplied by the grid size.
    """
    cost = F.col("estimated_cost")
    points = []
    for m in settings.sensitivity_profit_rates:
        for d in settings.sensitivity_discounts:
            p = price_expression(F.col("taxi_reference_price"), cost, F.col("SR_Flag"), m, d, settings)
            points.append(
                F.struct(
                    F.lit(f"minimum_profit_rate={_decimal(m)},discount_rate={_decimal(d)}").alias("parameter"),
                    F.avg(F.when(cost.isNotNull(), p)).alias("avg_fhv_price"),
                    F.avg(F.when(cost.isNotNull(), F.try_divide(p - cost, cost))).alias("avg_profit_rate"),
                )
            )
    return priced.agg(F.array(*points).alias("grid")).select(F.inline("grid"))
