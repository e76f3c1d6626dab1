"""Small exact cases for the operators, built from rows the tests create."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from fleetlens.functions.metrics import mae, rmse, smape
from fleetlens.operators import allocation, cleaning, forecast, location, od, pricing, profiling, weather
from fleetlens.settings import DEFAULT
from fleetlens.sources.schemas import TAXI_ZONES, YELLOW_TRIPS

# Zones, trips and readings below are made up for the tests.
ZONES = [(1, "Kingsbay", "One", "Boro Zone"), (2, "KINGSBAY", "Two", "Boro Zone"), (3, "Northvale", "Three", "Yellow Zone"),
         (4, None, None, None)]


def _yellow(spark, rows):
    full = []
    for pu, do, pickup, dropoff, dist, fare, total in rows:
        full.append((1, pickup, dropoff, 1, dist, 1, "N", pu, do, 1, fare, 0.0, 0.5, 0.0, 0.0, 0.3, total, None))
    return spark.createDataFrame(full, YELLOW_TRIPS)


def test_standardize_duration_minutes(spark):
    trips = _yellow(spark, [(1, 2, datetime(2019, 1, 1, 0, 0), datetime(2019, 1, 1, 0, 10), 2.0, 8.0, 10.0)])
    row = cleaning.standardize_feed(trips, "yellow").first()
    assert row.pickup_datetime == datetime(2019, 1, 1) and row.duration_min == 10.0


def test_clean_keeps_period_start_and_drops_end_bound(spark):
    trips = _yellow(
        spark,
        [
            (1, 2, datetime(2019, 1, 1, 0, 0), datetime(2019, 1, 1, 0, 10), 2.0, 8.0, 10.0),
            (1, 2, datetime(2019, 2, 1, 0, 0), datetime(2019, 2, 1, 0, 10), 2.0, 8.0, 10.0),
        ],
    )
    zones = spark.createDataFrame(ZONES, TAXI_ZONES)
    t = cleaning.CleanTrips({"yellow": trips}, zones)
    kept = t.cleaned["yellow"].collect()
    assert [r.pickup_datetime for r in kept] == [datetime(2019, 1, 1)]


def test_clean_edge_rules(spark):
    base = datetime(2019, 1, 5, 10, 0)
    rows = [
        (1, 2, base, datetime(2019, 1, 5, 13, 0), 2.0, 8.0, 10.0),  # exactly 180 minutes: kept
        (1, 2, base, datetime(2019, 1, 5, 13, 0, 1), 2.0, 8.0, 10.0),  # over 180 minutes
        (1, 2, base, base, 2.0, 8.0, 10.0),  # zero duration
        (1, 2, base, datetime(2019, 1, 5, 10, 5), float("nan"), 8.0, 10.0),  # NaN distance
        (1, 2, base, datetime(2019, 1, 5, 10, 5), 2.0, 500.0, 510.0),  # fare of exactly 500: kept
        (1, 2, base, datetime(2019, 1, 5, 10, 5), 2.0, 500.01, 510.0),  # fare over 500
        (3, 2, base, datetime(2019, 1, 5, 10, 5), 2.0, 8.0, 10.0),  # origin outside the area
        (2, None, base, datetime(2019, 1, 5, 10, 5), 2.0, 8.0, 10.0),  # null destination: kept
        (None, 2, base, datetime(2019, 1, 5, 10, 5), 2.0, 8.0, 10.0),  # null origin
    ]
    zones = spark.createDataFrame(ZONES, TAXI_ZONES)
    t = cleaning.CleanTrips({"yellow": _yellow(spark, rows)}, zones)
    kept = sorted((r.duration_min, r.fare_amount, r.DOLocationID) for r in t.cleaned["yellow"].collect())
    assert kept == [(5.0, 8.0, None), (5.0, 500.0, 2), (180.0, 8.0, 2)]


def test_service_area_is_case_insensitive(spark):
    zones = spark.createDataFrame(ZONES, TAXI_ZONES)
    assert sorted(r.zone_id for r in cleaning.service_area_zones(zones, "kingsbay").collect()) == [1, 2]


def test_audit_null_rates_and_bounds(spark):
    df = spark.createDataFrame(
        [("2019-01-01 00:00:00", 1.0), ("2019-01-02 01:00:00", None)], "pickup_datetime string, value double"
    )
    row = profiling.audit_table(df, "t").first()
    assert (row.n_rows, row.n_cols) == (2, 2)
    assert row.datetime_min == "2019-01-01 00:00:00" and row.datetime_max == "2019-01-02 01:00:00"
    import json

    assert json.loads(row.missing_rate_summary) == {"pickup_datetime": 0.0, "value": 0.5}
    assert json.loads(row.columns) == ["pickup_datetime", "value"]


def test_split_puts_cutoff_hour_in_validation(spark):
    df = spark.createDataFrame(
        [(1, datetime(2019, 1, 24, 23), 1), (1, datetime(2019, 1, 25, 0), 2)], "zone_id int, datetime_hour timestamp_ntz, pickup_count long"
    )
    got = {r.pickup_count: r.split for r in forecast.time_split(df).collect()}
    assert got == {1: "train", 2: "valid"}


def test_weather_defaults_span_and_first_row(spark):
    rows = weather.weather_defaults(spark).orderBy("datetime_hour").collect()
    assert len(rows) == 768
    assert rows[0].datetime_hour == datetime(2019, 1, 1) and rows[-1].datetime_hour == datetime(2019, 2, 1, 23)
    assert rows[0].temperature == 26.0 and rows[0].wind_speed == 10.0


def test_calendar_flags(spark):
    from fleetlens.functions.columns import calendar_features

    df = spark.createDataFrame([(datetime(2019, 1, 1, 8),), (datetime(2019, 1, 1, 23),)], "ts timestamp_ntz")
    rows = df.select(F.weekday("ts").alias("weekday"), *[c.alias(k) for k, c in calendar_features("ts", DEFAULT.holidays).items()]).collect()
    assert rows[0].is_morning_peak == 1 and rows[0].is_night == 0
    assert rows[1].is_night == 1 and rows[1].is_morning_peak == 0
    assert all(r.weekday == 1 and r.is_holiday == 1 for r in rows)


def test_weather_interpolation_fills_inner_and_end_gaps(spark):
    hours = [datetime(2019, 1, 1, h) for h in range(6)]
    temps = [None, 10.0, None, None, 16.0, None]
    df = spark.createDataFrame(
        [(h, t, 0.0, 0.0, 5.0, None) for h, t in zip(hours, temps)],
        "datetime_hour timestamp_ntz, temperature double, precipitation double, snowfall double, wind_speed double, visibility double",
    )
    rows = weather.hourly_weather(df).orderBy("datetime_hour").collect()
    assert [r.temperature for r in rows] == [10.0, 10.0, 12.0, 14.0, 16.0, 16.0]
    assert rows[0].visibility == 10.0 and rows[0].weather_source == "open_meteo_archive_api"


def test_snow_flag_includes_32_degrees(spark):
    df = spark.createDataFrame(
        [(datetime(2019, 1, 1, 0), 32.0, 0.1, 0.0, 5.0, 1609.344), (datetime(2019, 1, 1, 1), 32.5, 0.1, 0.0, 5.0, 1609.344)],
        "datetime_hour timestamp_ntz, temperature double, precipitation double, snowfall double, wind_speed double, visibility double",
    )
    assert [r.snow_indicator for r in weather.hourly_weather(df).orderBy("datetime_hour").collect()] == [1, 0]


def test_network_speed_median_and_default(spark):
    df = spark.createDataFrame([(2.0, 10.0), (4.0, 20.0)], "historical_distance double, historical_duration double")
    assert od.network_speed(df).first().speed_mph == 12.0
    df = spark.createDataFrame([(2.0, 10.0), (1.0, 10.0), (5.0, 10.0)], "historical_distance double, historical_duration double")
    assert od.network_speed(df).first().speed_mph == 12.0  # speeds 12, 6, 30: median 12
    df = spark.createDataFrame([(1.0, 10.0), (2.0, 10.0)], "historical_distance double, historical_duration double")
    assert od.network_speed(df).first().speed_mph == 9.0  # speeds 6 and 12: mean of the middle two
    df = spark.createDataFrame([(100.0, 10.0)], "historical_distance double, historical_duration double")
    assert od.network_speed(df).first().speed_mph == 12.0  # no pair in range


def test_error_metrics(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2.0, 3.0), (4.0, 3.0)], "y double, p double")
    r = df.agg(mae("y", "p").alias("a"), rmse("y", "p").alias("b"), smape("y", "p").alias("c")).first()
    assert math.isclose(r.a, 0.666667, abs_tol=1e-6)
    assert math.isclose(r.b, 0.816497, abs_tol=1e-6)
    assert math.isclose(r.c, 0.228571, abs_tol=1e-6)


def test_price_rules_on_a_published_row(spark):
    df = spark.createDataFrame(
        [(2.7, 12.25, None, 14.3943, None)],
        "estimated_distance double, observed_duration_min double, estimated_od_duration_min double, taxi_reference_price double, SR_Flag int",
    )
    r = pricing.price_trips(df).first()
    assert math.isclose(r.estimated_cost, 8.06, abs_tol=1e-9)
    assert r.fhv_price == 13.24 and math.isclose(r.estimated_profit, 5.18, abs_tol=1e-9)


def test_price_floor_shared_ride_and_null_cost(spark):
    df = spark.createDataFrame(
        [
            (10.0, 10.0, None, 5.0, None),  # cost floor binds
            (10.0, 10.0, None, 100.0, 1),  # shared ride discounted
            (10.0, 10.0, None, 100.0, 2),  # other flags are not shared rides
            (None, 10.0, None, 100.0, None),  # unknown distance
        ],
        "estimated_distance double, observed_duration_min double, estimated_od_duration_min double, taxi_reference_price double, SR_Flag int",
    )
    rows = pricing.price_trips(df).collect()
    cost = 2.75 + 11.5 + 1.8
    assert rows[0].fhv_price == round(cost * 1.15, 2)
    assert rows[1].fhv_price == 82.8 and rows[2].fhv_price == 92.0
    assert rows[3].estimated_cost is None and rows[3].fhv_price is None


def test_allocation_small_case(spark):
    inputs = spark.createDataFrame(
        [(1, "A", 10.0, 2.0, 5.0, 10.0), (2, "B", 20.0, 5.0, 8.0, 10.0)],
        "zone_id int, zone_name string, predicted_demand_12pm double, avg_profit double, avg_revenue double, avg_service_time double",
    )
    plan = {r.zone_id: r.vehicles for r in allocation.allocate_vehicles(inputs, 5).collect()}
    assert plan == {1: 1, 2: 4}
    s = allocation.allocation_summary(inputs, [5]).first()
    assert math.isclose(s.estimated_incremental_revenue, 190.0) and math.isclose(s.estimated_incremental_profit, 112.0)
    assert s.top_zone_id == 2


def test_allocation_spare_vehicles_go_to_lowest_zone(spark):
    inputs = spark.createDataFrame(
        [(5, "A", 1.0, 2.0, 5.0, 10.0), (3, "B", 0.0, 5.0, 8.0, 10.0)],
        "zone_id int, zone_name string, predicted_demand_12pm double, avg_profit double, avg_revenue double, avg_service_time double",
    )
    plan = {r.zone_id: r.vehicles for r in allocation.allocate_vehicles(inputs, 4).collect()}
    assert plan == {5: 1, 3: 3}


def test_assignment_cost_and_nearest_base(spark):
    times = {(1, 2): 5.0, (1, 3): 10.0, (2, 3): 3.0}
    rows = []
    for a in (1, 2, 3):
        for b in (1, 2, 3):
            rows.append((a, b, 0.0 if a == b else times.get((a, b), times.get((b, a)))))
    matrix = spark.createDataFrame(rows, "zone_id int, base_id int, minutes double")
    weights = spark.createDataFrame([(z, 1.0) for z in (1, 2, 3)], "zone_id int, weight double")
    bases = spark.createDataFrame([("s", 1, 1), ("s", 2, 3)], "scenario string, pos int, base_id int")
    cost = location.scenario_costs(weights, matrix, bases).first().weighted_dispatch_time_cost
    assert cost == 3.0
    nearest = {r.zone_id: r.assigned_base_id for r in location.nearest_base(matrix, bases.select("base_id")).collect()}
    assert nearest == {1: 1, 2: 3, 3: 3}


def test_blend_ties_prefer_model_then_smallest_weight(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, 2.0, 2.0)], "actual double, model double, baseline double")
    assert forecast.blend_search(df, "actual", "model", "baseline").first().weight == 1.0
    df = spark.createDataFrame([(1.0, 3.0, 1.0), (2.0, 5.0, 2.0)], "actual double, model double, baseline double")
    assert forecast.blend_search(df, "actual", "model", "baseline").first().weight == 0.0


def test_centroid_uses_lowest_shape_seq(spark):
    from fleetlens.sources.schemas import ZONE_SHAPES

    square = [[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 0.0)]]
    far = [[(100.0, 100.0), (110.0, 100.0), (100.0, 100.0)]]
    shapes = spark.createDataFrame(
        [(1, 1.0, 1.0, "a", 7, "b", 5, far), (2, 1.0, 1.0, "a", 7, "b", 2, square)], ZONE_SHAPES
    )
    r = od.zone_centroids(shapes).first()
    assert (r.LocationID, r.x, r.y) == (7, 5.0, 2.5)


def test_fhv_null_destination_keeps_row_with_null_estimates(spark):
    trips = spark.createDataFrame(
        [("B1", datetime(2019, 1, 2), datetime(2019, 1, 2, 0, 10), 1, None, None, 10.0)],
        "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, SR_Flag int, duration_min double",
    )
    ref = spark.createDataFrame(
        [(1, 2, 3, 1.0, 5.0, "historical_median", 1.0, 5.0, 1.0)],
        "PULocationID int, DOLocationID int, n_samples long, estimated_distance double, estimated_duration double, source string, historical_distance double, historical_duration double, centroid_distance double",
    )
    rows = od.enrich_fhv_trips(trips, ref).collect()
    assert len(rows) == 1 and rows[0].estimated_distance is None and rows[0].distance_source is None


def test_grouped_medians_match_builtin_median(spark):
    from fleetlens.functions.quantiles import global_median, grouped_medians

    # Made-up values: a hot group with many repeats, NULLs, an all-NULL measure
    # in one group, an even-sized group (interpolated median) and a single row.
    rows = [(1, float(i % 7), float(i % 3) if i % 5 else None) for i in range(300)]
    rows += [(2, 1.0, None), (2, 4.0, None), (2, 2.0, None), (2, 10.0, None)]
    rows += [(3, 5.5, 2.5), (None, 3.0, 1.0), (None, None, None)]
    df = spark.createDataFrame(rows, "g int, a double, b double")
    got = grouped_medians(df, ["g"], {"ma": "a", "mb": "b"}, count_name="n")
    want = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.median("a").alias("ma"), F.median("b").alias("mb"))
    assert sorted(got.select("g", "n", "ma", "mb").collect(), key=str) == sorted(want.collect(), key=str)
    assert global_median(df, "a").first()["median"] == df.agg(F.median("a")).first()[0]


def test_broadcast_only_within_the_row_bound(spark):
    from fleetlens.functions.joins import broadcast_if_bounded

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    df = spark.range(10)
    assert hinted(broadcast_if_bounded(df, max_rows=10))
    assert not hinted(broadcast_if_bounded(df, max_rows=9))
    # A count the caller already took decides without another pass.
    assert hinted(broadcast_if_bounded(df, max_rows=9, rows=5))
    assert not hinted(broadcast_if_bounded(df, max_rows=100, rows=101))


def test_weather_source_takes_one_whole_table(spark):
    defaults = weather.weather_defaults(spark)
    n_hours = defaults.count()
    # Made-up observed readings: a constant for every hour of the weather period.
    observed = defaults.select(
        "datetime_hour",
        F.lit(40.0).alias("temperature"),
        F.lit(0.0).alias("precipitation"),
        F.lit(0).alias("snow_indicator"),
        F.lit(5.0).alias("wind_speed"),
        F.lit(9.0).alias("visibility"),
        F.lit(weather.OBSERVED_SOURCE).alias("weather_source"),
    )
    full = weather.choose_weather_source(observed, defaults)
    assert full.count() == n_hours
    assert {r.weather_source for r in full.select("weather_source").distinct().collect()} == {weather.OBSERVED_SOURCE}

    # One missing hour, or one null measure, makes the whole defaults table win.
    gap = observed.where(F.col("datetime_hour") != F.col("datetime_hour").cast("date").cast("timestamp_ntz"))
    holed = observed.withColumn(
        "wind_speed", F.when(F.hour("datetime_hour") == 3, F.lit(None).cast("double")).otherwise(F.col("wind_speed"))
    )
    for incomplete in (gap, holed):
        chosen = weather.choose_weather_source(incomplete, defaults)
        assert chosen.count() == n_hours
        assert {r.weather_source for r in chosen.select("weather_source").distinct().collect()} == {weather.DEFAULT_SOURCE}
