"""The stage writer and the publisher write whole tables and report their sizes."""

import tempfile

from pyspark.sql import functions as F

from fleetlens.plans import jobs
from fleetlens.plans.pipeline import write_stage_tables


def test_stage_tables_are_written_whole(spark, sf0001):
    out = tempfile.mkdtemp(prefix="fleetlens-stages-")
    manifest = {r.table: r.n_rows for r in write_stage_tables(spark, sf0001, out).collect()}
    report = {r.dataset: r.clean_rows for r in jobs.cleaning_report(spark, sf0001).collect()}
    assert manifest["clean_yellow"] == report["yellow"]
    assert manifest["clean_green"] == report["green"]
    assert manifest["clean_fhv"] == report["fhv"]
    assert manifest["demand_panel"] == jobs.build_demand_panel(spark, sf0001).count()
    assert manifest["sensitivity"] == 16 and manifest["base_scenarios"] == 4
    # Cleaned trips are partitioned by pickup date, all inside the study month.
    dates = spark.read.parquet(f"{out}/clean_green").agg(F.min("pickup_date"), F.max("pickup_date")).first()
    assert str(dates[0]) >= "2019-01-01" and str(dates[1]) <= "2019-01-31"


def test_publish_results_manifest(spark, sf0001):
    out = tempfile.mkdtemp(prefix="fleetlens-published-")
    manifest = {r.table: r.n_rows for r in jobs.publish_results(spark, sf0001, out).collect()}
    zones = jobs.service_area_zones(spark, sf0001).count()
    fhv = {r.dataset: r.clean_rows for r in jobs.cleaning_report(spark, sf0001).collect()}["fhv"]
    assert manifest == {
        "demand_forecast": zones * 24,
        "fhv_pricing": fhv,
        "vehicle_allocation": zones,
        "base_scenarios": 4,
        "base_assignment": zones,
        "selected_bases": 3,
        "sensitivity": 16,
    }


def test_headline_kpis_agree_with_their_source_tables(spark, sf0001):
    kpi = jobs.headline_kpis(spark, sf0001).collect()
    assert len(kpi) == 1
    row = kpi[0]
    assert row.forecast_rows == jobs.seasonal_forecast(spark, sf0001).count()
    pricing = jobs.pricing_summary(spark, sf0001).first()
    assert row.avg_fhv_price == pricing.avg_fhv_price
    assert row.avg_estimated_profit_rate == pricing.avg_estimated_profit_rate
    bases = jobs.best_bases(spark, sf0001).collect()
    assert row.optimal_base_ids == ";".join(str(i) for i in sorted(b.base_id for b in bases))
    assert row.optimal_cost == bases[0].cost
    summary = {r.vehicle_count: r.estimated_incremental_profit for r in jobs.allocation_summary(spark, sf0001).collect()}
    assert row.profit_N100 == summary[100]
    assert row.scenario_count == jobs.locate_bases(spark, sf0001).count()


def test_approximate_pair_medians_split_each_pair_in_half(spark, sf0001):
    from fleetlens.plans.flow import TripFlow

    approx = jobs.od_medians_approx(spark, sf0001)
    exact = jobs.od_medians(spark, sf0001)
    assert approx.count() == exact.count()
    trips = TripFlow(spark, sf0001).metered_clean
    pair = ["PULocationID", "DOLocationID"]
    joined = trips.join(approx, pair)
    sides = joined.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("trip_distance") < F.col("historical_distance")).alias("below_d"),
        F.count_if(F.col("trip_distance") > F.col("historical_distance")).alias("above_d"),
        F.count_if(F.col("duration_min") < F.col("historical_duration")).alias("below_t"),
        F.count_if(F.col("duration_min") > F.col("historical_duration")).alias("above_t"),
    )
    # Each pair's value is a middle element: at most half the trips on either side.
    bad = sides.where(
        (2 * F.greatest("below_d", "above_d", "below_t", "above_t") > F.col("n"))
    ).count()
    assert bad == 0
    assert sides.where(F.col("n") >= 3).count() > 0


def test_random_bases_are_distinct_area_zones_fixed_by_the_seed(spark, sf0001):
    first = [(r["rank"], r.zone_id) for r in jobs.random_bases(spark, sf0001).orderBy("rank").collect()]
    again = [(r["rank"], r.zone_id) for r in jobs.random_bases(spark, sf0001).orderBy("rank").collect()]
    assert first == again
    assert [rank for rank, _ in first] == [1, 2, 3]
    ids = [z for _, z in first]
    assert ids == sorted(set(ids))
    area = {r.zone_id for r in jobs.service_area_zones(spark, sf0001).collect()}
    assert set(ids) <= area


def test_quality_report_gathers_every_check_consistently(spark, sf0001):
    report = jobs.quality_report(spark, sf0001)
    rows = report.collect()
    checks = {r.check for r in rows}
    assert {"check_clean_trips", "check_panel", "check_forecast", "check_bases"} <= checks
    for r in rows:
        assert r.rule and r.passed == (r.violations == 0), r


def test_map_layers_follow_their_plans(spark, sf0001):
    layer = jobs.allocation_map(spark, sf0001).collect()
    assert sum(r.vehicles for r in layer) == 100
    assert max(r.scaled for r in layer) == 1.0 and min(r.scaled for r in layer) >= 0.0
    assert len({r.zone_id for r in layer}) == len(layer) == jobs.dispatch_inputs(spark, sf0001).count()

    bases = {r.base_id for r in jobs.best_bases(spark, sf0001).collect()}
    rows = jobs.base_map(spark, sf0001).collect()
    assert {r.assigned_base_id for r in rows} == bases
    assert len(rows) == jobs.base_assignment(spark, sf0001).count()
    # Each row's base point is the point of its assigned base zone.
    points = {r.zone_id: (r.x, r.y) for r in rows}
    for r in rows:
        assert (r.base_x, r.base_y) == points[r.assigned_base_id]
