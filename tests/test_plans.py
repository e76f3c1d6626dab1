"""Physical plans keep the work in the JVM, push filters into scans and avoid shuffling trips."""

from fleetlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> bool:
    return not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"))


def test_cleaning_pushes_filters_and_prunes_columns(spark, sf0001):
    df = jobs.clean_trip_feeds(spark, sf0001)
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime)" in text
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2019-01-01T00:00)" in text
    # Only the columns the cleaned table needs are read from the green feed.
    assert "ehail_fee" not in text and "congestion_surcharge" not in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert _no_python(text)


def test_main_jobs_have_no_python_evaluation(spark, sf0001):
    for name in ("build_demand_panel", "lag_features", "build_od_reference", "price_trips", "allocate_fleet"):
        assert _no_python(_plan(getattr(jobs, name)(spark, sf0001))), name


def test_lag_windows_are_partitioned_by_zone(spark, sf0001):
    text = _plan(jobs.lag_features(spark, sf0001))
    for line in text.splitlines():
        if "Window [" in line:
            assert "zone_id" in line.split("Window [", 1)[1], line


def test_fhv_enrichment_broadcasts_the_pair_table(spark, sf0001):
    text = _plan(jobs.enrich_fhv_trips(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
