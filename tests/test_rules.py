"""Rule checks against made-up tables with known faults, which they must count exactly."""

from fleetlens.operators import quality


def _counts(report):
    rows = report.collect()
    assert all(r["passed"] == (r["violations"] == 0) for r in rows)
    return {tuple(r)[:-2]: r["violations"] for r in rows}


def test_audit_faults(spark):
    """Green is empty, FHV has no first time and the zone shapes aren't listed."""
    rows = [
        ("yellow", 5, 1, "a", "", "2019-01-01", "2019-01-31"),
        ("green", 0, 1, "a", "", "2019-01-01", "2019-01-31"),
        ("fhv", 5, 1, "a", "", "", "2019-01-31"),
        ("taxi_zone_lookup", 5, 1, "a", "", None, None),
    ]
    audit = spark.createDataFrame(rows, "dataset string, n_rows long, n_cols long, columns string, missing_rate_summary string, datetime_min string, datetime_max string")
    found = _counts(quality.check_audit(audit))
    assert {k[0] for k, n in found.items() if n} == {"all_inputs_listed", "non_empty:green", "non_empty:taxi_zones_shp", "time_bounds:fhv"}
    assert set(found.values()) == {0, 1}
    assert _counts(quality.check_audit(audit.drop("n_cols", "columns")))[("required_columns",)] == 2


def test_feature_faults(spark):
    """The first column is missing; column i has i % 3 nulls."""
    names = quality.FEATURE_CHECK_COLUMNS
    rows = [[None if row < i % 3 else 1 for i in range(1, len(names))] for row in range(4)]
    features = spark.createDataFrame(rows, ", ".join(f"{name} int" for name in names[1:]))
    assert _counts(quality.check_features(features)) == {(f"not_null:{name}",): i % 3 if i else -1 for i, name in enumerate(names)}


def test_baseline_faults(spark):
    board = spark.createDataFrame([("a", 1.0, 1.0, 1.0), ("b", 1.0, None, None)], "model string, MAE double, RMSE double, SMAPE double")
    found = _counts(quality.check_baselines(board, board.limit(0)))
    assert found == {("three_models",): 1, ("metrics_present",): 1, ("predictions_non_empty",): 1}


def test_base_faults(spark):
    assignment = spark.createDataFrame([(1,), (1,), (2,)], "assigned_base_id int")
    for scenarios, expected in [
        ([("random_3", "1;2;3")], (1, 3, 1)),
        ([("optimal_p_median", "1;2;3;4"), ("optimal_p_median", "1;2")], (1, 1, 1)),
        ([("optimal_p_median", "1;2;3"), ("random_3", "1")], (0, 0, 1)),
    ]:
        found = _counts(quality.check_bases(spark.createDataFrame(scenarios, "scenario string, base_zone_ids string"), assignment))
        assert found == dict(zip([("one_optimal",), ("three_bases",), ("assignment_uses_three",)], expected))


def test_published_faults(spark):
    rows = spark.createDataFrame([(None, None), (None, None), (1, None)], "`a.b` int, c string")
    found = _counts(quality.check_published({"none": rows.limit(0), "some": rows}))
    assert found == {("none", "non_empty"): 1, ("none", "no_all_null_row"): 0, ("some", "non_empty"): 0, ("some", "no_all_null_row"): 2}
