"""Forecast features, summaries and base layouts against plain computations on made-up tables."""

import random
from datetime import datetime, timedelta

import pytest

from fleetlens.operators import features, forecast, location, models


def test_features_of_the_next_day(spark):
    """Zone 1 has ten days of history, zone 2 thirty hours and zone 3 none."""
    rng, day = random.Random(2), datetime(2019, 1, 21)
    past = {(zone, day - timedelta(hours=h)): rng.randint(0, 50) for zone, n in ((1, 240), (2, 30)) for h in range(1, n + 1)}
    history = spark.createDataFrame([(*k, n) for k, n in past.items()], "zone_id int, datetime_hour timestamp_ntz, pickup_count long")
    hours = [(zone, day + timedelta(hours=h)) for zone in (1, 2, 3) for h in range(24)]
    future = spark.createDataFrame(hours, "zone_id int, datetime_hour timestamp_ntz")
    weather = spark.createDataFrame([(h, *(1.0 for _ in forecast.MEASURES)) for z, h in hours if z == 1], "datetime_hour timestamp_ntz, " + ", ".join(f"{m} double" for m in forecast.MEASURES))
    found = {(r.zone_id, r.datetime_hour): r for r in forecast.future_frame(history, future, weather).collect()}
    assert found.keys() == set(hours)
    for (zone, hour), row in found.items():
        own = [n for _, n in sorted(((k[1], n) for k, n in past.items() if k[0] == zone), reverse=True)]
        mean = sum(own) / len(own) if own else 0.0
        assert row.lag_24 == pytest.approx(past.get((zone, hour - timedelta(days=1)), mean))
        assert row.lag_168 == pytest.approx(past.get((zone, hour - timedelta(days=7)), mean))
        assert row.rolling_24_mean == pytest.approx(sum(own[:24]) / 24)
        assert row.rolling_168_mean == pytest.approx(sum(own[:168]) / max(1, len(own[:168])))
        assert row.hour == hour.hour and bool(row.is_holiday) and not row.is_weekend  # the third Monday of January


def test_feature_summary_names_the_worst_column(spark):
    at = datetime(2019, 1, 1)
    rows = [(at, "api", None), (at + timedelta(hours=5), "api", None), (None, "file", None), (at, None, 1)]
    found = features.feature_summary(spark.createDataFrame(rows, "datetime_hour timestamp_ntz, weather_source string, x int")).first()
    assert tuple(found) == (4, 3, at, at + timedelta(hours=5), 0.75, "api")


def test_base_lists_and_costs(spark):
    """Zones on a line, a minute apart; zone 2 has no name."""
    weights = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "zone_id int, weight double")
    matrix = spark.createDataFrame([(a, b, float(abs(a - b))) for a in (1, 2, 3) for b in (1, 2, 3)], "zone_id int, base_id int, minutes double")
    layouts = spark.createDataFrame([("top_demand_3", 1, 2), ("top_demand_3", 2, 1), ("one", 1, 3)], "scenario string, pos int, base_id int")
    names = spark.createDataFrame([(1, "First"), (2, None), (3, "Third")], "zone_id int, zone_name string")
    scenarios = location.base_scenarios(weights, matrix, layouts, names)
    found = {r[0]: tuple(r)[1:] for r in scenarios.collect()}
    assert found == {"top_demand_3": ("2;1", ";First", 3.0, 0.0), "one": ("3", "Third", 4.0, pytest.approx(-1 / 3))}
    bases = location.selected_bases(scenarios, "a note", "top_demand_3").orderBy("position").collect()
    assert [tuple(r) for r in bases] == [(1, 2, "", "a note"), (2, 1, "First", "a note")]


def test_cluster_bases_are_the_members_nearest_the_centre(spark):
    """Three clear clusters of points; in the last two are equally near, and zone 99 has no place."""
    rows = [(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 2.0, 0.3), (4, 100.0, 0.0), (6, 0.0, 100.0), (5, 0.0, 102.0), (99, None, 1.0)]
    found = models.kmeans_bases(spark.createDataFrame(rows, "zone_id int, x double, y double"), 3).collect()
    assert sorted(map(tuple, found)) == [(2, 3), (4, 1), (5, 2)]
