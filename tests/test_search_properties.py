"""The set-based allocation and base searches equal one-at-a-time brute force."""

import itertools
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators import allocation, location
from fleetlens.settings import Settings


def greedy(zones, n):
    """Reference allocation: one vehicle at a time, highest gain, ties to the lowest id."""
    served = {z: 0.0 for z, *_ in zones}
    vehicles = {z: 0 for z, *_ in zones}
    for _ in range(n):
        best = None
        for z, d, p, s in sorted(zones):
            cap = 60.0 / max(s, 3.0)
            inc = min(cap, max(d - served[z], 0.0))
            gain = inc * p
            if best is None or gain > best[0]:
                best = (gain, z, inc)
        vehicles[best[1]] += 1
        served[best[1]] += best[2]
    return vehicles


# Zone demand, profit and travel times are generated, made up for the tests.
zone_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=60),
        st.sampled_from([0.0, 1.5, 4.0, 7.25, 12.0, 30.0]),
        st.sampled_from([0.5, 1.0, 2.5, 4.0]),
        st.sampled_from([3.0, 6.0, 10.0, 20.0]),
    ),
    min_size=1,
    max_size=6,
    unique_by=lambda r: r[0],
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(zone_rows, st.integers(min_value=1, max_value=25))
def test_allocation_equals_greedy(spark, zones, n):
    inputs = spark.createDataFrame(
        [(z, f"z{z}", d, p, p + 1.0, s) for z, d, p, s in zones],
        "zone_id int, zone_name string, predicted_demand_12pm double, avg_profit double, avg_revenue double, avg_service_time double",
    )
    got = {r.zone_id: r.vehicles for r in allocation.allocate_vehicles(inputs, n).collect()}
    assert got == greedy(zones, n)
    assert sum(got.values()) == n


def brute_force_bases(minutes, weights, p):
    zones = sorted(weights)
    best = None
    for combo in itertools.combinations(zones, p):
        cost = sum(weights[z] * min(minutes[(z, b)] for b in combo) for z in zones)
        if best is None or cost < best[0] - 1e-12:
            best = (cost, combo)
    return best


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.integers(min_value=3, max_value=7).flatmap(
        lambda n: st.tuples(
            st.just(n),
            st.lists(st.integers(min_value=1, max_value=9), min_size=n * n, max_size=n * n),
            st.lists(st.integers(min_value=0, max_value=5), min_size=n, max_size=n),
        )
    )
)
def test_best_bases_equals_brute_force(spark, case):
    n, times, w = case
    zones = list(range(10, 10 + n))
    minutes = {(a, b): float(times[i * n + j]) for i, a in enumerate(zones) for j, b in enumerate(zones)}
    weights = {z: float(w[i]) for i, z in enumerate(zones)}
    matrix = spark.createDataFrame([(a, b, m) for (a, b), m in minutes.items()], "zone_id int, base_id int, minutes double")
    wdf = spark.createDataFrame(list(weights.items()), "zone_id int, weight double")
    rows = location.best_bases(matrix, wdf, Settings(n_bases=3)).orderBy("rank").collect()
    cost, combo = brute_force_bases(minutes, weights, 3)
    assert tuple(r.base_id for r in rows) == combo
    assert math.isclose(rows[0].cost, cost)


def test_best_bases_of_equal_costs_are_the_smallest_ids(spark):
    matrix = spark.createDataFrame([(a, b, 1.0) for a in range(8) for b in range(8)], "zone_id int, base_id int, minutes double")
    wdf = spark.createDataFrame([(z, 1.0) for z in range(8)], "zone_id int, weight double")
    rows = location.best_bases(matrix, wdf, Settings(n_bases=3)).orderBy("rank").collect()
    assert [r.base_id for r in rows] == [0, 1, 2]


def test_bounds_rule_out_most_sets_of_many_zones(spark):
    """263 made-up zones with four bases: 190 million sets, of which few are built."""
    draw = np.random.default_rng(1)
    n, places = 263, draw.random((263, 2)) * 40
    minutes = np.round(np.linalg.norm(places[:, None] - places, axis=2) * 3 + 2, 2)
    weights = draw.pareto(1.2, n)
    matrix = spark.createDataFrame([(i, j, float(minutes[i, j])) for i in range(n) for j in range(n)], "zone_id int, base_id int, minutes double")
    found = location.best_bases(matrix, spark.createDataFrame(list(enumerate(weights.tolist())), "zone_id int, weight double"), Settings(n_bases=4))
    found = found.orderBy("rank").collect()
    costs = (minutes * weights[:, None]).T
    cost = costs[[r.base_id for r in found]].min(axis=0).sum()
    assert math.isclose(found[0].cost, cost) and cost <= location.good_set(costs, 4)[1] * (1 + 1e-12)
    reduced, prices = location.reduced_costs(costs, 4, cost)
    for chosen in [draw.choice(n, 4, replace=False) for _ in range(2000)]:
        assert prices + reduced[chosen].sum() <= costs[chosen].min(axis=0).sum() * (1 + 1e-9)
