"""Empty runs between zones and replayed dispatch, against plain versions that try or follow everything."""

import random
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetlens.operators import replay, repositioning
from fleetlens.plans import operations


def test_moves_cost_as_little_as_the_best_of_all_pairings():
    rng = np.random.default_rng(5)
    for _ in range(60):
        surplus, shortage = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 4))
        minutes = rng.integers(0, 6, (len(surplus), len(shortage))) / rng.choice([1, 3])
        moved = repositioning.cheapest_moves(surplus, shortage, minutes)
        assert (moved >= 0).all() and (moved.sum(axis=1) <= surplus).all() and (moved.sum(axis=0) <= shortage).all()
        assert moved.sum() == min(surplus.sum(), shortage.sum())
        # Every vehicle alone: the fewer side in order, each way to draw partners from the other.
        givers, takers = np.repeat(np.arange(len(surplus)), surplus)[:6], np.repeat(np.arange(len(shortage)), shortage)[:6]
        if len(givers) < surplus.sum() or len(takers) < shortage.sum():
            continue
        costs = minutes[np.ix_(givers, takers)]
        costs = costs if len(givers) <= len(takers) else costs.T
        least = min(sum(costs[i, j] for i, j in enumerate(p)) for p in permutations(range(costs.shape[1]), costs.shape[0]))
        assert abs((moved * minutes).sum() - least) < 1e-6


def test_a_plan_moves_what_balances_allow(spark, sf0001):
    flow = operations.zone_vehicle_flow(spark, sf0001)
    balances = {(r.date, r.zone_id): r.balance for r in repositioning.daily_balances(flow).collect()}
    moved, days = {}, {}
    for r in operations.plan_repositioning(spark, sf0001).collect():
        assert r.vehicles > 0 and r.minutes >= 0
        moved[r.date, r.from_zone] = moved.get((r.date, r.from_zone), 0) + r.vehicles
        moved[r.date, r.to_zone] = moved.get((r.date, r.to_zone), 0) - r.vehicles
        days[r.date] = days.get(r.date, 0) + r.vehicles
    assert all(0 < n <= balances[k] or balances[k] <= n < 0 for k, n in moved.items())
    for day in {d for d, _ in balances}:
        own = [b for (d, _), b in balances.items() if d == day]
        assert days.get(day, 0) == min(sum(b for b in own if b > 0), -sum(b for b in own if b < 0))


def _followed(trips, minutes, bases, vehicles):
    """Per date the trips called and served, each vehicle followed by itself."""
    found = {}
    for pickup, dropoff, zone in sorted(trips):
        if str(pickup.date()) not in found:
            fleet = [[bases[i % len(bases)], pickup.replace(hour=0, minute=0, second=0)] for i in range(vehicles)]
        called = found.setdefault(str(pickup.date()), [0, 0, 0.0])
        called[0] += 1
        ready = [v for v in fleet if v[1] <= pickup]
        if ready:
            vehicle = min(ready, key=lambda v: (minutes[zone, v[0]], v[0]))
            way = minutes[zone, vehicle[0]]
            vehicle[1] = pickup + timedelta(seconds=round(2 * (way * 60 + (dropoff - pickup).total_seconds())))
            called[1] += 1
            called[2] += way
    return {day: (n, served, total / served) for day, (n, served, total) in found.items()}


def test_replayed_trips_equal_following_each_vehicle(spark):
    """Made-up trips of two days; many call at the same moment, some twice."""
    rng = random.Random(3)
    trips = []
    for _ in range(400):
        pickup = datetime(2019, 1, rng.choice([4, 5]), rng.choice([0, 9, 9, 10, 23]), rng.choice([0, 0, 7, 30]))
        trips.append((pickup, pickup + timedelta(minutes=rng.randint(1, 20)), rng.randint(1, 4)))
    trips += trips[:30]
    minutes = {(zone, base): float(rng.randint(0, 5)) for zone in range(1, 5) for base in range(1, 5)}
    matrix = spark.createDataFrame([(*k, m) for k, m in minutes.items()], "zone_id int, base_id int, minutes double")
    layouts = {"near": [1, 2, 3], "far": [2, 3, 4]}
    clean = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int")
    clean = clean.withColumn("duration_min", F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / 60.0)
    bases = spark.createDataFrame([(s, b) for s, ids in layouts.items() for b in ids], "scenario string, base_id int")
    found = replay.replay_dispatch(clean, matrix, bases, (4, 11)).collect()
    assert len(found) == 2 * 2 * 2
    for r in found:
        called, served, average = _followed(trips, minutes, layouts[r.scenario], r.vehicle_count)[r.date]
        assert (r.trips, r.served) == (called, served) and abs(r.avg_dispatch_min - average) < 1e-9


def test_calls_without_a_vehicle_are_skipped():
    """One made-up vehicle that is away from the first call on; later calls, until it is back, name no base to ask."""
    n, way = 1000, ([3.0], [0], [500])
    choices = [way if at in (0, 500) else (None, None, None) for at in range(n)]
    columns = {"date": ["2019-01-04"] * n, "scenario": ["near"] * n, "at": range(n)}
    columns |= dict(zip(("minutes", "places", "away"), map(list, zip(*choices))))
    (found,) = replay._served(iter([pa.RecordBatch.from_pydict(columns)]), (1,))
    assert found.to_pylist() == [{"date": "2019-01-04", "scenario": "near", "vehicle_count": 1, "served": 2, "minutes": 6.0}]


def test_more_vehicles_serve_no_fewer_trips(spark, sf0001):
    found = operations.replay_dispatch(spark, sf0001).toPandas()
    assert (found["served"] <= found["trips"]).all() and (found["served"] > 0).all()
    assert not found.duplicated(["date", "scenario", "vehicle_count"]).any()
    assert len(found) == 6 * found["date"].nunique()
    served = found.groupby("vehicle_count")["served"].sum()
    assert served[50] <= served[100] <= served[200]
