"""Fare features and samples against a plain computation on made-up trips."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import pricing
from fleetlens.settings import DEFAULT


@pytest.fixture(scope="module")
def weather(spark):
    """Hours 0 to 5, of which hour 3 is missing and hour 4 has no wind speed."""
    rows = [(datetime(2019, 1, 5, h), *(None if (h, m) == (4, "wind_speed") else float(h * 10 + i) for i, m in enumerate(pricing.MEASURES))) for h in (0, 1, 2, 4, 5)]
    return spark.createDataFrame(rows, "datetime_hour timestamp_ntz, " + ", ".join(f"{m} double" for m in pricing.MEASURES))


def _with_weather(trips: pd.DataFrame, weather) -> pd.DataFrame:
    trips = trips.assign(datetime_hour=trips["pickup_datetime"].dt.floor("h"))
    joined = trips.merge(weather.toPandas(), on="datetime_hour", how="left")
    return joined.fillna(joined[list(pricing.MEASURES)].median())


def test_training_rows_and_their_weather(spark, weather):
    rng, limit = random.Random(1), float(DEFAULT.max_training_total)
    rows = [
        (datetime(2019, 1, 5) + timedelta(minutes=rng.randrange(360)), i, 2, rng.choice([0.0, 1.5, 3.0]), rng.choice([0.0, 9.0]), rng.choice([-1.0, 7.0, limit, limit + 0.01]))
        for i in range(80)
    ]
    names = ["pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "duration_min", "total_amount"]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_distance double, duration_min double, total_amount double")
    expected = _with_weather(pd.DataFrame(rows, columns=names), weather)
    expected = expected[(expected.trip_distance > 0) & (expected.duration_min > 0) & (expected.total_amount > 0) & (expected.total_amount <= limit)]
    found = pricing.fare_training_frame(trips, weather).toPandas().sort_values("PULocationID")
    assert 0 < len(found) < len(rows)
    for own, other in [("PULocationID",) * 2, ("distance", "trip_distance"), ("total_amount",) * 2, *((m, m) for m in pricing.MEASURES)]:
        assert found[own].tolist() == pytest.approx(expected[other].tolist()), own
    assert found["hour"].tolist() == expected["pickup_datetime"].dt.hour.tolist()
    assert found["is_weekend"].astype(bool).all()


def test_scoring_keeps_all_rows(spark, weather):
    rows = [(datetime(2019, 1, 5, h, 30), h, 2.0 if h else None, None if h % 2 else 5.0, 8.0) for h in range(6)]
    names = ["pickup_datetime", "PULocationID", "estimated_distance", "observed_duration_min", "estimated_od_duration_min"]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, PULocationID int, estimated_distance double, observed_duration_min double, estimated_od_duration_min double")
    expected = _with_weather(pd.DataFrame(rows, columns=names).drop(columns=names[2:]), weather)
    found = pricing.fare_scoring_frame(trips, weather).orderBy("PULocationID").toPandas()
    assert found["duration_min"].tolist() == [5.0, 8.0] * 3
    assert found["distance"].isna().tolist() == [True] + [False] * 5
    for m in pricing.MEASURES:
        assert found[m].tolist() == pytest.approx(expected[m].tolist()), m


def test_a_sample_is_exact_and_repeatable(spark):
    """Every value stands twice in the table, so rows that repeat are drawn as rows."""
    frame = spark.range(3000).select((F.col("id") % 1500).alias("n"), (F.col("id") % 7).cast("double").alias("x"))
    rows = Counter(map(tuple, frame.collect()))
    first = pricing.sample_fare_trips(frame, size=400).collect()
    assert len(first) == 400 and {r["part"] for r in first} == {"train", "valid"}
    assert not Counter((r["n"], r["x"]) for r in first) - rows
    assert Counter(first) == Counter(pricing.sample_fare_trips(frame.repartition(7), size=400).collect())
    everything = pricing.sample_fare_trips(frame, size=5000)
    assert Counter(map(tuple, everything.select("n", "x").collect())) == rows
