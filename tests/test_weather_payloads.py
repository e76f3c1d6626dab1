"""Payload parsing and gap filling equal a plain pandas reading of the same payloads."""

import json
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from fleetlens.plans import jobs
from tests.compare import mismatches

READINGS = {
    "temperature_2m": "temperature",
    "precipitation": "precipitation",
    "snowfall": "snowfall",
    "wind_speed_10m": "wind_speed",
    "visibility": "visibility",
}


def _number(v):
    try:
        x = float(v)
    except (TypeError, ValueError):
        return np.nan
    return x


def parse_with_pandas(path: str) -> pd.DataFrame:
    raw = pq.read_table(path).to_pandas().drop_duplicates()
    rows = []
    for r in raw.itertuples(index=False):
        hourly = json.loads(r.payload).get("hourly", {})
        times = hourly.get("time") or []
        for i, t in enumerate(times):
            row = {"datetime_hour": pd.Timestamp(t), "fetched_at": r.fetched_at, "fetch_id": r.fetch_id}
            for src, dst in READINGS.items():
                values = hourly.get(src) or []
                row[dst] = _number(values[i]) if i < len(values) else np.nan
            rows.append(row)
    df = pd.DataFrame(rows).sort_values(["datetime_hour", "fetched_at", "fetch_id"])
    return df.groupby("datetime_hour").tail(1).drop(columns=["fetched_at", "fetch_id"]).reset_index(drop=True)


def fill_with_pandas(parsed: pd.DataFrame) -> pd.DataFrame:
    w = parsed.sort_values("datetime_hour").reset_index(drop=True)
    cols = ["temperature", "precipitation", "snowfall", "wind_speed"]
    w[cols] = w[cols].interpolate(limit_direction="both")
    w["visibility"] = w["visibility"].fillna(16093.44) / 1609.344
    snow = (w["snowfall"].fillna(0) > 0) | ((w["temperature"] <= 32) & (w["precipitation"] > 0))
    out = pd.DataFrame({"datetime_hour": w["datetime_hour"]})
    out["temperature"] = np.rint(w["temperature"] * 1000) / 1000
    out["precipitation"] = np.rint(w["precipitation"] * 10000) / 10000
    out["snow_indicator"] = snow.astype(int)
    out["wind_speed"] = np.rint(w["wind_speed"] * 1000) / 1000
    out["visibility"] = np.rint(w["visibility"] * 1000) / 1000
    out["weather_source"] = "open_meteo_archive_api"
    return out


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    for candidate in (os.path.join(root, "odd"), os.path.join(os.path.dirname(root.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
def test_parse_and_fill_match_pandas(spark, folder):
    parsed = parse_with_pandas(os.path.join(folder, "weather_payloads.parquet"))
    got = jobs.parse_weather_payloads(spark, folder).toPandas()
    assert mismatches(got, parsed[got.columns]) == []
    filled = jobs.hourly_weather(spark, folder).toPandas()
    assert mismatches(filled, fill_with_pandas(parsed)) == []


def test_a_payload_without_one_array_of_readings_keeps_its_hours(spark):
    # A payload made up for the test: no visibility, and a wind reading too few.
    from fleetlens.operators.weather import parse_weather_payloads

    hourly = {"time": ["2019-01-01T00:00", "2019-01-01T01:00"], "temperature_2m": [30.5, "n/a"], "precipitation": [0, 0.1], "snowfall": [0, 0], "wind_speed_10m": [4]}
    rows = [(i, json.dumps(body)) for i, body in enumerate(({"hourly": hourly}, {"hourly": {"snowfall": [1]}}, {}))]
    payloads = spark.createDataFrame(rows, "fetch_id long, payload string").selectExpr("*", "timestamp_ntz '2019-01-02' AS fetched_at")
    got = parse_weather_payloads(payloads).orderBy("datetime_hour").collect()
    assert [(r.datetime_hour.hour, r.temperature, r.wind_speed, r.visibility) for r in got] == [(0, 30.5, 4.0, None), (1, None, None, None)]
