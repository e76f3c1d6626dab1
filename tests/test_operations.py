"""Daily loads, reviews, CSV exports, backtests and streamed prices."""

import os
import tempfile
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import quarantine
from fleetlens.operators.cleaning import standardize_feed
from fleetlens.plans import backtest, jobs, operations
from fleetlens.plans.flow import TripFlow
from fleetlens.plans.store import TripStore
from fleetlens.sources.schemas import FHV_TRIPS, YELLOW_TRIPS
from fleetlens.sources.tables import TripInputs
from fleetlens.sources.text import export_tables, read_csv, write_csv
from fleetlens.streaming import pricing as price_stream
from tests.compare import mismatches


def test_csv_files_come_back_unchanged(spark):
    """Made-up texts that CSV readers like to change, beside extreme numbers and times."""
    texts = [None, "", " ", " a ", '"', '""', "a,b", "\\", "\\\\", "\\n", "\\N", "\n", "\r\n", "a\\\nb", "é\tü", "NULL", "\0", "'", "\\\\n"]
    rows = [
        (t, i / 7 * 10.0 ** (i * 20 - 200), datetime(2019, 1, 1, 0, 0, 0, i), 2**62 + i, i % 2 == 0, date(1, 1, 1 + i)) if i % 5 else (t, *[None] * 5)
        for i, t in enumerate(texts)
    ]
    rows += [rows[3], ("x", float("nan"), None, None, None, None), ("x", float("-inf"), None, None, None, None)]
    df = spark.createDataFrame(rows, "`a,b` string, x double, at timestamp_ntz, n long, yes boolean, day date")
    folder = tempfile.mkdtemp(prefix="fleetlens-csv-")
    for _ in range(2):
        report = export_tables(spark, {"odd": df}, folder).collect()
        assert [tuple(r) for r in report] == [("odd", len(rows), 6, 0)]
    write_csv(df.limit(0), f"{folder}/empty")
    assert read_csv(spark, f"{folder}/empty", df.schema).count() == 0
    with pytest.raises(TypeError):
        write_csv(df.select(F.array("n").alias("list")), f"{folder}/list")


def test_a_lost_row_counts_as_changed(spark, monkeypatch):
    from fleetlens.sources import text

    monkeypatch.setattr(text, "read_csv", lambda spark, path, schema: read_csv(spark, path, schema).dropDuplicates())
    df = spark.createDataFrame([(1,), (1,), (2,)], "n int")
    assert text.export_tables(spark, {"t": df}, tempfile.mkdtemp(prefix="fleetlens-csv-")).first()["changed_rows"] == 1


def _files(folder: str) -> dict[str, float]:
    found = {}
    for at, _, names in os.walk(folder):
        found |= {os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime for n in names if n.endswith(".parquet")}
    return found


def test_a_load_changes_its_day_only(spark, sf0001):
    inputs, folder = TripInputs(spark, sf0001), tempfile.mkdtemp(prefix="fleetlens-store-")
    store, day = TripStore(spark, folder), date(2019, 1, 9)
    store.build(inputs)
    whole = sorted(map(tuple, store.trips().collect()), key=str), sorted(map(tuple, store.panel().collect()), key=str)
    store.build(inputs, without=day)
    assert store.daily_report().where("date = '2019-01-09'").first()[1:] == (0, 0, 0, 0, 0)
    for _ in range(2):
        before = _files(folder)
        store.load(inputs, day)
        after = _files(folder)
        assert all("day=2019-01-09" in path for path in before.items() ^ after.items() for path in path[:1])
        assert (sorted(map(tuple, store.trips().collect()), key=str), sorted(map(tuple, store.panel().collect()), key=str)) == whole

    # When the day's trips are withdrawn, a load leaves empty hours.
    inputs.__dict__.update({name: inputs.feed(name).limit(0) for name in ("yellow", "green", "fhv")})
    store.load(inputs, day)
    assert store.daily_report().where("date = '2019-01-09'").first()[1:] == (0, 0, 0, 24 * 61, 0)


def test_each_rule_is_named(spark):
    """Made-up trips that break one rule each, then several."""
    t, nan = datetime(2019, 1, 5, 12), float("nan")
    good = {"tpep_pickup_datetime": t, "tpep_dropoff_datetime": t.replace(hour=13), "PULocationID": 1, "trip_distance": 1.0, "fare_amount": 5.0, "total_amount": 6.0}
    cases = [
        ({}, ""),
        ({"tpep_pickup_datetime": datetime(2018, 12, 31, 23, 59), "tpep_dropoff_datetime": datetime(2019, 1, 1)}, "pickup_time"),
        ({"tpep_dropoff_datetime": t}, "duration_not_positive"),
        ({"tpep_dropoff_datetime": None}, "duration_not_positive"),
        ({"tpep_dropoff_datetime": t.replace(hour=15)}, ""),
        ({"tpep_dropoff_datetime": t.replace(hour=15, second=1)}, "duration_over_180"),
        ({"PULocationID": None}, "origin"),
        ({"PULocationID": 2}, "origin"),
        ({"trip_distance": nan}, "distance"),
        ({"fare_amount": 500.0}, ""),
        ({"fare_amount": 500.01}, "fare"),
        ({"total_amount": None}, "total"),
        ({"trip_distance": 0.0, "fare_amount": -1.0, "total_amount": nan, "PULocationID": 3}, "origin;distance;fare;total"),
    ]
    names = YELLOW_TRIPS.fieldNames()
    rows = [tuple({**good, "VendorID": i, **change}.get(n) for n in names) for i, (change, _) in enumerate(cases)]
    area = spark.createDataFrame([(1,)], "zone_id int")
    feeds = {"yellow": spark.createDataFrame(rows, YELLOW_TRIPS)}
    standard = standardize_feed(feeds["yellow"], "yellow").join(area.selectExpr("zone_id PULocationID", "true in_area"), "PULocationID", "left")
    found = standard.select("VendorID", quarantine.broken_rules("yellow")).collect()
    assert {r[0]: r[1] for r in found} == {i: reasons for i, (_, reasons) in enumerate(cases)}


def test_clean_and_removed_trips_are_all_trips(spark, sf0001):
    removed = dict(operations.quarantine_trips(spark, sf0001).groupBy("dataset").count().collect())
    report = jobs.cleaning_report(spark, sf0001).collect()
    assert removed == {r.dataset: r.removed_rows for r in report}


def test_departures_are_the_streams_counts(spark, sf0001):
    flow = operations.zone_vehicle_flow(spark, sf0001).where("departures > 0").select("zone_id", "datetime_hour", "departures")
    counts = jobs.stream_zone_hour_pickups(spark, sf0001).selectExpr("zone_id", "datetime_hour", "yellow_count + green_count + fhv_count AS departures")
    assert mismatches(flow.toPandas(), counts.toPandas()) == []


def test_later_trips_do_not_reach_a_forecast(spark, sf0001):
    flow, day = TripFlow(spark, sf0001), date(2019, 1, 26)
    later = F.col("datetime_hour") >= F.lit("2019-01-26").cast("timestamp_ntz")
    changed = flow.feature_table.withColumn("pickup_count", F.when(later, F.lit(999)).otherwise(F.col("pickup_count")).cast("long"))
    results = []
    for features in (flow.feature_table, changed):
        found = backtest.forecast_day(features, flow.weather, flow.area_rows, day, flow.stored)
        assert found.where("prediction < 0 OR prediction IS NULL OR baseline IS NULL").isEmpty()
        results.append(found.toPandas())
    assert len(results[0]) == 24 * 61
    assert mismatches(*results) == []
    past = backtest.history(changed, backtest.evening_before(day))
    assert past.where("pickup_count = 999").isEmpty()


def test_ranges_hold_most_actual_pickups(spark, sf001):
    found = operations.forecast_demand_ranges(spark, sf001)
    assert found.where("low < 0 OR low > high OR low IS NULL OR high IS NULL").isEmpty()
    share = found.where("actual IS NOT NULL").agg(F.avg(F.col("actual").between(F.col("low"), F.col("high")).cast("int"))).first()[0]
    assert share >= 0.7


def test_prices_are_streamed_once_across_a_stop_within_a_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="fleetlens-prices-")
    source, out, checkpoint = (os.path.join(work, name) for name in ("source", "table", "checkpoint"))
    os.makedirs(source)
    data = pq.read_table(os.path.join(sf0001, "fhv_trips.parquet"))
    size = -(-data.num_rows // 4)
    tables = operations.store_price_tables(TripFlow(spark, sf0001))

    def run() -> None:
        price_stream.start_pricing(spark, source, tables, jobs.PRICED_COLUMNS, out, checkpoint, max_files_per_trigger=1).awaitTermination()

    for i in range(2):
        pq.write_table(data.slice(i * size, size), os.path.join(source, f"{i}.parquet"))
    run()
    # As if the job had stopped after writing the second batch's files and before committing them.
    os.remove(os.path.join(out, "_spark_metadata", "1"))
    os.remove(os.path.join(checkpoint, "commits", "1"))
    for crc in (os.path.join(out, "_spark_metadata", ".1.crc"), os.path.join(checkpoint, "commits", ".1.crc")):
        if os.path.exists(crc):
            os.remove(crc)
    for i in range(2, 4):
        pq.write_table(data.slice(i * size, size), os.path.join(source, f"{i}.parquet"))
    run()
    found = spark.read.parquet(out).toPandas()
    assert mismatches(found, jobs.price_trips(spark, sf0001).toPandas()) == []


def test_a_replaced_file_starts_the_stream_anew(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="fleetlens-feeds-")
    for name in ("yellow_trips", "green_trips", "fhv_trips", "taxi_zones"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    first = jobs.stream_clean_trips(spark, folder).count()
    half = pq.read_table(os.path.join(sf0001, "yellow_trips.parquet")).slice(0, 600)
    pq.write_table(half, os.path.join(folder, "yellow_trips.parquet"))
    again = jobs.stream_clean_trips(spark, folder)
    assert again.count() == jobs.clean_trip_feeds(spark, folder).count() < first


def test_base_codes_and_ties(spark):
    """Made-up priced trips: codes that differ in case and white space, and two equally busy zones."""
    from fleetlens.operators import vehicles

    rows = [("xb1 ", 9, 1, 10.0), ("XB1", 4, None, None), ("\tXb1", 4, 2, 5.0), ("XB1", 9, 1, 1.0), ("XB2", 7, None, None)]
    priced = spark.createDataFrame(rows, "dispatching_base_num string, PULocationID int, SR_Flag int, fhv_price double")
    priced = priced.selectExpr("*", "fhv_price - 1 AS estimated_profit", "CAST(NULL AS double) AS observed_duration_min", "2.0D AS estimated_od_duration_min")
    found = vehicles.dispatch_base_report(vehicles.base_zone_totals(priced)).orderBy("base").collect()
    assert [tuple(r) for r in found] == [("XB1", 4, 0.8, 2, 16.0, 13.0, 2.0, 4), ("XB2", 1, 0.2, 0, None, None, 2.0, 7)]


def test_fleet_peaks_by_hand(spark):
    """Made-up trips: one ends as the next begins, one runs past midnight, one past the month."""

    def at(day: int, hour: int, minute: int = 0) -> datetime:
        return datetime(2019, 1, day, hour, minute)

    rows = [("b", at(5, 10), at(5, 11)), ("B", at(5, 11), at(5, 12)), ("b", at(5, 23), at(6, 1)), ("b", at(5, 23, 30), at(6, 0)), ("b", at(31, 23), datetime(2019, 2, 1, 1))]
    trips = spark.createDataFrame([(b, p, d, 1, 1, None) for b, p, d in rows], FHV_TRIPS)
    from fleetlens.operators import vehicles

    found = vehicles.base_fleet_peaks(trips).orderBy("date").collect()
    assert [tuple(r) for r in found] == [
        ("B", "2019-01-05", 2, at(5, 23, 30), 3.5),
        ("B", "2019-01-06", 1, at(6, 0), 1.0),
        ("B", "2019-01-31", 1, at(31, 23), 1.0),
    ]


def test_the_overall_fare_is_taken_once(spark, sf0001):
    files = TripFlow(spark, sf0001).overall_fare.inputFiles()
    assert files and all("overall_fare" in f for f in files)
