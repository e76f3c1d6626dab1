"""Streaming cleaning and counts survive a stop and restart without loss or repeats."""

import os
import tempfile

import pyarrow.parquet as pq

from fleetlens.operators import cleaning, panel
from fleetlens.plans import jobs
from fleetlens.sources.tables import TripInputs
from fleetlens.streaming import trips as streams
from tests.compare import mismatches


def _split_feeds(src_dir: str, dst_dir: str, parts: int) -> list[list[str]]:
    """Write each feed table as ``parts`` files; returns the file paths per part index."""
    waves = [[] for _ in range(parts)]
    for ds, table in (("yellow", "yellow_trips"), ("green", "green_trips"), ("fhv", "fhv_trips")):
        data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
        os.makedirs(os.path.join(dst_dir, "staging", ds), exist_ok=True)
        size = -(-data.num_rows // parts)
        for i in range(parts):
            path = os.path.join(dst_dir, "staging", ds, f"part-{i:03d}.parquet")
            pq.write_table(data.slice(i * size, size), path)
            waves[i].append((ds, path))
    return waves


def _deliver(wave, feed_root):
    for ds, path in wave:
        os.makedirs(os.path.join(feed_root, ds), exist_ok=True)
        os.link(path, os.path.join(feed_root, ds, os.path.basename(path)))


def test_clean_stream_restart_matches_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="fleetlens-stream-")
    waves = _split_feeds(sf0001, work, 4)
    feeds = os.path.join(work, "feeds")
    paths = {ds: os.path.join(feeds, ds) for ds in ("yellow", "green", "fhv")}
    zones = TripInputs(spark, sf0001).zones
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    counts_table, counts_ckpt = os.path.join(work, "counts"), os.path.join(work, "counts_ckpt")

    _deliver(waves[0], feeds)
    _deliver(waves[1], feeds)
    for q in streams.start_clean_trip_streams(spark, paths, zones, out, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    streams.start_zone_hour_counts(spark, paths, zones, counts_table, counts_ckpt, max_files_per_trigger=1).awaitTermination()

    # Stopped; more files arrive; the same checkpoints resume.
    _deliver(waves[2], feeds)
    _deliver(waves[3], feeds)
    for q in streams.start_clean_trip_streams(spark, paths, zones, out, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    streams.start_zone_hour_counts(spark, paths, zones, counts_table, counts_ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    for q in streams.start_clean_trip_streams(spark, paths, zones, out, ckpt):
        q.awaitTermination()

    i = TripInputs(spark, sf0001)
    batch = cleaning.CleanTrips({"yellow": i.yellow, "green": i.green, "fhv": i.fhv}, i.zones)
    expected = batch.all_feeds().toPandas()
    got = streams.read_cleaned_output(spark, out).select(*expected.columns).toPandas()
    assert mismatches(got, expected) == []

    from pyspark.sql import functions as F

    all_clean = batch.all_feeds()
    expected_counts = all_clean.groupBy(
        F.col("PULocationID").alias("zone_id"), panel.hour_floor("pickup_datetime").alias("datetime_hour")
    ).agg(*[F.count_if(F.col("dataset") == ds).alias(f"{ds}_count") for ds in ("yellow", "green", "fhv")])
    got_counts = spark.read.parquet(counts_table).toPandas()
    assert mismatches(got_counts, expected_counts.toPandas()) == []


def test_a_second_call_resumes_and_returns_the_same_table(spark, sf0001):
    first = jobs.stream_zone_hour_pickups(spark, sf0001)
    rows = sorted(map(tuple, first.collect()))
    again = jobs.stream_zone_hour_pickups(spark, sf0001)
    assert again.inputFiles() == first.inputFiles()
    assert sorted(map(tuple, again.collect())) == rows
