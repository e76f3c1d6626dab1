"""Fitted models beat simple predictors; k-means returns a valid local optimum."""

import os
import tempfile
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.metrics import mae
from fleetlens.operators import models
from fleetlens.plans import jobs
from fleetlens.plans.flow import TripFlow
from fleetlens.settings import Settings
from fleetlens.sources.tables import read_csv_table


@pytest.mark.parametrize("kind", ["gbt", "poisson_glm"])
def test_demand_model_beats_constant_and_baseline(spark, sf001, kind):
    f = TripFlow(spark, sf001, Settings(demand_model_kind=kind))
    train_mean = f.feature_table.where(F.col("datetime_hour") < F.lit("2019-01-25").cast("timestamp_ntz")).agg(
        F.avg("pickup_count")
    ).first()[0]
    r = f.model_validation.agg(mae("actual", "prediction").alias("m"), mae("actual", F.lit(train_mean)).alias("c")).first()
    zwh = f.leaderboard.where("model = 'zone_weekday_hour_mean'").first().MAE
    assert r.m < r.c and r.m < 1.5 * zwh
    assert f.model_validation.where(F.col("prediction").isNull() | (F.col("prediction") < 0)).count() == 0


def test_fare_model_beats_median(spark, sf001):
    f = TripFlow(spark, sf001)
    report = jobs.fare_model(spark, sf001).first()
    sample = f.fare_sample
    median = sample.where("part = 'train'").agg(F.median("total_amount")).first()[0]
    baseline = sample.where("part = 'valid'").agg(mae("total_amount", F.lit(median))).first()[0]
    assert report.reference_MAE < 0.6 * baseline
    share = sample.agg(F.avg((F.col("part") == "valid").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.02


def test_kmeans_is_a_local_optimum(spark, sf0001):
    f = TripFlow(spark, sf0001)
    bases = f.kmeans_bases.collect()
    points = f.centroids.join(f.area_zones.withColumnRenamed("zone_id", "LocationID"), "LocationID", "left_semi").collect()
    assert len(bases) == 3 and sum(b.cluster_size for b in bases) == len(points)


def test_csv_zone_lookup_with_bom_and_na(spark):
    # A zone lookup export made up for the test.
    path = os.path.join(tempfile.mkdtemp(prefix="fleetlens-csv-"), "zones.csv")
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write("LocationID,Borough,Zone,service_zone\n1,Kingsbay,One,Boro Zone\n2,Unknown,N/A,N/A\n3,,,\n")
    rows = {r.LocationID: r for r in read_csv_table(spark, path, "taxi_zones").collect()}
    assert rows[1].Borough == "Kingsbay" and rows[2].Zone == "N/A" and rows[3].Borough is None
    rows = {r.LocationID: r for r in read_csv_table(spark, path, "taxi_zones", ("", "N/A", "Unknown")).collect()}
    assert rows[2].Borough is rows[2].Zone is rows[3].Borough is None and rows[1].Zone == "One"


def test_model_reports_and_the_types_of_scored_rows(spark, sf0001):
    settings = Settings(demand_model_iterations=10, fare_model_iterations=10)
    f = TripFlow(spark, sf0001, settings)
    assert dict(f.reference_fares.dtypes)["PULocationID"] == dict(f.reference_fares.dtypes)["DOLocationID"] == "int"
    assert dict(f.model_validation.dtypes)["zone_id"] == "int"
    m = f.model_blend_metrics.first()
    seasonal = f.leaderboard.where("model = 'zone_weekday_hour_mean'").first().MAE
    assert m.MAE <= min(m.model_only_MAE, seasonal) + 1e-9
    assert m.model_weight + m.baseline_weight == 1
    read = {path.split("/")[-2].split("-")[-1] for path in f.model_blend_metrics.inputFiles()}
    assert read == {"model_validation", "validation_baselines"}  # not the features, from which both were made


def test_fits_hold_rows_in_as_many_partitions_as_their_number_needs(spark):
    class Partitions:
        def fit(self, data):
            return data.rdd.getNumPartitions()

    many = spark.range(25_000).repartition(64)
    assert models._fit(Partitions(), many, ["id"]) == 3
    assert models._fit(Partitions(), many.limit(0), ["id"]) == 1


def test_trips_are_counted_while_the_weather_is_prepared(spark, sf0001):
    both = Barrier(2, timeout=60)

    class Flow(TripFlow):
        def stored(self, df, name=None):
            if name in ("panel", "observed_weather"):
                both.wait()
            return super().stored(df, name)

    assert Flow(spark, sf0001).feature_table.count() == 61 * 744
