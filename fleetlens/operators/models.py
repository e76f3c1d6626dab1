"""MLlib models: demand regression, fare regression and geographic k-means.

Fits are the only actions of the forecasting and pricing flows.  Training
frames are persisted (memory and disk, so lost blocks are recomputed from
lineage) for the duration of a fit and released afterwards.  A fit is many short
jobs over the same rows, one for each level of each tree, so the rows are held in
as many partitions as their number needs, however many the shuffle before had.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.metrics import mae, rmse, smape
from fleetlens.operators.forecast import DEMAND_FEATURES
from fleetlens.operators.pricing import FARE_FEATURES
from fleetlens.settings import DEFAULT, Settings

_ROWS_A_TASK = 10_000  # that a fit works through in about 20 ms for each level of a tree


def _boosted_trees(features: list[str], label: str, iterations: int, settings: Settings) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    trees = GBTRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol="raw_prediction",
        maxIter=iterations,
        maxDepth=settings.model_max_depth,
        stepSize=settings.model_step_size,
        lossType="squared",
        seed=settings.seed,
    )
    return Pipeline(stages=[assembler, trees])


def _fit(pipeline: Pipeline, training: DataFrame, columns: list[str]) -> PipelineModel:
    n_partitions = max(1, -(-training.count() // _ROWS_A_TASK))
    data = training.select(*columns).repartition(n_partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def _cast_features(df: DataFrame, features: list[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in features})


def fit_demand_model(training: DataFrame, settings: Settings = DEFAULT) -> PipelineModel:
    """Boosted regression trees of hourly zone pickups on the demand features."""
    frame = _cast_features(training, DEMAND_FEATURES).withColumn("label", F.col("pickup_count").cast("double"))
    pipeline = _boosted_trees(DEMAND_FEATURES, "label", settings.demand_model_iterations, settings)
    return _fit(pipeline, frame, [*DEMAND_FEATURES, "label"])


def fit_demand_glm(training: DataFrame, settings: Settings = DEFAULT) -> PipelineModel:
    """Poisson regression (log link) of hourly zone pickups, for when a count likelihood matters.

    Zone and hour enter one-hot encoded; the other demand features enter as
    numbers.  Predictions are expected counts, so never negative.
    """
    from pyspark.ml.feature import OneHotEncoder
    from pyspark.ml.regression import GeneralizedLinearRegression

    numeric = [c for c in DEMAND_FEATURES if c not in ("zone_id", "hour")]
    frame = _cast_features(training, DEMAND_FEATURES).withColumn("label", F.col("pickup_count").cast("double"))
    encoder = OneHotEncoder(inputCols=["zone_id", "hour"], outputCols=["zone_vec", "hour_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["zone_vec", "hour_vec", *numeric], outputCol="features", handleInvalid="keep")
    glm = GeneralizedLinearRegression(
        family="poisson", link="log", featuresCol="features", labelCol="label",
        predictionCol="raw_prediction", maxIter=50, regParam=1e-4,
    )
    return _fit(Pipeline(stages=[encoder, assembler, glm]), frame, [*DEMAND_FEATURES, "label"])


def predict_clipped(model: PipelineModel, frame: DataFrame, features: list[str], out: str = "prediction") -> DataFrame:
    """Model output raised to at least 0, added as ``out``; the frame's own columns keep their types."""
    scored = model.transform(_cast_features(frame, features))
    helper = [c for c in ("features", "raw_prediction", "zone_vec", "hour_vec") if c in scored.columns]
    kept = {c: F.col(c).cast(frame.schema[c].dataType) for c in features}
    return scored.withColumn(out, F.greatest(F.col("raw_prediction"), F.lit(0.0))).drop(*helper).withColumns(kept)


def fit_fare_model(training: DataFrame, settings: Settings = DEFAULT) -> PipelineModel:
    """Boosted regression trees of the metered total fare on trip, time and weather features."""
    frame = _cast_features(training, FARE_FEATURES).withColumn("label", F.col("total_amount").cast("double"))
    pipeline = _boosted_trees(FARE_FEATURES, "label", settings.fare_model_iterations, settings)
    return _fit(pipeline, frame, [*FARE_FEATURES, "label"])


def fare_model_report(model: PipelineModel, sample: DataFrame) -> DataFrame:
    """Holdout errors of the fare model and the size of the sample."""
    holdout = predict_clipped(model, sample.where(F.col("part") == "valid"), FARE_FEATURES)
    n = sample.agg(F.count(F.lit(1))).scalar()
    return holdout.agg(
        mae("total_amount", "prediction").alias("reference_MAE"),
        rmse("total_amount", "prediction").alias("reference_RMSE"),
        smape("total_amount", "prediction").alias("reference_SMAPE"),
        n.alias("training_rows"),
    )


def kmeans_bases(points: DataFrame, k: int, settings: Settings = DEFAULT) -> DataFrame:
    """Cluster zone points with k-means and take each cluster's member nearest its centre.

    ``points`` holds ``zone_id, x, y``.  The best of ``settings.kmeans_starts``
    seeded fits by within-cluster squared distance is kept.  Ties of distance
    go to the lower zone id.  Returns ``base_id, cluster_size``.
    """
    assembled = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    ).persist(StorageLevel.MEMORY_AND_DISK)
    assembled.count()
    try:
        def fit(start: int):
            model = KMeans(k=k, seed=settings.seed + start, maxIter=100, tol=1e-9, featuresCol="features").fit(assembled)
            return model.summary.trainingCost, start, model

        # Restarts are independent Spark jobs; submitting them from a few
        # threads lets the scheduler run them side by side.
        with ThreadPoolExecutor(max_workers=min(4, settings.kmeans_starts)) as pool:
            fits = list(pool.map(fit, range(settings.kmeans_starts)))
        best = min(fits, key=lambda f: (f[0], f[1]))
        best = (best[0], best[2])
        model = best[1]
        centres = F.array(*[F.array(F.lit(float(c[0])), F.lit(float(c[1]))) for c in model.clusterCenters()])
        assigned = model.transform(assembled).select("zone_id", "x", "y", F.col("prediction").alias("cluster"))
        centre = F.element_at(centres, F.col("cluster") + 1)
        dist2 = (F.col("x") - centre[0]) ** 2 + (F.col("y") - centre[1]) ** 2
        picked = assigned.groupBy("cluster").agg(
            F.min(F.struct(dist2.alias("d"), F.col("zone_id"))).alias("nearest"),
            F.count(F.lit(1)).alias("cluster_size"),
        )
        return picked.select(F.col("nearest.zone_id").alias("base_id"), "cluster_size")
    finally:
        assembled.unpersist()
