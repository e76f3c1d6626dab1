"""The trip analytics flow as a graph of lazily built stage DataFrames.

``TripFlow`` wires the operators together for one folder of raw tables.
Each property is a DataFrame built on first use and shared by the later
stages, so a job that needs, say, both the OD reference and the priced trips
plans them over the same scans and Spark can reuse their exchanges.  Only
MLlib fits and explicit size checks run Spark jobs while a plan is built.

Stand-in inputs: allocation and base location use the seasonal forecast as
demand and the median metered fare as the taxi reference fare, so their
results are deterministic; the model-based forecast and prices are separate
stages (``forecast`` and ``model_priced_trips``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.quantiles import global_median
from fleetlens.operators import (
    allocation,
    cleaning,
    features,
    forecast,
    location,
    models,
    od,
    panel,
    pricing,
    weather,
)
from fleetlens.plans.workspace import run_folder
from fleetlens.settings import DEFAULT, Settings
from fleetlens.sources.tables import TripInputs


class TripFlow:
    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.settings = settings
        self.inputs = TripInputs(spark, data_dir)
        self._stage_count = 0

    # -- cleaning -------------------------------------------------------------

    @cached_property
    def trips(self) -> cleaning.CleanTrips:
        i = self.inputs
        return cleaning.CleanTrips({"yellow": i.yellow, "green": i.green, "fhv": i.fhv}, i.zones, self.settings)

    @cached_property
    def area_zones(self) -> DataFrame:
        return self.trips.area

    @cached_property
    def area_rows(self) -> DataFrame:
        return cleaning.area_zone_rows(self.inputs.zones, self.settings.area)

    @cached_property
    def zone_names(self) -> DataFrame:
        return cleaning.zone_names(self.inputs.zones)

    @cached_property
    def metered_clean(self) -> DataFrame:
        return self.trips.metered()

    @cached_property
    def fhv_clean(self) -> DataFrame:
        return self.trips.fhv()

    # -- panel and features -----------------------------------------------------

    @cached_property
    def hourly_counts(self) -> DataFrame:
        return panel.hourly_pickup_counts(self.metered_clean)

    @cached_property
    def panel(self) -> DataFrame:
        spine = panel.zone_hour_spine(self.area_rows, self.settings)
        return panel.demand_panel(spine, self.hourly_counts)

    @cached_property
    def stored_panel(self) -> DataFrame:
        return self.stored(self.panel, "panel")

    @cached_property
    def parsed_weather(self) -> DataFrame:
        return weather.parse_weather_payloads(self.inputs.weather_payloads)

    @cached_property
    def observed_weather(self) -> DataFrame:
        return weather.hourly_weather(self.parsed_weather, self.settings)

    @cached_property
    def weather(self) -> DataFrame:
        """The chosen hourly weather, stored once: one row per hour, read by several stages."""
        defaults = weather.weather_defaults(self.spark, self.settings)
        observed = self.stored(self.observed_weather, "observed_weather")
        return self.stored(weather.choose_weather_source(observed, defaults, self.settings), "weather")

    @cached_property
    def features(self) -> DataFrame:
        return features.hourly_features(self.panel, self.weather, self.settings)

    @cached_property
    def centroids(self) -> DataFrame:
        """One point per zone; stored once, it is joined by several stages."""
        return self.stored(od.zone_centroids(self.inputs.shapes), "centroids")

    # -- forecasting --------------------------------------------------------------

    @cached_property
    def feature_table(self) -> DataFrame:
        """The feature table stored once for the forecasting stages that read it many times.

        It has zones x hours rows, whatever the trip volume.  The trips are counted while the
        weather is prepared, which takes many short steps on few rows.
        """
        self.build_together("stored_panel", "weather")
        return self.stored(features.hourly_features(self.stored_panel, self.weather, self.settings), "features")

    @cached_property
    def lagged(self) -> DataFrame:
        return forecast.add_lag_features(self.feature_table)

    @cached_property
    def baselines(self) -> DataFrame:
        return forecast.baseline_frame(self.feature_table, self.settings)

    @cached_property
    def clipped_baselines(self) -> DataFrame:
        return forecast.clipped_baselines(self.baselines)

    @cached_property
    def leaderboard(self) -> DataFrame:
        return forecast.leaderboard(self.clipped_baselines)

    @cached_property
    def future_hours(self) -> DataFrame:
        return forecast.forecast_hours(self.area_rows, self.settings)

    @cached_property
    def seasonal_forecast(self) -> DataFrame:
        return forecast.seasonal_forecast(self.feature_table, self.future_hours)

    @cached_property
    def future_frame(self) -> DataFrame:
        return forecast.future_frame(self.feature_table, self.future_hours, self.weather, self.settings)

    @cached_property
    def standin_blend_frame(self) -> DataFrame:
        """Validation rows with the stand-in model (zone-hour mean) and baseline."""
        return self.clipped_baselines.select(
            "zone_id",
            "datetime_hour",
            "actual",
            F.col("zone_hour_mean").alias("model"),
            F.col("zone_weekday_hour_mean").alias("baseline"),
        )

    @cached_property
    def standin_blend(self) -> DataFrame:
        return forecast.blend_search(self.standin_blend_frame, "actual", "model", "baseline", self.settings.blend_steps)

    @cached_property
    def standin_blend_metrics(self) -> DataFrame:
        weight = self.standin_blend.select("weight").scalar()
        return forecast.blend_metrics(self.standin_blend_frame, self.leaderboard, "actual", "model", "baseline", weight)

    @cached_property
    def demand_model(self):
        train = forecast.training_rows(self.lagged, self.settings)
        if self.settings.demand_model_kind == "poisson_glm":
            return models.fit_demand_glm(train, self.settings)
        return models.fit_demand_model(train, self.settings)

    @cached_property
    def model_validation(self) -> DataFrame:
        """Validation rows with the demand model's clipped prediction, stored once."""
        valid = forecast.validation_rows(self.lagged, self.settings)
        scored = models.predict_clipped(self.demand_model, valid, forecast.DEMAND_FEATURES)
        scored = scored.select("zone_id", "datetime_hour", F.col("pickup_count").alias("actual"), "prediction")
        return self.stored(scored, "model_validation")

    @cached_property
    def validation_baselines(self) -> DataFrame:
        """The clipped baselines, stored once: the search for a blend and its errors read them several times."""
        return self.stored(self.clipped_baselines, "validation_baselines")

    @cached_property
    def model_blend_frame(self) -> DataFrame:
        _ = self.lagged  # reads the feature table, as the baselines do
        self.build_together("demand_model", "validation_baselines")
        base = self.validation_baselines.select("zone_id", "datetime_hour", F.col("zone_weekday_hour_mean").alias("baseline"))
        return self.model_validation.withColumnRenamed("prediction", "model").join(base, ["zone_id", "datetime_hour"])

    @cached_property
    def model_blend(self) -> DataFrame:
        """One row, stored once: the forecast and its metrics have the weight in many places."""
        best = forecast.blend_search(self.model_blend_frame, "actual", "model", "baseline", self.settings.blend_steps)
        return self.stored(best, "model_blend")

    @cached_property
    def model_blend_metrics(self) -> DataFrame:
        weight = self.model_blend.select("weight").scalar()
        board = forecast.leaderboard(self.validation_baselines)
        return forecast.blend_metrics(self.model_blend_frame, board, "actual", "model", "baseline", weight)

    @cached_property
    def forecast(self) -> DataFrame:
        """Next-day demand: blend of the clipped model and the seasonal forecast."""
        weight = self.model_blend.select("weight").scalar()
        scored = models.predict_clipped(self.demand_model, self.future_frame, forecast.DEMAND_FEATURES, "model")
        seasonal = self.seasonal_forecast.withColumnRenamed("predicted_demand", "seasonal")
        return seasonal.join(scored.select("zone_id", "datetime_hour", "model"), ["zone_id", "datetime_hour"], "left").select(
            "zone_id",
            "zone_name",
            "datetime_hour",
            F.greatest(forecast.blended(F.coalesce(F.col("model"), F.col("seasonal")), "seasonal", weight), F.lit(0.0)).alias(
                "predicted_demand"
            ),
        )

    # -- origin-destination estimates ----------------------------------------------

    @cached_property
    def pair_statistics(self) -> DataFrame:
        """Per zone pair: trip count and median distance, duration and total fare.

        One aggregation over the clean metered trips serves both the OD
        reference and the fare stand-in; stored once (bounded by zone pairs).
        """
        return self.stored(od.pair_statistics(self.metered_clean), "pair_statistics")

    @cached_property
    def od_medians(self) -> DataFrame:
        return self.pair_statistics.select(*od.PAIR, "n_samples", "historical_distance", "historical_duration")

    @cached_property
    def network_speed(self) -> DataFrame:
        return od.network_speed(self.od_medians, self.settings)

    @cached_property
    def od_universe(self) -> DataFrame:
        return od.od_pair_universe(self.area_zones, self.fhv_clean, self.od_medians)

    @cached_property
    def od_fallback(self) -> DataFrame:
        return od.od_fallback_estimates(self.od_universe, self.centroids, self.network_speed, self.settings)

    @cached_property
    def od_reference(self) -> DataFrame:
        """Stored once: keyed by zone pair, joined to every FHV trip and to the matrix."""
        return self.stored(
            od.od_reference(self.od_universe, self.od_medians, self.od_fallback, self.settings), "od_reference"
        )

    @cached_property
    def enriched_fhv(self) -> DataFrame:
        return od.enrich_fhv_trips(self.fhv_clean, self.od_reference)

    @cached_property
    def travel_matrix(self) -> DataFrame:
        return od.travel_time_matrix(self.area_zones, self.od_reference)

    # -- pricing ------------------------------------------------------------------

    @cached_property
    def fare_training(self) -> DataFrame:
        return pricing.fare_training_frame(self.metered_clean, self.weather, self.settings)

    @cached_property
    def fare_scoring(self) -> DataFrame:
        return pricing.fare_scoring_frame(self.enriched_fhv, self.weather)

    @cached_property
    def fare_sample(self) -> DataFrame:
        """The seeded fare sample, stored once; its size is capped by ``fare_sample_size``."""
        return pricing.sample_fare_trips(
            self.fare_training, self.settings, store=lambda df: self.stored(df, "fare_sample")
        )

    @cached_property
    def fare_model(self):
        return models.fit_fare_model(self.fare_sample.where(F.col("part") == "train"), self.settings)

    def fit_models(self) -> None:
        """Fit the demand and the fare model side by side, as each is many short jobs on little data."""
        _ = self.metered_clean, self.weather  # which both read
        self.build_together("demand_model", "fare_model")

    @cached_property
    def reference_fares(self) -> DataFrame:
        scored = models.predict_clipped(self.fare_model, self.fare_scoring, pricing.FARE_FEATURES)
        return scored.withColumn(
            "taxi_reference_price", F.greatest(F.col("prediction"), F.lit(self.settings.min_reference_fare))
        ).drop("prediction")

    @cached_property
    def model_priced_trips(self) -> DataFrame:
        return pricing.price_trips(self.reference_fares, settings=self.settings)

    @cached_property
    def pair_fare_medians(self) -> DataFrame:
        """Median metered total per zone pair, stored once (bounded by zone pairs)."""
        return self.pair_statistics.select(*od.PAIR, F.col("median_total").alias("pair_median_total"))

    @cached_property
    def overall_fare(self) -> DataFrame:
        """One row: the median metered total of all clean trips, stored once as each use would go through them again."""
        return self.stored(global_median(self.metered_clean, "total_amount"), "overall_fare")

    @cached_property
    def priced_trips(self) -> DataFrame:
        """FHV trips priced from the deterministic median-fare stand-in."""
        overall = self.overall_fare.scalar()
        ref = pricing.median_fare_reference(self.enriched_fhv, self.pair_fare_medians, overall, self.settings)
        return pricing.price_trips(ref, settings=self.settings)

    @cached_property
    def zone_economics(self) -> DataFrame:
        return pricing.zone_economics(self.priced_trips)

    @cached_property
    def price_means(self) -> DataFrame:
        """One row: mean profit, price and service time over all priced trips."""
        return pricing.price_means(self.priced_trips)

    # -- allocation and base location ------------------------------------------------

    @cached_property
    def dispatch_inputs(self) -> DataFrame:
        inputs = allocation.dispatch_inputs(self.seasonal_forecast, self.zone_economics, self.price_means, self.settings)
        return self.stored(inputs, "dispatch_inputs")

    @cached_property
    def zone_weights(self) -> DataFrame:
        return location.zone_weights(self.dispatch_inputs, self.settings)

    @cached_property
    def area_matrix(self) -> DataFrame:
        return self.stored(self.travel_matrix, "travel_matrix")

    @cached_property
    def best_bases(self) -> DataFrame:
        return self.stored(location.best_bases(self.area_matrix, self.zone_weights, self.settings), "best_bases")

    @cached_property
    def top_demand_bases(self) -> DataFrame:
        return location.top_demand_bases(self.dispatch_inputs, self.settings)

    @cached_property
    def random_bases(self) -> DataFrame:
        return location.random_bases(self.dispatch_inputs, self.settings)

    @cached_property
    def kmeans_bases(self) -> DataFrame:
        points = self.centroids.join(self.area_zones.withColumnRenamed("zone_id", "LocationID"), "LocationID", "left_semi")
        points = self.stored(points.select(F.col("LocationID").alias("zone_id"), "x", "y"), "kmeans_points")
        return self.stored(models.kmeans_bases(points, self.settings.n_bases, self.settings), "kmeans_bases")

    @cached_property
    def scenario_bases(self) -> DataFrame:
        """``scenario, pos, base_id`` of the four compared layouts."""
        def ranked(df, scenario, rank_col="rank", id_col="base_id"):
            return df.select(F.lit(scenario).alias("scenario"), F.col(rank_col).cast("int").alias("pos"), F.col(id_col).alias("base_id"))

        kmeans = self.kmeans_bases.select(
            F.lit("geographic_kmeans_3").alias("scenario"),
            F.row_number().over(Window.orderBy("base_id")).cast("int").alias("pos"),
            "base_id",
        )
        return (
            ranked(self.best_bases, "optimal_p_median")
            .unionByName(ranked(self.top_demand_bases, "top_demand_3", id_col="zone_id"))
            .unionByName(ranked(self.random_bases, "random_3", id_col="zone_id"))
            .unionByName(kmeans)
        )

    @cached_property
    def base_scenarios(self) -> DataFrame:
        scenarios = location.base_scenarios(self.zone_weights, self.area_matrix, self.scenario_bases, self.zone_names)
        order = F.when(F.col("scenario") == "optimal_p_median", 0).when(F.col("scenario") == "top_demand_3", 1).when(
            F.col("scenario") == "random_3", 2
        ).otherwise(3)
        return scenarios.orderBy(order)

    @cached_property
    def base_assignment(self) -> DataFrame:
        return location.base_assignment(
            self.zone_weights, self.area_matrix, self.best_bases.select("base_id"), self.zone_names
        )

    @cached_property
    def selected_bases(self) -> DataFrame:
        return location.selected_bases(self.base_scenarios, SELECTED_BASE_NOTE)

    @cached_property
    def allocation(self) -> DataFrame:
        return allocation.allocation_table(self.dispatch_inputs, self.settings.fleet_sizes, self.settings)

    @cached_property
    def allocation_summary(self) -> DataFrame:
        return allocation.allocation_summary(self.dispatch_inputs, self.settings.fleet_sizes, self.settings)

    @cached_property
    def pricing_sensitivity(self) -> DataFrame:
        return pricing.pricing_sensitivity(self.priced_trips, self.settings)

    @cached_property
    def fleet_sensitivity(self) -> DataFrame:
        return allocation.fleet_sensitivity(self.dispatch_inputs, self.settings)

    @cached_property
    def sensitivity(self) -> DataFrame:
        price_rows = self.pricing_sensitivity.select(
            F.lit("pricing_parameters").alias("analysis_type"), "*", F.lit(0).alias("_o")
        )
        fleet_rows = self.fleet_sensitivity.select(F.lit("vehicle_count").alias("analysis_type"), "*", F.lit(1).alias("_o"))
        return price_rows.unionByName(fleet_rows, allowMissingColumns=True).select(
            "analysis_type",
            "parameter",
            "avg_fhv_price",
            "avg_profit_rate",
            "estimated_incremental_revenue",
            "estimated_incremental_profit",
        )

    # -- helpers -----------------------------------------------------------------

    def build_together(self, *stages: str) -> None:
        """Build stages side by side that run Spark jobs; what several of them read must be built before."""
        with ThreadPoolExecutor(len(stages)) as pool:
            list(pool.map(lambda stage: getattr(self, stage), stages))

    def stored(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write a small, much-reused stage table once and read it back.

        The table goes to this flow's folder under the shared checkpoint
        folder: one Spark job writes it, later stages read Parquet with real
        file statistics, and a lost executor recomputes from the file, not
        from the raw trips.  Without a shared folder the table is cached.
        """
        if self._stage_root is None:
            return df.cache()
        self._stage_count += 1
        path = f"{self._stage_root}/{self._stage_count:02d}-{name or 'stage'}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def _stage_root(self) -> str | None:
        try:
            return run_folder(self.spark, "stages")
        except RuntimeError:
            return None

SELECTED_BASE_NOTE = (
    "Chosen by exact weighted p-median over noon demand; confirm site availability and access before use."
)

