"""One job per result table: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw tables (``yellow_trips``,
``green_trips``, ``fhv_trips``, ``taxi_zones``, ``zone_shapes``,
``weather_payloads``), one Parquet file or folder each.  Every job reads the
whole tables and returns a lazy DataFrame; only model fits, small size checks
and writes run while it is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import (
    allocation,
    cleaning,
    exploration,
    forecast,
    models,
    od,
    panel,
    pricing,
    profiling,
    quality,
)
from fleetlens.operators.features import feature_summary as _feature_summary
from fleetlens.plans.flow import TripFlow
from fleetlens.plans.workspace import job_folder, run_folder, stream_folder
from fleetlens.settings import DEFAULT, Settings
from fleetlens.sources.schemas import FEED_TABLES
from fleetlens.sources.sinks import publish, write_dataset
from fleetlens.sources.tables import read_table, table_path
from fleetlens.streaming import trips as trip_streams


def _flow(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> TripFlow:
    return TripFlow(spark, data_dir, settings)


# -- raw inputs and cleaning -----------------------------------------------------


def audit_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each raw input: rows, columns, null rates and time bounds."""
    i = _flow(spark, data_dir).inputs
    return profiling.data_audit(
        {
            "yellow": i.yellow,
            "green": i.green,
            "fhv": i.fhv,
            "taxi_zone_lookup": i.zones,
            "taxi_zones_shp": i.shapes,
        }
    )


def service_area_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids of the service-area borough."""
    return cleaning.service_area_zones(_flow(spark, data_dir).inputs.zones, DEFAULT.area)


def standardize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feeds with common time columns and a duration, before any filter."""
    return cleaning.standardized_trips(_flow(spark, data_dir).trips.standardized)


def union_metered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green stacked by column name with a feed label."""
    i = _flow(spark, data_dir).inputs
    return cleaning.union_metered_trips(i.yellow, i.green)


def clean_trip_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips of all three feeds in shared columns."""
    return _flow(spark, data_dir).trips.all_feeds()


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, kept and removed rows per feed."""
    t = _flow(spark, data_dir).trips
    return cleaning.cleaning_report(t.raw, t.cleaned)


# -- panel, weather, features, exploration ------------------------------------------


def hourly_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean metered pickups per origin zone and hour, per feed."""
    return _flow(spark, data_dir).hourly_counts


def build_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zone-by-hour pickup panel of the service area."""
    return _flow(spark, data_dir).panel


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the demand panel."""
    return panel.panel_summary(_flow(spark, data_dir).panel)


def parse_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hourly readings from the archived weather payloads."""
    return _flow(spark, data_dir).parsed_weather


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled, converted hourly weather with a snow flag."""
    return _flow(spark, data_dir).observed_weather


def choose_weather_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed weather when complete, else the default covariates."""
    return _flow(spark, data_dir).weather


def build_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand panel with weather and calendar covariates (25 columns)."""
    return _flow(spark, data_dir).features


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the feature table."""
    return _feature_summary(_flow(spark, data_dir).features)


def explore_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: total pickups, zones, peak hour, busiest zone."""
    return exploration.demand_overview(_flow(spark, data_dir).features)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pickups per zone-hour by hour of day."""
    return exploration.hourly_profile(_flow(spark, data_dir).features)


def day_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pickups per zone-hour by weekday/weekend and hour."""
    return exploration.day_type_profile(_flow(spark, data_dir).features)


def weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-wide pickups against temperature per hour."""
    return exploration.weather_demand(_flow(spark, data_dir).features)


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest service-area zones."""
    return exploration.top_zones(_flow(spark, data_dir).panel, 20)


def zone_demand_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone map layer: total pickups, share of the busiest, centroid."""
    f = _flow(spark, data_dir)
    return exploration.zone_demand_map(f.area_zones, f.panel, f.centroids)


# -- forecasting ------------------------------------------------------------------


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training / validation label of each feature row."""
    return forecast.time_split(_flow(spark, data_dir).features, DEFAULT)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and week lags and trailing means per zone-hour."""
    return _flow(spark, data_dir).lagged.select("zone_id", "datetime_hour", "pickup_count", *forecast.LAG_COLUMNS)


def baseline_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions by the zone-hour training mean."""
    return forecast.baseline_prediction(_flow(spark, data_dir).baselines, "zone_hour_mean")


def baseline_zone_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions by the zone-weekday-hour training mean."""
    return forecast.baseline_prediction(_flow(spark, data_dir).baselines, "zone_weekday_hour_mean")


def baseline_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions by the same hour one week earlier."""
    return forecast.baseline_prediction(_flow(spark, data_dir).baselines, "recent_week_same_hour")


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three baselines side by side, clipped at zero."""
    return _flow(spark, data_dir).clipped_baselines


def evaluate_demand_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline leaderboard sorted by MAE."""
    return _flow(spark, data_dir).leaderboard


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day forecast from zone-weekday-hour means over all history."""
    return _flow(spark, data_dir).seasonal_forecast


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features for each zone and hour of the forecast day."""
    return _flow(spark, data_dir).future_frame


def demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of the boosted-tree demand model."""
    return _flow(spark, data_dir).model_validation


def blend_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best blend weight of the stand-in model and the seasonal baseline."""
    return _flow(spark, data_dir).standin_blend


def blend_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation errors of the chosen stand-in blend."""
    return _flow(spark, data_dir).standin_blend_metrics


def model_blend_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation errors of the fitted model's blend, written beside the forecast that it makes."""
    f = _flow(spark, data_dir)
    out = job_folder(spark, "model_forecast", data_dir)
    write_dataset(f.forecast, f"{out}/demand_forecast")
    write_dataset(f.model_blend_metrics, f"{out}/blend_metrics")
    return spark.read.parquet(f"{out}/blend_metrics")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-wide actual and blended predicted pickups per validation hour."""
    f = _flow(spark, data_dir)
    weight = f.standin_blend.select("weight").scalar()
    return forecast.actual_vs_predicted(f.standin_blend_frame, "actual", forecast.blended("model", "baseline", weight))


def forecast_next_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day demand: blend of the boosted-tree model and the seasonal forecast."""
    return _flow(spark, data_dir).forecast


# -- origin-destination -------------------------------------------------------------


def zone_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored zone polygon vertex."""
    return od.zone_vertices(_flow(spark, data_dir).inputs.shapes)


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vertex of each zone's first shape."""
    return _flow(spark, data_dir).centroids


def od_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median distance and duration per directed zone pair."""
    return _flow(spark, data_dir).od_medians


def od_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median distance and duration per directed zone pair."""
    return od.od_medians(_flow(spark, data_dir).metered_clean, approximate=True)


def network_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical network speed from plausible pair medians."""
    return _flow(spark, data_dir).network_speed


def od_pair_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone pair that needs an estimate."""
    return _flow(spark, data_dir).od_universe


def od_fallback_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid-based distance and duration per needed pair."""
    return _flow(spark, data_dir).od_fallback


def build_od_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and duration estimate per needed pair, with its source."""
    return _flow(spark, data_dir).od_reference


def enrich_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean FHV trips with estimated distance, duration and source."""
    return _flow(spark, data_dir).enriched_fhv


def travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from every area zone to every area base."""
    return _flow(spark, data_dir).travel_matrix


# -- pricing ----------------------------------------------------------------------


def fare_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered trips with fare features for the fare model."""
    return _flow(spark, data_dir).fare_training


def fare_scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare features of each enriched FHV trip."""
    return _flow(spark, data_dir).fare_scoring


def sample_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded fare-model sample with its fit/holdout split."""
    return _flow(spark, data_dir).fare_sample.select(
        "pickup_datetime", "PULocationID", "DOLocationID", "distance", "duration_min", "total_amount", "part"
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of the boosted-tree fare model."""
    f = _flow(spark, data_dir)
    return models.fare_model_report(f.fare_model, f.fare_sample)


def reference_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model taxi-equivalent fare of each clean FHV trip."""
    return _flow(spark, data_dir).reference_fares.select(
        "pickup_datetime", "PULocationID", "DOLocationID", "distance", "duration_min", "taxi_reference_price"
    )


PRICED_COLUMNS = [
    "dispatching_base_num",
    "pickup_datetime",
    "PULocationID",
    "DOLocationID",
    "SR_Flag",
    "observed_duration_min",
    "estimated_distance",
    "estimated_od_duration_min",
    "taxi_reference_price",
    "estimated_cost",
    "fhv_price",
    "estimated_profit",
    "estimated_profit_rate",
]


def price_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """FHV trips priced from the median metered fare of their pair."""
    return _flow(spark, data_dir).priced_trips.select(*PRICED_COLUMNS)


MODEL_PRICED_COLUMNS = [
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "SR_Flag",
    "observed_duration_min",
    "estimated_distance",
    "estimated_od_duration_min",
    "distance_source",
    "taxi_reference_price",
    "estimated_cost",
    "fhv_price",
    "estimated_profit",
    "estimated_profit_rate",
]


def price_fhv_columns(priced: DataFrame) -> DataFrame:
    return priced.select(*MODEL_PRICED_COLUMNS)


def price_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """FHV trips priced from the fare model's taxi-equivalent fare."""
    return price_fhv_columns(_flow(spark, data_dir).model_priced_trips)


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean fare, price, cost and profit rate."""
    return pricing.pricing_summary(_flow(spark, data_dir).priced_trips)


def model_pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the model-based prices with the fare model's errors, written beside the priced trips."""
    f = _flow(spark, data_dir)
    out = job_folder(spark, "model_prices", data_dir)
    write_dataset(f.model_priced_trips, f"{out}/fhv_pricing")
    report = models.fare_model_report(f.fare_model, f.fare_sample).select(F.struct("*")).scalar()
    summary = pricing.pricing_summary(spark.read.parquet(f"{out}/fhv_pricing"))
    write_dataset(summary.select(report.alias("report"), "*").select("report.*", *summary.columns), f"{out}/pricing_summary")
    return spark.read.parquet(f"{out}/pricing_summary")


def zone_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean profit, revenue and service time per origin zone."""
    return _flow(spark, data_dir).zone_economics


def pricing_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and profit rate over the pricing parameter grid."""
    return _flow(spark, data_dir).pricing_sensitivity


# -- allocation and base location --------------------------------------------------


def dispatch_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noon demand and floored zone economics per area zone."""
    return _flow(spark, data_dir).dispatch_inputs


def allocate_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy placement of 100 extra vehicles."""
    f = _flow(spark, data_dir)
    return allocation.allocate_vehicles(f.dispatch_inputs, DEFAULT.headline_fleet_size, f.settings)


def allocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added revenue, profit and top zone for fleets of 50, 100 and 200."""
    return _flow(spark, data_dir).allocation_summary


def allocate_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone allocation table with one plan column per fleet size."""
    return _flow(spark, data_dir).allocation


def fleet_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added revenue and profit over fleet sizes 25 to 250."""
    return _flow(spark, data_dir).fleet_sensitivity


def run_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pricing and fleet-size what-if rows in one table."""
    return _flow(spark, data_dir).sensitivity


def best_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact three-base weighted p-median."""
    return _flow(spark, data_dir).best_bases


def top_demand_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three zones with the highest noon demand."""
    return _flow(spark, data_dir).top_demand_bases


def random_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three zones drawn by a seeded hash order."""
    return _flow(spark, data_dir).random_bases


def kmeans_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each k-means cluster's zone nearest its centre."""
    return _flow(spark, data_dir).kmeans_bases


def base_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's nearest optimal base and travel time."""
    return _flow(spark, data_dir).base_assignment


def locate_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost comparison of the four base layouts."""
    return _flow(spark, data_dir).base_scenarios


def selected_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The optimal bases, one row each, with a placement note."""
    return _flow(spark, data_dir).selected_bases


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures across forecast, pricing, allocation and bases."""
    f = _flow(spark, data_dir)
    summary = pricing.pricing_summary(f.priced_trips)
    profit = f.allocation_summary.where(F.col("vehicle_count") == DEFAULT.headline_fleet_size).select(
        "estimated_incremental_profit"
    )
    bases = f.best_bases.agg(
        F.struct(
            F.array_join(F.transform(F.array_sort(F.collect_list("base_id")), lambda x: x.cast("string")), ";").alias("ids"),
            F.first("cost").alias("cost"),
        )
    ).scalar()
    prices = summary.select(F.struct("avg_fhv_price", "avg_estimated_profit_rate")).scalar()
    return f.seasonal_forecast.agg(F.count(F.lit(1)).alias("forecast_rows")).select(
        "forecast_rows",
        f.standin_blend_metrics.select("MAE").scalar().alias("blend_MAE"),
        prices["avg_fhv_price"].alias("avg_fhv_price"),
        prices["avg_estimated_profit_rate"].alias("avg_estimated_profit_rate"),
        profit.agg(F.first("estimated_incremental_profit")).scalar().alias("profit_N100"),
        bases["ids"].alias("optimal_base_ids"),
        bases["cost"].alias("optimal_cost"),
        F.lit(4).alias("scenario_count"),
    )


# -- quality checks -----------------------------------------------------------------


def check_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_clean_trips(_flow(spark, data_dir).trips.all_feeds())


def check_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_panel(_flow(spark, data_dir).panel)


def check_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_features(_flow(spark, data_dir).features)


def check_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_forecast(_flow(spark, data_dir).seasonal_forecast)


def check_od(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return quality.check_od(f.enriched_fhv, f.fhv_clean)


def check_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return quality.check_pricing(f.priced_trips, f.enriched_fhv)


def check_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return quality.check_allocation(f.allocation, f.settings.fleet_sizes)


def check_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _flow(spark, data_dir)
    return quality.check_bases(f.base_scenarios, f.base_assignment)


def check_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check_published(_flow(spark, data_dir))


def _check_published(f: TripFlow) -> DataFrame:
    return quality.check_published(
        {
            "seasonal_forecast": f.seasonal_forecast,
            "price_trips": f.priced_trips.select(*PRICED_COLUMNS),
            "allocate_fleet": f.allocation,
            "locate_bases": f.base_scenarios,
            "base_assignment": f.base_assignment,
            "best_bases": f.best_bases,
            "run_sensitivity": f.sensitivity,
        }
    )


# -- publishing and streaming -------------------------------------------------------


def published_tables(flow: TripFlow) -> dict[str, DataFrame]:
    """The seven result tables a full run publishes."""
    flow.fit_models()
    return {
        "demand_forecast": flow.forecast,
        "fhv_pricing": price_fhv_columns(flow.model_priced_trips),
        "vehicle_allocation": flow.allocation,
        "base_scenarios": flow.base_scenarios,
        "base_assignment": flow.base_assignment,
        "selected_bases": flow.selected_bases,
        "sensitivity": flow.sensitivity,
    }


def publish_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole flow, write the seven result tables and return their row counts.

    Without ``out_dir`` the tables go to the job's own folder under the session's
    shared checkpoint folder, where each run replaces the one before.
    """
    out_dir = out_dir or job_folder(spark, "published", data_dir)
    return publish(spark, published_tables(_flow(spark, data_dir)), out_dir)


def _feed_paths(data_dir: str) -> dict[str, str]:
    """Stream source of each feed: a glob, so a table stored as one file or a folder both work."""
    return {ds: table_path(data_dir, FEED_TABLES[ds]) + "*" for ds in ("yellow", "green", "fhv")}


def stream_clean_trips(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clean the feeds as file streams into checkpointed tables; returns the committed rows.

    A later call takes up where the one before stopped and reads new files only.
    """
    work_dir = work_dir or stream_folder(spark, "stream_clean_trips", data_dir, list(_feed_paths(data_dir).values()))
    zones = read_table(spark, data_dir, "taxi_zones")
    queries = trip_streams.start_clean_trip_streams(
        spark, _feed_paths(data_dir), zones, f"{work_dir}/tables", f"{work_dir}/checkpoints"
    )
    for q in queries:
        q.awaitTermination()
    return trip_streams.read_cleaned_output(spark, f"{work_dir}/tables")


def stream_zone_hour_pickups(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running zone-hour pickup counts per feed, maintained from the trip streams."""
    work_dir = work_dir or stream_folder(spark, "stream_zone_hour_pickups", data_dir, list(_feed_paths(data_dir).values()))
    zones = read_table(spark, data_dir, "taxi_zones")
    q = trip_streams.start_zone_hour_counts(
        spark, _feed_paths(data_dir), zones, f"{work_dir}/table", f"{work_dir}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(f"{work_dir}/table")


# -- further checks and map layers ---------------------------------------------------


def check_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule checks on the raw-input audit: columns, every input listed and non-empty, time bounds."""
    return quality.check_audit(audit_raw_inputs(spark, data_dir))


def check_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule checks on the baseline leaderboard and predictions."""
    f = _flow(spark, data_dir)
    return quality.check_baselines(f.leaderboard, f.clipped_baselines)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage's rule checks gathered in one table."""
    f = _flow(spark, data_dir)
    return quality.quality_report(
        {
            "check_audit": quality.check_audit(audit_raw_inputs(spark, data_dir)),
            "check_clean_trips": quality.check_clean_trips(f.trips.all_feeds()),
            "check_panel": quality.check_panel(f.panel),
            "check_features": quality.check_features(f.features),
            "check_baselines": quality.check_baselines(f.leaderboard, f.clipped_baselines),
            "check_forecast": quality.check_forecast(f.seasonal_forecast),
            "check_od": quality.check_od(f.enriched_fhv, f.fhv_clean),
            "check_pricing": quality.check_pricing(f.priced_trips, f.enriched_fhv),
            "check_allocation": quality.check_allocation(f.allocation, f.settings.fleet_sizes),
            "check_bases": quality.check_bases(f.base_scenarios, f.base_assignment),
            "check_published": _check_published(f),
        }
    )


def allocation_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer of the 100-vehicle plan: vehicles per zone, scaled, with zone points."""
    f = _flow(spark, data_dir)
    return exploration.allocation_map(f.allocation, f.centroids, DEFAULT.headline_fleet_size)


def base_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer of the optimal bases: each zone's point and its assigned base's point."""
    f = _flow(spark, data_dir)
    return exploration.base_map(f.base_assignment, f.centroids)


def write_stage_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every deterministic stage table as a dataset and return their row counts."""
    from fleetlens.plans.pipeline import write_stage_tables as write_all

    return write_all(spark, data_dir, out_dir or run_folder(spark, "stage_tables"))
