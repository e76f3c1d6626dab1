"""Jobs of day-to-day operation: daily loads, reviews, backtests, exports and streamed prices.

Each has the signature ``job(spark, data_dir) -> DataFrame``, like those in ``jobs``.
Those that write keep their tables under the session's shared checkpoint folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import od, panel, quarantine, replay, repositioning, vehicles
from fleetlens.operators.forecast import forecast_hours
from fleetlens.plans import backtest
from fleetlens.plans.flow import TripFlow
from fleetlens.plans.jobs import PRICED_COLUMNS
from fleetlens.plans.store import TripStore
from fleetlens.plans.workspace import job_folder, run_folder, stream_folder
from fleetlens.settings import DEFAULT
from fleetlens.sources.sinks import write_dataset
from fleetlens.sources.tables import table_path
from fleetlens.sources.text import export_tables
from fleetlens.streaming import pricing as price_stream


def load_trip_day(spark: SparkSession, data_dir: str, day: date = date(2019, 1, 31)) -> DataFrame:
    """Adds one day to stored trips and panel hours of all other days; returns what each day holds afterwards."""
    flow, store = TripFlow(spark, data_dir), TripStore(spark, run_folder(spark, "trip_store"))
    store.build(flow.inputs, without=day)
    store.load(flow.inputs, day)
    return store.daily_report()


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip that cleaning removes, with the rules it breaks.

    Clean and removed trips are written from one scan, as two parts of one table.
    """
    flow = TripFlow(spark, data_dir)
    reviewed = quarantine.reviewed_trips(flow.trips.standardized, flow.area_zones)
    path = job_folder(spark, "reviewed_trips", data_dir)
    marked = reviewed.withColumn("clean", F.col("reasons") == "")
    marked.write.mode("overwrite").partitionBy("clean").parquet(path)
    return spark.read.schema(marked.schema).parquet(path).where(~F.col("clean")).drop("clean")


def zone_vehicle_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles leaving and reaching each service-area zone every hour."""
    flow = TripFlow(spark, data_dir)
    spine = panel.zone_hour_spine(flow.area_rows, flow.settings)
    return vehicles.zone_vehicle_flow(flow.trips.anywhere(), flow.area_zones, spine)


def plan_repositioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's cheapest empty runs from zones where vehicles pile up to zones that run short."""
    flow = TripFlow(spark, data_dir)
    balances = flow.stored(repositioning.daily_balances(zone_vehicle_flow(spark, data_dir)), "zone_balances")
    return repositioning.repositioning_plan(balances, flow.travel_matrix)


def replay_dispatch(spark: SparkSession, data_dir: str, fleets: tuple[int, ...] = (50, 100, 200)) -> DataFrame:
    """How many of the FHV trips each fleet would have served from the best bases and from the busiest zones."""
    flow = TripFlow(spark, data_dir)
    best = flow.best_bases.select(F.lit("optimal_p_median").alias("scenario"), "base_id")
    busiest = flow.top_demand_bases.select(F.lit("top_demand_3").alias("scenario"), F.col("zone_id").alias("base_id"))
    layouts = flow.stored(best.unionByName(busiest), "replayed_bases")
    return replay.replay_dispatch(flow.fhv_clean, flow.stored(flow.travel_matrix, "travel_matrix"), layouts, fleets)


def dispatch_base_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, profit and main pickup zone of each dispatching base."""
    flow = TripFlow(spark, data_dir)
    return vehicles.dispatch_base_report(flow.stored(vehicles.base_zone_totals(flow.priced_trips), "base_zone_totals"))


def size_base_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most vehicles that each dispatching base had on the road at once, day by day."""
    return vehicles.base_fleet_peaks(TripFlow(spark, data_dir).fhv_clean)


def _days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def backtest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead forecasts of the last week, beside what happened; errors per day are written as a table."""
    flow, settings = TripFlow(spark, data_dir), DEFAULT
    days = _days(settings.validation_cutoff.date(), settings.period_end.date() - timedelta(days=1))
    features, weather, area_rows = flow.feature_table, flow.weather, flow.area_rows
    # Fits are many short jobs on little data, so the days' fits run side by side.
    with ThreadPoolExecutor(len(days)) as pool:
        ahead = list(pool.map(lambda day: backtest.forecast_day(features, weather, area_rows, day, flow.stored), days))
    found = flow.stored(backtest.with_actuals(flow.feature_table, reduce(DataFrame.unionByName, ahead)), "backtest")
    write_dataset(backtest.daily_errors(found), f"{job_folder(spark, 'backtest', data_dir)}/daily_errors")
    return found


def forecast_demand_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """A low and a high pickup figure per zone and hour of the last week and the day after it."""
    flow, settings = TripFlow(spark, data_dir), DEFAULT
    ranges = []
    for day in _days(settings.validation_cutoff.date(), settings.forecast_day):
        known = backtest.evening_before(day)
        ranges.append(backtest.quantile_ranges(backtest.history(flow.feature_table, known), forecast_hours(flow.area_rows, known)))
    return backtest.with_actuals(flow.feature_table, reduce(DataFrame.unionByName, ranges))


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven result tables as CSV files, read back and compared."""
    flow = TripFlow(spark, data_dir)
    # All tables but the first draw on the priced trips, so trips are priced once.
    flow.priced_trips = flow.stored(flow.priced_trips, "priced_trips")
    tables = {
        "seasonal_forecast": flow.seasonal_forecast,
        "price_trips": flow.priced_trips.select(*PRICED_COLUMNS),
        "allocate_fleet": flow.allocation,
        "locate_bases": flow.base_scenarios,
        "base_assignment": flow.base_assignment,
        "selected_bases": flow.selected_bases,
        "run_sensitivity": flow.sensitivity,
    }
    tables = {name: df if name == "price_trips" else flow.stored(df, f"export_{name}") for name, df in tables.items()}
    return export_tables(spark, tables, job_folder(spark, "csv", data_dir))


def store_price_tables(flow: TripFlow) -> price_stream.PriceTables:
    """What FHV trips are priced by, stored before any of them arrives.

    Estimates cover every pair of a service-area zone and a zone that the lookup or a
    metered trip names, whichever pairs will be driven.
    """
    places = flow.inputs.zones.select(F.col("LocationID").alias("DOLocationID")).unionByName(flow.od_medians.select("DOLocationID"))
    universe = od.pairs_to(flow.area_zones, places.where("DOLocationID is not null").distinct())
    fallback = od.od_fallback_estimates(universe, flow.centroids, flow.network_speed, flow.settings)
    overall = flow.overall_fare.first()[0]
    return price_stream.PriceTables(
        estimates=flow.stored(od.od_reference(universe, flow.od_medians, fallback, flow.settings), "price_estimates"),
        pair_fares=flow.pair_fare_medians,
        overall_fare=overall,
        area_zones=flow.stored(flow.area_zones, "area_zones"),
    )


def stream_price_trips(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Prices FHV trips as a file stream into a table; a later call goes on with the files that are new."""
    source = table_path(data_dir, "fhv_trips") + "*"
    work_dir = work_dir or stream_folder(spark, "stream_price_trips", data_dir, [source])
    tables = store_price_tables(TripFlow(spark, data_dir))
    price_stream.start_pricing(spark, source, tables, PRICED_COLUMNS, f"{work_dir}/table", f"{work_dir}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work_dir}/table")
