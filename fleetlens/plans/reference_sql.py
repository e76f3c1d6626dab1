"""DuckDB SQL stating the results of the deterministic jobs, used to test them.

Each constant is a complete query over the raw tables registered as views
under their own names (``yellow_trips``, ``green_trips``, ``fhv_trips``,
``taxi_zones``, ``zone_shapes``).  Shared steps are written once as CTE
fragments and composed.  The SQL favours plain statement of the rules over
speed; it is the yardstick the Spark jobs are compared with.
"""

from __future__ import annotations

# NaN becomes NULL.  The test goes through text because DuckDB folds isnan()
# to false when Parquet statistics, which leave NaN out, show no NaN.
_NAN = "CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END"


def _n(c: str) -> str:
    return _NAN.format(c=c)


_MINUTES = "CAST(date_diff('microsecond', {a}, {b}) AS DOUBLE) / 60000000.0::DOUBLE"

AREA_ZONES_CTE = """
area AS (
  SELECT DISTINCT LocationID AS zone_id FROM taxi_zones
  WHERE lower(Borough) = 'kingsbay' AND LocationID IS NOT NULL
),
area_rows AS (
  SELECT LocationID AS zone_id, min(Zone) AS zone_name, min(Borough) AS Borough FROM taxi_zones
  WHERE lower(Borough) = 'kingsbay' AND LocationID IS NOT NULL GROUP BY LocationID
)"""

STANDARDIZED_CTE = f"""
std_yellow AS (
  SELECT 'yellow' AS dataset, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         PULocationID, DOLocationID,
         {_MINUTES.format(a='tpep_pickup_datetime', b='tpep_dropoff_datetime')} AS duration_min,
         {_n('trip_distance')} AS trip_distance, {_n('fare_amount')} AS fare_amount,
         {_n('total_amount')} AS total_amount,
         CAST(NULL AS VARCHAR) AS dispatching_base_num, CAST(NULL AS INTEGER) AS SR_Flag
  FROM yellow_trips
),
std_green AS (
  SELECT 'green' AS dataset, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         PULocationID, DOLocationID,
         {_MINUTES.format(a='lpep_pickup_datetime', b='lpep_dropoff_datetime')} AS duration_min,
         {_n('trip_distance')} AS trip_distance, {_n('fare_amount')} AS fare_amount,
         {_n('total_amount')} AS total_amount,
         CAST(NULL AS VARCHAR) AS dispatching_base_num, CAST(NULL AS INTEGER) AS SR_Flag
  FROM green_trips
),
std_fhv AS (
  SELECT 'fhv' AS dataset, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
         {_MINUTES.format(a='pickup_datetime', b='dropoff_datetime')} AS duration_min,
         CAST(NULL AS DOUBLE) AS trip_distance, CAST(NULL AS DOUBLE) AS fare_amount,
         CAST(NULL AS DOUBLE) AS total_amount, dispatching_base_num, SR_Flag
  FROM fhv_trips
)"""

_COMMON_RULES = """pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
    AND pickup_datetime < TIMESTAMP '2019-02-01 00:00:00'
    AND duration_min > 0 AND duration_min <= 180
    AND PULocationID IN (SELECT zone_id FROM area)"""
_METERED_RULES = """trip_distance > 0 AND fare_amount > 0 AND fare_amount <= 500
    AND total_amount > 0 AND total_amount <= 1000"""

CLEAN_CTE = f"""{AREA_ZONES_CTE},{STANDARDIZED_CTE},
clean AS (
  SELECT * FROM std_yellow WHERE {_COMMON_RULES} AND {_METERED_RULES}
  UNION ALL
  SELECT * FROM std_green WHERE {_COMMON_RULES} AND {_METERED_RULES}
  UNION ALL
  SELECT * FROM std_fhv WHERE {_COMMON_RULES}
),
metered AS (SELECT * FROM clean WHERE dataset IN ('yellow', 'green')),
fhv_clean AS (SELECT * FROM clean WHERE dataset = 'fhv')"""

SERVICE_AREA_ZONES_SQL = f"WITH {AREA_ZONES_CTE} SELECT CAST(zone_id AS INTEGER) AS zone_id FROM area"

STANDARDIZED_TRIPS_SQL = f"""WITH {STANDARDIZED_CTE.strip()}
SELECT dataset, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, duration_min FROM std_yellow
UNION ALL SELECT dataset, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, duration_min FROM std_green
UNION ALL SELECT dataset, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, duration_min FROM std_fhv"""

_METERED_OUT = """VendorID, {p} AS pickup_datetime, {d} AS dropoff_datetime, store_and_fwd_flag, RatecodeID,
  PULocationID, DOLocationID, passenger_count, {td} AS trip_distance, {fa} AS fare_amount, {ex} AS extra,
  {mt} AS mta_tax, {tip} AS tip_amount, {tolls} AS tolls_amount, {eh} AS ehail_fee,
  {imp} AS improvement_surcharge, {tot} AS total_amount, payment_type, {tt} AS trip_type,
  {cs} AS congestion_surcharge"""


def _metered_out(prefix: str, green: bool) -> str:
    return _METERED_OUT.format(
        p=f"{prefix}_pickup_datetime",
        d=f"{prefix}_dropoff_datetime",
        td=_n("trip_distance"),
        fa=_n("fare_amount"),
        ex=_n("extra"),
        mt=_n("mta_tax"),
        tip=_n("tip_amount"),
        tolls=_n("tolls_amount"),
        eh=_n("ehail_fee") if green else "CAST(NULL AS DOUBLE)",
        imp=_n("improvement_surcharge"),
        tot=_n("total_amount"),
        tt="trip_type" if green else "CAST(NULL AS INTEGER)",
        cs=_n("congestion_surcharge"),
    )


UNION_METERED_TRIPS_SQL = f"""SELECT 'yellow' AS dataset, {_metered_out('tpep', False)} FROM yellow_trips
UNION ALL
SELECT 'green' AS dataset, {_metered_out('lpep', True)} FROM green_trips"""

CLEAN_TRIP_FEEDS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CLEANING_REPORT_SQL = f"""WITH {CLEAN_CTE},
raw AS (
  SELECT 'yellow' AS dataset, count(*) AS raw_rows FROM yellow_trips
  UNION ALL SELECT 'green', count(*) FROM green_trips
  UNION ALL SELECT 'fhv', count(*) FROM fhv_trips
),
kept AS (SELECT dataset, count(*) AS clean_rows FROM clean GROUP BY dataset)
SELECT r.dataset, CAST(r.raw_rows AS BIGINT) AS raw_rows, CAST(coalesce(k.clean_rows, 0) AS BIGINT) AS clean_rows,
       CAST(r.raw_rows - coalesce(k.clean_rows, 0) AS BIGINT) AS removed_rows
FROM raw r LEFT JOIN kept k USING (dataset)"""

COUNTS_CTE = f"""{CLEAN_CTE},
counts AS (
  SELECT CAST(PULocationID AS INTEGER) AS zone_id, date_trunc('hour', pickup_datetime) AS datetime_hour,
         CAST(count(*) FILTER (WHERE dataset = 'yellow') AS BIGINT) AS yellow_count,
         CAST(count(*) FILTER (WHERE dataset = 'green') AS BIGINT) AS green_count
  FROM metered GROUP BY ALL
)"""

HOURLY_PICKUP_COUNTS_SQL = f"""WITH {COUNTS_CTE}
SELECT zone_id, datetime_hour, yellow_count, green_count, CAST(yellow_count + green_count AS BIGINT) AS pickup_count
FROM counts"""

PANEL_CTE = f"""{COUNTS_CTE},
spine AS (
  SELECT a.zone_id, a.zone_name, a.Borough, h.datetime_hour
  FROM area_rows a CROSS JOIN (
    SELECT generate_series AS datetime_hour
    FROM generate_series(TIMESTAMP '2019-01-01 00:00:00', TIMESTAMP '2019-01-31 23:00:00', INTERVAL 1 HOUR)
  ) h
),
panel AS (
  SELECT CAST(s.zone_id AS INTEGER) AS zone_id, s.zone_name, s.Borough, s.datetime_hour,
         strftime(s.datetime_hour, '%Y-%m-%d') AS date,
         CAST(hour(s.datetime_hour) AS INTEGER) AS hour,
         CAST(isodow(s.datetime_hour) - 1 AS INTEGER) AS weekday,
         CASE WHEN isodow(s.datetime_hour) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CAST(coalesce(c.yellow_count, 0) + coalesce(c.green_count, 0) AS BIGINT) AS pickup_count,
         CAST(coalesce(c.yellow_count, 0) AS BIGINT) AS yellow_count,
         CAST(coalesce(c.green_count, 0) AS BIGINT) AS green_count
  FROM spine s LEFT JOIN counts c ON c.zone_id = s.zone_id AND c.datetime_hour = s.datetime_hour
)"""

DEMAND_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

PANEL_SUMMARY_SQL = f"""WITH {PANEL_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT zone_id) AS BIGINT) AS n_zones,
       min(datetime_hour) AS datetime_min, max(datetime_hour) AS datetime_max,
       CAST(sum(pickup_count) AS BIGINT) AS total_pickups, avg(pickup_count) AS mean_hourly_pickups,
       CAST(count(*) FILTER (WHERE pickup_count = 0) AS BIGINT) AS zero_demand_rows
FROM panel"""

HOURLY_PROFILE_SQL = f"""WITH {PANEL_CTE}
SELECT hour, avg(pickup_count) AS mean_pickups FROM panel GROUP BY hour"""

DAY_TYPE_PROFILE_SQL = f"""WITH {PANEL_CTE}
SELECT CASE WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type, hour,
       avg(pickup_count) AS mean_pickups
FROM panel GROUP BY ALL"""

TOP_ZONES_SQL = f"""WITH {PANEL_CTE},
totals AS (SELECT zone_id, min(zone_name) AS zone_name, CAST(sum(pickup_count) AS BIGINT) AS total_pickups
           FROM panel GROUP BY zone_id)
SELECT CAST(row_number() OVER (ORDER BY total_pickups DESC, zone_id) AS INTEGER) AS rank,
       zone_id, zone_name, total_pickups
FROM totals ORDER BY total_pickups DESC, zone_id LIMIT 20"""

TIME_SPLIT_SQL = f"""WITH {PANEL_CTE}
SELECT zone_id, datetime_hour, pickup_count,
       CASE WHEN datetime_hour < TIMESTAMP '2019-01-25 00:00:00' THEN 'train'
            WHEN datetime_hour < TIMESTAMP '2019-02-01 00:00:00' THEN 'valid' END AS split
FROM panel"""

LAG_FEATURES_SQL = f"""WITH {PANEL_CTE},
w AS (
  SELECT zone_id, datetime_hour, pickup_count,
         CAST(lag(pickup_count, 24) OVER z AS DOUBLE) AS lag_24,
         CAST(lag(pickup_count, 168) OVER z AS DOUBLE) AS lag_168,
         avg(pickup_count) OVER (z ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_24_mean,
         avg(pickup_count) OVER (z ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS rolling_168_mean,
         avg(pickup_count) OVER (PARTITION BY zone_id) AS zone_mean
  FROM panel
  WINDOW z AS (PARTITION BY zone_id ORDER BY datetime_hour)
),
g AS (SELECT avg(pickup_count) AS overall FROM panel)
SELECT zone_id, datetime_hour, pickup_count,
       coalesce(lag_24, zone_mean, overall) AS lag_24,
       coalesce(lag_168, zone_mean, overall) AS lag_168,
       coalesce(rolling_24_mean, zone_mean, overall) AS rolling_24_mean,
       coalesce(rolling_168_mean, zone_mean, overall) AS rolling_168_mean
FROM w, g"""

BASELINES_CTE = f"""{PANEL_CTE},
train AS (SELECT * FROM panel WHERE datetime_hour < TIMESTAMP '2019-01-25 00:00:00'),
valid AS (SELECT * FROM panel WHERE datetime_hour >= TIMESTAMP '2019-01-25 00:00:00'
                             AND datetime_hour < TIMESTAMP '2019-02-01 00:00:00'),
overall AS (SELECT avg(pickup_count) AS m FROM train),
zh AS (SELECT zone_id, hour, avg(pickup_count) AS m FROM train GROUP BY ALL),
zwh AS (SELECT zone_id, weekday, hour, avg(pickup_count) AS m FROM train GROUP BY ALL),
lw AS (SELECT zone_id, datetime_hour + INTERVAL 7 DAY AS datetime_hour, CAST(pickup_count AS DOUBLE) AS m FROM train),
baselines AS (
  SELECT v.zone_id, v.datetime_hour, v.pickup_count AS actual,
         coalesce(zh.m, o.m) AS zone_hour_mean,
         coalesce(zwh.m, zh.m, o.m) AS zone_weekday_hour_mean,
         coalesce(lw.m, zwh.m, zh.m, o.m) AS recent_week_same_hour
  FROM valid v CROSS JOIN overall o
  LEFT JOIN zh ON zh.zone_id = v.zone_id AND zh.hour = v.hour
  LEFT JOIN zwh ON zwh.zone_id = v.zone_id AND zwh.weekday = v.weekday AND zwh.hour = v.hour
  LEFT JOIN lw ON lw.zone_id = v.zone_id AND lw.datetime_hour = v.datetime_hour
),
clipped AS (
  SELECT zone_id, datetime_hour, actual, greatest(zone_hour_mean, 0.0::DOUBLE) AS zone_hour_mean,
         greatest(zone_weekday_hour_mean, 0.0::DOUBLE) AS zone_weekday_hour_mean,
         greatest(recent_week_same_hour, 0.0::DOUBLE) AS recent_week_same_hour
  FROM baselines
)"""

BASELINE_ZONE_HOUR_SQL = f"WITH {BASELINES_CTE} SELECT zone_id, datetime_hour, actual, zone_hour_mean AS prediction FROM baselines"
BASELINE_ZONE_WEEKDAY_HOUR_SQL = (
    f"WITH {BASELINES_CTE} SELECT zone_id, datetime_hour, actual, zone_weekday_hour_mean AS prediction FROM baselines"
)
BASELINE_LAST_WEEK_SQL = (
    f"WITH {BASELINES_CTE} SELECT zone_id, datetime_hour, actual, recent_week_same_hour AS prediction FROM baselines"
)
BASELINE_PREDICTIONS_SQL = f"WITH {BASELINES_CTE} SELECT * FROM clipped"


def _errors(p: str) -> str:
    return (
        f"avg(abs(actual - {p})) AS MAE, sqrt(avg((actual - {p}) * (actual - {p}))) AS RMSE, "
        f"avg(CASE WHEN (abs(actual) + abs({p})) / 2 = 0 THEN 0.0::DOUBLE "
        f"ELSE abs(actual - {p}) / ((abs(actual) + abs({p})) / 2) END) AS SMAPE"
    )


LEADERBOARD_SQL = f"""WITH {BASELINES_CTE}
SELECT 'zone_hour_mean' AS model, {_errors('zone_hour_mean')} FROM clipped
UNION ALL SELECT 'zone_weekday_hour_mean', {_errors('zone_weekday_hour_mean')} FROM clipped
UNION ALL SELECT 'recent_week_same_hour', {_errors('recent_week_same_hour')} FROM clipped"""

SEASONAL_CTE = f"""{PANEL_CTE},
future AS (
  SELECT CAST(a.zone_id AS INTEGER) AS zone_id, a.zone_name, h.datetime_hour,
         CAST(isodow(h.datetime_hour) - 1 AS INTEGER) AS weekday, CAST(hour(h.datetime_hour) AS INTEGER) AS hour
  FROM area_rows a CROSS JOIN (
    SELECT generate_series AS datetime_hour
    FROM generate_series(TIMESTAMP '2019-02-01 00:00:00', TIMESTAMP '2019-02-01 23:00:00', INTERVAL 1 HOUR)
  ) h
),
s_overall AS (SELECT avg(pickup_count) AS m FROM panel),
s_zh AS (SELECT zone_id, hour, avg(pickup_count) AS m FROM panel GROUP BY ALL),
s_zwh AS (SELECT zone_id, weekday, hour, avg(pickup_count) AS m FROM panel GROUP BY ALL),
seasonal AS (
  SELECT f.zone_id, f.zone_name, f.datetime_hour, coalesce(s_zwh.m, s_zh.m, o.m) AS predicted_demand
  FROM future f CROSS JOIN s_overall o
  LEFT JOIN s_zwh ON s_zwh.zone_id = f.zone_id AND s_zwh.weekday = f.weekday AND s_zwh.hour = f.hour
  LEFT JOIN s_zh ON s_zh.zone_id = f.zone_id AND s_zh.hour = f.hour
)"""

SEASONAL_FORECAST_SQL = f"WITH {SEASONAL_CTE} SELECT * FROM seasonal"

VERTICES_CTE = """
shape_rings AS (
  SELECT OBJECTID, LocationID, shape_seq, rings, UNNEST(range(len(rings))) AS ring_index FROM zone_shapes
),
shape_points AS (
  SELECT OBJECTID, LocationID, shape_seq, ring_index, rings[ring_index + 1] AS ring,
         UNNEST(range(len(rings[ring_index + 1]))) AS vertex_index
  FROM shape_rings
),
vertices AS (
  SELECT OBJECTID, LocationID, shape_seq, CAST(ring_index AS INTEGER) AS ring_index,
         CAST(vertex_index AS INTEGER) AS vertex_index,
         ring[vertex_index + 1].x AS x, ring[vertex_index + 1].y AS y
  FROM shape_points
),
shape_means AS (
  SELECT OBJECTID, LocationID, shape_seq, avg(x) AS x, avg(y) AS y FROM vertices
  WHERE LocationID IS NOT NULL GROUP BY ALL
),
centroids AS (
  SELECT LocationID, arg_min(x, shape_seq) AS x, arg_min(y, shape_seq) AS y FROM shape_means GROUP BY LocationID
)"""

ZONE_VERTICES_SQL = f"WITH {VERTICES_CTE} SELECT * FROM vertices"
ZONE_CENTROIDS_SQL = f"WITH {VERTICES_CTE} SELECT * FROM centroids"

OD_CTE = f"""{CLEAN_CTE},{VERTICES_CTE},
od_medians AS (
  SELECT CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
         CAST(count(*) AS BIGINT) AS n_samples,
         median(trip_distance) AS historical_distance, median(duration_min) AS historical_duration
  FROM metered WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL
),
speed AS (
  SELECT coalesce(median(s), 12.0::DOUBLE) AS speed_mph FROM (
    SELECT historical_distance / (historical_duration / 60.0::DOUBLE) AS s FROM od_medians
    WHERE historical_distance > 0 AND historical_duration > 0
  ) WHERE s BETWEEN 3 AND 45
),
universe AS (
  SELECT a.zone_id AS PULocationID, b.zone_id AS DOLocationID FROM area a CROSS JOIN area b
  UNION
  SELECT PULocationID, DOLocationID FROM fhv_clean WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  UNION
  SELECT PULocationID, DOLocationID FROM od_medians
),
with_cd AS (
  SELECT u.PULocationID, u.DOLocationID,
         CASE WHEN p.x IS NULL OR d.x IS NULL THEN NULL
              WHEN u.PULocationID = u.DOLocationID THEN 0.5::DOUBLE
              ELSE greatest(sqrt((p.x - d.x) * (p.x - d.x) + (p.y - d.y) * (p.y - d.y)) / 5280.0::DOUBLE, 0.5::DOUBLE)
         END AS centroid_distance
  FROM universe u
  LEFT JOIN centroids p ON p.LocationID = u.PULocationID
  LEFT JOIN centroids d ON d.LocationID = u.DOLocationID
),
fallback AS (
  SELECT PULocationID, DOLocationID, centroid_distance, fallback_distance,
         CASE WHEN fallback_distance IS NULL THEN NULL
              ELSE greatest(fallback_distance / (SELECT speed_mph FROM speed) * 60.0::DOUBLE, 2.0::DOUBLE) END
           AS fallback_duration
  FROM (
    SELECT *, CASE WHEN centroid_distance IS NULL THEN NULL
                   ELSE greatest(1.3::DOUBLE * centroid_distance, 0.5::DOUBLE) END AS fallback_distance
    FROM with_cd
  )
),
od_ref AS (
  SELECT CAST(u.PULocationID AS INTEGER) AS PULocationID, CAST(u.DOLocationID AS INTEGER) AS DOLocationID,
         CAST(coalesce(m.n_samples, 0) AS BIGINT) AS n_samples,
         CASE WHEN coalesce(m.n_samples, 0) >= 3 AND m.historical_distance > 0 AND m.historical_duration > 0
              THEN m.historical_distance ELSE f.fallback_distance END AS estimated_distance,
         CASE WHEN coalesce(m.n_samples, 0) >= 3 AND m.historical_distance > 0 AND m.historical_duration > 0
              THEN m.historical_duration ELSE f.fallback_duration END AS estimated_duration,
         CASE WHEN coalesce(m.n_samples, 0) >= 3 AND m.historical_distance > 0 AND m.historical_duration > 0
              THEN 'historical_median' ELSE 'centroid_fallback' END AS source,
         m.historical_distance, m.historical_duration, f.centroid_distance
  FROM universe u
  LEFT JOIN od_medians m ON m.PULocationID = u.PULocationID AND m.DOLocationID = u.DOLocationID
  LEFT JOIN fallback f ON f.PULocationID = u.PULocationID AND f.DOLocationID = u.DOLocationID
),
enriched AS (
  SELECT t.dispatching_base_num, t.pickup_datetime, t.dropoff_datetime, t.PULocationID, t.DOLocationID, t.SR_Flag,
         t.duration_min AS observed_duration_min, r.estimated_distance,
         r.estimated_duration AS estimated_od_duration_min, r.source AS distance_source
  FROM fhv_clean t
  LEFT JOIN od_ref r ON r.PULocationID = t.PULocationID AND r.DOLocationID = t.DOLocationID
)"""

OD_MEDIANS_SQL = f"WITH {OD_CTE} SELECT * FROM od_medians"
NETWORK_SPEED_SQL = f"WITH {OD_CTE} SELECT speed_mph FROM speed"
OD_PAIR_UNIVERSE_SQL = f"""WITH {OD_CTE}
SELECT CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID FROM universe"""
OD_FALLBACK_SQL = f"""WITH {OD_CTE}
SELECT CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
       centroid_distance, fallback_distance, fallback_duration FROM fallback"""
OD_REFERENCE_SQL = f"WITH {OD_CTE} SELECT * FROM od_ref"
ENRICHED_FHV_SQL = f"WITH {OD_CTE} SELECT * FROM enriched"

TRAVEL_TIME_MATRIX_SQL = f"""WITH {OD_CTE}
SELECT CAST(a.zone_id AS INTEGER) AS zone_id, CAST(b.zone_id AS INTEGER) AS base_id,
       coalesce(r.estimated_duration, (SELECT median(estimated_duration) FROM od_ref)) AS minutes
FROM area a CROSS JOIN area b
LEFT JOIN od_ref r ON r.PULocationID = a.zone_id AND r.DOLocationID = b.zone_id"""


def _price(m: str, d: str) -> str:
    floor = f"(estimated_cost * (1 + {m}::DOUBLE))"
    p = f"greatest({floor}, taxi_reference_price * (1 - {d}::DOUBLE))"
    p = f"(CASE WHEN SR_Flag = 1 THEN {p} * 0.90::DOUBLE ELSE {p} END)"
    return f"(CASE WHEN estimated_cost IS NULL THEN NULL ELSE greatest({p}, 0.95::DOUBLE * {floor}) END)"


PRICED_CTE = f"""{OD_CTE},
pair_totals AS (
  SELECT PULocationID, DOLocationID, median(total_amount) AS m FROM metered
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL
),
costed AS (
  SELECT e.*,
         greatest(coalesce(pt.m, (SELECT median(total_amount) FROM metered)), 2.5::DOUBLE) AS taxi_reference_price,
         2.75::DOUBLE + 1.15::DOUBLE * e.estimated_distance
           + 0.18::DOUBLE * coalesce(e.observed_duration_min, e.estimated_od_duration_min) AS estimated_cost
  FROM enriched e
  LEFT JOIN pair_totals pt ON pt.PULocationID = e.PULocationID AND pt.DOLocationID = e.DOLocationID
),
priced AS (
  SELECT *, fhv_price - estimated_cost AS estimated_profit,
         (fhv_price - estimated_cost) / estimated_cost AS estimated_profit_rate
  FROM (SELECT *, round_even({_price('0.15', '0.08')} * 100, 0) / 100 AS fhv_price FROM costed)
)"""

PRICE_TRIPS_SQL = f"""WITH {PRICED_CTE}
SELECT dispatching_base_num, pickup_datetime, PULocationID, DOLocationID, SR_Flag, observed_duration_min,
       estimated_distance, estimated_od_duration_min, taxi_reference_price, estimated_cost, fhv_price,
       estimated_profit, estimated_profit_rate
FROM priced"""

PRICING_SUMMARY_SQL = f"""WITH {PRICED_CTE}
SELECT CAST(count(*) AS BIGINT) AS fhv_rows, avg(taxi_reference_price) AS avg_taxi_reference_price,
       avg(fhv_price) AS avg_fhv_price, avg(estimated_cost) AS avg_estimated_cost,
       avg(estimated_profit_rate) AS avg_estimated_profit_rate
FROM priced"""

ZONE_ECONOMICS_CTE = f"""{PRICED_CTE},
econ AS (
  SELECT CAST(PULocationID AS INTEGER) AS zone_id, avg(estimated_profit) AS avg_profit, avg(fhv_price) AS avg_revenue,
         avg(coalesce(observed_duration_min, estimated_od_duration_min)) AS avg_service_time
  FROM priced GROUP BY 1
)"""

ZONE_ECONOMICS_SQL = f"WITH {ZONE_ECONOMICS_CTE} SELECT * FROM econ"

_GRID = [(m, d) for m in ("0.1", "0.15", "0.2") for d in ("0.05", "0.08", "0.12")]

PRICING_SENSITIVITY_SQL = f"WITH {PRICED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT 'minimum_profit_rate={m},discount_rate={d}' AS parameter, "
    f"avg({_price(m, d)}) FILTER (WHERE estimated_cost IS NOT NULL) AS avg_fhv_price, "
    f"avg(({_price(m, d)} - estimated_cost) / estimated_cost) FILTER (WHERE estimated_cost IS NOT NULL) AS avg_profit_rate "
    "FROM priced"
    for m, d in _GRID
)

# The zone-economics chain and the seasonal chain share the cleaning CTEs; the
# seasonal part is appended as extra CTEs after the economics ones.
_SEASONAL_EXTRA = SEASONAL_CTE[len(PANEL_CTE):]
_PANEL_EXTRA = PANEL_CTE[len(COUNTS_CTE):]
_COUNTS_EXTRA = COUNTS_CTE[len(CLEAN_CTE):]

DISPATCH_CTE = f"""{ZONE_ECONOMICS_CTE}{_COUNTS_EXTRA}{_PANEL_EXTRA}{_SEASONAL_EXTRA},
price_means AS (
  SELECT avg(estimated_profit) AS p, avg(fhv_price) AS r,
         avg(coalesce(observed_duration_min, estimated_od_duration_min)) AS s FROM priced
),
dispatch AS (
  SELECT s.zone_id, s.zone_name, s.predicted_demand AS predicted_demand_12pm,
         greatest(coalesce(e.avg_profit, m.p), 0.5::DOUBLE) AS avg_profit,
         greatest(coalesce(e.avg_revenue, m.r), 1.0::DOUBLE) AS avg_revenue,
         greatest(coalesce(e.avg_service_time, m.s), 3.0::DOUBLE) AS avg_service_time
  FROM seasonal s CROSS JOIN price_means m LEFT JOIN econ e ON e.zone_id = s.zone_id
  WHERE s.datetime_hour = TIMESTAMP '2019-02-01 12:00:00'
)"""

DISPATCH_INPUTS_SQL = f"WITH {DISPATCH_CTE} SELECT * FROM dispatch"

TOP_DEMAND_BASES_SQL = f"""WITH {DISPATCH_CTE}
SELECT CAST(row_number() OVER (ORDER BY predicted_demand_12pm DESC, zone_id) AS INTEGER) AS rank,
       zone_id, predicted_demand_12pm
FROM dispatch ORDER BY predicted_demand_12pm DESC, zone_id LIMIT 3"""


def _allocation_cte(sizes: list[int]) -> str:
    """Greedy placement for several fleet sizes, stated over (zone, k-th vehicle) slots."""
    top = max(sizes)
    plans = "\n  UNION ALL\n  ".join(
        f"""SELECT {n} AS vehicle_count, d.zone_id,
         CAST(count(r.rnk) FILTER (WHERE r.rnk <= {n})
              + CASE WHEN d.zone_id = (SELECT min(zone_id) FROM dispatch)
                     THEN {n} - (SELECT count(*) FROM ranked WHERE rnk <= {n}) ELSE 0 END AS BIGINT) AS vehicles,
         coalesce(sum(r.served) FILTER (WHERE r.rnk <= {n}), 0.0::DOUBLE) AS served
  FROM dispatch d LEFT JOIN ranked r ON r.zone_id = d.zone_id GROUP BY d.zone_id"""
        for n in sizes
    )
    return f"""{DISPATCH_CTE},
capped AS (
  SELECT *, 60.0::DOUBLE / greatest(avg_service_time, 3.0::DOUBLE) AS cap FROM dispatch WHERE predicted_demand_12pm > 0
),
slots AS (
  SELECT zone_id, avg_profit, k,
         least(cap, predicted_demand_12pm - (k - 1) * cap) AS served,
         least(cap, predicted_demand_12pm - (k - 1) * cap) * avg_profit AS gain
  FROM (SELECT *, UNNEST(range(1, CAST(least({top}, ceil(predicted_demand_12pm / cap)) AS BIGINT) + 1)) AS k FROM capped)
),
ranked AS (SELECT *, row_number() OVER (ORDER BY gain DESC, zone_id, k) AS rnk FROM slots),
plans AS (
  {plans}
)"""


ALLOCATE_VEHICLES_SQL = f"WITH {_allocation_cte([100])} SELECT zone_id, vehicles, served FROM plans"

ALLOCATION_SUMMARY_SQL = f"""WITH {_allocation_cte([50, 100, 200])}
SELECT CAST(p.vehicle_count AS INTEGER) AS vehicle_count,
       sum(least(p.served, d.predicted_demand_12pm) * d.avg_revenue) AS estimated_incremental_revenue,
       sum(least(p.served, d.predicted_demand_12pm) * d.avg_profit) AS estimated_incremental_profit,
       arg_max(d.zone_id, p.vehicles * 100000 - d.zone_id) AS top_zone_id,
       arg_max(d.zone_name, p.vehicles * 100000 - d.zone_id) AS top_zone_name
FROM plans p JOIN dispatch d USING (zone_id) GROUP BY p.vehicle_count"""

ALLOCATE_FLEET_SQL = f"""WITH {_allocation_cte([50, 100, 200])}
SELECT d.zone_id, d.zone_name, d.predicted_demand_12pm, d.avg_profit, d.avg_service_time,
       max(p.vehicles) FILTER (WHERE p.vehicle_count = 50) AS vehicles_N50,
       max(p.vehicles) FILTER (WHERE p.vehicle_count = 100) AS vehicles_N100,
       max(p.vehicles) FILTER (WHERE p.vehicle_count = 200) AS vehicles_N200
FROM dispatch d JOIN plans p USING (zone_id) GROUP BY ALL"""

BASES_CTE = f"""{DISPATCH_CTE},
weights AS (SELECT zone_id, zone_name, predicted_demand_12pm, avg_profit,
                   predicted_demand_12pm * greatest(avg_profit, 0.1::DOUBLE) AS weight FROM dispatch),
matrix AS (
  SELECT CAST(a.zone_id AS INTEGER) AS zone_id, CAST(b.zone_id AS INTEGER) AS base_id,
         coalesce(r.estimated_duration, (SELECT median(estimated_duration) FROM od_ref)) AS minutes
  FROM area a CROSS JOIN area b
  LEFT JOIN od_ref r ON r.PULocationID = a.zone_id AND r.DOLocationID = b.zone_id
),
triples AS (
  SELECT a.zone_id AS b1, b.zone_id AS b2, c.zone_id AS b3
  FROM weights a JOIN weights b ON a.zone_id < b.zone_id JOIN weights c ON b.zone_id < c.zone_id
),
costs AS (
  SELECT t.b1, t.b2, t.b3, sum(w.weight * least(m1.minutes, m2.minutes, m3.minutes)) AS cost
  FROM triples t CROSS JOIN weights w
  JOIN matrix m1 ON m1.zone_id = w.zone_id AND m1.base_id = t.b1
  JOIN matrix m2 ON m2.zone_id = w.zone_id AND m2.base_id = t.b2
  JOIN matrix m3 ON m3.zone_id = w.zone_id AND m3.base_id = t.b3
  GROUP BY ALL
),
best AS (SELECT * FROM costs ORDER BY cost, b1, b2, b3 LIMIT 1)"""

BEST_BASES_SQL = f"""WITH {BASES_CTE}
SELECT 1 AS rank, b1 AS base_id, cost FROM best
UNION ALL SELECT 2, b2, cost FROM best
UNION ALL SELECT 3, b3, cost FROM best"""

BASE_ASSIGNMENT_SQL = f"""WITH {BASES_CTE},
chosen AS (SELECT b1 AS base_id FROM best UNION ALL SELECT b2 FROM best UNION ALL SELECT b3 FROM best),
nearest AS (
  SELECT m.zone_id, arg_min(m.base_id, m.minutes * 1000000 + m.base_id) AS assigned_base_id, min(m.minutes) AS dispatch_time_min
  FROM matrix m JOIN chosen c ON c.base_id = m.base_id GROUP BY m.zone_id
)
SELECT w.zone_id, w.zone_name, w.predicted_demand_12pm, w.avg_profit, w.weight, n.assigned_base_id,
       (SELECT min(Zone) FROM taxi_zones z WHERE z.LocationID = n.assigned_base_id) AS assigned_base_name,
       n.dispatch_time_min
FROM weights w LEFT JOIN nearest n USING (zone_id)"""

EXPLORE_DEMAND_SQL = f"""WITH {PANEL_CTE},
totals AS (SELECT zone_id, min(zone_name) AS zone_name, sum(pickup_count) AS total FROM panel GROUP BY zone_id),
hourly AS (SELECT hour, avg(pickup_count) AS m FROM panel GROUP BY hour)
SELECT CAST((SELECT sum(total) FROM totals) AS BIGINT) AS total_pickups,
       CAST((SELECT count(*) FROM totals) AS INTEGER) AS n_zones,
       CAST((SELECT hour FROM hourly ORDER BY m DESC, hour LIMIT 1) AS INTEGER) AS peak_hour,
       t.zone_id AS top_zone_id, t.zone_name AS top_zone_name, CAST(t.total AS BIGINT) AS top_zone_pickups
FROM (SELECT * FROM totals ORDER BY total DESC, zone_id LIMIT 1) t"""

ZONE_DEMAND_MAP_SQL = f"""WITH {PANEL_CTE},{VERTICES_CTE},
totals AS (SELECT a.zone_id, CAST(coalesce(sum(p.pickup_count), 0) AS BIGINT) AS total_pickups
           FROM area a LEFT JOIN panel p ON p.zone_id = a.zone_id GROUP BY a.zone_id)
SELECT CAST(t.zone_id AS INTEGER) AS zone_id, t.total_pickups,
       CASE WHEN (SELECT max(total_pickups) FROM totals) > 0
            THEN t.total_pickups / (SELECT max(total_pickups) FROM totals)::DOUBLE ELSE 0.0::DOUBLE END AS scaled,
       c.x, c.y
FROM totals t LEFT JOIN centroids c ON c.LocationID = t.zone_id"""

CHECK_PANEL_SQL = f"""WITH {PANEL_CTE}
SELECT rule, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  SELECT 'required_columns' AS rule, 0 AS v
  UNION ALL SELECT 'no_negative_counts', (SELECT count(*) FROM panel WHERE pickup_count < 0 OR yellow_count < 0 OR green_count < 0)
  UNION ALL SELECT 'first_hour', CASE WHEN (SELECT min(datetime_hour) FROM panel) = TIMESTAMP '2019-01-01 00:00:00' THEN 0 ELSE 1 END
  UNION ALL SELECT 'last_hour', CASE WHEN (SELECT max(datetime_hour) FROM panel) = TIMESTAMP '2019-01-31 23:00:00' THEN 0 ELSE 1 END
  UNION ALL SELECT 'dense', CASE WHEN (SELECT count(*) FROM panel)
                                 = (SELECT count(DISTINCT zone_id) * count(DISTINCT datetime_hour) FROM panel) THEN 0 ELSE 1 END
  UNION ALL SELECT 'unique_key', (SELECT count(*) FROM panel) - (SELECT count(*) FROM (SELECT DISTINCT zone_id, datetime_hour FROM panel))
)"""

CHECK_FORECAST_SQL = f"""WITH {SEASONAL_CTE}
SELECT rule, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  SELECT 'no_negative' AS rule, (SELECT count(*) FROM seasonal WHERE predicted_demand < 0) AS v
  UNION ALL SELECT 'no_null', (SELECT count(*) FROM seasonal WHERE predicted_demand IS NULL)
  UNION ALL SELECT 'hours_24', CASE WHEN (SELECT count(DISTINCT datetime_hour) FROM seasonal) = 24 THEN 0 ELSE 1 END
  UNION ALL SELECT 'zones_x_24', CASE WHEN (SELECT count(*) FROM seasonal) = (SELECT count(DISTINCT zone_id) * 24 FROM seasonal)
                                      THEN 0 ELSE 1 END
)"""

CHECK_OD_SQL = f"""WITH {OD_CTE}
SELECT rule, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  SELECT 'non_empty' AS rule, CASE WHEN (SELECT count(*) FROM enriched) = 0 THEN 1 ELSE 0 END AS v
  UNION ALL SELECT 'distance_positive', (SELECT count(*) FROM enriched WHERE estimated_distance IS NULL OR estimated_distance <= 0)
  UNION ALL SELECT 'duration_present', (SELECT count(*) FROM enriched WHERE estimated_od_duration_min IS NULL)
  UNION ALL SELECT 'row_count_kept', abs((SELECT count(*) FROM enriched) - (SELECT count(*) FROM fhv_clean))
)"""


def _clean_rules(ds: str, metered: bool) -> str:
    rows = [
        f"SELECT '{ds}' AS dataset, 'non_empty' AS rule, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS v FROM clean WHERE dataset = '{ds}'",
        f"SELECT '{ds}', 'duration_positive', count(*) FILTER (WHERE duration_min IS NULL OR duration_min <= 0) FROM clean WHERE dataset = '{ds}'",
        f"SELECT '{ds}', 'duration_max_180', count(*) FILTER (WHERE duration_min > 180) FROM clean WHERE dataset = '{ds}'",
        f"SELECT '{ds}', 'pickup_from_start', count(*) FILTER (WHERE pickup_datetime < TIMESTAMP '2019-01-01 00:00:00') FROM clean WHERE dataset = '{ds}'",
        f"SELECT '{ds}', 'pickup_before_end', count(*) FILTER (WHERE pickup_datetime >= TIMESTAMP '2019-02-01 00:00:00') FROM clean WHERE dataset = '{ds}'",
    ]
    if metered:
        for rule, c in (("distance_positive", "trip_distance"), ("total_positive", "total_amount"), ("fare_positive", "fare_amount")):
            rows.append(f"SELECT '{ds}', '{rule}', count(*) FILTER (WHERE {c} IS NULL OR {c} <= 0) FROM clean WHERE dataset = '{ds}'")
    return "\n  UNION ALL ".join(rows)


CHECK_CLEAN_TRIPS_SQL = f"""WITH {CLEAN_CTE}
SELECT dataset, rule, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  {_clean_rules('yellow', True)}
  UNION ALL {_clean_rules('green', True)}
  UNION ALL {_clean_rules('fhv', False)}
)"""

BLEND_CTE = f"""{BASELINES_CTE},
weights AS (SELECT range / 10.0::DOUBLE AS w FROM range(0, 11)),
scored AS (
  SELECT w.w, avg(abs(c.actual - (w.w * c.zone_hour_mean + (1.0::DOUBLE - w.w) * c.zone_weekday_hour_mean))) AS mae
  FROM clipped c CROSS JOIN weights w GROUP BY w.w
),
chosen AS (SELECT w AS weight, mae FROM scored ORDER BY mae, (w <> 1.0), w LIMIT 1),
blended AS (
  SELECT c.zone_id, c.datetime_hour, c.actual, c.zone_hour_mean AS model,
         ch.weight * c.zone_hour_mean + (1.0::DOUBLE - ch.weight) * c.zone_weekday_hour_mean AS p
  FROM clipped c CROSS JOIN chosen ch
)"""

BLEND_SEARCH_SQL = f"WITH {BLEND_CTE} SELECT weight, mae FROM chosen"

BLEND_METRICS_SQL = f"""WITH {BLEND_CTE},
board AS (
  SELECT avg(abs(actual - zone_hour_mean)) AS m FROM clipped
  UNION ALL SELECT avg(abs(actual - zone_weekday_hour_mean)) FROM clipped
  UNION ALL SELECT avg(abs(actual - recent_week_same_hour)) FROM clipped
)
SELECT *, MAE <= best_baseline_MAE AS beats_best_baseline FROM (
  SELECT {_errors('p')}, (SELECT min(m) FROM board) AS best_baseline_MAE,
         avg(abs(actual - model)) AS model_only_MAE,
         (SELECT weight FROM chosen) AS model_weight, 1.0::DOUBLE - (SELECT weight FROM chosen) AS baseline_weight
  FROM blended
)"""

ACTUAL_VS_PREDICTED_SQL = f"""WITH {BLEND_CTE}
SELECT datetime_hour, CAST(sum(actual) AS BIGINT) AS actual, sum(p) AS predicted FROM blended GROUP BY datetime_hour"""

_SENSITIVITY_SIZES = [25, 50, 75, 100, 150, 200, 250]

FLEET_SENSITIVITY_SQL = f"""WITH {_allocation_cte(_SENSITIVITY_SIZES)}
SELECT 'N=' || CAST(p.vehicle_count AS VARCHAR) AS parameter,
       sum(least(p.served, d.predicted_demand_12pm) * d.avg_revenue) AS estimated_incremental_revenue,
       sum(least(p.served, d.predicted_demand_12pm) * d.avg_profit) AS estimated_incremental_profit
FROM plans p JOIN dispatch d USING (zone_id) GROUP BY p.vehicle_count"""

RUN_SENSITIVITY_SQL = f"""WITH {_allocation_cte(_SENSITIVITY_SIZES)}
""" + "\nUNION ALL\n".join(
    f"SELECT 'pricing_parameters' AS analysis_type, 'minimum_profit_rate={m},discount_rate={d}' AS parameter, "
    f"avg({_price(m, d)}) FILTER (WHERE estimated_cost IS NOT NULL) AS avg_fhv_price, "
    f"avg(({_price(m, d)} - estimated_cost) / estimated_cost) FILTER (WHERE estimated_cost IS NOT NULL) AS avg_profit_rate, "
    "CAST(NULL AS DOUBLE) AS estimated_incremental_revenue, CAST(NULL AS DOUBLE) AS estimated_incremental_profit "
    "FROM priced"
    for m, d in _GRID
) + """
UNION ALL
SELECT 'vehicle_count', 'N=' || CAST(p.vehicle_count AS VARCHAR), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       sum(least(p.served, d.predicted_demand_12pm) * d.avg_revenue),
       sum(least(p.served, d.predicted_demand_12pm) * d.avg_profit)
FROM plans p JOIN dispatch d USING (zone_id) GROUP BY p.vehicle_count"""

CHECK_ALLOCATION_SQL = f"""WITH {_allocation_cte([50, 100, 200])}
SELECT plan, rule, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  SELECT 'vehicles_N' || CAST(vehicle_count AS VARCHAR) AS plan, 'non_negative' AS rule,
         count(*) FILTER (WHERE vehicles IS NULL OR vehicles < 0) AS v FROM plans GROUP BY vehicle_count
  UNION ALL
  SELECT 'vehicles_N' || CAST(vehicle_count AS VARCHAR), 'sums_to_N', abs(coalesce(sum(vehicles), 0) - vehicle_count)
  FROM plans GROUP BY vehicle_count
)"""

CHECK_PRICING_SQL = f"""WITH {PRICED_CTE}
SELECT rule, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  SELECT 'not_null:taxi_reference_price' AS rule, (SELECT count(*) FROM priced WHERE taxi_reference_price IS NULL) AS v
  UNION ALL SELECT 'not_null:estimated_cost', (SELECT count(*) FROM priced WHERE estimated_cost IS NULL)
  UNION ALL SELECT 'not_null:fhv_price', (SELECT count(*) FROM priced WHERE fhv_price IS NULL)
  UNION ALL SELECT 'not_null:estimated_profit', (SELECT count(*) FROM priced WHERE estimated_profit IS NULL)
  UNION ALL SELECT 'price_positive', (SELECT count(*) FROM priced WHERE fhv_price <= 0)
  UNION ALL SELECT 'row_count_kept', abs((SELECT count(*) FROM priced) - (SELECT count(*) FROM enriched))
)"""

_AREA_ORIGIN = "coalesce(PULocationID IN (SELECT zone_id FROM area), FALSE)"
_PERIOD = "pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2019-02-01 00:00:00'"

QUARANTINE_TRIPS_SQL = f"""WITH {AREA_ZONES_CTE},{STANDARDIZED_CTE},
std AS (SELECT * FROM std_yellow UNION ALL SELECT * FROM std_green UNION ALL SELECT * FROM std_fhv),
judged AS (
  SELECT *, concat_ws(';',
    CASE WHEN {_PERIOD} THEN NULL ELSE 'pickup_time' END,
    CASE WHEN duration_min > 0 THEN NULL ELSE 'duration_not_positive' END,
    CASE WHEN duration_min > 180 THEN 'duration_over_180' END,
    CASE WHEN {_AREA_ORIGIN} THEN NULL ELSE 'origin' END,
    CASE WHEN dataset = 'fhv' OR trip_distance > 0 THEN NULL ELSE 'distance' END,
    CASE WHEN dataset = 'fhv' OR (fare_amount > 0 AND fare_amount <= 500) THEN NULL ELSE 'fare' END,
    CASE WHEN dataset = 'fhv' OR (total_amount > 0 AND total_amount <= 1000) THEN NULL ELSE 'total' END) AS reasons
  FROM std)
SELECT * FROM judged WHERE reasons <> ''"""

ZONE_VEHICLE_FLOW_SQL = f"""WITH {AREA_ZONES_CTE},{STANDARDIZED_CTE},
driven AS (
  SELECT * FROM std_yellow WHERE {_METERED_RULES} UNION ALL SELECT * FROM std_green WHERE {_METERED_RULES} UNION ALL SELECT * FROM std_fhv),
kept AS (SELECT * FROM driven WHERE {_PERIOD} AND duration_min > 0 AND duration_min <= 180),
spine AS (SELECT zone_id, unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2019-01-31 23:00:00', INTERVAL 1 HOUR)) AS datetime_hour FROM area),
gone AS (SELECT PULocationID AS zone_id, date_trunc('hour', pickup_datetime) AS datetime_hour, count(*) AS n FROM kept GROUP BY ALL),
come AS (SELECT DOLocationID AS zone_id, date_trunc('hour', dropoff_datetime) AS datetime_hour, count(*) AS n FROM kept GROUP BY ALL)
SELECT zone_id, datetime_hour, coalesce(gone.n, 0) AS departures, coalesce(come.n, 0) AS arrivals, arrivals - departures AS net_flow
FROM spine LEFT JOIN gone USING (zone_id, datetime_hour) LEFT JOIN come USING (zone_id, datetime_hour)"""

LOAD_TRIP_DAY_SQL = f"""WITH {CLEAN_CTE},
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2019-01-31', INTERVAL 1 DAY)) AS DATE) AS day),
counts AS (
  SELECT CAST(pickup_datetime AS DATE) AS day, count(*) FILTER (WHERE dataset = 'yellow') AS y,
         count(*) FILTER (WHERE dataset = 'green') AS g, count(*) FILTER (WHERE dataset = 'fhv') AS f FROM clean GROUP BY ALL)
SELECT strftime(day, '%Y-%m-%d') AS date, coalesce(y, 0) AS yellow_count, coalesce(g, 0) AS green_count, coalesce(f, 0) AS fhv_count,
       24 * (SELECT count(*) FROM area) AS panel_rows, coalesce(y + g, 0) AS pickup_count
FROM days LEFT JOIN counts USING (day)"""

_BASE = "upper(trim(dispatching_base_num, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"

SIZE_BASE_FLEETS_SQL = f"""WITH {CLEAN_CTE},
trips AS (SELECT {_BASE} AS base, pickup_datetime AS p, least(dropoff_datetime, TIMESTAMP '2019-02-01') AS d FROM fhv_clean),
parts AS (
  SELECT base, CAST(p AS DATE) AS day, p AS a, least(d, date_trunc('day', p) + INTERVAL 1 DAY) AS b FROM trips
  UNION ALL
  SELECT base, CAST(d AS DATE), date_trunc('day', d), d FROM trips WHERE d > date_trunc('day', p) + INTERVAL 1 DAY),
moments AS (
  SELECT base, day, moment, sum(sum(change)) OVER (PARTITION BY base, day ORDER BY moment) AS under_way
  FROM (SELECT base, day, a AS moment, 1 AS change FROM parts UNION ALL SELECT base, day, b, -1 FROM parts) GROUP BY base, day, moment),
peaks AS (SELECT base, day, max(under_way) AS n FROM moments GROUP BY ALL),
hours AS (SELECT base, day, sum(date_diff('microsecond', a, b)) / 3600000000.0::DOUBLE AS h FROM parts GROUP BY ALL)
SELECT base, strftime(day, '%Y-%m-%d') AS date, CAST(n AS BIGINT) AS peak_vehicles, min(moment) AS peak_time, any_value(h) AS vehicle_hours
FROM moments JOIN peaks USING (base, day) JOIN hours USING (base, day) WHERE under_way = n GROUP BY base, day, n"""

DISPATCH_BASE_REPORT_SQL = f"""WITH {PRICED_CTE},
named AS (SELECT {_BASE} AS base, *, coalesce(observed_duration_min, estimated_od_duration_min) AS minutes FROM priced),
zones AS (
  SELECT base, PULocationID, row_number() OVER (PARTITION BY base ORDER BY count(*) DESC, PULocationID) AS place FROM named GROUP BY base, PULocationID)
SELECT base, count(*) AS trips, count(*) / (SELECT count(*) FROM named)::DOUBLE AS trip_share, count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips,
       sum(fhv_price) AS revenue, sum(estimated_profit) AS profit, avg(minutes) AS avg_service_time, any_value(zones.PULocationID) AS top_zone_id
FROM named JOIN zones USING (base) WHERE place = 1 GROUP BY base"""

# Statements for the jobs of ``operations``.
OPERATIONS_SQL = {
    "quarantine_trips": QUARANTINE_TRIPS_SQL,
    "zone_vehicle_flow": ZONE_VEHICLE_FLOW_SQL,
    "load_trip_day": LOAD_TRIP_DAY_SQL,
    "size_base_fleets": SIZE_BASE_FLEETS_SQL,
    "dispatch_base_report": DISPATCH_BASE_REPORT_SQL,
}

REFERENCE_SQL = {
    "service_area_zones": SERVICE_AREA_ZONES_SQL,
    "standardize_trips": STANDARDIZED_TRIPS_SQL,
    "union_metered_trips": UNION_METERED_TRIPS_SQL,
    "clean_trip_feeds": CLEAN_TRIP_FEEDS_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "hourly_pickup_counts": HOURLY_PICKUP_COUNTS_SQL,
    "build_demand_panel": DEMAND_PANEL_SQL,
    "panel_summary": PANEL_SUMMARY_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "day_type_profile": DAY_TYPE_PROFILE_SQL,
    "top_zones": TOP_ZONES_SQL,
    "time_split": TIME_SPLIT_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "baseline_zone_hour": BASELINE_ZONE_HOUR_SQL,
    "baseline_zone_weekday_hour": BASELINE_ZONE_WEEKDAY_HOUR_SQL,
    "baseline_last_week": BASELINE_LAST_WEEK_SQL,
    "baseline_predictions": BASELINE_PREDICTIONS_SQL,
    "evaluate_demand_baselines": LEADERBOARD_SQL,
    "seasonal_forecast": SEASONAL_FORECAST_SQL,
    "zone_vertices": ZONE_VERTICES_SQL,
    "zone_centroids": ZONE_CENTROIDS_SQL,
    "od_medians": OD_MEDIANS_SQL,
    "network_speed": NETWORK_SPEED_SQL,
    "od_pair_universe": OD_PAIR_UNIVERSE_SQL,
    "od_fallback_estimates": OD_FALLBACK_SQL,
    "build_od_reference": OD_REFERENCE_SQL,
    "enrich_fhv_trips": ENRICHED_FHV_SQL,
    "travel_time_matrix": TRAVEL_TIME_MATRIX_SQL,
    "price_trips": PRICE_TRIPS_SQL,
    "pricing_summary": PRICING_SUMMARY_SQL,
    "zone_economics": ZONE_ECONOMICS_SQL,
    "pricing_sensitivity": PRICING_SENSITIVITY_SQL,
    "dispatch_inputs": DISPATCH_INPUTS_SQL,
    "top_demand_bases": TOP_DEMAND_BASES_SQL,
    "allocate_vehicles": ALLOCATE_VEHICLES_SQL,
    "allocation_summary": ALLOCATION_SUMMARY_SQL,
    "allocate_fleet": ALLOCATE_FLEET_SQL,
    "best_bases": BEST_BASES_SQL,
    "base_assignment": BASE_ASSIGNMENT_SQL,
    "explore_demand": EXPLORE_DEMAND_SQL,
    "zone_demand_map": ZONE_DEMAND_MAP_SQL,
    "check_panel": CHECK_PANEL_SQL,
    "check_forecast": CHECK_FORECAST_SQL,
    "check_od": CHECK_OD_SQL,
    "check_clean_trips": CHECK_CLEAN_TRIPS_SQL,
    "blend_search": BLEND_SEARCH_SQL,
    "blend_metrics": BLEND_METRICS_SQL,
    "actual_vs_predicted": ACTUAL_VS_PREDICTED_SQL,
    "fleet_sensitivity": FLEET_SENSITIVITY_SQL,
    "run_sensitivity": RUN_SENSITIVITY_SQL,
    "check_allocation": CHECK_ALLOCATION_SQL,
    "check_pricing": CHECK_PRICING_SQL,
}
