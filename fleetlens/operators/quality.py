"""Data-quality rules as Spark aggregations.

Each check computes all its violation counts in one aggregate over the table
it checks, then unfolds them into ``(rule, violations, passed)`` rows.  A
rule passes when its violation count is 0.  Range rules state how they treat
NULL: "must be positive" counts NULL as a violation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import ts_literal
from fleetlens.operators.cleaning import FEEDS, METERED
from fleetlens.operators.panel import PANEL_COLUMNS
from fleetlens.settings import DEFAULT, Settings


def _rows(source: DataFrame, rules: list[tuple], key_names: list[str]) -> DataFrame:
    """Evaluate ``(key..., rule, aggregate)`` triples in one aggregate and unfold them."""
    structs = [
        F.struct(
            *[F.lit(k).alias(n) for k, n in zip(r[:-2], key_names)],
            F.lit(r[-2]).alias("rule"),
            r[-1].cast("bigint").alias("violations"),
        )
        for r in rules
    ]
    return (
        source.agg(F.array(*structs).alias("r"))
        .select(F.inline("r"))
        .withColumn("passed", F.col("violations") == 0)
    )


def _flag(cond: Column) -> Column:
    """1 when the condition holds, else 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _null_or_not_positive(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) <= 0)


def check_clean_trips(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per feed: non-empty, durations in (0, max], pickups in the period, metered amounts positive."""
    rules = []
    for ds in FEEDS:
        mine = F.col("dataset") == ds
        rules += [
            (ds, "non_empty", _flag(F.count_if(mine) == 0)),
            (ds, "duration_positive", F.count_if(mine & _null_or_not_positive("duration_min"))),
            (ds, "duration_max_180", F.count_if(mine & (F.col("duration_min") > settings.max_duration_min))),
            (ds, "pickup_from_start", F.count_if(mine & (F.col("pickup_datetime") < ts_literal(settings.period_start)))),
            (ds, "pickup_before_end", F.count_if(mine & (F.col("pickup_datetime") >= ts_literal(settings.period_end)))),
        ]
        if ds in METERED:
            rules += [
                (ds, "distance_positive", F.count_if(mine & _null_or_not_positive("trip_distance"))),
                (ds, "total_positive", F.count_if(mine & _null_or_not_positive("total_amount"))),
                (ds, "fare_positive", F.count_if(mine & _null_or_not_positive("fare_amount"))),
            ]
    return _rows(clean, rules, ["dataset"])


def check_panel(panel: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Columns, non-negative counts, exact span, density and key uniqueness of the panel."""
    missing = len([c for c in PANEL_COLUMNS if c not in panel.columns])
    last_hour = settings.period_end - timedelta(hours=1)
    negative = (F.col("pickup_count") < 0) | (F.col("yellow_count") < 0) | (F.col("green_count") < 0)
    rows = F.count(F.lit(1))
    rules = [
        ("required_columns", F.lit(missing)),
        ("no_negative_counts", F.count_if(negative)),
        ("first_hour", _flag(F.coalesce(F.min("datetime_hour") != ts_literal(settings.period_start), F.lit(True)))),
        ("last_hour", _flag(F.coalesce(F.max("datetime_hour") != ts_literal(last_hour), F.lit(True)))),
        ("dense", _flag(rows != F.count_distinct("zone_id") * F.count_distinct("datetime_hour"))),
        ("unique_key", rows - F.count_distinct("zone_id", "datetime_hour")),
    ]
    return _rows(panel, rules, [])


FEATURE_CHECK_COLUMNS = [
    "temperature",
    "precipitation",
    "snow_indicator",
    "wind_speed",
    "visibility",
    "is_weekend",
    "is_holiday",
    "is_morning_peak",
    "is_evening_peak",
    "is_night",
    "hour_sin",
    "hour_cos",
    "weekday",
    "month",
    "day",
]


def _not_null_rules(df: DataFrame, columns: list[str]) -> list[tuple]:
    present = set(df.columns)
    return [
        (f"not_null:{c}", F.count_if(F.col(c).isNull()) if c in present else F.lit(-1)) for c in columns
    ]


def check_features(features: DataFrame) -> DataFrame:
    """Weather and calendar columns exist and hold no nulls (-1 when absent)."""
    return _rows(features, _not_null_rules(features, FEATURE_CHECK_COLUMNS), [])


def check_forecast(forecast: DataFrame) -> DataFrame:
    """No negative or missing demand, 24 distinct hours, zones x 24 rows."""
    d = F.col("predicted_demand")
    rules = [
        ("no_negative", F.count_if(d < 0)),
        ("no_null", F.count_if(d.isNull())),
        ("hours_24", _flag(F.count_distinct("datetime_hour") != 24)),
        ("zones_x_24", _flag(F.count(F.lit(1)) != F.count_distinct("zone_id") * 24)),
    ]
    return _rows(forecast, rules, [])


def check_od(enriched: DataFrame, clean_fhv: DataFrame) -> DataFrame:
    """Every enriched trip has a positive distance and a duration; row count kept."""
    expected = clean_fhv.agg(F.count(F.lit(1))).scalar()
    rules = [
        ("non_empty", _flag(F.count(F.lit(1)) == 0)),
        ("distance_positive", F.count_if(_null_or_not_positive("estimated_distance"))),
        ("duration_present", F.count_if(F.col("estimated_od_duration_min").isNull())),
        ("row_count_kept", F.abs(F.count(F.lit(1)) - expected)),
    ]
    return _rows(enriched, rules, [])


def check_pricing(priced: DataFrame, enriched: DataFrame) -> DataFrame:
    """Money columns present and filled, prices positive, row count kept."""
    expected = enriched.agg(F.count(F.lit(1))).scalar()
    rules = _not_null_rules(priced, ["taxi_reference_price", "estimated_cost", "fhv_price", "estimated_profit"])
    price_bad = F.count_if(F.col("fhv_price") <= 0) if "fhv_price" in priced.columns else F.lit(-1)
    rules += [("price_positive", price_bad), ("row_count_kept", F.abs(F.count(F.lit(1)) - expected))]
    return _rows(priced, rules, [])


def check_allocation(table: DataFrame, fleet_sizes) -> DataFrame:
    """Each plan column holds non-negative whole vehicles summing to its fleet size."""
    rules = []
    for n in fleet_sizes:
        c = f"vehicles_N{n}"
        rules += [
            (c, "non_negative", F.count_if(F.col(c).isNull() | (F.col(c) < 0))),
            (c, "sums_to_N", F.abs(F.coalesce(F.sum(c), F.lit(0)) - F.lit(n))),
        ]
    return _rows(table, rules, ["plan"])


def check_bases(scenarios: DataFrame, assignment: DataFrame, n_bases: int = DEFAULT.n_bases) -> DataFrame:
    """One optimal scenario listing ``n_bases`` bases, all used by the assignment."""
    optimal = F.col("scenario") == "optimal_p_median"
    listed = F.coalesce(F.max(F.when(optimal, F.size(F.split("base_zone_ids", ";")))), F.lit(0))
    used = assignment.agg(F.count_distinct("assigned_base_id")).scalar()
    rules = [
        ("one_optimal", F.abs(F.lit(1) - F.count_if(optimal))),
        ("three_bases", F.abs(F.lit(n_bases) - listed)),
        ("assignment_uses_three", F.abs(F.lit(n_bases) - used)),
    ]
    return _rows(scenarios, rules, [])


def check_published(tables: dict[str, DataFrame]) -> DataFrame:
    """Each table is non-empty and has no row whose columns are all null."""
    out = None
    for name, df in tables.items():
        all_null = F.lit(True)
        for c in df.columns:
            all_null = all_null & F.col(f"`{c}`").isNull()
        rules = [
            (name, "non_empty", _flag(F.count(F.lit(1)) == 0)),
            (name, "no_all_null_row", F.count_if(all_null)),
        ]
        part = _rows(df, rules, ["table"])
        out = part if out is None else out.unionByName(part)
    return out


AUDIT_COLUMNS = ["dataset", "n_rows", "n_cols", "columns", "missing_rate_summary", "datetime_min", "datetime_max"]
AUDIT_INPUTS = ["yellow", "green", "fhv", "taxi_zone_lookup", "taxi_zones_shp"]
TRIP_INPUTS = ["yellow", "green", "fhv"]


def check_audit(audit: DataFrame) -> DataFrame:
    """Audit columns exist; every input is listed and non-empty; trip feeds have time bounds.

    A missing or empty time bound fails.
    """
    missing = len([c for c in AUDIT_COLUMNS if c not in audit.columns])
    rules = [
        ("required_columns", F.lit(missing)),
        ("all_inputs_listed", F.lit(len(AUDIT_INPUTS)) - F.count_distinct(F.when(F.col("dataset").isin(*AUDIT_INPUTS), F.col("dataset")))),
    ]
    for ds in AUDIT_INPUTS:
        mine = F.col("dataset") == ds
        rules.append((f"non_empty:{ds}", F.count_if(mine & (F.col("n_rows") > 0)) == 0))
    for ds in TRIP_INPUTS:
        mine = F.col("dataset") == ds
        bounded = mine & (F.coalesce(F.col("datetime_min"), F.lit("")) != "") & (F.coalesce(F.col("datetime_max"), F.lit("")) != "")
        rules.append((f"time_bounds:{ds}", F.count_if(bounded) == 0))
    return _rows(audit, [(r, c.cast("bigint")) for r, c in rules], [])


def check_baselines(board: DataFrame, predictions: DataFrame) -> DataFrame:
    """At least three models; MAE, RMSE and SMAPE present for each; predictions non-empty."""
    n_predictions = predictions.agg(F.count(F.lit(1))).scalar()
    rules = [
        ("three_models", F.greatest(F.lit(3) - F.count_distinct("model"), F.lit(0))),
        ("metrics_present", F.count_if(F.col("MAE").isNull() | F.col("RMSE").isNull() | F.col("SMAPE").isNull())),
        ("predictions_non_empty", _flag(n_predictions == 0)),
    ]
    return _rows(board, rules, [])


def quality_report(checks: dict[str, DataFrame]) -> DataFrame:
    """All rule rows of several checks in one table: ``check, subject, rule, violations, passed``.

    ``subject`` is the dataset, plan or table a rule applies to, when it has one.
    """
    out = None
    for name, df in checks.items():
        subject = next((c for c in ("dataset", "plan", "table") if c in df.columns), None)
        part = df.select(
            F.lit(name).alias("check"),
            (F.col(subject) if subject else F.lit(None).cast("string")).alias("subject"),
            "rule",
            "violations",
            "passed",
        )
        out = part if out is None else out.unionByName(part)
    return out
