"""Profiles of raw input tables: size, columns, null rates and time bounds."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import round_half_even

_TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def _missing(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _as_time(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, _TIME_TYPES):
        return c.cast("timestamp_ntz")
    if isinstance(field.dataType, T.StringType):
        return c.try_cast("timestamp_ntz")
    return None


def audit_table(df: DataFrame, dataset: str) -> DataFrame:
    """One profile row of a table, computed in a single aggregate over one scan.

    ``missing_rate_summary`` maps every column to its null fraction (NaN counts
    as missing), rounded to 6 decimals, keys sorted.  The time bounds span all
    columns whose name contains "date" or "time"; they are empty strings when
    there is no such column or value.
    """
    fields = df.schema.fields
    names = [f.name for f in fields]
    rates = {f.name: round_half_even(F.avg(_missing(f).cast("double")), 6) for f in fields}
    rate_map = F.create_map(*[x for name in sorted(rates) for x in (F.lit(name), rates[name])])
    time_cols = [t for f in fields if ("date" in f.name.lower() or "time" in f.name.lower()) for t in [_as_time(f)] if t is not None]
    if time_cols:
        lo = F.least(*[F.min(t) for t in time_cols]) if len(time_cols) > 1 else F.min(time_cols[0])
        hi = F.greatest(*[F.max(t) for t in time_cols]) if len(time_cols) > 1 else F.max(time_cols[0])
        fmt = "yyyy-MM-dd HH:mm:ss"
        dt_min = F.coalesce(F.date_format(lo, fmt), F.lit(""))
        dt_max = F.coalesce(F.date_format(hi, fmt), F.lit(""))
    else:
        dt_min = dt_max = F.lit("")
    return df.agg(
        F.lit(dataset).alias("dataset"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(names)).cast("int").alias("n_cols"),
        F.lit(json.dumps(names)).alias("columns"),
        F.to_json(rate_map).alias("missing_rate_summary"),
        dt_min.alias("datetime_min"),
        dt_max.alias("datetime_max"),
    )


def data_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, one row each, keyed by dataset name."""
    out = None
    for dataset, df in tables.items():
        row = audit_table(df, dataset)
        out = row if out is None else out.unionByName(row)
    return out
