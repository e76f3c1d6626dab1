"""Helpers to compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = ("yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "zone_shapes", "weather_payloads")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(spark_df: pd.DataFrame, sql_df: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between two results: columns, row count, then sorted row values."""
    problems = []
    if list(spark_df.columns) != list(sql_df.columns):
        problems.append(f"columns {list(spark_df.columns)} != {list(sql_df.columns)}")
        return problems
    if len(spark_df) != len(sql_df):
        problems.append(f"rows {len(spark_df)} != {len(sql_df)}")
        return problems
    for a, b in zip(_rows(spark_df), _rows(sql_df)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems
