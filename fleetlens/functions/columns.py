"""Scalar column expressions: missing values, time parts, rounding and floors."""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c) -> Column:
    """NaN becomes NULL, so a NaN can never pass a range filter."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, keeping column order."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not doubles:
        return df
    return df.withColumns({name: nan_as_null(name) for name in doubles})


def hour_floor(c) -> Column:
    """Timestamp floored to the hour, staying a naive timestamp_ntz.

    Built from the date parts, so no session time zone or daylight-saving gap
    can move the value.
    """
    c = col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def minutes_between(start, end) -> Column:
    """Fractional minutes from start to end; negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(60_000_000.0)


def ts_literal(value: datetime) -> Column:
    """A timestamp_ntz literal built from text, so no time zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals with halves to even on the scaled value.

    ``rint(x * 10^d) / 10^d`` is what NumPy and pandas compute; Spark's
    ``round``/``bround`` work on the exact decimal value and differ on ties
    such as 1.015.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def at_least(c, floor: float) -> Column:
    """``max(c, floor)`` that keeps NULL as NULL (``greatest`` would invent the floor)."""
    c = col(c)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(float(floor))))


def time_parts(ts) -> dict[str, Column]:
    """Date string, hour, weekday (Monday = 0) and weekend flag of a timestamp."""
    ts = col(ts)
    weekday = F.weekday(ts)
    return {
        "date": F.date_format(ts, "yyyy-MM-dd"),
        "hour": F.hour(ts),
        "weekday": weekday,
        "is_weekend": F.when(weekday >= 5, 1).otherwise(0),
    }


def calendar_features(ts, holidays) -> dict[str, Column]:
    """Holiday, peak, night, cyclical hour, month and day features of an hour."""
    ts = col(ts)
    hour = F.hour(ts)
    angle = F.lit(2.0 * math.pi) * hour / F.lit(24.0)
    holiday_dates = [date_literal(d) for d in holidays]
    return {
        "is_holiday": F.when(F.to_date(ts).isin(*holiday_dates), 1).otherwise(0)
        if holiday_dates
        else F.lit(0),
        "is_morning_peak": F.when(hour.between(7, 9), 1).otherwise(0),
        "is_evening_peak": F.when(hour.between(16, 18), 1).otherwise(0),
        "is_night": F.when((hour >= 22) | (hour <= 5), 1).otherwise(0),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
    }


def hours_between(start: datetime, last: datetime) -> Column:
    """Array of every hour from start to last, both included."""
    return F.sequence(ts_literal(start), ts_literal(last), F.expr("INTERVAL 1 HOUR"))
