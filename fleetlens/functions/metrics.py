"""Forecast and regression error measures as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.columns import col


def mae(actual, predicted) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(col(actual) - col(predicted)))


def rmse(actual, predicted) -> Column:
    """Root mean squared error."""
    diff = col(actual) - col(predicted)
    return F.sqrt(F.avg(diff * diff))


def smape(actual, predicted) -> Column:
    """Symmetric mean absolute percentage error, 0 to 2.

    A row where actual and prediction are both 0 counts as 0 and stays in the mean.
    """
    a, p = col(actual), col(predicted)
    den = (F.abs(a) + F.abs(p)) / F.lit(2.0)
    return F.avg(F.when(den == 0, F.lit(0.0)).otherwise(F.abs(a - p) / den))
