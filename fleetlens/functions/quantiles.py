"""Exact medians that stay balanced when one group holds a large share of rows.

``median(x)`` keeps a map of distinct values per group and merges every map
task's partial map in the task that owns the group, so a hot group funnels all
partial maps through one task.  Here rows are first counted per (group,
measure, value): that shuffle is keyed by the value too, so a hot group is
spread over many tasks, and repeated values collapse map-side.  The exact
median is then a frequency-weighted ``percentile`` over at most one row per
distinct value, with the same interpolation as ``median``; all measures of a
group are finished in that one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_medians(df: DataFrame, keys: list[str], measures: dict[str, str], count_name: str | None = None) -> DataFrame:
    """Exact medians of several measures per group, plus the group's row count.

    ``measures`` maps an output name to an input column.  NULL values are left
    out of a measure's median, as ``median`` does; the row count counts every
    row of the group.
    """
    names = list(measures)
    long = df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("m"), F.col(c).cast("double").alias("v")) for i, c in enumerate(measures.values())])
        ).alias("mv"),
    ).select(*keys, F.col("mv.m").alias("m"), F.col("mv.v").alias("v"))
    counted = long.groupBy(*keys, "m", "v").agg(F.count(F.lit(1)).alias("n"))
    # One aggregation per group reads all measures' value counts: a measure's
    # median sees only its own rows, the rest are NULL and skipped.
    aggs = [
        F.percentile(F.when(F.col("m") == i, F.col("v")), 0.5, F.col("n")).alias(name) for i, name in enumerate(names)
    ]
    if count_name:
        aggs.insert(0, F.sum(F.when(F.col("m") == 0, F.col("n"))).alias(count_name))
    return counted.groupBy(*keys).agg(*aggs)


def global_median(df: DataFrame, column: str) -> DataFrame:
    """One row with the exact median of ``column`` over all rows, spread by value first."""
    counted = df.groupBy(F.col(column).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(F.percentile(F.col("v"), 0.5, F.col("n")).alias("median"))
