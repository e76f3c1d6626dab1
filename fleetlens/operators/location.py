"""Base location: exact weighted p-median search and comparison layouts.

Each candidate base carries one array of ``weight * minutes`` over all zones,
in zone order.  Weights are never negative, so the cost of a set of bases is
the sum of the element-wise minimum of its arrays.

Most sets are ruled out before they are built.  Prices on being served, one for each
zone, give every candidate a reduced cost, and a set costs at least the sum of the
prices and of its candidates' reduced costs.  A good set, found by swaps, costs a
known amount, and only sets whose bound doesn't exceed it are listed, by Spark, and
costed in full.  So the search is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.joins import broadcast_if_bounded
from fleetlens.settings import DEFAULT, Settings


def zone_weights(inputs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``weight = noon demand * max(avg_profit, min_weight_profit)`` per zone."""
    return inputs.withColumn(
        "weight", F.col("predicted_demand_12pm") * F.greatest(F.col("avg_profit"), F.lit(settings.min_weight_profit))
    )


def candidate_cost_vectors(matrix: DataFrame, weights: DataFrame) -> DataFrame:
    """Per candidate base: its 0-based index and the array of ``weight * minutes`` by zone."""
    weighted = matrix.join(weights.select("zone_id", "weight"), "zone_id").select(
        "base_id", "zone_id", (F.col("weight") * F.col("minutes")).alias("c")
    )
    vectors = weighted.groupBy("base_id").agg(F.array_sort(F.collect_list(F.struct("zone_id", "c"))).alias("v"))
    return vectors.select(
        (F.row_number().over(Window.orderBy("base_id")) - 1).alias("idx"),
        "base_id",
        F.transform("v", lambda s: s["c"]).alias("v"),
    )


def good_set(costs: np.ndarray, p: int) -> tuple[list[int], float]:
    """Rows of ``costs`` with a low sum of column minima: one by one, then swapped while that helps."""
    chosen: list[int] = []
    for _ in range(p):
        held = costs[chosen].min(axis=0) if chosen else np.full(costs.shape[1], np.inf)
        totals = np.minimum(costs, held).sum(axis=1)
        totals[chosen] = np.inf
        chosen.append(int(totals.argmin()))
    best = costs[chosen].min(axis=0).sum()
    while True:
        swaps = []
        for i in range(p):
            rest = chosen[:i] + chosen[i + 1 :]
            held = costs[rest].min(axis=0) if rest else np.full(costs.shape[1], np.inf)
            totals = np.minimum(costs, held).sum(axis=1)
            totals[rest] = np.inf
            swaps.append((totals.min(), i, int(totals.argmin())))
        total, i, new = min(swaps)
        if total >= best:
            return chosen, float(best)
        chosen[i], best = new, total


def reduced_costs(costs: np.ndarray, p: int, known: float, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Zone prices' sum and each candidate's reduced cost, from the prices with the highest bound found.

    Any prices give a valid bound; each round raises the price of zones that the ``p``
    cheapest candidates leave out and lowers that of zones which several would serve.
    """
    prices, best, pace = costs.min(axis=0), (-np.inf, None, None), 1.0
    since = 0
    for _ in range(rounds):
        served = costs < prices
        reduced = np.where(served, costs - prices, 0.0).sum(axis=1)
        cheapest = np.argpartition(reduced, p - 1)[:p]
        bound, since = prices.sum() + reduced[cheapest].sum(), since + 1
        if bound > best[0]:
            best, since = (bound, reduced, prices.sum()), 0
        direction = 1.0 - served[cheapest].sum(axis=0)
        if known - bound <= 1e-12 * abs(known) or not direction.any():
            break
        if since == 20:
            pace, since = pace / 2, 0
        prices = prices + pace * (known - bound) / (direction @ direction) * direction
    return best[1], float(best[2])


def best_bases(matrix: DataFrame, weights: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The set of ``n_bases`` candidates with the lowest weighted travel cost.

    Ties go to the lexicographically smallest sorted id tuple.  Returns one
    row per chosen base: ``rank, base_id, cost`` with ids ascending; no row when
    there are fewer candidates.  The cost arrays of all candidates, zones squared
    numbers, are read by Spark's driver for the bounds.
    """
    p, spark = settings.n_bases, matrix.sparkSession
    vectors = candidate_cost_vectors(matrix, weights)
    rows = vectors.orderBy("idx").collect()
    costs = np.array([r["v"] for r in rows], float)
    if len(rows) < p or not costs.any():
        # Without weights every set is as good as the first.
        rows, costs = rows[:p] if len(rows) >= p else [], costs[:p]
    if not rows:
        return spark.createDataFrame([], "rank int, base_id int, cost double")
    _, known = good_set(costs, p)
    reduced, prices = reduced_costs(costs, p, known)
    # Room for reduced costs in a set that is as good as the known one; the margin covers the sums' rounding.
    room = known - prices + 1e-9 * (abs(known) + np.abs(reduced).sum())
    least = np.concatenate(([0.0], np.cumsum(np.sort(reduced))))
    kept = [(r["base_id"], float(c), r["v"]) for r, c in zip(rows, reduced) if c + least[p - 1] <= room]
    kept = [(i, *row) for i, row in enumerate(kept)]
    table = F.broadcast(spark.createDataFrame(kept, "idx int, base_id int, reduced double, v array<double>"))

    sets = table.select(F.col("idx").alias("last"), F.array("base_id").alias("bases"), F.col("reduced").alias("total"), F.col("v").alias("best"))
    for step in range(1, p):
        stop = F.lit(len(kept) - p + step)
        nxt = F.when(F.col("last") < stop, F.sequence(F.col("last") + 1, stop))
        grown = sets.withColumn("idx", F.explode(nxt)).join(table.withColumnRenamed("base_id", "next_base"), "idx")
        grown = grown.where(F.col("total") + F.col("reduced") + float(least[p - step - 1]) <= room)
        sets = grown.select(
            F.col("idx").alias("last"),
            F.concat("bases", F.array("next_base")).alias("bases"),
            (F.col("total") + F.col("reduced")).alias("total"),
            F.zip_with("best", "v", lambda a, b: F.least(a, b)).alias("best"),
        )
        if step == 1:
            sets = sets.repartition("last")
    costed = sets.select("bases", F.aggregate("best", F.lit(0.0), lambda acc, x: acc + x).alias("cost"))
    winner = costed.orderBy("cost", "bases").limit(1)
    return winner.select(F.posexplode("bases").alias("pos", "base_id"), "cost").select(
        (F.col("pos") + 1).cast("int").alias("rank"), "base_id", "cost"
    )


def top_demand_bases(inputs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The zones with the highest noon demand, ties to the lower id; rank 1 highest."""
    order = [F.desc("predicted_demand_12pm"), F.asc("zone_id")]
    top = inputs.select("zone_id", "predicted_demand_12pm").orderBy(*order).limit(settings.n_bases)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "zone_id", "predicted_demand_12pm"
    )


def random_bases(inputs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct zones drawn without replacement by a seeded hash order; rank by id."""
    drawn = (
        inputs.select("zone_id")
        .distinct()
        .orderBy(F.xxhash64(F.lit(settings.seed), F.col("zone_id")), "zone_id")
        .limit(settings.n_bases)
    )
    return drawn.select(F.row_number().over(Window.orderBy("zone_id")).cast("int").alias("rank"), "zone_id")


def nearest_base(matrix: DataFrame, bases: DataFrame, key: list[str] | None = None) -> DataFrame:
    """For each zone (and scenario ``key``), the base with the fewest minutes, ties to the lower id.

    ``bases`` holds ``base_id`` plus ``key`` columns; it is small and broadcast.
    """
    key = key or []
    joined = matrix.join(broadcast_if_bounded(bases.select(*key, "base_id")), "base_id")
    return joined.groupBy(*key, "zone_id").agg(
        F.min(F.struct("minutes", "base_id")).alias("m")
    ).select(*key, "zone_id", F.col("m.base_id").alias("assigned_base_id"), F.col("m.minutes").alias("dispatch_time_min"))


def base_assignment(weights: DataFrame, matrix: DataFrame, bases: DataFrame, names: DataFrame) -> DataFrame:
    """Each zone with its nearest chosen base, the base's name and the travel minutes."""
    nearest = nearest_base(matrix, bases)
    base_names = names.select(F.col("zone_id").alias("assigned_base_id"), F.col("zone_name").alias("assigned_base_name"))
    return (
        weights.select("zone_id", "zone_name", "predicted_demand_12pm", "avg_profit", "weight")
        .join(nearest, "zone_id", "left")
        .join(broadcast_if_bounded(base_names), "assigned_base_id", "left")
        .select(
            "zone_id",
            "zone_name",
            "predicted_demand_12pm",
            "avg_profit",
            "weight",
            "assigned_base_id",
            "assigned_base_name",
            "dispatch_time_min",
        )
    )


def scenario_costs(weights: DataFrame, matrix: DataFrame, scenario_bases: DataFrame) -> DataFrame:
    """Weighted dispatch cost per scenario: sum of weight x minutes to the nearest base."""
    nearest = nearest_base(matrix, scenario_bases, ["scenario"])
    return nearest.join(weights.select("zone_id", "weight"), "zone_id").groupBy("scenario").agg(
        F.sum(F.col("weight") * F.col("dispatch_time_min")).alias("weighted_dispatch_time_cost")
    )


def base_scenarios(
    weights: DataFrame, matrix: DataFrame, scenario_bases: DataFrame, names: DataFrame, reference: str = "top_demand_3"
) -> DataFrame:
    """One row per scenario: its bases in selection order, cost and gain over ``reference``.

    ``scenario_bases`` holds ``scenario, pos, base_id``.  The improvement is a
    fraction: ``(reference cost - cost) / reference cost``.
    """
    costs = scenario_costs(weights, matrix, scenario_bases)
    named = scenario_bases.join(broadcast_if_bounded(names.withColumnRenamed("zone_id", "base_id")), "base_id", "left")
    listed = named.groupBy("scenario").agg(
        F.array_sort(F.collect_list(F.struct("pos", "base_id", "zone_name"))).alias("b")
    ).select(
        "scenario",
        F.array_join(F.transform("b", lambda s: s["base_id"].cast("string")), ";").alias("base_zone_ids"),
        F.array_join(F.transform("b", lambda s: F.coalesce(s["zone_name"], F.lit(""))), ";").alias("base_zone_names"),
    )
    ref_cost = costs.where(F.col("scenario") == reference).agg(F.first("weighted_dispatch_time_cost")).scalar()
    return listed.join(costs, "scenario", "left").select(
        "scenario",
        "base_zone_ids",
        "base_zone_names",
        "weighted_dispatch_time_cost",
        F.try_divide(ref_cost - F.col("weighted_dispatch_time_cost"), ref_cost).alias("improvement_vs_top_demand_pct"),
    )


def selected_bases(scenarios: DataFrame, note: str, scenario: str = "optimal_p_median") -> DataFrame:
    """The chosen scenario's bases, one row each, id paired with name by position."""
    row = scenarios.where(F.col("scenario") == scenario)
    zipped = F.arrays_zip(
        F.split("base_zone_ids", ";").alias("id"), F.split("base_zone_names", ";").alias("name")
    )
    return row.select(F.posexplode(zipped).alias("pos", "b")).select(
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("b.id").cast("int").alias("base_zone_id"),
        F.coalesce(F.col("b.name"), F.lit("")).alias("base_zone_name"),
        F.lit(note).alias("feasibility_note"),
    )
