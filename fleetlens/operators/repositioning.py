"""Empty runs that take vehicles from zones where they pile up to zones that run short."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEAST_GAIN = 1e-9  # minutes; smaller differences are rounding errors


def daily_balances(flow: DataFrame) -> DataFrame:
    """``(date, zone_id, balance)`` from hourly ``net_flow``: vehicles gained over each date."""
    day = F.date_format("datetime_hour", "yyyy-MM-dd").alias("date")
    return flow.groupBy(day, "zone_id").agg(F.sum("net_flow").alias("balance"))


def cheapest_moves(surplus: np.ndarray, shortage: np.ndarray, minutes: np.ndarray) -> np.ndarray:
    """Vehicles to move from each giver (row) to each taker (column): as many as possible, in the fewest minutes.

    Each step takes the shortest way from a giver with vehicles left to a taker that
    still lacks some.  A way may take back moves that earlier steps made, so the sum is
    the lowest for the number moved so far.
    """
    left, lacking, moved = surplus.copy(), shortage.copy(), np.zeros(minutes.shape, np.int64)
    while left.any() and lacking.any():
        to_giver, to_taker = np.where(left > 0, 0.0, np.inf), np.full(len(lacking), np.inf)
        freed_by, served_by = np.full(len(left), -1), np.full(len(lacking), -1)
        while True:
            ways = to_giver[:, None] + minutes
            closer = np.flatnonzero(ways.min(axis=0) < to_taker - _LEAST_GAIN)
            to_taker[closer], served_by[closer] = ways.min(axis=0)[closer], ways.argmin(axis=0)[closer]
            undone = np.where(moved > 0, to_taker - minutes, np.inf)
            freed = np.flatnonzero(undone.min(axis=1) < to_giver - _LEAST_GAIN)
            if not len(freed):
                break
            to_giver[freed], freed_by[freed] = undone.min(axis=1)[freed], undone.argmin(axis=1)[freed]

        taker = last = int(np.where(lacking > 0, to_taker, np.inf).argmin())
        giver, added, removed = int(served_by[taker]), [], []
        added.append((giver, taker))
        while freed_by[giver] >= 0:
            taker = int(freed_by[giver])
            removed.append((giver, taker))
            giver = int(served_by[taker])
            added.append((giver, taker))
        n = min(left[giver], lacking[last], *(moved[move] for move in removed))
        for move in added:
            moved[move] += n
        for move in removed:
            moved[move] -= n
        left[giver] -= n
        lacking[last] -= n
    return moved


def _plan(pairs: pd.DataFrame) -> pd.DataFrame:
    """One date's moves from its pairs of a giving and a taking zone."""
    minutes = pairs.pivot(index="from_zone", columns="to_zone", values="minutes")
    surplus = pairs.groupby("from_zone")["surplus"].first().to_numpy()
    shortage = pairs.groupby("to_zone")["shortage"].first().to_numpy()
    moved = cheapest_moves(surplus, shortage, minutes.to_numpy())
    giver, taker = np.nonzero(moved)
    return pd.DataFrame(
        {
            "date": pairs["date"].iloc[0],
            "from_zone": minutes.index.to_numpy()[giver],
            "to_zone": minutes.columns.to_numpy()[taker],
            "vehicles": moved[giver, taker],
            "minutes": minutes.to_numpy()[giver, taker],
        }
    )


def repositioning_plan(balances: DataFrame, travel_matrix: DataFrame) -> DataFrame:
    """Each date's empty runs ``(date, from_zone, to_zone, vehicles, minutes)`` with the lowest sum of minutes.

    No zone gives more than its balance or gets more than it lacks, and as many
    vehicles move as that allows.  Dates are planned side by side; a date has at most
    one row for each pair of zones, however many trips it had.
    """
    gives = balances.where("balance > 0").select("date", F.col("zone_id").alias("from_zone"), F.col("balance").alias("surplus"))
    takes = balances.where("balance < 0").select("date", F.col("zone_id").alias("to_zone"), (-F.col("balance")).alias("shortage"))
    minutes = travel_matrix.select(F.col("zone_id").alias("from_zone"), F.col("base_id").alias("to_zone"), "minutes")
    pairs = gives.join(takes, "date").join(minutes, ["from_zone", "to_zone"])
    return pairs.groupBy("date").applyInPandas(_plan, "date string, from_zone int, to_zone int, vehicles long, minutes double")
