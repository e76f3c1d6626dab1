"""How many of the past trips a fleet would have served from given bases."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import heapreplace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RUN = ["date", "scenario"]
_ORDER = ["pickup_datetime", "dropoff_datetime", "PULocationID"]
_BRIEF = 0.005  # minutes; a vehicle on a shorter trip may be back in the same second
_SERVED = "date string, scenario string, vehicle_count int, served long, minutes double"


def base_choices(travel_matrix: DataFrame, layouts: DataFrame) -> DataFrame:
    """``(scenario, PULocationID, choices)``: each zone's bases, nearest first, ties to the lower id.

    A choice holds the minutes and the base's place among the layout's ids.
    """
    place = (F.row_number().over(Window.partitionBy("scenario").orderBy("base_id")) - 1).alias("place")
    ways = travel_matrix.join(F.broadcast(layouts.select("scenario", "base_id", place)), "base_id")
    return ways.groupBy("scenario", F.col("zone_id").alias("PULocationID")).agg(F.sort_array(F.collect_list(F.struct("minutes", "place"))).alias("choices"))


def answerable_calls(trips: DataFrame, most: int) -> DataFrame:
    """The trips that ``most`` vehicles could serve, with their ``turn`` among those that call at the same moment.

    At one moment each vehicle takes one trip, so later turns are lost whatever
    happened before.  This leaves at most ``most`` trips a moment for the replay,
    however many were called.  Trips so brief that their vehicle may be back at once
    take nobody's turn.
    """
    calls = trips.select(F.date_format("pickup_datetime", "yyyy-MM-dd").alias("date"), *_ORDER, "duration_min")
    turn = F.row_number().over(Window.partitionBy("pickup_datetime").orderBy("dropoff_datetime", "PULocationID"))
    lasting = calls.where(F.col("duration_min") >= _BRIEF).withColumn("turn", turn).where(F.col("turn") <= most)
    return lasting.unionByName(calls.where(F.col("duration_min") < _BRIEF).withColumn("turn", F.lit(0)))


def _served(batches: Iterator[pa.RecordBatch], fleets: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """Goes through the calls of one date and layout after the other, in order, and keeps only when each vehicle is back.

    While no vehicle is in, all calls are lost and skipped at once, so the work grows
    with the trips served, not with the calls.
    """
    run, found = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        at = np.asarray(batch["at"])
        new = np.logical_or(*(np.asarray(pc.not_equal(batch[c][1:], batch[c][:-1])) for c in _RUN))
        bounds = [0, *(np.flatnonzero(new) + 1).tolist(), len(at)]
        for start, end in zip(bounds, bounds[1:]):
            if (own := tuple(batch[c][start].as_py() for c in _RUN)) != run:
                run, n_bases = own, len(batch["places"][start])
                spread = [[vehicles // n_bases + (place < vehicles % n_bases) for place in range(n_bases)] for vehicles in fleets]
                backs = [[[0] * n for n in each] for each in spread]
                totals = [[*run, vehicles, 0, 0.0] for vehicles in fleets]
                found += totals
            for back, total in zip(backs, totals):
                i = start
                while i < end:
                    i += int(np.searchsorted(at[i:end], min((base[0] for base in back if base), default=np.inf)))
                    if i == end:
                        break
                    for minutes, place, away in zip(*(batch[c][i].as_py() for c in ("minutes", "places", "away"))):
                        if back[place] and back[place][0] <= at[i]:
                            heapreplace(back[place], int(at[i]) + away)
                            total[3] += 1
                            total[4] += minutes
                            break
                    i += 1
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["date", "scenario", "vehicle_count", "served", "minutes"]).cast(
            pa.schema([("date", pa.string()), ("scenario", pa.string()), ("vehicle_count", pa.int32()), ("served", pa.int64()), ("minutes", pa.float64())])
        )


def replay_dispatch(trips: DataFrame, travel_matrix: DataFrame, layouts: DataFrame, fleets: tuple[int, ...]) -> DataFrame:
    """Trips called and served per date, base layout and fleet size, and the mean minutes to those served.

    ``layouts`` holds ``(scenario, base_id)``.  Vehicles are split evenly over a layout's
    bases, spare ones to the lowest ids, and start each date there.  A trip takes a
    vehicle from the nearest base that has one in; it is away for twice the way and the
    trip, in whole seconds.  Without a vehicle the trip is lost.
    """
    choices = base_choices(travel_matrix, layouts)
    calls = answerable_calls(trips, max(fleets)).join(F.broadcast(choices), "PULocationID")
    dealt = calls.repartition(*_RUN).sortWithinPartitions(*_RUN, *_ORDER)
    midnight = F.to_date("pickup_datetime").cast("timestamp_ntz")
    away = F.transform("choices", lambda c: F.round(120 * (c["minutes"] + F.col("duration_min"))).cast("long") * 1_000_000)
    rows = dealt.select(*_RUN, F.timestamp_diff("MICROSECOND", midnight, F.col("pickup_datetime")).alias("at"), "choices.minutes", F.col("choices.place").alias("places"), away.alias("away"))
    served = rows.mapInArrow(partial(_served, fleets=fleets), _SERVED)

    called = trips.groupBy(F.date_format("pickup_datetime", "yyyy-MM-dd").alias("date")).agg(F.count("*").alias("trips"))
    return called.join(served, "date").select(*_RUN, "vehicle_count", "trips", "served", F.try_divide("minutes", "served").alias("avg_dispatch_min"))
