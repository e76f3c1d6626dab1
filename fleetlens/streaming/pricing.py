"""Pricing of FHV trips as they arrive, against tables that were stored beforehand.

The stream is cleaned, given its zone pair's distance, duration and taxi fare, and
priced by the expressions of the batch jobs, so a trip's price depends on nothing
but the trip and the stored tables.  The file sink commits each batch once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import od, pricing
from fleetlens.operators.cleaning import clean_feed, standardize_feed
from fleetlens.settings import DEFAULT, Settings
from fleetlens.streaming.trips import feed_stream


@dataclass
class PriceTables:
    """What a trip is priced by: estimates and median fares of zone pairs, the median fare of all trips, and the area."""

    estimates: DataFrame
    pair_fares: DataFrame
    overall_fare: float | None
    area_zones: DataFrame


def priced_stream(trips: DataFrame, tables: PriceTables, settings: Settings = DEFAULT) -> DataFrame:
    """Raw FHV trips, streamed or not, cleaned and priced."""
    clean = clean_feed(standardize_feed(trips, "fhv"), "fhv", tables.area_zones, settings)
    enriched = od.enrich_fhv_trips(clean.drop("dataset"), tables.estimates)
    fares = pricing.median_fare_reference(enriched, tables.pair_fares, tables.overall_fare, settings)
    return pricing.price_trips(fares, settings=settings)


def start_pricing(
    spark: SparkSession,
    source: str,
    tables: PriceTables,
    columns: list[str],
    output_dir: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the ``columns`` of every priced trip in ``source`` to the table in ``output_dir``.

    A stopped stream takes up where it was, also within a batch: files of a batch that
    wasn't committed are no part of the table and are written again.
    """
    priced = priced_stream(feed_stream(spark, source, "fhv", max_files_per_trigger), tables, settings).select(*columns)
    writer = priced.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output_dir)
