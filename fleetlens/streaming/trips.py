"""Streaming trip cleaning and running zone-hour pickup counts.

Each feed folder is read as a file stream with its declared schema.  Rows go
through the same standardisation and cleaning expressions as the batch jobs;
the service-area filter is a stream-static left-semi join against the zone
lookup.  Progress lives in a checkpoint folder, so a stopped job resumes where
it left off: the file sink commits each batch once, and the counts are kept in
the state store.  No watermark is set: late rows must still be counted, and
the counting state is bounded by zones x hours of the period, not by trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.columns import hour_floor
from fleetlens.operators.cleaning import (
    FEEDS,
    clean_feed,
    service_area_zones,
    standardize_feed,
    to_clean_trip_columns,
)
from fleetlens.functions.joins import broadcast_if_bounded
from fleetlens.settings import DEFAULT, Settings
from fleetlens.sources.schemas import FEED_TABLES, RAW_TABLES


def feed_stream(spark: SparkSession, path: str, dataset: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one trip feed with its declared schema."""
    reader = spark.readStream.schema(RAW_TABLES[FEED_TABLES[dataset]])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def cleaned_stream(stream: DataFrame, dataset: str, zones: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One feed's stream cleaned and projected onto the combined cleaned-trip columns."""
    area = broadcast_if_bounded(service_area_zones(zones, settings.area))
    return to_clean_trip_columns(clean_feed(standardize_feed(stream, dataset), dataset, area, settings), dataset)


def start_clean_trip_streams(
    spark: SparkSession,
    feed_paths: dict[str, str],
    zones: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start one append stream per feed into ``output_dir/<feed>``.

    The Parquet file sink records committed batches in its own log, so a
    restarted stream neither loses nor repeats rows.  With ``available_now``
    the streams process what has arrived and stop.
    """
    queries = []
    for dataset, path in feed_paths.items():
        cleaned = cleaned_stream(feed_stream(spark, path, dataset, max_files_per_trigger), dataset, zones, settings)
        writer = (
            cleaned.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint_dir}/{dataset}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start(f"{output_dir}/{dataset}"))
    return queries


def read_cleaned_output(spark: SparkSession, output_dir: str, datasets=FEEDS) -> DataFrame:
    """The committed rows of the cleaned-trip streams."""
    out = None
    for dataset in datasets:
        part = spark.read.parquet(f"{output_dir}/{dataset}")
        out = part if out is None else out.unionByName(part)
    return out


def zone_hour_counts(streams: dict[str, DataFrame]) -> DataFrame:
    """Running clean pickups per origin zone and hour, one count per feed.

    ``streams`` maps a feed name to its cleaned stream.
    """
    union = None
    for dataset in FEEDS:
        if dataset in streams:
            part = streams[dataset]
            union = part if union is None else union.unionByName(part)
    counts = [F.count_if(F.col("dataset") == ds).alias(f"{ds}_count") for ds in FEEDS]
    return union.groupBy(
        F.col("PULocationID").alias("zone_id"), hour_floor("pickup_datetime").alias("datetime_hour")
    ).agg(*counts)


def start_zone_hour_counts(
    spark: SparkSession,
    feed_paths: dict[str, str],
    zones: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the zone-hour counts as a Parquet table rewritten after each batch.

    The aggregation state survives restarts in the checkpoint; each batch
    writes the complete, bounded table, so replaying a batch after a failure
    rewrites the same content.
    """
    streams = {
        ds: cleaned_stream(feed_stream(spark, path, ds, max_files_per_trigger), ds, zones, settings)
        for ds, path in feed_paths.items()
    }

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = (
        zone_hour_counts(streams)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
