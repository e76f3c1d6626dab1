"""Spark session defaults for the trip analytics jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app: str = "fleetlens",
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with adaptive execution on and a fixed UTC session time zone.

    Timestamps in the data are naive wall-clock times; a UTC session keeps any
    zoned conversion from shifting them.  Shuffle partitions default to
    Spark's setting unless given; AQE coalesces small partitions and splits
    skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
