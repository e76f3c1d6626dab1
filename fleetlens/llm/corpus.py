"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.workspace import run_folder

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SPACE = " \t\n\x0b\x0c\r"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_package = tempfile.TemporaryDirectory(prefix="fleetlens-")


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, also where it isn't installed on them.

    Spark's driver serves the sources to the executors as one zip file, added once
    per Spark context.
    """
    context, root = spark.sparkContext, Path(__file__).parents[1]
    name = f"{root.name}-{context.applicationId}.zip"
    if name in context._python_includes:
        return
    with zipfile.ZipFile(Path(_package.name, name), "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    context.addPyFile(str(Path(_package.name, name)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared root and read back.

    Cuts the lineage: a lost executor costs later stages a file read, not the
    work that made the rows.  The write's shuffle files are dropped as soon as it is
    done, so steps in a row don't add up on the executors' disks, and Python workers
    get few long texts at a time.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    before = {key: spark.conf.get(key, None) for key in _WRITE_SETTINGS}
    try:
        for key, value in _WRITE_SETTINGS.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def attached(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``values``, which holds one row for each ``key``.

    Keys with over 1/10,000 of the rows each, so 10,000 keys at most, are broadcast;
    their rows stay where they are and never meet in one task.  Both tables are read
    twice and should be stored.
    """
    share = F.col("count") * 10_000 > rows.select(F.count("*")).scalar()
    heavy = stored(values.join(rows.groupBy(key).count().where(share).select(key), key), "heavy-keys")
    others = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(values, key)
    return rows.join(F.broadcast(heavy), key).unionByName(others)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def blocks(texts: Sequence[bytes], limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``limit`` bytes together (one text may be longer)."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SpanHashes:
    """Hashes of any stretches of a byte string, given a 64-bit code for each byte.

    Byte i counts with the factor ``_ODD ** i``; a stretch's sum is shifted back to
    its start, so equal stretches have equal hashes wherever they stand.
    """

    def __init__(self, codes: np.ndarray):
        powers = np.cumprod(np.full(len(codes), _ODD))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers)))
        self.shifts = np.cumprod(np.full(len(codes) + 1, _ODD_INVERSE))

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shifts[starts])
