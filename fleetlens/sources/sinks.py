"""Writing result tables as datasets and reporting what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one table as its own dataset, replacing an earlier one at ``path``."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def publish(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write every table under ``out_dir/<name>`` and return ``(table, n_rows)`` as read back."""
    manifest = None
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_dataset(df, path, fmt)
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        written = reader.format(fmt).load(path).agg(F.count(F.lit(1)).alias("n_rows"))
        row = written.select(F.lit(name).alias("table"), "n_rows")
        manifest = row if manifest is None else manifest.unionByName(row)
    return manifest
