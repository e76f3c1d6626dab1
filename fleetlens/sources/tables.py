"""Read the raw input tables of one dataset folder with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (a Parquet file, folder or glob) with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str, null_markers: tuple[str, ...] = ("",)) -> DataFrame:
    """Read a raw table exported as CSV with a header, using its declared schema.

    A byte-order mark at the start is accepted.  Values listed in
    ``null_markers`` become NULL; other text such as ``N/A`` stays text.
    """
    schema = RAW_TABLES[name]
    raw = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    text = spark.read.schema(raw).option("header", True).csv(path)
    return text.select(
        *[F.when(~F.col(f.name).isin(*null_markers), F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )


class TripInputs:
    """The raw tables of one dataset folder, read lazily and at most once each.

    Reading is lazy in Spark anyway; holding one DataFrame per table lets a
    job reuse the same scan node, so Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def yellow(self) -> DataFrame:
        return self.table("yellow_trips")

    @cached_property
    def green(self) -> DataFrame:
        return self.table("green_trips")

    @cached_property
    def fhv(self) -> DataFrame:
        return self.table("fhv_trips")

    @cached_property
    def zones(self) -> DataFrame:
        return self.table("taxi_zones")

    @cached_property
    def shapes(self) -> DataFrame:
        return self.table("zone_shapes")

    @cached_property
    def weather_payloads(self) -> DataFrame:
        return self.table("weather_payloads")

    def feed(self, dataset: str) -> DataFrame:
        return {"yellow": self.yellow, "green": self.green, "fhv": self.fhv}[dataset]
