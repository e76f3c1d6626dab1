"""Where jobs that write (streams, published tables) keep their files.

Jobs write under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``), never under a machine-local temporary
folder.  Work tables take a fresh sub-folder each run; results that a later run
replaces or resumes have one folder for each job and input.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/fleetlens/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of ``job``'s results for one input folder, the same in every run."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/fleetlens/{job}/{source}"


def stream_folder(spark: SparkSession, job: str, data_dir: str, sources: list[str]) -> str:
    """The folder in which a stream over ``sources`` goes on, or a new one.

    A stream reads each file once.  So it can go on only while all files that it has
    seen are still there unchanged; otherwise its results are out of date, and the
    next run starts from nothing in a folder of its own.
    """
    known_path = f"{job_folder(spark, job, data_dir)}/known_files"
    files = spark.read.format("binaryFile").load(sources).select("path", "length", "modificationTime")
    now = {tuple(row) for row in files.collect()}
    try:
        known = spark.read.parquet(known_path)
        run = known.agg(F.max("run")).first()[0]
        seen = {tuple(row) for row in known.where(F.col("run") == run).drop("run").collect()}
    except AnalysisException:
        run, seen = 0, set()
    if not seen <= now:
        run, seen = run + 1, set()
    if now - seen:
        added = spark.createDataFrame(list(now - seen), files.schema)
        added.withColumn("run", F.lit(run)).write.mode("append").parquet(known_path)
    return f"{job_folder(spark, job, data_dir)}/run-{run}"
