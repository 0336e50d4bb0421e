"""Replacing a folder's contents without deleting anything.

Each write goes to a new run folder inside the target, and a small head
marker names it; readers follow the newest marker.  Earlier runs stay on
disk until an operator removes them, so a job never deletes a path it was
given.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEAD = "_head"


def read_if_written(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet data in a folder, or None if nothing was written there yet.

    Any other failure to read is raised.
    """
    reader = spark.read.option("recursiveFileLookup", "true").schema(schema) if schema else spark.read
    try:
        return reader.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def new_run(folder: str) -> str:
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{folder.rstrip('/')}/run-{stamp}"


def publish(spark: SparkSession, folder: str, run: str) -> None:
    """Make ``run`` the folder's current contents."""
    name = run.rstrip("/").rsplit("/", 1)[-1]
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.parquet(
        f"{folder.rstrip('/')}/{HEAD}/{name}"
    )


def current_run(spark: SparkSession, folder: str) -> str | None:
    heads = read_if_written(spark, f"{folder.rstrip('/')}/{HEAD}", "run string")
    if heads is None:
        return None
    row = heads.agg(F.max("run").alias("r")).first()
    return None if row is None else row["r"]


def write_replacing(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the folder's new contents and return the run folder."""
    run = new_run(folder)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(run)
    publish(df.sparkSession, folder, run)
    return run


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    run = current_run(spark, folder)
    if run is None:
        raise FileNotFoundError(f"nothing published in {folder}")
    return spark.read.parquet(run)
