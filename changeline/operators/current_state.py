"""A current-state table: one row per live key, merged from change events.

The newest change of a key, by ``lsn``, decides its row, so events can be
merged in any order, in any batches and more than once.  To make that true
the state also keeps a row for each deleted key, and one without an id for the
last truncate, which has to outlive the rows that it removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeline.functions.frames import micros_to_timestamp

ROW_COLUMNS = ["id", "name", "email", "phone", "created_at", "updated_at"]
STATE_COLUMNS = [*ROW_COLUMNS, "last_lsn", "last_change"]


def state_of(rows: DataFrame) -> DataFrame:
    """The state that holds an export's distinct rows, older than any event."""
    return rows.select(*ROW_COLUMNS).distinct().select(
        "*", F.lit(None).cast("bigint").alias("last_lsn"), F.lit(None).cast("timestamp").alias("last_change"),
        F.lit(False).alias("deleted"), F.lit(False).alias("truncate"),
    )


def merge_changes(state: DataFrame, events: DataFrame) -> DataFrame:
    """The state after ``events``.  Both are read twice."""
    truncate = F.col("op") == "t"
    after = F.col("e.after")
    last = (
        events.where(truncate | (F.col("op").isin("c", "r", "u", "d") & F.col("id").isNotNull()))
        .groupBy(F.when(~truncate, F.col("id")).alias("id"), truncate.alias("truncate"))
        .agg(F.max_by(F.struct("lsn", "op", "t", "after"), "lsn").alias("e"))
        .select(
            "id", *[after[c].alias(c) for c in ("name", "email", "phone")],
            *[micros_to_timestamp(after[c]).alias(c) for c in ("created_at", "updated_at")],
            F.col("e.lsn").alias("last_lsn"), F.col("e.t").alias("last_change"),
            (F.col("e.op") == "d").alias("deleted"), "truncate",
        )
    )
    newest_first = Window.partitionBy("id", "truncate").orderBy(F.col("last_lsn").desc_nulls_last())
    newest = (
        state.unionByName(last).withColumn("_place", F.rank().over(newest_first))
        .where("_place = 1").drop("_place").distinct()  # an event merged again equals its row
    )
    truncates = state.where("truncate").select("last_lsn").union(events.where(truncate).select("lsn"))
    cut = truncates.agg(F.max("last_lsn")).first()[0]
    return newest if cut is None else newest.where(F.col("truncate") | (F.col("last_lsn") > cut))


def live_rows(state: DataFrame) -> DataFrame:
    return state.where("not deleted and not truncate").select(*STATE_COLUMNS)
