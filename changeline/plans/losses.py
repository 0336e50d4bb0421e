"""Find where the change log lost a change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeline.operators.history import DEFAULT_SPLIT_ROWS, assign_epoch, assign_split, truncate_marks
from changeline.plans.common import events, prepare
from changeline.sources import tables

COMPARED = ("name", "email", "created_at", "updated_at")
BEFORE_ALL = -(2**63)


def _image(row: Column) -> Column:
    """The compared columns of a row image; null where there is no row."""
    return F.when(row.isNotNull(), F.struct(*[row[c].alias(c) for c in COMPARED]))


def lost_changes(changes: DataFrame, start: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Events whose old row isn't the one that the events before them left.

    ``changes`` has one event per ``lsn`` and ``start`` one row per ``id``, the
    state before the first event.  Returns (lsn, id, op, issue, after_lsn):
    the loss lies between ``after_lsn`` and ``lsn``.  A key with more than
    ``split_rows`` events is split into ``lsn`` ranges; the last event of each
    range is handed on to the next.
    """
    op = F.col("op")
    own = changes.where((op != "t") & F.col("id").isNotNull()).select(
        "lsn", "id", "op",
        _image(F.when(op == "r", F.col("after")).when(op.isin("u", "d"), F.col("before"))).alias("known"),
        _image(F.when(op != "d", F.col("after"))).alias("left"),
    )
    micros = [F.unix_micros(c).alias(c) if c.endswith("_at") else F.col(c) for c in COMPARED]
    first = start.select(F.lit(BEFORE_ALL).alias("lsn"), "id", F.lit(None).cast("string").alias("op"), F.struct(*micros).alias("left"))
    marks = truncate_marks(changes)
    keyed, _ = assign_epoch(own.unionByName(first, allowMissingColumns=True), marks)
    part = ["id", "epoch", "split"]
    keyed = assign_split(keyed, split_rows).withColumn("last", F.struct("lsn", "left"))
    ranges = keyed.groupBy(*part).agg(F.max_by("last", "lsn").alias("last"))
    handed = ranges.withColumn("handed", F.lag("last").over(Window.partitionBy("id", "epoch").orderBy("split")))
    previous = F.coalesce(F.lag("last").over(Window.partitionBy(*part).orderBy("lsn")), F.col("handed"))
    wiped = marks.select(F.row_number().over(Window.orderBy("lsn")).cast("long").alias("epoch"), F.col("lsn").alias("wiped"))
    checked = keyed.join(handed.where("handed is not null").drop("last"), part, "left").withColumn("previous", previous)
    known, left = F.col("known"), F.col("previous.left")
    issue = (
        F.when((op == "c") & left.isNotNull(), "row_exists")
        .when(known.isNotNull() & left.isNull(), "row_unknown")
        .when(known.isNotNull() & ~known.eqNullSafe(left), "row_differs")
    )
    after = F.coalesce(F.nullif("previous.lsn", F.lit(BEFORE_ALL)), F.col("wiped"))
    found = checked.where(op.isNotNull()).withColumn("issue", issue).where("issue is not null")
    return found.join(wiped, "epoch", "left").select("lsn", "id", "op", "issue", after.alias("after_lsn"))


def lost_change_report(spark: SparkSession, base: str, start_at: str = "2025-03-01 00:00:17") -> DataFrame:
    """Every change that doesn't fit what the export at ``start_at`` and the
    log's earlier changes left of its customer."""
    prepare(spark)
    at = F.lit(dt.datetime.fromisoformat(start_at).replace(tzinfo=dt.timezone.utc))
    start = tables.read_snapshots(spark, base).where(F.col("snapshot_at") == at).dropDuplicates(["id"])
    return lost_changes(events(spark, base), start)
