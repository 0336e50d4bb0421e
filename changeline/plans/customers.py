"""Jobs on customers as a whole: erasing deleted ones, and how long each signup month stays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.operators import history as H
from changeline.plans.common import events, prepare
from changeline.session import new_work_dir
from changeline.sources import tables

PERSONAL = ("name", "email", "phone")


def deleted_customers(log: DataFrame, stored: DataFrame) -> DataFrame:
    """The ids of customers that were deleted at the source, each once.

    A customer's last own event decides; a truncate is none, since the table
    is loaded again after it.  Without events, a customer is deleted if the
    ``stored`` history has a delete row of it, or no current row.
    """
    by_log = log.where((F.col("op") != "t") & F.col("id").isNotNull()).groupBy("id").agg(
        (F.max_by("op", "lsn") == "d").alias("in_log"))
    is_delete = F.coalesce(F.col("operation") == "d", F.lit(False))
    by_table = stored.groupBy("id").agg(
        (F.max(is_delete) | ~F.max(F.coalesce("is_current", F.lit(False)))).alias("in_table"))
    return by_log.join(by_table, "id", "full").where(F.coalesce("in_log", "in_table")).select("id")


def erase_personal_data(history: DataFrame, deleted: DataFrame) -> DataFrame:
    """``history`` with null in the personal columns of all versions of ``deleted`` ids (each given once)."""
    marked = history.join(deleted.select("id", F.lit(True).alias("_gone")), "id", "left")
    return marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in PERSONAL else c for c in history.columns])


def customer_erasure(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the history up to the log's end without personal data of deleted customers.

    The table is written once, erased, as plain Parquet in a folder of its own
    that mustn't exist yet, so no earlier version with the erased values lies
    beside it.  Whoever replaces an older table by it removes that table's folder.
    """
    prepare(spark)
    stored = tables.read_history(spark, base)
    log = events(spark, base)
    history = H.apply_to_existing(H.conform(stored), log).select(*H.HISTORY_COLUMNS)
    out_dir = out_dir or new_work_dir(spark, "erased-history")
    erase_personal_data(history, deleted_customers(log, stored)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def close_by_delete_rows(stored: DataFrame) -> DataFrame:
    """A stored history whose delete rows have closed their customers' current rows and are gone."""
    is_delete = F.coalesce(F.col("operation") == "d", F.lit(False))
    ends = stored.where(is_delete).groupBy("id").agg(F.min("valid_from").alias("_end"))
    closes = F.col("is_current") & F.col("_end").isNotNull()
    return stored.where(~is_delete).join(ends, "id", "left").withColumns({
        "valid_to": F.when(closes, F.col("_end")).otherwise(F.col("valid_to")),
        "is_current": F.col("is_current") & ~closes,
    }).drop("_end")


def cohort_retention(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per signup month and month from ``first`` to ``last``: customers, and those live at the month's end.

    A customer's signup month is that of its earliest ``created_at``; those
    without any make a cohort of their own.  Each customer is reduced to one
    row before cohorts are counted, so repeated versions don't count twice.
    """
    months = [dt.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    after = [dt.datetime(m.year + m.month // 12, m.month % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in months]

    def live_at(end: dt.datetime):
        return (F.col("valid_from") < F.lit(end)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(end)))

    customers = history.groupBy("id").agg(
        F.to_date(F.date_trunc("month", F.min("created_at"))).alias("cohort"),
        *[F.max(F.coalesce(live_at(end), F.lit(False)).cast("int")).alias(f"live_{i}") for i, end in enumerate(after)],
    )
    cohorts = customers.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.array(*[F.struct(F.lit(m).alias("month"), F.sum(f"live_{i}").alias("live")) for i, m in enumerate(months)]).alias("months"),
    )
    return cohorts.select("cohort", "customers", F.inline("months")).where(
        F.col("cohort").isNull() | (F.col("month") >= F.col("cohort"))
    ).select("cohort", "month", "customers", "live")


def signup_cohort_retention(spark: SparkSession, base: str, first: dt.date = dt.date(2024, 6, 1),
                            last: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """How many customers of each signup month were live at the end of each later month."""
    prepare(spark)
    stored = close_by_delete_rows(tables.read_history(spark, base))
    return cohort_retention(H.apply_to_existing(H.conform(stored), events(spark, base)), first, last)
