"""Jobs that set the change log against full exports of the source table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.functions.frames import millis_to_timestamp
from changeline.operators import history as H
from changeline.operators.asof import valid_at
from changeline.operators.envelope import VALUE_COLUMNS
from changeline.plans.common import history_events
from changeline.session import new_work_dir
from changeline.sources import tables as src
from changeline.sources.folders import read_current, write_replacing


def exported_versions(export: DataFrame) -> DataFrame:
    """Every row of one export as an open version from the export's time on; copies count once."""
    rows = export.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    return H.conform(rows.select(
        "id", *VALUE_COLUMNS, F.col("snapshot_at").alias("valid_from"), F.lit(True).alias("is_current"), F.col("snapshot_at").alias("cdc_timestamp")))


def correct_by_export(history: DataFrame, export: DataFrame, at: dt.datetime) -> DataFrame:
    """Bring the open versions of ``history`` in line with an export taken ``at``.

    Versions of customers that the export lacks are closed, those with other
    values are closed and replaced, and missing ones are opened.
    """
    new = exported_versions(export)
    values = F.struct(*VALUE_COLUMNS)
    current = history.where("is_current")
    same = current.select("id", values.alias("values")).join(new.select("id", values.alias("exported")), "id").where(
        F.col("values").eqNullSafe(F.col("exported"))).select("id", F.lit(True).alias("_same")).checkpoint()
    ended = current.join(same, "id", "left").withColumns({
        "valid_to": F.when(F.col("_same"), F.col("valid_to")).otherwise(F.lit(at)), "is_current": F.coalesce("_same", F.lit(False)),
    }).drop("_same")
    return history.where(~F.col("is_current")).unionByName(ended).unionByName(new.join(same, "id", "left_anti"))


def history_from_exports(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The whole history from the first export on, corrected by each later one.

    Changes committed before an export apply before it, all others after it.
    ``origin`` tells whether a version was opened by the log or by an export.
    """
    log = history_events(spark, base)
    exports = src.read_snapshots(spark, base)
    times = [r[0] for r in exports.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]  # one for each export
    if not times:
        history = H.build_history(log)[0]
    committed = F.coalesce(millis_to_timestamp(F.col("source_ts_ms")), F.lit(dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)))
    for i, at in enumerate(times):
        export = exports.where(F.col("snapshot_at") == F.lit(at))
        history = correct_by_export(history, export, at) if i else exported_versions(export)
        due = log if i == 0 else log.where(committed >= F.lit(at))
        if i + 1 < len(times):
            due = due.where(committed < F.lit(times[i + 1]))
        history = H.apply_to_existing(history.checkpoint(), due).checkpoint()
    out_dir = out_dir or new_work_dir(spark, "history-from-exports")
    origin = F.when(F.col("lsn").isNull(), "export").otherwise("log")
    write_replacing(history.select(*H.HISTORY_COLUMNS, origin.alias("origin")), out_dir)
    return read_current(spark, out_dir)


def activity_with_versions(activity: DataFrame, history: DataFrame, **limits: int) -> DataFrame:
    """``activity`` (customer_id, happened_at, ...) with the customer's data as of that moment.

    Adds ``name``, ``email``, ``valid_from`` and ``lsn``, null where no version
    was valid.  Of several valid versions the one with the greatest ``lsn``
    counts, then the latest.
    """
    version = F.struct("lsn", "valid_from", "name", "email")
    versions = history.select("id", "valid_from", "valid_to", version.alias("version"))
    found = valid_at(versions, activity.select(F.col("customer_id").alias("id"), F.col("happened_at").alias("at")), **limits)
    found = found.select(F.col("id").alias("customer_id"), F.col("at").alias("happened_at"), "version")
    return activity.join(found, ["customer_id", "happened_at"], "left").select(
        *activity.columns, *[F.col("version")[c].alias(c) for c in ("name", "email", "valid_from", "lsn")])
