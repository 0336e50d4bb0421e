"""History-table jobs: per-step maintenance, batch applies and time travel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeline.operators import history as H
from changeline.operators import steps
from changeline.operators.current_state import live_rows, merge_changes, state_of
from changeline.operators.dated_history import DatedHistory
from changeline.operators.envelope import HISTORY_SHAPE, change_events, decode_changes
from changeline.operators.incremental import EVENT_COLUMNS, HistoryStore
from changeline.plans.common import catalog, events, history_events, prepare
from changeline.session import new_work_dir
from changeline.sources import tables
from changeline.sources.folders import read_current, write_replacing
from changeline.sources.versioned import VersionedTable

UTC = dt.timezone.utc
STORED_COLUMNS = [
    "id", "name", "email", "created_at", "updated_at", "valid_from", "valid_to", "is_current",
    "cdc_timestamp", "kafka_timestamp", "processed_at", "operation",
]


def _ts(value: str) -> dt.datetime:
    return dt.datetime.fromisoformat(value).replace(tzinfo=UTC)


def _target(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return H.conform(tables.read_history(spark, base))


def scd2_update(spark: SparkSession, base: str) -> DataFrame:
    """Apply each key's latest update: close its current rows, append the version."""
    ev = events(spark, base)
    return steps.apply_updates(_target(spark, base), steps.pick_per_key(ev, ("u",), latest=True))


def scd2_delete(spark: SparkSession, base: str) -> DataFrame:
    """Apply each key's latest delete: close its current rows."""
    ev = events(spark, base)
    return steps.apply_deletes(_target(spark, base), steps.pick_per_key(ev, ("d",), latest=True))


def scd2_insert(spark: SparkSession, base: str) -> DataFrame:
    """Apply each key's first create or read where the key has no current row."""
    ev = events(spark, base)
    return steps.apply_inserts(_target(spark, base), steps.pick_per_key(ev, ("c", "r"), latest=False))


def scd2_truncate(spark: SparkSession, base: str) -> DataFrame:
    """Close every current row at the time of the first truncate."""
    ev = events(spark, base)
    t = steps.first_truncate(ev)
    return steps.close_all_current(_target(spark, base), None if t is None else t["t"])


def history_apply_phased(spark: SparkSession, base: str) -> DataFrame:
    """The whole log as one batch in phase order (truncate, u, d, c/r)."""
    return steps.apply_phased(_target(spark, base), events(spark, base))


def history_apply_to_existing(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The whole log applied in lsn order to the stored history; a new table version."""
    store = HistoryStore(spark, path or new_work_dir(spark, "apply"), base=_target(spark, base))
    changes = decode_changes(tables.read_messages(spark, base), catalog(spark, base), with_key=False, shape=HISTORY_SHAPE)
    store.apply(change_events(changes).select(*EVENT_COLUMNS).checkpoint(), operation="APPLY")
    return store.read()


def scd2_bootstrap(spark: SparkSession, base: str, before: str = "2025-03-02 00:00:00",
                   path: str | None = None) -> DataFrame:
    """Create a new history table from the first batch against an empty target."""
    ev = events(spark, base).where(F.col("t") < F.lit(_ts(before)))
    versions = H.build_history(ev)[0].select(*H.HISTORY_COLUMNS)
    table = VersionedTable(spark, path or new_work_dir(spark, "bootstrap"))
    table.create(versions, operation="CREATE")
    return table.read()


# -- daily versions -----------------------------------------------------------

_DAILY: dict[tuple, str] = {}


def _content_mark(*frames: DataFrame) -> tuple:
    """Row count and hash sum of each table, which change with its content."""
    marks = []
    for df in frames:
        row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        marks.append(tuple(row))
    return tuple(marks)


def daily_versions(spark: SparkSession, base: str, path: str | None = None,
                   first_day: dt.date = dt.date(2025, 3, 1), days: int = 31) -> DatedHistory:
    """Version 0 is the stored history; version N adds the events of day N.

    An event's day is the UTC date of its connector time.  Events before
    ``first_day`` count as the first day's, and those after the last day or
    without a time as the last day's, so the last version holds all of them.
    The versions are built once per session for tables of the same content.
    """
    target = _target(spark, base)
    key = (spark.sparkContext.applicationId, base, first_day, days,
           _content_mark(tables.read_messages(spark, base), tables.read_history(spark, base)))
    if path is None and key in _DAILY:
        return DatedHistory(spark, _DAILY[key])
    path = path or new_work_dir(spark, "daily")
    day = F.datediff(F.to_date("t"), F.lit(first_day)) + 1
    number = F.greatest(F.lit(1), F.least(F.lit(days), F.coalesce(day, F.lit(days))))
    found = DatedHistory(spark, path).write(target, history_events(spark, base).withColumn("version", number), days)
    _DAILY[key] = path
    return found


def history_as_of_version(spark: SparkSession, base: str, version: int = 10) -> DataFrame:
    """The history table as it was at a numbered daily version."""
    return daily_versions(spark, base).read(version)


def history_commit_log(spark: SparkSession, base: str) -> DataFrame:
    """One row per table version with its operation and metrics."""
    return daily_versions(spark, base).commits()


def history_versions_between(spark: SparkSession, base: str, a: int = 10, b: int = 20) -> DataFrame:
    """Versions opened, and versions closed, between table versions ``a`` and ``b``."""
    store = daily_versions(spark, base)
    va, vb = store.read(a), store.read(b)
    ident = ["id", "valid_from", "_l"]
    lsn = F.coalesce(F.col("lsn"), F.lit(H.LONG_MIN)).alias("_l")
    at_a = va.select("id", "valid_from", lsn, "is_current").groupBy(*ident).agg(
        F.max(F.col("is_current").cast("int")).alias("_cur_a")
    )
    at_b = vb.select("id", "valid_from", "valid_to", "lsn", lsn, "is_current")
    j = at_b.join(at_a, ident, "left")
    change = F.when(F.col("_cur_a").isNull(), "opened").when((F.col("_cur_a") == 1) & ~F.col("is_current"), "closed")
    return j.select(change.alias("change"), "id", "valid_from", "valid_to", "lsn").where(F.col("change").isNotNull())


def history_as_of_time(spark: SparkSession, base: str, at: str = "2025-03-15 12:00:00") -> DataFrame:
    """Every customer's version valid at instant ``at``."""
    h = history_apply_to_existing(spark, base)
    t = F.lit(_ts(at))
    return h.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def scd2_incremental_replay(spark: SparkSession, base: str, batch_rows: int = 50_000,
                            path: str | None = None) -> DataFrame:
    """Apply the log in arrival-ordered batches of ``batch_rows`` messages.

    Each batch is applied to the previous batch's table and persisted as a
    table version; the result equals the one-pass history.
    """
    prepare(spark)
    m = tables.read_messages(spark, base)
    # A contiguous arrival index: after a range sort, the place within each
    # part plus the rows in all parts before it.
    ordered = m.orderBy("timestamp", "partition", "offset").withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("_part")).count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    indexed = ordered.withColumn("_part", part).join(F.broadcast(parts.drop("count")), "_part").withColumn(
        "_batch", F.floor((F.col("_before") + place) / batch_rows)
    ).drop("_at", "_part", "_before")
    # One folder for each batch, so that none reads the messages of others.
    folder = new_work_dir(spark, "replay-log")
    indexed.write.partitionBy("_batch").parquet(folder)
    total = parts.agg(F.sum("count")).first()[0] or 0
    cat = catalog(spark, base)
    store = HistoryStore(spark, path or new_work_dir(spark, "replay"))
    store.initialise()
    for b in range(-(-total // batch_rows)):
        part = spark.read.schema(m.schema).parquet(f"{folder}/_batch={b}")
        ev = change_events(decode_changes(part, cat, with_key=False))
        store.apply(ev, info={"batch": b})
    return store.read()


def history_table_append(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Append staged creates and reads of unknown ids without rewriting old rows."""
    from changeline.plans.changes import stage_scd2

    old = _target_stored(spark, base)
    table = VersionedTable(spark, path or new_work_dir(spark, "append"))
    table.create(old)
    staged = stage_scd2(spark, base).where(F.col("operation").isin("c", "r"))
    fresh = staged.join(old.select("id").distinct(), "id", "left_anti")
    types = dict(old.dtypes)
    adds = fresh.select(
        *[
            F.col(c).cast(types[c]).alias(c) if c in fresh.columns and c not in ("operation", "processed_at")
            else F.lit(None).cast(types[c]).alias(c)
            for c in old.columns
        ]
    )
    table.write_version(adds, None, operation="WRITE")
    return table.read()


def _target_stored(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return tables.read_history(spark, base).select(*STORED_COLUMNS)


def history_table_create(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Create the history table at ``path`` from ``rows``, replacing data and schema."""
    table = VersionedTable(spark, path)
    table.create(rows)
    return table.read()


def current_state_upsert(spark: SparkSession, base: str, start_at: str = "2025-03-01 00:00:17",
                         path: str | None = None) -> DataFrame:
    """One row per live customer after merging the whole log into the start export.

    The merged state is written as a table and read back.
    """
    prepare(spark)
    start = tables.read_snapshots(spark, base).where(F.col("snapshot_at") == F.lit(_ts(start_at)))
    path = path or new_work_dir(spark, "state")
    write_replacing(live_rows(merge_changes(state_of(start), events(spark, base))), path)
    return read_current(spark, path)
