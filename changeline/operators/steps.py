"""Single history-maintenance steps and the phased batch apply.

Each step is a pure function from DataFrames to a DataFrame over the
``HISTORY_COLUMNS`` layout.  A key's current rows are its rows with
``is_current``; closing sets ``valid_to`` and ``is_current = false`` and keeps
every other value.  Joins are on the key with one batch row per key, so a
hot key never multiplies rows; batch rows per key are chosen with
``max_by``/``min_by`` aggregations that combine map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeline.functions.frames import micros_to_timestamp
from changeline.operators.history import HISTORY_COLUMNS


def pick_per_key(events: DataFrame, ops: tuple[str, ...], latest: bool = True,
                 order: tuple[str, ...] = ("lsn",), by_op: bool = False) -> DataFrame:
    """One event per key (and per op with ``by_op``) among ``ops``.

    ``latest`` picks the greatest ``order`` tuple, else the smallest.
    """
    ev = events.where(F.col("op").isin(*ops) & F.col("id").isNotNull())
    cols = [c for c in ev.columns if c not in ("id",) and not (by_op and c == "op")]
    pick = F.max_by if latest else F.min_by
    keys = ["id", "op"] if by_op else ["id"]
    g = ev.groupBy(*keys).agg(pick(F.struct(*cols), F.struct(*order)).alias("_e"))
    return g.select(*keys, *[F.col("_e")[c].alias(c) for c in cols])


def new_versions(events: DataFrame) -> DataFrame:
    """Current versions opened by events (values from ``after``)."""
    a = F.col("after")
    return events.select(
        "id",
        a["name"].alias("name"),
        a["email"].alias("email"),
        a["phone"].alias("phone"),
        micros_to_timestamp(a["created_at"]).alias("created_at"),
        micros_to_timestamp(a["updated_at"]).alias("updated_at"),
        F.col("t").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.col("t").alias("cdc_timestamp"),
        "kafka_timestamp",
        "lsn",
    )


def close_current(history: DataFrame, closes: DataFrame) -> DataFrame:
    """Close every current row of each key in ``closes`` (``id, close_t``)."""
    c = closes.select("id", F.col("close_t").alias("_close_t"), F.lit(True).alias("_hit"))
    cur = history.where(F.col("is_current")).join(c, "id", "left")
    hit = F.col("_hit").isNotNull()
    cur = cur.select(
        *[
            F.when(hit, F.col("_close_t")).otherwise(F.col(col)).alias(col) if col == "valid_to"
            else F.when(hit, F.lit(False)).otherwise(F.col(col)).alias(col) if col == "is_current"
            else F.col(col)
            for col in HISTORY_COLUMNS
        ]
    )
    rest = history.where(~F.col("is_current") | F.col("is_current").isNull()).select(*HISTORY_COLUMNS)
    return rest.unionByName(cur)


def close_all_current(history: DataFrame, at: dt.datetime | None) -> DataFrame:
    """Close every current row of every key at ``at`` (a truncate)."""
    if at is None:
        return history.select(*HISTORY_COLUMNS)
    cur = F.col("is_current")
    return history.select(
        *[
            F.when(cur, F.lit(at)).otherwise(F.col(c)).alias(c) if c == "valid_to"
            else F.when(cur, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
            else F.col(c)
            for c in HISTORY_COLUMNS
        ]
    )


def apply_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Close each key's current rows at the update time and append the new version."""
    closed = close_current(history, updates.select("id", F.col("t").alias("close_t")))
    return closed.unionByName(new_versions(updates))


def apply_deletes(history: DataFrame, deletes: DataFrame) -> DataFrame:
    """Close each key's current rows at the delete time; add nothing."""
    return close_current(history, deletes.select("id", F.col("t").alias("close_t")))


def apply_inserts(history: DataFrame, inserts: DataFrame) -> DataFrame:
    """Append a version for each event whose key has no current row."""
    live = history.where(F.col("is_current")).select("id").distinct()
    fresh = inserts.join(live, "id", "left_anti")
    return history.select(*HISTORY_COLUMNS).unionByName(new_versions(fresh))


def first_truncate(events: DataFrame):
    """``(lsn, t)`` of the truncate with the smallest lsn, or None."""
    row = events.where(F.col("op") == "t").agg(F.min_by(F.struct("lsn", "t"), "lsn").alias("m")).first()
    return None if row is None or row["m"] is None else row["m"]


def apply_phased(history: DataFrame, events: DataFrame) -> DataFrame:
    """One batch in fixed phase order: truncate, then updates, deletes, inserts.

    Within the batch only the newest event per key and operation counts
    (greatest ``(t, lsn)``); creates and reads are both inserted when the key
    has no current row after the deletes.
    """
    t = first_truncate(events)
    h = close_all_current(history, None if t is None else t["t"])
    kept = pick_per_key(events, ("c", "u", "d", "r"), latest=True, order=("t", "lsn"), by_op=True)
    h = apply_updates(h, kept.where(F.col("op") == "u"))
    h = apply_deletes(h, kept.where(F.col("op") == "d"))
    return apply_inserts(h, kept.where(F.col("op").isin("c", "r")))
