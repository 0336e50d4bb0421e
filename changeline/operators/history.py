"""Slowly changing history (type 2) from a log of change events.

Per-key rules, applied in ``lsn`` order:

====== ============================= =======================
event  key has an open version       key has none
====== ============================= =======================
c, r   ignored                       opens a version
u      closes it at t, opens one     opens a version
d      closes it at t                ignored
t      closes every open version of every key
====== ============================= =======================

The state after an event depends only on that event (``c``/``r``/``u`` leave
the key open, ``d`` leaves it closed), so the whole history is a pair of
window passes: an event opens a version when it is ``u`` or when the previous
event of its key in the same truncate epoch is absent or ``d``; the version
ends at the next ``u`` or ``d`` of the key, or else at the truncate that ends
the epoch.

Scale notes:

* Truncate epochs come from an as-of lookup of each event's ``lsn`` among
  the truncate marks (``assign_epoch``): a literal array when the marks are
  few, otherwise a range-bucketed equi-join.
* A hot key is split into ``lsn`` ranges (``assign_split``) so that no window
  task holds more than about ``split_rows`` events of one key.  The windows
  run per (key, epoch, range); a small table with one row per range carries
  the state across range boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeline.functions.frames import micros_to_timestamp

# Events of one key held by one window task before the key is split.
DEFAULT_SPLIT_ROWS = 2_000_000
# Largest number of truncate marks inlined as a literal array.
MAX_INLINE_MARKS = 256
# Largest number of rows broadcast for a lookup table.
MAX_BROADCAST_ROWS = 1_000_000

LONG_MIN = -(1 << 63)
MAX_SPLITS = 1000  # ranges of one hot key

HISTORY_COLUMNS = [
    "id",
    "name",
    "email",
    "phone",
    "created_at",
    "updated_at",
    "valid_from",
    "valid_to",
    "is_current",
    "cdc_timestamp",
    "kafka_timestamp",
    "lsn",
]

OPENS_OR_KEEPS = ("c", "r", "u")


def truncate_marks(events: DataFrame) -> DataFrame:
    """Truncate events as ``(lsn, t)``."""
    return events.where(F.col("op") == "t").select("lsn", "t")


def assign_epoch(df: DataFrame, marks: DataFrame, lsn_col: str = "lsn",
                 max_inline: int = MAX_INLINE_MARKS,
                 max_broadcast: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """Add ``epoch`` = number of truncate marks with a lower ``lsn``.

    Returns the frame and a table ``(epoch, end_t, end_lsn)``: epoch ``j`` ends
    with the ``(j+1)``-th mark.
    """
    spark = df.sparkSession
    # One job: fetch up to max_inline + 1 marks; count them only when there are more.
    head = [int(r[0]) for r in marks.select("lsn").limit(max_inline + 1).collect()]
    n = len(head) if len(head) <= max_inline else marks.count()
    if n == 0:
        empty = spark.createDataFrame([], "epoch bigint, end_t timestamp, end_lsn bigint")
        return df.withColumn("epoch", F.lit(0).cast("bigint")), empty
    ranked = marks.select(
        "lsn", "t", (F.row_number().over(Window.orderBy("lsn")) - 1).cast("bigint").alias("epoch")
    )
    ends = ranked.select("epoch", F.col("t").alias("end_t"), F.col("lsn").alias("end_lsn"))
    if n <= max_broadcast:
        ends = F.broadcast(ends)
    x = F.col(lsn_col)
    if n <= max_inline:
        lsns = sorted(head)
        arr = F.array(*[F.lit(v).cast("bigint") for v in lsns])
        return df.withColumn("epoch", F.size(F.filter(arr, lambda m: m < x)).cast("bigint")), ends
    # Range-bucketed as-of join: epoch j covers (L_j, L_{j+1}].
    bounds = marks.agg(F.min("lsn").alias("lo"), F.max("lsn").alias("hi")).first()
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, (hi - lo) // n + 1)
    top = (hi - lo) // width + 1

    def bucket(c: Column, if_null: int) -> Column:
        raw = F.floor((c.cast("double") - F.lit(float(lo))) / F.lit(float(width))).cast("bigint")
        clamped = F.least(F.greatest(raw, F.lit(-1)), F.lit(top)).cast("bigint")
        return F.when(c.isNull(), F.lit(if_null).cast("bigint")).otherwise(clamped)

    nxt = F.lead("lsn").over(Window.orderBy("lsn"))
    intervals = ranked.select(
        (F.col("epoch") + 1).alias("epoch"), F.col("lsn").alias("lo"), nxt.alias("hi")
    ).unionByName(
        spark.createDataFrame([(0, None, lo)], "epoch bigint, lo bigint, hi bigint")
    )
    intervals = intervals.select(
        "epoch",
        "lo",
        "hi",
        F.explode(
            F.sequence(
                bucket(F.col("lo"), -1),
                bucket(F.col("hi"), top),
            )
        ).alias("_b"),
    )
    if n * 2 + 2 <= max_broadcast:
        intervals = F.broadcast(intervals)
    joined = (
        df.withColumn("_b", bucket(x, -1))
        .join(intervals.withColumnRenamed("epoch", "_epoch"), "_b")
        .where((F.col("lo").isNull() | (x > F.col("lo"))) & (F.col("hi").isNull() | (x <= F.col("hi"))))
        .drop("_b", "lo", "hi")
        .withColumnRenamed("_epoch", "epoch")
    )
    return joined, ends


def assign_split(df: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS,
                 max_hot: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``split``: 0 for ordinary keys, an ``lsn`` range number for hot keys.

    The ranges are cut at approximate quantiles of the key's ``lsn``, so they
    hold about equally many events, whatever bursts or rows without a true
    ``lsn`` the key has.  Hot keys are those with more than ``split_rows`` events.  Their count is
    at most ``rows / split_rows``; ``split_rows`` is raised until the hot-key
    table fits the broadcast bound, so the lookup is a broadcast hash join
    and the skewed key is never shuffled to one task.
    """
    stats = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    hot = stats.where(F.col("_n") > split_rows)
    n_hot = hot.count()
    while n_hot > max_hot:
        split_rows *= 2
        hot = stats.where(F.col("_n") > split_rows)
        n_hot = hot.count()
    if n_hot == 0:
        return df.withColumn("split", F.lit(0).cast("bigint"))
    pieces = min(MAX_SPLITS, -(-hot.agg(F.max("_n")).first()[0] // split_rows))
    shares = [i / pieces for i in range(1, pieces)]
    bounds = df.join(F.broadcast(hot.select("id")), "id").groupBy("id").agg(
        F.percentile_approx("lsn", shares, 10 * pieces).alias("_bounds")
    ) if shares else hot.select("id", F.array().cast("array<bigint>").alias("_bounds"))
    split = F.size(F.filter("_bounds", lambda b: b < F.col("lsn"))).cast("bigint")
    return df.join(F.broadcast(bounds), "id", "left").withColumn(
        "split", F.when(F.col("_bounds").isNull(), F.lit(0).cast("bigint")).otherwise(split)
    ).drop("_bounds")


def _opens(op: Column, prev: Column) -> Column:
    return op.isin("u", "d") | prev.isNull() | (prev == "d")


def mark_versions(keyed: DataFrame, ends: DataFrame) -> DataFrame:
    """Core of the history build over keyed events with ``epoch`` and ``split``.

    Input columns: ``id, epoch, split, lsn, op, t`` plus any payload.  Output:
    the events that open a version or close one (``u``, ``d``, and ``c``/``r``
    on a closed key), each with ``prev_op`` (the key's previous event in the
    epoch) and ``close_t`` = the time its version ends (NULL while open).
    ``d`` rows are kept so callers can see closings.
    """
    part = ["id", "epoch", "split"]
    w1 = Window.partitionBy(*part).orderBy("lsn")
    e1 = keyed.withColumn("_prev", F.lag("op").over(w1))
    inner_kept = F.col("_prev").isNotNull() & _opens(F.col("op"), F.col("_prev"))
    groups = e1.groupBy(*part).agg(
        F.min_by(F.col("op"), F.col("lsn")).alias("_first_op"),
        F.min_by(F.struct("lsn", "t"), F.col("lsn")).alias("_first"),
        F.max_by(F.col("op"), F.col("lsn")).alias("_last_op"),
        F.min(F.when(inner_kept, F.struct("lsn", "t"))).alias("_second"),
    )
    w2 = Window.partitionBy("id", "epoch").orderBy("split")
    groups = groups.withColumn("_prev_last", F.lag("_last_op").over(w2))
    first_kept = _opens(F.col("_first_op"), F.col("_prev_last"))
    groups = groups.withColumn(
        "_gk", F.when(first_kept, F.col("_first")).otherwise(F.col("_second"))
    ).withColumn(
        "_next_group", F.first("_gk", ignorenulls=True).over(w2.rowsBetween(1, Window.unboundedFollowing))
    )
    fix = groups.select(*part, "_prev_last", "_next_group")
    e2 = e1.join(fix, part)
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    kept = e2.withColumn("prev_op", prev).where(_opens(F.col("op"), F.col("prev_op"))).drop("_prev", "_prev_last")
    nxt = F.coalesce(F.lead(F.struct("lsn", "t")).over(w1), F.col("_next_group"))
    kept = kept.withColumn("_next", nxt).drop("_next_group")
    if ends is not None:
        # ``ends`` has one row per truncate mark; a small table was already
        # counted by ``assign_epoch`` and is marked for broadcast there.
        e = ends
        kept = kept.join(e, "epoch", "left")
        close = F.when(F.col("_next").isNotNull(), F.col("_next.t")).otherwise(F.col("end_t"))
        kept = kept.withColumn("close_t", close).withColumn("close_lsn", F.coalesce(F.col("_next.lsn"), F.col("end_lsn"))).drop("end_t", "end_lsn")
    else:
        kept = kept.withColumns({"close_t": F.col("_next.t"), "close_lsn": F.col("_next.lsn")})
    return kept.withColumn("closed", F.col("_next").isNotNull() | F.col("close_t").isNotNull()).drop("_next")


def build_history(events: DataFrame, seed: DataFrame | None = None,
                  split_rows: int = DEFAULT_SPLIT_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """Versions from change events (see module docstring).

    ``events``: one row per source change with ``lsn, id, op, t,
    kafka_timestamp, after``.  ``seed``: optional ``id`` rows for keys that
    already have an open version before the log starts, or before an ``lsn``
    of their own.

    Returns ``(versions, seed_closes)``.  ``versions`` has
    ``HISTORY_COLUMNS`` and ``close_lsn``, the change that closed it;
    ``seed_closes`` has ``id, close_t, close_lsn, closed`` for the seeded keys
    (``closed`` false while still open), or None.
    """
    marks = truncate_marks(events)
    keyed = events.where(F.col("op").isin("c", "u", "d", "r") & F.col("id").isNotNull()).select(
        "id", "lsn", "op", "t", "kafka_timestamp", "after", F.lit(False).alias("_seed")
    )
    if seed is not None:
        keyed = keyed.unionByName(
            seed.select(
                "id",
                (F.col("lsn") if "lsn" in seed.columns else F.lit(LONG_MIN)).cast("bigint").alias("lsn"),
                F.lit("u").alias("op"),
                F.lit(None).cast("timestamp").alias("t"),
                F.lit(None).cast("timestamp").alias("kafka_timestamp"),
                F.lit(None).cast(events.schema["after"].dataType).alias("after"),
                F.lit(True).alias("_seed"),
            )
        )
    keyed, ends = assign_epoch(keyed, marks)
    keyed = assign_split(keyed, split_rows)
    kept = mark_versions(keyed, ends)
    a = F.col("after")
    versions = kept.where((F.col("op") != "d") & ~F.col("_seed")).select(
        "id",
        a["name"].alias("name"),
        a["email"].alias("email"),
        a["phone"].alias("phone"),
        micros_to_timestamp(a["created_at"]).alias("created_at"),
        micros_to_timestamp(a["updated_at"]).alias("updated_at"),
        F.col("t").alias("valid_from"),
        F.col("close_t").alias("valid_to"),
        (~F.col("closed")).alias("is_current"),
        F.col("t").alias("cdc_timestamp"),
        "kafka_timestamp",
        "lsn",
        "close_lsn",
    )
    seed_closes = None
    if seed is not None:
        seed_closes = kept.where(F.col("_seed")).select("id", "close_t", "close_lsn", "closed")
    return versions, seed_closes


def apply_to_existing(history: DataFrame, events: DataFrame,
                      split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Apply events in ``lsn`` order to an existing history table.

    A key's open versions are all its rows with ``is_current`` true; closing
    sets ``valid_to`` and ``is_current = false`` on every one of them, and
    ``c``/``r`` are ignored while any is open.  Untouched rows keep their
    values.  Output has ``HISTORY_COLUMNS`` (``phone``, ``lsn`` NULL on old
    rows that lack them).
    """
    old = conform(history)
    open_keys = old.where(F.col("is_current")).select("id").distinct()
    versions, closes = build_history(events, seed=open_keys, split_rows=split_rows)
    closes = closes.where(F.col("closed")).select("id", F.col("close_t").alias("_close_t"))
    closed_now = F.col("_close_t").isNotNull()
    current = old.where(F.col("is_current")).join(closes, "id", "left").select(
        *[
            F.when(closed_now, F.col("_close_t")).otherwise(F.col(c)).alias(c) if c == "valid_to"
            else F.when(closed_now, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
            else F.col(c)
            for c in HISTORY_COLUMNS
        ]
    )
    closed_rows = old.where(~F.col("is_current") | F.col("is_current").isNull())
    return (
        closed_rows.select(*HISTORY_COLUMNS)
        .unionByName(current.select(*HISTORY_COLUMNS))
        .unionByName(versions.select(*HISTORY_COLUMNS))
    )


def conform(history: DataFrame) -> DataFrame:
    """Bring a stored history table to ``HISTORY_COLUMNS`` (missing as NULL)."""
    types = {
        "id": "bigint", "name": "string", "email": "string", "phone": "string",
        "created_at": "timestamp", "updated_at": "timestamp", "valid_from": "timestamp",
        "valid_to": "timestamp", "is_current": "boolean", "cdc_timestamp": "timestamp",
        "kafka_timestamp": "timestamp", "lsn": "bigint",
    }
    have = set(history.columns)
    return history.select(
        *[F.col(c) if c in have else F.lit(None).cast(types[c]).alias(c) for c in HISTORY_COLUMNS]
    )
