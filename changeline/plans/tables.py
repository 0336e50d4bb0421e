"""Jobs over the stored history table and the source table exports."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeline.functions import avro
from changeline.plans.common import catalog, prepare
from changeline.sources import tables

UTC = dt.timezone.utc
OLD_EXPORT = "2025-03-01 00:00:17"
NEW_EXPORT = "2025-03-27 06:00:00.219"

STORED_COLUMNS = [
    "id", "name", "email", "created_at", "updated_at", "valid_from", "valid_to", "is_current",
    "cdc_timestamp", "kafka_timestamp", "processed_at", "operation",
]


def _ts(value: str) -> dt.datetime:
    return dt.datetime.fromisoformat(value).replace(tzinfo=UTC)


def _history(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return tables.read_history(spark, base)


def _export(spark: SparkSession, base: str, at: str) -> DataFrame:
    """Distinct rows of one export of the source table."""
    prepare(spark)
    s = tables.read_snapshots(spark, base)
    return s.where(F.col("snapshot_at") == F.lit(_ts(at))).distinct()


CURRENT_ROWS_SQL = "SELECT * FROM customer_history WHERE is_current"

HISTORY_FULL_SCAN_SQL = "SELECT * FROM customer_history"

FILTER_NAME_CONTAINS_SQL = """
SELECT id, name, email, valid_from, valid_to, is_current FROM customer_history
WHERE contains(name, 'Ka')
"""

ROW_COUNT_SQL = """
SELECT 'customer_history' AS "table", count(*) AS rows FROM customer_history
UNION ALL SELECT 'change_messages', count(*) FROM change_messages
"""

LATEST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY kafka_timestamp DESC, id DESC, valid_from DESC) AS INTEGER) AS rank,
       id, name, email, valid_from, is_current, kafka_timestamp
FROM customer_history ORDER BY kafka_timestamp DESC, id DESC, valid_from DESC LIMIT 20
"""

SNAPSHOT_TO_READ_EVENTS_SQL = """
SELECT DISTINCT id, 'r' AS op, snapshot_at AS event_time, name, email, phone, created_at, updated_at
FROM customer_snapshots WHERE snapshot_at = TIMESTAMPTZ '2025-03-01 00:00:17+00'
"""

SNAPSHOT_DIFF_TO_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT id, name, email, phone, created_at, updated_at FROM customer_snapshots
           WHERE snapshot_at = TIMESTAMPTZ '2025-03-01 00:00:17+00'),
n AS (SELECT DISTINCT id, name, email, phone, created_at, updated_at FROM customer_snapshots
      WHERE snapshot_at = TIMESTAMPTZ '2025-03-27 06:00:00.219+00')
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op
FROM o FULL JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.name IS DISTINCT FROM n.name OR o.email IS DISTINCT FROM n.email
   OR o.phone IS DISTINCT FROM n.phone OR o.created_at IS DISTINCT FROM n.created_at
   OR o.updated_at IS DISTINCT FROM n.updated_at
"""


def current_rows(spark: SparkSession, base: str) -> DataFrame:
    """Live versions of the history table (rows with ``is_current``)."""
    return _history(spark, base).where(F.col("is_current")).select(*STORED_COLUMNS)


def history_full_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every row of the history table, current and closed."""
    return _history(spark, base).select(*STORED_COLUMNS)


def filter_name_contains(spark: SparkSession, base: str, needle: str = "Ka") -> DataFrame:
    """History rows whose name holds ``needle`` (case-sensitive, as stored)."""
    h = _history(spark, base)
    return h.where(F.col("name").contains(needle)).select(
        "id", "name", "email", "valid_from", "valid_to", "is_current"
    )


def describe_history(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per summary column."""
    h = _history(spark, base)
    parts = []
    for c, numeric in (("id", True), ("name", False), ("email", False), ("operation", False)):
        agg = h.agg(
            F.count(c).alias("count"),
            (F.avg(c) if numeric else F.lit(None)).cast("double").alias("mean"),
            (F.stddev_samp(c) if numeric else F.lit(None)).cast("double").alias("stddev"),
            F.min(c).cast("string").alias("min"),
            F.max(c).cast("string").alias("max"),
        )
        parts.append(agg.select(F.lit(c).alias("column"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_rows(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` newest history rows by broker time (top-k, not a full sort)."""
    h = _history(spark, base)
    order = [F.desc("kafka_timestamp"), F.desc("id"), F.desc("valid_from")]
    top = h.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "name", "email", "valid_from", "is_current", "kafka_timestamp",
    )


SIGNUP_DATES_SQL = """
SELECT name, email, to_date(created_at) AS signup_date, created_at
FROM customer_history
ORDER BY created_at DESC NULLS LAST
"""


def signup_dates(spark: SparkSession, base: str) -> DataFrame:
    """SQL over the history table: name, e-mail and signup date, newest first."""
    _history(spark, base).createOrReplaceTempView("customer_history")
    return spark.sql(SIGNUP_DATES_SQL)


def preview_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` history rows in a repeatable order."""
    h = _history(spark, base)
    return h.orderBy("id", "valid_from", "kafka_timestamp", "processed_at").limit(n).select(
        "id", "name", "email", "valid_from", "valid_to", "is_current"
    )


def row_count(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the history table and the change log."""
    h = _history(spark, base).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("customer_history").alias("table"), "rows")
    m = tables.read_messages(spark, base).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("change_messages").alias("table"), "rows"
    )
    return h.unionByName(m)


def duplicate_email_current(spark: SparkSession, base: str, at: str = NEW_EXPORT) -> DataFrame:
    """Live customers whose e-mails collide ignoring case and outer spaces."""
    s = _export(spark, base, at).select("id", "email")
    s = s.withColumn("email_norm", F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", "")))
    g = s.groupBy("email_norm").agg(
        F.array_sort(F.collect_set("id")).alias("ids"),
        F.array_sort(F.collect_set("email")).alias("emails"),
    )
    return g.where(F.size("ids") >= 2)


def snapshot_to_read_events(spark: SparkSession, base: str, at: str = OLD_EXPORT) -> DataFrame:
    """One snapshot-read event per distinct row of one export."""
    s = _export(spark, base, at)
    return s.select(
        "id", F.lit("r").alias("op"), F.col("snapshot_at").alias("event_time"),
        "name", "email", "phone", "created_at", "updated_at",
    )


IMAGE = ["name", "email", "phone", "created_at", "updated_at"]


def snapshot_diff_to_changes(spark: SparkSession, base: str, old_at: str = OLD_EXPORT,
                             new_at: str = NEW_EXPORT) -> DataFrame:
    """Creates, updates and deletes found by a full outer join of two exports."""
    old = _export(spark, base, old_at).select("id", F.struct(*IMAGE).alias("before"))
    new = _export(spark, base, new_at).select("id", F.struct(*IMAGE).alias("after"))
    j = old.join(new, "id", "full")
    same = F.lit(True)
    for c in IMAGE:
        same = same & F.col("before")[c].eqNullSafe(F.col("after")[c])
    op = F.when(F.col("before").isNull(), "c").when(F.col("after").isNull(), "d").when(~same, "u")
    return j.select(
        "id", op.alias("op"), F.lit(_ts(new_at)).alias("event_time"), "before", "after"
    ).where(F.col("op").isNotNull())


def snapshot_reconcile_history(spark: SparkSession, base: str, at: str = OLD_EXPORT) -> DataFrame:
    """Keys where the history's current rows disagree with a source export."""
    src = _export(spark, base, at).select("id", "name", "email", "created_at", "updated_at")
    h = _history(spark, base).where(
        F.col("is_current") & (F.col("operation").isNull() | (F.col("operation") != "d"))
    ).select(*STORED_COLUMNS).distinct()
    hist = h.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.struct("name", "email", "created_at", "updated_at")).alias("h"),
    )
    src = src.groupBy("id").agg(F.first(F.struct("name", "email", "created_at", "updated_at")).alias("s"))
    j = src.join(hist, "id", "full")
    differs = F.lit(False)
    for c in ("name", "email", "created_at", "updated_at"):
        differs = differs | ~F.col("s")[c].eqNullSafe(F.col("h")[c])
    issue = (
        F.when(F.col("h").isNull(), "missing_in_history")
        .when(F.col("s").isNull(), "extra_in_history")
        .when(F.col("n") >= 2, "multiple_current")
        .when(differs, "value_mismatch")
    )
    return j.select("id", issue.alias("issue")).where(F.col("issue").isNotNull())


def encode_frames(spark: SparkSession, base: str, at: str = NEW_EXPORT,
                  key_schema_id: int = 1, value_schema_id: int = 3) -> DataFrame:
    """Framed Avro keys and snapshot-read change values for one export."""
    cat = catalog(spark, base)
    key_json, value_json = cat[key_schema_id], cat[value_schema_id]
    s = _export(spark, base, at).select(
        "id", "name", "email", "phone",
        F.unix_micros("created_at").alias("created_at"),
        F.unix_micros("updated_at").alias("updated_at"),
        F.unix_micros("snapshot_at").alias("snap_us"),
    )
    out_schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())]
    )

    def run(batches):
        kw = avro.compile_writer(avro.parse_schema(key_json))
        vw = avro.compile_writer(avro.parse_schema(value_json))
        kh = b"\x00" + key_schema_id.to_bytes(4, "big")
        vh = b"\x00" + value_schema_id.to_bytes(4, "big")
        for batch in batches:
            rows = batch.to_pylist()
            ids, keys, values = [], [], []
            for r in rows:
                us = r["snap_us"]
                ms = us // 1000
                after = {k: r[k] for k in ("id", "name", "email", "created_at", "updated_at", "phone")}
                env = {
                    "before": None,
                    "after": after,
                    "source": {
                        "version": "3.4.1.Final", "connector": "postgresql", "name": "cdc", "ts_ms": ms,
                        "snapshot": "true", "db": "sourcedb", "schema": "public", "table": "customers",
                        "txId": None, "lsn": None,
                    },
                    "transaction": None,
                    "op": "r",
                    "ts_ms": ms,
                    "ts_us": us,
                    "ts_ns": us * 1000,
                }
                ids.append(r["id"])
                keys.append(kh + avro.encode_datum(kw, {"id": r["id"]}))
                values.append(vh + avro.encode_datum(vw, env))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
                names=["id", "key", "value"],
            )

    return s.mapInArrow(run, out_schema)


def history_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Keys that break a rule of a well-formed version history.

    Overlaps are found without pairing versions: after removing copies and
    inverted rows, versions of a key sorted by ``valid_from`` overlap exactly
    when one starts before the running maximum end of those before it.
    """
    h = _history(spark, base).select(*STORED_COLUMNS)
    key = F.col("id")
    copies = h.groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).groupBy("id").agg(
        F.sum(F.col("_n") - 1).alias("offending")
    ).select("id", F.lit("duplicate_row").alias("check"), "offending")
    per_key = h.groupBy(key).agg(
        F.count_if(F.col("is_current")).alias("cur"),
        F.count_if(F.col("valid_to") < F.col("valid_from")).alias("inv"),
        F.count_if(~F.col("is_current").eqNullSafe(F.col("valid_to").isNull())).alias("mis"),
        F.count_if(F.col("operation") == "d").alias("del"),
    )
    simple = per_key.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("multiple_current").alias("check"), F.when(F.col("cur") > 1, F.col("cur")).alias("offending")),
                F.struct(F.lit("inverted_interval").alias("check"), F.when(F.col("inv") > 0, F.col("inv")).alias("offending")),
                F.struct(F.lit("current_mismatch").alias("check"), F.when(F.col("mis") > 0, F.col("mis")).alias("offending")),
                F.struct(F.lit("delete_marker").alias("check"), F.when(F.col("del") > 0, F.col("del")).alias("offending")),
            )
        ).alias("c"),
    ).select("id", "c.check", "c.offending").where(F.col("offending").isNotNull())
    # Empty intervals ([a, a)) intersect nothing; inverted ones are excluded.
    distinct_rows = h.distinct().where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    far = F.lit(dt.datetime(9999, 12, 31, tzinfo=UTC))
    end = F.coalesce(F.col("valid_to"), far)
    order = Window.partitionBy("id").orderBy("valid_from", end)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    hit_before = F.max(end).over(before) > F.col("valid_from")
    hit_after = F.lead("valid_from").over(order) < end
    ov = distinct_rows.where(F.col("valid_from").isNotNull()).withColumn(
        "_hit", F.coalesce(hit_before, F.lit(False)) | F.coalesce(hit_after, F.lit(False))
    ).where(F.col("_hit"))
    overlap = ov.groupBy("id").agg(F.count(F.lit(1)).alias("offending")).select(
        "id", F.lit("overlap").alias("check"), "offending"
    )
    return copies.unionByName(simple).unionByName(overlap).select(
        "id", "check", F.col("offending").cast("bigint").alias("offending")
    )


def history_repair(spark: SparkSession, base: str) -> DataFrame:
    """A well-formed rewrite of the history table.

    Copies are dropped, and each key's versions are chained by ``valid_from``:
    a version ends no later than the next one starts, and only the last one
    may stay current.  A delete marker ends the version before it and then
    goes, so a deleted customer stays deleted.  A version whose end lies
    before its start ends where the next one starts; the last one of a key
    has no end to take, so it goes.
    """
    h = _history(spark, base).select(*STORED_COLUMNS).distinct()
    marker = F.coalesce(F.col("operation") == "d", F.lit(False))
    w = Window.partitionBy("id").orderBy("valid_from", marker, F.col("valid_to").asc_nulls_last(), "kafka_timestamp")
    h = h.withColumn("_next", F.lead("valid_from").over(w))
    # Versions starting at the same instant as the next one carry no time.
    h = h.where(~marker & (F.col("_next").isNull() | (F.col("_next") > F.col("valid_from"))))
    inverted = F.coalesce(F.col("valid_to") < F.col("valid_from"), F.lit(False))
    h = h.where(~inverted | F.col("_next").isNotNull()).withColumn("valid_to", F.when(~inverted, F.col("valid_to")))
    vt = F.when(
        F.col("_next").isNotNull(),
        F.when(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next")), F.col("_next")).otherwise(F.col("valid_to")),
    ).otherwise(F.col("valid_to"))
    return h.withColumn("valid_to", vt).withColumn("is_current", F.col("valid_to").isNull()).select(*STORED_COLUMNS)
