"""Jobs over the deduplicated change events: history, staging and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeline.functions.frames import micros_to_timestamp
from changeline.operators import history as H
from changeline.operators.envelope import flatten
from changeline.operators.overtaking import BLOCK_ROWS, count_overtaking
from changeline.plans.common import decoded_changes, events
from changeline.session import new_work_dir
from changeline.sources.folders import read_current, write_replacing

UTC = dt.timezone.utc


def _ts(value: str) -> dt.datetime:
    return dt.datetime.fromisoformat(value).replace(tzinfo=UTC)


def history_rebuild_from_log(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The whole version history rebuilt from the change log in one job.

    Decodes the log against the schema catalog, reduces it to one event per
    ``lsn``, builds the versions and writes them as a Parquet table, which is
    then read back.
    """
    versions, _ = H.build_history(events(spark, base))
    out_dir = out_dir or new_work_dir(spark, "history")
    write_replacing(versions.select(*H.HISTORY_COLUMNS), out_dir)
    return read_current(spark, out_dir)


def stage_scd2(spark: SparkSession, base: str, processed_at: str = "2025-04-01 00:00:00") -> DataFrame:
    """Candidate history rows: one per non-truncate change with a key."""
    ev = events(spark, base).where(F.col("op").isin("c", "u", "d", "r") & F.col("id").isNotNull())
    a = F.col("after")
    return ev.select(
        "id",
        a["name"].alias("name"),
        a["email"].alias("email"),
        a["phone"].alias("phone"),
        micros_to_timestamp(a["created_at"]).alias("created_at"),
        micros_to_timestamp(a["updated_at"]).alias("updated_at"),
        F.col("op").alias("operation"),
        "lsn",
        F.col("t").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.col("t").alias("cdc_timestamp"),
        F.col("first_kafka_timestamp").alias("kafka_timestamp"),
        F.lit(_ts(processed_at)).alias("processed_at"),
    )


def latest_per_key_op(spark: SparkSession, base: str) -> DataFrame:
    """Newest staged change per (key, operation).

    A ``max_by`` aggregation rather than a ranked window, so partial
    aggregation combines a hot key's changes before the shuffle.
    """
    s = stage_scd2(spark, base)
    cols = ["lsn", "name", "email", "phone", "created_at", "updated_at", "cdc_timestamp", "kafka_timestamp"]
    g = s.groupBy("id", "operation").agg(
        F.max_by(F.struct(*cols), F.struct("cdc_timestamp", "lsn")).alias("r")
    )
    return g.select("id", "operation", *[F.col(f"r.{c}").alias(c) for c in cols])


def truncate_time(spark: SparkSession, base: str) -> DataFrame:
    """Time of the first truncate (by lsn) and the number of truncates."""
    t = events(spark, base).where(F.col("op") == "t")
    return t.agg(
        F.min_by("t", "lsn").alias("truncate_time"), F.count(F.lit(1)).alias("truncates")
    )


def change_log_dedup(spark: SparkSession, base: str, out_dir: str | None = None, log: str = "change_messages") -> DataFrame:
    """One row per source change, with its copy count and offsets; written out."""
    dec = decoded_changes(spark, base, with_key=False, log=log)
    f = flatten(dec).where(F.col("lsn").isNotNull())
    g = f.groupBy("lsn").agg(
        F.min_by(
            F.struct("partition", "offset", "id", "operation", "cdc_timestamp", "kafka_timestamp"),
            F.struct("partition", "offset"),
        ).alias("r"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
    )
    out = g.select(
        "lsn",
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
        "last_offset",
        F.col("r.id").alias("id"),
        F.col("r.operation").alias("operation"),
        F.col("r.cdc_timestamp").alias("cdc_timestamp"),
        F.col("r.kafka_timestamp").alias("kafka_timestamp"),
        "copies",
    )
    out_dir = out_dir or new_work_dir(spark, "change-log")
    write_replacing(out, out_dir)
    return read_current(spark, out_dir)


def capture_filter(spark: SparkSession, base: str, include: tuple[str, ...] = ("public.customers",),
                   skipped: tuple[str, ...] = (), prefix: str = "cdc") -> DataFrame:
    """Keep listed source tables and unskipped operations; derive the topic name."""
    dec = decoded_changes(spark, base, with_key=False)
    e = F.col("env")
    f = flatten(dec, extra=[e["source"]["schema"].alias("_schema"), e["source"]["table"].alias("_table")])
    qualified = F.concat_ws(".", F.col("_schema"), F.col("_table"))
    keep = qualified.isin(*include)
    if skipped:
        keep = keep & ~F.col("operation").isin(*skipped)
    return f.where(keep).select(
        "partition",
        "offset",
        "id",
        "operation",
        F.concat_ws(".", F.lit(prefix), F.col("_schema"), F.col("_table")).alias("derived_topic"),
    )


def daily_churn(spark: SparkSession, base: str, start: str = "2025-03-01", end: str = "2025-03-31") -> DataFrame:
    """Creates, reads, updates, deletes, truncates and distinct keys per day from ``start`` to ``end``."""
    ev = events(spark, base).withColumn("day", F.to_date("t")).where(F.col("day").between(start, end))
    op = F.col("op")
    return ev.groupBy("day").agg(
        F.count_if(op == "c").alias("creates"),
        F.count_if(op == "r").alias("reads"),
        F.count_if(op == "u").alias("updates"),
        F.count_if(op == "d").alias("deletes"),
        F.count_if(op == "t").alias("truncates"),
        F.count_distinct(F.when(op != "t", F.col("id"))).alias("keys"),
    )


def capture_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    """Commit-to-connector and connector-to-broker lag per commit day."""
    ev = events(spark, base)
    capture = F.col("ts_ms") - F.col("source_ts_ms")
    delivery = F.unix_millis("first_kafka_timestamp") - F.col("ts_ms")
    ev = ev.select(
        F.to_date(F.timestamp_millis("source_ts_ms")).alias("day"),
        capture.alias("capture"),
        delivery.alias("delivery"),
    )
    return ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("capture").alias("capture_min"),
        F.max("capture").alias("capture_max"),
        F.avg("capture").alias("capture_mean"),
        F.min("delivery").alias("delivery_min"),
        F.max("delivery").alias("delivery_max"),
        F.avg("delivery").alias("delivery_mean"),
    )


def capture_lag_quantiles(spark: SparkSession, base: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate capture-lag percentiles per commit day (bounded memory)."""
    ev = events(spark, base).select(
        F.to_date(F.timestamp_millis("source_ts_ms")).alias("day"),
        (F.col("ts_ms") - F.col("source_ts_ms")).alias("lag_ms"),
    )
    g = ev.groupBy("day").agg(
        F.percentile_approx("lag_ms", list(qs), accuracy).alias("p"), F.count(F.lit(1)).alias("n")
    )
    q = F.array(*[F.lit(float(x)) for x in qs])
    z = g.select("day", "n", F.arrays_zip(q.alias("q"), F.col("p").alias("lag_ms")).alias("z"))
    return z.select("day", F.inline("z"), "n").select(
        "day", F.col("q").cast("double").alias("q"), F.col("lag_ms").cast("bigint").alias("lag_ms"), "n"
    )


def approx_distinct_changed_keys(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers changed per day."""
    ev = events(spark, base).withColumn("day", F.to_date("t"))
    return ev.groupBy("day").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("keys_est"),
        F.count(F.lit(1)).alias("events"),
    )


def hot_keys_topk(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most changes and their share of all changes."""
    ev = events(spark, base).where(F.col("op") != "t")
    total = ev.count()
    counts = ev.groupBy("id").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.desc("events"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "id",
        "events",
        (F.col("events") / F.lit(float(max(total, 1)))).alias("share"),
    )


def approx_hot_keys(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    """Heavy hitters: ids holding at least ``support`` of all events.

    A one-pass frequent-items sketch (``freqItems``, bounded memory per task,
    no false negatives) proposes at most ``1/support`` candidates; a second
    pass counts only those candidates exactly through a broadcast semi-join
    of that bounded list.
    """
    ev = events(spark, base).where(F.col("op") != "t").select("id")
    total = ev.count()
    cands = ev.stat.freqItems(["id"], support / 2).first()[0]
    cand_df = spark.createDataFrame([(int(c),) for c in cands if c is not None], "id bigint")
    counts = ev.join(F.broadcast(cand_df), "id", "left_semi").groupBy("id").agg(
        F.count(F.lit(1)).alias("est")
    )
    return counts.where(F.col("est") >= F.lit(support * total))


def changed_fields_per_update(spark: SparkSession, base: str) -> DataFrame:
    """Per column, how many updates actually changed it; plus none and all."""
    ev = events(spark, base).where(F.col("op") == "u")
    b, a = F.col("before"), F.col("after")
    cols = ["name", "email", "phone", "created_at", "updated_at"]
    flags = [(~b[c].eqNullSafe(a[c])).cast("int").alias(c) for c in cols]
    fl = ev.select(*flags)
    none = F.greatest(*[F.col(c) for c in cols if c != "updated_at"]) == 0
    agg = fl.agg(
        *[F.sum(c).alias(c) for c in cols],
        F.count_if(none).alias("(none)"),
        F.count(F.lit(1)).alias("(all)"),
    )
    names = cols + ["(none)", "(all)"]
    stacked = F.expr(
        "stack({n}, {pairs}) as (column, updates)".format(
            n=len(names), pairs=", ".join(f"'{c}', cast(`{c}` as bigint)" for c in names)
        )
    )
    return agg.select(stacked).select("column", F.coalesce("updates", F.lit(0)).cast("bigint").alias("updates"))


def email_change_audit(spark: SparkSession, base: str) -> DataFrame:
    """Updates that changed the e-mail, with old and new addresses."""
    ev = events(spark, base).where((F.col("op") == "u") & F.col("before").isNotNull())
    old, new = F.col("before.email"), F.col("after.email")
    return ev.where(~old.eqNullSafe(new)).select(
        "lsn",
        "id",
        F.col("t").alias("changed_at"),
        old.alias("old_email"),
        new.alias("new_email"),
        (_norm_text(old) == _norm_text(new)).alias("case_only"),
    )


def _norm_text(c):
    """Lower case with leading and trailing white space (any Unicode space) removed."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _rebuilt(spark, base):
    versions, _ = H.build_history(events(spark, base))
    return versions.checkpoint()


def customer_lifespans(spark: SparkSession, base: str, horizon: str = "2025-04-01 00:00:00") -> DataFrame:
    """Per id: versions, first seen, last close, live seconds, deletes, live now."""
    ev = events(spark, base)
    v = H.build_history(ev)[0]
    end = F.coalesce(F.col("valid_to"), F.lit(_ts(horizon)))
    live = (F.unix_micros(end) - F.unix_micros("valid_from")) / F.lit(1_000_000.0)
    per_id = v.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_seen"),
        F.when(F.count_if(F.col("valid_to").isNull()) > 0, F.lit(None)).otherwise(F.max("valid_to")).alias("last_closed"),
        F.sum(live).alias("live_seconds"),
        F.max(F.col("is_current").cast("int")).alias("_live"),
    )
    deletes = _closing_deletes(ev)
    return per_id.join(deletes, "id", "left").select(
        "id",
        "versions",
        "first_seen",
        F.col("last_closed").cast("timestamp").alias("last_closed"),
        "live_seconds",
        F.coalesce("deletes", F.lit(0)).cast("bigint").alias("deletes"),
        (F.col("_live") == 1).alias("currently_live"),
    )


def _closing_deletes(ev: DataFrame) -> DataFrame:
    """Per id, the ``d`` events that closed an open version.

    The state before an event is set by the previous event alone, so a delete
    closes a version exactly when the key's previous event in its epoch is a
    ``c``, ``r`` or ``u``.
    """
    marks = H.truncate_marks(ev)
    keyed = ev.where(F.col("op").isin("c", "u", "d", "r") & F.col("id").isNotNull()).select(
        "id", "lsn", "op", "t"
    )
    keyed, _ = H.assign_epoch(keyed, marks)
    kept = H.mark_versions(H.assign_split(keyed), None)
    closing = kept.where((F.col("op") == "d") & F.col("prev_op").isin("c", "r", "u"))
    return closing.groupBy("id").agg(F.count(F.lit(1)).alias("deletes"))


def version_count_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How many ids have 1, 2, 3-5, ... versions in the rebuilt history."""
    v = H.build_history(events(spark, base))[0]
    per = v.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    bucket = (
        F.when(n == 1, "1").when(n == 2, "2").when(n <= 5, "3-5").when(n <= 10, "6-10")
        .when(n <= 100, "11-100").when(n <= 1000, "101-1000").otherwise(">1000")
    )
    return per.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("ids"), F.sum("n").cast("bigint").alias("rows")
    )


def history_compact_noop_versions(spark: SparkSession, base: str) -> DataFrame:
    """Merge consecutive versions of a key whose business values are equal.

    A run starts where a version does not continue its predecessor (gap in
    validity or a changed value); a running sum of run starts numbers the
    runs, and each run is folded with ``min_by``/``max_by``.
    """
    v = H.build_history(events(spark, base))[0]
    w = Window.partitionBy("id").orderBy("lsn")
    same = F.lit(True)
    for c in ("name", "email", "phone", "created_at"):
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    continues = F.lag("valid_to").over(w).eqNullSafe(F.col("valid_from")) & F.lag("valid_to").over(w).isNotNull() & same
    v = v.withColumn("_start", F.when(continues, 0).otherwise(1))
    v = v.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = v.groupBy("id", "_run").agg(
        F.min_by(F.struct("lsn", "name", "email", "phone", "created_at", "valid_from"), F.col("lsn")).alias("f"),
        F.max_by(F.struct("updated_at", "valid_to", "is_current"), F.col("lsn")).alias("l"),
        F.count(F.lit(1)).alias("merged"),
    )
    return g.select(
        "id",
        F.col("f.lsn").alias("lsn"),
        F.col("f.name").alias("name"),
        F.col("f.email").alias("email"),
        F.col("f.phone").alias("phone"),
        F.col("f.created_at").alias("created_at"),
        F.col("l.updated_at").alias("updated_at"),
        F.col("f.valid_from").alias("valid_from"),
        F.col("l.valid_to").alias("valid_to"),
        F.col("l.is_current").alias("is_current"),
        "merged",
    )


def reload_gap_report(spark: SparkSession, base: str, window_minutes: int = 60) -> DataFrame:
    """Keys live before the first truncate that were not reloaded, or reloaded changed."""
    ev = events(spark, base)
    first = ev.where(F.col("op") == "t").agg(F.min_by(F.struct("lsn", "t"), "lsn").alias("m")).first()["m"]
    if first is None:
        return spark.createDataFrame([], "id bigint, issue string")
    t_lsn, t_time = first["lsn"], first["t"]
    v = H.build_history(ev.where(F.col("lsn") < t_lsn))[0]
    # Versions still open just before the truncate are the ones it closed.
    live = v.where(F.col("is_current")).select("id", "name", "email", "phone", "created_at")
    end = t_time + dt.timedelta(minutes=window_minutes)
    reload = ev.where(
        F.col("op").isin("c", "r") & (F.col("lsn") > t_lsn) & (F.col("t") >= F.lit(t_time)) & (F.col("t") <= F.lit(end))
    )
    a = F.col("after")
    first_reload = reload.groupBy("id").agg(
        F.min_by(
            F.struct(a["name"].alias("name"), a["email"].alias("email"), a["phone"].alias("phone"),
                     micros_to_timestamp(a["created_at"]).alias("created_at")),
            F.col("lsn"),
        ).alias("r")
    )
    j = live.join(first_reload, "id", "left")
    differs = F.lit(False)
    for c in ("name", "email", "phone", "created_at"):
        differs = differs | ~F.col(c).eqNullSafe(F.col("r")[c])
    issue = F.when(F.col("r").isNull(), "not_reloaded").when(differs, "changed")
    return j.select("id", issue.alias("issue")).where(F.col("issue").isNotNull())


def late_event_report(spark: SparkSession, base: str) -> DataFrame:
    """Changes that reached the log after a later (higher-``lsn``) change of their key."""
    return count_overtaking(change_log_dedup(spark, base).where(F.col("id").isNotNull()))


def late_event_report_at_scale(spark: SparkSession, base: str, split_rows: int = BLOCK_ROWS) -> DataFrame:
    """The same for the second connector's log, where one customer has most of the late changes.

    Keys of more than ``split_rows`` changes are counted in blocks.
    """
    log = change_log_dedup(spark, base, log="late_messages")
    return count_overtaking(log.where(F.col("id").isNotNull()), split_rows)
