"""Jobs over the message log: frames, schema lookup, decoding and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeline.functions import frames
from changeline.operators import decode, envelope
from changeline.operators.decode import DecodeSpec, decode_frames
from changeline.plans.common import catalog, decoded_changes, prepare
from changeline.sources import tables
from changeline.sources.tables import CHANGE_TOPIC

# Caller-supplied shape for typed decoding: the operation, the connector time
# and the key and contact fields of the new row image.
TYPED_SHAPE = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField(
            "after",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("email", T.StringType()),
                    T.StructField("phone", T.StringType()),
                ]
            ),
        ),
    ]
)

# Envelope as most readers want it: row images without phone, and the
# source block without transaction fields.
ROW5 = T.StructType([f for f in envelope.ROW_SHAPE.fields if f.name != "phone"])
SOURCE7 = T.StructType(
    [f for f in envelope.SOURCE_SHAPE.fields if f.name in ("version", "connector", "name", "ts_ms", "db", "schema", "table")]
)
ENVELOPE5 = T.StructType(
    [
        T.StructField("before", ROW5),
        T.StructField("after", ROW5),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("source", SOURCE7),
    ]
)

OP_LSN = T.StructType(
    [T.StructField("op", T.StringType()), T.StructField("source", T.StructType([T.StructField("lsn", T.LongType())]))]
)

# Decoding that only needs to know whether the body is one whole datum.
NO_FIELDS = T.StructType([])


def _messages(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return tables.read_messages(spark, base)


FRAME_SPLIT_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN octet_length(value) < 5 THEN 'too_short'
            WHEN substr(hex(value), 1, 2) <> '00' THEN 'bad_magic'
            ELSE 'ok' END AS status,
       CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
            THEN CAST(('0x' || substr(hex(value), 3, 8)) AS UBIGINT)::BIGINT END AS schema_id
FROM change_messages
"""


def frame_split(spark: SparkSession, base: str) -> DataFrame:
    """Header fields and body of every message value (JVM expressions only)."""
    m = _messages(spark, base)
    status = frames.frame_status("value")
    ok = status == frames.FRAME_OK
    return m.select(
        "topic",
        "partition",
        "offset",
        status.alias("status"),
        F.when(ok, frames.frame_schema_id("value")).alias("schema_id"),
        F.when(ok, frames.frame_body("value")).alias("body"),
    )


def schema_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Writer schema of each well-framed message; unknown ids are flagged."""
    split = frame_split(spark, base).where(F.col("status") == frames.FRAME_OK)
    cat = tables.read_catalog(spark, base).select(
        "schema_id", "subject", "version", "schema_json", F.lit(True).alias("found")
    )
    n = cat.count()
    if n <= decode.MAX_CATALOG_SCHEMAS:
        cat = F.broadcast(cat)
    return split.join(cat, "schema_id", "left").select(
        "topic",
        "partition",
        "offset",
        "schema_id",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "subject",
        "version",
        "schema_json",
    )


def _decode_topic(spark, base, shape, topic=CHANGE_TOPIC, extra=()):
    m = _messages(spark, base)
    if topic is not None:
        m = m.where(F.col("topic") == topic)
    m = m.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"), "value", *extra)
    return decode_frames(m, catalog(spark, base), [DecodeSpec("value", shape, "")])


def decode_typed(spark: SparkSession, base: str) -> DataFrame:
    """Decode change values into a caller-supplied struct (fields by name)."""
    return _decode_topic(spark, base, TYPED_SHAPE).select("partition", "offset", "data")


def drop_undecoded(spark: SparkSession, base: str) -> DataFrame:
    """Typed decoding without the rows whose payload is NULL."""
    return decode_typed(spark, base).where(F.col("data").isNotNull())


def expand_struct(spark: SparkSession, base: str) -> DataFrame:
    """Lift the decoded row image's fields to columns."""
    d = decode_typed(spark, base).where(F.col("data").isNotNull() & F.col("data.after").isNotNull())
    return d.select("partition", "offset", "data.after.*")


def decode_map(spark: SparkSession, base: str) -> DataFrame:
    """Schema-less decoding of every whole frame (any topic) into a text map."""
    d = _decode_topic(spark, base, decode.MAP_OF_TEXT, topic=None)
    return d.where(F.col("error").isNull() & F.col("data").isNotNull()).select(
        "topic", "partition", "offset", "data"
    )


def expand_map(spark: SparkSession, base: str, keys: tuple[str, ...] = ("op", "ts_ms", "after")) -> DataFrame:
    """Lift requested map entries to columns; absent keys give NULL."""
    d = decode_map(spark, base)
    return d.select("topic", "partition", "offset", *[F.try_element_at("data", F.lit(k)).alias(k) for k in keys])


def decode_inferred(spark: SparkSession, base: str, schema_id: int = 3) -> DataFrame:
    """Decode change values into the Spark shape inferred from one schema id."""
    cat = catalog(spark, base)
    shape = decode.infer_shape(cat, schema_id)
    m = _messages(spark, base).where(F.col("topic") == CHANGE_TOPIC).select("partition", "offset", "value")
    return decode_frames(m, cat, [DecodeSpec("value", shape, "")]).select("partition", "offset", "data")


def decode_mixed_schemas(spark: SparkSession, base: str) -> DataFrame:
    """Frames of either envelope version in one shape (newest row record)."""
    d = _decode_topic(spark, base, envelope.ENVELOPE_SHAPE)
    d = d.where(F.col("error").isNull() & F.col("data").isNotNull() & F.col("schema_id").isin(2, 3))
    a = F.col("data.after")
    return d.select(
        "partition",
        "offset",
        "schema_id",
        F.col("data.op").alias("op"),
        *[a[c].alias(f"after_{c}") for c in ("id", "name", "email", "created_at", "updated_at", "phone")],
    )


def decode_envelope(spark: SparkSession, base: str) -> DataFrame:
    """The five envelope fields of every change message (NULL when not whole)."""
    d = _decode_topic(spark, base, ENVELOPE5)
    return d.select(
        "partition",
        "offset",
        *[F.col("data")[c].alias(c) for c in ("before", "after", "op", "ts_ms", "source")],
    )


def _op_lsn(spark, base):
    d = _decode_topic(spark, base, OP_LSN)
    return d.select(
        "partition", "offset", F.col("data.op").alias("op"), F.col("data.source.lsn").alias("lsn"), "error"
    )


def decode_on_error_null(spark: SparkSession, base: str) -> DataFrame:
    """Every row kept; failures carry NULL results and an error class."""
    return decode.on_error_null(_op_lsn(spark, base))


def decode_on_error_skip(spark: SparkSession, base: str) -> DataFrame:
    """Only whole frames; failed, NULL and empty values are dropped."""
    d = _op_lsn(spark, base)
    return d.where(F.col("error").isNull() & F.col("op").isNotNull()).drop("error")


def decode_on_error_raise(spark: SparkSession, base: str) -> DataFrame:
    """Fails on the first damaged value, naming its partition and offset."""
    return decode.on_error_raise(_op_lsn(spark, base)).drop("error")


def decode_error_report(spark: SparkSession, base: str) -> DataFrame:
    """Every message (any topic) that failed to decode, as a table."""
    m = _messages(spark, base).select(
        "topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"), "value"
    )
    d = decode_frames(m, catalog(spark, base), [DecodeSpec("value", NO_FIELDS, "")])
    return d.where(F.col("error").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "kafka_timestamp",
        "error",
        frames.frame_schema_id("value").alias("schema_id"),
        frames.frame_length("value").alias("length"),
        frames.hex_preview("value", 20).alias("preview"),
    )


def decode_summary(spark: SparkSession, base: str) -> DataFrame:
    """Totals, successes, errors and success rate of decoding the change topic."""
    d = _decode_topic(spark, base, NO_FIELDS)
    agg = d.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("error").isNull()).alias("successes"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
    )
    # Exact decimal arithmetic, so halves round up as written.
    rate = F.round(F.try_divide(F.col("successes").cast("decimal(38,0)") * 100, F.col("total")), 2)
    return agg.select("total", "successes", "errors", rate.cast("double").alias("success_rate"))


def message_key_ids(spark: SparkSession, base: str) -> DataFrame:
    """Customer id encoded in each change message key."""
    m = _messages(spark, base).where(F.col("topic") == CHANGE_TOPIC).select("partition", "offset", "key")
    d = decode_frames(m, catalog(spark, base), [DecodeSpec("key", envelope.KEY_SHAPE, "key_")])
    return d.select(
        "partition", "offset", F.col("key_data.id").alias("key_id"), F.col("key_data.id").cast("string").alias("key_text")
    )


def flatten_envelope(spark: SparkSession, base: str) -> DataFrame:
    """One flat change per whole frame of the change topic."""
    return envelope.flatten(decoded_changes(spark, base, with_key=False))


def record_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Record position, broker time and key id beside the decoded op and lsn."""
    m = _messages(spark, base).select(
        "topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"), "key", "value"
    )
    d = decode_frames(
        m,
        catalog(spark, base),
        [DecodeSpec("value", OP_LSN, ""), DecodeSpec("key", envelope.KEY_SHAPE, "key_")],
    )
    change = F.col("topic") == CHANGE_TOPIC
    return d.select(
        "topic",
        "partition",
        "offset",
        "kafka_timestamp",
        F.when(change, F.col("key_data.id")).alias("key_id"),
        F.when(change, F.col("data.op")).alias("op"),
        F.when(change, F.col("data.source.lsn")).alias("lsn"),
    )


def route_operations(spark: SparkSession, base: str) -> DataFrame:
    """Split flat changes into truncate, update, delete and insert routes."""
    f = flatten_envelope(spark, base)
    op = F.col("operation")
    route = (
        F.when(op == "t", "truncate")
        .when(op == "u", "update")
        .when(op == "d", "delete")
        .when(op.isin("c", "r"), "insert")
    )
    return f.select("partition", "offset", "id", "operation", route.alias("route"), "lsn").where(
        F.col("route").isNotNull()
    )


def operation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the change topic per decoded operation (NULL is a group)."""
    d = _decode_topic(spark, base, OP_LSN)
    return d.groupBy(F.col("data.op").alias("operation")).agg(F.count(F.lit(1)).alias("changes"))


SCHEMA_VERSION_MIX_SQL = """
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(('0x' || substr(hex(value), 3, 8)) AS UBIGINT)::BIGINT AS schema_id,
       count(*) AS messages
FROM change_messages
WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
GROUP BY ALL
"""


def schema_version_mix(spark: SparkSession, base: str) -> DataFrame:
    """Messages per topic, broker day and writer schema id (header only)."""
    m = _messages(spark, base)
    ok = frames.frame_status("value") == frames.FRAME_OK
    return (
        m.where(ok)
        .groupBy("topic", F.to_date("timestamp").alias("day"), frames.frame_schema_id("value").alias("schema_id"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


MESSAGE_OFFSET_RANGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM change_messages WHERE topic = 'cdc.public.customers'),
p AS (SELECT "partition", "offset", min("timestamp") AS t0, max("timestamp") AS t1,
             max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nul
      FROM r GROUP BY ALL)
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min(t0) AS first_time, max(t1) AS last_time, sum(nul)::BIGINT AS null_values
FROM p GROUP BY "partition"
"""


def message_offset_range(spark: SparkSession, base: str, ranges: DataFrame | None = None) -> DataFrame:
    """Summary per partition of an offset range of the change topic.

    ``ranges`` (``partition, start, end``) defaults to the whole topic.
    """
    m = _messages(spark, base)
    if ranges is None:
        ranges = (
            m.where(F.col("topic") == CHANGE_TOPIC)
            .groupBy("partition")
            .agg(F.min("offset").alias("start"), (F.max("offset") + 1).alias("end"))
        )
    r = tables.bounded_messages(m, ranges)
    per_offset = r.groupBy("partition", "offset").agg(
        F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"), F.max(F.col("value").isNull().cast("int")).alias("nul")
    )
    return per_offset.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
        F.sum("nul").cast("bigint").alias("null_values"),
    )


PARTITION_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM change_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""


def partition_offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Missing offsets within each topic partition.

    A window per (topic, partition) over distinct offsets; partitions are
    the unit of a log's parallelism and are sized by its producer, so one
    window task per partition mirrors the log's own layout.
    """
    from pyspark.sql import Window

    m = _messages(spark, base).select("topic", "partition", "offset").distinct()
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    nxt = F.lead("offset").over(w)
    g = m.withColumn("_next", nxt).where(F.col("_next") - F.col("offset") > 1)
    return g.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def heartbeat_gaps(spark: SparkSession, base: str, threshold_minutes: float = 30.0) -> DataFrame:
    """Silent periods of the connector, from gaps between heartbeat times."""
    from pyspark.sql import Window

    from changeline.sources.tables import HEARTBEAT_TOPIC

    shape = T.StructType([T.StructField("ts_ms", T.LongType())])
    d = _decode_topic(spark, base, shape, topic=HEARTBEAT_TOPIC)
    hb = (
        d.where(F.col("error").isNull() & (F.col("schema_id") == 5) & F.col("data.ts_ms").isNotNull())
        .select(frames.millis_to_timestamp(F.col("data.ts_ms")).alias("a"))
        .distinct()
    )
    # Heartbeats are a thin, fixed-rate stream (one every few minutes), so a
    # single ordered window over them stays small at any table size.
    w = Window.orderBy("a")
    g = hb.withColumn("b", F.lead("a").over(w))
    minutes = (F.unix_micros("b") - F.unix_micros("a")) / F.lit(60_000_000.0)
    return g.where(minutes > threshold_minutes).select(
        F.col("a").alias("gap_start"), F.col("b").alias("gap_end"), minutes.alias("gap_minutes")
    )


TOPIC_COMPACTION_SQL = """
WITH r AS (SELECT DISTINCT * FROM change_messages WHERE topic = 'cdc.public.customers' AND key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn FROM r)
SELECT key, value, "partition", "offset", "timestamp" FROM l WHERE rn = 1 AND value IS NOT NULL
"""


def topic_compaction(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Keep each key's latest record; drop keys whose latest is a tombstone.

    A partial aggregation per key bytes (``max_by``), so a hot key is
    combined map-side.  When ``out_dir`` is given the compacted topic is
    written there in the log's schema and read back.
    """
    m = _messages(spark, base).where((F.col("topic") == CHANGE_TOPIC) & F.col("key").isNotNull()).distinct()
    latest = m.groupBy("key").agg(
        F.max_by(F.struct("value", "partition", "offset", "timestamp"), F.struct("offset", "partition")).alias("r")
    )
    out = latest.where(F.col("r.value").isNotNull()).select(
        "key", F.col("r.value").alias("value"), F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"), F.col("r.timestamp").alias("timestamp"),
    )
    if out_dir is None:
        return out
    from changeline.sources.folders import current_run, write_replacing

    write_replacing(
        out.select("key", "value", F.lit(CHANGE_TOPIC).alias("topic"), "partition", "offset", "timestamp",
                   F.lit(0).alias("timestampType")),
        out_dir,
    )
    return spark.read.schema(tables.MESSAGE_SCHEMA).parquet(current_run(spark, out_dir)).select(
        "key", "value", "partition", "offset", "timestamp")
