"""Change envelopes: decode, flatten and reduce to one event per source change.

A change envelope holds ``before`` and ``after`` row images, ``op``, the
connector's processing time ``ts_ms`` and a ``source`` block whose ``lsn``
orders every change of the source database.  Fields are matched by name, so
older and newer envelope layouts decode into the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeline.functions.frames import micros_to_timestamp, millis_to_timestamp
from changeline.operators.decode import DecodeSpec, decode_frames
from changeline.sources.tables import CHANGE_TOPIC

ROW_SHAPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.LongType()),
        T.StructField("updated_at", T.LongType()),
        T.StructField("phone", T.StringType()),
    ]
)

SOURCE_SHAPE = T.StructType(
    [
        T.StructField(n, t)
        for n, t in [
            ("version", T.StringType()),
            ("connector", T.StringType()),
            ("name", T.StringType()),
            ("ts_ms", T.LongType()),
            ("snapshot", T.StringType()),
            ("db", T.StringType()),
            ("schema", T.StringType()),
            ("table", T.StringType()),
            ("txId", T.LongType()),
            ("lsn", T.LongType()),
        ]
    ]
)

ENVELOPE_SHAPE = T.StructType(
    [
        T.StructField("before", ROW_SHAPE),
        T.StructField("after", ROW_SHAPE),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("source", SOURCE_SHAPE),
    ]
)

# What a history needs of an envelope; ``change_events`` takes this shape as well.
HISTORY_SHAPE = T.StructType(
    [
        T.StructField("before", T.StructType([ROW_SHAPE["id"]])),
        *[ENVELOPE_SHAPE[n] for n in ("after", "op", "ts_ms")],
        T.StructField("source", T.StructType([SOURCE_SHAPE[n] for n in ("ts_ms", "schema", "table", "lsn")])),
    ]
)

KEY_SHAPE = T.StructType([T.StructField("id", T.LongType())])

OPERATIONS = ("c", "u", "d", "r", "t")

VALUE_COLUMNS = ["name", "email", "phone", "created_at", "updated_at"]


def decode_changes(messages: DataFrame, catalog: dict[int, str], topic: str | None = CHANGE_TOPIC,
                   with_key: bool = True, shape: T.StructType = ENVELOPE_SHAPE) -> DataFrame:
    """Decode the envelope (and the key) of each message of ``topic``.

    Output: ``topic, partition, offset, kafka_timestamp, value_length,
    key_id, schema_id, error, env``.  Damaged values keep their row with a
    NULL ``env`` and an error class; NULL and empty values have neither.
    """
    m = messages
    if topic is not None:
        m = m.where(F.col("topic") == topic)
    cols = [
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("value"),
    ]
    specs = [DecodeSpec("value", shape, "")]
    if with_key:
        cols.append(F.col("key"))
        specs.append(DecodeSpec("key", KEY_SHAPE, "key_"))
    out = decode_frames(m.select(*cols), catalog, specs)
    out = out.withColumnRenamed("data", "env")
    keep = ["topic", "partition", "offset", "kafka_timestamp", "schema_id", "error", "env"]
    if with_key:
        out = out.withColumn("key_id", F.col("key_data.id"))
        keep.insert(4, "key_id")
    return out.select(*keep)


def flatten(decoded: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One flat change per whole frame.

    ``id`` comes from ``after``, else ``before``; values come from ``after``
    only, so deletes and truncates carry NULL values; times are converted
    from integer epochs exactly.
    """
    e = F.col("env")
    return decoded.where(F.col("error").isNull() & e.isNotNull()).select(
        "partition",
        "offset",
        F.coalesce(e["after"]["id"], e["before"]["id"]).alias("id"),
        e["after"]["name"].alias("name"),
        e["after"]["email"].alias("email"),
        e["after"]["phone"].alias("phone"),
        micros_to_timestamp(e["after"]["created_at"]).alias("created_at"),
        micros_to_timestamp(e["after"]["updated_at"]).alias("updated_at"),
        e["op"].alias("operation"),
        millis_to_timestamp(e["ts_ms"]).alias("cdc_timestamp"),
        F.col("kafka_timestamp"),
        e["source"]["lsn"].alias("lsn"),
        *extra,
    )


def change_events(decoded: DataFrame) -> DataFrame:
    """One event per source change (distinct ``source.lsn``).

    Whole frames with a known operation are grouped by ``lsn``; the copy with
    the lowest ``(partition, offset)`` supplies the values, ``kafka_timestamp``
    is the earliest broker time among the copies, ``copies`` counts them and
    ``last_offset`` is the greatest offset.  The grouping is a partial
    aggregation, so redeliveries are combined before the shuffle.

    Output columns: ``lsn, id, op, t, partition, offset,
    first_kafka_timestamp, last_offset, copies, kafka_timestamp, before, after, ts_ms, source_ts_ms, source_schema,
    source_table``.
    """
    e = F.col("env")
    whole = decoded.where(
        F.col("error").isNull() & e.isNotNull() & e["op"].isin(*OPERATIONS) & e["source"]["lsn"].isNotNull()
    ).select(
        e["source"]["lsn"].alias("lsn"),
        F.struct(
            F.col("partition"),
            F.col("offset"),
            F.col("kafka_timestamp").alias("broker_time"),
        ).alias("pos"),
        F.struct(
            F.coalesce(e["after"]["id"], e["before"]["id"]).alias("id"),
            e["op"].alias("op"),
            e["ts_ms"].alias("ts_ms"),
            e["source"]["ts_ms"].alias("source_ts_ms"),
            e["source"]["schema"].alias("source_schema"),
            e["source"]["table"].alias("source_table"),
            e["before"].alias("before"),
            e["after"].alias("after"),
        ).alias("v"),
        F.col("offset"),
        F.col("kafka_timestamp"),
    )
    g = whole.groupBy("lsn").agg(
        F.min_by(F.struct("pos", "v"), F.struct(F.col("pos.partition"), F.col("pos.offset"))).alias("first"),
        F.min("kafka_timestamp").alias("kafka_timestamp"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select(
        "lsn",
        F.col("first.v.id").alias("id"),
        F.col("first.v.op").alias("op"),
        millis_to_timestamp(F.col("first.v.ts_ms")).alias("t"),
        F.col("first.pos.partition").alias("partition"),
        F.col("first.pos.offset").alias("offset"),
        F.col("first.pos.broker_time").alias("first_kafka_timestamp"),
        "last_offset",
        "copies",
        "kafka_timestamp",
        F.col("first.v.before").alias("before"),
        F.col("first.v.after").alias("after"),
        F.col("first.v.ts_ms").alias("ts_ms"),
        F.col("first.v.source_ts_ms").alias("source_ts_ms"),
        F.col("first.v.source_schema").alias("source_schema"),
        F.col("first.v.source_table").alias("source_table"),
    )


def version_columns(ev: DataFrame) -> DataFrame:
    """The new-version values an event carries (from ``after``)."""
    a = F.col("after")
    return ev.select(
        "*",
        a["name"].alias("name"),
        a["email"].alias("email"),
        a["phone"].alias("phone"),
        micros_to_timestamp(a["created_at"]).alias("created_at"),
        micros_to_timestamp(a["updated_at"]).alias("updated_at"),
    )
