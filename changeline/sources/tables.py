"""Readers for the message log, the schema catalog and the source exports.

The message log has the column layout of Spark's Kafka source (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), so the same jobs run on ``format("kafka")`` where that
source is installed and on Parquet copies of a topic elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_TOPIC = "cdc.public.customers"
HEARTBEAT_TOPIC = "__heartbeat.cdc"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_messages(spark: SparkSession, base: str, log: str = "change_messages") -> DataFrame:
    """A message log as a batch, with its fixed Kafka-source schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(base, log))


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "writer_schemas")


def read_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_snapshots")


def read_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_history")


def bounded_messages(messages: DataFrame, ranges: DataFrame, topic: str = CHANGE_TOPIC) -> DataFrame:
    """Rows of ``topic`` whose offset lies in ``[start, end)`` of their partition.

    ``ranges`` has one row per partition (``partition``, ``start``, ``end``),
    so it is bounded by the topic's partition count and is broadcast.
    """
    r = F.broadcast(ranges.select("partition", "start", "end"))
    m = messages.where(F.col("topic") == topic)
    return (
        m.join(r, "partition")
        .where((F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end")))
        .drop("start", "end")
    )


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages as a stream of the Parquet files in a folder, or of a single file.

    The last name stands in braces, as a pattern that matches only itself:
    Spark takes a plain path for a folder.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = path.rsplit("/", 1)
    return reader.parquet(f"{folder}/{{{name}}}")
