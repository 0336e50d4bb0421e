"""Shared inputs for the jobs: the catalog, decoded messages and change events.

Every job takes ``base``, the folder that holds the tables, and reads only
what it needs from it.  Change events are decoded once per job and
checkpointed to the session's checkpoint folder, so later actions and a lost
executor never repeat the Python decoding step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changeline.operators import decode, envelope
from changeline.session import checkpoint_root, configure
from changeline.sources import tables


def prepare(spark: SparkSession) -> SparkSession:
    configure(spark)
    checkpoint_root(spark)
    return spark


def catalog(spark: SparkSession, base: str) -> dict[int, str]:
    return decode.load_catalog(tables.read_catalog(spark, base))


def decoded_changes(spark: SparkSession, base: str, with_key: bool = True, log: str = "change_messages",
                    shape: T.StructType = envelope.ENVELOPE_SHAPE) -> DataFrame:
    """Decoded envelopes of the change topic (every row, damaged ones too), from the table ``log``."""
    prepare(spark)
    return envelope.decode_changes(tables.read_messages(spark, base, log), catalog(spark, base),
                                   with_key=with_key, shape=shape)


def events(spark: SparkSession, base: str, log: str = "change_messages") -> DataFrame:
    """One event per source change, checkpointed (see ``change_events``)."""
    dec = decoded_changes(spark, base, with_key=False, log=log)
    return envelope.change_events(dec).checkpoint()


def history_events(spark: SparkSession, base: str) -> DataFrame:
    """The events with only what a history needs of them, checkpointed: no old rows and no positions in the log."""
    dec = decoded_changes(spark, base, with_key=False, shape=envelope.HISTORY_SHAPE)
    return envelope.change_events(dec).select("lsn", "id", "op", "t", "kafka_timestamp", "after", "source_ts_ms").checkpoint()
