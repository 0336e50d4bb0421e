"""Column expressions for framed messages and CDC time columns.

A framed message is byte 0x00, a 4-byte big-endian unsigned schema id, then
one Avro datum.  Everything here is a built-in Spark expression, so it runs
inside whole-stage code generation and before any Python decoding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_EMPTY = "empty"
FRAME_TOO_SHORT = "too_short"
FRAME_BAD_MAGIC = "bad_magic"
FRAME_OK = "ok"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frame_length(value) -> Column:
    return F.octet_length(_col(value))


def frame_status(value) -> Column:
    """'empty' for NULL or zero bytes, 'too_short' for 1-4 bytes,
    'bad_magic' when byte 0 is not 0x00, else 'ok'."""
    v = _col(value)
    n = F.octet_length(v)
    return (
        F.when(v.isNull() | (n == 0), F.lit(FRAME_EMPTY))
        .when(n < 5, F.lit(FRAME_TOO_SHORT))
        .when(F.hex(F.substring(v, 1, 1)) != F.lit("00"), F.lit(FRAME_BAD_MAGIC))
        .otherwise(F.lit(FRAME_OK))
    )


def frame_schema_id(value) -> Column:
    """Bytes 1-4 as an unsigned big-endian number, NULL under 5 bytes."""
    v = _col(value)
    return F.when(
        F.octet_length(v) >= 5,
        F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint"),
    )


def frame_body(value) -> Column:
    """The bytes after the 5-byte header."""
    return F.substring(_col(value), 6, 2147483647)


def hex_preview(value, n: int = 20) -> Column:
    """Lower-case hex of the first ``n`` bytes (all when shorter)."""
    return F.lower(F.hex(F.substring(_col(value), 1, n)))


def micros_to_timestamp(c) -> Column:
    """Epoch microseconds to timestamp, exactly (no floating point)."""
    return F.timestamp_micros(_col(c))


def millis_to_timestamp(c) -> Column:
    """Epoch milliseconds to timestamp, exactly."""
    return F.timestamp_millis(_col(c))


def timestamp_to_millis(c) -> Column:
    return F.unix_millis(_col(c))


def frame_header(schema_id) -> Column:
    """The 5-byte header for a schema id column or literal."""
    sid = _col(schema_id) if not isinstance(schema_id, int) else F.lit(schema_id)
    return F.concat(F.unhex(F.lit("00")), F.unhex(F.lpad(F.hex(sid.cast("bigint")), 8, "0")))
