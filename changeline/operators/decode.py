"""Decoding framed Avro message columns as Spark jobs.

The schema catalog (schema id -> Avro schema text) is small and bounded: it is
checked for size, collected once on the driver and shipped with the task
closure.  Each task decodes an Arrow batch at a time inside ``mapInArrow``, all
messages of one schema together; header checks, flattening
and the error policies stay in JVM expressions around that step.

Error classes, checked in this order:

* ``too_short``      1 to 4 bytes
* ``bad_magic``      byte 0 is not 0x00
* ``unknown_schema`` the schema id is not in the catalog
* ``bad_body``       the body is not exactly one datum of the writer schema

A NULL or zero-byte value is not an error: it decodes to NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from changeline.functions import avro
from changeline.functions.avro_columns import Bodies, NeedsRows, gather

TOO_SHORT = "too_short"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"
ERROR_CLASSES = (TOO_SHORT, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY)

# Largest schema catalog that is shipped to tasks with the decode closure.
MAX_CATALOG_SCHEMAS = 100_000

MAP_OF_TEXT = T.MapType(T.StringType(), T.StringType())


def load_catalog(catalog: DataFrame, max_schemas: int = MAX_CATALOG_SCHEMAS) -> dict[int, str]:
    """Collect ``schema_id -> schema_json`` after checking the catalog's size."""
    pairs = catalog.select("schema_id", "schema_json").where(F.col("schema_id").isNotNull())
    n = pairs.count()
    if n > max_schemas:
        raise ValueError(f"schema catalog has {n} schemas, more than {max_schemas}")
    return {int(r[0]): r[1] for r in pairs.collect()}


# ---------------------------------------------------------------------------
# Conversion of decoded Python values to a requested Spark shape
# ---------------------------------------------------------------------------


def _converter(dtype: T.DataType):
    """Build ``convert(value)`` that fits a decoded value to ``dtype``.

    Structs keep only the requested fields, matched by name; a field the
    writer lacks becomes NULL.  A value of an incompatible type becomes NULL.
    """
    if isinstance(dtype, T.StructType):
        fields = [(f.name, _converter(f.dataType)) for f in dtype.fields]

        def conv(v):
            if not isinstance(v, dict):
                return None
            return {name: c(v.get(name)) for name, c in fields}

        return conv
    if isinstance(dtype, T.MapType):
        vconv = _converter(dtype.valueType)

        def conv(v):
            if not isinstance(v, dict):
                return None
            return [(k, vconv(x)) for k, x in v.items()]

        return conv
    if isinstance(dtype, T.ArrayType):
        econv = _converter(dtype.elementType)

        def conv(v):
            if not isinstance(v, list):
                return None
            return [econv(x) for x in v]

        return conv
    if isinstance(dtype, T.StringType):
        return avro.as_text
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return lambda v: v if isinstance(v, int) and not isinstance(v, bool) else None
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return lambda v: float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if isinstance(dtype, T.BooleanType):
        return lambda v: v if isinstance(v, bool) else None
    if isinstance(dtype, T.BinaryType):
        return lambda v: bytes(v) if isinstance(v, (bytes, bytearray)) else None
    raise TypeError(f"unsupported decode target type {dtype.simpleString()}")


class _FrameDecoder:
    """Decodes columns of framed messages into one shape, within a task."""

    def __init__(self, schemas: dict[int, str], shape: T.DataType):
        self.schemas, self.convert, self.type = schemas, _converter(shape), to_arrow_type(shape)
        self.parsed: dict[int, tuple] = {}

    def _schema(self, sid: int):
        """Parsed schema and row reader, or None if the catalog lacks the id."""
        if sid not in self.parsed:
            node = avro.parse_schema(self.schemas[sid]) if sid in self.schemas else None
            self.parsed[sid] = None if node is None else (node, avro.compile_reader(node))
        return self.parsed[sid]

    def decode(self, frames: pa.Array) -> list[pa.Array]:
        """Schema ids, error classes and data of a column of messages.

        Messages of one schema are decoded together; only those that this
        can't do, or finds damaged, are read one by one.
        """
        n = len(frames)
        frames = frames.cast(pa.large_binary())
        _, offsets, data = frames.buffers()
        ends = np.frombuffer(offsets, np.int64)[frames.offset : frames.offset + n + 1] if n else np.zeros(1, np.int64)
        data = np.frombuffer(data or b"", np.uint8)
        start, end = ends[:-1], ends[1:]
        size = np.where(frames.is_valid().to_numpy(zero_copy_only=False), end - start, 0)
        error = np.full(n, -1)
        error[(size > 0) & (size < 5)] = ERROR_CLASSES.index(TOO_SHORT)
        framed = np.flatnonzero(size >= 5)
        magic = data[start[framed]] == 0
        error[framed[~magic]] = ERROR_CLASSES.index(BAD_MAGIC)
        framed = framed[magic]
        sids = np.full(n, -1)
        sids[framed] = sum(data[start[framed] + 1 + i].astype(np.int64) << (24 - 8 * i) for i in range(4))

        parts, source, total = [], np.full(n, -1), 0
        for sid in np.unique(sids[framed]).tolist():
            rows = np.flatnonzero(sids == sid)
            schema = self._schema(sid)
            if schema is None:
                error[rows] = ERROR_CLASSES.index(UNKNOWN_SCHEMA)
                continue
            node, reader = schema
            bodies = Bodies(data, start[rows] + 5, end[rows])
            try:
                parts.append(bodies.decode(node, self.type))
                source[rows] = np.arange(total, total + len(rows))
                total += len(rows)
                rows = rows[bodies.odd]
            except NeedsRows:
                pass
            if len(rows):
                values = []
                for row in rows:
                    try:
                        values.append(self.convert(avro.decode_datum(reader, data[start[row] + 5 : end[row]].tobytes())))
                    except avro.AvroError:
                        values.append(None)
                        error[row] = ERROR_CLASSES.index(BAD_BODY)
                parts.append(pa.array(values, type=self.type))
                source[rows] = np.arange(total, total + len(rows))
                total += len(rows)
        names = pa.array(ERROR_CLASSES, pa.string())
        return [pa.array(sids, mask=sids < 0), names.take(pa.array(error, mask=error < 0)), gather(parts, source, self.type)]


@dataclass(frozen=True)
class DecodeSpec:
    """Decode one binary column into ``shape``.

    ``prefix`` names the three output columns: ``{prefix}schema_id``,
    ``{prefix}error`` and ``{prefix}data``.
    """

    column: str
    shape: T.DataType
    prefix: str = ""


def decode_frames(df: DataFrame, catalog: dict[int, str], specs: list[DecodeSpec]) -> DataFrame:
    """Add schema id, error class and decoded data columns for each spec.

    One Python pass decodes every requested column of a row, so a message key
    and value cost a single Arrow round trip.  Input rows are kept as they
    are; select the needed columns before calling this.
    """
    in_schema = df.schema
    extra = []
    for s in specs:
        extra += [
            T.StructField(f"{s.prefix}schema_id", T.LongType()),
            T.StructField(f"{s.prefix}error", T.StringType()),
            T.StructField(f"{s.prefix}data", s.shape),
        ]
    out_schema = T.StructType(list(in_schema.fields) + extra)
    positions = [in_schema.fieldNames().index(s.column) for s in specs]
    shapes = [s.shape for s in specs]
    schemas = dict(catalog)

    def run(batches):
        decoders = [_FrameDecoder(schemas, shape) for shape in shapes]
        for batch in batches:
            arrays = list(batch.columns)
            for pos, decoder in zip(positions, decoders):
                arrays += decoder.decode(batch.column(pos))
            yield pa.RecordBatch.from_arrays(arrays, names=out_schema.fieldNames())

    return df.mapInArrow(run, out_schema)


# ---------------------------------------------------------------------------
# Error policies
# ---------------------------------------------------------------------------


def on_error_null(decoded: DataFrame, prefix: str = "") -> DataFrame:
    """Default policy: keep every row; failures carry NULL data and an error."""
    return decoded


def on_error_skip(decoded: DataFrame, prefix: str = "") -> DataFrame:
    """Drop failed rows and rows whose value was NULL or empty."""
    return decoded.where(F.col(f"{prefix}error").isNull() & F.col(f"{prefix}data").isNotNull())


def on_error_raise(decoded: DataFrame, prefix: str = "", where: list[str] = ("partition", "offset")) -> DataFrame:
    """Fail the job on the first damaged value; NULL and empty values pass.

    The failure message names the error class and the record position.
    """
    err = F.col(f"{prefix}error")
    pos = F.concat_ws(
        ", ", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in where]
    )
    message = F.concat(F.lit("undecodable message ("), err, F.lit(") at "), pos)
    guard = F.when(err.isNotNull(), F.raise_error(message))
    return decoded.withColumn("_decode_guard", guard).where(F.col("_decode_guard").isNull()).drop(
        "_decode_guard"
    )


# ---------------------------------------------------------------------------
# Schema inference: Avro schema -> Spark type
# ---------------------------------------------------------------------------


def spark_type_of(node, _seen=None) -> T.DataType:
    """Spark type for an Avro schema node.

    Unions with one non-null branch become that branch; other unions become
    JSON text.  Named references are resolved; recursive records are
    rejected.  ``logicalType`` timestamps and dates map to Spark's types.
    """
    seen = set() if _seen is None else _seen
    kind = avro.type_name(node)
    logical = node.get("logicalType") if isinstance(node, dict) else None
    if kind == "union":
        non_null = [b for b in node["branches"] if avro.type_name(b) != "null"]
        if len(non_null) == 1:
            return spark_type_of(non_null[0], seen)
        return T.StringType()
    if kind == "record":
        if id(node) in seen:
            raise ValueError(f"recursive record {node['name']} has no Spark type")
        inner = seen | {id(node)}
        return T.StructType(
            [T.StructField(name, spark_type_of(sub, inner), True) for name, sub in node["fields"]]
        )
    if kind == "array":
        return T.ArrayType(spark_type_of(node["items"], seen))
    if kind == "map":
        return T.MapType(T.StringType(), spark_type_of(node["values"], seen))
    if logical in ("timestamp-millis", "timestamp-micros") and kind == "long":
        return T.LongType()
    if logical == "date" and kind == "int":
        return T.IntegerType()
    if logical == "decimal":
        return T.StringType()
    return {
        "null": T.StringType(),
        "boolean": T.BooleanType(),
        "int": T.IntegerType(),
        "long": T.LongType(),
        "float": T.FloatType(),
        "double": T.DoubleType(),
        "bytes": T.BinaryType(),
        "string": T.StringType(),
        "enum": T.StringType(),
        "fixed": T.BinaryType(),
    }[kind]


def infer_shape(catalog: dict[int, str], schema_id: int) -> T.DataType:
    """The Spark shape of one registered schema (decode into its own type)."""
    return spark_type_of(avro.parse_schema(catalog[schema_id]))
