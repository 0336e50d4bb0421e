import json
import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeline.functions import frames
from changeline.operators import decode, envelope
from changeline.operators.decode import DecodeSpec, decode_frames
from changeline.plans import messages, tables
from changeline.plans.common import catalog
from changeline.sources.tables import read_messages
from conftest import data_dir


def _frames(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "pos bigint, value binary")


def test_error_classes_and_policies(spark):
    cat = catalog(spark, data_dir("sf0.001"))
    good = spark.read.parquet(f"{data_dir('sf0.001')}/change_messages.parquet").where(
        "topic = 'cdc.public.customers' and value is not null and substr(hex(value), 1, 10) = '0000000003'"
    ).select("value").first()[0]
    # Damaged values made up for this test.
    values = [None, b"", b"\x00\x00\x00", bytes.fromhex("010000000200"), bytes.fromhex("00ffffffff00"),
              bytes(good[:20]), bytes(good)]
    df = _frames(spark, values)
    out = decode_frames(df, cat, [DecodeSpec("value", messages.OP_LSN, "")]).orderBy("pos").collect()
    assert [r.error for r in out] == [None, None, "too_short", "bad_magic", "unknown_schema", "bad_body", None]
    assert out[-1].data.op in ("c", "u", "d", "r", "t")
    skip = decode.on_error_skip(decode_frames(df, cat, [DecodeSpec("value", messages.OP_LSN, "")]))
    assert skip.count() == 1
    raised = decode.on_error_raise(decode_frames(df, cat, [DecodeSpec("value", messages.OP_LSN, "")]),
                                   where=["pos"])
    try:
        raised.collect()
        assert False, "damaged values must fail the job"
    except Exception as exc:
        assert "pos=2" in str(exc) or "pos=" in str(exc)


def test_frame_expressions(spark):
    df = _frames(spark, [None, b"\x00\x00\x00", bytes.fromhex("00ffffffff01")])
    r = df.select(frames.frame_status("value").alias("s"), frames.frame_schema_id("value").alias("i"),
                  frames.hex_preview("value").alias("h")).collect()
    assert [x.s for x in r] == ["empty", "too_short", "ok"]
    assert r[2].i == 4294967295 and r[2].h == "00ffffffff01"


def test_encode_then_decode_gives_rows_back(spark):
    base = data_dir("sf0.01")
    enc = tables.encode_frames(spark, base)
    cat = catalog(spark, base)
    dec = decode_frames(enc, cat, [DecodeSpec("value", envelope.ENVELOPE_SHAPE, ""),
                                   DecodeSpec("key", envelope.KEY_SHAPE, "key_")])
    snap = tables._export(spark, base, tables.NEW_EXPORT)
    j = dec.join(snap, "id")
    bad = j.where(
        ~F.col("data.after.name").eqNullSafe(F.col("name"))
        | ~F.col("data.after.email").eqNullSafe(F.col("email"))
        | ~F.col("data.after.phone").eqNullSafe(F.col("phone"))
        | ~F.col("data.after.created_at").eqNullSafe(F.unix_micros("created_at"))
        | (F.col("key_data.id") != F.col("id"))
        | (F.col("data.op") != "r")
    )
    assert dec.where("error is not null").count() == 0
    assert bad.count() == 0
    assert j.count() == snap.count()


def test_decode_map_and_expand(spark):
    base = data_dir("sf0.001")
    m = messages.expand_map(spark, base).where("topic = 'cdc.public.customers' and op = 'c'").first()
    after = json.loads(m.after)
    assert set(after) >= {"id", "name", "email", "created_at", "updated_at"}
    hb = messages.expand_map(spark, base).where("topic = '__heartbeat.cdc'").first()
    assert hb.op is None and hb.ts_ms.isdigit()


def test_histories_decode_no_more_than_they_need(spark):
    base = data_dir("sf0.001")
    log, cat = read_messages(spark, base), catalog(spark, base)
    whole, less = (
        envelope.change_events(envelope.decode_changes(log, cat, with_key=False, shape=shape))
        for shape in (envelope.ENVELOPE_SHAPE, envelope.HISTORY_SHAPE)
    )
    assert less.schema["before"].dataType.fieldNames() == ["id"]
    assert sorted(map(repr, less.drop("before").collect())) == sorted(map(repr, whole.drop("before").collect()))
