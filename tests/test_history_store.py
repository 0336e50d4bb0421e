"""History applied batch by batch, and repairs, on small hand-made logs."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from changeline.operators import history as H
from changeline.operators.envelope import decode_changes
from changeline.plans import history, tables
from changeline.plans.common import events
from changeline.sources import tables as stored
from changeline.sources.folders import read_if_written
from conftest import data_dir

EVENT = """lsn bigint, id bigint, op string, t timestamp, kafka_timestamp timestamp,
after struct<id:bigint,name:string,email:string,phone:string,created_at:bigint,updated_at:bigint>"""
START = datetime(2025, 2, 27)


def event(lsn, id, op, day, arrived=None):
    at = START + timedelta(days=day)
    row = None if op in "dt" else (id, f"name {lsn}", "e", None, None, None)
    return lsn, id, op, at, START + timedelta(days=day if arrived is None else arrived), row


def rows(df):
    return sorted((tuple(r) for r in df.select(*H.HISTORY_COLUMNS).collect()), key=repr)


def test_split_ranges_hold_equally_many_rows(spark):
    # One key with a row that has no true lsn, and a burst of changes.
    lsns = [H.LONG_MIN, *range(10**12, 10**12 + 900), *range(2 * 10**12, 2 * 10**12 + 10**11, 10**9)]
    split = H.assign_split(spark.createDataFrame([(1, x) for x in lsns] + [(2, 5)], "id bigint, lsn bigint"), split_rows=100)
    sizes = {(r.id, r.split): r["count"] for r in split.groupBy("id", "split").count().collect()}
    assert max(sizes.values()) <= 130 and len(sizes) >= 10 and sizes[2, 0] == 1


def test_replay_reads_each_message_in_one_batch(spark, monkeypatch):
    read = []

    def decode(messages, *args, **kwargs):
        read.append(set(messages.inputFiles()))
        return decode_changes(messages, *args, **kwargs)

    monkeypatch.setattr(history, "decode_changes", decode)
    found = history.scd2_incremental_replay(spark, data_dir("sf0.001"), batch_rows=400)
    assert len(read) > 1 and all(read) and len(set.union(*read)) == sum(map(len, read))
    assert rows(found) == rows(H.build_history(events(spark, data_dir("sf0.001")))[0])


def test_repaired_history_is_well_formed(spark, monkeypatch):
    kinds = stored.read_history(spark, data_dir("sf0.001")).select(*history.STORED_COLUMNS).schema
    day = lambda n: START + timedelta(days=n)

    def version(id, start, end, operation=None):
        return id, "n", "e", None, None, day(start), None if end is None else day(end), end is None, day(start), day(start), None, operation

    versions = [version(1, 0, None), version(1, 0, None), version(1, 5, None), version(2, 0, None), version(2, 3, None, "d"),
              version(3, 4, 2), version(3, 6, None), version(4, 0, 9), version(4, 5, 7)]
    monkeypatch.setattr(tables, "_history", lambda *_: spark.createDataFrame(versions, kinds))
    repaired = tables.history_repair(spark, "")
    found = {(r.id, (r.valid_from - START).days, None if r.valid_to is None else (r.valid_to - START).days, r.is_current) for r in repaired.collect()}
    assert found == {(1, 0, 5, False), (1, 5, None, True), (2, 0, 3, False), (3, 4, 6, False), (3, 6, None, True), (4, 0, 5, False), (4, 5, 7, False)}
    monkeypatch.setattr(tables, "_history", lambda *_: repaired)
    assert tables.history_integrity_check(spark, "").count() == 0


def test_unreadable_data_is_no_empty_table(spark, tmp_path):
    assert read_if_written(spark, f"{tmp_path}/nothing") is None
    os.makedirs(tmp_path / "damaged")
    (tmp_path / "damaged" / "part-0.parquet").write_bytes(b"not Parquet; made up for this test")
    with pytest.raises(Exception):
        read_if_written(spark, f"{tmp_path}/damaged").count()


def test_replay_of_an_empty_log(spark, monkeypatch):
    log = stored.read_messages(spark, data_dir("sf0.001"))
    monkeypatch.setattr(stored, "read_messages", lambda *_: log.where(F.lit(False)))
    assert history.scd2_incremental_replay(spark, data_dir("sf0.001")).count() == 0
