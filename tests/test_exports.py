"""Exports against an event-by-event replay, and versions as of a moment against all pairs."""

import datetime as dt
import json
import random

import pytest
from changeline.operators import history as H
from changeline.plans import exports
from changeline.plans.common import events
from changeline.sources import tables
from conftest import data_dir

VALUES = ("name", "email", "phone", "created_at", "updated_at")


def replay(log, first, second, at):
    """(id, lsn, valid_from) -> (valid_to, name) by applying one event after another."""
    versions, open_ = {}, {}

    def start(key, lsn, time, values):
        open_[key] = (key, lsn, time)
        versions[key, lsn, time] = [None, values]

    def end(key, time):
        if key in open_:
            versions[open_.pop(key)][0] = time

    def apply(event):
        lsn, key, op, time, values = event
        if op == "t":
            for other in list(open_):
                end(other, time)
        elif key is not None and op in ("c", "r") and key not in open_:
            start(key, lsn, time, values)
        elif key is not None and op in ("u", "d"):
            end(key, time)
            if op == "u":
                start(key, lsn, time, values)

    for key, (time, values) in first.items():
        start(key, None, time, values)
    for event in sorted((e[1:] for e in log if e[0] < at), key=lambda e: e[0]):
        apply(event)
    for key in list(open_):
        if key not in second or versions[open_[key]][1] != second[key][1]:
            end(key, at)
    for key, (time, values) in second.items():
        if key not in open_:
            start(key, None, time, values)
    for event in sorted((e[1:] for e in log if e[0] >= at), key=lambda e: e[0]):
        apply(event)
    return {k: tuple(v) for k, v in versions.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_from_exports_equals_replay(spark, scale):
    base = data_dir(scale)
    found = exports.history_from_exports(spark, base)
    got = {(r.id, r.lsn, r.valid_from): (r.valid_to, tuple(r[c] for c in VALUES)) for r in found.collect()}
    rows = tables.read_snapshots(spark, base).collect()
    first_at, at = sorted({r.snapshot_at for r in rows})
    first, second = ({r.id: (t, tuple(r[c] for c in VALUES)) for r in rows if r.snapshot_at == t} for t in (first_at, at))
    ev = events(spark, base).selectExpr(
        "timestamp_millis(source_ts_ms) committed", "lsn", "id", "op", "t", "after.name", "after.email", "after.phone",
        "timestamp_micros(after.created_at) created_at", "timestamp_micros(after.updated_at) updated_at").collect()
    log = [(r.committed, r.lsn, r.id, r.op, r.t, tuple(r[c] for c in VALUES)) for r in ev]
    assert got == replay(log, first, second, at) and len(got) == found.count()
    assert found.where("is_current <> (valid_to is null) or (origin = 'export') <> (lsn is null)").count() == 0


@pytest.mark.parametrize("limits", [{}, {"most_versions": 2, "most_moments": 3}])
def test_activity_meets_the_version_valid_then(spark, limits):
    rng, day = random.Random(4), dt.datetime(2025, 3, 1)
    time = lambda: day + dt.timedelta(seconds=rng.choice([60 * rng.randrange(3000), rng.randrange(180_000)]), microseconds=rng.choice([0, 0, 5]))
    versions = [(rng.randrange(6), f"n{i}", f"e{i}", time(), rng.choice([None, time(), time()]), rng.choice([None, i])) for i in range(60)]
    history = spark.createDataFrame(versions, "id long, name string, email string, valid_from timestamp, valid_to timestamp, lsn long")
    asked = [(i % 300, rng.choice([None, *range(8)]), rng.choice([None, *[time() for _ in range(9)], versions[i % 60][3], versions[i % 60][4]]), "x") for i in range(400)]
    activity = spark.createDataFrame(asked + asked[:20], "event_id long, customer_id long, happened_at timestamp, event_type string")
    expected = []
    for event, key, at, kind in asked + asked[:20]:
        valid = [v for v in versions if at and v[0] == key and v[3] <= at and (v[4] is None or v[4] > at)]
        best = max(valid, key=lambda v: (v[5] is not None, v[5] or 0, v[3], v[1]), default=(None,) * 6)
        expected.append((event, key, at, kind, best[1], best[2], best[3], best[5]))
    found = exports.activity_with_versions(activity, history, **limits)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert exports.activity_with_versions(activity.limit(0), history).count() == 0
    assert exports.activity_with_versions(activity, history.limit(0)).where("name is not null").count() == 0


def test_conformed_export_rows_are_open_versions(spark):
    rows = [(dt.datetime(2025, 3, 1), 1, "a", "b", None, None, None)] * 2
    export = spark.createDataFrame(rows, "snapshot_at timestamp, id long, name string, email string, phone string, created_at timestamp, updated_at timestamp")
    found = exports.exported_versions(export)
    assert found.columns == H.HISTORY_COLUMNS and [r.is_current for r in found.collect()] == [True]
