import datetime as dt

import pytest
from pyspark.sql import functions as F

from changeline.operators import history as H
from changeline.operators import steps
from changeline.plans.common import events
from conftest import data_dir

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
ROW = "struct<id:bigint,name:string,email:string,created_at:bigint,updated_at:bigint,phone:string>"
SCHEMA = f"lsn bigint, id bigint, op string, t timestamp, kafka_timestamp timestamp, after {ROW}"


def fold(rows, open_keys=()):
    """Event-by-event reference: lsn of each opened version -> its close time."""
    open_ = {k: None for k in open_keys}
    out, seed_close = {}, {}
    for lsn, key, op, t in sorted(rows):
        if op == "t":
            for k, v in list(open_.items()):
                if v is None:
                    seed_close[k] = t
                else:
                    out[v] = t
            open_.clear()
            continue
        if key is None:
            continue
        if op in ("c", "r"):
            if key not in open_:
                open_[key] = lsn
                out[lsn] = None
        elif op == "u":
            if key in open_:
                if open_[key] is None:
                    seed_close[key] = t
                else:
                    out[open_[key]] = t
            open_[key] = lsn
            out[lsn] = None
        elif op == "d" and key in open_:
            v = open_.pop(key)
            if v is None:
                seed_close[key] = t
            else:
                out[v] = t
    return out, seed_close


def make_events(spark, rows):
    data = [
        (lsn, key, op, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s),
         None if op in ("d", "t") else (key, f"n{lsn}", f"e{lsn}", 0, 0, None))
        for lsn, key, op, s in rows
    ]
    return spark.createDataFrame(data, SCHEMA)


def check(spark, rows, **kw):
    ev = make_events(spark, rows)
    versions, _ = H.build_history(ev, **kw)
    got = {r.lsn: r.valid_to for r in versions.collect()}
    want, _ = fold([(lsn, key, op, T0 + dt.timedelta(seconds=s)) for lsn, key, op, s in rows])
    assert {k: (v.replace(tzinfo=None) if v else None) for k, v in want.items()} == {
        k: (v.replace(tzinfo=None) if v else None) for k, v in got.items()
    }
    return versions


# Hand-made batches for one key: times 1 < 2 < 3.
CASES = [
    [(1, 7, "c", 1), (2, 7, "u", 2)],
    [(1, 7, "c", 1), (2, 7, "d", 2)],
    [(1, 7, "d", 1), (2, 7, "c", 2), (3, 7, "u", 3)],
    [(1, 7, "u", 1), (2, None, "t", 2)],
    [(1, 7, "r", 1), (2, 7, "c", 2)],
    [(1, 7, "c", 1), (2, 7, "u", 2), (3, 7, "d", 3)],
    [(1, 7, "c", 1), (2, 7, "c", 1), (3, 7, "u", 1)],         # equal times, ordered by lsn
    [(1, 7, "c", 1), (2, None, "t", 2), (3, 7, "u", 3), (4, 8, "c", 3)],
    [(1, 7, "x", 1), (2, 7, "c", 2)],                         # unknown code is ignored
    [(1, None, "c", 1), (2, 7, "c", 2)],                      # keyless change is ignored
]


@pytest.mark.parametrize("rows", CASES)
def test_cases_match_fold(spark, rows):
    check(spark, rows)


def test_hot_key_split_and_many_truncates(spark, monkeypatch):
    rows, lsn = [], 0
    ops = ["c", "u", "u", "d", "r", "u", "c", "d", "u", "u"]
    for i in range(400):
        lsn += 1
        key = 1 if i % 3 else (i % 11)
        op = "t" if i % 97 == 50 else ops[i % len(ops)]
        rows.append((lsn, None if op == "t" else key, op, i))
    monkeypatch.setattr(H, "MAX_INLINE_MARKS", 0)
    original = H.assign_epoch
    monkeypatch.setattr(H, "assign_epoch", lambda df, marks, **k: original(df, marks, max_inline=0))
    check(spark, rows, split_rows=7)


def test_rebuild_matches_fold_on_log(spark):
    ev = events(spark, data_dir("sf0.01"))
    versions, _ = H.build_history(ev, split_rows=50)
    got = {r.lsn: r.valid_to for r in versions.select("lsn", "valid_to").collect()}
    want, _ = fold([(r.lsn, r.id, r.op, r.t) for r in ev.select("lsn", "id", "op", "t").collect()])
    assert got == want
    cur = versions.where("is_current").groupBy("id").count().where("count > 1").count()
    assert cur == 0


def test_apply_to_existing_matches_fold(spark):
    base = data_dir("sf0.01")
    from changeline.sources import tables

    hist = tables.read_history(spark, base)
    ev = events(spark, base)
    out = H.apply_to_existing(hist, ev)
    open_keys = {r.id for r in hist.where("is_current").select("id").distinct().collect()}
    want, seed_close = fold([(r.lsn, r.id, r.op, r.t) for r in ev.select("lsn", "id", "op", "t").collect()], open_keys)
    new = {r.lsn: r.valid_to for r in out.where("lsn is not null").select("lsn", "valid_to").collect()}
    assert new == want
    assert out.count() == hist.count() + len(want)
    old_open = out.where("lsn is null and is_current")
    assert {r.id for r in old_open.select("id").distinct().collect()} == open_keys - set(seed_close)


def test_phased_reproduces_batch_departures(spark):
    # Live key 7, then u(a,1) u(b,2) in one batch: only the last update counts.
    hist = spark.createDataFrame(
        [(7, "v", None, None, None, T0 - dt.timedelta(days=1), None, True, T0, T0, None)],
        "id bigint, name string, email string, created_at timestamp, updated_at timestamp, "
        "valid_from timestamp, valid_to timestamp, is_current boolean, cdc_timestamp timestamp, "
        "kafka_timestamp timestamp, operation string",
    )
    ev = make_events(spark, [(1, 7, "u", 1), (2, 7, "u", 2)])
    out = steps.apply_phased(H.conform(hist), ev).orderBy("valid_from").collect()
    assert [r.name for r in out] == ["v", "n2"]
    assert out[0].valid_to.replace(tzinfo=None) == (T0 + dt.timedelta(seconds=2)).replace(tzinfo=None)
    # c then d in one batch (absent key): the create is applied last and stays current.
    ev = make_events(spark, [(1, 8, "c", 1), (2, 8, "d", 2)])
    out = steps.apply_phased(H.conform(hist.limit(0)), ev).collect()
    assert len(out) == 1 and out[0].is_current
