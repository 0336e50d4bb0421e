"""Lost changes, on a random log made up for this test."""

import random
from datetime import datetime, timezone

import pytest

from changeline.plans.losses import lost_change_report, lost_changes
from conftest import data_dir

ROW = "struct<id:bigint,name:string,email:string,phone:string,created_at:bigint,updated_at:bigint>"
EVENT = f"lsn bigint, id bigint, op string, t timestamp, before {ROW}, after {ROW}"
EXPORT = "id bigint, name string, email string, created_at timestamp, updated_at timestamp"


def made_up_log():
    rng = random.Random(8)
    state, log = {1: "a", 2: None}, []
    for lsn in range(100, 700):
        key, name = rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["a", "b", None])
        row = lambda n, key=key: (key, n, None, rng.choice(["5", None]), 0, None)
        op = "t" if rng.random() < 0.02 else rng.choice("uuudr") if key in state else "c"
        before = row(state[key]) if op in "ud" and rng.random() < 0.95 else None
        if op == "r":
            name = state[key]
        event = (lsn, None if op == "t" else key, op, datetime(2025, 3, 1), before, row(name) if op in "cur" else None)
        if op == "t":
            state = {}
        elif op == "d":
            state.pop(key)
        else:
            state[key] = name
        if rng.random() < 0.9:  # the others are lost
            log.append(event)
    return log


def expected_losses(log):
    state, last, wiped, out = {1: "a", 2: None}, {}, None, []
    for lsn, key, op, _, before, after in log:
        if op == "t":
            state, wiped = {}, lsn
            continue
        known = after if op == "r" else before
        issue = None
        if op == "c":
            issue = "row_exists" if key in state else None
        elif known is not None:
            issue = "row_unknown" if key not in state else "row_differs" if known[1] != state[key] else None
        if issue:
            out.append((lsn, key, op, issue, max((x for x in (last.get(key), wiped) if x), default=None)))
        state.pop(key, None)
        if after:
            state[key] = after[1]
        last[key] = lsn
    return out


@pytest.mark.parametrize("split_rows", [1_000_000, 20])
def test_losses_match_a_replay_of_the_log(spark, split_rows):
    log, epoch = made_up_log(), datetime(1970, 1, 1, tzinfo=timezone.utc)
    start = spark.createDataFrame([(1, "a", None, epoch, None), (2, None, None, epoch, None)], EXPORT)
    want = expected_losses(log)
    got = lost_changes(spark.createDataFrame(log, EVENT), start, split_rows)
    assert sorted(map(tuple, got.collect())) == want
    assert {w[3] for w in want} == {"row_exists", "row_unknown", "row_differs"}
    assert lost_changes(spark.createDataFrame([], EVENT), start).count() == 0


def test_report_reads_the_whole_log(spark):
    found = lost_change_report(spark, data_dir("sf0.001"))
    assert found.columns == ["lsn", "id", "op", "issue", "after_lsn"]
    assert found.where("after_lsn >= lsn").count() == 0
