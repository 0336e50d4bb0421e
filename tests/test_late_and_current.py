"""Late changes and the current state, on small logs made up for these tests."""

import random
from datetime import datetime, timedelta
from itertools import permutations

import pytest

from changeline.operators import overtaking
from changeline.operators.current_state import live_rows, merge_changes, state_of
from changeline.plans.changes import count_overtaking
from changeline.plans.history import current_state_upsert

START = datetime(2025, 3, 1)
EVENT = """lsn bigint, id bigint, op string, t timestamp, kafka_timestamp timestamp,
after struct<id:bigint,name:string,email:string,phone:string,created_at:bigint,updated_at:bigint>"""
EXPORT = "id bigint, name string, email string, phone string, created_at timestamp, updated_at timestamp"


def event(lsn, id, op):
    at = START + timedelta(minutes=lsn)
    return lsn, id, op, at, at, None if op in "dt" else (id, f"name {lsn}", None, None, 0, None)


@pytest.mark.parametrize("split_rows", [1_000_000, 50, 7])
def test_overtaken_changes_match_a_count_of_pairs(spark, split_rows):
    rng = random.Random(5)
    log = []
    for key, size, reach in ((1, 1, 0), (2, 40, 0), (3, 60, 5), (4, 70, 70), (5, 33, 1)):
        order = sorted(range(size), key=lambda n: n + rng.uniform(0, reach))
        # Three changes share each broker time.
        log += [(1000 * key + n, key, "u", START + timedelta(seconds=at // 3), 0, at) for at, n in enumerate(order)]
    want = set()
    for lsn, key, op, at, _, offset in log:
        ahead = [x for x in log if x[1] == key and x[0] > lsn and x[5] < offset]
        if ahead:
            want.add((lsn, key, op, at, len(ahead), (at - min(x[3] for x in ahead)) // timedelta(milliseconds=1)))
    kinds = "lsn bigint, id bigint, operation string, kafka_timestamp timestamp, partition int, offset bigint"
    got = count_overtaking(spark.createDataFrame(log, kinds), split_rows).select("lsn", "id", "operation", "kafka_timestamp", "ahead", "delay_ms")
    assert {tuple(r) for r in got.collect()} == want and len(want) > 50
    assert count_overtaking(spark.createDataFrame([], kinds)).count() == 0


def test_a_late_block_on_one_key_finishes(spark):
    n = 100_000
    block = spark.range(2 * n).selectExpr(
        "id as lsn", "1L as id", "'u' as operation", f"timestamp_seconds((id + {n}) % {2 * n}) as kafka_timestamp",
        "0 as partition", f"(id + {n}) % {2 * n} as offset",
    )
    for split_rows in (4 * n, n // 3):
        found = count_overtaking(block, split_rows).selectExpr("count(*)", "min(ahead)", "max(ahead)").first()
        assert tuple(found) == (n, n, n)


def test_a_busy_key_is_counted_in_blocks(spark, monkeypatch):
    used = []
    monkeypatch.setattr(overtaking, "_overtaken_in_blocks", lambda log, size: used.append(size) or overtaking._overtaken(log, ["id"]))
    log = spark.range(300_000).selectExpr("id as lsn", "1L as id", "'u' as operation", "timestamp_seconds(id) as kafka_timestamp", "0 as partition", "id as offset")
    assert count_overtaking(log).count() == 0 and len(used) == 1 and used[0] < 300_000


def test_merged_state_is_the_same_in_any_order(spark):
    export = state_of(spark.createDataFrame([(7, "old", None, None, START, None)] * 2 + [(8, "old", None, None, START, None)], EXPORT))
    assert live_rows(export).count() == 2

    def after(log, batches):
        state = export
        for batch in batches:
            state = merge_changes(state, spark.createDataFrame([log[i] for i in batch], EVENT)).checkpoint()
        return {(r.id, r.name, r.last_lsn) for r in live_rows(state).collect()}

    # The truncate empties the table, and an update from before it comes late.
    emptied = [event(1, 1, "c"), event(2, 1, "u"), event(3, None, "t")]
    for order in permutations(range(3)):
        assert after(emptied, [[i] for i in order]) == set()
    deleted = [event(1, 7, "u"), event(2, 7, "d"), event(3, 9, "c")]
    for order in ([0, 1, 2], [1, 0, 2], [2, 1, 0]):
        assert after(deleted, [[i] for i in order] + [[0, 1, 2]]) == {(8, "old", None), (9, "name 3", 3)}
