import datetime as dt
from collections import defaultdict

from changeline.plans import customers as C
from changeline.plans.common import events
from changeline.plans.history import history_apply_to_existing
from changeline.sources import tables
from conftest import data_dir

STORED = "id bigint, operation string, is_current boolean, valid_from timestamp, valid_to timestamp"


def day(month, d=1, year=2025):
    return dt.datetime(year, month, d)


def test_deleted_customers_by_last_event_or_stored_rows(spark):
    log = spark.createDataFrame(
        [(1, 1, "c"), (2, 1, "d"), (3, 2, "d"), (4, 2, "c"), (5, None, "t"), (6, 6, "u")], "lsn bigint, id bigint, op string")
    stored = spark.createDataFrame(
        [(3, "d", True, day(1), None), (3, None, True, day(1), None), (4, "u", False, day(1), day(2)),
         (5, None, True, day(1), None), (6, "d", False, day(1), None)], STORED)
    assert {r.id for r in C.deleted_customers(log, stored).collect()} == {1, 3, 4}


def test_erasure_keeps_all_rows_and_other_customers(spark, tmp_path):
    base = data_dir("sf0.001")
    out = C.customer_erasure(spark, base, f"{tmp_path}/erased")
    gone = C.deleted_customers(events(spark, base), tables.read_history(spark, base))
    deleted = {r.id for r in gone.collect()}
    before = history_apply_to_existing(spark, base).select(*out.columns).collect()
    expected = [tuple(None if r.id in deleted and c in C.PERSONAL else r[c] for c in out.columns) for r in before]
    assert deleted and sorted(map(tuple, out.collect()), key=repr) == sorted(expected, key=repr)
    again = C.erase_personal_data(out, gone)
    assert again.exceptAll(out).isEmpty() and out.exceptAll(again).isEmpty()


def test_delete_rows_close_current_rows(spark):
    stored = spark.createDataFrame(
        [(1, None, True, day(1), None), (1, "d", True, day(3), None), (1, "d", True, day(2), None),
         (1, "u", False, day(1), day(1, 5)), (2, "c", True, day(1), None)], STORED)
    rows = {(r.id, r.operation): (r.is_current, r.valid_to) for r in C.close_by_delete_rows(stored).collect()}
    assert rows == {(1, None): (False, day(2)), (1, "u"): (False, day(1, 5)), (2, "c"): (True, None)}


def test_retention_equals_count_by_customer(spark):
    rows = [
        (1, day(12, 5, 2024), day(12, 5, 2024), day(2)),  # closed in the first instant after January
        (1, day(12, 5, 2024), day(12, 5, 2024), day(2)),
        (1, None, day(2, 3), None),
        (2, day(1, 9), day(1, 9), day(1, 20)),
        (3, None, day(1), None),
        (4, day(7), day(7), None),
        (5, day(1, 31), day(3, 1), None),
    ]
    history = spark.createDataFrame(rows, "id bigint, created_at timestamp, valid_from timestamp, valid_to timestamp")
    made = defaultdict(list)
    for key, created, _, _ in rows:
        made[key] += [created] if created else []
    cohort = {k: min(v).date().replace(day=1) if v else None for k, v in made.items()}
    expected = set()
    for c in set(cohort.values()):
        for m in (12, 1, 2, 3):
            month, end = dt.date(2024 if m == 12 else 2025, m, 1), day(m % 12 + 1)
            live = {k for k, _, a, b in rows if cohort[k] == c and a < end and (b is None or b >= end)}
            if c is None or month >= c:
                expected.add((c, month, sum(v == c for v in cohort.values()), len(live)))
    got = C.cohort_retention(history, dt.date(2024, 12, 1), dt.date(2025, 3, 1)).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_empty_history_has_no_cohorts(spark):
    history = spark.createDataFrame([], "id bigint, created_at timestamp, valid_from timestamp, valid_to timestamp")
    assert C.cohort_retention(history, dt.date(2025, 1, 1), dt.date(2025, 3, 1)).isEmpty()
