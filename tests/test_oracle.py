"""Spark jobs against their reference SQL run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from changeline.plans import messages, tables
from changeline.plans.oracle import ORACLE_SQL
from conftest import data_dir

JOBS = {
    "frame_split": messages.frame_split,
    "schema_version_mix": messages.schema_version_mix,
    "message_offset_range": messages.message_offset_range,
    "partition_offset_gaps": messages.partition_offset_gaps,
    "topic_compaction": messages.topic_compaction,
    "current_rows": tables.current_rows,
    "history_full_scan": tables.history_full_scan,
    "filter_name_contains": tables.filter_name_contains,
    "row_count": tables.row_count,
    "latest_rows": tables.latest_rows,
    "snapshot_to_read_events": tables.snapshot_to_read_events,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("change_messages", "writer_schemas", "customer_snapshots", "customer_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, scale):
    base = data_dir(scale) if scale != "odd" else data_dir("odd")
    con = _duck(base)
    res = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in res.description]
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=repr)
    got_df = JOBS[name](spark, base).select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=repr)
    assert got == want


def test_snapshot_diff_matches_sql(spark):
    base = data_dir("sf0.01")
    con = _duck(base)
    want = sorted(con.execute(tables.SNAPSHOT_DIFF_TO_CHANGES_SQL).fetchall())
    got = sorted((r.id, r.op) for r in tables.snapshot_diff_to_changes(spark, base).collect())
    assert got == want
