"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the tables registered as views under their own names;
the tests compare the Spark jobs with these statements.  The statements
live beside the jobs they describe and are collected here by job name.
"""

from changeline.plans import messages, tables

ORACLE_SQL: dict[str, str] = {
    "frame_split": messages.FRAME_SPLIT_SQL,
    "schema_version_mix": messages.SCHEMA_VERSION_MIX_SQL,
    "message_offset_range": messages.MESSAGE_OFFSET_RANGE_SQL,
    "partition_offset_gaps": messages.PARTITION_OFFSET_GAPS_SQL,
    "topic_compaction": messages.TOPIC_COMPACTION_SQL,
    "current_rows": tables.CURRENT_ROWS_SQL,
    "history_full_scan": tables.HISTORY_FULL_SCAN_SQL,
    "filter_name_contains": tables.FILTER_NAME_CONTAINS_SQL,
    "row_count": tables.ROW_COUNT_SQL,
    "latest_rows": tables.LATEST_ROWS_SQL,
    "snapshot_to_read_events": tables.SNAPSHOT_TO_READ_EVENTS_SQL,
}
