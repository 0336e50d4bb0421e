"""The streams that keep a change log, the current state and reports, as one restartable set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.session import new_work_dir
from changeline.streaming import jobs

#: Each stream with the column of its output that counts what it has read, if there is one.
OUTPUTS = (
    (jobs.stream_decoded_change_log, None),
    (jobs.stream_current_state_upsert, None),
    (jobs.stream_change_bursts, "events"),
    (jobs.stream_ops_per_minute, "events"),
    (jobs.stream_decode_quality, "total"),
)


def follow_outputs(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Run every stream until the log is read, and sum up what it has written.

    Each keeps its checkpoint and output in a folder of its own under ``path``.
    Called again with the same ``path``, also after a stop between writing a
    batch and recording it, the streams go on from there: a batch that runs
    again replaces its rows or adds only those that are missing.
    """
    sums = []
    for stream, column in OUTPUTS:
        out = stream(spark, base, path=f"{path.rstrip('/')}/{stream.__name__}")
        counted = F.count(F.lit(1)) if column is None else F.coalesce(F.sum(column), F.lit(0))
        sums.append(out.agg(F.count(F.lit(1)).alias("rows"), counted.cast("bigint").alias("counted"))
                    .select(F.lit(stream.__name__).alias("job"), "rows", "counted"))
    return reduce(DataFrame.union, sums)


def stream_outputs_resume(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Start the streams, stop them, and start them again on the same folders."""
    path = path or new_work_dir(spark, "stream-outputs")
    follow_outputs(spark, base, path)
    return follow_outputs(spark, base, path)
