"""Find the version of a row that was valid at given moments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeline.operators.history import MAX_BROADCAST_ROWS

UNIT = 60  # seconds of the smallest cell of time
LEVELS = 24  # cells double in length as often: up to 16 years


def _busy_keys(versions: DataFrame, moments: DataFrame, most_versions: int, most_moments: int) -> DataFrame:
    """Keys with more versions or moments than one task should match, few enough to broadcast."""
    counts = versions.select("id", F.lit(1).alias("v"), F.lit(0).alias("m")).unionByName(moments.select("id", F.lit(0).alias("v"), F.lit(1).alias("m")))
    sums = counts.groupBy("id").agg(F.sum("v").alias("v"), F.sum("m").alias("m")).where((F.col("v") > most_versions) | (F.col("m") > most_moments)).checkpoint()
    times = 1
    while sums.where((F.col("v") > times * most_versions) | (F.col("m") > times * most_moments)).count() > MAX_BROADCAST_ROWS:
        times *= 2
    return sums.where((F.col("v") > times * most_versions) | (F.col("m") > times * most_moments)).select("id")


def _cells(start: Column, end: Column) -> Column:
    """Cells (level, cell) that together cover the time from ``start`` to ``end`` once.

    Units that are covered in part come at level 0; whole ones are joined to
    the longest cells that fit, at most two of each length.
    """
    a, b = F.unix_micros(start) / F.lit(UNIT * 1_000_000.0), F.unix_micros(end) / F.lit(UNIT * 1_000_000.0)
    first, last = F.ceil(a), F.floor(b)

    def cell(level: Column, at: Column) -> Column:
        return F.struct(level.cast("int").alias("level"), at.cast("bigint").alias("cell"))

    def whole(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        low, high = F.ceil(first / size), F.floor(last / size)
        return F.array(F.when((low < high) & (low % 2 != 0), cell(level, low)), F.when((low < high) & (high % 2 != 0), cell(level, high - 1)))

    edges = F.array_distinct(F.array(F.when(first != a, cell(F.lit(0), F.floor(a))), F.when(last != b, cell(F.lit(0), last))))
    inner = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), whole))
    return F.array_compact(F.concat(edges, inner))


def valid_at(versions: DataFrame, moments: DataFrame, most_versions: int = 1_000, most_moments: int = 1_000_000) -> DataFrame:
    """The version of each key that was valid at each moment: (id, at, version).

    ``versions`` has ``id``, ``valid_from``, ``valid_to`` (null while open) and
    ``version``, a struct whose greatest value counts if several are valid.
    ``moments`` has ``id`` and ``at``; repeated ones count once, and those
    without a valid version give no row.

    Most keys are matched as a whole.  A busy key would fill a task, so its
    versions are laid over cells of time, and every moment only meets versions
    that cover one of its own cells.
    """
    asked = moments.where("id is not null and at is not null").select("id", "at").distinct()
    busy = F.broadcast(_busy_keys(versions, asked, most_versions, most_moments))
    bounds = asked.agg(F.max("at")).first()[0]
    found = versions.join(busy, "id", "left_anti").join(asked.join(busy, "id", "left_anti"), "id")
    if bounds is not None:
        end = F.least(F.coalesce("valid_to", F.lit(bounds)), F.lit(bounds)) + F.expr(f"interval {UNIT} seconds")
        laid = versions.join(busy, "id").where(F.col("valid_from") < end).withColumn("in", F.explode(_cells(F.col("valid_from"), end)))
        unit = F.floor(F.unix_micros("at") / F.lit(UNIT * 1_000_000.0))
        own = F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), lambda level: F.struct(level.alias("level"), F.floor(unit / F.pow(F.lit(2), level)).cast("bigint").alias("cell")))
        found = found.unionByName(laid.join(asked.join(busy, "id").withColumn("in", F.explode(own)), ["id", "in"]).drop("in"))
    valid = (F.col("valid_from") <= F.col("at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at")))
    return found.where(valid).groupBy("id", "at").agg(F.max("version").alias("version"))
