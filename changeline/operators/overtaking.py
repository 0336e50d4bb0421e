"""Count the changes that overtook each late change of a key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeline.operators.history import assign_split

PLACE = ["kafka_timestamp", "partition", "offset"]  # order of arrival
BEFORE, SO_FAR = (Window.unboundedPreceding, -1), (Window.unboundedPreceding, 0)
BLOCK_ROWS = 200_000  # changes of a key that are counted together: each is held once for every binary digit of their number
CHANGE = ["lsn", "id", "operation", "kafka_timestamp"]


def count_overtaking(log: DataFrame, split_rows: int = BLOCK_ROWS) -> DataFrame:
    """Late changes with the number of changes that overtook them, and the delay.

    A change is late if one of its key with a higher ``lsn`` arrived before.
    Keys of more than ``split_rows`` changes are counted in blocks, so that no
    task holds all of them.
    """
    sizes = log.groupBy("id").count().where(F.col("count") > split_rows).select("id").checkpoint()
    if sizes.isEmpty():
        found = _overtaken(log, ["id"])
    else:
        busy = F.broadcast(sizes)  # one row for every split_rows rows of the log at most
        found = _overtaken(log.join(busy, "id", "left_anti"), ["id"]).unionByName(_overtaken_in_blocks(log.join(busy, "id"), split_rows))
    delay = (F.unix_micros("kafka_timestamp") - F.unix_micros("first")) / 1000
    return found.select(*CHANGE, "ahead", F.floor(delay).cast("bigint").alias("delay_ms"))


def _overtaken(log: DataFrame, keys: list[str]) -> DataFrame:
    """(lsn, id, operation, kafka_timestamp, ahead, first) of late changes among those with equal ``keys``.

    ``first`` is when the first of those ahead arrived.  In arrival order, the
    changes fall into runs that no change leaves: all before a run have a lower
    ``lsn`` and all after it a higher one.  Only runs of several changes hold
    late ones.  Within a run, changes are numbered by ``lsn``.  Of two numbers,
    the higher has a 1 and the lower a 0 at the first binary digit in which they
    differ, so for each digit a running count over changes that agree in all
    digits before it finds those that overtook: n log n rows for a run of n
    changes, and no pairs.
    """
    arrival = Window.partitionBy(*keys).orderBy(*PLACE)
    backwards = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in PLACE])
    joined = F.max("lsn").over(arrival.rowsBetween(*BEFORE)) > F.col("_least")
    run = [*keys, "_run"]
    higher = Window.partitionBy(*run).orderBy(F.col("lsn").desc()).rowsBetween(*BEFORE)
    runs = (
        log.withColumn("_least", F.min("lsn").over(backwards.rowsBetween(*SO_FAR)))
        .withColumn("_starts", F.when(joined, 0).otherwise(1))
        .withColumn("_run", F.sum("_starts").over(arrival.rowsBetween(*SO_FAR)))
        .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(*run)))
        .where("_size > 1")
        .withColumn("_number", F.row_number().over(Window.partitionBy(*run).orderBy("lsn")) - 1)
        .withColumn("first", F.min("kafka_timestamp").over(higher))
    )
    digits = runs.withColumn("_digit", F.explode(F.sequence(F.lit(0), F.length(F.bin(F.col("_size") - 1)) - 1)))
    alike = Window.partitionBy(*run, "_digit", F.expr("shiftright(_number, _digit + 1)")).orderBy(*PLACE)
    one = F.expr("shiftright(_number, _digit) & 1")
    counted = digits.withColumn("_one", one).withColumn("_passed", F.sum("_one").over(alike.rowsBetween(*BEFORE)))
    return counted.where("_one = 0 and _passed > 0").groupBy(*CHANGE).agg(F.sum("_passed").alias("ahead"), F.first("first").alias("first"))


def _overtaken_in_blocks(log: DataFrame, split_rows: int) -> DataFrame:
    """The same as ``_overtaken`` by ``id``, for keys that are too large for a task.

    A key's changes are cut into ranges of ``lsn`` and of arrival.  The changes
    ahead of a given one are those in its own range of ``lsn``, and those in
    its own range of arrival, less those in both, which were counted twice; and
    all changes in earlier ranges of arrival that are in higher ranges of
    ``lsn``, which the sizes of the ranges tell.
    """
    rows = log.select(*CHANGE, "partition", "offset")
    ranged = assign_split(rows, split_rows).withColumnRenamed("split", "_by_lsn")
    arrived = ranged.withColumnRenamed("lsn", "_lsn").withColumn("lsn", F.unix_micros("kafka_timestamp"))
    ranged = assign_split(arrived, split_rows).drop("lsn").withColumnsRenamed({"_lsn": "lsn", "split": "_by_arrival"}).checkpoint()

    own = [_overtaken(ranged, ["id", "_by_lsn"]), _overtaken(ranged, ["id", "_by_arrival"]).withColumn("first", F.lit(None).cast("timestamp")),
           _overtaken(ranged, ["id", "_by_lsn", "_by_arrival"]).withColumns({"ahead": -F.col("ahead"), "first": F.lit(None).cast("timestamp")})]

    # One cell for every pair of ranges of a key, whose numbers are those of its rows over split_rows.
    sizes = ranged.groupBy("id", "_by_lsn", "_by_arrival").agg(F.count("*").alias("n"), F.min("kafka_timestamp").alias("t")).checkpoint()
    cells = sizes.select("id", "_by_lsn").distinct().join(sizes.select("id", "_by_arrival").distinct(), "id").join(sizes, ["id", "_by_lsn", "_by_arrival"], "left")
    earlier = Window.partitionBy("id", "_by_lsn").orderBy("_by_arrival").rowsBetween(*BEFORE)
    above = Window.partitionBy("id", "_by_arrival").orderBy(F.col("_by_lsn").desc()).rowsBetween(*BEFORE)
    cells = cells.withColumn("n", F.sum("n").over(earlier)).withColumn("ahead", F.coalesce(F.sum("n").over(above), F.lit(0)))
    first = sizes.groupBy("id", "_by_lsn").agg(F.min("t").alias("t")).withColumn(
        "first", F.min("t").over(Window.partitionBy("id").orderBy(F.col("_by_lsn").desc()).rowsBetween(*BEFORE)))
    others = ranged.join(cells.select("id", "_by_lsn", "_by_arrival", "ahead"), ["id", "_by_lsn", "_by_arrival"]).join(first.drop("t"), ["id", "_by_lsn"])

    counted = reduce(DataFrame.unionByName, [*own, others.select(*CHANGE, "ahead", "first")])
    return counted.groupBy(*CHANGE).agg(F.sum("ahead").alias("ahead"), F.min("first").alias("first")).where("ahead > 0")
