"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but never
more than ``max_epochs`` times its own size; what a capped source can't take
is shared again among the others by weight, until no source is above its cap.
The whole job is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeline.llm.text import WORD_PATTERN

SLOTS = 1024


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fill_targets(
    sizes: DataFrame, share: float = 1.5, max_epochs: float = 2.0, weights: Sequence[float] = (5.0, 2.0, 1.0)
) -> DataFrame:
    """Target of every source.

    ``sizes`` has one row per ``source`` with its ``source_size``; sources
    take the weights in turn, by code point, null last.  Sorted by the level
    at which each one's cap is reached, the capped sources are a prefix: a
    source is capped if the water level that fills all later ones would still
    be above its own cap.  This finds the end of the rounds of resharing at
    once.  Only per-source sums reach the unpartitioned windows.
    """
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_level = Window.orderBy("level", F.col("source").cast("binary").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("turn", F.row_number().over(by_level))
        .withColumn("water", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    )
    # The first source that isn't capped sets the level of all after it.
    level = F.min(F.when(F.col("water") < F.col("level"), F.struct("turn", "water"))).over(everything)
    return ranked.withColumn("final", level["water"]).select(
        "source", "source_size", "weight",
        F.when(F.col("final").isNull(), F.col("cap"))
        .otherwise(F.least("cap", F.col("final") * F.col("weight"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
    weights: Sequence[float] = (5.0, 2.0, 1.0), seed: int = 17,
) -> DataFrame:
    """Words that the mix takes of every document.

    Returns the columns of ``docs`` in a struct ``doc``, with ``size``,
    ``source_size``, ``target`` and ``taken``.  A source with a target of
    1.4 times its size is taken once in whole; the last 0.4 are whole
    documents in seeded order, up to the one that reaches the target, of
    which the first words are taken.  The order is spread over 1024 slots by
    a hash, so only one slot per source has to be sorted.  Repeated rows are
    taken independently, null and empty texts have size 0 and nothing taken,
    an empty table gives no rows, and reruns agree.
    """
    draw = F.xxhash64(F.lit(seed), *[F.col(f"doc.{c}") for c in ("doc_id", "text")])
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select(
        "doc", F.col("doc.source").alias("source"), word_count(F.col("doc.text")).alias("size"),
        draw.alias("draw"), F.pmod(draw, F.lit(SLOTS)).cast("int").alias("slot"),
    )
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    targets = fill_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")), share, max_epochs, weights)
    running = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        slots.withColumn("before", F.coalesce(F.sum("slot_size").over(running), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long") - F.col("before"))
        .select(F.col("source").alias("of"), F.col("slot").alias("at"), "slot_size", "source_size", "target", "whole", "rest")
    )
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")))
    edge = (F.col("rest") > 0) & (F.col("rest") < F.col("slot_size"))
    in_slot = Window.partitionBy("source", "slot").orderBy("draw", "doc.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc", "size", "source_size", "target"]
    inside = placed.where(~edge).select(
        *columns, (F.col("whole") * F.col("size") + F.when(F.col("rest") > 0, F.col("size")).otherwise(0)).alias("taken")
    )
    cut = placed.where(edge).withColumn("ahead", F.coalesce(F.sum("size").over(in_slot), F.lit(0))).select(
        *columns,
        (F.col("whole") * F.col("size") + F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("ahead")))).alias("taken"),
    )
    return inside.unionByName(cut)


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: a row per repetition, the last one cut to its
    words where only a part is taken.  Returns the columns of the documents."""
    size, taken = F.col("size"), F.col("taken")
    copies = F.when(size > 0, F.ceil(taken / size)).otherwise(0).cast("int")
    part = taken - (F.col("copy") - 1) * size
    # Split at the end of each word, so that the pieces keep the white space.
    pieces = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    prefix = F.array_join(F.slice(pieces, F.lit(1), F.col("part").cast("int")), "")
    rows = (
        mixed.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
        .withColumn("part", part)
        .withColumn("text", F.when(F.col("part") >= size, F.col("doc.text")).otherwise(prefix))
    )
    return rows.select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")
