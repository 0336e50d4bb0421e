"""A trie of conversations that start alike, built by van Emde Boas recursion.

Every sequence of turns that is longer than half of the trie's depth is cut
there.  Equal cut prefixes get one name and go on as one sequence of an upper
trie; what follows the cut goes on as a sequence of the lower trie that hangs
from that name.  Upper and lower tries are then cut in the same way, all in
one step, until each sequence is a single turn: a node of the trie.

Totals go back up in the same steps: those of a lower trie are grafted to the
upper one's node that it hangs from, and then to all nodes above that.

The number of steps grows with the logarithm of the longest conversation.  No
step needs all turns of a conversation, or all conversations of a node, in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeline.llm.passages import saved
from changeline.operators.history import assign_split
from changeline.session import configure

ROOT = hashlib.md5(b"").digest()
TOTALS = ("leaves", "saved_chars")
TASK_ROWS = 20_000  # sequences or nodes for each task of a step
RUN = 1 << 16  # ids that are joined to one text before they are hashed


def _name(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def number_turns(turns: DataFrame, *ties: str, most: int = 1_000_000) -> DataFrame:
    """Add ``position``, from 0, in the order of ``turn`` (null first) and ``ties``.

    A conversation of more than ``most`` turns is numbered in several tasks.
    """
    order = [F.col("turn").asc_nulls_first(), *ties]
    if (turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0) <= most:
        return turns.withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)) - 1)
    split = assign_split(turns.withColumns({"id": F.col("conv_id"), "lsn": F.col("turn")}), most).drop("id", "lsn")
    before = Window.partitionBy("conv_id").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = split.groupBy("conv_id", "split").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("conv_id", "split").orderBy(*order))
    numbered = split.withColumn("within", within).join(sizes, ["conv_id", "split"])
    return numbered.withColumn("position", (F.col("before") + F.col("within") - 1).cast("int")).drop("split", "count", "before", "within")


def _blocks(turns: DataFrame, levels: int, tasks: int) -> list[DataFrame]:
    """Names of all whole runs of 1, 2, 4, ... turns: (conv, block, name)."""
    blocks = [turns.select("conv", F.col("position").alias("block"), "name")]
    for _ in range(1, levels):
        pair = F.struct(F.col("block"), F.col("name"))
        halves = blocks[-1].groupBy("conv", F.shiftright("block", 1).alias("half")).agg(F.min(pair).alias("a"), F.max(pair).alias("b"), F.count("*").alias("n"))
        pairs = halves.where("n = 2").select("conv", F.col("half").alias("block"), _name(F.col("a.name"), F.col("b.name")).alias("name"))
        blocks.append(saved(pairs.coalesce(tasks), "turn-blocks"))
    return blocks


def _cut(tries: DataFrame, blocks: DataFrame, level: int) -> DataFrame:
    """Cut every sequence of more than 2**level turns after so many.

    A sequence has ``turns`` turns of ``conv`` from position ``at`` on, hangs
    from node ``up`` and stands for ``convs`` conversations.  ``end`` names the
    node that it ends at, once it has 2**level turns; ``own`` tells whether the
    conversation ends there as well.
    """
    half = 1 << level
    shorter = tries.where(F.col("turns") < half)
    found = tries.where(F.col("turns") >= half).withColumn("block", F.shiftright("at", level)).join(blocks, ["conv", "block"])
    found = found.withColumn("name", _name(F.col("up"), F.col("name"))).drop("block")
    whole = found.where(F.col("turns") == half).withColumn("end", F.coalesce("end", "name")).drop("name")
    longer = found.where(F.col("turns") > half)
    upper = longer.groupBy("name").agg(F.min("conv").alias("conv"), F.min("up").alias("up"), F.min("at").alias("at"), F.sum("convs").alias("convs"))
    upper = upper.select("conv", "up", "at", F.lit(half).alias("turns"), F.col("name").alias("end"), "convs", F.lit(False).alias("own"))
    lower = longer.withColumns({"up": F.col("name"), "at": F.col("at") + half, "turns": F.col("turns") - half}).drop("name")
    return reduce(DataFrame.unionByName, [shorter, whole, upper, lower])


def _links(tries: DataFrame, level: int) -> DataFrame:
    """(node, above) for all nodes whose depth is a multiple of 2**level, which is also the way up to ``above``."""
    return tries.where(F.col("turns") == 1 << level).groupBy(F.col("end").alias("node")).agg(F.min("up").alias("above"))


def _graft(nodes: DataFrame, tries: list[DataFrame], tasks: int) -> DataFrame:
    """(node, leaves, saved_chars): each node's totals over its subtree, from ``nodes`` (node, up, depth, ...)."""

    def add(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(F.min("depth").alias("depth"), *[F.sum(t).alias(t) for t in TOTALS]).coalesce(tasks)

    # hanging[k]: totals of the trie of 2**k turns under each node at a multiple of that depth.
    hanging = [saved(add(nodes.where("depth > 0").select(F.col("up").alias("node"), (F.col("depth") - 1).alias("depth"), *TOTALS)), "hanging")]
    for level, cut in enumerate(tries):
        low = F.shiftright("depth", level) % 2 == 1
        up = hanging[-1].join(_links(cut, level), "node", "left").select(
            F.when(low, F.col("above")).otherwise(F.col("node")).alias("node"),
            (F.col("depth") - F.when(low, 1 << level).otherwise(0)).alias("depth"), *TOTALS)
        hanging.append(saved(add(up), "hanging"))
    # What hangs from a node counts for it and for all nodes on its way up.
    due = hanging[-1].limit(0)
    for level in reversed(range(len(tries))):
        halves = due.join(_links(tries[level], level), "node", "left").select(
            F.explode(F.array(F.struct("node", "depth"), F.struct(F.col("above").alias("node"), (F.col("depth") - (1 << level)).alias("depth")))).alias("to"), *TOTALS)
        due = add(halves.select("to.*", *TOTALS).unionByName(hanging[level].where(F.shiftright("depth", level) % 2 == 1)))
    return add(nodes.select("node", "depth", *TOTALS).unionByName(due).unionByName(hanging[-1]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``turns`` has (conv_id, turn, role, text); other columns are ignored.  Turns
    are ordered by number, null first, and equal numbers by role and a hash of
    the text, so repeated rows are turns of their own.  Null roles and texts
    count as empty, rows without a conv_id are left out, and texts of any
    length are compared by a 128-bit hash.  ``conversations`` may name further
    conversations, which have no turns.

    A node (``node``, ``up``) stands for all conversations that start with the
    same turns: ``conv_id``, the smallest of them, ``depth``, ``n_convs``,
    ``n_children``, ``n_leaves`` of its subtree, ``parent_conv_id`` and
    ``saved_chars``, the characters in its subtree that need not be stored or
    computed again.  The second table has (node, conv_id).  Both are empty
    if there are no conversations.
    """
    configure(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = saved(turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), _name(F.length(role).cast("string"), F.lit(" "), role, text).alias("name"), F.length(text).alias("chars")), "hashed-turns")
    tasks = 1 + rows.count() // TASK_ROWS
    items = saved(number_turns(rows, "role", "name").select(F.col("conv_id").alias("conv"), "position", "name", "chars").coalesce(tasks), "turns")
    lengths = items.groupBy("conv").agg(F.count("*").cast("int").alias("turns"))
    if conversations is not None:
        others = conversations.where("conv_id is not null").select(F.col("conv_id").alias("conv"), F.lit(0).alias("turns"))
        lengths = lengths.unionByName(others).groupBy("conv").agg(F.max("turns").alias("turns"))
    lengths = saved(lengths.coalesce(tasks), "conversations")
    levels = max(1, int(lengths.agg(F.max("turns")).first()[0] or 0).bit_length())

    blocks = _blocks(items, levels, tasks)
    start = lengths.where("turns > 0").select(
        "conv", F.lit(ROOT).alias("up"), F.lit(0).alias("at"), "turns", F.lit(None).cast("binary").alias("end"), F.lit(1).cast("long").alias("convs"), F.lit(True).alias("own"))
    tries = [start]
    for level in reversed(range(levels)):
        tries.insert(0, saved(_cut(tries[0], blocks[level], level).coalesce(tasks), "tries"))
    tries.pop()

    single = tries[0].groupBy(F.col("end").alias("node")).agg(
        F.min("up").alias("up"), F.min("conv").alias("conv_id"), (F.min("at") + 1).alias("depth"), F.sum("convs").alias("n_convs"))
    top = lengths.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = top.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("up"), "conv_id", F.lit(0).alias("depth"), "n_convs", F.lit(0).alias("chars"))
    last = items.select(F.col("conv").alias("conv_id"), (F.col("position") + 1).alias("depth"), "chars")
    named = single.join(last, ["conv_id", "depth"]).unionByName(top)
    children = single.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = named.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long")
    nodes = saved(nodes.withColumns({"leaves": leaf, "saved_chars": (F.col("n_convs") - 1) * F.col("chars")}).coalesce(tasks), "nodes")

    # Both sides come from files, so that Spark can split a parent of very many nodes.
    parents = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(parents, "up", "left").drop(*TOTALS, "chars")
    totals = _graft(nodes, tries, tasks).drop("depth").withColumnRenamed("leaves", "n_leaves")
    ends = tries[0].where("own").select(F.col("end").alias("node"), F.col("conv").alias("conv_id"))
    return linked.join(totals, "node"), ends.unionByName(lengths.where("turns = 0").select(F.lit(ROOT).alias("node"), F.col("conv").alias("conv_id")))


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's ids, ascending and joined by commas.

    Ids are joined to runs first.  One task hashes the runs of a node as they
    come, so it holds one of them at a time.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, found = None, hashlib.sha256()
        for frame in frames:
            done = []
            for own, ids in zip(frame["node"], frame["ids"], strict=True):
                if own == node:
                    found.update(b",")
                else:
                    if node is not None:
                        done.append((node, found.hexdigest()))
                    node, found = own, hashlib.sha256()
                found.update(ids.encode())
            if done:
                yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, found.hexdigest())], columns=["node", "ends_sha256"])

    runs = ends.groupBy("node", F.floor(F.col("conv_id") / RUN).alias("run")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return runs.repartition("node").sortWithinPartitions("node", "run").mapInPandas(digest, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    counts = [F.col(c).cast("long").alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves")]
    return nodes.join(id_digests(ends), "node", "left").select(
        *counts, F.col("saved_chars").cast("long").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
