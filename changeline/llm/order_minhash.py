"""Near-duplicate documents by Order MinHash and banded alignment.

Every occurrence of a five-word shingle is labelled with its number within
the text.  A sketch takes the two labelled shingles with the smallest hashes
and keeps them in text order, so it depends on order as well as content.  Two
sketches make a band, and texts that agree in a band are candidates.  They
are verified by aligning their shingles within a diagonal band.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.components import components
from changeline.llm.text import byte_batches, encode, mix, split_words
from changeline.session import checkpoint_root, configure

SHINGLE = 5
BANDS = 12
SKETCHES = 2  # per band
PLACE_BITS = np.uint64(24)
SMALL = 16  # bucket size up to which all pairs are candidates
BLOCK, BLOCK_BYTES = 512, 4_000_000  # texts of a large bucket that are compared together
WIDTH = 8192  # shingles compared at a time


def _earliest(*columns: str) -> Column:
    """The row with the smallest doc_id; a null id comes last."""
    return F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *columns))


def labelled_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all occurrence-labelled shingles, and each text's first one.

    A text of fewer than five words has one shingle of all its words.
    """
    words = split_words(texts)
    hashes = words.hashes()
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(1, counts - SHINGLE + 1), 0)
    first = np.concatenate(([0], np.cumsum(shingles)))
    text = np.repeat(np.arange(len(texts)), shingles)
    at = np.arange(first[-1]) - first[text] + words.first[text]
    value = np.zeros(len(at), np.uint64)
    for step in range(SHINGLE):
        inside = at + step < words.first[text + 1]
        value[inside] = mix(value[inside] + hashes[at[inside] + step])
    own = mix(value + text.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    new = np.concatenate(([True], own[order][1:] != own[order][:-1])) if len(own) else np.empty(0, bool)
    number = np.arange(len(own)) - np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))
    occurrence = np.empty(len(own), np.uint64)
    occurrence[order] = number
    return mix(value + occurrence * np.uint64(0x9E3779B97F4A7C15)), first


def sketch_bands(labels: np.ndarray, first: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One row of band values for each text that has shingles."""
    starts = first[:-1][np.diff(first) > 0]
    if not len(starts):
        return np.empty((0, bands), np.uint64)
    lengths = np.diff(np.append(starts, len(labels)))
    place = (np.arange(len(labels)) - np.repeat(starts, lengths)).astype(np.uint64)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    rng = np.random.default_rng(11)
    out = np.zeros((len(starts), bands), np.uint64)
    for band in range(bands):
        for _ in range(SKETCHES):
            flip, times = rng.integers(1, 2**63, 2, dtype=np.uint64)
            order = (((labels ^ flip) * (times | np.uint64(1))) & ~low) | (place & low)
            one = np.minimum.reduceat(order, starts) & low
            order[starts + one.astype(np.int64)] = np.iinfo(np.uint64).max
            two = np.where(lengths > 1, np.minimum.reduceat(order, starts) & low, one)
            early, late = np.minimum(one, two).astype(np.int64), np.maximum(one, two).astype(np.int64)
            out[:, band] = mix(out[:, band] + mix(labels[starts + early]) + np.uint64(3) * labels[starts + late])
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared share of two texts' labelled shingles, counting those that an
    alignment can match in order; 0 if it is surely below ``least``.

    At a similarity of ``least`` no matched pair can be further off the
    diagonal than the number of unmatched shingles, which sets the band.
    """
    total = len(a) + len(b)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= total * (1 - least) / (1 + least) + 1
    i, j = i[near], j[near]
    if len(i) < least * (total - len(i)):
        return 0.0
    tails: list[int] = []
    for place in j[np.argsort(i)].tolist():
        at = bisect_left(tails, place)
        tails[at : at + 1] = [place]
    return len(tails) / (total - len(tails))


def _sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, key, size, bands) for every text with a word; equal texts have equal keys."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            raw = [encode(t) for t in frame["text"]]
            for begin, end in byte_batches(raw):
                labels, first = labelled_shingles(raw[begin:end])
                full = np.flatnonzero(np.diff(first))
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[begin + full].to_numpy(), "key": pd.Series([md5(raw[begin + i]).digest() for i in full], dtype=object),
                    "size": [len(raw[begin + i]) for i in full],
                    "bands": pd.Series(list(sketch_bands(labels, first).view(np.int64)), dtype=object),
                })

    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").mapInPandas(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key binary, size long, bands array<long>"
    )


def _candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) to verify first of texts that share a bucket.

    Small buckets give all their pairs; in larger ones each text meets the
    first document.
    """
    key = F.col("key")
    known = buckets.groupBy("band", "value").agg(F.count("*").alias("n"), _earliest("key")["key"].alias("a")).checkpoint()
    led = buckets.join(known.where(F.col("n") > SMALL), ["band", "value"]).select("a", key.alias("b"))
    few = buckets.join(known.where(F.col("n") <= SMALL).select("band", "value"), ["band", "value"]).select("band", "value", key.alias("a"))
    pairs = few.join(few.withColumnRenamed("a", "b"), ["band", "value"]).where("a < b").select("a", "b")
    return led.unionByName(pairs).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def shared_labels(labels: np.ndarray, first: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many labelled shingles each text of ``rows`` shares with each of ``columns``."""
    _, label = np.unique(labels, return_inverse=True)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    sides = []
    for of in (rows, columns):
        place = np.full(len(first) - 1, -1)
        place[of] = np.arange(len(of))
        mine = place[text] >= 0
        sides.append((place[text[mine]], label[mine], len(of)))
    both = np.intersect1d(sides[0][1], sides[1][1])
    out = np.zeros((len(rows), len(columns)), np.float32)
    for begin in range(0, len(both), WIDTH):
        some = both[begin : begin + WIDTH]
        flags = []
        for place, own, n in sides:
            at = np.minimum(np.searchsorted(some, own), len(some) - 1)
            hit = some[at] == own
            flags.append(np.zeros((n, len(some)), np.float32))
            flags[-1][place[hit], at[hit]] = 1
        out += flags[0] @ flags[1].T
    return out


def links_between(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links (a, b) that join the components of a block's texts.

    Texts that ask are compared with all that don't, unless they are in one
    component already or came into one by an earlier link.
    """
    labels, first = labelled_shingles([encode(t) for t in frame["text"]])
    asks = frame["asks"].to_numpy(bool)
    rows, columns = np.flatnonzero(asks), np.flatnonzero(~asks)
    _, component = np.unique(frame["component"].to_numpy(), return_inverse=True)
    size = np.diff(first)
    shared = shared_labels(labels, first, rows, columns)
    share = shared / (size[rows][:, None] + size[columns] - shared)
    i, j = np.nonzero((share >= least - 1e-6) & (component[rows][:, None] != component[columns]))
    found = []
    for k in np.argsort(-share[i, j], kind="stable"):
        a, b = rows[i[k]], columns[j[k]]
        if component[a] != component[b] and aligned_similarity(labels[first[a] : first[a + 1]], labels[first[b] : first[b + 1]], least) >= least:
            component[component == component[b]] = component[a]
            found.append((a, b))
    at = np.array(found, int).reshape(-1, 2)
    keys = frame["key"].to_numpy()
    return pd.DataFrame({"a": keys[at[:, 0]], "b": keys[at[:, 1]]})


def _missing_links(buckets: DataFrame, member: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links that join the components which large buckets still hold.

    All texts outside a bucket's largest component are compared with the
    whole bucket, in blocks of bounded size, so no link between components is
    missed.  Only links that join two components are returned.
    """
    labelled = buckets.select("band", "value", "key", "size").join(member.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
    parts = labelled.groupBy("band", "value", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    most = F.col("most.n"), F.col("most.size")
    known = parts.groupBy("band", "value").agg(
        F.max(F.struct("n", "size", "component")).alias("most"), F.sum("n").alias("n"), F.sum("size").alias("size")
    ).where((F.col("n") > SMALL) & (F.col("n") > most[0])).select(
        "band", "value", F.col("most.component").alias("main"), _blocks(F.col("n"), F.col("size")).alias("blocks"),
        _blocks(F.col("n") - most[0], F.col("size") - most[1]).alias("askers"),
    )
    mixed = labelled.join(known, ["band", "value"]).withColumn("draw", F.xxhash64("key")).checkpoint()
    same = ["band", "value", "key", "component"]
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    held = mixed.select(*same, F.lit(False).alias("asks"), F.pmod("draw", "blocks").alias("block"), every("askers").alias("asker"))
    asking = mixed.where("component <> main").select(*same, F.lit(True).alias("asks"), every("blocks").alias("block"), F.pmod("draw", "askers").alias("asker"))
    return held.unionByName(asking).join(texts, "key").groupBy("band", "value", "block", "asker").applyInPandas(
        lambda frame: links_between(frame, least), "a binary, b binary"
    )


def _blocks(n: Column, size: Column) -> Column:
    return F.ceil(F.greatest(n / BLOCK, size / BLOCK_BYTES))


def _verify(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose aligned similarity is ``least`` or more."""

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            good = np.zeros(len(frame), bool)
            both = [x.encode("utf-8", "surrogatepass") for pair in zip(frame["one"], frame["two"], strict=True) for x in pair]
            for begin, end in byte_batches(both):
                begin, end = begin - begin % 2, end - end % 2  # pairs stay whole
                labels, first = labelled_shingles(both[begin:end])
                for k in range(0, end - begin, 2):
                    a, b = labels[first[k] : first[k + 1]], labels[first[k + 1] : first[k + 2]]
                    good[(begin + k) // 2] = aligned_similarity(a, b, least) >= least
            yield frame.loc[good, ["a", "b"]]

    one = texts.select(F.col("key").alias("a"), F.col("text").alias("one"))
    two = texts.select(F.col("key").alias("b"), F.col("text").alias("two"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInPandas(align, "a binary, b binary")


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Columns of ``docs`` in a struct ``doc``, with ``class_id``, ``first`` and ``repeats``.

    Documents are in one class if a chain of pairs links them that share
    ``similarity`` of their shingles in order; equal texts always are.  The
    class id is the smallest doc_id of the class (null only if all are), and ``first`` marks that
    document.  If its row is repeated, each copy is marked and ``repeats``
    counts them.  Texts that are null or have no word are classes of their
    own.  Large buckets that hold several classes after a first comparison
    with one document are compared in whole, block by block.
    """
    checkpoint_root(configure(docs.sparkSession))
    rows = _sketch(docs).groupBy("key", "doc_id").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("size", "bands")])
    sketched = rows.groupBy("key").agg(_earliest("n").alias("lead"), *[F.first(c).alias(c) for c in ("size", "bands")]).select(
        "key", "lead.doc_id", "lead.n", "size", "bands"
    ).checkpoint()
    buckets = sketched.select("doc_id", "key", "size", F.posexplode("bands").alias("band", "value"))
    shared = buckets.groupBy("band", "value").count().where("count > 1").select("band", "value").checkpoint()
    buckets = buckets.join(shared, ["band", "value"]).checkpoint()
    own_key = F.unhex(F.md5(F.col("text").cast("binary")))
    texts = docs.where(F.col("text").isNotNull()).select(own_key.alias("key"), "text").join(
        buckets.select("key").distinct(), "key", "left_semi"
    ).dropDuplicates(["key"]).checkpoint()
    links = _verify(_candidate_pairs(buckets), texts, similarity).checkpoint()
    member = components(links)
    missing = _missing_links(buckets, member, texts, similarity).checkpoint()
    if not missing.isEmpty():
        member = components(links.union(missing))
    classes = sketched.select("key", "doc_id", "n").join(member.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
    lead = classes.groupBy("component").agg(_earliest("key", "n").alias("lead"))
    classes = classes.join(lead, "component").select(F.col("key").alias("of"), "lead")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), own_key.alias("own"))
    alone = F.col("of").isNull()
    return whole.join(classes, F.col("own") == F.col("of"), "left").select(
        "doc", F.when(alone, F.col("doc.doc_id")).otherwise(F.col("lead.doc_id")).alias("class_id"),
        (alone | ((F.col("lead.key") == F.col("own")) & F.col("lead.doc_id").eqNullSafe(F.col("doc.doc_id")))).alias("first"),
        F.when(alone, 1).otherwise(F.col("lead.n")).alias("repeats"),
    )


def keep_first(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of every near-duplicate class, with the columns of ``docs``."""
    found = near_duplicates(docs, similarity).where("first")
    once = found.where("repeats = 1").select("doc.*")
    return once.unionByName(found.where("repeats > 1").select("doc.*").dropDuplicates(["doc_id", "text"]))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc.doc_id", "class_id", "first")
