"""Find where texts may share long passages, and cut those places out.

Whether a window of ``window`` symbols occurs elsewhere can only depend on
texts that share the window's seed: the short gram in it with the smallest
hash.  Neighbouring windows mostly have their seed in common and make one
piece.  So a piece that stands alone under its seed holds no shared window,
and all others can be compared seed by seed, without losing any match.

Symbols are words or bytes.  A piece of n windows covers n + window - 1
symbols and starts at symbol ``at`` of its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeline.llm.text import _BYTE_CODES, byte_batches, encode, span_hashes, split_words
from changeline.session import new_work_dir

LOW = np.uint64((1 << 30) - 1)
LAST = 2**63 - 1


@dataclass(frozen=True)
class Unit:
    """What a passage is made of."""

    window: int
    gram: int
    words: bool

    def codes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all symbols, and the number of each text's first one."""
        if self.words:
            found = split_words(texts)
            return found.hashes(), found.first
        first = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
        return _BYTE_CODES[np.frombuffer(b"".join(texts), np.uint8)], first

    def bodies(self, text: bytes, at: list[int], count: list[int]) -> list[bytes]:
        """The bytes of ``count`` symbols from symbol ``at`` on, for each pair."""
        if not self.words:
            return [text[a : a + c] for a, c in zip(at, count, strict=True)]
        found = split_words([text])
        return [found.data[found.start[a] : found.end[a + c - 1]] for a, c in zip(at, count, strict=True)]


def cut_pieces(codes: np.ndarray, first: np.ndarray, unit: Unit):
    """(text, seed, piece, at, n, anchor) of all pieces, as arrays.

    The seed's gram starts ``anchor`` symbols after the piece.
    """
    n, width = len(codes), unit.window - unit.gram + 1
    if n < unit.window:
        return (np.empty(0, np.int64),) * 6
    starts = np.arange(n - unit.gram + 1)
    grams = span_hashes(codes, starts, starts + unit.gram)
    least = (grams & ~LOW) | starts.astype(np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: n - unit.window + 1], least[width - reach :][: n - unit.window + 1])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(least)]
    whole = np.flatnonzero(np.arange(len(least)) + unit.window <= first[text + 1])
    anchor, text = (least[whole] & LOW).astype(np.int64), text[whole]
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))) if len(whole) else whole
    begin, count = whole[new], np.diff(np.append(new, len(whole)))
    piece = span_hashes(codes, begin, begin + count + unit.window - 1)
    return text[new], grams[anchor[new]].view(np.int64), piece.view(np.int64), begin - first[text[new]], count, anchor[new] - begin


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def place(doc_id: Column) -> Column:
    """Order of a document; a null id comes after all others."""
    return F.coalesce(doc_id.cast("long"), F.lit(LAST))


def shared_pieces(docs: DataFrame, unit: Unit) -> DataFrame:
    """(doc, mark, seed, piece, at, n, anchor, varied) of every piece whose seed occurs twice.

    ``doc`` and ``mark``, a hash of the text, name a row of ``docs`` even if
    ids repeat.  ``varied`` tells whether other pieces have the same seed.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            raw = [encode(t) for t in frame["text"]]
            for begin, end in byte_batches(raw):
                codes, first = unit.codes(raw[begin:end])
                text, seed, piece, at, n, anchor = cut_pieces(codes, first, unit)
                rows = frame.iloc[begin + text]
                yield pd.DataFrame({
                    "doc": rows["doc"].to_numpy(), "mark": rows["mark"].to_numpy(),
                    "seed": seed, "piece": piece, "at": at, "n": n, "anchor": anchor,
                })

    rows = docs.where(F.col("text").isNotNull()).select(place(F.col("doc_id")).alias("doc"), F.xxhash64("text").alias("mark"), "text")
    pieces = saved(rows.mapInPandas(scan, "doc long, mark long, seed long, piece long, at int, n int, anchor int"), "pieces")
    seeds = pieces.groupBy("seed").agg(F.count("*").alias("times"), (F.min("piece") != F.max("piece")).alias("varied"))
    # Both sides of the join come from files, so that a seed with many pieces can be split.
    return saved(pieces.join(saved(seeds.where("times > 1").drop("times"), "seeds"), "seed"), "shared-pieces")


def piece_texts(docs: DataFrame, pieces: DataFrame, unit: Unit) -> DataFrame:
    """``pieces`` (doc, mark, seed, piece, at, n, ...) with the bytes of each as ``body``."""
    extra = [c for c in pieces.columns if c not in ("doc", "mark")]
    kinds = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in extra)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, wanted in zip(frame["text"], frame["wanted"], strict=True):
                rows = pd.DataFrame(list(wanted))
                lengths = (rows["n"] + unit.window - 1).tolist()
                yield rows[extra].assign(body=unit.bodies(encode(text), rows["at"].tolist(), lengths))

    wanted = pieces.groupBy("doc", "mark").agg(F.collect_list(F.struct(*extra)).alias("wanted"))
    rows = docs.select(place(F.col("doc_id")).alias("doc"), F.xxhash64("text").alias("mark"), "text")
    return rows.join(wanted, ["doc", "mark"]).select("text", "wanted").mapInPandas(cut, f"{kinds}, body binary")


def cut_cells(parts: DataFrame, unit: Unit, bits: int) -> DataFrame:
    """``parts`` cut where the distance to their anchor passes a multiple of 2**bits.

    Equal windows have the same distance to their anchor, so they stay in one
    ``group``: the parts of one seed and distance with the same symbols in the
    stretch that all windows of such a cell share.  ``same`` is a hash of the
    whole part.
    """
    kept = [c for c in parts.columns if c not in ("group", "skip", "n", "anchor", "body")]
    kinds = ", ".join(f"{c} {parts.schema[c].dataType.simpleString()}" for c in kept)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bodies = list(frame["body"])
            codes, first = unit.codes(bodies)
            far = frame["anchor"].to_numpy(np.int64)
            near = far - frame["n"].to_numpy(np.int64) + 1
            count = (far >> bits) - (near >> bits) + 1
            pick, ends = np.repeat(np.arange(len(frame)), count), np.cumsum(count)
            low = (np.arange(len(pick)) - (ends - count)[pick] + (near >> bits)[pick]) << bits
            high = low + (1 << bits) - 1
            anchor = np.minimum(far[pick], high)
            n, skip = anchor - np.maximum(near[pick], low) + 1, far[pick] - anchor
            at = first[pick] + far[pick]
            own = [unit.bodies(body, skip[b - c : b].tolist(), (n[b - c : b] + unit.window - 1).tolist())
                   for body, b, c in zip(bodies, ends.tolist(), count.tolist(), strict=True)]
            yield frame[kept].iloc[pick].reset_index(drop=True).assign(
                skip=frame["skip"].to_numpy()[pick] + skip, n=n, anchor=anchor, body=[part for parts in own for part in parts], low=low,
                common=span_hashes(codes, at - low, at - high + unit.window).view(np.int64),
                same=span_hashes(codes, at - anchor, at - anchor + n + unit.window - 1).view(np.int64),
            )

    cells = parts.mapInPandas(cut, f"{kinds}, skip int, n int, anchor int, body binary, low int, common long, same long")
    return cells.withColumn("group", F.xxhash64("seed", "low", "common")).drop("low", "common")


def split_large(parts: DataFrame, unit: Unit, windows: int) -> tuple[DataFrame, DataFrame | None]:
    """Split every group of more than ``windows`` windows, so that no task has to hold it.

    Parts that are alone are dropped, and groups of equal parts are settled:
    with an ``owner``, those repeat that have a later one than the earliest.
    Cells of one window are always equal, so no large group is left.  Returns
    the other parts, and the settled ones as (seed, piece, offset, count).
    """
    left, settled = [], []
    top = (unit.window // 3).bit_length() - 1
    for bits in (top, top // 2, 0):
        large = saved(parts.groupBy("group").agg(F.sum("n").alias("held")).where(F.col("held") > windows).select("group"), "large-groups")
        if large.isEmpty():
            break
        large = F.broadcast(large)  # one row for every ``windows`` windows at most
        left.append(parts.join(large, "group", "left_anti"))
        cells = saved(cut_cells(parts.join(large, "group", "left_semi"), unit, bits), "cells")
        owner = F.col("owner") if "owner" in parts.columns else F.lit(0)
        groups = cells.groupBy("group").agg(
            F.count("*").alias("times"), (F.min("same") != F.max("same")).alias("differ"), F.min(owner).alias("earliest")
        )
        # Both sides of the join come from files, so that a group with many parts can be split.
        found = saved(cells.join(saved(groups.where("times > 1").drop("times"), "groups"), "group"), "shared-cells")
        repeats = owner > F.col("earliest") if "owner" in parts.columns else F.lit(True)
        settled.append(found.where(~F.col("differ") & repeats).select("seed", "piece", F.col("skip").alias("offset"), F.col("n").alias("count")))
        parts = found.where("differ").select(*parts.columns)
    return reduce(DataFrame.unionByName, [*left, parts]), reduce(DataFrame.unionByName, settled) if settled else None


def by_shard(bodies: DataFrame, unit: Unit, windows: int, search: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``search`` to shards that hold all parts of their groups.

    A group has all pieces of a seed, or what they have in common if they are
    too many for a shard.  ``skip`` is where a part starts in its piece.  The
    number of shards follows the number of windows in all parts.
    """
    parts, settled = split_large(bodies.withColumn("group", F.col("seed")).withColumn("skip", F.lit(0)), unit, windows)
    total = parts.agg(F.sum("n")).first()[0] or 0
    shard = F.pmod(F.xxhash64("group"), F.lit(max(1, -(-total // windows))))
    found = parts.withColumn("shard", shard).groupBy("shard").applyInPandas(search, schema)
    return found if settled is None else found.unionByName(settled)


def spans_by_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the ``spans`` (doc, mark, at, n) of windows found in each."""
    found = spans.groupBy("doc", "mark").agg(F.sort_array(F.collect_set(F.struct("at", "n"))).alias("spans"))
    rows = docs.select("doc_id", "text", place(F.col("doc_id")).alias("doc"), F.xxhash64("text").alias("mark"))
    return rows.join(found, ["doc", "mark"], "left").select("doc_id", "text", "spans")


def covered(length: int, spans, window: int) -> np.ndarray:
    """Which of a text's symbols are covered by windows that start in the spans."""
    steps = np.zeros(length + 1, np.int64)
    for span in spans if spans is not None else ():
        steps[span["at"]] += 1
        steps[span["at"] + span["n"] + window - 1] -= 1
    return np.cumsum(steps[:-1]) > 0
