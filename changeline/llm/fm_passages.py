"""Remove passages that an earlier document already has, with an FM-index.

Pieces of text that may be shared are dealt to shards by their seed.  Each
shard builds a compressed full-text index of its pieces: a wavelet matrix over
their Burrows-Wheeler transform.  Every piece is then streamed through it by
backward search, which gives matching statistics: how far back from a word
the text still occurs in an earlier document.  Stretches at least as long as
the window are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.passages import Unit, by_shard, covered, piece_texts, saved, shared_pieces, spans_by_document
from changeline.llm.text import encode, split_words

SHARD_WINDOWS = 100_000


class WaveletMatrix:
    """Ranks of symbols in a sequence, kept as one packed bit row per level."""

    def __init__(self, values: np.ndarray):
        self.levels = max(1, int(values.max(initial=1)).bit_length())
        self.rows = []
        for level in reversed(range(self.levels)):
            bits = ((values >> level) & 1).astype(bool)
            packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
            some = np.packbits(bits, bitorder="little")
            packed[: len(some)] = some
            packed = packed.view(np.uint64)
            ones = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.rows.append((level, packed, ones, len(bits) - int(bits.sum())))
            values = np.concatenate((values[~bits], values[bits]))

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the first ``places`` values lead to, on the way of each symbol."""
        for level, packed, ones, zeros in self.rows:
            block = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            rank = ones[block] + np.bitwise_count(packed[block] & below)
            places = np.where((symbols >> level) & 1, zeros + rank, places - rank)
        return places


def suffix_order(ids: np.ndarray, longest: int) -> np.ndarray:
    """Order of all suffixes by their first ``longest`` symbols, by doubling."""
    rank, reach = ids.astype(np.int64), 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[: max(0, len(rank) - reach)] = rank[reach:] + 1
        key = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank = np.empty(len(new), np.int64)
        rank[order] = new
        reach *= 2
        if reach >= longest or new[-1] == len(new) - 1:
            return order


class FmIndex:
    """Backward search over texts that each end in symbol 0, with the
    earliest owner of the suffixes in any range."""

    def __init__(self, ids: np.ndarray, owners: np.ndarray, longest: int):
        order = suffix_order(ids, longest)
        self.last = WaveletMatrix(ids[order - 1])
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(ids))))
        self.base = self.last.descend(np.arange(len(self.smaller) - 1), np.zeros(len(self.smaller) - 1, np.int64))
        self.first = [owners[order]]
        while 2 << (len(self.first) - 1) <= len(order):
            row, half = self.first[-1], 1 << (len(self.first) - 1)
            self.first.append(np.minimum(row[:-half], row[half:]))
        self.size = len(order)

    def step(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that have ``symbols`` before those of the given ranges."""
        shift = self.smaller[symbols] - self.base[symbols]
        return self.last.descend(symbols, low) + shift, self.last.descend(symbols, high) + shift

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest owner in each range that isn't empty."""
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), self.first[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.first[k][low[at]], self.first[k][high[at] - (1 << int(k))])
        return out

    def match_back(self, ids: np.ndarray, ends: np.ndarray, begins: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Matching statistics: how many symbols before ``ends``, not going
        back beyond ``begins``, also occur with an owner before ``owners``."""
        length = np.zeros(len(ends), np.int64)
        live = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        while len(live):
            live_at = ends[live] - length[live] - 1
            inside = live_at >= begins[live]
            live, low, high = live[inside], low[inside], high[inside]
            low, high = self.step(ids[live_at[inside]], low, high)
            found = np.flatnonzero(high > low)
            found = found[self.earliest(low[found], high[found]) < owners[live[found]]] if len(found) else found
            live, low, high = live[found], low[found], high[found]
            length[live] += 1
        return length


def earlier_windows(ids: np.ndarray, begins: np.ndarray, counts: np.ndarray, owners: np.ndarray, window: int) -> np.ndarray:
    """Which symbols start a window that also occurs with a smaller owner.

    Text k starts at ``begins[k]``, holds ``counts[k]`` windows and ends in
    symbol 0.  Each search settles a stretch of window ends: all that its
    match covers, or all that contain the symbols that failed.
    """
    lengths = counts + window
    owners = np.unique(owners, return_inverse=True)[1].astype(np.int32)  # their ranks take less room
    index = FmIndex(ids, np.repeat(owners, lengths), int(lengths.max()))
    found = np.zeros(len(ids) + 1, np.int64)
    text = np.arange(len(begins))
    low, high = begins + window, begins + window + counts - 1  # ends still open, as exclusive offsets
    probe = high
    while len(text):
        length = index.match_back(ids, probe, begins[text], owners[text])
        hit = length >= window
        left = np.where(hit, np.maximum(low, probe - length + window), probe)
        right = np.where(hit, probe, np.minimum(high, probe - length + window - 1))
        np.add.at(found, left[hit] - window, 1)
        np.add.at(found, right[hit] - window + 1, -1)
        before, after = left > low, right < high
        text = np.concatenate((text[before], text[after]))
        low, high = np.concatenate((low[before], right[after] + 1)), np.concatenate((left[before] - 1, high[after]))
        probe = (low + high) // 2
    return np.cumsum(found[:-1]) > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edges[0::2], edges[1::2] - edges[0::2]


def earlier_passages(docs: DataFrame, window: int = 50, gram: int = 16) -> DataFrame:
    """(doc, mark, at, n): the n windows from word ``at`` on of that document
    also start in a document with a smaller id.

    Equal pieces are searched once, for their earliest document; for all
    others of them the whole piece occurs earlier.
    """
    unit = Unit(window, gram, True)
    pieces = shared_pieces(docs, unit)
    same = saved(pieces.groupBy("seed", "piece").agg(
        F.min(F.struct("doc", "mark", "at", "n", "anchor")).alias("lead"), F.first("varied").alias("varied")
    ), "different-pieces")
    wanted = same.where("varied").select(
        "lead.doc", "lead.mark", "seed", "piece", "lead.at", "lead.n", "lead.anchor", F.col("lead.doc").alias("owner")
    )
    bodies = saved(piece_texts(docs, wanted, unit), "piece-texts")

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        words = split_words(list(frame["body"]))
        _, ids = np.unique(words.hashes(), return_inverse=True)
        counts = frame["n"].to_numpy(np.int64)
        begins = words.first[:-1] + np.arange(len(frame))
        codes = np.zeros(len(ids) + len(frame), np.int64)
        codes[np.arange(len(ids)) + words.text] = ids + 1
        at, n = runs(earlier_windows(codes, begins, counts, frame["owner"].to_numpy(np.int64), window))
        of = np.searchsorted(begins, at, "right") - 1
        offset = at - begins[of] + frame["skip"].to_numpy()[of]
        return pd.DataFrame({"seed": frame["seed"].to_numpy()[of], "piece": frame["piece"].to_numpy()[of], "offset": offset, "count": n})

    found = by_shard(bodies, unit, SHARD_WINDOWS, search, "seed long, piece long, offset int, count int")
    firsts = same.select("seed", "piece", F.col("lead.doc").alias("earliest"))
    later = pieces.join(firsts, ["seed", "piece"])
    whole = later.where("doc > earliest").select("doc", "mark", "at", "n")
    part = later.where("varied and doc = earliest").join(found, ["seed", "piece"]).select(
        "doc", "mark", (F.col("at") + F.col("offset")).alias("at"), F.col("count").alias("n")
    )
    return whole.unionByName(part)


def drop_earlier_passages(docs: DataFrame, window: int = 50, gram: int = 16) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) for every row of ``docs``.

    ``kept`` joins the words that are left by one space.  A word goes if it
    is covered by ``window`` words that also start in a document with a
    smaller id.  Rows of one id never count as earlier for each other, and a
    null id comes last.  Null, empty and short texts lose nothing.
    """

    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept, total, gone = [], [], []
            for text, spans in zip(frame["text"], frame["spans"], strict=True):
                own = encode(text).split()
                if spans is not None and len(spans):
                    out = covered(len(own), spans, window)
                    left = [w for w, o in zip(own, out.tolist(), strict=True) if not o]
                else:
                    left = own
                kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
                total.append(len(own))
                gone.append(len(own) - len(left))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "kept": kept, "n_words": total, "n_removed": gone})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return spans_by_document(docs, earlier_passages(docs, window, gram)).mapInPandas(
        clean, f"doc_id {kind}, kept string, n_words long, n_removed long"
    )


def without_earlier_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    cleaned = drop_earlier_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
