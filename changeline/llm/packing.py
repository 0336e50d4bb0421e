"""Pack documents into training sequences of several permitted lengths.

Pieces are placed by best fit, longest first: into the open bin with the
least room that still holds them.  A piece that fits nowhere opens a bin of
the size with the least cost per word, given what the pieces still to come
would fill it with: attention makes long sequences dearer, a fixed part and
room left empty make short ones dearer.  At the end every bin is exchanged for
the smallest permitted size that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.source_mix import word_count

CAPACITIES = (2048, 4096, 8192)
OVERHEAD = 64  # fixed cost of a sequence, in words
ATTENTION = 16384  # length at which attention costs as much as all the rest


def cost(size: int, overhead: int) -> float:
    """Cost of training on one sequence of this capacity, in words."""
    return overhead + size + size * size / ATTENTION


def expected_fill(lengths: Sequence[int], at: int, size: int) -> int:
    """Words that a bin of this size would hold, if opened for piece ``at``
    and filled with the longest later piece that fits, again and again.

    ``lengths`` are negative and rise, so that the longest piece comes first.
    """
    used, at = -lengths[at], at + 1
    while (at := bisect_left(lengths, used - size, at)) < len(lengths):
        used -= lengths[at]
        at += 1
    return used


def place(lengths: Sequence[int], sizes: Sequence[int], opened: Sequence[int], overhead: int):
    """Total cost, and each piece's bin and offset with the words in each bin.

    Only sizes in ``opened`` are opened; in the end each bin costs as much as
    the smallest of all ``sizes`` that holds its words.
    """

    def rate(at: int, size: int) -> float:
        fill = expected_fill(lengths, at, size)
        return cost(sizes[bisect_left(sizes, fill)], overhead) / fill

    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []  # (words left, bin), sorted
    used: list[int] = []
    for i, n in enumerate(lengths):
        at = bisect_left(room, (-n, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            b, free = len(used), min((s for s in opened if s >= -n), key=lambda s: (rate(i, s), s))
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] -= n
        if free > -n:
            insort(room, (free + n, b))
    return sum(cost(sizes[bisect_left(sizes, u)], overhead) for u in used), bins, offsets, used


def pack_pieces(lengths: Sequence[int], sizes: Sequence[int], overhead: int = OVERHEAD):
    """Bin, offset in it, and capacity for each piece; no piece exceeds the largest size.

    Packs once with all sizes open, and again without the smallest ones, down
    to the largest alone, and takes what costs least in total.
    """
    lengths = np.asarray(lengths, np.int64)
    order = np.argsort(-lengths, kind="stable")
    falling = (-lengths[order]).tolist()
    tries = (place(falling, sizes, sizes[k:], overhead) for k in range(len(sizes)))
    _, own_bins, own_offsets, used = min(tries, key=lambda t: t[0])
    bins, offsets = np.empty_like(own_bins), np.empty_like(own_offsets)
    bins[order], offsets[order] = own_bins, own_offsets
    smallest = np.asarray(sizes, np.int64)[np.searchsorted(sizes, used)]
    return bins, offsets, smallest[bins]


def pack_documents(
    docs: DataFrame, capacities: Sequence[int] = CAPACITIES, overhead: int = OVERHEAD, shard_words: int = 20_000_000, shard_docs: int = 500_000
) -> DataFrame:
    """Where every piece of every document goes.

    Returns (doc_id, piece, first_word, length, shard, bin, offset, capacity):
    words ``first_word`` up to ``first_word + length`` of the document stand
    at ``offset`` in that bin of that shard.  Documents longer than the
    largest capacity are cut into full pieces and a rest.  Null and empty
    texts take no room and give one piece of length 0 without a bin; repeated
    rows are packed each on its own.  Shards are drawn by a hash of the text
    and hold about ``shard_words`` words and ``shard_docs`` documents at most,
    however large the table is, so each task packs a bounded part; a few bins
    per shard stay part empty.  Ties go by hash, then ``doc_id``; an empty
    table gives no rows.
    """
    sizes = sorted(set(capacities))
    most = sizes[-1]
    sized = docs.select("doc_id", word_count(F.col("text")).alias("words"), F.xxhash64("doc_id", "text").alias("draw"))
    total, rows = sized.agg(F.coalesce(F.sum("words"), F.lit(0)), F.count_if(F.col("words") > 0)).first()
    shards = max(1, -(-total // shard_words), -(-rows // shard_docs))
    last = F.greatest(F.lit(0), F.ceil(F.col("words") / most) - 1).cast("int")
    pieces = (
        sized.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("first_word", F.col("piece").cast("long") * most)
        .withColumn("length", F.least(F.lit(most).cast("long"), F.col("words") - F.col("first_word")))
        .withColumn("shard", F.pmod(F.xxhash64("draw", "piece"), F.lit(shards)))
        .drop("words")
    )
    kept = ["doc_id", "piece", "first_word", "length", "shard"]

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "draw", "doc_id", "piece"], ascending=[False, True, True, True])
        bins, offsets, capacity = pack_pieces(frame["length"].to_numpy(), sizes, overhead)
        return frame[kept].assign(bin=bins, offset=offsets, capacity=capacity)

    schema = "doc_id {}, piece int, first_word long, length long, shard long, bin long, offset long, capacity long".format(
        docs.schema["doc_id"].dataType.simpleString()
    )
    packed = pieces.where(F.col("length") > 0).groupBy("shard").applyInPandas(pack, schema)
    nowhere = [F.lit(None).cast("long").alias(c) for c in ("bin", "offset", "capacity")]
    return packed.unionByName(pieces.where(F.col("length") == 0).select(*kept, *nowhere))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048, 4096 or 8192 words."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
