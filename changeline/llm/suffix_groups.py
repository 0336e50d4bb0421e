"""Remove repeated byte strings with suffix arrays built by linear grouping.

Pieces of text that may repeat are dealt to shards by their seed, and all
pieces of one seed make one string.  Its suffixes are sorted in two phases.
First they are grouped by their Lyndon prefix: groups are taken in descending
order, and each one splits off the suffixes that its previous-smaller pointers
lead to.  Then the order within all groups follows from the suffixes that are
already placed, with no renaming and no recursion.  Repeats are neighbours in
the suffix array.  Strings don't depend on each other, so a shard takes its
strings through the phases side by side, one group of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.fm_passages import runs
from changeline.llm.passages import Unit, by_shard, covered, piece_texts, saved, shared_pieces, spans_by_document
from changeline.llm.text import encode, span_hashes

SHARD_WINDOWS = 2_000_000
MANY = 12  # pieces in one string; larger groups are split
ONE = np.ones(1, bool)
SPAN = 1 << 31
TOGETHER = 1_000_000  # symbols of strings that are sorted side by side


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers start, start + 1, ... of ``counts`` each."""
    ends = np.cumsum(counts, dtype=np.int32)
    return np.arange(ends[-1] if len(ends) else 0, dtype=np.int32) + np.repeat(starts - ends + counts, counts)


def lyndon_groups(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of each suffix by its Lyndon prefix, and its previous-smaller pointer.

    A group is named by its first place in the suffix array.  ``begins`` and
    ``ends`` bound the strings in ``codes``.
    """
    string = np.repeat(np.arange(len(begins)), ends - begins)
    order = np.lexsort((codes, string)).astype(np.int32)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    new = np.concatenate(([True], (codes[order][1:] != codes[order][:-1]) | (string[1:] != string[:-1])))
    firsts = np.flatnonzero(new).astype(np.int32)
    last = np.zeros(len(order), np.int32)
    last[firsts] = np.append(firsts[1:], len(order)) - 1
    group = np.empty(len(order), np.int32)
    group[order] = np.repeat(firsts, last[firsts] - firsts + 1)
    before = np.arange(-1, len(order) - 1, dtype=np.int32)
    chosen, filled = np.zeros(len(order), bool), np.zeros(len(order), bool)
    live, cursor = np.arange(len(begins)), ends - np.int32(1)
    while len(live):
        # The highest group of each string that hasn't been taken.
        first = group[order[cursor]]
        size = cursor - first + 1
        members = order[spread(first, size)]
        own, floor = np.repeat(first, size), np.repeat(begins[live], size)
        pointer = before[members]
        behind = np.flatnonzero(pointer >= floor)
        behind = behind[group[pointer[behind]] >= own[behind]]
        while len(behind):
            pointer[behind] = before[pointer[behind]]
            behind = behind[pointer[behind] >= floor[behind]]
            behind = behind[group[pointer[behind]] >= own[behind]]
        before[members] = pointer
        # Those pointed at move behind the rest of their group, the most pointed at last.
        moved = np.sort(pointer[pointer >= floor])
        if len(moved):
            heads = np.flatnonzero(np.concatenate((ONE, moved[1:] != moved[:-1])))
            moved, times = moved[heads], np.diff(heads, append=len(moved))
            old = group[moved]
            rank = np.argsort(old.astype(np.int64) * SPAN + times, kind="stable")
            moved, times, old = moved[rank], times[rank], old[rank]
            heads = np.flatnonzero(np.concatenate((ONE, old[1:] != old[:-1])))
            counts = np.diff(heads, append=len(old)).astype(np.int32)
            rest = last[old[heads]] - counts  # last place that the old groups keep
            target = spread(rest + 1, counts)
            now = place[moved]
            chosen[moved], filled[target] = True, True
            displaced = order[target]
            displaced = displaced[~chosen[displaced]]
            vacant = now[~filled[now]]
            chosen[moved], filled[target] = False, False
            order[vacant], place[displaced] = displaced, vacant
            order[target], place[moved] = moved, target
            splits = np.flatnonzero(np.concatenate((ONE, (old[1:] != old[:-1]) | (times[1:] != times[:-1]))))
            sizes = np.diff(splits, append=len(old)).astype(np.int32)
            last[old[heads]] = rest
            last[target[splits]] = target[splits] + sizes - 1
            group[moved] = np.repeat(target[splits], sizes)
        cursor = first - 1
        more = cursor >= begins[live]
        live, cursor = live[more], cursor[more]
    return group, before


def suffix_arrays(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffix arrays of all strings, one after the other.

    Each string has to end in its smallest code, 0.
    """
    begins, ends = begins.astype(np.int32), ends.astype(np.int32)
    group, before = lyndon_groups(codes, begins, ends)
    order, free = np.full(len(codes), -1, np.int32), np.arange(len(codes), dtype=np.int32)
    placed = np.zeros(len(codes), bool)
    order[begins], placed[ends - 1] = ends - 1, True
    free[group[ends - 1]] += 1
    live, at = np.arange(len(begins)), begins.copy()
    while len(live):
        floor = begins[live]
        suffix = order[at] - 1
        while len(suffix):
            go = np.flatnonzero((suffix >= floor) & ~placed[suffix])
            suffix, floor = suffix[go], floor[go]
            own = group[suffix]
            order[free[own]] = suffix
            free[own] += 1
            placed[suffix] = True
            suffix = before[suffix]
        at += 1
        more = at < ends[live]
        live, at = live[more], at[more]
    return order


def repeated_windows(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray, room: np.ndarray, window: int) -> np.ndarray:
    """Which symbols start a window that starts elsewhere in the same string.

    ``room`` has the symbols left from each one to the end of its piece.
    """
    order = suffix_arrays(codes, begins, ends)
    whole = np.flatnonzero(room >= window)
    value = np.zeros(len(codes), np.uint64)
    value[whole] = span_hashes(codes.astype(np.uint64), whole, whole + window)
    one, two = order[:-1], order[1:]
    string = np.repeat(np.arange(len(begins)), ends - begins)
    same = (string[1:] == string[:-1]) & (room[one] >= window) & (room[two] >= window) & (value[one] == value[two])
    found = np.zeros(len(codes), bool)
    found[one[same]] = found[two[same]] = True
    return found


def split_groups(codes: np.ndarray, group: np.ndarray, begin: np.ndarray, n: np.ndarray, anchor: np.ndarray, window: int):
    """Split groups of many pieces by what their windows have in common.

    Within a group, equal windows start at the same distance before their
    anchor.  So a piece can be cut where that distance passes a multiple of a
    step, and the parts regrouped by the symbols that all windows of such a
    cell share.  Parts that are alone are dropped, and groups of equal parts
    are settled.  Returns the groups that are left, as (source, group, begin,
    n), and the settled parts, as (source, begin, n).
    """
    source, left, settled = np.arange(len(begin)), [], []
    for bits in (6, 5, 4, 3, 2, 1, 0):
        _, of, size = np.unique(group, return_inverse=True, return_counts=True)
        large = size[of] > MANY
        left.append([x[~large] for x in (source, group, begin, n)])
        source, begin, n, anchor = (x[large] for x in (source, begin, n, anchor))
        if not len(source):
            break
        far, near = anchor - begin, anchor - begin - n + 1
        cells = (far >> bits) - (near >> bits) + 1
        pick = np.repeat(np.arange(len(source)), cells)
        low = spread(near >> bits, cells).astype(np.int64) << bits
        high = low + (1 << bits) - 1
        source, anchor, far, near = source[pick], anchor[pick], far[pick], near[pick]
        begin = anchor - np.minimum(far, high)
        n = anchor - np.maximum(near, low) - begin + 1
        group = span_hashes(codes, anchor - low, anchor - high + window)
        body = span_hashes(codes, begin, begin + n + window - 1)
        _, of, size = np.unique(group, return_inverse=True, return_counts=True)
        least, most = np.full(len(size), np.iinfo(np.uint64).max), np.zeros(len(size), np.uint64)
        np.minimum.at(least, of, body)
        np.maximum.at(most, of, body)
        equal, several = (least == most)[of], size[of] > 1
        settled.append([x[equal & several] for x in (source, begin, n)])
        source, group, begin, n, anchor = (x[~equal] for x in (source, group, begin, n, anchor))
    join = lambda parts, k: [np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in range(k)]
    return join(left, 4), join(settled, 3)


def repeats_of_shard(frame: pd.DataFrame, window: int) -> pd.DataFrame:
    """(seed, piece, offset, count) of all repeated windows between the parts of each group."""
    lengths = frame["body"].str.len().to_numpy(np.int64) + 1
    first = np.cumsum(lengths) - lengths
    codes = np.frombuffer(b"\0".join([*frame["body"], b""]), np.uint8).astype(np.int64) + 1
    hashed = codes.astype(np.uint64)
    (source, group, begin, n), settled = split_groups(
        hashed, frame["group"].to_numpy().view(np.uint64), first, frame["n"].to_numpy(np.int64), first + frame["anchor"].to_numpy(np.int64), window
    )
    _, of = np.unique(group, return_inverse=True)
    size = n + window  # with the 0 that ends each part
    total = np.bincount(of, size).astype(np.int64)
    order = np.lexsort((of, total[of]))  # strings of similar length go together
    source, of, begin, n, size = (x[order] for x in (source, of, begin, n, size))
    new = np.concatenate((ONE, of[1:] != of[:-1]))[: len(of)]
    batch = (np.cumsum(size) // TOGETHER)[np.maximum.accumulate(np.where(new, np.arange(len(of)), 0))]
    found = [settled]
    for k in np.unique(batch):
        part = np.flatnonzero(batch == k)
        stops = np.cumsum(size[part])
        own = codes[spread(begin[part], size[part])]
        own[stops - 1] = 0
        begins = (stops - size[part])[new[part]]
        room = np.repeat(stops - 1, size[part]) - np.arange(len(own))
        at, count = runs(repeated_windows(own, begins, np.append(begins[1:], len(own)), room, window))
        piece = np.searchsorted(stops, at, "right")
        found.append([source[part][piece], begin[part][piece] + at - (stops - size[part])[piece], count])
    source, begin, count = (np.concatenate([f[i] for f in found]) for i in range(3))
    return pd.DataFrame({
        "seed": frame["seed"].to_numpy()[source], "piece": frame["piece"].to_numpy()[source],
        "offset": begin - first[source] + frame["skip"].to_numpy()[source], "count": count,
    })


def repeated_strings(docs: DataFrame, window: int = 200, gram: int = 72) -> DataFrame:
    """(doc, mark, at, n): the strings of ``window`` bytes that start at the n
    bytes from ``at`` on in that document also start elsewhere.

    Pieces that occur twice as a whole repeat in whole; all others are
    compared with the different pieces of their seed.
    """
    unit = Unit(window, gram, False)
    pieces = shared_pieces(docs, unit)
    same = saved(pieces.groupBy("seed", "piece").agg(
        F.min(F.struct("doc", "mark", "at", "n", "anchor")).alias("lead"), F.count("*").alias("times"), F.first("varied").alias("varied")
    ), "different-pieces")
    wanted = same.where("varied").select("lead.doc", "lead.mark", "seed", "piece", "lead.at", "lead.n", "lead.anchor")
    bodies = saved(piece_texts(docs, wanted, unit), "piece-texts")
    found = by_shard(bodies, unit, SHARD_WINDOWS, lambda frame: repeats_of_shard(frame, window), "seed long, piece long, offset int, count int")
    times = pieces.join(same.select("seed", "piece", "times"), ["seed", "piece"])
    whole = times.where("times > 1").select("doc", "mark", "at", "n")
    part = times.where("times = 1").join(found, ["seed", "piece"]).select(
        "doc", "mark", (F.col("at") + F.col("offset")).alias("at"), F.col("count").alias("n")
    )
    return whole.unionByName(part)


def drop_repeated_strings(docs: DataFrame, window: int = 200, gram: int = 72) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of ``docs``.

    ``kept`` has the UTF-8 bytes that are left, joined; a cut can fall within
    a character.  A byte goes if it is covered by ``window`` bytes that also
    start anywhere else, in the same document or in a repeated row.  Null
    counts as empty, and short texts lose nothing.
    """

    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, spans in zip(frame["text"], frame["spans"], strict=True):
                own = encode(text)
                if spans is None or not len(spans):
                    rows.append((own, len(own), 0, 0))
                    continue
                out = covered(len(own), spans, window)
                rows.append((np.frombuffer(own, np.uint8)[~out].tobytes(), len(own), int(out.sum()), len(runs(out)[0])))
            yield pd.concat([frame[["doc_id"]], pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return spans_by_document(docs, repeated_strings(docs, window, gram)).mapInPandas(
        clean, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    cleaned = drop_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
