"""Find secrets by patterns and a linear-chain conditional random field.

Three patterns find assignments, access keys and hexadecimal strings.  The
random field tags every token of a line as begin, inside or outside of a
secret, from its shape, the words around it and the document it stands in, and
adds what the patterns miss.  It learns from the patterns' own finds.  So that
it also knows secrets of other shapes and in other places, most of them are
exchanged for random ones while fitting, random ones are put into ordinary
lines, and the words around a token, or the document's features, are hidden
half of the time.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.passages import saved
from changeline.llm.text import byte_batches
from changeline.session import configure

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"([\w+/-]+(?:=+(?!\w))?)")
EDGE = re.compile(r"^[^\w+/-]+|[^\w+/=-]+$")
CONSONANTS, HEX_DIGITS = frozenset("bcdfghjklmnpqrstvwxz"), frozenset("0123456789abcdef")
LAST = "\n-"  # ends every text, so that each of its tokens has one after it
EXCERPT = 32  # tokens of a line that are learned from together
EXCERPT_BYTES = 250_000  # of text whose excerpts are held at once: as lists of tokens they take some 20 times as much
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = (LOWER + UPPER + DIGITS, LOWER + UPPER + DIGITS + "+/", LOWER + DIGITS, UPPER + DIGITS, LOWER + UPPER, LOWER, DIGITS + "abcdef", DIGITS + "ABCDEF")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the three patterns find, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


@lru_cache(10_000)
def traits(c: str) -> tuple[bool, ...]:
    """Of a character: digit, capital, has a capital, has a small form, joins parts, consonant, hexadecimal."""
    low = c.lower()
    return c.isdigit(), c.isupper(), c != c.upper(), c != low, c in "/_-=+", low in CONSONANTS, c in HEX_DIGITS


def shapes(words: list[str]) -> np.ndarray:
    """What the characters of each word look like: a row of small numbers, named in SHAPE.

    The characters of all words stand in one array, each word with a line end after it.
    """
    codes = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    met = np.flatnonzero(np.bincount(codes))
    table = np.zeros((7, int(met[-1]) + 1), bool)
    table[:, met] = np.array([traits(chr(c)) for c in met.tolist()]).T
    digit, capital, lower, upper, joins, consonant, plain = table[:, codes]
    stops = np.flatnonzero(codes == ord("\n"))
    starts = np.concatenate(([0], stops[:-1] + 1))
    sizes = stops - starts
    some = np.maximum(sizes, 1)

    def total(hits: np.ndarray) -> np.ndarray:
        return np.add.reduceat(hits, starts, dtype=np.int64)

    digits = total(digit)
    turn = np.zeros(len(codes), bool)  # the character is of another kind than the one before; the first of a word doesn't count
    turn[1:] = (digit[1:] != digit[:-1]) | (capital[1:] != capital[:-1])
    turn[starts] = turn[stops] = False
    turn[np.minimum(starts + 1, stops)] = False
    place = np.arange(len(codes))
    run = place - np.maximum.accumulate(np.where(consonant, 0, place + 1)) + 1  # line ends part the words
    word = np.repeat(np.arange(len(words)), sizes + 1)
    pairs = np.sort(word << 21 | codes)
    new = np.concatenate(([True], pairs[1:] != pairs[:-1]))
    distinct = np.bincount(pairs[new] >> 21, minlength=len(words)) - 1
    return np.stack([
        np.minimum(sizes // 4, 12), 10 * digits // some, np.minimum(8, 20 * total(turn) // some),
        (total(lower) > 0) + 2 * (total(upper) > 0), np.minimum(12, distinct // 2), total(plain) == sizes,
        np.minimum(3, total(joins)), np.minimum(8, np.maximum.reduceat(run, starts)),
    ], axis=1)


SHAPE = ("length", "digits", "turns", "case", "distinct", "hex", "joined", "consonants")


def page_features(text: str) -> list[str]:
    """Features of the document that a token stands in."""
    return [f"text length {min(6, len(text).bit_length() // 3)}", f"settings {min(3, text.count(' = '))}"]


@dataclass
class Column:
    """One kind of features: those of each distinct value, and each token's value."""

    features: list[list[str]]
    of: np.ndarray
    hidden: int = 0  # what is hidden at once while fitting: 0 nothing, 1 the words around, 2 the document

    def rows(self, names: dict[str, int]) -> np.ndarray:
        """Numbers of each value's features; unknown ones share the last number."""
        return np.array([[names.get(f, len(names)) for f in row] for row in self.features])


def split_tokens(text: str) -> list[str]:
    """What stands before each token, and the token, in turn."""
    return TOKEN.split(text + LAST)[:-1]


def numbered(values: list[str]) -> tuple[list[str], np.ndarray]:
    """The distinct values, "" first, and the number of each value."""
    own = defaultdict(count(1).__next__, {"": 0})
    of = np.fromiter(map(own.__getitem__, values), np.int64, len(values))
    return list(own), of


def columns(texts: list[list[str]], pages: list[list[str]], known: set[str] | None = None) -> tuple[list[Column], np.ndarray, np.ndarray]:
    """Features of all tokens, which of them start a line, and where each ends.

    A text is split as by ``split_tokens``; its last token isn't part of it
    and makes a line of its own.  With ``known``, other neighbouring words
    count as one, which no feature names.
    """
    counts = np.array([len(t) // 2 for t in texts])
    stops = np.cumsum(counts)
    flat = list(chain.from_iterable(texts))
    (words, word), (marks, mark) = numbered(flat[1::2]), numbered(flat[::2])
    new = np.array(["\n" in m for m in marks])[mark]
    new[stops - 1] = new[stops - counts] = True
    sizes = np.fromiter(map(len, words), np.int64, len(words))[word] + np.array([len(m) for m in marks])[mark]
    ends = np.cumsum(sizes)
    ends -= np.repeat(ends[stops - counts] - sizes[stops - counts], counts)
    near, place = numbered([w if known is None or w in known else "?" for w in map(str.lower, words)])
    place = place[word]
    before, after = np.where(new, 0, np.roll(place, 1)), np.where(np.roll(new, -1), 0, np.roll(place, -1))
    looks, own = np.unique(shapes(words) @ 16 ** np.arange(len(SHAPE)), return_inverse=True)
    looks = looks[:, None] >> 4 * np.arange(len(SHAPE)) & 15
    return [
        Column([["bias", *(f"{name} {x:d}" for name, x in zip(SHAPE, row, strict=True))] for row in looks.tolist()], own[word]),
        Column(pages, np.repeat(np.arange(len(texts)), counts), 2),
        Column([[f"left {w}"] for w in near], before, 1),
        Column([[f"left mark {m.strip()[-1:]}", f"apart {m != ''.join(m.split())}"] for m in marks], mark),
        Column([[f"right {w}"] for w in near], after, 1),
        Column([[f"right mark {m[:1]}"] for m in marks], np.roll(mark, -1), 1),
    ], new, ends


def best_tags(here: np.ndarray, new: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best tags of all lines by Viterbi; ``new`` marks the first token of each.

    All lines make one sequence in which a first token doesn't depend on the
    one before.  The sequence is cut into blocks that are taken side by side:
    once from each tag that can stand before a block, and again from the
    right one.
    """
    n = len(here)
    size = int(np.sqrt(n)) + 1
    blocks = -(-n // size)
    here = np.concatenate((here, np.zeros((blocks * size - n, 3)))).reshape(blocks, size, 3).transpose(1, 2, 0).copy()
    first = np.concatenate((new, np.ones(blocks * size - n, bool))).reshape(blocks, size).T
    fresh = np.tile([0.0, 0.0, -np.inf], (3, 1))[:, :, None]
    through = np.tile(np.where(np.eye(3, dtype=bool), 0.0, -np.inf)[:, :, None], blocks)
    for i in range(size):
        through = (through[:, :, None] + np.where(first[i], fresh, steps[:, :, None])).max(axis=1) + here[i]
    score = np.zeros((3, blocks))
    for k in range(1, blocks):
        score[:, k] = (score[:, k - 1, None] + through[:, :, k - 1]).max(axis=0)
    back = np.empty((size, 3, blocks), np.int8)
    start = np.tile(np.arange(3)[:, None], blocks)  # the tag before the block that each tag's best way comes from
    for i in range(size):
        reach = score[:, None] + np.where(first[i], fresh, steps[:, :, None])
        back[i] = reach.argmax(axis=0)
        score = reach.max(axis=0) + here[i]
        start = np.take_along_axis(start, back[i].astype(int), axis=0)
    tag = np.empty(blocks, int)
    tag[-1] = score[:, -1].argmax()
    for k in range(blocks - 1, 0, -1):
        tag[k - 1] = start[tag[k], k]
    tags = np.empty((blocks, size), np.int8)
    for i in range(size - 1, -1, -1):
        tags[:, i] = tag
        tag = back[i, tag, np.arange(blocks)]
    return tags.reshape(-1)[:n]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit(parts: list[Column], new: np.ndarray, tags: np.ndarray, turns: int = 80, rate: float = 0.2, decay: float = 1e-2):
    """Maximise the lines' conditional likelihood by adaptive gradient steps."""
    seen = Counter()
    for part in parts:
        for row, times in zip(part.features, np.bincount(part.of, minlength=len(part.features)).tolist(), strict=True):
            seen.update(dict.fromkeys(row, times))
    names = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= 3))}
    tables = [part.rows(names) for part in parts]
    w, past = np.zeros((len(names) + 1, 3)), np.full((len(names) + 1, 3), 1e-6)  # the last row stays 0
    steps, steps_past = np.zeros((3, 3)), np.full((3, 3), 1e-6)
    never = np.zeros((3, 3))
    never[OUTSIDE, INSIDE] = -1e9
    begins = np.flatnonzero(new)
    lengths = np.diff(begins, append=len(new))
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    live = [begins[: np.searchsorted(-lengths, -t)] + t for t in range(int(lengths.max(initial=0)))]
    line = np.cumsum(new) - 1
    true = np.eye(3)[tags]
    inner = np.flatnonzero(~new)
    rng = np.random.default_rng(3)
    for turn in range(turns):
        shown = (rng.random((3, line[-1] + 1)) < [[1.0], [0.5], [0.5]])[:, line, None].astype(float)
        here = sum(w[t].sum(axis=1)[p.of] * shown[p.hidden] for p, t in zip(parts, tables, strict=True))
        way = steps + never
        ahead, behind = here.copy(), np.zeros_like(here)
        ahead[begins, INSIDE] = -1e9
        for at in live[1:]:
            ahead[at] += log_sum(ahead[at - 1][:, :, None] + way, 1)
        for at in reversed(live[1:]):
            behind[at - 1] = log_sum(way + (here[at] + behind[at])[:, None], 2)
        both = ahead + behind
        total = log_sum(both, 1)
        gap = true - np.exp(both - total[:, None])
        slope = -decay * w
        for part, table in zip(parts, tables, strict=True):
            own = gap * shown[part.hidden]
            for k in range(3):
                value = np.bincount(part.of, own[:, k], len(table))
                slope[:, k] += np.bincount(table.ravel(), np.repeat(value, table.shape[1]), len(w))
        slope[-1] = 0
        past = 0.9 * past + 0.1 * slope**2
        w += rate * (1 - turn / turns) * slope / np.sqrt(past)
        pairs = np.exp(ahead[inner - 1][:, :, None] + way + (here[inner] + behind[inner])[:, None] - total[inner][:, None, None])
        slope = true[inner - 1].T @ true[inner] - pairs.sum(axis=0)
        steps_past = 0.9 * steps_past + 0.1 * slope**2
        steps += rate * (1 - turn / turns) * slope / np.sqrt(steps_past)
    never[OUTSIDE, INSIDE] = -np.inf
    return names, w, steps + never


def excerpts(text: str) -> Iterator[tuple[list[str], list[int]]]:
    """Stretches of a text's lines with their tags by the patterns' finds.

    Of an assignment only the value is a secret.  No find is cut in two.
    """
    spans = sorted([(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
                   + [(a, b) for a, kind, b in pattern_spans(text) if kind])
    tokens, tags, at, k, last = [], [], 0, 0, None
    parts = split_tokens(text)
    for before, token in zip(parts[::2], parts[1::2], strict=True):
        start, end = at + len(before), at + len(before) + len(token)
        while k < len(spans) and spans[k][1] <= start:
            k += 1
        of = k if k < len(spans) and spans[k][0] < end else None
        inside = of is not None and tokens and (of == last or spans[of][0] < at)
        if tokens and ("\n" in before or len(tags) >= EXCERPT and not inside):
            yield [*tokens, before, "-"], [*tags, OUTSIDE]
            tokens, tags, inside = [], [], False
        tokens += before, token
        tags.append(OUTSIDE if of is None else INSIDE if inside else BEGIN)
        at, last = end, of


def excerpt_frames(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The excerpts of all texts, those of a few texts at a time."""
    for frame in frames:
        texts = frame["text"].tolist()
        for begin, end in byte_batches(texts, EXCERPT_BYTES):
            out = [(tokens, tags, page_features(text), any(tags)) for text in texts[begin:end] for tokens, tags in excerpts(text)]
            yield pd.DataFrame(out, columns=["tokens", "tags", "page", "secret"])


def random_secret(rng: np.random.Generator) -> str:
    """Random characters of one alphabet, whole, in groups, or after a short prefix."""
    letters = ALPHABETS[rng.integers(len(ALPHABETS))]
    own = "".join(letters[i] for i in rng.integers(len(letters), size=int(rng.integers(10, 65))))
    form = rng.integers(6)
    if form == 0:
        size = int(rng.integers(4, 13))
        return "-_"[rng.integers(2)].join(own[i : i + size] for i in range(0, len(own), size))
    return f"{own[:3].lower()}_{own[3:]}" if form == 1 else f"{own}.{own[::-1]}" if form == 2 else own


def varied(tokens: list[str], tags: list[int], rng: np.random.Generator) -> tuple[list[str], list[int]]:
    """An excerpt with random secrets in place of three in four of its own.

    Of the excerpts without a secret, a third get one in place of a token.
    One ordinary word in ten is set in capitals or joined to the one before,
    as in names of products, so that capitals alone don't make a secret.
    """
    place = int(rng.integers(3 * len(tags))) if not any(tags) else -1
    out, own, fresh = [], [], False
    for i, (before, token, tag) in enumerate(zip(tokens[::2], tokens[1::2], tags, strict=True)):
        if tag != INSIDE:
            fresh = i == place and i < len(tags) - 1 or tag == BEGIN and rng.random() < 0.75
            if fresh:
                parts = TOKEN.split(random_secret(rng))[:-1]
                out += [before, *parts[1:]]
                own += [BEGIN, *[INSIDE] * (len(parts) // 2 - 1)]
        if not fresh:
            if tag == OUTSIDE and token.isalpha() and rng.random() < 0.1:
                left = tokens[2 * i - 1] if i and not tags[i - 1] else ""
                token = (token.upper(), token.title(), left.title() + token.title())[rng.integers(3)]
            out += before, token
            own.append(tag)
    return out, own


def fit_secret_tagger(docs: DataFrame, fit_docs: int = 20_000, fit_excerpts: int = 6_000):
    """Train the random field on about ``fit_docs`` documents.

    They are picked by a hash of their text; of their different excerpts at most
    ``fit_excerpts`` are used, half of them with secrets if there are so many.
    Both bounds hold for a corpus of any size.
    """
    configure(docs.sparkSession)
    total = max(1, docs.count())
    pick = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, fit_docs / total))

    found = docs.where(F.col("text").isNotNull() & pick).select("text").mapInPandas(
        excerpt_frames, "tokens array<string>, tags array<int>, page array<string>, secret boolean"
    )
    different = found.groupBy(F.xxhash64("tokens").alias("turn")).agg(F.min(F.struct("tokens", "tags", "page", "secret")).alias("one"))
    by_hash = saved(different.select("turn", "one.*"), "excerpts")
    some = [row for secret in (True, False) for row in by_hash.where(F.col("secret") == secret).orderBy("turn").limit(fit_excerpts // 2).collect()]
    if not some:
        return {}, np.zeros((1, 3)), np.zeros((3, 3))
    rng = np.random.default_rng(5)
    tokens, tags = zip(*(varied(row.tokens, row.tags, rng) for row in some), strict=True)
    parts, new, _ = columns(tokens, [row.page for row in some])
    return fit(parts, new, np.concatenate(tags))


def without(span: tuple[int, int], known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of ``span`` that none of the ``known`` ones covers."""
    at, stop = span
    for start, _, end in known:
        if end > at and start < stop:
            if start > at:
                yield at, start
            at = max(at, end)
    if at < stop:
        yield at, stop


def tagged_spans(texts: list[str], known: list[list[tuple[int, int, int]]], model) -> list[list[tuple[int, int, int]]]:
    """Spans that the random field adds to the ``known`` ones of each text."""
    names, weights, steps = model
    split = [split_tokens(text) for text in texts]
    parts, new, ends = columns(split, [page_features(text) for text in texts], {f.partition(" ")[2] for f in names})
    tags = best_tags(sum(weights[part.rows(names)].sum(axis=1)[part.of] for part in parts), new, steps)
    first = np.cumsum([0, *(len(t) // 2 for t in split)])
    tags[first[1:] - 1] = OUTSIDE
    out = [[] for _ in texts]
    at = np.flatnonzero(tags)
    whole = []
    for i, text in zip(at.tolist(), (np.searchsorted(first, at, "right") - 1).tolist(), strict=True):
        end = int(ends[i])
        if tags[i] == BEGIN:
            whole.append([text, end - len(split[text][2 * (i - first[text]) + 1]), end])
        else:
            whole[-1][2] = end
    for text, start, stop in whole:
        for a, b in without((start, stop), known[text]):
            own = texts[text][a:b]
            left = EDGE.sub("", own)
            if left:
                a += own.index(left)
                out[text].append((a, 3, a + len(left)))
    return out


SPANS = "array<struct<start:int,kind:int,end:int>>"


def find_secrets(docs: DataFrame, model) -> DataFrame:
    """``docs`` with a column ``secrets``: (start, kind, end) by start and kind.

    Offsets count code points and ``end`` is exclusive; ``kind`` is an index
    into KINDS.  Null and empty texts have no secrets, every row stays, and
    an existing column ``secrets`` is replaced.
    """

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        own, out = [text or "" for text in texts], []
        for begin, end in byte_batches(own):
            known = [pattern_spans(text) for text in own[begin:end]]
            for one, more in zip(known, tagged_spans(own[begin:end], known, model), strict=True):
                out.append([{"start": a, "kind": k, "end": b} for a, k, b in sorted(one + more)])
        return pd.Series(out)

    return docs.withColumn("secrets", scan("text"))


def redact_secrets(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark`` and drop the spans.

    Overlapping secrets get one mark.  This is done by Spark itself: a second
    Python step would need a second worker for every task that finds secrets.
    """

    def cover(held: Column, span: Column) -> Column:
        gap = span["start"] - held["at"]
        kept = F.concat(held["done"], F.substring(held["rest"], F.lit(1), gap), F.lit(mark))
        at = F.greatest(held["at"], span["end"])
        return F.struct(
            F.when(gap >= 0, kept).otherwise(held["done"]).alias("done"),
            F.substr(held["rest"], at - held["at"] + 1).alias("rest"),
            at.alias("at"),
        )

    whole = F.struct(F.lit("").alias("done"), F.col("text").alias("rest"), F.lit(0).alias("at"))
    clean = F.aggregate("secrets", whole, cover, lambda held: F.concat(held["done"], held["rest"]))
    return found.withColumn("text", clean).drop("secrets")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans and a digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fit_secret_tagger(docs)).select("doc_id", "secrets")
    name = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["start"], s["end"])), ",")

    def counted(kind):
        # A second parameter of the inner function would be the span's place in the list.
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind))

    return found.select(
        "doc_id",
        *[counted(k).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
