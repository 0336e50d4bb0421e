"""Quality rules from how well public tokenizers fit a text.

A vocabulary that was built on ordinary text spends more tokens per character
on noise, falls back to fragments of characters on broken or foreign script,
and sees few distinct tokens in repetitive text.  Each measure has a
rejection band per language, or per script where the language isn't known or
has few texts.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.text import Words, byte_batches, encode, mix, split_words
from changeline.session import checkpoint_root

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = b"[#*$%&|<>]"[1:-1]
BLOCK = 256  # tokens over which entropy is taken, so that length hardly matters
MEASURES = ("chars_per_token", "fragment_share", "token_entropy")
SCRIPTS = {"latin": r"\p{IsLatin}", "cyrillic": r"\p{IsCyrillic}", "greek": r"\p{IsGreek}", "arabic": r"\p{IsArabic}",
           "hebrew": r"\p{IsHebrew}", "devanagari": r"\p{IsDevanagari}", "han": r"\p{IsHan}",
           "kana": r"[\p{IsHiragana}\p{IsKatakana}]", "hangul": r"\p{IsHangul}"}
FEW_BANDS = 10_000  # up to so many languages and scripts, their bands are sent to every task
LEAST_TEXTS = 20  # different texts that a band of its own takes
_loaded: dict[int, tuple[tiktoken.Encoding, np.ndarray, np.ndarray]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences and ranks of a vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def is_fragment(token: bytes) -> bool:
    """Whether a token's bytes are no whole characters."""
    try:
        token.decode("utf-8")
    except UnicodeDecodeError:
        return True
    return False


def token_measures(ids: np.ndarray, chars: int, fragments: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, share of fragments, and entropy in bits of a
    block's tokens over the most that its length allows."""
    n = len(ids)
    if n == 0:
        return math.nan, math.nan, math.nan
    blocks = np.arange(n) // BLOCK
    lengths = np.bincount(blocks)
    keys, counts = np.unique(blocks * (len(fragments) + 1) + ids, return_counts=True)
    share = counts / lengths[keys // (len(fragments) + 1)]
    bits = -np.bincount(keys // (len(fragments) + 1), share * np.log2(share))
    most = np.log2(np.maximum(lengths, 2))
    return chars / n, float(fragments[ids].mean()), float((bits / most * lengths).sum() / n)


def tokenize_words(words: Words, hashes: np.ndarray, tokenizer: tiktoken.Encoding, lengths: np.ndarray):
    """Token ids of all words in turn, and each text's first token.

    Each word counts with one space before it, so every distinct word of a
    batch is tokenized once.  ``lengths`` has the bytes of each token.
    """
    _, first, back = np.unique(hashes, return_index=True, return_inverse=True)
    own = [words.data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
    joined = b" " + b" ".join(own)
    ids = np.array(tokenizer.encode_ordinary(joined.decode("utf-8", "replace")), np.int64)
    edges = np.concatenate(([0], np.cumsum([len(w) + 1 for w in own])))
    begin = np.searchsorted(np.concatenate(([0], np.cumsum(lengths[ids]))), edges)
    count = np.diff(begin)[back]
    ends = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(ends[-1]) + np.repeat(begin[:-1][back] - ends[:-1], count)
    return ids[at], ends[words.first]


def word_measures(words: Words, hashes: np.ndarray, texts: list[bytes]) -> pd.DataFrame:
    """Words, their characters, symbols, repeated lines and repeated words."""
    n = len(texts)
    data = np.frombuffer(words.data, np.uint8)
    inner = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = np.bincount(words.text, inner[words.end] - inner[words.start], n)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    symbols = np.diff(np.concatenate(([0], np.cumsum(symbol[data])))[offsets])
    same_text = words.text[:-2] == words.text[2:]
    at = np.flatnonzero(same_text)
    window = mix(mix(mix(hashes[at]) + hashes[at + 1]) + hashes[at + 2]) + mix(words.text[at].astype(np.uint64))
    _, back, times = np.unique(window, return_inverse=True, return_counts=True)
    hit = at[times[back] > 1]
    covered = np.zeros(len(hashes), bool)
    for step in range(3):
        covered[hit + step] = True
    lines = []
    for text in texts:
        full = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
        lines.append(len(full) - len(set(full)))
    return pd.DataFrame({
        "n_words": np.diff(words.first), "word_chars": chars.astype(np.int64), "n_symbols": symbols.astype(np.int64),
        "n_dup_lines": lines, "n_repeat_words": np.bincount(words.text[covered], minlength=n),
    })


def measure(docs: DataFrame, vocabulary: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Word counts and tokenizer measures of every whole text.

    ``vocabulary`` is the path of a byte-level rank file that the driver
    reads; it holds some 50,000 entries and is sent to the executors once.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))

    def encoding() -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
        if id(ranks) not in _loaded:
            fragments, lengths = (np.zeros(max(ranks.value.values()) + 1, kind) for kind in (bool, np.int64))
            for token, i in ranks.value.items():
                fragments[i], lengths[i] = is_fragment(token), len(token)
            own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
            _loaded[id(ranks)] = (own, fragments, lengths)
        return _loaded[id(ranks)]

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, fragments, lengths = encoding()
        for frame in frames:
            raw = [encode(t) for t in frame["text"]]
            for begin, end in byte_batches(raw):
                words = split_words(raw[begin:end])
                hashes = words.hashes()
                counts = word_measures(words, hashes, raw[begin:end])
                ids, first = tokenize_words(words, hashes, tokenizer, lengths)
                chars = (counts["word_chars"] + counts["n_words"]).tolist()
                rows = [token_measures(ids[a:b], c, fragments) for a, b, c in zip(first, first[1:], chars, strict=False)]
                kept = frame[list(keep)].iloc[begin:end].reset_index(drop=True)
                yield pd.concat([kept, counts, pd.DataFrame(rows, columns=list(MEASURES))], axis=1)

    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    return docs.select(*keep, "text").mapInPandas(scan, kept + counts + ", ".join(f"{m} double" for m in MEASURES))


def script_of(text: Column) -> Column:
    """The first of the known scripts that has a letter in the text."""
    return F.coalesce(*[F.when(F.regexp_like(text, F.lit(p)), F.lit(name)) for name, p in SCRIPTS.items()], F.lit("other"))


def rejection_bands(measured: DataFrame, width: float = 3.0) -> DataFrame:
    """Lowest and highest accepted value of each measure for every ``band`` and ``script``.

    A band reaches ``width`` interquartile ranges beyond the quartiles of the
    different texts of that language that pass the basic rules; copies count
    once.  With under LEAST_TEXTS of them, those of the script count instead,
    or else all.
    """
    groups = F.array(*[F.struct(F.lit(i).alias("level"), of.alias("of")) for i, of in enumerate((F.col("band"), F.col("script"), F.lit("")))])
    texts = measured.where(~F.col("base_failed")).dropDuplicates(["band", "script", "same"])
    texts = texts.select(F.explode(groups).alias("group"), "same", *MEASURES).dropDuplicates(["group", "same"])
    sound = texts.groupBy("group").agg(F.count("*").alias("texts"), *[F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in MEASURES])
    edges = []
    for m in MEASURES:
        low, high = F.col(m)[0], F.col(m)[1]
        reach = F.greatest((high - low) * width, F.lit(0.01))
        edges += [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high")]
    edges = sound.where((F.col("texts") >= LEAST_TEXTS) | (F.col("group.level") == 2)).select("group", F.struct(*edges).alias("edges")).checkpoint()
    found = measured.select("band", "script").distinct()
    for level, of in enumerate(("band", "script", None)):
        own = edges.where(F.col("group.level") == level).select(F.col("group.of").alias("of"), F.col("edges").alias(f"edges{level}"))
        found = found.join(own, F.col("of") == (F.col(of) if of else F.lit("")), "left").drop("of")
    return found.select(F.col("band").alias("of"), F.col("script").alias("in"), F.coalesce("edges0", "edges1", "edges2").alias("edges")).select("of", "in", "edges.*")


def judge(docs: DataFrame, vocabulary: str, width: float = 3.0, limits: Mapping[str, int] | None = None) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    A text fails the basic rules with under 50 words or with more than half
    of its words in repeated three-word windows; ``kept`` also needs every
    tokenizer measure within its language's band.  Null and empty texts have
    no words and fail; equal rows get equal verdicts.
    """
    limits = {"least_words": 50, "most_repeated": 50} | dict(limits or {})
    checkpoint_root(docs.sparkSession)
    scripts = docs.select("doc_id", "text", "lang", script_of(F.col("text")).alias("script"), F.xxhash64("text").alias("same"))
    banded = scripts.withColumn("band", F.coalesce(F.nullif(F.trim("lang"), F.lit("")), "script"))
    failed = (F.col("n_words") < limits["least_words"]) | (100 * F.col("n_repeat_words") > limits["most_repeated"] * F.col("n_words"))
    measured = measure(banded, vocabulary, ("doc_id", "band", "script", "same")).withColumn("base_failed", failed).checkpoint()
    bands = rejection_bands(measured, width).checkpoint()
    if bands.count() <= FEW_BANDS:
        bands = F.broadcast(bands)
    within = F.lit(True)
    for m in MEASURES:
        within &= F.coalesce(F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(False))
    return measured.join(bands, (F.col("band") == F.col("of")) & (F.col("script") == F.col("in")), "left").withColumn("kept", ~F.col("base_failed") & within)


def token_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents with the multilingual vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "band", *MEASURES
    )
