"""Score toxicity with a weighted lexicon.

Texts are folded first: look-alike letters of other scripts and digits or
signs used as letters become the letters they stand for.  An Aho-Corasick
automaton then finds the lexicon's words, word beginnings and exception
phrases in one pass; the longest match at each word counts, and exception
phrases count nothing.  The summed weight is normalised by the text's length.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeline.llm.passages import saved
from changeline.session import configure

# Letters of other scripts that look like Latin ones.
LOOKALIKES = str.maketrans({
    "а": "a", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ω": "w",
    "ɑ": "a", "ɡ": "g", "ı": "i",
})
FOREIGN = re.compile(f"[{''.join(map(chr, LOOKALIKES))}]")
# Digits and signs that stand for letters within a word.
DIGITS = str.maketrans("0134578@$!", "oieastbasi")
WORD = re.compile(r"[^\W_]+")
SPOKEN = re.compile(r"[^\W_]*(?:[0134578@$!][^\W_]*)+")
LONGEST_PREFIX = 8


def fold(text: str) -> str:
    """Lower case with look-alikes and letter-like digits replaced, as words
    between single spaces."""
    text = text.lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).lower()
        if FOREIGN.search(text):
            text = text.translate(LOOKALIKES)
    if any(c in text for c in "0134578@$!"):
        text = SPOKEN.sub(_letters, text)
    return f" {' '.join(WORD.findall(text))} "


def _letters(m: re.Match) -> str:
    word = m[0]
    core = word.rstrip("!$@")  # punctuation at the end of a word stays
    return core.translate(DIGITS) + word[len(core):] if any(c.isalpha() for c in core) else word


@dataclass
class Lexicon:
    """Patterns with weights (0: exception) and the scale from rate to score.

    A pattern starts with a space, so it matches at the start of a word; one
    that ends with a space matches whole words only.
    """

    weights: dict[str, float]
    scale: Sequence[float] = (0.0, 1.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for pattern, weight in self.weights.items():
            found.add_word(pattern, (len(pattern), weight))
        found.add_word("\0", (1, 0.0))
        found.make_automaton()
        return found


def match(folded: str, automaton: ahocorasick.Automaton) -> tuple[float, int]:
    """Summed weight and number of matches; the longest at each word counts."""
    best = {end - size: weight for end, (size, weight) in automaton.iter(folded)}
    return sum(best.values()), sum(w > 0 for w in best.values())


def rates(folded: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Weight and matches per word, on a scale that spreads small values."""
    weight, hits = match(folded, automaton)
    words = folded.count(" ")
    return float(np.log1p(100 * weight / words)), float(np.log1p(100 * hits / words))


def probability(x: np.ndarray, scale: Sequence[float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scale[0] + x @ np.asarray(scale[1:]), -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the first weight is the constant."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - penalty * w)
    return w


def fit_lexicon(
    labelled: DataFrame, fit_docs: int = 20_000, most: int = 4000, exceptions: Sequence[str] = (), least: int = 5
) -> Lexicon:
    """Learn a lexicon from (text, toxic) rows.

    Uses at most ``fit_docs`` rows, the first by a hash of their text, and
    keeps the ``most`` patterns that separate the labels best.  Phrases of two
    words that begin with a match but are as common in harmless texts become
    exceptions, beside those given.  Without both labels the lexicon is empty.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isNotNull()).select("text", (F.col("toxic") > 0).alias("toxic"))
    share = min(1.0, fit_docs / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = {True: Counter(), False: Counter()}
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                words = fold(text).split()
                parts = {f" {w} " for w in words}
                parts |= {f" {w[:n]}" for w in set(words) for n in range(3, min(len(w), LONGEST_PREFIX) + 1)}
                seen[bool(toxic)].update(parts)
            for toxic, counts in seen.items():
                yield pd.DataFrame({"pattern": list(counts), "toxic": toxic, "n": list(counts.values())})

    total = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = total.get(True, 0) + 1, total.get(False, 0) + 1
    n_bad, n_good = (F.sum(F.when(F.col("toxic") == v, F.col("n")).otherwise(0)) + 0.5 for v in (True, False))
    counted = rows.mapInPandas(count, "pattern string, toxic boolean, n long").groupBy("pattern").agg(n_bad.alias("a"), n_good.alias("b"))
    weight = F.log(F.col("a") / bad) - F.log(F.col("b") / good)
    # How many deviations apart the shares of toxic and harmless texts with the pattern are.
    both = (F.col("a") + F.col("b")) / (bad + good)
    certain = (F.col("a") / bad - F.col("b") / good) / F.sqrt(both * (1 - both) * (1 / bad + 1 / good))
    chosen = (
        counted.withColumn("weight", weight).withColumn("certain", certain)
        .where((F.col("a") > least) & (F.col("weight") > 1) & (F.col("certain") > 4))
        .orderBy(F.col("certain").desc(), "pattern").limit(most).collect()
    )
    lexicon = Lexicon({r.pattern: float(r.weight) for r in chosen} | {f" {' '.join(fold(p).split())} ": 0.0 for p in exceptions})
    weights = lexicon.weights

    def phrases(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = Lexicon(weights).automaton()
        for frame in frames:
            out = []
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                folded = fold(text)
                starts = {end - size + 1 for end, (size, w) in automaton.iter(folded) if w > 0}
                out += [(p, toxic) for p in {" " + " ".join(folded[s + 1 : s + 80].split(" ", 2)[:2]) + " " for s in starts}]
            yield pd.DataFrame(out, columns=["pattern", "toxic"])

    harmless = rows.mapInPandas(phrases, "pattern string, toxic boolean").groupBy("pattern").agg(
        F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")
    ).where((F.col("b") >= least) & (F.col("a") * good <= F.col("b") * bad)).orderBy(F.col("b").desc(), "pattern").limit(most)
    weights |= {r.pattern: 0.0 for r in harmless.collect() if r.pattern.count(" ") == 3}

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = Lexicon(weights).automaton()
        for frame in frames:
            x = [rates(fold(t), automaton) for t in frame["text"]]
            yield pd.DataFrame(x, columns=["weight", "hits"]).assign(toxic=frame["toxic"].to_numpy(bool))

    sample = rows.mapInPandas(measured, "weight double, hits double, toxic boolean").toPandas()
    if sample["toxic"].nunique() < 2:
        return Lexicon(weights)
    lexicon.scale = _logistic(sample[["weight", "hits"]].to_numpy(float), sample["toxic"].to_numpy(float))
    return lexicon


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Toxicity of a whole text from 0 to 1.  Null counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        automaton = lexicon.automaton()
        x = np.array([rates(fold(t or ""), automaton) for t in texts], float).reshape(-1, 2)
        return pd.Series(probability(x, lexicon.scale))

    return score(text)


def training_fold(doc_id: Column) -> Column:
    """Which of three folds a document is in; fold 1 is held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3


def learn_from_labels(docs: DataFrame, labels: DataFrame, fit_docs: int = 20_000) -> Lexicon:
    """Fit on about ``fit_docs`` labelled documents outside the held-out fold.

    They are drawn by id before their texts are read, and written once.
    """
    configure(docs.sparkSession)
    known = labels.where((training_fold(F.col("doc_id")) != 1) & F.col("toxic").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, fit_docs / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    return fit_lexicon(saved(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled"), fit_docs)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out fold stay unseen."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    lexicon = learn_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.select(
        "doc_id", (training_fold(F.col("doc_id")) == 1).alias("held_out"), toxicity_score(F.col("text"), lexicon).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
