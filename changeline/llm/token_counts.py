"""Token counts of whole texts without tokenizing every text.

A byte-level tokenizer never joins a white space to the character before it.
A text cut at those places falls into pre-tokens, each a word with the white
space before it, whose token counts add up to that of the text.  So every
different pre-token of the corpus is tokenized once.

Counts of common pre-tokens are sent to all tasks: those that make up at least
one in ``SHARE`` of all occurrences, so there are at most ``SHARE`` of them.
All others are joined by their text, and none is frequent enough to burden a task.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeline.llm.passages import saved
from changeline.session import configure

BREAK = re.compile(r"(?<=\S)(?=[ \t-\r])")
SHARE = 1_000_000
LONGEST = 64  # characters of a pre-token whose count is sent to all tasks
HELD = 500_000  # pre-tokens that a task counts before it passes them on


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file; refuses one whose tokens may span white space."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    parts = json.loads(text)
    split = parts["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not parts["normalizer"]
    if not plain or any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in parts["added_tokens"]):
        raise ValueError(f"{path}: its tokens may span a word and the white space after it")
    return text


def count_tokens(words: list[str], tokenizer: Tokenizer) -> list[int]:
    return [len(found.ids) for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def word_tokens(texts: DataFrame, tokenizer: str) -> DataFrame:
    """(word, times, tokens) of every different pre-token in the column ``text``."""

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(BREAK.split(text))
                if len(found) > HELD:
                    yield pd.DataFrame(found.items(), columns=["word", "times"])
                    found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "times"])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own = Tokenizer.from_str(tokenizer)
        own.no_truncation()
        own.no_padding()
        for frame in frames:
            yield frame.assign(tokens=count_tokens(frame["word"].tolist(), own))

    words = texts.select("text").mapInPandas(tally, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))
    return words.mapInPandas(count, "word string, times long, tokens long")


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs``.

    Counts are those of the tokenizer with its defaults, without added start
    or end tokens, truncation or padding; a special string inside a text is
    one token.  A null text counts as empty, which has 0 tokens.  Rows that
    repeat an id or a whole row each get a row.  Other columns are ignored, an
    empty table gives no rows, and a text of any length is read once per pass.
    """
    spark = configure(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = saved(word_tokens(rows, read_tokenizer(tokenizer_path)), "word-tokens")
    total = words.agg(F.sum("times")).first()[0] or 0
    frequent = words.where((F.col("times") * SHARE >= total) & (F.length("word") <= LONGEST)).select("word", "tokens").toPandas()
    known = spark.sparkContext.broadcast(dict(zip(frequent["word"], frequent["tokens"].tolist(), strict=True)))

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = known.value
        for frame in frames:
            at, rows = [], []
            for i, (doc_id, mark, size, text) in enumerate(frame[["doc_id", "mark", "n_bytes", "text"]].itertuples(index=False)):
                common = 0
                for word, times in Counter(BREAK.split(text)).items():
                    if word in tokens:
                        common += tokens[word] * times
                    else:
                        rows.append((word, times, None, 0))
                # The text's own row has a word of its own, so that such rows spread over all tasks.
                rows.append((f"{doc_id} {mark}", 0, size, common))
                at += [i] * (len(rows) - len(at))
            if rows:
                keys = frame[["doc_id", "mark"]].iloc[at].reset_index(drop=True)
                yield pd.concat([keys, pd.DataFrame(rows, columns=["word", "times", "n_bytes", "known"], dtype=object)], axis=1)

    marked = rows.select("doc_id", F.hash("text").alias("mark"), F.octet_length("text").cast("long").alias("n_bytes"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = marked.mapInPandas(add, f"doc_id {kind}, mark int, word string, times long, n_bytes long, known long")
    joined = found.join(words.select("word", "tokens"), "word", "left")
    # Equal rows were added up; n_bytes counts them, as only the row of a text has it.
    sums = joined.groupBy("doc_id", "mark").agg(
        F.max("n_bytes").alias("n_bytes"), F.count("n_bytes").alias("copies"),
        F.sum(F.col("known") + F.when(F.col("times") > 0, F.col("times") * F.col("tokens")).otherwise(0)).alias("n_tokens"),
    )
    single = F.col("n_tokens").cast("decimal(38,0)") / F.col("copies")
    return sums.withColumn("n_tokens", single.cast("long")).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
