"""Check captured URLs against block and allow lists as they were when fetched.

Dated list entries become validity intervals per list and pattern, and each
capture is joined as of its fetch time with the entries for its host and the
domains above it, alone or with a beginning of its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ERA_SECONDS = 30 * 86_400


def _pattern(text: Column) -> Column:
    """A URL or list pattern as host and path, without scheme, login, port,
    query, fragment and final slash or dot."""
    bare = F.regexp_replace(F.trim(text), r"^(?i:[a-z][a-z0-9+.-]*:)?//", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"[?#].*$", ""), r"^[^/]*@", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^([^/]*)", 1), r"\.?(:[0-9]*)?$", ""))
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/]*(/.*)?$", 1), r"/+$", "")
    return F.concat(host, path)


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host and every domain above it, each
    alone and with every beginning of the path."""
    parts = F.split(_pattern(url), "/")
    host = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(host)), lambda i: F.array_join(F.slice(host, i, F.size(host)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.concat(F.array(F.lit("")), F.slice(parts, 2, i - 1)), "/"))
    both = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))
    return F.filter(F.array_distinct(both), lambda p: p != "")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, allows, pattern, valid_from, valid_to) from dated entries.

    ``entries`` has (list, allows, pattern, active, dated): from ``dated`` on,
    the list has the pattern if ``active``, else not.  Of entries of one time
    a removal counts.  Entries with a null in any of these columns are left
    out; ``valid_to`` is null while the entry stands.
    """
    known = entries.select("list", "allows", _pattern(F.col("pattern")).alias("pattern"), "active", "dated").dropna()
    state = known.groupBy("list", "allows", "pattern", "dated").agg(F.every("active").alias("active"))
    later = Window.partitionBy("list", "allows", "pattern").orderBy("dated")
    return state.withColumn("valid_to", F.lead("dated").over(later)).where("active").select(
        "list", "allows", "pattern", F.col("dated").alias("valid_from"), "valid_to"
    )


def _era(time: Column) -> Column:
    return F.floor(F.unix_timestamp(time) / ERA_SECONDS)


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, ...) with the verdict at fetch time.

    Adds a struct ``listed``: ``blocked``, the deciding ``pattern`` and
    ``list``, and ``lists``, all block lists that had the URL.  The longest
    active pattern decides, and an allow list wins a tie.  A null URL or time
    is never listed, and equal captures get equal verdicts.  Intervals are
    cut into eras of 30 days, so that a capture only meets the entries of its
    pattern and era, and each pair of URL and time is looked up once.
    """
    when = captures.select("url", "fetched_at").dropna().distinct()
    keys = when.withColumn("pattern", F.explode(url_patterns(F.col("url")))).withColumn("era", _era(F.col("fetched_at")))
    last = when.agg(F.max("fetched_at")).first()[0]
    until = F.coalesce("valid_to", F.greatest("valid_from", F.lit(last).cast("timestamp")))
    spans = validity_intervals(entries).withColumn("era", F.explode(F.sequence(_era(F.col("valid_from")), _era(until))))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = keys.join(spans, ["pattern", "era"]).where(active).groupBy("url", "fetched_at").agg(
        F.max(F.struct(F.length("pattern").alias("size"), "allows", "pattern", "list")).alias("top"),
        F.sort_array(F.collect_set(F.when(~F.col("allows"), F.col("list")))).alias("lists"),
    )
    verdict = F.struct((~F.col("top.allows")).alias("blocked"), "top.pattern", "top.list", "lists")
    clear = F.struct(F.lit(False).alias("blocked"), F.lit(None).cast("string").alias("pattern"),
                     F.lit(None).cast("string").alias("list"), F.array().cast("array<string>").alias("lists"))
    found = found.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at"), verdict.alias("verdict"))
    joined = captures.join(found, (captures["url"] == found["_url"]) & (captures["fetched_at"] == found["_at"]), "left")
    own = [captures[f"`{c}`"] for c in captures.columns if c != "listed"]
    return joined.select(*own, F.coalesce(found["verdict"], clear).alias("listed"))
