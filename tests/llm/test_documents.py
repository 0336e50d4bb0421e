"""Corpus jobs against plain versions, on small tables that hold odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from changeline.llm import fm_passages, order_minhash, packing, passages, secret_crf, source_mix, suffix_groups, token_quality, toxicity
from changeline.session import configure

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, secrets string, size int, key string, taken string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken") if "TOKENIZER_DIR" in os.environ else None


def prose(seed, n, vocabulary=4000):
    rng = random.Random(seed)
    return [f"{rng.choice(['ka', 'lo', 'mi', 'é'])}{rng.randrange(vocabulary):x}" for _ in range(n)]


def rows():
    """Copies, near copies, shared passages, repeated rows, nulls, empty and long texts."""
    passage = prose("passage", 70)
    texts = {i: prose(i, 90 + 11 * i) for i in range(1, 12)}
    texts[4] = texts[3][:60] + ["changed"] + texts[3][61:]
    texts[6] = list(texts[5])
    texts[8][20:20], texts[9][50:50] = passage, passage + passage
    texts[11] = prose(11, 30_000)
    out = [(i, " ".join(t) + "\n", "en", f"s{i % 3}") for i, t in texts.items()]
    out += [(20, None, None, None), (21, "", "en", "s1"), (22, " \n\t ", "", "s1"), (23, "one two", "en", None), (None, " ".join(texts[7]), "en", "s0")]
    out += [out[0], out[0]]
    return [(*r, None, "x", 1, "k", None) for r in out]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_earlier_passages_go_from_later_documents(docs, nothing):
    first, expected = {}, []
    own = [(2**63 if r[0] is None else r[0], WORD.findall(r[1] or "")) for r in rows()]
    for i, words in own:
        for a in range(len(words) - 49):
            window = tuple(words[a : a + 50])
            first[window] = min(i, first.get(window, i))
    for row, (i, words) in zip(rows(), own, strict=True):
        gone = {k for a in range(len(words) - 49) if first[tuple(words[a : a + 50])] < i for k in range(a, a + 50)}
        expected.append((row[0], " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    found = fm_passages.drop_earlier_passages(docs).collect()
    assert Counter(map(tuple, found)) == Counter(expected)
    assert any(e[3] for e in expected)
    assert fm_passages.drop_earlier_passages(nothing).count() == 0


def test_repeated_strings_go_everywhere(docs, nothing):
    seen, expected = Counter(), []
    own = [(r[0], (r[1] or "").encode()) for r in rows()]
    for _, text in own:
        seen.update(text[a : a + 200] for a in range(len(text) - 199))
    for i, text in own:
        out = bytearray(len(text))
        for a in range(len(text) - 199):
            if seen[text[a : a + 200]] > 1:
                out[a : a + 200] = b"\1" * 200
        expected.append((i, bytes(b for b, o in zip(text, out, strict=True) if not o), len(text), sum(out), len(re.findall(b"\1+", out))))
    found = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in suffix_groups.drop_repeated_strings(docs).collect()]
    assert Counter(found) == Counter(expected)
    assert suffix_groups.drop_repeated_strings(nothing).count() == 0


@pytest.mark.parametrize("module", [fm_passages, suffix_groups])
def test_no_shard_holds_all_pieces_of_a_common_passage(spark, monkeypatch, module):
    passage = prose("common", 90)
    texts = [(i, " ".join(prose(i, 60) + passage[i % 3 :] + prose(-i, 60))) for i in range(1, 120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    drop = fm_passages.drop_earlier_passages if module is fm_passages else suffix_groups.drop_repeated_strings
    whole = Counter(map(tuple, drop(docs).collect()))
    held, by_shard = [], module.by_shard

    def watched(bodies, unit, windows, search, schema):
        parts, _ = passages.split_large(bodies.withColumn("group", F.col("seed")).withColumn("skip", F.lit(0)), unit, windows)
        held.extend(r["sum(n)"] for r in parts.groupBy("group").sum("n").collect())
        return by_shard(bodies, unit, windows, search, schema)

    monkeypatch.setattr(module, "by_shard", watched)
    monkeypatch.setattr(module, "SHARD_WINDOWS", 300)
    assert Counter(map(tuple, drop(docs).collect())) == whole
    assert max(held, default=0) <= 300 and sum(r[3] > 0 for r in whole) > 100


def test_near_duplicates_share_a_class(docs, nothing):
    found = order_minhash.near_duplicates(docs).select("doc.doc_id", "class_id", "first").collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[4] == 3 and classes[6] == 5 and classes[None] == 7
    assert all(classes[i] == i for i in (1, 2, 3, 5, 7, 8, 9, 10, 11, 20, 21, 22, 23))
    kept = order_minhash.keep_first(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5, 7, 8, 9, 10, 11, 20, 21, 22, 23]
    assert kept.columns == docs.columns
    assert order_minhash.keep_first(nothing).count() == 0


def test_no_link_is_lost_in_a_large_group_of_edited_copies(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "BLOCK", 30)  # so that the group takes several blocks
    rng, base, texts = random.Random(5), prose("base", 300), []
    for i in range(150):
        own = list(base)
        for k in range(rng.randrange(1, 9)):
            own[rng.randrange(300)] = f"edit{i}x{k}"
        texts.append(own)
    shingles = [[tuple(t[a : a + 5]) for a in range(296)] for t in texts]
    expected = list(range(150))
    for i in range(150):
        for j in range(i):
            same = len(set(shingles[i]) & set(shingles[j]))
            if same >= 0.8 * (592 - same):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(docs).select("doc.doc_id", "class_id").collect()}
    assert [found[i] for i in range(150)] == expected
    assert 10 < len(set(expected)) < 140


def test_mix_reaches_its_targets(docs, nothing):
    mixed = source_mix.mix_sources(docs).select("doc.source", "doc.doc_id", "size", "source_size", "target", "taken").collect()
    sizes = Counter()
    for r in rows():
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    weights = dict(zip([*sorted(s for s in sizes if s), None], [5, 2, 1, 5], strict=True))
    target, budget, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while open_:  # reshare until no source is above its cap
        level = budget / sum(weights[s] for s in open_)
        capped = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in capped} or {s: level * weights[s] for s in open_}
        budget, open_ = budget - sum(2 * sizes[s] for s in capped), open_ - capped if capped else set()
    taken = Counter()
    for r in mixed:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    repeated = source_mix.repeat_documents(source_mix.mix_sources(docs))
    assert sum(len(WORD.findall(r.text)) for r in repeated.collect()) == sum(taken.values())
    assert repeated.columns == docs.columns
    assert source_mix.mix_sources(nothing).count() == 0


def test_packing_places_every_word_once(docs, nothing):
    packed = packing.pack_documents(docs, capacities=(64, 128, 512)).collect()
    words, bins = Counter(), {}
    for r in packed:
        words[r.doc_id] += r.length
        if r.length:
            bins.setdefault((r.shard, r.bin, r.capacity), []).append((r.offset, r.length))
        else:
            assert r.bin is None
    expected = Counter()
    for r in rows():
        expected[r[0]] += len(WORD.findall(r[1] or ""))
    assert words == expected
    for (_, _, capacity), parts in bins.items():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity and not any(ends[-1] <= c < capacity for c in (64, 128, 512))
    assert packing.pack_documents(nothing).count() == 0


def test_packing_opens_the_size_that_costs_least():
    sizes = [2048, 4096, 8192]

    def total(lengths, sizes):
        bins, _, capacity = packing.pack_pieces(lengths, sizes)
        return sum(packing.cost(c, packing.OVERHEAD) for c in dict(zip(bins.tolist(), capacity.tolist(), strict=True)).values())

    assert set(packing.pack_pieces([1100] * 699, sizes)[2].tolist()) == {4096}  # three cost 1.57 a word; one in 2048 costs 2.15, seven in 8192 1.60
    assert set(packing.pack_pieces([2000] * 700, sizes)[2].tolist()) == {2048}
    rng = np.random.default_rng(4)
    for top in (1200, 2048, 3000, 8192):
        lengths = rng.integers(1, top, 2000, endpoint=True)
        singles = [total(lengths, [s]) for s in sizes if s >= lengths.max()]
        assert total(lengths, sizes) <= min(singles)


@pytest.mark.skipif(VOCABULARY is None, reason="no tokenizer files")
def test_quality_rules_reject_noise(spark, nothing):
    clean = [(i, " ".join(prose(i, 300, 300)), "en") for i in range(40)]
    odd = [(50, "".join(random.Random(i).choice("#*$%&|<>~^") + "ab "[i % 3] for i in range(900)), "en"), (51, None, None), (52, "", "en"),
           (53, "again and again " * 60, "en"), (54, "a b c\n\na b c\nd", None), clean[0]]
    found = token_quality.judge(spark.createDataFrame(clean + odd, "doc_id long, text string, lang string"), VOCABULARY).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 46 and all(by_id[i].kept for i in range(40))
    assert not any(by_id[i].kept for i in range(50, 55)) and not by_id[50].base_failed
    assert (by_id[54].n_words, by_id[54].word_chars, by_id[54].n_dup_lines, by_id[54].n_repeat_words) == (7, 7, 1, 6)
    assert token_quality.judge(nothing, VOCABULARY).count() == 0


@pytest.mark.skipif(VOCABULARY is None, reason="no tokenizer files")
def test_quality_bands_ignore_copies_and_borrow_for_rare_languages(spark):
    # The noise under the language code xx is made up for the test.
    clean = [(i, " ".join(prose(i, 300, 40 * (i + 2))), "en") for i in range(40)]
    noise = "".join(random.Random(i).choice("#*$%&|<>~^") + "ab "[i % 3] for i in range(900))
    copies = [(100 + i, clean[20][1], "en") for i in range(120)]
    found = token_quality.judge(spark.createDataFrame([*clean, *copies, (50, noise, "xx")], "doc_id long, text string, lang string"), VOCABULARY)
    assert [r.doc_id for r in found.where("not kept").collect()] == [50]


def test_long_texts_reach_a_worker_a_few_at_a_time(spark):
    configure(spark)
    texts = spark.range(0, 12, 1, 1).select(F.repeat(F.lit("word "), 200_000).alias("text"))
    sizes = texts.mapInPandas(lambda frames: (pd.DataFrame({"n": [f["text"].str.len().sum()]}) for f in frames), "n long")
    found = [r.n for r in sizes.collect()]
    assert sum(found) == 12_000_000 and max(found) <= 3_000_000


def test_toxicity_learns_words_in_disguise(spark, nothing):
    # Made-up insults stand in for real ones.
    def text(i, insults):
        words = prose(i, 60, 200)
        return " ".join([*words, *random.Random(i).choices(["zorgface", "blimpnose"], k=insults)])

    known = [(text(i, 4 * (i % 2)), i % 2) for i in range(200)] + [(None, 1), ("", None)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(known, "text string, toxic int"), exceptions=["zorgface museum"])
    asked = [text(900, 4), text(901, 0), text(902, 0) + " Z0rgf4ce blimpnоse! zorgfасе ZORGFACE", text(903, 0) + " zorgface museum", "", None]
    frame = spark.createDataFrame(list(enumerate(asked)), "i int, text string")
    score = {r.i: r.s for r in frame.select("i", toxicity.toxicity_score(frame["text"], lexicon).alias("s")).collect()}
    assert score[0] > 0.7 and score[2] > 0.7
    assert max(score[i] for i in (1, 3, 4, 5)) < 0.3
    assert toxicity.fit_lexicon(nothing.selectExpr("text", "1 as toxic")).weights == {}


def test_secrets_by_pattern_and_context(spark, nothing):
    # All credentials here are made up for the test.
    rng = random.Random(5)

    def code():
        return "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(32))

    lines = []
    for i in range(150):
        lines.append((i, f'set token = "{code()}" today and call 0049-{rng.randrange(10**9)}-{rng.randrange(99)} or see order-{rng.randrange(10**12)}'))
    model = secret_crf.fit_secret_tagger(spark.createDataFrame(lines, "doc_id long, text string"))
    hidden, key = code(), "AKIA" + "Q7" * 9
    text = f"é the badge {hidden} was left; {key}; order-123456789012; PassWord: 'abc' secret=abcdef"
    asked = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x")], "doc_id long, text string, secrets string")
    found = secret_crf.find_secrets(asked, model)
    spans = {r.doc_id: [(secret_crf.KINDS[s.kind], text[s.start : s.end]) for s in r.secrets] for r in found.collect()}
    assert spans == {1: [("tagged", hidden), ("access", key), ("assign", "secret=abcdef")], 2: [], 3: []}
    clean = {r.doc_id: r.text for r in secret_crf.redact_secrets(found).collect()}
    assert hidden not in clean[1] and "order-123456789012" in clean[1] and clean[2] is None and clean[3] == ""
    assert hashlib.sha256(b"").hexdigest() and secret_crf.find_secrets(nothing, model).count() == 0


def test_overlapping_secrets_get_one_mark_without_a_second_worker(spark):
    # The texts are made up for the test.
    texts = [("é😀 abc def, ghi", [(3, 0, 6), (5, 3, 10), (5, 3, 6), (12, 1, 15)]), ("ab", [(0, 0, 1), (1, 0, 2)]), ("é", []), ("", []), (None, [])]
    covered = secret_crf.redact_secrets(spark.createDataFrame(texts, f"text string, secrets {secret_crf.SPANS}"))
    assert [r.text for r in covered.collect()] == ["é😀 [secret], [secret]", "[secret][secret]", "é", "", None]
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    plan = secret_crf.redact_secrets(secret_crf.find_secrets(docs, secret_crf.fit_secret_tagger(docs)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_secret_report_counts_each_kind(spark, tmp_path):
    # All credentials here are made up for the test.
    key, code = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2
    texts = [f"{code} then {key}, {code} and {key}", f"{key} secret=abcdef token: '{code}' password = short", "PASSWD=abcdef api_key:abcdefg", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in secret_crf.secret_report(spark, str(tmp_path)).collect()}
    assert [(found[i].n_assign, found[i].n_access, found[i].n_hex) for i in range(5)] == [(0, 2, 2), (2, 1, 1), (2, 0, 0), (0, 0, 0), (0, 0, 0)]
    for i, text in enumerate(texts):
        kinds = (secret_crf.ASSIGN, secret_crf.ACCESS, secret_crf.HEX)
        spans = sorted((m.start(), k, m.end()) for k, pattern in enumerate(kinds) for m in pattern.finditer(text or "") if k or len(m[2]) >= 6)
        assert found[i].base_sha256 == hashlib.sha256(",".join(f"{secret_crf.KINDS[k]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()


def test_excerpts_of_many_texts_come_a_few_at_a_time():
    texts = [" ".join(prose(i, 3000)) + "\npassword = abc123def" for i in range(60)]  # made up for this test
    frames = list(secret_crf.excerpt_frames(iter([pd.DataFrame({"text": texts})])))
    assert max(f["tokens"].map(lambda t: len("".join(t))).sum() for f in frames) < 300_000
    whole = [(tokens, tags) for text in texts for tokens, tags in secret_crf.excerpts(text)]
    assert [(r.tokens, r.tags) for f in frames for r in f.itertuples()] == whole


def test_secrets_without_digits_and_beyond_a_pattern(spark):
    # All credentials here are made up for the test.
    rng = random.Random(6)

    def code(n):
        return "".join(rng.choice("bcdfghjkmnpqrstvwxzBCDFGHJKLMNPQRSTVWXZ") for _ in range(n))

    lines = [(i, f'{" ".join(prose(i, 9))} token = "{code(rng.choice([10, 24]))}" and {" ".join(prose(-i, 50))}') for i in range(200)]
    model = secret_crf.fit_secret_tagger(spark.createDataFrame(lines, "doc_id long, text string"))
    short, long, joined = code(10), code(24), code(12) + "AKIA" + "Q" * 20
    text = f"the badge {short} was left by the door\nand {long} too, with {joined} in it"
    found = secret_crf.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), model)
    spans = [(secret_crf.KINDS[s.kind], text[s.start : s.end]) for s in found.first().secrets]
    assert spans == [("tagged", short), ("tagged", long), ("tagged", joined[:12]), ("access", joined[12:])]


def test_secrets_of_other_shapes_in_new_documents(spark):
    # All credentials and addresses here are made up for the test.
    rng = random.Random(8)
    address = lambda: ".".join(str(rng.randrange(256)) for _ in range(4))
    lines = [(i, f'{" ".join(prose(i, 9))} {address()} token = "{rng.randbytes(20).hex()}" {" ".join(prose(-i, 50))}\n{" ".join(prose(i + 900, 30))} {address()}') for i in range(400)]
    model = secret_crf.fit_secret_tagger(spark.createDataFrame(lines, "doc_id long, text string"))
    mixed = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"
    shapes = [lambda: "sk_live_" + "".join(rng.choices(mixed, k=24)), lambda: "-".join(rng.randbytes(n).hex() for n in (4, 2, 2, 2, 6)),
              lambda: ".".join("".join(rng.choices(mixed, k=n)) for n in (20, 40, 30)), lambda: "".join(rng.choices(mixed[:24] + "234567", k=32))]
    hits = false = 0
    for i in range(200):
        own, (left, right) = shapes[i % 4](), (" ".join(prose(f"{side}{i}", 40)) for side in "ab")
        text = f"{left} {own} {right} see {address()}"
        found = secret_crf.tagged_spans([text], [secret_crf.pattern_spans(text)], model)[0]
        at = len(left) + 1
        covered = {k for a, _, b in found for k in range(a, b)} | {k for a, _, b in secret_crf.pattern_spans(text) for k in range(a, b)}
        hits += covered >= set(range(at, at + len(own)))
        false += any(b <= at or a >= at + len(own) for a, _, b in found)
    assert hits >= 180 and false <= 10


def test_lines_are_decoded_as_whole_chains():
    rng = np.random.default_rng(1)
    here, new = rng.normal(size=(300, 3)), rng.random(300) < 0.05
    new[0] = True
    steps = rng.normal(size=(3, 3))
    steps[0, 2] = -np.inf
    expected = []
    for line in np.split(np.arange(300), np.flatnonzero(new)[1:]):
        ways = {(t,): here[line[0], t] for t in (0, 1)}
        for i in line[1:]:
            best = [max(ways, key=lambda w, t=t: ways[w] + steps[w[-1], t]) for t in range(3)]
            ways = {(*w, t): ways[w] + steps[w[-1], t] + here[i, t] for t, w in enumerate(best)}
        expected += max(ways, key=ways.get)
    assert secret_crf.best_tags(here, new, steps).tolist() == expected
