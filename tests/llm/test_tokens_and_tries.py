"""Token counts, conversation tries and whitening against plain versions of the same."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from changeline.llm import prefix_trie, token_counts, whitening

# Texts made up for the test: odd white space, a special string, no text, very long ones.
TEXTS = ["", None, " ", "\n\n  a  \t b   c　 d", "it's <|endoftext|>  now", "x" * 30_000, "one two " * 9_000, "\x1c a!\x1cb \x85 c", "日本語 テスト。 naïve\r\n", "one two", "one two"]


@pytest.mark.parametrize("share", [1_000_000, 3])
def test_token_counts_equal_the_tokenizer(spark, monkeypatch, share):
    monkeypatch.setattr(token_counts, "SHARE", share)
    monkeypatch.setattr(token_counts, "HELD", 5)
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    rows = [(i, text, 1, "w") for i, text in enumerate(TEXTS)] + [(None, "a b", 1, "w"), (3, "other text", 1, "w"), (9, "one two", 2, "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, word string")
    tokenizer = Tokenizer.from_file(path)
    expected = [(r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
    assert sorted(map(tuple, token_counts.token_counts(docs, path).collect()), key=repr) == sorted(expected, key=repr)
    assert token_counts.token_counts(docs.limit(0), path).count() == 0
    with pytest.raises(ValueError, match="white space"):
        token_counts.read_tokenizer(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))


def plain_trie(conversations):
    """Every node by its turns: the same columns as trie_report."""
    members, children, totals, found = defaultdict(list), defaultdict(list), {}, []
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        found.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                      *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def test_trie_equals_prefix_by_prefix(spark, monkeypatch):
    rng = np.random.default_rng(3)
    # Made-up turns: many conversations start alike, some are copies, one is long.
    conversations = {int(c): [("user", "ab"[: rng.integers(3)] * int(rng.integers(1, 3))) for _ in range(rng.integers(1, 10))] for c in rng.permutation(80) * 1000}
    conversations |= {i: [("user", "hello"), ("assistant", "hi")] for i in range(200_000, 200_040)} | {7: [("", str(i % 7)) for i in range(75)], 8: [("", str(i % 7)) for i in range(70)]}
    rows = [(c, i if i else None, role or None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 0)], "conv_id long, turn long, role string, text string, depth int")
    conversations |= {5: [], 300_000: []}
    others = spark.createDataFrame([(5,), (300_000,), (7,), (None,)], "conv_id long")
    expected = plain_trie(conversations)
    assert sorted(map(tuple, prefix_trie.trie_report(turns, others).collect()), key=repr) == expected
    monkeypatch.setattr(prefix_trie, "RUN", 3)
    assert sorted(map(tuple, prefix_trie.trie_report(turns, others).collect()), key=repr) == expected
    assert prefix_trie.trie_report(turns.limit(0)).count() == 0


def test_turns_of_long_conversations_are_numbered_in_parts(spark):
    rows = [(1, None, "b"), (1, None, "a")] + [(1, i // 2, f"t{i:03}") for i in range(60)] + [(2, 5, "x"), (2, 4, "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    once, split = (prefix_trie.number_turns(turns, "text", most=most) for most in (100, 7))
    expected = sorted((c, p, text) for c in (1, 2) for p, (_, _, text) in enumerate(sorted((t is not None, t or 0, x) for d, t, x in rows if d == c)))
    for found in (once, split):
        assert sorted(tuple(r) for r in found.select("conv_id", "position", "text").collect()) == expected


def test_whitening_equals_plain_decomposition(spark):
    rng = np.random.default_rng(5)
    data = 1e6 + rng.normal(size=(400, 8)) * [900, 30, 5, 1, 1, 0.2, 0.01, 1]
    data[:, 4] = 2 * data[:, 3]  # depends on another column
    data[:, 7] = 3.0  # never changes
    data[100:230] = data[100]  # copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(900, None, "x"), (901, [1.0], "x"), (902, [], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>, whitened string")
    model = whitening.fit_whitening(vectors)
    centred = data - data.mean(axis=0)
    _, deviations, components = np.linalg.svd(centred, full_matrices=False)
    assert model.count == 400 and len(model.variances) == 6
    assert np.allclose(model.variances, deviations[:6] ** 2 / 400, rtol=1e-6)
    assert np.isclose(model.total_variance, (centred**2).sum() / 400)
    found = {r.vec_id: r.whitened for r in whitening.whiten(vectors, model, 4).collect()}
    assert len(found) == 403 and found[900] is found[901] is found[902] is None
    white = np.array([found[i] for i in range(400)])
    plain = centred @ components[:4].T / deviations[:4] * 20
    assert np.allclose(np.abs(white), np.abs(plain), atol=1e-5)
    assert np.allclose(white.T @ white / 400, np.eye(4), atol=1e-9) and whitening.identity_error(vectors, model) < 1e-6
    assert whitening.fit_whitening(vectors.limit(0)) is None
    same = whitening.fit_whitening(vectors.where("vec_id between 100 and 229"))
    assert len(same.variances) == 0 and whitening.whiten(vectors, same).where("size(whitened) > 0").count() == 0
