"""Whitening, spelling forms, quality and toxicity of texts, against plain versions on small made-up rows."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.llm import  quality, secrets, spelling, toxicity, whitening

VECTORS = "vec_id long, embedding array<double>, x int, n int"


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(5)
    known = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).tolist()
    rows = [(i, v, 0, 0) for i, v in enumerate(known + known[:40])]
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [], [1.0, 2.0], [1.0, 2.0]]
    frame = spark.createDataFrame(rows + [(1000 + i, v, 0, 0) for i, v in enumerate(odd)], VECTORS).repartition(4)
    got = {r.vec_id: r for r in whitening.whiten(frame).collect()}
    x = np.floor(np.array(known + known[:40]) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    want = ((x - total / n) @ axes / np.sqrt(values))[:, ::-1][:, :16]
    own = np.array([got[i].whitened for i in range(len(x))])
    assert np.allclose(np.abs(own), np.abs(want), atol=1e-7) and np.allclose(own[:40], own[300:])
    assert [int(got[i].deviation) for i in range(len(x))] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(got[0].explained, (values / values.sum())[::-1][:16]) and got[0].identity_error < 1e-9
    # The two equal short vectors have no variance and so no component.
    assert set(got) == set(range(len(x))) | {1005, 1006} and got[1005].whitened == [] and got[1005].n == 1
    assert whitening.whiten(frame.limit(0)).count() == 0


def test_large_components_are_summed_exactly(spark):
    rows = [(i, [float(i * 10**9), float(-(i**2) * 10**9)], 0, 0) for i in range(1, 6)]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()}
    x = [[int(c) * 64 + 1_000_000 for c in row[1]] for row in rows]
    total = [sum(c) for c in zip(*x, strict=True)]
    assert got == {row[0]: sum((5 * c - t) ** 2 for c, t in zip(own, total, strict=True)) for row, own in zip(rows, x, strict=True)}


def plain_forms(docs: list[tuple[int, str | None]]) -> dict[str, tuple]:
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{doc_id}:{word}".encode())
            if mark % 97 == 0:
                word = word[: mark % len(word)] + word[mark % len(word) + 1 :]
            counts[word] += len(word) >= 5
    counts = {w: n for w, n in counts.items() if n >= 3}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    others = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if near(a, b):
            others[a].append(b)
            others[b].append(a)
    form = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in others.items() if o}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}
    out = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, n, len(others[word]), counts[form[word]] if word in form else None)
    return out


def test_spelling_forms_match_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    base = ["colour", "color", "colours", "größer", "grösser", "gröser", "naïveté", "naivete", "anagram", "nagaram", "aaaaa", "aaaaaa", "aaaaaaa"]
    words = base + ["".join(rng.choices("abcé", k=rng.randint(5, 7))) for _ in range(150)]
    weights = [2 ** rng.randint(0, 6) for _ in words]
    texts = [" ".join(w.title() if rng.random() < 0.2 else w for w in rng.choices(words, weights, k=200)) + "“œuvre”—x×y÷z" for _ in range(40)]
    docs = [*enumerate(texts), (90, None), (91, ""), (92, "123 ... ŁŁŁŁŁŁ"), (93, "word-" * 3000)]
    want = plain_forms(docs)
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, word string, n int").repartition(3)
    assert {r.word: tuple(r)[1:] for r in spelling.spelling_forms(frame).collect()} == want
    assert any(root != form for form, root, *_ in want.values() if form)
    held = Counter()
    monkeypatch.setattr(spelling, "PIECE", 50)  # texts are split in many places
    for doc_id, text in docs:
        spelling._add_words(held, doc_id, text or "")
    assert {w.decode(): n for w, n in held.items() if n >= 3} == {w: v[2] for w, v in want.items()}
    assert spelling.spelling_forms(frame.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents, poor ones with marks after each word, toxic ones with a few words of their own; and odd rows."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(600):
        poor, toxic = rng.random() < 0.25, rng.random() < 0.1
        words = ["".join(rng.choices(["ka", "lo", "mi", "ra", "tu"], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 90))]
        words = [w + "%%%" * (poor and rng.random() < 0.5) for w in words]
        if toxic:
            words[5:5] = rng.choices(["zwerg grob", "schuft elend", "dummer wicht"], k=12)
        rows.append((i, " ".join(words), 0))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(700, None, 0), (701, "", 0), (702, "ka lo " * 30_000, 0), (703, rows[0][1], 0)]
    labels += [(700, 1, 0), (701, 0, 1), (704, 1, 1), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(4)
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("module", "score", "label"), [(quality, quality.score_quality, "quality"), (toxicity, toxicity.score_toxicity, "toxic")])
def test_labels_of_unseen_texts_are_found(labelled, module, score, label):
    docs, labels = labelled
    model = module.learn(docs, labels)
    got = {r.doc_id: r.score for r in score(docs, model).collect()}
    assert len(got) == docs.count() and all(0 <= s <= 1 for s in got.values())
    assert got[700] == got[701] and got[703] == got[0]
    held = [(got[r.doc_id] >= 0.5, r[label] == 1) for r in labels.where(module.held_out() & F.col(label).isNotNull()).collect() if r.doc_id < 600]
    for value in (True, False):
        own = [found for found, is_one in held if is_one == value]
        assert own.count(value) >= 0.8 * len(own) > 0
    nothing = score(docs, module.learn(docs, labels.limit(0)))
    assert nothing.agg(F.count("score"), F.count_distinct("score")).first()[:] == (len(got), 1)
    assert score(docs.limit(0), model).count() == 0


def test_dual_descent_reaches_the_least_hinge_loss(monkeypatch):
    """The gap between the primal and the dual objective closes."""
    rng = np.random.default_rng(8)
    texts = [np.unique(rng.integers(0, 40, 12)).astype(np.uint32) for _ in range(60)]
    signs, ratios = np.where(rng.random(60) < 0.5, 1.0, -1.0), rng.normal(size=40)
    monkeypatch.setattr(quality, "PASSES", 2000)
    weights = quality.descend(texts, signs, ratios)
    scaled = np.zeros((60, 40))
    for row, text in zip(scaled, texts, strict=True):
        row[text] = ratios[text] / np.linalg.norm(ratios[text])

    def loss(w):
        return w @ w / 2 + quality.COST * np.maximum(0, 1 - signs * (scaled @ w)).sum()

    assert all(loss(weights) <= loss(weights + rng.normal(size=40) * step) + 1e-6 for step in (1e-3, 1e-2, 0.1) for _ in range(50))


def test_indicators_name_each_run_once():
    text = "abcabé" * 3
    data = text.encode()
    runs = {data[k : k + size] for size in quality.RUNS for k in range(len(data) - size + 1)}
    assert len(quality.indicators(text)) == len(runs)
    assert len(quality.indicators(None)) == 0


def test_a_very_long_string_is_scanned_in_seconds(spark):
    """A made-up text with one string of 200,000 characters, dull but for a secret near its end."""
    value = "q9Zx7LpW2vRt8KsY4mNc1BdF"
    frame = spark.createDataFrame([("g1" * 100_000 + value + "h2" * 50,), ("g1" * 100_000,)], "text string").repartition(2)
    start = time.time()
    found = {len(r.text): len(r.secret_spans) for r in secrets.find_secrets(frame).collect()}
    assert found == {200_124: 1, 200_000: 0}
    assert time.time() - start < 60
