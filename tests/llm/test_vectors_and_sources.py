"""Search, whitening and the source audit against brute-force versions, on small rows made up here."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest

from riskframe.llm import exact_search, source_divergence, whitening

VECTORS = "vec_id long, embedding array<float>, id long, query long, x string, whitened double"
ODD = [None, [], [1.0], [float("nan"), 1.0, 2.0, 3.0], [float("inf")] * 4, [None, 1.0, 1.0, 1.0]]


def frame(spark, vectors, first=0):
    """Vectors with further columns whose names the operators use inside."""
    rows = [(first + i, v if v is None else [None if x is None else float(x) for x in v], 5, 7, "x", 0.5) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS)


@pytest.fixture(scope="module")
def points():
    r = np.random.default_rng(5)
    near = r.normal(size=(8, 4))
    return np.float32(np.concatenate([near[r.integers(0, 8, 300)] + 0.05 * r.normal(size=(300, 4)), np.tile(near[0], (60, 1))]))


def brute_top(x, k):
    x = np.floor(np.float64(x) * 1024).astype(np.int64)
    out = set()
    for i in range(0, len(x), 20):
        scores = x @ x[i]
        best = [j for j in np.lexsort((np.arange(len(x)), -scores)) if j != i][:k]
        out |= {(i, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(best)}
    return out


@pytest.mark.parametrize("partitions, block_bytes, leaf_rows", [(1, 1 << 20, 16), (5, 200, 512)])
def test_search_finds_the_best_rows(spark, points, monkeypatch, partitions, block_bytes, leaf_rows):
    monkeypatch.setattr(exact_search.Tree.__init__, "__defaults__", (leaf_rows,))
    rows = frame(spark, [*points.tolist(), *ODD]).repartition(partitions)
    queries = rows.where("vec_id % 20 = 0")
    got = exact_search.top_k(rows, queries, k=7, block_bytes=block_bytes).collect()
    assert {tuple(r) for r in got} == brute_top(points, 7) and len(got) == 18 * 7


def test_search_of_few_rows_large_numbers_and_no_rows(spark):
    rows = frame(spark, [[2e6, 1, 0, 0], [3e6, -1, 0, 0], [1, 1, 0, 0]])
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in exact_search.top_k(rows, rows).collect()}
    large = (2_000_000 * 1024) * (3_000_000 * 1024) - 1024 * 1024
    assert got[0, 1] == (1, large) and got[1, 1] == (0, large) and len(got) == 6
    assert exact_search.top_k(frame(spark, []), frame(spark, [])).count() == 0
    assert exact_search.top_k(rows, frame(spark, ODD)).count() == 0


def test_boxes_bound_their_rows(points):
    tree = exact_search.Tree(np.arange(len(points)), points.astype(float), 10)
    q = np.random.default_rng(1).normal(size=(30, 4))
    scores = q @ tree.x.T
    best = np.maximum.reduceat(scores, tree.ends[:-1], axis=1)
    assert (tree.bounds(q) >= best - 1e-9).all() and len(tree.ends) > 30 and sorted(tree.ids) == list(range(len(points)))


@pytest.mark.parametrize("components", [2, 8])
def test_whitened_rows_have_unit_covariance(spark, points, components):
    rows = frame(spark, [*points.tolist(), *ODD]).repartition(3)
    how = {"scale": 1024, "offset": 100_000}
    model = whitening.fit(rows, components=components, **how)
    x = np.floor(np.float64(points) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    assert model.n == n and np.allclose(model.deviations ** 2, values, rtol=1e-10)
    assert np.allclose(np.abs(np.diag(model.components.T @ directions)), 1, atol=1e-10)
    assert np.allclose(model.explained, values / np.trace((x - sums / n).T @ (x - sums / n) / n))
    assert whitening.identity_error(rows, model, **how) < 1e-9
    got = {r["vec_id"]: r for r in whitening.whiten(rows, model, **how).collect()}
    assert sorted(got) == list(range(n))
    assert [got[i]["deviation"] for i in range(n)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([got[i]["whitened"] for i in range(n)], (x - sums / n) @ model.components / np.sqrt(values), atol=1e-9)


def test_equal_deviations_constant_dimensions_and_a_leading_direction(spark):
    cross = np.vstack([np.eye(6), -np.eye(6)])[:, :5]
    model = whitening.fit(frame(spark, np.column_stack([cross, np.ones(12)]).tolist()), components=3)
    assert np.allclose(model.deviations, 1024 * np.sqrt(2 / 12)) and np.allclose(model.components.T @ model.components, np.eye(3))
    far = np.random.default_rng(2).normal(size=(200, 30)) * np.r_[1e5, 10.0 ** -np.arange(29)]
    far = np.float32(far)
    rows = frame(spark, far.tolist())
    model = whitening.fit(rows, components=2)
    assert np.allclose(model.deviations, np.floor(np.float64(far) * 1024).std(axis=0)[:2], rtol=0.1) and whitening.identity_error(rows, model) < 1e-6


def test_rows_without_variance_and_no_rows(spark):
    same = frame(spark, [[1, 2, 3, 4]] * 5)
    model = whitening.fit(same)
    assert model.n == 5 and model.components.shape == (4, 0)
    assert [(r["whitened"], r["deviation"]) for r in whitening.whiten(same, model).collect()] == [([], 0)] * 5
    for rows in (frame(spark, []), frame(spark, [None, []])):
        model = whitening.fit(rows)
        assert model.n == 0 and whitening.whiten(rows, model).count() == 0 and whitening.identity_error(rows, model) == 0


LETTERS = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_audit(docs, min_docs, top):
    counts, holders = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in docs:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in LETTERS.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    out = set()
    for lang, held in holders.items():
        kept = [w for w, n in held.items() if n >= min_docs]
        own = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10 ** 9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        def value(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), collections.Counter()))
        for s in own:
            pairs = [(-sum(value(p[s][w], p[o][w]) for w in kept), o.encode(), o) for o in own if o != s]
            terms = [(-value(p[s][w], q[w]), w.encode(), w) for w in kept if own[s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, i + 1) for i, (v, _, item) in enumerate(found)}
    return out


def test_source_audit(spark, monkeypatch):
    r = np.random.default_rng(3)
    words = [a + b for a in ("Ba", "ké", "ZU", "漢字", "o", "ß") for b in ("x", "ra", "É", "n-n", "9t", "'s")]
    docs = [(" ".join(r.choice(words, r.integers(0, 40), p=r.dirichlet(np.ones(len(words))))), lang, source)
            for lang in ("en", "", None) for source in ("a", "b", "é", "Z", None, "") for _ in range(r.integers(1, 9))]
    docs += [(None, "en", "silent"), ("", None, "silent"), ("rare words only", "xx", "one"), ("others", "xx", "two"), *docs[:5]]
    table = spark.createDataFrame([(*d, "n", 1, 2) for d in docs], "text string, lang string, source string, word string, n long, total long")
    for held in (1 << 20, 3):
        monkeypatch.setattr(source_divergence, "HELD_WORDS", held)
        got = [tuple(x) for x in source_divergence.audit(table.repartition(3), min_docs=3, top=4).collect()]
        assert set(got) == brute_audit(docs, 3, 4) and len(got) == len(set(got))
    assert source_divergence.audit(table.limit(0)).count() == 0
