"""Vector search and vector codes against brute force, on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlens.llm.vector_codes import vector_codes
from bidlens.llm.vector_search import Shard, most_similar

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, shard int, block int, rank int, score int, code int, key int"


def _frame(spark, rows):
    # The further columns bear names that the operators use inside.
    return spark.createDataFrame([(*r, "a", "b", 1, 2, 3, 4, 5, 6) for r in rows], SCHEMA).repartition(7)


def _vectors(size=16, n=700, seed=5, spread=0.3):
    """Made-up vectors with copies, ties, large numbers and rows that can't be used."""
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, spread) for _ in range(size)], rng.choice([0, 1, 2, None])) for i in rng.sample(range(5000), n)]
    rows += [(10_000 + i, list(rows[0][1]), 1) for i in range(60)] + [(20_000 + i, [0.0] * size, None) for i in range(8)]
    rows += [(30_000, None, 1), (30_001, [math.nan] * size, 1), (30_002, [None] + [0.1] * (size - 1), 2), (30_003, [math.inf] * size, None)]
    return rows


def _whole(rows):
    ok = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    single = lambda x: np.float32(x).item()
    return {i: ([math.floor(256 * single(x)) for x in v], label) for i, v, label in rows if ok(v)}


def _nearest(vectors, queries, k):
    out = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q][0], v)), i) for i, (v, _) in vectors.items() if i != q)
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("spread", [0.3, 1e6, 1e13])
def test_search_finds_the_best(spark, spread):
    rows = _vectors(spread=spread)
    df, whole = _frame(spark, rows), _whole(rows)
    found = most_similar(df, df.where("vec_id % 10 = 0"))
    expected = _nearest(whole, [i for i in whole if i % 10 == 0], 5)
    limit = 2**63 - 1
    if spread < 1e13:
        assert {tuple(r) for r in found.collect()} == expected
    else:  # scores beyond a long count as the largest long
        assert all(r.score == min(limit, s) for r, s in zip(found.orderBy("query_id", "rank").collect(),
                                                             [s for *_, s in sorted(expected)]))


@pytest.mark.parametrize("kind", [np.float64, object])
@pytest.mark.parametrize("zeros", [0, 0.9])
def test_only_competitive_vectors_are_probed(monkeypatch, kind, zeros):
    monkeypatch.setattr("bidlens.llm.vector_search.POSTINGS", 50)
    monkeypatch.setattr("bidlens.llm.vector_search.PROBES", 3)
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(0, 30, (900, 24)) * (rng.random((900, 24)) >= zeros)).astype(np.int64)
    vectors[100:180] = vectors[7]  # ties
    ids = rng.permutation(900)
    shard = Shard(ids, vectors.astype(kind))
    for q in range(0, 900, 30):
        scores = sorted((-int(s), int(i)) for s, i in zip(vectors @ vectors[q], ids) if i != ids[q])
        assert shard.best(vectors[q].astype(kind), 5, ids[q]) == [(-s, i) for s, i in scores[:5]]


def test_search_over_several_blocks(spark, monkeypatch):
    for name, size in (("SHARD", 60), ("QUERIES", 20)):
        monkeypatch.setattr(f"bidlens.llm.vector_search.{name}", size)
    rows = _vectors(seed=6)
    df, whole = _frame(spark, rows), _whole(rows)
    found = most_similar(df, df.where("vec_id % 10 = 0"), k=3)
    assert {tuple(r) for r in found.collect()} == _nearest(whole, [i for i in whole if i % 10 == 0], 3)


def test_search_odd_tables(spark):
    rows = [(0, [1.0, 2.0], 1), (0, [0.5, 9.0], 1), (1, [1.0], 1), (1, [1.0], 1), (2, [0.0, 1.0, 5.0], None), (None, [9.0, 9.0], 1)]
    df = _frame(spark, rows)
    found = most_similar(df, df.where("vec_id = 0"))  # the greatest vector of id 0 is (1, 2)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 2, 512 * 256), (0, 2, 1, 256 * 256)]
    assert most_similar(df.limit(0), df.limit(0)).collect() == []
    assert most_similar(df.where("vec_id = 2"), df.where("vec_id = 2")).collect() == []


def _coded(rows, parts, entries, rounds):
    """The same codes, comparing every part with every entry; rows are (id, whole numbers, label)."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    size = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    near = lambda book, x: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
    books = [[cut(v, p) for _, v, _ in rows[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in rows:
                groups.setdefault(near(book, cut(v, p))[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    codes = [(i, [near(b, cut(v, p)) for p, b in enumerate(books)], label) for i, v, label in rows]
    errors = {}
    for _, found, label in codes:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in found)
    return sorted((str(i), "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), errors[label], digest)
                  for i, found, label in codes)


@pytest.mark.parametrize("size,spread,entries", [(16, 0.3, 64), (32, 0.3, 20), (16, 3e6, 64), (64, 0.1, 64)])
def test_codes_name_the_nearest_entries(spark, size, spread, entries):
    rows = _vectors(size, 300, spread=spread)
    found = vector_codes(_frame(spark, rows), entries=entries)
    expected = _coded([(i, v, label) for i, (v, label) in _whole(rows).items()], 16, entries, 2)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == expected


def test_codes_of_odd_tables(spark):
    rows = [(3, [0.5, 1.0, -2.0], 1), (3, [0.5, 1.0, -2.0], 1), (3, [0.1, 1.0], None), (None, [4.0, 4.0, 4.0, 4.0], None)]
    found = vector_codes(_frame(spark, rows), parts=2, entries=2)
    whole = [(i, ([math.floor(256 * x) for x in map(lambda x: np.float32(x).item(), v)] + [0] * 4)[:4], label) for i, v, label in rows]
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == _coded(whole, 2, 2, 2)
    assert vector_codes(_frame(spark, rows).where("vec_id = 9")).collect() == []


def test_huge_components_do_not_fail(spark):
    rows = [(i, [1e30 * (-1) ** i, 1.0, 0.0, float(i)], i % 2) for i in range(20)]
    found = vector_codes(_frame(spark, rows), parts=2, entries=4).agg(F.count("*"), F.min("error")).first()
    assert found[0] == 20 and found[1] >= 0
