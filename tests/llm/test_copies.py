"""Exact copies, near copies and repeated passages against brute force, on made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from bidlens.llm.exact_dedup import exact_groups
from bidlens.llm.graph import connected_components
from bidlens.llm.repeated_spans import remove_repeated, repeated_digests
from bidlens.llm.similarity_join import similar_groups

SCHEMA = "doc_id long, text string, id string, key string, window string, n long, name string"


def _words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def _corpus():
    """Texts with exact copies, edited copies, shared passages, one very long text and odd rows."""
    rng = random.Random(4)
    new = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(3000)}" for _ in range(n)]
    texts, passage = [], new(26)
    for size in [1, 2, 3, 4, 5, 6, 7, 9, 10, 12, 13, 14, 15, 16, 17, 18, 20, 24, 40, 90, 300]:
        base = new(size)
        for edits in (0, 0, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randrange(2)] = new(rng.randrange(2)) or copy[at : at + 1]
            texts.append(" ".join(copy))
    texts += [" ".join(new(12) + passage + new(8)) for _ in range(6)] + [" ".join(passage * 3), "\n".join(new(20000))]
    texts += [None, "", "  \t\n", "É x É x", "A b C d", "a B c D", None]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def _frame(spark, rows):
    # The further columns bear names that the operators use inside.
    return spark.createDataFrame([(i, t, "x", "y", "z", 1, "w") for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def corpus():
    return _corpus()


@pytest.mark.parametrize("percent,size", [(85, 4), (80, 5)])
def test_near_copies(spark, corpus, percent, size):
    sets = {}
    for i, text in corpus:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in _words(text)]
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(_frame(spark, corpus), words=size, percent=percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert sum(i != g for i, g in group.items()) > 20


def test_near_copies_in_blocks(spark, corpus, monkeypatch):
    whole = sorted(map(tuple, similar_groups(_frame(spark, corpus)).collect()))
    monkeypatch.setattr("bidlens.llm.similarity_join.BLOCK", 150)
    assert sorted(map(tuple, similar_groups(_frame(spark, corpus)).collect())) == whole


def test_exact_copies(spark, corpus):
    groups = {}
    for i, text in corpus:
        groups.setdefault(text or "", []).append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    weak = F.substring(F.unhex(F.sha2(F.col("text"), 256)), 1, 1)  # many texts share a digest
    for digest in (None, weak):
        got = exact_groups(_frame(spark, corpus), digest=digest).drop("locator").collect()
        assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("window", [20, 16])
def test_repeated_passages(spark, corpus, window):
    first, want = {}, {}
    for i, text in sorted(corpus):
        w = _words(text)
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), (i, k))
    for i, text in corpus:
        w = _words(text)
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] != (i, k) for j in range(window)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r[0]: tuple(r[1:]) for r in remove_repeated(_frame(spark, corpus), window=window).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 500


@pytest.mark.parametrize("shared", [None, 7])
def test_repeated_passages_of_rows_that_share_an_id(spark, shared):
    new = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage, long, short = new("p", 30), new("a", 900), new("b", 25)
    rows = [(shared, long), (shared, short), (shared, f"{short} end"), (8, passage), (9, f"{passage} {new('c', 5)}")]
    got = remove_repeated(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r[0] or 0, r["kept_text"]) for r in got) == sorted(
        [(shared or 0, long), (shared or 0, short), (shared or 0, "end"), (8, passage), (9, new("c", 5))])


def test_odd_tables(spark):
    empty = _frame(spark, [(1, "a")]).where("doc_id = 2")
    for job in (similar_groups, exact_groups, repeated_digests):
        assert job(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    rows = _frame(spark, [(None, text), (5, text), (5, text), (None, None), (7, text)])
    near = {(r[0], r[2]) for r in similar_groups(rows).collect()}
    assert near == {(None, None), (5, 5), (7, 5)}
    exact = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in exact_groups(rows).collect())
    assert exact == [(0, 0, 1, True), (0, 7, 4, False), (5, 7, 4, False), (5, 7, 4, False), (7, 7, 4, True)]
    assert repeated_digests(rows).count() == 5


def test_connected_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(100, rng.randrange(101, 180)) for _ in range(200)] + [(300, 300), (None, 4), (500, 499)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in range(61)} | {x: 100 for e in edges[60:260] for x in e} | {499: 499, 500: 499}
    assert got == want
