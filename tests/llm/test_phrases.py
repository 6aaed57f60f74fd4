"""Phrase mining against a brute-force count, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from bidlens.llm.phrases import phrases

SCHEMA = "doc_id long, text string, lang string, name string, first string, rest int, size int, n int, word string, a int"


def _frame(spark, rows):
    # The further columns bear names that the operator uses inside.
    return spark.createDataFrame([(i, t, lang, "x", "y", 1, 2, 3, "z", 4) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)


def _corpus():
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "of", "New", "york", "é", "Big", "apple", "x|y", "Á", "b", "c\x00d", *"efghijklmnopqrstuvw"])
    rows = []
    for i in range(400):
        words = []
        for _ in range(rng.randrange(60)):
            words += rng.choice([[word()], [word()], ["New", "York", "city"], ["in", "spite", "of"], ["once", "upon", "a", "time"], ["a", "a", "a"]])
        rows.append(("".join(w + rng.choice([" "] * 9 + ["\t", ". ", "\n", ", ", "  "]) for w in words), rng.choice(["en", "en", "fr", None])))
    return rows + [(None, "en"), ("", None), (" \t.\n", "de"), ("b " * 50_000, "xx"), rows[0], rows[0]]


def _brute_force(rows, least, top, within):
    out = []
    for lang in {la or "und" for _, la in rows}:
        f, n = Counter(), 0
        for text, la in rows:
            if (la or "und") != lang:
                continue
            for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                w = re.findall(r"[^ \t]+", piece)
                n += len(w)
                f.update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
        found, longer = [], Counter()
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        for p in candidates:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], f[p])
        for p in candidates:
            a = f[p]
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * longer[p] < within * a:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, le, r, n, -s) for i, (s, a, p, le, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 15])
def test_phrases(spark, top):
    rows = _corpus()
    found = sorted(tuple(r) for r in phrases(_frame(spark, rows), top=top).collect())
    assert found == _brute_force(rows, 30, top, 80) and len(found) > 30


def test_phrases_without_filter_and_with_small_shards(spark, monkeypatch):
    monkeypatch.setattr("bidlens.llm.phrases.FILTER", 3)
    monkeypatch.setattr("bidlens.llm.phrases.WAITING", 100)
    rows = _corpus()[:150]
    found = sorted(tuple(r) for r in phrases(_frame(spark, rows), least=10).collect())
    assert found == _brute_force(rows, 10, 2000, 80)


def test_texts_without_phrases(spark):
    df = _frame(spark, [(None, None), ("", "en"), ("one two three", "en")])
    assert phrases(df).collect() == []
    assert phrases(df.limit(0)).collect() == []
