"""Phrases that occur more often than their parts suggest, from weighted acyclic automata.

An automaton reads words. Each sequence of words leads from the root to a state of its own, whose weight says how
often the sequence occurs in the texts. A state is named by a hash of its first word and of the state that the
remaining words lead to, so that transitions are computed instead of stored, and states built in different
tasks have the same name when they stand for the same words.

Tasks sort the sequences of their texts and add up equal ones as they go. The union of all tasks' automata is
one aggregation in which Spark adds up the weights of equal states, each in one range of names. It grows in
two steps: words and pairs first, then sequences of three and four words, all of whose pairs are frequent,
as no other sequence can be frequent itself. A phrase's parts are looked up by following their words through the
automaton, that is, by joining the names of their states.

There is one automaton for each language: the language's hash goes into the first word of every name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.storage import join_numbers, stored
from bidlens.llm.words import Words, byte_slices, mix, words_of
from bidlens.operators.frequency import hot_keys, salted_join

LONGEST = 4  #: words of the longest phrase
WAITING = 1 << 19  #: sequences that a task adds up before it passes them on
FILTER = 1 << 23  #: frequent pairs that tasks hold to skip longer sequences; with more, none are skipped
_STEP = np.uint64(0xD1342543DE82EF95)
_BREAKS = b".,;:!?\n\v\f\r"
_APART = np.zeros(256, bool)
_APART[list(b" \t" + _BREAKS)] = True
_BREAK = np.zeros(256, bool)
_BREAK[list(_BREAKS)] = True
_STATE = "first long, rest long, size long"


def state(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Name of the state that a first word and then the words of state ``rest`` lead to."""
    return mix(first * _STEP + rest)


def _read(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts, their languages, their hashes within these, and how many words of their piece follow each."""
    words = words_of(batch["text"], lower=True, apart=_APART)
    row = words.documents()
    lang = batch["lang"].to_numpy().view(np.uint64)[row]
    breaks = np.r_[0, np.cumsum(_BREAK[words.data])]
    n = len(row)
    new = np.ones(n + 1, bool)  # words that begin a piece
    new[1:n] = (row[1:] != row[:-1]) | (breaks[words.start[1:]] != breaks[words.start[:-1]])
    ends = np.flatnonzero(new)
    after = np.repeat(ends[1:], np.diff(ends)) - np.arange(n) - 1
    return words, lang, mix(words.hash + lang), after


def _sequences(lang: np.ndarray, hashes: np.ndarray, after: np.ndarray, sizes: range, known: np.ndarray | None):
    """(first, rest, size) of all sequences of the given sizes, whose pairs are all in ``known`` if given.

    A single word has no rest; its language stands there.
    """
    rest, at = lang, np.arange(len(hashes))
    for size in range(1, sizes.stop):
        if size > 1:
            at = np.flatnonzero(after >= size - 1)
            shorter = names  # states of one word less, by the word at which they begin
            rest = shorter[at + 1]
            if known is not None:
                if size == 2:
                    good = np.zeros(len(hashes), bool)
                    good[at] = _among(state(hashes[at], rest), known)
                run = good[at].copy()
                for i in range(1, size - 1):
                    run &= good[at + i]
                at, rest = at[run], rest[run]
        if size in sizes:
            yield hashes[at], rest, np.full(len(at), size)
        if size + 1 < sizes.stop:
            names = np.zeros(len(hashes), np.uint64)
            names[at] = hashes[at] if size == 1 else state(hashes[at], rest)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _added_up(first: np.ndarray, rest: np.ndarray, size: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """One entry for each state, sorted, with the sum of its weights."""
    name = state(first + size.astype(np.uint64), rest)
    order = np.argsort(name)
    name = name[order]
    begin = np.flatnonzero(np.r_[True, name[1:] != name[:-1]]) if len(name) else order
    one = order[begin]
    return [first[one], rest[one], size[one], np.add.reduceat(n[order], begin) if len(name) else n]


def _weights(texts: DataFrame, sizes: range, known: np.ndarray | None) -> DataFrame:
    """The union of all tasks' automata: first, rest, size and weight n of every state.

    The root of each language has size 0 and is named by the language; its weight is the number of words.
    """
    most = WAITING

    def build(batches):
        waiting, held = [], 0

        def passed_on():
            first, rest, size, n = _added_up(*map(np.concatenate, zip(*waiting)))
            for at in range(0, len(n), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(first[part].view(np.int64)), pa.array(rest[part].view(np.int64)),
                                                  pa.array(size[part]), pa.array(n[part])], ["first", "rest", "size", "n"])

        for whole in batches:
            for at, rows in byte_slices(whole["text"]):
                batch = whole.slice(at, rows)
                words, lang, hashes, after = _read(batch)
                found = [(*s, np.ones(len(s[0]), np.int64)) for s in _sequences(lang, hashes, after, sizes, known)]
                if 1 in sizes:
                    roots = batch["lang"].to_numpy().view(np.uint64)
                    found.append((roots, roots, np.zeros(rows, np.int64), np.diff(words.first)))
                waiting.append(_added_up(*map(np.concatenate, zip(*found))))
                held += len(waiting[-1][0])
                if held > most:
                    yield from passed_on()
                    waiting, held = [], 0
        if waiting:
            yield from passed_on()

    return texts.mapInArrow(build, _STATE + ", n long").groupBy("first", "rest", "size").agg(F.sum("n").alias("n"))


def _named(states: DataFrame) -> DataFrame:
    """States with their names."""
    def name(batches):
        for b in batches:
            first, rest = (b[c].to_numpy().view(np.uint64) for c in ("first", "rest"))
            names = np.where(b["size"].to_numpy() > 1, state(first, rest), first)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), *b.columns], ["name", *b.schema.names])

    return states.mapInArrow(name, f"name long, {_STATE}, n long")


def _look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join rows with a table that has one row for each key; keys that many rows share are spread."""
    if table.count() <= 1_000_000:
        return join_numbers(rows, table, [key])
    counts = rows.groupBy(key).agg(F.count("*").alias("n")).checkpoint()
    return salted_join(rows, table, key, "inner", hot_keys(counts, key))


def _spelled(states: DataFrame) -> DataFrame:
    """States with their language and the hashes of all their words: the first, then those of the remaining state."""
    done = states.where("size = 1").select("name", "size", "n", F.col("rest").alias("lang"), F.array("first").alias("words"))
    spelled = done
    for size in range(2, LONGEST + 1):
        shorter = done.select(F.col("name").alias("rest"), "lang", "words")
        done = (_look_up(states.where(F.col("size") == size), shorter, "rest")
                .select("name", "size", "n", "lang", F.concat(F.array("first"), "words").alias("words"))).checkpoint()
        spelled = spelled.union(done)
    return spelled


def _parts(phrases: DataFrame) -> DataFrame:
    """Each phrase with the names of its two parts at every cut, and of itself without an end word."""
    def cut(batches):
        for b in batches:
            for size in range(2, LONGEST + 1):
                rows = b.filter(pc.equal(b["size"], size))
                words = rows["words"].flatten().to_numpy().view(np.uint64).reshape(-1, size)

                def name(a: int, z: int) -> np.ndarray:
                    out = words[:, z - 1]
                    for i in range(z - 2, a - 1, -1):
                        out = state(words[:, i], out)
                    return out

                for k in range(1, size):
                    columns = [name(0, k), name(k, size), name(0, size - 1)]
                    yield pa.RecordBatch.from_arrays(
                        [rows["name"], rows["n"], pa.array(np.full(len(words), k)), *[pa.array(c.view(np.int64)) for c in columns]],
                        ["name", "a", "k", "left", "right", "start"])

    return phrases.select("name", "size", "n", "words").mapInArrow(
        cut, "name long, a long, k long, left long, right long, start long")


def _texts_of(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """The spelling of word hashes: word, lang and text."""
    most = 1_000_000
    known = None
    if needed.count() <= most:
        known = np.sort(needed.toArrow()["word"].to_numpy().view(np.uint64))

    def spell(batches):
        seen = np.zeros(0, np.uint64)
        for whole in batches:
            for at, rows in byte_slices(whole["text"]):
                batch = whole.slice(at, rows)
                words, _, hashes, _ = _read(batch)
                new, first = np.unique(hashes, return_index=True)
                keep = ~_among(new, seen) if known is None else _among(new, known) & ~_among(new, seen)
                new, first = new[keep], first[keep]
                seen = np.union1d(seen, new) if len(seen) < most else np.sort(new)
                text = [words.data[a:b].tobytes().decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64)), pa.array(text, pa.string())], ["word", "text"])

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return texts.mapInArrow(spell, "word long, text string").groupBy("word").agg(F.translate(F.min("text"), upper, lower).alias("text"))


def phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, top: int = 2000,
            within: int = 80) -> DataFrame:
    """The strongest phrases of two to four words in each language: lang, rank, phrase, a, l, r, n and score.

    A-Z count as a-z. Words are separated by spaces and tabs, and no phrase reaches over one of ``.,;:!?`` or a
    line end. a is how often the phrase occurs, overlaps included, l and r how often its two parts do, and n the
    number of words in the language. The score is floor(2000000 a / (l + r)) at the cut where that is least,
    the first such cut in a tie. Only phrases with a >= ``least`` count, and not those that lie inside a
    longer one which occurs at least ``within`` percent as often. Higher scores come first, then higher a, then the
    phrase in the order of its bytes.

    A null text is empty and a null language is ``und``. Repeated rows count each time. Texts without words and
    empty tables give no rows. Other columns are not read.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    names = docs.select(lang.alias("name_of")).distinct().select(F.xxhash64("name_of").alias("lang"), "name_of")

    short = stored(_named(_weights(texts, range(0, 3), None).where((F.col("n") >= least) | (F.col("size") == 0))), "short_phrases")
    pairs = short.where("size = 2").select("name")
    known = np.sort(pairs.toArrow()["name"].to_numpy().view(np.uint64)) if pairs.count() <= FILTER else None
    long = stored(_named(_weights(texts, range(3, LONGEST + 1), known).where(F.col("n") >= least)), "long_phrases")
    states = short.where("size > 0").union(long)

    spelled = stored(_spelled(states), "spelled_phrases")
    parts = _parts(spelled.where("size > 1")).checkpoint()
    weight = states.select("name", "n")
    cuts = _look_up(_look_up(parts, weight.toDF("left", "l"), "left"), weight.toDF("right", "r"), "right")
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    lowest = (cuts.select("name", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
              .groupBy("name", "a").agg(F.min("cut").alias("cut")).select("name", "a", "cut.score", "cut.l", "cut.r"))
    # the most frequent longer phrase around a phrase is one word longer
    around = (parts.where("k = 1").select(F.explode(F.array("start", "right")).alias("name"), "a")
              .groupBy("name").agg(F.max("a").alias("longer")))
    free = (lowest.join(around, "name", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a")))
            .drop("longer").join(spelled.select("name", "lang", "words"), "name"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best_ties = stored(free.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place"), "best_phrases")

    words = best_ties.select("name", F.posexplode("words").alias("at", "word"))
    texts_of = _texts_of(texts, words.select("word").distinct()).checkpoint()
    spoken = (_look_up(words, texts_of, "word").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("words"))
              .select("name", F.array_join("words.text", " ").alias("phrase")))
    roots = short.where("size = 0").select(F.col("name").alias("lang"), "n").join(names, "lang")
    final = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best_ties.drop("words").join(spoken, "name").join(roots, "lang").withColumn("rank", F.row_number().over(final))
            .where(F.col("rank") <= top).select(F.col("name_of").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score"))
