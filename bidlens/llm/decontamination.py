"""Documents that contain benchmark questions, also when numbers, names and units were changed.

Texts are turned into templates: words with a digit, names and units become typed placeholders. Whether a
capitalised word that begins a sentence is a name can't be told from the text alone, so each text has two
templates. The narrow one takes only capitalised words within sentences as names, one word at a time. The
wide one takes all capitalised words, and makes one placeholder of neighbouring names or numbers, so that
"Mary Ann" can stand for "Tom". A question is looked for by both, and the better match counts.

Windows of the templates are joined by hash. A question counts as found where enough of its windows follow
each other in a document in the question's order, and where whatever fills the placeholders is consistent:
one value of the question always stands for one value of the document.

A question without a window, for being short or nearly all placeholders, is found by its exact words.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.words import Words, byte_slices, mix, window_hashes, words_of

WINDOW = 8
LITERALS = 4  #: words of a window that are not placeholders, at least
BLOCK = 4_000_000  #: question windows that are sent to the tasks at once

#: units of length, mass, volume, time, speed, temperature, energy, data and money
UNITS = """mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilogram kilograms
oz ounce ounces lb lbs pound pounds ton tons ml l liter liters litre litres gallon gallons ms s sec second seconds min
minute minutes h hour hours day days week weeks month months year years mph kph c f celsius fahrenheit j kj cal kcal w kw
kwh v volt volts kb mb gb tb percent % $ dollar dollars cent cents euro euros eur usd gbp yen""".split()
#: words with a full stop that a name may go on after
TITLES = "mr. mrs. ms. dr. prof. st. jr. sr.".split()
_EXACT = 2  #: the reading of a question by its exact words, after the narrow (0) and the wide template (1)
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))


class Template(NamedTuple):
    """Texts with placeholders put in."""

    kind: np.ndarray  #: hash of each word, or the type of a placeholder
    open: np.ndarray  #: whether it is a placeholder
    value: np.ndarray  #: hash of what stands there in the text
    first: np.ndarray  #: where each document begins, and the length of all


def template(words: Words, wide: bool) -> Template:
    """The narrow or the wide template of texts."""
    n = len(words.hash)
    if not n:
        return Template(words.hash, np.zeros(0, bool), words.hash, words.first)
    digits = np.r_[0, np.cumsum((words.data >= 48) & (words.data <= 57), dtype=np.int64)]
    number = digits[words.end] > digits[words.start]
    head = words.data[words.start]
    after = words.data[np.minimum(words.start + 1, len(words.data) - 1)]
    name = ((head >= 65) & (head <= 90) | (head == 0xC3) & (after >= 0x80) & (after <= 0x9E)) & ~number
    begins = np.zeros(n, bool)
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    ends = np.isin(words.data[words.end - 1], np.frombuffer(b".!?:;", np.uint8))
    if not wide:
        name &= ~(begins | np.r_[True, ends[:-1]])
    unit = np.isin(words.hash, words_of(pa.array(UNITS)).hash)
    kind = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], words.hash)
    if not wide:
        return Template(kind, number | name | unit, mix(words.hash), words.first)
    ends &= ~(np.isin(words.hash, words_of(pa.array(TITLES)).hash) | (words.end - words.start == 2))
    new_line = words.data[np.maximum(words.start - 1, 0)] == 10
    begins |= np.r_[True, (kind[1:] != kind[:-1]) | ends[:-1]] | new_line | ~(number | name)
    at = np.flatnonzero(begins)
    within = np.arange(n) - np.repeat(at, np.diff(np.r_[at, n]))
    value = np.add.reduceat(mix(words.hash + within.astype(np.uint64)), at)
    return Template(kind[at], (number | name | unit)[at], value, np.searchsorted(at, words.first))


def _windows(batch: pa.RecordBatch, words: Words, wide: bool, wanted: np.ndarray | None) -> pa.RecordBatch:
    """Template windows of texts: id, place, hash and the hashed values of their placeholders."""
    kind, open_, value, first = template(words, wide)
    hashes = window_hashes(kind, WINDOW) ^ np.uint64(wide)
    filled = np.r_[0, np.cumsum(open_)]
    at = np.arange(len(hashes))
    doc = np.searchsorted(first, at, "right") - 1
    good = (at + WINDOW <= first[doc + 1]) & (filled[at + WINDOW] - filled[at] <= WINDOW - LITERALS)
    if wanted is not None and len(hashes):
        good &= wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
    at, doc = at[good], doc[good]
    values = value.view(np.int64)[open_]
    counts = filled[at + WINDOW] - filled[at]
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(filled[at], counts)
    slots = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(values[inner], pa.int64()))
    return _batch(batch["id"].take(pa.array(doc)), wide, at - first[doc], hashes[at], slots)


def _batch(ids: pa.Array, reading: int, place: np.ndarray, hashes: np.ndarray, slots: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array(np.full(len(ids), reading, np.int32)), pa.array(place, pa.int64()),
                                       pa.array(hashes.view(np.int64)), slots], ["id", "reading", "place", "window", "slots"])


def _whole_questions(batch: pa.RecordBatch, words: Words, found: set[int]) -> pa.RecordBatch:
    """One hash of all words for each text that has words but, not being among the ids found, no window."""
    size = np.diff(words.first)
    rows = [i for i, item in enumerate(batch["id"].to_pylist()) if size[i] and item not in found]
    hashes = [window_hashes(words.hash[words.first[i] : words.first[i + 1]], int(size[i]))[0] for i in rows]
    return _batch(batch["id"].take(pa.array(rows, pa.int64())), _EXACT, size[rows], np.array(hashes, np.uint64) ^ np.uint64(_EXACT), _no_slots(len(rows)))


def _exact(batch: pa.RecordBatch, words: Words, size: int, wanted: np.ndarray) -> pa.RecordBatch:
    """The first place in each text of every wanted run of ``size`` words."""
    hashes = window_hashes(words.hash, size) ^ np.uint64(_EXACT)
    at = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes)
    doc = np.searchsorted(words.first, at, "right") - 1
    within = at + size <= words.first[doc + 1]
    at, doc = at[within], doc[within]
    order = np.lexsort((at, hashes[at], doc))
    at, doc = at[order], doc[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (hashes[at[1:]] != hashes[at[:-1]])][: len(at)]
    at, doc = at[new], doc[new]
    return _batch(batch["id"].take(pa.array(doc)), _EXACT, np.zeros(len(at), np.int64), hashes[at], _no_slots(len(at)))


def _no_slots(n: int) -> pa.Array:
    return pa.array([[]] * n, pa.list_(pa.int64()))


def _table(texts: DataFrame, wanted: np.ndarray | None = None, sizes: list[int] | None = None) -> DataFrame:
    """Windows of questions, or those of documents that are wanted; sizes are those of questions without a window."""
    def cut(batches):
        for whole in batches:
            for at, n in byte_slices(whole["text"]):
                batch = whole.slice(at, n)
                words = words_of(batch["text"], lower=True)
                both = [_windows(batch, words, wide, wanted) for wide in (False, True)]
                yield from both
                if wanted is None:
                    yield _whole_questions(batch, words, {i for b in both for i in b["id"].to_pylist()})
                for size in sizes or ():
                    yield _exact(batch, words, size, wanted)

    return texts.mapInArrow(cut, "id long, reading int, place long, window long, slots array<long>")


def longest_match(hits: Iterable[tuple[int, int, list[int], list[int]]]) -> int:
    """The most windows of a question that a document has in the same order, with consistent values.

    A hit is a window's place in the document and in the question, and what fills its placeholders in the
    question and in the document. Hits at one distance are one alignment, which counts only if it is
    consistent as a whole. Where words were put in or left out, alignments follow each other.
    """
    values, places = {}, {}
    for place, asked_place, asked, found in hits:
        shift = place - asked_place
        places.setdefault(shift, set()).add(asked_place)
        known = values.setdefault(shift, {})
        if known is not None and any(known.setdefault(a, b) != b for a, b in zip(asked, found)):
            values[shift] = None
    runs = []  # of neighbouring windows: place in the document, first and last place in the question, distance
    for shift, some in places.items():
        if values[shift] is not None:
            some = sorted(some)
            cuts = [0, *(i for i in range(1, len(some)) if some[i] != some[i - 1] + 1), len(some)]
            runs += [(some[a] + shift, some[a], some[b - 1], shift) for a, b in zip(cuts, cuts[1:])]
    runs.sort()
    best = []
    for _, first, last, shift in runs:
        most, meant = last - first + 1, values[shift]
        for (_, _, end, other), (n, before) in zip(runs, best):
            begin = max(first, end + 1, end + other + 1 - shift)
            if n + last - begin + 1 > most and begin <= last and all(before.get(a, b) == b for a, b in values[shift].items()):
                most, meant = n + last - begin + 1, before | values[shift]
        best.append((most, meant))
    return max((n for n, _ in best), default=0)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id: str = "item_id", item_text: str = "text", share: float = 0.6) -> DataFrame:
    """One row per document and question found in it: id, item_id and overlap, the share of its windows.

    ``share`` of a question's windows must be found, in order and within a stretch of twice its length.
    Questions with no window (under WINDOW words, or nearly all placeholders) are found where all their words
    stand one after another, but for the case of A-Z. Null and empty texts are never found, nor are rows
    without an id. Rows that repeat an id are looked at together. Other columns are not read. The questions'
    hashes go to the tasks BLOCK at a time, with a pass over the documents for each block.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("string").alias("text"))
    asked = _table(items).toDF("item", "reading", "item_place", "window", "item_slots").checkpoint()
    sizes = [r[0] for r in asked.where(F.col("reading") == _EXACT).select("item_place").distinct().collect()]
    asked = asked.withColumn("item_place", F.when(F.col("reading") == _EXACT, 0).otherwise(F.col("item_place")))
    size = asked.groupBy("item", "reading").agg(F.count_distinct("item_place").alias("windows"))
    asked = asked.join(size, ["item", "reading"]).checkpoint()
    blocks = -(-asked.count() // BLOCK) or 1
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod("window", F.lit(blocks)) == block).select("window").distinct().toArrow()["window"]
        wanted = np.sort(part.to_numpy().view(np.uint64))
        if len(wanted):
            hits = _table(texts, wanted, sizes)
            found = hits if found is None else found.union(hits)
    if found is None:
        found = _table(texts.limit(0))
    # stretches of four times the question's length, each half over the next
    stretch = F.floor(F.col("place") / (2 * F.col("windows")))
    pairs = (found.drop("reading").join(asked, "window").withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
             .groupBy("id", "item", "reading", "stretch", "windows").agg(
                 F.size(F.collect_set("item_place")).alias("matched"),
                 F.collect_list(F.struct("place", "item_place", "item_slots", "slots")).alias("hits"))
             .where(F.col("matched") / F.col("windows") >= share).select("id", "item", "windows", "hits"))

    def align(batches):
        for batch in batches:
            matched = [longest_match(tuple(h.values()) for h in hits.as_py()) for hits in batch["hits"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["item"], pa.array(matched, pa.int64()), batch["windows"]],
                                             ["id", "item", "matched", "windows"])

    overlap = F.col("matched") / F.col("windows")
    return (pairs.mapInArrow(align, "id long, item long, matched long, windows long").where(overlap >= share)
            .groupBy("id", "item").agg(F.max(overlap).alias("overlap"))
            .select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "overlap"))
