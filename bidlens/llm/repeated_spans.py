"""Removal of word sequences that already stood earlier in the corpus.

A window is a fixed number of consecutive words. Of every window's occurrences the first stays, in order
of document id and place, and the words that later ones cover are removed.

Only a small part of all windows goes through a shuffle. The smallest hash among the 8-word runs of a
window is its anchor: equal windows have equal anchors, and neighbouring windows mostly share one. Anchors
that occur at one place in the corpus clear all their windows. The hashes of the other windows are then
reduced to their first places. Both steps are counts and minima that Spark aggregates before it shuffles,
so a passage in a third of all documents is as cheap as any other. Rows are first written to a table with a
number for each, by which the results come back to them; ids only order the occurrences.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.storage import stored
from bidlens.llm.words import Words, byte_slices, window_hashes, window_starts, words_of

ANCHOR = 8


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word that begins each window, the window's anchor, and hashes of the 8-word runs."""
    runs = window_hashes(words.hash, ANCHOR)
    starts = window_starts(words, window)
    least, width, wanted = runs, 1, window - ANCHOR + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted and len(least) > wanted - width:
        least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    return starts, least[starts] if len(starts) else runs[:0], runs


def _distinct_anchors(words: Words, window: int):
    """Each document's distinct anchors: document, hash, places in it; and the anchor of each window."""
    starts, anchor, runs = _anchors(words, window)
    doc = np.searchsorted(words.first, starts, "right") - 1
    order = np.lexsort((anchor, doc))
    a, d = anchor[order], doc[order]
    new = np.r_[True, (a[1:] != a[:-1]) | (d[1:] != d[:-1])] if len(a) else np.zeros(0, bool)
    which = np.empty(len(a), np.int64)
    which[order] = np.cumsum(new) - 1
    return starts, doc, which, d[new], a[new], runs


def _several_places(words: Words, window: int, doc: np.ndarray, anchor: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Whether an anchor occurs more than once within its own document."""
    key = np.sort(runs[window_starts(words, ANCHOR)])
    common = key[1:][key[1:] == key[:-1]]  # occurs twice in this batch; then count by document
    out = np.zeros(len(anchor), bool)
    maybe = np.flatnonzero(np.isin(anchor, common))
    for i in maybe:
        a, b = words.first[doc[i]], words.first[doc[i] + 1] - ANCHOR + 1
        out[i] = np.count_nonzero(runs[a:b] == anchor[i]) > 1
    return out


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """One row per document: its id, n_words, n_removed and kept_text, the words that stay.

    Words are runs without ASCII white space; kept ones are joined by one space. Null and empty texts have
    no words. Rows without an id count as the earliest. Rows that share an id, or have none, are ordered as
    they are stored. Other columns are not read.
    """
    return _judged(docs, id_col, text_col, window, "kept_text string")


def repeated_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                     row_col: str | None = None) -> DataFrame:
    """Like remove_repeated, with kept_sha256 (lowercase hex, of UTF-8) in place of the text.

    ``row_col`` names a long that differs in all rows and never changes; without it, a numbered copy is stored.
    """
    return _judged(docs, id_col, text_col, window, "kept_sha256 string", row_col)


def _judged(docs: DataFrame, id_col: str, text_col: str, window: int, output: str, row_col: str | None = None) -> DataFrame:
    if window < 2 * ANCHOR:
        raise ValueError(f"a window needs {2 * ANCHOR} words at least")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"))
    if not row_col:
        texts = stored(texts, "numbered_texts")

    def slices(batches):
        for whole in batches:
            for at, n in byte_slices(whole["text"]):
                yield whole.slice(at, n)

    def anchors(batches):
        for batch in slices(batches):
            words = words_of(batch["text"])
            _, _, _, doc, anchor, runs = _distinct_anchors(words, window)
            at = np.arange(len(doc)) - np.searchsorted(doc, doc)
            twice = _several_places(words, window, doc, anchor, runs)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), batch["row"].take(pa.array(doc)),
                                              pa.array(at.astype(np.int32)), pa.array(twice)], ["anchor", "row", "at", "twice"])

    once = (texts.mapInArrow(anchors, "anchor long, row long, at int, twice boolean").groupBy("anchor")
            .agg(F.count("*").alias("n"), F.max("twice").alias("twice"), F.min("row").alias("row"), F.min("at").alias("at"))
            .where("n = 1 and not twice").groupBy("row").agg(F.collect_list("at").alias("clear")))
    marked = texts.join(once, "row", "left")

    def open_windows(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Windows whose anchor occurs elsewhere too: their first word and their document."""
        starts, doc, which, anchor_doc, _, _ = _distinct_anchors(words, window)
        clear = np.zeros(len(anchor_doc), bool)
        lists = batch["clear"].fill_null([]) if batch["clear"].null_count else batch["clear"]
        counts = np.diff(lists.offsets.to_numpy())
        begins = np.searchsorted(anchor_doc, np.arange(len(batch)))
        clear[np.repeat(begins, counts) + lists.flatten().to_numpy()] = True
        left = ~clear[which]
        return starts[left], doc[left]

    def windows(batches):
        for batch in slices(batches):
            words = words_of(batch["text"])
            start, doc = open_windows(batch, words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(window_hashes(words.hash, window)[start].view(np.int64)), batch["id"].take(pa.array(doc)), batch["row"].take(pa.array(doc)),
                 pa.array((start - words.first[doc]).astype(np.int32))], ["window", "id", "row", "start"])

    firsts = (marked.mapInArrow(windows, "window long, id long, row long, start int").groupBy("window")
              .agg(F.min(F.struct("id", "row", "start")).alias("p")).groupBy("p.row").agg(F.collect_list("p.start").alias("firsts")))

    def rewrite(batches):
        for batch in slices(batches):
            words = words_of(batch["text"])
            start, doc = open_windows(batch, words)
            lists = batch["firsts"].fill_null([]) if batch["firsts"].null_count else batch["firsts"]
            first = np.repeat(words.first[:-1], np.diff(lists.offsets.to_numpy())) + lists.flatten().to_numpy()
            later = start[~np.isin(start, first)]
            change = np.bincount(later, minlength=len(words.hash) + window + 1) - np.r_[
                np.zeros(window, int), np.bincount(later, minlength=len(words.hash) + 1)]
            gone = np.cumsum(change)[: len(words.hash)] > 0
            total = np.r_[0, np.cumsum(gone)][words.first]
            result = []
            for i in range(len(batch)):
                a, b = words.first[i], words.first[i + 1]
                keep = np.flatnonzero(~gone[a:b]) + a
                spans = zip(words.start[keep].tolist(), words.end[keep].tolist())
                kept = b" ".join(words.data[x:y].tobytes() for x, y in spans) if len(keep) else b""
                result.append(hashlib.sha256(kept).hexdigest() if "sha256" in output else kept.decode())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(words.first)), pa.array(np.diff(total)), pa.array(result, pa.string())],
                ["id", "n_words", "n_removed", output.split()[0]])

    judged = marked.join(firsts, "row", "left").mapInArrow(rewrite, f"id long, n_words long, n_removed long, {output}")
    return judged.withColumnRenamed("id", id_col)
