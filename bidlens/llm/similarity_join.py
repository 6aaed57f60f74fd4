"""Groups of documents whose sets of word shingles overlap: a size-aware heavy-light join.

Two documents link when 100 * |A and B| >= percent * |A or B| for their sets of shingles. Pairs are found
by what linked sets must have in common:

* light sets, with few shingles: a linked set misses at most (1 - t) |A| shingles of A, so the sets
  that are left when that many are taken out of A are enumerated, and linked sets share one of them;
* heavy sets: shingles are put in the order of their hashes, and each run of a few neighbours (four at 85
  percent) among the first ``LISTS`` places has an inverted list. Up to about 120 shingles linked sets always
  share a run; for larger ones at the very threshold the chance that hashes hide it is some 1e-10, and
  less above it.

A set is light while enumerating it makes no more keys than its inverted lists would. Equal sets count
once. Documents on a common list form a family; only families' texts are read again, and each family is
compared exactly by scanning its inverted lists of shingles. Families over ``BLOCK`` shingles are cut into
blocks, of which every two meet in one task; a task reports one link for each document it joins, never
all pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.graph import connected_components
from bidlens.llm.storage import join_numbers, stored
from bidlens.llm.words import byte_slices, mix, window_hashes, words_of

LISTS = 80
BLOCK = 3_000_000


def run_length(percent: int) -> int:
    """Neighbours in a run: as many as linked sets surely share somewhere."""
    return max(1, percent // (100 - percent) - 1)


def light_limit(percent: int) -> int:
    """Shingles up to which a set is enumerated: while that makes no more keys than LISTS."""
    n = 1
    while sum(comb(n + 1, i) for i in range((100 - percent) * (n + 1) // 100 + 1)) <= LISTS:
        n += 1
    return n


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; a shorter text is one shingle."""
    words = words_of(texts, lower=True)
    windows = window_hashes(words.hash, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a < size:
            out.append(window_hashes(words.hash[a:b], b - a) if b > a else windows[:0])
            continue
        s = np.sort(windows[a : b - size + 1])
        out.append(s[np.r_[True, s[1:] != s[:-1]]])
    return out


def list_keys(s: np.ndarray, percent: int, limit: int) -> np.ndarray:
    """The lists on which a set of shingles stands."""
    keys = []
    if len(s) <= limit:
        spread, total = mix(s), mix(s).sum(dtype=np.uint64, keepdims=True)
        for gone in range((100 - percent) * len(s) // 100 + 1):
            if gone == 1:
                keys.append(total - spread)
            else:
                out = [spread[list(c)].sum(dtype=np.uint64) for c in combinations(range(len(s)), gone)]
                keys.append(total - np.array(out, np.uint64))
    if 100 * len(s) >= percent * (limit + 1):  # may link with a heavy set
        run = run_length(percent)
        keys.append(window_hashes(s[: LISTS + run - 1], run))
    return np.unique(np.concatenate(keys))


def linked_blocks(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number the linked groups within one family, comparing whole sets.

    Documents are compared with all others at once by scanning the lists of their shingles. It ends
    when all documents that were not scanned are in one group, so near copies need few scans.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    who = np.repeat(np.arange(n), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    lists = who[order]
    begins = np.searchsorted(token[order], np.arange(token.max() + 2))
    own = np.split(token, np.cumsum(sizes)[:-1])
    group, waiting = np.arange(n), np.ones(n, bool)
    while True:
        names, counts = np.unique(group[waiting], return_counts=True)
        if len(names) < 2:
            return group
        i = int(np.flatnonzero(waiting & (group != names[counts.argmax()]))[0])
        waiting[i] = False
        a, b = begins[own[i]], begins[own[i] + 1]
        at = np.repeat(a - np.r_[0, np.cumsum(b - a)[:-1]], b - a) + np.arange((b - a).sum())
        both = np.bincount(lists[at], minlength=n)
        linked = 100 * both >= percent * (sizes + sizes[i] - both)
        if linked.any():
            group[np.isin(group, group[linked])] = group[linked].min()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                   percent: int = 85) -> DataFrame:
    """One row per document: its id, n_shingles and component_id, the smallest id it is linked with.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle; null texts and texts without
    words have none and link with nothing. Rows without an id get their n_shingles and a null
    component_id and link with nothing. Rows that repeat an id are each judged by their own text. Other
    columns are not read.
    """
    limit = light_limit(percent)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def profile(batches):
        for whole in batches:
            for at, n in byte_slices(whole["text"]):
                batch = whole.slice(at, n)
                sets = shingle_sets(batch["text"], words)
                name = [int(mix(s).sum(dtype=np.uint64)) if len(s) else 0 for s in sets]
                check = [int(np.bitwise_xor.reduce(s * s)) if len(s) else 0 for s in sets]
                keys = [list_keys(s, percent, limit).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(np.array(name, np.uint64).view(np.int64)),
                     pa.array(np.array(check, np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate(keys))],
                    ["id", "n", "name", "check", "keys"])

    profiles = stored(rows.mapInArrow(profile, "id long, n long, name long, check long, keys array<long>"), "shingles")
    sets = (profiles.where("id is not null and n > 0").groupBy("name", "check")
            .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys")))
    on_lists = sets.select("id", F.explode("keys").alias("key"))
    edges = (on_lists.withColumn("first", F.min("id").over(Window.partitionBy("key")))
             .where("first < id").select("id", "first").distinct())
    families = connected_components(edges).toDF("id", "family")
    links = _links(rows, profiles, families, words, percent)
    groups = connected_components(links).toDF("id", "component_id")
    whole = (sets.select("name", "check", "id").join(groups, "id", "left")
             .select("name", "check", F.coalesce("component_id", "id").alias("component_id")))
    alone = F.when(F.col("n") == 0, F.col("id"))
    return (profiles.select("id", "n", "name", "check").join(whole, ["name", "check"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce(alone, "component_id")).alias("component_id")))


def _links(rows: DataFrame, profiles: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within families, compared exactly: one for each document and block that it is linked in."""
    sized = (families.join(profiles.select("id", "n"), "id").groupBy("id", "family").agg(F.max("n").alias("n"))).checkpoint()
    load = sized.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    bins = max(1, -(-(sized.agg(F.sum("n")).first()[0] or 0) // BLOCK)) * 2
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = (sized.join(load, "family").select("id", "family", "blocks", own.alias("own"),
                                                F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("id", "family",
                      F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(bins))).otherwise(F.col("family")).alias("task"),
                      F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                      (F.col("blocks") > 1).alias("cut")).checkpoint())

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("family")
        family, ids = table["family"].to_numpy(), table["id"].to_numpy()
        cuts = np.r_[0, np.flatnonzero(family[1:] != family[:-1]) + 1, len(family)]
        out = [np.zeros((2, 0), np.int64)]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            sets, texts = [], table["text"].slice(a, b - a).combine_chunks()
            for at, n in byte_slices(texts):
                sets += shingle_sets(texts.slice(at, n), words)
            full = np.array([i for i, s in enumerate(sets) if len(s)], int)
            if len(full) > 1:
                group = linked_blocks([sets[i] for i in full], percent)
                out.append(np.stack([ids[a:b][full], ids[a:b][full[group]]]))
        pairs = np.concatenate(out, axis=1)
        pairs = pairs[:, pairs[0] != pairs[1]]
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return (join_numbers(rows, placed, ["id"]).groupBy("task", "x", "y", "cut")
            .applyInArrow(compare, "a long, b long"))
