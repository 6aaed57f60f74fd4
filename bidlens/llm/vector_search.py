"""Exact search for the vectors with the largest inner product, by MaxScore.

A vector is a document whose terms are its components, and a shard holds, for each term, the posting list of
its vectors. For each query a shard splits the terms by the most that each can add to a score:

* the non-essential terms together can't lift a vector to the k-th best score found so far;
* the essential ones are therefore traversed, for all vectors of a block at once.

What a vector has then, together with the most that the other terms can add, says whether it is still
competitive. Only competitive vectors are probed in the other terms, the most promising terms first, and the
rest are given up. Each shard returns its best k for each query, and these are merged.

Queries and vectors meet in pairs of a block of queries and a shard, so a task's memory is bounded by the
sizes of both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.vectors import LONG, as_matrix, largest, whole_components

SHARD = 1 << 16  #: most vectors of a shard, about
QUERIES = 1 << 13  #: most queries of a block, about
POSTINGS = 2048  #: vectors that are scored at once
PROBES = 8  #: terms that are probed at once


class Shard:
    """Posting lists of some vectors, with the least and largest weight of every term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.postings = ids, np.ascontiguousarray(vectors.T)
        self.least, self.most = vectors.min(axis=0), vectors.max(axis=0)

    def best(self, query: np.ndarray, k: int, own: int) -> list[tuple[int, int]]:
        """The k largest scores and their ids, but for the query's own id; the smaller id wins a tie."""
        bounds = np.maximum(np.maximum(query * self.least, query * self.most), 0)
        order = np.argsort(-bounds, kind="stable")
        left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # the most that the terms from here on add
        found: list[tuple[int, int]] = []  # (-score, id), best first
        for at in range(0, len(self.ids), POSTINGS):
            ids = self.ids[at : at + POSTINGS]
            full = len(found) == k
            needed = -found[-1][0] if full else 0
            essential = int((left >= needed).sum()) if full else len(order)
            essential = min(essential, len(order))
            terms = order[:essential]
            score = query[terms] @ self.postings[terms, at : at + POSTINGS]
            alive = np.flatnonzero(ids != own)
            score = score[alive]
            while full:
                competitive = score + left[essential] >= needed
                alive, score = alive[competitive], score[competitive]
                if essential == len(order) or not len(alive):
                    break
                terms = order[essential : essential + PROBES]
                score = score + query[terms] @ self.postings[np.ix_(terms, at + alive)]
                essential += len(terms)
            if score.dtype == object:
                score = np.maximum(np.minimum(score, LONG), -LONG - 1)
            if len(alive) > 8 * k:  # ties with the k-th best stay
                cut = np.partition(-score, k - 1)[k - 1]
                alive, score = alive[-score <= cut], score[-score <= cut]
            found = sorted(found + list(zip((-score).tolist(), ids[alive].tolist())))[:k]
        return [(-int(s), i) for s, i in found]


def most_similar(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The k vectors with the largest inner product for every query: query_id, rank, vec_id, score.

    Components count as floor(scale * x), so scores are whole numbers and exact; one beyond a long counts as the
    nearest long. Ties go to the smaller id. Rows without an id, and vectors that are null or hold a null
    or non-finite component, take no part. A shorter vector counts as one with zeros at its end. Of rows
    that repeat an id, only the greatest vector counts, on either side; no query finds its own id. With no more
    than k other vectors all are returned; an empty table gives no rows. Other columns are not read.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_col).cast("long").alias("id"), whole_components(rows, vector_col, scale).alias("vector"))
                .where("id is not null and vector is not null").groupBy("id").agg(F.max("vector").alias("vector")))

    vectors, queries = usable(vectors).checkpoint(), usable(queries).checkpoint()
    n, wanted = vectors.count(), queries.count()
    shards = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // SHARD))
    blocks = max(1, -(-wanted // QUERIES))

    def deal(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)).groupBy("shard", "block")

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        width = max((int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (found, asked) if len(t)), default=0)
        there, wanted = as_matrix(found["vector"], width), as_matrix(asked["vector"], width)
        # doubles are exact up to 2^53; beyond that Python's own numbers take over
        kind = np.float64 if largest(there) * largest(wanted) * width < 2**52 else object
        rows = []
        if len(found):
            shard = Shard(found["id"].to_numpy(), there.astype(kind))
            for own, query in zip(asked["id"].to_pylist(), wanted.astype(kind)):
                rows += [(own, i, s) for s, i in shard.best(query, k, own)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 3)], ["query_id", "vec_id", "score"])

    found = (deal(vectors, "shard", shards, "block", blocks).cogroup(deal(queries, "block", blocks, "shard", shards))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
