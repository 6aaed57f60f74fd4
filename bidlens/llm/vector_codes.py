"""Short codes for vectors: every vector is cut into parts, and each part names its nearest codebook entry.

The nearest entry is exact but rarely needs all distances. Each part lies in a coarse cell of a grid. For a
cell's box, an entry is dominated when even its least distance to the box is larger than another entry's
largest distance. What isn't dominated is found once for each cell and remembered, and only these entries
are then compared exactly with the parts in the cell.

Codebooks are improved in rounds: tasks add up the parts of each entry, Spark adds up the tasks' sums, and
only the codebooks reach the driver, whose size depends on the vectors' length alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.storage import join_numbers
from bidlens.llm.vectors import LONG, as_matrix, largest, whole_components

CELL = 32  #: side of a grid cell
REMEMBERED = 1 << 16  #: cells that a task remembers for each part


class Codebook:
    """The entries of one part, and for each grid cell seen the entries that may be nearest in it."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell, self.cells = entries, cell, {}

    def _candidates(self, corner: np.ndarray) -> np.ndarray:
        low = corner * self.cell - self.entries  # from each entry to the box's lower and upper faces
        high = low + (self.cell - 1)
        least = (np.maximum(np.maximum(low, -high), 0) ** 2).sum(axis=1)
        most = (np.maximum(abs(low), abs(high)) ** 2).sum(axis=1)
        return np.flatnonzero(least <= most.min())

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry of each part; the lower index wins a tie."""
        corners = parts // self.cell
        if parts.dtype == object:
            corners = corners.astype(np.int64)  # a long divided by the cell's side
        whole = np.ascontiguousarray(corners).view(np.dtype((np.void, corners.dtype.itemsize * corners.shape[1]))).ravel()
        _, first, which = np.unique(whole, return_index=True, return_inverse=True)
        if len(self.cells) > REMEMBERED:
            self.cells.clear()
        lists = []
        for at in first.tolist():
            key = whole[at].tobytes()
            if key not in self.cells:
                self.cells[key] = self._candidates(corners[at].astype(parts.dtype))
            lists.append(self.cells[key])
        # cells with equally many candidates are compared together
        sizes = np.array([len(x) for x in lists])
        index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), parts.dtype)
        for size in np.unique(sizes).tolist():
            of_size = np.flatnonzero(sizes == size)
            place = np.zeros(len(lists), np.int64)
            place[of_size] = np.arange(len(of_size))
            rows = np.flatnonzero(sizes[which] == size)
            near = np.stack([lists[i] for i in of_size])[place[which[rows]]]
            far = ((parts[rows, None, :] - self.entries[near]) ** 2).sum(axis=2)
            best = far.argmin(axis=1)
            index[rows], distance[rows] = near[np.arange(len(rows)), best], far[np.arange(len(rows)), best]
        return index, distance


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray, width: int):
    """Each batch with its parts and, for every part, the nearest entries and their distances."""
    top, exact = largest(books.reshape(len(books), -1)), {}
    for whole in batches:
        for at in range(0, whole.num_rows, 4096):
            batch = whole.slice(at, 4096)
            vectors = as_matrix(batch["vector"], width)
            # squared distances must fit a long; beyond that Python's own numbers take over
            kind = np.int64 if max(top, largest(vectors)) < 2**26 and width < 2**8 * len(books) else object
            if kind not in exact:
                exact[kind] = [Codebook(b.astype(kind)) for b in books]
            parts = vectors.astype(kind).reshape(batch.num_rows, len(books), -1)
            yield batch, parts, [book.nearest(parts[:, p]) for p, book in enumerate(exact[kind])]


def _improved(vectors: DataFrame, books: np.ndarray, width: int) -> np.ndarray:
    """Codebooks with each entry moved to the floored mean of its parts; unused entries stay."""
    def add_up(batches):
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, object)
        for _, parts, near in _coded(batches, books, width):
            for p, (index, _) in enumerate(near):
                counts[p] += np.bincount(index, minlength=books.shape[1])
                if parts.dtype != object:
                    part = np.zeros(books.shape[1:], np.int64)
                    np.add.at(part, index, parts[:, p])
                    sums[p] += part
                else:
                    for i, x in zip(index.tolist(), parts[:, p]):
                        sums[p, i] += x
        used = np.argwhere(counts)
        places = np.arange(books.shape[2])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used[:, 0], len(places))), pa.array(np.repeat(used[:, 1], len(places))),
             pa.array(np.tile(places, len(used))), pa.array(np.repeat(counts[tuple(used.T)], len(places))),
             pa.array([str(x) for i, j in used.tolist() for x in sums[i, j]], pa.string())], ["part", "entry", "place", "n", "total"])

    sums = vectors.select("vector").mapInArrow(add_up, "part long, entry long, place long, n long, total string")
    means = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    books = books.copy()
    for row in means.collect():
        books[row["part"], row["entry"], row["place"]] = int(row["total"]) // row["n"]
    return books


def vector_codes(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """One row per usable vector: its id, code, error, label_error and codebooks_sha256.

    Components count as floor(scale * x), so all results are exact. Vectors are cut into ``parts`` equal parts,
    each with a codebook that begins as that part of the vectors with the smallest ids and is improved
    ``rounds`` times. code holds two hex digits for each part's nearest entry, error the squared distances of
    all parts, and label_error the errors of all vectors with the same label, where null is a label too; errors
    beyond a long are given as the largest long. codebooks_sha256 is the digest of all final entries.

    Vectors that are null or hold a null or non-finite component give no row. Rows that repeat an id are
    coded each for itself, as are rows without an id; the latter come last when codebooks begin, and equal
    ids are put in the order of their vectors. Where lengths differ or can't be cut evenly, vectors are filled
    up with zeros. An empty table gives no rows. Other columns are not read.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry is named by two hex digits: take 1 to 256 entries")
    vectors = (rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole_components(rows, vector_col, scale).alias("vector"))
               .where("vector is not null"))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts
    begin = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()
    books = as_matrix(begin["vector"], width).reshape(len(begin), parts, -1).transpose(1, 0, 2) if len(begin) else np.zeros((parts, 1, width // parts), np.int64)
    for _ in range(rounds):
        books = _improved(vectors, books, width)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def code(batches):
        for batch, _, near in _coded(batches, books, width):
            names = np.stack([i for i, _ in near], axis=1).astype(np.uint8).tobytes().hex()
            error = sum(d.astype(object) if d.dtype == object else d for _, d in near)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], pa.array([names[i : i + 2 * parts] for i in range(0, len(names), 2 * parts)], pa.string()),
                 pa.array([min(LONG, int(e)) for e in error], pa.int64())], ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    coded = vectors.mapInArrow(code, f"id {kinds['id']}, label {kinds['label']}, code string, error long").checkpoint()
    key = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LONG).cast("decimal(38,0)")).cast("long")
    by_label = coded.groupBy("label").agg(total.alias("label_error")).select(key.alias("key"), "label_error").checkpoint()
    return (join_numbers(coded.withColumn("key", key), by_label, ["key"])
            .select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
