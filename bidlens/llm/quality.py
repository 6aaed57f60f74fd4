"""Quality scores by co-training a classifier of the text and one of the page's metadata.

The text view holds shares of kinds of characters, word lengths and repetition; the metadata view holds
source, language and stated length. Each round fits both views, and rows without a label of which one
view is sure go to the other as further examples. In the end both views' scores are calibrated and
combined on labelled rows that the views were not fitted on, and every document is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from bidlens.llm.storage import stored
from bidlens.llm.words import byte_slices, mix, words_of

ROUNDS = 3
SURE = 0.98
#: bytes that count as one kind: lower and upper case, digits, ends of sentences, separators, marks of emphasis, other signs
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-", b"|/\\_=<>{}[]()", b"!",
         b"#$%&*+@^~`", b"\n"]
_KIND = np.zeros(256, np.uint8)
for _i, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _i + 1


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; an empty text gives zeros."""
    words = words_of(texts, lower=True)
    rows, n = len(texts), np.maximum(np.diff(words.first), 1)
    doc = words.documents()
    ends = np.r_[words.start, len(words.data)][words.first]
    size = np.maximum(np.diff(ends), 1)
    kinds = np.stack([np.diff(np.r_[0, np.cumsum(_KIND[words.data] == k + 1, dtype=np.int64)][ends]) for k in range(len(KINDS))], axis=1)
    same = np.r_[False, (words.hash[1:] == words.hash[:-1]) & (doc[1:] == doc[:-1])] if len(doc) else np.zeros(0, bool)
    _, at = np.unique(mix(words.hash ^ mix(doc.astype(np.uint64) + np.uint64(1))), return_index=True)  # a word of one text
    fresh = np.bincount(doc[at], minlength=rows)
    length = np.bincount(doc, words.end - words.start, minlength=rows)
    return np.column_stack([kinds / size[:, None], np.bincount(doc, same, minlength=rows) / n, fresh / n,
                            length / n / 10, np.log1p(np.diff(words.first)) / 10])


def _category(docs: DataFrame, column: str) -> Column:
    """A column as text; numbers by their powers of two."""
    value = F.col(column)
    if isinstance(docs.schema[column].dataType, NumericType):
        value = F.floor(F.log2(F.greatest(value, F.lit(1))))
    return F.coalesce(value.cast("string"), F.lit(""))


def _views(docs: DataFrame, id_col: str, text_col: str, metadata: list[str]) -> DataFrame:
    """Columns id, text_view (array) and the metadata as strings or numbers."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       *[_category(docs, c).alias(f"m{i}") for i, c in enumerate(metadata)])
    names = [c for c in rows.columns if c != "text"]

    def measure(batches):
        for whole in batches:
            for at, n in byte_slices(whole["text"]):
                batch = whole.slice(at, n)
                x = text_features(batch["text"])
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), lists], [*names, "text_view"])

    fields = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in names)
    return rows.mapInArrow(measure, f"{fields}, text_view array<double>")


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=view, labelCol="good", weightCol="weight", regParam=1e-3, maxIter=30).fit(rows)


def _chance(model: LogisticRegressionModel, rows: DataFrame, view: str, name: str) -> DataFrame:
    model = model.copy().setFeaturesCol(view).setPredictionCol("").setRawPredictionCol("").setProbabilityCol("p")
    return model.transform(rows).withColumn(name, vector_to_array("p")[1]).drop("p")


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", metadata: tuple[str, ...] = ("source", "lang", "n_chars")) -> DataFrame:
    """One row per document: its id, text_score, page_score, score (0 to 1) and keep, whether score >= 0.5.

    ``labels`` has the id and a label, 1 for good, 0 for poor; others are ignored. A quarter of the labelled
    rows calibrates. Null texts count as empty, null metadata as a value of its own. Rows without an id are
    scored but lend no label; a repeated id is scored once for each of its rows. With labels of one kind
    only, all scores are that label; without labels they are 1, so that nothing is rejected.
    """
    views = _views(docs, id_col, text_col, list(metadata))
    hashed = FeatureHasher(inputCols=[f"m{i}" for i in range(len(metadata))], outputCol="page_view", numFeatures=512)
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("good"))
    table = stored(views.select("id", "text_view", *[f"m{i}" for i in range(len(metadata))]).join(known, "id", "left"), "views")
    rows = hashed.transform(table.withColumn("text_view", array_to_vector("text_view"))).withColumn("weight", F.lit(1.0))
    apart = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    seen = rows.where(F.col("good").isNotNull() & ~apart)
    kinds = {r[0]: r[1] for r in seen.groupBy("good").count().collect()}
    if len(kinds) < 2:
        only = F.lit(float(next(iter(kinds), 1)))
        return rows.select(F.col("id").alias(id_col), only.alias("text_score"), only.alias("page_score"), only.alias("score"), (only >= 0.5).alias("keep"))
    unknown = rows.where("good is null").drop("good")
    examples = {"text_view": seen, "page_view": seen}
    for _ in range(ROUNDS):
        models = {view: _fit(examples[view], view) for view in examples}
        for view, other in (("text_view", "page_view"), ("page_view", "text_view")):
            judged = _chance(models[view], unknown, view, "chance").where((F.col("chance") >= SURE) | (F.col("chance") <= 1 - SURE))
            pseudo = judged.withColumn("good", F.round("chance")).withColumn("weight", F.lit(0.2)).select(seen.columns)
            examples[other] = seen.union(pseudo)
    scored = rows
    for view, name in (("text_view", "text_score"), ("page_view", "page_score")):
        scored = _chance(models[view], scored, view, name)
    log_odds = F.array(*[F.log((F.col(c) + 1e-6) / (1 - F.col(c) + 1e-6)) for c in ("text_score", "page_score")])
    scored = scored.select("id", "good", "weight", "text_score", "page_score", array_to_vector(log_odds).alias("odds"))
    held = scored.where(F.col("good").isNotNull() & apart)
    if held.select("good").distinct().count() < 2:
        held = scored.where("good is not null")
    scored = _chance(_fit(held, "odds"), scored, "odds", "score")
    return scored.select(F.col("id").alias(id_col), "text_score", "page_score", "score", (F.col("score") >= 0.5).alias("keep"))
