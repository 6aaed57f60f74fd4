"""Click models as Spark ML pipelines over the cleaned impression table.

All four models read the same cleaned columns: seven categorical features and the
interest token array. Fitting is distributed by Spark ML (one multi-column indexer,
one multi-column encoder, an aggregate per solver iteration); what reaches the driver
is the model itself (category labels, coefficients, tree), never the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.feature import PCA, StandardScaler, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions import click_weight
from bidlens.lookups import (
    CLICK_WEIGHT_RATIO,
    LR_MAX_ITER,
    LR_REG_PARAM,
    LR_THRESHOLD,
    SCALED_LR_REG_PARAM,
)
from bidlens.operators.features import (
    category_text,
    fit_string_indexer,
    index_assembler,
    interest_vectorizer,
    one_hot_encoder,
    onehot_assembler,
    string_indexer,
)
from bidlens.schema import FEATURES

LABEL = "label_d"
WEIGHT = "weights"

# Solvers keep their rows in memory; a task reads about this much of them at most.
DENSE_BYTES = 128 << 20


def training_frame(cleaned: DataFrame, ratio: float = CLICK_WEIGHT_RATIO) -> DataFrame:
    """Cleaned rows with features as text, a double label and class weights."""
    return cleaned.withColumns({
        **{c: category_text(c) for c in FEATURES},
        LABEL: F.col("label").cast("double"),
        WEIGHT: click_weight("label", ratio),
    })


def scoring_frame(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with features as text, ready for a fitted pipeline."""
    return cleaned.withColumns({c: category_text(c) for c in FEATURES})


def logistic_onehot(max_iter: int = LR_MAX_ITER, reg: float = LR_REG_PARAM,
                    threshold: float = LR_THRESHOLD, tol: float = 1e-6) -> Pipeline:
    """The main click model: one-hot features, weighted L2 logistic regression."""
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, maxIter=max_iter,
                            regParam=reg, elasticNetParam=0.0, threshold=threshold, tol=tol,
                            standardization=True, fitIntercept=True)
    return Pipeline(stages=[string_indexer(), one_hot_encoder(), interest_vectorizer(), onehot_assembler(), lr])


def logistic_scaled(max_iter: int = LR_MAX_ITER, reg: float = SCALED_LR_REG_PARAM) -> Pipeline:
    """Alternative model: standardised category indices, weighted L2 logistic regression."""
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, maxIter=max_iter,
                            regParam=reg, elasticNetParam=0.0, threshold=0.5)
    return Pipeline(stages=[string_indexer(), interest_vectorizer(), index_assembler(output="raw_features"),
                            scaler, lr])


def naive_bayes() -> Pipeline:
    """Weighted multinomial naive Bayes on category indices and flags read as counts."""
    nb = NaiveBayes(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, smoothing=1.0,
                    modelType="multinomial")
    return Pipeline(stages=[string_indexer(), interest_vectorizer(), index_assembler(), nb])


def decision_tree(seed: int = 11) -> Pipeline:
    """Unweighted Gini tree (depth 5, 32 bins) on 10 principal components of the
    category-indexed feature vector."""
    vi = VectorIndexer(inputCol="raw_features", outputCol="indexed_features", maxCategories=10,
                       handleInvalid="keep")
    pca = PCA(inputCol="indexed_features", outputCol="features", k=10)
    dt = DecisionTreeClassifier(featuresCol="features", labelCol=LABEL, impurity="gini", maxDepth=5,
                                maxBins=32, seed=seed)
    return Pipeline(stages=[string_indexer(), interest_vectorizer(), index_assembler(output="raw_features"),
                            vi, pca, dt])


@contextmanager
def cached(*frames: DataFrame) -> Iterator[list[DataFrame]]:
    """Keep frames in memory, or on disk where that is full, while several models read them.

    What is computed from them must be written or collected before the end.
    """
    kept = [f.persist(StorageLevel.MEMORY_AND_DISK) for f in frames]
    try:
        yield kept
    finally:
        for f in kept:
            f.unpersist()


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a pipeline whose last stage is an iterative estimator (see ``fit_each``)."""
    return fit_each(pipeline, train, [{}])[0]


def spread(rows: DataFrame, width: int, at_most: int | None = None) -> DataFrame:
    """Deal rows out anew where dense vectors of ``width`` numbers would make a partition over ``DENSE_BYTES``.

    The fullest partition counts: files are read in whole row groups, so some partitions may hold all rows and others none.
    ``at_most`` is for rows that are passed on and not kept: so many partitions are enough, unless there were more before.
    """
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).count()
    most, n, filled = sizes.agg(F.max("count"), F.sum("count"), F.count("count")).first()
    if (most or 0) * width * 8 <= DENSE_BYTES:
        return rows
    parts = -(-n * width * 8 // DENSE_BYTES)
    return rows.repartition(parts if at_most is None else min(parts, max(at_most, filled)))


def fit_each(pipeline: Pipeline, train: DataFrame, settings: Sequence[dict[str, object]]) -> list[PipelineModel]:
    """Fit a pipeline once for each of ``settings``, which are parameters of its last stage by name.

    The encoders up to the assembled vector are fitted first; the sparse rows they produce are persisted with only
    the columns that later stages read (memory, then disk), so every later pass reads
    the cached vectors instead of re-running the scan, cleaning and encoding. Stages after that, such as a scaler, may fill
    every slot: what they make is not kept here, and is dealt out in partitions of bounded size. A lost
    cache block is recomputed from its lineage.

    A pipeline of the estimator alone reads ``train`` as it is: rows that are encoded, and kept by the caller.
    """
    *stages, estimator = pipeline.getStages()

    def solve(rows: DataFrame) -> list[Model]:
        return [estimator.copy({estimator.getParam(k): v for k, v in s.items()}).fit(rows) for s in settings]

    if not stages:
        return [PipelineModel(stages=[m]) for m in solve(train)]
    fitted = [fit_string_indexer(train, s.getInputCols(), s.getHandleInvalid()) if isinstance(s, StringIndexer) else s
              for s in stages]
    encoders = 1 + max(i for i, s in enumerate(stages) if isinstance(s, VectorAssembler))
    encoder = Pipeline(stages=fitted[:encoders]).fit(train)
    cols = [stages[encoders - 1].getOutputCol(), estimator.getLabelCol()]
    if estimator.hasParam("weightCol") and estimator.isDefined("weightCol") and estimator.getOrDefault("weightCol"):
        cols.append(estimator.getOrDefault("weightCol"))
    with cached(encoder.transform(train).select(*cols)) as (rows,):
        further = Pipeline(stages=fitted[encoders:]).fit(rows)
        if further.stages:
            first = further.transform(rows).select(estimator.getFeaturesCol()).first()
            rows = further.transform(spread(rows, first[0].size if first else 0))
        models = solve(rows)
    return [PipelineModel(stages=encoder.stages + further.stages + [m]) for m in models]


def predictions(model: PipelineModel, rows: DataFrame, keep=("impid",)) -> DataFrame:
    """keep columns, click probability and predicted class of each row."""
    out = model.transform(rows)
    return out.select(*keep, vector_to_array(F.col("probability"))[1].alias("probability"),
                      F.col("prediction").cast("double").alias("prediction"))
