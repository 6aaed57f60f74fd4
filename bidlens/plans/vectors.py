"""Vector operators over the embeddings table: slicing, scaling, thresholding, PCA."""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.sources.tables import read_table

EMBEDDINGS = "embeddings"


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EMBEDDINGS)


def common_length_rows(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is non-null and has the most common length (ties: the longest).

    The length histogram is a tiny aggregate; its top entry is joined back as a
    one-row table, so no row leaves its partition.
    """
    lengths = (df.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("_len"))
               .agg(F.count(F.lit(1)).alias("_n")))
    top = lengths.agg(F.max(F.struct("_n", "_len")).alias("b")).select(F.col("b._len").alias("_len"))
    return df.where(F.col(column).isNotNull()).join(F.broadcast(top), F.size(column) == F.col("_len")).drop("_len")


def slice_vector(spark: SparkSession, data_dir: str, slots=(0, 7, 31, 63)) -> DataFrame:
    """Elements at the given 0-based positions, in order; null when the vector is null or too short."""
    emb = F.col("embedding")
    picked = F.array(*[emb[i].cast("double") for i in slots])
    ok = emb.isNotNull() & (F.size(emb) > F.lit(max(slots)))
    return _embeddings(spark, data_dir).select("vec_id", F.when(ok, picked).alias("sliced"))


def binarize(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """1.0 where an element is strictly above ``threshold``, else 0.0 (NaN gives 0.0)."""
    def above(x):
        return F.when(~F.isnan(x) & (x > F.lit(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))

    return _embeddings(spark, data_dir).select("vec_id", F.transform("embedding", above).alias("binary"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - mean) / sample stddev per position over rows of the common length; 0 when stddev is 0."""
    rows = common_length_rows(_embeddings(spark, data_dir)).select(
        "vec_id", array_to_vector(F.col("embedding").cast("array<double>")).alias("v"))
    scaler = StandardScaler(inputCol="v", outputCol="scaled_v", withMean=True, withStd=True).fit(rows)
    return scaler.transform(rows).select("vec_id", vector_to_array("scaled_v").alias("scaled"))


def pca(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Projection of the (uncentred) vectors on the top ``k`` principal components."""
    rows = common_length_rows(_embeddings(spark, data_dir)).select(
        "vec_id", array_to_vector(F.col("embedding").cast("array<double>")).alias("v"))
    model = PCA(inputCol="v", outputCol="p", k=k).fit(rows)
    return model.transform(rows).select("vec_id", vector_to_array("p").alias("projection"))
