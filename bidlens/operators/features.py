"""Feature encoding with Spark ML stages.

Seven categorical features are indexed by frequency (``StringIndexer``, one
multi-column stage), optionally one-hot encoded (``OneHotEncoder``, one stage), and
assembled with the 157 interest flags. The flags come straight from the token array
through a fixed-vocabulary ``CountVectorizerModel`` (binary), so the 157 flag columns
never have to be materialised for training.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    OneHotEncoder,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.lookups import INTEREST_VOCABULARY
from bidlens.operators.frequency import hot_keys, salted_join
from bidlens.operators.ordered import running_totals
from bidlens.operators.profiling import stack_columns
from bidlens.schema import FEATURES

INDEX_SUFFIX = "_idx"
ONEHOT_SUFFIX = "_vec"
INTERESTS_VECTOR = "interests_vec"

# A feature's dictionary is broadcast up to this many values (some 50 MB).
BROADCAST_VALUES = 1_000_000


# Category text is indexed with this prefix: Spark ML names one-hot slots after the
# category labels and rejects an empty name, while the empty string is a real value
# here. A prefix shared by every value keeps the tie order (by text) unchanged.
CATEGORY_PREFIX = "="


def category_text(c) -> F.Column:
    """The text that the indexers see for a feature value (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(CATEGORY_PREFIX), c.cast("string"))


def as_text(df: DataFrame, columns=FEATURES) -> DataFrame:
    """Replace the feature columns by their indexer text (doubles as Spark casts them)."""
    return df.withColumns({c: category_text(c) for c in columns})


def string_indexer(columns=FEATURES, handle_invalid: str = "keep") -> StringIndexer:
    """Frequency-ordered indices (ties by text); null and unseen map to n with 'keep'."""
    return StringIndexer(inputCols=list(columns), outputCols=[c + INDEX_SUFFIX for c in columns],
                         handleInvalid=handle_invalid, stringOrderType="frequencyDesc")


def fit_string_indexer(df: DataFrame, columns=FEATURES, handle_invalid: str = "keep") -> PipelineModel:
    """What ``string_indexer`` fits, one stage for each column, from one distributed count and sort.

    Only the label lists reach the driver: the distinct values of each column, which the model holds.
    """
    counts = stack_columns(df, columns).where(F.col("value").isNotNull()).groupBy("feature", "value").count()
    ordered = counts.orderBy("feature", F.desc("count"), "value").select("feature", "value").toArrow()
    labels = {c: [] for c in columns}
    for feature, value in zip(ordered["feature"].to_pylist(), ordered["value"].to_pylist()):
        labels[feature].append(value)
    return PipelineModel(stages=[StringIndexerModel.from_labels(labels[c], c, c + INDEX_SUFFIX, handle_invalid) for c in columns])


def one_hot_encoder(columns=FEATURES) -> OneHotEncoder:
    """Index to indicator vector of width n + 1; the last slot holds null and unseen values."""
    return OneHotEncoder(inputCols=[c + INDEX_SUFFIX for c in columns],
                         outputCols=[c + ONEHOT_SUFFIX for c in columns], handleInvalid="keep")


def interest_vectorizer(tokens: str = "interests", vocabulary=None) -> CountVectorizerModel:
    """0/1 sparse vector of the vocabulary codes present in a token array."""
    vocabulary = INTEREST_VOCABULARY if vocabulary is None else list(vocabulary)
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tokens, outputCol=INTERESTS_VECTOR,
                                                binary=True)


def onehot_assembler(columns=FEATURES, output: str = "features") -> VectorAssembler:
    """Seven one-hot blocks followed by the interest flags."""
    return VectorAssembler(inputCols=[c + ONEHOT_SUFFIX for c in columns] + [INTERESTS_VECTOR],
                           outputCol=output)


def index_assembler(columns=FEATURES, output: str = "features") -> VectorAssembler:
    """Seven category indices followed by the interest flags (164 slots)."""
    return VectorAssembler(inputCols=[c + INDEX_SUFFIX for c in columns] + [INTERESTS_VECTOR],
                           outputCol=output)


def string_index_table(cleaned: DataFrame, columns=FEATURES) -> DataFrame:
    """The indices that ``string_indexer`` fits, as a table: feature, value, index, n_rows.

    Per feature, non-null values get 0, 1, ... by descending row count, ties by
    ascending text; one more row per feature holds null with index n. The ranking uses
    range-partitioned running counts, so a feature with millions of distinct values
    (such as a continuous price) is not ranked inside one task.
    """
    counts = (stack_columns(cleaned, columns).groupBy("feature", "value")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    # Values may carry the indexer prefix (see ``as_text``); report them without it. The
    # distinct-value counts feed two uses; checkpointing them keeps the log to one scan.
    counts = counts.withColumn("value", F.regexp_replace("value", "^" + CATEGORY_PREFIX, "")).checkpoint(eager=True)
    values = counts.where(F.col("value").isNotNull()).withColumn("one", F.lit(1))
    ranked = running_totals(values, ["feature"], [F.col("n_rows").desc(), F.col("value").asc()], ["one"])
    indexed = ranked.select("feature", "value", (F.col("cum_one") - 1).cast("double").alias("index"), "n_rows")
    per_feature = counts.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.sum(F.when(F.col("value").isNull(), F.col("n_rows")).otherwise(0)).alias("null_rows"))
    nulls = per_feature.select("feature", F.lit(None).cast("string").alias("value"),
                               F.col("n").cast("double").alias("index"),
                               F.col("null_rows").cast("bigint").alias("n_rows"))
    return indexed.unionByName(nulls)


def with_indices(cleaned: DataFrame, columns=FEATURES) -> tuple[DataFrame, dict[str, int]]:
    """Add each feature's ``string_index_table`` index to the rows, and return the number of values per feature.

    ``cleaned`` has its features as text (see ``as_text``). Null values get index n. The dictionaries stay
    distributed: only their sizes reach the driver. A dictionary is broadcast if it is counted to be small,
    otherwise rows and dictionary are shuffled on the value, the rows of frequent values spread over many tasks.
    """
    table = string_index_table(cleaned, columns).checkpoint(eager=True)
    sizes = {r["feature"]: int(r["index"]) for r in table.where(F.col("value").isNull()).collect()}
    rows = cleaned
    for c in columns:
        own = table.where((F.col("feature") == c) & F.col("value").isNotNull())
        values = own.select(category_text("value").alias(c), F.col("index").alias(c + INDEX_SUFFIX))
        if sizes.get(c, 0) <= BROADCAST_VALUES:
            rows = rows.join(F.broadcast(values), c, "left")
        else:
            counts = own.select(category_text("value").alias(c), F.col("n_rows").alias("n"))
            rows = salted_join(rows, values, c, "left", hot_keys(counts, c))
        rows = rows.withColumn(c + INDEX_SUFFIX, F.coalesce(F.col(c + INDEX_SUFFIX), F.lit(float(sizes.get(c, 0)))))
    return rows, sizes


def dense_array(vector_col: str) -> F.Column:
    """An ML vector column as array<double>."""
    return vector_to_array(F.col(vector_col), "float64")
