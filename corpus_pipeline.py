"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

``run(spark, data_dir)`` applies STAGES in order to the documents table. Each stage's result is written to
the cluster's shared folder and read again, so a later failure doesn't repeat earlier stages' work. Rows are told
apart even where they share an id or have none. Null texts are empty; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.decontamination import contaminated
from bidlens.llm.exact_dedup import exact_groups
from bidlens.llm.mixing import mixed
from bidlens.llm.quality import quality_scores
from bidlens.llm.similarity_join import similar_groups
from bidlens.llm.storage import join_numbers, stored
from bidlens.sources.tables import read_table


KEY = "row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of their own for each row: the id, or a number below all ids where that is null or repeated."""
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("doc_id is null or rows > 1").select("doc_id").checkpoint()
    if ids.isEmpty():
        return docs.withColumn(KEY, F.col("doc_id"))
    numbered = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered_documents")
    below = min(0, docs.agg(F.min("doc_id")).first()[0] or 0)
    marked = join_numbers(numbered, ids.where("doc_id is not null").withColumn("again", F.lit(True)), ["doc_id"], "left")
    unique = F.col("doc_id").isNotNull() & F.col("again").isNull()
    return marked.withColumn(KEY, F.when(unique, F.col("doc_id")).otherwise(below - 1 - F.col("row"))).select(*docs.columns, KEY)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """All keyed rows but the rejected ones, without their keys."""
    return join_numbers(docs, stored(rejected.select(KEY).distinct(), "rejected"), [KEY], "left_anti").drop(KEY).select(
        [c for c in docs.columns if c != KEY])


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps. Rows that share an id, or have none, lend it no label."""
    docs, labels = keyed(docs), read_table(spark, data_dir, "labels").withColumnRenamed("doc_id", KEY)
    return _without(docs, quality_scores(docs, labels, KEY).where("not keep"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with identical texts."""
    docs = keyed(docs)
    return _without(docs, exact_groups(docs, KEY).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    docs = keyed(docs)
    return _without(docs, similar_groups(docs, KEY, words=5, percent=80).where(F.col("component_id") != F.col(KEY)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no question of the benchmark."""
    docs = keyed(docs)
    return _without(docs, contaminated(docs, read_table(spark, data_dir, "benchmark"), KEY))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their places in the mix, in its order."""
    return mixed(docs).repartitionByRange("mix_slot").sortWithinPartitions("mix_slot", F.xxhash64("doc_id"))


STAGES = [
    ("quality classifier", reject_poor),
    ("exact deduplication", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
