"""Jobs over the text tables of a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.decontamination import contaminated
from bidlens.llm.exact_dedup import exact_groups
from bidlens.llm.main_text import extract_pages
from bidlens.llm.mixing import mixed
from bidlens.llm.perspectives import perspectives
from bidlens.llm.phrases import phrases
from bidlens.llm.quality import quality_scores
from bidlens.llm.repeated_spans import repeated_digests
from bidlens.llm.similarity_join import similar_groups
from bidlens.llm.storage import join_numbers, numbered_table, stored
from bidlens.llm.surrogates import replace_personal_data
from bidlens.llm.toxicity import toxicity_scores
from bidlens.llm.vector_codes import vector_codes as coded_vectors
from bidlens.llm.vector_search import most_similar
from bidlens.sources.tables import read_table


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, marked held_out, lends no labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = stored(read_table(spark, data_dir, "labels").where("doc_id is not null and toxic is not null").where(~held_out)
                    .select("doc_id", "toxic"), "toxic_labels")
    scores = toxicity_scores(docs, join_numbers(docs.select("doc_id", "text"), labels, ["doc_id"]))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from its text and its metadata."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 20-word passages that stood earlier, as a digest."""
    return repeated_digests(numbered_table(spark, data_dir, "documents", "row"), row_col="row")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, data_dir, "pages"))


def dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text, once for each participant."""
    return perspectives(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in a mix of the sources by smoothed size."""
    return mixed(read_table(spark, data_dir, "documents").select("doc_id", "source"))


def without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced; set bidlens.surrogates.key to a secret of your own."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), spark.conf.get("bidlens.surrogates.key", "bidlens"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and the one that stays."""
    return exact_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain questions of the benchmark, also with other numbers or names."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar vectors to every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return most_similar(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as 16 codebook entries, with the error of the code."""
    return coded_vectors(read_table(spark, data_dir, "embeddings"))


def strong_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases(read_table(spark, data_dir, "documents"))
