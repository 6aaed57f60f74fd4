"""Exact duplicates by a stream with state that never expires.

Every text is reduced to its digest, its row's id and the file it lies in (the locator). These small rows
are streamed through an aggregation by digest whose state Spark keeps in RocksDB, on disk, and backs up
in the shared folder: for each digest the largest id so far, its locator and the number of copies. A
restarted stream goes on from its last batch, and the state is then read as a table. Wherever a digest
was hit more than once, the texts themselves are compared with the text that stays; should texts differ
under one digest, they are grouped anew by whole text.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.storage import join_numbers
from bidlens.session import fresh_dir

_ROCKS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else every partition takes 4 MB ahead
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.maintenanceInterval": "5s",  # executors drop the state soon after the stream has ended
}


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def collect_copies(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Stream new rows (digest, id, locator) of a Parquet folder into the state; return all of it.

    Called again with the same ``state`` folder, it reads only files that came since.
    """
    with _settings(spark, _ROCKS):
        schema = "digest binary, id long, locator string"
        (spark.readStream.schema(schema).parquet(arrivals)
         .groupBy("digest").agg(F.max(F.struct("id", "locator")).alias("kept"), F.count("*").alias("copies"))
         .writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
        stored = spark.read.format("statestore").load(state)
    kept = stored.select("key.digest", "value.*").toDF("digest", "kept", "copies")
    return kept.select("digest", "copies", F.col("kept.id").alias("keep_id"), F.col("kept.locator").alias("locator"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Column | None = None) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept, text_sha256 and the kept row's locator.

    Texts are equal when identical; null counts as empty. The row with the largest id stays. A row without
    an id stays only if no copy has one, and then all such copies have kept true and a null keep_id. Rows
    that repeat the kept id and text are all kept. Other columns are not read. ``digest`` replaces the
    SHA-256 of ``text``, for instance by a shorter one; the result doesn't depend on it.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    sha = F.unhex(F.sha2(F.col("text"), 256))
    arrivals, state = fresh_dir(spark, "llm", "arrivals"), fresh_dir(spark, "llm", "copies")
    (rows.select((sha if digest is None else digest).alias("digest"), "id", F.input_file_name().alias("locator"), sha.alias("sha"))
     .write.parquet(arrivals))
    copies = collect_copies(spark, arrivals, state)
    seen = spark.read.parquet(arrivals).select("id", "digest", "sha")
    grouped = seen.join(copies, "digest")
    groups = grouped.select("id", "keep_id", F.col("copies").alias("group_size"), "sha", "locator")
    if different := _different(rows, copies, sha if digest is None else digest):
        again = different.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"),
                                              F.max_by("locator", "id").alias("locator"))
        alike = grouped.join(different.select("digest").distinct(), "digest", "left_anti")
        groups = (alike.select("id", "keep_id", F.col("copies").alias("group_size"), "sha", "locator")
                  .union(different.drop("locator").join(again, "text").select("id", "keep_id", "group_size", sha, "locator")))
    return groups.select(F.col("id").alias(id_col), "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("sha")).alias("text_sha256"), "locator")


def _different(rows: DataFrame, copies: DataFrame, digest: Column) -> DataFrame | None:
    """All rows of digests under which texts differ, or None: usually there are none."""
    hits = copies.where("copies > 1").select("digest", "keep_id").checkpoint()
    texts = rows.withColumn("locator", F.input_file_name()).withColumn("digest", digest)
    shared = join_numbers(texts, hits, ["digest"])
    kept = shared.where(F.col("id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.first("text").alias("kept_text"))
    wrong = shared.join(kept, "digest").where("text != kept_text").select("digest").distinct().checkpoint()
    return None if wrong.isEmpty() else texts.join(wrong, "digest")
