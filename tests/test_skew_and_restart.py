"""Hot keys and restarts: results independent of partitioning, skew split, exactly-once output."""

import os

from pyspark.sql import functions as F

from bidlens.operators.frequency import collapse_rare, join_frequency
from bidlens.plans import workflows as W
from bidlens.streaming import scoring


def _skewed(spark, n=30000):
    # Made-up rows: one publisher holds a third of them, the rest spread over 500 ids.
    return spark.range(n).select(
        F.concat(F.lit("imp-"), F.col("id").cast("string")).alias("impid"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("p"), (F.col("id") % 500).cast("string")))
        .alias("publisher"))


def test_results_do_not_depend_on_partitioning(spark):
    base = _skewed(spark)
    outs = []
    for parts in (1, 7):
        df = base.repartition(parts)
        outs.append((sorted(collapse_rare(df, "publisher", 50).collect()),
                     sorted(join_frequency(df, "publisher").collect())))
    assert outs[0] == outs[1]
    freq = dict((r["publisher"], r["n"]) for r in outs[0][1])
    assert freq["hot"] == 10000


def test_hot_key_rows_are_spread_over_tasks(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = _skewed(spark, 60000).repartition(8)
        out = join_frequency(df, "publisher")
        hot = out.where(F.col("publisher") == "hot").select(F.spark_partition_id().alias("p"), "n")
        per_task = {r["p"]: r["count"] for r in hot.groupBy("p").count().collect()}
        assert sum(per_task.values()) == 20000
        assert {r["n"] for r in hot.select("n").distinct().collect()} == {20000}
        assert len(per_task) >= 4 and max(per_task.values()) <= 20000 / 2
        assert "SortMergeJoin" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_stream_scoring_restart_is_exactly_once(spark, sf0001, scratch):
    model_dir = W.saved_click_model(spark, sf0001, 100, train=True)
    messages = spark.read.parquet(f"{sf0001}/score_requests.parquet")
    src = os.path.join(scratch, "src")
    ordered = messages.orderBy("msg_offset").collect()
    half = len(ordered) // 2
    for i, chunk in enumerate((ordered[:half], ordered[half:])):
        spark.createDataFrame(chunk, messages.schema).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    os.symlink(os.path.join(src, "part0"), os.path.join(feed, "part0"))
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    files = os.path.join(feed, "*", "*.parquet")
    first = scoring.run(spark, files, messages.schema, model_dir, out, cp).count()
    os.symlink(os.path.join(src, "part1"), os.path.join(feed, "part1"))
    rows = scoring.run(spark, files, messages.schema, model_dir, out, cp)
    offsets = [r["msg_offset"] for r in rows.select("msg_offset").collect()]
    assert 0 < first < len(offsets)
    assert len(offsets) == len(set(offsets))
    batch = W.score_impressions(spark, sf0001, model_dir=model_dir)
    assert sorted(offsets) == sorted(r["msg_offset"] for r in batch.select("msg_offset").collect())


def test_copies_of_one_id_are_spread(spark):
    from bidlens.operators.frequency import attach_predictions

    # Made-up rows: one id repeated 3,000 times on the left and 3 times on the right.
    left = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, F.lit("dup")).otherwise(F.col("id").cast("string")).alias("impid"),
        F.col("id").alias("k"))
    right = spark.createDataFrame([("dup", 1.0), ("dup", 0.0), ("dup", 1.0), ("5", 0.0), ("7", 1.0)],
                                  "impid string, prediction double")
    out = attach_predictions(left, right)
    assert out.count() == 3000 * 3 + 2
    dup = out.where(F.col("impid") == "dup")
    assert dup.where(F.col("prediction")).count() == 6000
