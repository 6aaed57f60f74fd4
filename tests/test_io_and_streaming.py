"""Payload parsing, CSV round trips, and streaming jobs across batches and restarts."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from bidlens import streaming
from bidlens.operators.cleaning import statistics_table
from bidlens.plans import io_jobs
from bidlens.sources.csv_folder import read_csv_as_text, write_csv
from bidlens.sources.json_lines import malformed_messages, parse_payloads
from bidlens.streaming import hourly_counts, statistics


def test_parse_payloads_marks_bad_lines(spark):
    # Made-up request payloads: valid, wrong-typed, truncated, bare values, blank.
    payloads = [
        (0, '{"impid":"a","timestamp":5,"bidfloor":1,"type":3,"label":true,"device":{"model":"X","w":3,"h":4}}'),
        (1, '{"impid":"b","timestamp":"x","os":"iOS"}'),
        (2, '{"impid":"c", "bid'),
        (3, "null"), (4, "[1, 2]"), (5, "   "), (6, ""), (7, '{"city":"caf\\u00e9"}'),
        (8, '{"impid":"e"}{"impid":"f"}'), (9, '  {"impid":"g"}  '), (10, '{"impid":"h"} trailing'),
    ]
    df = spark.createDataFrame(payloads, "msg_offset long, payload string")
    rows = {r["msg_offset"]: r for r in parse_payloads(df).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 7, 8, 9, 10]
    assert rows[0]["bidfloor"] == 1.0 and rows[0]["type"] == "3" and rows[0]["corrupt"] is None
    assert rows[0]["device"]["w"] == 3
    assert rows[1]["timestamp"] is None and rows[1]["os"] == "iOS" and rows[1]["corrupt"] is not None
    for k in (2, 3, 4, 8, 10):
        assert rows[k]["impid"] is None and rows[k]["corrupt"] == dict(payloads)[k]
    assert rows[9]["impid"] == "g" and rows[9]["corrupt"] is None
    assert rows[7]["city"] == "café"
    bad = {r["msg_offset"] for r in malformed_messages(df.withColumn("received_at", F.current_timestamp())).collect()}
    assert bad == {1, 2, 3, 4, 8, 10}


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up text with spaces, quotes, commas, escapes and accents.
    rows = [("a", None, 0.25), ("", '  x, "q" \\" é ', 123.45), (None, "tab\tend", 0.0)]
    df = spark.createDataFrame(rows, "s string, t string, d double")
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = sorted(read_csv_as_text(spark, path, ["s", "t", "d"]).collect(), key=str)
    assert sorted([("a", None, "0.25"), ("", '  x, "q" \\" é ', "123.45"), (None, "tab\tend", "0.0")], key=str) == \
        sorted([tuple(r) for r in back], key=str)


def test_impressions_to_csv_round_trip(spark, sf0001, scratch):
    back = io_jobs.impressions_to_csv(spark, sf0001, os.path.join(scratch, "out"))
    con = duckdb.connect()
    src = con.execute(f"SELECT count(*) FROM '{sf0001}/ad_impressions.parquet'").fetchone()[0]
    assert back.count() == src
    raw = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    expected = raw.select(*[F.col(c).cast("string").alias(c) if c != "size" else F.lit(None).alias(c)
                            for c in raw.columns]).drop("size")
    assert back.drop("size").exceptAll(expected).count() == 0


def _split_files(spark, src, dst, parts):
    """Write a table as several files, in row order, to feed a stream batch by batch."""
    df = spark.read.parquet(src)
    n = df.count()
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    ordered = indexed.orderBy("_i").collect()
    step = (n + parts - 1) // parts
    for p in range(parts):
        chunk = ordered[p * step:(p + 1) * step]
        spark.createDataFrame(chunk, indexed.schema).drop("_i").coalesce(1).write.parquet(
            os.path.join(dst, f"part{p:03d}"))
    return df.schema


def _as_files(path):
    return os.path.join(path, "*", "*.parquet")


@pytest.mark.parametrize("parts", [3])
def test_streaming_statistics_restart(spark, sf0001, scratch, parts):
    src = os.path.join(scratch, "src")
    schema = _split_files(spark, f"{sf0001}/ad_impressions.parquet", src, parts)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    # First run sees only the first file; the restart picks up the rest from the checkpoint.
    first = os.path.join(scratch, "first")
    os.makedirs(first)
    os.symlink(os.path.join(src, "part000"), os.path.join(first, "part000"))
    statistics.run(spark, _as_files(first), schema, out, cp, min_count=50)
    for p in range(1, parts):
        os.symlink(os.path.join(src, f"part{p:03d}"), os.path.join(first, f"part{p:03d}"))
    got = statistics.run(spark, _as_files(first), schema, out, cp, min_count=50)
    expected = statistics_table(spark.read.parquet(f"{sf0001}/ad_impressions.parquet"), 50)
    def key(r):
        return (r["statistic"], r["value"] or "")

    a, b = sorted(got.collect(), key=key), sorted(expected.collect(), key=key)
    assert [(r["statistic"], r["value"], r["count"]) for r in a] == [(r["statistic"], r["value"], r["count"]) for r in b]
    assert a[-1]["mean"] == pytest.approx(b[-1]["mean"])


def test_streaming_hourly_counts(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    schema = _split_files(spark, f"{sf0001}/ad_impressions.parquet", src, 2)
    got = hourly_counts.run(spark, _as_files(src), schema, os.path.join(scratch, "o"), os.path.join(scratch, "c"))
    expected = {}
    for t, label in spark.read.parquet(f"{sf0001}/ad_impressions.parquet").select("timestamp", "label").collect():
        if t is not None:
            n, clicks = expected.get(t // 3600 * 3600, (0, 0))
            expected[t // 3600 * 3600] = (n + 1, clicks + (label is True))
    assert {r.window_start: (r.impressions, r.clicks) for r in got.collect()} == expected


def test_small_files_share_a_batch(spark, sf0001, scratch, monkeypatch):
    src = os.path.join(scratch, "src")
    schema = _split_files(spark, f"{sf0001}/ad_impressions.parquet", src, 3)

    def batches_and_rows(name, **limit):
        out = os.path.join(scratch, name)
        rows = hourly_counts.run(spark, _as_files(src), schema, out, os.path.join(scratch, name + "_progress"), **limit).collect()
        return len([d for d in os.listdir(out) if d.startswith("batch_id=")]), sorted(rows)

    together = batches_and_rows("together")
    assert together[0] == 1
    assert batches_and_rows("single", max_files=1) == (3, together[1])
    monkeypatch.setattr(streaming, "BATCH_BYTES", 1)
    assert batches_and_rows("large") == (3, together[1])


def test_hours_of_any_time(spark):
    rows = [(10**13, True), (10**13 + 1, None), (-1, False), (0, True), (3599, True), (None, True), (2**62, False)]
    got = hourly_counts.hourly_click_counts(spark.createDataFrame(rows, "timestamp long, label boolean"))
    assert {tuple(r) for r in got.collect()} == {(10**13 // 3600 * 3600, 2, 1), (-3600, 1, 0), (0, 2, 2), (2**62 // 3600 * 3600, 1, 0)}


def test_continuous_trigger_keeps_running(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    schema = _split_files(spark, f"{sf0001}/ad_impressions.parquet", src, 2)
    out = os.path.join(scratch, "o")
    query = hourly_counts.start(spark, _as_files(src), schema, out, os.path.join(scratch, "c"), every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    from bidlens.streaming import read_latest_batch

    total = read_latest_batch(spark, out, hourly_counts.OUTPUT_SCHEMA).agg(F.sum("impressions")).first()[0]
    raw = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    assert total == raw.where(F.col("timestamp").isNotNull()).count()


def test_replayed_batch_is_written_once(spark, scratch):
    from bidlens.streaming import read_all_batches, write_batch

    out = os.path.join(scratch, "o")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch(first, out, 0)
    write_batch(first, out, 0)
    write_batch(spark.createDataFrame([(3,)], "x int"), out, 1)
    assert sorted(r["x"] for r in read_all_batches(spark, out, "x int").collect()) == [1, 2, 3]
