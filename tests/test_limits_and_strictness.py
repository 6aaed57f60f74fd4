"""Large counts and prices, strict payloads, plain decimals, and streams that go on after a stop."""

import os
import random
import re
import shutil

import pytest
from pyspark.sql import functions as F

from bidlens.operators import metrics as M
from bidlens.operators.cleaning import fit_cleaning_statistics
from bidlens.operators.features import as_text, fit_string_indexer, string_indexer
from bidlens.plans import reports, streaming_jobs
from bidlens.sources.csv_folder import read_csv_as_text, write_csv
from bidlens.sources.json_lines import malformed_messages, parse_payloads


def test_area_of_billions_of_scores(spark):
    n = 4_000_000_000
    rows = [("m", n, 0, n, 0, n, n), ("m", 0, n, n, n, n, n)]
    curve = spark.createDataFrame(rows, "model string, tp long, fp long, cum_tp long, cum_fp long, P long, N long")
    assert M.area_under_roc(curve).first()["area_under_roc"] == 1.0


@pytest.mark.parametrize("price", [1e21, 1.7e308])
def test_mean_with_an_absurd_price(spark, price):
    rows = [("ios", "208-01", "1", price), ("ios", None, None, 1.0), ("ios", None, None, None)]
    stats = fit_cleaning_statistics(spark.createDataFrame(rows, "os string, network string, type string, bidfloor double"), 1)
    assert stats.bidfloor_mean == pytest.approx(price / 2) and stats.bidfloor_count == 2


def test_payload_rules(spark):
    # Made-up payloads: structures in text fields, loose numbers and quotes, text after the object.
    bad = ['{"os":{"a":1},"impid":"k"}', '{"os":["a"],"impid":"k"}', '{"bidfloor":"NaN","impid":"k"}', '{"bidfloor":NaN}', "{'os':'x'}",
           '{"impid":"x"}] tail', '{"impid":"x"},{"impid":"y"}']
    good = ['{"os":"{a}","impid":"k"}', '{"os":"[1]","type":3,"impid":"k"}']
    rows = spark.createDataFrame(list(enumerate(bad + good)), "msg_offset long, payload string").withColumn("received_at", F.current_timestamp())
    got = {r["msg_offset"]: r for r in parse_payloads(rows).collect()}
    assert [k for k, r in sorted(got.items()) if r["corrupt"] is None] == [len(bad), len(bad) + 1]
    assert all(got[k]["os"] is None for k in range(len(bad))) and got[0]["impid"] == "k" and got[len(bad)]["os"] == "{a}"
    assert {r["payload"] for r in malformed_messages(rows).collect()} == set(bad)


def test_numbers_in_text_fields_keep_their_digits(spark):
    # Made-up payloads: numbers where text is declared, and what looks like such a number but isn't.
    cases = {'{"type":1.50}': "1.50", '{"os":"a, \\"type\\":9.90","device":{"w":1,"x":[{"type":7.70}]},"type" : 1e3 , "impid":"k"}': "1e3", '{"type":1}': "1",
             '{"type":"1.50"}': "1.50", '{"os":"\\"type\\":2.50","type":"1.5"}': "1.5", '{"type":-2.0E+2,"city":"x"}': "-2.0E+2", '{"type":true}': "true",
             '{"type":"1.0","city":{"type":1.00}}': "1.0", '{"device":{"w":1},"type":0.10}': "0.10", '{"interests":"' + "x, " * 40_000 + '","type":3.00}': "3.00"}
    rows = spark.createDataFrame(list(enumerate(cases)), "msg_offset long, payload string")
    assert {r.msg_offset: r.type for r in parse_payloads(rows).collect()} == dict(enumerate(cases.values()))


def test_csv_numbers_are_plain(spark, scratch):
    rng = random.Random(1)
    values = [0.0001, 12345678.5, 1e19, 0.25, -3e-5, 1e300, None, 5e-324, 1.7976931348623157e308, 0.0, -0.0, 1e7, 12345678.0]
    values += [rng.choice([-1, 1]) * rng.random() * 10.0 ** rng.randrange(-300, 300) for _ in range(300)]
    write_csv(spark.createDataFrame([(v, "\x01") for v in values], "d double, t string"), os.path.join(scratch, "csv"))
    back = read_csv_as_text(spark, os.path.join(scratch, "csv"), ["d", "t"]).collect()
    found = {r["d"] for r in back}
    assert found >= {"0.0001", "12345678.5", "10000000000000000000.0", "0.25", "-0.00003", "1" + "0" * 300 + ".0", "10000000.0", "12345678.0", None}
    assert {float(x) for x in found if x} == {x for x in values if x is not None}
    assert not [x for x in found if x and not re.fullmatch(r"-?\d+\.\d+", x)]
    assert {r["t"] for r in back} == {"\x01"}


def test_indexer_equals_the_library_one(spark):
    rows = spark.createDataFrame([("b", ""), ("a", "x"), ("a", None), (None, "x"), ("b", "y"), ("c", "z")], "p string, q string")
    text = as_text(rows, ["p", "q"])
    assert [tuple(s.labels) for s in fit_string_indexer(text, ["p", "q"]).stages] == [tuple(x) for x in string_indexer(["p", "q"]).fit(text).labelsArray]


def test_publishers_are_folded_without_a_join(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/ad_impressions.parquet").select("publisher", "label").toPandas().dropna(subset=["publisher"])
    for least in (5, 40):
        size = raw.groupby("publisher").size()
        name = raw.publisher.where(raw.publisher.map(size) >= least, "other")
        want = {k: (len(g), int(sum(x is True for x in g.label))) for k, g in raw.groupby(name)}
        got = reports.click_rate_by_publisher(spark, sf0001, least)
        assert {r["publisher"]: (r["impressions"], r["clicks"]) for r in got.collect()} == want
        assert "Join" not in got._jdf.queryExecution().executedPlan().toString()


def test_stream_goes_on_after_a_stop(spark, sf0001, scratch):
    log = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    early, late = log.randomSplit([0.5, 0.5], 3)
    data, run = os.path.join(scratch, "data"), os.path.join(scratch, "run")
    early.coalesce(1).write.parquet(f"{data}/ad_impressions.parquet")
    first = streaming_jobs.stream_hourly_click_counts(spark, data, run_dir=run).agg(F.sum("impressions")).first()[0]
    late.coalesce(1).write.parquet(os.path.join(scratch, "more"))
    for name in os.listdir(os.path.join(scratch, "more")):
        if name.startswith("part-"):
            shutil.copy(os.path.join(scratch, "more", name), f"{data}/ad_impressions.parquet/{name}")
    for _ in range(2):
        total = streaming_jobs.stream_hourly_click_counts(spark, data, run_dir=run).agg(F.sum("impressions")).first()[0]
        assert first < total == log.where("timestamp is not null").count()
