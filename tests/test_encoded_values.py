"""Drift, one-hot slots and the scaled model against values worked out without the library."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from bidlens.operators import models as MO
from bidlens.plans import drift as D
from bidlens.schema import FEATURES


@pytest.fixture
def small_log(spark, sf0001, scratch):
    """A data folder with four made-up impressions and four made-up requests."""
    schema = spark.read.parquet(f"{sf0001}/ad_impressions.parquet").schema
    rows = [{"impid": str(i), "os": "android", "network": "208-01", "appOrSite": place, "timestamp": 1_775_433_600, "bidfloor": floor,
             "size": [320, 50], "interests": "IAB1", "label": False, "type": "1"}
            for i, (place, floor) in enumerate([("app", 1.0), ("app", 1.0), ("app", 2.0), ("site", 4.0)])]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{scratch}/ad_impressions.parquet")
    asked = [{**rows[0], "appOrSite": place, "bidfloor": floor} for place, floor in [("app", 1.0), ("site", 3.0), ("site", 3.5), ("tv", 4.0)]]
    messages = [(i, datetime.datetime(2026, 4, 6), json.dumps(r)) for i, r in enumerate(asked)]
    spark.createDataFrame(messages, "msg_offset long, received_at timestamp, payload string").write.parquet(f"{scratch}/score_requests.parquet")
    return scratch


def test_drift_of_known_rows(spark, small_log):
    got = {(r["feature"], r["value"]): (r["share_train"], r["share_score"], r["difference"]) for r in D.category_drift(spark, small_log, 1).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "appOrSite"} == {"app": (0.75, 0.25, -0.5), "site": (0.25, 0.5, 0.25), "tv": (0.0, 0.25, 0.25)}
    assert {float(k[1]): v[:2] for k, v in got.items() if k[0] == "bidfloor"} == {
        1.0: (0.5, 0.25), 2.0: (0.25, 0.0), 4.0: (0.25, 0.25), 3.0: (0.0, 0.25), 3.5: (0.0, 0.25)}


def test_unseen_values_of_known_rows(spark, small_log):
    got = {r["feature"]: (r["n_rows"], r["n_unseen"], r["unseen_share"]) for r in D.unseen_category_rate(spark, small_log, 1).collect()}
    assert set(got) == set(FEATURES)
    assert got["appOrSite"] == (4, 1, 0.25) and got["bidfloor"] == (4, 2, 0.5) and got["timestamp"] == (4, 0, 0.0)


def test_one_full_partition_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(MO, "DENSE_BYTES", 100 * 164 * 8)
    rows = spark.range(0, 400, 1, 1).union(spark.range(0, 0, 1, 7))
    sizes = MO.spread(rows, 164).groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert sum(r["count"] for r in sizes) == 400 and max(r["count"] for r in sizes) <= 100
    assert MO.spread(rows, 40) is rows
