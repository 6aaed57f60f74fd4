"""Jobs without exact SQL, checked by error bounds, laws and brute force on the tables."""

import math
import os

import duckdb
import pytest

from bidlens.operators.metrics import area_under_roc, threshold_counts
from bidlens.plans import cleaning_jobs as C
from bidlens.plans import drift as D
from bidlens.plans import evaluation as E
from bidlens.plans import reports as R
from bidlens.plans import sketch_jobs as SK
from bidlens.plans import streaming_jobs as ST
from bidlens.plans import workflows as W
from bidlens.plans.scoring import load_click_model, score_parsed
from bidlens.sources.json_lines import parse_payloads
from tests.helpers import assert_same_rows, duckdb_rows


def _exact(data_dir, sql):
    return duckdb.connect().execute(sql.replace("{t}", f"'{os.path.join(data_dir, 'ad_impressions.parquet')}'")).fetchall()


@pytest.mark.parametrize("job,sql", [
    (R.click_rate_by_os_network, R.CLICK_RATE_BY_OS_NETWORK_SQL),
    (R.click_rate_by_publisher, R.CLICK_RATE_BY_PUBLISHER_SQL),
    (C.clean_os, C.CLEAN_OS_SQL),
    (C.collapse_rare_publishers, C.COLLAPSE_RARE_SQL),
    (C.cleaning_statistics, C.CLEANING_STATISTICS_SQL),
], ids=["os_network", "publisher", "clean_os", "collapse_rare", "statistics"])
def test_small_min_count_matches_sql(spark, sf001, job, sql):
    got = job(spark, sf001, min_count=300)
    _, expected = duckdb_rows(sf001, sql.replace("100000", "300"))
    assert_same_rows(got.collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_values_bounds(spark, scale):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    n = duckdb.connect().execute(f"SELECT count(*) FROM '{sf001}/ad_impressions.parquet'").fetchone()[0]
    exact = dict(_exact(sf001, "SELECT publisher, count(*) FROM {t} WHERE publisher IS NOT NULL GROUP BY 1"))
    eps = 0.001 * n
    got = {r["publisher"]: r["n_estimate"] for r in SK.approx_frequent_values(spark, sf001, min_count=100).collect()}
    for p, c in exact.items():
        if c >= 100 + eps:
            assert p in got
        if c < 100 - eps:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= eps


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_mode_bounds(spark, scale):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    n = duckdb.connect().execute(f"SELECT count(*) FROM '{sf001}/ad_impressions.parquet'").fetchone()[0]
    got = {r["feature"]: r for r in SK.approx_column_mode(spark, sf001).collect()}
    for f in ["os", "network", "appOrSite", "type"]:
        counts = dict(_exact(sf001, f'SELECT "{f}", count(*) FROM {{t}} WHERE "{f}" IS NOT NULL GROUP BY 1'))
        mode = got[f]["mode"]
        assert counts[mode] >= max(counts.values()) - 0.001 * n
        assert abs(got[f]["n_estimate"] - counts[mode]) <= 0.001 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, scale):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["column"]: r["n_distinct_estimate"] for r in SK.approx_distinct_values(spark, sf001).collect()}
    for c, est in got.items():
        exact = _exact(sf001, f'SELECT count(DISTINCT "{c}") FROM {{t}}')[0][0]
        assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_ranks(spark, scale):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    values = sorted(v for (v,) in _exact(sf001, "SELECT bidfloor FROM {t} WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor)"))
    n = len(values)
    for r in SK.approx_bidfloor_quantiles(spark, sf001).collect():
        target = math.ceil(r["p"] * n)
        lo = next(i for i, v in enumerate(values) if v == r["q"]) + 1
        hi = n - next(i for i, v in enumerate(reversed(values)) if v == r["q"])
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_roc_close_to_exact(spark, scale):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = {r["model"]: r["area_under_roc"] for r in E.area_under_roc(spark, sf001).collect()}
    for r in E.approx_area_under_roc(spark, sf001).collect():
        assert abs(r["area_under_roc"] - exact[r["model"]]) <= 0.01


def test_random_split_share(spark, sf001):
    rows = C.random_split_job(spark, sf001).groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in rows}
    n = sum(counts.values())
    assert abs(counts["train"] / n - 0.8) <= 0.01 + 3 / math.sqrt(n)


def test_drift_shares(spark, sf001):
    rows = D.category_drift(spark, sf001).collect()
    for f in ["os", "network", "appOrSite", "timestamp", "bidfloor", "size", "type"]:
        per = [r for r in rows if r["feature"] == f]
        assert sum(r["share_train"] for r in per) == pytest.approx(1.0)
        assert sum(r["share_score"] for r in per) == pytest.approx(1.0)
        for r in per:
            assert r["difference"] == pytest.approx(r["share_score"] - r["share_train"])
    unseen = D.unseen_category_rate(spark, sf001).collect()
    assert len({r["n_rows"] for r in unseen}) == 1
    assert all(0 <= r["n_unseen"] <= r["n_rows"] for r in unseen)


def test_train_and_score_workflow(spark, sf0001):
    model_dir = W.new_model_folder(spark, sf0001)
    metrics = {r["metric"]: r["value"] for r in W.train_click_model_table(spark, sf0001, 100, model_dir).collect()}
    assert all(0.0 <= v <= 1.0 for v in metrics.values())
    assert metrics["weighted_recall"] == pytest.approx(metrics["accuracy"])
    scored = W.score_impressions(spark, sf0001, model_dir=model_dir)
    batch = {r["msg_offset"]: r for r in scored.collect()}
    model, stats = load_click_model(spark, model_dir)
    messages = spark.read.parquet(f"{sf0001}/score_requests.parquet").select("msg_offset", "payload")
    one = messages.orderBy("msg_offset").limit(5).collect()
    for m in one:
        alone = score_parsed(parse_payloads(spark.createDataFrame([m], messages.schema)), model, stats).collect()
        if alone:
            assert alone[0]["label"] == batch[m["msg_offset"]]["label"]
            assert alone[0]["size"] == batch[m["msg_offset"]]["size"]
    streamed = ST.stream_score_requests(spark, sf0001, model_dir=model_dir)
    assert_same_rows(streamed.collect(), [tuple(r) for r in batch.values()])
