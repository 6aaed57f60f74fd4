"""Physical plans: applying cleaning and scoring stay shuffle-free and JVM-side; scans prune."""

import numpy as np

from bidlens.operators.cleaning import apply_cleaning, fit_cleaning_statistics
from bidlens.operators.models import logistic_onehot, training_frame
from bidlens.plans.scoring import score_parsed
from bidlens.sources.json_lines import parse_payloads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_applying_statistics_needs_no_shuffle(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    stats = fit_cleaning_statistics(raw, 100)
    plan = _plan(apply_cleaning(raw, stats))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "IsNotNull(os)" in plan


def test_scoring_with_a_saved_model_needs_no_shuffle(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    stats = fit_cleaning_statistics(raw, 100)
    train = training_frame(apply_cleaning(raw, stats, with_flags=False))
    model = logistic_onehot(max_iter=5).fit(train)
    messages = spark.read.parquet(f"{sf0001}/score_requests.parquet").select("msg_offset", "payload")
    plan = _plan(score_parsed(parse_payloads(messages), model, stats))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<msg_offset:bigint,payload:string>" in plan
