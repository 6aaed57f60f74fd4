"""Every job that SQL can state exactly, compared with its reference SQL in DuckDB."""

import pytest

from bidlens.plans import cleaning_jobs as C
from bidlens.plans import evaluation as E
from bidlens.plans import reports as R
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (R.click_rate_by_os_network, R.CLICK_RATE_BY_OS_NETWORK_SQL),
    (R.click_rate_by_hour, R.CLICK_RATE_BY_HOUR_SQL),
    (R.click_rate_by_size, R.CLICK_RATE_BY_SIZE_SQL),
    (R.click_rate_by_interest, R.CLICK_RATE_BY_INTEREST_SQL),
    (R.click_rate_by_publisher, R.CLICK_RATE_BY_PUBLISHER_SQL),
    (R.bidfloor_by_carrier, R.BIDFLOOR_BY_CARRIER_SQL),
    (R.click_rate_by_exchange, R.CLICK_RATE_BY_EXCHANGE_SQL),
    (R.score_calibration, R.SCORE_CALIBRATION_SQL),
    (C.clean_os, C.CLEAN_OS_SQL),
    (C.collapse_rare_publishers, C.COLLAPSE_RARE_SQL),
    (C.carrier_lookup, C.CARRIER_LOOKUP_SQL),
    (C.clean_network, C.CLEAN_NETWORK_SQL),
    (C.hour_of_day_job, C.HOUR_OF_DAY_SQL),
    (C.interest_tokens_job, C.INTEREST_TOKENS_SQL),
    (C.clean_size, C.CLEAN_SIZE_SQL),
    (C.clean_type, C.CLEAN_TYPE_SQL),
    (C.impute_mean, C.IMPUTE_MEAN_SQL),
    (C.cleaning_statistics, C.CLEANING_STATISTICS_SQL),
    (C.stage_counts_job, C.STAGE_COUNTS_SQL),
    (C.join_frequency_job, C.JOIN_FREQUENCY_SQL),
    (C.value_counts_job, C.VALUE_COUNTS_SQL),
    (C.column_mode_job, C.COLUMN_MODE_SQL),
    (C.distinct_sizes, C.DISTINCT_SIZES_SQL),
    (C.token_vocabulary_job, C.TOKEN_VOCABULARY_SQL),
    (C.top_publishers, C.TOP_BY_COUNT_SQL),
    (C.train_test_split, C.TRAIN_TEST_SPLIT_SQL),
    (C.missing_values_job, C.MISSING_VALUES_SQL),
    (C.attach_lr_predictions, C.ATTACH_PREDICTIONS_SQL),
    (E.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    (E.accuracy, E.ACCURACY_SQL),
    (E.weighted_precision, E.WEIGHTED_PRECISION_SQL),
    (E.weighted_recall, E.WEIGHTED_RECALL_SQL),
    (E.recall_by_label, E.RECALL_BY_LABEL_SQL),
    (E.weighted_f_measure, E.WEIGHTED_F_MEASURE_SQL),
    (E.precision_by_threshold, E.PRECISION_BY_THRESHOLD_SQL),
    (E.recall_by_threshold, E.RECALL_BY_THRESHOLD_SQL),
    (E.f_measure_by_threshold, E.F_MEASURE_BY_THRESHOLD_SQL),
    (E.best_f1_threshold, E.BEST_F1_THRESHOLD_SQL),
    (E.area_under_roc, E.AREA_UNDER_ROC_SQL),
    (E.area_under_pr, E.AREA_UNDER_PR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), scale)
    got = job(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, sql)
    assert got.columns == cols, f"{got.columns} != {cols}"
    assert_same_rows(got.collect(), expected)
