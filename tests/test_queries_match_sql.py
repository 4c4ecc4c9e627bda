"""Test that every deterministic query returns the same result as its equivalent SQL."""

import pytest
from pyspark.sql.functions import lit

from riskgrove.queries import (
    csv_files,
    datasets,
    holdout,
    inputs,
    models,
    runs,
    serving,
)
from riskgrove.queries.equivalents import load_equivalent_sql, prepend_dependency_ctes
from riskgrove.schema import ACCOUNT_COLUMNS, KEY
from tests.support import assert_matches_sql

QUERIES = [
    csv_files.csv_infer_schema,
    csv_files.csv_rejected_lines,
    csv_files.csv_sink,
    csv_files.dataset_profile,
    csv_files.split_balance,
    csv_files.split_header_check,
    datasets.dataset_read_version,
    datasets.dataset_snapshot,
    datasets.dataset_version_diff,
    datasets.feature_matrix,
    datasets.label_split,
    datasets.row_key,
    datasets.row_key_audit,
    datasets.training_shape,
    datasets.validate_training_table,
    holdout.average_precision,
    holdout.best_f1_threshold,
    holdout.calibration_bins,
    holdout.class_report,
    holdout.confusion_matrix,
    holdout.log_loss,
    holdout.pr_curve,
    holdout.report_summary,
    holdout.roc_auc,
    holdout.roc_curve,
    holdout.score_decile_gains,
    models.evaluate_registered_models,
    models.gbt_predict,
    models.gbt_predict_proba,
    models.model_save_reload,
    models.riskiest_accounts,
    models.segment_report,
    models.staged_log_loss,
    models.version_prediction_shift,
    runs.best_runs,
    runs.model_register_versions,
    runs.run_metrics_table,
    runs.run_summary,
    serving.monthly_outcome_report,
    serving.prediction_reasons,
    serving.score_drift,
    serving.score_registered_model,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, awkward_tables, query):
    result_df = query(spark, awkward_tables)
    assert_matches_sql(result_df, load_equivalent_sql(query.__name__), awkward_tables)


def test_numeric_rows_match_sql(spark, awkward_tables):
    exports_df = inputs.exports(spark, awkward_tables).numeric_rows(
        ACCOUNT_COLUMNS.headers, KEY
    )
    splits_df = inputs.read_split_files(spark, awkward_tables).numeric_rows(
        ACCOUNT_COLUMNS.headers
    )
    result_df = exports_df.select(lit("/").alias("folder"), "*")
    result_df = result_df.unionByName(splits_df, allowMissingColumns=True)
    assert_matches_sql(result_df, load_equivalent_sql("csv_rows"), awkward_tables)


def test_typed_rows_match_sql(spark, awkward_tables):
    sql = "\n-- uses: typed_export_rows\nSELECT * EXCLUDE (file_line) FROM typed_export_rows"
    result_df = inputs.exports(spark, awkward_tables).typed_rows()
    assert_matches_sql(result_df, prepend_dependency_ctes(sql), awkward_tables)
