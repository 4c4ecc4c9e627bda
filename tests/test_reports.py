"""Test the monitoring and dataset reports on small synthetic inputs with hand-computed results."""

import math
from datetime import date, datetime

from riskgrove.boosting.trees import Model, Node
from riskgrove.operators.monitoring import monthly_outcome_report, score_drift
from riskgrove.operators.profiling import compare_split_distributions
from riskgrove.operators.requests import prediction_reasons
from riskgrove.operators.versions import diff_versions
from riskgrove.sources.catalog import Catalog, RegisteredModel
from riskgrove.sources.tables import create_local_df
from tests.support import assert_same_rows

BASE_REQUEST_SCHEMA = "request_id long, model_name string, model_version int"
REQUESTS_SCHEMA = (
    f"{BASE_REQUEST_SCHEMA}, account_id long, requested_at timestamp_ntz, x double"
)
OUTCOMES_SCHEMA = "outcome_id long, account_id long, due_month date, defaulted int, reported_at timestamp_ntz"
UPLOADS_SCHEMA = (
    "upload_id long, dataset_name string, dataset_version string, description string, "
    "submitted_at timestamp_ntz"
)
OLD_YEAR = datetime(2024, 12, 31, 23, 59, 59)
NEW_YEAR = datetime(2025, 1, 1)
DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)

# The default probability is 0.75 where the first feature is positive, and 0.25 elsewhere.
STUMP = {1: Node(0.0, 0, 0.0), 2: Node(-math.log(3)), 3: Node(math.log(3))}


def make_catalog(features: str, *trees: dict, rate: float = 1.0) -> Catalog:
    model = Model(tuple(features), ("no", "yes"), (0.0,), rate, trees)
    return Catalog([RegisteredModel(7, "m", 1, datetime(2024, 1, 1), model)])


def test_outcome_report_uses_latest_valid_outcome_for_next_month(spark):
    rows = [(1, 10, OLD_YEAR, 1.0), (1, 10, OLD_YEAR, 1.0), (2, 10, OLD_YEAR, -1.0)]
    rows += [
        (3, 11, OLD_YEAR, -1.0),
        (4, None, OLD_YEAR, 1.0),
        (5, 10, OLD_YEAR, math.nan),
    ]
    rows += [(6, 10, NEW_YEAR, 1.0)]
    requests = create_local_df(
        spark, [(req_id, "m", None, *rest) for req_id, *rest in rows], REQUESTS_SCHEMA
    )
    early, late, latest = (datetime(2025, 2, day) for day in (1, 2, 3))
    reports = [(9, 10, JANUARY, 0, early), (1, 10, date(2025, 1, 17), 1, late)]
    reports += [
        (2, 10, JANUARY, None, latest),
        (3, 11, JANUARY, 1, late),
        (4, 11, JANUARY, 0, late),
    ]
    reports += [(5, None, JANUARY, 1, late), (6, 11, DECEMBER, 1, latest)]
    outcomes = create_local_df(spark, reports, OUTCOMES_SCHEMA)

    log_loss = -(2 * math.log(0.75) + math.log(0.25)) / 3
    assert_same_rows(
        monthly_outcome_report(requests, outcomes, make_catalog("x", STUMP)),
        [(7, DECEMBER, 4, 3, 2, 2 / 3, log_loss), (7, JANUARY, 1, 0, 0, None, None)],
    )


def test_score_drift_computes_psi_from_smoothed_bin_proportions(spark):
    rows = [
        (1, OLD_YEAR, -1.0),
        (2, OLD_YEAR, -1.0),
        (3, OLD_YEAR, 1.0),
        (3, OLD_YEAR, 1.0),
    ]
    rows += [(req_id, NEW_YEAR, 1.0) for req_id in (4, 5, 6)]
    requests = create_local_df(
        spark,
        [(req_id, "m", 1, None, *rest) for req_id, *rest in rows],
        REQUESTS_SCHEMA,
    )
    baseline = create_local_df(
        spark, [(-1.0,), (-1.0,), (1.0,), (None,), (math.inf,)], "x double"
    )

    # The smoothed proportion goes from 3/13 to 1/13 in the low bin and 2/13 to 4/13 in the high bin.
    expected_psi = 2 / 13 * (math.log(3) + math.log(2))
    assert_same_rows(
        score_drift(requests, baseline, make_catalog("x", STUMP)),
        [(7, DECEMBER, 3, 3, 0.0), (7, JANUARY, 3, 3, expected_psi)],
    )


def test_prediction_reasons_rank_by_contribution_then_feature_order(spark):
    deep_tree = {
        1: Node(1.0, 3, 0.0),
        2: Node(-1.0),
        3: Node(5.0, 1, 0.0),
        6: Node(4.0),
        7: Node(7.0),
    }
    stumps = [
        {1: Node(0.0, feature, 0.0), 2: Node(-1.0), 3: Node(2.0)}
        for feature in (2, 0, 3)
    ]
    rows = [(1, 1, 1, 1, 1), (1, 1, 1, 1, 1), (2, 0, 0, 0, 1), (3, 1, 0, 0, 0)]
    schema = f"{BASE_REQUEST_SCHEMA}, a int, b int, c int, d int"
    requests = create_local_df(
        spark, [(req_id, "m", None, *values) for req_id, *values in rows], schema
    )
    assert_same_rows(
        prediction_reasons(
            requests, make_catalog("abcd", deep_tree, *stumps, rate=0.5)
        ),
        [(1, 1, "d", 3.0), (1, 2, "a", 1.0), (1, 3, "b", 1.0), (2, 1, "d", 3.0)],
    )


def test_diff_versions_orders_versions_by_first_upload(spark):
    uploads = [
        (5, "d", "9", 1),
        (2, "d", "10", 2),
        (3, "d", "10", 2),
        (1, "d", "empty", 3),
    ]
    uploads += [(4, "D", "9", 4)]
    upload_rows = [(*fields, None, datetime(2025, 1, day)) for *fields, day in uploads]
    rows = [
        (5, 1, None),
        (5, 2, math.nan),
        (5, 3, None),
        (5, 4, 1.0),
        (5, 5, 1.0),
        (5, None, 1.0),
    ]
    rows += [
        (2, 1, None),
        (2, 1, None),
        (2, 2, math.nan),
        (2, 3, math.nan),
        (2, 4, 1.0),
    ]
    rows += [(2, 4, 2.0), (2, 6, 1.0), (3, 7, 1.0), (4, 1, 1.0)]
    accounts = create_local_df(spark, rows, "upload_id long, account_id long, x double")
    assert_same_rows(
        diff_versions(
            create_local_df(spark, upload_rows, UPLOADS_SCHEMA),
            accounts,
            "account_id",
            ["x"],
        ),
        [
            ("d", "9", None, 5, 0, 0, 0),
            ("d", "10", "9", 1, 1, 2, 2),
            ("d", "empty", "10", 0, 5, 0, 0),
            ("D", "9", None, 1, 0, 0, 0),
        ],
    )


def test_split_comparison_computes_standardized_mean_difference(spark):
    rows = [
        ("train", 0.0, 1.0, 5.0),
        ("train", 2.0, 1.0, 7.0),
        ("train", math.inf, 1.0, None),
    ]
    rows += [
        ("test", 4.0, 2.0, math.nan),
        ("test", 18.0, 2.0, None),
        ("other", 9.0, 9.0, 9.0),
    ]
    df = create_local_df(
        spark, rows, "side string, varied double, fixed double, lopsided double"
    )

    # The variances of `varied` are 1 and 49, giving a pooled standard deviation of 5.
    assert_same_rows(
        compare_split_distributions(df, names=df.columns[1:], side="side"),
        [
            ("varied", 2, 2, 1.0, 11.0, 2.0),
            ("fixed", 3, 2, 1.0, 2.0, None),
            ("lopsided", 2, 0, 6.0, None, None),
        ],
    )
