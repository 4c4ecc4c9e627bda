"""Test the operators on tables unrelated to credit accounts."""

import pytest
from pyspark.sql.functions import expr

from riskgrove.boosting.fit import fit
from riskgrove.boosting.params import Params
from riskgrove.operators import classification, curves
from riskgrove.operators.features import get_feature_names
from riskgrove.operators.predict import predict
from riskgrove.sources.tables import read_table
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def orders(spark, sample_tables):
    """Return orders with a synthetic rule-based label, flipped in about 8% of rows as noise."""
    joined_df = read_table(spark, sample_tables, "orders").join(
        read_table(spark, sample_tables, "customer"), expr("o_custkey = c_custkey")
    )
    return joined_df.selectExpr(
        "o_orderkey AS id",
        "o_totalprice AS amount",
        "c_acctbal AS balance",
        "int(left(o_orderpriority, 1)) AS priority",
        "c_nationkey AS nation",
        """int(((amount > 350000 AND balance < 4000) OR (priority = 1 AND balance < 1000))
               != (left(md5('noise:' || id), 2) < '14')) AS label""",
    )


def accuracy(scored_df) -> float:
    return (
        classification.overall_metrics(classification.confusion_counts(scored_df))
        .first()
        .accuracy
    )


def test_metrics_with_heavily_tied_scores(orders):
    score_expr = "(1 + 4 * int(amount > 350000) + 3 * int(balance < 4000) + int(priority = 1)) / 10"
    scored_df = orders.selectExpr(
        "label", f"{score_expr} AS score", "int(score > 0.5) AS prediction"
    )
    cells = [
        row[-1]
        for row in collect_sorted_rows(classification.confusion_counts(scored_df))
    ]
    assert cells == [11_110, 629, 1_274, 1_987]
    assert classification.log_loss(scored_df).first().log_loss == pytest.approx(
        0.457788, abs=1e-6
    )
    auc = curves.roc_auc(curves.cumulative_score_counts(scored_df)).first().roc_auc
    assert auc == pytest.approx(0.826355, abs=1e-6)


def test_multiclass_fit_on_embeddings(spark, sample_tables):
    feature_exprs = [f"embedding[{index}] AS e{index}" for index in range(64)]
    df = read_table(spark, sample_tables, "embeddings").selectExpr(
        *feature_exprs, "label"
    )
    fitted = fit(df, get_feature_names(df, "label"), "label", Params(n_estimators=5))
    assert len(fitted.model.trees) == 50
    assert list(fitted.train_loss) == sorted(fitted.train_loss, reverse=True)
    assert accuracy(predict(df, fitted.model)) > 0.5
