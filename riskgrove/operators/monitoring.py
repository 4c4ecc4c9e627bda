"""Monitor deployed models: performance against observed payments and drift against a baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    posexplode,
    zeroifnull,
    zip_with,
)

from riskgrove.functions import scoring
from riskgrove.functions.columns import truncate_to_month
from riskgrove.functions.probability import (
    clipped_log_loss,
    label_probability,
    score_band,
    sigmoid,
)
from riskgrove.operators.joins import join_lookup
from riskgrove.operators.ordered import latest_per_key
from riskgrove.operators.predict import filter_scorable_rows
from riskgrove.operators.requests import default_margins, model_id, once_per_request
from riskgrove.sources.catalog import Catalog
from riskgrove.sources.scratch import materialize

# A request's ground truth is its account's payment outcome in the following calendar month.
OUTCOME_KEY = ["account_id", "due_month"]
REPORT_ORDER = ["reported_at", "outcome_id"]

DRIFT_BINS = 10


def clean_outcome_reports(outcomes: DataFrame) -> DataFrame:
    """Keep reports with an account ID and a 0/1 outcome, truncating `due_month` to the month."""
    valid_df = outcomes.filter(isnotnull("account_id") & col("defaulted").isin(0, 1))
    due_month = truncate_to_month("due_month").alias("due_month")
    return valid_df.select("account_id", due_month, *REPORT_ORDER, "defaulted")


def last_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per account and month, so corrections supersede earlier reports."""
    return latest_per_key(reports, OUTCOME_KEY, REPORT_ORDER)


def with_due_month(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "due_month", add_months(truncate_to_month("requested_at"), 1)
    )


def monthly_outcome_report(
    requests: DataFrame, outcomes: DataFrame, catalog: Catalog
) -> DataFrame:
    """Compute request counts, accuracy and log loss per model and month.

    Accuracy and log loss only cover requests with a matching outcome.
    """
    scored_df = with_due_month(once_per_request(default_margins(requests, catalog)))
    latest_outcomes_df = materialize(
        last_reports(clean_outcome_reports(outcomes)).drop(*REPORT_ORDER)
    )
    defaulted = col("defaulted")
    margin = col("margin")
    return (
        join_lookup(scored_df, latest_outcomes_df, OUTCOME_KEY, "left")
        .groupBy(
            model_id(catalog), truncate_to_month("requested_at").alias("request_month")
        )
        .agg(
            count("*").alias("requests"),
            count(defaulted).alias("matched"),
            count_if(defaulted == 1).alias("defaults"),
            avg(((margin > 0) == (defaulted == 1)).cast("double")).alias("accuracy"),
            avg(clipped_log_loss(label_probability(defaulted, sigmoid(margin)))).alias(
                "log_loss"
            ),
        )
    )


def score_drift(
    requests: DataFrame, baseline: DataFrame, catalog: Catalog
) -> DataFrame:
    """Compute the population stability index (PSI) against `baseline` per model and month.

    Scores are binned into ten bands, with add-one smoothing so that no band is empty.
    """
    band = score_band(sigmoid(col("margin")), DRIFT_BINS)
    band_counts = array(
        *(count_if(col("band") == band_no) for band_no in range(DRIFT_BINS))
    )
    observed_df = (
        once_per_request(default_margins(requests, catalog))
        .withColumn("band", band)
        .groupBy(
            model_id(catalog), truncate_to_month("requested_at").alias("request_month")
        )
        .agg(count("*").alias("requests"), band_counts.alias("observed"))
    )
    binary_catalog = catalog.binary()
    expected_df = (
        filter_scorable_rows(baseline, binary_catalog.models)
        .select(
            posexplode(scoring.margins(binary_catalog.models)).alias(
                "model_no", "margin"
            )
        )
        .withColumn("band", band)
        .groupBy(model_id(binary_catalog))
        .agg(count("*").alias("baseline_rows"), band_counts.alias("expected"))
    )

    baseline_rows = zeroifnull("baseline_rows")

    def compute_psi_term(observed_count, expected_count):
        observed_share = (observed_count + 1) / (col("requests") + DRIFT_BINS)
        expected_share = (zeroifnull(expected_count) + 1) / (baseline_rows + DRIFT_BINS)
        return (observed_share - expected_share) * log(observed_share / expected_share)

    psi_terms = zip_with("observed", coalesce("expected", array()), compute_psi_term)
    # Safe to broadcast: `expected_df` has one row per model in the catalog.
    return observed_df.join(broadcast(expected_df), "model_id", "left").select(
        "model_id",
        "request_month",
        "requests",
        baseline_rows.alias("baseline_rows"),
        aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x).alias("stability_index"),
    )
