"""Route each request to the registered model it specifies and score it.

A request may be delivered more than once. Functions that do not deduplicate are stateless and also
work on streams. Deduplication happens after scoring, when the rows are narrow.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from riskgrove.functions import scoring
from riskgrove.functions.columns import all_finite, constant_array, quoted
from riskgrove.sources.catalog import Catalog, RegisteredModel
from riskgrove.sources.tables import create_local_df

# Smaller contributions are floating-point noise and are not reported as prediction reasons.
MIN_CONTRIBUTION = 1e-9


def with_model_no(
    requests: DataFrame, catalog: Catalog, as_of: str | None = None
) -> DataFrame:
    """Add `model_no`, the catalog index of each request's model, or null if no model matches.

    A null `model_version` resolves to the highest version. If `as_of` names a timestamp column,
    the lookup is point-in-time: only models registered by that timestamp are considered.
    """
    validity_windows_df = create_local_df(
        requests.sparkSession,
        _iter_version_validity_windows(catalog),
        "_name string, _version int, _since timestamp_ntz, _until timestamp_ntz, model_no int",
    )
    join_condition = expr("model_name = _name AND model_version <=> _version")
    if as_of is None:
        join_condition &= isnull("_until")
    else:
        join_condition &= expr(
            f"{as_of} >= _since AND (_until IS NULL OR {as_of} < _until)"
        )
    # Safe to broadcast: the catalog is bounded, with at most two validity windows per model.
    joined_df = requests.join(broadcast(validity_windows_df), join_condition, "left")
    return joined_df.drop("_name", "_version", "_since", "_until")


def model_field(
    catalog: Catalog, getter: Callable[[RegisteredModel], Any], data_type: str
) -> Column:
    """Look up an attribute of the model at each row's `model_no`."""
    return get(constant_array(map(getter, catalog), data_type), "model_no")


def model_id(catalog: Catalog) -> Column:
    return model_field(catalog, lambda entry: entry.model_id, "bigint").alias(
        "model_id"
    )


def score_deliveries(
    requests: DataFrame, catalog: Catalog, as_of: str | None = None
) -> DataFrame:
    """Score every delivery, including duplicates, into compact results that `answers` decodes."""
    resolved_df = _resolve_requests(requests, catalog, as_of)
    routed_model_no = when(col("is_scorable"), col("model_no"))
    prediction_struct = scoring.predict_routed(catalog.models, routed_model_no)
    return resolved_df.withColumn("scored", prediction_struct).select(
        "request_id", "requested_at", "model_no", "is_scorable", "scored.*"
    )


def answers(results: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode scoring results into `status`, `model_id`, `prediction` and `confidence`.

    The status is `unknown_model`, `bad_features` or `ok`. Only `ok` rows have a prediction.
    """
    is_known_model = isnotnull("model_no")
    is_ok = is_known_model & col("is_scorable")
    error_status = when(is_known_model, "bad_features").otherwise("unknown_model")
    classes = model_field(
        catalog, lambda entry: list(map(str, entry.model.classes)), "array<string>"
    )
    return results.select(
        "request_id",
        "requested_at",
        when(is_ok, "ok").otherwise(error_status).alias("status"),
        model_id(catalog),
        when(is_ok, get(classes, "class_no")).alias("prediction"),
        when(is_ok, col("confidence")).alias("confidence"),
    )


def score_requests(
    requests: DataFrame, catalog: Catalog, as_of: str | None = None
) -> DataFrame:
    """Score and deduplicate requests, returning one response per `request_id`."""
    results_df = once_per_request(score_deliveries(requests, catalog, as_of))
    return answers(results_df, catalog).drop("requested_at")


def default_margins(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the `margin` of every delivery that can be scored by its binary model."""
    prediction_struct = scoring.predict_routed(catalog.models, col("model_no"))
    return _filter_binary_model_requests(requests, catalog).select(
        "request_id",
        "account_id",
        "requested_at",
        "model_no",
        prediction_struct["margin"].alias("margin"),
    )


def once_per_request(deliveries: DataFrame) -> DataFrame:
    return deliveries.dropDuplicates(["request_id"])


def prediction_reasons(
    requests: DataFrame, catalog: Catalog, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` largest positive feature contributions per request predicted to default."""
    models = catalog.models
    model_no = col("model_no")
    features = scoring.get_model_features(models)
    predicted_defaults_df = once_per_request(
        _filter_binary_model_requests(requests, catalog)
        .filter(scoring.predict_routed(models, model_no)["margin"] > 0)
        .select("request_id", "model_no", *map(quoted, features))
    )
    contributions = transform(
        "credits", lambda x, i: struct((-x).alias("negated"), i.alias("position"))
    )
    positive_contributions = F.filter(
        contributions, lambda x: -x["negated"] > MIN_CONTRIBUTION
    )
    return (
        predicted_defaults_df.withColumn(
            "credits", scoring.compute_routed_contributions(models, model_no)
        )
        .select(
            "request_id",
            posexplode(F.slice(sort_array(positive_contributions), 1, top_n)),
        )
        .select(
            "request_id",
            (col("pos") + 1).alias("reason_no"),
            constant_array(features)[col("col.position")].alias("feature"),
            (-col("col.negated")).alias("contribution"),
        )
    )


def _filter_binary_model_requests(requests: DataFrame, catalog: Catalog) -> DataFrame:
    binary_model_nos = [
        model_no for model_no, entry in enumerate(catalog) if entry.model.is_binary
    ]
    return _resolve_requests(requests, catalog).filter(
        col("is_scorable") & col("model_no").isin(binary_model_nos)
    )


def _resolve_requests(
    requests: DataFrame, catalog: Catalog, as_of: str | None = None
) -> DataFrame:
    """Add `model_no` and `is_scorable`, true if all that model's features are present and finite."""
    existing_cols = {name.lower() for name in requests.columns}
    missing_cols = [
        name
        for name in scoring.get_model_features(catalog.models)
        if name.lower() not in existing_cols
    ]
    padded_df = requests.select(
        "*", *(lit(None).cast("double").alias(name) for name in missing_cols)
    )

    model_nos_by_features = defaultdict(list)
    for model_no, model in enumerate(catalog.models):
        model_nos_by_features[model.features].append(model_no)
    is_scorable = lit(False)
    for features, model_nos in model_nos_by_features.items():
        is_scorable |= col("model_no").isin(model_nos) & all_finite(features)
    resolved_df = with_model_no(padded_df, catalog, as_of)
    return resolved_df.withColumn("is_scorable", is_scorable.eqNullSafe(True))


def _iter_version_validity_windows(catalog: Catalog) -> Iterator[tuple]:
    """Yield each model's validity windows for its explicit version and as the highest (`None`)."""
    superseded_at = {}
    for model_no, entry in reversed(list(enumerate(catalog))):
        for version in (entry.version, None):
            valid_until = superseded_at.get((entry.name, version))
            if valid_until is None or entry.registered_at < valid_until:
                superseded_at[entry.name, version] = entry.registered_at
                yield entry.name, version, entry.registered_at, valid_until, model_no
