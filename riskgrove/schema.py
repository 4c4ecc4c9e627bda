"""Column names and schemas of the credit-account tables."""

from collections.abc import Mapping
from typing import NamedTuple


class TrainingColumns(NamedTuple):
    """Feature and label column names, with a mapping to their CSV headers."""

    features: tuple[str, ...]
    label: str
    headers: Mapping[str, str]


KEY = "account_id"
LABEL = "default_payment_next_month"
STATUS = "next_month_status"

DEFAULTS_MODEL = "credit_defaults_model"
STATUS_MODEL = "account_status_model"

# Feature columns and their storage types, in model input order.
FEATURE_TYPES = {
    "limit_bal": "double",
    "sex": "int",
    "education": "int",
    "marriage": "int",
    "age": "int",
    **{f"pay_{month}": "int" for month in (0, 2, 3, 4, 5, 6)},
    **{f"bill_amt{month}": "double" for month in range(1, 7)},
    **{f"pay_amt{month}": "double" for month in range(1, 7)},
}
FEATURES = tuple(FEATURE_TYPES)

ACCOUNT_COLUMNS = TrainingColumns(
    FEATURES,
    LABEL,
    headers={
        **{name: name.upper() for name in FEATURES},
        LABEL: "default payment next month",
    },
)

# Exports start with a title line, followed by the header row.
EXPORT_HEADER_ROW = 1

_FEATURE_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())

ACCOUNTS_SCHEMA = (
    f"{KEY} bigint, upload_id bigint, {_FEATURE_FIELDS}, {LABEL} int, {STATUS} string"
)
REQUESTS_SCHEMA = (
    f"request_id bigint, {KEY} bigint, model_name string, model_version int, "
    f"requested_at timestamp_ntz, received_at timestamp_ntz, {_FEATURE_FIELDS}"
)
OUTCOMES_SCHEMA = f"outcome_id bigint, {KEY} bigint, due_month date, defaulted int, reported_at timestamp_ntz"
HOLDOUT_SCHEMA = (
    f"run_id bigint, {KEY} bigint, label int, prediction int, score double, "
    "class_probs array<double>, scored_at timestamp_ntz"
)
