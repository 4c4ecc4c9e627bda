"""The small sample tables extended with edge-case rows. All added rows are synthetic."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskgrove.schema import ACCOUNT_COLUMNS, DEFAULTS_MODEL, FEATURES, LABEL

BOM = "\N{BYTE ORDER MARK}"
HEADER = ",".join(ACCOUNT_COLUMNS.headers.values())

# This local time does not exist in the test session's time zone because of daylight saving.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

EDGE_CASE_FIELDS = [
    *("+5", "5.", ".5", "-0", "5e+05", "1E3", " 7 ", '" 8 "', "1e999", "inf", "-inf"),
    *(
        "+inf",
        "Infinity",
        "nan",
        "INF",
        "1_0",
        "40d",
        "0x1p3",
        "\t5",
        "5\t",
        "1 2",
        ".",
    ),
    *(
        "e5",
        "5e",
        "--1",
        "\N{FULLWIDTH DIGIT ONE}",
        "5\r",
        "5\N{LINE SEPARATOR}",
        "5\x85",
        "5\0",
    ),
    *(
        "",
        '""',
        " ",
        "NA",
        " N/A ",
        '"null"',
        "NULL",
        "NaN",
        "Null",
        "true",
        '"1,5"',
        '"1""5"',
    ),
    *('1"5', '"15', '"1"5', ' "15"', '"15" ', '""""', '"""', "$1\\", '"$2\\"'),
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    row_factories = {
        "raw_csv_lines": _make_export_lines,
        "split_csv_lines": _make_split_lines,
        "credit_accounts": _make_accounts,
        "dataset_uploads": _make_uploads,
        "model_versions": _make_model_versions,
        "model_nodes": _make_model_nodes,
        "holdout_scores": _make_holdout_scores,
        "run_events": _make_run_events,
        "score_requests": _make_requests,
        "payment_outcomes": _make_outcomes,
    }
    for name, make_rows in row_factories.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(make_rows(), table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, table]), target_dir / f"{name}.parquet"
        )


def _make_data_line(first_field: str = "1000", label: str = "1") -> str:
    return ",".join([first_field, *["2"] * 22, label])


def _make_numbered_lines(files: dict[str, list[str]], **extra_columns) -> list[dict]:
    """Build line rows in reverse order, with line numbers that start negative and have gaps."""
    return [
        {"file_name": name, "line_no": 9_000 * index - 7, "line": line, **extra_columns}
        for name, lines in files.items()
        for index, line in reversed(list(enumerate(lines)))
    ]


def _make_export_lines() -> list[dict]:
    header_lines = ["title", f"ID,{HEADER}"]
    row = f"1,{_make_data_line()}"
    long_remark = '"' + 'say ""so"", ' * 20_000 + '"'
    keys = [
        "+7",
        "-7",
        "007",
        "7.0",
        " 7 ",
        "",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ]
    return _make_numbered_lines(
        {
            "fields.csv": [
                *header_lines,
                *(f"1,{_make_data_line(field)}" for field in EDGE_CASE_FIELDS),
            ],
            "labels.csv": [
                *header_lines,
                *(f"1,{_make_data_line(label=v)}" for v in ("1.0", "-0", "2", "")),
            ],
            "keys.csv": [
                *header_lines,
                *(f"{key},{_make_data_line()}" for key in keys),
            ],
            "_hidden 100%: ü*?.gz": [
                BOM,
                " \t",
                BOM + "title\r",
                "\r",
                header_lines[1] + "\r",
                BOM + row,
            ],
            "repeats.csv": [
                *header_lines,
                *header_lines,
                row,
                row,
                row + ",",
                "1,2",
                ",",
                row + "\r\r",
                " \r ",
            ],
            "blank.csv": ["", "  "],
            "title_only.csv": ["title"],
            "bad_header.csv": ["title", f'I"D,{HEADER}', row],
            "one_column.csv": ["title", "ID", "1", "1,2"],
            "key_named_like_a_feature.csv": ["title", f"AGE,{HEADER}", row],
            "types.csv": [
                "title",
                'a,a,a, b,,"c""",a.1',
                "TRUE,1,1,x,,1,",
                f"fAlse,2,{2**63},1,NA,true",
            ],
            "long.csv": [
                "title",
                f"ID,{HEADER},remark",
                f"{row},{long_remark}",
                f"{row},x{long_remark}",
            ],
        }
    )


def _make_split_lines() -> list[dict]:
    files = {
        "odd.csv": [HEADER, *(_make_data_line(field) for field in EDGE_CASE_FIELDS)],
        "lower.csv": [HEADER.lower(), _make_data_line()],
        "twice.csv": [f"AGE,{HEADER}", f"77,{_make_data_line()}"],
        "blank.csv": [" "],
        "bad_header.csv": [f'"{HEADER}', _make_data_line()],
        "_a=b": [HEADER, _make_data_line()],
        "_metadata": [HEADER, _make_data_line()],
    }
    return _make_numbered_lines(files, folder="train") + _make_numbered_lines(
        files, folder="test"
    )


def _make_features(**overrides) -> dict:
    return {**dict.fromkeys(FEATURES, 2), **overrides}


def _make_accounts() -> list[dict]:
    def make_account(account_id, upload_id=1, label=1, **overrides) -> dict:
        ids = {"account_id": account_id, "upload_id": upload_id}
        return {**ids, LABEL: label, **_make_features(**overrides)}

    return [
        *[make_account(1)] * 400,
        *(make_account(2, limit_bal=value) for value in (None, math.nan)),
        *(make_account(3, limit_bal=value) for value in (math.nan, math.nan)),
        *(make_account(4, bill_amt1=value) for value in (0.0, -0.0)),
        make_account(5, sex=None),
        make_account(5, education=None),
        make_account(6, age=-(2**31), pay_amt1=1e300, label=0),
        make_account(None),
        make_account(1, upload_id=2),
        make_account(2, upload_id=2, limit_bal=None),
        make_account(3, upload_id=2, limit_bal=math.nan),
        make_account(7, upload_id=99, label=None, limit_bal=-math.inf),
    ]


def _make_uploads() -> list[dict]:
    uploads = zip(range(1, 6), ["../a"] * 4 + [""], ["..", "", "_x", "", "1"])
    return [
        {
            "upload_id": i,
            "dataset_name": name,
            "dataset_version": v,
            "submitted_at": DST_GAP_TIMESTAMP,
        }
        for i, name, v in uploads
    ]


def _make_model_versions() -> list[dict]:
    """Build two versions of one model, with the higher version registered first."""
    model = {
        "model_name": "stump",
        "classes": ["a", "b"],
        "base_margins": [0],
        "learning_rate": 1,
    }
    return [
        {
            **model,
            "model_id": 1,
            "model_version": 5,
            "registered_at": DST_GAP_TIMESTAMP,
        },
        {
            **model,
            "model_id": 2,
            "model_version": 3,
            "registered_at": datetime(2025, 4, 1),
        },
    ]


def _make_model_nodes() -> list[dict]:
    """Build a stump and a single-leaf tree. As a float32, 0.1 exceeds the stump's 0.1 threshold."""
    nodes = [
        (1, 1, "limit_bal", 0.1, 0.25),
        (1, 2, "age", None, 0.0),
        (1, 3, None, 3.0, 2.0),
        (2, 1, None, None, -1.0),
    ]
    columns = ("model_id", "node_no", "feature", "threshold", "node_value")
    return [
        {"round_no": 1, "margin_no": 0, **dict(zip(columns, node))} for node in nodes
    ]


def _make_holdout_scores() -> list[dict]:
    rows = [
        *(
            (1, i * i % 3 % 2, i % 2, 0.5 + (i % 700) * 1e-13, None)
            for i in range(1_500)
        ),
        *(
            (2, i % 2, 1, score, None)
            for i, score in enumerate([0.0, -0.0, 1.0, 1.0, -1e-20, 2.0])
        ),
        (3, None, 1, 0.5, None),
        (4, -3, 2**31 - 1, math.nan, None),
        *(
            (5, label, 0, 0.5, [0.2, None, math.nan, 1.5, 0.0])
            for label in range(-1, 7)
        ),
        (5, 1, 1, 0.5, []),
    ]
    columns = ("run_id", "label", "prediction", "score", "class_probs")
    return [{"scored_at": DST_GAP_TIMESTAMP, **dict(zip(columns, row))} for row in rows]


def _make_run_events() -> list[dict]:
    events = [
        (1, "start", None, "job", None, None, -60),
        (1, "start", "later", "job", None, None, -60),
        (1, "end", None, None, None, "FINISHED", 90),
        (1, "end", None, None, None, None, 90),
        (1, "param", None, "learning_rate", None, "0.1", 0),
        (1, "param", None, "learning_rate", None, None, 1),
        (1, "param", None, None, None, "nameless", 1),
        (2, "end", None, None, None, "FINISHED", -5),
        (2, "start", "", None, None, None, 0.00001),
        (2, "metric", None, "training_roc_auc", math.nan, None, 0),
        (2, "metric", None, "training_roc_auc", 0.5, None, 0),
        (3, "Start", "upper", "job", None, None, 0),
        *(
            (run_id, "model", None, "stump", None, None, 45 - run_id % 3 * 40)
            for run_id in range(300)
        ),
        (7, "model", None, "stump", None, None, -500),
        (7, "model", None, "Stump", None, None, 0),
    ]
    columns = ("run_id", "kind", "experiment", "name", "metric_value", "text_value")
    rows = [
        {
            "event_id": i,
            "logged_at": DST_GAP_TIMESTAMP + timedelta(minutes=e[-1]),
            **dict(zip(columns, e)),
        }
        for i, e in enumerate(events)
    ]
    return rows + rows[:20]


def _make_requests() -> list[dict]:
    year_end = datetime(2025, 12, 31, 23, 59)
    timestamps = [
        DST_GAP_TIMESTAMP - timedelta(microseconds=1),
        DST_GAP_TIMESTAMP,
        year_end,
    ]
    variants = [
        {
            "model_version": version,
            "requested_at": timestamp,
            **_make_features(limit_bal=limit),
        }
        for version in (None, 3, 4, 5)
        for timestamp in timestamps
        for limit in (0.1, 0.05, 1e300, None)
    ]
    rows = [
        {
            "request_id": i,
            "account_id": 1,
            "model_name": "stump",
            "received_at": timestamps[2],
            **v,
        }
        for i, v in enumerate(variants)
    ]
    null_key_row = {
        **rows[0],
        "request_id": 999,
        "account_id": None,
        "model_name": DEFAULTS_MODEL,
    }
    return [*rows, *[rows[4]] * 150, null_key_row]


def _make_outcomes() -> list[dict]:
    reports = [
        (1, date(2025, 4, 1), 1, 0),
        (1, date(2025, 4, 30), 0, 0),
        (1, date(2025, 4, 2), None, 5),
        (1, date(2025, 4, 2), 2, 6),
        (1, date(2026, 1, 15), 1, 9),
        (1, date(2026, 1, 1), 0, 1),
        (None, date(2025, 4, 1), 1, 0),
    ]
    columns = ("account_id", "due_month", "defaulted")
    return 2 * [
        {
            "outcome_id": i,
            "reported_at": DST_GAP_TIMESTAMP + timedelta(r[-1]),
            **dict(zip(columns, r)),
        }
        for i, r in enumerate(reports)
    ]
