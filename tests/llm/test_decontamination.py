import hashlib
import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskgrove.llm import decontamination, queries
from riskgrove.llm.decontamination import decontaminate, find_contamination
from riskgrove.llm.frames import stored
from riskgrove.llm.suffix_automaton import SuffixAutomaton
from riskgrove.sources.tables import create_local_df
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan

ITEMS_SCHEMA = "item_id long, text string"
words_strategy = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def words_of(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def build_ngram_index(items, ngram_size: int) -> dict[tuple, set]:
    ngram_index = {}
    for item_id, words in items:
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    return ngram_index


def find_matches_brute_force(
    ngram_index: dict[tuple, set], words
) -> dict[tuple[int, int], set]:
    sizes = {len(ngram) for ngram in ngram_index}
    spans = (
        (start, start + size)
        for size in sizes
        for start in range(len(words) - size + 1)
    )
    return {
        (a, b): ngram_index[tuple(words[a:b])]
        for a, b in spans
        if tuple(words[a:b]) in ngram_index
    }


@given(st.lists(words_strategy, max_size=4), words_strategy, st.integers(1, 5))
def test_suffix_automaton_matches_brute_force(texts, words, ngram_size):
    items = list(enumerate(texts))
    matches = {
        (a, b): ids
        for a, b, ids in SuffixAutomaton(items, ngram_size).occurrences(words)
    }
    assert matches == find_matches_brute_force(
        build_ngram_index(items, ngram_size), words
    )


def test_report_matches_brute_force_on_sample_tables(spark, sample_tables):
    benchmark_pdf = pd.read_parquet(f"{sample_tables}/benchmark.parquet")
    ngram_index = build_ngram_index(
        zip(benchmark_pdf.item_id, map(words_of, benchmark_pdf.text)), 13
    )
    expected = []
    for document in pd.read_parquet(f"{sample_tables}/documents.parquet").itertuples():
        words = words_of(document.text)
        matches = find_matches_brute_force(ngram_index, words)
        n_matched = len({position for span in matches for position in range(*span)})
        item_ids = sorted(map(str, set().union(*matches.values())))
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        is_contaminated = n_matched > 0 and 20 * n_matched >= len(words)
        expected.append(
            (
                document.doc_id,
                len(words),
                n_matched,
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    report_df = queries.benchmark_contamination(spark, sample_tables)
    assert any(row[-1] for row in expected) and "Exchange" not in get_executed_plan(
        report_df
    )
    assert_same_rows(report_df, expected)


@pytest.mark.parametrize("pass_bytes", [1000, 25])
def test_handles_edge_case_rows_in_single_and_multiple_passes(spark, pass_bytes):
    items = [
        (10, "One, two three four"),
        (9, "three FOUR five"),
        (9, "three FOUR five"),
    ]
    items += [(2, "Éclair"), (None, "no name"), (3, None), (4, "?!")]
    texts = ["x ONE two-three four five y", "éclair", "Éclair!", "no name", None, ""]
    texts.append(prose(0, 50_000) + " two three four")
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, [0, 0, None, 3, 4, 5, 6]), "n_hit"
    )
    result_df = find_contamination(
        documents_df, create_local_df(spark, items, ITEMS_SCHEMA), 3, 0.05, pass_bytes
    )
    rows = result_df.collect()
    assert preserves_conflicting_columns(rows)
    assert_same_rows(
        [(row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in rows],
        [
            (7, 5, ["10", "9"], True),
            (1, 0, [], False),
            (1, 1, ["2"], True),
            (2, 2, [], True),
            (0, 0, [], False),
            (0, 0, [], False),
            (50_003, 3, ["10"], False),
        ],
    )


def test_large_benchmark_materializes_only_matches_between_passes(spark, monkeypatch):
    materialized_dfs = []

    def spy_stored(df):
        materialized_dfs.append(stored(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "stored", spy_stored)
    items = [(item_id, f"question {item_id} answer {item_id}") for item_id in range(12)]
    contaminated_text = "before " + " ".join(text for _, text in items) + " after"
    documents_df = make_documents_df(spark, [contaminated_text] * 50 + ["clean"] * 50)
    cleaned_df = decontaminate(
        documents_df,
        create_local_df(spark, items, ITEMS_SCHEMA),
        max_coverage=1,
        pass_bytes=100,
    )
    assert_same_rows(
        cleaned_df.groupBy("text").count(), [("before  after", 50), ("clean", 50)]
    )
    assert [(df.count(), "row" in df.columns) for df in materialized_dfs] == [
        (1, False)
    ] * 3


def test_drops_documents_at_coverage_threshold_and_removes_spans_below_it(spark):
    texts = [
        "é " * 57 + "Red, green; blue.",
        "é " * 58 + "Red, green; blue.",
        "red green",
        None,
    ]
    rows = [(i, text, 7) for i, text in enumerate(texts)]
    documents_df = create_local_df(
        spark, rows, "doc_id long, text string, n_chars long"
    )
    documents_df = with_conflicting_columns(documents_df, "spans")
    cleaned_df = decontaminate(
        documents_df, create_local_df(spark, [(1, "red green blue")], ITEMS_SCHEMA)
    )
    assert cleaned_df.dtypes == documents_df.dtypes
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_chars", "spans"),
        [
            (1, "é " * 58 + ".", 117, "spans"),
            (2, "red green", 7, "spans"),
            (3, None, 7, "spans"),
        ],
    )


def test_handles_empty_benchmark_or_documents(spark):
    empty_items_df = create_local_df(spark, [], ITEMS_SCHEMA)
    single_item_df = create_local_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert_same_rows(
        decontaminate(make_documents_df(spark, ["a"]), empty_items_df), [(0, "a")]
    )
    assert decontaminate(make_documents_df(spark, []), single_item_df).count() == 0
