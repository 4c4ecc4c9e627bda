"""End-to-end tests for the corpus pipeline. All text, including toxic words, is synthetic."""

from pathlib import Path

import pytest

import corpus_pipeline
from riskgrove.llm.frames import stored
from riskgrove.sources.tables import create_local_df, read_table
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = {i: prose(i, 100) for i in range(40)}
TOXIC_DOCS = {
    100 + i: f"{prose(100 + i, 50)} grubwit zorfhead grubwit" for i in range(12)
}
PASSAGE = prose(200, 80)
QUESTION = prose(201, 20)
LONG = prose(202, 30_000)
INJECTED_DOCS = {
    300: CLEAN_DOCS[0].upper().replace("É", "é"),
    301: f"first<{PASSAGE}>{prose(301, 100)}",
    302: f"second[{PASSAGE}]{prose(302, 100)}",
    303: f"{prose(303, 100)} {QUESTION}",
    304: LONG,
    305: f"{LONG} postscript",
    306: None,
    307: "",
    None: prose(308, 100),
}


def write_tables(
    spark, output_dir: Path, texts: list[tuple], labels: list, benchmark_items: list
) -> str:
    rows = [
        (i, text, None, None, text and len(text)) for i, text in texts if text != ""
    ]
    rows += [(i, text, "en", "web", 0) for i, text in texts if text == ""]
    tables = {
        "documents": with_conflicting_columns(
            create_local_df(spark, rows, DOCUMENTS_SCHEMA), "score", "spans"
        ),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    labels = [(i, 0) for i in CLEAN_DOCS] + [(i, 1) for i in list(TOXIC_DOCS)[:-2]]
    texts = [*(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), (1, CLEAN_DOCS[1])]
    return write_tables(spark, tmp_path, texts, labels, [(1, QUESTION)])


def test_each_stage_drops_or_modifies_only_expected_documents(spark, corpus):
    documents_df, expected = (
        read_table(spark, corpus, "documents"),
        CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS,
    )
    input_dtypes = documents_df.dtypes
    without_passage = {i: INJECTED_DOCS[i].replace(PASSAGE, "") for i in (301, 302)}
    stage_changes = [
        (TOXIC_DOCS, {}),
        ([300, 305, 307], {}),
        ([], without_passage),
        ([303], {}),
        ([306], {}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, stage_changes, strict=True
    ):
        documents_df = stored(stage(spark, documents_df, corpus))
        rows = documents_df.collect()
        expected = {
            i: text for i, text in expected.items() if i not in dropped_ids
        } | updated_texts
        assert {row.doc_id: row.text for row in rows} == expected, name
        assert documents_df.dtypes[
            : len(input_dtypes)
        ] == input_dtypes and preserves_conflicting_columns(rows)
    assert len(rows) == len(expected) and all(
        row.n_chars == len(row.text) for row in rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert result_df.count() == 0 and result_df.columns[-3:] == [
        "n_tokens",
        "epoch",
        "position",
    ]
