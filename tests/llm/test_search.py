import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskgrove.llm import queries
from riskgrove.llm.postings import Shard
from riskgrove.llm.search import Bm25, _build_block_max_index, build_index, search
from riskgrove.llm.wand import DOCUMENTS_PER_BLOCK, BlockMaxIndex, QueryBlock
from riskgrove.sources.tables import create_local_df
from tests.llm.support import prose, with_conflicting_columns

DOCUMENTS = "doc_id long, text string"
QUERIES = "query_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def top_k_brute_force(documents, query_rows, k: int) -> list[tuple]:
    documents = [
        (doc_id, tokenize(text)) for doc_id, text in documents if doc_id is not None
    ]
    avg_doc_length = sum(len(tokens) for _, tokens in documents) / len(documents)
    inverted_index = defaultdict(list)
    for doc_index, (_, tokens) in enumerate(documents):
        for term, tf in Counter(tokens).items():
            inverted_index[term].append(
                (doc_index, tf * 2.2 / (tf + 0.3 + 0.9 * len(tokens) / avg_doc_length))
            )
    rows = []
    for query_id, text in query_rows:
        scores = Counter()
        for postings in (inverted_index[term] for term in set(tokenize(text))):
            idf = math.log(
                1 + (len(documents) - len(postings) + 0.5) / (len(postings) + 0.5)
            )
            scores.update({doc_index: idf * weight for doc_index, weight in postings})
        ranked = sorted(
            (-score, documents[doc_index][0]) for doc_index, score in scores.items()
        )[:k]
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)
        ]
    return rows


def assert_same_hits(actual, expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda r: str(r[:3])) for rows in (actual.collect(), expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_similar_documents_has_full_recall_on_sample_tables(spark, sample_tables):
    documents_pdf = pd.read_parquet(f"{sample_tables}/documents.parquet")
    documents = list(zip(documents_pdf.doc_id, documents_pdf.text))
    expected = top_k_brute_force(
        documents, [d for d in documents if d[0] % 20 == 0], 10
    )
    assert_same_hits(queries.similar_documents(spark, sample_tables), expected)


def test_search_handles_edge_cases_across_shards_and_blocks(spark):
    documents = [(i, prose(i, 3 + i % 40, 300)) for i in range(600)]
    documents += [(1000 - i, "Tied, tied TEXT") for i in range(9)] + [
        (992, "Tied, tied TEXT")
    ]
    documents += [
        (None, "tied text"),
        (700, None),
        (701, "?!"),
        (702, prose(1, 70_000) + " finis"),
    ]
    query_rows = [(i, prose(-i, 1 + i, 300)) for i in range(30)]
    query_rows += [
        (50, "tied"),
        (50, "tied"),
        (None, "finis"),
        (51, None),
        (52, ""),
        (53, "unheard"),
    ]
    documents_df = with_conflicting_columns(
        create_local_df(spark, documents, DOCUMENTS), "terms"
    )
    index = build_index(documents_df, shard_bytes=3000)
    hits_df = search(
        index,
        with_conflicting_columns(create_local_df(spark, query_rows, QUERIES)),
        4,
        block_bytes=500,
    )
    assert index.shards.count() > 15
    assert_same_hits(hits_df, top_k_brute_force(documents, query_rows, 4))


def test_skips_blocks_below_score_threshold():
    num_docs = 20 * DOCUMENTS_PER_BLOCK
    weights = np.ones(num_docs)
    weights[[3, num_docs - 1]] = 9, 10
    index = BlockMaxIndex(
        np.arange(num_docs), np.array([num_docs]), np.arange(num_docs), weights
    )
    ones = np.ones(1, int)
    query_block = QueryBlock(
        Shard(pa.array([0]), ones, pa.array([b"term"]), ones, np.zeros(1, int), ones),
        k=1,
    )
    assert index.search(query_block) == 2
    assert query_block.documents.tolist() == [[num_docs - 1]]

    query_block.offer(np.array([0]), np.array([11.0]), np.array([-1]))
    assert index.search(query_block) == 0


def test_empty_documents_or_queries_return_no_hits(spark):
    empty_rows, single_row = [], [(1, "word")]
    for documents, query_rows in [
        (empty_rows, single_row),
        (single_row, empty_rows),
        ([(1, "")], single_row),
    ]:
        index = build_index(create_local_df(spark, documents, DOCUMENTS))
        assert search(index, create_local_df(spark, query_rows, QUERIES)).count() == 0


def test_index_build_peak_memory_is_close_to_index_size():
    num_docs, num_terms = 2_048, 1_000
    terms = pa.array([b"%d" % term for term in range(num_terms)])
    doc_freqs = np.full(num_terms, num_docs)
    slots = np.tile(np.arange(num_docs, dtype=np.uint16), num_terms)
    doc_lengths = np.full(num_docs, num_terms)
    term_freqs = np.ones(len(slots), np.uint8)
    shard = Shard(
        pa.array(range(num_docs)), doc_lengths, terms, doc_freqs, slots, term_freqs
    )
    tracemalloc.start()
    try:
        index = _build_block_max_index(
            shard, terms, doc_freqs, Bm25(num_docs, num_terms, 1.2, 0.75)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.25 * (
        index.slots.nbytes + index.weights.nbytes + index.blocks.nbytes
    )


def test_large_term_frequencies_do_not_overflow(spark):
    documents = [(tf, "echo " * tf + "end") for tf in (1, 255, 256, 65_536)]
    index = build_index(create_local_df(spark, documents, DOCUMENTS), 1)
    query_rows = [(0, "echo")]
    hits_df = search(index, create_local_df(spark, query_rows, QUERIES))
    assert_same_hits(hits_df, top_k_brute_force(documents, query_rows, 10))
