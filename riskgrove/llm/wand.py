"""Block-max WAND (Ding and Suel, SIGIR 2011) over one shard, for batches of queries.

A document is evaluated only if an upper bound on its score reaches the query's threshold, the score
of its current k-th best document. The bounds are tightened in three steps:

1. The maximum weights of the query's posting lists determine whether it can skip the shard.
2. Short posting lists are scored first. A document is a pivot if its score from the short lists,
   plus the block maxima of the long lists at that document, reaches the threshold.
3. Long posting lists are read only in blocks that contain a pivot. Pivots are scored exactly, and
   the threshold is updated before the next block.

All posting lists share the same block boundaries, so one vectorised operation processes a whole
block for many queries, whereas the standard algorithm advances one cursor by one posting.
"""

import numpy as np

from riskgrove.llm.postings import Shard, concat_ranges, iter_posting_batches

DOCUMENTS_PER_BLOCK = 128
QUERIES_PER_BATCH = 256

# A posting list is long if it contains more than this fraction of the shard's documents.
LONG_POSTING_LIST_RATIO = 1 / 16


class QueryBlock:
    """A block of queries and the current top-k documents for each.

    Weights and scores are integers stored as doubles. Their sums are exact in any order, so bounds
    are safe and identical documents get identical scores across shards.
    """

    def __init__(self, block: Shard, k: int):
        self.ids = block.ids.take(np.arange(len(block.ids)))
        terms = np.repeat(np.arange(len(block.sizes), dtype=np.int32), block.sizes)
        self.terms = terms[np.argsort(block.slots, kind="stable")]
        self.borders = np.append(
            0, np.cumsum(np.bincount(block.slots, minlength=len(self.ids)))
        )
        self.scores = np.zeros((len(self.ids), k))
        self.documents = np.zeros((len(self.ids), k), np.int64)

    def thresholds(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the minimum score to enter each top k. Ties may win on id; zero never qualifies."""
        return np.maximum(self.scores[query_indices, -1], 1)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Merge candidate documents into each query's top k."""
        k = self.scores.shape[1]
        updated_queries = np.unique(query_indices)
        query_indices = np.concatenate([np.repeat(updated_queries, k), query_indices])
        scores = np.concatenate([self.scores[updated_queries].ravel(), scores])
        doc_ids = np.concatenate([self.documents[updated_queries].ravel(), doc_ids])
        order = np.lexsort((doc_ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.documents[updated_queries] = (
            scores[top_k],
            doc_ids[top_k],
        )


class BlockMaxIndex:
    """Weighted posting lists of one shard, one for each term in a block of queries."""

    def __init__(
        self, ids: np.ndarray, sizes: np.ndarray, slots: np.ndarray, weights: np.ndarray
    ):
        self.ids = ids
        self.slots = slots
        self.weights = weights
        self.starts = np.cumsum(sizes) - sizes
        self.list_maxima = np.zeros(len(sizes))
        self.list_maxima[sizes > 0] = np.maximum.reduceat(
            weights, self.starts[sizes > 0]
        )

        long_lists = np.flatnonzero(sizes > max(1, LONG_POSTING_LIST_RATIO * len(ids)))
        self.long_rows = np.full(len(sizes), -1)
        self.long_rows[long_lists] = np.arange(len(long_lists))
        self.short_sizes = np.where(self.long_rows < 0, sizes, 0)

        self.blocks = np.zeros(
            (-(-len(ids) // DOCUMENTS_PER_BLOCK), len(long_lists), DOCUMENTS_PER_BLOCK)
        )
        for batch_terms in (
            long_lists[batch] for batch in iter_posting_batches(sizes[long_lists])
        ):
            postings = concat_ranges(self.starts[batch_terms], sizes[batch_terms])
            block, offset = np.divmod(self.slots[postings], DOCUMENTS_PER_BLOCK)
            self.blocks[
                block, self.long_rows[batch_terms].repeat(sizes[batch_terms]), offset
            ] = weights[postings]
        self.block_maxima = self.blocks.max(axis=2).T

    def search(self, queries: QueryBlock) -> int:
        """Update each query's top k from this shard and return the total number of blocks read."""
        nonempty_queries = np.flatnonzero(np.diff(queries.borders))
        upper_bounds = np.add.reduceat(
            self.list_maxima[queries.terms], queries.borders[nonempty_queries]
        )
        active_queries = nonempty_queries[
            upper_bounds >= queries.thresholds(nonempty_queries)
        ]
        batch_starts = range(0, len(active_queries), QUERIES_PER_BATCH)
        return sum(
            self._walk(queries, active_queries[start : start + QUERIES_PER_BATCH])
            for start in batch_starts
        )

    def _walk(self, queries: QueryBlock, query_indices: np.ndarray) -> int:
        short_list_scores, long_list_mask = self._lead(queries, query_indices)
        long_list_bounds = long_list_mask @ self.block_maxima
        block_bounds = short_list_scores.max(axis=2) + long_list_bounds
        blocks_read = 0
        for block, postings in enumerate(self.blocks):
            thresholds = queries.thresholds(query_indices)
            pivot_queries = np.flatnonzero(block_bounds[:, block] >= thresholds)
            blocks_read += len(pivot_queries)
            scores = (
                short_list_scores[pivot_queries, block]
                + long_list_mask[pivot_queries] @ postings
            )
            rows, offsets = np.nonzero(scores >= thresholds[pivot_queries, None])
            if len(rows):
                doc_ids = self.ids[block * DOCUMENTS_PER_BLOCK + offsets]
                queries.offer(
                    query_indices[pivot_queries[rows]], scores[rows, offsets], doc_ids
                )
        return blocks_read

    def _lead(
        self, queries: QueryBlock, query_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's document scores from its short lists and a mask of its long lists."""
        num_blocks, num_long_lists, _ = self.blocks.shape
        term_counts = (
            queries.borders[query_indices + 1] - queries.borders[query_indices]
        )
        terms = queries.terms[
            concat_ranges(queries.borders[query_indices], term_counts)
        ].astype(np.intp)
        rows = np.repeat(np.arange(len(query_indices)), term_counts)

        # Terms without a long list have index -1 and map to the extra column, which is dropped.
        long_list_mask = np.zeros((len(query_indices), num_long_lists + 1))
        long_list_mask[rows, self.long_rows.take(terms)] = 1

        sizes = self.short_sizes.take(terms)
        short_indices = np.flatnonzero(sizes)
        starts = self.starts.take(terms[short_indices])
        sizes = sizes[short_indices]
        boundaries = np.searchsorted(
            rows[short_indices], np.arange(len(query_indices) + 1)
        ).tolist()
        short_list_scores = np.empty(
            (len(query_indices), num_blocks * DOCUMENTS_PER_BLOCK)
        )
        for query_scores, start, end in zip(
            short_list_scores, boundaries, boundaries[1:]
        ):
            postings = concat_ranges(starts[start:end], sizes[start:end])
            query_scores[:] = np.bincount(
                self.slots.take(postings),
                self.weights.take(postings),
                len(query_scores),
            )
        return (
            short_list_scores.reshape(
                len(query_indices), num_blocks, DOCUMENTS_PER_BLOCK
            ),
            long_list_mask[:, :-1],
        )
