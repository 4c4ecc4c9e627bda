"""Training data storage for a fit: rows are binned, packed into blocks and cached in Spark.

A row takes one byte per feature, one for its class and eight per margin. Blocks are checkpointed
to the shared directory, so recovering from a lost executor only requires rereading its blocks and
re-evaluating the latest trees. A row used by several fits is stored once, with margins for each.
"""

import math
import pickle
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import repeat
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskgrove.boosting.bins import (
    MAX_BINS,
    MAX_COUNTS_BYTES,
    Bins,
    SharedCodes,
    ValueCounts,
    count_values,
    find_oversized_buckets,
    is_in_buckets,
    merge_counts,
    refine_counts,
)
from riskgrove.boosting.partials import KeyedSummaries, fold, merge_partitions
from riskgrove.boosting.trees import (
    Model,
    Tree,
    add_tree_outputs,
    class_probabilities,
    get_leaf_ids,
    predict_leaf_ids,
    total_loss,
)
from riskgrove.sources.scratch import checkpoint

# Small enough for a block's working arrays to fit in the CPU cache.
MAX_BLOCK_ROWS = 1 << 15

# Measured in rows times margins. Below the minimum, task startup costs more than the work itself.
MIN_TASK_SIZE, MAX_TASK_SIZE = 40_000, 4_000_000

# Checkpoint the blocks after this many segments and only update the cache in between. This bounds
# the number of trees to re-evaluate without rewriting every row for each segment.
SEGMENTS_PER_CHECKPOINT = 5

# Histogram plane indices. POSITIVE_RESIDUAL is only needed by the exact split search.
ROWS, RESIDUAL, WEIGHT, POSITIVE_RESIDUAL = range(4)

# Maps each group of rows to the fits that use it.
FitsByGroup = Mapping[int, Sequence[int]]

_CountsByFeature = dict[int, ValueCounts]


class Block(NamedTuple):
    """Rows of one fit. Held-out rows have no `codes`, and most training rows need no `values`."""

    fit_no: int
    held_out: bool
    targets: np.ndarray
    leaf_sums: np.ndarray
    codes: np.ndarray
    values: np.ndarray


class _StoredBlock(NamedTuple):
    """Rows of one group, with the leaf sums of each fit that uses them."""

    held_out: bool
    targets: np.ndarray
    leaf_sums: dict[int, np.ndarray]
    codes: SharedCodes
    values: np.ndarray

    def views(self, fits: Container[int]) -> Iterator[Block]:
        """Yield a `Block` for each of the given fits that uses these rows."""
        values = self.values.astype(np.float64)
        for fit_no, sums in self.leaf_sums.items():
            if fit_no in fits:
                yield Block(
                    fit_no,
                    self.held_out,
                    self.targets,
                    sums,
                    self.codes.seen_by(fit_no),
                    values,
                )

    def to_batch(self) -> pa.RecordBatch:
        fields = (
            self.held_out,
            self.targets,
            self.leaf_sums,
            tuple(self.codes),
            self.values,
        )
        return pa.record_batch(
            {"block": [pickle.dumps(fields, pickle.HIGHEST_PROTOCOL)]}
        )


class PassTotals(NamedTuple):
    """Aggregates from one pass for one fit: its losses and one histogram per margin."""

    train_loss: float
    held_out_loss: float
    histograms: list[np.ndarray]


# Reduces a fit's number and totals to the small result that the executors send to the driver.
FinalizeFn = Callable[[int, PassTotals], Any]


@dataclass
class FitState:
    """The state of one fit that is sent to the tasks.

    `model` holds only the trees that the blocks' leaf sums do not include yet. `growing` lists
    each margin's unfinished trees.
    """

    model: Model
    bins: Bins
    exact: bool
    growing: Sequence[Sequence[Tree]] = ()

    @cached_property
    def _encoded_trees(self) -> list[Tree]:
        return [self.bins.encode_tree(tree) for tree in self.model.trees]

    @property
    def cell_counts(self) -> list[int]:
        return [
            math.prod(len(get_leaf_ids(tree)) for tree in trees)
            for trees in self.growing
        ]

    @property
    def histogram_bytes(self) -> int:
        return 8 * self._planes * sum(self.cell_counts) * len(self.bins)

    @property
    def _planes(self) -> int:
        return 4 if self.exact else 3

    def leaf_sums(self, block: Block) -> np.ndarray:
        if block.values.size:
            return add_tree_outputs(block.leaf_sums, self.model.trees, block.values)
        return add_tree_outputs(block.leaf_sums, self._encoded_trees, block.codes)

    def probabilities(self, block: Block) -> np.ndarray:
        return class_probabilities(self.model.margins_from(self.leaf_sums(block)))

    def gradients(
        self, block: Block, probabilities: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the rows' cell indices, residuals and weights (Hessians) for each margin.

        A cell is a combination of one leaf from each growing tree.
        """
        first_class = 1 if self.model.is_binary else 0
        for class_no, trees in enumerate(self.growing, first_class):
            cells = np.zeros(len(block.targets), np.intp)
            for tree in trees:
                if block.values.size:
                    row_leaf_ids = predict_leaf_ids(tree, block.values)
                else:
                    row_leaf_ids = predict_leaf_ids(
                        self.bins.encode_tree(tree), block.codes
                    )
                leaf_ids = get_leaf_ids(tree)
                leaf_indices = np.searchsorted(leaf_ids, np.arange(leaf_ids[-1] + 1))
                cells = cells * len(leaf_ids) + leaf_indices.take(
                    row_leaf_ids, mode="wrap"
                )
            p = probabilities[class_no]
            yield cells, (block.targets == class_no) - p, p * (1 - p)

    def totals(self, block: Block) -> PassTotals:
        probabilities = self.probabilities(block)
        loss = total_loss(probabilities, block.targets)
        if block.held_out:
            return PassTotals(0.0, loss, [])
        histograms = [
            self._histogram(block, cell_count, *gradients)
            for cell_count, gradients in zip(
                self.cell_counts, self.gradients(block, probabilities)
            )
        ]
        return PassTotals(loss, 0.0, histograms)

    def _histogram(
        self,
        block: Block,
        cell_count: int,
        cells: np.ndarray,
        residuals: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Build a histogram of sums indexed by plane, cell and bin."""
        histogram = np.empty((self._planes, cell_count, len(self.bins)))
        # Pack residual and weight into one complex number to sum both in a single pass.
        packed = residuals + 1j * weights
        cell_offsets = cells * MAX_BINS
        for feature, codes in enumerate(block.codes):
            flat_indices = cell_offsets + codes
            sums = np.zeros(cell_count * MAX_BINS, complex)
            np.add.at(sums, flat_indices, packed)
            planes = [
                np.bincount(flat_indices, minlength=len(sums)),
                sums.real,
                sums.imag,
            ]
            if self.exact:
                planes.append(
                    np.bincount(flat_indices, residuals.clip(min=0), len(sums))
                )
            for out, plane in zip(histogram[:, :, self.bins.span(feature)], planes):
                out[:] = plane.reshape(cell_count, -1)[:, : out.shape[1]]
        return histogram


class Blocks:
    """A cached DataFrame of blocks, unpersisted on exit when used as a context manager."""

    def __init__(
        self,
        rows: DataFrame,
        num_partitions: int,
        rows_per_group: Mapping[int, int],
        fits_by_group: FitsByGroup,
        stages: Mapping[int, FitState],
    ):
        """Pack `rows`, whose columns are `group`, `held_out`, `target` and then the features."""
        num_margins = {
            fit_no: len(state.model.base_margins) for fit_no, state in stages.items()
        }
        row_count = sum(rows_per_group[group] for group in fits_by_group)
        total_size = sum(
            rows_per_group[group] * num_margins[fit_no]
            for group in fits_by_group
            for fit_no in fits_by_group[group]
        )
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        # Each task returns histograms for all fits that share its rows, so extra fits do not
        # justify extra tasks.
        max_useful_tasks = row_count * max(num_margins.values()) // MIN_TASK_SIZE
        num_tasks = max(
            2, min(num_cores, max_useful_tasks), math.ceil(total_size / MAX_TASK_SIZE)
        )
        rows_per_task = math.ceil(row_count / num_tasks)
        rows_per_block = math.ceil(
            rows_per_task / math.ceil(rows_per_task / MAX_BLOCK_ROWS)
        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_task = TaskContext.get().partitionId() * math.ceil(
                num_tasks / num_partitions
            )
            chunks = enumerate(_iter_chunks(batches, rows_per_block), first_task)
            for chunk_idx, (group, *chunk) in chunks:
                batch = _create_block(
                    {fit_no: stages[fit_no] for fit_no in fits_by_group[group]}, *chunk
                ).to_batch()
                yield batch.append_column(
                    "task", pa.array([chunk_idx % num_tasks], pa.int32())
                )

        self._tasks = num_tasks
        # Block assignment depends on row order, so checkpoint before repartitioning. Otherwise a
        # retried task could duplicate or drop rows.
        packed_df = checkpoint(
            rows.mapInArrow(pack_partition, "block binary, task int")
        )
        self._written = checkpoint(
            packed_df.repartitionById(num_tasks, "task").drop("task")
        )
        self._unwritten: tuple[Mapping[int, FitState], ...] = ()
        self.table = self._written.persist()

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self.table.unpersist()

    def scan(
        self, stages: Mapping[int, FitState], finalize: FinalizeFn
    ) -> dict[int, Any]:
        """Aggregate and finalize each given fit's totals in one pass, without shuffling rows."""

        def summarize(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, PassTotals]]:
            for block in _coalesce_blocks(read_blocks(batches, stages)):
                yield block.fit_no, stages[block.fit_no].totals(block)

        summary_bytes = sum(state.histogram_bytes for state in stages.values())
        return merge_partitions(
            self.table,
            self._tasks,
            summary_bytes,
            summarize,
            _merge_totals,
            finalize,
            len(stages),
        )

    def advance(self, stages: Mapping[int, FitState]) -> None:
        """Add the given fits' trees to the cached leaf sums and drop the data of all other fits."""
        self._unwritten = segments = (*self._unwritten, stages)

        def update_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches):
                if (
                    updated_block := reduce(_update_leaf_sums, segments, block)
                ).leaf_sums:
                    yield updated_block.to_batch()

        updated_df = self._written.mapInArrow(update_partition, "block binary")
        if len(segments) == SEGMENTS_PER_CHECKPOINT:
            updated_df = checkpoint(updated_df)
            self._written, self._unwritten = updated_df, ()
        self.table.unpersist()
        self.table = updated_df.persist()


class InMemoryBlocks:
    """In-memory blocks for a group that is small enough to fit in a single task."""

    def __init__(self, rows: pa.Table, stages: Mapping[int, FitState]):
        chunks = _iter_chunks(rows.to_batches(MAX_BLOCK_ROWS), MAX_BLOCK_ROWS)
        self._blocks = [_create_block(stages, *chunk) for _, *chunk in chunks]

    def scan(
        self, stages: Mapping[int, FitState], finalize: FinalizeFn
    ) -> dict[int, Any]:
        views = (view for block in self._blocks for view in block.views(stages))
        totals = ((view.fit_no, stages[view.fit_no].totals(view)) for view in views)
        return {
            fit_no: finalize(fit_no, merged)
            for fit_no, merged in fold(totals, _merge_totals).items()
        }

    def advance(self, stages: Mapping[int, FitState]) -> None:
        self._blocks = [_update_leaf_sums(block, stages) for block in self._blocks]


def count_feature_values(
    rows: DataFrame, num_partitions: int, fits_by_group: FitsByGroup
) -> dict[int, list[ValueCounts]]:
    """Return the value counts used for binning, by fit and feature.

    `rows` has the same schema as for `Blocks`. Oversized buckets are recounted in up to eight extra
    passes, though usually none are needed.
    """
    num_fits = len(set().union(*fits_by_group.values()))
    summary_bytes = num_fits * len(rows.columns) * MAX_COUNTS_BYTES
    train_df = rows.filter("NOT held_out")
    run_pass = partial(
        merge_partitions,
        train_df,
        num_partitions,
        summary_bytes,
        merge=_merge_feature_counts,
        key_count=num_fits,
    )
    return _count_with_refinement(run_pass, fits_by_group)


def count_feature_values_locally(
    rows: pa.Table, fits_by_group: FitsByGroup
) -> dict[int, list[ValueCounts]]:
    """Compute the same counts as `count_feature_values` for rows held in a single task."""
    train_batches = rows.filter(pc.invert(rows["held_out"])).to_batches(MAX_BLOCK_ROWS)
    return _count_with_refinement(
        lambda summarize: fold(summarize(train_batches), _merge_feature_counts),
        fits_by_group,
    )


def _count_with_refinement(
    run_pass: Callable[[Callable[..., KeyedSummaries]], dict[int, _CountsByFeature]],
    fits_by_group: FitsByGroup,
) -> dict[int, list[ValueCounts]]:
    """Count feature values, then recount oversized buckets until none remain.

    `run_pass` applies a function to the training rows and merges the resulting counts.
    """

    def count_all(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, _CountsByFeature]]:
        for group, _, _, values in _iter_chunks(batches, MAX_BLOCK_ROWS):
            yield from zip(
                fits_by_group[group], repeat(dict(enumerate(map(count_values, values))))
            )

    def count_in_buckets(
        buckets_by_fit: Mapping[int, _CountsByFeature],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, _CountsByFeature]]:
        for group, _, _, values in _iter_chunks(batches, MAX_BLOCK_ROWS):
            for fit_no in fits_by_group[group]:
                buckets = buckets_by_fit[fit_no]
                matched = {
                    f: values[f][is_in_buckets(values[f], buckets[f])] for f in buckets
                }
                yield fit_no, {
                    f: count_values(vals) for f, vals in matched.items() if len(vals)
                }

    counts = run_pass(count_all)
    while any(
        (
            oversized := {
                fit_no: _find_oversized_buckets_by_feature(fit_counts)
                for fit_no, fit_counts in counts.items()
            }
        ).values()
    ):
        for fit_no, refined in run_pass(partial(count_in_buckets, oversized)).items():
            counts[fit_no] |= {
                f: refine_counts(counts[fit_no][f], refined[f]) for f in refined
            }
    return {fit_no: list(fit_counts.values()) for fit_no, fit_counts in counts.items()}


def read_blocks(
    batches: Iterator[pa.RecordBatch], fits: Container[int]
) -> Iterator[Block]:
    for block in _deserialize_blocks(batches):
        yield from block.views(fits)


def _coalesce_blocks(blocks: Iterator[Block]) -> Iterator[Block]:
    """Concatenate each fit's small blocks to amortize the fixed cost of building a histogram."""

    def concat_blocks(pending: list[Block]) -> Block:
        arrays = (
            np.concatenate(parts, axis=-1)
            for parts in zip(*(block[2:] for block in pending))
        )
        return (
            pending[0]
            if len(pending) == 1
            else Block(pending[0].fit_no, pending[0].held_out, *arrays)
        )

    buffers: dict[tuple, list[Block]] = {}
    for block in blocks:
        key = block.fit_no, block.held_out, len(block.values)
        buffers.setdefault(key, []).append(block)
        if 2 * sum(len(buffered.targets) for buffered in buffers[key]) > MAX_BLOCK_ROWS:
            yield concat_blocks(buffers.pop(key))
    yield from map(concat_blocks, buffers.values())


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_StoredBlock]:
    for payload in (payload for batch in batches for payload in batch["block"]):
        held_out, targets, leaf_sums, codes, values = pickle.loads(payload.as_buffer())
        yield _StoredBlock(held_out, targets, leaf_sums, SharedCodes(*codes), values)


def _create_block(
    stages: Mapping[int, FitState],
    held_out: bool,
    targets: np.ndarray,
    values: np.ndarray,
) -> _StoredBlock:
    matrix, leaf_sums = values.astype(np.float64), {}
    for fit_no, state in stages.items():
        zeros = np.zeros((len(state.model.base_margins), len(targets)))
        leaf_sums[fit_no] = add_tree_outputs(zeros, state.model.trees, matrix)
    bins_by_fit = {fit_no: state.bins for fit_no, state in stages.items()}
    codes = SharedCodes.of(values[:0] if held_out else values, bins_by_fit)
    needs_values = held_out or any(state.exact for state in stages.values())
    return _StoredBlock(
        held_out, targets, leaf_sums, codes, values if needs_values else values[:0]
    )


def _update_leaf_sums(
    block: _StoredBlock, stages: Mapping[int, FitState]
) -> _StoredBlock:
    sums = {
        view.fit_no: stages[view.fit_no].leaf_sums(view) for view in block.views(stages)
    }
    return block._replace(leaf_sums=sums)


def _find_oversized_buckets_by_feature(counts: _CountsByFeature) -> _CountsByFeature:
    oversized = {
        f: find_oversized_buckets(feature_counts)
        for f, feature_counts in counts.items()
    }
    return {f: buckets for f, buckets in oversized.items() if len(buckets.rows)}


def _merge_feature_counts(
    first: _CountsByFeature, second: _CountsByFeature
) -> _CountsByFeature:
    common_features = first.keys() & second.keys()
    return (
        first | second | {f: merge_counts(first[f], second[f]) for f in common_features}
    )


def _merge_totals(first: PassTotals, second: PassTotals) -> PassTotals:
    summed = list(map(np.add, first.histograms, second.histograms))
    return PassTotals(
        first.train_loss + second.train_loss,
        first.held_out_loss + second.held_out_loss,
        summed or first.histograms or second.histograms,
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Regroup a partition into chunks of up to `size` rows that share `group` and `held_out`."""
    float32_max = np.finfo(np.float32).max
    buffers: dict[int, np.ndarray] = {}

    def make_chunk(
        key: int, rows: np.ndarray
    ) -> tuple[int, bool, np.ndarray, np.ndarray]:
        # Doubles outside the float32 range overflow to infinity; adding 0 normalizes negative zero.
        values = rows[1:].clip(-float32_max, float32_max) + np.float32(0)
        return key // 2, bool(key % 2), rows[0].astype(np.uint8), values

    for batch in batches:
        group, held_out, *columns = (
            c.to_numpy(zero_copy_only=False) for c in batch.columns
        )
        keys = 2 * group + held_out
        matrix = np.array(columns, np.float32)
        for key in np.unique(keys).tolist():
            new_rows = matrix.compress(keys == key, axis=1)
            rows = np.hstack([buffers.get(key, matrix[:, :0]), new_rows])
            while rows.shape[1] > size:
                yield make_chunk(key, rows[:, :size])
                rows = rows[:, size:]
            buffers[key] = rows
    for key, rows in buffers.items():
        yield make_chunk(key, rows)
