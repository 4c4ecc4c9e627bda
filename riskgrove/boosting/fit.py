"""Train one model, or several models that share passes over a table."""

import math
import pickle
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    lit,
    spark_partition_id,
    when,
)

from riskgrove.boosting.bins import Bins
from riskgrove.boosting.blocks import (
    Blocks,
    FitState,
    InMemoryBlocks,
    PassTotals,
    FitsByGroup,
    count_feature_values,
    count_feature_values_locally,
)
from riskgrove.boosting.booster import Booster, GrowingRound, GrowthState
from riskgrove.boosting.params import FitResult, FitRequest, Params
from riskgrove.boosting.splits import binned_splits, exact_splits
from riskgrove.boosting.trees import Model, Node
from riskgrove.functions.columns import (
    all_finite,
    cast_to_floats,
    column,
    constant_array,
)
from riskgrove.operators.features import validate_training_schema
from riskgrove.sources.tables import collect_bounded

MAX_CLASSES = 64

# Models train in waves (batches) of at most this many margins to bound per-task histogram memory.
MAX_WAVE_MARGINS = 32

# A group counts as small if rows * (features + margins) is within this limit, about 64 MB.
MAX_SMALL_GROUP_VALUES = 1 << 24

# Small groups vary in size, so schedule several tasks per core to balance the load.
TASKS_PER_CORE = 4


class _TrainingStats(NamedTuple):
    """Per-fit groups, class counts and held-out counts, plus group sizes and partition count."""

    groups: list[frozenset[int]]
    class_rows: list[Counter]
    held_out_rows: Counter
    group_rows: Counter
    partitions: int


def fit(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    params: Params = Params(),
    held_out: Column | None = None,
    **options,
) -> FitResult:
    """Fit boosted trees that predict a binary or multiclass `label` from numeric `features`.

    Rows where `held_out` is true are used only for evaluation. `options` are passed to
    `FitRequest`. Raises `ValueError` for a null label, a non-finite feature or a single class.
    """
    requests = [FitRequest(params, **options)]
    return fit_many(table, features, label, requests, held_out=held_out)[0]


def fit_many(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    requests: Sequence[FitRequest],
    group: Column | None = None,
    held_out: Column | None = None,
    groups_of: Sequence[Collection[int]] | None = None,
) -> list[FitResult]:
    """Fit one model per request, on the rows whose integer `group` equals the request's index.

    Alternatively, `groups_of` lists the groups for each request. Without `group`, every model uses
    all rows. Shared rows are stored only once, and models that share rows must have the same
    classes. Each model computes bins from its own rows, but the models share Spark jobs.

    If the models do not fit in one wave, those that are the only user of a single small group are
    instead distributed across tasks and trained in memory, all in one job.
    """
    validate_training_schema(table, features, label)
    if groups_of is None:
        groups_of = [
            [0 if group is None else fit_no] for fit_no in range(len(requests))
        ]
    rows = table.select(
        lit(0 if group is None else group).alias("group"),
        lit(False if held_out is None else held_out.eqNullSafe(True)).alias("held_out"),
        column(label).alias("target"),
        *(
            value.alias(f"x{index}")
            for index, value in enumerate(cast_to_floats(features))
        ),
        (all_finite(features) & column(label).isNotNull()).alias("usable"),
    )
    stats = _collect_training_stats(rows, list(map(frozenset, groups_of)))
    label_type = table.schema[label].dataType.simpleString()
    initial_fits = [
        _initialize_fit(request, features, label_type, class_rows)
        for request, class_rows in zip(requests, stats.class_rows, strict=True)
    ]
    max_margins = max(
        (len(initial.model.base_margins) for initial in initial_fits), default=1
    )
    wave_size = max(1, MAX_WAVE_MARGINS // max_margins)

    results: dict[int, FitResult] = {}
    if len(requests) > wave_size and (
        small_groups := _find_small_groups(requests, initial_fits, stats)
    ):
        results = _fit_small_groups(rows, small_groups, requests, initial_fits, stats)
    pending = [fit_no for fit_no in range(len(requests)) if fit_no not in results]
    for offset in range(0, len(pending), wave_size):
        wave = pending[offset : offset + wave_size]
        results.update(zip(wave, _fit_wave(rows, wave, requests, initial_fits, stats)))
    return [results[fit_no] for fit_no in range(len(requests))]


def _map_groups_to_fits(
    groups: Sequence[Collection[int]], fit_nos: Iterable[int]
) -> FitsByGroup:
    fits_by_group: dict[int, list[int]] = {}
    for fit_no in fit_nos:
        for group in groups[fit_no]:
            fits_by_group.setdefault(group, []).append(fit_no)
    return fits_by_group


def _select_fit_rows(
    rows: DataFrame, fits_by_group: FitsByGroup, class_rows: Sequence[Counter]
) -> DataFrame:
    """Filter to the given groups and encode each label as an index into its fits' classes."""
    if any(
        len({frozenset(class_rows[fit_no]) for fit_no in fits}) > 1
        for fits in fits_by_group.values()
    ):
        raise ValueError("fits that share rows must have the same classes")
    array_type = f"array<{rows.schema['target'].dataType.simpleString()}>"
    classes = constant_array(
        (sorted(class_rows[fits[0]]) for fits in fits_by_group.values()), array_type
    )
    group_position = array_position(
        constant_array(fits_by_group, "bigint"), col("group")
    )
    class_position = array_position(classes[group_position - 1], col("target"))
    # Held-out labels not seen in training get a sentinel index that matches no class.
    target = when(class_position > 0, class_position - 1).otherwise(MAX_CLASSES)
    return (
        rows.filter(col("group").isin(*fits_by_group))
        .withColumn("target", target)
        .drop("usable")
    )


def _find_small_groups(
    requests: Sequence[FitRequest], starts: Sequence[FitResult], census: _TrainingStats
) -> FitsByGroup:
    """Find small groups that map one-to-one to a fit. Callbacks and exact search require a wave."""
    small_groups = {}
    for group, (fit_no, *other_fits) in _map_groups_to_fits(
        census.groups, range(len(requests))
    ).items():
        request = requests[fit_no]
        model = starts[fit_no].model
        is_exclusive = not other_fits and len(census.groups[fit_no]) == 1
        needs_wave = (
            request.should_stop
            or request.on_progress
            or request.params.method == "exact"
        )
        num_values = census.group_rows[group] * (
            len(model.features) + len(model.base_margins)
        )
        if is_exclusive and not needs_wave and num_values <= MAX_SMALL_GROUP_VALUES:
            small_groups[group] = [fit_no]
    return small_groups


def _fit_small_groups(
    rows: DataFrame,
    fits_by_group: FitsByGroup,
    requests: Sequence[FitRequest],
    starts: Sequence[FitResult],
    census: _TrainingStats,
) -> dict[int, FitResult]:
    """Repartition by group once, then train each group's model in memory on an executor."""
    fit_inputs = {
        fit_no: (requests[fit_no], starts[fit_no], census.held_out_rows[fit_no])
        for (fit_no,) in fits_by_group.values()
    }

    def fit_group(key: tuple, group_table: pa.Table) -> pa.Table:
        (fit_no,) = fits_by_group[group := key[0].as_py()]
        request, start, held_out_rows = fit_inputs[fit_no]
        bins = Bins(
            count_feature_values_locally(group_table, {group: [fit_no]})[fit_no],
            request.params.max_bins,
        )
        booster = Booster(request, start, bins, held_out_rows)
        _run_boosting(
            InMemoryBlocks(
                group_table, {fit_no: FitState(start.model, bins, exact=False)}
            ),
            {fit_no: booster},
        )
        return pa.table({"no": [fit_no], "fit": [_serialize_fit(booster.fit)]})

    num_tasks = min(
        len(fits_by_group),
        TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = _select_fit_rows(
        rows, fits_by_group, census.class_rows
    ).repartition(num_tasks, "group")
    results_df = partitioned_df.groupBy("group").applyInArrow(
        fit_group, "no long, fit binary"
    )
    return {
        fit_no: _deserialize_fit(payload, starts[fit_no])
        for fit_no, payload in results_df.collect()
    }


def _serialize_fit(result: FitResult) -> bytes:
    """Pickle the trees and losses as built-in types, so no class definitions need to be shipped."""
    trees = [
        {node_id: tuple(node) for node_id, node in tree.items()}
        for tree in result.model.trees
    ]
    return pickle.dumps((trees, result.train_loss, result.held_out_loss))


def _deserialize_fit(payload: bytes, start: FitResult) -> FitResult:
    raw_trees, *losses = pickle.loads(payload)
    trees = tuple(
        {node_id: Node(*node) for node_id, node in tree.items()} for tree in raw_trees
    )
    return FitResult(replace(start.model, trees=trees), start.class_rows, *losses)


def _fit_wave(
    rows: DataFrame,
    wave: Sequence[int],
    requests: Sequence[FitRequest],
    starts: Sequence[FitResult],
    census: _TrainingStats,
) -> list[FitResult]:
    fits_by_group = _map_groups_to_fits(census.groups, wave)
    rows = _select_fit_rows(rows, fits_by_group, census.class_rows)

    # Deduplicate fits that use the same rows so their feature values are counted only once.
    representative_fits = {census.groups[fit_no]: fit_no for fit_no in wave}
    value_counts = count_feature_values(
        rows,
        census.partitions,
        _map_groups_to_fits(census.groups, representative_fits.values()),
    )

    @cache
    def get_bins(groups: frozenset[int], max_bins: int) -> Bins:
        return Bins(value_counts[representative_fits[groups]], max_bins)

    boosters, states = {}, {}
    for fit_no in wave:
        params = requests[fit_no].params
        bins = get_bins(census.groups[fit_no], params.max_bins)
        boosters[fit_no] = Booster(
            requests[fit_no], starts[fit_no], bins, census.held_out_rows[fit_no]
        )
        states[fit_no] = FitState(
            starts[fit_no].model, bins, exact=params.method == "exact"
        )
    with Blocks(
        rows, census.partitions, census.group_rows, fits_by_group, states
    ) as blocks:
        _run_boosting(blocks, boosters)
    return [booster.fit for booster in boosters.values()]


def _run_boosting(
    blocks: Blocks | InMemoryBlocks, boosters: Mapping[int, Booster]
) -> None:
    """Scan the blocks until all fits finish, ending the segment whenever no fit has a next stage."""
    while active := {
        fit_no: booster for fit_no, booster in boosters.items() if not booster.done
    }:
        states = {
            fit_no: state
            for fit_no, booster in active.items()
            if (state := booster.next_stage())
        }
        if not states:
            blocks.advance(
                {fit_no: booster.end_segment() for fit_no, booster in active.items()}
            )
            continue
        binned = {
            fit_no: active[fit_no].growth
            for fit_no, state in states.items()
            if not state.exact
        }
        scan_results = blocks.scan(states, partial(_grow_trees, binned))
        for fit_no, state in states.items():
            find_exact_splits = partial(
                exact_splits, blocks=blocks, fit_no=fit_no, stage=state
            )
            active[fit_no].absorb(*scan_results[fit_no], find_exact_splits)


def _grow_trees(
    binned: Mapping[int, GrowthState], no: int, totals: PassTotals
) -> tuple[PassTotals, list[GrowingRound] | None]:
    """Grow a binned fit's trees and drop its histograms. Exact fits need more jobs, so skip them."""
    if no not in binned:
        return totals, None
    return totals._replace(histograms=[]), binned[no].deepened(
        totals.histograms, binned_splits
    )


def _collect_training_stats(
    rows: DataFrame, groups: list[frozenset[int]]
) -> _TrainingStats:
    fits_by_group = _map_groups_to_fits(groups, range(len(groups)))
    counts_df = (
        rows.withColumn("task", spark_partition_id())
        .filter(col("group").isin(*fits_by_group))
        .groupBy("group", "held_out", "target")
        .agg(
            F.count("*").alias("rows"),
            count_if("usable").alias("usable"),
            F.max("task").alias("last_task"),
        )
    )
    records = collect_bounded(
        counts_df, 2 * MAX_CLASSES * len(fits_by_group), "distinct labels"
    )
    invalid_count = sum(record["rows"] - record["usable"] for record in records)
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rows have a null label or a null, NaN or infinite feature"
        )
    class_rows = [Counter() for _ in groups]
    held_out_rows = Counter()
    group_rows = Counter()
    for record in records:
        group_rows[record["group"]] += record["rows"]
        for fit_no in fits_by_group[record["group"]]:
            if record["held_out"]:
                held_out_rows[fit_no] += record["rows"]
            else:
                class_rows[fit_no][record["target"]] += record["rows"]
    num_partitions = 1 + max((record["last_task"] for record in records), default=0)
    return _TrainingStats(groups, class_rows, held_out_rows, group_rows, num_partitions)


def _initialize_fit(
    request: FitRequest, features: Sequence[str], label_type: str, class_rows: Counter
) -> FitResult:
    """Initialize from the warm-start model, or from an empty one that predicts the class priors."""
    classes = tuple(sorted(class_rows))
    if len(classes) < 2:
        raise ValueError(
            f"a fit needs at least two classes, but the label has {len(classes)}"
        )
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"the label has more than {MAX_CLASSES} classes")
    class_counts = tuple(class_rows[name] for name in classes)

    initial_model = request.start
    params = request.params
    if initial_model is not None:
        if initial_model.features != tuple(features) or len(
            initial_model.classes
        ) != len(classes):
            raise ValueError(
                "the model to continue has other features or classes than the table"
            )
        total_rounds = initial_model.rounds + params.n_estimators
        params = replace(
            params, n_estimators=total_rounds, learning_rate=initial_model.learning_rate
        )
        return FitResult(replace(initial_model, params=asdict(params)), class_counts)

    if len(classes) == 2:
        base_margins = (math.log(class_counts[1] / class_counts[0]),)
    else:
        base_margins = tuple(
            math.log(count / sum(class_counts)) for count in class_counts
        )
    model = Model(
        tuple(features),
        classes,
        base_margins,
        params.learning_rate,
        (),
        label_type,
        asdict(params),
    )
    return FitResult(model, class_counts)
