"""In-memory catalog of registered models, which scoring jobs ship to executors with their tasks."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from riskgrove.boosting.trees import Model, trees_from_records
from riskgrove.sources.tables import collect_bounded

MAX_MODELS = 5_000
MAX_NODES = 1_000_000


class RegisteredModel(NamedTuple):
    model_id: int
    name: str
    version: int
    registered_at: datetime
    model: Model


def filter_requested_versions(
    versions_df: DataFrame, requests_df: DataFrame, as_of: str | None = None
) -> DataFrame:
    """Filter `versions_df` to versions a request can resolve to, to avoid loading unused models.

    A null `model_version` resolves to the highest version. If `as_of` names a timestamp column
    of the requests, it resolves to the highest version registered as of that time.
    """
    request_time = col(as_of) if as_of else lit(None)
    grouped_requests = requests_df.groupBy(
        expr("model_name AS name"), expr("model_version AS asked")
    )
    time_ranges_df = grouped_requests.agg(
        F.min(request_time).alias("first"), F.max(request_time).alias("last")
    )
    version_window = Window.partitionBy("model_name").orderBy(desc("model_version"))
    superseded_at = F.min("registered_at").over(
        version_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_highest = "until IS NULL"
    if as_of:
        is_highest = "registered_at <= last AND (until IS NULL OR until > first)"
    join_condition = f"model_name = name AND (model_version = asked OR (asked IS NULL AND {is_highest}))"
    return (
        versions_df.withColumn("until", superseded_at)
        .join(time_ranges_df, expr(join_condition), "left_semi")
        .drop("until")
    )


class Catalog:
    """Registered models, ordered by name and version."""

    def __init__(self, entries: Iterable[RegisteredModel]):
        self._entries = sorted(entries, key=lambda e: (e.name, e.version, e.model_id))
        if len(self._entries) > MAX_MODELS:
            raise ValueError(f"there are more than {MAX_MODELS} models to score with")

    @classmethod
    def from_tables(
        cls, versions_df: DataFrame, nodes_df: DataFrame, features: Sequence[str]
    ) -> "Catalog":
        """Load the models listed in `versions_df`. Filter it beforehand to load a subset."""
        version_rows = collect_bounded(versions_df, MAX_MODELS, "models to score with")
        model_nodes_df = nodes_df.filter(
            col("model_id").isin([row["model_id"] for row in version_rows])
        )
        nodes_by_model = defaultdict(list)
        for record in collect_bounded(
            model_nodes_df, MAX_NODES, "tree nodes to score with"
        ):
            nodes_by_model[record["model_id"]].append(record)

        def build_entry(row: dict) -> RegisteredModel:
            trees = trees_from_records(nodes_by_model[row["model_id"]], features)
            num_rounds = len(trees) // len(row["base_margins"])
            model = Model(
                features=tuple(features),
                classes=tuple(row["classes"]),
                base_margins=tuple(row["base_margins"]),
                learning_rate=row["learning_rate"],
                trees=trees,
                params={
                    "n_estimators": num_rounds,
                    "learning_rate": row["learning_rate"],
                },
            )
            return RegisteredModel(
                model_id=row["model_id"],
                name=row["model_name"],
                version=row["model_version"],
                registered_at=row["registered_at"],
                model=model,
            )

        return cls(map(build_entry, version_rows))

    def __iter__(self) -> Iterator[RegisteredModel]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)

    @property
    def models(self) -> list[Model]:
        return [entry.model for entry in self]

    def binary(self) -> "Catalog":
        """Return a catalog containing only the binary classifiers."""
        return Catalog(entry for entry in self if entry.model.is_binary)

    def by_name(self) -> dict[str, list[RegisteredModel]]:
        """Group entries by model name, in ascending version order."""
        versions_by_name = defaultdict(list)
        for entry in self:
            versions_by_name[entry.name].append(entry)
        return dict(versions_by_name)

    def get(self, name: str, version: int | None = None) -> RegisteredModel:
        """Return the given version of a model, defaulting to the highest."""
        matches = [
            entry
            for entry in self
            if entry.name == name and version in (None, entry.version)
        ]
        if not matches:
            version_suffix = "" if version is None else f" in version {version}"
            raise LookupError(f"no model {name!r} is registered{version_suffix}")
        return matches[-1]
