"""File-based model registry with one immutable folder per model name and version."""

import hashlib
import json
from contextlib import suppress
from datetime import UTC, datetime
from functools import cache, lru_cache

from pyspark.sql import DataFrame, SparkSession

from riskgrove.boosting.trees import Model
from riskgrove.sources.catalog import (
    MAX_MODELS,
    Catalog,
    RegisteredModel,
    filter_requested_versions,
)
from riskgrove.sources.files import (
    Files,
    original_name,
    escape_path_segment,
    generate_unique_name,
)
from riskgrove.sources.model_files import load_model, save_model
from riskgrove.sources.tables import collect_bounded, create_local_df


def stable_id(*parts) -> int:
    """Hash JSON-serializable values into a deterministic, non-negative 64-bit ID."""
    digest = hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).digest()
    return int.from_bytes(digest[:8]) >> 1


class ModelRegistry:
    """Stores versioned models under `<root>/<name>/<version>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = Files(spark, root)
        # Versions are immutable, so reads can be cached.
        self._entry = lru_cache(MAX_MODELS)(self._load)
        self._record = cache(self._read_record)

    def versions(self, name: str) -> list[int]:
        """List a model's versions in ascending order."""
        entries = self._files.names(f"{self.root}/{escape_path_segment(name)}")
        return sorted(int(entry) for entry in entries if entry.isdigit())

    def version_of_run(self, name: str, run_id: int) -> int | None:
        """Return the version the run registered under this name, or None."""
        newest_first = reversed(self.versions(name))
        return next(
            (v for v in newest_first if self._record(name, v)["run_id"] == run_id), None
        )

    def register(self, model: Model, name: str, run_id: int) -> int:
        """Register the model as the next version of `name` and return the version number.

        Idempotent per `run_id`: a restarted run receives the version it already registered.
        """
        while (version := self.version_of_run(name, run_id)) is None:
            version = max(self.versions(name), default=0) + 1
            now = datetime.now(UTC).replace(tzinfo=None)
            entry = RegisteredModel(stable_id(name, version), name, version, now, model)
            # If a concurrent job registers this version first, retry with the next number.
            with suppress(FileExistsError):
                self._add(entry, run_id)
        return version

    def adopt(self, catalog: Catalog) -> None:
        """Import a catalog's models with their version numbers, skipping existing versions."""
        for entry in catalog:
            if not self._files.exists(self._folder(entry.name, entry.version)):
                self._add(entry, run_id=None)

    def get(self, name: str, version: int | None = None) -> RegisteredModel:
        """Return the given version of a model, defaulting to the highest."""
        versions = [v for v in self.versions(name) if version in (None, v)]
        if not versions:
            version_suffix = "" if version is None else f" in version {version}"
            raise LookupError(f"no model {name!r} is registered{version_suffix}")
        return self._entry(name, versions[-1])

    def catalog(
        self, requests_df: DataFrame | None = None, as_of: str | None = None
    ) -> Catalog:
        """Load the model versions needed by `requests_df`, or all versions if it is omitted.

        See `filter_requested_versions` for how requests resolve to versions.
        """
        names = map(original_name, self._files.names(self.root))
        model_keys = [
            (name, version) for name in names for version in self.versions(name)
        ]
        if requests_df is not None:
            versions_df = create_local_df(
                self.spark,
                ((*key, self._registered_at(*key)) for key in model_keys),
                "model_name string, model_version int, registered_at timestamp_ntz",
            )
            requested_versions_df = filter_requested_versions(
                versions_df, requests_df, as_of
            )
            rows = collect_bounded(
                requested_versions_df, MAX_MODELS, "models to score with"
            )
            model_keys = [(row["model_name"], row["model_version"]) for row in rows]
        return Catalog(self._entry(*key) for key in model_keys)

    def _folder(self, name: str, version: int | str) -> str:
        return f"{self.root}/{escape_path_segment(name)}/{version}"

    def _read_record(self, name: str, version: int) -> dict:
        return json.loads(
            self._files.read(f"{self._folder(name, version)}/registration.json")
        )

    def _load(self, name: str, version: int) -> RegisteredModel:
        model_id = self._record(name, version)["model_id"]
        model = load_model(self.spark, self._folder(name, version))
        return RegisteredModel(
            model_id, name, version, self._registered_at(name, version), model
        )

    def _registered_at(self, name: str, version: int) -> datetime:
        return datetime.fromisoformat(self._record(name, version)["registered_at"])

    def _add(self, entry: RegisteredModel, run_id: int | None) -> None:
        record = {
            "model_id": entry.model_id,
            "run_id": run_id,
            "registered_at": entry.registered_at.isoformat(),
        }
        staging_dir = self._folder(entry.name, generate_unique_name("_draft"))
        save_model(self.spark, entry.model, staging_dir)
        self._files.create(
            f"{staging_dir}/registration.json", json.dumps(record, indent=2).encode()
        )
        self._files.rename(staging_dir, self._folder(entry.name, entry.version))
