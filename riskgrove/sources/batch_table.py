"""A Parquet table with atomic batch commits, so a failed job never leaves a partial update."""

import json
import re
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year
from pyspark.sql.types import StructType

from riskgrove.sources.files import Files, escape_glob

COMMIT_MARKER = "_COMMITTED"

# Small parts of similar size are compacted into one when their count exceeds this threshold.
MIN_OPEN_BATCHES = 8

# Merges never rewrite parts of this size or larger, so merge cost does not grow with the table.
SEALED_BYTES = 256 << 20

_PART_NAME_PATTERN = re.compile(r"\d+-(batch|snapshot)-\w+")


class _PartListing(NamedTuple):
    """Part folder names, oldest first. Only `live` parts belong to the current table state."""

    live: list[str]
    superseded: list[str]

    @property
    def next_batch_id(self) -> int:
        return _parse_batch_id(self.live[-1]) + 1 if self.live else 0


class BatchTable:
    """A table that stores each write in a new subfolder (a part), visible once committed.

    Passing `reduce` makes the table keyed: the function deduplicates or aggregates rows to one
    per key. It is applied to each batch and again on read (merge-on-read), so merge cost scales
    with the batch rather than the table. Files are sorted by `cluster_by`, which lets filters on
    those columns skip row groups. If `dated_by` names a date column, files are partitioned by
    its month.

    Concurrent merges are supported. Writers that supply batch IDs must use `exclusive=True`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
        cluster_by: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.dated_by = dated_by
        self._reduce = reduce or (lambda rows: rows)
        self._cluster_by = [dated_by, *cluster_by] if dated_by else list(cluster_by)
        self._files = Files(spark, path)
        # Committed parts are immutable, so their markers and sizes can be cached.
        self._markers: dict[str, dict] = {}
        self._size = cache(lambda name: self._files.size(f"{self.path}/{name}"))

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 if nothing has been committed."""
        return self._parts().next_batch_id

    def exists(self) -> bool:
        return self.next_batch_id() > 0

    def merge(
        self, rows: DataFrame, batch_id: int | None = None, exclusive: bool = False
    ) -> bool:
        """Add a batch and return whether it was committed.

        Batch IDs must increase; an already used ID is skipped. With `exclusive`, exactly one of
        the concurrent writers using the same ID succeeds.
        """
        parts = self._parts()
        if batch_id is None:
            batch_id = parts.next_batch_id
        elif batch_id < parts.next_batch_id:
            return False
        if parts_to_compact := self._due_for_folding(parts.live):
            self._fold(parts_to_compact, parts)
        part_prefix = f"{batch_id:012d}-batch"
        folder, marker = self._write(
            self._reduce(rows), "_draft" if exclusive else part_prefix
        )
        self._commit(folder, marker)
        if exclusive:
            try:
                self._files.rename(folder, f"{self.path}/{part_prefix}-only")
            except FileExistsError:
                return False
        return True

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`. Readers see the old data until the write commits."""
        parts = self._parts()
        self._discard_superseded(parts)
        folder, marker = self._write(
            self._reduce(rows), f"{parts.next_batch_id:012d}-snapshot"
        )
        self._commit(folder, marker | {"covers": parts.superseded + parts.live})

    def compact(self) -> None:
        """Compact the table into one part. Run this as maintenance, outside any streaming job."""
        parts = self._parts()
        self._fold(parts.live, parts)

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the table as of its last committed batch.

        `key_filter` restricts the stored rows to a subset of keys before they are reduced.
        `dates` restricts them to the given dates and prunes all other month partitions.
        """
        live_parts = self._parts().live
        df = self._scan(live_parts, dates)
        df = key_filter(df) if key_filter else df
        return self._reduce(df) if len(live_parts) > 1 else df

    def last_batch(self) -> DataFrame:
        """Read only the rows stored by the most recent write."""
        return self._scan(self._parts().live[-1:])

    def _parts(self) -> _PartListing:
        """List live and superseded parts.

        A snapshot supersedes the parts it covers. If two snapshots overlap, the later one wins.
        """
        names = list(filter(_PART_NAME_PATTERN.fullmatch, self._files.names(self.path)))
        snapshots = [
            n for n in reversed(names) if "-snapshot-" in n and self._marker(n)
        ]
        compacted = {
            part for name in snapshots for part in self._marker(name)["covers"]
        }
        live, covered = [], set()
        for name in snapshots:
            if name not in compacted and covered.isdisjoint(
                self._marker(name)["covers"]
            ):
                live.append(name)
                covered.update(self._marker(name)["covers"])
        covered.update(set(snapshots).difference(live))
        live += [
            n for n in names if "-batch-" in n and n not in covered and self._marker(n)
        ]
        return _PartListing(sorted(live), sorted(covered.intersection(names)))

    def _marker(self, name: str) -> dict | None:
        """Return the part's parsed commit marker, or None if the part is uncommitted."""
        path = f"{self.path}/{name}/{COMMIT_MARKER}"
        if name not in self._markers and self._files.exists(path):
            self._markers[name] = json.loads(self._files.read(path))
        return self._markers.get(name)

    def _scan(
        self, names: list[str], dates: Collection[date] | None = None
    ) -> DataFrame:
        if not names:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        month_partitions = {
            f"month={100 * day.year + day.month}" for day in dates or ()
        }
        folders = [
            escape_glob(f"{self.path}/{name}/{month}")
            for name in names
            for month in self._marker(name).get("months", [""])
            if dates is None or not month or month in month_partitions
        ]
        schema = StructType.fromJson(self._marker(names[-1])["schema"])
        df = self.spark.read.schema(schema).parquet(*folders)
        if not dates:
            return df if dates is None else df.limit(0)
        date_literals = ", ".join(f"DATE '{day}'" for day in dates)
        return df.filter(f"{self.dated_by} IN ({date_literals})")

    def _due_for_folding(self, live_parts: list[str]) -> list[str]:
        """Select small parts for size-tiered compaction.

        No selected part is larger than the others combined, so the part holding a given row
        doubles in size with each rewrite.
        """
        if len(live_parts) <= MIN_OPEN_BATCHES:
            return []
        candidates = sorted(
            (name for name in live_parts if self._size(name) < SEALED_BYTES),
            key=self._size,
        )
        while candidates and 2 * self._size(candidates[-1]) > sum(
            map(self._size, candidates)
        ):
            candidates.pop()
        return sorted(candidates) if len(candidates) > MIN_OPEN_BATCHES else []

    def _fold(self, names: list[str], parts: _PartListing) -> None:
        self._discard_superseded(parts)
        compacted_df = self._reduce(self._scan(names)).hint(
            "rebalance", *self._cluster_by
        )
        folder, marker = self._write(
            compacted_df, f"{_parse_batch_id(names[-1]):012d}-snapshot"
        )
        already_covered = {
            part for name in names for part in self._marker(name)["covers"]
        }
        # A concurrent writer may have compacted some of these parts in the meantime.
        if set(names).issubset(self._parts().live):
            covered_parts = (
                sorted(already_covered.intersection(parts.superseded)) + names
            )
            self._commit(folder, marker | {"covers": covered_parts})

    def _discard_superseded(self, parts: _PartListing) -> None:
        """Delete folders written by this instance that are not live.

        Cleanup is deferred until the next snapshot so that in-flight readers have time to finish.
        """
        self._files.discard_own_folders(
            keep=[f"{self.path}/{name}" for name in parts.live]
        )

    def _write(self, rows: DataFrame, prefix: str) -> tuple[str, dict]:
        """Write `rows` to a new, uncommitted folder and return its path and commit marker."""
        folder = self._files.new_folder(self.path, prefix)
        marker = {"schema": rows.schema.jsonValue(), "covers": []}
        partition_cols = ["month"] if self.dated_by else []
        if self.dated_by:
            rows = rows.withColumn(
                "month", 100 * year(self.dated_by) + F.month(self.dated_by)
            )
        if self._cluster_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self._cluster_by)
        rows.write.mode("append").partitionBy(partition_cols).parquet(folder)
        if self.dated_by:
            marker["months"] = [
                n for n in self._files.names(folder) if n.startswith("month=")
            ]
        return folder, marker

    def _commit(self, folder: str, marker: dict) -> None:
        self._files.create(f"{folder}/{COMMIT_MARKER}", json.dumps(marker).encode())


def _parse_batch_id(name: str) -> int:
    return int(name.partition("-")[0])
