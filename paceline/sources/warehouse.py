"""A directory of Parquet datasets with atomic commits.

An in-place overwrite corrupts a dataset if the job fails midway, so Spark only writes new
partition directories. A job commits by publishing a small, versioned pointer file that lists the
current directories of every partition. Nothing is deleted, and only Spark lists data files.

A warehouse supports one writer at a time. A commit fails if another writer committed first.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paceline.functions.dates import Period
from paceline.operators.joins import SizeAwareJoiner
from paceline.sources.files import Folder
from paceline.sources.partitioning import TASK_COLUMN, SizeHint, Partitioning

# Each append adds a directory to the partitions it writes. Partitions with more are compacted.
_FOLDERS_PER_PARTITION = 32

# Maximum number of range predicates pushed down to the Parquet reader in a key lookup.
_MAX_KEY_RANGES = 8


class ConcurrentUpdateError(RuntimeError):
    """Raised when another writer committed during this transaction."""


@dataclass(frozen=True)
class AffectedPartitions:
    """The ``partitions`` of a dataset affected by a change to ``keys``, and their rows."""

    name: str
    revision: int
    partitions: list[int]
    rows: DataFrame
    keys: DataFrame

    @cached_property
    def _keyed(self) -> SizeAwareJoiner:
        return SizeAwareJoiner(self.rows, self.keys.columns)

    @cached_property
    def matching(self) -> DataFrame:
        return self._keyed.lookup(self.keys, "left_semi")

    @cached_property
    def others(self) -> DataFrame:
        return self._keyed.lookup(self.keys, "left_anti")


class Snapshot:
    """A point-in-time view of a warehouse that remains readable after later commits.

    ``progress`` holds the metadata that jobs use to track what they have processed.
    """

    def __init__(self, spark: SparkSession, path: str, pointer: dict):
        self.spark = spark
        self.progress: dict = pointer["progress"]
        self._path = path
        self._datasets: dict = pointer["datasets"]

    @property
    def names(self) -> list[str]:
        return sorted(self._datasets)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._datasets[name]["schema"])

    def partitioning(self, name: str) -> Partitioning | None:
        spec = self._datasets[name]["partitioning"]
        return spec and Partitioning(**spec)

    def folders(self, name: str) -> dict[int, list[str]]:
        """Return a dataset's directories by partition label. Unpartitioned datasets use 0."""
        return {
            int(label): [*paths]
            for label, paths in self._datasets[name]["folders"].items()
        }

    def revision(self, name: str) -> int:
        """Return a dataset's revision number, which increases with every change."""
        return self._datasets[name]["revision"]

    def read(
        self, name: str, partitions: Collection[int] | Period | None = None
    ) -> DataFrame:
        """Read a dataset, optionally pruned to given partitions or those overlapping a period."""
        folders = self.folders(name)
        spec = self.partitioning(name)
        if isinstance(partitions, Period):
            partitions = [
                label
                for label in folders
                if not spec or spec.overlaps(label, partitions)
            ]
        labels = folders if partitions is None else partitions
        paths = [
            f"{self._path}/{path}"
            for label in labels
            for path in folders.get(label, [])
        ]
        if not paths:
            columns = (
                F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema(name)
            )
            return self.spark.range(0).select(*columns).limit(0)
        return self.spark.read.schema(self.schema(name)).parquet(*paths)

    def locate(self, name: str, changes: DataFrame, *keys: str) -> AffectedPartitions:
        """Find the partitions that contain keys from ``changes`` or would receive its rows.

        Only the key and partitioning columns are scanned. Keys increase over time, so filtering
        on the key range of each partition in ``changes`` skips most row groups.
        """
        spec = self.partitioning(name)
        changed_keys = SizeAwareJoiner(changes, keys).distinct_keys()
        label_col = (
            spec.label(changes)
            if spec.column in changes.columns
            else F.lit(None).alias(spec.name)
        )
        key_stats = (
            changes.groupBy(label_col).agg(F.min(keys[0]), F.max(keys[0])).collect()
        )
        partitions = {label for label, _, _ in key_stats if label is not None}
        ranges = [
            (min_key, max_key)
            for _, min_key, max_key in key_stats
            if min_key is not None
        ]
        other_partitions = self.folders(name).keys() - partitions
        if ranges and other_partitions and spec.column not in keys:
            candidates = self.read(name, other_partitions).filter(
                _build_range_filter(F.col(keys[0]), ranges)
            )
            joiner = SizeAwareJoiner(
                candidates.select(*keys, spec.label(candidates)), keys
            )
            matches = joiner.lookup(changed_keys, "left_semi")
            partitions.update(
                row[0] for row in matches.select(spec.name).distinct().collect()
            )
        rows = self.read(name, partitions)
        return AffectedPartitions(
            name, self.revision(name), sorted(partitions), rows, changed_keys
        )


def _build_range_filter(key: Column, ranges: list[tuple]) -> Column:
    """Build a compact predicate that covers all ranges and excludes only the widest gaps."""
    starts, ends = (sorted(bounds) for bounds in zip(*ranges, strict=True))
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if end < start]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_KEY_RANGES - 1]
    bounds = sorted(
        [starts[0], *(bound for gap in widest_gaps for bound in gap), ends[-1]]
    )
    return reduce(or_, map(key.between, bounds[::2], bounds[1::2]))


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which others see only after commit."""

    def create(
        self, name: str, schema: StructType, by: Partitioning | None = None
    ) -> None:
        """Create an empty dataset if it does not exist."""
        metadata = {
            "schema": schema.toNullable().jsonValue(),
            "partitioning": by and asdict(by),
        }
        self._datasets.setdefault(name, {**metadata, "folders": {}, "revision": 0})

    def append(
        self,
        name: str,
        rows: DataFrame,
        by: Partitioning | None = None,
        like: SizeHint | None = None,
    ) -> DataFrame:
        """Append rows to a dataset, creating it if needed, and return the written rows."""
        self.create(name, rows.schema, by)
        return self.rewrite(name, [], rows, like=like)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        by: Partitioning | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite a dataset's contents and schema, and return the written rows."""
        self.create(name, rows.schema, by)
        self._datasets[name]["schema"] = rows.schema.toNullable().jsonValue()
        return self.rewrite(name, self.folders(name), rows, like=like)

    def supersede(
        self,
        affected: AffectedPartitions,
        rows: DataFrame,
        like: DataFrame | None = None,
    ) -> None:
        """Replace the matching rows in the affected partitions with ``rows``.

        ``like`` is a materialized DataFrame that estimates how many rows each partition can gain.
        """
        if affected.revision != self.revision(affected.name):
            raise ValueError(
                f"{affected.name} has changed since its rows were located."
            )
        if like is not None:
            like = affected.rows.unionByName(like, allowMissingColumns=True)
        self.rewrite(
            affected.name,
            affected.partitions,
            affected.others.unionByName(rows),
            like=like,
        )

    def rewrite(
        self,
        name: str,
        partitions: Collection[int],
        rows: DataFrame,
        notes: Sequence[str] = (),
        like: SizeHint | None = None,
    ) -> DataFrame:
        """Overwrite the given partitions with ``rows`` and return the written rows.

        ``notes`` names extra columns that are written and returned but not in the dataset schema.
        ``like`` estimates the rows per partition and is used to size the write tasks.
        """
        schema = self.schema(name)
        spec = self.partitioning(name)
        write_schema = rows.drop(TASK_COLUMN).schema
        input_schema = StructType(
            [field for field in write_schema if field.name not in notes]
        )
        if {field.simpleString() for field in input_schema} != {
            field.simpleString() for field in schema
        }:
            raise ValueError(
                f"{name} holds {schema.simpleString()}, not {input_schema.simpleString()}."
            )
        write_dir = f"{name}/{uuid4().hex}"
        folder = Folder(self.spark, f"{self._path}/{write_dir}")
        if spec:
            spec.arranged(rows, like).write.parquet(folder.path, partitionBy=spec.name)
            partition_dirs = (entry for entry in folder.names() if "=" in entry)
            new_paths = {
                entry.split("=")[1]: f"{write_dir}/{entry}" for entry in partition_dirs
            }
        else:
            rows.write.parquet(folder.path)
            new_paths = {"0": write_dir}

        self.drop(name, partitions)
        for label, path in sorted(new_paths.items()):
            self._datasets[name]["folders"].setdefault(label, []).append(path)
        self._datasets[name]["revision"] += bool(new_paths)
        dir_counts = {label: len(paths) for label, paths in self.folders(name).items()}
        if to_compact := [
            label
            for label, count in dir_counts.items()
            if count > _FOLDERS_PER_PARTITION
        ]:
            self.compact(name, to_compact)
        return self.spark.read.schema(write_schema).parquet(
            folder.path, recursiveFileLookup=True
        )

    def compact(self, name: str, partitions: Collection[int]) -> None:
        """Compact each given partition into one directory of evenly sized files."""
        self.rewrite(name, partitions, self.read(name, partitions).hint("rebalance"))

    def drop(self, name: str, partitions: Collection[int]) -> None:
        """Drop partitions from a dataset. This is a metadata-only operation."""
        dataset = self._datasets[name]
        dropped = [dataset["folders"].pop(str(label), None) for label in partitions]
        dataset["revision"] += any(dropped)


class Warehouse:
    """A collection of versioned datasets under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._pointers = Folder(spark, f"{self.path}/_pointers")
        stems = (name.removesuffix(".json") for name in self._pointers.names())
        self._newest_seen = max(
            (int(stem) for stem in stems if stem.isdigit()), default=0
        )

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self.spark, self.path, self._pointer(self._newest_number()))

    def read(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a dataset's latest version, optionally pruned to partitions overlapping a period."""
        return self.snapshot().read(name, period)

    def register_views(self) -> None:
        """Register each dataset in the latest snapshot as a temporary view for ``spark.sql``."""
        snapshot = self.snapshot()
        for name in snapshot.names:
            snapshot.read(name).createOrReplaceTempView(name)

    def superseded_folders(self) -> Iterator[str]:
        """Yield dataset directories unreferenced by the latest snapshot, including failed writes.

        They are safe to delete when no job is running and no reader uses an older snapshot.
        """
        snapshot = self.snapshot()
        for name in snapshot.names:
            referenced = {
                path for paths in snapshot.folders(name).values() for path in paths
            }
            parent_dirs = {path.rpartition("/")[0] for path in referenced} | {name}
            for parent in sorted(parent_dirs):
                entries = Folder(self.spark, f"{self.path}/{parent}").names()
                paths = {
                    f"{parent}/{entry}" for entry in entries if entry != "_SUCCESS"
                }
                yield from (
                    f"{self.path}/{p}" for p in sorted(paths - referenced - parent_dirs)
                )

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Yield a transaction that commits if the block makes changes and exits without error."""
        version = self._newest_number()
        pointer = self._pointer(version)
        original_json = json.dumps(pointer)
        yield Transaction(self.spark, self.path, pointer)
        if (updated_json := json.dumps(pointer)) == original_json:
            return
        temp_name = f"pending-{uuid4().hex}"
        self._pointers.write_text(temp_name, updated_json)
        if not self._pointers.rename(temp_name, _pointer_file_name(version + 1)):
            raise ConcurrentUpdateError(
                f"{self.path} was changed by another writer; run again."
            )

    def _newest_number(self) -> int:
        version = self._newest_seen
        while self._pointers.has(_pointer_file_name(version + 1)):
            version += 1
        self._newest_seen = version
        return version

    def _pointer(self, version: int) -> dict:
        if not version:
            return {"datasets": {}, "progress": {}}
        return json.loads(self._pointers.read_text(_pointer_file_name(version)))


def _pointer_file_name(version: int) -> str:
    return f"{version:012d}.json"
