"""Versioned, file-based tables with atomic commits and retry-safe writes.

Each write goes to a new subdirectory and becomes visible only when an empty commit marker references it. A failed
job therefore leaves the previous version readable, and nothing is ever overwritten or deleted. The marker also
records the writer's source offsets, which makes replaying a batch a no-op.
A table supports one writer at a time and any number of readers.

Streaming adds a small directory per micro-batch, so every eighth commit also copies the last eight into one
directory (a bundle), every 64th the last 64, and so on. Reads prefer bundles. This tiered compaction does not
change table versions or rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.operators.seek import LookupKeys, hash_bucket, bucket_column_name
from cardsift.operators.versions import latest_per_key, top_k_per_group
from cardsift.session import PARQUET_CODEC
from cardsift.sources.files import Folder
from cardsift.sources.schemas import Schema, to_ddl

VERSION_COL = "table_version"
NOT_STARTED = -1
MARKERS_PER_FOLDER = 1000
BUNDLE_SIZES = (4096, 512, 64, 8)

# Data skipping works at row group and page granularity, so indexed tables keep both small.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.row.count.limit": 16_384,
    "parquet.page.row.count.limit": 256,
}


class Commit(NamedTuple):
    version: int
    replaces: bool
    subfolder: str
    progress: dict[str, int]

    @property
    def marker(self) -> str:
        mode = "replace" if self.replaces else "append"
        return f"{self.version:010d}~{mode}~{self.subfolder}~{urlencode(self.progress)}"

    @classmethod
    def parse(cls, marker: str) -> Commit:
        version, mode, subfolder, offsets = marker.split("~")
        return cls(
            int(version),
            mode == "replace",
            subfolder,
            {k: int(v) for k, v in parse_qsl(offsets)},
        )


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


class Table:
    """A table supporting appends and full overwrites. Each commit creates a version, starting at 1.

    ``holding`` provides fast lookups on the keys in ``indexes``. Files are clustered by the first index and then
    sorted by ``order``; secondary indexes use Bloom filters, which help when looking up only a few keys.

    With ``light_appends``, appended files are sorted but not clustered. This avoids shuffling wide rows, but lookups
    read more data when a key spans several files in a batch, until those files are bundled or compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        file_format: str = "parquet",
        indexes: Sequence[Sequence[str]] = (),
        order: Sequence[str] = (),
        light_appends: bool = False,
        **options: object,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._format = file_format
        self._indexes = {bucket_column_name(key): key for key in indexes}
        self._order = order
        self._light_appends = light_appends
        self._options = options
        self._known: list[Commit] = []

    @property
    def version(self) -> int:
        return len(self._commits())

    def progress(self, source: str) -> int:
        """Return the last committed offset for ``source``, or ``NOT_STARTED``."""
        commits = self._commits()
        return commits[-1].progress.get(source, NOT_STARTED) if commits else NOT_STARTED

    def reflects(self, **offsets: int) -> bool:
        """Return whether these source offsets are already committed. Raise if the table is ahead of any of them."""
        committed = {source: self.progress(source) for source in offsets}
        if any(
            offsets[source] < committed_offset
            for source, committed_offset in committed.items()
        ):
            raise RuntimeError(
                f"{self.folder} is at {committed}, ahead of {offsets}; was a checkpoint lost?"
            )
        return bool(offsets) and offsets == committed

    def append(self, rows: DataFrame, **offsets: int) -> None:
        """Append ``rows``. Passing source offsets makes the call idempotent."""
        if not self.reflects(**offsets):
            self._commit(rows, False, offsets)

    def replace(self, rows: DataFrame, **offsets: int) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(rows, True, offsets)

    def clear(self) -> None:
        """Truncate the table and record the new version as the ``cleared`` offset."""
        self.replace(empty_frame(self.spark, self.schema), cleared=self.version + 1)

    def compact(self) -> None:
        """Rewrite the current snapshot as one commit so reads do not have to open and merge many."""
        self.replace(self.read())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``."""
        return self._scan(self._live(version)).drop(VERSION_COL)

    def base_version(self, version: int | None = None) -> int:
        """Return the oldest version included in the snapshot."""
        return min((commit.version for commit in self._live(version)), default=0)

    def versioned(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Read the snapshot with each row's commit version, optionally limited to versions newer than ``after``."""
        return self._scan(
            [commit for commit in self._live(until) if commit.version > after]
        )

    def indexed(self, version: int | None = None) -> DataFrame:
        """Read the snapshot with its hash bucket columns, which ``LookupKeys`` uses for data skipping."""
        return self._scan(self._live(version), with_slots=True).drop(VERSION_COL)

    def holding(self, keys: LookupKeys) -> DataFrame:
        """Return the rows matching ``keys``, with each row's commit version."""
        return keys.among(self._scan(self._live(None), with_slots=True)).drop(
            *self._indexes
        )

    def appended(self, after: int, until: int | None = None) -> DataFrame:
        """Return the rows appended in the version range ``(after, until]``, with each row's commit version."""
        return self._scan(
            [c for c in self._commits()[:until] if c.version > after and not c.replaces]
        )

    def paths(self, version: int | None = None) -> list[str]:
        """Return the snapshot's data directories, for external readers."""
        return self._paths(self._live(version))

    def _markers(self, version: int) -> Folder:
        """Return the marker directory for ``version``. Markers are sharded so polling never lists them all."""
        shard = version // MARKERS_PER_FOLDER
        return Folder(self.spark, f"{self.folder}/_commits{shard or ''}")

    def _commits(self) -> list[Commit]:
        """Return all commits in order. Commits are immutable, so they are cached and only new ones are fetched."""
        commits = self._known
        while markers := self._markers_from(len(commits) + 1):
            commits = commits + [Commit.parse(marker) for marker in markers]
            if commits[-1].version != len(commits):
                raise RuntimeError(
                    f"{self.folder} has missing or clashing commits; did two jobs write to it?"
                )
        self._known = commits
        return commits

    def _markers_from(self, version: int) -> list[str]:
        is_shard_start = version == 1 or version % MARKERS_PER_FOLDER == 0
        return self._markers(version).names(
            "*" if is_shard_start else f"{version:010d}~*"
        )

    def _live(self, version: int | None) -> list[Commit]:
        commits = self._commits()[:version]
        return commits[
            max((i for i, commit in enumerate(commits) if commit.replaces), default=0) :
        ]

    @cached_property
    def _bundles(self) -> dict[tuple[int, int], str]:
        """Bundle directories keyed by (first, last) version. A stale cache only means opening more directories."""
        names = Folder(self.spark, f"{self.folder}/_bundles").names()
        return {tuple(map(int, name.split("-")[:2])): name for name in names}

    def _paths(self, commits: list[Commit]) -> list[str]:
        paths, index = [], 0
        while index < len(commits):
            first_version = commits[index].version
            num_commits = 1
            subfolder = commits[index].subfolder
            for bundle_size in reversed(BUNDLE_SIZES):
                span = -first_version % bundle_size
                has_range = (
                    0 < span < len(commits) - index
                    and commits[index + span].version == first_version + span
                )
                if has_range and (first_version, first_version + span) in self._bundles:
                    num_commits = span + 1
                    subfolder = self._bundles[first_version, first_version + span]
            paths.append(f"{self.folder}/{subfolder}")
            index += num_commits
        return paths

    def _scan(self, commits: list[Commit], with_slots: bool = False) -> DataFrame:
        schema = self.schema | {VERSION_COL: "int"}
        if not commits:
            return empty_frame(self.spark, schema)
        paths = self._paths(commits)
        bucket_schema = dict.fromkeys(self._indexes if with_slots else (), "int")
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        version = F.substring_index(relative_path, "-", 1).cast("int")
        # Only bundles store the version column; otherwise it is parsed from the directory name.
        has_bundles = len(paths) < len(commits)
        read_schema = (schema if has_bundles else self.schema) | bucket_schema
        df = self.spark.read.load(
            paths, self._format, to_ddl(read_schema), **self._options
        )
        return df.withColumn(
            VERSION_COL, F.coalesce(VERSION_COL, version) if has_bundles else version
        )

    def _commit(self, rows: DataFrame, replaces: bool, offsets: dict[str, int]) -> None:
        commits = self._commits()
        version = len(commits) + 1
        subfolder = self._write(
            self._typed(rows),
            f"{version}",
            clustered=replaces or not self._light_appends,
        )
        if self.version != len(commits):
            raise RuntimeError(
                f"Another job wrote to {self.folder} meanwhile; this write was not committed."
            )
        previous_offsets = commits[-1].progress if commits else {}
        self._markers(version).touch(
            Commit(version, replaces, subfolder, previous_offsets | offsets).marker
        )
        if version % BUNDLE_SIZES[-1] == 0:
            self._bundle(version)

    def _bundle(self, version: int) -> None:
        """Copy recent commits into one bundle, excluding the base version because it may be a full backfill."""
        bundle_size = next(size for size in BUNDLE_SIZES if version % size == 0)
        commits = self._live(version)[1:][-bundle_size:]
        if len(commits) > 1:
            subfolder = self._write(
                self._scan(commits), f"{commits[0].version}-{version}"
            )
            Folder(self.spark, f"{self.folder}/_bundles").touch(subfolder)
            self._bundles[commits[0].version, version] = subfolder

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.schema.items()
            ]
        )

    def _write(self, rows: DataFrame, prefix: str, clustered: bool = True) -> str:
        subfolder = f"{prefix}-{uuid.uuid4().hex[:12]}"
        options = self._options
        if self._indexes:
            cluster_col, *bloom_cols = self._indexes
            rows = rows.withColumns(
                {name: hash_bucket(key) for name, key in self._indexes.items()}
            )
            if clustered:
                rows = rows.hint("rebalance", F.col(cluster_col))
            rows = rows.sortWithinPartitions(cluster_col, *self._order)
            options = (
                options
                | _DATA_SKIPPING_OPTIONS
                | {
                    f"parquet.bloom.filter.expected.ndv#{name}": 16_384
                    for name in bloom_cols
                }
            )
        elif self._format == "parquet":
            options = {"compression": PARQUET_CODEC} | options
        rows.write.save(f"{self.folder}/{subfolder}", self._format, **options)
        return subfolder


class KeyedTable(Table):
    """A merge-on-read table. Upserts write only changed rows, and reads return the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        *key: str,
        indexes: Sequence[Sequence[str]] = (),
    ):
        super().__init__(
            spark, folder, schema | {"is_deleted": "boolean"}, indexes=indexes
        )
        self.key = list(key)

    def upsert(
        self, rows: DataFrame, in_place_of: DataFrame | None = None, **offsets: int
    ) -> None:
        """Upsert ``rows`` (one per key) and delete any keys in ``in_place_of`` that are absent from ``rows``."""
        changes = rows.withColumn("is_deleted", F.lit(False))
        if in_place_of is not None:
            tombstones = in_place_of.select(*self.key, F.lit(True).alias("is_deleted"))
            changes = top_k_per_group(
                changes.unionByName(tombstones, True), self.key, ["is_deleted"], 1
            )
        self.append(changes, **offsets)

    def replace(self, rows: DataFrame, **offsets: int) -> None:
        super().replace(rows.withColumn("is_deleted", F.lit(False)), **offsets)

    def read(self, version: int | None = None) -> DataFrame:
        commits = self._live(version)
        df = self._scan(commits)
        if len(commits) > 1:
            df = latest_per_key(df, self.key, VERSION_COL)
        return df.where(~F.col("is_deleted")).drop("is_deleted", VERSION_COL)


class Outbox(Table):
    """An append-only request queue with unique keys."""

    def __init__(self, spark: SparkSession, folder: str, schema: Schema, *key: str):
        super().__init__(spark, folder, schema, indexes=[key])
        self.key = list(key)

    def post(self, requests: DataFrame, **offsets: int) -> None:
        """Append the requests whose keys are not already in the outbox."""
        existing_keys = self.holding(LookupKeys(requests.select(*self.key))).select(
            *self.key
        )
        self.append(requests.join(existing_keys, self.key, "left_anti"), **offsets)
