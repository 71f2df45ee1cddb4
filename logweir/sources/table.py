"""A Parquet table with atomic commits.

Spark writes to a hidden staging folder, which is committed by renaming it to the next available `commit=N`::

    table/commit=0000000007/_version-7.json
    table/commit=0000000007/kind=append/event_date=2026-02-13/part-*.parquet

The JSON manifest lists the folders that make up that version of the table. An interrupted job therefore
changes nothing, and only one concurrent writer can claim a given commit number. Replaced folders are never
deleted here, so active readers are safe; `obsolete_folders` lists them for a storage lifecycle rule.
Writers automatically compact each partition's small folders, so the manifest does not grow with the number
of commits. Like Spark's streaming checkpoints, this requires a file system with atomic rename.
"""

import itertools
import random
import time
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from logweir.session import configure_session
from logweir.sources.files import NO_SUCCESS_MARKER_OPTIONS, FileSystem

MAX_COMMIT_ATTEMPTS = 100
MAX_PARTITION_FOLDERS = 16

Result = TypeVar("Result")


class CommitConflict(RuntimeError):
    """Raised when the base version is stale because a concurrent writer committed first."""


class SupersededError(CommitConflict):
    """Raised when a concurrent job has already rewritten some of the folders being replaced."""


class BatchId(NamedTuple):
    """Identifier of a streaming query's micro-batch. It is stable across replays."""

    query: str
    number: int


@dataclass(frozen=True)
class Version:
    """Table snapshot at a commit: its live folders and the writer metadata carried across commits."""

    number: int = 0
    folders: Sequence[str] = ()
    batches: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    staged_at: str = ""

    def includes(self, batch: BatchId | None) -> bool:
        return batch is not None and self.batches.get(batch.query, -1) >= batch.number

    def select(
        self,
        partitions: Collection[Any] | None = None,
        commits: Collection[int] | None = None,
    ) -> "Version":
        """Prune this version to the given values of the first partition column and the given commits."""
        folders = self.folders
        if partitions is not None:
            partition_values = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_values(folder)[0] in partition_values
            ]
        if commits is not None:
            commit_names = set(map(_commit_name, commits))
            folders = [
                folder for folder in folders if folder.partition("/")[0] in commit_names
            ]
        return replace(self, folders=folders)

    def select_exactly(self, partitions: Collection[tuple]) -> "Version":
        """Prune this version to the given partitions, matching on all partition columns."""
        partition_values = {tuple(map(str, values)) for values in partitions}
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if _parse_partition_values(folder) in partition_values
            ],
        )

    @property
    def partitions(self) -> set[str]:
        """The distinct values of the first partition column, as strings."""
        return {_parse_partition_values(folder)[0] for folder in self.folders}

    def holds_or_precedes_file(self) -> Column:
        """Return a predicate matching files that belong to this version or were appended later.

        Later rewrites are excluded because they add no new rows.
        """
        folder = F.regexp_extract("_metadata.file_path", r".*/(commit=\d+/kind=.*)/", 1)
        is_later_append = (folder >= _commit_name(self.number + 1)) & folder.contains(
            "/kind=append"
        )
        return is_later_append | folder.isin(list(self.folders))


class StagedWrite(NamedTuple):
    """Data written to a staging folder but not yet committed."""

    path: str
    folders: Sequence[str]


def _commit_name(number: int) -> str:
    return f"commit={number:010d}"


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    return tuple(segment.partition("=")[2] for segment in folder.split("/")[2:])


def _to_sql_literal(sql_expr: str, column: StructField) -> str:
    """Build SQL that casts `sql_expr` to the type of `column` and aliases it to that column's name.

    A SQL string takes one JVM call, whereas the equivalent Column expression takes a dozen.
    """
    return f"CAST({sql_expr} AS {column.dataType.simpleString()}) AS `{column.name}`"


def _select_compaction_candidates(folder_sizes: Mapping[str, int]) -> list[str]:
    folders = sorted(folder_sizes, key=folder_sizes.get)
    for _ in range(MAX_PARTITION_FOLDERS // 2):
        if 2 * folder_sizes[folders[-1]] > sum(map(folder_sizes.get, folders)):
            folders.pop()
    return folders


def retry_on_conflict(
    operation: Callable[[], Result], unless: type[CommitConflict] | tuple = ()
) -> Result:
    """Run `operation` up to `MAX_COMMIT_ATTEMPTS` times, retrying commit conflicts with jittered backoff.

    `operation` must reread the table on each attempt. Conflict types in `unless` are not retried.
    """
    for attempt in itertools.count(1):
        try:
            return operation()
        except CommitConflict as conflict:
            if attempt == MAX_COMMIT_ATTEMPTS or isinstance(conflict, unless):
                raise
            time.sleep(random.uniform(0, 0.05 * attempt))


class Table:
    """Versioned Parquet table at `path`, which need not exist yet. Partition columns must be dates or integers."""

    # Sort order within each file, which lets filters on these columns skip row groups and pages.
    sort_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._files = FileSystem(spark, path)
        self._last_seen = 0

    def exists(self) -> bool:
        """Return whether the table has any committed or staged writes."""
        return self._files.last_match(f"{self.path}/{{commit=,_staging-}}*") is not None

    def latest(self) -> Version:
        """Return the current version. Commit numbers are contiguous, so the history is listed only once."""
        number = self._last_seen
        if number == 0 and (
            commit_path := self._files.last_match(f"{self.path}/commit=*")
        ):
            number = int(commit_path.rpartition("=")[2])
        while self._files.exists(f"{self.path}/{_commit_name(number + 1)}"):
            number += 1
        self._last_seen = number
        return self.version(number)

    def version(self, number: int) -> Version:
        if number == 0:
            return Version()
        return Version(
            **self._files.read_json(
                f"{self.path}/{_commit_name(number)}/_version-{number}.json"
            )
        )

    def appended_between(self, start_commit: int, end_commit: int) -> Version:
        """Return a version with the folders appended in (`start_commit`, `end_commit`], even if since replaced."""
        deltas = (
            self.version(number).select(commits=[number])
            for number in range(start_commit + 1, end_commit + 1)
        )
        return Version(
            end_commit,
            [
                folder
                for delta in deltas
                for folder in delta.folders
                if "/kind=append" in folder
            ],
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a full or pruned version, defaulting to the latest."""
        return self.scan(version).select(*self.schema.names)

    def scan(self, version: Version | None = None) -> DataFrame:
        """Like `read`, but include the `commit` column when there are files to scan."""
        return self._scan(self.path, (version or self.latest()).folders)

    def empty(self) -> DataFrame:
        """Return a DataFrame with the table schema that the optimizer recognizes as empty."""
        return (
            self.spark.range(1)
            .selectExpr(*(_to_sql_literal("NULL", column) for column in self.schema))
            .limit(0)
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        return self._scan(staged.path, staged.folders).select(*self.schema.names)

    def file_counts(self, version: Version | None = None) -> DataFrame:
        """Return the number of `files` and total `size_bytes` per partition, without opening any data files."""
        folders = [
            f"{self.path}/{folder}" for folder in (version or self.latest()).folders
        ]
        reader = self.spark.read.format("binaryFile").option("basePath", self.path)
        files_df = (
            reader.load(folders)
            if folders
            else self.empty().withColumn("length", F.lit(0))
        )
        partition_cols = (
            F.col(name).cast(self.schema[name].dataType) for name in self.partition_by
        )
        return files_df.groupBy(*partition_cols).agg(
            F.count("*").alias("files"), F.sum("length").alias("size_bytes")
        )

    @property
    def all_files(self) -> str:
        """Glob pattern matching all committed data, including replaced folders."""
        return f"{self.path}/commit=*/kind=*"

    def obsolete_folders(self) -> list[str]:
        """List folders replaced by later commits. They can be deleted once all readers and streams have caught up."""
        committed_folders = self._leaf_folders(
            self.all_files, 2 + len(self.partition_by)
        )
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(committed_folders) - set(self.latest().folders))
        ]

    @contextmanager
    def stage(self, df: DataFrame, kind: str = "append") -> Iterator[StagedWrite]:
        """Write `df` to a new staging folder, which is deleted on exit unless it has been committed."""
        with self._files.temporary_folder(self.path, "_staging") as path:
            typed_df = df.selectExpr(
                *(_to_sql_literal(f"`{column.name}`", column) for column in self.schema)
            )
            if self.sort_by:
                typed_df = typed_df.sortWithinPartitions(
                    *self.partition_by, *self.sort_by
                )
            typed_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                *self.partition_by
            ).parquet(f"{path}/kind={kind}")
            yield StagedWrite(
                path,
                self._leaf_folders(f"{path}/kind={kind}", 1 + len(self.partition_by)),
            )

    def commit(
        self,
        staged: StagedWrite,
        base: Version,
        replacing: Version = Version(),
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Commit `staged` in place of the folders in `replacing`. Raises `CommitConflict` if `base` is stale."""
        commit_name = _commit_name(base.number + 1)
        replaced_folders = set(replacing.folders)
        retained_folders = [
            folder for folder in base.folders if folder not in replaced_folders
        ]
        version = Version(
            number=base.number + 1,
            folders=retained_folders
            + [f"{commit_name}/{folder}" for folder in staged.folders],
            batches={**base.batches, **dict([batch] if batch else [])},
            notes={**base.notes, **(notes or {})},
            staged_at=staged.path,
        )
        if version.folders == list(base.folders) and version.notes == base.notes:
            return base
        if not self._claim(f"{self.path}/{commit_name}", version):
            raise CommitConflict(f"{self.path} has moved past version {base.number}")
        return version

    def commit_on_latest(
        self,
        staged: StagedWrite,
        replacing: Version = Version(),
        batch: BatchId | None = None,
    ) -> Version:
        """Commit `staged` on top of the latest version, regardless of concurrent appends.

        The staged rows must not depend on any table data outside `replacing`.
        """

        def try_commit() -> Version:
            base = self.latest()
            if not set(replacing.folders) <= set(base.folders):
                raise SupersededError(
                    f"another job has rewritten the same part of {self.path}"
                )
            return (
                base
                if base.includes(batch)
                else self.commit(staged, base, replacing, batch)
            )

        return retry_on_conflict(try_commit, unless=SupersededError)

    def commit_notes(self, base: Version, notes: Mapping[str, Any]) -> Version:
        with self._files.temporary_folder(self.path, "_staging") as path:
            return self.commit(StagedWrite(path, []), base, notes=notes)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> Version:
        """Append `df`, unless `batch` has already been committed."""
        if batch and (base := self.latest()).includes(batch):
            return base
        self.merge_small_folders()
        with self.stage(df) as staged:
            return self.commit_on_latest(staged, batch=batch)

    def merge_small_folders(self) -> Version:
        """Bring every partition down to `MAX_PARTITION_FOLDERS`, and return the latest version.

        A folder is spared while it is larger than all smaller ones together. A row is thus rewritten a few times
        in its life, and not at every merge.
        """
        base = self.latest()
        folders_by_partition = defaultdict(list)
        small_folders = []
        for folder in base.folders:
            folders_by_partition[_parse_partition_values(folder)].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) > MAX_PARTITION_FOLDERS:
                small_folders += _select_compaction_candidates(
                    {
                        folder: self._files.size(f"{self.path}/{folder}")
                        for folder in folders
                    }
                )
        if not small_folders:
            return base
        to_compact = replace(base, folders=small_folders)
        compacted_df = self.read(to_compact).hint("rebalance", *self.partition_by)
        with self.stage(compacted_df, "rewrite") as staged, suppress(SupersededError):
            self.commit_on_latest(staged, replacing=to_compact)
        return self.latest()

    def rewrite(
        self,
        df: DataFrame,
        base: Version,
        replacing: Version,
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Replace the `replacing` subset of `base` with `df`. Raises `CommitConflict` if `base` is stale."""
        with self.stage(df, "rewrite") as staged:
            return self.commit(staged, base, replacing, batch, notes)

    def _claim(self, target: str, version: Version) -> bool:
        """Rename the staging folder to `target`. Return False if a concurrent writer committed first."""
        if self._files.exists(target):
            return False
        self._files.write_json(
            f"{version.staged_at}/_version-{version.number}.json", asdict(version)
        )
        self._files.rename(version.staged_at, target)
        if self.version(version.number).staged_at == version.staged_at:
            return True
        # A rename that loses the race does not fail. It nests the staging folder inside `target`, so move it back.
        self._files.rename(
            f"{target}/{version.staged_at.rpartition('/')[2]}", version.staged_at
        )
        return False

    def _leaf_folders(self, pattern: str, depth: int) -> list[str]:
        pattern += "".join(f"/{column}=*" for column in self.partition_by)
        return [
            "/".join(path.split("/")[-depth:]) for path in self._files.glob(pattern)
        ]

    def _scan(self, root: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.empty()
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{folder}" for folder in folders))
