"""Versioned Parquet table store with atomic multi-table commits.

A job writes each output to a new folder and then creates a numbered JSON commit file that lists
the folders of every table. A job that fails before committing publishes nothing and is safe to
rerun. Incremental jobs write only changed rows. Files are never modified or deleted.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import first_per_key, union_all, prefiltered_anti_join
from ledgerloom.schemas import Table
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.parquet import empty_table, table_path

# A write that finds this many change folders, or small appended folders, first merges them.
# This limits read overhead without affecting the table's contents or `written_between` results.
MAX_CHANGE_FOLDERS = 8
_DELETED = "_deleted"

Marks = dict[str, str | int | None]


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store after this one opened it."""


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append `rows` to a table that is never upserted."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or replace `rows` by the table's key.

    The distinct keys listed in `replacing` are deleted unless they also appear in `rows`.
    """

    table: Table
    rows: DataFrame
    replacing: DataFrame | None = None


@dataclass(frozen=True)
class PreparedWrite:
    """A staged write whose files are complete but not yet committed. `rows` reads those files."""

    table: Table
    rows: DataFrame
    base: list[str]
    changes: list[str]
    version: int
    # The folder containing this write's new rows; None if it only compacts existing data.
    added: str | None


Write = Replace | Append | Upsert | PreparedWrite


def range_partition(table: Table, rows: DataFrame) -> DataFrame:
    """Range-partition by the table's sort columns, if any, plus its key to split skewed values."""
    return (
        rows.repartitionByRange(*table.sorted_by, *table.key)
        if table.sorted_by
        else rows
    )


class Store:
    """A snapshot of the tables under `root`, as of the latest commit when the store was opened.

    A table that was never written reads as `<seed>/<table>.parquet` if that exists, else as empty.
    Later changes reference the seed files in place, so those files must not change until the
    table is replaced or compacted. A store supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self._files = HadoopFiles(spark)
        self.root = self._files.absolute(root)
        self._seed = seed and self._files.absolute(seed)
        if self._seed and not self._files.exists(self._seed):
            raise FileNotFoundError(seed)
        self.version = self._files.count(f"{self.root}/_commits/*.json")
        self.refresh()

    def refresh(self) -> None:
        """Advance the snapshot to the latest commit."""
        while self._files.exists(self._commit_path(self.version + 1)):
            self.version += 1
        self._state = self._read_commit(self.version)

    def tables(self) -> list[Table]:
        """Return the committed tables, as they were defined at commit time."""
        entries = self._state["tables"].values()
        return [
            Table(
                meta["name"],
                meta["columns"],
                (*meta["key"],),
                (*meta.get("sorted_by", ()),),
            )
            for meta in entries
        ]

    def has(self, table: Table) -> bool:
        return any(self._folders(table))

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read the table at the current or an earlier version. Version 0 is the seed."""
        state = self._state if version is None else self._read_commit(version)
        return self._read_folders(table, *self._folders(table, state))

    def outline(self, table: Table) -> DataFrame:
        """Read the table including superseded and deleted rows, which avoids a join.

        Suitable for building a key prefilter, where false positives only let extra rows through.
        """
        base, changes = self._folders(table)
        return self._read_folders(table, base + changes, [])

    def written_between(self, table: Table, after: int, through: int) -> DataFrame:
        """Return the latest state of each row written in the version range (`after`, `through`].

        An overwrite counts as writing all rows. Folder merges and compaction count as writing none.
        """
        base, changes = [], []
        for state in map(self._read_commit, range(after + 1, through + 1)):
            if folder := state["added"].get(table.name):
                commit_base, _ = self._folders(table, state)
                if commit_base == [folder]:
                    base, changes = [], []
                (base if folder in commit_base else changes).append(folder)
        return self._read_folders(table, base, changes)

    def versions(self) -> DataFrame:
        """Return a streaming DataFrame with the `version` of every existing and future commit."""
        self._files.create_folder(f"{self.root}/_commits")
        return self.spark.readStream.schema("version bigint").json(
            f"{self.root}/_commits"
        )

    def mark(self, name: str) -> str | int | None:
        """Return a progress marker that an earlier commit stored atomically with its tables."""
        return self._state["marks"].get(name)

    def prepare(self, write: Write, keep: Sequence[str] = ()) -> PreparedWrite:
        """Stage a write before its commit so that the job's other writes can reuse its rows.

        Columns in `keep` are also written. They are visible to the job but not to table readers.
        """
        if isinstance(write, PreparedWrite):
            return write
        table = write.table
        rows = write.table.conform(write.rows, keep)
        base, changes = ([], []) if isinstance(write, Replace) else self._folders(table)
        if not isinstance(write, Upsert) or not base:
            folder, staged_df = self._write_folder(table, rows)
            base = [*self._fold_small_folders(table, base), folder]
            return PreparedWrite(table, staged_df, base, changes, self.version, folder)

        if len(changes) >= MAX_CHANGE_FOLDERS:
            merged_folder, _ = self._write_folder(
                table, self._newest_changes(table, changes)
            )
            changes = [merged_folder]
        rows = rows.withColumn(_DELETED, F.lit(False))
        if write.replacing is not None:
            rows = rows.join(
                write.replacing.select(*table.key), list(table.key), "full"
            )
            rows = rows.fillna(True, [_DELETED])
        folder, staged_df = self._write_folder(table, rows)
        upserted_df = staged_df.filter(~F.col(_DELETED)).drop(_DELETED)
        return PreparedWrite(
            table, upserted_df, base, [*changes, folder], self.version, folder
        )

    def commit(self, *writes: Write, marks: Marks | None = None) -> None:
        """Run the writes in parallel, then commit them and the progress markers atomically."""
        names = [write.table.name for write in writes]
        if len(set(names)) < len(names):
            raise ValueError(f"A commit writes each table once, not {names}.")
        prepared_writes = run_in_parallel(self.spark, self.prepare, writes)
        if any(write.version != self.version for write in prepared_writes):
            raise ConcurrentCommitError(self.root)
        tables = {
            write.table.name: {
                **asdict(write.table),
                "base": write.base,
                "changes": write.changes,
            }
            for write in prepared_writes
        }
        state = {
            "version": self.version + 1,
            "tables": self._state["tables"] | tables,
            "added": {write.table.name: write.added for write in prepared_writes},
            "marks": self._state["marks"] | (marks or {}),
        }
        try:
            self._files.create_text(
                self._commit_path(self.version + 1), json.dumps(state)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(self.root) from error
        self._state, self.version = state, self.version + 1

    def compact(self, *tables: Table) -> None:
        """Compact each table that spans multiple folders into one folder, sorted across files."""

        def compact_table(table: Table) -> PreparedWrite:
            rows = range_partition(table, self.read(table))
            return replace(self.prepare(Replace(table, rows)), added=None)

        fragmented_tables = [
            table for table in tables if sum(map(len, self._folders(table))) > 1
        ]
        if fragmented_tables:
            self.commit(*run_in_parallel(self.spark, compact_table, fragmented_tables))

    def unused_folders(self, versions_kept: int = 1) -> list[str]:
        """List the folders that no retained commit references, for a retention job to expire.

        They contain superseded versions and the output of aborted jobs. Folders that a running
        job has staged for its next commit are excluded.
        """
        retained = range(
            max(self.version - max(versions_kept, 1), 0) + 1, self.version + 1
        )
        referenced = {
            folder
            for version in retained
            for entry in self._read_commit(version)["tables"].values()
            for folder in entry["base"] + entry["changes"]
        }
        all_folders = self._files.matching(f"{self.root}/*/{'[0-9]' * 10}-*")
        return [
            folder
            for folder in all_folders
            if folder not in referenced
            and int(folder.rpartition("/")[2][:10]) <= self.version
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _read_commit(self, version: int) -> dict:
        if not version:
            return {"tables": {}, "marks": {}}
        return json.loads(self._files.read_text(self._commit_path(version)))

    def _folders(
        self, table: Table, state: dict | None = None
    ) -> tuple[list[str], list[str]]:
        if entry := (state or self._state)["tables"].get(table.name):
            return entry["base"], entry["changes"]
        has_seed = self._seed and self._files.exists(table_path(self._seed, table))
        return [table_path(self._seed, table)] if has_seed else [], []

    def _read_folders(
        self, table: Table, base: list[str], changes: list[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(table.ddl)
        base_df = reader.parquet(*base) if base else empty_table(self.spark, table)
        if not changes:
            return base_df
        changes_df = self._newest_changes(table, changes)
        changed_keys_df = reader.parquet(*changes).select(*table.key)
        threshold = (
            self.spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        )
        if sum(map(self._files.size, changes)) <= threshold:
            unchanged_df = base_df.join(
                F.broadcast(changed_keys_df), list(table.key), "left_anti"
            )
        else:
            unchanged_df = prefiltered_anti_join(base_df, changed_keys_df, table.key)
        return (
            changes_df.filter(~F.col(_DELETED)).drop(_DELETED).unionByName(unchanged_df)
        )

    def _fold_small_folders(self, table: Table, folders: list[str]) -> list[str]:
        """Merge the newest folders, stopping at one over twice the total size of all newer ones.

        This keeps growth logarithmic for both the folder count and the number of rewrites per row.
        """
        start, total_size = len(folders), 0
        while start and len(folders) >= MAX_CHANGE_FOLDERS:
            size = self._files.size(folders[start - 1])
            if size > 2 * total_size > 0:
                break
            start, total_size = start - 1, total_size + size
        if len(folders) - start < MAX_CHANGE_FOLDERS:
            return folders
        merged_folder, _ = self._write_folder(
            table, self._read_folders(table, folders[start:], [])
        )
        return [*folders[:start], merged_folder]

    def _write_folder(self, table: Table, rows: DataFrame) -> tuple[str, DataFrame]:
        folder = f"{self.root}/{table.name}/{self.version + 1:010d}-{uuid4().hex[:12]}"
        sorted_df = (
            rows.sortWithinPartitions(*table.sorted_by) if table.sorted_by else rows
        )
        sorted_df.write.parquet(folder)
        return folder, self.spark.read.schema(rows.schema).parquet(folder)

    def _newest_changes(self, table: Table, folders: list[str]) -> DataFrame:
        """Return the latest change per key. `folders` must be ordered from oldest to newest."""
        reader = self.spark.read.schema(f"{table.ddl}, {_DELETED} boolean")
        if len(folders) == 1:
            return reader.parquet(*folders)
        changes_df = union_all(
            reader.parquet(folder).withColumn("_age", F.lit(-i))
            for i, folder in enumerate(folders)
        )
        return first_per_key(changes_df, table.key, F.col("_age")).drop("_age")
