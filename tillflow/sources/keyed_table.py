"""Upserts into a Parquet table, for jobs that maintain a report incrementally.

Parquet files are immutable, so every write goes to a new versioned directory, which becomes visible once
Spark has committed it. A job that fails midway leaves the table unchanged, and a retried write recomputes
the same version from the same earlier versions. This makes writes idempotent, so restarts never double-count.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillflow.operators.ranking import get_latest_per_key
from tillflow.runtime import create_small_dataframe
from tillflow.sources import files
from tillflow.sources.location import SUCCESS_MARKER_OPTIONS

# A commit holds a full snapshot, one change set, or all changes since the last snapshot, compacted.
WRITE_KINDS = FULL, CHANGES, FOLDED = "full", "changes", "folded"
# Compaction writes a new snapshot once the accumulated changes reach this fraction of the last snapshot's rows.
REWRITE_THRESHOLD_RATIO = 0.1


class _Commit(NamedTuple):
    version: int
    kind: str


class KeyedTable:
    """A single-writer table with one row per non-null key.

    An upsert writes only the changed rows. After ``max_change_sets`` upserts the change sets are compacted, which
    bounds the cost of a read. Unchanged rows are rewritten only when the changes reach the rewrite threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        max_change_sets: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.max_change_sets = max_change_sets
        self._recent: list[_Commit] = []
        self._remembered = 2 * (max_change_sets + 2)

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next((commit.version for commit in self._newest_first()), None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the table as it was just before version ``before``."""
        commits = self._in_force(before)
        if not commits:
            return create_small_dataframe(self.spark, [], self.schema)
        return self._apply(*map(self._load, commits))

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as a full snapshot of the table at ``version``."""
        self._refuse_going_back(version)
        self._save(rows, _Commit(version, FULL))

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert ``changes_df``, which must have one row per key, replacing any rows with matching keys."""
        self._refuse_going_back(version)
        prior_commits = self._in_force(version)
        if not prior_commits:
            self._save(changes_df, _Commit(version, FULL))
        elif len(prior_commits) <= self.max_change_sets:
            self._save(changes_df, _Commit(version, CHANGES))
        else:
            self._compact(prior_commits, changes_df, version)

    def superseded_folders(self) -> list[str]:
        """List the directories that can be expired because neither a read nor a retry of the last write needs them."""
        latest_version = self.version()
        required_commits = self._in_force(latest_version)
        older_commits = (
            commit
            for commit in self._attempted()
            if required_commits and commit < required_commits[-1]
        )
        return [
            self._folder(commit)
            for commit in older_commits
            if commit not in required_commits
        ]

    def _compact(
        self, prior_commits: Sequence[_Commit], changes_df: DataFrame, version: int
    ) -> None:
        """Compact the change sets, evaluating ``changes_df`` only once, as a stateful micro-batch requires."""
        snapshot_df, *change_sets = map(self._load, prior_commits)
        if (
            reduce(DataFrame.union, change_sets).count()
            < REWRITE_THRESHOLD_RATIO * snapshot_df.count()
        ):
            files.write_text(
                self.spark, self._base_note(version), str(prior_commits[0].version)
            )
            self._save(self._newest(*change_sets, changes_df), _Commit(version, FOLDED))
        else:
            self._save(
                self._newest(self._apply(snapshot_df, *change_sets), changes_df),
                _Commit(version, FULL),
            )

    def _base_note(self, version: int) -> str:
        """Return the path of the file that records the base snapshot for the compacted changes of ``version``."""
        return f"{self.path}/base_of_{version}"

    def _attempted(self) -> list[_Commit]:
        return sorted(
            _Commit(version, kind)
            for kind in WRITE_KINDS
            for version in files.numbered_folders(self.spark, self.path, kind)
        )

    def _attempts_backwards(self) -> Iterator[_Commit]:
        """Yield attempted commits, newest first. The writer caches recent ones to avoid a full listing per batch."""
        recent = self._recent
        yield from reversed(recent)
        if len(recent) in (0, self._remembered):
            yield from (
                commit
                for commit in reversed(self._attempted())
                if not recent or commit < recent[0]
            )

    def _newest_first(self, before: int | None = None) -> Iterator[_Commit]:
        """Yield successful commits prior to version ``before``, newest first, checking success markers lazily."""
        for commit in self._attempts_backwards():
            in_range = before is None or commit.version < before
            if in_range and files.exists(
                self.spark, f"{self._folder(commit)}/_SUCCESS"
            ):
                yield commit

    def _in_force(self, before: int | None) -> list[_Commit]:
        """Return the last full snapshot prior to version ``before``, followed by the change sets that apply to it."""
        commits = []
        for commit in self._newest_first(before):
            commits.insert(0, commit)
            if commit.kind == FOLDED:
                commits.insert(
                    0,
                    _Commit(
                        int(
                            files.read_text(self.spark, self._base_note(commit.version))
                        ),
                        FULL,
                    ),
                )
            if commit.kind != CHANGES:
                break
        return commits

    def _refuse_going_back(self, version: int) -> None:
        latest_version = self.version()
        if latest_version is not None and latest_version > version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot go back to {version}: "
                "a new checkpoint needs a new table"
            )

    def _apply(self, snapshot_df: DataFrame, *change_sets: DataFrame) -> DataFrame:
        if not change_sets:
            return snapshot_df
        changes_df = (
            self._newest(*change_sets) if len(change_sets) > 1 else change_sets[0]
        )
        return (
            snapshot_df.join(changes_df, self.keys, "left_anti")
            .unionByName(changes_df)
            .select(*snapshot_df.columns)
        )

    def _newest(self, *dfs_oldest_first: DataFrame) -> DataFrame:
        tagged_dfs = (
            df.withColumn("_written", lit(index))
            for index, df in enumerate(dfs_oldest_first)
        )
        return get_latest_per_key(
            reduce(DataFrame.unionByName, tagged_dfs), self.keys, ["_written"]
        ).drop("_written")

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.kind}_{commit.version}"

    def _load(self, commit: _Commit) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(commit))

    def _save(self, rows: DataFrame, commit: _Commit) -> None:
        self._recent = sorted({*(self._recent or self._attempted()), commit})[
            -self._remembered :
        ]
        conformed_df = rows.to(StructType.fromDDL(self.schema))
        conformed_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(commit), mode="overwrite"
        )
