"""Atomic, retry-safe Parquet outputs for clusters without a transactional table format.

Each write is staged in a hidden directory and published as the next numbered commit by a single rename. An optional
label acts as an idempotency key: a write is skipped if its label is already committed, so a retried batch or load is
applied once. Data is never overwritten or deleted. Each output supports one writer at a time and requires a file
system with atomic renames.

Before the rename, each commit is indexed by number and by label in two hidden directories. Writers use these
indexes, so adding a commit never requires listing earlier commits.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring, substring_index
from pyspark.sql.types import StructType

from txnrisk.operators.keyed import latest_by_key
from txnrisk.sources.folders import Directory
from txnrisk.sources.tables import create_empty_dataframe, stream_files

# Interval, in commits, at which a keyed table compacts its upserts into a full snapshot.
MAX_PENDING_UPSERTS = 64

COMMIT_NUMBER_COLUMN = "_commit"

_COMMIT_PREFIX = "commit="
_COMMIT_NUMBER_WIDTH = 10
_FULL_SNAPSHOT_MARKER = "~full"


class _CommitDirectory:
    """A directory of commits named `commit=<number>-<label>`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self._folder = Directory(spark, path)
        self.path = self._folder.path

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return self._labelled(label) is not None

    def is_empty(self) -> bool:
        """Return True if there are no commits."""
        return next(self._newest_first(), None) is None

    def _committed(self, index_entry: str) -> str | None:
        """Resolve an index entry to its commit name. Return None if absent or the writer failed before the rename."""
        return next(
            filter(self._folder.contains, self._folder.names_in(index_entry)), None
        )

    def _labelled(self, label: str) -> str | None:
        if not re.fullmatch(r"\w[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"a label is letters, digits and underscores, then also dots and dashes: {label!r}"
            )
        self._adopt_unindexed()
        return self._committed(f"_labels/{label}")

    def _last_number(self) -> int:
        """Find the last allocated commit number by exponential search, which relies on numbers being contiguous."""

        def is_unallocated(number: int) -> bool:
            return not self._folder.contains(f"_numbers/{number}")

        self._adopt_unindexed()
        upper_bound = 1
        while not is_unallocated(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unallocated
            )
            - 1
        )

    def _newest_first(self, after: int = 0) -> Iterator[str]:
        return filter(
            None,
            (
                self._committed(f"_numbers/{number}")
                for number in range(self._last_number(), after, -1)
            ),
        )

    def _index(self, name: str) -> None:
        if label := name.partition("-")[2]:
            self._folder.create(f"_labels/{label}/{name}")
        self._folder.create(f"_numbers/{_parse_commit_number(name)}/{name}")

    def _adopt_unindexed(self) -> None:
        """Rebuild a missing index from existing commits, e.g. after a copy that omits empty directories."""
        if not self._folder.contains("_numbers/1"):
            names = [
                name
                for name in self._folder.names_in()
                if name.startswith(_COMMIT_PREFIX)
            ]
            for name in reversed(names):
                self._index(name)
            for number in range(
                max(map(_parse_commit_number, names), default=0), 0, -1
            ):
                self._folder.create(f"_numbers/{number}")

    def _add(
        self, rows: DataFrame, label: str | None, partition_by: Sequence[str] = ()
    ) -> None:
        if label is None or not self.has(label):
            self._commit(rows, f"-{label}" if label else "", partition_by)

    def _commit(
        self, rows: DataFrame, suffix: str, partition_by: Sequence[str] = ()
    ) -> None:
        staging_dir = f"_pending/{uuid.uuid4().hex}"
        writer = (
            rows.select(self.schema.names)
            .write.format(self.file_format)
            .partitionBy(*partition_by)
        )
        writer.save(self._folder / staging_dir)
        name = f"{_COMMIT_PREFIX}{self._last_number() + 1:0{_COMMIT_NUMBER_WIDTH}d}{suffix}"
        self._index(name)
        self._folder.rename(staging_dir, name)

    def _read(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return create_empty_dataframe(self.spark, self.schema)
        reader = (
            self.spark.read.schema(self.schema)
            .format(self.file_format)
            .option("mode", "FAILFAST")
        )
        return reader.load([self._folder / name for name in names])


def _parse_commit_number(name: str) -> int:
    return int(name.removeprefix(_COMMIT_PREFIX)[:_COMMIT_NUMBER_WIDTH])


def _with_commit_number(df: DataFrame) -> DataFrame:
    number = substring(
        substring_index("_metadata.file_path", _COMMIT_PREFIX, -1),
        1,
        _COMMIT_NUMBER_WIDTH,
    )
    return df.withColumn(COMMIT_NUMBER_COLUMN, number.cast("long"))


class AppendOnlyLog(_CommitDirectory):
    """An append-only log. Any Parquet reader can read its directory as a table partitioned by `commit`."""

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append `rows`, unless `label` is already committed."""
        self._add(rows, label)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read([] if self.is_empty() else [f"{_COMMIT_PREFIX}*"])

    def after(self, number: int, except_label: str) -> DataFrame | None:
        """Read the commits after `number`, excluding `except_label`, and add `COMMIT_NUMBER_COLUMN`.

        Return None if no commits match.
        """
        names = [
            name
            for name in self._newest_first(number)
            if name.partition("-")[2] != except_label
        ]
        return _with_commit_number(self._read(names)) if names else None

    def stream(self, numbered: bool = False) -> DataFrame:
        """Stream the log from its earliest commit, adding `COMMIT_NUMBER_COLUMN` if `numbered` is set."""
        stream_df = stream_files(
            self.spark, self._folder.create(), self.schema, self.file_format
        )
        return _with_commit_number(stream_df) if numbered else stream_df


class SnapshotTable(_CommitDirectory):
    """A table that is fully replaced on each write. Readers see the latest committed snapshot."""

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Publish a new snapshot, unless `label` is already committed."""
        self._add(rows, label, partition_by)

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        return self._read(list(islice(self._newest_first(), 1)))


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` as the latest snapshot at `path` and read it back."""
    snapshot = SnapshotTable(rows.sparkSession, path, rows.schema)
    snapshot.replace(rows, partition_by=partition_by)
    return snapshot.read()


class KeyedTable(_CommitDirectory):
    """A merge-on-read table with one row per key. Upserts write deltas that reads merge with the latest snapshot.

    If `tombstone` names a boolean column, upserting a row where it is true deletes that key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        tombstone: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.tombstone = tombstone

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert or fully replace rows by key, unless `label` is already committed. Keys in `rows` must be unique."""
        self._add(rows, label)
        if self._last_number() % MAX_PENDING_UPSERTS == 0:
            self.compact()

    def rewrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._commit(rows, _FULL_SNAPSHOT_MARKER)

    def compact(self) -> None:
        """Compact pending upserts into a full snapshot to speed up reads."""
        snapshot_commits, upsert_commits = self._commits()
        if upsert_commits:
            self.rewrite(self._overlay(snapshot_commits, upsert_commits))

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If `keys` is given, filter to those keys immediately after the scan."""
        return self._overlay(*self._commits(), keys)

    def _commits(self) -> tuple[list[str], list[str]]:
        """Return the commit names of the latest full snapshot, if any, and of subsequent upserts."""
        upsert_commits = []
        for name in self._newest_first():
            if name.endswith(_FULL_SNAPSHOT_MARKER):
                return [name], upsert_commits
            upsert_commits.append(name)
        return [], upsert_commits

    def _overlay(
        self,
        snapshot_commits: list[str],
        upsert_commits: list[str],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return rows if keys is None else rows.join(keys, self.keys, "left_semi")

        if len(upsert_commits) > 1:
            versions_df = filter_by_keys(
                _with_commit_number(self._read(upsert_commits))
            )
            changes_df = latest_by_key(
                versions_df, self.keys, COMMIT_NUMBER_COLUMN
            ).drop(COMMIT_NUMBER_COLUMN)
        else:
            changes_df = filter_by_keys(self._read(upsert_commits))
        df = changes_df.filter(~col(self.tombstone)) if self.tombstone else changes_df
        if snapshot_commits:
            df = (
                filter_by_keys(self._read(snapshot_commits))
                .join(changes_df, self.keys, "left_anti")
                .unionByName(df)
            )
        return df.select(self.schema.names)
