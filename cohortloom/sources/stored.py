"""Versioned outputs with atomic replace, append and upsert, built on plain Spark writes.

Each write goes to a new numbered directory and becomes visible only once its commit marker is created. A failed job
leaves an uncommitted directory that readers ignore, and a retried job skips versions that are already committed.
Data is never overwritten, so concurrent readers are unaffected. Each output supports a single writer at a time.
"""

from __future__ import annotations

import functools
import logging
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.operators.frames import create_small_table
from cohortloom.scratch import delete_if_owned, new_unique_path
from cohortloom.sources import files
from cohortloom.sources.key_layout import SLOT_COLUMN, KeySet, write_by_key

LOG = logging.getLogger(__name__)

COMMIT_MARKER = "_PUBLISHED"


class Version(NamedTuple):
    number: int
    whole: bool
    path: str


class VersionStore:
    """Manages the committed versions under a path. A full snapshot (``whole``) supersedes all earlier versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def published(self) -> list[Version]:
        versions: dict[int, Version] = {}
        for marker_path in files.glob_paths(
            self.spark, self.path, f"v*/{COMMIT_MARKER}"
        ):
            version_dir = marker_path.removesuffix(f"/{COMMIT_MARKER}")
            number, kind, _ = version_dir.rsplit("/v", 1)[-1].split("-")
            versions.setdefault(
                int(number), Version(int(number), kind == "whole", version_dir)
            )
        return sorted(versions.values())

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self.published()), default=-1)

    def newest_path(self) -> str:
        versions = self.published()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return versions[-1].path

    def publish(
        self,
        write_fn: Callable[[str], None],
        number: int | None = None,
        whole: bool = True,
    ) -> None:
        """Write a new version with ``write_fn`` and commit it. No-op if version ``number`` or later is committed."""
        latest_version = self.last_number()
        number = latest_version + 1 if number is None else number
        if number > latest_version:
            version_dir = new_unique_path(
                self.path, f"v{number:010d}-{'whole' if whole else 'part'}"
            )
            write_fn(version_dir)
            files.touch(self.spark, f"{version_dir}/{COMMIT_MARKER}")

    def superseded(self) -> list[str]:
        """Return the paths of committed versions older than the latest snapshot, which new readers ignore."""
        versions = self.published()
        snapshot_version = max(
            (version.number for version in versions if version.whole), default=0
        )
        return [
            version.path for version in versions if version.number < snapshot_version
        ]

    def discard_superseded(self) -> None:
        """Delete superseded versions written by this process, and log those left by earlier runs."""
        if remaining_paths := [
            path for path in self.superseded() if not delete_if_owned(self.spark, path)
        ]:
            LOG.warning("superseded and safe to remove: %s", ", ".join(remaining_paths))

    def publish_once(self, write_fn: Callable[[str], None]) -> str:
        """Write a job stage's output unless an earlier run committed it, and return its path."""
        self.publish(write_fn, number=0)
        return self.newest_path()


class AppendTable:
    """An append-only Parquet table with atomic commits, optionally clustered by ``key`` for lookups."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str | None = None
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.key = key
        self.versions = VersionStore(spark, path)

    def read(
        self, after: int = -1, up_to: float = math.inf, keys: KeySet | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the version range (``after``, ``up_to``] and to ``keys``."""
        paths = [
            version.path
            for version in self.versions.published()
            if after < version.number <= up_to
        ]
        return read_folders(self.spark, self.schema, paths, keys)

    def append(self, df: DataFrame, number: int | None = None) -> None:
        df = _cast_to_schema(df, self.schema)
        write_fn = (
            functools.partial(write_by_key, df, self.key)
            if self.key
            else df.write.parquet
        )
        self.versions.publish(write_fn, number, whole=False)


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, where an upsert writes only the changed rows.

    Reads apply these deltas to the latest snapshot. After ``compact_after`` deltas, the next upsert compacts the table
    into a new snapshot to keep reads cheap; older versions can then be deleted. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.compact_after = compact_after
        self.schema = f"{schema}, deleted boolean, version bigint"
        self.versions = VersionStore(spark, path)

    def read(self, as_of: float = math.inf, keys: KeySet | None = None) -> DataFrame:
        """Read version ``as_of`` (latest by default), optionally filtering the first key column to ``keys``."""
        return self._rows(self._current(as_of), keys).drop("deleted", "version")

    def upsert(self, changes: DataFrame, number: int | None = None) -> None:
        """Insert or update rows by key, and delete keys for which the optional ``deleted`` column is true."""
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        number = self.versions.last_number() + 1 if number is None else number
        changes = _cast_to_schema(
            changes.withColumn("version", F.lit(number)), self.schema
        )
        active_versions = self._current()
        is_snapshot = not active_versions or len(active_versions) > self.compact_after
        df = (
            self._apply(self._rows(active_versions), changes)
            if is_snapshot
            else changes
        )
        self.versions.publish(
            functools.partial(write_by_key, df, self.keys[0]), number, is_snapshot
        )

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, number: int | None = None
    ) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the diff."""

        def pack_values(df: DataFrame, alias: str) -> DataFrame:
            return df.select(*self.keys, F.struct(*value_columns).alias(alias))

        value_columns = [column for column in old_df.columns if column not in self.keys]
        if self.versions.published():
            joined = pack_values(old_df, "old").join(
                pack_values(new_df, "new"), self.keys, "full"
            )
            changed = joined.filter(~F.col("old").eqNullSafe(F.col("new")))
            new_df = changed.select(
                *self.keys, "new.*", F.isnull("new").alias("deleted")
            )
        self.upsert(new_df, number)

    def _current(self, as_of: float = math.inf) -> list[Version]:
        """Return the latest snapshot and its subsequent deltas, up to version ``as_of``."""
        versions = [
            version for version in self.versions.published() if version.number <= as_of
        ]
        snapshot_version = max(
            (version.number for version in versions if version.whole), default=0
        )
        return [version for version in versions if version.number >= snapshot_version]

    def _rows(
        self, active_versions: list[Version], keys: KeySet | None = None
    ) -> DataFrame:
        paths = [version.path for version in active_versions]
        base = read_folders(self.spark, self.schema, paths[:1], keys)
        if len(paths) < 2:
            return base
        deltas = read_folders(self.spark, self.schema, paths[1:], keys)
        if len(paths) > 2:
            latest_row = F.max_by(F.struct(*deltas.columns), "version")
            deltas = (
                deltas.groupBy(*self.keys)
                .agg(latest_row.alias("newest"))
                .select("newest.*")
            )
        return self._apply(base, deltas)

    def _apply(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = base.join(changes, self.keys, "left_anti").select(*base.columns)
        return unchanged.unionByName(changes.filter(~F.col("deleted")))


def read_folders(
    spark: SparkSession, schema: str, paths: Sequence[str], keys: KeySet | None = None
) -> DataFrame:
    """Read Parquet directories into a single DataFrame, which is empty if ``paths`` is empty."""
    if not paths:
        return create_small_table(spark, schema)
    df = spark.read.schema(f"{schema}, {SLOT_COLUMN} int").parquet(
        *map(files.escape_glob, paths)
    )
    return (keys.pick(df) if keys else df).drop(SLOT_COLUMN)


def filter_unseen_lines(
    lines: DataFrame, seen: DataFrame, first: int | None, last: int | None
) -> DataFrame:
    """Return the lines not in ``seen``. Their ``line_no`` range, ``first`` to ``last``, enables file skipping."""
    return lines.join(
        seen.filter(F.col("line_no").between(first, last)).select("line_no"),
        "line_no",
        "left_anti",
    )


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.select(
        *(
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        )
    )
