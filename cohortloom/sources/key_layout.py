"""Parquet tables clustered by key hash, so that selective key lookups read only a few pages."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.joins import lookup_join
from cohortloom.scratch import SizedFrame, materialize_with_size

SLOT_COLUMN = "key_slot"
ZONE_BITS = 7
PAGE_ROWS = 1000


def write_by_key(rows: DataFrame, key: str, path: str) -> None:
    """Write rows sorted by key hash. Rows with a heavily skewed key are spread across multiple files."""
    sorted_df = rows.withColumn(SLOT_COLUMN, F.hash(key)).orderBy(
        SLOT_COLUMN, F.hash(*rows.columns)
    )
    sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)


class KeySet(NamedTuple):
    """The distinct values of a key column, and a bounded number of hash ranges that cover them all.

    A small key set gives narrow ranges, so Parquet statistics can prune files and pages. With thousands of keys,
    the ranges cover nearly the whole hash space and a lookup becomes one full scan, without shuffling the stored table.
    """

    column: str
    values: SizedFrame
    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> KeySet:
        values = materialize_with_size(rows.select(column).distinct())
        key_hash = F.hash(column)
        ranges_df = values.frame.groupBy(F.shiftright(key_hash, 32 - ZONE_BITS)).agg(
            F.min(key_hash), F.max(key_hash)
        )
        return cls(
            column,
            values,
            sorted(
                (min_hash, max_hash) for _, min_hash, max_hash in ranges_df.collect()
            ),
        )

    def pick(self, stored: DataFrame) -> DataFrame:
        """Filter a table written by ``write_by_key`` to these keys, pruning by hash range when that is selective."""
        is_selective = (
            sum(max_hash - min_hash for min_hash, max_hash in self.ranges) < 2**31
        )
        return self.among(
            stored.filter(_build_range_filter(self.ranges)) if is_selective else stored
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Filter any DataFrame to these keys using a left semi join."""
        return lookup_join(rows, self.values, self.column, "left_semi").select(
            *rows.columns
        )


def _build_range_filter(ranges: list[tuple[int, int]]) -> Column:
    if len(ranges) < 2:
        return F.col(SLOT_COLUMN).between(*ranges[0]) if ranges else F.lit(False)
    return _build_range_filter(ranges[: len(ranges) // 2]) | _build_range_filter(
        ranges[len(ranges) // 2 :]
    )
