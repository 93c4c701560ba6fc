"""Join strategies that handle large tables and skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom import limits
from cohortloom.scratch import SizedFrame, materialize_with_size

MAX_HOT_KEYS = 100_000
HOT_KEY_MIN_HITS = 100

# Optional column on a lookup table aggregated from the left side, holding the left side's row count per key.
ROWS_PER_KEY = "_rows_per_key"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with few rows per key; ``how`` is inner, left, left_semi or left_anti.

    The lookup table's size is measured first. A small table is broadcast to avoid shuffling ``rows``, and a large
    one uses a shuffle join with hot keys salted. Unless the table has ``ROWS_PER_KEY``, the shuffle path reads
    ``rows`` twice, so materialize it with ``pin`` if it is expensive to compute.
    """
    spark = rows.sparkSession
    keys = [on] if isinstance(on, str) else on
    sized = lookup if isinstance(lookup, SizedFrame) else materialize_with_size(lookup)
    if sized.bytes <= limits.broadcast_bytes(spark):
        return rows.join(F.broadcast(sized.frame.drop(ROWS_PER_KEY)), keys, how)
    # If each lookup partition fits the broadcast threshold, a shuffle hash join avoids sorting the far larger ``rows``.
    partitions_fit = sized.bytes <= limits.broadcast_bytes(
        spark
    ) * limits.shuffle_partitions(spark)
    return salted_join(
        rows,
        sized.frame,
        keys,
        how,
        method="shuffle_hash" if partitions_fit else "merge",
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    probe: DataFrame | None = None,
    method: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys in ``rows`` to spread them across tasks.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``probe``, e.g. its source.
    """
    if ROWS_PER_KEY in lookup.columns:
        key_counts = lookup.select(
            _hash_join_keys(rows, keys).alias("_key"),
            F.col(ROWS_PER_KEY).alias("count"),
        )
        hot_keys = _top_hot_keys(key_counts, limits.task_rows(rows.sparkSession))
        lookup = lookup.drop(ROWS_PER_KEY)
    else:
        hot_keys = _hot_keys(rows if probe is None else probe, keys)
    if hot_keys.rows:
        (rows, lookup), keys = _salt(rows, lookup, keys, hot_keys.frame), [
            *keys,
            "_salt",
        ]
    return rows.join(lookup.hint(method) if method else lookup, keys, how).drop("_salt")


def many_to_many_join(left: SizedFrame, right: SizedFrame, on: str) -> DataFrame:
    """Inner join two tables that may both be skewed.

    The smaller side is the lookup table, except for its own hot keys, which are joined with the sides swapped.
    """
    small, large = sorted((left, right), key=lambda side: side.bytes)
    if small.bytes <= limits.broadcast_bytes(small.frame.sparkSession):
        return lookup_join(large.frame, small, on)
    hot_keys = _hot_keys(small.frame, [on])
    if not hot_keys.rows:
        return lookup_join(large.frame, small, on)

    def filter_by_hot_keys(side: SizedFrame, how: str) -> DataFrame:
        return side.frame.join(
            F.broadcast(hot_keys.frame), F.xxhash64(on) == F.col("_key"), how
        )

    non_skewed = lookup_join(
        filter_by_hot_keys(large, "left_anti"),
        small._replace(frame=filter_by_hot_keys(small, "left_anti")),
        on,
    )
    return non_skewed.unionByName(
        lookup_join(
            filter_by_hot_keys(small, "left_semi"),
            filter_by_hot_keys(large, "left_semi"),
            on,
        )
    )


def _salt(
    rows: DataFrame, lookup: DataFrame, keys: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to ``rows`` and replicate each lookup row for every salt value of its key.

    The salt is derived from the input partition ID, which separates identical rows and is stable across task retries.
    """
    key_hash = _hash_join_keys(rows, keys)
    num_salts = F.coalesce("_ways", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    return with_salt(rows, F.spark_partition_id() % num_salts), with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def _hash_join_keys(rows: DataFrame, keys: list[str]) -> Column:
    return F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))


def _hot_keys(rows: DataFrame, keys: list[str]) -> SizedFrame:
    """Return the hashes of the most frequent keys and the number of salt buckets for each.

    Hot keys are detected by sampling. A key the sample misses is still joined correctly, just without salting.
    """
    spark = rows.sparkSession
    sample_threshold = min(HOT_KEY_MIN_HITS, limits.task_rows(spark))
    sample = rows.select(F.xxhash64(*keys).alias("_key")).sample(
        sample_threshold / limits.task_rows(spark), seed=0
    )
    return _top_hot_keys(sample.groupBy("_key").count(), sample_threshold)


def _top_hot_keys(key_counts: DataFrame, rows_per_task: int) -> SizedFrame:
    top_keys = (
        key_counts.filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.least(
        F.ceil(F.col("count") / rows_per_task),
        F.lit(4 * limits.shuffle_partitions(key_counts.sparkSession)),
    )
    return materialize_with_size(
        top_keys.select("_key", num_salts.cast("int").alias("_ways"))
    )
