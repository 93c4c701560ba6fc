"""Synthetic test corpora and single-machine reference implementations of several operators."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow.parquet as pq

from cohortloom.operators.frames import create_small_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket class_id digest domain draw epoch host kept key language leaf length original path rest root row "
    "shard size tokens version"
).split()


def table(spark, schema: str, rows):
    return create_small_table(spark, schema, *map(list, zip(*rows))).repartition(3)


def make_documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples, optionally extended with language and source."""
    padded_rows = [(*row, *("en", "src0")[len(row) - 2 :]) for row in rows]
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def read_generated_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def generate_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate text from random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edit_distance(source, target) -> int:
    offsets = np.arange(len(target) + 1)
    row, target = offsets, np.array(target, object)
    for i, item in enumerate(source, start=1):
        costs = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (target != item)))
        row = np.minimum.accumulate(costs - offsets) + offsets
    return int(row[-1])


def brute_force_connected_components(items: dict, is_match) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    roots = {key: key for key in items}
    for left_id, right_id in itertools.combinations(items, 2):
        min_root, max_root = sorted((roots[left_id], roots[right_id]))
        if min_root != max_root and is_match(items[left_id], items[right_id]):
            roots = {
                key: min_root if root == max_root else root
                for key, root in roots.items()
            }
    return roots


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
