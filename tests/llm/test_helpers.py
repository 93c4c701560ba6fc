import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortloom.llm.components import component_roots
from cohortloom.llm.exchange import SHUFFLE_CLEANUP, shuffles_released
from cohortloom.llm.key_ranges import sample_range_bounds, range_index
from cohortloom.llm.texts import WORD_PATTERN, hash_words
from cohortloom.scratch import pin
from tests.llm.support import brute_force_connected_components, table
from tests.support import collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.text("aB é\0\t\n\x0b\x1c\xa0", max_size=30), max_size=6))
def test_word_hashes_match_iff_lowercased_words_are_equal(texts):
    offsets, hashes = hash_words(pa.array(["skipped", *texts])[1:])
    words = [re.findall(WORD_PATTERN, text.lower()) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_connected_components_of_path_star_and_random_graphs(spark, any_scale):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(70)]
    edge_set = {frozenset(edge) for edge in edges}
    expected = brute_force_connected_components(
        {node: node for node in range(300)}, lambda *pair: frozenset(pair) in edge_set
    )
    edges_df = pin(
        table(
            spark,
            "doc_id long, parent long",
            [(max(edge), min(edge)) for edge in edges * 2],
        )
    )
    assert dict(collect_sorted_rows(component_roots(edges_df).frame)) == {
        node: root for node, root in expected.items() if node > root
    }


def test_key_ranges_are_balanced_by_weight_and_independent_of_partitioning(spark):
    keys_df = spark.range(-5000, 5000).withColumn(
        "weight", F.when(F.col("id") < 0, 9).otherwise(1)
    )
    bounds = sample_range_bounds(keys_df, "id", F.col("weight"), 5000)
    assert bounds == sample_range_bounds(
        keys_df.repartition(5), "id", F.col("weight"), 5000
    )
    ids, weights, range_indices = np.array(
        collect_sorted_rows(
            keys_df.withColumn("range", range_index(F.col("id"), bounds))
        )
    ).T
    assert (range_indices == np.searchsorted(bounds, ids)).all()
    assert len(bounds) >= 7 and np.bincount(range_indices, weights).max() < 2 * 5000


def test_shuffle_cleanup_setting_is_restored_after_error(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP)
    with pytest.raises(InterruptedError), shuffles_released(spark):
        raise InterruptedError
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_value


def test_range_bounds_parsing_is_constant_folded(spark):
    indexed_df = spark.range(3).select(range_index(F.col("id"), [0, 1]).alias("range"))
    assert (
        "from_json" not in indexed_df._jdf.queryExecution().optimizedPlan().toString()
    )
