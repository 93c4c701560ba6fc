import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm import queries, tiles
from cohortloom.llm.alignment import within_edit_distance
from cohortloom.llm.order_minhash import (
    SketchConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cohortloom.llm.texts import hash_words
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    brute_force_connected_components,
    make_documents,
    edit_distance,
    replace_random_words,
    read_generated_documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def alike(first: list[str], second: list[str]) -> bool:
    max_length = max(len(first), len(second))
    second_words = set(second)
    if 5 * sum(word in second_words for word in first) < 4 * max_length:
        return False
    return 5 * edit_distance(first, second) <= max_length


def expected_rows(texts: dict[int, str]) -> list[tuple]:
    roots = brute_force_connected_components(
        {doc_id: text.lower().split() for doc_id, text in texts.items()}, alike
    )
    return sorted((doc_id, root, doc_id == root) for doc_id, root in roots.items())


def sketch_similarity(first: str, second: str) -> float:
    sketches = [
        SketchConfig(sketches=2000).buckets(hash_words(pa.array([text]))[1])
        for text in (first, second)
    ]
    return float(np.mean(np.equal(*sketches)))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(-1, 1), max_size=25),
    st.lists(st.integers(-1, 1), max_size=25),
    st.integers(0, 25),
)
def test_banded_alignment_matches_full_edit_distance(first, second, max_distance):
    actual = within_edit_distance(
        np.array(first, np.int32), np.array(second, np.int32), max_distance
    )
    assert actual == (edit_distance(first, second) <= max_distance)


def test_alignment_band_widens_for_large_shifts():
    first = np.random.default_rng(0).integers(0, 50, 3000, np.int32)
    second = np.concatenate([first[200:], first[:190]])
    distance = edit_distance(first, second)
    assert within_edit_distance(first, second, distance) and not within_edit_distance(
        first, second, distance - 1
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_random_text(1, 1000)
    second = generate_random_text(2, 1000)
    assert sketch_similarity(f"{first} {second}", f"{first.upper()}\n{second}") == 1
    assert sketch_similarity(f"{first} {second}", f"{second} {first}") == pytest.approx(
        0.5, abs=0.05
    )
    assert sketch_similarity(f"{first} {first}", first) == pytest.approx(0.25, abs=0.05)
    assert sketch_similarity(first, second) == 0


def test_matches_brute_force_on_generated_documents(spark, small_dir):
    expected = expected_rows(
        {row["doc_id"]: row["text"] for row in read_generated_documents(small_dir)}
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, small_dir))
        == expected
    )
    assert sum(not kept for *_, kept in expected) > 10


def test_clustering_handles_transitive_matches_shared_templates_and_near_misses(
    spark, any_scale
):
    """Cluster a chain of successive edits, a group of near-duplicates, and many similar texts from one template."""
    texts = [generate_random_text(1, 200)]
    for step in range(8):
        texts.append(replace_random_words(texts[-1], 14, step))
    texts += [
        replace_random_words(generate_random_text(2, 100), seed % 5, seed)
        for seed in range(25)
    ]
    texts += [
        f"{generate_random_text(3, 80)} {generate_random_text(100 + n // 2, 8)} {generate_random_text(200 + n, 8 + n % 20)}"
        for n in range(45)
    ]
    texts += [
        f"{generate_random_text(4, 50)} {generate_random_text(5, 50)}",
        f"{generate_random_text(5, 50)} {generate_random_text(4, 50)}",
    ]
    random.Random(0).shuffle(texts)
    expected = expected_rows(dict(enumerate(texts)))
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(make_documents(spark, enumerate(texts)))
        )
        == expected
    )
    assert 10 < sum(kept for *_, kept in expected) < 40


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (0, generate_random_text(0, 100)),
        (1, f"{generate_random_text(0, 80)} {generate_random_text(1, 20)}"),
        (2, f"{generate_random_text(0, 79)} {generate_random_text(2, 21)}"),
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(make_documents(spark, rows))
    ) == [(0, 0, True), (1, 0, False), (2, 2, True)]


@pytest.mark.parametrize("step", [5, 6, 7])
def test_near_duplicates_with_evenly_spaced_edits_become_candidates(step):
    # Synthetic data: copies with every fifth, sixth or seventh word replaced.
    candidate_flags = []
    for seed in range(300):
        words = generate_random_text(seed, 210).split()
        edited_words = [
            word if position % step else f"edit{position}"
            for position, word in enumerate(words, start=1)
        ]
        assert alike(words, edited_words)
        sketches = [
            SketchConfig().buckets(hash_words(pa.array([" ".join(text)]))[1])
            for text in (words, edited_words)
        ]
        candidate_flags.append(np.equal(*sketches).any())
    assert np.mean(candidate_flags) > 0.95


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = generate_random_text(0, 120_000)
    rows = [
        (5, None, None, None),
        (6, ""),
        (7, " \n"),
        (None, "lost"),
        (8, "one"),
        (8, "one"),
        (9, "ONE"),
        (10, "two"),
    ]
    rows += [
        (11, replace_random_words(long_text, 600, 0)),
        (12, long_text),
        (13, "b version"),
        (13, "a version"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (5, None),
        (8, "one"),
        (10, "two"),
        rows[8],
        (13, "a version"),
    ]
    assert set(collect_sorted_rows(deduplicated_df.select(*CONFLICTING_COLUMNS))) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.integers(0, 30), st.integers(0, 3)),
        min_size=1,
        max_size=12,
    )
)
def test_bitmap_prefilter_has_no_false_negatives_across_clusters(doc_specs):
    texts = [np.arange(start, start + size) % 97 for size, start, _ in doc_specs]
    roots = [root for *_, root in doc_specs]
    word_counts = [Counter(text.tolist()) for text in texts]
    columns = {
        "doc_id": range(len(texts)),
        "root": roots,
        "bucket": roots,
        "size": list(map(len, texts)),
    }
    candidate_ids = tiles.prefilter_candidates(
        pa.table(columns | {"parities": list(map(tiles.parity_bits, texts))}), 0.8
    )["doc_id"]
    for a, b in itertools.permutations(range(len(texts)), 2):
        if roots[a] != roots[b] and 5 * (
            word_counts[a] & word_counts[b]
        ).total() >= 4 * max(len(texts[a]), len(texts[b])):
            assert a in candidate_ids.to_pylist()
