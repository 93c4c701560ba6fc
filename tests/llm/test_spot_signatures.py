import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortloom.llm import queries
from cohortloom.llm.spot_signatures import (
    ChainConfig,
    jaccard,
    length_partition,
    cluster_by_signatures,
    with_signatures,
)
from tests.llm.support import (
    brute_force_connected_components,
    make_documents,
    read_generated_documents,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def extract_spot_signatures(
    text: str | None, config: ChainConfig = ChainConfig()
) -> set[tuple[str, ...]]:
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    anchors = set(config.anchors.split())
    stopwords = anchors | set(config.skipped.split())

    def build_chain(following_words):
        return following_words[config.spacing - 1 :: config.spacing][: config.length]

    candidates = {
        (
            word,
            *build_chain(
                [
                    next_word
                    for next_word in words[position + 1 :]
                    if next_word not in stopwords
                ]
            ),
        )
        for position, word in enumerate(words)
        if word in anchors
    }
    signatures = {signature for signature in candidates if signature[1:]}
    if config.sparse_words * len(signatures) > len(words):
        return signatures
    return {(word, *build_chain(words[n + 1 :])) for n, word in enumerate(words)}


def jaccard_similarity(first: set, second: set) -> float:
    return len(first & second) / len(first | second) if first | second else 1.0


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["The", "a", "of", "cat,", "dög", "|"]), max_size=12
        ).map(" ".join),
        max_size=5,
    ),
    st.builds(
        ChainConfig,
        spacing=st.integers(1, 3),
        length=st.integers(1, 3),
        sparse_words=st.sampled_from([3, 25]),
    ),
)
def test_signature_overlaps_match_reference(texts, config):
    actual = list(map(set, config.signatures(pa.array(texts, pa.string())).to_pylist()))
    expected = [extract_spot_signatures(text, config) for text in texts]
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_signatures_ignore_navigation_boilerplate():
    article = "The council is meeting on a wet Tuesday to discuss the bridge over Miller Creek."
    article_signatures, page_signatures = ChainConfig().signatures(
        pa.array([article, f"Home | News | Sport\n{article}\nLogin | Contact"])
    )
    assert article_signatures == page_signatures and len(article_signatures) == 4


@pytest.mark.parametrize("repeats", [1, 30])
def test_shared_footer_with_anchors_does_not_cause_false_matches(repeats):
    # Synthetic data: long texts without anchors, plus a shared footer. The third is a near-duplicate of the first.
    footer = "\nRead the full privacy policy" * repeats
    texts = pa.array(
        [
            generate_random_text(1, 300) + footer,
            generate_random_text(2, 300) + footer,
            generate_random_text(1, 295) + footer,
        ]
    )
    original, unrelated, near_duplicate = map(
        set, ChainConfig().signatures(texts).to_pylist()
    )
    assert (
        jaccard_similarity(original, unrelated) < 0.05
        and jaccard_similarity(original, near_duplicate) > 0.9
    )


def test_jaccard_handles_edge_cases_and_prunes_by_size(spark):
    long_text = " the ".join(generate_random_text(0, 60_000).split())
    rows = [
        (1, None, ""),
        (2, "?!", "word"),
        (3, "a b c d e", "A b, c d e"),
        (4, "x y z", "w y z"),
        (5, long_text, long_text),
    ]
    pairs_df = with_conflicting_columns(
        table(spark, "n int, first string, second string", rows)
    )
    signatures_df = with_signatures(pairs_df, {"first": "tokens", "second": "size"})
    similarity_cols = (
        jaccard(F.col("tokens"), F.col("size"), threshold).alias(f"from{threshold}")
        for threshold in (0, 1)
    )
    assert collect_sorted_rows(signatures_df.select("n", *similarity_cols)) == [
        (1, 1, 1),
        (2, 0, None),
        (3, 1, 1),
        (4, 0.5, 0.5),
        (5, 1, 1),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_pairs_fall_in_same_or_adjacent_length_partitions(spark, threshold):
    size = F.col("id")
    partition_distance = length_partition(
        F.floor(size / threshold + 1e-9), threshold
    ) - length_partition(size, threshold)
    assert spark.range(1, 100_000).agg(F.max(partition_distance)).first()[0] <= 1


def test_clustering_matches_brute_force_on_generated_documents(
    spark, small_dir, any_scale
):
    signatures_by_doc = {
        row["doc_id"]: extract_spot_signatures(row["text"])
        for row in read_generated_documents(small_dir)
    }
    low_threshold_df = cluster_by_signatures(queries.read(spark, small_dir), 0.1)
    for threshold, clusters_df in (
        (0.8, queries.spot_signature_classes(spark, small_dir)),
        (0.1, low_threshold_df),
    ):
        expected = brute_force_connected_components(
            signatures_by_doc,
            lambda first, second: jaccard_similarity(first, second) >= threshold,
        )
        assert (
            dict(collect_sorted_rows(clusters_df.select("doc_id", "class_id")))
            == expected
        )


def test_clustering_handles_edge_cases(spark):
    rows = [
        (1, None, None, None),
        (2, "..."),
        (3, "the same"),
        (3, "the same"),
        (4, "The same!"),
        (None, "the same"),
    ]
    actual = collect_sorted_rows(
        cluster_by_signatures(with_conflicting_columns(make_documents(spark, rows)))
    )
    assert actual == [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (3, 3, True),
        (4, 3, False),
    ]
    assert cluster_by_signatures(make_documents(spark, [])).isEmpty()
