import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm import queries
from cohortloom.llm.difference_cover import suffix_array
from cohortloom.llm.suffix_dedup import remove_repeated_spans, find_repeated_spans
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents,
    read_generated_documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_suffix_dedup(rows, min_length):
    """Return (doc_id, size in bytes, removed spans, retained bytes) for each row with a non-null ID."""
    encoded_docs = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_substring, results = {}, []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_doc_by_substring.setdefault(
                    data[start : start + min_length], doc_id
                )
                < doc_id
            ):
                duplicate_mask[start : start + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    itertools.compress(
                        data, (not is_duplicate for is_duplicate in duplicate_mask)
                    )
                ),
            )
        )
    return sorted(results)


def assert_matches_brute_force(spark, rows, min_length=50):
    result_rows = find_repeated_spans(
        with_conflicting_columns(make_documents(spark, rows)), min_length
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == brute_force_suffix_dedup(rows, min_length)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 2, 3, 5_000_000]), max_size=60), st.integers(1, 4))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    text = symbols * repeats
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_matches_brute_force_on_generated_documents(spark, small_dir, any_scale):
    rows = [(row["doc_id"], row["text"]) for row in read_generated_documents(small_dir)]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_suffix_dedup(rows, 50)
    ]
    assert (
        collect_sorted_rows(queries.repeated_passage_removal(spark, small_dir))
        == expected
    )
    assert sum(row[2] > 0 for row in expected) > 20


@pytest.mark.parametrize("length", [2, 9, 17, 120])
def test_finds_overlapping_repeats_with_binary_alphabet(spark, length):
    rng = random.Random(length)
    source_text = "".join(rng.choices("a\0", k=3000))
    substrings = (
        source_text[start : start + rng.randint(0, 200)]
        for start in rng.choices(range(3000), k=400)
    )
    assert_matches_brute_force(
        spark,
        [(rng.randint(-50, 50), a + b) for a, b in zip(substrings, substrings)],
        length,
    )


def test_handles_edge_cases(spark):
    first = generate_random_text(1, 40)[:50]
    second = generate_random_text(2, 40)[:50]
    rows = [
        (0, None),
        (1, ""),
        (None, generate_random_text(3, 40)),
        (2, generate_random_text(3, 40)),
        (3, first),
        (4, second),
        (5, first[:49] + "#"),
        (6, first + second),
        (7, first[25:] + "#" + second[:25]),
        (8, generate_random_text(4, 30) * 3),
        (9, generate_random_text(5, 30)),
        (9, generate_random_text(5, 30)),
        (2**63 - 1, "é" + first + "—" + second),
        (-(2**63), "z" * 60),
        (10, "z" * 300_000 + generate_random_text(6, 150_000)),
        (11, generate_random_text(6, 150_000)[70_001:]),
    ]
    assert_matches_brute_force(spark, rows)
    assert_matches_brute_force(spark, [(0, None), (1, "short")])
    assert_matches_brute_force(spark, [])


def test_finds_frequent_passage_in_varying_contexts(spark):
    passage = generate_random_text(0, 30)
    rows = [
        (
            n,
            f"{generate_random_text(n // 2 + 1, 9)} {passage[: 40 + n % 150]} {generate_random_text(n // 3 + 5000, 9)}",
        )
        for n in range(1500)
    ]
    assert_matches_brute_force(spark, rows)


def test_removal_preserves_utf8_boundaries_and_extra_columns_and_drops_emptied_documents(
    spark,
):
    passage = generate_random_text(0, 20)
    rows = [
        (1, f"©{passage}è"),
        (2, f"kept é{passage}é too"),
        (3, f" {passage}\n"),
        (4, None, None, None),
    ]
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[0],
        (2, "kept éé too"),
        (4, ""),
    ]
    assert set(collect_sorted_rows(deduplicated_df.select(*CONFLICTING_COLUMNS))) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }


def test_texts_are_shuffled_once(spark, small_dir):
    result_df = queries.repeated_passage_removal(spark, small_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
