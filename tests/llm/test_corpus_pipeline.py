import pytest

import corpus_pipeline
from cohortloom.llm import queries
from tests.llm.support import (
    make_documents,
    replace_random_words,
    read_generated_documents,
    generate_random_text,
    with_conflicting_columns,
)

parametrize_stages = pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)


def test_each_stage_transforms_previous_stage_output(spark, small_dir, tmp_path):
    english_texts = [
        row["text"]
        for row in read_generated_documents(small_dir)
        if row["lang"] == "en" and row["n_chars"] > 2000
    ]
    shared_passage = " ".join(english_texts[0].split(" ")[:60])
    unique_text = " ".join(reversed(english_texts[0].split()))
    cyrillic_text = generate_random_text(0, 80, "абвгде")
    injected_rows = [
        (1000, cyrillic_text, None),
        (1001, replace_random_words(english_texts[0], 3, 0)),
        (1002, f"{unique_text}#{shared_passage}", "fr"),
    ]
    queries.read(spark, small_dir).union(
        make_documents(spark, injected_rows)
    ).write.parquet(f"{tmp_path}/documents.parquet")

    chunks = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    version_paths = [
        list(tmp_path.glob(f"out/{name}/v*")) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    outputs = [
        spark.read.parquet(str(version_path)) for (version_path,) in version_paths
    ]
    assert all(
        output.dtypes == queries.read(spark, small_dir).dtypes for output in outputs
    )
    identified, near_deduped, suffix_deduped, mixed = (
        {row.doc_id: row for row in output.collect()} for output in outputs
    )
    assert (
        identified.keys() == {*range(200), 1001, 1002} and identified[1002].lang == "en"
    )
    assert 1001 not in near_deduped and near_deduped.items() < identified.items()
    assert (suffix_deduped[1002].text, suffix_deduped[1002].n_chars) == (
        f"{unique_text}#",
        len(unique_text) + 1,
    )
    assert (
        len(mixed) > len(suffix_deduped) / 2 and mixed.items() < suffix_deduped.items()
    )
    assert {chunk.doc_id for chunk in chunks} == mixed.keys()
    assert all(len(chunk.ids) == chunk.length for chunk in chunks)


@parametrize_stages
def test_stage_handles_edge_case_rows(spark, small_dir, name, stage):
    text = generate_random_text(1, 30)
    rows = [(1, None, None, None), (2, ""), (3, text), (3, text), (4, text, None, None)]
    rows += [(5, generate_random_text(2, 100_000)), (None, "x")]
    result_df = stage(
        spark, with_conflicting_columns(make_documents(spark, rows)), small_dir
    )
    expected_ids = {
        "language_id": [3, 3, 4, 5],
        "near_dedup": [1, 3, 5],
        "suffix_dedup": [1, 2, 3, 3, 5],
    }
    actual_ids = sorted(row.doc_id for row in result_df.collect())
    if name in expected_ids:
        assert actual_ids == expected_ids[name]
    else:
        assert {4, 5} <= set(actual_ids) <= {1, 2, 3, 4, 5} and actual_ids.count(3) != 1
    assert name == "packing" or tuple(result_df.columns) == corpus_pipeline.COLUMNS


@parametrize_stages
def test_stage_handles_empty_input(spark, small_dir, name, stage):
    assert stage(spark, make_documents(spark, []), small_dir).isEmpty()
