import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortloom.llm import language_id, queries, saved_models
from cohortloom.llm.language_id import (
    EvidenceWeights,
    extract_document_evidence,
    identify_language,
    filter_by_language,
    extract_page_evidence,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Two synthetic languages with disjoint alphabets, and a word that is equally frequent in both.
ENGLISH = generate_random_text(0, 400, "abcd")
FRENCH = generate_random_text(0, 400, "klmn")
EITHER = "xyz"
EVIDENCE_SCHEMA = "doc_id long, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, f"{ENGLISH} {EITHER}", "en-GB"),
        (2, f"{FRENCH} {EITHER}", "FR"),
        (3, "unlabelled", None),
    ]
    return language_id.train_language_id_model(make_documents(spark, rows))


def collect_language_predictions(spark, model, rows):
    return {
        row.doc_id: row
        for row in identify_language(
            table(spark, EVIDENCE_SCHEMA, rows), model
        ).collect()
    }


def test_identifies_held_out_documents_from_text_alone(spark, data_dir):
    docs = queries.read(spark, data_dir)
    holdout_df = docs.filter("doc_id % 2 = 1").selectExpr(
        "lang", "text", "string(null) AS declared", "string(null) AS host"
    )
    predictions = identify_language(
        holdout_df,
        language_id.train_language_id_model(docs.filter("doc_id % 2 = 0")),
        ["lang"],
    ).collect()
    assert (
        np.mean([row.kept and row.language == row.lang for row in predictions]) > 0.98
    )


def test_classifies_all_generated_documents_and_pages(spark, small_dir):
    predictions = queries.languages(spark, small_dir).collect()
    pages = pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    declared = {
        page["page_id"]: re.search('lang="(..)', page["html"])[1] for page in pages
    }
    assert {
        row.page_id: row.language for row in predictions if row.doc_id is None
    } == declared
    labels = dict(
        collect_sorted_rows(queries.read(spark, small_dir).select("doc_id", "lang"))
    )
    assert {
        row.doc_id: row.language for row in predictions if row.page_id is None
    } == labels


def test_each_evidence_type_resolves_ambiguous_text(spark, model):
    unambiguous_rows = [(100 + n, FRENCH, None, "a.paris.com") for n in range(60)]
    unambiguous_rows += [(200 + n, ENGLISH, None, "b.paris.com") for n in range(20)]
    unambiguous_rows += [(300 + n, ENGLISH, None, f"site{n}.com") for n in range(60)]
    expected = {
        (None, None): "en",
        ("fr-CA", None): "fr",
        (None, "Shop.example.FR"): "fr",
        (None, "a.paris.com"): "fr",
        (None, "b.paris.com"): "en",
        (None, "new.paris.com"): "fr",
        ("en", "other.fr"): "en",
    }
    predictions = collect_language_predictions(
        spark,
        model,
        unambiguous_rows
        + [(n, EITHER, *evidence) for n, evidence in enumerate(expected)],
    )
    assert [predictions[n].language for n in range(len(expected))] == list(
        expected.values()
    )
    assert (
        not predictions[0].kept
        and predictions[1].kept
        and predictions[3].confidence > predictions[5].confidence
    )


def test_confidence_matches_hand_computed_posterior(spark, model):
    rows = [
        (0, EITHER, "fr", "a.x.fr"),
        (1, ENGLISH, None, "a.x.fr"),
        (2, FRENCH, None, "b.x.fr"),
    ]
    predictions = collect_language_predictions(spark, model, rows)
    weights = EvidenceWeights()
    prior = np.array([2, 2, 1]) / 5
    for counts in np.array([[1, 1, 0], [1, 0, 0]]):
        prior = (counts + weights.smoothing * prior) / (
            counts.sum() + weights.smoothing
        )
    trigram_prob = 0.95 / (len(ENGLISH.replace(" ", "")) + 3) + 0.05 / 2**16
    posterior = prior * [
        trigram_prob,
        trigram_prob * weights.declared * weights.suffix,
        1 / 2**16,
    ]
    assert predictions[0].confidence == pytest.approx(
        posterior[1] / posterior.sum(), abs=1e-6
    )


def test_unambiguous_text_overrides_metadata_and_unknown_language_is_undetermined(
    spark, model
):
    rows = [
        (0, ENGLISH, "fr", "x.fr"),
        (1, generate_random_text(0, 50, "абвгде"), "en", "x.fr"),
        (2, "12 + 3", "fr", "x.fr"),
    ]
    predictions = collect_language_predictions(
        spark, model, rows + [(n, FRENCH, "fr", "x.fr") for n in range(3, 50)]
    )
    assert [(predictions[n].language, predictions[n].kept) for n in range(3)] == [
        ("en", True),
        ("und", False),
        ("und", False),
    ]


def test_model_save_load_round_trip(spark, model, tmp_path):
    saved_models.save_language_id_model(spark, model, f"{tmp_path}/model")
    loaded = saved_models.load_language_id_model(spark, f"{tmp_path}/model")
    assert loaded.languages == ["en", "fr"] and np.array_equal(
        loaded.log_probabilities, model.log_probabilities
    )


def test_extracts_text_declared_language_and_host_from_pages(spark):
    html = "<HTML dir=ltr xml:lang='de-AT'><script>if (a<b) x='</p>'</script><!-- <b>no</b> -->a&amp;b<style>p{}"
    rows = [
        (1, "HTTPS://me@WWW.Example.at.:8080/x?y//z", html),
        (2, "not an address", "<p lang=fr>c"),
        (3, None, None),
    ]
    evidence_rows = collect_sorted_rows(
        extract_page_evidence(
            table(spark, "page_id long, url string, html string", rows)
        )
    )
    normalized = [
        (page_id, text and text.split(), declared, host)
        for page_id, text, declared, host in evidence_rows
    ]
    assert normalized == [
        (1, ["a", "b"], "de-AT", "www.example.at"),
        (2, ["c"], "", ""),
        (3, None, None, None),
    ]


def test_edge_case_documents_are_corrected_or_dropped(spark, model, any_scale):
    rows = [
        (1, None),
        (2, ""),
        (3, FRENCH, None, None),
        (4, FRENCH, "en"),
        (4, FRENCH, "en"),
        (4, "?"),
        (4, ENGLISH),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (5, ENGLISH * 1000), (None, ENGLISH)])
    )
    filtered_df = filter_by_language(docs, model)
    assert collect_sorted_rows(filtered_df.select("doc_id", "lang")) == [
        (3, "fr"),
        (4, "en"),
        (4, "fr"),
        (4, "fr"),
        (5, "en"),
    ]
    assert set(collect_sorted_rows(filtered_df.select(*CONFLICTING_COLUMNS))) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }


def test_empty_training_set_yields_undetermined_language(spark):
    empty_model = language_id.train_language_id_model(make_documents(spark, []))
    assert filter_by_language(make_documents(spark, []), empty_model).isEmpty()
    evidence_df = extract_document_evidence(make_documents(spark, [(1, "word")]))
    assert collect_sorted_rows(identify_language(evidence_df, empty_model)) == [
        (1, "und", 1, "und", False)
    ]
