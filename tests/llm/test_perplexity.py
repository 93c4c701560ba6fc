import collections
import math
import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from cohortloom.llm import kneser_ney, perplexity, queries, saved_models
from cohortloom.llm.exchange import BLOCK_BYTES
from cohortloom.llm.perplexity import (
    SCORES_SCHEMA,
    flag_by_quantiles,
    compute_perplexities,
    filter_trusted_documents,
)
from cohortloom.scratch import get_checkpoint_dir
from tests.llm.support import make_documents, table, with_conflicting_columns
from tests.support import collect_sorted_rows, session_settings


class ReferenceKneserNey:
    """Recursive, dictionary-based interpolated modified Kneser-Ney model. Out-of-vocabulary words map to "?"."""

    def __init__(self, texts, order, min_count):
        self.order, self.min_count = order, min_count
        self.known = {word for text in texts for word in text.split()}
        highest_order_ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.uses = collections.Counter(
            ngram[start:] for ngram in highest_order_ngrams for start in range(order)
        )
        self.counts = collections.Counter(
            {ngram: count for ngram, count in self.uses.items() if len(ngram) == order}
        )
        self.counts.update(ngram[1:] for ngram in self.uses if len(ngram) > 1)
        self.followers = collections.defaultdict(list)
        self.discounts = {}
        for ngram in self.counts:
            self.followers[ngram[:-1]].append(ngram)
        for length in range(1, order + 1):
            counts_of_counts = collections.Counter(
                count for ngram, count in self.counts.items() if len(ngram) == length
            )
            self.discounts[length] = kneser_ney.discounts(counts_of_counts)

    def grams(self, text):
        words = (
            ["<s>"] * (self.order - 1)
            + [word if word in self.known else "?" for word in text.split()]
            + ["</s>"]
        )
        return zip(*(words[start:] for start in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        context_ngrams = self.followers[ngram[:-1]]
        total = sum(self.counts[other] for other in context_ngrams)
        discounted_probs = {
            other: (
                self.counts[other]
                - self.discounts[len(ngram)][min(self.counts[other], 3) - 1]
            )
            / total
            for other in context_ngrams
            if len(ngram) == 1 or self.uses[other] >= self.min_count
        }
        return discounted_probs.get(ngram, 0) + (
            1 - sum(discounted_probs.values())
        ) * self.probability(ngram[1:])

    def perplexity(self, text):
        probabilities = [self.probability(ngram) for ngram in self.grams(text)]
        return math.exp(-np.mean(np.log(probabilities)))


COMMON_WORDS = [f"w{n}" for n in range(40)]


def generate_zipf_text(seed: int) -> str:
    """Generate synthetic text from Zipf-distributed common words, with occasional words that occur only once."""
    rng = random.Random(seed)
    words = rng.choices(
        COMMON_WORDS,
        [1 / (rank + 1) for rank in range(len(COMMON_WORDS))],
        k=rng.randint(0, 60),
    )
    return " ".join(
        f"rare{seed}x{n}" if rng.random() < 0.05 else word
        for n, word in enumerate(words)
    )


def test_discounts_match_hand_computed_values():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.discounts({1: 5})
        == kneser_ney.discounts({1: 9, 2: 1, 3: 9, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize(("order", "min_count"), [(2, 1), (3, 2), (4, 1)])
def test_sharded_joins_match_reference_perplexity(spark, order, min_count):
    texts = [generate_zipf_text(seed) for seed in range(260)]
    reference = ReferenceKneserNey(texts[:200], order, min_count)
    for context in (("<s>",) * 3, ("w0",) * 3, ("w39", "w38", "?")):
        total = sum(
            reference.probability((*context, word)[-order:])
            for word in [*reference.known, "?", "</s>"]
        )
        assert total == pytest.approx(1)

    with session_settings(spark, {BLOCK_BYTES: "1200"}):
        model = kneser_ney.train(
            make_documents(spark, enumerate(texts[:200])), order, min_count=min_count
        )
        actual = collect_sorted_rows(
            compute_perplexities(make_documents(spark, enumerate(texts)), model)
        )
    assert [row[2] for row in actual] == [len(text.split()) for text in texts]
    assert [row[3] for row in actual] == pytest.approx(
        list(map(reference.perplexity, texts)), rel=1e-5
    )
    assert not list(Path(urlparse(get_checkpoint_dir(spark)).path).glob("table-*"))


def test_seen_words_are_more_probable_than_unseen_words_in_large_vocabulary(spark):
    # Synthetic data: 70,000 distinct words, each used once, plus a word absent from the training data.
    words = [f"w{n}" for n in range(70_000)]
    model = kneser_ney.train(make_documents(spark, [(0, " ".join(words))]))
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ] + ["unseen " * 100]
    *seen_perplexities, unseen_perplexity = (
        row[3]
        for row in collect_sorted_rows(
            compute_perplexities(make_documents(spark, enumerate(texts)), model)
        )
    )
    assert seen_perplexities == pytest.approx(
        [1 / (0.5 / 70_001 + 0.5 / 70_002)] * 700, rel=1e-5
    )
    assert unseen_perplexity > 1.9 * max(seen_perplexities)


def test_model_has_low_storage_overhead(spark):
    # Synthetic data: 20,000 distinct words, each used once.
    model = kneser_ney.train(
        make_documents(spark, [(0, " ".join(f"w{n}" for n in range(20_000)))])
    )
    bytes_on_disk = sum(
        Path(urlparse(file).path).stat().st_size for file in model.ngrams.inputFiles()
    )
    assert model.size == 20_001 and 0 < bytes_on_disk < 12 * model.size


def test_bigram_lookup_is_materialized_before_scores_are_written(
    spark, monkeypatch, capsys
):
    def capture_plan_and_write(df, write=perplexity.temporary_table):
        df.explain()
        plans.append(capsys.readouterr().out)
        return write(df)

    plans = []
    docs_df = make_documents(
        spark, [(seed, generate_zipf_text(seed)) for seed in range(20)]
    )
    monkeypatch.setattr(perplexity, "temporary_table", capture_plan_and_write)
    ngrams_df = table(
        spark, "gram long, length int, weight float", [(kneser_ney.END, 1, 0.5)]
    )
    assert (
        compute_perplexities(
            docs_df, kneser_ney.LanguageModel(3, -1.0, ngrams_df, 1)
        ).count()
        == 20
    )
    assert [("_look_up" in plan, "add_short" in plan) for plan in plans] == [
        (True, False),
        (False, True),
    ]


def test_reloaded_model_filters_held_out_documents_by_quality(
    spark, data_dir, tmp_path
):
    docs_df = queries.read(spark, data_dir)
    labels_df = queries.read(spark, data_dir, "labels")
    trained_model = kneser_ney.train(
        filter_trusted_documents(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    saved_models.save_language_model(spark, trained_model, str(tmp_path))
    loaded_model = saved_models.load_language_model(spark, str(tmp_path))
    assert collect_sorted_rows(
        compute_perplexities(docs_df, loaded_model)
    ) == collect_sorted_rows(compute_perplexities(docs_df, trained_model))
    flagged_df = flag_by_quantiles(compute_perplexities(docs_df, loaded_model)).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = dict(
        collect_sorted_rows(
            flagged_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.5


def test_quantile_thresholds_are_computed_per_language(spark):
    rows = [
        (n, lang, 5, scale * math.exp(n / 100))
        for n in range(1, 101)
        for lang, scale in (("en", 1), (None, 50))
    ]
    rows += [
        (200, "en", 0, 1.0),
        (201, "fr", 0, 1.0),
        (202, "de", 5, 7.0),
        (203, "de", 5, 7.0),
    ]
    scores_df = table(spark, SCORES_SCHEMA, rows)
    retained_counts_df = (
        flag_by_quantiles(scores_df, high=0.9, margin=0)
        .filter("kept")
        .groupBy("lang")
        .count()
    )
    assert dict(collect_sorted_rows(retained_counts_df)) == {
        "en": 90,
        None: 90,
        "de": 2,
    }
    thresholds = dict(
        collect_sorted_rows(
            flag_by_quantiles(scores_df).filter("kept").select("lang", "threshold")
        )
    )
    assert thresholds == pytest.approx(
        {"en": math.exp(2.25), None: 50 * math.exp(2.25), "de": 7}, rel=0.005
    )


def test_handles_edge_cases_and_empty_training_data(spark):
    model = kneser_ney.train(make_documents(spark, []))
    rows = [
        (1, None, None, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 400_000),
        (None, "lost"),
    ]
    flagged_df = flag_by_quantiles(
        compute_perplexities(
            with_conflicting_columns(make_documents(spark, rows)), model
        )
    )
    actual = collect_sorted_rows(
        flagged_df.selectExpr("doc_id", "n_words", "round(perplexity, 6)", "kept")
    )
    assert actual == [
        (1, 0, 2, False),
        (2, 0, 2, False),
        (3, 1, 2, True),
        (3, 1, 2, True),
        (4, 400_000, 2, True),
    ]
    assert flag_by_quantiles(
        compute_perplexities(make_documents(spark, []), model)
    ).isEmpty()


def test_trusted_documents_are_high_quality_and_not_labeled_toxic(spark):
    rows = [(1, 1, 0), (2, 1, None), (3, 1, 1), (4, None, 0), (1, 1, 0)]
    labels_df = table(spark, "doc_id long, quality int, toxic int", rows)
    assert collect_sorted_rows(
        filter_trusted_documents(
            make_documents(spark, [(n, "x") for n in range(6)]), labels_df
        )
    ) == [(1, "x"), (2, "x")]
