import collections
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cohortloom.llm import queries, recipes
from cohortloom.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    sample_mixture,
    compute_quotas,
    word_count,
)
from tests.llm.support import (
    make_documents,
    generate_random_text,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCUMENT_SIZES_SCHEMA = "doc_id long, domain string, lang string, source string, n long"
MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 1, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source"),
)


def allocate_budget(
    budget, capacities: dict[tuple, int], depth=0
) -> dict[tuple, float]:
    """Recursively allocate a budget by weight, redistributing any capacity shortfall among siblings."""
    if depth == len(MIXTURE_LEVELS):
        return dict.fromkeys(capacities, budget)
    subtrees = collections.defaultdict(dict)
    for path, capacity in capacities.items():
        subtrees[path[depth]][path] = capacity
    weights = {
        name: weight
        for name in subtrees
        if (weight := MIXTURE_LEVELS[depth].weights.get(name, 1))
    }
    quotas = {}
    while weights:
        rate = (budget - sum(quotas.values())) / sum(weights.values())
        capped_quotas = {
            name: total
            for name in weights
            if (total := sum(subtrees[name].values())) < rate * weights[name]
        }
        quotas |= capped_quotas or {
            name: rate * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in quotas
        }
    return {
        path: n
        for name, quota in quotas.items()
        for path, n in allocate_budget(quota, subtrees[name], depth + 1).items()
    }


def test_shortfall_is_redistributed_to_siblings_before_other_branches(spark):
    rows = [
        (1, "web", "en", "a", 10),
        (2, "web", "en", "b", 900),
        (3, "web", "fr", "c", 900),
    ]
    rows += [(4, "books", "en", "d", 450)]
    docs_df = table(spark, DOCUMENT_SIZES_SCHEMA, rows)

    def get_quotas_by_source(budget):
        quotas_df = compute_quotas(
            docs_df, MixtureRecipe(MIXTURE_LEVELS, budget_tokens=budget), F.col("n")
        )
        return {path[2]: quota for path, *_, quota in collect_sorted_rows(quotas_df)}

    assert get_quotas_by_source(800) == {"a": 10, "b": 290, "c": 100, "d": 400}
    assert get_quotas_by_source(1250) == {"a": 10, "b": 590, "c": 200, "d": 450}
    assert get_quotas_by_source(9999) == {"a": 10, "b": 900, "c": 900, "d": 450}


def test_each_leaf_samples_full_epochs_then_a_partial_epoch(spark, any_scale):
    rng = random.Random(0)
    level_values = (
        ["web"] * 6 + ["books", "spam", None],
        ["en", "en", "fr", None],
        ["big"] * 8 + ["small", "null", None],
    )
    rows = [
        (n, *map(rng.choice, level_values), rng.randint(1, 99)) for n in range(1200)
    ]
    docs_df = table(spark, DOCUMENT_SIZES_SCHEMA, rows)
    recipe = MixtureRecipe(MIXTURE_LEVELS, budget_share=0.9, max_epochs=3, seed=7)
    sort_keys = dict(
        collect_sorted_rows(
            docs_df.select(
                "doc_id", F.array(*(recipe.draw(F.lit(epoch)) for epoch in range(3)))
            )
        )
    )

    docs_by_leaf = collections.defaultdict(dict)
    for doc_id, *path, token_count in rows:
        docs_by_leaf[tuple(path)][doc_id] = token_count
    capacities, expected = {
        path: 3 * sum(token_counts.values())
        for path, token_counts in docs_by_leaf.items()
    }, []
    actual_quotas = {
        tuple(path): quota
        for path, *_, quota in collect_sorted_rows(
            compute_quotas(docs_df, recipe, F.col("n"))
        )
    }
    assert actual_quotas == pytest.approx(
        allocate_budget(0.9 * sum(row[-1] for row in rows), capacities), abs=0.51
    )
    for path, remaining_quota in actual_quotas.items():
        for epoch, _, doc_id in sorted(
            (epoch, sort_keys[key][epoch], key)
            for key in docs_by_leaf[path]
            for epoch in range(3)
        ):
            expected += [(doc_id, epoch)] * (remaining_quota > 0)
            remaining_quota -= docs_by_leaf[path][doc_id]
    assert collect_sorted_rows(
        sample_mixture(docs_df, recipe, F.col("n")).select("doc_id", "epoch")
    ) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_training_mixture_matches_domain_weights_without_python_udfs(spark, data_dir):
    mixture_df = queries.source_mixture(spark, data_dir)
    tokens_by_domain = dict(
        collect_sorted_rows(mixture_df.groupBy("domain").sum("n_tokens"))
    )
    proportions = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert proportions == pytest.approx(
        recipes.TRAINING_MIXTURE.levels[0].weights, abs=0.03
    )
    assert not uses_python_udf(mixture_df)


def test_handles_edge_cases(spark):
    rows = [
        (1, None, None, None),
        (2, "two words", None, None),
        (3, "", "en", "blank"),
        (4, "twice"),
        (4, "twice"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*rows, (5, generate_random_text(0, 200_000)), (None, "lost")]
        )
    )
    recipe = MixtureRecipe(MIXTURE_LEVELS[1:])
    mixture_df = sample_mixture(docs_df, recipe, word_count())
    assert collect_sorted_rows(mixture_df.select("doc_id", "epoch", "leaf")) == [
        (n, 0, "extra") for n in (1, 2, 4, 4, 5)
    ]
    assert sample_mixture(
        docs_df, replace(recipe, budget_tokens=0), word_count()
    ).isEmpty()
    assert sample_mixture(make_documents(spark, []), recipe, word_count()).isEmpty()
    with pytest.raises(ValueError, match="lang"):
        MixtureLevel("lang", {"en": -1})
