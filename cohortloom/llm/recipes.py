"""Default corpus mixture: the source-to-domain mapping and the sampling weights at each level."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.mixing import MixtureLevel, MixtureRecipe

# Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src8", "src9", "src10", "src11"),
    "news": ("src12", "src13", "src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}

TRAINING_MIXTURE = MixtureRecipe(
    levels=(
        MixtureLevel(
            "domain", {"web": 0.4, "books": 0.25, "news": 0.15, "science": 0.2}
        ),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.05
        ),
        MixtureLevel("source"),
    ),
    budget_share=1.0,
    max_epochs=2,
)

# For a freshly deduplicated corpus: reach the same weights by downsampling only, without repeating documents.
SINGLE_PASS_MIXTURE = replace(TRAINING_MIXTURE, budget_share=0.8, max_epochs=1)


def with_domain(docs: DataFrame) -> DataFrame:
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return docs.withColumn("domain", F.coalesce(*domain_cases, F.lit("web")))
