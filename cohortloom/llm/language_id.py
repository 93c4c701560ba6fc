"""Language identification that combines a text model with the declared language, the TLD and a per-host prior."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom import limits
from cohortloom.llm import arrays
from cohortloom.llm.texts import (
    filter_valid_ids,
    limit_arrow_batch_size,
    let,
    slice_batches,
    sanitize_text,
)
from cohortloom.operators.joins import lookup_join
from cohortloom.scratch import pin, materialize_with_metrics

UNDETERMINED = "und"
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS
UNSEEN_SHARE = 0.05

# Country-code TLDs, grouped by the majority language of their sites.
TLDS_BY_LANGUAGE = {
    "ar": ("ae", "eg", "sa"),
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"
DOMAIN_PATTERN = r"[^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?$"
HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z_-]+)"""
BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)(?=[\s>]).*?(?:</\1\s*>|\z)"
MAIN_CONTENT_PATTERN = r"(?is)<(main|article)[\s>].*?(?:</\1\s*>|\z)"
MARKUP_PATTERN = r"<[^<>]*>|&#?\w+;"


class LanguageIdModel(NamedTuple):
    """Per-language log-probabilities of hashed byte trigrams."""

    languages: list[str]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for each source of evidence.

    ``declared`` and ``suffix`` are the likelihood ratios for a matching declared language and TLD, respectively.
    ``smoothing`` is the pseudocount, in texts, of the domain prior for each host and the corpus prior for each domain.
    """

    declared: float = 30.0
    suffix: float = 5.0
    smoothing: float = 10.0
    min_confidence: float = 0.8


def train_language_id_model(
    labelled_docs: DataFrame, label_col: str = "lang"
) -> LanguageIdModel:
    """Train a trigram model on every ``text`` with a language tag, ignoring case, digits and punctuation."""

    def count_trigrams(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in slice_batches(batches, size=4 << 20):
            for language in batch["language"].unique().to_pylist():
                _, buckets = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["language"], language))
                )
                counts[language] = counts.get(language, 0) + np.bincount(
                    buckets, minlength=NUM_BUCKETS
                )
        for language, bucket_counts in counts.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "uses": bucket_counts[nonzero],
                }
            )

    df = limit_arrow_batch_size(
        labelled_docs.select(
            parse_language_tag(F.col(label_col)).alias("language"), sanitize_text()
        )
    )
    partial_counts = df.filter(F.isnotnull("language")).mapInArrow(
        count_trigrams, "language string, bucket long, uses long"
    )
    totals = pin(
        partial_counts.groupBy("language", "bucket").agg(F.sum("uses").alias("uses"))
    )
    limits.require_model_fits(
        labelled_docs.sparkSession,
        totals.select("language").distinct().count() * NUM_BUCKETS,
    )

    table = totals.toArrow()
    languages = sorted(table["language"].unique().to_pylist())
    counts = np.zeros((len(languages), NUM_BUCKETS))
    language_indices = pc.index_in(
        table["language"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, table["bucket"].to_numpy()] = table["uses"].to_numpy()
    probabilities = (1 - UNSEEN_SHARE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + UNSEEN_SHARE / NUM_BUCKETS
    return LanguageIdModel(languages, np.log(probabilities).astype(np.float32))


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Extract evidence from plain documents, using ``lang`` as the declared language and ``source`` as the host."""
    return filter_valid_ids(docs).select(
        "doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host")
    )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract each web page's text, the language declared on its root element and the host of its ``url``.

    Menus, footers and advertisements are often in another language, so if a page has ``main`` or ``article`` elements,
    only their combined text is used.
    """
    cleaned_html = F.regexp_replace("html", BOILERPLATE_PATTERN, " ")

    def extract_main_content(html: Column) -> Column:
        main_content = F.array_join(
            F.regexp_extract_all(html, F.lit(MAIN_CONTENT_PATTERN), 0), " "
        )
        return let(main_content, lambda main: F.when(main != "", main).otherwise(html))

    return filter_valid_ids(pages, "page_id").select(
        "page_id",
        F.regexp_replace(
            let(cleaned_html, extract_main_content), MARKUP_PATTERN, " "
        ).alias("text"),
        F.regexp_extract("html", HTML_LANG_PATTERN, 1).alias("declared"),
        F.regexp_extract(F.lower(F.trim("url")), HOST_PATTERN, 1).alias("host"),
    )


def identify_language(
    evidence: DataFrame,
    model: LanguageIdModel,
    id_cols: Sequence[str] = ("doc_id",),
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Predict each row's language from its ``text``, ``declared`` language and ``host``.

    The posterior is proportional to the product of a prior and the likelihoods of the text, declared language and TLD.
    The prior is the language distribution of the host's other rows, smoothed towards the domain's, which is in turn
    smoothed towards the corpus's. An extra class, ``und``, has a uniform trigram distribution and so captures texts in
    unknown languages.

    Returns ``id_cols``, ``language``, its posterior as ``confidence``, the text-only prediction as ``text_language``,
    and ``kept``, which is true if the language is known and meets the confidence threshold. Null text and text without
    letters are ``und``. A null declared language or host adds no evidence. Ties are broken alphabetically. Duplicate
    rows are each classified and counted.
    """
    classes = [*model.languages, UNDETERMINED]
    declared, tld = parse_language_tag(F.col("declared")), F.regexp_extract(
        "host", r"\.([^.]+)$", 1
    )
    declared = F.when(declared.isin(classes), declared).when(
        declared.isNotNull(), UNDETERMINED
    )

    def combine_log_likelihoods(index: int, language: str) -> Column:
        declared_score = F.when(
            declared == language, math.log(weights.declared)
        ).otherwise(0.0)
        tld_score = F.when(
            tld.isin(*TLDS_BY_LANGUAGE.get(language, ())), math.log(weights.suffix)
        ).otherwise(0.0)
        return F.col("text_fit")[index] + declared_score + tld_score

    host = F.nullif(F.lower("host"), F.lit("")).alias("host")
    scored = _with_log_likelihoods(
        evidence.select(
            F.struct(*id_cols).alias("ids"), "declared", host, sanitize_text()
        ),
        model,
    )
    scored = scored.select(
        "ids",
        "host",
        F.regexp_extract("host", DOMAIN_PATTERN, 0).alias("domain"),
        "has_letters",
        _most_likely_language(F.col("text_fit"), classes).alias("text_language"),
        _softmax(
            F.array(*(combine_log_likelihoods(*entry) for entry in enumerate(classes)))
        ).alias("likelihood"),
    )
    with_prior = _with_priors(scored, len(classes), weights.smoothing)
    with_posterior = with_prior.withColumn(
        "posterior", _normalize(F.zip_with("likelihood", "prior", lambda a, b: a * b))
    )
    language = _most_likely_language(F.col("posterior"), classes)
    confidence = F.when(
        F.col("has_letters"), F.round(F.array_max("posterior"), 9)
    ).otherwise(1.0)
    is_accepted = (language != UNDETERMINED) & (confidence >= weights.min_confidence)
    return with_posterior.select(
        "ids.*",
        language.alias("language"),
        confidence.alias("confidence"),
        "text_language",
        is_accepted.alias("kept"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Return the documents that ``identify_language`` accepts, with all columns and ``lang`` set to its prediction."""
    fingerprint = F.xxhash64(F.to_json(F.struct("doc_id", "lang", "source")), "text")
    df = filter_valid_ids(docs).select(
        "doc_id", fingerprint.alias("key"), F.struct("*").alias("row")
    )
    evidence = df.selectExpr(
        "doc_id", "key", "row.text", "row.lang AS declared", "row.source AS host"
    )
    predictions = identify_language(
        evidence, model, ["doc_id", "key", "declared"], weights
    )
    changes = predictions.filter("not (kept and language <=> declared)").select(
        "doc_id", "key", "language", "kept"
    )
    accepted = lookup_join(df, changes.distinct(), ["doc_id", "key"], "left").filter(
        F.coalesce("kept", F.lit(True))
    )
    corrected = F.col("row").withField("lang", F.coalesce("language", "row.lang"))
    return accepted.select(corrected.alias("row")).select("row.*")


def parse_language_tag(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as ``en-GB``; return null if invalid or undetermined."""
    language = F.regexp_extract(F.lower(F.trim(tag)), r"^([a-z]{2,3})(?:[-_]|$)", 1)
    return F.when(~language.isin("", UNDETERMINED), language)


def _with_log_likelihoods(df: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Replace ``text`` with ``has_letters`` and ``text_fit``, its log-likelihood under each language and ``und``."""
    broadcast_tables = df.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def score_batches(batches):
        for batch in slice_batches(batches):
            offsets, buckets = _hash_trigrams(batch["text"])
            sums = [
                arrays.segment_sums(table.take(buckets), offsets)
                for table in broadcast_tables.value
            ]
            # Each byte appears in three trigrams, so divide by 3 to count it only once.
            log_likelihoods = (
                np.column_stack([*sums, -math.log(NUM_BUCKETS) * np.diff(offsets)]) / 3
            )
            list_array = arrays.to_list_array(
                np.arange(len(offsets)) * log_likelihoods.shape[1],
                log_likelihoods.ravel(),
            )
            flagged_batch = batch.drop_columns("text").append_column(
                "has_letters", pa.array(np.diff(offsets) > 0)
            )
            yield flagged_batch.append_column("text_fit", list_array)

    added_fields = StructType.fromDDL("has_letters boolean, text_fit array<double>")
    return limit_arrow_batch_size(df).mapInArrow(
        score_batches, StructType([*df.drop("text").schema, *added_fields])
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's trigram offset, and the hash bucket of the trigram centred on each letter byte."""
    offsets, data = arrays.from_binary_array(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | (data - ord("a") < 26)
    letters = data * is_letter
    prev_bytes = np.pad(letters, (1, 0))
    next_bytes = np.pad(letters, (0, 1))
    prev_bytes[offsets] = next_bytes[offsets] = 0
    packed = (
        prev_bytes[:-1].astype(np.uint32) << 16
        | letters.astype(np.uint32) << 8
        | next_bytes[1:]
    )
    buckets = packed[is_letter] * np.uint32(
        arrays.GOLDEN_RATIO_64 >> np.uint64(32)
    ) >> np.uint32(32 - BUCKET_BITS)
    return arrays.lengths_to_offsets(
        arrays.segment_sums(is_letter, offsets, np.int32)
    ), buckets.astype(np.intp)


def _with_priors(scored: DataFrame, num_classes: int, smoothing: float) -> DataFrame:
    """Add a leave-one-out ``prior``, which excludes each row's own vote to avoid double-counting its evidence."""
    vote = F.transform(
        "likelihood", lambda prob: prob * F.col("has_letters").cast("int")
    )
    vote_sums = [
        F.coalesce(F.sum(F.col("vote")[i]), F.lit(0.0)) for i in range(num_classes)
    ]
    with_votes, corpus_votes = materialize_with_metrics(
        scored.withColumn("vote", vote), **{f"n{i}": s for i, s in enumerate(vote_sums)}
    )

    def smooth_prior(votes: Column, parent_prior: Column, pseudocount: float) -> Column:
        other_votes = F.zip_with(
            votes,
            "vote",
            lambda total, row_vote: F.greatest(total - row_vote, F.lit(0.0)),
        )
        return _normalize(
            F.zip_with(
                other_votes,
                parent_prior,
                lambda count, prob: count + pseudocount * prob,
            )
        )

    df = with_votes.withColumn(
        "prior",
        smooth_prior(
            F.lit(list(corpus_votes.values())), F.lit([1.0] * num_classes), 1.0
        ),
    )
    for group_col in ("domain", "host"):
        # Single-row groups (most hosts) have no other votes, so they can be left out of the lookup table.
        grouped = with_votes.filter(F.isnotnull(group_col)).groupBy(group_col)
        group_votes = grouped.agg(
            F.array(*vote_sums).alias("votes"), F.count("*").alias("n")
        )
        df = lookup_join(df, group_votes.filter("n > 1").drop("n"), group_col, "left")
        df = df.withColumn(
            "prior",
            smooth_prior(F.coalesce("votes", "vote"), F.col("prior"), smoothing),
        ).drop("votes")
    return df


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    return _normalize(let(logits, shifted_exp))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _most_likely_language(scores: Column, classes: list[str]) -> Column:
    best = F.element_at(
        F.lit(classes), F.array_position(scores, F.array_max(scores)).cast("int")
    )
    return F.when(F.col("has_letters"), best).otherwise(UNDETERMINED)
