"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998), estimated with aggregations and joins.

Words and n-grams are represented as 64-bit hashes. An n-gram's key is its rotated context key XORed with its last word,
which Spark and NumPy compute identically. The model stores one weight per n-gram, including unigrams, such that a
text's log-probability is that of the same number of unknown words plus the weights of its n-grams of every order. Each
weight is the n-gram's log gain over backing off, plus its log backoff weight as the context of the next word. N-grams
missing from the model have weight 0.
"""

from __future__ import annotations

import contextlib
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm import arrays, exchange
from cohortloom.llm.texts import hash_words, slice_batches, sanitize_text
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import salted_join
from cohortloom.scratch import temporary_table, materialize_as_parquet

START, END = arrays.mix64(np.array([1, 2], np.uint64)).view(np.int64).tolist()
ROTATION_BITS = 21
# Columns that hold an n-gram's words during counting, in reverse order (word0 is the last word).
WORD_COLUMNS = ("word0", "word1", "word2", "word3")
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class LanguageModel(NamedTuple):
    """A trained n-gram model. ``unknown_weight`` is the unigram log-probability of an out-of-vocabulary word.

    ``ngrams`` has ``size`` rows of (``gram``, ``length``, ``weight``), including unigrams. It grows with the training
    corpus and is never collected or broadcast. Every bigram within a stored n-gram is also stored.
    """

    order: int
    unknown_weight: float
    ngrams: DataFrame
    size: int


class _NgramCounts(NamedTuple):
    """Counts for one n-gram length: shards of ``kept`` n-grams and context ``totals``, and the counts of counts."""

    kept: list[DataFrame]
    totals: list[DataFrame]
    frequencies: Counter[int]


def train(
    corpus: DataFrame, order: int = 3, *, min_count: int = 2, waves: int = 4
) -> LanguageModel:
    """Train a model on ``corpus``, treating each ``text`` as one sequence of lowercase words plus an end token.

    The vocabulary includes every word, however rare. Longer n-grams seen fewer than ``min_count`` times contribute to
    all totals and discounts and are then pruned, passing their probability mass to the shorter context. A value of 1
    gives the textbook model; the default prevents a document from scoring well just because it was in the training set.
    N-grams are counted in up to ``waves`` passes, which reduces peak disk usage without affecting the result.

    Null text is treated as empty, and duplicate rows are each counted. With no training text, the end token and an
    unknown word are equally likely.
    """
    if not 2 <= order <= len(WORD_COLUMNS):
        raise ValueError(f"order must be 2 to {len(WORD_COLUMNS)}")
    spark = corpus.sparkSession
    texts = corpus.select(sanitize_text())
    with exchange.shuffles_released(spark), contextlib.ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_table(df))

        counts = _count_all_orders(
            texts,
            order,
            min_count,
            exchange.wave_count(spark, exchange.text_bytes(texts), waves),
            materialize,
        )
        lower_order, unknown_prob = _unigram_probabilities(counts[1])
        weight_terms = [lower_order.select(F.lit(1).alias("length"), "gram", "weight")]
        for length in range(2, order + 1):
            discounted = _apply_discounts(counts[length], length)
            contexts = materialize(_backoff_weights(counts[length], discounted))
            lower_order = materialize(_interpolate(discounted, contexts, lower_order))
            weight_terms.append(
                lower_order.select(F.lit(length).alias("length"), "gram", "weight")
            )
            weight_terms.append(
                contexts.select(
                    F.lit(length - 1).alias("length"),
                    F.col("context").alias("gram"),
                    "weight",
                )
            )
        weight = F.sum("weight").cast("float").alias("weight")
        ngram_weights = (
            union_all(weight_terms)
            .groupBy("gram")
            .agg(F.min("length").alias("length"), weight)
        )
        ngrams = materialize_as_parquet(ngram_weights, "ngrams")
    return LanguageModel(order, math.log(unknown_prob), ngrams, ngrams.count())


def hash_words_with_boundaries(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text offsets and word hashes, with each text wrapped in start and end tokens."""
    offsets, hashes = hash_words(texts)
    padded_offsets = offsets + 2 * np.arange(len(offsets))
    words = np.full(padded_offsets[-1], END, np.int64)
    words[padded_offsets[:-1]] = START
    words[arrays.ranges(padded_offsets[:-1] + 1, np.diff(offsets))] = hashes.view(
        np.int64
    )
    return padded_offsets, words


def ngrams_ending_at(words: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the key of the n-gram ending at each word, for each length from 1 to ``order``."""
    keys_by_length = [words]
    for _ in range(order - 1):
        context = lag_values(keys_by_length[-1], words).view(np.uint64)
        rotated = context << np.uint64(ROTATION_BITS) | context >> np.uint64(
            64 - ROTATION_BITS
        )
        keys_by_length.append(rotated.view(np.int64) ^ words)
    return keys_by_length


def lag_values(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Lag ``values`` by one word within each text, as if the text were left-padded with start tokens."""
    return np.where(words == START, values, np.roll(values, 1))


def discounts(frequencies: Mapping[int, int]) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    freqs = [frequencies.get(count, 0) for count in range(1, 5)]
    if not all(freqs):
        return FALLBACK_DISCOUNTS
    ratio = freqs[0] / (freqs[0] + 2 * freqs[1])
    estimates = tuple(
        count - (count + 1) * ratio * freqs[count] / freqs[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _ngram_key(word_cols: Sequence[str]) -> Column:
    """Build the n-gram key from the given word columns, matching ``ngrams_ending_at``."""
    if len(word_cols) == 1:
        return F.col(word_cols[0])
    context = _ngram_key(word_cols[1:])
    rotated = F.shiftleft(context, ROTATION_BITS).bitwiseOR(
        F.shiftrightunsigned(context, 64 - ROTATION_BITS)
    )
    return rotated.bitwiseXOR(F.col(word_cols[0]))


def _count_all_orders(
    texts: DataFrame,
    order: int,
    min_count: int,
    waves: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> dict[int, _NgramCounts]:
    """Count n-grams of every length. Waves are sharded by last word, so rare n-grams can be pruned per wave."""
    counts = defaultdict(lambda: _NgramCounts([], [], Counter()))
    for wave in range(waves):
        with contextlib.ExitStack() as stack:
            ngrams = _count_ngrams(texts, order, wave, waves)
            for length in range(order, 0, -1):
                ngrams = (
                    materialize(ngrams)
                    if length == 1
                    else stack.enter_context(temporary_table(ngrams))
                )
                kept, totals, frequencies = counts[length]
                frequencies.update(
                    dict(
                        ngrams.filter("count <= 4")
                        .groupBy("count")
                        .agg(F.count("*"))
                        .collect()
                    )
                )
                kept.append(
                    ngrams
                    if length == 1
                    else materialize(ngrams.filter(F.col("uses") >= min_count))
                )
                if 1 < length < order:
                    totals.append(
                        materialize(
                            ngrams.groupBy(_context_key(length)).agg(
                                F.sum("count").alias("total")
                            )
                        )
                    )
                ngrams = _continuation_counts(ngrams, length - 1)
    counts[order].totals.append(
        _highest_order_totals(
            union_all(counts[order - 1].kept), union_all(counts[1].kept), order
        )
    )
    return counts


def _count_ngrams(texts: DataFrame, order: int, wave: int, waves: int) -> DataFrame:
    word_cols = WORD_COLUMNS[:order]

    def extract_ngrams(batches):
        for batch in slice_batches(batches):
            _, words = hash_words_with_boundaries(batch["text"])
            columns = [words]
            for _ in range(order - 1):
                columns.append(lag_values(columns[-1], words))
            mask = (words != START) & (exchange.assign_shards(words, waves) == wave)
            yield pa.record_batch([column[mask] for column in columns], list(word_cols))

    ngrams = texts.mapInArrow(
        extract_ngrams, ", ".join(f"{name} long" for name in word_cols)
    )
    return (
        ngrams.groupBy(*word_cols)
        .agg(F.count("*").alias("uses"))
        .withColumn("count", F.col("uses"))
    )


def _continuation_counts(higher_order: DataFrame, length: int) -> DataFrame:
    """Count the distinct words that precede each lower-order n-gram."""
    return higher_order.groupBy(*WORD_COLUMNS[:length]).agg(
        F.sum("uses").alias("uses"), F.count("*").alias("count")
    )


def _highest_order_totals(
    contexts: DataFrame, unigrams: DataFrame, order: int
) -> DataFrame:
    """Compute the context totals for the highest order.

    Each occurrence of a context begins one highest-order n-gram. The context made up of only start tokens occurs once
    per end token.
    """
    word_cols = WORD_COLUMNS[: order - 1]
    start_context = unigrams.filter(F.col(WORD_COLUMNS[0]) == END).withColumns(
        dict.fromkeys(word_cols, F.lit(START))
    )
    return union_all([contexts, start_context]).select(
        _ngram_key(word_cols).alias("context"), F.col("uses").alias("total")
    )


def _unigram_probabilities(counts: _NgramCounts) -> tuple[DataFrame, float]:
    """Return each unigram's ``probability`` and ``weight``, and the probability of an unknown word.

    The discounted mass is distributed uniformly over the vocabulary, the end token and the unknown word.
    """
    unigrams = union_all(counts.kept).select(
        F.col(WORD_COLUMNS[0]).alias("gram"), "count", _discounted_count(counts)
    )
    vocab_size, total, discounted_total = unigrams.agg(
        F.count_if(F.col("gram") != END), F.sum("count"), F.sum("own")
    ).first()
    total = total or 1
    unknown_prob = float(total - (discounted_total or 0)) / total / (vocab_size + 2)
    discounted_prob = F.col("own").cast("double") / total
    probability = discounted_prob + unknown_prob
    log_gain = F.log1p(discounted_prob / unknown_prob)
    return (
        unigrams.select(
            "gram", probability.alias("probability"), log_gain.alias("weight")
        ),
        unknown_prob,
    )


def _context_key(length: int) -> Column:
    return _ngram_key(WORD_COLUMNS[1:length]).alias("context")


def _discounted_count(counts: _NgramCounts) -> Column:
    """Return the count minus its discount, as a decimal so that sums do not depend on row order."""
    discount = F.element_at(
        F.lit(list(discounts(counts.frequencies))),
        F.least("count", F.lit(3)).cast("int"),
    )
    return (F.col("count") - discount).cast("decimal(28, 9)").alias("own")


def _apply_discounts(counts: _NgramCounts, length: int) -> DataFrame:
    """Return the retained n-grams of one length, with their discounted count as ``own``."""
    keys = (
        _ngram_key(WORD_COLUMNS[:length]).alias("gram"),
        _context_key(length),
        _ngram_key(WORD_COLUMNS[: length - 1]).alias("suffix"),
    )
    return union_all(counts.kept).select(*keys, _discounted_count(counts))


def _backoff_weights(counts: _NgramCounts, discounted: DataFrame) -> DataFrame:
    """Return the ``total`` count and log backoff ``weight`` for each context of a retained n-gram."""
    totals = (
        union_all(counts.totals).groupBy("context").agg(F.sum("total").alias("total"))
    )
    context_sums = (
        discounted.groupBy("context")
        .agg(F.sum("own").cast("double").alias("claimed"))
        .join(totals, "context")
    )
    return context_sums.select(
        "context", "total", F.log1p(-F.col("claimed") / F.col("total")).alias("weight")
    )


def _interpolate(
    discounted: DataFrame, contexts: DataFrame, lower_order: DataFrame
) -> DataFrame:
    """Return each n-gram's interpolated ``probability``, and its log ratio to the backoff probability as ``weight``."""
    suffix_probs = lower_order.select(
        F.col("gram").alias("suffix"), F.col("probability").alias("lower")
    )
    joined = salted_join(
        salted_join(discounted, contexts, ["context"]),
        suffix_probs,
        ["suffix"],
        probe=discounted,
    )
    discounted_prob = F.col("own").cast("double") / F.col("total")
    backoff_prob = F.exp("weight") * F.col("lower")
    probability = discounted_prob + backoff_prob
    log_gain = F.log1p(discounted_prob / backoff_prob)
    return joined.select(
        "gram", probability.alias("probability"), log_gain.alias("weight")
    )
