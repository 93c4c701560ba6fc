"""Quality filter that flags per-language high-perplexity outliers using a model trained on trusted text."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm import arrays, exchange
from cohortloom.llm.kneser_ney import (
    LanguageModel,
    hash_words_with_boundaries,
    ngrams_ending_at,
    lag_values,
)
from cohortloom.llm.texts import filter_valid_ids, sanitize_text
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import lookup_join
from cohortloom.scratch import pin, temporary_table

STEPS_PER_NAT = 1000
SCORES_SCHEMA = "doc_id long, lang string, n_words long, perplexity double"
PARTIAL_SCORES_SCHEMA = (
    "block int, doc_id long, lang string, n_words long, total double, grams binary"
)


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled with ``quality`` 1 and not labelled ``toxic``."""
    trusted_ids = labels.where(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return lookup_join(
        docs.select("doc_id", "text"), trusted_ids, "doc_id", "left_semi"
    )


def compute_perplexities(
    docs: DataFrame, model: LanguageModel, num_waves: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` over its words and the EOS token.

    The model is sharded by n-gram, and each block of documents joins its distinct n-grams to the shards. The corpus
    is processed in up to ``num_waves`` sequential waves to reduce peak shuffle disk usage.

    Null or empty text is scored on the EOS token alone. Duplicate rows are each scored. Rows with a null ID are dropped.
    """
    spark = docs.sparkSession
    docs = filter_valid_ids(docs).select("doc_id", "lang", "text")
    total_bytes = exchange.text_bytes(docs)
    num_waves = exchange.wave_count(spark, total_bytes, num_waves)
    num_blocks = exchange.block_count(spark, total_bytes / num_waves)
    num_shards = max(
        num_blocks, math.ceil(4 * model.size / exchange.block_bytes(spark))
    )
    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_waves * num_blocks)).cast("int")
    blocks = docs.select(block_id.alias("block"), "doc_id", "lang", sanitize_text())
    with exchange.shuffles_released(spark):
        wave_scores = [
            _score(blocks.where(F.col("block") % num_waves == wave), model, num_shards)
            for wave in range(num_waves)
        ]
    return union_all(wave_scores).select("*")


def flag_by_quantiles(
    scores: DataFrame, low: float = 0.25, high: float = 0.75, margin: float = 3.0
) -> DataFrame:
    """Add a per-language perplexity ``threshold`` and a ``kept`` flag for rows that have words and do not exceed it.

    In log space, the threshold is the ``high`` quantile plus ``margin`` times the range between the ``low`` and
    ``high`` quantiles. A language with clean data therefore loses very few rows, while a margin of 0 always cuts off
    at the high quantile. Quantiles are computed over all rows with words and rounded up by at most 0.1%, so ties get
    the same result. Rows with a null language form one group.
    """
    language_key = F.to_json(F.array("lang")).alias("language")
    bucket = F.ceil(F.log("perplexity") * STEPS_PER_NAT)
    keyed_scores = scores.select(
        "doc_id", "lang", "n_words", "perplexity", language_key
    )
    histogram = (
        keyed_scores.where("n_words > 0")
        .groupBy("language", bucket.alias("step"))
        .count()
    )
    language_window = Window.partitionBy("language")
    cdf = F.sum("count").over(language_window.orderBy("step")) / F.sum("count").over(
        language_window
    )
    lower, upper = (
        F.min(F.when(F.col("reached") >= quantile, F.col("step")))
        for quantile in (low, high)
    )
    thresholds = histogram.withColumn("reached", cdf).groupBy("language")
    thresholds = thresholds.agg(
        F.exp((upper + margin * (upper - lower)) / STEPS_PER_NAT).alias("threshold")
    )
    passes_filter = (F.col("n_words") > 0) & (F.col("perplexity") <= F.col("threshold"))
    return (
        lookup_join(keyed_scores, thresholds, "language", "left")
        .drop("language")
        .withColumn("kept", passes_filter)
    )


def _score(blocks: DataFrame, model: LanguageModel, num_shards: int) -> DataFrame:
    """Score unigrams and bigrams first, then only the higher-order n-grams whose last two bigrams are in the model.

    No other higher-order n-gram can be in the model. The unigram and bigram lookup uses the most disk, so it
    completes and releases its shuffle files before any score is written.
    """
    order = model.order
    unknown_weight = model.unknown_weight

    def extract_low_order_ngrams(block):
        return np.concatenate(
            ngrams_ending_at(hash_words_with_boundaries(block["text"])[1], 2)
        )

    def extract_high_order_ngrams(block):
        return arrays.from_binary_array(block["grams"])[1].view(np.int64)

    def compute_partial_scores(block, responses):
        offsets, words = hash_words_with_boundaries(block["text"])
        ngrams = np.stack(ngrams_ending_at(words, order))
        weights = _unpack_weights(ngrams[:2].ravel(), responses, num_shards).reshape(
            2, -1
        )
        totals = arrays.segment_sums(
            np.nansum(weights, axis=0, dtype=np.float64), offsets
        )
        is_known_bigram = ~np.isnan(weights[1])
        is_candidate = is_known_bigram & lag_values(is_known_bigram, words)
        candidates = arrays.to_binary_array(
            8 * (order - 2) * arrays.lengths_to_offsets(is_candidate)[offsets],
            ngrams[2:, is_candidate].T.ravel(),
        )
        columns = [
            block["block"],
            block["doc_id"],
            block["lang"],
            np.diff(offsets) - 2,
            totals,
            candidates,
        ]
        return pa.table(
            columns, ["block", "doc_id", "lang", "n_words", "total", "grams"]
        )

    def compute_final_scores(block, responses):
        offsets, data = arrays.from_binary_array(block["grams"])
        weights = _unpack_weights(data.view(np.int64), responses, num_shards)
        totals = block["total"].to_numpy() + arrays.segment_sums(
            np.nan_to_num(weights), offsets // 8
        )
        perplexity = np.exp(
            -unknown_weight - totals / (block["n_words"].to_numpy() + 1)
        )
        return block.select(["doc_id", "lang", "n_words"]).append_column(
            "perplexity", pa.array(perplexity)
        )

    with (
        temporary_table(
            _lookup_ngram_weights(
                blocks,
                extract_low_order_ngrams,
                model.ngrams.where("length <= 2"),
                num_shards,
            )
        ) as low_order_weights,
        temporary_table(
            exchange.cogroup_apply(
                blocks,
                low_order_weights,
                "block",
                compute_partial_scores,
                PARTIAL_SCORES_SCHEMA,
            )
        ) as partial_scores,
    ):
        high_order_weights = _lookup_ngram_weights(
            partial_scores,
            extract_high_order_ngrams,
            model.ngrams.where("length > 2"),
            num_shards,
        )
        return pin(
            exchange.cogroup_apply(
                partial_scores,
                high_order_weights,
                "block",
                compute_final_scores,
                SCORES_SCHEMA,
            )
        )


def _lookup_ngram_weights(
    blocks: DataFrame,
    extract_ngrams: Callable[[pa.Table], np.ndarray],
    model_ngrams: DataFrame,
    num_shards: int,
) -> DataFrame:
    """Look up the weights of each block's distinct n-grams in ``model_ngrams``, returning a row per block and shard."""

    def shard_model(batches):
        for batch in batches:
            ngrams = batch["gram"].to_numpy()
            bundles = exchange.bundle_by_target(
                "shard",
                exchange.assign_shards(ngrams, num_shards),
                gram=ngrams,
                weight=batch["weight"],
            )
            yield from bundles.to_batches()

    def build_requests(block):
        ngrams = np.sort(extract_ngrams(block))
        ngrams = ngrams[arrays.run_starts(ngrams)]
        return exchange.bundle_by_target(
            "shard",
            exchange.assign_shards(ngrams, num_shards),
            block=block["block"][0].as_py(),
            gram=ngrams,
        )

    model_shards = model_ngrams.select("gram", "weight").mapInArrow(
        shard_model, "shard int, gram array<long>, weight array<float>"
    )
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "shard int, block int, gram array<long>"
    )
    return exchange.cogroup_apply(
        requests,
        model_shards,
        "shard",
        _look_up,
        "shard int, block int, weights binary",
    )


def _look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Look up each block's n-grams in one model shard, returning weights in request order and NaN for misses."""
    indices = pd.Index(arrays.flatten_lists(known["gram"])).get_indexer(
        arrays.flatten_lists(asked["gram"])
    )
    weights = np.append(arrays.flatten_lists(known["weight"]), np.float32("nan"))[
        indices
    ]  # Misses (index -1) map to NaN
    offsets = arrays.lengths_to_offsets(arrays.list_lengths(asked["gram"]))
    return asked.select(["shard", "block"]).append_column(
        "weights", arrays.to_binary_array(4 * offsets, weights)
    )


def _unpack_weights(
    ngrams: np.ndarray, responses: pa.Table, num_shards: int
) -> np.ndarray:
    """Decode the weight of each n-gram in a block. Weights are raw float bytes to avoid per-element work in Spark."""
    offsets, data = arrays.from_binary_array(responses["weights"])
    unpacked = pa.table(
        {
            "shard": responses["shard"],
            "weight": arrays.to_list_array(offsets // 4, data.view(np.float32)),
        }
    )
    return exchange.align_responses(ngrams, unpacked, "weight", num_shards)
