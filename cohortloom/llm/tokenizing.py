"""Encode text as token ids using a ``tokenizers`` file, caching ids per word when the tokenizer allows it."""

from __future__ import annotations

import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortloom import limits
from cohortloom.llm import arrays

DEFAULT_TOKENIZER = "word_bpe_49k.json"
REMEMBERED_BYTES = 32 << 20
EMPTY_WORD_TABLE = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

# Lowercase Latin-1 letters. Words containing only these skip normalization and go directly to the tokenizer's model.
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Detects tokenizers that preserve case or whitespace, for which per-word encoding would give incorrect ids.
PROBE_TEXT = (
    "  The Élan, straße así of\tIT'S 42nd  line.\n\nWord?! word; (x) a-b 東京 \r\n"
)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors as ``Encoder`` constructor arguments.

    Python workers reuse broadcast values across tasks, so the loaded tokenizer and the word cache are reused too.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    limits.require_model_fits(spark, len(tokenizer_json) // 8)
    return spark.sparkContext.broadcast((tokenizer_json, {}))


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str, cache: dict):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # each Spark task has one core
        if not cache:
            cache.update(
                tokenizer=Tokenizer.from_str(tokenizer_json), words=EMPTY_WORD_TABLE
            )
        self.tokenizer = cache["tokenizer"]
        self.memory = cache
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.model, pre_tokenizer = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.spelling = {
            ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0]
            for char in PLAIN_LETTERS
            if pre_tokenizer
        }
        probe = pa.array([PROBE_TEXT])
        self.by_words = np.array_equal(
            self._word_by_word(probe)[1], self._whole(probe)[1]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset of each text's first token and a flat array of all token ids."""
        return self._word_by_word(texts) if self.by_words else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._ids(text), "<u4") for text in texts.to_pylist()]
        return arrays.lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        ), np.concatenate(ids)

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(self._simplified(texts))
        encoded = words.flatten().dictionary_encode()
        offsets, data = arrays.from_binary_array(
            self._encode_words(encoded.dictionary).take(encoded.indices)
        )
        return offsets[
            arrays.lengths_to_offsets(arrays.list_lengths(words))
        ] // 4, data.view("<u4")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words as packed token ids. The cache fills without eviction, which favors frequent words."""
        word_cache = self.memory["words"]
        cache_hits = word_cache.filter(pc.is_in(word_cache["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_entries = pa.table(
            [cache_misses, list(map(self._encode_word, cache_misses.to_pylist()))],
            schema=word_cache.schema,
        )
        if (
            len(cache_misses)
            and word_cache.nbytes + new_entries.nbytes <= REMEMBERED_BYTES
        ):
            self.memory["words"] = pa.concat_tables([word_cache, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters and insert a space before punctuation, giving fewer distinct words but the same ids.

        Uppercase letters that may combine with the next character are unchanged, as are texts that may contain an
        added token.
        """
        offsets, data = arrays.from_binary_array(texts)
        has_added_token = np.zeros(len(texts), bool)
        for token in self.added_tokens:
            has_added_token |= pc.match_substring(
                texts, token, ignore_case=True
            ).to_numpy(zero_copy_only=False)
        is_letter = ((data | 0x20) - ord("a") < 26) & np.repeat(
            ~has_added_token, np.diff(offsets)
        )
        next_bytes = np.roll(data, -1)
        lowercased = data | (
            is_letter & ((next_bytes < 0x80) | (next_bytes == 0xC3))
        ) * np.uint8(0x20)
        split_positions = (
            np.flatnonzero(
                is_letter & (next_bytes - ord("!") < 15) & (next_bytes != ord("'"))
            )
            + 1
        )
        normalized = arrays.to_binary_array(
            offsets + np.searchsorted(split_positions, offsets),
            np.insert(lowercased, split_positions, ord(" ")),
        )
        return normalized.view(pa.string())

    def _encode_word(self, word: str) -> bytes:
        if word.strip(PLAIN_LETTERS):
            ids = self._ids(word)
        else:
            ids = [
                token.id for token in self.model.tokenize(word.translate(self.spelling))
            ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids
