import collections
import math
import os
import struct
import zlib
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortloom.llm import queries, tokenizing
from cohortloom.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.llm.support import (
    make_documents,
    read_generated_documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\0",
    "́",
    "Word",
    "ÉTÉ",
    "ΟΔΟΣ",
    "İ",
    "ß",
]
EDGE_CASE_STRINGS += ["'S", "'", ".", "?!", "42"]
EDGE_CASE_STRINGS += [
    "<|startoftext|>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "|>",
    "😀",
    "x" * 70,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizing.default_tokenizer_path())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    encoder = tokenizing.Encoder(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text(), {}
    )
    assert encoder.by_words == request.param.startswith("word")
    return encoder


def expected_pieces(tokenizer, rows, sequence_length=2048):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), sequence_length)):
            piece_tokens = token_ids[start : start + sequence_length]
            yield doc_id, piece_index, start, len(piece_tokens), zlib.crc32(
                struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)
            )


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = collections.Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=8).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    with mock.patch.object(tokenizing, "REMEMBERED_BYTES", 3000):
        offsets, token_ids = encoder.encode(pa.array(texts))
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_packer_matches_list_based_best_fit(sizes, max_open_bins):
    packer, bin_loads, free_spaces = (
        BestFitPacker(20, max_open_bins),
        collections.Counter(),
        [],
    )
    for size in sizes:
        free = min((free for free in free_spaces if free >= size), default=20)
        if free < 20:
            free_spaces.remove(free)
        elif size < 20 and len(free_spaces) == max_open_bins:
            free_spaces.remove(min(free_spaces))
        free_spaces += [free - size] * (free > size)
        bin_id, offset = packer.place(size)
        assert offset == 20 - free == bin_loads[bin_id]
        bin_loads[bin_id] += size


def test_packing_is_near_optimal_on_generated_documents(spark, data_dir, tokenizer):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_generated_documents(data_dir)]
    assert sorted(piece[:5] for piece in pieces) == sorted(
        expected_pieces(tokenizer, rows)
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


def test_sharded_packing_handles_edge_cases_regardless_of_input_order(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, "twice"),
        (5, "twice"),
        (6, generate_random_text(0, 20_000)),
    ]
    rows += [(n, "tie") for n in range(10, 60)]
    docs_df = with_conflicting_columns(make_documents(spark, [*rows, (None, "lost")]))
    options = {"sequence_length": 16, "open_bins": 2, "shard_documents": 10}
    pieces = pack_documents(docs_df, **options).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(
        expected_pieces(tokenizer, rows, 16)
    )
    assert max(sequence_lengths(pieces)) == 16
    assert sorted(
        pack_documents(docs_df.orderBy("text"), **options).collect()
    ) == sorted(pieces)
    assert pack_documents(make_documents(spark, [])).isEmpty()


def test_assembled_sequences_contain_each_document_at_its_offset(spark, tokenizer):
    texts = {1: "one two three", 2: "four", 3: "five six"}
    token_ids = {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()
    }
    sequences_df = assemble_sequences(
        pack_documents(make_documents(spark, texts.items()), sequence_length=6)
    )
    assert collect_sorted_rows(sequences_df) == [
        (0, token_ids[1] + token_ids[2], [1, 2], [0, 4]),
        (1, token_ids[3], [3], [0]),
    ]
