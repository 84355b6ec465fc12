"""Tests for the vectorised text kernels against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm.arrays import HashIndex, Ragged
from cabstand.llm.words import Words, rebatch_by_bytes, window_hashes, word_hashes
from tests.llm.corpora import EDGE_CASE_TEXTS, split

TEXTS = st.lists(
    st.text("abAB é\u00a0\x00\n\t\x1c", max_size=60), min_size=1, max_size=6
)


def assert_one_to_one(hashes: Ragged, expected: list[list]) -> None:
    assert hashes.lengths.tolist() == [len(items) for items in expected]
    items = [item for row in expected for item in row]
    pairs = set(zip(items, hashes.values.tolist(), strict=True))
    assert len(pairs) == len(set(items)) == len(set(hashes.values.tolist()))


@settings(deadline=None)
@given(TEXTS)
def test_word_and_window_hashes_are_one_to_one(texts):
    hashes = word_hashes(pa.array([t.encode() for t in texts]))
    words = list(map(split, texts))
    assert_one_to_one(hashes, words)
    windows = [
        list(zip(tokens, tokens[2:], tokens[3:], strict=False)) for tokens in words
    ]
    assert_one_to_one(window_hashes(hashes, [0, 2, 3]), windows)


def test_long_word_hash_depends_on_every_byte():
    texts = [t or "" for t in EDGE_CASE_TEXTS] + [
        "x" * n + "y" + "x" * (40 - n) for n in range(41)
    ]
    assert_one_to_one(
        word_hashes(pa.array([t.encode() for t in texts])), list(map(split, texts))
    )


def test_split_at_punctuation_handles_unicode_quotes_dashes_and_spaces():
    punctuated = "“Café”—no.1\u00a0(yes)!!。done"
    plain = "café no 1 yes done"
    hashes = Words.split(
        [punctuated.encode(), plain.encode()], at_punctuation=True
    ).hashes()
    assert hashes[0].tolist() == hashes[1].tolist()


def test_rebatching_is_independent_of_input_batch_size():
    rows = pa.table({"text": [b"x" * (n * 37 % 500) for n in range(200)]})
    block_sizes = [
        [len(block) for block in rebatch_by_bytes(rows.to_batches(n), 300)]
        for n in (1, 7, 200)
    ]
    assert block_sizes[0] == block_sizes[1] == block_sizes[2]
    assert sum(block_sizes[0]) == 200


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_hash_index_finds_only_indexed_keys(keys, other_keys):
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + other_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + other_keys
    ]
