"""Vectorized tokenization and word hashing for batches of texts within a task.

Words and word sequences are compared by 64-bit hashes throughout.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from cabstand.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, find_runs

# Bytes of text processed at a time, chosen so that the intermediate arrays fit in the CPU cache.
_CHUNK_BYTES = 256 * 1024
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


def text_bytes(text: Column | str = "text") -> Column:
    """Cast to the UTF-8 binary ``text`` column that this module expects. Null becomes empty."""
    return coalesce(text, lit("")).cast("binary").alias("text")


@dataclass(frozen=True)
class Words:
    """Word spans in the ``data`` buffer for a batch of texts; ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], at_punctuation: bool = False) -> "Words":
        """Lowercase A-Z and split on ASCII whitespace, and optionally on punctuation and symbols."""
        table = _PUNCTUATION_TABLE if at_punctuation else _WHITESPACE_TABLE
        joined = bytearray(b" ").join([b"", *texts, b" " * 8]).translate(table)
        data = np.frombuffer(joined, np.uint8)
        if at_punctuation:
            _replace_unicode_punctuation(data)
        in_word = data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[0::2] + 1
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(
            data,
            starts,
            edges[1::2] - edges[0::2],
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> Ragged:
        return Ragged(hash_spans(self.data, self.starts, self.lengths), self.offsets)

    def stem_hashes(self, n_bytes: int) -> Ragged:
        """Hash the first ``n_bytes`` of each word, skipping shorter words."""
        starts = Ragged(self.starts, self.offsets).where(self.lengths >= n_bytes)
        lengths = np.full(len(starts.values), n_bytes)
        return starts.with_values(hash_spans(self.data, starts.values, lengths))


def word_hashes(
    texts: pa.Array | pa.ChunkedArray, at_punctuation: bool = False
) -> Ragged:
    """Return the word hashes of each text. Requires at least one text."""
    return Ragged.concatenate(
        [Words.split(chunk, at_punctuation).hashes() for chunk in pieces(texts)]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in eight-byte chunks. ``data`` must end with eight bytes of padding."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        value = mix64(
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        )
        return mix64(value + n_remaining.view(np.uint64) * _HASH_INCREMENT)

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_idx] - 1) // 8
    span_idx = np.repeat(long_idx, n_tail_chunks)
    byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[span_idx] + byte_offsets, lengths[span_idx] - byte_offsets
    )
    hashes[long_idx] = mix64(
        hashes[long_idx]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1])
    )
    return hashes


def window_hashes(words: Ragged, positions: Sequence[int]) -> Ragged:
    """Slide a window over each text and hash the words at ``positions`` (ascending) within it."""
    max_position = positions[-1]
    padded = np.concatenate([words.values, np.zeros(max_position, np.uint64)])
    hashes = np.zeros(len(words.values), np.uint64)
    for position, factor in zip(
        positions, position_factors(np.array(positions)), strict=True
    ):
        hashes += padded[position : position + len(hashes)] * factor
    n_windows = np.maximum(words.lengths - max_position, 0)
    return Ragged.from_lengths(
        hashes[concat_ranges(words.offsets[:-1], n_windows)], n_windows
    )


def position_factors(positions: np.ndarray) -> np.ndarray:
    """Return the word hash multiplier for each position. A sequence's hash sums the products."""
    return mix64((positions + 1).astype(np.uint64) * _HASH_INCREMENT) | np.uint64(1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def pieces(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield the texts in small chunks. Texts are never split, so a long one makes a large chunk."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for offset, n_texts in zip(*find_runs(starts // _CHUNK_BYTES), strict=True):
        yield texts.slice(offset, n_texts).to_pylist()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup a task's rows into tables with about ``block_bytes`` of ``text`` each.

    Block boundaries depend only on the rows and their order, not on how Spark batched them.
    """
    row_overhead = 16
    buffer, current_block_id, bytes_seen = [], 0, 0
    for batch in batches:
        starts = bytes_seen + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + row_overhead
        )
        block_ids = starts[:-1] // block_bytes
        bytes_seen = starts[-1]
        for offset, n_rows in zip(*find_runs(block_ids), strict=True):
            if block_ids[offset] != current_block_id:
                yield pa.Table.from_batches(buffer)
                buffer, current_block_id = [], block_ids[offset]
            buffer.append(batch.slice(offset, n_rows))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _replace_unicode_punctuation(data: np.ndarray) -> None:
    """Replace Unicode spaces, quotes, dashes and symbols with ASCII spaces, in place.

    Covers U+0080-00BF, U+2000-203F and U+3000-303F.
    """
    lead_positions = np.flatnonzero(data >= 0xC2)
    first = data[lead_positions]
    second = data[lead_positions + 1]
    two_byte_starts = lead_positions[first == 0xC2]
    three_byte_starts = lead_positions[
        ((first == 0xE2) | (first == 0xE3)) & (second == 0x80)
    ]
    data[two_byte_starts[:, None] + np.arange(2)] = _SPACE
    data[three_byte_starts[:, None] + np.arange(3)] = _SPACE
