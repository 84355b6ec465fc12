"""Language-agnostic, document-level features that distinguish prose from low-quality text."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from cabstand.llm.arrays import Ragged, unique_counts
from cabstand.llm.words import Words, pieces, window_hashes

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_feeds": b"\n",
    "spaces": b" \t\r\v\f",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
# All remaining bytes fall into the last class, "symbols".
_EXPLICIT_BYTE_CLASSES = {
    byte: i for i, members in enumerate(_BYTE_CLASSES.values()) for byte in members
}
_BYTE_CLASS_TABLE = bytes(
    _EXPLICIT_BYTE_CLASSES.get(byte, len(_BYTE_CLASSES)) for byte in range(256)
)

FEATURES = (
    *(f"share_of_{name}" for name in (*_BYTE_CLASSES, "symbols")),
    "log_words",
    "mean_word_length",
    "share_of_short_words",
    "share_of_long_words",
    "share_of_repeated_words",
    "share_of_top_word",
    "share_of_repeated_pairs",
    "share_of_top_pair",
    "share_of_repeated_phrases",
    "share_of_top_phrase",
    "share_of_repeated_lines",
    "share_of_finished_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    return np.concatenate(
        [np.zeros((0, len(FEATURES))), *map(_extract_batch_features, pieces(texts))]
    )


def _extract_batch_features(texts: Sequence[bytes]) -> np.ndarray:
    words = Words.split(texts)
    lengths = Ragged(words.lengths, words.offsets)
    hashes = words.hashes()
    word_features = [lengths.values, lengths.values <= 3, lengths.values >= 12]
    return np.column_stack(
        [
            [_byte_class_ratios(text) for text in texts],
            np.log1p(lengths.lengths),
            *(
                lengths.with_values(v).sums() / np.maximum(lengths.lengths, 1)
                for v in word_features
            ),
            *(
                _repetition_ratios(window_hashes(hashes, range(n_words)))
                for n_words in (1, 2, 5)
            ),
            [_line_ratios(text) for text in texts],
        ]
    )


def _byte_class_ratios(text: bytes) -> np.ndarray:
    classes = np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8)
    return np.bincount(classes, minlength=len(_BYTE_CLASSES) + 1) / max(len(text), 1)


def _repetition_ratios(hashes: Ragged) -> np.ndarray:
    """Return each text's duplicate n-gram ratio and the relative frequency of its top n-gram."""
    index_bits = np.uint64(len(hashes).bit_length())
    hash_bits = np.uint64(64) - index_bits
    packed_keys = (
        hashes.owners().view(np.uint64) << hash_bits | hashes.values >> index_bits
    )
    unique_keys, counts = unique_counts(packed_keys)
    text_indices = (unique_keys >> hash_bits).view(np.int64)
    max_counts = np.zeros(len(hashes), np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    n_duplicates = hashes.lengths - np.bincount(text_indices, minlength=len(hashes))
    return (
        np.column_stack([n_duplicates, max_counts])
        / np.maximum(hashes.lengths, 1)[:, None]
    )


def _line_ratios(text: bytes) -> tuple[float, float]:
    lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())]
    n_punctuated = sum(line[-1] in b'.!?"' for line in lines)
    return (len(lines) - len(set(lines))) / max(len(lines), 1), n_punctuated / max(
        len(lines), 1
    )
