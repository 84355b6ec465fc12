"""Select the terms that are predictive of a label, and count them in texts.

A few words in a hundred can make a text toxic. With the full vocabulary, its nearest neighbours
would be texts on the same topic, regardless of tone. As is standard for nearest-neighbour text
classification (Yang and Pedersen, 1997), feature selection therefore restricts the vectors to terms
significantly associated with the label.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    when,
)

from cabstand.llm.arrays import HashIndex, Ragged, unique_counts
from cabstand.llm.block_max import SparseRows
from cabstand.llm.words import (
    Words,
    rebatch_by_bytes,
    pieces,
    window_hashes,
    word_hashes,
)

# A text's terms are its words plus their prefixes of these byte lengths, which approximate stems.
_STEM_BYTES = (4, 5, 6)
_SKETCH_SIZE = 32
_BLOCK_BYTES = 8 * 1024 * 1024
# Minimum ratio of a term's rate under label 1 to its rate under label 0. Stems need a higher lift:
# they conflate words, which dilutes the signal unless nearly all of those words are discriminative.
_MIN_WORD_LIFT = 4
_MIN_STEM_LIFT = 30


class TermCounter:
    """Counts the terms of a fixed vocabulary."""

    def __init__(self, vocabulary: np.ndarray) -> None:
        self.n_terms = len(vocabulary)
        self._index = HashIndex(vocabulary)

    def count(self, texts: pa.Array) -> SparseRows:
        """Return term frequencies per text, by vocabulary index. Requires at least one text."""
        n_cols = max(self.n_terms, 1)
        row_offset = 0
        matches = []
        for chunk in pieces(texts):
            for hashes in _hash_terms(chunk):
                term_ids = self._index.find(hashes.values)
                in_vocab = hashes.with_values(term_ids).where(term_ids >= 0)
                matches.append(
                    (row_offset + in_vocab.owners()) * n_cols + in_vocab.values
                )
            row_offset += len(chunk)
        flat_idx, counts = unique_counts(np.concatenate(matches))
        return SparseRows(
            Ragged.from_owners(flat_idx % n_cols, flat_idx // n_cols, len(texts)),
            counts,
        )


def deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop examples that mostly duplicate examples with lower ids. The sample must be bounded.

    Otherwise, many copies of one toxic text would make all its harmless words look discriminative.
    """

    @arrow_udf("array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = window_hashes(word_hashes(texts, at_punctuation=True), range(5))
        bottom_k = [
            unique_counts(shingles[i])[0][:_SKETCH_SIZE] for i in range(len(shingles))
        ]
        return Ragged.from_lengths(
            np.concatenate(bottom_k), [len(s) for s in bottom_k]
        ).to_arrow()

    sketches = (
        sample.select("doc_id", compute_sketches("text").alias("sketch"))
        .toArrow()
        .sort_by("doc_id")
    )
    shingles = Ragged.from_arrow(sketches["sketch"])
    _, first_seen = np.unique(shingles.values, return_index=True)
    n_new = np.bincount(shingles.owners()[first_seen], minlength=len(shingles))
    duplicates = sketches.select(["doc_id"]).filter(2 * n_new < shingles.lengths)
    duplicate_ids = sample.sparkSession.createDataFrame(
        duplicates, sample.select("doc_id").schema
    )
    return sample.join(broadcast(duplicate_ids), "doc_id", "left_anti")


def select_discriminative_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Return the hashes of up to ``max_terms`` terms that predict label 1, most significant first.

    A term's likelihood ratio against label independence must be at least the number of examples.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, _BLOCK_BYTES):
            term_sets = [
                s for chunk in pieces(block["text"]) for s in _term_sets(chunk)
            ]
            is_positive = np.repeat(
                block["label"].to_numpy() == 1, [len(s) for s in term_sets]
            )
            occurrences = np.concatenate(term_sets)
            terms, n_texts = unique_counts(occurrences)
            positive_term_ids = np.searchsorted(
                terms, np.sort(occurrences[is_positive])
            )
            n_pos = np.bincount(positive_term_ids, minlength=len(terms))
            yield pa.record_batch(
                {"term": terms.view(np.int64), "n": n_texts, "n_ones": n_pos}
            )

    total, total_pos = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
    if total_pos in (0, total):
        return np.zeros(0, np.uint64)
    counts = (
        sample.mapInArrow(count_terms, "term long, n long, n_ones long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_ones").alias("n_ones"))
    )
    n, n_pos = col("n"), col("n_ones")
    log_likelihood_ratio = (
        _log_likelihood(n_pos, n)
        + _log_likelihood(total_pos - n_pos, total - n)
        - _log_likelihood(lit(total_pos), lit(total))
    )
    min_lift = when(col("term") % 2 == 0, _MIN_WORD_LIFT).otherwise(_MIN_STEM_LIFT)
    selected = (
        counts.where(n_pos / total_pos >= min_lift * (n - n_pos) / (total - total_pos))
        .where(log_likelihood_ratio >= math.log(total))
        .orderBy(desc(log_likelihood_ratio), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in selected.collect()], np.int64).view(np.uint64)


def _hash_terms(texts: Sequence[bytes]) -> list[Ragged]:
    """Return the word hashes (always even), then the hashes for each stem length (always odd)."""
    words = Words.split(texts, at_punctuation=True)
    stem_bit = np.uint64(1)
    hashes = words.hashes()
    stems = map(words.stem_hashes, _STEM_BYTES)
    return [
        hashes.with_values(hashes.values & ~stem_bit),
        *(s.with_values(s.values | stem_bit) for s in stems),
    ]


def _term_sets(texts: Sequence[bytes]) -> list[np.ndarray]:
    term_hashes = _hash_terms(texts)
    return [
        unique_counts(np.concatenate([h[i] for h in term_hashes]))[0]
        for i in range(len(texts))
    ]


def _log_likelihood(n_pos: Column, n: Column) -> Column:
    """Return the maximum Bernoulli log-likelihood of ``n`` labels with ``n_pos`` positives."""
    return sum(when(k > 0, k * log(k / n)).otherwise(0.0) for k in (n_pos, n - n_pos))
