"""Score toxicity from the k nearest labelled examples, which are returned as evidence.

Texts are TF-IDF vectors over the vocabulary from ``select_discriminative_terms``. Neighbours are
retrieved by exact cosine similarity from a block-max index and cast a similarity-weighted vote.
Platt scaling, fitted on the examples' leave-one-out votes, converts the vote to a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, arrow_udf, col, lower

from cabstand.llm.additive_model import sigmoid
from cabstand.llm.arrays import Ragged, unique_counts
from cabstand.llm.block_max import BlockMaxIndex, SparseRows
from cabstand.llm.frames import stored, with_fields
from cabstand.llm.labelled import sample_labelled_docs
from cabstand.llm.telling_terms import (
    TermCounter,
    select_discriminative_terms,
    deduplicate_examples,
)
from cabstand.llm.words import text_bytes

_SCORE_FIELDS = "score double, predicted int, evidence array<struct<doc_id: long, cosine: double, label: int>>"
# Weight of an extra negative vote, which limits the influence of a few distant neighbours.
_VOTE_SMOOTHING = 0.5


@dataclass(frozen=True)
class _ExampleIndex:
    """Nearest-neighbour index over the labelled examples."""

    counter: TermCounter
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray

    def nearest(self, counts: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        return self.index.search(_tf_idf(counts, self.idf).normalised(), k)

    def vote(
        self, counts: SparseRows, indices: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return each text's neighbour vote for label 1, weighted by squared cosine similarity.

        Cosine cannot distinguish one incidental term from many, so the vote is scaled by the norm
        of the text's vector.
        """
        weights = cosines**2
        vote_share = (np.append(self.labels, 0)[indices] * weights).sum(1) / (
            weights.sum(1) + _VOTE_SMOOTHING
        )
        return np.log1p(
            vote_share * _tf_idf(counts, self.idf).norms() / self.idf.max(initial=1)
        )

    def evidence(self, indices: np.ndarray, cosines: np.ndarray) -> pa.ListArray:
        is_valid = indices >= 0
        neighbours = Ragged.from_lengths(indices[is_valid], is_valid.sum(axis=1))
        fields = [
            self.doc_ids[neighbours.values],
            cosines[is_valid],
            self.labels[neighbours.values],
        ]
        entries = pa.StructArray.from_arrays(fields, ["doc_id", "cosine", "label"])
        return pa.ListArray.from_arrays(neighbours.offsets.astype(np.int32), entries)


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores documents for toxicity using only their text."""

    examples: _ExampleIndex
    k: int
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        k: int = 15,
        max_examples: int = 30_000,
        max_terms: int = 4096,
    ) -> "ToxicityClassifier":
        """Index up to ``max_examples`` labelled documents drawn by ``sample_labelled_docs``.

        ``max_examples`` and ``max_terms`` bound the size of the index, which every task holds in
        memory. Document frequencies are computed over all of ``docs``. If no term is
        discriminative, every document gets the smoothed positive rate, or 0.5 with no examples.
        """
        text = text_bytes(lower("text"))
        raw_sample = sample_labelled_docs(docs, labels, max_examples)
        sample = deduplicate_examples(
            stored(raw_sample.select(col("doc_id").cast("bigint"), "label", text))
        )
        counter = TermCounter(select_discriminative_terms(sample, max_terms))
        idf = _inverse_document_frequencies(docs.select(text), counter)
        doc_ids, sample_labels, counts = _vectorize_examples(sample, counter)
        index = BlockMaxIndex(_tf_idf(counts, idf).normalised())
        examples = _ExampleIndex(counter, idf, index, doc_ids, sample_labels)
        return cls(
            examples,
            k,
            *_fit_platt_scaling(
                _leave_one_out_votes(examples, counts, k), sample_labels
            ),
        )

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score``, ``predicted`` (1 if score >= ``threshold``) and neighbours as ``evidence``.

        Each row's full ``text`` is scored without a shuffle. A text with no discriminative terms,
        such as a null or empty one, has no neighbours and gets the score for a zero vote. Ties
        between examples are broken deterministically. All rows are preserved, and existing columns
        with these three names are replaced.
        """
        examples = self.examples
        k = self.k
        slope = self.slope
        intercept = self.intercept

        @arrow_udf(_SCORE_FIELDS)
        def score_batch(texts: pa.Array) -> pa.Array:
            counts = examples.counter.count(texts)
            neighbours = examples.nearest(counts, k)
            scores = sigmoid(intercept + slope * examples.vote(counts, *neighbours))
            fields = [
                scores,
                (scores >= threshold).astype(np.int32),
                examples.evidence(*neighbours),
            ]
            return pa.StructArray.from_arrays(
                fields, ["score", "predicted", "evidence"]
            )

        return with_fields(docs, score_batch(text_bytes(lower("text"))))


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms.values]
    return SparseRows(counts.terms, weights)


def _inverse_document_frequencies(texts: DataFrame, counter: TermCounter) -> np.ndarray:
    """Return each term's smoothed IDF: 1 + ln((1 + documents) / (1 + documents with the term))."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, n_texts = unique_counts(counter.count(batch["text"]).terms.values)
            yield pa.record_batch({"term": terms, "n_texts": n_texts})

    frequencies = np.zeros(counter.n_terms)
    totals = (
        texts.mapInArrow(count_doc_frequencies, "term long, n_texts long")
        .groupBy("term")
        .sum("n_texts")
    )
    for term, n_texts in totals.collect():
        frequencies[term] = n_texts
    return 1 + np.log((1 + texts.count()) / (1 + frequencies))


def _vectorize_examples(
    sample: DataFrame, counter: TermCounter
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Return example ids, labels and term counts, sorted to cluster examples with similar terms."""

    @arrow_udf("terms array<long>, counts array<long>")
    def count_terms(texts: pa.Array) -> pa.Array:
        rows = counter.count(texts)
        fields = [
            rows.terms.to_arrow(),
            rows.terms.with_values(rows.weights).to_arrow(),
        ]
        return pa.StructArray.from_arrays(fields, ["terms", "counts"])

    vectors = with_fields(sample, count_terms("text")).withColumn(
        "rarest", array_max("terms")
    )
    table = vectors.drop("text").toArrow()
    table = table.sort_by([("rarest", "ascending"), ("doc_id", "ascending")])
    terms = Ragged.from_arrow(table["terms"])
    counts = Ragged.from_arrow(table["counts"])
    return (
        table["doc_id"].to_numpy(),
        table["label"].to_numpy(),
        SparseRows(terms, counts.values),
    )


def _leave_one_out_votes(
    examples: _ExampleIndex, counts: SparseRows, k: int
) -> np.ndarray:
    """Return each example's vote from its ``k`` nearest neighbours, excluding itself."""
    indices, cosines = examples.nearest(counts, k + 1)
    not_self = indices != np.arange(len(indices))[:, None]
    return examples.vote(
        counts, indices, cosines * (not_self & (np.cumsum(not_self, axis=1) <= k))
    )


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of Platt-smoothed labels on votes; return slope and intercept."""
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefs, ridge = np.zeros(2), 1e-3
    for _ in range(100):
        p = sigmoid(inputs @ coefs)
        hessian = (inputs.T * (p * (1 - p))) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - p) - ridge * coefs)
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
