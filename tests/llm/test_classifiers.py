"""Tests for the quality and toxicity classifiers, using synthetic low-quality text and toxic words."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm import queries
from cabstand.llm.additive_model import AdditiveModel
from cabstand.llm.arrays import Ragged
from cabstand.llm.block_max import BlockMaxIndex, SparseRows
from cabstand.llm.labelled import sample_labelled_docs
from cabstand.llm.quality import QualityClassifier
from cabstand.llm.tables import read_corpus_table
from cabstand.llm.text_features import FEATURES, extract_text_features
from cabstand.llm.toxicity import ToxicityClassifier
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    text,
    with_clashing_columns,
    write_corpus,
)

LABEL_SCHEMA = "doc_id long, label int"
SCORERS = {
    "quality": (queries.quality_scores, 0.5),
    "toxic": (queries.toxicity_scores, 0.7),
}
TOXIC_WORDS = ["bah", "ugh", "grr", "pah"]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(dense)
    return SparseRows(Ragged.from_owners(terms, rows, len(dense)), dense[rows, terms])


@pytest.mark.parametrize("label", SCORERS)
def test_scores_every_document_and_predicts_held_out_labels(
    spark, any_corpus, sample_dir, label
):
    query, threshold = SCORERS[label]
    scores = query(spark, any_corpus).collect()
    docs = read_corpus_table(spark, any_corpus, "documents")
    assert sorted(row.doc_id for row in scores) == values(docs, "doc_id")
    for row in scores:
        assert row.held_out == is_held_out(row.doc_id)
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= threshold)
    if any_corpus == sample_dir:
        true_labels = dict(
            values(read_corpus_table(spark, any_corpus, "labels"), "doc_id", label)
        )
        confusion = Counter(
            (true_labels.get(row.doc_id), row.predicted)
            for row in scores
            if row.held_out
        )
        assert confusion[1, 1] >= 0.7 * (confusion[1, 0] + confusion[1, 1])
        assert confusion[0, 0] >= 0.9 * (confusion[0, 0] + confusion[0, 1])


@pytest.mark.parametrize("label", SCORERS)
def test_held_out_labels_are_excluded_from_training(spark, tmp_path, label):
    docs = [(n, text(n, 30) + " bah!!!" * (n % 2), "en", "a", 0) for n in range(150)]
    labels = [(n, n % 2, n % 2) for n in range(150) if is_held_out(n)]
    scores = SCORERS[label][0](
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert set(values(scores, "score")) == {0.5}


def test_sample_respects_limit_and_keeps_one_valid_label_per_document(spark):
    docs = documents(spark, "abcdef").union(documents(spark, "z"))
    rows = [(0, 0), (0, 1), (1, 0), (2, None), (3, 7), (4, 1), (None, 1), (99, 1)]
    labels = table(spark, LABEL_SCHEMA, rows)
    assert values(sample_labelled_docs(docs, labels, 9)) == [
        (0, 1, "z"),
        (1, 0, "b"),
        (4, 1, "e"),
    ]
    assert sample_labelled_docs(docs, labels, 2).count() == 2


def test_extracts_features_from_short_text():
    rows = extract_text_features(pa.array([b"Go go go!\nGo go go!\n\n1#", b""]))
    features = dict(zip(FEATURES, rows[0], strict=True))
    assert (
        features["share_of_upper_case"] == features["share_of_exclamations"] == 2 / 23
    )
    assert features["share_of_symbols"] == features["share_of_digits"] == 1 / 23
    assert features["share_of_top_word"] == features["share_of_repeated_words"] == 4 / 7
    assert (
        features["share_of_repeated_lines"],
        features["share_of_finished_lines"],
    ) == (1 / 3, 2 / 3)
    assert not rows[1].any()


def test_additive_model_learns_pairwise_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(n_pairs: int) -> tuple[AdditiveModel, float]:
        model = AdditiveModel.fit(features[:3000], labels[:3000], n_pairs)
        return model, np.mean(
            (model.probabilities(features[3000:]) >= 0.5) == labels[3000:]
        )

    assert fit_and_evaluate(0)[1] < 0.6
    model, accuracy = fit_and_evaluate(1)
    assert (1, 3) in model.tables
    assert accuracy > 0.95


def test_quality_score_uses_full_text(spark):
    texts = [
        text(n, 20 + 40 * (n // 2)) + " $$$" * (n % 2) * (10 + 9 * n) for n in range(80)
    ]
    labels = table(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(80)])
    classifier = QualityClassifier.fit(
        with_clashing_columns(documents(spark, texts)), labels
    )
    rows = [
        (1, text(1, 1500)),
        (1, text(1, 1500)),
        (None, text(1, 1500) + " $$$" * 700),
    ]
    scored = classifier.score(
        with_clashing_columns(table(spark, "doc_id long, text string", rows))
    )
    assert values(scored, "doc_id", "predicted") == [(1, 1), (1, 1), (None, 0)]


@pytest.mark.parametrize("n_vectors", [0, 5, 64, 700])
def test_block_max_search_matches_brute_force(n_vectors):
    rng = np.random.default_rng(n_vectors)
    # Small integer weights produce many exact ties between dot products.
    vectors, query_vectors = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 1 / np.arange(2, 42)) * 1.0
        for n in (n_vectors, 200)
    )
    rows, scores = BlockMaxIndex(to_sparse_rows(vectors)).search(
        to_sparse_rows(query_vectors), k=7
    )
    for products, actual_rows, actual_scores in zip(
        query_vectors @ vectors.T, rows, scores, strict=True
    ):
        ranked = sorted(
            (-product, row) for row, product in enumerate(products) if product
        )
        assert (
            list(zip(-actual_scores, actual_rows, strict=True))
            == (ranked + [(0, -1)] * 7)[:7]
        )


def test_block_max_search_prunes_blocks_outside_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.arange(1.0, 1025)[:, None]))
    calls = []
    score_blocks = index._scores_in_blocks
    monkeypatch.setattr(
        index,
        "_scores_in_blocks",
        lambda *args: calls.append(args) or score_blocks(*args),
    )
    assert index.search(to_sparse_rows(np.ones((1, 1))), k=3)[0].tolist() == [
        [1023, 1022, 1021]
    ]
    assert len(calls) == 1


def test_evidence_lists_nearest_neighbours_by_exact_cosine_similarity(spark):
    toxic_terms = [
        [w for k, w in enumerate(TOXIC_WORDS) for _ in range(n // 3**k % 3)]
        for n in range(1, 61)
    ]
    texts = [
        " ".join([text(n, 40), *words])
        for n, words in enumerate(toxic_terms + [[]] * 140)
    ]
    # Duplicates of one toxic text must not cause its benign words to be treated as toxic.
    texts += [f"cat dog {texts[0]}"] * 50
    labels = [(n, int(not 60 <= n < 200)) for n in range(len(texts))]
    docs = with_clashing_columns(documents(spark, texts))
    classifier = ToxicityClassifier.fit(docs, table(spark, LABEL_SCHEMA, labels), k=5)

    def compute_tfidf(words: list[str]) -> np.ndarray:
        idf = [
            1 + math.log(251 / (1 + sum(word in t for t in texts)))
            for word in TOXIC_WORDS
        ]
        weights = np.multiply(
            idf, [w in words and 1 + math.log(words.count(w)) for w in TOXIC_WORDS]
        )
        return weights / np.linalg.norm(weights)

    query_texts = [f"{EDGE_CASE_TEXTS[-1]} UGH, ugh! Pah.", "cat dog", None]
    scored = sorted(
        classifier.score(with_clashing_columns(documents(spark, query_texts))).collect()
    )
    cosines = [
        compute_tfidf(words) @ compute_tfidf(["ugh", "ugh", "pah"])
        for words in toxic_terms
    ]
    evidence = scored[0].evidence
    assert [neighbour.cosine for neighbour in evidence] == pytest.approx(
        sorted(cosines, reverse=True)[:5]
    )
    assert all(
        neighbour.cosine == pytest.approx(cosines[neighbour.doc_id])
        for neighbour in evidence
    )
    assert [(row.predicted, len(row.evidence)) for row in scored] == [
        (1, 5),
        (0, 0),
        (0, 0),
    ]
