"""Document scoring with a recurrent language model trained on the corpus.

Text is split on ASCII whitespace, A-Z are lowercased, and an end-of-text token is appended. Spark
counts all tokens. The network predicts the most frequent words, the end token and a rare-word
token, whose probability is divided among all other words (including unseen ones) by their add-one
smoothed counts. Its score therefore covers the same event space as the add-one unigram baseline
returned with it.

Training runs for one epoch, split into a few rounds of parameter averaging. In each round, every
task trains a local copy of the parameters on its partition, and Spark then averages the copies.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cabstand.llm.arrays import HashIndex, Ragged, unique_counts
from cabstand.llm.frames import stored
from cabstand.llm.gru import END_TOKEN, Network
from cabstand.llm.words import rebatch_by_bytes, text_bytes, word_hashes

_RARE_TOKEN = END_TOKEN + 1
_FIRST_WORD_TOKEN = _RARE_TOKEN + 1
# Minimum word frequency; the network cannot learn anything useful from fewer occurrences.
_MIN_COUNT = 5
# Maximum number of word counts each task keeps in memory. The remaining words include no hot keys
# and are looked up with a join.
_MAX_HELD_WORDS = 1 << 19
_BLOCK_BYTES = 16 * 1024 * 1024
# Parameter updates are quantized to integer multiples of this so their sum is order-independent.
_RESOLUTION = 2.0**-12
_PARAMETERS_PER_ROW = 1024

_SCORED_COLUMNS = (
    "doc_id long, n_tokens long, n_held long, held_mass double, network_mass double, "
    "n_rare long, network_score double, other_words array<long>"
)


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent words by descending count; the network models the first ``n_modelled``."""

    index: HashIndex
    counts: np.ndarray
    n_modelled: int

    def ranks(self, words: Ragged) -> Ragged:
        return words.with_values(self.index.find(words.values))

    def tokens(self, ranks: Ragged) -> Ragged:
        """Map word ranks to network token ids and append the end token to each text."""
        is_modelled = (ranks.values >= 0) & (ranks.values < self.n_modelled)
        tokens = np.where(is_modelled, ranks.values + _FIRST_WORD_TOKEN, _RARE_TOKEN)
        return Ragged.from_lengths(
            np.insert(tokens, ranks.offsets[1:], END_TOKEN), ranks.lengths + 1
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` holds each hashed training ``word`` and its ``count``."""

    word_counts: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int
    vocabulary: _Vocabulary
    network: Network
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary_size: int = 4096,
        state_size: int = 16,
        embedding_size: int = 8,
        n_turns: int = 4,
        learning_rate: float = 0.2,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on the full ``text`` of every row in ``docs``, including duplicates.

        Null text is treated as empty. Rows are hashed by ``doc_id`` into ``n_turns`` training
        rounds. Training is deterministic for the same input and partitioning. Empty input produces
        an empty vocabulary.
        """
        texts = docs.select("doc_id", text_bytes())
        counts = stored(_count_words(texts.select("text")))
        n_texts = texts.count()
        n_distinct, n_words = counts.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        vocabulary = _build_vocabulary(counts, vocabulary_size)
        modelled_counts = vocabulary.counts[: vocabulary.n_modelled]
        token_counts = np.concatenate(
            [[n_texts, n_words - modelled_counts.sum()], modelled_counts]
        )
        network = Network(token_counts, state_size, embedding_size)
        parameters = network.initial_parameters(seed)
        for round_idx in range(n_turns):
            round_texts = texts.where(
                pmod(xxhash64("doc_id", lit(seed)), n_turns) == round_idx
            )
            lr = learning_rate * (1 - round_idx / n_turns)
            parameters = parameters + _compute_mean_update(
                round_texts, vocabulary, network, parameters, lr
            )
        return cls(
            counts, n_texts, n_words, n_distinct, vocabulary, network, parameters
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row of scores per (``doc_id``, ``text``) row; other columns are dropped.

        ``score`` is the model's log10 probability of the full text, and ``base_score`` is that of
        the add-one unigram baseline. ``n_tokens`` counts the text's tokens, ``n_known`` those seen
        in training, and ``train_tokens`` all training tokens. ``perplexity`` is the model's
        per-token perplexity. Null text is treated as empty and has only the end token. Null and
        duplicate ids are preserved.
        """
        partial_scores = _score_in_vocabulary_words(
            docs, self.vocabulary, self.network, self.parameters
        )
        indexed_scores = stored(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        oov_stats = (
            indexed_scores.select("row", explode("other_words").alias("word"))
            .join(self.word_counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_other"), expr("sum(log10(count + 1)) AS other_mass")
            )
        )
        n_train_tokens = self.n_words + self.n_texts
        has_end_token = int(self.n_texts > 0)
        modelled_counts = self.vocabulary.counts[: self.vocabulary.n_modelled]
        unigram_normalizer = n_train_tokens + self.n_distinct_words + has_end_token + 1
        rare_normalizer = (
            self.n_words + self.n_distinct_words - int(np.sum(modelled_counts + 1)) + 1
        )

        # Each *_mass column is a sum of log10(count + 1) over words.
        mass = col("held_mass") + col("other_mass")
        base_score = (
            mass
            + math.log10(self.n_texts + 1)
            - col("n_tokens") * math.log10(unigram_normalizer)
        )
        rare_score = (
            mass - col("network_mass") - col("n_rare") * math.log10(rare_normalizer)
        )
        score = col("network_score") + rare_score
        return (
            indexed_scores.join(oov_stats, "row", "left")
            .fillna(0, ["n_other", "other_mass"])
            .select(
                "doc_id",
                "n_tokens",
                (col("n_held") + col("n_other") + has_end_token).alias("n_known"),
                lit(n_train_tokens).cast("bigint").alias("train_tokens"),
                base_score.alias("base_score"),
                score.alias("score"),
                F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
            )
        )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, _BLOCK_BYTES):
            words, counts = unique_counts(word_hashes(block["text"]).values)
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})

    partial_counts = texts.mapInArrow(count_partition_words, "word long, count long")
    # Counts are already aggregated per block, so repartition first to skip Spark's map-side
    # partial aggregation.
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _build_vocabulary(counts: DataFrame, vocabulary_size: int) -> _Vocabulary:
    """Build the vocabulary with the lowest count cutoff that keeps at most ``_MAX_HELD_WORDS``."""
    # Safe to collect: N tokens have fewer than sqrt(2 * N) distinct counts.
    histogram = counts.groupBy(col("count").alias("value")).count().toArrow()
    histogram = histogram.sort_by([("value", "descending")])
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > _MAX_HELD_WORDS
    cutoff = int(histogram["value"].to_numpy()[exceeds_limit].max(initial=0))
    top_words = counts.where(col("count") > cutoff).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    words = top_words["word"].to_numpy().view(np.uint64)
    word_counts = top_words["count"].to_numpy()
    n_modelled = min(vocabulary_size, int(np.sum(word_counts >= _MIN_COUNT)))
    return _Vocabulary(HashIndex(words), word_counts, n_modelled)


def _compute_mean_update(
    texts: DataFrame,
    vocabulary: _Vocabulary,
    network: Network,
    parameters: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train on each partition and return the mean parameter update, weighted by token count."""
    offsets = np.append(
        np.arange(0, len(parameters), _PARAMETERS_PER_ROW), len(parameters)
    )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_params = parameters.copy()
        squared_grads = np.ones_like(parameters)
        n_tokens = 0
        for block in rebatch_by_bytes(batches, _BLOCK_BYTES):
            token_ids = vocabulary.tokens(
                vocabulary.ranks(word_hashes(block["text"]))
            ).values
            network.train(local_params, squared_grads, token_ids, learning_rate)
            n_tokens += len(token_ids)
        if n_tokens:
            deltas = Ragged(
                np.rint((local_params - parameters) / _RESOLUTION).astype(np.int32),
                offsets,
            )
            columns = [offsets[:-1], np.full(len(deltas), n_tokens), deltas.to_arrow()]
            yield pa.record_batch(columns, ["start", "weight", "steps"])

    def average_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weights = {}, {}
        for batch in batches:
            deltas = Ragged.from_arrow(pa.chunked_array([batch["steps"]]))
            rows = zip(
                batch["start"].to_pylist(), batch["weight"].to_pylist(), strict=True
            )
            for i, (start, weight) in enumerate(rows):
                sums[start] = sums.get(start, 0) + weight * deltas[i].astype(np.int64)
                weights[start] = weights.get(start, 0) + weight
        if sums:
            means = [sums[start] * (_RESOLUTION / weights[start]) for start in sums]
            yield pa.record_batch({"start": list(sums), "change": means})

    mean_updates = (
        texts.select("text")
        .mapInArrow(train_partition, "start long, weight long, steps array<int>")
        .repartition("start")
        .mapInArrow(average_updates, "start long, change array<double>")
        .toArrow()
    )
    if not len(mean_updates):
        return np.zeros_like(parameters)
    return Ragged.from_arrow(mean_updates.sort_by("start")["change"]).values.astype(
        parameters.dtype
    )


def _score_in_vocabulary_words(
    docs: DataFrame, vocabulary: _Vocabulary, network: Network, parameters: np.ndarray
) -> DataFrame:
    """Return each text's partial scores and the out-of-vocabulary (OOV) words that need a join."""

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # OOV words have rank -1, which indexes the appended zero.
        log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)
        token_log_counts = np.concatenate(
            [np.zeros(_FIRST_WORD_TOKEN), log_counts[: vocabulary.n_modelled]]
        )
        for block in rebatch_by_bytes(batches, _BLOCK_BYTES):
            words = word_hashes(block["text"])
            ranks = vocabulary.ranks(words)
            tokens = vocabulary.tokens(ranks)
            oov_words = words.where(ranks.values < 0)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].combine_chunks(),
                    "n_tokens": tokens.lengths,
                    "n_held": words.lengths - oov_words.lengths,
                    "held_mass": ranks.with_values(log_counts[ranks.values]).sums(),
                    "network_mass": tokens.with_values(
                        token_log_counts[tokens.values]
                    ).sums(),
                    "n_rare": tokens.with_values(tokens.values == _RARE_TOKEN).sums(),
                    "network_score": network.log_likelihoods(parameters, tokens)
                    / math.log(10),
                    "other_words": oov_words.to_arrow(),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), text_bytes())
    return texts.mapInArrow(score_partition, _SCORED_COLUMNS)
