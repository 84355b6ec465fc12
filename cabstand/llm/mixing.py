"""Weighted mixing of data sources into shards that emulate a global shuffle.

Each source's documents are concatenated in hash order and split into fixed-length blocks. The
source's target size determines an exact block quota. Quotas are allocated to shards down a binary
tree: each node splits its blocks between its children with a multivariate hypergeometric draw,
matching the distribution of a global shuffle. Every shard thus gets a range of each source's draws.
A random permutation maps draws to blocks, without replacement within an epoch, and each shard
shuffles its blocks independently.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cabstand.llm.frames import (
    ceil_div,
    evaluate_once,
    document_key,
    floor_div,
    alias_columns,
    stored,
)
from cabstand.llm.hypergeometric import (
    multivariate_hypergeometric,
    nested_hypergeometric,
    permute_index,
)
from cabstand.llm.text_columns import words, split_words_with_whitespace
from cabstand.operators.cumulative import with_running_totals
from cabstand.operators.joins import broadcast_if_small, join_null_safe

# Number of tree levels to expand before repartitioning the nodes.
_LEVELS_PER_STAGE = 6


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix, without the document text.

    ``documents`` has ``doc_id``, ``text_hash``, ``source`` and ``size``, and ``sources`` has
    ``source``, ``source_size`` and ``target``. ``pieces`` has one row per document span in a block:
    ``shard``, the block's ``slot`` in the shard, the span's ``offset`` in the block, ``doc_id``,
    ``text_hash``, ``source``, ``epoch``, ``first_word`` and ``n_words``. Positions are zero-based.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's sampled word count (``taken``) and its source's size and target."""
        key = list(document_key())
        word_counts = self.pieces.groupBy(*key, "source").agg(
            F.sum("n_words").alias("taken")
        )
        docs_with_targets = join_null_safe(
            self.documents, broadcast_if_small(self.sources), ["source"]
        )
        return join_null_safe(
            docs_with_targets, word_counts, [*key, "source"], "left"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return ``pieces`` with ``text`` from ``docs``, partitioned by shard and sorted within it.

        Spans keep their trailing whitespace, so concatenating them reconstructs the document.
        """
        key = document_key()
        span_cols = [name for name in self.pieces.columns if name not in key]
        # Group spans by document so that each text is tokenized only once.
        spans_by_doc = self.pieces.groupBy(*key).agg(
            collect_list(struct(*span_cols)).alias("pieces")
        )
        # Unlike a join, the window lookup does not fan out on duplicate document rows.
        doc_window = Window.partitionBy(*key).orderBy(isnull("pieces"))
        texts = (
            docs.select(*alias_columns(key), "text")
            .unionByName(spans_by_doc, allowMissingColumns=True)
            .withColumn("text", lead("text").over(doc_window))
            .where(isnotnull("pieces"))
        )
        span_words = F.slice("words", col("first_word") + 1, col("n_words"))
        return (
            texts.select(
                "doc_id", "pieces", split_words_with_whitespace("text").alias("words")
            )
            .select("doc_id", "words", inline("pieces"))
            .select("doc_id", *span_cols, array_join(span_words, "").alias("text"))
            .repartition("shard")
            .sortWithinPartitions("shard", "slot", "offset")
        )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign ``pattern`` weights round-robin to sources sorted by code point, nulls last."""
    sources = docs.selectExpr(
        "source", "source IS NULL AS is_last", "1 AS n"
    ).distinct()
    weight_idx = (col("running_n") - 1) % len(pattern)
    ranked = with_running_totals(stored(sources), ["n"], ["is_last", "source"])
    return ranked.select("source", lit(list(pattern))[weight_idx].alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    blocks_per_shard: int = 256,
    seed: int = 0,
    sources_per_bundle: int = 1024,
) -> MixPlan:
    """Plan a mix of ``scale`` times the word count of ``docs``, allocated by ``weights``.

    ``docs`` has ``doc_id``, ``text`` and ``source``, and ``weights`` has ``source`` and ``weight``;
    other columns are ignored. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed to the other sources by weight. A source contributes exactly its
    target, rounded to the nearest word, and is sampled without replacement within each epoch.

    Null is a valid source and a valid id. Null text has no words. Sources without a positive weight
    contribute nothing, and a source with multiple weights uses the highest. Rows are deduplicated
    on id, text and source. The same ``seed`` produces the same mix on any cluster.

    This scales to as many sources as documents: the tree is computed separately for bundles of up
    to roughly ``sources_per_bundle`` sources, and the sampling remains exact.
    """
    if (
        scale < 0
        or min(max_epochs, block_words, blocks_per_shard, sources_per_bundle) < 1
    ):
        raise ValueError(
            "The scale must not be negative, and all sizes must be at least 1"
        )
    key = document_key()
    size = F.size(words("text")).cast("bigint").alias("size")
    documents = stored(docs.select(*alias_columns(key), "source", size).distinct())
    sources = stored(_compute_target_sizes(documents, weights, scale, max_epochs))
    quotas = _compute_block_quotas(sources, block_words)

    n_sources, n_blocks = quotas.selectExpr(
        "count(*)", "coalesce(sum(n_draws), 0)"
    ).first()
    bundles = _bundle_sources(
        quotas, (max(n_sources - 1, 0) // sources_per_bundle).bit_length()
    )
    allocations = _allocate_draws_to_shards(
        bundles, math.ceil(n_blocks / blocks_per_shard), seed
    )
    sampled_blocks = _sample_blocks(allocations, quotas, block_words, seed)
    spans = _split_into_block_spans(documents, block_words, seed)
    sampled_spans = join_null_safe(
        spans, sampled_blocks, ["source", "block"]
    ).selectExpr(
        "shard",
        "slot",
        "offset",
        *key,
        "source",
        "epoch",
        "first_word",
        "least(n_words, length - offset) AS n_words",
    )
    return MixPlan(documents, sources, sampled_spans.where("n_words > 0"))


def _compute_target_sizes(
    documents: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: min(limit, weight * common level).

    Sources saturate in order of limit / weight. Assuming that only the sources before a given one
    are saturated yields a lower bound on the level, and the maximum of these bounds is exact.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.where("weight > 0 AND NOT isnan(weight)")
    max_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    limit = col("source_size") * max_epochs
    sources = stored(
        join_null_safe(sizes, max_weights, ["source"], "left").withColumn(
            "limit", limit
        )
    )

    weighted = sources.where("weight > 0").withColumn("full_at", expr("limit / weight"))
    budget = scale * sources.agg(F.sum("source_size")).scalar()
    level = (budget - expr("running_limit - limit")) / expr(
        "greatest(total_weight - running_weight, 0) + weight"
    )
    running_totals = with_running_totals(
        weighted, ["limit", "weight"], ["full_at", "source"]
    )
    common_level = (
        running_totals.select(level.alias("level")).agg(F.max("level")).first()[0]
        or 0.0
    )
    target = least("limit", coalesce("weight", lit(0.0)) * common_level)
    return sources.select("source", "source_size", target.alias("target"))


def _compute_block_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Compute each source's blocks per epoch and the ``n_draws`` needed to reach its target."""
    size = col("source_size")
    target_words = F.round("target").cast("bigint")
    blocks_per_epoch = ceil_div(size, block_words)
    n_draws = floor_div(target_words, size) * blocks_per_epoch + ceil_div(
        target_words % size, block_words
    )
    return sources.where(target_words > 0).select(
        "source",
        size,
        *alias_columns(
            {"wanted": target_words, "per_epoch": blocks_per_epoch, "n_draws": n_draws}
        ),
    )


def _bundle_sources(quotas: DataFrame, depth: int) -> DataFrame:
    """Hash sources into ``2**depth`` bundles and collect each bundle's allocations as ``shares``.

    ``totals`` holds the draw count at each level of the binary split, from the root (all sources)
    down to the ``bundle`` itself.
    """
    full_allocation = _allocation_struct(
        col("source"), lit(0).cast("bigint"), col("n_draws")
    )
    bundled = quotas.withColumn("bundle", pmod(xxhash64("source"), 2**depth))
    allocations = bundled.groupBy("bundle").agg(
        sort_array(collect_list(full_allocation)).alias("shares")
    )
    memberships = (
        bundled.groupBy("bundle")
        .agg(F.sum("n_draws").alias("n_draws"))
        .withColumn("level", expr(f"explode(sequence(0, {depth}))"))
        .withColumn("half", expr("bundle % shiftleft(1L, level)"))
    )
    subtree_totals = memberships.groupBy("level", "half").agg(
        F.sum("n_draws").alias("total")
    )
    totals = sort_array(collect_list("total"), asc=False).alias("totals")
    path_totals = (
        memberships.join(subtree_totals, ["level", "half"])
        .groupBy("bundle")
        .agg(totals)
    )
    return allocations.join(path_totals, "bundle")


def _allocate_draws_to_shards(
    bundles: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Return the allocation tree's leaves: ``shard``, ``source``, ``first_draw`` and ``n_draws``.

    Each node has one row per bundle, listing its non-empty allocations by source.
    """
    nodes = bundles.withColumns({"shard": lit(0), "n_shards": lit(n_shards)})
    n_partitions = int(bundles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for level in range(max(n_shards - 1, 0).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(n_partitions, "shard", "bundle")
        nodes = _split_nodes(nodes, seed)
    return nodes.select("shard", inline("shares"))


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Bisect each node's shard range and split its blocks proportionally. Leaves are unchanged."""
    shard = col("shard")
    n_shards = col("n_shards")
    allocations = col("shares")
    n_left = floor_div(n_shards, 2).cast("int")
    bundle = col("bundle")
    totals = col("totals")
    totals_left = col("totals_left")
    blocks_left = floor_div(totals[0].cast("decimal(20)") * n_left, n_shards)
    node_seed = xxhash64(lit(seed), shard, n_shards)
    bundle_draws_left = nested_hypergeometric(totals, bundle, blocks_left, node_seed)
    source_draws_left = multivariate_hypergeometric(
        col("counts"), element_at(totals_left, -1), xxhash64(node_seed, bundle)
    )

    def build_child(
        first_shard: Column,
        shard_count: Column,
        child_totals: Column,
        child_allocations: Column,
    ) -> Column:
        non_empty = F.filter(
            child_allocations, lambda allocation: allocation.n_draws > 0
        )
        fields = {
            "shard": first_shard,
            "n_shards": shard_count,
            "totals": child_totals,
            "shares": non_empty,
        }
        return struct(*alias_columns(fields))

    left = zip_with(
        allocations,
        "to_left",
        lambda a, n: _allocation_struct(a.source, a.first_draw, n),
    )
    right = zip_with(
        allocations,
        "to_left",
        lambda a, n: _allocation_struct(a.source, a.first_draw + n, a.n_draws - n),
    )
    totals_right = zip_with(totals, totals_left, lambda total, n: total - n)
    children = array(
        build_child(shard, n_left, totals_left, left),
        build_child(shard + n_left, n_shards - n_left, totals_right, right),
    )
    return (
        nodes.withColumn("counts", evaluate_once(allocations["n_draws"]))
        .withColumn("totals_left", evaluate_once(bundle_draws_left))
        .withColumn("to_left", evaluate_once(source_draws_left))
        .select("bundle", inline_outer(children))
        .where("size(shares) > 0")
    )


def _allocation_struct(source: Column, first_draw: Column, n_draws: Column) -> Column:
    return struct(
        *alias_columns({"source": source, "first_draw": first_draw, "n_draws": n_draws})
    )


def _sample_blocks(
    allocations: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return one row per draw with its ``epoch``, ``block``, ``shard``, ``slot`` and ``length``.

    A source's trailing partial block comes last in every full epoch, and its final draw is
    truncated to match the target.
    """
    draw = col("draw")
    size = col("source_size")
    source = col("source")
    epoch = floor_div(draw, col("per_epoch"))
    position = draw % col("per_epoch")
    n_full = floor_div(size, block_words)
    block = when(
        position < n_full,
        permute_index(position, n_full, xxhash64(lit(seed), source, epoch)),
    )
    remaining_words = least(size, col("wanted") - epoch * size) - position * block_words
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), source, draw), source
    )
    return (
        join_null_safe(
            allocations, broadcast_if_small(quotas.drop("n_draws")), ["source"]
        )
        .withColumn(
            "draw", expr("explode(sequence(first_draw, first_draw + n_draws - 1))")
        )
        .withColumn("slot", row_number().over(shuffle_window) - 1)
        .select(
            "shard",
            "slot",
            source,
            epoch.alias("epoch"),
            block.otherwise(position).alias("block"),
            least(remaining_words, lit(block_words)).alias("length"),
        )
    )


def _split_into_block_spans(
    documents: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents at block boundaries, returning one span per document and overlapping block."""
    key = list(document_key())
    hashed_docs = documents.where("size > 0").withColumn(
        "place", xxhash64(lit(seed), *key)
    )
    start = col("running_size") - col("size")
    end = col("running_size")
    block_ids = sequence(floor_div(start, block_words), floor_div(end - 1, block_words))
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return (
        with_running_totals(hashed_docs, ["size"], ["place", *key], ["source"])
        .withColumn("block", explode(block_ids))
        .select(
            *key,
            "source",
            "block",
            (span_start - block_start).alias("offset"),
            (span_start - start).alias("first_word"),
            (least(end, block_start + block_words) - span_start).alias("n_words"),
        )
    )
