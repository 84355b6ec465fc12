"""Deterministic hypergeometric sampling and random permutations as column expressions.

All randomness comes from hashing a seed column, so task retries produce the same results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    flatten,
    floor,
    getbit,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from cabstand.llm.frames import floor_div, let

# Truncate the distribution at this multiple of (standard deviation + 1) from the mean. The
# remaining tail probability is negligible at double precision.
_TAIL_CUTOFF_SIGMAS = 12
_SHUFFLE_ROUNDS = 48


def hypergeometric(
    n_successes: Column, total: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``n_draws`` draws from ``total`` without replacement.

    Uses weighted reservoir sampling in a single pass over the possible counts. Each count's weight
    is derived from the previous one, and the count replaces the current choice with probability
    equal to its share of the cumulative weight.
    """
    success_rate = n_successes / greatest(total, lit(1))
    sample_fraction = n_draws / greatest(total, lit(1))
    cutoff = _TAIL_CUTOFF_SIGMAS * (
        1 + sqrt(n_draws * success_rate * (1 - success_rate) * (1 - sample_fraction))
    )
    min_count = greatest(
        floor(n_draws * success_rate - cutoff), n_draws + n_successes - total, lit(0)
    )
    max_count = least(ceil(n_draws * success_rate + cutoff), n_successes, n_draws)

    def make_state(weight: Column, weight_sum: Column, choice: Column) -> Column:
        return struct(
            weight.alias("weight"), weight_sum.alias("weights"), choice.alias("choice")
        )

    def update_state(acc: Column, count: Column) -> Column:
        weight_sum = acc.weights + acc.weight
        is_chosen = _uniform(seed, count) * weight_sum < acc.weight
        n_failures_left = total - n_successes - n_draws + count
        ratio = (
            (n_successes - count)
            / (count + 1)
            * (n_draws - count)
            / (n_failures_left + 1)
        )
        choice = when(is_chosen, count).otherwise(acc.choice)
        return make_state(acc.weight * ratio, weight_sum, choice)

    initial_state = make_state(lit(1.0), lit(0.0), lit(0).cast("bigint"))
    return aggregate(sequence(min_count, max_count), initial_state, update_state).choice


def multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample how many of ``n_draws`` items fall in each category, given category sizes ``counts``.

    The category range is bisected repeatedly, with one hypergeometric sample dividing the draws at
    each split.
    """

    def make_segment(
        start: Column, n_categories: Column, segment_draws: Column
    ) -> Column:
        return struct(
            start.alias("first"),
            n_categories.alias("n_kinds"),
            segment_draws.alias("drawn"),
        )

    def split_segment(segment: Column) -> Column:
        n_left = floor_div(segment.n_kinds, 2).cast("int")
        sizes = transform(
            array(n_left, segment.n_kinds),
            lambda n: array_sum(F.slice(counts, segment.first, n)),
        )
        segment_seed = xxhash64(seed, segment.first, segment.n_kinds)
        children = let(
            let(
                sizes,
                lambda size: hypergeometric(
                    size[0], size[1], segment.drawn, segment_seed
                ),
            ),
            lambda left_draws: array(
                make_segment(segment.first, n_left, left_draws),
                make_segment(
                    segment.first + n_left,
                    segment.n_kinds - n_left,
                    segment.drawn - left_draws,
                ),
            ),
        )
        return when(segment.n_kinds > 1, children).otherwise(array(segment))

    levels = sequence(lit(0), floor(log2(greatest(F.size(counts), lit(1)))))
    root = array(make_segment(lit(1), F.size(counts), n_draws.cast("bigint")))
    leaves = aggregate(
        levels, root, lambda acc, _: flatten(transform(acc, split_segment))
    )
    return leaves["drawn"]


def nested_hypergeometric(
    totals: Column, partition_id: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample how many of ``n_draws`` items fall in each nested subset, given sizes ``totals``.

    The first set is the whole population. Each later set is one side of a binary split of its
    parent, selected by the next bit of ``partition_id``, least significant first. Partitions draw
    the same sample for every set they share, so their counts sum to ``n_draws`` without
    coordination.
    """

    def sample_level(counts: Column, level: Column) -> Column:
        parent_size = totals[level]
        child_size = totals[level + 1]
        parent_draws = counts[level]
        is_right = getbit(partition_id, level) == 1
        node_seed = xxhash64(
            seed, level, partition_id % call_function("shiftleft", lit(1), level)
        )
        left_size = when(is_right, parent_size - child_size).otherwise(child_size)
        left_draws = let(
            left_size,
            lambda size: hypergeometric(size, parent_size, parent_draws, node_seed),
        )
        return array_append(
            counts, F.abs(when(is_right, parent_draws).otherwise(0) - left_draws)
        )

    levels = transform(F.slice(totals, 2, F.size(totals)), lambda _, level: level)
    return aggregate(levels, array(n_draws.cast("bigint")), sample_level)


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a random permutation of 0 to ``size`` - 1 without materializing it.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(position: Column, round_id: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, round_id), size) - position, size)
        return when(
            xxhash64(seed, round_id, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda total, count: total + count)


def _uniform(*seeds: Column) -> Column:
    return shiftrightunsigned(xxhash64(*seeds), 11) * 2.0**-53
