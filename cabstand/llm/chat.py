"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

A service that logs every request stores a new snapshot of the conversation on each turn. To detect
these, each turn gets a rolling hash of the conversation prefix. A conversation whose final hash
matches a non-final hash of another is dropped with an anti-join. Deduplication shuffles only
hashes; the text is shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    md5,
    replace,
    sequence,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from cabstand.llm.frames import floor_div, stored
from cabstand.operators.cumulative import with_running_totals
from cabstand.operators.joins import broadcast_if_small, join_null_safe

_TURN_ORDER = ["turn", "role", "text_digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def render(self, role: Column, text: Column) -> Column:
        body = concat(role, lit("\n"), text)
        # Escape markers by inserting a space, so that a message cannot inject a turn boundary.
        for marker in (self.start, self.end):
            body = replace(body, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return concat(lit(self.start), body, lit(f"{self.end}\n"))


def format_conversations(
    logs: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 4096
) -> DataFrame:
    """Render each distinct conversation that is not a prefix of a longer one.

    ``logs`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Conversations are compared by their sequence of roles and texts, regardless of turn numbering,
    and the lowest id is kept among duplicates. Null text is treated as empty and a null role as
    ``unknown``. Duplicate rows count once, null turns sort first, and ties on turn number are
    broken by role and then by the MD5 of the text. Rows with a null ``conv_id`` are dropped.

    Returns ``conv_id``, ``part``, the conversation-level ``n_turns`` and ``n_copies``, and
    ``text``. Each conversation is a single row with part 0. One with more than ``turns_per_part``
    turns continues in parts 1, 2 and so on, so that no task has to hold all of it in memory.
    """
    text = coalesce("text", lit(""))
    turns = logs.where(isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        unhex(md5(text)).alias("text_digest"),
        text.alias("text"),
    )
    part = floor_div(col("position") - 1, turns_per_part)
    prefixes = stored(
        _with_prefix_hashes(turns.drop("text").distinct()).withColumn("part", part)
    )

    last_part = floor_div(col("n_turns") - 1, turns_per_part)
    maximal_parts = _find_maximal_conversations(prefixes).withColumn(
        "part", explode(sequence(lit(0), last_part))
    )
    overflow_turns = prefixes.where("part > 0").select("conv_id", *_TURN_ORDER, "part")
    rendered = template.render(col("role"), col("text")).alias("rendered")
    sorted_turns = sort_array(
        collect_set(struct("turn", "role", F.hex("text_digest"), rendered))
    )
    return (
        join_null_safe(
            turns, broadcast_if_small(overflow_turns), ["conv_id", *_TURN_ORDER], "left"
        )
        .withColumn("part", coalesce("part", lit(0)))
        .join(maximal_parts, ["conv_id", "part"])
        .groupBy("conv_id", "part", "n_turns", "n_copies")
        .agg(array_join(sorted_turns["rendered"], "").alias("text"))
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, its conversation's ``n_turns``, and the rolling hash.

    The hash is a pair of running sums over 64-bit hashes of each turn and its position. Unlike a
    hash chain, sums can be computed in chunks, so long conversations are distributed across tasks.
    """
    unit_counts = stored(turns).withColumn("n", lit(1))
    numbered_turns = stored(
        with_running_totals(unit_counts, ["n"], _TURN_ORDER, ["conv_id"])
    )
    hash_columns = {
        name: xxhash64(lit(name), "running_n", "role", "text_digest").cast(
            "decimal(20)"
        )
        for name in ("low", "high")
    }
    running_hashes = with_running_totals(
        numbered_turns.withColumns(hash_columns),
        list(hash_columns),
        ["running_n"],
        ["conv_id"],
    )
    return running_hashes.select(
        "conv_id",
        *_TURN_ORDER,
        col("running_n").alias("position"),
        col("total_n").alias("n_turns"),
        struct("running_low", "running_high").alias("prefix_hash"),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` per distinct non-prefix conversation."""
    is_last_turn = col("position") == col("n_turns")
    # Aggregate both sides before the join, so that a common opening greeting does not cause skew.
    proper_prefixes = prefixes.where(~is_last_turn).select("prefix_hash").distinct()
    return (
        prefixes.where(is_last_turn)
        .groupBy("prefix_hash")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("n_turns").alias("n_turns"),
            count("*").alias("n_copies"),
        )
        .join(proper_prefixes, "prefix_hash", "left_anti")
        .drop("prefix_hash")
    )
