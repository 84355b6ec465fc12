"""Tests for conversation formatting and deduplication. All chat turns are synthetic."""

from cabstand.llm import definitions, queries
from cabstand.llm.chat import ChatTemplate, format_conversations
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpora import run_sql, table, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[[", "]]")


def make_conversation(
    conv_id: int | None, texts: str | list[str], role: str = "u"
) -> list[tuple]:
    return [
        (conv_id, 10 * turn + (conv_id or 0), role, text)
        for turn, text in enumerate(texts)
    ]


def rendered(texts: str | list[str], role: str = "u") -> str:
    return "".join(f"[[{role}\n{text}]]\n" for text in texts)


def test_conversations_match_reference_sql(spark, any_corpus):
    expected = run_sql(definitions.MAXIMAL_CONVERSATIONS, any_corpus)
    assert_same_rows(queries.maximal_conversations(spark, any_corpus), expected)


def test_drops_prefix_conversations_and_keeps_branches(spark):
    conversations = ["a", "ab", "abc", "abc", "abd", "ba", "bc", ["ab"], ["x]]y"]]
    rows = [
        row
        for conv_id, texts in enumerate(conversations)
        for row in make_conversation(conv_id, texts)
    ]
    rows += (
        make_conversation(9, "a", role="s")
        + make_conversation(None, "abcd")
        + make_conversation(4, "abd")
    )
    result_df = format_conversations(
        with_clashing_columns(table(spark, TURN_SCHEMA, rows)), BRACKET_TEMPLATE
    )
    assert values(result_df, "conv_id", "n_turns", "n_copies", "text") == [
        (2, 3, 2, rendered("abc")),
        (4, 3, 1, rendered("abd")),
        (5, 2, 1, rendered("ba")),
        (6, 2, 1, rendered("bc")),
        (7, 1, 1, rendered(["ab"])),
        (8, 1, 1, rendered(["x] ]y"])),
        (9, 1, 1, rendered("a", role="s")),
    ]


def test_splits_long_conversation_into_parts(spark, as_if_large):
    texts = [str(turn % 7) for turn in range(2500)]
    rows = (
        make_conversation(1, texts)
        + make_conversation(2, texts[:1700])
        + make_conversation(3, texts[:2] + ["other"])
    )
    result_df = format_conversations(
        table(spark, TURN_SCHEMA, rows), BRACKET_TEMPLATE, turns_per_part=1000
    )
    assert values(result_df, "conv_id", "part", "n_turns", "text") == [
        *((1, part, 2500, rendered(texts[1000 * part :][:1000])) for part in range(3)),
        (3, 0, 3, rendered(["0", "1", "other"])),
    ]
