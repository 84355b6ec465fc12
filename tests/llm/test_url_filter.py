import pytest
from pyspark.sql.functions import length

from cabstand.llm import definitions, queries, url_filter
from cabstand.llm.url_filter import apply_url_rules
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpora import run_sql, table, with_clashing_columns

RULE_SCHEMA = "host string, path string, verdict string"

# Synthetic rules, followed by the expected rule and verdict for each test URL.
RULES = [
    ("test", None, "allow"),
    ("Shop.test", "/cart", "block"),
    ("shop.test", "/cart/help", "allow"),
    ("a.tie.test", "/", "allow"),
    ("tie.test", "/ab", "block"),
    ("twice.test", "/", "allow"),
    ("twice.test", "/", "block"),
    (None, "/", "block"),
]
EXPECTED = [
    ("http://a.tie.test/abc", "tie.test/ab", "block"),
    ("http://other.example/cart", None, "block"),
    ("http://shop.test", "test", "allow"),
    ("http://shop.test/cart/help?x", "shop.test/cart/help", "allow"),
    ("http://twice.test/", "twice.test/", "block"),
    ("http://twice.test/", "twice.test/", "block"),
    ("http://workshop.test/cart", "test", "allow"),
    ("http://www.SHOP.test/cartoon", "shop.test/cart", "block"),
    (None, None, "block"),
]


def collect_url_verdicts(spark, rules):
    pages = with_clashing_columns(
        table(spark, "url string", [row[:1] for row in EXPECTED])
    )
    result = apply_url_rules(pages, table(spark, RULE_SCHEMA, rules), default="block")
    assert result.columns == pages.columns
    return values(result, "url", "rule", "verdict")


def test_verdicts_match_reference_sql(spark, any_corpus):
    expected = run_sql(definitions.URL_VERDICTS, any_corpus)
    assert_same_rows(queries.url_verdicts(spark, any_corpus), expected)


def test_longest_matching_rule_applies_and_ties_resolve_to_block(spark, as_if_large):
    assert collect_url_verdicts(spark, RULES) == EXPECTED


def test_full_digests_resolve_hash_prefix_collisions(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_hash_prefix", lambda: length("digest"))
    assert collect_url_verdicts(spark, RULES) == EXPECTED


def test_default_verdict_applies_without_rules(spark):
    assert {row[1:] for row in collect_url_verdicts(spark, [])} == {(None, "block")}


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="Unknown verdict in the rule test/"):
        collect_url_verdicts(spark, [("test", "/", "maybe")])
