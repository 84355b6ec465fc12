"""Allow and block rules for URLs, matched by hash.

Each URL is expanded into expressions: every combination of a host suffix and a path prefix. These
are semi-joined with the rules' four-byte hash prefixes, which stay small enough to broadcast for
millions of rules. Only the candidate matches are then verified against the full SHA-256 digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    replace,
    right,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from cabstand.llm.frames import alias_columns, stored, with_lookup
from cabstand.llm.text_columns import ascii_lower
from cabstand.operators.joins import broadcast_if_small

VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, based on each row's ``url``.

    The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowercased.
    The path follows it up to ``?``, ``#`` or the end. Both are empty for a null URL or one without
    ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path; a null path matches any path. The longest rule takes
    precedence, with ties going to block rules and then to the longer host. ``rule`` is the best
    match's host and path. If nothing matches, it is null and the verdict is ``default``. Rules
    without a host are ignored, and an unknown verdict raises an error.

    All rows are preserved, including duplicates. Existing columns with the four names are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"The default verdict must be one of {VERDICTS}, got {default!r}"
        )
    rules = stored(_hash_rules(rules))
    url = coalesce("url", lit(""))
    url_parts = {
        "host": ascii_lower(regexp_extract(url, _HOST_PATH_PATTERN, 1)),
        "path": regexp_extract(url, _HOST_PATH_PATTERN, 2),
    }
    prefixes = broadcast_if_small(rules.select(_hash_prefix().alias("prefix")))
    best_matches = (
        _expression_digests(pages.select(*alias_columns(url_parts)), rules)
        .join(prefixes, _hash_prefix() == col("prefix"), "left_semi")
        .join(broadcast_if_small(rules), "digest")
        .groupBy("host", "path")
        .agg(F.max(struct(length("rule"), "verdict", "n_labels", "rule")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            **url_parts,
            "rule": match.rule,
            "verdict": coalesce(match.verdict, lit(default)),
        }

    return with_lookup(pages, stored(best_matches), url_parts, build_output_columns)


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Hash and deduplicate rules by host and path. Block overrides allow because it sorts last."""
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    verdict = when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(
        raise_error(concat(lit("Unknown verdict in the rule "), host, path))
    )
    return (
        rules.where(col("host") != "")
        .groupBy(
            _digest(host, path).alias("digest"),
            concat(host, path).alias("rule"),
            _count_host_labels(host).alias("n_labels"),
            length(path).alias("path_length"),
        )
        .agg(F.max(verdict).alias("verdict"))
    )


def _expression_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one ``digest`` row per expression that could match a rule.

    Only label counts, path lengths and final path characters found in the rules are used, so the
    rules bound the fan-out, however many dots and slashes a URL has.
    """
    rule_stats = rules.agg(
        collect_set("n_labels").alias("n_labels"),
        collect_set("path_length").alias("lengths"),
        collect_set(right("rule", lit(1))).alias("endings"),
    ).first()
    host, path = col("host"), col("path")
    last_chars = lit(rule_stats.endings).cast("array<string>")
    label_counts = F.filter(
        lit(rule_stats.n_labels).cast("array<int>"),
        lambda n: n <= _count_host_labels(host),
    )
    prefix_lengths = F.filter(
        lit(rule_stats.lengths).cast("array<int>"),
        lambda n: (n == 0) | array_contains(last_chars, substring(path, n, 1)),
    )
    host_suffix = call_function("substring_index", host, lit("."), -col("n_labels"))
    return (
        urls.withColumn("n_labels", explode(label_counts))
        .withColumn("path_length", explode(prefix_lengths))
        .select(
            host, path, _digest(host_suffix, left(path, "path_length")).alias("digest")
        )
    )


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _digest(host: Column, path: Column) -> Column:
    # "?" cannot occur in a URL's host or path, so it is an unambiguous separator.
    return unhex(sha2(concat_ws("?", host, path), 256))


def _hash_prefix() -> Column:
    return conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("bigint")
