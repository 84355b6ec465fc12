"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

Each set is sorted by ascending shingle frequency. If two sets must share o shingles, their prefixes
of length size - o + m share at least m. A longer prefix adds postings to the join but yields fewer
candidate pairs, so m is chosen per document to minimize the estimated cost. Candidate pairs are
then verified against the full sets.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    col,
    count_distinct,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
)

from cabstand.llm.components import connected_components, contract_edges, renamed
from cabstand.llm.frames import ceil_div, evaluate_once, let, stored
from cabstand.llm.shingle_sets import PARITY_WORDS, build_shingle_sets

_MAX_PREFIX_MATCHES = 8
# Cost model: verifying this many shingles of a candidate costs as much as joining one posting.
_SHINGLES_PER_ENTRY = 16
# Each posting list is self-joined in tiles of roughly _TILE x _TILE postings.
_TILE = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Finds documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Documents with identical sets form an equivalence class, identified by their minimum id, and the
    join runs on classes only. ``members`` holds ``doc_id``, ``n_shingles`` and ``class_id`` for
    every document.
    """

    members: DataFrame
    classes: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        block_bytes: int = 8 * 1024 * 1024,
    ) -> "JaccardJoin":
        """Index the full ``text`` of each ``doc_id``; other columns are ignored.

        Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than
        ``shingle_words`` yields a single shingle. Null or blank text yields none and never matches.
        Rows with a null id are dropped. Rows with a duplicate id each produce an output row, and a
        match on one applies to all. See ``build_shingle_sets`` for ``block_bytes``.
        """
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        valid_docs = docs.where(isnotnull("doc_id"))
        sets = stored(
            build_shingle_sets(valid_docs, shingle_words, exact_threshold, block_bytes)
        )
        classes = stored(
            sets.where(isnotnull("set_key"))
            .groupBy(
                "set_key",
                "size",
                _optimal_prefix_matches(exact_threshold).alias("matches"),
            )
            .agg(
                F.min("doc_id").alias("id"),
                *(first(c).alias(c) for c in ("shared", "parity")),
            )
        )
        doc_keys = sets.select("doc_id", col("size").alias("n_shingles"), "set_key")
        matchable = doc_keys.join(
            classes.selectExpr("set_key", "id AS class_id"), "set_key"
        )
        singletons = doc_keys.where(isnull("set_key")).withColumn(
            "class_id", col("doc_id")
        )
        return cls(
            matchable.unionByName(singletons).drop("set_key"), classes, exact_threshold
        )

    def links(self) -> DataFrame:
        """Return all pairs of similar classes as ``a`` < ``b``, with their ``similarity``.

        The number of pairs is quadratic in the size of a near-duplicate cluster. To find the
        clusters without enumerating every pair, use ``components``.
        """
        postings = self._prefix_entries(self.classes.withColumn("group", col("id")))
        return self._verified(_pair_across_groups(postings, self.threshold))

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents similar to each.

        Documents with identical sets are counted from the class size rather than paired, but this
        is still as expensive as ``links``. Duplicate ids count once per class.
        """
        sizes = stored(
            self.members.groupBy("class_id").agg(count_distinct("doc_id").alias("n"))
        )
        edges = (
            self.links()
            .selectExpr("stack(2, a, b, b, a) AS (linked, class_id)")
            .distinct()
        )
        neighbor_counts = edges.join(sizes, "class_id").selectExpr(
            "linked AS class_id", "n"
        )
        duplicate_counts = sizes.withColumn("n", col("n") - 1)
        counts = (
            duplicate_counts.union(neighbor_counts)
            .groupBy("class_id")
            .agg(F.sum("n").alias("n_links"))
        )
        members_with_counts = self.members.join(stored(counts), "class_id")
        return members_with_counts.select(*self.members.columns, "n_links")

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the minimum id in each connected component.

        The first pass compares each class only with the leader (most central class) of each of its
        posting lists, which connects a near-duplicate cluster in about one comparison per member.
        The second pass verifies all candidate pairs that are not yet connected, so the components
        are exact.
        """
        postings = self._prefix_entries(self.classes.withColumn("group", col("id")))
        # A leader may lead only some of the posting lists it shares with a class, so a single
        # prefix match is sufficient.
        leader_edges = self._verified(
            _pair_with_leaders(postings), has_all_matches=False
        )
        groups = stored(connected_components(leader_edges))
        grouped_classes = renamed(
            self.classes.withColumn("group", col("id")), "group", groups
        )
        postings = self._prefix_entries(grouped_classes)
        cross_edges = self._verified(_pair_across_groups(postings, self.threshold))

        result = self.members.withColumn("component_id", col("class_id"))
        result = renamed(result, "component_id", groups)
        if cross_edges.isEmpty():
            return result
        return renamed(
            result,
            "component_id",
            connected_components(contract_edges(cross_edges, groups)),
        )

    def _prefix_entries(self, classes: DataFrame) -> DataFrame:
        """Return one posting per shared shingle in each prefix; unique shingles sort first."""
        n_shared = F.size("shared")
        prefix_length = n_shared - _overlap_lower_bound(self.threshold) + col("matches")
        return (
            classes.withColumns(
                {"n_shared": n_shared, "prefix": F.slice("shared", 1, prefix_length)}
            )
            .select("*", posexplode("prefix").alias("place", "shingle"))
            .withColumn("position", expr("size - n_shared + place"))
            .select(
                "shingle",
                "id",
                "size",
                "n_shared",
                "matches",
                "position",
                "group",
                "parity",
            )
        )

    def _verified(self, pairs: DataFrame, has_all_matches: bool = True) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold.

        Each row of ``pairs`` holds two postings, ``x`` and ``y``, for the same shingle.
        """
        x, y = col("x"), col("y")
        threshold = self.threshold
        min_overlap = _required_overlap(x["size"], y["size"], threshold)
        min_matches = least(x.matches, y.matches)
        candidates = (
            pairs.where(min_overlap <= least(x.n_shared, y.n_shared))
            .where(x.position < x["size"] - min_overlap + min_matches)
            .where(y.position < y["size"] - min_overlap + min_matches)
            .groupBy(least(x.id, y.id).alias("a"), greatest(x.id, y.id).alias("b"))
            .agg(
                (F.count("*") >= (F.min(min_matches) if has_all_matches else 1)).alias(
                    "has_enough"
                )
            )
            .where("has_enough")
        )
        for side in "ab":
            sets = self.classes.select("id", "size", "shared")
            candidates = candidates.join(
                sets.toDF(side, f"size_{side}", f"shared_{side}"), side
            )
        intersection_size = evaluate_once(
            F.size(array_intersect("shared_a", "shared_b"))
        )
        overlap = col("common")
        union_size = col("size_a") + col("size_b") - col("common")
        return stored(
            candidates.withColumn("common", intersection_size)
            .where(
                overlap.cast("bigint") * threshold.denominator
                >= union_size * threshold.numerator
            )
            .select("a", "b", (overlap / union_size).alias("similarity"))
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Drop near duplicates, keeping the document with the lowest id in each connected component.

    Rows with no words or a null id never match and are retained. Rows with the same id and text
    are deduplicated.
    """
    components = JaccardJoin.of(docs, threshold, shingle_words).components()
    duplicates = components.where("doc_id != component_id").select("doc_id")
    return docs.join(duplicates, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )


def _required_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap for two sets of the given sizes to meet the threshold."""
    ratio = threshold / (1 + threshold)
    return ceil_div((size + other_size) * ratio.numerator, ratio.denominator)


def _overlap_lower_bound(threshold: Fraction) -> Column:
    """Return a lower bound on the overlap between a set and any similar set."""
    return ceil_div(col("size") * threshold.numerator, threshold.denominator)


def _optimal_prefix_matches(threshold: Fraction) -> Column:
    """Return the number of prefix matches m that minimizes a set's join and verification cost.

    Each prefix shingle joins with one posting per other document that contains it. A candidate
    needs m matching postings, so there are at most postings / m candidates to verify.
    """
    min_overlap = _overlap_lower_bound(threshold)
    base_length = F.size("counts") - min_overlap

    def count_postings(start: Column, n_shingles: Column) -> Column:
        counts = F.slice("counts", start, n_shingles)
        return aggregate(counts, lit(0.0), lambda acc, count: acc + count - 1)

    def estimate_cost(base_cost: Column, m: Column) -> Column:
        cost = (base_cost + count_postings(base_length + 1, m)) * (
            1 + col("size") / _SHINGLES_PER_ENTRY / m
        )
        return struct(cost.alias("cost"), m.alias("m"))

    m_values = sequence(
        lit(1), least(min_overlap, lit(_MAX_PREFIX_MATCHES)).cast("int")
    )
    costs = let(
        count_postings(lit(1), base_length),
        lambda base: transform(m_values, lambda m: estimate_cost(base, m)),
    )
    return array_min(costs)["m"]


def _posting_struct(*extra_cols: str) -> Column:
    return struct("id", "size", "n_shared", "matches", "position", *extra_cols)


def _pair_with_leaders(postings: DataFrame) -> DataFrame:
    """Pair each posting with its list's leader, the set with the lowest ratio of rarer shingles."""
    rank = struct(col("position") / col("size"), "id")
    leaders = stored(
        postings.groupBy("shingle")
        .agg(
            min_by(_posting_struct(), rank).alias("y"), F.count("*").alias("n_entries")
        )
        .where("n_entries > 1")
    )
    pairs = postings.select("shingle", _posting_struct().alias("x")).join(
        leaders, "shingle"
    )
    return pairs.where("x.id != y.id")


def _pair_across_groups(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair postings from different groups within each posting list, emitting each pair once.

    The left side of the join excludes the list's largest group, so that group is never joined with
    itself. Long lists are split into tiles to spread skewed keys across tasks.

    Large groups attract many candidates just below the threshold. Postings that cannot match even
    the smallest set in their list are pruned first, and the parity bitmap filter (Sandes et al.,
    2020) rejects most of the rest during the join.
    """
    list_stats = stored(
        postings.groupBy("shingle", "group")
        .agg(F.count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.min("size").alias("least_size"),
            max_by("group", "count").alias("largest"),
            ceil_div(F.sum("count") - F.max("count"), _TILE).alias("n_rows"),
            ceil_div(F.sum("count"), _TILE).alias("n_columns"),
        )
        .where("n_rows > 0")
    )
    min_overlap = _required_overlap(col("size"), col("least_size"), threshold)
    candidates = stored(
        postings.join(list_stats, "shingle")
        .where(min_overlap <= col("n_shared"))
        .where(col("position") < col("size") - min_overlap + col("matches"))
    )

    def assign_tiles(
        df: DataFrame, alias: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        return df.select(
            "shingle",
            "largest",
            _posting_struct("group", "parity").alias(alias),
            pmod(xxhash64("id"), col(f"n_{hash_axis}s")).alias(hash_axis),
            explode(sequence(lit(0), col(f"n_{replica_axis}s") - 1)).alias(
                replica_axis
            ),
        )

    left = assign_tiles(candidates.where("group != largest"), "x", "row", "column")
    right = assign_tiles(candidates, "y", "column", "row").drop("largest")
    hamming_sql = " + ".join(
        f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(PARITY_WORDS)
    )
    max_overlap = expr(f"(x.n_shared + y.n_shared - ({hamming_sql})) DIV 2")
    return (
        left.join(right, ["shingle", "row", "column"])
        .where("y.group = largest OR x.group < y.group")
        .where(
            max_overlap >= _required_overlap(col("x.size"), col("y.size"), threshold)
        )
    )
