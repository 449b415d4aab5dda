"""Cluster similar sets from candidate buckets without comparing all pairs in a bucket.

Each member of a bucket is first compared with the bucket's most central member, which clusters
near-duplicates at linear cost. Looser clusters have no such centre, so their members are compared
with a randomly sampled member of each bucket, iterating as long as groups keep merging quickly.
Buckets that still span several groups go through an exact prefix filter, which pairs two sets only
if they share one of their rarest elements and could still reach the required overlap. Bucket sizes
are not capped, and no link within a bucket is lost.
"""

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylog.operators.graphs import connected_components
from studylog.operators.lookups import join_aggregate
from studylog.scratch import stage

# A bucket is large if, on average, more than this many of its members are outside a given member's
# group. Sampling continues while each iteration leaves at most this ratio of such pairs unresolved.
# Neither setting affects which links are found.
_LARGE_BUCKET_THRESHOLD = 32
_UNRESOLVED_RATIO = 0.9


def find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return ``(node, bucket)`` rows for multi-member buckets, with each node's ``centrality``."""
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return join_aggregate(members, bucket_sizes, "bucket").select(
        "node", "bucket", centrality.alias("centrality")
    )


def find_similarity_classes(
    shared_buckets: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Assign each linked ``node`` a ``group``: the smallest node in its connected component.

    ``shared_buckets`` is the output of `find_shared_buckets`, and ``sets`` holds the ``members`` of
    each of its nodes. Two nodes are linked if their Jaccard similarity is at least ``threshold``.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    centres = shared_buckets.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("other")
    )
    centre_pairs = stage(
        join_aggregate(shared_buckets, centres, "bucket").filter("node != other")
    )
    components = connected_components(
        _verify_candidate_pairs(centre_pairs, sets, min_jaccard)
    )
    mixed = stage(_find_mixed_bucket_members(centre_pairs, components))
    prev_n_unresolved = math.inf
    n_outside_group = F.col("n_strangers")
    is_large = n_outside_group > _LARGE_BUCKET_THRESHOLD
    for iteration in count():
        n_mixed, n_unresolved = mixed.agg(
            F.count("*"), F.sum(F.when(is_large, n_outside_group))
        ).first()
        if not n_unresolved or n_unresolved > _UNRESOLVED_RATIO * prev_n_unresolved:
            break
        edges = _verify_candidate_pairs(
            _sample_candidate_pairs(mixed.filter(is_large), iteration),
            sets,
            min_jaccard,
        )
        components = connected_components(components.unionByName(edges))
        mixed = stage(_find_mixed_bucket_members(mixed, components))
        prev_n_unresolved = n_unresolved
    if n_mixed:
        unresolved_nodes = mixed.select("node", "group").distinct()
        unresolved_sets = stage(unresolved_nodes.join(sets, "node"), large_rows=True)
        edges = _verify_candidate_pairs(
            _prefix_filter_pairs(unresolved_sets, min_jaccard),
            unresolved_sets,
            min_jaccard,
        )
        components = connected_components(components.unionByName(edges))
    node_groups = components.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("group")
    )
    return node_groups.distinct()


def _meets_similarity_threshold(
    overlap: Column, total_size: Column, min_jaccard: Fraction
) -> Column:
    """Check the Jaccard threshold from two sets' overlap and total size, using exact arithmetic."""
    union_size = (total_size - overlap).cast("long")
    return (
        overlap.cast("long") * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return an edge for each ``(node, other)`` pair whose sets meet the Jaccard threshold."""
    # Aliases, unlike renamed columns, let both joins reuse one shuffle of the sets.
    joined = (
        pairs.select(F.least("node", "other"), F.greatest("node", "other"))
        .toDF("node", "other")
        .distinct()
        .alias("pair")
        .join(sets.alias("own"), F.col("pair.node") == F.col("own.node"))
        .join(sets.alias("their"), F.col("other") == F.col("their.node"))
    )
    overlap = F.size(F.array_intersect("own.members", "their.members"))
    similar_pairs = joined.filter(
        _meets_similarity_threshold(
            overlap, F.size("own.members") + F.size("their.members"), min_jaccard
        )
    )
    return similar_pairs.select(
        F.col("other").alias("high"), F.col("pair.node").alias("low")
    )


def _find_mixed_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``node`` and ``group`` of each member of a ``bucket`` that spans several groups.

    ``n_strangers`` is the number of bucket members outside a given member's group, averaged over
    the bucket.
    """
    labelled = members.join(
        components.withColumnRenamed("high", "node"), "node", "left"
    ).select("bucket", "node", F.coalesce("low", "node").alias("group"))
    group_size = F.col("count").cast("double")
    bucket_stats = (
        labelled.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*"),
            F.sum(group_size) - F.sum(group_size * group_size) / F.sum(group_size),
        )
        .toDF("bucket", "n_groups", "n_strangers")
    )
    return join_aggregate(
        labelled, bucket_stats.filter("n_groups > 1").drop("n_groups"), "bucket"
    )


def _sample_candidate_pairs(members: DataFrame, iteration: int) -> DataFrame:
    """Sample one node per bucket for this iteration and pair it with members of other groups."""
    sample = F.min(
        F.struct(F.xxhash64("bucket", "node", F.lit(iteration)), "node", "group")
    )
    pairs = join_aggregate(
        members, members.groupBy("bucket").agg(sample.alias("drawn")), "bucket"
    )
    cross_group_pairs = pairs.filter(F.col("group") != F.col("drawn.group"))
    return cross_group_pairs.select("node", F.col("drawn.node").alias("other"))


def _prefix_filter_pairs(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Generate cross-group candidate pairs with no false negatives (Xiao et al., 2008).

    Elements are ordered rarest first, and those found in only one group are dropped. The overlap of
    two sets is bounded by the number of elements each has remaining (``left``), counting from their
    first common element. Only early elements leave enough, so a passage shared by many sets sorts
    last and generates no pairs.
    """
    elements = sets.select(
        "node",
        "group",
        F.size("members").alias("size"),
        F.explode("members").alias("member"),
    )
    cross_group_elements = (
        elements.groupBy("member")
        .agg(
            F.count("*").alias("n_sets"),
            (F.min("group") != F.max("group")).alias("crosses"),
        )
        .filter("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_sets"), "member")
    size, remaining = F.col("size"), F.col("left")
    prefixes = stage(
        join_aggregate(elements, cross_group_elements, "member")
        .select(
            "member",
            "node",
            "group",
            "size",
            F.row_number().over(frequency_window).alias("left"),
        )
        .filter(_meets_similarity_threshold(remaining, size + remaining, min_jaccard))
    )

    # The smaller set of a pair needs a shorter prefix. Join on distinct prefix keys first, since
    # near-duplicates in one group have few of them, then expand only the matched keys to nodes.
    prefix_key = F.struct("member", "group", "size", "left").alias("kind")
    short_prefixes = prefixes.filter(
        _meets_similarity_threshold(remaining, 2 * size, min_jaccard)
    ).select(prefix_key, F.col("node").alias("other"))
    matches = prefixes.join(
        short_prefixes.select("kind").distinct(),
        (F.col("kind.member") == F.col("member"))
        & (F.col("kind.group") != F.col("group"))
        & (F.col("kind.size") <= size)
        & _meets_similarity_threshold(
            F.least("kind.left", remaining), F.col("kind.size") + size, min_jaccard
        ),
    )
    return join_aggregate(short_prefixes, matches.select("kind", "node"), "kind")
