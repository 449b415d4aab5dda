"""Graph operators over each user's decks, implemented as iterative joins.

Each iteration shrinks the remaining distances by a factor, so long chains converge quickly. Each
result is checkpointed, replacing the previous one, so a lost executor costs at most one iteration.
A user's rows never have to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylog.operators.lookups import join_aggregate
from studylog.schemas import DECK_KEY
from studylog.scratch import IterationStore


def deck_lineage(decks: DataFrame) -> DataFrame:
    """Return one row per deck with its ``lineage``: the deck followed by its distinct ancestors.

    Duplicate decks use their smallest parent id. A deck whose parent is not listed is a root.
    ``cyclic`` is true when following parents reaches a cycle instead of a root. The lineage of such
    a deck is left incomplete, since the cost of traversing a cycle grows with its length.
    """
    parent_edges = decks.groupBy(*DECK_KEY).agg(F.min("parent_id").alias("next_id"))
    paths = parent_edges.select(
        "*", F.array("deck_id").alias("lineage"), F.lit(False).alias("cyclic")
    )
    is_rooted = F.col("next_id").isNull() & ~F.col("cyclic")
    iteration_store = IterationStore()
    prev_n_rooted = 0
    while True:
        paths = iteration_store.stage(_double_paths(paths))
        n_unresolved, n_rooted = paths.agg(
            F.count("next_id"), F.count_if(is_rooted)
        ).first()
        # Depths are contiguous, so if no new deck reaches a root in this iteration, none ever will.
        if not n_unresolved or n_rooted == prev_n_rooted:
            return paths.withColumn("cyclic", ~is_rooted).drop("next_id")
        prev_n_rooted = n_rooted


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of its next deck, ``next_id`` (pointer jumping)."""
    ancestor_paths = paths.select(
        "user_id",
        F.col("deck_id").alias("next_id"),
        F.struct("next_id", "lineage", "cyclic").alias("above"),
    )
    has_cycle = F.col("above.cyclic") | F.arrays_overlap("lineage", "above.lineage")
    extended = (
        paths.filter(F.col("next_id").isNotNull())
        .join(ancestor_paths, ["user_id", "next_id"], "left")
        .select(
            *DECK_KEY,
            F.when(~has_cycle, F.col("above.next_id")).alias("next_id"),
            F.coalesce(F.array_union("lineage", "above.lineage"), "lineage").alias(
                "lineage"
            ),
            F.coalesce(has_cycle, F.lit(False)).alias("cyclic"),
        )
    )
    return paths.filter(F.col("next_id").isNull()).unionByName(extended)


def connected_components(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest node in its connected component.

    Both the input and the result are edges ``(high, low)`` with ``high > low``; the smallest node
    of a component never appears as ``high``. Any other columns, such as ``user_id``, identify
    separate graphs. This is the alternating large-star and small-star method of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014).
    """
    graph_keys = [name for name in edges.columns if name not in ("high", "low")]
    iteration_store = IterationStore()
    edges = iteration_store.stage(edges.distinct())
    while not _is_star_forest(edges, graph_keys):
        edges = iteration_store.stage(
            _small_star(_large_star(edges, graph_keys), graph_keys)
        )
    return edges


def _large_star(edges: DataFrame, graph_keys: list[str]) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy(*graph_keys, "high").agg(
        F.min("low").alias("lowest")
    )
    joined = join_aggregate(
        edges,
        min_neighbours.withColumnRenamed("high", "low"),
        [*graph_keys, "low"],
        "left",
    )
    return joined.select(*graph_keys, "high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, graph_keys: list[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy(*graph_keys, "high").agg(
        F.min("low").alias("lowest")
    )
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_aggregate(edges, min_neighbours, [*graph_keys, "high"])
        .select(*graph_keys, node.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, graph_keys: list[str]) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.select(
        *graph_keys, F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy(*graph_keys, "node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
