"""Subtree sums and lowest common ancestors in each user's deck hierarchy, using binary lifting.

Instead of a full ancestor list, each node stores its *jumps*: its ancestors 1, 2, 4, 8 and so on
levels up. Any distance is a sum of distinct powers of two, so one join per jump level reaches every
ancestor exactly once.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylog.functions.arithmetic import sum_columns
from studylog.operators.lookups import join_without_broadcast, join_aggregate
from studylog.operators.measures import running_sum
from studylog.operators.windows import add_windows
from studylog.schemas import DECK_KEY
from studylog.scratch import IterationStore, stage

_NODE_KEY = ["user_id", "node"]
_LEVELS_PER_PASS = 3


@dataclass(frozen=True)
class Forest:
    """Materialised ``nodes``, each with at most ``n_jumps`` ancestor pointers in ``jumps``."""

    nodes: DataFrame
    n_jumps: int

    def sum_below(self, rows: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Sum ``value_cols`` over each node's subtree, including the node itself."""

        def propagate_up(sums_df: DataFrame, level: int) -> DataFrame:
            exploded_df = join_without_broadcast(
                sums_df, self.nodes, _NODE_KEY
            ).withColumn("node", _explode_self_and_ancestor(level))
            return exploded_df.groupBy(*_NODE_KEY).agg(*sum_columns(*value_cols))

        return _apply_by_level(
            propagate_up,
            rows.groupBy(*_NODE_KEY).agg(*sum_columns(*value_cols)),
            range(self.n_jumps),
        )

    def in_depth_first_order(self) -> "Forest":
        """Return the forest with each node's per-user depth-first preorder index as ``place``."""
        subtree_sizes = self.sum_below(
            self.nodes.withColumn("size", F.lit(1)), ["size"]
        )
        parent = F.get("jumps", 0)
        children = stage(
            join_without_broadcast(subtree_sizes, self.nodes, _NODE_KEY).select(
                *_NODE_KEY,
                "size",
                parent.isNull().alias("is_top"),
                F.zeroifnull(parent).alias("parent"),
            )
        )
        # In preorder, a node follows its parent and the subtrees of its earlier siblings.
        preorder_df = add_windows(
            children,
            ["user_id", "is_top", "parent"],
            ["node"],
            so_far=running_sum("size"),
        ).select(*_NODE_KEY, (F.col("so_far") - F.col("size") + 1).alias("place"))

        def propagate_down(sums_df: DataFrame, level: int) -> DataFrame:
            sources_df = self.nodes.select(
                "user_id",
                F.col("node").alias("target"),
                _explode_self_and_ancestor(level).alias("node"),
            )
            joined_df = join_aggregate(sources_df, sums_df.hint("merge"), _NODE_KEY)
            by_target = joined_df.groupBy("user_id", "target")
            return by_target.agg(*sum_columns("place")).withColumnRenamed(
                "target", "node"
            )

        preorder_df = _apply_by_level(propagate_down, preorder_df, range(self.n_jumps))
        return Forest(
            stage(join_without_broadcast(self.nodes, preorder_df, _NODE_KEY)),
            self.n_jumps,
        )

    def common_ancestors(self, pairs: DataFrame) -> DataFrame:
        """Set ``node`` to the lowest common ancestor of itself and the node at ``earlier_place``.

        Requires a forest from `in_depth_first_order` and rows that include their node's ``jumps``.
        Rows whose two nodes are in different trees are dropped.
        """
        targets_df = self.nodes.select(
            *_NODE_KEY, F.struct("place", "jumps").alias("target")
        )
        # Jump only if the target follows the earlier node in preorder, and so is below the LCA.
        is_below_lca = F.col("target.place") > F.col("earlier_place")

        def jump_to_ancestor(rows: DataFrame, level: int) -> DataFrame:
            candidate_cols = {
                "from": F.col("node"),
                "node": F.coalesce(F.get("jumps", level), "node"),
            }
            updated_cols = {
                "jumps": F.when(is_below_lca, F.col("target.jumps")).otherwise(
                    F.col("jumps")
                ),
                "node": F.when(is_below_lca, F.col("node")).otherwise(F.col("from")),
            }
            joined_df = join_without_broadcast(
                rows.withColumns(candidate_cols), targets_df, _NODE_KEY
            )
            return joined_df.withColumns(updated_cols).drop("from", "target")

        pairs = _apply_by_level(jump_to_ancestor, pairs, reversed(range(self.n_jumps)))
        return pairs.withColumn("node", F.get("jumps", 0)).dropna(subset=["node"])


def deck_forest(decks: DataFrame) -> tuple[DataFrame, Forest]:
    """Return the deck-to-``node`` mapping and its forest, collapsing each cycle into one root.

    Duplicate decks use their smallest parent ID. A deck whose parent is missing becomes a root.
    """
    edges = decks.groupBy(*DECK_KEY).agg(F.min("parent_id").alias("parent_id"))
    nodes = edges.select(*DECK_KEY, F.col("deck_id").alias("node"))
    walks, n_jumps = _traverse_ancestors(edges, nodes)
    cycle_nodes = (
        walks.select("user_id", F.col("next").alias("node")).dropna().distinct()
    )
    if not cycle_nodes.isEmpty():
        cycle_roots = join_without_broadcast(
            walks, cycle_nodes, _NODE_KEY, "left_semi"
        ).select(*_NODE_KEY, "lowest")
        joined_df = join_without_broadcast(nodes, cycle_roots, _NODE_KEY, "left")
        nodes = stage(
            joined_df.select(*DECK_KEY, F.coalesce("lowest", "node").alias("node"))
        )
        walks, n_jumps = _traverse_ancestors(edges, nodes, without_loops=True)
    return nodes, Forest(walks.select(*_NODE_KEY, "jumps"), n_jumps)


def _traverse_ancestors(
    edges: DataFrame, nodes: DataFrame, *, without_loops: bool = False
) -> tuple[DataFrame, int]:
    """Apply pointer doubling until every node's walk has passed its root or covered its cycle.

    Returns the walks and the number of iterations. Each walk has its ``jumps``, the minimum node ID
    visited (``lowest``) and a ``next`` pointer, which ends up either null or on a cycle.
    """
    parents = nodes.toDF("user_id", "parent_id", "next")
    walks = join_without_broadcast(edges, nodes, list(DECK_KEY)).filter(
        "deck_id = node"
    )
    next_node = F.nullif("next", "node") if without_loops else F.col("next")
    store = IterationStore()
    prev_n_endpoints = None
    n_jumps = 0
    walks = store.stage(
        join_without_broadcast(walks, parents, ["user_id", "parent_id"], "left").select(
            *_NODE_KEY,
            next_node.alias("next"),
            F.col("node").alias("lowest"),
            F.array().cast("array<long>").alias("jumps"),
        )
    )
    while True:
        walks = store.stage(_double_walks(walks.drop("fell")))
        n_jumps = n_jumps + 1
        n_endpoints, min_decreased = walks.agg(
            F.count_distinct("user_id", "next"), F.bool_or("fell")
        ).first()
        # If the distinct endpoint count is unchanged, all remaining endpoints are on cycles.
        if not n_endpoints or (n_endpoints == prev_n_endpoints and not min_decreased):
            return walks, n_jumps
        prev_n_endpoints = n_endpoints


def _double_walks(walks: DataFrame) -> DataFrame:
    successors_df = walks.select(
        "user_id",
        F.col("node").alias("next"),
        F.struct("next", "lowest").alias("onward"),
    )
    extended_df = join_without_broadcast(
        walks, successors_df, ["user_id", "next"]
    ).select(
        *_NODE_KEY,
        F.col("onward.next"),
        F.least("lowest", "onward.lowest").alias("lowest"),
        F.array_append("jumps", F.col("next")).alias("jumps"),
        (F.col("onward.lowest") < F.col("lowest")).alias("fell"),
    )
    return extended_df.unionByName(
        walks.filter(F.isnull("next")), allowMissingColumns=True
    )


def _apply_by_level(
    transform: Callable[[DataFrame, int], DataFrame],
    rows: DataFrame,
    levels: Iterable[int],
) -> DataFrame:
    """Apply a transform per jump level, materialising periodically to truncate the query plan."""
    store = IterationStore()
    for i, level in enumerate(levels):
        rows = transform(
            store.stage(rows) if i % _LEVELS_PER_PASS == 0 else rows, level
        )
    return rows


def _explode_self_and_ancestor(level: int) -> Column:
    return F.explode(F.array_compact(F.array("node", F.get("jumps", level))))
