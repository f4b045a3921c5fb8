"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor costs only part of one
iteration. No iteration joins a node to all of its ancestors or all members of its component.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.operators.joins import lookup_join
from reqsync.operators.shape import map_columns
from reqsync.workspace import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the two-column `edges` to `root`, the smallest node in its component.

    Roots are omitted from the output. Implements the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    graph = map_columns(
        edges, high=F.greatest(*edges.columns), low=F.least(*edges.columns)
    )
    graph = materialize(graph.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(graph):
        graph = replace_materialized(graph, _small_star(_large_star(graph)))
    return map_columns(graph, node="high", root="low")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "high", "low", "low", "high")
    return edges.select(both_directions.alias("node", "neighbour"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("least")).toDF("low", "least")
    )
    return map_columns(
        lookup_join(edges, min_neighbours, "low"),
        "high",
        low=F.coalesce("least", "low"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return map_columns(
        lookup_join(edges, min_neighbours, "high"), high=new_high, low="least"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("neighbours"))
        .filter((F.col("least") < F.col("node")) & (F.col("neighbours") > 1))
        .isEmpty()
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the `root` and `depth` of each `node` by following `parent` pointers.

    `parents` has one row per node; a parent need not have its own row. Nodes without a parent are
    omitted. `root` and `depth` are null for nodes that are in, or lead to, a cycle.
    """
    edges = parents.filter(F.col("parent").isNotNull())
    state = materialize(
        map_columns(
            edges,
            "node",
            root="parent",
            depth=F.lit(1).cast("long"),
            ended=F.lit(False),
        )
    )
    prev_unresolved, unresolved = None, state.count()
    # Each iteration resolves at least the shortest path, so no progress means only cycles remain.
    while unresolved not in (0, prev_unresolved):
        ancestors = map_columns(
            state, root="node", ahead=F.struct("root", "depth", "ended")
        )
        updated = map_columns(
            lookup_join(state.filter(~F.col("ended")), ancestors, "root"),
            "node",
            root=F.coalesce("ahead.root", "root"),
            depth=F.col("depth") + F.coalesce("ahead.depth", F.lit(0)),
            ended=F.coalesce("ahead.ended", F.lit(True)),
        )
        state = replace_materialized(state, state.filter("ended").unionByName(updated))
        prev_unresolved = unresolved
        unresolved = state.filter(~F.col("ended")).count()
    is_resolved = F.col("ended")
    return map_columns(
        state,
        "node",
        root=F.when(is_resolved, F.col("root")),
        depth=F.when(is_resolved, F.col("depth")),
    )


def subtree_totals(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Add `total_<weight>` for each weight column: its sum over a `node` and all descendants.

    `nodes` has one row per node, and every `parent` is either null or a listed node. Nodes in a
    cycle are mutually reachable, so they share one total that counts each node once.
    """
    nodes = materialize(nodes)
    state = nodes.join(_sum_by_pointer_jumping(nodes, weight_cols), "node")
    cycle_nodes = map_columns(state.filter("in_loop"), parent="node", loop="least")
    cycle_aggs = [
        F.sum(
            F.when(F.col("in_loop"), F.col(weight)).otherwise(F.col(f"total_{weight}"))
        ).alias(f"loop_{weight}")
        for weight in weight_cols
    ]
    cycle_totals = (
        lookup_join(state, cycle_nodes, "parent", "inner")
        .groupBy("loop")
        .agg(*cycle_aggs)
    )
    labelled = state.withColumn("loop", F.when(F.col("in_loop"), F.col("least")))
    totals = {f"total_{w}": F.coalesce(f"loop_{w}", f"total_{w}") for w in weight_cols}
    return map_columns(
        lookup_join(labelled, cycle_totals, "loop"), *nodes.columns, **totals
    )


def _sum_by_pointer_jumping(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Compute totals for nodes outside cycles, and label `in_loop` nodes with the cycle's minimum.

    After k iterations, a node's total covers descendants fewer than 2**k edges away, `jump` is its
    ancestor 2**k edges up, and `least` is the smallest node on that path. The set of jump targets
    shrinks with each iteration until only nodes in cycles remain.
    """
    totals = {f"total_{weight}": weight for weight in weight_cols}
    state = map_columns(nodes, "node", jump="parent", least="node", **totals)
    prev_target_count = None
    while True:
        descendant_totals = state.groupBy(F.col("jump").alias("node")).agg(
            F.struct(*(F.try_sum(total).alias(total) for total in totals)).alias(
                "below"
            )
        )
        ancestors = map_columns(state, jump="node", above=F.struct("jump", "least"))
        next_state = map_columns(
            lookup_join(
                state.join(descendant_totals, "node", "left"), ancestors, "jump"
            ),
            "node",
            jump="above.jump",
            least=F.least("least", "above.least"),
            least_fell=F.col("above.least") < F.col("least"),
            in_loop=F.col("below").isNotNull(),
            **{t: F.try_add(t, F.coalesce(f"below.{t}", F.lit(0))) for t in totals},
        )
        state = replace_materialized(state, next_state)
        target_count, changed_count = (
            state.filter("in_loop").agg(F.count("*"), F.count_if("least_fell")).first()
        )
        if target_count in (0, prev_target_count) and not changed_count:
            return state.select("node", "in_loop", "least", *totals)
        prev_target_count = target_count
