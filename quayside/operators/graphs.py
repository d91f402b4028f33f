"""Algorithms for graphs of arbitrary depth. Each takes about log(n) iterations and handles cycles.

Every iteration is materialised to truncate lineage. Joins on high-degree nodes are salted, so that no
task gets much more than `rows_per_task` rows for a single node.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from quayside.operators.joins import ROWS_PER_TASK, spread_join
from quayside.runtime.scratch import (
    materialise,
    materialise_with_metric,
    materialise_and_clean_up,
)


def chain_ends(edges: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Resolve each `node` to the terminal `target` of its chain using pointer jumping.

    `edges` must have at most one `target` per `node`. Nodes whose chain leads to a cycle are excluded.
    """

    def resolve_chains() -> DataFrame:
        initial_state = edges.select("node", "target", lit(False).alias("ended"))
        state, num_nodes = materialise_with_metric(initial_state, "chains", count("*"))
        num_resolved, prev_resolved = 0, -1
        while prev_resolved < num_resolved < num_nodes:
            prev_resolved = num_resolved
            hops = state.toDF("target", "beyond", "ended_beyond")
            updated = spread_join(
                state,
                hops,
                ["target"],
                "left",
                rows_per_task=rows_per_task,
                rows_per_key=num_nodes,
            )
            updated = updated.select(
                "node",
                coalesce("beyond", "target"),
                coalesce("ended_beyond", lit(True)),
            )
            state, num_resolved = materialise_with_metric(
                updated.toDF(*state.columns), "chains", count_if("ended")
            )
        return state.filter("ended").select("node", "target")

    return materialise_and_clean_up(edges.sparkSession, "chain-ends", resolve_chains)


def _relabel_nodes(
    df: DataFrame,
    column: str,
    leaders: DataFrame,
    join: Callable[..., DataFrame] = spread_join,
) -> DataFrame:
    """Replace each node in `column` with its representative from `leaders`, if it has one."""
    joined = join(df, leaders.toDF(column, "_leader"), [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(df.columns)


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    without_self_loops = edges.filter(col("node") != col("target"))
    undirected = without_self_loops.select(
        least("node", "target").alias("node"),
        greatest("node", "target").alias("target"),
    )
    return materialise_with_metric(undirected.distinct(), "edges", count("*"))


def connected_components(
    edges: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each `node` connected to another with its `component`, identified by a representative node.

    Edges are treated as undirected. Each iteration merges every node into its lowest-hash neighbour,
    which shrinks the graph by a constant factor on average, regardless of topology. This is randomised
    contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """

    def contract_graph() -> DataFrame:
        graph, num_edges = _distinct_edges(edges)
        contractions = []
        while num_edges:
            join = partial(
                spread_join, rows_per_task=rows_per_task, rows_per_key=num_edges + 1
            )
            incident_edges = graph.select(
                explode(array("node", "target")).alias("member"), "node", "target"
            )
            candidates = incident_edges.select(
                "member", explode(array("node", "target")).alias("choice")
            )
            node_hash = xxhash64(lit(len(contractions)), "choice")
            leaders = materialise(
                candidates.groupBy("member").agg(
                    min_by("choice", node_hash).alias("leader")
                ),
                "leaders",
            )
            contractions.append((leaders.toDF("node", "component"), join))
            graph, num_edges = _distinct_edges(
                _relabel_nodes(
                    _relabel_nodes(graph, "node", leaders, join),
                    "target",
                    leaders,
                    join,
                )
            )
        labels = (
            contractions.pop()[0] if contractions else graph.toDF("node", "component")
        )
        for leaders, join in reversed(contractions):
            labels = _relabel_nodes(leaders, "component", labels, join)
        return labels

    return materialise_and_clean_up(edges.sparkSession, "components", contract_graph)


def _pointer_jumping_links(
    edges: DataFrame, rows_per_task: int
) -> tuple[list[DataFrame], DataFrame | None]:
    """Return jump tables for 1, 2, 4, ... hops until every path ends or cycles, plus any nodes on cycles."""
    jump_tables, prev_num_targets = [], None
    while True:
        jump_table, num_edges = materialise_with_metric(edges, "stride", count("*"))
        targets = jump_table.select(col("target").alias("node")).distinct()
        num_targets = num_edges and targets.count()
        if num_targets in (0, prev_num_targets):
            return jump_tables, targets if num_targets else None
        jump_tables.append(jump_table)
        prev_num_targets = num_targets
        hops = jump_table.toDF("node", "halfway"), jump_table.toDF("halfway", "target")
        edges = spread_join(
            *hops, ["halfway"], rows_per_task=rows_per_task, rows_per_key=num_edges
        ).drop("halfway")


def roll_up_hierarchy(
    amounts: DataFrame,
    edges: DataFrame,
    keys: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the amounts of each `node` to each of its ancestors exactly once, grouped by `keys`.

    `edges` must have at most one `target` per `node`; the other columns of `amounts` are summed. Sums propagate
    by 1, 2, 4, ... hops, so no iteration holds more rows than the result, regardless of tree depth.
    A cycle is collapsed into a single node, and all its members get the same total.
    """
    jump_tables, cycle_nodes = _pointer_jumping_links(edges, rows_per_task)
    if cycle_nodes is not None:
        cycles = connected_components(edges.join(cycle_nodes, "node"), rows_per_task)
        forest = _relabel_nodes(
            edges.join(cycle_nodes, "node", "left_anti"), "target", cycles
        )
        totals = roll_up_hierarchy(
            _relabel_nodes(amounts, "node", cycles), forest, keys, rows_per_task
        )
        return _relabel_nodes(
            materialise(totals, "totals"), "node", cycles.select("component", "node")
        )

    sums = [F.sum(name).alias(name) for name in amounts.drop("node", *keys).columns]
    totals = amounts.groupBy("node", *keys).agg(*sums)
    for jump_table in jump_tables:
        propagated = totals.join(jump_table, "node", "left").withColumn(
            "node", explode(array("node", "target"))
        )
        totals = propagated.dropna(subset="node").groupBy("node", *keys).agg(*sums)
    return totals
