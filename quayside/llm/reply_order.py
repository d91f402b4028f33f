"""Depth-first ordering of messages in reply trees of any size or depth.

Most messages reply to the previous one. A run of such messages forms a branch, which is contiguous in
the result. Only the much smaller tree of branches is therefore traversed, in a logarithmic number of passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, zeroifnull

from quayside.operators.graphs import roll_up_hierarchy
from quayside.operators.joins import spread_join
from quayside.operators.running import running_sums
from quayside.runtime.scratch import materialise, materialise_with_metric


def _sum_ancestor_offsets(edges: DataFrame) -> DataFrame:
    """Add the offsets of all ancestors to each `node`'s `offset`, using pointer jumping along `target`."""
    while True:
        edges, n_unresolved = materialise_with_metric(edges, "offsets", count("target"))
        if not n_unresolved:
            return edges.drop("target")
        next_hops = edges.toDF("target", "beyond", "further")
        updated = spread_join(
            edges.filter("target IS NOT NULL"),
            next_hops,
            ["target"],
            "left",
            rows_per_key=n_unresolved,
        )
        updated = updated.select(
            "node", "beyond", col("offset") + zeroifnull("further")
        )
        edges = edges.filter("target IS NULL").union(updated)


def _branch_offsets(messages: DataFrame, n_forks: int) -> DataFrame:
    """Return the offset from `place` to depth-first position for each branch except a conversation's root branch."""
    branches = messages.groupBy("node").agg(
        count("*").alias("size"),
        F.min("place").alias("head"),
        F.min("parent").alias("place"),
    )
    branches = materialise(
        branches.withColumn("conv_id", col("node.conv_id")), "branches"
    )
    parents = messages.select("conv_id", "place", col("node").alias("target"))
    forks = spread_join(
        branches.drop("size").filter("place > 0"),
        parents,
        ["conv_id", "place"],
        rows_per_key=n_forks,
    )
    forks = materialise(forks, "forks")
    subtrees = materialise(
        roll_up_hierarchy(
            branches.select("node", "size"), forks.select("node", "target")
        ),
        "subtrees",
    )
    # Child branches come after their entire parent branch, latest fork point first.
    sibling_order = [desc("place"), "head"]
    forks = running_sums(
        forks.join(subtrees, "node"),
        ["target"],
        sibling_order,
        {"through": col("size")},
    )
    forks = spread_join(
        forks,
        branches.selectExpr("node AS target", "size AS trunk"),
        ["target"],
        rows_per_key=n_forks,
    )
    start_offsets = _sum_ancestor_offsets(
        forks.selectExpr("node", "target", "trunk + through - size AS offset")
    )
    return start_offsets.join(branches, "node").selectExpr(
        "node", "offset - head + 1 AS offset"
    )


def with_depth_first_position(replies: DataFrame) -> DataFrame:
    """Add each message's 1-based depth-first `position` within its `conv_id`.

    `place` is the message's 1-based sequence number in its conversation, without gaps. `parent` is the
    `place` of the earlier message it replies to, or 0 for the first message.
    """
    is_fork = col("parent") != col("place") - 1
    replies, n_forks = materialise_with_metric(replies, "replies", count_if(is_fork))
    if not n_forks:
        return replies.withColumn("position", col("place"))
    with_branches = running_sums(
        replies, ["conv_id"], ["place"], {"branch": is_fork.cast("int")}
    )
    with_branches = materialise(
        with_branches.withColumn("node", struct("conv_id", "branch")), "branched"
    )
    with_offsets = spread_join(
        with_branches, _branch_offsets(with_branches, n_forks), ["node"], "left"
    )
    return with_offsets.select(
        *replies.columns, (col("place") + zeroifnull("offset")).alias("position")
    )
