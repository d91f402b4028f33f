"""Reports over the commodity catalogue: rankings, hierarchy rollups and families."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, explode, lit, rint

from quayside.functions.numbers import is_positive, round_measure
from quayside.operators.graphs import connected_components, roll_up_hierarchy
from quayside.operators.joins import spread_join
from quayside.operators.marts import TOTAL, commodity_totals
from quayside.operators.running import running_sums
from quayside.runtime.scratch import materialise


def commodity_pareto(silver: DataFrame) -> DataFrame:
    """Rank commodities by value and compute their cumulative share of imports.

    Totals are summed in whole hundredths to avoid floating-point error, so the share ends at exactly 1.
    """
    totals = commodity_totals(silver).filter(is_positive(TOTAL))
    measures = {"value_rank": lit(1), "hundredths": rint(col(TOTAL) * 100)}
    ranked = running_sums(totals, [], [desc(TOTAL), "commodity"], measures)
    share = col("hundredths") / col("hundredths_total")
    return ranked.select(
        "commodity", TOTAL, "value_rank", share.alias("cumulative_share")
    )


def commodity_tree_rollup(
    silver: DataFrame, commodities: DataFrame, by: Sequence[str] = ("yearnum",)
) -> DataFrame:
    """Roll up yearly totals from leaf commodities to their ancestors, excluding subtotal rows.

    Only rows for leaf nodes are counted, once per ancestor even if the hierarchy contains cycles.
    """
    catalogue = commodities.select("commodity_id", "parent_id").toDF("node", "target")
    parents = catalogue.select(col("target").alias("node")).distinct()
    leaves = catalogue.join(parents, "node", "left_anti")
    internal_nodes = catalogue.join(parents, "node", "left_semi")
    node_totals = silver.groupBy(col("commodity_id").alias("node"), *by).agg(
        lit(1).cast("long").alias("leaf_count"),
        count("*").alias("fact_rows"),
        F.sum("foodvalue").alias(TOTAL),
    )
    leaf_totals = materialise(node_totals.join(leaves, "node"), "lines")
    contributions = (
        leaf_totals.withColumn("node", col("target"))
        .drop("target")
        .dropna(subset="node")
    )
    ancestor_totals = roll_up_hierarchy(
        contributions, internal_nodes.dropna(), by
    ).join(catalogue, "node", "left_semi")
    totals = leaf_totals.drop("target").unionByName(ancestor_totals)
    return totals.withColumnRenamed("node", "commodity_id").withColumn(
        TOTAL, round_measure(TOTAL)
    )


def commodity_families(commodities: DataFrame, recodes: DataFrame) -> DataFrame:
    """Group renamed, split or merged commodities into families, each identified by its smallest id."""
    edges = recodes.select("old_commodity_id", "new_commodity_id").toDF(
        "node", "target"
    )
    components = connected_components(edges)
    families = components.groupBy("component").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    members = spread_join(components, families, ["component"])
    recoded_nodes = edges.select(
        explode(array("node", "target")).alias("node")
    ).dropna()
    all_nodes = recoded_nodes.union(commodities.select("commodity_id")).distinct()
    return all_nodes.join(members, "node", "left").select(
        col("node").alias("commodity_id"),
        coalesce("family_id", "node").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )
