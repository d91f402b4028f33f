"""Supplier recommendations for each commodity, based on co-occurrence of supplier countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, lit, sequence, size

from quayside.operators.joins import spread_join
from quayside.operators.ordering import top_k_per_group
from quayside.operators.running import running_sums
from quayside.operators.similarity import gram_matrix, build_sparse_vectors
from quayside.runtime.scratch import materialise


def recommend_suppliers(
    silver: DataFrame,
    countries: DataFrame,
    last_year: int = 2015,
    k: int = 5,
    damping: float = 0.25,
) -> DataFrame:
    """For each commodity, recommend `k` current countries that did not supply it up to `last_year`.

    A candidate's score is the sum, over existing suppliers, of the share of each one's commodities that the
    candidate also supplies. Scores are divided by the candidate's commodity count to the power `damping`
    to reduce popularity bias. Ties are broken in favour of the more popular country.
    """
    current_countries = countries.filter(col("successor").isNull()).select("country")
    history = silver.filter(
        col("commodity").isNotNull() & (col("yearnum") <= last_year)
    )
    suppliers = materialise(
        history.select("commodity", "country").distinct(), "supplies"
    )
    valid_suppliers = spread_join(
        suppliers, current_countries, ["country"], "left_semi"
    )
    baskets = materialise(
        build_sparse_vectors(valid_suppliers, "commodity", "country", lit(1.0)),
        "baskets",
    )

    cooccurrence = gram_matrix(baskets).toDF("supplier", "country", "shared")
    popularity = cooccurrence.filter("supplier = country").selectExpr(
        "country", "shared AS goods"
    )
    popularity = materialise(
        running_sums(popularity, [], [desc("goods"), "country"], {"place": lit(1)}),
        "ranges",
    )
    pairs = cooccurrence.join(popularity, "country").join(
        popularity.selectExpr("country AS supplier", "goods AS own"), "supplier"
    )
    affinities = pairs.withColumn(
        "vote", col("shared") / col("own") / col("goods") ** damping
    )

    scores = spread_join(
        baskets.select("id", explode("features").alias("supplier")),
        affinities,
        ["supplier"],
    )
    # Popularity fallback for too few candidates: the top `k` + supplier count countries include `k` new ones.
    fallback_ranks = baskets.select(
        "id", explode(sequence(lit(1), k + size("features"))).alias("place")
    )
    candidates = (
        scores.unionByName(
            spread_join(fallback_ranks, popularity, ["place"]), allowMissingColumns=True
        )
        .groupBy(col("id").alias("commodity"), "country", "place")
        .agg(
            F.sum("vote").alias("score"),
            count_if(col("supplier") == col("country")).alias("used"),
        )
        .filter("used = 0")
    )
    ranked = top_k_per_group(
        candidates,
        ["commodity"],
        [F.round("score", 12).desc(), "place"],
        k,
        "suggestion_rank",
    )
    return ranked.select("commodity", "suggestion_rank", "country")
