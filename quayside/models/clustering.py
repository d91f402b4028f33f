"""Commodity clustering by yearly trend and similarity search by supplier mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from quayside.operators.marts import TOTAL, commodity_weights
from quayside.operators.similarity import (
    nearest_neighbours,
    build_sparse_vectors,
    l2_normalise,
)
from quayside.runtime.scratch import materialise


def similar_commodities(
    silver: DataFrame, k: int = 5, orders: int = 8, bucket_rows: int = 32
) -> DataFrame:
    """Find each commodity's `k` nearest neighbours by supplier-mix cosine similarity, a proxy for shared supply risk.

    The search is approximate: commodities are sorted in several `orders` and compared in buckets of
    `bucket_rows`, so some neighbours may be missed. Increasing either improves recall, and runtime stays linear.
    """
    supplier_vectors = build_sparse_vectors(
        commodity_weights(silver, "country"), "commodity", "country", TOTAL
    )
    neighbours = nearest_neighbours(supplier_vectors, k, orders, bucket_rows).select(
        "id", "rank", "other", "similarity"
    )
    return neighbours.toDF(
        "commodity", "similarity_rank", "other_commodity", "similarity"
    )


def cluster_commodity_trends(
    silver: DataFrame, clusters: int = 8, starts: int = 3, seed: int = 1
) -> DataFrame:
    """Cluster commodities by the trend of their yearly totals, independent of scale.

    Profiles are L2-normalised and clustered with k-means, keeping the lowest-cost model of `starts` runs.
    `distance` is the Euclidean distance to the centroid of the commodity's cluster.
    """
    yearly_vectors = build_sparse_vectors(
        commodity_weights(silver, "yearnum"), "commodity", "yearnum", TOTAL
    )
    unit_vectors = materialise(l2_normalise(yearly_vectors), "shapes")
    years = sorted(
        year
        for (year,) in unit_vectors.select(explode("features")).distinct().collect()
    )
    if not years:
        return unit_vectors.select("id", lit(0), lit(0.0)).toDF(
            "commodity", "cluster_id", "distance"
        )

    by_year = unit_vectors.select(
        col("id").alias("commodity"),
        map_from_arrays("features", "weights").alias("shares"),
    )
    profile = transform(
        lit(years), lambda year: zeroifnull(try_element_at("shares", year))
    )
    profiles = materialise(
        by_year.select("commodity", profile.alias("profile")), "profiles"
    )
    profiles = profiles.withColumn("features", array_to_vector(col("profile")))

    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=clusters, maxIter=50, tol=1e-3, solver="row", predictionCol="cluster_id"
    )
    models = (k_means.setSeed(seed + run).fit(profiles) for run in range(starts))
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        profiles
    )

    centroids = clustered.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda value, mean: (value - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one centroid per cluster, regardless of data size.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "commodity", "cluster_id", distance.alias("distance")
    )
