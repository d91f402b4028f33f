"""Dot products and nearest neighbours of sparse vectors, such as commodities with suppliers as features.

Vectors are grouped into bounded blocks that each task multiplies as matrices, which avoids
shuffling individual pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    col,
    collect_list,
    desc,
    explode,
    floor,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zip_with,
)

from quayside.functions.columns import ColumnOrName, as_column, hash_bucket
from quayside.operators.matrix_blocks import top_k_similar_by_bucket, feature_products
from quayside.operators.ordering import top_k_per_group
from quayside.operators.running import running_sums
from quayside.runtime.scratch import materialise

_LEADING_FEATURES = 3
# Upper bound on the per-feature weight multiplier applied in every ordering except the first.
_MAX_FEATURE_BOOST = 12.0
# Batch buckets together to amortise the fixed overhead of each Python UDF call.
_BUCKETS_PER_BATCH = 64


def build_sparse_vectors(
    entries: DataFrame, key: str, feature: str, weight: ColumnOrName
) -> DataFrame:
    """Return one row per `key`, aliased to `id`, with `features` and `weights` sorted by descending weight.

    `entries` must have one row per key and feature, with features drawn from a dimension such as countries.
    """
    entry = struct(as_column(weight).alias("weight"), col(feature).alias("feature"))
    grouped = entries.groupBy(col(key).alias("id")).agg(
        collect_list(entry).alias("entries")
    )
    ordered = grouped.withColumn("entries", sort_array("entries", asc=False))
    return ordered.select(
        "id",
        col("entries.feature").alias("features"),
        col("entries.weight").alias("weights"),
    )


def gram_matrix(vectors: DataFrame) -> DataFrame:
    """Return the non-zero dot `product` of each (`feature`, `other`) pair, including the diagonal."""
    partials = vectors.drop("id").mapInArrow(
        feature_products, "feature string, other string, product double"
    )
    upper = materialise(
        partials.groupBy("feature", "other").agg(F.sum("product").alias("product")),
        "gram",
    )
    return upper.union(
        upper.filter(col("feature") != col("other")).select(
            "other", "feature", "product"
        )
    )


def _divide_weights(vectors: DataFrame, divisor: Column) -> DataFrame:
    divisors = array_repeat(divisor, size("weights"))
    return vectors.withColumn("weights", zip_with("weights", divisors, try_divide))


def l2_normalise(vectors: DataFrame) -> DataFrame:
    """Scale vectors to unit L2 norm, dividing by the maximum weight first to avoid overflow when squaring."""
    squared_norm = aggregate(
        "weights", lit(0.0), lambda acc, weight: acc + weight * weight
    )
    return _divide_weights(
        _divide_weights(vectors, array_max("weights")), sqrt(squared_norm)
    )


def assign_candidate_buckets(
    unit_vectors: DataFrame, num_orderings: int, bucket_size: int
) -> DataFrame:
    """Assign each vector, once per `order`, to a `bucket` of at most `bucket_size` adjacent vectors.

    Vectors are sorted by their highest-weighted features. Each ordering boosts different features and
    shifts the bucket boundaries, so similar vectors separated in one ordering can share a bucket in another.
    """
    ordering = col("order")

    def boost_feature(weight: Column, feature: Column) -> Column:
        exponent = (
            least(ordering, lit(1)) * hash_bucket([ordering, feature], 1024) / 1024
        )
        return struct(
            (weight * F.pow(lit(_MAX_FEATURE_BOOST), exponent)).alias("weight"),
            feature.alias("feature"),
        )

    features = sort_array(zip_with("weights", "features", boost_feature), asc=False)[
        "feature"
    ]
    copies = unit_vectors.withColumn("order", explode(lit(list(range(num_orderings)))))
    copies = copies.withColumns(
        {
            "leading": F.slice(features, 1, _LEADING_FEATURES),
            "peak": array_max("weights"),
        }
    )
    ranked = running_sums(
        copies, ["order"], ["leading", "peak", "id"], {"place": lit(1)}
    )
    bucket = floor(
        (col("place") - 1 + floor(ordering * bucket_size / num_orderings)) / bucket_size
    )
    return ranked.select(*unit_vectors.columns, ordering, bucket.alias("bucket"))


def nearest_neighbours(
    vectors: DataFrame, k: int = 5, num_orderings: int = 8, bucket_size: int = 32
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours per vector by cosine similarity.

    Returns `id`, `other`, the exact `similarity` and `rank`. Weights must be positive. Each vector is
    compared with fewer than `num_orderings` * `bucket_size` candidates, regardless of table size or
    partitioning. Neighbours that never share a bucket with it are missed.
    """
    buckets = assign_candidate_buckets(
        materialise(l2_normalise(vectors), "vectors"), num_orderings, bucket_size
    )
    batches = buckets.withColumn(
        "batch", floor(col("bucket") / _BUCKETS_PER_BATCH)
    ).groupBy("order", "batch")
    matches = batches.applyInArrow(
        lambda batch: top_k_similar_by_bucket(batch, k),
        "id string, other string, similarity double",
    )
    deduplicated = (
        matches.repartition("id")
        .groupBy("id", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_k_per_group(
        deduplicated, ["id"], [desc("similarity"), "other"], k, "rank"
    )
