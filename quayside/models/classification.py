"""Classify new and uncategorised commodities using only their names."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    regexp_extract_all,
    size,
    struct,
    upper,
    when,
    zip_with,
)

from quayside.runtime.scratch import materialise_with_metric

_NUM_HASH_FEATURES = 1 << 16


def name_terms(name_col: str) -> Column:
    """Extract upper-cased word unigrams and bigrams from a name column."""
    words = regexp_extract_all(upper(name_col), lit(r"([\p{L}\p{N}]+)"))
    next_words = F.slice(words, 2, size(words))
    return concat(
        words,
        array_compact(zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b))),
    )


def _labelled_commodities(silver: DataFrame, new_from: int) -> DataFrame:
    """Return each commodity's most frequent category and a training flag (categorised and seen before `new_from`)."""
    category_counts = (
        silver.filter(col("commodity").isNotNull())
        .groupBy("commodity", "category")
        .agg(count("*").alias("rows"), F.min("yearnum").alias("since"))
    )
    top_category = F.min(
        when(col("category").isNotNull(), struct(-col("rows"), "category"))
    )["category"]
    return category_counts.groupBy("commodity").agg(
        top_category.alias("known_category"),
        (top_category.isNotNull() & (F.min("since") < new_from)).alias("trains"),
    )


def classify_commodities(silver: DataFrame, new_from: int = 2016) -> DataFrame:
    """Predict a category for commodities that have none or first appear in the year `new_from` or later.

    A naive Bayes model is trained on the names of all other commodities. Feature hashing keeps the
    model size from growing with the catalogue. Compare with `known_category` to measure accuracy.
    """
    commodities, n_examples = materialise_with_metric(
        _labelled_commodities(silver, new_from), "labels", count_if("trains")
    )
    with_terms = commodities.withColumn("terms", name_terms("commodity"))
    to_classify = with_terms.filter(~col("trains"))
    if not n_examples:
        return to_classify.select(
            "commodity",
            "known_category",
            lit(None).cast("string").alias("predicted_category"),
        )
    model = Pipeline(
        stages=[
            StringIndexer(inputCol="known_category", outputCol="label"),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=0.01),
        ]
    ).fit(with_terms.filter("trains"))
    predicted = get(lit(model.stages[0].labels), col("prediction").cast("int"))
    return model.transform(to_classify).select(
        "commodity", "known_category", predicted.alias("predicted_category")
    )
