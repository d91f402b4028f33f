"""Pipeline stages from raw documents to a training mix, each a function of `(spark, docs, tables_dir)`.

Every stage except mixing preserves its input columns, and all stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.mixing import Mix, plan_mix
from quayside.llm.quality import drop_low_quality, fit_language_references
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.suffix_dedup import remove_repeated_bytes
from quayside.llm.tables import load_corpus_table


def training_mix(docs: DataFrame) -> Mix:
    """Plan a mix with source weights cycling through 3, 1, 2, a budget of 1.5x the corpus and at most two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs, fit_language_references(docs))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each group of near duplicates, exact duplicates and repeated rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Remove passages that occur earlier, update `n_chars`, and drop documents left blank by the removal.

    Rows without a repeated passage are unchanged, including those with null or empty text.
    """
    deduplicated = remove_repeated_bytes(
        docs.select("doc_id", "text", struct(docs["*"]).alias("row"))
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = size("removed_spans") == 0
    remaining = deduplicated.filter(is_unchanged | col("kept_text").rlike(r"\S"))
    return remaining.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `tables_dir`. Null texts are kept."""
    return drop_contaminated(docs, load_corpus_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Return the training mix as one row per document per `epoch` it appears in, with its `position`."""
    return training_mix(docs).documents()
