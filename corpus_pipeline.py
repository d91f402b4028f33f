"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix."""

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import stages
from quayside.llm.tables import load_corpus_table
from quayside.runtime.scratch import materialise_and_clean_up

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.decontaminate),
    ("source_mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` table in `sf_dir`.

    Each result is written as Parquet under `spark.checkpoint.dir` and read back for the next stage, so
    losing an executor reruns at most one stage's tasks. Intermediate tables are cleaned up after each stage.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_and_clean_up(spark, name, lambda: stage(spark, docs, sf_dir))
    return docs
