"""Queries that run each corpus operator with its production settings on a full table in `tables_dir`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from quayside.llm.chat import format_conversations, thread_messages
from quayside.llm.decontamination import flag_contamination
from quayside.llm.pages.extraction import extract_main_text, starter_model
from quayside.llm.quality import fit_language_references, evaluate_quality
from quayside.llm.sentence_dedup import remove_repeated_sentences
from quayside.llm.simhash import near_duplicate_groups
from quayside.llm.stages import training_mix
from quayside.llm.suffix_dedup import remove_repeated_bytes
from quayside.llm.tables import load_corpus_table
from quayside.llm.text import null_to_empty
from quayside.llm.token_counts import count_tokens
from quayside.llm.toxicity import fit_toxicity_model, score_toxicity

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7


def _load_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_corpus_table(spark, tables_dir, "documents")


def _n_bytes() -> Column:
    return octet_length(null_to_empty("text")).cast("long").alias("n_bytes")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with its length."""
    pages = extract_main_text(
        load_corpus_table(spark, tables_dir, "pages"), starter_model()
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_load_documents(spark, tables_dir))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return training_mix(_load_documents(spark, tables_dir)).ledger()


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result, using references fitted on the same corpus."""
    docs = _load_documents(spark, tables_dir)
    return evaluate_quality(
        docs.select("doc_id", "text"), fit_language_references(docs)
    ).drop("text")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document removal counts for repeats of at least 100 bytes, and a hash of the remaining bytes."""
    deduplicated = remove_repeated_bytes(_load_documents(spark, tables_dir))
    return deduplicated.select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence. A third of the labels are held out for evaluation."""
    docs = _load_documents(spark, tables_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity_model(
        docs, load_corpus_table(spark, tables_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "neighbours", "cues"
    )


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each conversation as training text, in reply order and with quoted text removed."""
    return format_conversations(
        thread_messages(load_corpus_table(spark, tables_dir, "conversations"))
    )


def contamination_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the first match as evidence."""
    docs = _load_documents(spark, tables_dir).select("doc_id", "text")
    return flag_contamination(
        docs, load_corpus_table(spark, tables_dir, "benchmark")
    ).drop("text")


def repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document with duplicate sentence spans removed, and the number of sentences removed."""
    deduplicated = remove_repeated_sentences(_load_documents(spark, tables_dir))
    n_removed = size("removed_sentences").cast("long").alias("n_removed")
    return deduplicated.select(
        "doc_id", "n_sentences", n_removed, col("kept_text").alias("text")
    )


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents that exceed the context window. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    with_counts = count_tokens(_load_documents(spark, tables_dir), tokenizer_file)
    return with_counts.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
