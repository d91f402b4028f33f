"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated once per allowed epoch. A document's virtual
finish time is its source's cumulative word count (inclusive) divided by the source's weight. Scheduling
documents in that order keeps every prefix of the mix proportional, and an exhausted source's share is
redistributed to the others. All running sums are range-partitioned, so no source is confined to a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    size,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.documents import KEY, select_with_key, join_document_results
from quayside.llm.text import words
from quayside.operators.joins import null_safe_join, spread_join
from quayside.operators.running import running_sums
from quayside.runtime.scratch import (
    materialise,
    materialise_with_metric,
    materialise_and_clean_up,
)

Weights = Mapping[str | None, float] | Sequence[float]

_ENTRY = (*KEY, "source")


@dataclass(frozen=True)
class Mix:
    """A planned mix of `docs`.

    `sizes` has each row's `size` in words. `targets` has each source's `weight`, `source_size` and
    `target`. `schedule` has one row per scheduled document and `epoch`, with its 1-based `position`.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return the mixed documents, one row per scheduled occurrence, with `epoch` and `position`."""
        scheduled_df = self.schedule.select(*_ENTRY, "epoch", "position")
        extra_join_keys = {"source": col("source")}
        return join_document_results(
            self.docs,
            scheduled_df,
            lambda entry: entry.dropFields(*_ENTRY),
            "inner",
            extra_join_keys,
        )

    def ledger(self) -> DataFrame:
        """Return each input row's `doc_id`, `size` and words `taken`, with its source's `source_size` and `target`."""
        counts_df = self.schedule.groupBy(*_ENTRY).agg(count("*").alias("times"))
        joined_df = null_safe_join(
            spread_join(self.sizes, self.targets, ["source"]), counts_df, _ENTRY, "left"
        )
        words_taken = col("size") * zeroifnull("times")
        return joined_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
            "source",
        )


def _with_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_by_source = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(weight_by_source)).cast("array<string>"),
            lit(list(weight_by_source.values())),
        )
        weight = when(isnull("source"), weights.get(None)).otherwise(
            try_element_at(weight_map, "source")
        )
        return sources_df.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked_df = running_sums(
        sources_df, [], [asc_nulls_last("source")], {"rank": lit(1)}
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked_df.select(*sources_df.columns, weight.alias("weight"))


def _compute_targets(
    sizes_df: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count, ignoring document boundaries."""
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = materialise(_with_source_weights(sources_df, weights), "sources")
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    # Sources are exhausted in this order. Assuming any prefix is exhausted gives a lower bound on the virtual
    # time at which the budget is spent. The bound is exact for the correct prefix, so take the maximum.
    exhaustion_order = [capacity / weight, "source"]
    cumulative_df = running_sums(
        sources_df.filter(weight > 0),
        [],
        exhaustion_order,
        {"dry": capacity, "gone": weight},
    )
    active_weight = col("gone_total") - col("gone") + weight
    end_time = cumulative_df.agg(
        F.max((budget - (col("dry") - capacity)) / active_weight)
    ).first()[0]
    return sources_df.withColumn(
        "target", least(capacity.cast("double"), weight * (end_time or 0.0))
    )


def _build_schedule(
    sizes_df: DataFrame,
    targets_df: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    weighted_df = spread_join(
        sizes_df.filter("size > 0"), targets_df.filter("weight > 0"), ["source"]
    )
    entries_df = weighted_df.groupBy(*_ENTRY, "weight").agg(F.sum("size").alias("size"))
    queued_df = entries_df.withColumn(
        "epoch", explode(sequence(lit(1), lit(max_epochs)))
    )
    queued_df = queued_df.withColumn("lot", xxhash64(lit(seed), "epoch", *KEY))
    queued_df = running_sums(
        queued_df, ["source"], ["epoch", "lot", *KEY], {"queued": col("size")}
    )
    finish_time = (col("queued") / col("weight")).alias("finish")
    finish_times_df = materialise(
        queued_df.select(*_ENTRY, "epoch", "size", finish_time), "finish-times"
    )
    scheduled_df = running_sums(
        finish_times_df,
        [],
        ["finish", "source"],
        {"position": lit(1), "spent": col("size")},
    )
    return scheduled_df.filter(col("spent") <= budget).select(
        *finish_times_df.columns, "position"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Plan a mix of whole documents with at most `budget_share` times the total word count of `docs`.

    `weights` maps each `source` to its weight (0 if missing), or is a list assigned round-robin to
    the sources, in code point order with nulls last. No document is scheduled more than
    `max_epochs` times, and each source comes within about one document of its target.

    A null source is treated like any other. Documents without words are never scheduled. Duplicate
    rows all count and are scheduled together at one position. Ties in finish time are broken by
    source, and the same `seed` gives the same mix regardless of partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "A mix needs weights and a budget that are not negative, and at least one epoch"
        )
    spark = docs.sparkSession
    word_counts_df = select_with_key(
        docs, "doc_id", "source", size(words("text")).cast("long").alias("size")
    )
    sizes_df, total_words = materialise_with_metric(
        word_counts_df, "sizes", coalesce(F.sum("size"), lit(0))
    )
    budget = float(budget_share * total_words)
    targets_df = materialise_and_clean_up(
        spark,
        "targets",
        lambda: _compute_targets(sizes_df, weights, budget, max_epochs),
    )
    schedule_df = materialise_and_clean_up(
        spark,
        "schedule",
        lambda: _build_schedule(sizes_df, targets_df, budget, max_epochs, seed),
    )
    return Mix(docs, sizes_df, targets_df, schedule_df)
