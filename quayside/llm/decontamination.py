"""Finding benchmark text in training documents by spaced seeds.

A mask such as `##-####` hashes the tokens under its `#` and ignores the others, so a seed still
matches where a word was swapped. Training seeds are joined with benchmark seeds, and the tokens
around each hit are then compared one by one. Everything runs on built-in functions.
"""

import logging
import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quayside.functions.columns import prevent_inlining, hash_bucket
from quayside.llm.documents import (
    KEY,
    filter_by_keys,
    select_with_key,
    join_document_results,
)
from quayside.llm.text import index_range, tokenize
from quayside.operators.joins import spread_join
from quayside.runtime.scratch import (
    materialise,
    materialise_with_metric,
    materialise_and_clean_up,
)

log = logging.getLogger(__name__)

SEEDS_PER_BROADCAST = 4_000_000


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is `window` consecutive tokens of an item with at most `max_substitutions` replaced.

    The `masks` must be lossless: wherever the substitutions fall, some mask fits between them. An item
    shorter than the window must occur whole and exact, and one shorter than every mask is too
    short to be evidence.
    """

    masks: tuple[str, ...] = ("##-####", "##--#-###")
    window: int = 13
    max_substitutions: int = 2

    def __post_init__(self):
        if not all(
            mask.startswith("#") and mask.endswith("#") and set(mask) <= set("#-")
            for mask in self.masks
        ):
            raise ValueError("A mask consists of # and -, with # at both ends")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"No mask avoids substitutions at {replaced}, so overlaps would be missed"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """For each mask, the token offsets that it hashes."""
        return [
            [offset for offset, sign in enumerate(mask) if sign == "#"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """How many tokens before a seed its overlap can start."""
        return self.window - min(map(len, self.masks))


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """One row per `seed` of each text, with its token `place` and the text's token `hashes`."""
    hashed = texts.withColumn(
        "hashes",
        prevent_inlining(transform(tokenize("text"), lambda token: xxhash64(token))),
    )
    hashes, place = col("hashes"), col("place")
    masked = [
        when(
            place + offsets[-1] < F.size(hashes),
            xxhash64(lit(number), *(hashes[place + at] for at in offsets)),
        )
        for number, offsets in enumerate(seeds.offsets)
    ]
    placed = hashed.drop("text").withColumn(
        "place", explode(index_range(F.size(hashes)))
    )
    return placed.withColumn("seed", explode(array(*masked))).filter(
        col("seed").isNotNull()
    )


def _seed_context(seeds: SpacedSeeds) -> Column:
    """The tokens of all windows that can hold the row's seed, null beyond the ends of the text."""
    return array(
        *(
            get("hashes", col("place") + offset)
            for offset in range(-seeds.reach, seeds.window)
        )
    )


def _match_seeds(
    docs: DataFrame, index: DataFrame, seeds: SpacedSeeds, seeds_per_broadcast: int
) -> DataFrame:
    """The training seeds that the benchmark has too.

    There are more seeds than bytes worth shuffling, so the benchmark's go to the documents instead:
    in blocks of bounded size, with one scan of the documents for each block.
    """
    known, n_known = materialise_with_metric(
        index.select("seed").distinct(), "benchmark-seeds", count("*")
    )
    blocks = max(1, math.ceil(n_known / seeds_per_broadcast))
    training = _explode_seeds(select_with_key(docs, "text"), seeds)

    def hits_in(block: int) -> DataFrame:
        found = training.join(
            broadcast(known.filter(hash_bucket(["seed"], blocks) == block)),
            "seed",
            "left_semi",
        )
        return materialise(
            found.select(*KEY, "place", "seed", _seed_context(seeds).alias("found")),
            "hits",
        )

    return reduce(DataFrame.union, map(hits_in, range(blocks)))


def count_short_items(benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()) -> Row:
    """How many `items` there are, how many are too short for a seed (`unsearched`), and how many `exact_only`."""
    size = col("size")
    shortest = min(map(len, seeds.masks))
    sizes = benchmark.select(F.size(tokenize("text")).alias("size"))
    return sizes.agg(
        count("*").alias("items"),
        count_if(size < shortest).alias("unsearched"),
        count_if(size.between(shortest, seeds.window - 1)).alias("exact_only"),
    ).first()


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    seeds_per_broadcast: int = SEEDS_PER_BROADCAST,
) -> DataFrame:
    """One row per document and `item_id` that overlap, for a `benchmark` of `item_id` and `text`.

    The document has id `doc` and text hash `version`. Its overlaps with the item lie between
    `start_token` and `end_token`, and the closest has `substitutions` replaced tokens. Case, spacing
    and punctuation do not count. A passage that many items share may be credited to the smallest id only.
    A warning gives the counts of `count_short_items` if any item is shorter than the window.
    """
    short = count_short_items(benchmark, seeds)
    if short.unsearched or short.exact_only:
        log.warning(
            "Of %d benchmark items, %d are too short to be searched and %d are found only if exact",
            *short,
        )
    items = _explode_seeds(benchmark.select("item_id", "text"), seeds)
    length = least(F.size("hashes"), lit(seeds.window)).alias("length")
    index = items.groupBy("seed", _seed_context(seeds).alias("wanted"), length).agg(
        F.min("item_id").alias("item_id")
    )
    index = materialise(index, "benchmark-index")

    pairs = spread_join(
        _match_seeds(docs, index, seeds, seeds_per_broadcast), index, ["seed"]
    )
    differs = zip_with(
        "found", "wanted", lambda found, wanted: (found != wanted).cast("int")
    )
    windows = pairs.withColumn("differs", differs).withColumn(
        "shift", explode(index_range(lit(seeds.reach + 1)))
    )
    # A window that runs past the end of either text sums to null.
    replaced = aggregate(
        F.slice("differs", col("shift") + 1, col("length")),
        lit(0),
        lambda n, one: n + one,
    )
    allowed = when(col("length") == seeds.window, seeds.max_substitutions).otherwise(0)
    start = col("place") - seeds.reach + col("shift")
    return (
        windows.withColumn("replaced", replaced)
        .filter(col("replaced") <= allowed)
        .groupBy(*KEY, "item_id")
        .agg(
            F.min(start).alias("start_token"),
            F.max(start + col("length")).alias("end_token"),
            F.min("replaced").alias("substitutions"),
        )
    )


def _summarise_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    def summary() -> DataFrame:
        overlaps = find_benchmark_overlaps(docs, benchmark, seeds)
        first = F.min(struct("start_token", "item_id", "end_token", "substitutions"))
        return overlaps.groupBy(*KEY).agg(
            count("*").alias("n_items"), first.alias("first")
        )

    return materialise_and_clean_up(docs.sparkSession, "contaminated", summary)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add `contaminated`, the number of overlapped items `n_items`, and the earliest overlap as evidence.

    The evidence is `item_id`, `start_token`, `end_token` and `substitutions`, all null in a clean
    document; ties go to the smaller item. Null and empty texts overlap nothing, on either side, and an
    empty benchmark leaves every document clean.
    """

    def findings(found: Column) -> Column:
        return struct(
            found.isNotNull().alias("contaminated"),
            zeroifnull(found["n_items"]).alias("n_items"),
            *(
                found["first"][name].alias(name)
                for name in ("item_id", "start_token", "end_token", "substitutions")
            ),
        )

    return join_document_results(
        docs, _summarise_contamination(docs, benchmark, seeds), findings
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The rows that `flag_contamination` finds clean, unchanged."""
    return filter_by_keys(
        docs, _summarise_contamination(docs, benchmark, seeds), "left_anti"
    )
