"""Fuzzy name matching by edit distance, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
)


def _extract_segment(column: str, num_segments: int, shift: Column | int = 0) -> Column:
    """Extract segment `part` from `column`, using the boundaries of a `length`-character name offset by `shift`."""
    start = floor(col("length") * col("part") / num_segments)
    end = floor(col("length") * (col("part") + 1) / num_segments)
    return substr(column, start + shift + 1, end - start).alias("piece")


def _explode_range(start: Column | int, stop: Column | int) -> Column:
    return explode(sequence(lit(start), lit(stop)))


def fuzzy_match_names(
    names: DataFrame, reference_names: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest `listed_name` within `max_distance` edits of each `name`, with its `distance`.

    Ties are broken by code point order. Each reference name is split into `max_distance` + 1 segments.
    Up to `max_distance` edits leave at least one segment intact and near its original offset, so an
    equi-join on segments finds every match (Li et al., "Pass-Join", 2011).
    """
    num_segments = max_distance + 1
    index = (
        reference_names.select("listed_name", length("listed_name").alias("length"))
        .withColumn("part", _explode_range(0, max_distance))
        .select("*", _extract_segment("listed_name", num_segments))
    )
    probes = (
        names.select(
            "name",
            _explode_range(
                length("name") - max_distance, length("name") + max_distance
            ).alias("length"),
        )
        .withColumn("part", _explode_range(0, max_distance))
        .withColumn("shift", _explode_range(-max_distance, max_distance))
        .select(
            "name",
            "length",
            "part",
            _extract_segment("name", num_segments, col("shift")),
        )
    )
    distance = levenshtein("name", "listed_name").alias("distance")
    candidates = probes.join(index, ["length", "part", "piece"]).select(
        "name", "listed_name", distance
    )
    return (
        candidates.filter(col("distance") <= max_distance)
        .groupBy("name")
        .agg(F.min(struct("distance", "listed_name")).alias("best"))
        .select("name", "best.listed_name", "best.distance")
    )
