"""Totals by year, country and category, updated incrementally from revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, create_map, explode, lit, when
from pyspark.sql.types import DoubleType, IntegerType, StringType

from quayside.functions import retractable
from quayside.functions.numbers import round_measure
from quayside.operators.cleaning import MONEY_RULES, CleaningRules
from quayside.operators.joins import around_keys, spread_join
from quayside.operators.revisions import revision_sort_key, build_revised_silver_rows
from quayside.runtime.filesystem import exists
from quayside.runtime.scratch import materialise, scratch_scope
from quayside.schemas import schema_of
from quayside.sources.parquet import parquet_sink
from quayside.sources.partitioned import PartitionedTable

TREND_GROUP_KEYS = ("yearnum", "country", "category")
_TREND_MART_SCHEMA = schema_of(
    yearnum=IntegerType(),
    country=StringType(),
    category=StringType(),
    yearlyvalue_millionusd=DoubleType(),
    **retractable.SUM_COMPONENTS,
)


def _open_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "yearnum", _TREND_MART_SCHEMA)


def _with_total(sum_components: DataFrame) -> DataFrame:
    return sum_components.withColumn(
        "yearlyvalue_millionusd", round_measure(retractable.total_from_components())
    )


def read_trend_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored fact count and total value for each year, country and category."""
    return (
        _open_table(spark, path)
        .read()
        .select(*TREND_GROUP_KEYS, "fact_rows", "yearlyvalue_millionusd")
    )


def start_trend_mart(silver: DataFrame, path: str) -> DataFrame:
    """Create and return the trend mart, storing totals as retractable sums to support incremental updates."""
    sum_components = silver.groupBy(*TREND_GROUP_KEYS).agg(
        *retractable.signed_component_sums("foodvalue")
    )
    _open_table(silver.sparkSession, path).create(_with_total(sum_components))
    return read_trend_mart(silver.sparkSession, path)


def _accept_revisions(revisions: DataFrame, accepted_path: str, step: int) -> DataFrame:
    """Write each record's latest revision (`winner`) if it supersedes all earlier steps, with the one it `displaced`."""
    incoming = revisions.select(
        "record_id", revision_sort_key().alias("winner"), lit(step).alias("step")
    )
    is_prior_step = col("step") < step
    accepted = PartitionedTable(
        revisions.sparkSession, accepted_path, "step", incoming.schema.toNullable()
    ).read()
    record_ids = revisions.select("record_id").distinct()
    existing = around_keys(accepted.filter(is_prior_step), revisions, "record_id").join(
        record_ids, "record_id", "left_semi"
    )
    latest_revisions = (
        incoming.unionByName(existing)
        .groupBy("record_id")
        .agg(
            F.max("winner").alias("winner"),
            F.max(when(is_prior_step, col("winner"))).alias("displaced"),
        )
    )
    is_changed = ~col("winner.revision_id").eqNullSafe(col("displaced.revision_id"))
    return parquet_sink(
        latest_revisions.filter(is_changed), f"{accepted_path}/step={step}"
    )


def _compute_signed_deltas(
    silver: DataFrame, accepted: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return the rows that accepted revisions add (`sign` 1) and retract (`sign` -1)."""
    signed = accepted.select(
        explode(create_map(lit(1), "winner", lit(-1), "displaced")).alias("sign", "row")
    )
    revised = build_revised_silver_rows(signed.select("sign", "row.*"), rules)
    first_revised_ids = accepted.filter(col("displaced").isNull()).select("record_id")
    pruned_silver = around_keys(silver, first_revised_ids, "record_id")
    originals = spread_join(
        pruned_silver, first_revised_ids, ["record_id"], "left_semi"
    ).withColumn("sign", lit(-1))
    columns = [*TREND_GROUP_KEYS, "foodvalue", "sign"]
    return revised.select(columns).union(originals.select(columns))


def update_trend_mart(
    silver: DataFrame,
    revisions: DataFrame,
    path: str,
    rules: CleaningRules = MONEY_RULES,
) -> DataFrame:
    """Apply a batch of revisions to the affected groups of the trend mart and return the mart.

    `silver` is the unrevised table the mart was built from. If it is sorted by `record_id`, as written
    by `store_by_year`, the scan is pruned to key ranges around the revised records. Each revision that
    becomes its record's latest adds its value and retracts the superseded one. Accepted revisions are
    committed only once merged into the mart, so a replayed or interrupted batch is never applied twice.
    """
    spark = silver.sparkSession
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no trend mart at {path}; start one first")
    mart = _open_table(spark, path)
    accepted = _accept_revisions(
        revisions, f"{path}/_revisions/accepted", step=mart.recover() + 1
    )
    with scratch_scope(spark):
        groups = _compute_signed_deltas(silver, accepted, rules).groupBy(
            *TREND_GROUP_KEYS
        )
        deltas = groups.agg(
            *retractable.signed_component_sums("foodvalue", col("sign")),
            lit(True).alias("affected"),
        )
        combined = (
            deltas.unionByName(mart.read(), allowMissingColumns=True)
            .groupBy(*TREND_GROUP_KEYS)
            .agg(
                *retractable.merge_sum_components(),
                bool_or("affected").alias("affected"),
            )
        )
        changed_groups = materialise(combined.filter("affected"), "groups")
        mart.merge(
            changed_groups.select(*TREND_GROUP_KEYS),
            _with_total(changed_groups.filter(col("fact_rows") > 0)),
        )
    return read_trend_mart(spark, path)
