"""Select the latest revision of each record and apply it to the silver table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from quayside.operators.cleaning import MONEY_RULES, CleaningRules, clean
from quayside.operators.joins import spread_join
from quayside.schemas import FIGURE_COLUMNS

REVISION_FIELDS = ("revised_at", "revision_id", "change_kind", *FIGURE_COLUMNS)


def is_withdrawal() -> Column:
    """Return a predicate that is true for revisions that delete their record."""
    return col("change_kind") == "delete"


def revision_sort_key() -> Column:
    """Return the revision as a struct that sorts by timestamp, then ID, so the maximum is the latest."""
    return struct(*REVISION_FIELDS)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each record, regardless of arrival order. Supports streaming DataFrames."""
    latest = revisions.groupBy("record_id").agg(
        F.max(revision_sort_key()).alias("winner")
    )
    return latest.select("record_id", "winner.*")


def build_revised_silver_rows(
    latest_revisions: DataFrame, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Convert revisions to silver rows, excluding withdrawals and rows that fail the cleaning rules."""
    return clean(latest_revisions.filter(~is_withdrawal()), rules).drop(
        "revised_at", "change_kind"
    )


def apply_revisions(
    silver: DataFrame, latest_revisions: DataFrame, rules: CleaningRules = MONEY_RULES
) -> DataFrame:
    """Replace all silver rows of each revised record with the row from its latest revision, if any."""
    unchanged = spread_join(
        silver, latest_revisions.select("record_id"), ["record_id"], "left_anti"
    )
    return unchanged.unionByName(
        build_revised_silver_rows(latest_revisions, rules), allowMissingColumns=True
    )
