"""Publish and incrementally sync a document collection of totals by commodity and country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quayside.operators.marts import totals_by
from quayside.runtime.filesystem import require_disjoint_paths
from quayside.runtime.scratch import materialise, scratch_scope
from quayside.sources.keyed import KeyedTable
from quayside.sources.parquet import parquet_sink

DOCUMENT_KEY = ("commodity", "country")


def _build_documents(silver: DataFrame) -> DataFrame:
    return totals_by(silver, DOCUMENT_KEY, "total").toDF(*DOCUMENT_KEY, "total")


def _open_collection(documents: DataFrame, path: str) -> KeyedTable:
    return KeyedTable(
        documents.sparkSession, path, documents.schema, DOCUMENT_KEY, "json", backlog=0
    )


def publish_supply_totals(silver: DataFrame, collection: str) -> None:
    """Overwrite a JSON Lines directory with one document per commodity and country."""
    with scratch_scope(silver.sparkSession):
        documents = materialise(_build_documents(silver), "documents")
        _open_collection(documents, collection).create(documents)


def sync_supply_totals(
    silver: DataFrame, collection: str, change_set: str
) -> DataFrame:
    """Sync the collection with `silver`; write and return the inserts, updates and deletes."""
    require_disjoint_paths(silver.sparkSession, collection, change_set)
    source = _build_documents(silver)
    target = _open_collection(source, collection)
    target.recover()

    old_total = col("old_total")
    new_total = col("new_total")
    change_kind = (
        when(old_total.isNull(), "insert")
        .when(new_total.isNull(), "delete")
        .otherwise("update")
    )
    diff = (
        target.read()
        .withColumnRenamed("total", "old_total")
        .unionByName(
            source.withColumnRenamed("total", "new_total"), allowMissingColumns=True
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max(old_total).alias("old_total"), F.max(new_total).alias("new_total"))
        .filter(~old_total.eqNullSafe(new_total))
        .select(*DOCUMENT_KEY, change_kind.alias("change_kind"), old_total, new_total)
    )
    changes = parquet_sink(diff, change_set)
    target.upsert(
        changes,
        changes.filter(new_total.isNotNull()).select(
            *DOCUMENT_KEY, new_total.alias("total")
        ),
    )
    return changes
