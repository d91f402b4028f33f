"""Document collections stored as JSON Lines directories or in a database accessed through a Spark connector."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, from_json, struct, to_json
from pyspark.sql.types import StructType

# The option that specifies each connector's write target; file formats use a path.
_TARGET_OPTIONS = {"mongodb": "collection"}
_JSON_OPTIONS = {"ignoreNullFields": "true"}


def to_json_documents(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in the `document` column, omitting null fields."""
    return df.select(to_json(struct("*"), _JSON_OPTIONS).alias("document"))


def document_sink(
    df: DataFrame, target: str, format: str = "json", **options: str
) -> int:
    """Overwrite a collection with one document per row and return the number written.

    Writes run on the executors. Empty input produces an empty collection. The overwrite is not atomic:
    existing documents are deleted first, so materialize `df` beforehand if computing it may fail.
    """
    write_options = {
        **_JSON_OPTIONS,
        **options,
        _TARGET_OPTIONS.get(format, "path"): target,
    }
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.format(format).options(
        **write_options
    ).save(mode="overwrite")
    return observation.get["rows"]


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines directory into the fields of `schema`, keeping each raw line as `document`."""
    lines_df = spark.read.text(path).select(col("value").alias("document"))
    return lines_df.select(
        from_json("document", schema).alias("fields"), "document"
    ).select("fields.*", "document")
