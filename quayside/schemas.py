"""Schema definitions for the source tables and the layers derived from them."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The dimensions and measure of one import figure: commodity, origin, unit, category, year and value.
FIGURE_COLUMNS = ("commodity", "country", "uom", "category", "yearnum", "foodvalue")

_RAW_FIGURE_TYPES = dict.fromkeys(FIGURE_COLUMNS, StringType())
_SILVER_FIGURE_TYPES = {
    **_RAW_FIGURE_TYPES,
    "yearnum": IntegerType(),
    "foodvalue": DoubleType(),
}
_PROVENANCE_TYPES = {
    "commodity_id": LongType(),
    "footnote": StringType(),
    "reported_at": TimestampNTZType(),
    "release_date": DateType(),
}

FACTS = schema_of(record_id=LongType(), **_RAW_FIGURE_TYPES, **_PROVENANCE_TYPES)
REVISIONS = schema_of(
    revision_id=LongType(),
    record_id=LongType(),
    change_kind=StringType(),
    **_RAW_FIGURE_TYPES,
    revised_at=TimestampNTZType(),
    release_date=DateType(),
)
DELIVERIES = schema_of(
    file_id=LongType(),
    file_name=StringType(),
    charset_name=StringType(),
    received_at=TimestampNTZType(),
    file_bytes=BinaryType(),
)
COMMODITIES = schema_of(
    commodity_id=LongType(), commodity=StringType(), parent_id=LongType()
)
RECODES = schema_of(
    old_commodity_id=LongType(),
    new_commodity_id=LongType(),
    effective_year=IntegerType(),
)
COUNTRIES = schema_of(
    country=StringType(), region_name=StringType(), successor=StringType()
)

SILVER = schema_of(record_id=LongType(), **_SILVER_FIGURE_TYPES, **_PROVENANCE_TYPES)
COUNTRY_MART = schema_of(Country=StringType(), TotalValue_MillionUSD=DoubleType())
YEARLY_TREND = schema_of(
    YearNum=IntegerType(),
    Country=StringType(),
    Category=StringType(),
    YearlyValue_MillionUSD=DoubleType(),
)
