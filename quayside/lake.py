"""Storage paths and catalog names for the data lake layers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Default path of each layer, relative to the lake root.
DEFAULT_FOLDERS = {
    "bronze": "bronze/imports",
    "silver": "silver/imports",
    "country_mart": "gold/by_country",
    "category_mart": "gold/by_year_category",
    "average_mart": "gold/category_average",
    "quantity_mart": "gold/quantity",
    "country_csv": "exports/by_country",
    "trend_csv": "exports/yearly_trend",
    "documents": "documents/by_country",
    "journal": "journal",
}


@dataclass(frozen=True)
class Lake:
    """Paths and catalog names for a data lake. A path can be any URI that Spark can read and write.

    `documents` is a directory for file formats. For a database connector such as `mongodb` it is the
    collection name, and `document_options` holds the connection settings.
    """

    bronze: str
    silver: str
    country_mart: str
    category_mart: str
    average_mart: str
    quantity_mart: str
    country_csv: str
    trend_csv: str
    documents: str
    journal: str
    database: str = "trade"
    database_location: str | None = None
    document_format: str = "json"
    document_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def under(cls, root: str, **overrides) -> Lake:
        """Create a lake with the default layout under `root`. Keyword arguments override individual fields."""
        paths = {
            name: f"{root.rstrip('/')}/{folder}"
            for name, folder in DEFAULT_FOLDERS.items()
        }
        return cls(**{**paths, **overrides})
