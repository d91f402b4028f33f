"""Reference implementations of the exact queries, written in plain SQL for DuckDB.

Each statement lives in the `sql` directory of the package that implements the query, and may use
the shared views listed below. Tests compare the Spark results against these statements.
"""

from importlib.resources import files

_SHARED_VIEWS = (
    ("quayside.operators", "cleaning_views"),
    ("quayside.sources", "delivery_views"),
)


def _read_sql(package: str, name: str) -> str:
    return (
        files(package)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )


def load_sql_definition(package: str, name: str) -> str:
    """Load a package's `sql/<name>.sql` as one query over the source tables, with the shared views as CTEs."""
    views = ",\n".join(_read_sql(*resource) for resource in _SHARED_VIEWS)
    return f"WITH\n{views}\nSELECT * FROM (\n{_read_sql(package, name)}\n)"
