"""Built-in queries. Each takes a SparkSession and a folder of input tables (see `Dataset`) and returns a DataFrame.

Queries that store or publish data write to a scratch folder that is removed when the application ends.
To keep the output, call the underlying job with your own path.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from fleetsift.queries import audits, enrichment, hunting, messaging, monitoring

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files(__name__) / "sql"


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (enrichment, audits, messaging, monitoring, hunting)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(name: str) -> str | None:
    """Return DuckDB SQL over the input tables that is equivalent to the named query, or None if there is none.

    These statements put simplicity ahead of scalability and serve as an independent reference implementation.
    """
    sql_file = _SQL_FOLDER / f"{name}.sql"
    return with_shared_sql(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_sql(statement: str) -> str:
    """Inline `sql/shared_views.sql` and `sql/wire_hex.sql` to make a statement self-contained."""
    views, wire_hex = (
        (_SQL_FOLDER / name).read_text("utf-8")
        for name in ("shared_views.sql", "wire_hex.sql")
    )
    return f"{views}\nSELECT * FROM (\n{statement}\n)".replace(
        "wire_hex(fields)", wire_hex
    )
