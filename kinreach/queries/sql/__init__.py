"""Reference implementations of the exact queries, in plain DuckDB SQL over the archive tables.

The statements favour clarity over performance. The tests validate the Spark queries against them.
"""

from importlib.resources import files


def statement(name: str) -> str:
    """Load ``<name>.sql`` and return it with the shared definitions prepended."""
    return prepend_shared_definitions(_read_sql(name))


def prepend_shared_definitions(query: str) -> str:
    """Prefix a query with the definitions shared by all statements."""
    return f"{_read_sql('definitions')}SELECT * FROM (\n{query}\n)"


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
