"""Reference DuckDB SQL for the queries, stored in ``sql`` directories next to their code.

The statements favour clarity over scalability, and the tests compare each query with its
reference SQL. They read views named after the Parquet extracts, such as ``raw_patents``.
"""

from importlib.resources import files

_PACKAGES = ("patentloom.sources", "patentloom.plans", "patentloom.jobs")
_LOADED_TABLES = "_loaded_tables.sql"


def with_loaded_tables(select_sql: str) -> str:
    """Wrap a SELECT with the CTEs that derive the loaded tables from the raw views."""
    table_ctes = (
        files("patentloom.plans")
        .joinpath("sql")
        .joinpath(_LOADED_TABLES)
        .read_text("utf-8")
    )
    return f"WITH\n{table_ctes}SELECT * FROM (\n{select_sql}\n)"


def get_equivalent_statements() -> dict[str, str]:
    """Return the available reference SQL statements, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): with_loaded_tables(file.read_text("utf-8"))
        for package in _PACKAGES
        for file in sorted(
            files(package).joinpath("sql").iterdir(), key=lambda file: file.name
        )
        if file.name != _LOADED_TABLES
    }
