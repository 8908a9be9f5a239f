"""Run Spark SQL statements or scripts that reference the register's tables by name."""

import re
from collections.abc import Iterator, Mapping
from importlib.resources import files

from pyspark.sql import DataFrame

from patentloom.operators.joins import union_all
from patentloom.operators.ranking import with_position
from patentloom.register import Register
from patentloom.schemas import TABLE_SCHEMAS

# The statements of standard_analyses.sql in order, with the (label, amount) columns that summarize each result row.
STANDARD_ANALYSES = {
    "top_inventors": ("inventor", "total_patents"),
    "top_companies": ("company", "total_patents"),
    "top_countries": ("country", "total_patents"),
    "yearly_change": ("year", "yoy_change"),
    "patent_details": ("patent_id", "year"),
    "top_company_per_country": ("company", "total_patents"),
    "inventor_ranking": ("inventor", "rank_in_country"),
}

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)


def register_temp_views(register: Register) -> None:
    """Register the six tables as read-only temporary views."""
    for name in TABLE_SCHEMAS:
        # Spark allows inserts into a view over a plain file scan; the no-op filter prevents that.
        register.table(name).filter("true").createOrReplaceTempView(name)


def run_sql(
    register: Register, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run ``sql`` and return the last statement's result, binding ``:name`` markers from ``parameters``."""
    results = list(run_script(register, sql, parameters))
    if not results:
        raise ValueError("the text holds no SQL statement")
    return results[-1]


def run_script(
    register: Register, script: str, parameters: Mapping[str, object] | None = None
) -> Iterator[DataFrame]:
    """Yield the result of each statement in order. Statements can use views created by earlier ones."""
    register_temp_views(register)
    for statement in split_statements(script):
        yield register.spark.sql(statement, dict(parameters or {}))


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, skipping comment-only fragments."""
    fragments = _STATEMENT.findall(script)
    return [
        fragment.strip()
        for fragment in fragments
        if re.sub(_COMMENT, "", fragment, flags=re.DOTALL).strip()
    ]


def get_standard_script() -> str:
    """Return the SQL for the seven standard analyses, which can serve as a template for custom scripts."""
    return (
        files(__package__).joinpath("standard_analyses.sql").read_text(encoding="utf-8")
    )


def run_standard_analyses(register: Register) -> DataFrame:
    """Run the standard script, and return a ``label`` and an ``amount`` for every row of every result."""
    results = run_script(register, get_standard_script())
    return union_all(
        with_position(df).selectExpr(
            f"'{name}' AS analysis",
            "position",
            f"string({label}) AS label",
            f"bigint({amount}) AS amount",
        )
        for (name, (label, amount)), df in zip(
            STANDARD_ANALYSES.items(), results, strict=True
        )
    )
