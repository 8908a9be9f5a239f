"""The standard report: six small CSV files, one JSON document and a plain-text page, all from the same metrics."""

import json
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.joins import union_all
from patentloom.operators.ranking import top_k, with_position
from patentloom.operators.totals import select_scalars
from patentloom.plans import categories, leaders, trends
from patentloom.register import Register
from patentloom.scratch import materialize, scratch_scope
from patentloom.sources.exports import format_csv, read_csv, read_json
from patentloom.sources.files import write_text

# The name and DDL schema of each CSV report.
CSV_REPORTS = {
    "top_inventors": "inventor string, country string, patents bigint",
    "top_companies": "company string, country string, patents bigint",
    "country_trends": "country string, total_patents bigint, total_inventors bigint, share_pct double",
    "yearly_trends": "year int, total_patents bigint",
    "top_categories": "mainclass_id string, patents bigint",
    "inventor_ranking": "inventor string, country string, patents bigint, global_rank bigint, rank_in_country bigint",
}

DOCUMENT_NAME = "patent_report.json"
DOCUMENT_SCHEMA = """
    summary struct<total_patents: bigint, total_inventors: bigint, total_companies: bigint>,
    top_inventors array<struct<rank: bigint, name: string, country: string, patents: bigint>>,
    top_companies array<struct<rank: bigint, name: string, country: string, patents: bigint>>,
    top_countries array<struct<country: string, total_patents: bigint, total_inventors: bigint, share_pct: double>>,
    yearly_trends array<struct<year: int, total_patents: bigint>>,
    top_categories array<struct<mainclass_id: string, patents: bigint>>
"""


def run_report(register: Register, folder: str) -> Row:
    """Write the seven reports to ``folder`` as single files, overwriting existing ones, and return their metrics."""
    metrics = collect_report_metrics(register)
    for name, ddl in CSV_REPORTS.items():
        write_text(
            register.spark,
            f"{folder}/{name}.csv",
            format_csv([_column_names(ddl), *metrics[name]]),
        )
    write_document(register.spark, metrics, folder)
    return metrics


def collect_report_metrics(register: Register) -> Row:
    """Collect the ``summary`` and an ordered record list for each of ``CSV_REPORTS`` (at most 100 records in total)."""
    with scratch_scope():
        inventors = materialize(leaders.inventor_totals(register))
        column_renames = {"total_patents": "patents"}
        reports = {
            "top_inventors": top_k(
                inventors, "total_patents", "inventor_id", 10
            ).withColumnsRenamed(column_renames),
            "top_companies": leaders.top_companies(register, 10).withColumnsRenamed(
                column_renames
            ),
            "country_trends": leaders.top_countries(register, 15),
            "yearly_trends": trends.yearly_trends(register),
            "top_categories": categories.top_categories(register, 10),
            "inventor_ranking": leaders.rank_leading_inventors(
                inventors, 20
            ).withColumnsRenamed(column_renames),
        }
        summary = F.struct(
            *leaders.get_table_count_columns(
                register, "total_patents", "total_inventors", "total_companies"
            )
        )
        sections = (
            _as_records(df, CSV_REPORTS[name]).alias(name)
            for name, df in reports.items()
        )
        return select_scalars(
            register.spark, summary.alias("summary"), *sections
        ).first()


def write_document(spark: SparkSession, metrics: Row, folder: str) -> None:
    """Write all metrics except the inventor ranking as one indented JSON object."""
    sections = metrics.asDict(recursive=True)

    def build_ranked_records(report_name: str) -> list[dict]:
        return [
            {"rank": rank, "name": name, "country": country, "patents": patents}
            for rank, (name, country, patents) in enumerate(metrics[report_name], 1)
        ]

    document = {
        "summary": sections["summary"],
        "top_inventors": build_ranked_records("top_inventors"),
        "top_companies": build_ranked_records("top_companies"),
        "top_countries": sections["country_trends"],
        "yearly_trends": sections["yearly_trends"],
        "top_categories": sections["top_categories"],
    }
    write_text(spark, f"{folder}/{DOCUMENT_NAME}", json.dumps(document, indent=2))


def read_document(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON document as one nested row."""
    return read_json(
        spark, f"{folder}/{DOCUMENT_NAME}", DOCUMENT_SCHEMA, one_per_file=True
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the six CSV reports, using each record's first field as its ``label``."""

    def read_report(name: str) -> DataFrame:
        df = read_csv(
            spark, f"{folder}/{name}.csv", CSV_REPORTS[name]
        ).withColumnRenamed("total_patents", "patents")
        label, *other_columns = df.columns
        return with_position(df).selectExpr(
            f"'{name}' AS report",
            "position",
            f"string({label}) AS label",
            *other_columns,
        )

    return union_all(map(read_report, CSV_REPORTS))


def format_report(metrics: Row, bar_width: int = 30) -> str:
    """Format the collected metrics as aligned text tables, with N/A for nulls and a bar chart of yearly totals."""
    tables = {
        "summary": [[name, value] for name, value in metrics.summary.asDict().items()]
    }
    for name, ddl in CSV_REPORTS.items():
        tables[name] = [_column_names(ddl), *map(list, metrics[name])]
    max_patents = max((year.total_patents for year in metrics.yearly_trends), default=1)
    for row in tables["yearly_trends"][1:]:
        row.append("#" * (bar_width * row[-1] // max_patents))
    return "\n\n".join(
        f"{name.replace('_', ' ').title()}\n{_align_columns(rows)}"
        for name, rows in tables.items()
    )


def _align_columns(rows: list[list]) -> str:
    """Pad cells to their column width, right-aligning numbers and left-aligning text."""
    filled_rows = [["N/A" if cell is None else cell for cell in row] for row in rows]
    widths = [
        max(len(str(cell)) for cell in column)
        for column in zip_longest(*filled_rows, fillvalue="")
    ]
    padded = (
        "".join(f"  {cell:{width}}" for cell, width in zip(row, widths))
        for row in filled_rows
    )
    return "\n".join(line.rstrip() for line in padded)


def _as_records(sorted_df: DataFrame, ddl: str) -> Column:
    """Convert a small, sorted DataFrame to a scalar subquery that returns an array of structs."""
    entry = F.struct("position", F.struct(*_column_names(ddl)).alias("record"))
    numbered_df = sorted_df.withColumn("position", F.monotonically_increasing_id())
    return numbered_df.agg(F.sort_array(F.collect_list(entry))["record"]).scalar()


def _column_names(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(",")]
