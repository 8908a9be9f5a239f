"""Data quality checks for the integrity and completeness of the loaded tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.text import clean
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import union_all
from patentloom.register import Register
from patentloom.scratch import materialize
from patentloom.sizing import small_tasks

PRIMARY_KEYS = {
    "patents_pk": "patent_id",
    "inventors_pk": "inventor_id",
    "companies_pk": "company_id",
}
NAME_RULES = {"inventors_name": "inventor_id", "companies_name": "company_id"}

# Maps each foreign key constraint to (referenced key, referencing table).
FOREIGN_KEYS = {
    "links_patent_fk": ("patent_id", "links"),
    "classifications_patent_fk": ("patent_id", "classifications"),
    "citations_patent_fk": ("patent_id", "citations"),
    "links_inventor_fk": ("inventor_id", "links"),
    "links_company_fk": ("company_id", "links"),
}


def audit_constraints(register: Register) -> DataFrame:
    """Count violations of the three primary key, two not-null and five foreign key constraints.

    None are enforced at load time. Foreign key violations are counted per row, and null foreign keys are valid.
    """
    violations = {
        **{
            check: (key, "copies - int(id IS NOT NULL)")
            for check, key in PRIMARY_KEYS.items()
        },
        **{check: (key, "nameless") for check, key in NAME_RULES.items()},
        **{
            check: (key, f"IF(copies IS NULL, {table}, 0)")
            for check, (key, table) in FOREIGN_KEYS.items()
        },
    }
    totals = (
        f"zeroifnull(sum(IF(key = '{key}', {expr}, 0))) AS {check}"
        for check, (key, expr) in violations.items()
    )
    return (
        _aggregate_id_violations(register)
        .selectExpr(*totals)
        .unpivot([], list(violations), "check_name", "violations")
    )


def orphan_ids(register: Register) -> DataFrame:
    """Return the ids that violate a foreign key, with their row counts and a flag for whitespace padding."""
    counts = (
        f"IF(key = '{key}', {table}, NULL) AS {check}"
        for check, (key, table) in FOREIGN_KEYS.items()
    )
    orphans = (
        _aggregate_id_violations(register)
        .filter("copies IS NULL")
        .selectExpr("id AS orphan_id", *counts)
    )
    unpivoted = drop_nulls(
        orphans.unpivot("orphan_id", list(FOREIGN_KEYS), "check_name", "row_count"),
        "row_count",
    )
    is_padded = clean("orphan_id", tokens=()) != F.col("orphan_id")
    return unpivoted.select(
        "check_name", "orphan_id", "row_count", is_padded.alias("is_padded")
    )


def yearly_coverage(register: Register) -> DataFrame:
    """Report patent coverage per grant year for filing dates, inventors, owners, classes and citations."""
    coverage_sources = {
        "with_inventor": register.inventor_credits,
        "with_company": register.patent_owners,
        "with_class": drop_nulls(register.classifications, "mainclass_id"),
        "with_citation": register.citations,
    }
    flags = (
        union_all(
            df.select("patent_id", F.lit(True).alias(name))
            for name, df in coverage_sources.items()
        )
        .groupBy("patent_id")
        .agg(*(F.max(name).alias(name) for name in coverage_sources))
    )
    return (
        register.patents.join(flags, "patent_id", "left")
        .groupBy("year")
        .agg(
            F.count("*").alias("patents"),
            F.count("filing_date").alias("with_filing_date"),
            F.expr("count_if(filing_date > grant_date)").alias("filed_after_grant"),
            *(F.count(name).alias(name) for name in coverage_sources),
        )
    )


def _aggregate_id_violations(register: Register) -> DataFrame:
    """Count parent rows (``copies``), null names (``nameless``) and references per violating ``key`` and ``id``.

    All ids are counted in a single aggregation, with small tasks to bound the number of ids per task.
    """
    parents = [
        register.grants.selectExpr(
            "'patent_id' AS key", "patent_id AS id", "1 AS copies"
        ),
        *(
            names.selectExpr(
                f"'{key}' AS key",
                f"{key} AS id",
                "1 AS copies",
                "int(name IS NULL) AS nameless",
            )
            for key, names in (
                ("inventor_id", register.inventor_names),
                ("company_id", register.company_names),
            )
        ),
    ]
    stack_args = ", ".join(f"'{key}', {key}" for key in PRIMARY_KEYS.values())
    references = [
        register.link_weights.selectExpr(
            f"stack(3, {stack_args}) AS (key, id)", "links"
        ),
        *(
            register.table(table).selectExpr(
                "'patent_id' AS key", "patent_id AS id", f"1 AS {table}"
            )
            for table in ("classifications", "citations")
        ),
    ]
    id_occurrences = union_all([*parents, drop_nulls(union_all(references), "id")])
    totals = id_occurrences.groupBy("key", "id").sum().toDF(*id_occurrences.columns)
    with small_tasks(id_occurrences):
        return materialize(
            totals.filter("id IS NULL OR copies IS DISTINCT FROM 1 OR nameless > 0")
        )
