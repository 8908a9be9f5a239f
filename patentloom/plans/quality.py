"""Data quality reports on the raw extracts, including what the load silently resolves or drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.dates import date_error_reason, parse_date
from patentloom.functions.numbers import percent
from patentloom.functions.records import is_blank, is_broken, split_fields
from patentloom.functions.text import clean
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.totals import count_distinct_by
from patentloom.plans import build
from patentloom.register import BuiltRegister, Register
from patentloom.schemas import EXTRACT_LAYOUTS, POSITION_COLUMN
from patentloom.scratch import materialize
from patentloom.session import create_literal_table
from patentloom.sources.extracts import Extracts, clean_extract
from patentloom.sources.record_table import RECORD_HEADERS


def raw_column_profile(extracts: Extracts) -> DataFrame:
    """Profile each raw column: null, null-token, blank and padded cells, distinct cleaned values and max length."""
    columns = [
        (name, column)
        for name, layout in EXTRACT_LAYOUTS.items()
        for column in layout.columns
    ]
    cells = union_all(
        extracts.raw(name)
        .select(F.posexplode(F.array(*layout.columns)).alias("index", "cell"))
        .withColumn("index", F.col("index") + columns.index((name, layout.columns[0])))
        for name, layout in EXTRACT_LAYOUTS.items()
    ).withColumn("cleaned", clean("cell", extracts.tokens))
    metric_conditions = {
        "row_count": "true",
        "null_cells": "cell IS NULL",
        "token_cells": "cell IS NOT NULL AND cleaned IS NULL",
        "blank_cells": "cleaned = ''",
        "padded_cells": "cleaned <> '' AND cleaned <> cell",
    }
    profiles = cells.groupBy("index").agg(
        *(
            F.count_if(F.expr(condition)).alias(metric)
            for metric, condition in metric_conditions.items()
        ),
        F.count_distinct("cleaned").alias("distinct_values"),
        F.max(F.length("cell")).cast("long").alias("max_length"),
    )
    labels = create_literal_table(
        extracts.spark,
        [
            (index, f"raw_{name}", column)
            for index, (name, column) in enumerate(columns)
        ],
        "index int, source string, column_name string",
    )
    return (
        labels.join(profiles, "index", "left")
        .drop("index")
        .fillna(0, [*metric_conditions, "distinct_values"])
    )


def date_defects(extracts: Extracts) -> DataFrame:
    """Count the grant and filing dates that parse to null by source and defect, with an example of each."""
    dates = union_all(
        extracts.cleaned(name).selectExpr(
            f"'raw_{name}' AS source", f"{column} AS text"
        )
        for name, column in (
            ("patents", "patent_date"),
            ("applications", "filing_date"),
        )
    )
    invalid_dates = drop_nulls(
        dates.withColumn("defect", date_error_reason("text")), "defect"
    )
    return invalid_dates.groupBy("source", "defect").agg(
        F.count("*").alias("row_count"), F.min("text").alias("example")
    )


def record_shape_audit(records: DataFrame) -> DataFrame:
    """Count empty, broken, short, long and well-formed records per file; permissive parsing hides the first four."""
    record = F.col("record")
    expected_fields = F.coalesce(
        *(
            F.when(F.col("file_name") == name, len(header))
            for name, header in RECORD_HEADERS.items()
        )
    )
    with_surplus = records.filter(expected_fields.isNotNull()).withColumn(
        "surplus", F.size(split_fields(record)) - expected_fields
    )
    shape = (
        F.when(is_blank(record), "empty")
        .when(is_broken(record), "broken")
        .when(F.col("surplus") < 0, "short")
        .when(F.col("surplus") > 0, "long")
        .otherwise("ok")
    )
    return with_surplus.groupBy("file_name", shape.alias("shape")).agg(
        F.count("*").alias("records"), F.min(POSITION_COLUMN).alias("first_file_pos")
    )


def rejected_rows(extracts: Extracts) -> DataFrame:
    """Return each row the load fully or partly ignores, with the first matching ``reason`` and its raw ``cells``."""

    def clean_with_raw_cells(name: str) -> DataFrame:
        columns = EXTRACT_LAYOUTS[name].columns
        cells = F.map_from_arrays(F.lit(list(columns)), F.array(*columns))
        return clean_extract(
            extracts.raw(name).withColumn("cells", cells), name, extracts.tokens
        )

    def flag_duplicates(
        name: str, key: str, retained_position: Column, reason: str
    ) -> DataFrame:
        df = clean_with_raw_cells(name)
        key_counts = (
            drop_nulls(df, key)
            .groupBy(key)
            .agg(retained_position.alias("kept"), F.count("*").alias("copies"))
        )
        flagged = skew_join(df, key_counts.filter("copies > 1"), key, "left")
        return flagged.withColumn(
            "reason",
            _flag_missing_id(key).when(F.col(POSITION_COLUMN) != F.col("kept"), reason),
        )

    def flag_invalid_mentions(name: str, key: str, full_name: Column) -> DataFrame:
        reason = (
            _flag_missing_id(key)
            .when(F.col("patent_id").isNull(), "missing_patent")
            .when(full_name == "", "missing_name")
        )
        return clean_with_raw_cells(name).withColumn("reason", reason)

    application_reason = _flag_missing_id("patent_id").when(
        parse_date("filing_date").isNull(), "bad_date"
    )
    flagged_extracts = {
        "locations": flag_duplicates(
            "locations", "location_id", F.max(POSITION_COLUMN), "superseded"
        ),
        "patents": flag_duplicates(
            "patents", "patent_id", F.min(POSITION_COLUMN), "duplicate_id"
        ),
        "applications": clean_with_raw_cells("applications").withColumn(
            "reason", application_reason
        ),
        "inventors": flag_invalid_mentions(
            "inventors", "inventor_id", build.inventor_name()
        ),
        "assignees": flag_invalid_mentions(
            "assignees", "assignee_id", build.company_name()
        ),
    }
    return union_all(
        drop_nulls(df, "reason").select(
            F.lit(f"raw_{name}").alias("source"), POSITION_COLUMN, "reason", "cells"
        )
        for name, df in flagged_extracts.items()
    )


def _flag_missing_id(key: str) -> Column:
    return F.when(F.col(key).isNull(), "missing_id")


def entity_conflicts(extracts: Extracts) -> DataFrame:
    """Find inventors and companies with conflicting names or countries, with the retained and most common name."""
    entities = {
        "inventor": build.select_inventor_mentions(extracts.cleaned("inventors")),
        "company": build.select_company_mentions(extracts.cleaned("assignees")),
    }
    mentions = union_all(
        df.withColumnRenamed(f"{entity}_id", "entity_id").withColumn(
            "entity", F.lit(entity)
        )
        for entity, df in entities.items()
    )
    keys = ["entity", "entity_id"]
    variants = materialize(
        drop_nulls(mentions, "entity_id")
        .groupBy(*keys, F.expr("IF(name = '', NULL, name) AS name"), "location_id")
        .agg(F.count("*").alias("copies"), F.min(POSITION_COLUMN).alias("first"))
    )
    name_stats = (
        variants.groupBy(*keys, "name")
        .agg(F.sum("copies").alias("copies"), F.min("first").alias("first"))
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("name").alias("name_count"),
            F.expr("min_by(name, first) FILTER (WHERE name IS NOT NULL)").alias(
                "kept_name"
            ),
            F.expr(
                "min_by(name, (-copies, name)) FILTER (WHERE name IS NOT NULL)"
            ).alias("commonest_name"),
        )
    )
    variant_locations = build.with_location(
        variants, build.build_locations(extracts.cleaned("locations"))
    )
    entity_stats = name_stats.join(
        count_distinct_by(variant_locations, *keys, country_count="country"), keys
    )
    return entity_stats.filter("name_count > 1 OR country_count > 1").select(
        *keys, "row_count", "name_count", "country_count", "kept_name", "commonest_name"
    )


def uncredited_ownership(extracts: Extracts) -> DataFrame:
    """Find companies that own patents with no inventor row, which the bridge table and thus all rankings omit."""
    register = BuiltRegister(extracts)
    linked_patents = register.linked_patents.withColumn("is_linked", F.lit(True))
    counts = (
        skew_join(
            build.get_patent_owner_pairs(extracts.cleaned("assignees")),
            linked_patents,
            "patent_id",
            "left",
        )
        .groupBy("company_id")
        .agg(
            F.count("*").alias("owned_patents"),
            F.expr("count_if(is_linked IS NULL) AS uncredited_patents"),
        )
    )
    names = register.company_names.selectExpr("company_id", "name AS company")
    affected_companies = names.join(
        counts.filter("uncredited_patents > 0"), "company_id"
    )
    return affected_companies.withColumn(
        "uncredited_pct", percent("uncredited_patents", "owned_patents")
    )


def delivery_diff(register: Register, delivery: Extracts) -> DataFrame:
    """Classify each patent in a delivery as new, changed or unchanged. The load ignores changed patents."""
    existing = register.grants.selectExpr(
        "patent_id", "struct(title, grant_date) AS loaded"
    )
    joined = build.get_first_grants(delivery.cleaned("patents")).join(
        existing, "patent_id", "left"
    )
    changes = joined.selectExpr(
        "patent_id",
        "IF(loaded IS NULL, NULL, title IS DISTINCT FROM loaded.title) AS title_changed",
        "IF(loaded IS NULL, NULL, grant_date IS DISTINCT FROM loaded.grant_date) AS date_changed",
    )
    is_changed = F.col("title_changed") | F.col("date_changed")
    status = (
        F.when(is_changed, "changed").when(~is_changed, "unchanged").otherwise("new")
    )
    return changes.select(
        "patent_id", status.alias("status"), "title_changed", "date_changed"
    )
