"""Export the register as one self-contained JSON record per patent."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.numbers import coalesce_zero
from patentloom.operators.joins import skew_join
from patentloom.operators.totals import count_by
from patentloom.register import Register
from patentloom.sources.exports import read_json, write_json

_LIST_COLUMNS = ("inventors", "companies", "classes", "cited_ids")


def build_patent_dossiers(register: Register) -> DataFrame:
    """Return each patent with sorted arrays of all its inventors, owners, classes and cited patents.

    Arrays are empty rather than null, and ids with no matching entity are kept with a null name and country.
    Each array is aggregated to one row per patent before joining to avoid join fan-out.
    """

    def collect_per_patent(
        df: DataFrame, element: Column | str, name: str
    ) -> DataFrame:
        return df.groupBy("patent_id").agg(
            F.sort_array(F.collect_list(element)).alias(name)
        )

    def collect_entities(links: DataFrame, name: str, key: str) -> DataFrame:
        return collect_per_patent(
            skew_join(links, register.table(name), key, "left"),
            F.struct(key, "name", "country"),
            name,
        )

    aggregates = (
        collect_entities(register.patent_inventors, "inventors", "inventor_id"),
        collect_entities(register.patent_owners, "companies", "company_id"),
        collect_per_patent(register.patent_classes, "mainclass_id", "classes"),
        collect_per_patent(
            register.edges.withColumnRenamed("citing", "patent_id"),
            "cited",
            "cited_ids",
        ),
        count_by(
            register.edges.withColumnRenamed("cited", "patent_id"),
            "patent_id",
            name="cites_received",
        ),
    )
    joined = reduce(
        lambda acc, df: acc.join(df, "patent_id", "left"), aggregates, register.patents
    )
    array_columns = (F.coalesce(name, F.array()).alias(name) for name in _LIST_COLUMNS)
    return joined.select(
        *register.patents.columns, *array_columns, coalesce_zero("cites_received")
    )


def export_dossiers(register: Register, folder: str) -> DataFrame:
    """Overwrite ``<folder>/patent_dossiers`` with JSON Lines files, and return a DataFrame that reads them back."""
    dossiers = build_patent_dossiers(register)
    path = f"{folder}/patent_dossiers"
    write_json(dossiers, path)
    return read_json(register.spark, path, dossiers.schema)
