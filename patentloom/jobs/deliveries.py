"""Apply an incremental delivery to the stored tables without rebuilding them.

Each step produces the same table as a full load over all deliveries and is idempotent, even
after an interrupted run. No step reads earlier deliveries: the data it needs from them is in
the stored lookup tables.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import exclude_existing_keys, skew_join, union_all
from patentloom.plans import build
from patentloom.schemas import EXTRACT_LAYOUTS
from patentloom.scratch import keeps_only_result, materialize
from patentloom.session import run_concurrently
from patentloom.sources.extracts import Extracts
from patentloom.sources.store import TableStore

# Rows from other extracts would modify stored rows or be indistinguishable from redelivered rows.
INCREMENTAL_EXTRACTS = ("patents", "inventors", "assignees")


def apply_delivery(store: TableStore, delivery: Extracts) -> None:
    """Update patents, inventors, companies and the bridge table from a delivery of ``INCREMENTAL_EXTRACTS``."""
    if sorted(delivery.names()) != sorted(INCREMENTAL_EXTRACTS):
        raise ValueError(
            f"a delivery must hold exactly {', '.join(INCREMENTAL_EXTRACTS)}; others need a full load"
        )
    steps = [
        partial(append_new_patents, store, delivery),
        partial(merge_new_entities, store, delivery),
        partial(refresh_patent_links, store, delivery),
    ]
    run_concurrently(store.spark, steps)


def append_new_patents(store: TableStore, delivery: Extracts) -> DataFrame:
    """Append and return the delivery's new patents. Updates to existing patents are ignored."""
    grants = materialize(build.get_first_grants(delivery.cleaned("patents")))
    filings = store.read("filings").join(grants, "patent_id", "left_semi")
    return _insert_new_rows(
        store, "patents", "patent_id", build.with_filing_date(grants, filings)
    )


def merge_new_entities(
    store: TableStore, delivery: Extracts
) -> tuple[DataFrame, DataFrame]:
    """Insert the delivery's new inventors and companies, and return the rows inserted into each table."""
    locations = store.read("locations")
    inventors = build.build_inventors(delivery.cleaned("inventors"), locations)
    companies = build.build_companies(delivery.cleaned("assignees"), locations)
    steps = [
        partial(_insert_new_rows, store, "inventors", "inventor_id", inventors),
        partial(_insert_new_rows, store, "companies", "company_id", companies),
    ]
    new_inventors, new_companies = run_concurrently(store.spark, steps)
    return new_inventors, new_companies


@keeps_only_result
def refresh_patent_links(store: TableStore, delivery: Extracts) -> DataFrame:
    """Rebuild the links of the patents in the delivery, and return each link whose row count changed.

    Affected links are recomputed from the stored credits. Links of all other patents are copied,
    so the bridge table's folder can always be read directly as the current snapshot.
    """
    affected_ids = materialize(
        _record_credits(store, delivery).select("patent_id").distinct()
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return skew_join(df, affected_ids, "patent_id", "left_semi")

    # An interrupted overwrite leaves the bridge table missing, but it can be fully rebuilt from the credits.
    bridge = (
        store.read("patent_links")
        if "patent_links" in store
        else build.build_links_from_associations(store.read("credits"))
    )
    link_dfs = (
        filter_affected(bridge),
        build.build_links_from_associations(filter_affected(store.read("credits"))),
        skew_join(bridge, affected_ids, "patent_id", "left_anti"),
    )
    before, after, unaffected = map(materialize, link_dfs)
    store.replace("patent_links", unaffected.unionByName(after))

    combined = before.selectExpr("*", "1 AS was", "0 AS now").unionByName(
        after.selectExpr("*", "0 AS was", "1 AS now")
    )
    counts = (
        combined.groupBy(*before.columns)
        .sum("was", "now")
        .toDF(*before.columns, "copies_before", "copies_after")
    )
    return counts.filter("copies_before <> copies_after")


def _record_credits(store: TableStore, delivery: Extracts) -> DataFrame:
    """Append any credits not written by a previous attempt, and return all of the delivery's credits.

    A redelivered inventor row counts again, so a replayed delivery is detected by a fingerprint of all its rows.
    """
    extract_names = ("inventors", "assignees")
    hashes = union_all(
        delivery.raw(name).select(
            F.xxhash64(*EXTRACT_LAYOUTS[name].columns).alias("hash")
        )
        for name in extract_names
    )
    (hash_sum,) = hashes.selectExpr(
        "zeroifnull(sum(CAST(hash AS DECIMAL(38, 0))))"
    ).first()
    fingerprint = F.lit(int(hash_sum) % 2**63).cast("long")

    credits = materialize(
        build.build_patent_associations(
            *map(delivery.cleaned, extract_names)
        ).withColumn("delivery", fingerprint)
    )
    store.append(
        "credits",
        credits.exceptAll(
            store.read("credits").filter(F.col("delivery") == fingerprint)
        ),
    )
    return credits


def _insert_new_rows(
    store: TableStore, table: str, key: str, rows: DataFrame
) -> DataFrame:
    # Filter the stored ids to the incoming keys first so the large table is scanned, not shuffled.
    incoming_df = materialize(rows)
    existing_df = store.read(table).join(incoming_df, key, "left_semi")
    new_df = materialize(exclude_existing_keys(incoming_df, existing_df, key))
    store.append(table, new_df)
    return new_df
