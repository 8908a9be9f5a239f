"""Test joining selected row keys back to the full rows."""

from collections import Counter

from pyspark.sql import functions as F

from patentloom.llm.rows import row_key, select_rows_by_key
from tests.llm.support import table


def test_duplicates_are_reduced_map_side_before_single_full_row_shuffle(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    docs_df = table(
        spark,
        [(None, None, "en", "a")] * 1000
        + [(1, "one", "en", "a"), (2, "two", "en", "a")],
    )
    key = row_key("doc_id", "text")
    keys_df = table(spark, [(None, None, "en", "a"), (2, "two", "en", "a")]).select(key)
    selected_df = select_rows_by_key(docs_df, key, keys_df, F.lit(2))
    assert Counter(row.doc_id for row in selected_df.collect()) == {None: 2, 2: 2}

    _, docs_subplan, _ = (
        selected_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange hashpartitioning")
    )
    assert "row_number(), 1, Partial" in docs_subplan
