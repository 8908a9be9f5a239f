"""Tests for approximate aggregations, checked against exact results."""

from bisect import bisect_left, bisect_right

from patentloom.queries import analyses, workflows
from tests.support import query_reference_tables, collect_rows, write_parquet_extracts


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_country_counts_are_within_tolerance(spark, folder):
    exact = sorted(
        query_reference_tables(
            folder,
            "SELECT country, total_patents, total_inventors FROM ranked_countries",
        )
    )
    estimated = sorted(collect_rows(analyses.approx_country_counts(spark, folder)))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    assert all(
        is_close(actual[1], expected[1]) and is_close(actual[2], expected[2])
        for actual, expected in zip(estimated, exact)
    )


def test_approx_country_counts_include_empty_ids(spark, tmp_path):
    folder = write_parquet_extracts(
        tmp_path,
        raw_locations=[("L", None, None, "US")],
        raw_inventors=[(" ", " ", "Ann", "Lee", "L")],
    )
    assert collect_rows(analyses.approx_country_counts(spark, folder)) == [("US", 1, 1)]


def test_approx_year_range_totals_are_within_tolerance(spark, folder):
    def get_ids_by_year(table, join_key):
        from_clause = f"patents JOIN patent_links USING (patent_id) JOIN {table} USING ({join_key})"
        return dict(
            query_reference_tables(
                folder,
                f"SELECT year, list(DISTINCT {join_key}) FROM {from_clause} GROUP BY year",
            )
        )

    patent_counts = dict(
        query_reference_tables(
            folder, "SELECT year, count(*) FROM patents GROUP BY year"
        )
    )
    inventors_by_year = get_ids_by_year("inventors", "inventor_id")
    companies_by_year = get_ids_by_year("companies", "company_id")
    rows = workflows.approx_year_range_totals(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (a, b) for a in range(1976, 2025) for b in range(a, 2025)
    ]
    for row in rows:
        years = range(row.year_from, row.year_to + 1)
        assert row.total_patents == sum(patent_counts.get(year, 0) for year in years)
        for estimate, ids_by_year in (
            (row.approx_inventors, inventors_by_year),
            (row.approx_companies, companies_by_year),
        ):
            assert is_close(
                estimate,
                len(
                    {
                        entity_id
                        for year in years
                        for entity_id in ids_by_year.get(year, ())
                    }
                ),
            )


def test_approx_grant_lag_quantiles_are_within_rank_error(spark, folder):
    lags_sql = """
        SELECT mainclass_id, list_sort(list(grant_date - filing_date))
        FROM patents JOIN patent_classes USING (patent_id) WHERE filing_date <= grant_date GROUP BY 1
    """
    lags_by_class = dict(query_reference_tables(folder, lags_sql))
    rows = collect_rows(analyses.approx_grant_lag_quantiles(spark, folder))
    assert {class_id: count for class_id, count, *_ in rows} == {
        class_id: len(lags) for class_id, lags in lags_by_class.items()
    }
    for class_id, count, *quantiles in rows:
        for probability, lag_days in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(lags_by_class[class_id], lag_days) + 1,
                bisect_right(lags_by_class[class_id], lag_days) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
