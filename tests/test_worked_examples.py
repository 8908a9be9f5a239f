"""Test the geography, patent class, assignee and citation analyses against hand-computed expected results.

Most tests use ``samples.SMALL_REGISTER``, in which the US is linked to patents P1, P2, P3, P6 and P9
through two inventors, and Japan is linked to P1, P3 and P6 through one.
"""

import pytest

from patentloom import open_register
from patentloom.cli import get_named_queries
from patentloom.plans.disruption import disruption_index
from tests.samples import SMALL_REGISTER
from tests.support import assert_same_rows, collect_rows, write_parquet_extracts

SMALL_REGISTER_EXPECTED = {
    "geography_rollup": [
        ("city", "US", "TX", "Austin", 2, 5),
        ("city", "JP", None, "Tokyo", 1, 3),
        ("city", None, None, "Windhoek", 1, 1),
        ("state", "US", "TX", None, 2, 5),
        ("state", "JP", None, None, 1, 3),
        ("state", None, None, None, 1, 1),
        ("country", "US", None, None, 2, 5),
        ("country", "JP", None, None, 1, 3),
        ("country", None, None, None, 1, 1),
        ("world", None, None, None, 4, 6),
    ],
    "country_year_trends": [
        ("US", 2019, 2, 1, 1.5, 100.0, 1),
        ("JP", 2019, 1, 1, 0.5, 50.0, 2),
        ("US", 2021, 1, 1, 0.5, 100.0, 1),
        ("JP", 2021, 1, 1, 0.5, 100.0, 1),
    ],
    "country_specialization": [
        ("US", "257", 3, (3 / 5) / (5 / 8)),
        ("US", "D14", 2, (2 / 5) / (3 / 8)),
        ("JP", "257", 2, (2 / 3) / (5 / 8)),
        ("JP", "D14", 1, (1 / 3) / (3 / 8)),
    ],
    "country_collaboration": [("JP", "US", 3, 3 / 5)],
    "cross_border_ownership": [
        ("US", "US", 2, 1, 100.0),
        ("US", "JP", 1, 1, 50.0),
        ("JP", "US", 1, 1, 100.0),
        ("JP", "JP", 1, 1, 100.0),
    ],
    "category_leaders": [
        ("257", 1, "C1", "Acme", 2, 2 / 3, 5 / 9),
        ("257", 2, "C2", "Nihon", 1, 1 / 3, 5 / 9),
        ("D14", 1, "C1", "Acme", 1, 1.0, 1.0),
        ("002", 1, "C3", "Jo Ray", 1, 1.0, 1.0),
    ],
    "category_cooccurrence": [("257", "D14", 2, 2 * 4 / (3 * 2))],
    "assignee_type_mix": [
        (2019, "2", 2, 100.0),
        (2019, "3", 1, 50.0),
        (2021, "unassigned", 1, 100.0),
        (2022, "4", 1, 50.0),
        (2022, "unknown", 1, 50.0),
    ],
    "yearly_coverage": [
        (1985, 1, 0, 0, 0, 0, 0, 0),
        (2019, 2, 1, 0, 2, 2, 2, 1),
        (2021, 1, 0, 0, 1, 0, 1, 1),
        (2022, 3, 1, 0, 2, 2, 1, 0),
        (None, 1, 0, 0, 1, 1, 0, 0),
    ],
    "entity_conflicts": [
        ("inventor", "I1", 4, 2, 2, "Ann Lee", "Ann Lee"),
        ("company", "C1", 3, 2, 1, "Acme", "Acme"),
    ],
    "orphan_ids": [
        ("links_patent_fk", "P9", 1, False),
        ("citations_patent_fk", "P9", 1, False),
        ("links_inventor_fk", "I5", 1, False),
        ("links_company_fk", "C4", 1, False),
    ],
}

# Synthetic citation network: patent ID, grant date, primary class, inventor, assignee and cited patents.
CITATION_NETWORK = [
    ("A", "2000-01-04", "x", "I", "F", ""),
    ("B", "2001-01-02", "y", "I", "G", "A"),
    ("C", "2001-06-05", "y", "J", "G", "ABB"),
    ("D", "2006-12-26", "x", "I", "F", "BD"),
    ("E", "2006-12-26", "y", "J", None, "A"),
    ("L", "2007-01-02", None, "J", "G", "BC"),
    ("U", "unknown", "x", "J", None, "B"),
]

CITATION_NETWORK_EXPECTED = {
    "patent_citation_counts": [
        ("A", 0, 3, 1, 2),
        ("B", 1, 4, 1, 2),
        ("C", 2, 1, 0, 0),
        ("D", 1, 0, 0, 0),
        ("E", 1, 0, 0, 0),
        ("L", 2, 0, 0, 0),
        ("U", 1, 0, 0, 0),
    ],
    "most_cited_patents": [
        (2000, 1, "A", "a", 3),
        (2001, 1, "B", "b", 4),
        (2001, 2, "C", "c", 1),
    ],
    "cohort_citation_impact": [
        ("A", 2000, "x", 3, 1, 1.0, 1),
        ("B", 2001, "y", 4, 2, 4 / 2.5, 1),
        ("C", 2001, "y", 1, 2, 1 / 2.5, 2),
        ("D", 2006, "x", 0, 1, None, 1),
        ("E", 2006, "y", 0, 1, None, 1),
    ],
    "inventor_h_index": [("I", 3, 7, 2), ("J", 4, 1, 1)],
    "originality_generality": [
        ("A", 0, None, 3, 0.0),
        ("B", 1, 0.0, 3, 1 - 4 / 9 - 1 / 9),
        ("C", 2, 0.5, 0, None),
        ("D", 1, 0.0, 0, None),
        ("E", 1, 0.0, 0, None),
        ("L", 2, 0.0, 0, None),
        ("U", 1, 0.0, 0, None),
    ],
    "company_citation_flows": [
        ("G", "F", 2, 1, 40.0),
        ("G", "G", 3, 2, 60.0),
        ("F", "G", 1, 1, 100.0),
    ],
    "disruption_index": [
        ("A", 2, 0, 0, 1.0),
        ("B", 1, 1, 1, 0.0),
        ("C", 0, 0, 2, 0.0),
        ("D", 0, 0, 1, 0.0),
        ("E", 0, 0, 0, None),
        ("L", 0, 0, 0, None),
    ],
}


@pytest.fixture(scope="module")
def small_tables(tmp_path_factory):
    tables = {f"raw_{name}": rows for name, rows in SMALL_REGISTER.items()}
    return write_parquet_extracts(tmp_path_factory.mktemp("small"), **tables)


@pytest.fixture(scope="module")
def network_folder(tmp_path_factory):
    return write_parquet_extracts(
        tmp_path_factory.mktemp("network"),
        raw_patents=[
            (patent_id, patent_id.lower(), grant_date)
            for patent_id, grant_date, *_ in CITATION_NETWORK
        ],
        raw_classes=[
            (patent_id, class_id, None)
            for patent_id, _, class_id, *_ in CITATION_NETWORK
        ],
        raw_inventors=[
            (patent_id, inventor, "Jo", inventor, None)
            for patent_id, _, _, inventor, *_ in CITATION_NETWORK
        ],
        raw_assignees=[
            (patent_id, assignee, assignee, None, None, "2", None)
            for patent_id, *_, assignee, _ in CITATION_NETWORK
        ],
        raw_citations=[
            (citing, cited, "cited by examiner" if citing == "C" else None)
            for citing, *_, cited_ids in CITATION_NETWORK
            for cited in cited_ids
        ],
    )


@pytest.mark.parametrize("name", SMALL_REGISTER_EXPECTED)
def test_query_results_on_small_register(spark, small_tables, name):
    assert_same_rows(
        collect_rows(get_named_queries()[name](spark, small_tables)),
        SMALL_REGISTER_EXPECTED[name],
    )


@pytest.mark.parametrize("name", CITATION_NETWORK_EXPECTED)
def test_query_results_on_citation_network(spark, network_folder, name):
    assert_same_rows(
        collect_rows(get_named_queries()[name](spark, network_folder)),
        CITATION_NETWORK_EXPECTED[name],
    )


def test_disruption_index_is_independent_of_hub_count(spark, network_folder):
    single_hub_df = disruption_index(open_register(spark, network_folder), hubs=1)
    assert_same_rows(
        collect_rows(single_hub_df), CITATION_NETWORK_EXPECTED["disruption_index"]
    )
