"""End-to-end tests from TSV files to tables, analyses and reports, using hand-computed expected results."""

import csv
import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from patentloom import StoredRegister
from patentloom.functions.dates import YearRange
from patentloom.jobs import dashboard, load, report, scripts
from patentloom.plans import audits, categories, details, leaders, trends
from patentloom.queries import analyses
from tests.support import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture(scope="module")
def register(spark, small_folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("stored")
    return StoredRegister(
        load.run_load(
            spark, [small_folder], str(root / "tables"), str(root / "exports")
        )
    )


def test_patents(register):
    patents = {row[0]: row[1:] for row in collect_rows(register.patents)}
    assert len(patents) == 8
    assert patents["P1"] == ("Widget", date(2017, 3, 2), date(2019, 1, 8), 2019)
    assert patents["P6"] == ("Spring", None, None, None)
    assert {
        patent_id
        for patent_id, (_, filing_date, _, _) in patents.items()
        if filing_date
    } == {"P1", "P4"}


def test_inventors_and_companies(register):
    assert sorted(collect_rows(register.inventors)) == [
        ("I1", "Ann Lee", "Austin", "TX", "US"),
        ("I2", "Ken Ito", "Tokyo", None, "JP"),
        ("I3", "Ann Lee", "Austin", "TX", "US"),
        ("I4", "Shilongo", "Windhoek", None, None),
    ]
    assert sorted(collect_rows(register.companies)) == [
        ("C1", "Acme", "2", "Austin", "TX", "US"),
        ("C2", "Nihon", "3", "Tokyo", None, "JP"),
        ("C3", "Jo Ray", "4", "Austin", "TX", "US"),
        ("C5", "Drift", "2", None, None, None),
    ]


def test_bridge_table_keeps_duplicates_and_orphans(register):
    links = sorted(
        " ".join(filter(None, link)) for link in collect_rows(register.patent_links)
    )
    assert ", ".join(links) == (
        "P1 I1 C1, P1 I1 C2, P1 I2 C1, P1 I2 C2, P2 I1 C1, P2 I1 C1, P3 I2, P3 I3, "
        "P4 I4 C3, P5 I5 C4, P6 I1 C5, P6 I2 C5, P9 I3"
    )


def test_leaderboards_are_sorted_by_rank(register):
    assert collect_rows(leaders.table_summary(register)) == [(8, 4, 4, 13)]
    assert collect_rows(leaders.top_inventors(register)) == [
        ("I1", "Ann Lee", "US", 3),
        ("I2", "Ken Ito", "JP", 3),
        ("I3", "Ann Lee", "US", 2),
        ("I4", "Shilongo", None, 1),
    ]
    assert collect_rows(leaders.top_companies(register, 2)) == [
        ("C1", "Acme", "US", "2", 2),
        ("C2", "Nihon", "JP", "3", 1),
    ]
    assert collect_rows(leaders.top_countries(register)) == [
        ("US", 5, 2, 71.4286),
        ("JP", 3, 1, 42.8571),
    ]
    assert collect_rows(leaders.top_company_per_country(register)) == [
        ("US", "C1", "Acme", 2),
        ("JP", "C2", "Nihon", 1),
    ]
    assert [row[3:] for row in collect_rows(leaders.inventor_ranking(register))] == [
        (3, 1, 1, 37.5),
        (3, 1, 1, 37.5),
        (2, 3, 2, 25.0),
    ]


def test_yearly_series_skip_empty_years(register):
    assert collect_rows(trends.yearly_change(register)) == [
        (2019, 2, None),
        (2021, 1, -1),
        (2022, 3, 2),
    ]
    assert collect_rows(trends.yearly_scaled(register)) == [
        (2019, 2, 20),
        (2021, 1, 10),
        (2022, 3, 30),
    ]
    assert collect_rows(trends.yearly_trends(register, YearRange(1985, 2019))) == [
        (1985, 1),
        (2019, 2),
    ]


def test_details_are_sorted_newest_first(register):
    assert [
        (row.patent_id, row.inventor, row.company)
        for row in details.patent_details(register).collect()
    ] == [
        ("P4", "Shilongo", "Jo Ray"),
        ("P1", "Ann Lee", "Acme"),
        ("P1", "Ann Lee", "Nihon"),
        ("P1", "Ken Ito", "Acme"),
        ("P1", "Ken Ito", "Nihon"),
        ("P2", "Ann Lee", "Acme"),
        ("P2", "Ann Lee", "Acme"),
    ]


@pytest.mark.parametrize("n", [1, 2, 5, 6])
def test_details_limit_applies_to_rows_not_patents(register, n):
    assert (
        collect_rows(details.patent_details(register, n))
        == collect_rows(details.patent_details(register))[:n]
    )


def test_categories(register):
    assert collect_rows(categories.top_categories(register)) == [
        ("257", 3),
        ("D14", 2),
        ("002", 1),
    ]
    assert collect_rows(categories.category_shares(register, 2)) == [
        ("257", 3, 60.0),
        ("D14", 2, 40.0),
    ]


def test_audit_detects_foreign_key_violations(register):
    violations = {
        check: count
        for check, count in collect_rows(audits.audit_constraints(register))
        if count
    }
    assert violations == {
        "links_patent_fk": 1,
        "links_inventor_fk": 1,
        "links_company_fk": 1,
        "citations_patent_fk": 1,
    }


def test_predicate_pushdown_and_column_pruning(register):
    plan = get_executed_plan(trends.yearly_trends(register))
    assert "GreaterThanOrEqual(year,1990)" in plan
    assert "ReadSchema: struct<year:int>" in plan


def test_report_overwrites_existing_output(register, tmp_path):
    (tmp_path / "top_inventors.csv").write_text("left by a run that stopped\n" * 100)
    report_data = report.run_report(register, str(tmp_path))
    file_contents = {path.name: path.read_text("utf-8") for path in tmp_path.iterdir()}
    assert len(file_contents) == 7
    assert file_contents["country_trends.csv"].endswith(
        "share_pct\nUS,5,2,71.4286\nJP,3,1,42.8571\n"
    )
    assert file_contents["patent_report.json"].startswith(
        '{\n  "summary": {\n    "total_patents": 8,\n'
    )

    csv_rows = {
        name: list(csv.reader(file_contents[f"{name}.csv"].splitlines()))
        for name in report.CSV_REPORTS
    }
    assert {name: ",".join(rows[0]) for name, rows in csv_rows.items()} == {
        "top_inventors": "inventor,country,patents",
        "top_companies": "company,country,patents",
        "country_trends": "country,total_patents,total_inventors,share_pct",
        "yearly_trends": "year,total_patents",
        "top_categories": "mainclass_id,patents",
        "inventor_ranking": "inventor,country,patents,global_rank,rank_in_country",
    }
    assert csv_rows["top_inventors"][-2:] == [
        ["Ann Lee", "US", "2"],
        ["Shilongo", "", "1"],
    ]

    json_report = json.loads(file_contents["patent_report.json"])
    assert (
        " ".join(json_report)
        == "summary top_inventors top_companies top_countries yearly_trends top_categories"
    )
    assert json_report["summary"] == {
        "total_patents": 8,
        "total_inventors": 4,
        "total_companies": 4,
    }
    assert json_report["top_inventors"][3] == {
        "rank": 4,
        "name": "Shilongo",
        "country": None,
        "patents": 1,
    }
    assert json_report["top_categories"][2] == {"mainclass_id": "002", "patents": 1}

    lines = [line.split() for line in report.format_report(report_data).splitlines()]
    assert ["Shilongo", "N/A", "1"] in lines
    assert ["2021", "1", "#" * 10] in lines


def test_dashboard_settings_filter_page_rows(register):
    settings = dashboard.PageSettings(top_n=5, years=YearRange(2020, 2024))
    assert collect_rows(dashboard.build_page_rows(register, "trends", settings)) == [
        (1, "2021", 1),
        (2, "2022", 3),
    ]
    assert collect_rows(dashboard.build_page_rows(register, "countries")) == [
        (1, "US", 5, 2, 71.43),
        (2, "JP", 3, 1, 42.86),
    ]
    with pytest.raises(ValueError, match="page must be"):
        dashboard.build_page_rows(register, "citations")


@pytest.mark.parametrize(
    "settings",
    [
        {"top_n": 4},
        {"top_n": 31},
        {"years": YearRange(1975, 2000)},
        {"years": YearRange(2001, 2000)},
    ],
)
def test_dashboard_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must be"):
        dashboard.PageSettings(**settings)


def test_standard_script_matches_analysis_functions(spark, register):
    for name, actual_df in zip(
        scripts.STANDARD_ANALYSES,
        scripts.run_script(register, scripts.get_standard_script()),
    ):
        expected_df = getattr(analyses, name)(spark, register.store.root)
        assert actual_df.dtypes == expected_df.dtypes
        assert collect_rows(actual_df) == collect_rows(expected_df)


def test_script_runs_sequentially_with_parameters_and_comments(register):
    script = """
        -- a comment; it's not a statement
        CREATE OR REPLACE TEMP VIEW titled AS SELECT * FROM patents WHERE title <> 'a;b -- c';
        /* nor; is this */ ;
        SELECT patent_id AS `id;` FROM titled WHERE year = :year AND title <> :title; -- the end
    """
    assert len(scripts.split_statements(script)) == 2
    assert collect_rows(
        scripts.run_sql(register, script, {"year": 2021, "title": "'; --"})
    ) == [("P3",)]


def test_sql_cannot_modify_stored_table(register):
    with pytest.raises(AnalysisException):
        scripts.run_sql(register, "INSERT INTO citations VALUES ('P1', 'P2', NULL)")
    assert_same_rows(
        collect_rows(register.store.read("citations")),
        [
            ("P2", "P1", " cited by examiner "),
            ("P3", "X9", None),
            ("P9", "P1", "cited by applicant"),
        ],
    )
