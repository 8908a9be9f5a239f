"""Tests that evaluate the models on holdout data against simple baselines."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from patentloom import open_register
from patentloom.functions.text import distinct_words
from patentloom.models import topics
from patentloom.models.suggestions import suggest_classes
from patentloom.queries import analyses
from patentloom.scratch import Snapshot
from patentloom.session import create_literal_table
from tests.support import (
    assert_same_rows,
    query_reference_tables,
    collect_rows,
    write_parquet_extracts,
)

COMPANY_CLASSES_JOIN = "patent_owners JOIN companies USING (company_id) JOIN patent_classes USING (patent_id)"


def compute_normalized_profiles(folder):
    counts = pd.DataFrame(
        query_reference_tables(
            folder,
            f"SELECT company_id, mainclass_id, count(*) FROM {COMPANY_CLASSES_JOIN} GROUP BY ALL",
        )
    )
    matrix = counts.pivot(index=0, columns=1, values=2).fillna(0)
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


def test_similar_companies_match_exact_nearest_neighbours_on_small_data(spark, folder):
    profiles = compute_normalized_profiles(folder)
    cosine_matrix = profiles @ profiles.T - 2 * np.eye(len(profiles))
    actual = defaultdict(list)
    for row in sorted(analyses.similar_company_portfolios(spark, folder).collect()):
        assert row.similarity == pytest.approx(
            cosine_matrix.at[row.company_id, row.rival_id], abs=1e-12
        )
        assert row.position == len(actual[row.company_id]) + 1
        actual[row.company_id].append(row.similarity)
    for company, similarities in cosine_matrix.items():
        assert actual[company] == pytest.approx(
            similarities[similarities > 0].nlargest(5).tolist()
        )


def test_similar_companies_have_high_recall_when_data_exceeds_window(spark, data_root):
    folder = str(data_root / "sf0.1")
    profiles = compute_normalized_profiles(folder)
    cosine_matrix = profiles.values @ profiles.values.T - 2 * np.eye(len(profiles))
    top_five = np.sort(cosine_matrix, axis=1)[:, -5:]
    neighbours = analyses.similar_company_portfolios(spark, folder).toPandas()
    fifth_best = pd.Series(top_five[:, 0], profiles.index)[neighbours.company_id].values
    assert (neighbours.similarity >= fifth_best - 1e-9).sum() >= 0.99 * (
        top_five > 0
    ).sum()


def test_company_segments_converge_to_compact_clusters(spark, folder):
    profiles = compute_normalized_profiles(folder)
    result = analyses.company_segments(spark, folder).toPandas().set_index("company_id")
    patent_counts = dict(
        query_reference_tables(
            folder,
            f"SELECT company_id, count(DISTINCT patent_id) FROM {COMPANY_CLASSES_JOIN} GROUP BY 1",
        )
    )
    assert result.classed_patents.to_dict() == patent_counts

    result = result.loc[profiles.index]
    centroids = profiles.groupby(result.segment).mean()
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[result.segment].values, axis=1
    )
    min_distances = np.min(
        [
            np.linalg.norm(profiles.values - centroid, axis=1)
            for centroid in centroids.values
        ],
        axis=0,
    )
    assert set(result.segment) <= set(range(12))
    assert np.allclose(result.distance, assigned_distances, rtol=0, atol=1e-9)
    assert np.mean(assigned_distances <= min_distances + 1e-9) >= 0.95
    assert (assigned_distances**2).sum() <= 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_suggestions_beat_popularity_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    train_classes = defaultdict(set)
    holdout_classes = defaultdict(set)
    class_years_sql = f"SELECT company_id, mainclass_id, year FROM {COMPANY_CLASSES_JOIN} JOIN patents USING (patent_id) WHERE year > 0"
    for company, code, year in query_reference_tables(folder, class_years_sql):
        (train_classes if year < 2015 else holdout_classes)[company].add(code)
    company_counts = Counter(code for codes in train_classes.values() for code in codes)
    popular_classes = sorted(
        company_counts, key=lambda code: (-company_counts[code], code)
    )
    baseline_hits = sum(
        len(
            holdout_classes[key].intersection(
                [c for c in popular_classes if c not in train_classes[key]][:5]
            )
        )
        for key in train_classes
    )

    rows = collect_rows(analyses.company_class_suggestions(spark, folder))
    assert sorted(row[:2] for row in rows) == [
        (company, n) for company in sorted(train_classes) for n in range(1, 6)
    ]
    assert len({(company, code) for company, _, code, _ in rows}) == len(rows)
    for company, _, code, entered in rows:
        assert code in company_counts and code not in train_classes[company]
        assert entered == (code in holdout_classes[company])
    assert sum(entered for *_, entered in rows) > 1.15 * baseline_hits


def test_holdout_patents_affect_only_entered_column(spark, tmp_path):
    company_patents = [
        ("A", "1", 2000),
        ("B", "1", 2000),
        ("B", "2", 2001),
        ("C", "3", 2002),
        ("A", "3", 2015),
        ("A", "9", 2020),
    ]
    folder = write_parquet_extracts(
        tmp_path,
        raw_patents=[
            (f"P{n}", "Pump", f"{year}-01-04")
            for n, (_, _, year) in enumerate(company_patents)
        ],
        raw_inventors=[
            (f"P{n}", "I", None, None, None) for n in range(len(company_patents))
        ],
        raw_assignees=[
            (f"P{n}", company, company, None, None, "2", None)
            for n, (company, _, _) in enumerate(company_patents)
        ],
        raw_classes=[
            (f"P{n}", code, None) for n, (_, code, _) in enumerate(company_patents)
        ],
    )
    assert_same_rows(
        collect_rows(analyses.company_class_suggestions(spark, folder)),
        [
            ("A", 1, "2", False),
            ("A", 2, "3", True),
            ("B", 1, "3", False),
            ("C", 1, "1", False),
            ("C", 2, "2", False),
        ],
    )


def test_title_classifier_beats_majority_class_baseline(spark, given_folder):
    patents_sql = "SELECT patent_id, lead_class, year % 5 = 0 FROM patents LEFT JOIN lead_classes USING (patent_id)"
    patents = query_reference_tables(given_folder, f"{patents_sql} WHERE title <> ''")
    train_counts = Counter(
        code for _, code, is_holdout in patents if code is not None and not is_holdout
    )
    rows = analyses.title_class_model(spark, given_folder).collect()
    expected = [
        (key, "unlabelled" if code is None else "holdout", code)
        for key, code, is_holdout in patents
        if code is None or is_holdout
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.predicted_class for row in rows} <= set(train_counts)
    holdout_rows = [row for row in rows if row.split == "holdout"]
    error_count = sum(row.predicted_class != row.lead_class for row in holdout_rows)
    assert error_count <= 0.8 * sum(
        row.lead_class != train_counts.most_common(1)[0][0] for row in holdout_rows
    )


def test_title_classifier_ignores_case_and_holdout_labels(spark, tmp_path):
    train_examples = [("Rotary pump", "417")] * 3 + [("Zoom lens", "359")] * 2
    patents = [(title, "2001-01-02", code) for title, code in train_examples]
    patents += [
        ("ZOOM Lens", "2000-01-04", "999"),
        ("zoom lens", "soon", None),
        ("???", "2001-01-02", None),
    ]
    folder = write_parquet_extracts(
        tmp_path,
        raw_patents=[
            (f"P{n}", title, grant_date)
            for n, (title, grant_date, _) in enumerate(patents)
        ]
        + [("P9", " ", None)],
        raw_classes=[(f"P{n}", code, None) for n, (_, _, code) in enumerate(patents)],
    )
    assert_same_rows(
        collect_rows(analyses.title_class_model(spark, folder)),
        [
            ("P5", "holdout", "999", "359"),
            ("P6", "unlabelled", None, "359"),
            ("P7", "unlabelled", None, "417"),
        ],
    )


def test_title_classifier_learns_hundreds_of_classes_from_weak_features(
    spark, tmp_path
):
    titles = [
        f"w{first} w{second}" for first, second in itertools.combinations(range(27), 2)
    ]
    patents = [
        (f"{title} {year}", title, f"{year}-01-04")
        for title in titles
        for year in (2000, 2001, 2002)
    ]
    classes = [(key, title, None) for key, title, _ in patents]
    folder = write_parquet_extracts(tmp_path, raw_patents=patents, raw_classes=classes)
    rows = analyses.title_class_model(spark, folder).collect()
    assert [row.predicted_class for row in rows] == [
        row.lead_class for row in rows
    ] and len(rows) == 351


@pytest.mark.parametrize("slow_share", [0.1, 0.5])
def test_grant_lag_model_fits_classes_with_very_different_lags(
    spark, tmp_path, slow_share
):
    rng, tables = random.Random(3), defaultdict(list)
    for i in range(3000):
        filing_date = date(1980, 1, 1) + timedelta(rng.randrange(9000))
        lag_days = 6400 if rng.random() < slow_share else 400
        tables["raw_patents"].append(
            (str(i), None, str(filing_date + timedelta(lag_days + rng.randrange(9))))
        )
        tables["raw_applications"].append((str(i), str(filing_date)))
        tables["raw_classes"].append((str(i), str(lag_days), None))
    rows = analyses.grant_lag_model(
        spark, write_parquet_extracts(tmp_path, **tables)
    ).collect()
    assert statistics.mean(abs(row.predicted_days - row.lag_days) for row in rows) < 10


def test_suggests_related_class_when_many_neighbours_tie(spark):
    rows = [("wide", f"P{n}", code) for n in range(200) for code in ("hub", f"near{n}")]
    rows += [
        ("narrow", "Q", "hub"),
        *((f"other{n}", f"R{n}", "popular") for n in range(2)),
    ]
    company_classes_df = create_literal_table(
        spark, rows, "company_id string, patent_id string, mainclass_id string"
    )
    suggestions_df = suggest_classes(company_classes_df, 1)
    assert suggestions_df.where("company_id = 'narrow'").first().mainclass_id == "near0"


def test_grant_lag_model_beats_median_baseline(spark, given_folder):
    lags_sql = "SELECT patent_id, grant_date - filing_date AS days, year FROM patents WHERE days >= 0"
    lags = query_reference_tables(given_folder, lags_sql)
    median = statistics.median(days for _, days, year in lags if year % 5)
    rows = analyses.grant_lag_model(spark, given_folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, days) for key, days, year in lags if year % 5 == 0],
    )
    assert all(0 <= row.predicted_days < math.inf for row in rows)
    error = sum(abs(row.predicted_days - row.lag_days) for row in rows)
    assert error <= 0.85 * sum(abs(median - row.lag_days) for row in rows)


def test_unseen_filing_period_falls_back_to_nearest_period(spark, tmp_path):
    folder = write_parquet_extracts(
        tmp_path,
        raw_patents=[
            ("old", None, "1981-01-11"),
            ("new", None, "2021-01-31"),
            ("held out", None, "1990-01-02"),
        ],
        raw_applications=[
            ("old", "1981-01-01"),
            ("new", "2021-01-01"),
            ("held out", "1990-01-01"),
        ],
    )
    assert collect_rows(analyses.grant_lag_model(spark, folder)) == [
        ("held out", 1, 10.0)
    ]


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    folder = write_parquet_extracts(
        tmp_path,
        raw_patents=[("P", "Pump", "2000-01-04")],
        raw_applications=[("P", "2000-01-01")],
        raw_classes=[("P", "417", None)],
    )
    assert collect_rows(analyses.grant_lag_model(spark, folder)) == [("P", 3, None)]
    assert collect_rows(analyses.title_class_model(spark, folder)) == [
        ("P", "holdout", "417", None)
    ]


def test_topic_shares_cover_every_dated_title(spark, folder):
    trends = analyses.title_topic_trends(spark, folder).toPandas()
    title_counts = dict(
        query_reference_tables(
            folder,
            "SELECT year, count(*) FROM patents WHERE title <> '' AND year > 0 GROUP BY 1",
        )
    )
    assert trends.groupby("year").patents.sum().to_dict() == title_counts
    assert np.allclose(trends.groupby("year").share_pct.sum(), 100)
    assert trends.topic.nunique() <= 20


def test_topic_model_recovers_synthetic_topics_by_year(spark, tmp_path):
    rng = random.Random(1)
    stem_by_year = {1991: "optic", 2001: "fluid", 2011: "radio"}
    titles = [
        (year, "Method for " + " ".join(f"{stem}{i}" for i in rng.sample(range(70), 4)))
        for year, stem in stem_by_year.items()
        for _ in range(1000)
    ]
    patents = [
        (f"P{i}", title, f"{year}-03-05") for i, (year, title) in enumerate(titles)
    ]
    register = open_register(
        spark, write_parquet_extracts(tmp_path, raw_patents=patents)
    )
    matched_share_pct = Counter()
    for row in topics.title_topic_trends(register).dropna().collect():
        matched_share_pct[row.year] += row.share_pct * all(
            term.startswith(stem_by_year[row.year]) for term in row.terms.split()
        )
    assert all(matched_share_pct[year] > 90 for year in stem_by_year)


def test_topic_model_recovers_five_equally_sized_topics(spark, tmp_path):
    topic_terms = [
        "anode battery lithium",
        "blade rotor wind",
        "fibre laser optic",
        "cell gene virus",
        "cache disk memory",
    ]
    patents = [
        (f"P{i}", f"Method for a {topic_terms[i % 5]}", "2001-03-05")
        for i in range(2000)
    ]
    register = open_register(
        spark, write_parquet_extracts(tmp_path, raw_patents=patents)
    )
    trends = topics.title_topic_trends(register).collect()
    assert_same_rows(
        [row[2:] for row in trends], [(terms, 400, 20.0) for terms in topic_terms]
    )


@pytest.mark.parametrize(
    "respell",
    [str.upper, lambda first_name: f"{first_name[0]}.", lambda first_name: None],
    ids=["case", "initial", "half"],
)
def test_identity_resolution_merges_duplicates_but_not_distinct_people_with_same_name(
    spark, tmp_path, respell
):
    # Synthetic inventors: ten people share each name, and every fourth person has two IDs.
    rng = random.Random(2)
    inventors, assignees, classes = [], [], []
    for person in range(400):
        first_name = "Ann" + "a" * (person % 40)
        home_location = rng.randrange(200)
        company = rng.randrange(100)
        class_code = rng.randrange(30)
        for i in range(4):
            patent = f"P{person}-{i}"
            id_suffix = "b" if person % 4 == 0 and i > 1 else "a"
            name_variant = respell(first_name) if id_suffix == "b" else first_name
            location = home_location if rng.random() < 0.9 else rng.randrange(200)
            inventors.append(
                (
                    patent,
                    f"{person}{id_suffix}",
                    name_variant,
                    rng.choice(["Lee", "Lee, Jr."]),
                    f"L{location}",
                )
            )
            inventors.append((patent, f"colleague of {person}", None, None, None))
            assignees.append((patent, f"C{company}", "Firm", None, None, "2", None))
            classes.append((patent, str(class_code), None))
    folder = write_parquet_extracts(
        tmp_path,
        raw_inventors=inventors,
        raw_assignees=assignees,
        raw_classes=classes,
        raw_locations=[(f"L{location}", "Town", None, "US") for location in range(200)],
    )
    rows = analyses.inventor_identity_resolution(spark, folder).collect()
    merged = [row for row in rows if row.person_id != row.inventor_id]
    true_positives = [
        row for row in merged if row.person_id[:-1] == row.inventor_id[:-1]
    ]
    assert len(rows) == 500
    assert len(true_positives) >= 0.95 * max(100, len(merged))
    assert {(row.person_ids, row.person_patents) for row in true_positives} == {(2, 4)}


def test_duplicates_merge_when_each_attribute_also_matches_same_name_inventor_with_more_patents(
    spark, tmp_path
):
    # Synthetic (ID, first name, location, owner, class) rows: ten people per name, every fourth with two IDs.
    filings = [
        (
            f"{person}{id_suffix}",
            "Ann" + "a" * (person % 20),
            f"L{person}",
            f"C{person}",
            f"K{person}",
        )
        for person in range(200)
        for id_suffix in ("ab" if person % 4 == 0 else "a")
    ]
    for shared_index, shared_value in enumerate(["L0", "C0", "K0"]):
        for i in range(3):
            attributes = [
                shared_value if index == shared_index else f"own {shared_index} {i}"
                for index in range(3)
            ]
            filings.append((f"busy{shared_index}", "Ann", *attributes))
    folder = write_parquet_extracts(
        tmp_path,
        raw_inventors=[
            (f"P{n}", key, first_name, "Lee", location)
            for n, (key, first_name, location, _, _) in enumerate(filings)
        ],
        raw_assignees=[
            (f"P{n}", row[3], "Firm", None, None, "2", None)
            for n, row in enumerate(filings)
        ],
        raw_classes=[(f"P{n}", row[4], None) for n, row in enumerate(filings)],
        raw_locations=[(row[2], "Town", None, "US") for row in filings],
    )
    rows = analyses.inventor_identity_resolution(spark, folder).collect()
    merged = {
        row.inventor_id: (row.person_id, row.person_patents)
        for row in rows
        if row.person_id != row.inventor_id
    }
    assert merged == {f"{person}b": (f"{person}a", 2) for person in range(0, 200, 4)}


def test_identity_resolution_maps_each_inventor_to_one_person(spark, folder):
    rows = analyses.inventor_identity_resolution(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        query_reference_tables(folder, "SELECT inventor_id, name FROM inventors"),
    )
    person_by_inventor = {row.inventor_id: row.person_id for row in rows}
    patents_by_person = defaultdict(set)
    for patent, inventor in query_reference_tables(folder, "FROM patent_inventors"):
        patents_by_person[person_by_inventor.get(inventor)].add(patent)
    id_counts = Counter(person_by_inventor.values())
    for row in rows:
        assert (row.person_ids, row.person_patents) == (
            id_counts[row.person_id],
            len(patents_by_person[row.person_id]),
        )


@pytest.mark.parametrize(
    ("levels", "purity"),
    [(1, 0.6), (2, 0.33)],
    ids=["subthemes", "themes of several classes"],
)
def test_unsupervised_topics_align_with_official_classes(
    spark, data_root, levels, purity
):
    register = open_register(spark, str(data_root / "sf0.1"))
    titles = Snapshot(
        register.grants.select("patent_id", distinct_words("title").alias("words"))
    )
    assignments = (
        topics.assign_title_topics(titles.rows, titles.count, levels)
        .join(register.lead_classes, "patent_id")
        .toPandas()
    )
    majority_class_count = (
        pd.crosstab(assignments.topic, assignments.lead_class).max(axis=1).sum()
    )
    assert len(assignments) > 0.5 * titles.count
    assert majority_class_count > purity * len(assignments)
