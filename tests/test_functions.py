"""Unit tests for the column functions: text cleaning, names, dates and percentages."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from patentloom.functions.dates import parse_date
from patentloom.functions.numbers import percent
from patentloom.functions.text import (
    MISSING_TOKENS,
    WHITESPACE,
    ascii_lower,
    assignee_name,
    clean,
    full_name,
    nullify_tokens,
    distinct_words,
)
from patentloom.session import create_literal_table


@pytest.fixture
def check(spark):
    """Provide a helper asserting that an expression over columns a, b, c maps each key of ``cases`` to its value."""

    def assert_expression_results(expression, cases, dtype="string"):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        ddl = ", ".join(f"{name} {dtype}" for name in "abc"[: len(inputs[0])])
        results = [
            row[0]
            for row in create_literal_table(spark, inputs, ddl)
            .select(expression)
            .collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_expression_results


def test_missing_value_tokens_are_matched_exactly_before_trimming(check):
    assert len(MISSING_TOKENS) == 19
    check(
        clean("a"),
        {
            **dict.fromkeys(MISSING_TOKENS),
            None: None,
            " NA ": "NA",
            "  ": "",
            "Null": "Null",
        },
    )


def test_clean_trims_only_leading_and_trailing_unicode_whitespace(check):
    assert len(WHITESPACE) == 29
    zero_width_text = "\N{ZERO WIDTH SPACE}x"
    check(
        clean("a"),
        {
            **{f"{space}x{space}y{space}": f"x{space}y" for space in WHITESPACE},
            zero_width_text: zero_width_text,
        },
    )


def test_missing_value_tokens_are_configurable(check):
    check(
        nullify_tokens("a", ["it's", "\\N", "${x}"]),
        {"it's": None, "\\N": None, "${x}": None, "NA": "NA", "": ""},
    )
    check(nullify_tokens("a", []), {"NA": "NA"})


def test_full_name(check):
    check(
        full_name("a", "b"),
        {
            ("Ann", "Lee"): "Ann Lee",
            (None, "Lee"): "Lee",
            ("Ann", ""): "Ann",
            (None, None): "",
        },
    )


def test_assignee_name_falls_back_to_person_name(check):
    cases = {
        ("Acme", "Jo", "Ray"): "Acme",
        ("", "Jo", "Ray"): "Jo Ray",
        (None, None, "Ray"): "Ray",
        (None,) * 3: "",
    }
    check(assignee_name("a", "b", "c"), cases)


def test_parse_date_accepts_only_valid_in_range_year_month_day(check):
    valid = {
        "2020-01-05": date(2020, 1, 5),
        "2020-2-29": date(2020, 2, 29),
        "1677-09-22": date(1677, 9, 22),
        "2262-4-11": date(2262, 4, 11),
    }
    out_of_range = [
        "2019-02-29",
        "1975-00-00",
        "2020-13-01",
        "1677-09-21",
        "2262-04-12",
        "0000-01-01",
    ]
    malformed = [
        "2020-01-05 00:00:00",
        "2020-01-05T",
        "2020-01-05\n",
        "2020-01",
        "20200105",
        "+2020-01-05",
        "",
        None,
    ]
    check(
        parse_date("a"),
        {**valid, **dict.fromkeys([*out_of_range, *malformed, "２０２０-01-05"])},
    )


def test_percent_rounds_half_up_and_handles_zero_denominator(check):
    check(
        percent("a", "b", 1),
        {(1, 16): 6.3, (1, 3): 33.3, (29, 2000): 1.5, (0, 0): None},
        "bigint",
    )


def test_case_folding_is_ascii_only(check):
    check(ascii_lower("a", drop=" .,"), {"ÄCME Co., Ltd.": "Äcmecoltd"})
    check(
        distinct_words(F.col("a")),
        {
            "Self-aligning PUMP; pump für 部品": [
                "self",
                "aligning",
                "pump",
                "für",
                "部品",
            ],
            "?": [],
        },
    )
