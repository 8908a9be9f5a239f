"""Strict date parsing and year ranges."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date range of a nanosecond timestamp. Years outside it are typos, and a value such as
# 1074 would otherwise be reported as the earliest filing.
EARLIEST_DATE = date(1677, 9, 22)
LATEST_DATE = date(2262, 4, 11)

_YEAR_MONTH_DAY = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


class YearRange(NamedTuple):
    """An inclusive range of calendar years from ``first`` to ``last``."""

    first: int
    last: int

    def covers(self, year_col: str = "year") -> Column:
        """Check whether ``year_col`` is within the range."""
        return F.col(year_col).between(self.first, self.last)

    def each_year(self) -> Column:
        """Explode the range into one row per year."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))


# The default year range for reports, and the widest supported range.
REPORT_YEARS = YearRange(1990, 2024)
REGISTER_YEARS = YearRange(1976, 2024)


def parse_date(col_name: str) -> Column:
    """Strictly parse a year-month-day string column, returning null for invalid or out-of-range dates."""
    text = F.col(col_name)
    parsed_date = text.try_cast("date")
    return F.when(
        text.rlike(_YEAR_MONTH_DAY) & parsed_date.between(EARLIEST_DATE, LATEST_DATE),
        parsed_date,
    )


def date_error_reason(col_name: str) -> Column:
    """Return the reason ``parse_date`` rejects a value, or null for a valid date."""
    text = F.col(col_name)
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(~text.rlike(_YEAR_MONTH_DAY), "other_format")
        .when(text.try_cast("date").isNull(), "impossible_day")
        .when(parse_date(col_name).isNull(), "implausible_year")
    )
