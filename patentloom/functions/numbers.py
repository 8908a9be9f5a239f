"""Column expressions for percentages and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(
    numerator: Column | str, denominator: Column | str, digits: int | None = None
) -> Column:
    """Return a percentage as a double, or null if ``denominator`` is 0. Round half up to ``digits`` if given."""
    percentage = F.try_divide(
        (F.col(numerator) if isinstance(numerator, str) else numerator) * 100.0,
        denominator,
    )
    return percentage if digits is None else F.round(percentage, digits)


def coalesce_zero(col_name: str) -> Column:
    """Replace null counts, such as those from an outer join, with 0."""
    return F.coalesce(col_name, F.lit(0)).alias(col_name)


def to_fixed_point(col_name: str) -> Column:
    """Convert a fraction to integer millionths so that sums do not depend on row order."""
    return (F.col(col_name) * 1_000_000).cast("long")
