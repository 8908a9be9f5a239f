"""Predict the lag between filing and grant.

The model is a median polish: a baseline lag per filing period plus an effect per lead class, each alternately
refitted to the other's residuals. Medians minimise the absolute error and are robust to mistyped dates. They are
exact, and their aggregation state is one count per distinct number of days, regardless of group size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.dates import EARLIEST_DATE, LATEST_DATE
from patentloom.models.holdout import is_held_out
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join
from patentloom.register import Register
from patentloom.scratch import Snapshot, keeps_only_result, materialize

PERIOD_YEARS = 5

# Convergence threshold: stop once an iteration reduces the training error by less than this fraction.
MIN_GAIN = 0.005


@dataclass(frozen=True)
class GrantLagModel:
    """``periods`` is (period, period_days) for every possible filing date; ``classes`` is (lead_class, class_days)."""

    periods: DataFrame
    classes: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "GrantLagModel":
        """Fit the model on rows with ``filing_date``, ``lead_class`` and ``lag_days``."""
        lag_counts = materialize(
            examples.groupBy(
                _filing_period().alias("period"), "lead_class", "lag_days"
            ).count()
        )
        # Initialise with the midhinge: a median would get stuck on one of two equally sized, well-separated classes.
        midhinge = F.expr(
            "(percentile(lag_days, 0.25, count) + percentile(lag_days, 0.75, count)) / 2 AS period_days"
        )
        periods = lag_counts.groupBy("period").agg(midhinge)
        error = math.inf
        while True:
            # Shrink the effects of small classes towards zero.
            effect = F.expr(
                "percentile(lag_days - period_days, 0.5, count) * sum(count) / (sum(count) + 1)"
            )
            class_lags = skew_join(
                drop_nulls(lag_counts, "lead_class"), periods, "period"
            )
            classes = materialize(
                class_lags.groupBy("lead_class").agg(effect.alias("class_days"))
            )
            residuals = skew_join(lag_counts, classes, "lead_class", "left").selectExpr(
                "period", "count", "lag_days - zeroifnull(class_days) AS rest"
            )
            medians = residuals.groupBy("period").agg(
                F.expr("percentile(rest, 0.5, count) AS period_days")
            )
            by_period = skew_join(residuals, medians, "period").groupBy(
                *medians.columns
            )
            fitted = Snapshot(
                by_period.agg(F.expr("sum(count * abs(rest - period_days)) AS error")),
                error=F.zeroifnull(F.sum("error")),
            )
            periods = fitted.rows.drop("error")
            previous_error = error
            error = fitted.aggregates["error"]
            # Use a one-day tolerance: smaller errors are rounding noise and could keep shrinking indefinitely.
            if error >= (1 - MIN_GAIN) * previous_error - 1:
                return cls(materialize(_fill_missing_periods(periods)), classes)

    def predict(self, patents: DataFrame) -> DataFrame:
        """Add ``predicted_days``, which is never negative, and null only if the training set was empty."""
        with_period = skew_join(
            patents.withColumn("period", _filing_period()),
            self.periods,
            "period",
            "left",
        )
        days = F.col("period_days") + F.zeroifnull("class_days")
        predicted = F.when(days < 0, 0.0).otherwise(days).alias("predicted_days")
        return skew_join(with_period, self.classes, "lead_class", "left").select(
            *patents.columns, predicted
        )


@keeps_only_result
def grant_lag_model(register: Register) -> DataFrame:
    """Fit on the training grant years, and return the actual and predicted lag of each held-out patent."""
    lags = register.grant_lags.select(
        "patent_id", "filing_date", "lag_days", is_held_out().alias("held_out")
    )
    patents = materialize(lags.join(register.lead_classes, "patent_id", "left"))
    model = GrantLagModel.fit(patents.filter("NOT held_out"))
    return model.predict(patents.filter("held_out")).select(
        "patent_id", "lag_days", "predicted_days"
    )


def _filing_period() -> Column:
    return F.floor(F.year("filing_date") / PERIOD_YEARS)


def _fill_missing_periods(periods: DataFrame) -> DataFrame:
    """Impute each missing period from the nearest fitted one. The unpartitioned window covers at most 118 periods."""
    period = F.col("period")
    window = Window.orderBy("period")
    first = F.floor((F.lag(period).over(window) + period) / 2) + 1
    last = F.floor((F.lead(period).over(window) + period) / 2)
    ranges = periods.select(
        F.coalesce(first, F.lit(EARLIEST_DATE.year // PERIOD_YEARS)).alias("first"),
        F.coalesce(last, F.lit(LATEST_DATE.year // PERIOD_YEARS)).alias("last"),
        "period_days",
    )
    return ranges.select(
        F.explode(F.sequence("first", "last")).alias("period"), "period_days"
    )
