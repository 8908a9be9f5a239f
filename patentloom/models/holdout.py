"""The train/test split shared by the supervised models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_YEAR_STEP = 5


def is_held_out() -> Column:
    """Flag whole grant years as held out, so models are evaluated on unseen years. Undated patents go to training."""
    return F.coalesce(F.col("year") % HOLDOUT_YEAR_STEP == 0, F.lit(False))
