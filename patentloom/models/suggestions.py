"""Recommend the technology classes a company is likely to enter next.

Classes that co-occur on a patent are neighbours. A company's score for a class is the one-step
transition probability from its existing classes, plus a smaller term for the class's popularity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.numbers import to_fixed_point
from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.pairs import generate_group_pairs
from patentloom.operators.ranking import top_k_per_group
from patentloom.operators.totals import count_by
from patentloom.register import Register
from patentloom.scratch import keeps_only_result, materialize
from patentloom.session import get_shuffle_partitions

POPULARITY_WEIGHT = 0.3

# Pseudocount added to each class's co-occurrence total so rare classes don't get inflated transition probabilities.
SMOOTHING = 20


@keeps_only_result
def company_class_suggestions(
    register: Register, cutoff_year: int = 2015, n: int = 5
) -> DataFrame:
    """Suggest ``n`` new classes per company from grants before ``cutoff_year`` and flag those it ``entered`` since."""
    with_year = skew_join(register.company_patents, register.grant_years(), "patent_id")
    classified = materialize(skew_join(with_year, register.patent_classes, "patent_id"))
    is_train = F.col("year") < cutoff_year
    holdout = (
        classified.filter(~is_train)
        .select("company_id", "mainclass_id", F.lit(True).alias("entered"))
        .distinct()
    )
    evaluated = suggest_classes(classified.filter(is_train), n).join(
        holdout, ["company_id", "mainclass_id"], "left"
    )
    return evaluated.select("company_id", "position", "mainclass_id", "entered").fillna(
        False
    )


def suggest_classes(classified: DataFrame, n: int) -> DataFrame:
    """Return each company's top ``n`` classes among those held only by other companies.

    ``classified`` must contain distinct (company, patent, class) rows.
    """
    counts = materialize(
        count_by(classified, "company_id", "mainclass_id", name="patents")
    )
    popularity = _compute_class_popularity(counts)
    # Each company's window has at most one row per class. Repartition because the next join fans out.
    company_window = Window.partitionBy("company_id")
    class_shares = counts.repartition(
        get_shuffle_partitions(classified.sparkSession), "company_id"
    ).withColumn("share", F.col("patents") / F.sum("patents").over(company_window))
    transition_scores = skew_join(
        class_shares, _compute_class_transitions(classified), "mainclass_id"
    ).selectExpr("company_id", "neighbour AS mainclass_id", "share * chance AS pull")
    # A class with no transition score can only reach the top n if its popularity rank is at most n + held.
    ranks = F.explode(F.sequence(F.lit(1), F.col("held") + n))
    candidate_ranks = count_by(counts, "company_id", name="held").withColumn(
        "rank", ranks
    )
    popular_classes = skew_join(candidate_ranks, popularity, "rank").select(
        "company_id", "mainclass_id"
    )
    candidates = (
        union_all([transition_scores, popular_classes, counts])
        .groupBy("company_id", "mainclass_id")
        .agg(
            F.zeroifnull(F.sum(to_fixed_point("pull"))).alias("pull"),
            F.count("patents").alias("held"),
        )
        .filter("held = 0")
    )
    score = F.col("pull") + to_fixed_point("popularity") * POPULARITY_WEIGHT
    scored = skew_join(candidates, popularity, "mainclass_id").withColumn(
        "score", score
    )
    top_classes = top_k_per_group(scored, "company_id", "score", "mainclass_id", n)
    return top_classes.select("company_id", "position", "mainclass_id")


def _compute_class_popularity(company_classes: DataFrame) -> DataFrame:
    """Return each class's share of all (company, class) pairs and its rank by that share."""
    rank_window = Window.orderBy(F.desc("holders"), "mainclass_id")
    return materialize(
        count_by(company_classes, "mainclass_id", name="holders").select(
            "mainclass_id",
            (F.col("holders") / F.sum("holders").over(Window.partitionBy())).alias(
                "popularity"
            ),
            F.row_number().over(rank_window).cast("long").alias("rank"),
        )
    )


def _compute_class_transitions(classified: DataFrame) -> DataFrame:
    """Estimate the probability (``chance``) that another class on a ``mainclass_id`` patent is ``neighbour``."""
    pairs = generate_group_pairs(
        classified.select("patent_id", "mainclass_id").distinct(),
        "patent_id",
        "mainclass_id",
    )
    co_occurrences = count_by(pairs, "a", "b", name="meetings").selectExpr(
        "stack(2, a, b, b, a) AS (mainclass_id, neighbour)", "meetings"
    )
    probability = F.col("meetings") / (
        F.sum("meetings").over(Window.partitionBy("mainclass_id")) + SMOOTHING
    )
    return materialize(co_occurrences.withColumn("chance", probability))
