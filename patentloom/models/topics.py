"""Discover topics in patent titles without using the official classes, and track them by grant year.

Titles are too short for a mixed-membership topic model, so topics are built by clustering words
instead. Each word is linked to its most significantly co-occurring word, and each connected component
is a subtopic. Applying the same step to subtopics merges them into topics.
Words are not filtered by frequency. Stop words such as "for" co-occur evenly with all words, so their
associations are weak and carry almost no weight. The algorithm is deterministic.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.numbers import to_fixed_point, percent
from patentloom.functions.text import distinct_words
from patentloom.graph.components import component_labels, connected_components, relabel
from patentloom.operators.cleaning import drop_blank, drop_nulls
from patentloom.operators.joins import skew_join
from patentloom.operators.pairs import generate_group_pairs
from patentloom.operators.ranking import top_k, top_k_per_group
from patentloom.operators.totals import count_by, grand_total
from patentloom.register import Register
from patentloom.scratch import Snapshot, keeps_only_result, materialize

TERMS_PER_TOPIC = 5


@keeps_only_result
def title_topic_trends(register: Register, topics: int = 20) -> DataFrame:
    """Return patent counts and shares per grant year for the largest topics, using each title's dominant topic.

    ``topic`` is the topic's highest-scoring word and ``terms`` lists its top words. Titles with a smaller topic
    or no topic are counted under a null topic, so each year's shares sum to 100.
    """
    titled_grants = drop_blank(drop_nulls(register.grants, "year"), "title")
    titles = Snapshot(
        titled_grants.select(
            "patent_id", "year", distinct_words("title").alias("words")
        )
    )
    with_topics = titles.rows.join(
        assign_title_topics(titles.rows, titles.count, levels=2), "patent_id", "left"
    )
    by_topic = materialize(
        count_by(with_topics, "year", "topic", "terms", name="patents")
    )

    patents = F.sum("patents").alias("patents")
    largest = top_k(
        drop_nulls(by_topic, "topic").groupBy("topic", "terms").agg(patents),
        "patents",
        "topic",
        topics,
    )
    labelled = by_topic.drop("terms").join(
        F.broadcast(largest.drop("patents")), "topic", "left"
    )
    counts = labelled.groupBy(
        "year", F.expr("IF(terms IS NULL, NULL, topic) AS topic"), "terms"
    ).agg(patents)
    return counts.join(count_by(titles.rows, "year", name="titles"), "year").select(
        *counts.columns, percent("patents", "titles").alias("share_pct")
    )


def assign_title_topics(
    titles: DataFrame, title_count: int, levels: int = 1
) -> DataFrame:
    """Return the ``topic`` and ``terms`` for each (``patent_id``, ``words``) row, omitting rows with no topic.

    One level yields subtopics about as granular as the official classes; each further level merges related ones.
    Words are weighted by association strength. Words without a significant association determine the topic
    only if no word in the title has one.
    """
    occurrences = titles.select(
        "patent_id", F.size("words").alias("length"), F.explode("words").alias("word")
    )
    word_groups = materialize(
        _group_into_subtopics(
            _find_strongest_associations(occurrences, max(title_count, 1))
        )
    )
    for _ in range(1, levels):
        title_groups = skew_join(occurrences, word_groups, "word").selectExpr(
            "patent_id", "length", "group_id AS word"
        )
        group_edges = _find_strongest_associations(
            materialize(title_groups.distinct()), max(title_count, 1)
        )
        word_groups = materialize(
            relabel(word_groups, "group_id", component_labels(group_edges))
        )

    top_words = top_k_per_group(
        word_groups, "group_id", "surprise", "word", TERMS_PER_TOPIC
    )
    terms = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    labels = top_words.groupBy("group_id").agg(
        terms[0].alias("topic"), F.array_join(terms, " ").alias("terms")
    )
    assignments = (
        skew_join(occurrences, word_groups, "word")
        .groupBy("patent_id", "group_id", "is_firm")
        .agg(F.sum(to_fixed_point("strength")).alias("weight"))
        .groupBy("patent_id")
        .agg(F.expr("max_by(group_id, (is_firm, weight, group_id)) AS group_id"))
    )
    return skew_join(assignments, labels, "group_id").drop("group_id")


def _find_strongest_associations(occurrences: DataFrame, title_count: int) -> DataFrame:
    """For each word ``a``, return the word ``b`` with the most significant above-chance co-occurrence, if any.

    ``surprise`` is the log-likelihood ratio of the co-occurrence count, and ``strength`` is the squared pointwise
    mutual information. ``is_firm`` marks significant associations, which outscore any single co-occurrence.
    """
    frequencies = materialize(count_by(occurrences, "word", name="titles"))
    # Downweight long titles, where any two words are more likely to co-occur.
    avg_length = grand_total(frequencies, F.sum("titles")) / title_count
    pair_weight = F.least(avg_length / F.col("length"), F.lit(1))
    pairs = generate_group_pairs(occurrences, "patent_id", "word").withColumn(
        "worth", pair_weight
    )
    co_occurrences = pairs.groupBy("a", "b").agg(
        (F.sum(to_fixed_point("worth")) / 1_000_000).alias("met")
    )
    for side in "ab":
        co_occurrences = skew_join(
            co_occurrences, frequencies.toDF(side, f"titles_{side}"), side
        )

    observed = F.col("met")
    expected = F.col("titles_a").cast("double") * F.col("titles_b") / title_count
    pmi = F.log(observed / expected)
    scored = co_occurrences.filter(observed > expected).select(
        F.expr("stack(2, a, b, b, a) AS (a, b)"),
        (observed * pmi - (observed - expected)).alias("surprise"),
        (pmi**2).alias("strength"),
    )
    strongest = top_k_per_group(scored, "a", "surprise", "b").drop("position")
    return materialize(
        strongest.withColumn("is_firm", F.col("surprise") >= math.log(title_count))
    )


def _group_into_subtopics(associations: DataFrame) -> DataFrame:
    """Assign a ``group_id`` to each associated ``word`` using connected components.

    A non-significant association may be noise, so it never links a word to a group of significant ones.
    """
    nodes = associations.drop("b").withColumnRenamed("a", "word")
    edges = skew_join(
        associations,
        nodes.selectExpr("word AS b", "is_firm"),
        ["b", "is_firm"],
        "left_semi",
    )
    return nodes.join(
        connected_components(nodes.select("word"), edges).withColumnRenamed(
            "node", "word"
        ),
        "word",
    )
