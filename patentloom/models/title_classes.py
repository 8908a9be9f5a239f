"""Predict a patent's technology class from its title.

The model is a DataFrame of per-word class weights (votes), so the vocabulary size is unbounded. A word's
weight for a class is how much P(class | word) exceeds the class prior. No counts are pruned. Titles are scored
in blocks, and a word's weights are shuffled once per block that uses it rather than once per title.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from patentloom.functions.numbers import to_fixed_point
from patentloom.functions.ranges import entries, portions, positions
from patentloom.functions.text import distinct_words
from patentloom.models.holdout import is_held_out
from patentloom.operators.cleaning import drop_blank
from patentloom.operators.joins import skew_join
from patentloom.operators.totals import count_by, grand_total, row_count
from patentloom.register import Register
from patentloom.scratch import Snapshot, keeps_only_result, materialize

TITLES_PER_BLOCK = 65_536


@dataclass(frozen=True)
class TitleClassifier:
    """Bag-of-words classifier for patent titles.

    ``priors`` has columns (lead_class, prior, code). ``votes`` has columns (word, certainty, codes, likelihoods),
    with certainty and likelihoods stored as fixed-point millionths.
    """

    votes: DataFrame
    priors: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TitleClassifier":
        """Fit the classifier on rows with a ``title`` and a ``lead_class``."""
        class_counts = count_by(train_df, "lead_class", name="examples")
        prior = (F.col("examples") / row_count(train_df)).alias("prior")
        code = (F.row_number().over(Window.orderBy("lead_class")) - 1).alias("code")
        priors = materialize(class_counts.select("lead_class", prior, code))
        word_counts = count_by(
            train_df.select("lead_class", _explode_title_words()),
            "word",
            "lead_class",
            name="together",
        )
        vectors = (
            skew_join(word_counts, priors, "lead_class")
            .groupBy("word")
            .agg(
                F.collect_list(F.struct("code", "together")).alias("seen"),
                F.sum("together").alias("titles"),
            )
        )
        # Smooth with a pseudocount of 1 in the denominator so a word seen only once doesn't get probability 1.
        votes = vectors.withColumn("certainty", F.expr("titles / (titles + 1)")).select(
            "word",
            to_fixed_point("certainty").alias("certainty"),
            F.col("seen.code").alias("codes"),
            F.expr(
                "transform(seen.together, together -> int(together / (titles + 1) * 1000000)) AS likelihoods"
            ),
        )
        return cls(materialize(votes), priors)

    def predict(self, patents: DataFrame) -> DataFrame:
        """Add ``predicted_class``, the class with the highest sum of prior and word weights.

        Titles with no known words fall back to the most frequent class.
        """
        titles = Snapshot(
            patents.select("patent_id", distinct_words("title").alias("words"))
        )
        block_id = F.pmod(
            F.xxhash64("patent_id"), F.lit(titles.count // TITLES_PER_BLOCK + 1)
        )
        block_words = titles.rows.select(
            block_id.alias("block"), F.explode("words").alias("word")
        ).distinct()
        votes_by_block = skew_join(block_words, self.votes, "word").groupBy("block")
        cogrouped = (
            titles.rows.withColumn("block", block_id)
            .groupBy("block")
            .cogroup(votes_by_block)
        )
        schema = f"patent_id {dict(patents.dtypes)['patent_id']}, voted string"
        predictions = cogrouped.applyInArrow(
            _make_class_predictor(self.priors.orderBy("code").collect()), schema
        )
        majority_class = grand_total(
            self.priors, F.max(F.struct("prior", "lead_class"))
        )["lead_class"]
        predicted_class = F.coalesce("voted", majority_class).alias("predicted_class")
        return patents.join(predictions, "patent_id", "left").select(
            *patents.columns, predicted_class
        )


@keeps_only_result
def title_class_model(register: Register) -> DataFrame:
    """Train on labelled patents outside the holdout years, then predict for the holdout and unlabelled patents."""
    split = (
        F.when(F.col("lead_class").isNull(), "unlabelled")
        .when(is_held_out(), "holdout")
        .otherwise("train")
    )
    titled_grants = drop_blank(register.grants, "title").join(
        register.lead_classes, "patent_id", "left"
    )
    patents = materialize(
        titled_grants.select("patent_id", split.alias("split"), "lead_class", "title")
    )
    classifier = TitleClassifier.fit(patents.filter("split = 'train'"))
    return classifier.predict(patents.filter("split <> 'train'")).drop("title")


def _explode_title_words() -> Column:
    return F.explode(distinct_words("title")).alias("word")


def _make_class_predictor(
    classes: list[Row],
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function that predicts the highest-scoring class for each title.

    Only classes seen with the title's words in training are candidates. Ties go to the lowest class code.
    """
    class_names = pa.array([row.lead_class for row in classes], pa.string())
    priors = np.array([row.prior for row in classes])

    def predict_block(titles: pa.Table, votes: pa.Table) -> pa.Table:
        title_idx, words = entries(titles["words"])
        word_idx = (
            pc.index_in(words, votes["word"].combine_chunks()).fill_null(-1).to_numpy()
        )
        matched_titles, title_idx = np.unique(
            title_idx[word_idx >= 0], return_inverse=True
        )
        word_idx = word_idx[word_idx >= 0]
        parent_idx, codes = entries(votes["codes"])
        codes = codes.to_numpy()
        likelihoods = entries(votes["likelihoods"])[1].to_numpy()
        offsets = np.searchsorted(parent_idx, word_idx)
        lengths = np.bincount(parent_idx)[word_idx]
        certainty = votes["certainty"].to_numpy()[word_idx]

        best_codes = np.zeros(len(matched_titles), int)
        for batch in portions(title_idx, lengths + len(priors)):
            start = title_idx[batch.start]
            row_idx = title_idx[batch] - start
            entry_idx = positions(offsets[batch], lengths[batch])
            flat_idx = (
                np.repeat(row_idx * len(priors), lengths[batch]) + codes[entry_idx]
            )
            # Each word adds its likelihood to the class score and subtracts the prior weighted by its certainty.
            total_certainty = (
                np.bincount(row_idx, certainty[batch])[:, None] / 1_000_000
            )
            baseline = np.trunc(priors * (1 - total_certainty) * 1_000_000)
            scores = baseline.ravel() + np.bincount(
                flat_idx, likelihoods[entry_idx], baseline.size
            )
            scores[np.bincount(flat_idx, minlength=baseline.size) == 0] = -np.inf
            best_codes[start : start + len(baseline)] = scores.reshape(
                baseline.shape
            ).argmax(axis=1)
        return pa.table(
            {
                "patent_id": titles["patent_id"].take(matched_titles),
                "voted": class_names.take(best_codes),
            }
        )

    return predict_block
