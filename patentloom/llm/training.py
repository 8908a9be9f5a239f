"""Size-limited stratified sampling of classifier training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.llm.rows import hash_uniform
from patentloom.session import create_literal_table

MAX_LABELS = 512


def sample_per_label(texts: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Return (``doc_id``, ``label``, ``text``) for at most ``per_label`` ids per label, sampled by id hash.

    ``labels`` is (``doc_id``, ``label``) with string labels; rows containing a null are ignored. ``texts`` is
    (``doc_id``, ``text``), and is also joined on ``label`` if it has that column. If an id has several texts,
    the lexicographically smallest is kept. Only the sampled texts are shuffled.
    """
    valid_labels = labels.dropna().distinct()
    counts = valid_labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    totals = create_literal_table(
        labels.sparkSession, counts, "label string, total long"
    )

    # Downsample first, so each window partition stays close to the sample size even for very frequent labels.
    sample_key = hash_uniform("doc_id")
    candidates = valid_labels.join(F.broadcast(totals), "label").filter(
        sample_key * F.col("total") < 1.25 * per_label + 50
    )
    row_num = F.row_number().over(
        Window.partitionBy("label").orderBy(sample_key, "doc_id")
    )
    sampled = (
        candidates.withColumn("place", row_num)
        .filter(F.col("place") <= per_label)
        .select("doc_id", "label")
    )
    examples = texts.join(
        F.broadcast(sampled),
        [column for column in sampled.columns if column in texts.columns],
    )
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
