"""Companies compared by their mix of technology classes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patentloom.operators.joins import skew_join
from patentloom.operators.neighbours import find_nearest_neighbours, build_unit_vectors
from patentloom.operators.totals import count_by, count_distinct_by
from patentloom.plans.companies import count_patents_by_company_class
from patentloom.register import Register
from patentloom.scratch import Snapshot, keeps_only_result, materialize


@keeps_only_result
def similar_company_portfolios(
    register: Register, k: int = 5, window: int = 1024
) -> DataFrame:
    """Each company's ``k`` closest technological rivals, by the cosine of their patents per class.

    In each of its classes, a company is compared with at least the ``window`` most alike on either side of it.
    """
    profiles = build_unit_vectors(
        count_patents_by_company_class(register),
        "company_id",
        "mainclass_id",
        "patents",
    )
    return find_nearest_neighbours(profiles, "company_id", k, window).withColumnRenamed(
        "neighbour", "rival_id"
    )


@keeps_only_result
def company_segments(
    register: Register, segments: int = 12, seed: int = 0
) -> DataFrame:
    """k-means segments of the companies' unit-length class profiles, with the distance to the segment's mean."""
    classed = materialize(
        skew_join(register.company_patents, register.patent_classes, "patent_id")
    )
    # The class vocabulary is a fixed list of some hundred codes, whatever the number of patents.
    index = F.row_number().over(Window.orderBy("mainclass_id")) - 1
    vocabulary = Snapshot(
        classed.select("mainclass_id").distinct().withColumn("index", index)
    )
    counts = count_by(classed, "company_id", "mainclass_id", name="patents")
    profiles = build_unit_vectors(
        skew_join(counts, vocabulary.rows, "mainclass_id"),
        "company_id",
        "index",
        "patents",
    )
    assigned = _cluster_profiles(
        materialize(profiles), vocabulary.count, segments, seed
    )
    distances = _compute_centroid_distances(materialize(assigned))
    return count_distinct_by(classed, "company_id", classed_patents="patent_id").join(
        distances, "company_id"
    )


def _cluster_profiles(
    profiles: DataFrame, dimensions: int, segments: int, seed: int
) -> DataFrame:
    if not dimensions:
        return profiles.withColumn("segment", F.lit(0))
    entries = F.expr(
        "sort_array(transform(vector, entry -> (entry.feature AS index, entry.weight AS value)))"
    )
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.lit(dimensions).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    # SQL has no constructor for an ML vector, but reads one from JSON without leaving the JVM.
    parsed = F.from_json(
        F.to_json(F.struct(sparse.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    points = profiles.withColumn("features", parsed["features"])
    model = KMeans(k=segments, seed=seed, predictionCol="segment", tol=1e-3).fit(points)
    return model.transform(points).drop("features")


def _compute_centroid_distances(assigned: DataFrame) -> DataFrame:
    """The distance over a company's own classes, plus the part of the mean that lies outside them."""
    entries = assigned.select("company_id", "segment", F.inline("vector"))
    means = (
        entries.groupBy("segment", "feature")
        .agg(F.sum("weight").alias("total"))
        .join(count_by(assigned, "segment", name="companies"), "segment")
        .selectExpr("segment", "feature", "total / companies AS mean")
        .withColumn(
            "mean_square", F.sum(F.pow("mean", 2)).over(Window.partitionBy("segment"))
        )
    )
    squared = F.expr(
        "sum(pow(weight - mean, 2)) + greatest(max(mean_square) - sum(pow(mean, 2)), 0)"
    )
    compared = skew_join(entries, means, ["segment", "feature"])
    return compared.groupBy("company_id", "segment").agg(
        F.sqrt(squared).alias("distance")
    )
