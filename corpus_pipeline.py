"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last
return rows of ``documents`` unchanged, so the output of any stage can be stored and inspected.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.llm.exact_dedup import drop_exact_duplicates
from patentloom.llm.jaccard_join import drop_near_duplicates
from patentloom.llm.language_id import fit_language_model, filter_by_language_score
from patentloom.llm.mixing import mix_sources, prose_quality
from patentloom.llm.packing import assemble_sequences, pack_pieces
from patentloom.llm.queries import (
    MIXTURE,
    SEQUENCE_CAPACITY,
    tokenize_documents,
    read_table,
)
from patentloom.llm.stages import run_stages
from patentloom.scratch import keeps_only_result
from patentloom.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents with a low language score."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 0.8 Jaccard similarity of five-word shingles, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights; a document appears once for each time it is sampled."""
    return mix_sources(docs, MIXTURE, prose_quality(F.col("text")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk with its token ids and position in a packed sequence."""
    return pack_pieces(
        tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")),
        SEQUENCE_CAPACITY,
        docs.count(),
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Store the output of every stage and the assembled sequences. Rerun to resume after an interruption."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument(
        "--out", required=True, help="where each stage gets a folder of its name"
    )
    args = parser.parse_args(arguments)

    docs = read_table(build_session(), args.folder, "documents")
    stages = [
        *STAGES,
        ("sequences", lambda spark, chunks, sf_dir: assemble_sequences(chunks)),
    ]
    for name, df in {
        "documents": docs,
        **run_stages(stages, docs, args.folder, args.out),
    }.items():
        print(f"{name:<20}{df.count():>16,} rows")


if __name__ == "__main__":
    main()
