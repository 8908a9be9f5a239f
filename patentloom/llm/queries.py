"""Corpus operators with production settings. Each query takes a Spark session and a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.llm.chat import format_chats
from patentloom.llm.exact_dedup import find_exact_duplicates
from patentloom.llm.jaccard_join import find_near_duplicates
from patentloom.llm.language_id import fit_language_model, predict_language
from patentloom.llm.mixing import MixtureSettings, plan_mixture, prose_quality
from patentloom.llm.packing import SequenceCapacity, pack_pieces
from patentloom.llm.page_diff import extract_main_text
from patentloom.llm.tokens import tokenize_pieces
from patentloom.llm.toxicity import fit_toxicity_model, predict_toxicity
from patentloom.llm.url_filter import UrlRule, classify_urls
from patentloom.llm.vector_search import nearest_neighbours

MIXTURE = MixtureSettings(weights=(5, 2, 1), budget=1.5, max_epochs=2)
SEQUENCE_CAPACITY = SequenceCapacity(tokens=1024)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOD_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_pieces(
        docs, tokenizer_file, EOD_TOKEN_ID, SEQUENCE_CAPACITY.longest_piece
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with the size of its exact-duplicate group, marking the largest id as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    ).drop("row_key")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a data mixture 1.5 times the corpus size."""
    return plan_mixture(
        read_table(spark, data_dir, "documents"), MIXTURE, prose_quality(F.col("text"))
    ).drop("row_key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences, returning each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = (
        tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return pack_pieces(pieces, SEQUENCE_CAPACITY, docs.count())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of every 100th one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the deciding rule or host reputation."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, joining its text blocks with spaces."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "text", F.array_join("lines", " ")
    )
    length = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", length, "partner_url", "shared_lines"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near duplicates (Jaccard >= 0.85 on 4-word shingles)."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).drop("row_key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = predict_language(fit_language_model(docs.filter(~held_out)))
    return docs.select(
        "doc_id", _held_out_flag(held_out), prediction.alias("found")
    ).select("doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = docs.select(
        "doc_id", _held_out_flag(held_out), predict_toxicity(model).alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as a ChatML transcript with valid turns, and report the edits applied."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def _in_fold(fold: int, of: int) -> Column:
    """Test whether ``doc_id`` hashes to ``fold``. A null id gives null, so it is neither trained on nor held out."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _held_out_flag(held_out: Column) -> Column:
    return F.coalesce(held_out, F.lit(False)).alias("held_out")
