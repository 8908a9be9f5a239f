"""Small synthetic corpora and helpers for the tests."""

import duckdb
import pyarrow.parquet as pq

from patentloom.session import create_literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = "row row_key block content size node label score count copies target pool part order vector id host".split()

EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", "a"),
    (4, "the same five words twice", "en", "b"),
    (4, "the same five words twice", "en", "b"),
    (5, "one id with a first text", "en", "b"),
    (5, "and another for that id", "en", None),
    (None, "a text without any id", "en", "b"),
    (None, "the same five words twice", None, "a"),
    (6, "grüße 世界 \N{GRINNING FACE} \0 end", "de", "ü"),
    (7, " ".join(f"word{number}" for number in range(60_000)), "en", "a"),
]


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns whose names conflict with the operators' own."""
    df = create_literal_table(spark, rows, schema)
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def create_documents_df(spark, texts):
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def generate_random_words(
    rng,
    count,
    syllables=("ka", "lo", "mi", "ren", "sto", "va", "bu", "tes", "nor", "pi"),
):
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def read_input_rows(input_dir, table_name):
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def query_documents(input_dir, sql):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{input_dir}/documents.parquet'")
    return connection.execute(sql).fetchall()
