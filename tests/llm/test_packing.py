"""Test tokenization against the reference tokenizer, and packing by round trip and against naive best fit."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from patentloom.llm import queries
from patentloom.llm.packing import (
    SequenceCapacity,
    OpenSequences,
    assemble_sequences,
    pack_pieces,
)
from patentloom.llm.tokens import BatchEncoder, tokenize_pieces
from tests.llm.support import EDGE_CASE_DOCUMENTS, read_input_rows, table
from tests.support import assert_same_rows, collect_rows


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def compute_expected_chunks(documents, max_tokens):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_group_sequences(rows):
    """Group chunks by sequence in offset order, asserting that their offsets are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        assert [row.offset for row in chunks] == list(
            accumulate((row.length for row in chunks[:-1]), initial=0)
        )
    return sequences


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(3)
    fragments = [
        *"   \n\t\r\0'ast1.<é世",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "'re",
        " the",
        "<|endoftext|>",
        "😀",
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = BatchEncoder(Tokenizer.from_file(get_tokenizer_path(name)))
    for texts in (
        [""],
        [" ", "a"],
        ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)],
    ):
        ids, offsets = encoder.encode(pa.array(["before", *texts])[1:])
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_query_packs_all_tokens_with_near_minimal_sequence_count(spark, given_folder):
    rows = queries.packed_sequences(spark, given_folder).collect()
    documents = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(given_folder, "documents")
    ]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in compute_expected_chunks(documents, 1024)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    sequence_lengths = [
        sum(row.length for row in chunks)
        for chunks in validate_and_group_sequences(rows).values()
    ]
    assert (
        max(sequence_lengths) == 1024
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 1024
    )


def test_edge_case_rows_round_trip_within_all_capacity_limits(spark):
    capacity = SequenceCapacity(tokens=64, documents=4, attention=1700)
    documents = EDGE_CASE_DOCUMENTS + [
        (n, "a b " * (n % 37), "en", "a") for n in range(10, 400)
    ]
    chunks_df = tokenize_pieces(
        table(spark, documents), get_tokenizer_path(), 2, capacity.longest_piece
    )
    conflicting_df = chunks_df.selectExpr(
        "*", "'x' AS pool", "'x' AS row", "'x' AS offset"
    )
    packed_df = pack_pieces(
        conflicting_df, capacity, len(documents), documents_per_pool=100
    )
    rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in rows],
        compute_expected_chunks([row[:2] for row in documents], 41),
    )

    sequences = validate_and_group_sequences(rows)
    for chunks in sequences.values():
        lengths = np.array([row.length for row in chunks])
        assert lengths.sum() <= 64 and len(lengths) <= 4 and lengths @ lengths <= 1700
    assembled = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(row.ids for row in chunks)
        for sequence_id, chunks in sequences.items()
    }


def test_placement_minimizes_weighted_residual_norm():
    capacity = SequenceCapacity(
        tokens=128, documents=4, attention=8192, weights=(1, 2, 0.5)
    )
    rng = random.Random(4)
    sequences = OpenSequences(capacity)
    loads = []
    limits = np.array(capacity.limits())
    for length in (rng.randint(1, 90) for _ in range(500)):
        demand = np.array([length, 1, length**2])
        candidates = [
            (capacity.weights @ (1 - (load + demand) / limits) ** 2, index)
            for index, load in enumerate(loads)
            if (load + demand <= limits).all()
        ]
        if not candidates:
            loads.append(np.zeros(3, int))
        _, best_index = min(candidates, default=(0, len(loads) - 1))
        assert sequences.place(length) == (best_index, loads[best_index][0])
        loads[best_index] += demand


def test_rejects_chunk_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        OpenSequences(SequenceCapacity(tokens=8)).place(9)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            pack_pieces(
                queries.tokenize_documents(table(spark, [])),
                queries.SEQUENCE_CAPACITY,
                0,
            )
        )
        == []
    )
