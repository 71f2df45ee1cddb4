import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweir.llm import packing, queries
from logweir.llm.vocabulary import pack_ids, resolve_tokenizer_path
from tests.llm.support import (
    collect_dicts,
    create_documents_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import get_data_dir

VOCABULARY_PATH = resolve_tokenizer_path(queries.PACKING_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)


def compute_expected_chunks(rows, capacity: int = 4096) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]
        starts = range(0, len(ids), capacity)
        chunks += [
            (doc_id, n, start, pack_ids(ids[start : start + capacity]))
            for n, start in enumerate(starts)
        ]
    return chunks


def count_valid_sequences(packed_rows: list[dict], capacity: int = 4096) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 4))
def test_bitset_packer_matches_naive_best_fit(lengths, max_open_bins):
    packer, free_spaces = packing.BestFitPacker(20, max_open_bins), []
    for length in lengths:
        free = min((free for free in free_spaces if free >= length), default=20)
        assert packer.place(length)[1] == 20 - free
        if free < 20:
            free_spaces.remove(free)
        if free > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == max_open_bins :],
                free - length,
            ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "\n", "\x1c", "\x85", "\u0301", "ΟΣ", "'s", "<|endoftext|>"]
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(parts):
    text = "".join(parts)
    assert packing._build_encoder(VOCABULARY_PATH)(text.encode()) == pack_ids(
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
    )


@given(st.text(st.characters(max_codepoint=0xFF, categories=["L", "P", "Zs"])))
def test_encoder_matches_reference_tokenizer_on_latin1_text(text):
    assert packing._build_encoder(VOCABULARY_PATH)(text.encode()) == pack_ids(
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
    )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    assert packing._build_encoder(path)(b"a  b\nc") == pack_ids(
        Tokenizer.from_file(path).encode("a  b\nc").ids
    )


def test_sharded_packing_is_efficient_and_deterministic(spark):
    rng = random.Random(0)
    rows = [
        (n, 0, min(512, math.ceil(rng.lognormvariate(4.3, 1)))) for n in range(10_000)
    ]
    chunks = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    result, repartitioned_result = (
        collect_dicts(packing.pack_pieces(df, 512, 128).orderBy("doc_id"))
        for df in (chunks, chunks.repartition(3))
    )
    assert result == repartitioned_result and len(result) == len(rows)
    assert (
        count_valid_sequences(result, 512)
        < 1.01 * sum(length for *_, length in rows) / 512
    )


def test_regions_limit_shards_per_run_and_preserve_packing_efficiency(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "RUN_PIECES", 50)
    monkeypatch.setattr(packing, "SHARDS_PER_REGION", 2)
    rng = random.Random(0)
    rows = [
        (n, 0, min(512, math.ceil(rng.lognormvariate(4.3, 1)))) for n in range(20_000)
    ]
    chunks = spark.createDataFrame(
        rows, "doc_id long, piece int, length long"
    ).coalesce(1)
    packed_rows = collect_dicts(
        packing.pack_pieces(chunks, 512, 128).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    tasks_by_run = defaultdict(set)
    for chunk in packed_rows:
        tasks_by_run[chunk["doc_id"] // 50].add(chunk.pop("task"))
    assert (
        max(map(len, tasks_by_run.values())) == 2
        and len(set().union(*tasks_by_run.values())) >= 8
    )
    assert (
        sorted(
            (chunk["doc_id"], chunk["piece"], chunk["length"]) for chunk in packed_rows
        )
        == rows
    )
    assert (
        count_valid_sequences(packed_rows, 512)
        < 1.01 * sum(length for *_, length in rows) / 512
    )

    monkeypatch.setattr(packing, "MAX_TASKS", 3)
    packed_with_fewer_tasks = collect_dicts(
        packing.pack_pieces(chunks, 512, 128).orderBy("doc_id")
    )
    assert packed_with_fewer_tasks == sorted(
        packed_rows, key=lambda chunk: chunk["doc_id"]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, "x y"),
        (5, "x y"),
        (None, "z"),
        (6, generate_text(0, 50_000)),
    ]
    chunks = packing.tokenize_and_split(
        add_conflicting_columns(create_documents_df(spark, rows), "piece", "start"),
        VOCABULARY_PATH,
        1,
        64,
    )
    packed_df = packing.pack_pieces(
        chunks.selectExpr("'mine' AS offset", "*", "0 AS sequence_id"), 64
    )
    packed_rows = collect_dicts(packed_df)
    assert Counter(
        (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in packed_rows
    ) == Counter(compute_expected_chunks(rows, 64))
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(packing.assemble_sequences(packed_df))
    }
    assert len(sequences) == count_valid_sequences(packed_rows, 64)
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in packed_rows
    )
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(
                create_documents_df(spark, []), VOCABULARY_PATH, 1
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="no length between 1 and 10"):
        packing.pack_pieces(chunks, 10)


def test_packing_query_uses_near_optimal_sequence_count(spark):
    packed_rows = collect_dicts(queries.packed_pieces(spark, get_data_dir("sf0.001")))
    expected = compute_expected_chunks(
        (row["doc_id"], row["text"]) for row in read_table_rows("sf0.001", "documents")
    )
    assert sorted(
        (row["doc_id"], row["piece"], row["start"], row["length"], row["ids_crc32"])
        for row in packed_rows
    ) == sorted(
        (*chunk_key, len(ids) // 4, zlib.crc32(ids)) for *chunk_key, ids in expected
    )
    assert (
        count_valid_sequences(packed_rows)
        <= math.ceil(sum(row["length"] for row in packed_rows) / 4096) + 1
    )
