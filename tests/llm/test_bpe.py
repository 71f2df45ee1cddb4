import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweir.llm import bpe, queries
from logweir.llm.vocabulary import pack_ids, resolve_tokenizer_path
from tests.llm.support import (
    collect_dicts,
    create_documents_df,
    preserves_conflicting_columns,
    get_executed_plan,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import get_data_dir

VOCABULARY_PATH = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)


def encode_with_reference(text: str | None) -> bytes:
    return pack_ids(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
    )


def test_merges_apply_by_rank_then_left_to_right():
    merges = {(1, 1): (0, 2), (2, 1): (2, 3), (1, 5): (1, 6)}
    assert bpe.merge_symbols([1, 1, 1], merges) == [3]
    assert bpe.merge_symbols([1, 1, 1, 5], merges) == [2, 6]
    assert bpe.merge_symbols([], merges) == []


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "  ", "\n", "'s", "'LL", "\x1c", "\xa0", "aaaa", "<|endoftext|>"]
        )
    )
)
def test_encode_matches_reference_tokenizer(parts):
    assert bpe._load_codec(VOCABULARY_PATH).encode(
        "".join(parts)
    ) == encode_with_reference("".join(parts))


def test_round_trips_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "a<|endoftext|> b",
        "a\u0558's x\U00011de0's",
        "🙂é\x00",
        "ab" * 50_000,
        generate_text(1, 200_000),
        "x",
        "x",
    ]
    documents = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    encoded = documents.withColumn("packed", bpe.encode("text", VOCABULARY_PATH))
    result = collect_dicts(
        encoded.withColumn("decoded", bpe.decode("packed", VOCABULARY_PATH))
    )
    assert len(result) == len(texts) and preserves_conflicting_columns(result)
    assert all(
        (row["packed"], row["decoded"])
        == (encode_with_reference(row["text"]), row["text"] or "")
        for row in result
    )
    assert (
        create_documents_df(spark, [])
        .select(bpe.encode("text", VOCABULARY_PATH))
        .collect()
        == []
    )


def test_decode_handles_truncated_utf8_and_unknown_ids(spark):
    malformed_ids = REFERENCE_TOKENIZER.encode("a🙂").ids[:-1] + [99_999, 64]
    df = spark.createDataFrame(
        [(pack_ids(malformed_ids),), (None,)], "ids binary"
    ).coalesce(1)
    assert [
        text for (text,) in df.select(bpe.decode("ids", VOCABULARY_PATH)).collect()
    ] == [REFERENCE_TOKENIZER.decode(malformed_ids), ""]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe._load_codec(resolve_tokenizer_path(queries.PACKING_VOCABULARY))


def test_round_trip_query_encodes_each_document_once(spark):
    digests = queries.token_round_trip(spark, get_data_dir("sf0.001"))
    assert get_executed_plan(digests).count("on_batch(") == 2
    expected = {
        (
            row["doc_id"],
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(row["text"].encode()).hexdigest(),
        )
        for row in read_table_rows("sf0.001", "documents")
        for ids in [encode_with_reference(row["text"])]
    }
    assert set(map(tuple, digests.collect())) == expected
