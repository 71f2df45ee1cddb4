"""Byte-level byte-pair encoding (BPE) and decoding of text columns.

Both run in a single pass without a shuffle. As column functions, they return one result per row, including duplicate
rows, and leave other columns unchanged. The vocabulary is a JSON file in the `tokenizers` library format, and the
token ids match that library's output with `add_special_tokens=False`.
"""

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers import Regex, pre_tokenizers

from logweir.functions import ColumnOrName
from logweir.llm.tasks import make_arrow_udf, list_array
from logweir.llm.vocabulary import BYTE_CHARACTERS, TOKEN_ID, WordCache, pack_ids

# Pre-tokenization pattern for byte-level vocabularies. Merges never cross match boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD = regex.compile(WORD_PATTERN)
_REMOVED_SYMBOL = -1

Merges = dict[tuple[int, int], tuple[int, int]]


def encode(text: ColumnOrName, vocabulary_path: str) -> Column:
    """Encode the full text as token ids, packed as `TOKEN_ID`s. Null and empty texts produce no ids.

    Special token strings such as `<|endoftext|>` are encoded as the corresponding special token.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec = _load_codec(vocabulary_path)
        return pa.array(
            [codec.encode(text or "") for text in texts.to_pylist()], pa.binary()
        )

    return make_arrow_udf(encode_batch, "binary")(text)


def decode(token_ids: ColumnOrName, vocabulary_path: str) -> Column:
    """Decode packed token ids to text. Null becomes "", unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    return make_arrow_udf(
        lambda packed: _load_codec(vocabulary_path).decode(packed), "string"
    )(token_ids)


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Merge adjacent symbols until no merge applies, lowest rank first and leftmost first within a rank.

    `merges` maps a pair of ids to its rank and merged id. The symbols form a doubly linked list, and a heap holds
    the candidate merges. Each merge invalidates the candidates that overlap it; these stale entries are skipped when
    popped (lazy deletion), which keeps the cost at O(n log n) even for a million-byte word.
    """
    heap = [
        (merges[pair], left, pair)
        for left, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]
    heapify(heap)
    # A single sentinel terminates both ends of the list: it follows the last symbol, so it is also at index -1.
    symbols = [*symbols, _REMOVED_SYMBOL]
    prev_indices = list(range(-1, len(symbols) - 1))
    next_indices = list(range(1, len(symbols) + 1))
    while heap:
        (_, merged_id), left, pair = heappop(heap)
        right = next_indices[left]
        if (symbols[left], symbols[right]) != pair:
            continue
        symbols[left], symbols[right] = merged_id, _REMOVED_SYMBOL
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        if merge := merges.get(pair := (symbols[prev_index], merged_id)):
            heappush(heap, (merge, prev_index, pair))
        if merge := merges.get(pair := (merged_id, symbols[next_index])):
            heappush(heap, (merge, left, pair))
    return [symbol for symbol in symbols if symbol != _REMOVED_SYMBOL]


class _Codec:
    def __init__(self, config: dict):
        _validate_byte_level(config)
        vocab = config["model"]["vocab"]
        char_to_byte = {
            character: byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        byte_ids = [vocab[character] for character in BYTE_CHARACTERS]

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._words = WordCache(
            lambda word: merge_symbols(
                [byte_ids[byte] for byte in word.encode()], merges
            )
        )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_ids = {
            content: pack_ids([token_id])
            for content, token_id in special_tokens.items()
        }
        special_pattern = "|".join(
            map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = regex.compile(f"({special_pattern or '(?!)'})")

        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in special_tokens
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in special_tokens.items()
        }
        # Out-of-range ids map to an extra empty entry after the last id.
        self._strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, text: str) -> bytes:
        parts = self._special.split(text)
        return b"".join(
            self._special_ids.get(part) or self._words.encode(_split_words(part))
            for part in parts
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        packed = packed.fill_null(b"").to_pylist()
        rows = [
            np.frombuffer(row, TOKEN_ID, len(row) // TOKEN_ID.itemsize)
            for row in packed
        ]
        token_bytes = self._strings.take(
            np.minimum(np.concatenate(rows), len(self._strings) - 1)
        )
        joined = pc.binary_join(
            list_array(np.array([len(row) for row in rows]), token_bytes), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _split_words(text: str) -> list[str]:
    if text.isascii() or "".join(text.split()).isprintable():
        return _WORD.findall(text, concurrent=False)
    # Regex engines disagree on whether the newest code points are letters, so fall back to the `tokenizers` engine.
    return [
        word
        for word, _ in pre_tokenizers.Split(
            Regex(WORD_PATTERN), "isolated"
        ).pre_tokenize_str(text)
    ]


def _validate_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    if (
        not is_byte_level
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


@lru_cache(maxsize=1)
def _load_codec(vocabulary_path: str) -> _Codec:
    """Load the codec once per Python worker, so later tasks reuse its word cache."""
    with open(vocabulary_path, encoding="utf-8") as file:
        return _Codec(json.load(file))
