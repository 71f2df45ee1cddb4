"""Shared tokenizer utilities: vocabulary path resolution, token id packing and a word cache."""

import itertools
import os
import struct
from collections.abc import Callable, Iterable, Sequence

import numpy as np

# Token ids are stored as little-endian unsigned 32-bit integers in a binary column, the layout of training shards.
TOKEN_ID = np.dtype("<u4")

# Byte-level vocabularies map these bytes to the same code points, and the rest to consecutive ones from U+0100.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_PLACEHOLDER_CODE_POINTS = itertools.count(0x100)
BYTE_CHARACTERS = "".join(
    chr(byte if byte in _VISIBLE_BYTES else next(_PLACEHOLDER_CODE_POINTS))
    for byte in range(256)
)

# Together these limits keep each cache within about 150 MB.
_MAX_CACHED_WORDS = 800_000
_MAX_CACHED_WORD_LENGTH = 32


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in `folder` (default `$TOKENIZER_DIR`). It must be valid on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache(dict):
    """Cache of packed token ids for recent words. Most words repeat, so encoding them takes a single lookup."""

    def __init__(self, encode_word: Callable[..., Sequence[int]]):
        super().__init__()
        self._encode_word = encode_word

    def encode(self, words: Iterable) -> bytes:
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word) -> bytes:
        ids = pack_ids(self._encode_word(word))
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids
