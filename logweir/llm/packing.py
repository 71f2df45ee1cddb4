"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

import codecs
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweir.functions.numbers import int_div
from logweir.llm.tasks import map_batches
from logweir.llm.vocabulary import BYTE_CHARACTERS, TOKEN_ID, WordCache, pack_ids
from logweir.sources.scratch import materialize

SEQUENCE_TOKENS = 4096
MAX_OPEN_BINS = 1024

# Each shard leaves about one sequence partially filled, or 0.02% of the 4,096 it produces by default.
BATCHES_PER_SHARD = 4

# Each run of consecutive pieces is shuffled within one region of shards. Spread over a million shards, each piece
# would be its own shuffle block; regions keep over a hundred pieces per block regardless of corpus size.
RUN_PIECES = 1 << 15
SHARDS_PER_REGION = 256
# Above this many shards, a task packs several shards sequentially.
MAX_TASKS = 100_000

# Latin letters that are unaffected by normalization, followed by optional punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&)*,.:;?]*)")
# A fast path is used only if it encodes this text to the same ids as the full tokenizer.
_TOKENIZER_PROBE_TEXT = (
    " One, twoThree\tÉTÉ.\nstraße?!\x0bñandú#$%&)*:;\x0csix\r\n  7 ".encode()
)

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split documents longer than `capacity` into pieces.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and the packed `ids`;
    other columns are dropped. A null or empty text yields one piece containing only `eos_id`. Each row is treated
    as a separate document, even if its id is null or duplicated.
    """
    bytes_per_id = TOKEN_ID.itemsize

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(tokenizer_path)
        eos_bytes = pack_ids([eos_id])
        for batch in batches:
            pieces = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
            ):
                ids = encode(text or b"") + eos_bytes
                for piece_index, start in enumerate(
                    range(0, len(ids) // bytes_per_id, capacity)
                ):
                    piece_bytes = ids[
                        start * bytes_per_id : (start + capacity) * bytes_per_id
                    ]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_bytes) // bytes_per_id,
                            piece_bytes,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(pieces, pa.struct(_PIECE_SCHEMA))
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(documents.select("doc_id", "text"), split_documents, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and a contiguous `offset` in that sequence.

    Pieces are hashed into packing batches of about `max_open_bins` sequences, and those into shards of bounded size,
    regardless of source or content. Each shard streams through one `BestFitPacker`, batch by batch and longest first
    within a batch, so short pieces fill the gaps before the next batch closes the bins. Length ties are broken by
    id and piece, which makes the result deterministic across retries. It is also deterministic across runs, provided
    that input spanning more than one region (about four billion tokens) has the same partitioning and order.

    Other columns are preserved, but existing `sequence_id` and `offset` columns are replaced. Raises `ValueError`
    if any length is null or outside 1 to `capacity`.
    """
    # Until a piece is packed, `sequence_id` holds its run id and then its shard id, and `offset` its packing batch id.
    run_id = int_div(F.monotonically_increasing_id(), RUN_PIECES)
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn("sequence_id", run_id)
    )
    is_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_tokens, n_invalid = pieces.agg(
        F.sum("length"), F.count_if(~is_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}")
    n_batches = max(1, math.ceil((n_tokens or 0) / (capacity * max_open_bins)))
    n_regions = math.ceil(n_batches / (BATCHES_PER_SHARD * SHARDS_PER_REGION))
    batches_per_region = math.ceil(n_batches / n_regions)
    shards_per_region = math.ceil(batches_per_region / BATCHES_PER_SHARD)
    n_shards = n_regions * shards_per_region

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity, max_open_bins)
                bin_index, offset = packer.place(length)
                sequence_ids.append(bin_index * n_shards + shard)
                offsets.append(offset)
            placement_columns = [
                pa.array(sequence_ids, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], *placement_columns], schema=batch.schema
            )

    region_id = F.pmod(F.xxhash64("sequence_id"), F.lit(n_regions))
    batch_id = F.pmod(
        F.xxhash64("doc_id", "piece", "length"), F.lit(batches_per_region)
    )
    partitioned = (
        pieces.withColumns(
            {
                "sequence_id": region_id * shards_per_region
                + batch_id % shards_per_region,
                "offset": batch_id,
            }
        )
        .repartitionById(min(n_shards, MAX_TASKS), F.col("sequence_id").cast("int"))
        .sortWithinPartitions(
            "sequence_id", "offset", F.desc("length"), "doc_id", "piece"
        )
    )
    return map_batches(partitioned, pack_partition, partitioned.schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.array_join(F.col("parts.ids").cast("array<string>"), "")
            .cast("binary")
            .alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


class BestFitPacker:
    """Online best-fit bin packing. Opening a bin beyond `max_open_bins` closes the fullest one.

    Free space is tracked in a bitmask where bit `f` is set if some open bin has exactly `f` free. The best fit is
    the lowest set bit at or above the item's length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._vacancies = max_open_bins
        self._free_spaces = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin index and its offset within that bin."""
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_index = self._take(free_space)
        else:
            free_space = self._capacity
            bin_index = self._opened
            self._opened += 1
        if free_space > length:
            if not self._vacancies:
                self._take(_lowest_bit(self._free_spaces))
            self._put(bin_index, free_space - length)
        return bin_index, self._capacity - free_space

    def _put(self, number: int, free_space: int) -> None:
        self._bins_by_free[free_space].append(number)
        self._free_spaces |= 1 << free_space
        self._vacancies -= 1

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._vacancies += 1
        return bins.pop()


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_encoder(tokenizer_path: str) -> Callable[[bytes], bytes]:
    """Build an encoder from UTF-8 to packed ids, cached per word if the tokenizer discards whitespace.

    Each task builds its own: Python workers outlive the job and would otherwise retain the cache during later jobs.
    """
    tokenizer = _load_tokenizer(tokenizer_path)

    def encode_text(text: bytes) -> list[int]:
        return tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def encode_word(word: bytes) -> list[int]:
        # Plain words skip normalization and pre-tokenization, which cost 3x the model and have a known result.
        if not (plain_match := _PLAIN_WORD.fullmatch(word.decode())):
            return encode_text(word)
        letters, _ = codecs.charmap_decode(
            plain_match[1].lower().encode(), "strict", BYTE_CHARACTERS
        )
        return [
            token.id
            for part in (letters, plain_match[2])
            if part
            for token in model.tokenize(part)
        ]

    model = tokenizer.model
    for cache in WordCache(encode_word), WordCache(encode_text):
        if cache.encode(_TOKENIZER_PROBE_TEXT.split()) == pack_ids(
            encode_text(_TOKENIZER_PROBE_TEXT)
        ):
            return lambda text: cache.encode(text.split())
    return lambda text: pack_ids(encode_text(text))
