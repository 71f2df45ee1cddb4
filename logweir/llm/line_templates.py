"""Boilerplate line removal using templates mined with a fixed-depth parse tree.

Each line is tokenized into words, and words containing a digit are masked. The tree branches first on token count
and then on the leading tokens, so the lines in a leaf align by position. Within a leaf, a token's support is the
number of lines that have it in the same position. A line's highest-support tokens, at least a fraction `similarity`
of them, become its template's constants; tokens with lower support are variable fields.

    Posted by ann in the news section on 3 May      Posted by <*> in the <*> section on <*> May
    Posted by bob in the sport section on 12 May    Posted by <*> in the <*> section on <*> May

Unlike merging lines incrementally, counting is order-independent and can be distributed. A small leaf is processed
in one task, while a large one is split into shards whose counts are aggregated. Both give the same result.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.tasks import list_array, map_batches
from logweir.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    hash_strings,
    mix64,
    run_positions,
    run_sums,
)
from logweir.operators.hints import broadcast_if_small
from logweir.operators.joins import salted_join
from logweir.sources.scratch import materialize, workspace

MIN_DOCUMENTS = 2
SIMILARITY_THRESHOLD = 0.7
LEADING_TOKENS = 2

# A leaf that exceeds either limit is sharded across tasks.
LEAF_LINES = 2_000
LEAF_TOKENS = 200_000

_LINE_SCHEMA = "doc_id long, text_hash long, line int, leaf long, tokens array<int>"


def drop_recurring_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = True,
    similarity: float = SIMILARITY_THRESHOLD,
    leading_tokens: int = LEADING_TOKENS,
) -> DataFrame:
    """Remove from each `text` the lines whose template occurs in at least `min_documents` documents.

    With `keep_first`, the document with the smallest `doc_id` keeps them, so one copy of a duplicated text survives.
    Adds or replaces `dropped_lines` with the zero-based indices of the removed lines; other columns are preserved.

    All rows are returned. Null texts, empty texts and lines without words are unchanged. A line with a digit in
    every word is not masked, so numeric rows do not collapse into one template. Rows that share an id count as one
    document, and rows with a null id are neither counted nor changed.
    """
    with workspace(documents.sparkSession) as checkpoint:
        lines = _assign_line_templates(
            documents, similarity, leading_tokens, checkpoint
        )
        recurring_templates = checkpoint(
            lines.groupBy("template")
            .agg(
                F.count_distinct("doc_id").alias("documents"),
                F.min("doc_id").alias("first"),
            )
            .filter(F.col("documents") >= min_documents)
            .drop("documents")
        )
        lines_to_drop = salted_join(
            lines, recurring_templates, ["template"], ["doc_id", "line"], "inner"
        )
        if keep_first:
            lines_to_drop = lines_to_drop.filter(F.col("doc_id") != F.col("first"))
        line_indices = F.sort_array(F.collect_set("line")).alias("dropped_lines")
        removals = materialize(
            lines_to_drop.groupBy("doc_id", "text_hash").agg(line_indices)
        )

    join_condition = (documents["doc_id"] == removals["doc_id"]) & (
        F.xxhash64(documents["text"]) == removals["text_hash"]
    )
    joined = documents.drop("dropped_lines").join(
        broadcast_if_small(removals), join_condition, "left"
    )
    dropped_lines = F.col("dropped_lines")
    return joined.drop(removals["doc_id"], removals["text_hash"]).withColumns(
        {
            "text": F.when(dropped_lines.isNull(), F.col("text")).otherwise(
                _remove_lines(F.col("text"), dropped_lines)
            ),
            "dropped_lines": F.coalesce(dropped_lines, F.array().cast("array<int>")),
        }
    )


def _remove_lines(text: Column, dropped_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _assign_line_templates(
    documents: DataFrame, similarity: float, leading_tokens: int, checkpoint: Callable
) -> DataFrame:
    """Return the `template` hash of each line that contains a word."""
    texts = documents.select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    ).dropna()
    tokenized = map_batches(
        texts, partial(_tokenize_lines, leading_tokens=leading_tokens), _LINE_SCHEMA
    )
    n_shards = F.ceil(
        F.greatest(F.count("*") / LEAF_LINES, F.sum(F.size("tokens")) / LEAF_TOKENS)
    )
    large_leaves = checkpoint(
        tokenized.groupBy("leaf")
        .agg(n_shards.alias("shards"))
        .filter(F.col("shards") > 1)
    )
    # This pass only repartitions the lines of large leaves; they keep their tokens and get a null template.
    partitioned = (
        tokenized.join(broadcast_if_small(large_leaves), "leaf", "left")
        .repartition(
            F.when(F.col("shards").isNull(), F.col("leaf")).otherwise(
                F.xxhash64("doc_id", "line")
            )
        )
        .sortWithinPartitions("leaf")
        .select("shards", *tokenized.columns)
    )
    extract_templates = partial(_extract_small_leaf_templates, similarity=similarity)
    lines = checkpoint(
        map_batches(
            partitioned,
            extract_templates,
            f"shards long, {_LINE_SCHEMA}, template long",
        )
    )

    large_leaf_lines = lines.filter(F.col("template").isNull()).withColumn(
        "variant", F.xxhash64("leaf", "tokens")
    )
    templates = checkpoint(
        _extract_large_leaf_templates(large_leaf_lines, similarity, checkpoint)
    )
    large_leaf_lines = salted_join(
        large_leaf_lines.drop("template", "tokens"),
        templates,
        ["variant"],
        ["doc_id", "line"],
        "inner",
    )
    columns = ["doc_id", "text_hash", "line", "template"]
    return (
        lines.filter(F.col("template").isNotNull())
        .select(columns)
        .union(large_leaf_lines.select(columns))
    )


def _extract_large_leaf_templates(
    lines: DataFrame, similarity: float, checkpoint: Callable
) -> DataFrame:
    """Return the `template` of each `variant` (a distinct token sequence).

    Each shard of a leaf counts its cells locally, then receives global totals for cells shared with other shards.
    """

    def count_cells(shard: pa.Table) -> tuple[_PositionalTokens, np.ndarray]:
        cells = _PositionalTokens(
            shard["leaf"].to_numpy(), shard["tokens"].combine_chunks()
        )
        return cells, cells.supports(shard["count"].to_numpy())

    def compute_local_supports(key: tuple, shard: pa.Table) -> pa.Table:
        cells, supports = count_cells(shard)
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(supports)),
                "cell": cells.distinct,
                "support": supports,
            }
        )

    def extract_templates(shard: pa.Table, totals: pa.Table) -> pa.Table:
        cells, supports = count_cells(shard)
        supports[np.searchsorted(cells.distinct, totals["cell"])] = totals["total"]
        return pa.table(
            {
                "variant": shard["variant"],
                "template": cells.templates(supports, similarity),
            }
        )

    shard_key = F.xxhash64("leaf", F.pmod("variant", "shards")).alias("shard")
    shards = checkpoint(
        lines.groupBy(shard_key, "variant", "leaf", "tokens").count()
    ).groupBy("shard")
    local_supports = checkpoint(
        shards.applyInArrow(
            compute_local_supports, "shard long, cell long, support long"
        )
    )
    global_supports = local_supports.groupBy("cell").agg(
        F.sum("support").alias("total"), F.count("*").alias("shards")
    )
    shared_cells = salted_join(
        local_supports,
        checkpoint(global_supports.filter(F.col("shards") > 1)),
        ["cell"],
        ["shard"],
        "inner",
    )
    return shards.cogroup(shared_cells.groupBy("shard")).applyInArrow(
        extract_templates, "variant long, template long"
    )


def _tokenize_lines(
    batches: Iterator[pa.RecordBatch], leading_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = pc.split_pattern(batch["text"], "\n")
        words = TokenizedTexts(lines.flatten())
        has_digit = pc.match_substring_regex(words.vocabulary, "[0-9]")
        has_literal = words.total(has_digit) < words.counts
        tokens = hash_strings(words.vocabulary)[words.codes]
        tokens[np.asarray(has_digit)[words.codes] & has_literal[words.owners]] = 0

        leaves = mix64(words.counts.astype(np.uint64))
        for level in range(leading_tokens):
            has_token = words.counts > level
            leaves[has_token] = mix64(
                leaves[has_token] * GOLDEN_GAMMA
                + tokens[words.starts[has_token] + level]
            )

        doc_indices = lines.value_parent_indices()
        columns = {
            "doc_id": batch["doc_id"].cast(pa.int64()).take(doc_indices),
            "text_hash": batch["text_hash"].take(doc_indices),
            "line": run_positions(lines.value_lengths().to_numpy()).astype(np.int32),
            "leaf": leaves.view(np.int64),
            "tokens": list_array(words.counts, tokens.astype(np.int32)),
        }
        yield pa.record_batch(columns).filter(words.counts > 0)


def _extract_small_leaf_templates(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    """Extract templates from batches sorted by leaf. A batch's last leaf is buffered, as it may span batches."""

    def add_templates(lines: pa.RecordBatch) -> pa.RecordBatch:
        cells = _PositionalTokens(lines["leaf"].to_numpy(), lines["tokens"])
        templates = pa.array(cells.templates(cells.supports(), similarity))
        null_tokens = pa.nulls(len(lines), lines["tokens"].type)
        return (
            lines.drop_columns("tokens")
            .append_column("tokens", null_tokens)
            .append_column("template", templates)
        )

    buffered = []
    for batch in batches:
        large_leaf_lines = batch.filter(batch["shards"].is_valid())
        yield large_leaf_lines.append_column(
            "template", pa.nulls(len(large_leaf_lines), pa.int64())
        )
        small_leaf_lines = pa.concat_batches(
            [*buffered, batch.filter(batch["shards"].is_null())]
        )
        if len(small_leaf_lines):
            last_leaf_start = np.searchsorted(
                small_leaf_lines["leaf"], small_leaf_lines["leaf"][-1].as_py()
            )
            buffered = [small_leaf_lines.slice(last_leaf_start)]
            yield add_templates(small_leaf_lines.slice(0, last_leaf_start))
    yield from map(add_templates, buffered)


class _PositionalTokens:
    """Lines encoded as cells, where a cell is a hash of (leaf, position, token). `distinct` is sorted."""

    def __init__(self, leaves: np.ndarray, token_lists: pa.ListArray):
        self._lengths = token_lists.value_lengths().to_numpy()
        positions = run_positions(self._lengths).astype(np.uint64)
        tokens = token_lists.flatten().to_numpy().view(np.uint32)
        self._cells = mix64(
            np.repeat(leaves.view(np.uint64), self._lengths)
            ^ (positions << np.uint64(32) | tokens)
        )
        self.distinct, self._places = np.unique(
            self._cells.view(np.int64), return_inverse=True
        )

    def supports(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the lines containing each distinct cell. Optional `weights` give each line's occurrence count."""
        return np.bincount(
            self._places, None if weights is None else np.repeat(weights, self._lengths)
        ).astype(np.int64)

    def templates(self, supports: np.ndarray, similarity: float) -> np.ndarray:
        """Return a hash of each line's constant tokens."""
        lengths = self._lengths
        supports = supports[self._places]
        base = supports.max(initial=0) + 1
        sorted_keys = np.sort(
            np.repeat(np.arange(len(lengths)) * base, lengths) + supports
        )
        min_support = (
            sorted_keys[
                np.cumsum(lengths) - np.ceil(lengths * similarity).astype(np.int64)
            ]
            % base
        )
        return run_sums(
            self._cells * (supports >= np.repeat(min_support, lengths)), lengths
        ).view(np.int64)
