"""Exact top-k search over integer vectors by columnar branch and bound.

Vectors are stored in a columnar layout, and scores are accumulated one group of dimensions per step. After each
step, the contribution of the remaining dimensions is bounded by the product of the two vectors' residual norms.
Candidates that can no longer reach a query's current k-th score are pruned, and the rest are compacted.

Queries and candidates are both packed into blocks of bounded size. Each task searches a stripe of candidate blocks
for one block of queries, so nothing is broadcast and the bounds keep tightening as the stripe is scanned.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName
from logweir.llm.tasks import map_batches
from logweir.llm.words import run_positions
from logweir.sources.scratch import materialize

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

# Components in a block: 32,768 vectors of 64 dimensions.
BLOCK_VALUES = 2 << 20
BLOCKS_PER_STRIPE = 64
DIMENSIONS_PER_STEP = 16

# Query and candidate batches are sized so that their partial scores fit in the CPU cache.
_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024
# Below this fraction of unpruned pairs, a sparse list is cheaper than a dense matrix.
_SPARSE_THRESHOLD = 0.05


def quantise(vector: ColumnOrName, scale: float) -> Column:
    """Return `floor(scale * x)` for each component, or null if the vector is null or has a null or non-finite value."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, metric: str = INNER_PRODUCT
) -> DataFrame:
    """Return up to `k` best candidates for each query, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have an integer `vec_id` and an integer array `vector`; other columns are ignored. The score is the
    inner product or the negative squared Euclidean distance. Ties go to the smaller id, and a candidate with the
    query's own id is skipped. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector. Scores must fit into 63 bits.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN) or k < 1:
        raise ValueError(f"cannot search for the top {k} by {metric}")
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    n_queries, query_dim = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_candidates, candidate_dim = candidates.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    dim = DIMENSIONS_PER_STEP * math.ceil(
        max(query_dim or 1, candidate_dim or 1) / DIMENSIONS_PER_STEP
    )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(1, math.ceil(n_queries * dim / BLOCK_VALUES))
    n_candidate_blocks = math.ceil(n_candidates * dim / BLOCK_VALUES)
    n_stripes = max(
        math.ceil(n_candidate_blocks / BLOCKS_PER_STRIPE),
        math.ceil(parallelism / n_query_blocks),
    )
    n_candidate_blocks = max(n_candidate_blocks, n_stripes)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for _, stripe in groupby(
            blocks, lambda block: (block["query_block"], block["stripe"])
        ):
            first_block = next(stripe)
            if first_block["is_candidate"]:
                continue
            ids, vectors = _unpack_block(first_block, dim)
            starts = range(0, len(ids), _QUERY_BATCH_SIZE)
            query_slices = [slice(start, start + _QUERY_BATCH_SIZE) for start in starts]
            # Process the dimensions with the largest query sum of squares first, to tighten the bounds fastest.
            dim_order = np.argsort(
                -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
            )
            searches = [
                _TopKSearch(ids[s], _ColumnarVectors(vectors[s], dim_order), k, metric)
                for s in query_slices
            ]
            for block in stripe:
                candidate_ids, candidate_vectors = _unpack_block(block, dim)
                columnar_candidates = _ColumnarVectors(candidate_vectors, dim_order)
                for search in searches:
                    search.scan(candidate_ids, columnar_candidates)
            yield from (search.result() for search in searches)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    query_blocks = _pack_blocks(queries, n_query_blocks, dim).withColumn(
        "stripe", explode_range(n_stripes)
    )
    candidate_blocks = _pack_blocks(candidates, n_candidate_blocks, dim).withColumn(
        "query_block", explode_range(n_query_blocks)
    )
    partitioned_blocks = (
        query_blocks.withColumns(
            {"query_block": F.col("block"), "is_candidate": F.lit(False)}
        )
        .unionByName(
            candidate_blocks.withColumns(
                {"stripe": F.col("block") % n_stripes, "is_candidate": F.lit(True)}
            )
        )
        .repartition(2 * n_query_blocks * n_stripes, "query_block", "stripe")
        .sortWithinPartitions("query_block", "stripe", "is_candidate", "block")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    best_by_stripe = map_batches(
        partitioned_blocks, search_partition, "query_id long, vec_id long, score long"
    )
    return best_by_stripe.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return materialize(
        valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _pack_blocks(vectors: DataFrame, blocks: int, dim: int) -> DataFrame:
    """Pack vectors into one row per block, with the ids and the components in the narrowest integer type that fits."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, members in zip(batch["block"], batch["members"]):
                ids, block_vectors = members.values.flatten()
                values = block_vectors.flatten().to_numpy()
                lengths = block_vectors.value_lengths().to_numpy()
                signed_bound = min(
                    int(values.min(initial=0)), -1 - int(values.max(initial=0))
                )
                matrix = np.zeros((len(ids), dim), np.min_scalar_type(signed_bound))
                matrix[
                    np.repeat(np.arange(len(ids)), lengths), run_positions(lengths)
                ] = values
                packed_ids = ids.to_numpy().astype(np.int64).tobytes()
                yield pa.record_batch(
                    {
                        "block": [block],
                        "ids": [packed_ids],
                        "components": [matrix.tobytes()],
                    }
                )

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    partitioned = vectors.select(block, "vec_id", "vector").repartition(blocks, "block")
    grouped = partitioned.groupBy("block").agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("members")
    )
    return map_batches(
        grouped, pack_partition, "block int, ids binary, components binary"
    )


def _unpack_block(block: dict, dim: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], np.int64)
    itemsize = len(block["components"]) // (len(ids) * dim)
    return ids, np.frombuffer(block["components"], f"i{itemsize}").reshape(
        len(ids), dim
    )


class _ColumnarVectors:
    """Vectors in columnar layout: `steps(dtype)[s]` is a group of dimensions, `rest[s]` the residual norm after it."""

    def __init__(self, vectors: np.ndarray, dim_order: np.ndarray):
        by_step = (
            vectors[:, dim_order]
            .reshape(len(vectors), -1, DIMENSIONS_PER_STEP)
            .transpose(1, 0, 2)
        )
        suffix_squared_norms = np.cumsum(
            np.square(by_step, dtype=float).sum(axis=2)[::-1], axis=0
        )[::-1]
        self.rest = np.sqrt(
            np.vstack([suffix_squared_norms[1:], np.zeros(len(vectors))])
        )
        self.largest_norm = math.sqrt(suffix_squared_norms[0].max())
        self._by_step = by_step
        self._steps: dict[type, np.ndarray] = {}

    def steps(self, dtype: type) -> np.ndarray:
        if dtype not in self._steps:
            self._steps[dtype] = np.ascontiguousarray(self._by_step, dtype)
        return self._steps[dtype]


class _TopKSearch:
    """Running top-k for a batch of queries, stored as parallel arrays of query row, candidate id and score."""

    def __init__(
        self, query_ids: np.ndarray, queries: _ColumnarVectors, k: int, metric: str
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._is_distance = metric == EUCLIDEAN
        self._best = np.empty((3, 0), np.int64)
        self._kth_score = np.full(len(query_ids), np.iinfo(np.int64).min)
        self._kth_id = np.zeros(len(query_ids), np.int64)

    def scan(self, ids: np.ndarray, candidates: _ColumnarVectors) -> None:
        # Start the first scan with a small batch, to establish a bound before scoring most of the candidates.
        start = 0
        batch_size = _CANDIDATE_BATCH_SIZE if self._best.size else 2 * self._k
        while start < len(ids):
            rows, indices, scores = self._survivors(
                candidates, np.arange(start, min(start + batch_size, len(ids)))
            )
            self._admit(rows, ids[indices], scores.astype(np.int64))
            start = start + batch_size
            batch_size = min(2 * batch_size, _CANDIDATE_BATCH_SIZE)

    def result(self) -> pa.RecordBatch:
        rows, ids, scores = self._best
        return pa.record_batch(
            {"query_id": self._query_ids[rows], "vec_id": ids, "score": scores}
        )

    def _survivors(
        self, candidates: _ColumnarVectors, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query rows, candidate indices and exact scores of the pairs that remain after pruning."""
        norms = self._queries.largest_norm, candidates.largest_norm
        max_abs_score = sum(norms) ** 2 if self._is_distance else math.prod(norms)
        if max_abs_score >= 2**63:
            raise OverflowError("these vectors are too long for 64-bit scores")
        # Doubles multiply faster, and are exact for integers below 2^53.
        dtype = np.float64 if max_abs_score < 2**52 else np.int64
        query_steps = self._queries.steps(dtype)
        candidate_steps = candidates.steps(dtype)
        # The tolerance prevents rounding error in a bound from pruning a tied candidate.
        thresholds = self._kth_score - 1e-9 * max_abs_score
        factor = 2 if self._is_distance else 1
        query_residuals = factor * self._queries.rest

        scores = np.zeros((len(thresholds), len(indices)), dtype)
        if self._is_distance:
            scores -= np.add.outer(
                np.square(query_steps).sum(axis=(0, 2)),
                np.square(candidate_steps[:, indices]).sum(axis=(0, 2)),
            )
        steps = iter(range(len(query_steps)))
        for step in steps:
            scores += (factor * query_steps[step]) @ candidate_steps[step, indices].T
            active = (
                scores + np.outer(query_residuals[step], candidates.rest[step, indices])
                >= thresholds[:, None]
            )
            if np.count_nonzero(active) <= _SPARSE_THRESHOLD * active.size:
                break
            if not (candidate_mask := active.any(axis=0)).all():
                indices = indices[candidate_mask]
                scores = scores[:, candidate_mask]
                active = active[:, candidate_mask]

        rows, columns = np.nonzero(active)
        indices = indices[columns]
        scores = scores[rows, columns]
        for step in steps:
            scores += factor * np.einsum(
                "ij,ij->i", query_steps[step, rows], candidate_steps[step, indices]
            )
            active = (
                scores + query_residuals[step, rows] * candidates.rest[step, indices]
                >= thresholds[rows]
            )
            rows = rows[active]
            indices = indices[active]
            scores = scores[active]
        return rows, indices, scores

    def _admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_score = self._kth_score[rows]
        is_better = (scores > kth_score) | (
            (scores == kth_score) & (ids < self._kth_id[rows])
        )
        new_entries = np.stack([rows, ids, scores])[
            :, is_better & (ids != self._query_ids[rows])
        ]
        if not new_entries.size:
            return
        rows, ids, scores = merged = np.hstack([self._best, new_entries])
        merged = merged[:, np.lexsort((ids, -scores, rows))]
        ranks = run_positions(np.bincount(rows))
        self._best = merged[:, ranks < self._k]
        rows, ids, scores = merged[:, ranks == self._k - 1]
        self._kth_id[rows], self._kth_score[rows] = ids, scores
