import numpy as np
import pytest

from logweir.llm import search
from tests.llm.support import add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def run(spark, queries, candidates, k, metric=search.INNER_PRODUCT):
    input_dfs = (
        add_conflicting_columns(
            spark.createDataFrame(rows, VECTORS_SCHEMA), "score", "block"
        )
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, search.top_k(*input_dfs, k, metric).collect()))


@pytest.mark.parametrize(
    ("metric", "largest", "width"),
    [
        (search.INNER_PRODUCT, 40, 70),
        (search.EUCLIDEAN, 300, 40),
        (search.INNER_PRODUCT, 1, 3),
        (search.INNER_PRODUCT, 2**27, 33),
    ],
    ids=["plain", "distance", "mostly ties", "beyond doubles"],
)
def test_matches_brute_force_across_blocks(spark, monkeypatch, metric, largest, width):
    monkeypatch.setattr(search, "BLOCK_VALUES", 8_000)
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (1_500, width))
    vectors[::3] = vectors[0]
    expected = []
    for query_id in range(0, len(vectors), 10):
        scores = (
            vectors @ vectors[query_id]
            if metric == search.INNER_PRODUCT
            else -((vectors - vectors[query_id]) ** 2).sum(axis=1)
        )
        top_ids = [
            candidate_id
            for candidate_id in np.argsort(-scores, kind="stable").tolist()
            if candidate_id != query_id
        ][:7]
        expected += [
            (query_id, rank, candidate_id, int(scores[candidate_id]))
            for rank, candidate_id in enumerate(top_ids, 1)
        ]
    rows = list(enumerate(vectors.tolist()))
    assert run(spark, rows[::10], rows, 7, metric) == expected


def test_bounds_prune_candidates_before_final_dimensions():
    vectors = np.random.default_rng(0).normal(size=(2_000, 64)) * np.repeat(
        [100, 10, 5, 2], 16
    )
    queries, candidates = (
        search._ColumnarVectors(subset.astype(int), np.arange(64))
        for subset in (vectors[:8], vectors[8:])
    )
    top_k_search = search._TopKSearch(np.arange(8), queries, 5, search.INNER_PRODUCT)
    top_k_search.scan(np.arange(8, 2_000), candidates)
    # If the last block were read for every candidate, half of them would now exceed the bound.
    candidates.steps(np.float64)[-1] *= 1e6
    assert (
        len(top_k_search._survivors(candidates, np.arange(1_992))[0]) < 0.02 * 8 * 1_992
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (2, [4]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [1, 1, 128]),
    ]
    assert run(spark, rows[:2] + rows[5:8], rows, 20) == [
        (1, 1, 2, 3),
        (1, 2, 6, 3),
        (1, 3, 3, 0),
    ]
    assert (
        run(spark, rows[:1], rows[:1], 3)
        == run(spark, [], rows, 3)
        == run(spark, rows, [], 3)
        == []
    )


def test_quantise_scales_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.01],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1.0, None],),
        (None,),
        ([],),
    ]
    quantised_df = spark.createDataFrame(rows, "vector array<float>").select(
        search.quantise("vector", 64)
    )
    assert [vector for (vector,) in quantised_df.collect()] == [
        [32, -1],
        None,
        None,
        None,
        None,
        [],
    ]
