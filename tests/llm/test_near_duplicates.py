import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from logweir.llm import near_duplicates
from logweir.llm.bagminhash import ShingleBags, WeightedJaccard
from logweir.llm.components import connected_components
from logweir.sources.scratch import materialize
from tests.llm.support import (
    collect_by_doc_id,
    collect_dicts,
    create_documents_df,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)


def bag(text: str, width: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def cluster_brute_force(texts: list[str]) -> dict[int, int]:
    bags, labels = list(map(bag, texts)), list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if labels[left] != labels[right] and jaccard(bags[left], bags[right]) >= 0.8:
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return dict(enumerate(labels))


def make_edge_case_texts() -> list[str]:
    """Build a corpus of near-duplicate edge cases.

    Includes edited copies above and below the similarity threshold (with and without their original), a
    transitive chain of overlapping texts, and texts that share a passage.
    """
    texts = [
        generate_text(1, 300),
        *(apply_random_edits(generate_text(1, 300), n, 1 + n % 10) for n in range(50)),
    ]
    texts += [
        apply_random_edits(generate_text(2, 300), n, 3 + n % 3) for n in range(50)
    ]
    texts += [
        " ".join(generate_text(3, 900).split()[start : start + 200])
        for start in range(0, 600, 20)
    ]
    texts += [
        f"{generate_text(4, 150)} {generate_text(100 + n, 12 + n)}" for n in range(40)
    ]
    texts += [generate_text(5)] * 20 + [
        generate_text(5).upper(),
        *(" ".join([generate_text(6, 20)] * repeats) for repeats in (2, 8, 9, 30)),
    ]
    texts += [generate_text(n) for n in range(200, 230)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("a " * 100, "a " * 37),
        ("a a a b c", "a a a a a a b b d"),
        (generate_text(1, 3_000), apply_random_edits(generate_text(1, 3_000), 0, 900)),
    ],
    ids=["one heavy word", "small weights", "long"],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    bags = ShingleBags(pa.array([left, right]), 1)
    exact_similarity = jaccard(bag(left, 1), bag(right, 1))
    left_signature, right_signature = bags.signatures(20_000)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        exact_similarity, abs=0.012
    )
    assert WeightedJaccard(bags).similarities(0, np.array([1]))[0] == exact_similarity


def test_signature_is_independent_of_batch():
    texts = ["one", "two words " * 40, generate_text(1)]
    batch_signatures = ShingleBags(
        pa.array([*texts, generate_text(2, 50_000)]), 5
    ).signatures(192)
    assert all(
        (ShingleBags(pa.array([text]), 5).signatures(192)[0] == row).all()
        for text, row in zip(texts, batch_signatures)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(path),
        *((999, n) for n in range(500, 600)),
        (7_000, 7_000),
        (999, 500),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_matches_brute_force(spark):
    clusters = near_duplicates.cluster_near_duplicates(
        create_documents_df(spark, enumerate(make_edge_case_texts()))
    )
    assert collect_by_doc_id(clusters, "class_id") == cluster_brute_force(
        make_edge_case_texts()
    )


@pytest.mark.usefixtures("everything_is_large")
def test_matches_brute_force_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4_000)
    clusters = near_duplicates.cluster_near_duplicates(
        create_documents_df(spark, enumerate(make_edge_case_texts()))
    )
    assert collect_by_doc_id(clusters, "class_id") == cluster_brute_force(
        make_edge_case_texts()
    )


def test_block_count_depends_on_group_size_not_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 10_000)
    # 200 groups of 20 documents, plus one skewed group with a third of the corpus.
    group_expr = "IF(id < 4000, id - id % 20, 4000)"
    members = spark.range(6_000).selectExpr(
        "id AS doc_id", "99 AS weight", f"{group_expr} AS first_label"
    )
    blocks = collect_by_doc_id(
        near_duplicates._assign_blocks(members, materialize), "block"
    )
    assert all(
        len({blocks[n] for n in range(start, start + 20)}) == 1
        for start in range(0, 4_000, 20)
    )
    block_sizes = Counter(blocks[n] for n in range(4_000, 6_000))
    assert len(block_sizes) == 20 and max(block_sizes.values()) < 150


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 150_000)
    pair_at_threshold = [" ".join("abcdefghi"[:n]) for n in (8, 9)]
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A  b",
        "a c",
        long_text,
        apply_random_edits(long_text, 0, 100),
        *pair_at_threshold,
    ]
    documents = add_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(texts), (6, "a c"), (5, "A  b"), (None, "a b")]
        ),
        "class_id",
    )
    assignments = Counter(
        tuple(row)[:2]
        for row in near_duplicates.cluster_near_duplicates(documents).collect()
    )
    assert assignments == Counter(
        [*enumerate([0, 1, 2, 2, 4, 4, 6, 7, 7, 9, 9]), (6, 6), (5, 4), (None, None)]
    )
    deduplicated = collect_dicts(near_duplicates.drop_near_duplicates(documents))
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [0, 1, 2, 4, 6, 7, 9, None]
    ) and preserves_conflicting_columns(deduplicated)
    assert (
        near_duplicates.cluster_near_duplicates(
            create_documents_df(spark, [])
        ).collect()
        == []
    )
