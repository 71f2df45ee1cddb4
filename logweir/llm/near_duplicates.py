"""Near-duplicate detection with BagMinHash: LSH banding, weighted Jaccard verification and connected components.

Any two texts that share a band and meet the threshold end up in the same cluster, regardless of bucket size. The
pairs in a bucket are never materialized:

1. Exact duplicates are collapsed.
2. Each text is verified against a single pivot, the most central text it shares buckets with. This resolves a
   group of near duplicates of any size in linear time.
3. In buckets that still span several clusters, a text is pruned if too few of its shingles occur in other clusters
   to meet the threshold. This resolves texts that only share a passage, also in linear time.
4. The remaining texts are partitioned into blocks of bounded size, with neighbours co-located. Each pair of blocks
   that shares a bucket is verified exactly in one task, which returns only the edges that merge two clusters.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.bagminhash import ShingleBags, WeightedJaccard, hash_bands
from logweir.llm.components import connected_components, merge_components
from logweir.llm.tasks import make_arrow_udf, list_array, struct_array
from logweir.operators.hints import broadcast_if_small
from logweir.operators.joins import salted_join
from logweir.sources.scratch import materialize, workspace

BLOCK_SHINGLES = 1_000_000

MaterializeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. The defaults miss 6 in 100,000 pairs at the threshold, and 3 in 10^7 at similarity 0.85."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `is_duplicate` for each row. `class_id` is the cluster's smallest `doc_id`.

    Whole texts are compared case-insensitively by the weighted Jaccard similarity of their word shingles. A cluster
    is a connected component of pairs at or above the threshold. Texts without words form one cluster, but each null
    text is a singleton. A null id gets a null `class_id` and is never a duplicate. Rows that share an id count as
    one document, represented by the text with the smallest MD5. Other columns are dropped.
    """
    duplicates = _find_duplicates(documents, similarity)
    clustered = documents.select("doc_id").join(
        broadcast_if_small(duplicates), F.col("doc_id") == F.col("node"), "left"
    )
    return clustered.select(
        "doc_id",
        F.coalesce("root", "doc_id").alias("class_id"),
        F.col("root").isNotNull().alias("is_duplicate"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per cluster, preserving all columns. Rows with a null id are all kept."""
    duplicates = _find_duplicates(documents, similarity)
    retained = documents.join(
        broadcast_if_small(duplicates),
        documents["doc_id"] == duplicates["node"],
        "left_anti",
    )
    # Deduplicate only the rows whose id repeats, to avoid shuffling the other texts.
    repeated_ids = materialize(
        documents.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
    )
    if repeated_ids.isEmpty():
        return retained
    repeated_rows = retained.join(
        broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    ).select(F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy(F.md5("row.text").asc_nulls_last())
    )
    first_rows = (
        repeated_rows.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )
    unique_rows = retained.join(
        broadcast_if_small(repeated_ids),
        retained["doc_id"] == repeated_ids["doc_id"],
        "left_anti",
    )
    return unique_rows.unionByName(first_rows)


def _find_duplicates(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each duplicate document (`node`) to the smallest id in its cluster (`root`). Roots get no row."""
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna()
    with workspace(documents.sparkSession) as checkpoint:
        sketches = checkpoint(_compute_sketches(texts, similarity))
        exact_duplicates = checkpoint(_find_exact_duplicates(sketches, checkpoint))
        unique_sketches = sketches.join(
            broadcast_if_small(exact_duplicates),
            F.col("doc_id") == F.col("node"),
            "left_anti",
        )
        bucket_entries = unique_sketches.select(
            "doc_id", "weight", F.explode("buckets").alias("bucket")
        )
        shared_buckets = checkpoint(
            bucket_entries.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        members = checkpoint(
            salted_join(bucket_entries, shared_buckets, ["bucket"], ["doc_id"], "inner")
        )

        candidates = checkpoint(
            members.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
        )
        texts = texts.join(broadcast_if_small(candidates), "doc_id", "left_semi")
        texts = checkpoint(
            texts.groupBy("doc_id").agg(F.min_by("text", F.md5("text")).alias("text"))
        )
        clusters = connected_components(
            _match_to_pivots(members, candidates, texts, similarity, checkpoint),
            checkpoint,
        )

        labelled = members.join(
            broadcast_if_small(clusters), F.col("doc_id") == F.col("node"), "left"
        )
        labelled = labelled.select(
            "bucket", "doc_id", "weight", F.coalesce("root", "doc_id").alias("label")
        )
        unresolved = _filter_multi_cluster_buckets(labelled, checkpoint)
        if not unresolved.isEmpty():
            unresolved = _filter_multi_cluster_buckets(
                _prune_by_upper_bound(unresolved, texts, similarity, checkpoint),
                checkpoint,
            )
        if not unresolved.isEmpty():
            merges = connected_components(
                _match_block_pairs(unresolved, texts, similarity, checkpoint),
                checkpoint,
            )
            clusters = checkpoint(merge_components(clusters, merges))
        return materialize(merge_components(exact_duplicates, clusters))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        bags = ShingleBags(batch, similarity.shingle_words)
        buckets = hash_bands(
            bags.signatures(similarity.bands * similarity.rows_per_band),
            similarity.bands,
        )
        buckets_per_text = list_array(
            np.full(len(batch), similarity.bands), buckets.ravel()
        )
        return struct_array(weight=bags.weights, buckets=buckets_per_text)

    sketch_col = make_arrow_udf(sketch_batch, "weight long, buckets array<long>")(
        "text"
    ).alias("sketch")
    sketches = texts.select(
        "doc_id",
        F.struct(F.unhex(F.md5("text")).alias("digest"), sketch_col).alias("text"),
    )
    return (
        sketches.groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "text.digest", "text.sketch.*")
    )


def _find_exact_duplicates(sketches: DataFrame, checkpoint: MaterializeFn) -> DataFrame:
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("root"), F.count("*").alias("size")
    )
    duplicate_groups = checkpoint(groups.filter(F.col("size") > 1))
    duplicates = salted_join(
        sketches.select("doc_id", "digest"),
        duplicate_groups,
        ["digest"],
        ["doc_id"],
        "inner",
    )
    return duplicates.filter(F.col("doc_id") != F.col("root")).select(
        F.col("doc_id").alias("node"), "root"
    )


def _match_to_pivots(
    members: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Return verified (document, pivot) pairs. A bucket's pivot is its most central member, typically the original."""
    pivot_col = F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("pivot")
    pivots = checkpoint(
        members.join(broadcast_if_small(candidates), "doc_id")
        .groupBy("bucket")
        .agg(pivot_col)
    )
    pairs = (
        salted_join(members, pivots, ["bucket"], ["doc_id"], "inner")
        .filter(F.col("doc_id") != F.col("pivot"))
        .groupBy("doc_id")
        .agg(F.mode("pivot", deterministic=True).alias("pivot"))
    )

    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        jaccard = WeightedJaccard(
            ShingleBags(
                pa.concat_arrays([left_texts, right_texts]), similarity.shingle_words
            )
        )
        n = len(left_texts)
        scores = [jaccard.similarities(row, np.array([n + row]))[0] for row in range(n)]
        return pa.array(np.array(scores) >= similarity.threshold)

    # Salt the join key and replicate the pivot's text once per salt, so a pivot with many duplicates causes no skew.
    n_salts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = checkpoint(
        pairs.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(n_salts)))
    )
    pivot_texts = (
        pairs.select("pivot", "lane")
        .distinct()
        .join(texts.toDF("pivot", "pivot_text"), "pivot")
    )
    text_pairs = pairs.join(texts, "doc_id").join(pivot_texts, ["pivot", "lane"])
    is_similar_col = make_arrow_udf(is_similar, "boolean")("text", "pivot_text").alias(
        "is_similar"
    )
    return (
        checkpoint(text_pairs.select("doc_id", "pivot", is_similar_col))
        .filter("is_similar")
        .drop("is_similar")
    )


def _has_multiple_clusters() -> Column:
    return (F.min("label") != F.max("label")).alias("is_mixed")


def _filter_multi_cluster_buckets(
    members: DataFrame, checkpoint: MaterializeFn
) -> DataFrame:
    """Return members of multi-cluster buckets, with the bucket's minimum weight (`lightest`) and `first_label`."""
    min_aggs = F.min("weight").alias("lightest"), F.min("label").alias("first_label")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(*min_aggs, _has_multiple_clusters())
        .filter("is_mixed")
    )
    return checkpoint(
        salted_join(
            members,
            checkpoint(mixed_buckets.drop("is_mixed")),
            ["bucket"],
            ["doc_id"],
            "inner",
        )
    )


def _prune_by_upper_bound(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Keep the members whose similarity upper bound meets the threshold.

    The bound assumes that a single minimum-weight text contains every shingle the member shares with other clusters.
    """

    def extract_elements(batch: pa.Array) -> pa.Array:
        bags = ShingleBags(batch, similarity.shingle_words)
        return list_array(bags.weights, bags.elements())

    labels = checkpoint(members.select("doc_id", "label").distinct())
    element = F.explode_outer(
        make_arrow_udf(extract_elements, "array<long>")("text")
    ).alias("element")
    occurrences = texts.join(broadcast_if_small(labels), "doc_id").select(
        "doc_id", "label", element
    )
    shared_elements = (
        occurrences.groupBy("element").agg(_has_multiple_clusters()).filter("is_mixed")
    )
    overlap = salted_join(
        occurrences,
        checkpoint(shared_elements.select("element")),
        ["element"],
        ["doc_id"],
        "inner",
    )
    overlap = checkpoint(overlap.groupBy("doc_id").agg(F.count("*").alias("foreign")))

    min_union_size = F.col("weight") + F.greatest(
        F.col("lightest") - F.col("foreign"), F.lit(0)
    )
    can_meet_threshold = (
        F.coalesce(F.try_divide("foreign", min_union_size), F.lit(1.0))
        >= similarity.threshold
    )
    candidates = members.join(broadcast_if_small(overlap), "doc_id").filter(
        can_meet_threshold
    )
    return candidates.select("bucket", "doc_id", "weight", "label")


def _assign_blocks(members: DataFrame, checkpoint: MaterializeFn) -> DataFrame:
    """Assign each text a `block` keyed on the smallest cluster label in its buckets, hash-splitting oversized blocks.

    A text is shuffled once per block that contains a neighbour. With plain hash partitioning on a large corpus,
    the texts of a group would all land in different blocks and be shuffled once per pair.
    """
    blocking_keys = checkpoint(
        members.groupBy("doc_id", "weight").agg(F.min("first_label").alias("home"))
    )
    n_splits = F.ceil(F.sum(F.col("weight") + 1) / BLOCK_SHINGLES).alias("parts")
    oversized_blocks = checkpoint(
        blocking_keys.groupBy("home").agg(n_splits).filter(F.col("parts") > 1)
    )
    block = F.xxhash64(
        "home", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    ).alias("block")
    return checkpoint(
        salted_join(blocking_keys, oversized_blocks, ["home"], ["doc_id"]).select(
            "doc_id", block
        )
    )


def _match_block_pairs(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: MaterializeFn,
) -> DataFrame:
    def find_edges(block_pair: pa.Table) -> pa.Table:
        jaccard = WeightedJaccard(
            ShingleBags(block_pair["text"].combine_chunks(), similarity.shingle_words)
        )
        labels = block_pair["label"].to_numpy().copy()
        rows_by_bucket: dict[int, list[int]] = {}
        left_labels, right_labels = [], []
        for row, buckets in enumerate(block_pair["buckets"].to_pylist()):
            candidates = np.fromiter(
                set().union(
                    *(rows_by_bucket.setdefault(bucket, []) for bucket in buckets)
                ),
                np.int64,
            )
            candidates = candidates[labels[candidates] != labels[row]]
            matched_labels = np.unique(
                labels[
                    candidates[
                        jaccard.similarities(row, candidates) >= similarity.threshold
                    ]
                ]
            )
            left_labels += [labels[row]] * len(matched_labels)
            right_labels += list(matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[row]
            for bucket in buckets:
                rows_by_bucket[bucket].append(row)
        return pa.table(
            {
                "left": pa.array(left_labels, pa.int64()),
                "right": pa.array(right_labels, pa.int64()),
            }
        )

    # Compare a bucket's largest cluster only against blocks that contain another cluster; there are usually few.
    cluster_sizes = members.groupBy("bucket", "label").count()
    largest_clusters = checkpoint(
        cluster_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "label"))["label"].alias("largest")
        )
    )
    blocks = broadcast_if_small(_assign_blocks(members, checkpoint))
    members = salted_join(
        members, largest_clusters, ["bucket"], ["doc_id"], "inner"
    ).join(blocks, "doc_id")
    members = members.withColumn("is_outsider", F.col("label") != F.col("largest"))
    join_flags = F.array_distinct(F.array(F.lit(True), ~F.max("is_outsider")))
    bucket_blocks = members.groupBy("bucket", F.col("block").alias("other")).agg(
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
        F.explode(join_flags).alias("is_outsider"),
    )
    # Pair blocks on distinct keys rather than per member, so no task receives all members of a large bucket.
    join_keys = ["bucket", "block", "is_outsider"]
    block_pairs = (
        members.select(join_keys)
        .distinct()
        .join(bucket_blocks, ["bucket", "is_outsider"])
    )
    block_pair_key = F.least("block", "other").alias("first"), F.greatest(
        "block", "other"
    ).alias("second")
    pair_members = (
        members.join(block_pairs, join_keys)
        .filter(
            (F.col("lowest") != F.col("label")) | (F.col("highest") != F.col("label"))
        )
        .groupBy("doc_id", "label", *block_pair_key)
        .agg(F.collect_set("bucket").alias("buckets"))
    )
    return (
        pair_members.join(texts, "doc_id")
        .groupBy("first", "second")
        .applyInArrow(find_edges, "left long, right long")
    )
