"""Per-category toxicity scoring with a chain of linear classifiers trained on labelled documents."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.classifier_chain import (
    BinaryClassifier,
    SparseRows,
    fit_chain,
    predict_chain,
)
from logweir.llm.sampling import sample_by_hash
from logweir.llm.tasks import make_arrow_udf, list_array, struct_array
from logweir.llm.words import TokenizedTexts, hash_strings
from logweir.operators.hints import broadcast_if_small, computed_once
from logweir.sources.scratch import workspace

TOXIC = "toxic"

# Common English words for each category of abuse. Only used to categorise documents already labelled toxic.
SEED_WORDS = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "dumb",
        "fool",
        "imbecile",
        "clown",
        "loser",
        "jerk",
    ),
    "contempt": (
        "worthless",
        "pathetic",
        "disgusting",
        "trash",
        "garbage",
        "scum",
        "filth",
        "vermin",
    ),
    "threat": ("kill", "murder", "stab", "shoot", "strangle", "hurt"),
}

# Training runs on the driver, on a sample within both limits. An entry (one feature of one text) takes 8 bytes.
MAX_EXAMPLES = 20_000
MAX_ENTRIES = 6_000_000
FOLDS = 4

# Word prefixes are also features, so the model generalises to other forms of the same word.
_STEM_LENGTHS = (5, 7)
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…"
_FEATURES_SCHEMA = "words array<int>, values array<float>"
_THRESHOLDS = np.linspace(0.1, 0.9, 81)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier chain. `categories` are in chain order; the last determines `is_toxic` at `threshold`."""

    categories: tuple[str, ...]
    links: list[BinaryClassifier]
    threshold: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `p_<category>` for each category and `is_toxic`, replacing existing columns with those names.

        Each row is scored on its full `text`, in one pass without a shuffle. Null texts and texts without words
        get probability 0 in every category.
        """
        column_names = [f"p_{category}" for category in self.categories]

        def score_batch(texts: pa.Array) -> pa.Array:
            probabilities = _predict_probabilities(self.links, texts)
            return struct_array(
                **dict(zip(column_names, probabilities)),
                is_toxic=probabilities[-1] >= self.threshold,
            )

        score_udf = make_arrow_udf(
            score_batch,
            "".join(f"`{name}` double, " for name in column_names) + "is_toxic boolean",
        )
        return documents.drop(*column_names, "is_toxic").select(
            "*", F.inline(F.array(score_udf("text")))
        )


def categories_by_seed_words(
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> dict[str, Column]:
    """Derive category targets from the `toxic` label: a toxic text is in every category with a matching seed word."""
    is_toxic = F.col(TOXIC) > 0
    words = F.split(F.lower("text"), r"\P{L}+")
    targets = {
        name: is_toxic & F.arrays_overlap(words, F.lit(list(seeds)))
        for name, seeds in seed_words.items()
    }
    return targets | {TOXIC: is_toxic}


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column] | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    n_folds: int = FOLDS,
) -> ToxicityModel:
    """Train a classifier chain on `documents` joined to `labels` on `doc_id`.

    `categories` maps each name, in chain order, to a boolean expression over the label columns and `text`; it
    defaults to `categories_by_seed_words()`. The training sample is the documents with the lowest id hash. Rows with
    a null id, text or target are dropped, and texts are deduplicated to prevent leakage across folds. A category
    with no positive examples, as when there are no labels, always has probability 0. The threshold maximises the F1
    score over all labelled texts, using out-of-fold predictions for the sample and the trained chain's predictions
    for the rest. Only a histogram of the latter is collected to the driver.
    """
    categories = categories or categories_by_seed_words()
    texts = documents.select("doc_id", "text").dropna()
    matched_labels = labels.drop("text").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = texts.join(
        F.broadcast(sample_by_hash(matched_labels, max_examples, "doc_id")), "doc_id"
    )
    sample = sample.select(
        F.xxhash64("text").alias("key"),
        F.array(*categories.values()).alias("targets"),
        make_arrow_udf(_extract_features, _FEATURES_SCHEMA)("text").alias("features"),
    )
    sample = computed_once(sample, "targets").filter(
        F.forall("targets", lambda target: target.isNotNull())
    )
    sample = sample.groupBy("key").agg(
        F.max("targets").alias("targets"), F.first("features").alias("features")
    )
    with workspace(documents.sparkSession) as materialize:
        sample = materialize(sample)
        sizes = (
            sample.select("key", F.size("features.words").alias("entries"))
            .toArrow()
            .sort_by("key")
        )
        excess_keys = sizes["key"].filter(np.cumsum(sizes["entries"]) > max_entries)
        table = (
            (
                sample.filter(F.col("key") < excess_keys[0].as_py())
                if len(excess_keys)
                else sample
            )
            .toArrow()
            .sort_by("key")
        )

    examples, vocabulary = _to_sparse_rows(table["features"].combine_chunks())
    targets = np.array(table["targets"].to_pylist(), bool).reshape(
        len(table), len(categories)
    )
    classifiers, out_of_fold = fit_chain(
        examples, vocabulary, targets, table["key"].to_numpy() % n_folds
    )

    *_, final_target = categories.values()
    labelled = texts.join(broadcast_if_small(labels.drop("text")), "doc_id")
    labelled = labelled.select(
        F.xxhash64("text").alias("key"),
        final_target.cast("boolean").alias("target"),
        "text",
    )
    training_keys = documents.sparkSession.createDataFrame(table.select(["key"]))
    histogram = _score_histogram(
        classifiers,
        labelled.dropna().join(F.broadcast(training_keys), "key", "left_anti"),
    )
    np.add.at(
        histogram,
        (targets[:, -1].astype(int), _count_thresholds_reached(out_of_fold[:, -1])),
        1,
    )
    return ToxicityModel(
        tuple(categories), classifiers, _find_best_threshold(histogram)
    )


def _predict_probabilities(
    classifiers: list[BinaryClassifier], texts: pa.Array
) -> np.ndarray:
    """Return a probability matrix with one row per category and one column per text."""
    examples, vocabulary = _to_sparse_rows(_extract_features(texts))
    has_words = np.bincount(examples.rows, minlength=examples.n_rows) > 0
    return predict_chain(classifiers, examples, vocabulary).T * has_words


def _count_thresholds_reached(probabilities: np.ndarray) -> np.ndarray:
    return np.searchsorted(_THRESHOLDS, probabilities, "right")


def _score_histogram(
    classifiers: list[BinaryClassifier], labelled: DataFrame
) -> np.ndarray:
    """Count distinct texts by `target` and by the number of thresholds the last category's probability reaches."""
    bucket_udf = make_arrow_udf(
        lambda texts: pa.array(
            _count_thresholds_reached(_predict_probabilities(classifiers, texts)[-1])
        ),
        "long",
    )
    scored = labelled.select("key", "target", bucket_udf("text").alias("reached"))
    deduplicated = scored.groupBy("key").agg(
        F.max("target").alias("target"), F.max("reached").alias("reached")
    )
    histogram = np.zeros((2, len(_THRESHOLDS) + 1), np.int64)
    for target, bucket, count in (
        deduplicated.groupBy("target", "reached").count().collect()
    ):
        histogram[int(target), bucket] = count
    return histogram


def _find_best_threshold(histogram: np.ndarray) -> float:
    false_positives, true_positives = (
        histogram.sum(axis=1, keepdims=True) - np.cumsum(histogram, axis=1)[:, :-1]
    )
    f1 = (
        2
        * true_positives
        / np.maximum(false_positives + true_positives + histogram[1].sum(), 1)
    )
    best_thresholds = _THRESHOLDS[f1 == f1.max()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _extract_features(texts: pa.Array) -> pa.StructArray:
    """Return each text's hashed words and stems, with their log-scaled term frequency per 200 words."""
    words = TokenizedTexts(texts)
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _PUNCTUATION))
    lengths = pc.utf8_length(normalized).to_numpy()[words.codes]
    row_bits = words.owners << 32
    keys = [row_bits | hash_strings(normalized).astype(np.uint32)[words.codes]]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        hashes = (hash_strings(stems.dictionary) >> np.uint64(32)).astype(np.uint32)[
            stems.indices.to_numpy()
        ]
        keys.append((row_bits | hashes[words.codes])[lengths >= length])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> 32
    # Treat short texts as having 100 words, so that a single word cannot dominate the score.
    values = np.log1p(200 * counts / np.maximum(words.counts[rows], 100)).astype(
        np.float32
    )
    sizes = np.bincount(rows, minlength=len(texts))
    return struct_array(
        words=list_array(sizes, keys.astype(np.int32)), values=list_array(sizes, values)
    )


def _to_sparse_rows(features: pa.StructArray) -> tuple[SparseRows, np.ndarray]:
    words, values = features.flatten()
    encoded = words.flatten().dictionary_encode()
    rows = np.repeat(
        np.arange(len(words), dtype=np.int32), words.value_lengths().to_numpy()
    )
    examples = SparseRows(
        len(words), rows, encoded.indices.to_numpy(), values.flatten().to_numpy()
    )
    return examples, encoded.dictionary.to_numpy()
