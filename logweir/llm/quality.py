"""Document quality filtering: two fixed rules, plus an isolation forest over rule statistics for what they miss."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.isolation_forest import IsolationForest, fit_isolation_forest
from logweir.llm.sampling import sample_by_hash
from logweir.llm.tasks import make_arrow_udf, struct_array
from logweir.llm.words import TokenizedTexts
from logweir.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

NUM_TREES = 400
# Low-quality documents come in large, similar groups, which would mask one another in a larger sample.
TREE_SAMPLE_SIZE = 32
# Cost of rejecting a good document, relative to accepting a bad one.
FALSE_REJECTION_COST = 2.0
UNCALIBRATED_THRESHOLD = 0.7

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_letterless_words",
    "n_plain_words",
    "n_capital_words",
)

_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    forest: IsolationForest
    threshold: float

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add `base_failed`, `kept` and `anomaly_score` to the output of `compute_rule_statistics`."""
        predict_udf = make_arrow_udf(
            self._verdicts, "base_failed boolean, kept boolean, anomaly_score double"
        )
        return statistics.select(
            "*", F.inline(F.array(predict_udf(F.struct(*COUNT_COLUMNS))))
        )

    def keeps(self, text: Column | str) -> Column:
        """Return a predicate for texts that pass the quality checks. Filtering on it takes one pass and no shuffle."""
        return make_arrow_udf(
            lambda texts: self._verdicts(_compute_text_counts(texts)).field("kept"),
            "boolean",
        )(text)

    def _verdicts(self, counts: pa.StructArray) -> pa.StructArray:
        n_words = counts.field("n_words").to_numpy()
        n_repeat_words = counts.field("n_repeat_words").to_numpy()
        fails_rules = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
        )
        score = self.forest.score(_compute_ratio_features(counts))
        return struct_array(
            base_failed=fails_rules,
            kept=~fails_rules & (score < self.threshold),
            anomaly_score=score,
        )


def compute_rule_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the `COUNT_COLUMNS` for each row's full `text`. All counts are 0 for null or empty text.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts the words
    covered by word trigrams that occur more than once. A plain word contains only letters.
    """
    return documents.select(
        "doc_id",
        F.inline(F.array(make_arrow_udf(_compute_text_counts, _COUNTS_SCHEMA)("text"))),
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_trees: int = NUM_TREES,
    sample_size: int = TREE_SAMPLE_SIZE,
    false_rejection_cost: float = FALSE_REJECTION_COST,
) -> QualityModel:
    """Fit an isolation forest on documents that pass the fixed rules, and calibrate its threshold on labelled ones.

    The trees sample from the `n_trees * sample_size` documents with the lowest hash; only their counts are collected
    to the driver. The threshold minimizes misclassification cost over all rows of `labels` (`doc_id`, and `quality`
    1 or 0; nulls are ignored). With no usable labels, it defaults to `UNCALIBRATED_THRESHOLD`.
    """
    n_words = F.col("n_words")
    passing = statistics.filter(
        (n_words >= MIN_WORDS)
        & (100 * F.col("n_repeat_words") <= MAX_REPEATED_PERCENT * n_words)
    )
    sample = (
        sample_by_hash(passing, n_trees * sample_size, "doc_id", *COUNT_COLUMNS)
        .select(*COUNT_COLUMNS)
        .toArrow()
    )
    counts = struct_array(
        **{name: sample[name].combine_chunks() for name in COUNT_COLUMNS}
    )
    forest = fit_isolation_forest(_compute_ratio_features(counts), n_trees, sample_size)

    labelled = passing.join(
        labels.select("doc_id", (F.col("quality") > 0).alias("is_good")).dropna(),
        "doc_id",
    )
    score_bin = F.floor(F.col("anomaly_score") * _THRESHOLD_STEPS)
    histogram = np.zeros((2, _THRESHOLD_STEPS + 1))
    for is_good, bin_index, count in (
        QualityModel(forest, 1.0)
        .judge(labelled)
        .groupBy("is_good", score_bin)
        .count()
        .collect()
    ):
        histogram[int(is_good), bin_index] = count
    return QualityModel(
        forest, _find_min_cost_threshold(*histogram, false_rejection_cost)
    )


def evaluate_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return statistics and predictions for every row, even with a null or duplicate id. Other columns are dropped."""
    statistics = materialize(compute_rule_statistics(documents))
    return fit_quality_model(statistics, labels).judge(statistics)


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, with all columns. Texts are scanned twice but never shuffled."""
    return documents.filter(
        fit_quality_model(
            materialize(compute_rule_statistics(documents)), labels
        ).keeps("text")
    )


def _find_min_cost_threshold(
    bad_counts: np.ndarray, good_counts: np.ndarray, false_rejection_cost: float
) -> float:
    """Return the minimum-cost threshold. On ties, pick the middle one for the widest margin to the labelled rows."""
    if not bad_counts.any() and not good_counts.any():
        return UNCALIBRATED_THRESHOLD
    false_acceptances = np.cumsum(bad_counts) - bad_counts
    false_rejections = np.cumsum(good_counts[::-1])[::-1]
    cost = false_acceptances + false_rejection_cost * false_rejections
    min_cost_bins = np.flatnonzero(cost == cost.min())
    return float(min_cost_bins[len(min_cost_bins) // 2] / _THRESHOLD_STEPS)


def _compute_ratio_features(counts: pa.StructArray) -> np.ndarray:
    """Build the forest's feature matrix. Length is excluded because long documents are unusual but not low quality."""
    columns = {name: counts.field(name).to_numpy() for name in COUNT_COLUMNS}
    n_words = np.maximum(columns["n_words"], 1)
    n_chars = np.maximum(columns["word_chars"], 1)
    per_word = (
        "word_chars",
        "n_repeat_words",
        "n_letterless_words",
        "n_plain_words",
        "n_capital_words",
    )
    per_character = ("n_symbols", "n_letters")
    return np.column_stack(
        [columns[name] / n_words for name in per_word]
        + [columns[name] / n_chars for name in per_character]
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_doc_indices = lines.value_parent_indices().to_numpy()
    words = TokenizedTexts(lines.flatten())
    letter_counts = pc.utf8_length(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM]+", "")
    )

    def sum_per_text(line_values: np.ndarray) -> np.ndarray:
        return np.bincount(line_doc_indices, line_values, len(texts)).astype(np.int64)

    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    is_duplicate = words.counts > 0
    is_duplicate[
        np.unique(_encode_pairs(line_doc_indices, line_codes), return_index=True)[1]
    ] = False
    word_doc_indices = line_doc_indices[words.owners]
    return struct_array(
        n_words=sum_per_text(words.counts),
        word_chars=sum_per_text(words.total(pc.utf8_length(words.vocabulary))),
        n_symbols=sum_per_text(
            words.total(pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN))
        ),
        n_dup_lines=sum_per_text(is_duplicate),
        n_repeat_words=np.bincount(
            word_doc_indices[_repeated_ngram_mask(word_doc_indices, words.codes)],
            minlength=len(texts),
        ),
        n_letters=sum_per_text(words.total(letter_counts)),
        n_letterless_words=sum_per_text(words.total(pc.equal(letter_counts, 0))),
        n_plain_words=sum_per_text(
            words.total(pc.equal(letter_counts, pc.utf8_length(words.vocabulary)))
        ),
        n_capital_words=sum_per_text(
            words.total(
                pc.and_(
                    pc.utf8_is_upper(words.vocabulary), pc.greater(letter_counts, 1)
                )
            )
        ),
    )


def _repeated_ngram_mask(doc_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        doc_indices[_WINDOW_WORDS - 1 :] == doc_indices[: 1 - _WINDOW_WORDS]
    )
    ngram_keys = doc_indices[starts]
    for offset in range(_WINDOW_WORDS):
        ngram_keys = _encode_pairs(ngram_keys, codes[starts + offset])
    _, ngram_ids, occurrences = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    mask = np.zeros(len(codes), bool)
    mask[starts[occurrences[ngram_ids] > 1, None] + np.arange(_WINDOW_WORDS)] = True
    return mask


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each (left, right) pair as a collision-free integer key, re-indexing `left` if it would overflow."""
    base = int(right.max(initial=0)) + 1
    if (int(left.max(initial=0)) + 1) * base >= 2**63:
        left = np.unique(left, return_inverse=True)[1]
    return left * base + right
