import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweir.llm import quality, queries
from logweir.llm.isolation_forest import fit_isolation_forest
from tests.llm.support import (
    collect_by_doc_id,
    collect_dicts,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_data_dir

LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_counts(text: str | None) -> dict[str, int]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = (text or "").split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(
            count - 1
            for line, count in Counter(lines).items()
            if re.search(word_pattern, line)
        ),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aab  \n\r\x0b\x1c\x00\xa0#é🙂", max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_text_counts_match_python_reference(texts):
    for text, counts in zip(
        texts, quality._compute_text_counts(pa.array(texts, pa.string())).to_pylist()
    ):
        assert compute_expected_counts(text).items() <= counts.items()


def test_isolation_forest_scores_outliers_higher():
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(2_000, 3))
    outliers = rng.normal(9, size=(60, 3))
    forest = fit_isolation_forest(
        np.vstack([inliers, outliers]), n_trees=100, sample_size=64
    )
    assert np.median(forest.score(inliers)) < 0.5
    assert np.quantile(forest.score(inliers), 0.999) < forest.score(outliers).min()
    assert np.allclose(
        fit_isolation_forest(np.ones((50, 3)), 10, 32).score(outliers), 0.5
    )


def test_labels_calibrate_threshold(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, generate_text(n).replace(" ", " | ") if n < 10 else generate_text(n))
            for n in range(200)
        ],
    )
    for tabular_label in (0, 1):
        labels_df = spark.createDataFrame(
            [(n, tabular_label if n < 10 else 1) for n in range(0, 200, 2)],
            LABELS_SCHEMA,
        )
        kept_by_doc_id = collect_by_doc_id(
            quality.evaluate_quality(docs_df, labels_df), "kept"
        )
        assert kept_by_doc_id == {n: n >= 10 or bool(tabular_label) for n in range(200)}


def test_base_rules_at_boundary_values(spark):
    half_repeated = " ".join(["ab"] * 30) + " " + generate_text(1, 30)
    rows = [
        (1, generate_text(1, 49)),
        (2, generate_text(1, 50)),
        (3, half_repeated),
        (4, "ab " + half_repeated),
    ]
    failed_by_doc_id = collect_by_doc_id(
        quality.evaluate_quality(
            create_documents_df(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
        ),
        "base_failed",
    )
    assert failed_by_doc_id == {1: True, 2: False, 3: False, 4: True}


def test_handles_edge_case_rows(spark):
    valid_rows = [(n, generate_text(n)) for n in range(60)] + [
        (0, generate_text(0)),
        (None, generate_text(61)),
        (62, generate_text(62, 300_000)),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark, [*valid_rows, (70, None), (71, ""), (72, "spam " * 500)]
        ),
        "kept",
        "quality",
    )
    labels_df = spark.createDataFrame(
        [(n, 1) for n in range(63)] + [(0, 1), (1, None), (None, 0), (999, 0)],
        LABELS_SCHEMA,
    )
    retained_rows = collect_dicts(quality.drop_low_quality(docs_df, labels_df))
    assert Counter((row["doc_id"], row["text"]) for row in retained_rows) == Counter(
        valid_rows
    ) and preserves_conflicting_columns(retained_rows)
    assert quality.evaluate_quality(docs_df, labels_df).count() == len(valid_rows) + 3
    assert (
        quality.evaluate_quality(create_documents_df(spark, []), labels_df).collect()
        == []
    )


def test_held_out_accuracy(spark):
    docs_df, labels_df = (
        queries.read_table(spark, get_data_dir("sf0.1"), table)
        for table in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    evaluated_df = quality.evaluate_quality(
        docs_df, labels_df.filter(~is_held_out)
    ).join(labels_df.filter(is_held_out), "doc_id")
    keep_rate_by_label = dict(
        evaluated_df.filter(~F.col("base_failed"))
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rate_by_label[1] > 0.995 and keep_rate_by_label[0] < 0.02
