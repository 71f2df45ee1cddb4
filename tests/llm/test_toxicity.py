import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm import queries
from logweir.llm.classifier_chain import SparseRows, fit_chain, predict_chain
from logweir.llm.sampling import sample_by_hash
from logweir.llm.toxicity import train_toxicity_model
from tests.llm.support import (
    collect_dicts,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_data_dir


def make_synthetic_example(seed: int) -> tuple[str, bool, bool]:
    """Return synthetic text and its rude and menacing labels, using invented words as insults and threats."""
    rng = random.Random(seed)
    is_rude = rng.random() < 0.2
    is_menacing = rng.random() < 0.15
    return (
        generate_text(seed)
        + " Grobnik! snarfle" * is_rude
        + " vexthorn, DRAKMOR" * is_menacing,
        is_rude,
        is_menacing,
    )


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, *make_synthetic_example(n)[1:]) for n in range(400)] + [
        (None, True, True),
        (400, None, False),
        (0, *make_synthetic_example(0)[1:]),
    ]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id long, rude boolean, menacing boolean"
    )
    categories = {
        "rude": F.col("rude"),
        "menacing": F.col("menacing"),
        "toxic": F.col("rude") | F.col("menacing"),
    }
    docs_df = create_documents_df(
        spark,
        [(n, make_synthetic_example(n)[0]) for n in range(401)]
        + [(1, None), (None, "x")],
    )
    return train_toxicity_model(
        add_conflicting_columns(docs_df, "rude"), labels_df, categories
    )


def test_model_predicts_each_category(spark, model):
    for row in collect_dicts(
        model.score(
            create_documents_df(
                spark, [(n, make_synthetic_example(n)[0]) for n in range(500, 700)]
            )
        )
    ):
        _, is_rude, is_menacing = make_synthetic_example(row["doc_id"])
        assert (row["p_rude"] > 0.5, row["p_menacing"] > 0.5, row["is_toxic"]) == (
            is_rude,
            is_menacing,
            is_rude or is_menacing,
        )
    assert (model.links[-1].earlier_weights > 0).all()


def test_chain_trains_on_out_of_fold_predictions():
    rng = np.random.default_rng(0)
    row_indices, feature_indices = np.nonzero(rng.random((600, 20_000)) < 0.005)
    examples = SparseRows(600, row_indices, feature_indices, np.ones(len(row_indices)))
    random_labels = rng.random(600) < 0.1
    links, out_of_fold = fit_chain(
        examples,
        np.arange(20_000),
        np.column_stack([random_labels, random_labels]),
        np.arange(600) % 4,
    )
    assert (
        np.corrcoef(
            predict_chain(links, examples, np.arange(20_000))[:, 0], random_labels
        )[0, 1]
        > 0.9
    )
    assert abs(np.corrcoef(out_of_fold[:, 0], random_labels)[0, 1]) < 0.15


def test_handles_edge_case_rows(spark, model):
    toxic_text = " ".join(f"{generate_text(n)} grobnik snarfle" for n in range(2_000))
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 200_000)),
        (None, toxic_text),
        (None, toxic_text),
    ]
    result = collect_dicts(
        model.score(
            add_conflicting_columns(
                create_documents_df(spark, rows), "is_toxic", "p_toxic"
            )
        )
    )
    assert [row["is_toxic"] for row in result] == [False, False, False, True, True]
    assert [row["p_toxic"] for row in result[:2]] == [
        0,
        0,
    ] and preserves_conflicting_columns(result)
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_model_without_labels_predicts_non_toxic(spark):
    docs_df = create_documents_df(spark, [(1, make_synthetic_example(1)[0])])
    untrained_model = train_toxicity_model(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert tuple(
        untrained_model.score(docs_df).select("p_toxic", "is_toxic").first()
    ) == (0, False)


def test_labels_outside_training_sample_affect_threshold(spark):
    ids_df = spark.range(600).toDF("doc_id")
    sampled_ids = {
        row.doc_id for row in sample_by_hash(ids_df, 200, "doc_id").collect()
    }
    # Synthetic documents. Those outside the sample are borderline: one invented insult in increasingly long text.
    rows = [
        (
            n,
            (
                make_synthetic_example(n)[0]
                if n in sampled_ids
                else f"{generate_text(n, 100 + 2 * n)} grobnik"
            ),
        )
        for n in range(600)
    ]
    docs_df = create_documents_df(spark, rows)

    def train_and_score(borderline_is_toxic: bool) -> list[dict]:
        label_rows = [
            (
                n,
                int(
                    make_synthetic_example(n)[1]
                    if n in sampled_ids
                    else borderline_is_toxic
                ),
            )
            for n in range(600)
        ]
        labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
        return collect_dicts(
            train_toxicity_model(docs_df, labels_df, max_examples=200).score(docs_df)
        )

    strict_rows = train_and_score(True)
    lenient_rows = train_and_score(False)
    assert [row["p_toxic"] for row in strict_rows] == pytest.approx(
        [row["p_toxic"] for row in lenient_rows]
    )
    assert sum(row["is_toxic"] for row in strict_rows) > sum(
        row["is_toxic"] for row in lenient_rows
    )


def test_held_out_accuracy(spark):
    docs_df, labels_df = (
        queries.read_table(spark, get_data_dir("sf0.1"), table)
        for table in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    trained_model = train_toxicity_model(
        docs_df, labels_df.filter(~is_held_out), max_entries=1_000_000
    )
    scored_df = trained_model.score(
        docs_df.join(labels_df.filter(is_held_out), "doc_id")
    )
    flag_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))).collect()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.01
