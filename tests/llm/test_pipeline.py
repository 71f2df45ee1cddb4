import corpus_pipeline
from tests.llm.support import (
    collect_dicts,
    create_documents_df,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_packing import count_valid_sequences, compute_expected_chunks


def write_corpus(spark, data_dir, rows, labels) -> str:
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "dropped_lines", "secrets", "kept"
    )
    docs_df.selectExpr("*", "CAST(length(text) AS BIGINT) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = "\nAll rights are reserved by the owner"
    clean_docs = {n: generate_text(n, 200) + footer * (n < 5) for n in range(80)} | {
        None: generate_text(80, 200),
        81: generate_text(81, 30_000),
    }
    # The password is fake test data.
    dirty_docs = {
        90: clean_docs[10],
        91: apply_random_edits(clean_docs[11], 0, 2),
        92: f"{generate_text(92, 200)} password=swordfish",
    }
    # These duplicates have different line breaks, so they share no lines with their originals.
    dirty_docs |= {
        93: clean_docs[12].replace(". ", ".\n"),
        94: apply_random_edits(clean_docs[13], 0, 2).replace(". ", ".\n"),
    }
    low_quality_docs = {
        95: None,
        96: "",
        97: "buy now " * 100,
        98: generate_text(98).replace(" ", "### "),
        99: generate_text(99).replace(" ", "$$$ "),
    }
    labels = [(n, 1) for n in (*range(80), 91, 92, 93, 94)] + [(98, 0), (99, 0)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*(clean_docs | dirty_docs | low_quality_docs).items(), (20, clean_docs[20])],
        labels,
    )

    expected = {"quality_rules": clean_docs | dirty_docs}
    deduplicated_docs = {
        n: text for n, text in expected["quality_rules"].items() if n not in (90, 91)
    }
    expected["line_dedup"] = deduplicated_docs | {
        n: generate_text(n, 200) for n in range(1, 5)
    }
    expected["near_dedup"] = {
        n: text for n, text in expected["line_dedup"].items() if n not in (93, 94)
    }
    expected["secret_scans"] = expected["near_dedup"] | {
        92: f"{generate_text(92, 200)} password=[SECRET]"
    }
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        rows = collect_dicts(docs_df)
        if name in expected:
            assert docs_df.dtypes == source_df.dtypes and preserves_conflicting_columns(
                rows
            )
            assert {row["doc_id"]: row["text"] for row in rows} == expected[name], name
            assert all(
                row["n_chars"] == len(row["text"]) and row["dropped_lines"] == "mine"
                for row in rows
            )

    expected_chunks = compute_expected_chunks(expected["secret_scans"].items())
    assert len(rows) == len(expected_chunks) and count_valid_sequences(rows)
    assert {
        (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in rows
    } == set(expected_chunks)


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
