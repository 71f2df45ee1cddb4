"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py /data/corpus /data/packed

The corpus directory contains the Parquet tables `documents` and `labels`. Each stage takes a SparkSession, the
previous stage's output, and that directory. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import build_session
from logweir.llm.line_templates import drop_recurring_lines
from logweir.llm.near_duplicates import drop_near_duplicates
from logweir.llm.packing import tokenize_and_split, pack_pieces
from logweir.llm.quality import drop_low_quality
from logweir.llm.queries import END_OF_DOCUMENT_ID, PACKING_VOCABULARY, read_table
from logweir.llm.secret_scan import redact_secrets
from logweir.llm.vocabulary import resolve_tokenizer_path
from logweir.operators.hints import repartition_if_small
from logweir.sources.scratch import materialize, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rule-based checks (including null or empty text) and isolation forest outliers."""
    return drop_low_quality(
        repartition_if_small(docs, "doc_id"), read_table(spark, sf_dir, "labels")
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines whose template recurs across documents. Drop a document only if the removal leaves it blank."""
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned_df = drop_recurring_lines(docs.select(row_without_text, "doc_id", "text"))
    filtered_df = cleaned_df.filter(
        (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return _refresh_char_count(
        filtered_df.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact and near duplicates. A null id or text never matches another document."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped, and null text stays null."""
    return _refresh_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a sequence. Null text is treated as empty."""
    return pack_pieces(
        tokenize_and_split(
            docs, resolve_tokenizer_path(PACKING_VOCABULARY), END_OF_DOCUMENT_ID
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, checkpointing each result to shared storage to limit recomputation after an executor loss."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus of documents."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
