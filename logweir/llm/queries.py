"""Predefined queries over a corpus folder with the Parquet tables `documents`, `labels`, `pages` and `embeddings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import (
    bpe,
    line_templates,
    near_duplicates,
    packing,
    quality,
    search,
    toxicity,
    urls,
    warc,
)
from logweir.llm.vocabulary import TOKEN_ID, resolve_tokenizer_path
from logweir.operators.hints import computed_once, repartition_if_small
from logweir.sources.scratch import create_scratch_folder

# Verdict, host and path of each URL rule.
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)

BYTE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
VECTOR_SCALE = 64

ARCHIVE_SEGMENT_BYTES = 8 << 10


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1, numPartitions=1).select(
        F.inline(rule_array).alias("verdict", "host", "path")
    )
    evaluated = urls.evaluate_urls(read_table(spark, folder, "pages"), rules)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 digests of both results."""
    vocabulary_path = resolve_tokenizer_path(BYTE_VOCABULARY)
    encoded = _read_documents(spark, folder).select(
        "doc_id", bpe.encode("text", vocabulary_path).alias("ids")
    )
    return computed_once(encoded, "ids").select(
        "doc_id",
        (F.length("ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary_path), 256).alias("decoded_sha256"),
    )


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and report which lines were dropped from each."""
    cleaned = line_templates.drop_recurring_lines(_read_documents(spark, folder))
    return cleaned.select(
        "doc_id",
        "text",
        F.size("dropped_lines").alias("n_dropped_lines"),
        "dropped_lines",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier chain on the labelled documents and score every document in each toxicity category."""
    documents = _read_documents(spark, folder).select("doc_id", "text")
    model = toxicity.train_toxicity_model(
        documents, read_table(spark, folder, "labels")
    )
    return model.score(documents).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the fixed rules and the isolation forest."""
    evaluated = quality.evaluate_quality(
        _read_documents(spark, folder), read_table(spark, folder, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, by inner product of the quantised vectors."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantise("embedding", VECTOR_SCALE).alias("vector")
    )
    return search.top_k(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest document id."""
    return near_duplicates.cluster_near_duplicates(_read_documents(spark, folder))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and index what each page's record contains or references."""
    archive_folder = f"{create_scratch_folder(spark, 'work')}/archives"
    warc.write_warc(
        read_table(spark, folder, "pages"), archive_folder, ARCHIVE_SEGMENT_BYTES
    )
    return warc.build_page_index(warc.read_warc(spark, archive_folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        _read_documents(spark, folder),
        resolve_tokenizer_path(PACKING_VOCABULARY),
        END_OF_DOCUMENT_ID,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")
