"""Job entry points. Each takes a SparkSession and a directory of ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeat.llm import (
    decontamination,
    licenses,
    line_dedup,
    packing,
    search,
    sharding,
    simhash,
)
from daybeat.llm.documents import text_bytes, text_size
from daybeat.llm.pii.candidates import BASE_PII_TYPES, PII_TYPES
from daybeat.llm.pii.examples import generate_synthetic_examples
from daybeat.llm.pii.model import train_span_model
from daybeat.llm.pii.redaction import redact_personal_data
from daybeat.llm.quality import QualityModel, train_quality_model
from daybeat.workspace import new_temp_path

QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
SEPARATOR_ID = 2
QUERY_SAMPLE_INTERVAL = 50

# Reference implementation of ``nearest_vectors`` in DuckDB SQL; not intended to scale.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(0)


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    return train_quality_model(docs, labels.filter(~is_held_out()))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token ids and checksum.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.pack_documents(docs, tokenizer_file, SEPARATOR_ID)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen line runs removed, and the removal count."""
    docs = read_table(spark, data_dir, "documents")
    return line_dedup.remove_repeated_runs(docs.select("doc_id", "text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item id and matched span."""
    return decontamination.find_benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, and its checksum."""
    return pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards and return a manifest of their contents.

    The ``law`` column indicates that shards are balanced by row count. Rows are redistributed
    whenever the shard count changes, so ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents")
    return sharding.write_shards(
        docs, output_dir or new_temp_path(spark, "shards")
    ).select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with base span counts and digest."""
    docs = read_table(spark, data_dir, "documents")
    redacted = redact_personal_data(
        docs, train_span_model(generate_synthetic_examples(docs))
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def filter_by_type(spans: Column, pii_type: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == pii_type)

    def serialize_spans(spans: Column) -> Column:
        by_type = F.concat(*(filter_by_type(spans, pii_type) for pii_type in PII_TYPES))
        formatted = F.transform(
            by_type, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return redacted.select(
        "doc_id",
        *(
            F.size(filter_by_type(base_spans, pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"))
    return search.find_top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes."""
    return licenses.find_license_matches(read_table(spark, data_dir, "documents"))
