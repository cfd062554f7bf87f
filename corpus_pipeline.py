"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. See the corresponding operator in
``daybeat.llm`` for how each stage handles nulls, duplicates and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeat.llm import decontamination, jobs, line_dedup, simhash
from daybeat.llm.documents import get_unique_column_name
from daybeat.workspace import materialize, new_temp_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out rejected documents."""
    model = jobs.fit_quality_classifier(docs, jobs.read_table(spark, sf_dir, "labels"))
    return model.accepted(docs, jobs.QUALITY_THRESHOLD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents this empties.

    ``n_chars`` is recomputed for modified documents.
    """
    removed_count_col = get_unique_column_name(docs, "removed_lines")
    deduped_df = line_dedup.remove_repeated_runs(docs, count=removed_count_col)
    is_modified = F.col(removed_count_col) > 0
    if "n_chars" in docs.columns:
        length = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", length)
    return deduped_df.filter(~is_modified | (F.col("text") != "")).drop(
        removed_count_col
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the lowest document id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near-exact match of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row of token ids per document chunk."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    staging_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs
