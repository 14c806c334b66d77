"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return only the columns of the documents table. Empty input yields empty output.
From the second stage on, rows with a null id are dropped and the rest are deduplicated by id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from provider_atlas.llm import decontamination, jaccard_join, line_dedup, quality
from provider_atlas.llm.frames import deduplicate_by_id, stage
from provider_atlas.llm.queries import packing_manifest
from provider_atlas.llm.tables import read_table
from provider_atlas.operators.lookup import Lookup

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.select(DOCUMENT_COLUMNS).filter(quality.predict_quality(model)["kept"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines and drop documents that become blank as a result.

    `n_chars` is recomputed for modified text. Null or empty input text passes through unchanged.
    """
    is_modified = col("removed_chunks") > 0
    return (
        line_dedup.remove_repeated_chunks(docs.select(DOCUMENT_COLUMNS))
        .filter(~is_modified | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and empty texts are all kept."""
    return _exclude_documents(
        docs, jaccard_join.cluster_by_jaccard(docs).filter("doc_id != class_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _exclude_documents(docs, decontamination.find_contamination(docs, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document segment to a sequence. Null or empty text counts as one token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    unique_docs = deduplicate_by_id(docs.select(DOCUMENT_COLUMNS))
    return Lookup.of(excluded_docs.select("doc_id"), "doc_id").attach(
        unique_docs, "anti", unique=True
    )
