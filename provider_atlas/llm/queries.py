"""Queries that run the corpus operators with production settings on a directory of tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count_if,
    crc32,
    length,
    sha2,
    size,
)

from provider_atlas import scratch
from provider_atlas.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    licenses,
    line_dedup,
    lm_scoring,
    packing,
    quality,
    substring_dedup,
    warc,
)
from provider_atlas.llm.tables import read_table
from provider_atlas.operators.partitioning import repartition_small_input

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return removal counts and a hash of the remainder."""
    deduplicated = substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    predictions = repartition_small_input(docs, "doc_id").select(
        "doc_id", quality.predict_quality(model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items each document contains, verbatim or with substituted values."""
    docs = read_table(spark, data_dir, "documents")
    contamination = (
        decontamination.find_contamination(
            docs, read_table(spark, data_dir, "benchmark")
        )
        .groupBy("doc_id")
        .agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.sum("matched_tokens").alias("matched_tokens"),
            count_if("reparameterised").alias("n_reparameterised"),
        )
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(contamination, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "matched_tokens IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(matched_tokens, 0) AS matched_tokens",
            "coalesce(n_reparameterised, 0) AS n_reparameterised",
        )
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of consecutive lines across the corpus, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents")
    return line_dedup.remove_repeated_chunks(docs.select("doc_id", "text"))


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license family that each document declares, if any."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.summarize_document_licenses(docs, licenses.find_notices(docs))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, targeting those labelled good and non-toxic."""
    target_ids = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return lm_scoring.cross_entropy_difference(
        read_table(spark, data_dir, "documents"), target_ids
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_small_input(read_table(spark, data_dir, "pages"), "page_id")
    texts = pages.select(
        "page_id", "url", html_extraction.extract_main_text().alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return jaccard_join.cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.tokenize_pieces(docs, tokenizer_path, END_OF_DOCUMENT)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the manifest."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through new WARC archives and return record metadata and index positions."""
    archive_dir = scratch.new_path(spark, "crawl")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_records(spark, archive_dir).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "position",
        "capture_number",
    )
