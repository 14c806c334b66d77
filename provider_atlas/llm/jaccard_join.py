"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Documents with identical n-gram sets are deduplicated, with the smallest ID as representative.
2. Representatives are shuffled on their MinHash band hashes. The smallest ID in a bucket is its
   *leader*. Buckets are grouped by leader to avoid shuffling a text once per band.
3. Each group is split into blocks of bounded size, and each pair of blocks (a *tile*) is compared
   on full n-gram sets. A document pair is counted only in its first matching band.
4. Tiles emit a link count and one edge per document instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_values,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from provider_atlas.llm import arrays, minhash
from provider_atlas.llm.frames import (
    index_range,
    deduplicate_by_id,
    stage,
    sanitize_text,
)
from provider_atlas.operators.components import connected_components
from provider_atlas.operators.lookup import Lookup

DOCS_PER_BLOCK = 1_000
NGRAMS_PER_BLOCK = 1_000_000
_TILE_KEY = ["leader", "low", "high"]


def cluster_by_jaccard(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
    docs_per_block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents by linking pairs with word n-gram Jaccard similarity >= `threshold`.

    Returns each `doc_id` with `class_id`, the smallest ID in its connected component, and
    `n_links`, the number of other documents it directly matches. There are no false positives.
    A pair exactly at the threshold is found with probability `recall`, which rises with similarity.

    Text is lowercased and split on whitespace. Texts with fewer than `n` words match only their
    duplicates, and null or blank texts match nothing. Rows with a null ID are dropped, rows are
    deduplicated by ID, and other columns are ignored.
    """
    banding = minhash.Banding.for_recall(threshold, recall, max_hashes)
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    sketches = stage(
        texts.mapInArrow(
            partial(_compute_sketches, n=n, banding=banding),
            "doc_id bigint, digest binary, ngrams bigint, bands array<bigint>",
        )
    )
    representatives = stage(
        sketches.filter("ngrams > 0")
        .groupBy("digest", "ngrams", "bands")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    verify = partial(_verify_candidates, n=n, threshold=threshold)
    matches = stage(
        _build_tiles(texts, representatives, banding, docs_per_block).mapInArrow(
            verify, "doc_id bigint, links bigint, joins bigint"
        )
    )
    link_counts = matches.groupBy("doc_id").agg(F.sum("links").alias("links"))
    clusters_by_digest = (
        representatives.join(link_counts, "doc_id", "left")
        .join(_assign_cluster_ids(matches), "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    return (
        Lookup.of(clusters_by_digest, "digest")
        .attach(sketches.select("doc_id", "digest"))
        .selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], n: int, banding: minhash.Banding
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_size(batches, "text", arrays.CHUNK_BYTES // 2):
        ngram_sets = minhash.build_ngram_sets(batch["text"], n)
        padded_sets = [
            ngrams if len(ngrams) else np.zeros(1, dtype="uint64")
            for ngrams in ngram_sets
        ]
        hashes = minhash.compute_band_hashes(padded_sets, banding).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets],
                "ngrams": [len(ngrams) for ngrams in ngram_sets],
                "bands": pa.ListArray.from_arrays(
                    range(0, len(hashes) + 1, banding.bands), hashes
                ),
            }
        )


def _build_tiles(
    texts: DataFrame,
    representatives: DataFrame,
    banding: minhash.Banding,
    docs_per_block: int,
) -> DataFrame:
    """Replicate each candidate's text to its tiles, then partition and sort by tile.

    `leaders` holds the candidate's bucket leader for each band, or its own ID for singleton buckets.
    """
    band_entries = representatives.select(
        "doc_id", posexplode("bands").alias("band", "bucket")
    )
    shared_buckets = (
        band_entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    band_leaders = [
        coalesce(col("known")[band], "doc_id") for band in range(banding.bands)
    ]
    candidates = stage(
        Lookup.of(shared_buckets, "bucket")
        .attach(band_entries, "inner")
        .groupBy("doc_id")
        .agg(map_from_entries(collect_list(struct("band", "leader"))).alias("known"))
        .join(representatives, "doc_id")
        .select(
            "doc_id",
            "copies",
            "ngrams",
            array(*band_leaders).alias("leaders"),
            explode(array_distinct(map_values("known"))).alias("leader"),
        )
    )
    block_fraction = greatest(lit(1 / docs_per_block), col("ngrams") / NGRAMS_PER_BLOCK)
    block_counts = candidates.groupBy("leader").agg(
        ceil(F.sum(least(block_fraction, lit(1)))).cast("int").alias("blocks")
    )
    tile_assignments = (
        Lookup.of(block_counts.filter("blocks > 1"), "leader")
        .attach(candidates)
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", explode(index_range(col("blocks"))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    return (
        texts.join(tile_assignments, "doc_id")
        .select(*_TILE_KEY, "block", "doc_id", "copies", "leaders", "text")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", "doc_id")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], n: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched document's link count (`links`) and component root (`joins`) per tile."""
    for batch in arrays.rebatch_by_key(batches, _TILE_KEY):
        ngram_sets = [
            ngrams
            for row_slice in arrays.slices_by_size(batch["text"])
            for ngrams in minhash.build_ngram_sets(batch["text"][row_slice], n)
        ]
        leader, low, high, block, doc_ids, copies = (
            batch[name].to_numpy() for name in [*_TILE_KEY, "block", "doc_id", "copies"]
        )
        leaders = batch["leaders"].flatten().to_numpy().reshape(len(batch), -1)
        link_counts = np.zeros(len(batch), dtype="int64")
        roots = np.arange(len(batch))
        tile_starts = np.flatnonzero(arrays.run_start_mask(leader, low, high)).tolist()
        for start, end in pairwise([*tile_starts, len(batch)]):
            tile = slice(start, end)
            left = slice(np.searchsorted(block[tile], low[start], side="right"))
            right = slice(np.searchsorted(block[tile], high[start]), None)
            adjacency = _match_pairs(
                ngram_sets[tile], leaders[tile], leader[start], left, right, threshold
            )
            if low[start] == high[start]:
                adjacency = np.triu(adjacency, 1)
            if adjacency.any():
                link_counts[tile][left] += adjacency @ copies[tile][right]
                link_counts[tile][right] += copies[tile][left] @ adjacency
                roots[tile] = start + _find_tile_components(
                    adjacency, end - start, left, right
                )
        result = pa.record_batch(
            {"doc_id": doc_ids, "links": link_counts, "joins": doc_ids[roots]}
        )
        yield result.filter(link_counts > 0)


def _match_pairs(
    ngram_sets: list[np.ndarray],
    leaders: np.ndarray,
    tile_leader: int,
    left: slice,
    right: slice,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the similar pairs whose first shared bucket belongs to `tile_leader`."""
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    intersection = minhash.compute_intersection_sizes(ngram_sets, left, right)
    is_similar = (
        intersection / (sizes[left, None] + sizes[None, right] - intersection)
        >= threshold
    )
    same_bucket = leaders[left, None, :] == leaders[None, right, :]
    first_leader = np.take_along_axis(leaders[left], same_bucket.argmax(axis=2), axis=1)
    return is_similar & same_bucket.any(axis=2) & (first_leader == tile_leader)


def _find_tile_components(
    adjacency: np.ndarray, size: int, left: slice, right: slice
) -> np.ndarray:
    """Label each row of a tile with the smallest row index in its connected component."""
    labels = np.arange(size, dtype="int32")
    while True:
        previous_labels = labels.copy()
        np.minimum(
            labels[left],
            np.where(adjacency, labels[right], size).min(axis=1),
            labels[left],
        )
        np.minimum(
            labels[right],
            np.where(adjacency.T, labels[left], size).min(axis=1),
            labels[right],
        )
        labels = labels[labels]
        if np.array_equal(labels, previous_labels):
            return labels


def _assign_cluster_ids(matches: DataFrame) -> DataFrame:
    """Assign each linked `doc_id` the smallest ID in its connected component as `class_id`."""
    edges = matches.selectExpr("doc_id AS a", "joins AS b").filter("a != b")
    labels = stage(connected_components(edges))
    cluster_ids = labels.groupBy("component").agg(F.min("node").alias("class_id"))
    return (
        Lookup.of(cluster_ids, "component")
        .attach(labels)
        .selectExpr("node AS doc_id", "class_id")
    )
