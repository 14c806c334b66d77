"""Exact string similarity joins that avoid all-pairs comparison."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from provider_atlas import scratch
from provider_atlas.functions.text import character_ngrams
from provider_atlas.operators.lookup import Lookup
from provider_atlas.operators.ordering import with_row_position

GRAM_SIZE = 3
MAX_BUCKET = 500
MAX_DEPTH = 4


def with_edit_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Explode to one row per `edit_key`: a position plus the text with or without that character.

    Two texts share a key if and only if their Levenshtein distance is at most 1 (one insertion,
    deletion or substitution), so matches need no further verification.
    """
    exploded = df.withColumn("_cut", explode(sequence(lit(0), 2 * length(text_col))))
    prefix = f"left({text_col}, int(_cut DIV 2))"
    suffix = f"substr({text_col}, int((_cut + 1) DIV 2) + 1)"
    edit_key = expr(f"concat(string(_cut DIV 2), ' ', {prefix}, {suffix})")
    return exploded.withColumn("edit_key", edit_key).drop("_cut")


def similar_pairs(
    texts: DataFrame,
    threshold: Fraction,
    max_bucket_size: int = MAX_BUCKET,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Find all `text` pairs within a `block` with trigram Jaccard similarity >= `threshold`.

    Returns `block`, `text_a` < `text_b` and `similarity`, with no false negatives.

    Uses prefix filtering: with trigrams sorted by ascending frequency, similar texts must share an
    early one, so texts are bucketed only by their rarest trigrams. A bucket with more than
    `max_bucket_size` texts is split by the second shared trigram, then the third, and so on.
    Buckets that are still too large at `max_depth` are salted across several tasks.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    entries = _rank_trigrams(texts)
    buckets = _buckets(entries, threshold, max_bucket_size, max_depth)
    small = entries.alias("small")
    large = entries.alias("large")
    intersection_size = size(array_intersect("small.grams", "large.grams"))
    union_size = col("small.size") + col("large.size") - col("shared")
    return (
        _candidate_pairs(buckets, threshold)
        .join(small, col("small_id") == col("small.id"))
        .join(large, col("large_id") == col("large.id"))
        .select("*", intersection_size.alias("shared"))
        .filter(
            col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
        .select(
            "small.block",
            least("small.text", "large.text").alias("text_a"),
            greatest("small.text", "large.text").alias("text_b"),
            (col("shared") / union_size).alias("similarity"),
        )
    )


def _rank_trigrams(texts: DataFrame) -> DataFrame:
    """Assign each distinct text an ID and encode its trigrams as frequency ranks, rarest first."""
    distinct_texts = scratch.checkpoint(
        texts.select("block", "text").dropna().distinct()
    )
    trigrams = distinct_texts.withColumn(
        "gram", explode(character_ngrams("text", GRAM_SIZE))
    )
    ranks = with_row_position(trigrams.groupBy("gram").count(), ["count", "gram"])
    return scratch.save(
        Lookup.of(ranks.selectExpr("gram", "row_position AS rank"), "gram")
        .attach(trigrams)
        .groupBy("block", "text")
        .agg(
            sort_array(collect_list("rank")).alias("grams"),
            count("*").alias("size"),
            expr("bit_or(shiftleft(1L, int(rank % 64)))").alias("mask"),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _buckets(
    entries: DataFrame, threshold: Fraction, max_bucket_size: int, max_depth: int
) -> DataFrame:
    """Bucket texts by their prefix trigrams so that every similar pair shares a bucket."""
    numer = threshold.numerator
    denom = threshold.denominator
    # A similar text lacks at most `slack` of these trigrams, so the n-th shared one is among the
    # first n + slack. Positions past the end act as padding shared by all texts.
    pending = entries.selectExpr(
        "id",
        "size",
        "mask",
        "grams",
        f"size * {denom - numer} DIV {denom} AS slack",
        "xxhash64(block) AS bucket",
        "0L AS place",
    )
    assigned = []
    for depth in range(1, max_depth + 1):
        next_positions = sequence(col("place") + 1, col("slack") + depth)
        postings = pending.withColumn("place", explode(next_positions)).withColumn(
            "bucket",
            expr(
                "xxhash64(bucket, coalesce(get(grams, int(place) - 1), size - place))"
            ),
        )
        bucket_sizes = postings.groupBy("bucket").count().filter("count > 1")
        num_tiles = ceil(col("count") / max_bucket_size).alias("tiles")
        tile_counts = Lookup.of(bucket_sizes.select("bucket", num_tiles), "bucket")
        postings = tile_counts.attach(postings, "inner").withColumn(
            "skipped", col("place") - depth
        )
        if depth == max_depth or tile_counts.rows.filter("tiles > 1").isEmpty():
            assigned.append(postings)
            break
        assigned.append(postings.filter("tiles = 1"))
        pending = scratch.save(postings.filter("tiles > 1").select(pending.columns))
    postings = reduce(DataFrame.unionByName, assigned)
    return scratch.checkpoint(
        postings.select("bucket", "tiles", "id", "size", "mask", "skipped")
    )


def _candidate_pairs(buckets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs within each bucket that pass the length, positional and bitmask filters."""
    numer = threshold.numerator
    denom = threshold.denominator
    min_overlap = f"({numer} * (small.size + large.size) + {numer + denom - 1}) DIV {numer + denom}"
    small_side_filter = f"(size - skipped) * {numer + denom} >= {2 * numer} * size"
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    small = buckets.filter(small_side_filter).withColumn("tile", all_tiles)
    large = buckets.withColumn("tile", pmod(xxhash64("id"), "tiles"))
    join_condition = expr(
        f"""small.bucket = large.bucket AND small.tile = large.tile
        AND (small.size < large.size OR small.size = large.size AND small.id < large.id)
        AND bit_count(small.mask ^ large.mask) <= small.size + large.size - 2 * ({min_overlap})
        AND least(small.size - small.skipped, large.size - large.skipped) >= {min_overlap}"""
    )
    pairs = small.alias("small").join(
        large.alias("large").hint("merge"), join_condition
    )
    return pairs.selectExpr("small.id AS small_id", "large.id AS large_id").distinct()
