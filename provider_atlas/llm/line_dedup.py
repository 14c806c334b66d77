"""Deduplicate multi-line passages across a corpus, such as menus, disclaimers and quoted posts."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from provider_atlas.llm.frames import index_range, let, deduplicate_by_id, stage
from provider_atlas.operators.lookup import Lookup


def split_line_chunks(text: Column, window: int = 2, radius: int = 1) -> Column:
    """Split text into content-defined chunks of lines. Joining them with newlines restores it.

    A cyclic polynomial rolling hash covers the hashes of the last `window` lines. A chunk starts at
    each line whose rolling hash is a strict minimum within `radius` lines on either side. Boundaries
    therefore depend only on nearby lines and are stable when text is inserted elsewhere. Chunks
    have 2 * `radius` + 1 lines on average, and at least two unless the text has only one.
    """

    def build_chunks(lines: Column) -> Column:
        return transform(
            _chunk_spans(lines, window, radius), lambda span: _span_text(lines, span)
        )

    return let(split(text, "\n"), build_chunks)


def _chunk_spans(lines: Column, window: int, radius: int) -> Column:
    """Return the span of each chunk between consecutive rolling-hash boundaries."""

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(_: Column, i: Column) -> Column:
            window_hashes = [
                coalesce(get(line_hashes, i - lag), lit(0)) for lag in range(window)
            ]
            rotated = [
                _rotate_left(value, lag) for lag, value in enumerate(window_hashes)
            ]
            return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

        return transform(line_hashes, hash_window)

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            neighbors = [
                get(hashes, i + offset)
                for offset in range(-radius, radius + 1)
                if offset
            ]
            return i.between(2, size(hashes) - 2) & (get(hashes, i) < least(*neighbors))

        return F.filter(index_range(size(hashes)), is_boundary)

    rolling_hashes = let(
        transform(lines, lambda line: xxhash64(line)), compute_rolling_hashes
    )
    return let(
        let(rolling_hashes, find_boundaries),
        lambda bounds: zip_with(
            array_prepend(bounds, 0), array_append(bounds, size(lines)), _span
        ),
    )


def _pair_spans(lines: Column) -> Column:
    """Return a span for each pair of consecutive non-blank lines, including blanks between them."""

    def build_pairs(indexes: Column) -> Column:
        return transform(
            index_range(size(indexes) - 1),
            lambda i: _span(get(indexes, i), get(indexes, i + 1) + 1),
        )

    non_blank_indexes = F.filter(
        index_range(size(lines)), lambda i: get(lines, i).rlike(r"[^ \t\r]")
    )
    return let(non_blank_indexes, build_pairs)


def _span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open line range [`start`, `end`)."""
    return struct(start.alias("start"), end.alias("end"))


def _span_indexes(span: Column) -> Column:
    return sequence(span["start"], span["end"] - 1)


def _span_text(lines: Column, span: Column) -> Column:
    return _join_lines(lines, _span_indexes(span))


def _join_lines(lines: Column, indexes: Column) -> Column:
    return array_join(transform(indexes, lambda i: get(lines, i)), "\n")


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Keep only the first occurrence of each passage with two or more non-blank lines.

    Chunks from `split_line_chunks` depend on context, so they miss short passages and the edges
    of long ones. Each pair of consecutive non-blank lines is therefore also compared as a chunk.

    Occurrences are ordered by `doc_id`, then by position. Hashes only identify candidates; a chunk
    is removed if it is byte-identical to the first occurrence. Returns `docs` with deduplicated
    `text`, plus `removed_chunks` and `removed_chars`, overwriting any columns with those names.
    `removed_chunks` counts the chunks from `split_line_chunks` that were fully or partly removed.

    Null, empty and single-line texts are unchanged, and an exact duplicate of a longer text becomes
    empty. Rows with a null ID are dropped, and rows are deduplicated by ID.
    """
    docs = deduplicate_by_id(docs)

    def build_spans(lines: Column) -> Column:
        return concat(_chunk_spans(lines, window, radius), _pair_spans(lines))

    occurrences = stage(
        _explode_spans(docs, build_spans)
        .filter(btrim("chunk", lit(" \t\r\n")).contains("\n"))
        .drop("chunk")
    )
    duplicate_hashes = (
        occurrences.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidate_lookup = _build_span_lookup(
        Lookup.of(duplicate_hashes, "hash").attach(occurrences, "semi")
    )
    candidate_docs = candidate_lookup.attach(
        docs.select("doc_id", "text"), "inner", unique=True
    )
    duplicate_spans = _find_duplicate_spans(
        stage(_explode_spans(candidate_docs, lambda _: col("spans")))
    )
    docs_with_spans = _build_span_lookup(duplicate_spans).attach(
        docs.select("doc_id", struct("*").alias("row")), unique=True
    )
    deduplicated = let(
        split("row.text", "\n"), lambda lines: _remove_spans(lines, window, radius)
    )
    unchanged = struct(col("row.text").alias("text"), lit(0).alias("removed"))
    result = when(col("spans").isNull(), unchanged).otherwise(deduplicated)
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("removed_chunks", col("removed"))
        .withField(
            "removed_chars", coalesce(length("row.text") - length("text"), lit(0))
        )
    )
    return (
        docs_with_spans.select("row", inline(array(result)))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _explode_spans(docs: DataFrame, spans_fn: Callable[[Column], Column]) -> DataFrame:
    """Explode documents into one row per span from `spans_fn`, with its `chunk` and `hash`."""

    def build_chunks(lines: Column) -> Column:
        return transform(
            spans_fn(lines),
            lambda span: struct(
                span.alias("span"), _span_text(lines, span).alias("chunk")
            ),
        )

    chunks = docs.select("doc_id", inline_outer(let(split("text", "\n"), build_chunks)))
    return chunks.withColumn("hash", xxhash64("chunk"))


def _find_duplicate_spans(occurrences: DataFrame) -> DataFrame:
    """Return exact duplicate spans, trimmed to exclude any overlap with the first occurrence."""
    position = struct("doc_id", "span")
    first_occurrences = (
        occurrences.groupBy("hash", "chunk")
        .agg(F.min(position).alias("first"), count("*").alias("times"))
        .filter("times > 1")
        .drop("times")
    )
    first_span_end = when(col("first.doc_id") == col("doc_id"), col("first.span.end"))
    span = _span(greatest("span.start", first_span_end), col("span.end"))
    return (
        Lookup.of(first_occurrences, "hash", "chunk")
        .attach(occurrences, "inner")
        .filter(position > col("first"))
        .select("doc_id", span.alias("span"))
    )


def _build_span_lookup(occurrences: DataFrame) -> Lookup:
    spans_by_doc = occurrences.groupBy("doc_id").agg(collect_set("span").alias("spans"))
    return Lookup.of(stage(spans_by_doc), "doc_id")


def _remove_spans(lines: Column, window: int, radius: int) -> Column:
    """Remove a row's `spans`, returning the remaining `text` and affected chunk count (`removed`)."""
    removed_indexes = flatten(transform("spans", _span_indexes))
    line_to_chunk = flatten(
        transform(
            _chunk_spans(lines, window, radius),
            lambda span: array_repeat(span["start"], span["end"] - span["start"]),
        )
    )
    affected_chunks = let(
        line_to_chunk,
        lambda chunks: transform(removed_indexes, lambda i: get(chunks, i)),
    )
    text = _join_lines(lines, array_except(index_range(size(lines)), removed_indexes))
    return struct(
        text.alias("text"), size(array_distinct(affected_chunks)).alias("removed")
    )
