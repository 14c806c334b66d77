"""Deduplicate exact substrings across a corpus using sharded suffix arrays.

A *window* is a substring of `length` bytes, and its *anchor* is its minimizer: the minimum hash of
the k-grams it contains. Identical windows have the same anchor, so sorting by anchor co-locates
them in one shard, or in consecutive shards for very frequent anchors. Adjacent windows usually
share an anchor and are shuffled together as one *fragment*. A fragment whose anchor is unique in
the corpus cannot have a duplicate, so it is filtered out before its bytes are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    substring,
    zip_with,
)

from provider_atlas import scratch
from provider_atlas.llm import arrays, suffix_arrays
from provider_atlas.llm.frames import deduplicate_by_id, stage, estimate_num_partitions

SHARD_BYTES = 1_000_000
FRAGMENTS_PER_TASK = 500_000
WINDOWS_PER_TASK = 500_000
_CACHE_TARGET_BYTES = 200_000
_BLOCK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)

_ANCHORS_SCHEMA = (
    "route bigint, known boolean, anchor bigint, doc_id bigint, start int, windows int"
)
# Each row is a duplicate span from `start` to `end`, or a `window` to check against other shards.
_MATCHES_SCHEMA = (
    "doc_id bigint, start int, end int, window binary, shard bigint, rank int"
)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start offset in `text`. Texts are compared as UTF-8
    bytes. Matches may overlap, never cross documents, and are all computed on the original input.
    Returns `doc_id`, `n_bytes`, the maximal `removed_spans` (`start`, `end`) and the remaining
    bytes as `kept`, which may begin or end inside a multi-byte character.

    Null text is treated as empty, and text shorter than `length` is unchanged. Rows with a null id
    are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    if not 8 <= length <= 10_000 or shard_bytes > suffix_arrays.MAX_TEXT_BYTES:
        raise ValueError(
            "length must be 8 to 10,000 bytes, and a shard must fit a suffix array"
        )
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).cast("binary").alias("bytes"),
    )
    fragments, num_fragments = _find_candidate_fragments(texts, length)
    sort_cols = ["anchor", "doc_id", "start"]
    num_partitions = estimate_num_partitions(
        docs.sparkSession, num_fragments, FRAGMENTS_PER_TASK
    )
    matches, (num_unresolved,) = scratch.materialize_with_metrics(
        stage,
        fragments.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_search_shards, length=length, shard_bytes=shard_bytes),
            _MATCHES_SCHEMA,
        ),
        count("window"),
    )
    spans = matches.where("end IS NOT NULL").select("doc_id", "start", "end")
    if num_unresolved:
        spans = spans.union(
            matches.where("window IS NOT NULL")
            .repartition(
                estimate_num_partitions(
                    docs.sparkSession, num_unresolved, WINDOWS_PER_TASK
                ),
                "window",
            )
            .mapInArrow(partial(_merge_shards, length=length), spans.schema)
        )
    removed_spans = coalesce("removed_spans", array())
    return texts.join(_merge_spans(spans), "doc_id", "left").select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        removed_spans.alias("removed_spans"),
        _remove_byte_spans(col("bytes"), removed_spans).alias("kept"),
    )


def _find_candidate_fragments(texts: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Return the fragments with a non-unique anchor, including their bytes, and their count."""
    anchors = texts.mapInArrow(partial(_list_anchors, length=length), _ANCHORS_SCHEMA)
    is_repeated = col("known") | (count("*").over(Window.partitionBy("route")) > 1)
    fragment = struct(coalesce("anchor", "route").alias("anchor"), "start", "windows")
    candidates, (num_fragments,) = scratch.materialize_with_metrics(
        stage,
        anchors.withColumn("repeats", is_repeated)
        .where("repeats")
        .groupBy("doc_id")
        .agg(collect_list(fragment).alias("fragments")),
        coalesce(F.sum(size("fragments")), lit(0)),
    )
    content = substring("bytes", col("start") + 1, col("windows") + (length - 1))
    fragments = texts.join(candidates, "doc_id").select(
        "doc_id", "bytes", inline("fragments")
    )
    return (
        fragments.select("anchor", "doc_id", "start", content.alias("bytes")),
        num_fragments,
    )


def _list_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per fragment, with `route` as the partition key for counting anchors.

    Within a chunk, only the first fragment of each anchor is keyed by that anchor. The rest are
    `known` to repeat and are keyed by document, so that a hot anchor does not cause partition skew.
    """
    for chunk in arrays.rebatch_by_size(batches, "bytes", 4 * arrays.CHUNK_BYTES):
        data, offsets = arrays.flatten_to_bytes(chunk["bytes"])
        if len(data) < length:
            continue
        starts, positions, anchors = _find_anchor_runs(data, length)
        row_idx = np.searchsorted(offsets, positions, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[row_idx + 1] - length + 1
        )
        starts = np.maximum(starts, offsets[row_idx])
        in_bounds = starts < ends
        row_idx = row_idx[in_bounds]
        anchors = anchors[in_bounds]
        window_counts = (ends - starts)[in_bounds]
        starts = starts[in_bounds] - offsets[row_idx]
        repeats_in_chunk = pd.Index(anchors).duplicated(keep=False)

        # In periodic text the same anchor recurs every few bytes. Merge such runs into one fragment.
        run_starts = np.flatnonzero(
            arrays.run_start_mask(row_idx, anchors, starts // length)
        )
        anchors = anchors[run_starts]
        doc_ids = chunk["doc_id"].to_numpy()[row_idx[run_starts]]
        already_seen = pd.Index(anchors).duplicated()
        yield pa.record_batch(
            {
                "route": np.where(already_seen, doc_ids, anchors),
                "known": repeats_in_chunk[run_starts],
                "anchor": pa.array(anchors, mask=~already_seen),
                "doc_id": doc_ids,
                "start": starts[run_starts].astype("int32"),
                "windows": np.add.reduceat(window_counts, run_starts).astype("int32"),
            }
        )


def _find_anchor_runs(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Return the window offsets where the anchor changes, and each anchor's position and hash."""
    kgram_size = max(8, 2 ** int(np.log2(length / 3)))
    kgrams_per_window = length - kgram_size + 1
    block_runs = []
    for offset in range(0, len(data) - length + 1, _BLOCK_SIZE):
        block = data[offset : offset + _BLOCK_SIZE + length - 1]
        hashes = arrays.mix64(np.ndarray(len(block) - 7, "<u8", block, strides=1))
        hashed_bytes = 8
        while hashed_bytes < kgram_size:
            hashes = (
                hashes[:-hashed_bytes] * (arrays.GOLDEN + np.uint64(hashed_bytes))
                + hashes[hashed_bytes:]
            )
            hashed_bytes *= 2
        minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype="uint64")
        covered = 1
        while covered < kgrams_per_window:
            step = min(covered, kgrams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        starts = np.flatnonzero(arrays.run_start_mask(minimizers))
        positions = (minimizers[starts] & _POSITION_MASK).astype("int64")
        block_runs.append(
            (starts + offset, positions + offset, hashes[positions].view("int64"))
        )
    columns = [np.concatenate(column) for column in zip(*block_runs)]
    is_run_start = arrays.run_start_mask(columns[1])
    return [column[is_run_start] for column in columns]


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Split sorted fragments into shards, flagging those known to end on an anchor boundary.

    Shards that fit in the CPU cache sort faster, so a shard is closed early at an anchor boundary.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > 1:
            anchors = buffer["anchor"].to_numpy()
            ends = np.cumsum(pc.binary_length(buffer["bytes"]))
            target_rows, max_rows = np.searchsorted(
                ends, [min(_CACHE_TARGET_BYTES, shard_bytes), shard_bytes]
            ).clip(min=1)
            anchor_boundary = np.searchsorted(
                anchors, anchors[target_rows - 1], side="right"
            )
            split_idx = min(anchor_boundary, max_rows)
            if split_idx == len(buffer):
                break
            yield buffer[:split_idx], split_idx == anchor_boundary
            buffer = buffer[split_idx:]
    if buffer is not None and len(buffer):
        yield buffer, False


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches for each shard in a partition. Shard ids increase in fragment order."""
    first_shard_id, starts_on_boundary = TaskContext.get().partitionId() << 32, False
    for shard_id, (shard, ends_on_boundary) in enumerate(
        _split_into_shards(batches, shard_bytes), first_shard_id
    ):
        anchors = shard["anchor"].to_numpy()
        split_anchors = [
            anchors[idx]
            for idx, on_boundary in [(0, starts_on_boundary), (-1, ends_on_boundary)]
            if not on_boundary
        ]
        yield from _search_shard(
            shard, shard_id, np.isin(anchors, split_anchors), length
        )
        starts_on_boundary = ends_on_boundary


def _search_shard(
    shard: pa.RecordBatch, shard_id: int, is_split: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, then the sorted first-occurrence windows of split anchors."""
    # Deduplicate identical fragments so that only the first occurrence enters the suffix array.
    encoded = shard["bytes"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_first = arrays.run_start_mask(np.maximum.accumulate(codes))
    first_rows = np.flatnonzero(is_first)
    duplicate_rows = np.flatnonzero(~is_first)
    text, offsets = arrays.flatten_to_bytes(encoded.dictionary)
    sizes = np.diff(offsets)
    window_mask = np.zeros(len(text), dtype=bool)
    window_mask[arrays.concat_ranges(offsets[:-1], sizes - length + 1)] = True

    suffix_array = suffix_arrays.build_suffix_array(text)
    group_ids = np.cumsum(
        suffix_arrays.build_lcp_array(text, suffix_array, length) < length
    )
    ranks = np.flatnonzero(window_mask[suffix_array])
    first_offsets = np.minimum.reduceat(
        suffix_array[ranks], np.flatnonzero(arrays.run_start_mask(group_ids[ranks]))
    )
    window_mask[first_offsets] = False
    run_starts, run_ends = (
        np.flatnonzero(np.diff(window_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )

    doc_ids = shard["doc_id"].to_numpy()
    starts = shard["start"].to_numpy()
    row_by_offset = np.repeat(first_rows.astype("int32"), sizes)
    shift = starts - offsets[codes]
    rows = row_by_offset[run_starts]
    yield _build_matches_batch(
        doc_ids[rows], run_starts + shift[rows], end=run_ends + shift[rows] + length - 1
    )
    yield _build_matches_batch(
        doc_ids[duplicate_rows],
        starts[duplicate_rows],
        end=starts[duplicate_rows] + sizes[codes[duplicate_rows]],
    )

    sorted_run = first_offsets[is_split[row_by_offset[first_offsets]]]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)[sorted_run]
    yield _build_matches_batch(
        doc_ids[row_by_offset[sorted_run]],
        sorted_run + shift[row_by_offset[sorted_run]],
        window=pa.Array.from_buffers(
            pa.binary(length), len(sorted_run), [None, pa.py_buffer(windows)]
        ),
        shard=np.full(len(sorted_run), shard_id),
        rank=np.arange(len(sorted_run)),
    )


def _build_matches_batch(
    doc_id: np.ndarray, start: np.ndarray, **columns
) -> pa.RecordBatch:
    types = {
        "end": pa.int32(),
        "window": pa.binary(),
        "shard": pa.int64(),
        "rank": pa.int32(),
    }
    optional_columns = {
        name: (
            pa.array(columns[name]).cast(dtype)
            if name in columns
            else pa.nulls(len(doc_id), dtype)
        )
        for name, dtype in types.items()
    }
    return pa.record_batch(
        {"doc_id": doc_id, "start": start.astype("int32"), **optional_columns}
    )


def _merge_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge one size-bounded partition of all shards' sorted windows and yield duplicate spans."""
    if not (input_batches := list(batches)):
        return
    rows = pa.concat_batches(input_batches)
    shard_ids = rows["shard"].to_numpy()
    sort_order = np.lexsort([rows["rank"].to_numpy(), shard_ids])
    runs = np.split(
        sort_order, np.flatnonzero(arrays.run_start_mask(shard_ids[sort_order]))[1:]
    )
    windows = arrays.flatten_to_bytes(rows["window"])[0].view(f"S{length}")
    duplicates = rows.filter(
        suffix_arrays.find_first_occurrences(windows, runs) != np.arange(len(rows))
    )
    ends = duplicates["start"].to_numpy() + np.int32(length)
    yield duplicates.select(["doc_id", "start"]).append_column("end", ends)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document. Assumes no span is nested in another."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    return (
        spans.withColumn("opens", col("start") > lag("end", 1, -1).over(doc_window))
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed_spans"))
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    parts = zip_with(
        starts, ends, lambda start, end: substring(data, start + 1, end - start)
    )
    # Casting preserves the raw bytes, even when they are not valid UTF-8.
    return array_join(parts.cast("array<string>"), "").cast("binary")
