"""Tokenize documents and pack them into training sequences with as little padding as possible."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)

from provider_atlas import scratch
from provider_atlas.llm import arrays
from provider_atlas.llm.encoding import Encoder
from provider_atlas.llm.frames import deduplicate_by_id, stage, sanitize_text

PIECES_PER_SHARD = 200_000
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (32-bit little-endian).
    Only documents over capacity are split, and only the last piece can be short. A null or empty
    text yields only `end_id`. Null ids are dropped, rows are deduplicated by id, and other columns
    are ignored. The tokenizer file is read once on the driver and shipped with the tasks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    split_texts = partial(
        _split_into_pieces, definition=definition, end_id=end_id, capacity=capacity
    )
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    return texts.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).mapInArrow(split_texts, _PIECES_SCHEMA)


def pack(
    pieces: DataFrame, capacity: int = 4096, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, laying pieces out contiguously from 0.

    Pieces are hash-partitioned into shards of about `pieces_per_shard`, so shards have similar
    length distributions, and each is packed independently by `pack_bins`. Ties in length are broken
    by `doc_id` and `piece`. Other columns pass through without affecting the packing.
    """
    pieces, num_pieces = scratch.materialize_with_count(
        stage, pieces.drop("sequence_id", "offset")
    )
    shard = pmod(
        xxhash64("doc_id", "piece"), lit(max(ceil(num_pieces / pieces_per_shard), 1))
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        tiebreakers = [("doc_id", "ascending"), ("piece", "ascending")]
        table = table.sort_by([("length", "descending"), *tiebreakers])
        bins, offsets = pack_bins(table["length"].to_pylist(), capacity)
        sequence_ids = (table["shard"].to_numpy() << 32) + bins
        keys = table.select(["doc_id", "piece"])
        return keys.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    assignments = (
        pieces.select("doc_id", "piece", "length", shard.alias("shard"))
        .groupBy("shard")
        .applyInArrow(
            pack_shard, "doc_id bigint, piece int, sequence_id bigint, offset bigint"
        )
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_bins(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return the bin and offset of each item. `lengths` must be sorted in descending order.

    A bin fits at most two items larger than a third of its capacity, so packing those is a matching
    problem. Pairing each, longest first, with the longest item that still fits gives a maximum
    matching. The smaller items are then packed using best-fit decreasing.
    """
    if lengths and lengths[0] > capacity:
        raise ValueError(
            f"A piece of {lengths[0]} tokens exceeds the capacity of {capacity}"
        )
    bins = [None] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def assign_to_bin(item: int, bin_id: int) -> None:
        if bin_id == len(bin_loads):
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]

    num_large = sum(3 * length > capacity for length in lengths)
    candidates, next_candidate = [], num_large - 1
    for item in range(num_large):
        if bins[item] is not None:
            continue
        assign_to_bin(item, len(bin_loads))
        while (
            next_candidate > item
            and lengths[next_candidate] + lengths[item] <= capacity
        ):
            candidates.append(next_candidate)
            next_candidate -= 1
        while candidates and bins[candidates[-1]] is not None:
            candidates.pop()
        if candidates:
            assign_to_bin(candidates.pop(), bins[item])

    bins_by_gap = defaultdict(list)
    for bin_id, load in enumerate(bin_loads):
        bins_by_gap[capacity - load].append(bin_id)
    gaps = sorted(bins_by_gap)
    for item in range(num_large, len(lengths)):
        best_fit, bin_id = bisect_left(gaps, lengths[item]), len(bin_loads)
        if best_fit < len(gaps):
            bin_id = bins_by_gap[gaps[best_fit]].pop()
            if not bins_by_gap[gaps[best_fit]]:
                del gaps[best_fit]
        assign_to_bin(item, bin_id)
        gap = capacity - bin_loads[bin_id]
        if not bins_by_gap[gap]:
            insort(gaps, gap)
        bins_by_gap[gap].append(bin_id)
    return bins, offsets


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in arrays.rebatch_by_size(batches, "text", arrays.CHUNK_BYTES // 2):
        encoder = encoder or Encoder(definition)
        ids, token_counts = encoder.encode(chunk["text"])
        ids = np.insert(ids, np.cumsum(token_counts), end_id)
        token_counts = token_counts + 1
        piece_counts = -(-token_counts // capacity)
        row_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
        piece_idx = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
        buffers = [
            None,
            pa.py_buffer(arrays.lengths_to_offsets(lengths * ids.itemsize)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                "piece": piece_idx.astype("int32"),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(row_idx), buffers
                ).cast("binary"),
            }
        )
