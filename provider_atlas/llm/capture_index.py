"""Build a capture index ordered by URL key and timestamp by merging each archive's sorted run."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, max_by

from provider_atlas.llm import arrays
from provider_atlas.llm.frames import nested_literal

CAPTURES_PER_TASK = 250_000
SORT_COLUMNS = ["url_key", "timestamp", "page_id"]
CAPTURE_SCHEMA = (
    "url_key string, timestamp string, page_id bigint, refers_to bigint, "
    "archive string, offset bigint, length bigint"
)
MERGED_SCHEMA = f"{CAPTURE_SCHEMA}, part int, position bigint, capture_number bigint"

_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(:\d*)?([^?#]*)(?:\?([^#]*))?"
)


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key, so variants match and a site's pages sort together.

    `https://www.Example.org/a?y=2&x=1#top` becomes `org,example)/a?x=1&y=2`. Input that does not
    parse as a URL is returned in lowercase.
    """
    if not (url_match := _URL_PATTERN.match(url.lower())):
        return url.lower()
    host, port, path, query = url_match.groups("")
    labels = host.strip(".").removeprefix("www.").split(".")
    port = "" if port in (":", ":80", ":443") else port
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(labels))}{port}){path or '/'}{query}"


def merge_sorted(runs: Sequence[Iterable]) -> Iterator:
    """Perform a stable k-way merge of sorted runs using a loser tree. Ties go to the earlier run.

    Each internal node stores the loser of its comparison. After the winner is emitted, the next
    item from its run is compared only along the path from its leaf to the root, once per level.
    """
    iterators = [iter(run) for run in runs]

    def next_entry(run: int) -> tuple:
        for item in iterators[run]:
            return False, item, run
        return True, None, run

    k = len(iterators)
    losers = [None] * k
    winners = [None] * k + [next_entry(run) for run in range(k)]
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if k else (True, None, 0)
    while not winner[0]:
        _, item, run = winner
        yield item
        winner, node = next_entry(run), (k + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_runs(runs: DataFrame, num_captures: int, captures_per_task: int) -> DataFrame:
    """Merge captures that are already ordered by `rank` within each `archive`.

    Rows are range-partitioned into about `captures_per_task` each, so a URL with many captures may
    span partitions. Each task merges its slice of every run, leaving the partitions in index order.
    `position` and `capture_number` are local to each `part` until `assign_global_positions` runs.
    """
    cores = runs.sparkSession.sparkContext.defaultParallelism
    return (
        runs.repartitionByRange(
            max(cores, ceil(num_captures / captures_per_task)), *SORT_COLUMNS
        )
        .sortWithinPartitions("archive", "rank")
        .drop("rank")
        .mapInArrow(_merge_range, MERGED_SCHEMA)
    )


def assign_global_positions(merged: DataFrame) -> DataFrame:
    """Add partition offsets to number `position` globally and `capture_number` per URL key.

    Both start at 1. Only one summary row per partition is collected to the driver.
    """
    summaries = merged.groupBy("part").agg(
        F.min("url_key"),
        F.max("url_key"),
        count("*"),
        max_by("capture_number", "position"),
    )
    offsets = {}
    row_offset = 0
    prev_key = None
    prev_captures = 0
    for part, first_key, last_key, row_count, last_number in sorted(
        summaries.collect()
    ):
        capture_offset = prev_captures if first_key == prev_key else 0
        offsets[part] = {"rows": row_offset, "captures": capture_offset}
        row_offset += row_count
        prev_key = last_key
        prev_captures = last_number + capture_offset * (first_key == last_key)
    offset_list = [offsets.get(part) for part in range(max(offsets, default=0) + 1)]
    offset = get(
        nested_literal(offset_list, "array<struct<rows: bigint, captures: bigint>>"),
        "part",
    )
    is_first_key = col("capture_number") == col("position")
    return merged.withColumns(
        {
            "position": col("position") + offset["rows"],
            "capture_number": col("capture_number")
            + offset["captures"] * is_first_key.cast("int"),
        }
    ).drop("part")


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    rows = pa.concat_batches(batch_list)
    entries = list(
        zip(*(rows[name].to_pylist() for name in SORT_COLUMNS), range(len(rows)))
    )
    starts = np.flatnonzero(
        arrays.run_start_mask(rows["archive"].to_numpy(zero_copy_only=False))
    )
    runs = [entries[start:end] for start, end in pairwise([*starts, len(rows)])]
    rows = rows.take([entry[-1] for entry in merge_sorted(runs)])

    index = np.arange(len(rows))
    is_key_start = arrays.run_start_mask(rows["url_key"].to_numpy(zero_copy_only=False))
    yield (
        rows.append_column(
            "part", np.full(len(rows), TaskContext.get().partitionId(), "int32")
        )
        .append_column("position", index + 1)
        .append_column(
            "capture_number", index + 1 - np.maximum.accumulate(index * is_key_start)
        )
    )
