"""Write web pages to WARC archives with a merged capture index, and read them back via the index.

Tasks access the folder through Arrow file systems, so it can be on a shared mount, HDFS or an object
store. Each task attempt writes its own files, and only files from attempts that Spark committed
are indexed. Orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from provider_atlas import scratch
from provider_atlas.files import Folder
from provider_atlas.llm import arrays, capture_index, warc_records
from provider_atlas.llm.frames import deduplicate_by_id, stage
from provider_atlas.llm.warc_records import Capture
from provider_atlas.operators.lookup import Lookup

ARCHIVE_BYTES = 1_000_000_000
RECORDS_PER_ARCHIVE = 100_000
_SORTED_RUN_SCHEMA = f"{capture_index.CAPTURE_SCHEMA}, rank int"
_RECORD_SCHEMA = (
    "page_id bigint, uri string, timestamp string, record_type string, refers_to bigint, "
    "payload_digest string, payload binary, position bigint, capture_number bigint"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    default_timestamp: str = "1970-01-01T00:00:00Z",
    records_per_archive: int = RECORDS_PER_ARCHIVE,
    captures_per_task: int = capture_index.CAPTURES_PER_TASK,
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new folder and build its index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` gets
    the response record and the rest get revisit records. The capture timestamp is `fetched_at`,
    interpreted as UTC, or `default_timestamp` if that is missing or null. Captures with the same
    URL key and timestamp are ordered by `page_id`.

    Null html becomes an empty payload, and a page without a URL gets a URN. Rows with a null id are
    dropped, the rest are deduplicated by id, and other columns are ignored. Empty input produces an
    empty index. The index is written last; `FileExistsError` is raised if one already exists.
    """
    target = Folder(pages.sparkSession, folder)
    if target.has("index"):
        raise FileExistsError(target.path_of("index"))
    fetched_at = col("fetched_at") if "fetched_at" in pages.columns else lit(None)
    timestamp = date_format(
        fetched_at.cast("string").try_cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        coalesce(timestamp, lit(default_timestamp)).alias("timestamp"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    captures = deduplicate_by_id(captures, "page_id", "payload")
    write_partition = partial(
        _write_archives,
        folder=target.path_of("archives"),
        schema=to_arrow_schema(StructType.fromDDL(_SORTED_RUN_SCHEMA)),
        records_per_archive=records_per_archive,
    )
    revisits = Lookup.of(_find_revisits(captures, min_revisit_bytes), "page_id")
    with_originals = revisits.attach(captures, unique=True)
    runs, num_captures = scratch.materialize_with_count(
        stage, with_originals.mapInArrow(write_partition, _SORTED_RUN_SCHEMA)
    )
    capture_index.merge_runs(runs, num_captures, captures_per_task).write.parquet(
        target.path_of("index")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, with each capture's archive location, `position` and `capture_number`."""
    merged = spark.read.schema(capture_index.MERGED_SCHEMA).parquet(
        Folder(spark, folder).path_of("index")
    )
    return capture_index.assign_global_positions(merged)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records, resolving each revisit's `payload` from the page it `refers_to`.

    All columns except `position` and `capture_number` come from the archives. Raises an error if a
    payload does not match its record's digest.
    """
    index = read_index(spark, folder).withColumn(
        "place", struct("archive", "offset", "length")
    )
    responses = index.selectExpr("page_id AS refers_to", "place AS original")
    originals = responses.join(index.select("refers_to").distinct(), "refers_to")
    revisits = Lookup.of(originals, "refers_to").attach(
        index.where("refers_to IS NOT NULL")
    )
    read_partition = partial(
        _read_records,
        folder=Folder(spark, folder).path_of("archives"),
        schema=to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA)),
    )
    return (
        index.where("refers_to IS NULL")
        .unionByName(revisits, allowMissingColumns=True)
        .select("place", "original", "position", "capture_number")
        .orderBy("place.archive", "place.offset")
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id` of each revisit and the `original` capture with the same payload."""
    digests = stage(
        captures.where(F.length("payload") >= min_bytes).select(
            unhex(sha2("payload", 256)).alias("digest"), *Capture._fields
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(struct(*Capture._fields)).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return (
        Lookup.of(originals, "digest")
        .attach(digests.select("digest", "page_id"), "inner")
        .where("page_id != original.page_id")
        .select("page_id", "original")
    )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(
        folder.removeprefix("file:").replace("s3a://", "s3://", 1)
    )


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    schema: pa.Schema,
    records_per_archive: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to size-bounded archives, yielding a sorted run of index entries for each."""
    fs, path = _resolve_file_system(folder)
    rows = (
        row
        for chunk in arrays.rebatch_by_size(batches, "payload")
        for row in chunk.to_pylist()
    )
    for first_row in rows:
        filename, entries = f"{uuid.uuid4().hex}.warc.gz", []
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{filename}", None, buffer_size=2**20
        ) as archive:
            for row in chain([first_row], rows):
                capture = Capture(row["page_id"], row["url"], row["timestamp"])
                original = row["original"] and Capture(**row["original"])
                record = warc_records.encode(capture, row["payload"], original)
                entries.append(
                    {
                        "url_key": capture_index.url_key(capture.uri),
                        "timestamp": capture.timestamp,
                        "page_id": capture.page_id,
                        "refers_to": original and original.page_id,
                        "archive": filename,
                        "offset": archive.tell(),
                        "length": archive.write(record),
                    }
                )
                if (
                    len(entries) >= records_per_archive
                    or archive.tell() >= ARCHIVE_BYTES
                ):
                    break
        entries.sort(key=itemgetter(*capture_index.SORT_COLUMNS))
        ranked = [entry | {"rank": rank} for rank, entry in enumerate(entries)]
        yield pa.RecordBatch.from_pylist(ranked, schema)


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    open_archive = lru_cache(16)(
        lambda archive: fs.open_input_file(f"{path}/{archive}")
    )

    @lru_cache(8)
    def read_record(
        archive: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        return warc_records.decode(open_archive(archive).read_at(length, offset))

    records, buffered_bytes = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        fields, _ = read_record(**entry["place"])
        response_fields, payload = read_record(**(entry["original"] or entry["place"]))
        digest = warc_records.payload_digest(payload)
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(
                f"Record {fields['WARC-Record-ID']} does not match its payload"
            )
        records.append(
            entry
            | {
                "page_id": int(fields["WARC-Page-ID"]),
                "uri": fields["WARC-Target-URI"],
                "timestamp": fields["WARC-Date"],
                "record_type": fields["WARC-Type"],
                "refers_to": (
                    int(response_fields["WARC-Page-ID"])
                    if "WARC-Refers-To" in fields
                    else None
                ),
                "payload_digest": digest,
                "payload": payload,
            }
        )
        buffered_bytes += len(payload) + entry["place"]["length"]
        if buffered_bytes >= arrays.CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(records, schema)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)
