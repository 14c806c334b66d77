"""CSV exports: directories of UTF-8 files, each with a header, whose names sort in row order.

With `quote_all`, every field is quoted and nulls look like empty strings. Otherwise fields are
quoted only when needed and nulls are written as unquoted empty fields. Values are never trimmed.
"""

import logging
import posixpath
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, posexplode, regexp_extract_all

from provider_atlas import scratch
from provider_atlas.files import Folder
from provider_atlas.operators.ordering import with_row_position
from provider_atlas.storage.table import Table

log = logging.getLogger(__name__)

RECORDS_PER_FILE = 50_000
REPLACED_FOLDER = "_replaced"
# Match numbers that overflow Spark's padding: five digits for tasks, three for a task's files.
_OVERFLOWING_NAMES = "{part-?????[0-9]*.csv,*-c???[0-9]*.csv}"
_OVERFLOWING_NUMBER = re.compile(r"(?<=^part-)\d{6,}|(?<=-c)\d{4,}(?=\.csv$)")
_CSV_RECORD_PATTERN = r'\G((?:[^"\n]++|"[^"]*+")*+)\n'


class VersionedExport(Table):
    """An export with one directory per version. It needs no directory moves, so any storage works.

    Consumers get the current, complete directory from `path` or the latest file in `_versions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        quote_all: bool = False,
        records_per_file: int = RECORDS_PER_FILE,
    ):
        super().__init__(spark, path)
        self._dialect = quote_all, records_per_file

    @property
    def path(self) -> str:
        """The directory containing the current version's files."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been exported to {self.folder.path}")
        return self.folder.path_of(self.current().folders[0])

    def _write_files(self, rows: DataFrame, name: str) -> None:
        _write_csv(rows, Folder(self.spark, self.folder.path_of(name)), *self._dialect)


def publish_csv(
    rows: DataFrame,
    path: str,
    quote_all: bool = False,
    records_per_file: int = RECORDS_PER_FILE,
) -> int:
    """Export rows as CSV files directly under `path` and return the row count.

    Files are staged next to `path` and moved into place when complete, so a failure leaves the
    previous export intact. On success, the previous export is archived in the sibling `_replaced`
    directory. If the job is killed between moving the old export out and the new one in, the next
    read or export of the path restores the old one.
    """
    parent, name = _recover_export(rows.sparkSession, path)
    observation = Observation()
    with parent.draft("_pending") as staging_name:
        staging_folder = Folder(rows.sparkSession, parent.path_of(staging_name))
        observed_df = rows.observe(observation, count("*").alias("records"))
        _write_csv(observed_df, staging_folder, quote_all, records_per_file)
        try:
            if parent.has(name):
                parent.move(name, _backup_path(name))
            parent.move(staging_name, name)
        finally:
            _recover_export(rows.sparkSession, path)
    log.info("Exported %d records to %s", observation.get["records"], path)
    return observation.get["records"]


def prepare_export_for_read(spark: SparkSession, path: str) -> str:
    """Recover an export from any interrupted overwrite and return its path."""
    parent, name = _recover_export(spark, path)
    return parent.path_of(name)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw text of each data record in an export, as `row_position` and `csv_record`.

    Records may contain line breaks, so each file is read whole; the writer bounds the file size.
    """
    lines_df = spark.read.text(
        prepare_export_for_read(spark, path), wholetext=True
    ).select(
        col("_metadata.file_name"),
        posexplode(regexp_extract_all("value", lit(_CSV_RECORD_PATTERN))).alias(
            "line", "csv_record"
        ),
    )
    records_df = scratch.checkpoint(lines_df.filter(col("line") > 0))
    return with_row_position(records_df, ["file_name", "line"]).select(
        "row_position", "csv_record"
    )


def _write_csv(
    rows: DataFrame, folder: Folder, quote_all: bool, records_per_file: int
) -> None:
    rows.write.options(
        header=True,
        encoding="UTF-8",
        lineSep="\n",
        escape='"',
        quoteAll=quote_all,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=records_per_file,
    ).csv(folder.path, mode="append")
    # Letters sort after digits, so the "x" prefix puts these files after those with shorter numbers.
    for name in set(folder.names(_OVERFLOWING_NAMES)):
        sortable_name = _OVERFLOWING_NUMBER.sub(
            lambda match: f"x{int(match[0]):010d}", name
        )
        if sortable_name != name:
            folder.move(name, sortable_name)


def _backup_path(name: str) -> str:
    return f"{REPLACED_FOLDER}/{name}-outgoing"


def _recover_export(spark: SparkSession, path: str) -> tuple[Folder, str]:
    """Restore any pending backup if the export is missing; otherwise archive the backup."""
    parent_path, name = posixpath.split(Folder(spark, path).path)
    parent = Folder(spark, parent_path)
    if parent.has(_backup_path(name)):
        archive_path = f"{REPLACED_FOLDER}/{name}-{uuid.uuid4().hex}"
        parent.move(_backup_path(name), archive_path if parent.has(name) else name)
    return parent, name
