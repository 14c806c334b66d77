"""Read published weekly update files and deactivation lists into the feed schemas."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from provider_atlas import schemas
from provider_atlas.functions.audit import run_timestamp
from provider_atlas.sources import delivered

LINES_PER_FILE_DATE = 10**10
# Maps the deactivation list's CSV headers to column names.
NOTICE_HEADERS = {"NPI": "npi", "Deactivation Date": "deactivation_date"}


def read_update_file(
    spark: SparkSession, path: str, file_date: date, received_at: datetime | None = None
) -> DataFrame:
    """Read a weekly CSV file, which has the same headers as the full file, as provider updates.

    Each `update_id` is the file date's digits followed by the line number, so IDs are
    deterministic across reads and later lines take precedence over earlier ones.
    """
    numbered_df = delivered.read_numbered_csv(
        spark, path, schemas.header_mapping(schemas.REGISTRY_FILE)
    )
    metadata_columns = {
        "update_id": col("line_number")
        + int(f"{file_date:%Y%m%d}") * LINES_PER_FILE_DATE,
        "file_date": lit(file_date),
        "received_at": run_timestamp(received_at),
    }
    return numbered_df.withColumns(metadata_columns).to(schemas.PROVIDER_UPDATES)


def read_notice_list(
    spark: SparkSession,
    path: str,
    received_at: datetime | None = None,
    headers: dict[str, str] = NOTICE_HEADERS,
) -> DataFrame:
    """Read a CSV list of deactivated NPIs as deactivation notices."""
    notices_df = delivered.read_csv(spark, path, headers, line_breaks=False)
    return notices_df.withColumn("received_at", run_timestamp(received_at)).to(
        schemas.DEACTIVATIONS
    )
