"""Completeness, timeliness and validity checks for source file deliveries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from provider_atlas import scratch
from provider_atlas.cleaning.staging import refusal_reason
from provider_atlas.cleaning.validation import is_accepted

GRACE_DAYS = 7


def weekly_file_audit(updates: DataFrame) -> DataFrame:
    """Return one row per delivered file and per missing week between the first and last file."""
    is_late = datediff(col("received_at").cast("date"), "file_date") > GRACE_DAYS
    file_stats = scratch.checkpoint(
        updates.groupBy(
            "update_id", "file_date", "received_at", is_accepted().alias("accepted")
        )
        .agg(count("*").alias("copies"))
        .groupBy("file_date")
        .agg(
            lit(True).alias("delivered"),
            F.sum("copies").alias("row_count"),
            count("*").alias("update_count"),
            count_if(~col("accepted")).alias("rejected_count"),
            count_if(is_late).alias("late_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    date_range = file_stats.agg(
        F.min("file_date").alias("first"), F.max("file_date").alias("last")
    )
    expected_weeks = date_range.selectExpr(
        "explode(sequence(first, last, INTERVAL 7 DAYS)) AS file_date"
    )
    return expected_weeks.join(file_stats, "file_date", "full").fillna(False).fillna(0)


def count_load_rejections(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows a load would reject, by source and reason. Valid rows have a null reason."""
    validation_results = [
        df.select(lit(name).alias("source"), refusal_reason(name).alias("reason"))
        for name, df in sources.items()
    ]
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("source"))
    return (
        reduce(DataFrame.union, validation_results)
        .groupBy("source", "reason")
        .agg(count("*").alias("row_count"))
        .withColumn("share_of_source", share)
    )
