"""Monitor the volume and data quality of the update feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    date_sub,
    explode,
    sequence,
    to_date,
    try_divide,
)

from provider_atlas import scratch
from provider_atlas.cleaning import validation
from provider_atlas.cleaning.registry import Registry
from provider_atlas.schemas import PROVIDER_UPDATES
from provider_atlas.sources.literals import small_frame
from provider_atlas.storage.journal import period_of
from provider_atlas.storage.warehouse import Warehouse
from provider_atlas.streaming.feed import Feed, run_stream

WINDOW_DAYS = 7


def score_lines(updates_df: DataFrame, registry: Registry) -> DataFrame:
    """Return each update's ID and arrival time, plus county flag and score (null if rejected)."""
    arrival_cols = ["update_id", "received_at"]
    valid_df = registry.scored(updates_df).select(
        *arrival_cols, "has_county_info", "data_quality_score"
    )
    return valid_df.unionByName(
        validation.get_rejected_records(updates_df).select(arrival_cols),
        allowMissingColumns=True,
    )


def daily_totals(scores_df: DataFrame) -> DataFrame:
    """Aggregate record counts and quality scores by arrival date."""
    return scores_df.groupBy(to_date("received_at").alias("day")).agg(
        F.count("*").alias("lines"),
        F.count("data_quality_score").alias("scored"),
        count_if(~col("has_county_info")).alias("unplaced"),
        F.sum("data_quality_score").alias("points"),
    )


def sliding_windows(daily_df: DataFrame) -> DataFrame:
    """Compute total, rejected and missing-county counts and the mean score per seven-day window."""
    window_starts = sequence(date_sub("day", WINDOW_DAYS - 1), "day")
    return (
        daily_df.withColumn("window_start", explode(window_starts))
        .groupBy("window_start")
        .agg(
            F.sum("lines").alias("update_count"),
            (F.sum("lines") - F.sum("scored")).alias("rejected_count"),
            F.sum("unplaced").alias("no_county_count"),
            try_divide(F.sum("points"), F.sum("scored")).alias("mean_score"),
        )
    )


class FeedQuality:
    """Refreshes the `windows` table after each micro-batch.

    New records are appended to the narrow `scores` journal, so the stream is stateless and never
    drops late data. The `days` totals are then recomputed for the periods affected by the batch,
    which makes replays idempotent.
    """

    name = "feed_quality"

    def __init__(self, warehouse: Warehouse, registry: Registry | None = None):
        self.warehouse = warehouse
        self.registry = registry or Registry.staged_in(warehouse)
        self.scores = warehouse.journal("feed_scores")
        self.days = warehouse.table("feed_days")
        self.windows = warehouse.table(self.name)

    def follow(self, feed: Feed, every: str | None = None) -> None:
        """Process feed files that have arrived since the last run."""
        spark = self.warehouse.spark
        empty_updates_df = small_frame(spark, [], PROVIDER_UPDATES.toDDL())
        empty_daily_df = daily_totals(score_lines(empty_updates_df, self.registry))
        self.days.create(empty_daily_df.schema)
        self.windows.create(sliding_windows(empty_daily_df).schema)
        run_stream(
            self.warehouse,
            self.name,
            feed.read(spark, PROVIDER_UPDATES),
            self.count,
            every,
        )

    def count(self, batch_df: DataFrame) -> None:
        """Update the quality metrics with one micro-batch."""
        scores_df, (periods,) = scratch.materialize_with_metrics(
            scratch.checkpoint,
            score_lines(batch_df, self.registry),
            collect_set(period_of("received_at")),
        )
        self.scores.append_unseen(scores_df)
        unaffected_days_df = self.days.read().filter(~period_of("day").isin(periods))
        self.days.replace(
            unaffected_days_df.union(daily_totals(self.scores.read(periods)))
        )
        self.windows.replace(sliding_windows(self.days.read()))
