"""Live provider counts per county and entity type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from provider_atlas import scratch
from provider_atlas.changes.versions import VERSION, is_newer_than, get_latest_updates
from provider_atlas.cleaning.registry import Registry
from provider_atlas.functions.measures import provider_count
from provider_atlas.schemas import COUNTY_PLACEMENTS, PROVIDER_UPDATES
from provider_atlas.storage.catalog import TableDefinition
from provider_atlas.storage.warehouse import Warehouse
from provider_atlas.streaming.feed import Feed, run_stream

GROUP_COLUMNS = ["county_fips", "entity_type"]
PLACEMENTS_TABLE = TableDefinition(
    COUNTY_PLACEMENTS, "Where each provider is counted", "npi"
)


class CountyCounts:
    """Publishes the `counts` table after each micro-batch of updates.

    The `placements` state table stores the group and version each provider is counted under. A
    batch reassigns only the providers it has a newer version of, which avoids a full recount.
    """

    name = "county_counts"

    def __init__(self, warehouse: Warehouse, registry: Registry | None = None):
        self.warehouse = warehouse
        self.registry = registry or Registry.staged_in(warehouse)
        self.counts = warehouse.table(self.name)
        self.placements = warehouse.keyed("county_placements", PLACEMENTS_TABLE)

    def follow(self, feed: Feed, every: str | None = None) -> None:
        """Process files added to the feed since the last run."""
        if not self.placements.exists():
            self.placements.replace(
                self.registry.scored().select("npi", *GROUP_COLUMNS)
            )
        if not self.counts.exists():
            self.counts.replace(
                self.placements.read().groupBy(GROUP_COLUMNS).agg(provider_count())
            )
        updates_df = feed.read(self.warehouse.spark, PROVIDER_UPDATES)
        run_stream(self.warehouse, self.name, updates_df, self.apply, every)

    def apply(self, updates_df: DataFrame) -> None:
        """Apply one micro-batch of updates to the counts and placements.

        The counts are written first and tagged with the lowest applied `update_id`, which serves
        as an idempotency key because an update can be applied only once. If the job fails between
        the two writes, the retry finds that tag and avoids double counting.
        """
        incoming_df = self.registry.scored(get_latest_updates(updates_df)).select(
            "npi", *GROUP_COLUMNS, *VERSION
        )
        incoming_df = scratch.checkpoint(incoming_df)
        existing_df = self.placements.matching(incoming_df)
        before_df = existing_df.select(
            "npi", struct(*GROUP_COLUMNS, *VERSION).alias("before")
        )
        changes_df, (min_update_id,) = scratch.materialize_with_metrics(
            scratch.checkpoint,
            incoming_df.join(before_df, "npi", "left").filter(
                is_newer_than("before.file_date", "before.update_id")
            ),
            F.min("update_id"),
        )
        if min_update_id is None:
            return
        tag = f"with-update-{min_update_id}"
        if self.counts.current().tag != tag:
            self.counts.replace(
                _apply_count_deltas(self.counts.read(), changes_df), tag
            )
        self.placements.upsert(changes_df.drop("before"))


def _apply_count_deltas(counts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    increments_df = changes_df.selectExpr(*GROUP_COLUMNS, "1L")
    decrements_df = (
        changes_df.dropna(subset="before")
        .select("before.*")
        .selectExpr(*GROUP_COLUMNS, "-1L")
    )
    return (
        counts_df.union(increments_df)
        .union(decrements_df)
        .groupBy(GROUP_COLUMNS)
        .agg(F.sum("provider_count").alias("provider_count"))
        .filter(col("provider_count") > 0)
    )
