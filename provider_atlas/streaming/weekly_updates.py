"""Keep the clean table current as update files arrive."""

from pyspark.sql import DataFrame

from provider_atlas.changes.merge import merge_updates
from provider_atlas.cleaning.registry import Registry
from provider_atlas.schemas import PROVIDER_UPDATES
from provider_atlas.storage.warehouse import Warehouse
from provider_atlas.streaming.feed import Feed, run_stream


class WeeklyUpdates:
    """Merges each micro-batch into the warehouse's clean table, using staged lookups by default.

    A batch rewrites only the affected partitions. Its changes become visible atomically to all
    readers, including SQL queries.
    """

    name = "weekly_updates"

    def __init__(self, warehouse: Warehouse, registry: Registry | None = None):
        self.warehouse = warehouse
        self.registry = registry or Registry.staged_in(warehouse)

    def follow(self, feed: Feed, every: str | None = None) -> None:
        """Process feed files that have arrived since the last run."""
        updates_df = feed.read(self.warehouse.spark, PROVIDER_UPDATES)
        run_stream(self.warehouse, self.name, updates_df, self.merge, every)

    def merge(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch, ignoring records that are not newer than the stored version."""
        merge_updates(self.warehouse, batch_df, self.registry)
