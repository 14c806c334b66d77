"""Mark providers as deactivated as notices arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit

from provider_atlas.changes.deactivations import match_notices
from provider_atlas.cleaning.registry import Registry
from provider_atlas.schemas import DEACTIVATIONS, PROVIDER_STATUS
from provider_atlas.storage.catalog import TableDefinition
from provider_atlas.storage.warehouse import Warehouse
from provider_atlas.streaming.feed import Feed, run_stream

STATUS_TABLE = TableDefinition(
    PROVIDER_STATUS, "Whether each provider is active", "npi"
)


class ProviderStatus:
    """Maintains the `status` table: one row per valid provider, active until a notice arrives.

    Each row holds the latest deactivation date and the earliest notice arrival time. Neither is
    affected by out-of-order or duplicate notices.
    """

    name = "provider_status"

    def __init__(self, warehouse: Warehouse, registry: Registry | None = None):
        self.warehouse = warehouse
        self.registry = registry or Registry.staged_in(warehouse)
        self.status = warehouse.keyed(self.name, STATUS_TABLE)

    def follow(self, feed: Feed, every: str | None = None) -> None:
        """Process feed files that have arrived since the last run."""
        if not self.status.exists():
            self.status.replace(self.registry.standardized().select("npi"))
        notices_df = feed.read(self.warehouse.spark, DEACTIVATIONS)
        run_stream(self.warehouse, self.name, notices_df, self.apply, every)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert statuses from one micro-batch and quarantine invalid or unmatched notices."""
        self.status.upsert(
            match_notices(self.warehouse, batch_df, self.status).select(
                "npi",
                lit(False).alias("is_active"),
                greatest("deactivation_date", "latest_date").alias("deactivation_date"),
                least("first_notice_at", "first_received").alias("first_notice_at"),
            )
        )
