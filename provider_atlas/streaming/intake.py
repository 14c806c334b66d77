"""Ingest and deduplicate provider updates as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from provider_atlas.cleaning import validation
from provider_atlas.schemas import PROVIDER_UPDATES
from provider_atlas.storage.warehouse import Warehouse
from provider_atlas.streaming.feed import Feed, run_stream


class UpdateIntake:
    """Appends valid records to the `intake` table and invalid ones to the `quarantine` table.

    Records are deduplicated against the tables themselves, so there is no streaming state to
    accumulate, and a redelivered record is detected no matter how late it arrives.
    """

    name = "update_intake"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.intake = warehouse.journal(self.name)
        self.quarantine = warehouse.journal(f"quarantine/{self.name}")

    def follow(self, feed: Feed, every: str | None = None) -> None:
        """Process feed files that have arrived since the last run."""
        updates_df = feed.read(self.warehouse.spark, PROVIDER_UPDATES)
        self.intake.create(updates_df.schema)
        self.quarantine.create(validation.get_rejected_records(updates_df).schema)
        run_stream(self.warehouse, self.name, updates_df, self.take_in, every)

    def take_in(self, batch_df: DataFrame) -> None:
        """Append one micro-batch, skipping records that were already ingested."""
        self.intake.append_unseen(batch_df.filter(validation.is_accepted()))
        self.quarantine.append_unseen(validation.get_rejected_records(batch_df))

    def ledger(self) -> DataFrame:
        """Return every ingested record with its destination table and rejection reason."""
        ingested_df = self.quarantine.read().unionByName(
            self.intake.read(), allowMissingColumns=True
        )
        destination = when(isnull("reason"), "intake").otherwise("quarantine")
        return ingested_df.withColumn("destination", destination).select(
            "update_id", "file_date", "received_at", "npi", "destination", "reason"
        )
