"""Raise an alert when a provider is updated after its deactivation date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, sequence

from provider_atlas import scratch
from provider_atlas.changes.deactivations import valid_notices
from provider_atlas.cleaning.validation import is_accepted
from provider_atlas.operators.lookup import Lookup
from provider_atlas.schemas import DEACTIVATIONS, PROVIDER_UPDATES
from provider_atlas.storage.journal import PERIOD_DAYS, period_of
from provider_atlas.storage.warehouse import Warehouse
from provider_atlas.streaming.feed import Feed, run_stream
from provider_atlas.threads import run_concurrently

MAX_DAYS_APART = PERIOD_DAYS
UPDATE_COLUMNS = ["npi", "received_at", "update_id", "file_date"]
NOTICE_COLUMNS = ["npi", "received_at", "deactivation_date"]
ALERT_COLUMNS = ["update_id", "deactivation_date", "npi", "file_date"]


def _max_gap() -> Column:
    return expr(f"INTERVAL {MAX_DAYS_APART} DAYS")


def as_events(updates_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Union the valid records from both feeds. Only updates have an `update_id`."""
    valid_updates_df = updates_df.filter(is_accepted()).select(UPDATE_COLUMNS)
    valid_notices_df = valid_notices(notices_df).select(NOTICE_COLUMNS)
    return valid_updates_df.unionByName(valid_notices_df, allowMissingColumns=True)


def find_conflicts(updates_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Return updates dated after a deactivation and received within 30 days of its notice.

    Notices are aggregated to their first and last arrival per provider, date and 30-day period. An
    update joins only to its own and adjacent periods, which bounds fan-out from repeated notices.
    """
    notice_windows_df = (
        notices_df.groupBy(
            "npi", "deactivation_date", period_of("received_at").alias("period")
        )
        .agg(
            (F.min("received_at") - _max_gap()).alias("opens"),
            (F.max("received_at") + _max_gap()).alias("closes"),
        )
        .withColumn("period", explode(sequence(col("period") - 1, col("period") + 1)))
    )
    return (
        Lookup.of(notice_windows_df, "npi", "period")
        .attach(updates_df.withColumn("period", period_of("received_at")), "inner")
        .filter(
            "file_date > deactivation_date AND received_at BETWEEN opens AND closes"
        )
        .select(ALERT_COLUMNS)
    )


class DeactivationConflicts:
    """Joins the two feeds incrementally and appends each conflict to `alerts` exactly once.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict its state.
    Past events are stored in two narrow journals instead. Each micro-batch reads back only its own
    providers from the same and adjacent periods, and past events are never rejoined to each other.
    """

    name = "deactivation_conflicts"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.alerts = warehouse.journal(self.name)
        self.updates = warehouse.journal("feed_updates")
        self.notices = warehouse.journal("feed_notices")

    def follow(
        self, update_feed: Feed, notice_feed: Feed, every: str | None = None
    ) -> None:
        """Process files added to either feed since the last run."""
        spark = self.warehouse.spark
        updates_df = update_feed.read(spark, PROVIDER_UPDATES)
        events_df = as_events(updates_df, notice_feed.read(spark, DEACTIVATIONS))
        self.updates.create(events_df.select(UPDATE_COLUMNS).schema)
        self.notices.create(events_df.select(NOTICE_COLUMNS).schema)
        self.alerts.create(events_df.select(ALERT_COLUMNS).schema)
        run_stream(self.warehouse, self.name, events_df, self.match, every)

    def match(self, events_df: DataFrame) -> None:
        """Join a micro-batch's updates to new and past notices, and its notices to past updates."""
        batch_df, (periods,) = scratch.materialize_with_metrics(
            scratch.checkpoint,
            events_df.distinct(),
            collect_set(period_of("received_at")),
        )
        updates_df = batch_df.dropna(subset="update_id").select(UPDATE_COLUMNS)
        notices_df = batch_df.dropna(subset="deactivation_date").select(NOTICE_COLUMNS)
        periods_to_read = {
            period + offset for period in periods for offset in (-1, 0, 1)
        }
        updated_npis = Lookup.of(updates_df.select("npi").distinct(), "npi")
        all_notices_df = notices_df.unionByName(
            updated_npis.attach(self.notices.read(periods_to_read), "semi")
        )
        conflicts_df = find_conflicts(updates_df, all_notices_df).union(
            find_conflicts(self.updates.read(periods_to_read), notices_df)
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self.alerts.append_unseen(conflicts_df),
            lambda: self.updates.append_unseen(updates_df),
            lambda: self.notices.append_unseen(notices_df),
        )
