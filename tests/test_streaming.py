"""Test that each stream produces exactly-once results after a mid-batch failure and restart."""

from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import pytest

from provider_atlas.cleaning.registry import Registry
from provider_atlas.schemas import CLEAN_COLUMNS, DEACTIVATIONS, VERSION_COLUMNS
from provider_atlas.streaming.conflicts import DeactivationConflicts
from provider_atlas.streaming.feed import Feed, run_stream
from provider_atlas.streaming.feed_quality import FeedQuality
from provider_atlas.streaming.intake import UpdateIntake
from provider_atlas.streaming.provider_status import ProviderStatus
from tests import samples
from tests.support import assert_rows, run_specification


def _feed(folder, table_name):
    for part in range(3):
        rows = samples.odd_tables()[table_name][part::3]
        samples.write_parquet(folder / table_name / f"{part}.parquet", table_name, rows)
    return Feed(str(folder / table_name), files_per_batch=1)


@pytest.fixture
def updates(tmp_path):
    return _feed(tmp_path, "provider_updates")


@pytest.fixture
def notices(tmp_path):
    return _feed(tmp_path, "deactivations")


@pytest.fixture(scope="module")
def registry(spark, odd_dir):
    return Registry.at(spark, odd_dir)


@pytest.fixture
def follow_with_a_stop(monkeypatch):
    """Run a job, inject a failure just after its second batch writes `table`, then restart it."""

    def run_with_restart(job, table, write_method, *feeds):
        original_write = getattr(table, write_method)
        write_results = []

        def write_then_fail(*args):
            write_results.append(original_write(*args))
            if len(write_results) == 2:
                raise OSError("stopped for the test")
            return write_results[-1]

        monkeypatch.setattr(table, write_method, write_then_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            job.follow(*feeds)
        job.follow(*feeds)

    return run_with_restart


def _update_lines(data_dir, spec_name):
    return [
        row
        for row in run_specification(data_dir, spec_name)
        if row["update_id"] is not None
    ]


def test_intake_writes_each_update_exactly_once(
    warehouse, odd_dir, updates, follow_with_a_stop
):
    job = UpdateIntake(warehouse)
    follow_with_a_stop(job, job.intake, "append_unseen", updates)
    assert_rows(
        job.ledger(),
        [
            (
                *(
                    row[name]
                    for name in ("update_id", "file_date", "received_at", "npi")
                ),
                "quarantine" if row["reason"] else "intake",
                row["reason"],
            )
            for row in _update_lines(odd_dir, "validated_records")
        ],
    )


def test_status_keeps_latest_deactivation_date(
    warehouse, odd_dir, registry, notices, follow_with_a_stop
):
    job = ProviderStatus(warehouse, registry)
    follow_with_a_stop(job, job.status, "upsert", notices)
    valid_notices = run_specification(odd_dir, "valid_notices")
    expected = []
    for provider in run_specification(odd_dir, "standard_rows"):
        provider_notices = [
            notice for notice in valid_notices if notice["npi"] == provider["npi"]
        ]
        latest_date = max(
            (notice["notified_date"] for notice in provider_notices), default=None
        )
        first_received_at = min(
            (notice["received_at"] for notice in provider_notices), default=None
        )
        expected.append(
            (provider["npi"], not provider_notices, latest_date, first_received_at)
        )
    assert_rows(job.status.read(), expected)
    quarantined = warehouse.journal("quarantine/deactivations").read().collect()
    assert len(quarantined) == len(set(quarantined))
    assert {row.reason for row in quarantined} == {"bad_npi", "bad_date", "unknown_npi"}


def test_feed_quality_counts_late_arriving_updates(
    warehouse, odd_dir, registry, updates, follow_with_a_stop
):
    job = FeedQuality(warehouse, registry)
    follow_with_a_stop(job, job.scores, "append_unseen", updates)
    cleaned_by_id = {
        row["update_id"]: row for row in _update_lines(odd_dir, "clean_versions")
    }
    windows = defaultdict(list)
    for row in _update_lines(odd_dir, "validated_records"):
        for days in range(7):
            windows[row["received_at"].date() - timedelta(days)].append(
                row["update_id"]
            )
    expected = []
    for window_start, ids in windows.items():
        valid_rows = [
            cleaned_by_id[update_id] for update_id in ids if update_id in cleaned_by_id
        ]
        missing_county_count = sum(not row["has_county_info"] for row in valid_rows)
        mean_score = (
            fmean(row["data_quality_score"] for row in valid_rows)
            if valid_rows
            else None
        )
        expected.append(
            (
                window_start,
                len(ids),
                len(ids) - len(valid_rows),
                missing_county_count,
                mean_score,
            )
        )
    assert_rows(job.windows.read(), expected)


def test_detects_conflicts_across_batches(
    warehouse, odd_dir, updates, notices, follow_with_a_stop
):
    job = DeactivationConflicts(warehouse)
    follow_with_a_stop(job, job.alerts, "append_unseen", updates, notices)
    valid_notices = run_specification(odd_dir, "valid_notices")
    expected = {
        (row["update_id"], notice["notified_date"], row["npi"], row["file_date"])
        for row in _update_lines(odd_dir, "standard_versions")
        for notice in valid_notices
        if row["npi"] == notice["npi"]
        and row["file_date"] > notice["notified_date"]
        and abs(row["received_at"] - notice["received_at"]) <= timedelta(days=30)
    }
    assert len(expected) > 20
    assert_rows(job.alerts.read(), expected)


def test_running_stream_processes_newly_arrived_files(spark, warehouse, tmp_path):
    def write_notice_file(number):
        notices = [samples.notice(number, "05/01/2025")]
        samples.write_parquet(
            tmp_path / f"day {number}/list.parquet", "deactivations", notices
        )

    def process_batch(batch):
        seen_npis.extend(row.npi for row in batch.collect())
        if len(seen_npis) == 2:
            raise OSError("stopped for the test")
        write_notice_file(2)

    seen_npis = []
    write_notice_file(1)
    notices = Feed(str(tmp_path)).read(spark, DEACTIVATIONS)
    with pytest.raises(Exception, match="stopped for the test"):
        run_stream(warehouse, "watching", notices, process_batch, every="1 second")
    assert seen_npis == [samples.npi(1), samples.npi(2)]
