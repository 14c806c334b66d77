"""Tests for tables, the catalog, CSV exports and database loads, with a focus on write failures."""

import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from provider_atlas import scratch
from provider_atlas.files import Folder
from provider_atlas.storage import csv_export
from provider_atlas.storage.table import Table, Version
from provider_atlas.storage.warehouse import Warehouse
from tests import samples
from tests.support import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_task_retry_does_not_duplicate_rows_or_inflate_counts(spark, table, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")

    def fail_during_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    df = spark.range(50, numPartitions=2).mapInArrow(
        fail_during_first_attempt, "id bigint"
    )
    assert table.replace(df) == 50
    assert_rows(table.read(), [(number,) for number in range(50)])


def test_finds_latest_version_without_directory_listing(spark, table, monkeypatch):
    for number in range(1, 38):
        table.publish(Version(number))
    monkeypatch.delattr(Folder, "names")
    monkeypatch.delattr(Folder, "last_name")
    assert Table(spark, table.folder.path).current().number == 37


def test_declared_tables_have_comments_and_defaults(spark, warehouse):
    warehouse.taxonomy_codes.replace(samples.registry(spark).taxonomy_codes)
    assert warehouse.taxonomy_codes.read().filter("created_at IS NOT NULL").count() == 2
    ddl = spark.sql(f"SHOW CREATE TABLE {warehouse.clean.sql_name}").first()[0]
    assert "data_quality_score INT DEFAULT 0 COMMENT '0 to 100" in ddl
    with pytest.raises(Exception, match="grouping_name"):
        warehouse.taxonomy_codes.replace(spark.sql("SELECT 'T1' AS code"))


def test_new_catalog_reads_existing_table_data(spark, tmp_path):
    root = str(tmp_path / "the team's warehouse")
    Warehouse(spark, root, "monday").county_names.replace(
        samples.registry(spark).county_names
    )
    Warehouse(spark, root, "tuesday").declare("staged_county_names")
    assert spark.table("tuesday.staged_county_names").count() == 6
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "other"), "monday").declare()


def test_truncate_preserves_schema_and_rejects_sql_injection(spark, warehouse):
    county_names = warehouse.county_names
    county_names.replace(samples.registry(spark).county_names)
    with pytest.raises(KeyError):
        warehouse.declared("staged_county_names; DROP TABLE providers_clean")
    assert spark.table(county_names.sql_name).count() == 6
    county_names.truncate()
    truncated_df = spark.table(county_names.sql_name)
    assert truncated_df.isEmpty() and truncated_df.columns == county_names.schema.names


def _format_csv_field(value, quote_all):
    if quote_all or value == "" or any(char in (value or "") for char in ',"\r\n'):
        return '"' + (value or "").replace('"', '""') + '"'
    return value or ""


def test_csv_export_preserves_order_beyond_1000_files_per_task(spark, tmp_path):
    df = spark.range(1_002, numPartitions=1)
    csv_export.publish_csv(df, str(tmp_path / "export"), records_per_file=1)
    contents = [file.read_text() for file in sorted(tmp_path.glob("export/*.csv"))]
    assert contents == [f"id\n{number}\n" for number in range(1_002)]


def _fake_session(master, configured_dir, current_dir=None):
    checkpoint_dirs = [current_dir]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(f"{path}/new"),
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: configured_dir}
    )


@pytest.mark.parametrize(
    ("in_use", "expected"),
    [
        (None, "hdfs:///shared/new"),
        ("file:/elsewhere/old", "hdfs:///shared/new"),
        ("hdfs://cluster/shared/old", "hdfs://cluster/shared/old"),
    ],
)
def test_scratch_dir_uses_configured_checkpoint_dir(in_use, expected):
    assert (
        scratch.get_scratch_dir(_fake_session("yarn", "hdfs:///shared", in_use))
        == expected
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert scratch.get_scratch_dir(_fake_session("local[2]", None))
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_dir(_fake_session("yarn", None))
