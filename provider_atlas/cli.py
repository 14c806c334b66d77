"""Load, clean, update, export and analyze a healthcare provider registry."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from provider_atlas import schemas
from provider_atlas.changes import deactivations, merge, versions
from provider_atlas.plans import (
    directory,
    exports,
    loads,
    rebuild,
    relational,
    sql_surface,
)
from provider_atlas.plans.refresh import Refresh, Sources
from provider_atlas.queries import QUERIES
from provider_atlas.session import build_session
from provider_atlas.sources import feeds
from provider_atlas.storage import csv_export
from provider_atlas.storage.database import BATCH_SIZE, Database
from provider_atlas.storage.warehouse import (
    DECLARED_TABLES,
    DEFAULT_DATABASE,
    Warehouse,
)
from provider_atlas.streaming.conflicts import DeactivationConflicts
from provider_atlas.streaming.county_counts import CountyCounts
from provider_atlas.streaming.feed import Feed
from provider_atlas.streaming.feed_quality import FeedQuality
from provider_atlas.streaming.intake import UpdateIntake
from provider_atlas.streaming.provider_status import ProviderStatus
from provider_atlas.streaming.weekly_updates import WeeklyUpdates

# Maps each streaming job to the feeds it consumes.
STREAMS = {
    UpdateIntake: ["updates"],
    WeeklyUpdates: ["updates"],
    CountyCounts: ["updates"],
    FeedQuality: ["updates"],
    ProviderStatus: ["notices"],
    DeactivationConflicts: ["updates", "notices"],
}


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(), options.warehouse, options.database, options.buckets
    )


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _write_output(df: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        csv_export.publish_csv(df, options.csv)
    elif options.parquet:
        df.write.parquet(options.parquet)
    else:
        df.show(truncate=False)


def _refresh(options: argparse.Namespace) -> dict:
    """Load any of the five sources, rebuild the clean table and publish the export."""
    sources = Sources(
        **{source.name: getattr(options, source.name) for source in fields(Sources)}
    )
    refresh = Refresh(
        _build_warehouse(options), sources, options.run_id, options.file_date
    )
    steps = refresh.run(options.export, options.export_name, options.strict)
    return {"run_id": refresh.run_id, "steps": [asdict(step) for step in steps]}


def _load_providers(options: argparse.Namespace) -> dict:
    """Stage only the full registry file, with an optional row limit for trial runs."""
    load_kwargs = {
        name: vars(options)[name]
        for name in ("max_rows", "empty_for_null", "file_date")
    }
    return asdict(
        loads.load_providers(_build_warehouse(options), options.path, **load_kwargs)
    )


def _rebuild(options: argparse.Namespace) -> dict:
    """Rebuild the clean table from the staging tables."""
    return asdict(
        rebuild.rebuild_clean(_build_warehouse(options), strict=options.strict)
    )


def _export(options: argparse.Namespace) -> dict:
    """Publish the clean providers as CSV."""
    warehouse = _build_warehouse(options)
    export_df = exports.in_export_order(warehouse.clean.read())
    csv_options = dict(
        quote_all=not options.minimal_quotes, records_per_file=options.records_per_file
    )
    if options.path:
        rows_written = csv_export.publish_csv(export_df, options.path, **csv_options)
        return {"rows_written": rows_written, "path": options.path}
    export = warehouse.export(options.name, **csv_options)
    return {"rows_written": export.replace(export_df), "path": export.path}


def _merge_updates(options: argparse.Namespace) -> dict:
    """Upsert updates from Parquet or a single weekly CSV file into the clean table."""
    warehouse = _build_warehouse(options)
    if options.csv_file_date:
        updates = feeds.read_update_file(
            warehouse.spark, options.path, options.csv_file_date
        )
    else:
        updates = warehouse.spark.read.parquet(options.path).select(
            schemas.PROVIDER_UPDATES.names
        )
    if options.latest_files:
        updates = versions.latest_files(updates, options.latest_files)
    return asdict(merge.merge_updates(warehouse, updates))


def _deactivate(options: argparse.Namespace) -> dict:
    """Mark providers as deactivated using notices from Parquet or a `.csv` file."""
    warehouse = _build_warehouse(options)
    if options.path.endswith(".csv"):
        notices = feeds.read_notice_list(warehouse.spark, options.path)
    else:
        notices = warehouse.spark.read.parquet(options.path).select(
            schemas.DEACTIVATIONS.names
        )
    return {"providers_marked": deactivations.mark_deactivated(warehouse, notices)}


def _build_directory(options: argparse.Namespace) -> dict:
    """Rebuild the provider directory, a copy of the clean table optimized for lookups."""
    warehouse = _build_warehouse(options)
    return {
        "rows_written": directory.write_directory(warehouse, warehouse.clean.read())
    }


def _to_database(options: argparse.Namespace) -> dict:
    """Publish warehouse tables to a relational database, with their keys and column widths."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    database = Database(
        options.url, properties, options.connections, text_type=options.text_type
    )
    warehouse = _build_warehouse(options)
    return {
        name: asdict(
            relational.publish_table(warehouse, name, database, options.batch_size)
        )
        for name in (DECLARED_TABLES if options.table == "all" else [options.table])
    }


def _truncate(options: argparse.Namespace) -> None:
    """Truncate a warehouse table."""
    _build_warehouse(options).declared(options.table).truncate()


def _list_superseded(options: argparse.Namespace) -> list[str]:
    """List the directories that a warehouse table no longer uses."""
    return _build_warehouse(options).table(options.table).superseded_paths()


def _sql(options: argparse.Namespace) -> None:
    """Run SQL on the warehouse's tables, views and functions."""
    warehouse = _build_warehouse(options)
    warehouse.declare()
    sql_surface.register_in_warehouse(warehouse)
    if directory.is_built(warehouse):
        directory.register_directory(warehouse)
    _write_output(sql_surface.query_warehouse(warehouse, options.statement), options)


def _run_stream(options: argparse.Namespace) -> None:
    paths = [getattr(options, name) for name in STREAMS[options.job]]
    input_feeds = [Feed(path, options.files_per_batch) for path in paths]
    options.job(_build_warehouse(options)).follow(*input_feeds, every=options.every)


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on a directory of Parquet input tables."""
    _write_output(QUERIES[options.name](build_session(), options.data_dir), options)


def _list_queries(_: argparse.Namespace) -> dict:
    """List the named queries."""
    return {name: _get_doc_summary(query) for name, query in QUERIES.items()}


def _add_output_options(command: argparse.ArgumentParser) -> None:
    output_group = command.add_mutually_exclusive_group()
    output_group.add_argument("--csv", metavar="PATH", help="publish the result as CSV")
    output_group.add_argument(
        "--parquet", metavar="PATH", help="write the result to a new folder"
    )


def _add_file_date(command: argparse.ArgumentParser) -> None:
    help_text = (
        "day of the registry file, which then supersedes the weekly updates up to it"
    )
    command.add_argument(
        "--file-date", type=date.fromisoformat, metavar="YYYY-MM-DD", help=help_text
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="provider_atlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: object = None, warehouse: bool = True
    ):
        help_text = _get_doc_summary(doc_source or handler)
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(run=handler)
        if warehouse:
            command.add_argument("warehouse", help="root folder of the warehouse")
            command.add_argument(
                "--database", default=DEFAULT_DATABASE, help="its catalog name"
            )
            command.add_argument(
                "--buckets", type=int, help="partitions of a new clean table"
            )
        return command

    command = add_command("refresh", _refresh)
    for source in fields(Sources):
        command.add_argument(f"--{source.name.replace('_', '-')}", metavar="PATH")
    command.add_argument(
        "--export", action=argparse.BooleanOptionalAction, default=True
    )
    command.add_argument("--export-name", default=exports.DEFAULT_EXPORT)
    _add_file_date(command)
    command.add_argument("--run-id", help="give the id of a stopped run to resume it")
    command.add_argument(
        "--strict", action="store_true", help="fail on signs of a broken file"
    )

    command = add_command("load-providers", _load_providers)
    command.add_argument("path")
    command.add_argument(
        "--max-rows", type=int, help="keep only the smallest identifiers"
    )
    command.add_argument("--empty-for-null", action="store_true")
    _add_file_date(command)

    add_command("rebuild", _rebuild).add_argument("--strict", action="store_true")

    command = add_command("export", _export)
    command.add_argument("--name", default=exports.DEFAULT_EXPORT)
    command.add_argument(
        "--path", help="publish here instead of under a name in the warehouse"
    )
    command.add_argument(
        "--minimal-quotes", action="store_true", help="quote only where needed"
    )
    command.add_argument(
        "--records-per-file", type=int, default=csv_export.RECORDS_PER_FILE
    )

    command = add_command("merge-updates", _merge_updates)
    command.add_argument("path")
    command.add_argument(
        "--latest-files", type=int, metavar="N", help="only the N newest files"
    )
    command.add_argument(
        "--csv-file-date", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    add_command("deactivate", _deactivate).add_argument("path")
    add_command("build-directory", _build_directory)

    command = add_command("to-database", _to_database)
    command.add_argument("table", choices=[*DECLARED_TABLES, "all"])
    command.add_argument("url", help="JDBC URL")
    command.add_argument(
        "--text-type", default=Database.text_type, help="for unlimited text"
    )
    command.add_argument(
        "--properties", type=Path, help="JSON file of connection properties"
    )
    command.add_argument("--connections", type=int, default=Database.connections)
    command.add_argument("--batch-size", type=int, default=BATCH_SIZE)

    add_command("truncate", _truncate).add_argument("table", choices=DECLARED_TABLES)
    add_command("superseded", _list_superseded).add_argument("table")

    command = add_command("sql", _sql)
    command.add_argument("statement")
    _add_output_options(command)

    for job, feed_names in STREAMS.items():
        command = add_command(
            f"follow-{job.name.replace('_', '-')}", _run_stream, inspect.getmodule(job)
        )
        command.set_defaults(job=job)
        for feed in feed_names:
            command.add_argument(feed, help=f"folder in which the {feed} arrive")
        command.add_argument(
            "--files-per-batch", type=int, default=Feed.files_per_batch
        )
        command.add_argument(
            "--every", help="keep watching, at an interval like '10 minutes'"
        )

    command = add_command("query", _run_query, warehouse=False)
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument("data_dir")
    _add_output_options(command)

    add_command("list-queries", _list_queries, warehouse=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report as JSON. Job failures propagate as exceptions."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    report = options.run(options)
    if report is not None:
        print(json.dumps(report, indent=2))
