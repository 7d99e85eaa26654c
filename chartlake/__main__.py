"""Command-line interface: `python -m chartlake JOB ...`. Every job is also a function in `chartlake.plans`."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from chartlake.operators.frames import literal_df
from chartlake.operators.history import by_hash
from chartlake.plans import (
    audit,
    bronze,
    catch_up,
    field_rules,
    gold,
    ingest,
    runs,
    silver,
    upkeep,
)
from chartlake.resources import RESOURCES, Resource
from chartlake.schemas import (
    ENDPOINTS_SCHEMA,
    PAGES_SCHEMA,
    RESPONSES_SCHEMA,
    SEARCH_PARAMETERS_SCHEMA,
    VERSION_TYPES,
    build_record_schema,
)
from chartlake.session import build_session
from chartlake.sources.archive import read_archive, write_archive
from chartlake.sources.histories import MIN_BUCKETS
from chartlake.sources.live import LiveSource
from chartlake.sources.paging import Paginator
from chartlake.sources.recorded import RecordedSource
from chartlake.sources.searches import SearchPlan, SearchSource
from chartlake.sources.store import Store
from chartlake.sources.tables import make_catalog_table_finder, make_folder_table_finder
from chartlake.sources.windows import Period


def run_ingest(store: Store, options: argparse.Namespace) -> DataFrame:
    """Search the endpoints, land the pages in Raw and append their documents to Bronze."""
    searches_df = ingest.require_success(
        ingest.ingest(store, *_searches(store, options))
    )
    return searches_df.groupBy("resource", "outcome").count()


def run_full_refresh(store: Store, options: argparse.Namespace) -> DataFrame:
    """Load new pages into Raw, Bronze and Silver in batches, then rebuild Gold."""
    return runs.full_refresh(store, _fetch_pages(store, options), options.max_pages)


def run_daily(store: Store, options: argparse.Namespace) -> DataFrame:
    """Append new pages to Bronze, refresh Silver from all of Bronze, rebuild Gold and audit."""
    if options.pages or options.archive:
        return runs.daily_run(
            store, _fetch_pages(store, options), options.at, options.max_pages
        )
    return (
        runs.scheduled_run(store, *_searches(store, options), options.at)
        .groupBy("resource", "outcome")
        .count()
    )


def run_backfill(store: Store, options: argparse.Namespace) -> DataFrame:
    """Backfill Raw and Bronze from the source in daily windows. A rerun fetches only the missing windows."""
    period = Period(
        options.first_date,
        options.last_date or options.first_date,
        options.at.date(),
        options.name,
    )
    parameters_df = options.parameters and store.spark.read.schema(
        SEARCH_PARAMETERS_SCHEMA
    ).parquet(options.parameters)
    source = _build_source(store, options)
    endpoints_df = _build_endpoints(store, options)
    windows_df = catch_up.backfill_period(
        store, source, endpoints_df, period, parameters_df, options.attempts
    )
    return ingest.require_success(windows_df).groupBy("resource", "outcome").count()


def run_archive(store: Store, options: argparse.Namespace) -> None:
    """Archive the Raw pages saved in a date range, one file per page. The write is all-or-nothing."""
    date_range_sql = (
        f"'{options.first_date}' AND '{options.last_date or options.first_date}'"
    )
    write_archive(
        store.raw.read().filter(
            f"concat_ws('-', year, month, day) BETWEEN {date_range_sql}"
        ),
        options.archive,
    )


def run_recover(store: Store, options: argparse.Namespace) -> None:
    """Restore pages missing from Raw and Bronze from the archive, for a range of save dates."""
    for resource in store.resources:
        last_date = options.last_date or options.first_date
        catch_up.restore_from_archive(
            store, options.archive, resource, options.first_date, last_date
        )


def run_silver(store: Store, options: argparse.Namespace) -> DataFrame:
    """Merge each Bronze table in full into its history table."""
    silver.refresh_silver(store, options.at)
    return _count_history_versions(store)


def run_repair(store: Store, options: argparse.Namespace) -> DataFrame:
    """Repair gaps, overlaps, current flags and hashes in the history tables."""
    for resource in store.resources:
        if store.history(resource).exists():
            silver.repair_history(store.history(resource), by_hash(resource))
    return _count_history_versions(store)


def run_gold(store: Store, options: argparse.Namespace) -> DataFrame:
    """Rebuild the star schema from the current records."""
    gold.publish_gold(store)
    return gold.list_gold_objects(store)


def run_compact(store: Store, options: argparse.Namespace) -> DataFrame:
    """Compact small Bronze files and sort their rows by update time."""
    if options.histories:
        upkeep.compact_silver(store)
    return upkeep.compact_bronze(store)


def run_analyze(store: Store, options: argparse.Namespace) -> DataFrame:
    """Compute catalog statistics for the published Gold tables."""
    upkeep.analyze_gold(store)
    return upkeep.get_catalog_statistics(store.spark, store.database)


def run_rules(store: Store, options: argparse.Namespace) -> None:
    """Publish the parsing rules for documents, concepts, references and numbers as SQL functions."""
    field_rules.publish_rules(store.spark, store.database)


def run_lookup(store: Store, options: argparse.Namespace) -> DataFrame:
    """Look up records and their documents by ID."""
    return silver.lookup_records(
        store,
        _get_resource(store, options.resource),
        options.ids,
        all_versions=options.all_versions,
    )


def run_audit(store: Store, options: argparse.Namespace) -> DataFrame:
    """Rebuild the ingestion runs table from the log and count the versions in each history table."""
    audit.refresh_audit_tables(store)
    return store.ingestion_runs.read().orderBy("recency_rank")


def run_import(store: Store, options: argparse.Namespace) -> None:
    """Import existing Bronze tables, history tables and the log into the store."""
    schemas = {
        resource.bronze_table: build_record_schema(resource)
        for resource in store.resources
    }
    schemas |= {
        resource.history_table: build_record_schema(resource, **VERSION_TYPES)
        for resource in store.resources
    }
    folder_finder = options.folder and make_folder_table_finder(
        store.spark, options.folder, schemas
    )
    find_table = folder_finder or make_catalog_table_finder(
        store.spark, options.catalog
    )
    (runs.rebuild if options.rebuild else runs.import_tables)(store, find_table)
    store.publish_layers()


def run_import_tree(store: Store, options: argparse.Namespace) -> None:
    """Append a Parquet file or a directory tree of Parquet files to a resource's Bronze table."""
    bronze.import_parquet_tree(
        store.bronze(_get_resource(store, options.resource)), options.path
    )
    store.publish_layers()


def run_sql(store: Store, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against the store's tables and views."""
    store.register_layers()
    if all(store.gold(name).exists() for name in gold.TABLES):
        gold.register_gold(store)
    return store.spark.sql(options.statement)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="chartlake",
        description="Load and version FHIR records with Spark. @FILE reads further options from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, handler, requires_database: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--store", required=True, help="root folder of the store"
        )
        subparser.add_argument(
            "--database",
            required=requires_database,
            help="catalog database to publish in",
        )
        subparser.add_argument(
            "--min-buckets",
            type=int,
            default=MIN_BUCKETS,
            help="for a history that is written whole",
        )
        subparser.add_argument(
            "--resources",
            nargs="+",
            metavar="NAME",
            help="the resources to load, in this order",
        )
        subparser.add_argument(
            "--resource-settings",
            type=Path,
            metavar="FILE",
            help="JSON list of further resources",
        )
        subparser.add_argument(
            "--at",
            type=_parse_utc_datetime,
            default=datetime.now(UTC),
            help="time of the run (default: now)",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows of the result to print",
        )
        return subparser

    _add_search_options(add_job("ingest", run_ingest))
    for name, handler in (("full-refresh", run_full_refresh), ("daily-run", run_daily)):
        source_group = _add_search_options(add_job(name, handler))
        source_group.add_argument(
            "--pages", help="Parquet table of pages that have been fetched already"
        )
        source_group.add_argument(
            "--archive", help="folder tree with one JSON file per page"
        )
    backfill_parser = _add_date_options(add_job("backfill", run_backfill))
    _add_source_options(backfill_parser)
    backfill_parser.add_argument(
        "--parameters",
        help="Parquet table of further parameters per endpoint and resource",
    )
    backfill_parser.add_argument(
        "--name",
        default=Period.name,
        help="windows loaded under another name are fetched again",
    )
    for name, handler in (("archive", run_archive), ("recover", run_recover)):
        _add_date_options(add_job(name, handler)).add_argument(
            "--archive", required=True, help="folder tree with one file per page"
        )
    add_job("silver", run_silver)
    add_job("repair", run_repair)
    add_job("gold", run_gold)
    add_job("compact", run_compact).add_argument(
        "--histories", action="store_true", help="also rewrite the histories"
    )
    add_job("analyze", run_analyze, requires_database=True)
    add_job("rules", run_rules, requires_database=True)
    lookup_parser = add_job("lookup", run_lookup)
    lookup_parser.add_argument("resource")
    lookup_parser.add_argument("ids", nargs="+", metavar="ID")
    lookup_parser.add_argument(
        "--all-versions", action="store_true", help="closed versions too"
    )
    add_job("audit", run_audit)
    import_tree_parser = add_job("import-tree", run_import_tree)
    import_tree_parser.add_argument("resource")
    import_tree_parser.add_argument("path")
    import_parser = add_job("import", run_import)
    import_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="also rebuild the histories, Gold and the audit",
    )
    source_group = import_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--folder", help="folder with <table>.parquet")
    source_group.add_argument(
        "--catalog", metavar="DATABASE", help="catalog database with the tables"
    )
    add_job("sql", run_sql).add_argument("statement")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartlake").setLevel(logging.INFO)
    resources = _select_resources(options)
    spark = (
        upkeep.create_reporting_session(build_session())
        if options.run is run_sql
        else build_session()
    )
    store = Store(
        spark, options.store, resources, options.database, options.min_buckets
    )
    try:
        result_df = options.run(store, options)
    except ingest.SearchesFailedError as error:
        sys.exit(
            f"{error}; see {store.failed_searches.path}. All that loaded is in Raw and Bronze."
        )
    if result_df is not None:
        result_df.show(options.show, truncate=False)


def _select_resources(options: argparse.Namespace) -> list[Resource]:
    settings = (
        json.loads(options.resource_settings.read_text())
        if options.resource_settings
        else []
    )
    custom_resources = [Resource.from_settings(**entry) for entry in settings]
    resources_by_name = {
        resource.name: resource for resource in (*RESOURCES, *custom_resources)
    }
    if unknown_names := set(options.resources or ()) - set(resources_by_name):
        sys.exit(f"Unknown resources: {', '.join(sorted(unknown_names))}")
    return [resources_by_name[name] for name in options.resources or resources_by_name]


def _get_resource(store: Store, name: str) -> Resource:
    return next(
        (resource for resource in store.resources if resource.name == name), None
    ) or sys.exit(f"Unknown resource: {name}")


def _count_history_versions(store: Store) -> DataFrame:
    store.publish_layers()
    return audit.version_counts(
        {
            resource.name: store.history(resource).versions()
            for resource in store.resources
        }
    )


def _add_date_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("first_date", type=date.fromisoformat, help="in UTC")
    parser.add_argument(
        "last_date",
        type=date.fromisoformat,
        nargs="?",
        help="included; by default the first",
    )
    return parser


def _add_source_options(parser: argparse.ArgumentParser):
    """Add the source options and return the required, mutually exclusive group that selects the page source."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--base-url", help="the one endpoint to search")
    source_group.add_argument(
        "--endpoints", help="Parquet table of endpoints and their settings"
    )
    parser.add_argument(
        "--page-size", type=int, help="records per page, with --base-url"
    )
    parser.add_argument(
        "--responses",
        help="Parquet table of recorded answers to use instead of the network",
    )
    parser.add_argument(
        "--attempts", type=int, default=Paginator.attempts, help="tries per URL"
    )
    parser.add_argument(
        "--max-tasks",
        type=int,
        help="the most requests under way; by default one per core",
    )
    parser.add_argument(
        "--timeout-seconds", type=float, default=Paginator.timeout_seconds
    )
    parser.add_argument(
        "--backoff-seconds", type=float, default=Paginator.backoff_seconds
    )
    parser.add_argument(
        "--accept", default=Paginator.accept, help="media type to ask for"
    )
    parser.set_defaults(lookback_days=None, time_slices=LiveSource.time_slices)
    return source_group


def _add_search_options(parser: argparse.ArgumentParser):
    """Add the daily search options and the source options, and return the source group."""
    parser.add_argument(
        "--lookback-days", type=int, help="days to look back, with --base-url"
    )
    parser.add_argument(
        "--max-pages", type=int, help="pages per search, for a trial load"
    )
    parser.add_argument(
        "--parameter",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="search parameter",
    )
    parser.add_argument(
        "--time-slices", type=int, help="parallel parts of a search of unknown size"
    )
    return _add_source_options(parser)


def _build_source(store: Store, options: argparse.Namespace) -> SearchSource:
    if options.responses:
        return RecordedSource(
            store.spark.read.schema(RESPONSES_SCHEMA).parquet(options.responses),
            options.attempts,
        )
    paginator = Paginator(
        options.timeout_seconds,
        options.attempts,
        options.backoff_seconds,
        options.accept,
    )
    return LiveSource(paginator, options.time_slices, options.max_tasks)


def _build_endpoints(store: Store, options: argparse.Namespace) -> DataFrame:
    if options.endpoints:
        return store.spark.read.schema(ENDPOINTS_SCHEMA).parquet(options.endpoints)
    settings = {
        name: getattr(options, name)
        for name in ("base_url", "page_size", "lookback_days")
    }
    return literal_df(store.spark, [{"slice_no": 0, **settings}], ENDPOINTS_SCHEMA)


def _searches(
    store: Store, options: argparse.Namespace
) -> tuple[SearchSource, DataFrame, SearchPlan]:
    source = _build_source(store, options)
    endpoints_df = _build_endpoints(store, options)
    parameters: dict[str, list[str]] = {}
    for name, _, value in (parameter.partition("=") for parameter in options.parameter):
        parameters.setdefault(name, []).append(value)
    return (
        source,
        endpoints_df,
        SearchPlan(options.at.date(), store.resources, options.max_pages, parameters),
    )


def _fetch_pages(store: Store, options: argparse.Namespace) -> DataFrame:
    if options.pages:
        return store.spark.read.schema(PAGES_SCHEMA).parquet(options.pages)
    if options.archive:
        return read_archive(store.spark, options.archive, store.resources)
    return ingest.fetch_all(store, *_searches(store, options))


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


if __name__ == "__main__":
    main()
