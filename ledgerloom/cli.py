"""Command-line interface with one subcommand per job, for use by a scheduler or spark-submit."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.functions.times import to_naive_utc, utc_now
from ledgerloom.plans import (
    backfill,
    cycles,
    dumps,
    forecasts,
    ingest,
    monitoring,
    relational,
    search,
    service,
)
from ledgerloom.plans import marts as mart_jobs
from ledgerloom.plans import sync as sync_jobs
from ledgerloom.queries.catalog import get_snapshot_queries
from ledgerloom.schemas import Table
from ledgerloom.session import build_session
from ledgerloom.sources import explorer
from ledgerloom.sources.parquet import scan, scan_stream
from ledgerloom.sources.relational import BATCH_SIZE, CONNECTIONS, RelationalTable
from ledgerloom.sources.store import Marks, Store
from ledgerloom.streaming import marts as mart_streams
from ledgerloom.streaming import registry as registry_stream
from ledgerloom.streaming import responses as response_streams
from ledgerloom.streaming import sync as sync_stream
from ledgerloom.streaming.batches import Changes, Commit, apply_batches

API_KEY_ENV_VAR = "EXPLORER_API_KEY"
CREDENTIAL_ENV_VARS = {"user": "DATABASE_USER", "password": "DATABASE_PASSWORD"}
_STORES = ("raw", "warehouse", "marts", "models", "store")
_OPTIONS = {
    "raw": {"required": True, "help": "folder of the raw store"},
    "warehouse": {"required": True, "help": "folder of the warehouse store"},
    "marts": {"required": True, "help": "folder of the marts store"},
    "models": {
        "required": True,
        "help": "folder of the store for learned models and scores",
    },
    "store": {"required": True, "help": "folder of any store"},
    "versions-kept": {
        "type": int,
        "default": 10,
        "help": "commits that readers may still use",
    },
    "landing": {"required": True, "help": "folder in which <table>.parquet files land"},
    "export": {"required": True, "help": "folder for the JSON Lines files"},
    "explorer-url": {
        "required": True,
        "help": f"the explorer's API; key in ${API_KEY_ENV_VAR}",
    },
    "connections": {
        "type": int,
        "help": f"by default 1 to the explorer, {CONNECTIONS} over JDBC",
    },
    "jdbc-url": {
        "required": True,
        "help": "login in $DATABASE_USER and $DATABASE_PASSWORD",
    },
    "table": {"default": "transactions", "help": "name of the relational table"},
    "batch-size": {"type": int, "default": BATCH_SIZE, "help": "rows per round trip"},
    "pace": {
        "type": float,
        "default": 0.25,
        "help": "seconds between a connection's requests",
    },
    "list-limit": {
        "type": int,
        "default": 0,
        "help": "list only so many wallets; 0 lists all",
    },
    "fetch-limit": {
        "type": int,
        "default": 0,
        "help": "fetch only so many; 0 fetches all",
    },
    "address": {"required": True, "help": "the wallet's address"},
    "role": {
        "choices": search.ROLES,
        "default": "wallet",
        "help": "the address's part in a row",
    },
    "blocks": {
        "required": True,
        "type": int,
        "nargs": 2,
        "help": "first and last block",
    },
    "fallback": {
        "nargs": "*",
        "default": (),
        "help": "addresses for when wallets cannot be read",
    },
    "interval": {"help": "keep running, with a batch every e.g. '10 minutes'"},
    "statement": {"required": True, "help": "the SQL text"},
    "name": {"required": True, "help": "the query"},
    "data": {"required": True, "help": "folder of the snapshot"},
    "output": {
        "help": "new Parquet folder for the result; without it, the first rows are shown"
    },
}
_FETCH_OPTIONS = "explorer-url connections pace list-limit fetch-limit fallback"


def _read_raw_tables(raw: Store) -> tuple[DataFrame, DataFrame]:
    return raw.read(schemas.RAW_WALLETS), raw.read(schemas.RAW_TRANSACTIONS)


def _read_warehouse_tables(warehouse: Store) -> tuple[DataFrame, DataFrame]:
    return warehouse.read(schemas.DWH_WALLETS), warehouse.read(schemas.DWH_TRANSACTIONS)


def _build_transport(args: Namespace) -> explorer.Transport:
    sender = explorer.HttpSender(args.explorer_url, os.environ.get(API_KEY_ENV_VAR, ""))
    return explorer.RateLimitedTransport(sender, args.connections or 1, args.pace)


def _get_db_credentials() -> dict[str, str]:
    return {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }


def _report_check_results(results: DataFrame) -> int:
    """Print non-passing check or monitor results. Return 1 if any is not a warning, else 0."""
    findings = results.filter("status <> 'pass'").collect()
    for finding in findings:
        print(finding.asDict())
    return int(any(finding.status != "warn" for finding in findings))


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=44)


def _process_new_files(
    args: Namespace, table: Table, job: Callable[..., object]
) -> None:
    """Process each landing file once. The raw-store job commits the batch ID passed as `marks`."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        job(batch_df, marks=commit.marks)

    stream_df = scan_stream(args.raw.spark, args.landing, table)
    query_name = args.run.__name__
    apply_batches(
        stream_df, args.raw, query_name, process_batch, args.interval
    ).awaitTermination()


def register(spark: SparkSession, args: Namespace) -> None:
    """Apply new registration requests from the landing folder to the raw store."""

    def process_requests(requests: DataFrame, marks: Marks) -> None:
        ingest.register_wallets(requests, args.raw, marks).groupBy(
            "outcome"
        ).count().show()

    _process_new_files(args, schemas.WALLET_REQUESTS, process_requests)


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch the ETH and token feeds for watched wallets into the landing folder."""
    watched_wallets = ingest.select_watched_wallets(
        spark,
        lambda: args.raw.read(schemas.RAW_WALLETS),
        args.list_limit,
        args.fetch_limit,
        args.fallback,
    )
    explorer.explorer_fetch(watched_wallets, _build_transport(args), args.landing)


def fetch_wallet(spark: SparkSession, args: Namespace) -> int:
    """Fetch one wallet on demand, watched or not; exit with 1 if the explorer returns no page."""
    responses = service.serve_fetch_requests(
        args.address, _build_transport(args), args.raw, args.as_of
    )
    responses.show(truncate=False)
    return int(responses.filter("transactions_saved is not null").isEmpty())


def load_backfill(spark: SparkSession, args: Namespace) -> None:
    """Load backfill pages from the landing folder and recompute the affected summary dates."""
    responses = scan(spark, args.landing, schemas.BACKFILL_RESPONSES)
    backfill.load_backfill(responses, args.raw, args.warehouse, args.marts, args.as_of)


def ingest_fetches(spark: SparkSession, args: Namespace) -> None:
    """Upsert new ETH pages from the landing folder into the raw store."""
    job = partial(ingest.ingest_wallet_fetches, raw=args.raw)
    _process_new_files(args, schemas.EXPLORER_RESPONSES, job)


def crawl(spark: SparkSession, args: Namespace) -> None:
    """Upsert new ETH and token pages and add their counterparties to the watched wallets."""
    job = partial(ingest.crawl_transfers, raw=args.raw, as_of=args.as_of)
    _process_new_files(args, schemas.EXPLORER_RESPONSES, job)


def sync(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge raw documents newer than the sync cursor into the warehouse."""
    sync_jobs.incremental_sync(*_read_raw_tables(args.raw), args.warehouse, args.as_of)


def cycle(spark: SparkSession, args: Namespace) -> None:
    """Fetch, ingest and sync in one run."""
    cycles.fetch_and_sync_cycle(
        _build_transport(args),
        args.raw,
        args.warehouse,
        args.as_of,
        args.list_limit,
        args.fetch_limit,
        args.fallback,
    )


def build(spark: SparkSession, args: Namespace) -> int:
    """Build and validate the marts; exit with 1 if a check fails."""
    mart_jobs.build_marts(
        *_read_warehouse_tables(args.warehouse), args.marts, args.as_of
    )
    return _report_check_results(monitoring.check_results(args.marts, args.as_of))


def reload(spark: SparkSession, args: Namespace) -> int:
    """Merge all raw documents, then build and validate the marts; exit with 1 if a check fails."""
    cycles.reload_and_rebuild_marts(args.raw, args.warehouse, args.marts, args.as_of)
    return _report_check_results(monitoring.check_results(args.marts, args.as_of))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Recompute the daily summary for dates affected by late-arriving or updated rows."""
    transactions = args.warehouse.read(schemas.DWH_TRANSACTIONS)
    mart_jobs.repair_daily_summary(transactions, args.marts, args.as_of)


def monitor(spark: SparkSession, args: Namespace) -> int:
    """Run the anomaly monitors; exit with 1 if one fails."""
    runs = monitoring.log_monitor_run(args.marts, args.as_of)
    tables = _read_warehouse_tables(args.warehouse)
    return _report_check_results(
        monitoring.monitor_warehouse(*tables, runs, args.marts, args.as_of)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the raw store as JSON Lines."""
    dumps.export_raw_documents(args.raw, args.export)


def scan_dump(spark: SparkSession, args: Namespace) -> None:
    """Parse JSON Lines into typed rows and quarantine invalid lines in the raw store."""
    _write_or_show(dumps.scan_document_dump(args.export, args.raw), args)


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Insert warehouse transactions into a relational table, skipping existing rows."""
    table = RelationalTable(
        args.jdbc_url,
        args.table,
        _get_db_credentials(),
        args.connections or CONNECTIONS,
    )
    table.load(args.warehouse.read(schemas.DWH_TRANSACTIONS), args.batch_size)


def sync_database(spark: SparkSession, args: Namespace) -> int:
    """Merge all raw documents into a relational warehouse and build the marts from it."""
    database = relational.Database.at(
        args.jdbc_url, _get_db_credentials(), args.connections or CONNECTIONS
    )
    tables = _read_raw_tables(args.raw)
    relational.sync_database(*tables, database, args.marts, args.as_of, args.batch_size)
    return _report_check_results(monitoring.check_results(args.marts, args.as_of))


def find(spark: SparkSession, args: Namespace) -> None:
    """Look up transactions by address in a store maintained by stream-search."""
    _write_or_show(
        search.find_by_address(args.store, args.role, args.address.lower()), args
    )


def find_blocks(spark: SparkSession, args: Namespace) -> None:
    """Look up transactions by block range in a store maintained by stream-search."""
    _write_or_show(search.find_by_blocks(args.store, *args.blocks), args)


def stream_search(spark: SparkSession, args: Namespace) -> None:
    """Update a searchable copy of the warehouse from its change feed."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        args.warehouse.refresh()
        wallets = args.warehouse.read(schemas.DWH_WALLETS)
        search.index_for_search(wallets, batch_df, args.store, commit.marks)

    changes = Changes(args.warehouse, schemas.DWH_TRANSACTIONS)
    apply_batches(
        changes, args.store, "stream_search", process_batch, args.interval
    ).awaitTermination()


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append transfers from incoming explorer responses to the change log."""
    responses = scan_stream(spark, args.landing, schemas.EXPLORER_RESPONSES)
    response_streams.stream_ingest(
        responses, args.raw, args.interval
    ).awaitTermination()


def stream_fetch_health(spark: SparkSession, args: Namespace) -> None:
    """Count incoming explorer responses by hour and outcome."""
    responses = scan_stream(spark, args.landing, schemas.EXPLORER_RESPONSES)
    response_streams.stream_fetch_health(
        responses, args.marts, args.interval
    ).awaitTermination()


def stream_wallet_registry(spark: SparkSession, args: Namespace) -> None:
    """Apply incoming register and fetch requests to the raw wallets table."""
    requests = scan_stream(spark, args.landing, schemas.WALLET_REQUESTS)
    registry_stream.stream_wallet_registry(
        requests, args.raw, args.interval
    ).awaitTermination()


def stream_sync(spark: SparkSession, args: Namespace) -> None:
    """Merge the raw store's change feed into the warehouse."""
    changes = Changes(args.raw, schemas.RAW_TRANSACTIONS)
    sync_stream.stream_sync(
        changes, args.raw, args.warehouse, interval=args.interval
    ).awaitTermination()


def stream_marts(spark: SparkSession, args: Namespace) -> None:
    """Update the daily summary and the append table from the warehouse change feed."""
    changes = Changes(args.warehouse, schemas.DWH_TRANSACTIONS)
    mart_streams.stream_marts(
        changes, args.marts, interval=args.interval
    ).awaitTermination()


def stream_wallet_activity(spark: SparkSession, args: Namespace) -> None:
    """Update wallet activity from the warehouse change feed."""
    mart_streams.stream_wallet_activity(
        Changes(args.warehouse, schemas.DWH_TRANSACTIONS),
        args.warehouse.read(schemas.DWH_WALLETS),
        args.marts,
        interval=args.interval,
    ).awaitTermination()


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the failure, activity and segment models."""
    transactions = args.warehouse.read(schemas.DWH_TRANSACTIONS)
    forecasts.train_models(transactions, args.models, args.as_of.date())


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the warehouse with the saved models."""
    transactions = args.warehouse.read(schemas.DWH_TRANSACTIONS)
    forecasts.score_ledger(transactions, args.models, args.as_of.date())


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's changes into base tables and list the folders that are safe to expire."""
    args.store.compact(*args.store.tables())
    for folder in args.store.unused_folders(args.versions_kept):
        print(folder)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement over the stored tables, their statistics and the models."""
    for store in (args.warehouse, args.marts):
        for table in store.tables():
            store.read(table).createOrReplaceTempView(table.name)
    mart_jobs.register_model_views(*_read_warehouse_tables(args.warehouse), args.marts)
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a snapshot."""
    queries = get_snapshot_queries()
    if args.name not in queries:
        raise SystemExit(
            f"Unknown query {args.name}. Choose from: {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[args.name](spark, args.data), args)


# Maps each command to the options it accepts.
_COMMANDS = {
    register: "landing raw interval",
    fetch: f"raw landing {_FETCH_OPTIONS}",
    fetch_wallet: "raw address explorer-url connections pace",
    load_backfill: "landing raw warehouse marts",
    ingest_fetches: "landing raw interval",
    crawl: "landing raw",
    sync: "raw warehouse",
    cycle: f"raw warehouse {_FETCH_OPTIONS}",
    build: "warehouse marts",
    reload: "raw warehouse marts",
    repair: "warehouse marts",
    monitor: "warehouse marts",
    export: "raw export",
    scan_dump: "export raw output",
    load_database: "warehouse jdbc-url table connections batch-size",
    sync_database: "raw marts jdbc-url connections batch-size",
    find: "store address role output",
    find_blocks: "store blocks output",
    stream_search: "warehouse store interval",
    stream_ingest: "landing raw interval",
    stream_fetch_health: "landing marts interval",
    stream_wallet_registry: "landing raw interval",
    stream_sync: "raw warehouse interval",
    stream_marts: "warehouse marts interval",
    stream_wallet_activity: "warehouse marts interval",
    train: "warehouse models",
    score: "warehouse models",
    compact: "store versions-kept",
    sql: "warehouse marts statement output",
    query: "name data output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    parser.add_argument(
        "--seed", help="snapshot whose tables the stores start out with"
    )
    parser.add_argument(
        "--as-of",
        type=lambda text: to_naive_utc(datetime.fromisoformat(text)),
        default=utc_now(),
        help="a batch job's run time, by default now; repeat it when restarting the job",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler, interval=None)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    # Stores are single-writer, so layers with the same root folder share one Store instance.
    roots = {name: getattr(args, name) for name in _STORES if name in args}
    stores = {root: Store(spark, root, args.seed) for root in set(roots.values())}
    vars(args).update({name: stores[root] for name, root in roots.items()})
    return args.run(spark, args) or 0
