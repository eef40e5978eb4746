"""The two end-to-end scheduled pipelines. Scheduling is left to the caller."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.operators.decode import NATIVE_ACTION
from ledgerloom.operators.keyed import prefilter_by_keys
from ledgerloom.operators.raw_store import get_current_documents
from ledgerloom.operators.warehouse import FEEDS, Feed, incremental_extract, read_cursor
from ledgerloom.plans.ingest import select_watched_wallets, ingest_wallet_fetches
from ledgerloom.plans.marts import build_marts
from ledgerloom.plans.sync import (
    ReloadReport,
    SyncReport,
    full_reload,
    incremental_sync,
)
from ledgerloom.schemas import (
    DWH_TRANSACTIONS,
    DWH_WALLETS,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    SYNC_STATE,
)
from ledgerloom.sources.explorer import (
    Transport,
    filter_attempted_requests,
    explorer_fetch,
)
from ledgerloom.sources.store import Store


@dataclass(frozen=True)
class CycleReport:
    wallets_triggered: int
    sync: SyncReport


def fetch_and_sync_cycle(
    transport: Transport,
    raw: Store,
    warehouse: Store,
    as_of: datetime,
    list_limit: int = 0,
    fetch_limit: int = 0,
    fallback_addresses: Sequence[str] = (),
    landing_path: str | None = None,
) -> CycleReport:
    """Fetch the watched wallets' latest ETH pages, ingest them and sync the warehouse.

    Every watched wallet is fetched unless a limit is given. The run time is committed to the raw
    store with the ingested data, so restarting a cycle with the same `as_of` skips the fetch.
    """
    if raw.mark("cycle_fetched") != as_of.isoformat():
        watched_wallets = select_watched_wallets(
            raw.spark,
            lambda: raw.read(RAW_WALLETS),
            list_limit,
            fetch_limit,
            fallback_addresses,
        )
        responses = filter_attempted_requests(
            explorer_fetch(watched_wallets, transport, landing_path, [NATIVE_ACTION])
        )
        marks = {
            "cycle_fetched": as_of.isoformat(),
            "cycle_wallets": watched_wallets.count(),
        }
        ingest_wallet_fetches(responses, raw, marks)

    cursor = read_cursor(warehouse.read(SYNC_STATE))
    wallets, transactions = (
        _read_changed_documents(raw, feed, cursor) for feed in FEEDS
    )
    return CycleReport(
        raw.mark("cycle_wallets"),
        incremental_sync(wallets, transactions, warehouse, as_of),
    )


def _read_changed_documents(
    raw: Store, feed: Feed, cursor: datetime | None
) -> DataFrame:
    """Read the current documents that may have changed since the cursor.

    Ingestion only updates the current document for each key.
    """
    documents = raw.read(feed.source)
    changed = incremental_extract(raw.outline(feed.source), feed, cursor)
    return get_current_documents(
        prefilter_by_keys(documents, changed, feed.key), feed.key
    )


def reload_and_rebuild_marts(
    raw: Store, warehouse: Store, marts: Store, as_of: datetime
) -> ReloadReport:
    """Merge every raw document into the warehouse, then rebuild and validate all models."""
    report = full_reload(
        raw.read(RAW_WALLETS), raw.read(RAW_TRANSACTIONS), warehouse, as_of
    )
    build_marts(
        warehouse.read(DWH_WALLETS), warehouse.read(DWH_TRANSACTIONS), marts, as_of
    )
    return report
