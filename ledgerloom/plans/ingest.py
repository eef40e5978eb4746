"""Jobs that write to the raw store: wallet registration, explorer page ingestion and crawling.

Each job is idempotent and publishes all of its tables in a single commit.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import decode, raw_store, registry
from ledgerloom.operators.keyed import upsert
from ledgerloom.schemas import (
    FAILED_RESPONSES,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    TIME,
    MALFORMED_ITEMS,
    Table,
)
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.parquet import create_literal_df
from ledgerloom.sources.scratch import ScratchSpace, materialize
from ledgerloom.sources.store import Marks, Replace, Store, Upsert

log = logging.getLogger(__name__)

# Results of the latest registration batch, and the wallets discovered by the latest crawl.
REGISTRATION_OUTCOMES = Table(
    "registration_outcomes",
    {
        "request_id": "bigint",
        "address": "string",
        "outcome": "string",
        "stored_added_at": TIME,
    },
)
DISCOVERED_WALLETS = Table(
    "discovered_wallets", {"address": "string", "is_new": "boolean"}
)


@dataclass(frozen=True)
class CrawlReport:
    responses: dict[str, int]
    transactions_saved: int
    wallets_found: int


def register_wallets(
    requests: DataFrame, raw: Store, marks: Marks | None = None
) -> DataFrame:
    """Create or reset a wallet for each valid registration request; return every outcome."""
    registrations = registry.aggregate_registrations(requests)
    wallet_updates = registry.reset_wallets(raw.read(RAW_WALLETS), registrations)
    wallet_write = raw.prepare(Upsert(RAW_WALLETS, wallet_updates), keep=["is_new"])
    outcomes = registry.registration_outcomes(
        requests, registrations, wallet_write.rows
    )
    raw.commit(wallet_write, Replace(REGISTRATION_OUTCOMES, outcomes), marks=marks)
    return raw.read(REGISTRATION_OUTCOMES)


def ensure_wallets(requests: DataFrame, raw: Store) -> DataFrame:
    """Create wallets for unknown addresses in the fetch requests and return the new documents."""
    request_history = registry.aggregate_request_history(requests).filter(
        F.col("seen_at").isNotNull()
    )
    new_wallets = registry.create_missing_wallets(
        raw.read(RAW_WALLETS), request_history
    )
    wallet_write = raw.prepare(Upsert(RAW_WALLETS, new_wallets))
    raw.commit(wallet_write)
    return wallet_write.rows


def select_watched_wallets(
    spark: SparkSession,
    read_wallets: Callable[[], DataFrame],
    list_limit: int = 0,
    fetch_limit: int = 0,
    fallback_addresses: Sequence[str] = (),
) -> DataFrame:
    """Snapshot the watch list for one cycle: all wallets, unless a positive limit is given.

    `fallback_addresses` is used only if the wallet table is unreadable, not if it is empty.
    """
    try:
        return materialize(
            registry.get_monitored_wallets(read_wallets(), list_limit, fetch_limit)
        )
    except (AnalysisException, OSError, Py4JJavaError) as error:
        is_read_error = not isinstance(
            error, Py4JJavaError
        ) or "FAILED_READ_FILE" in str(error)
        if not (is_read_error and fallback_addresses):
            raise
        log.warning(
            "The wallets cannot be read, so the fallback list is used: %s", error
        )
    rows = [
        {"address": address, "list_position": n}
        for n, address in enumerate(fallback_addresses, 1)
    ]
    return create_literal_df(spark, {"address": "string", "list_position": "int"}, rows)


def build_quarantine_writes(items: DataFrame) -> list[Upsert]:
    """Build upserts that quarantine failed responses, with their messages, and malformed items."""
    return [
        Upsert(
            FAILED_RESPONSES,
            decode.get_item_responses(items).filter(~decode.succeeded()),
        ),
        Upsert(MALFORMED_ITEMS, decode.get_invalid_items(items)),
    ]


def decode_responses(responses: DataFrame, raw: Store) -> DataFrame:
    """Return the items of the deduplicated responses, and quarantine decoding failures."""
    items = materialize(decode.read_items(decode.read_pages(responses)))
    raw.commit(*build_quarantine_writes(items))
    return items


def parse_native_items(responses: DataFrame) -> DataFrame:
    """Parse ETH feed items in strict mode, without deduplicating responses."""
    return decode.read_items(
        decode.parse_responses(decode.filter_by_feed(responses, decode.NATIVE_ACTION))
    )


def _build_fetch_counts_write(fetches: DataFrame, raw: Store) -> Upsert:
    return Upsert(
        RAW_WALLETS, registry.record_fetch_counts(raw.read(RAW_WALLETS), fetches)
    )


def record_fetch_counts(responses: DataFrame, raw: Store) -> DataFrame:
    """Apply only the wallet updates of `ingest_wallet_fetches`.

    Returns the written documents with an `is_new` flag.
    """
    with ScratchSpace(raw.spark) as scratch:
        fetches = scratch.table(
            decode.summarize_native_fetches(parse_native_items(responses))
        )
        wallet_write = raw.prepare(
            _build_fetch_counts_write(fetches, raw), keep=["is_new"]
        )
    raw.commit(wallet_write)
    return wallet_write.rows


def ingest_wallet_fetches(
    responses: DataFrame, raw: Store, marks: Marks | None = None
) -> dict[str, int]:
    """Upsert the ETH transfers from the responses and record each fetch on its wallet.

    Returns the number of responses by outcome.
    """
    with ScratchSpace(raw.spark) as scratch:
        items = scratch.table(parse_native_items(responses))
        # Materialize both: each has only about one row per page and is read several times.
        summaries = decode.summarize_native_fetches(
            items
        ), decode.filter_first_or_invalid_items(items)
        fetches, audit_items = run_in_parallel(raw.spark, scratch.table, summaries)
        transfers = decode.native_transfers(items)
        changes = raw_store.upsert_raw_transactions(
            raw.read(RAW_TRANSACTIONS), transfers
        )
        raw.commit(
            Upsert(RAW_TRANSACTIONS, changes),
            _build_fetch_counts_write(fetches, raw),
            *build_quarantine_writes(audit_items),
            marks=marks,
        )
        outcome_counts = _count_outcomes(audit_items)
    log.info("Ingested responses: %s", outcome_counts)
    return outcome_counts


def crawl_transfers(
    responses: DataFrame, raw: Store, as_of: datetime, marks: Marks | None = None
) -> CrawlReport:
    """Upsert ETH and token transfers in lenient mode, and add their addresses to the watch list.

    Token amounts are stored in `value_eth` and overwrite ETH transfers with the same hash, so do
    not crawl into a store that feeds the ETH marts.
    """
    documents = raw.read(RAW_TRANSACTIONS)
    with ScratchSpace(raw.spark) as scratch:
        items = scratch.table(
            decode.read_items(decode.parse_responses(responses), lenient=True)
        )
        writes = (
            decode.get_valid_items(items)
            .withColumnRenamed("amount", "value_eth")
            .drop("value_wei")
        )
        native_transfers = writes.filter(decode.is_native()).drop("contract_address")
        token_transfers = writes.filter(decode.is_token())
        transaction_write = raw.prepare(
            Upsert(
                RAW_TRANSACTIONS,
                raw_store.upsert_raw_transactions(
                    documents, native_transfers, token_transfers
                ),
            )
        )

        merged = upsert(
            raw_store.get_current_documents(documents, "hash"),
            transaction_write.rows,
            "hash",
        )
        address_counts = scratch.table(raw_store.discover_addresses(writes, merged))
        wallets = registry.upsert_discovered_wallets(
            raw.read(RAW_WALLETS), address_counts, as_of
        )
        wallet_write = raw.prepare(Upsert(RAW_WALLETS, wallets), keep=["is_new"])
        writes = (
            transaction_write,
            wallet_write,
            Replace(DISCOVERED_WALLETS, wallet_write.rows),
            *build_quarantine_writes(items),
        )
        raw.commit(*writes, marks=marks)
        report = CrawlReport(
            _count_outcomes(items),
            transaction_write.rows.count(),
            address_counts.count(),
        )
    log.info("%s", report)
    return report


def _count_outcomes(items: DataFrame) -> dict[str, int]:
    return dict(decode.get_item_responses(items).groupBy("outcome").count().collect())
