"""Schemas for all stored tables. Timestamps are `timestamp_ntz` values interpreted as UTC."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

TIME = "timestamp_ntz"
AMOUNT = "decimal(38,18)"
WEI = "decimal(38,0)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types and, for tables that are upserted, the primary key.

    Files are `sorted_by` the columns that jobs filter on, so scans can skip most files.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    def conform(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Select and cast the schema's columns in declared order, followed by `extra_columns`."""
        casts = (
            f"cast(`{name}` as {dtype}) as `{name}`"
            for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts, *extra_columns)


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


# Transfer columns shared by all layers, excluding the hash and timestamp.
TRANSFER_COLUMNS = {
    "wallet_address": "string",
    "from_address": "string",
    "to_address": "string",
    "value_eth": AMOUNT,
    "gas_used": "bigint",
    "gas_price": "bigint",
    "block_number": "bigint",
    "is_error": "boolean",
}
ADDRESS_COLUMNS = ("wallet_address", "from_address", "to_address")
WALLET_COLUMNS = {"transaction_count": "int", "added_at": TIME, "last_updated": TIME}
RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "wallet_address": "string",
    "api_action": "string",
    "fetched_at": TIME,
}

# Landing tables.

EXPLORER_RESPONSES = Table("explorer_responses", {**RESPONSE_COLUMNS, "body": "string"})
BACKFILL_RESPONSES = Table(
    "backfill_responses",
    RESPONSE_COLUMNS
    | {
        "start_block": "bigint",
        "end_block": "bigint",
        "page_number": "int",
        "body": "string",
    },
)
WALLET_REQUESTS = Table(
    "wallet_requests",
    {
        "request_id": "bigint",
        "route": "string",
        "address": "string",
        "requested_at": TIME,
    },
)
DOCUMENT_DUMP = Table(
    "document_dump", {"line_id": "bigint", "doc_kind": "string", "json_text": "string"}
)
MONITOR_RUNS = Table(
    "monitor_runs", {"run_id": "bigint", "started_at": TIME}, key=("run_id",)
)

# Raw document store. Multiple documents may share the same hash or address.

RAW_TRANSACTIONS = Table(
    "raw_transactions",
    {
        "doc_id": "string",
        "hash": "string",
        **TRANSFER_COLUMNS,
        "tx_timestamp": TIME,
        "fetched_at": TIME,
        "value_wei": WEI,
        "value_raw": "string",
        "token_name": "string",
        "token_symbol": "string",
        "contract_address": "string",
    },
    key=("doc_id",),
    sorted_by=("fetched_at",),
)
RAW_WALLETS = Table(
    "raw_wallets",
    {
        "doc_id": "string",
        "address": "string",
        **WALLET_COLUMNS,
        "balance_eth": "double",
    },
    key=("doc_id",),
)

# Warehouse tables.

DWH_TRANSACTIONS = Table(
    "dwh_transactions",
    {
        "id": "bigint",
        "hash": "string",
        **TRANSFER_COLUMNS,
        "tx_timestamp": TIME,
        "loaded_at": TIME,
    },
    key=("id",),
    sorted_by=("loaded_at", "tx_timestamp"),
)
DWH_WALLETS = Table(
    "dwh_wallets",
    {"id": "bigint", "address": "string", **WALLET_COLUMNS, "loaded_at": TIME},
    key=("id",),
)
SYNC_STATE = Table(
    "sync_state", {"state_id": "string", "synced_at": TIME}, key=("state_id",)
)

# Quarantine tables. The keys make reruns idempotent, so each rejection is recorded once.

FAILED_RESPONSES = Table(
    "failed_responses",
    {**RESPONSE_COLUMNS, "outcome": "string", "error_message": "string"},
    key=("response_id",),
)
MALFORMED_ITEMS = Table(
    "unsound_items",
    {**RESPONSE_COLUMNS, "item_index": "int", "reason": "string", "item": "string"},
    key=("response_id", "item_index"),
)
REJECTED_DOCUMENTS = Table(
    "refused_documents",
    {
        "source_table": "string",
        "doc_id": "string",
        "reason": "string",
        "column_name": "string",
        "bad_value": "string",
        "document": "string",
    },
    key=("source_table", "doc_id"),
)

# Data marts.

STAGED_TRANSACTION_COLUMNS = {
    "transaction_id": "bigint",
    "transaction_hash": "string",
    **TRANSFER_COLUMNS,
    "transaction_timestamp": TIME,
    "loaded_at": TIME,
}
WALLET_ACTIVITY = Table(
    "fct_wallet_activity",
    {
        "wallet_id": "bigint",
        "wallet_address": "string",
        "expected_tx_count": "int",
        "actual_tx_count": "bigint",
        "total_sent_eth": AMOUNT,
        "total_received_eth": AMOUNT,
        "total_volume_eth": AMOUNT,
        "net_balance_eth": AMOUNT,
        "first_transaction_at": TIME,
        "last_transaction_at": TIME,
        "is_active": "boolean",
        "updated_at": TIME,
    },
    key=("wallet_id",),
)
WALLET_DIMENSION = Table(
    "dim_wallets",
    {
        "wallet_id": "bigint",
        "wallet_address": "string",
        **WALLET_COLUMNS,
        "loaded_at": TIME,
        "actual_tx_count": "bigint",
        "total_sent_eth": AMOUNT,
        "total_received_eth": AMOUNT,
        "net_balance_eth": AMOUNT,
        "is_active": "boolean",
        "first_transaction_at": TIME,
        "last_transaction_at": TIME,
    },
)
DAILY_SUMMARY = Table(
    "daily_transaction_summary",
    {
        "transaction_date": "date",
        "transaction_count": "bigint",
        "unique_wallets": "bigint",
        "unique_senders": "bigint",
        "unique_receivers": "bigint",
        "total_volume_eth": AMOUNT,
        "avg_transaction_value_eth": "double",
        "failed_transactions": "bigint",
        "successful_transactions": "bigint",
        "failure_rate_pct": "decimal(5,2)",
        "total_gas_used": "bigint",
        "avg_gas_used": "double",
        "updated_at": TIME,
    },
    key=("transaction_date",),
)
TRANSACTIONS_APPEND = Table(
    "transactions_append", {**STAGED_TRANSACTION_COLUMNS, "updated_at": TIME}
)
