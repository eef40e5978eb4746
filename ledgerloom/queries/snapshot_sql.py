"""Shared DuckDB SQL fragments, mostly common table expressions (CTEs)."""

RUN_TIME = "TIMESTAMP '2024-04-01'"
CURSOR = "(SELECT synced_at FROM sync_state WHERE state_id = 'last_sync')"
TRANSFER_COLUMNS = """wallet_address, from_address, to_address, value_eth, gas_used, gas_price,
    block_number, is_error"""


def staged(name: str = "staged", predicate: str = "true") -> str:
    """Build a CTE with the latest loaded row per hash among warehouse rows matching `predicate`."""
    return f"""{name} AS (
    SELECT id AS transaction_id, hash AS transaction_hash, lower(wallet_address) AS wallet_address,
        lower(from_address) AS from_address, lower(to_address) AS to_address, value_eth, gas_used,
        gas_price, block_number, is_error, tx_timestamp AS transaction_timestamp, loaded_at
    FROM dwh_transactions WHERE {predicate}
    QUALIFY row_number() OVER (
        PARTITION BY hash ORDER BY coalesce(loaded_at, TIMESTAMP '1970-01-01') DESC, id DESC) = 1
)"""


def wei_to_eth(wei: str) -> str:
    """Build SQL to convert integer wei to exact ETH. DuckDB would divide decimals as doubles."""
    digits = f"lpad(abs(({wei})::HUGEINT)::VARCHAR, 38, '0')"
    sign = f"if(({wei})::HUGEINT < 0, '-', '')"
    return f"({sign} || {digits}[1:20] || '.' || {digits}[21:38])::DECIMAL(38,18)"


def new_id_sql(key: str, target_table: str) -> str:
    """Build SQL for the id that a merge assigns to an inserted row, based on its key."""
    hash_bucket = f"('0x' || md5({key})[1:4])::BIGINT"
    row_index = f"row_number() OVER (PARTITION BY {hash_bucket} ORDER BY {key}) - 1"
    return f"(SELECT coalesce(max(id), 0) FROM {target_table}) + 1 + ({row_index}) * 65536 + {hash_bucket}"


STAGED = staged()

WALLET_TRANSACTIONS = f"""{STAGED}, owned AS (
    SELECT *, transaction_timestamp::DATE AS day FROM staged
    WHERE wallet_address IS NOT NULL AND transaction_timestamp IS NOT NULL
)"""

CURRENT_TRANSACTIONS = """current_transactions AS (
    SELECT * FROM raw_transactions WHERE hash <> ''
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY hash)
)"""

CURRENT_WALLETS = """current_wallets AS (
    SELECT * FROM raw_wallets WHERE address <> ''
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY address)
)"""

CLEANED_ADDRESS = r"""lower(regexp_replace(
    address, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))"""

WATCHED = f"""watched AS (
    SELECT DISTINCT cleaned AS address FROM (SELECT {CLEANED_ADDRESS} AS cleaned FROM raw_wallets)
    WHERE starts_with(cleaned, '0x') AND length(cleaned) = 42
)"""
