"""DuckDB SQL equivalents of the raw store queries."""

from ledgerloom.queries.snapshot_sql import (
    CLEANED_ADDRESS,
    CURRENT_TRANSACTIONS,
    TRANSFER_COLUMNS,
)

REGISTER_WALLETS = """
WITH requests AS (
    SELECT DISTINCT request_id, lower(address) AS address, requested_at,
        starts_with(lower(address), '0x') AND length(lower(address)) = 42 AS accepted
    FROM wallet_requests WHERE route = 'register'
)
SELECT request_id, address,
    CASE WHEN accepted IS NOT TRUE THEN 'rejected'
        WHEN address IN (SELECT address FROM raw_wallets) THEN 'existing'
        WHEN row_number() OVER (PARTITION BY address ORDER BY requested_at, request_id) > 1
            THEN 'existing'
        ELSE 'new' END AS outcome,
    CASE WHEN accepted THEN max(requested_at) OVER (PARTITION BY address) END AS stored_added_at
FROM requests
"""

LOOKUP_WALLETS = """
SELECT DISTINCT request_id, w.*
FROM wallet_requests r JOIN raw_wallets w ON w.address = lower(r.address)
WHERE route = 'lookup'
QUALIFY doc_id = min(doc_id) OVER (PARTITION BY w.address)
"""

VALIDATE_ADDRESSES = f"""
SELECT DISTINCT request_id,
    CASE WHEN starts_with(cleaned, '0x') AND length(cleaned) = 42 THEN cleaned END
        AS normalized_address,
    CASE WHEN regexp_full_match(address, '0x[0-9a-fA-F]{{40}}') THEN address END
        AS validated_address
FROM (SELECT *, {CLEANED_ADDRESS} AS cleaned FROM wallet_requests)
"""

MONITORED_WALLETS = f"""
WITH listed AS (SELECT address FROM raw_wallets ORDER BY address NULLS LAST LIMIT 1000)
SELECT cleaned AS address, (row_number() OVER (ORDER BY cleaned))::INTEGER AS list_position
FROM (SELECT DISTINCT {CLEANED_ADDRESS} AS cleaned FROM listed)
WHERE starts_with(cleaned, '0x') AND length(cleaned) = 42
QUALIFY list_position <= 100
"""

LIST_WALLETS = """
SELECT row_number() OVER (ORDER BY address NULLS LAST, doc_id) AS list_position, *,
    count(*) OVER () AS total_count
FROM raw_wallets QUALIFY list_position <= 100
"""

PAGE_TRANSACTIONS = f"""
SELECT row_number() OVER (ORDER BY hash NULLS LAST, doc_id) AS list_position, doc_id, hash,
    {TRANSFER_COLUMNS}, tx_timestamp, fetched_at, count(*) OVER () AS total_count
FROM raw_transactions QUALIFY list_position BETWEEN 201 AND 300
"""

ADDRESS_PARTICIPATION = f"""
WITH {CURRENT_TRANSACTIONS}, ends AS (
    SELECT hash, from_address AS address, true AS sends FROM current_transactions
    UNION ALL SELECT hash, to_address, false FROM current_transactions
)
SELECT address, count(DISTINCT hash) AS transaction_count,
    count(*) FILTER (sends) AS sent_count, count(*) FILTER (NOT sends) AS received_count
FROM ends WHERE length(address) = 42 GROUP BY ALL
"""

RAW_VOLUME_STATS = """
SELECT (SELECT count(*) FROM raw_wallets) AS wallets_count, count(*) AS transactions_count,
    CASE WHEN count(*) > 0 THEN coalesce(sum(value_eth), 0) END AS total_volume_eth,
    avg(value_eth) AS avg_value_eth, max(value_eth) AS max_value_eth
FROM raw_transactions
"""


def _format_iso_timestamp(column: str) -> str:
    return f"replace(strftime({column}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS {column}"


EXPORT_RAW_DOCUMENTS = f"""
SELECT doc_id, hash, wallet_address, from_address, to_address, value_eth::VARCHAR AS value_eth,
    value_wei::VARCHAR AS value_wei, value_raw, gas_used, gas_price, block_number, is_error,
    {_format_iso_timestamp("tx_timestamp")}, {_format_iso_timestamp("fetched_at")}, token_name, token_symbol, contract_address
FROM raw_transactions
"""

ENSURE_WALLETS = """
SELECT lower(address) AS address, 0 AS transaction_count, min(requested_at) AS added_at,
    min(requested_at) AS last_updated, NULL::DOUBLE AS balance_eth
FROM wallet_requests r
WHERE route = 'fetch' AND address <> ''
    AND NOT EXISTS (SELECT 1 FROM raw_wallets w WHERE w.address = lower(r.address))
GROUP BY lower(address)
"""
