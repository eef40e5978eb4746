"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from ledgerloom.queries.ingest_sql import LENIENT_TRANSFERS, NATIVE_TRANSFERS, PAGES
from ledgerloom.queries.marts_sql import DAILY_SUMMARY, WALLET_MARTS
from ledgerloom.queries.snapshot_sql import CURRENT_WALLETS
from ledgerloom.queries.warehouse_sql import merged_transactions

STREAM_INGEST = f"""
WITH {PAGES}, {NATIVE_TRANSFERS}, {LENIENT_TRANSFERS}
SELECT response_id, item_index, api_action, hash, wallet_address, from_address, to_address, amount,
    gas_used, gas_price, block_number, is_error, tx_timestamp, token_symbol, contract_address,
    fetched_at
FROM (
    SELECT *, 'txlist' AS api_action, value_eth AS amount FROM native_transfers
    UNION ALL BY NAME SELECT * FROM lenient_transfers WHERE api_action = 'tokentx'
)
"""

STREAM_FETCH_HEALTH = f"""
WITH {PAGES}
SELECT date_trunc('hour', fetched_at) AS hour_start, api_action, count(*) AS responses,
    count(*) FILTER (outcome = 'ok') AS succeeded,
    count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
    count(*) FILTER (outcome = 'error') AS errors,
    count(*) FILTER (outcome = 'unreadable') AS unreadable, sum(item_count)::BIGINT AS item_count
FROM pages GROUP BY ALL
"""

STREAM_WALLET_REGISTRY = f"""
WITH {CURRENT_WALLETS}, registered AS (
    SELECT lower(address) AS address, max(requested_at) AS moment FROM wallet_requests
    WHERE route = 'register' AND starts_with(lower(address), '0x') AND length(lower(address)) = 42
    GROUP BY 1
), fetched AS (
    SELECT lower(address) AS address, min(requested_at) AS moment FROM wallet_requests
    WHERE route = 'fetch' AND address <> '' GROUP BY 1
)
SELECT * EXCLUDE (doc_id) FROM current_wallets ANTI JOIN registered USING (address)
UNION ALL SELECT address, 0, moment, moment, 0 FROM registered
UNION ALL SELECT address, 0, moment, moment, NULL
FROM fetched ANTI JOIN registered USING (address) ANTI JOIN current_wallets USING (address)
"""

STREAM_SYNC = f"""
WITH {merged_transactions("raw_transactions")}
SELECT * EXCLUDE (loaded_at), hash IN (SELECT hash FROM transaction_offers) AS synced
FROM merged_transactions
"""

STREAM_MARTS = f"SELECT * EXCLUDE (updated_at) FROM ({DAILY_SUMMARY})"

STREAM_WALLET_ACTIVITY = f"""
WITH {WALLET_MARTS}
SELECT wallet_id, wallet_address, actual_tx_count, total_sent_eth, total_received_eth,
    net_balance_eth, last_transaction_at
FROM activity
"""
