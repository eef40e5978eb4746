"""DuckDB SQL equivalents of the staging, timeline and mart queries."""

from ledgerloom.queries.snapshot_sql import RUN_TIME, STAGED, staged
from ledgerloom.queries.warehouse_sql import merged_transactions, merged_wallets

_LAST_BUILD = "TIMESTAMP '2024-03-01 12:00:00'"
_LAST_REPAIR = "TIMESTAMP '2024-03-23 12:00:00'"
_TIME_ORDER = """PARTITION BY wallet_address
    ORDER BY transaction_timestamp NULLS LAST, transaction_id"""


def summary(name: str, rows: str, built_at: str) -> str:
    """Build a CTE called `name` that aggregates the staged relation `rows` by date."""
    return f"""{name} AS (
    SELECT transaction_timestamp::DATE AS transaction_date, count(*) AS transaction_count,
        count(DISTINCT wallet_address) AS unique_wallets,
        count(DISTINCT from_address) AS unique_senders,
        count(DISTINCT to_address) AS unique_receivers, sum(value_eth) AS total_volume_eth,
        avg(value_eth) AS avg_transaction_value_eth,
        count(*) FILTER (is_error) AS failed_transactions,
        count(*) FILTER (is_error IS NOT TRUE) AS successful_transactions,
        ((20000 * count(*) FILTER (is_error) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5,2)
            AS failure_rate_pct,
        sum(gas_used)::BIGINT AS total_gas_used, avg(gas_used) AS avg_gas_used,
        {built_at} AS updated_at
    FROM {rows} WHERE transaction_timestamp IS NOT NULL GROUP BY 1
)"""


WALLET_MARTS = f"""{STAGED}, staged_wallets AS (
    SELECT id AS wallet_id, lower(address) AS wallet_address, transaction_count, added_at,
        last_updated, loaded_at
    FROM dwh_wallets
), activity AS (
    SELECT wallet_id, w.wallet_address, transaction_count AS expected_tx_count,
        count(transaction_id) AS actual_tx_count,
        sum(if(from_address = w.wallet_address, value_eth, 0)) AS total_sent_eth,
        sum(if(to_address = w.wallet_address, value_eth, 0)) AS total_received_eth,
        sum(value_eth) AS total_volume_eth, total_received_eth - total_sent_eth AS net_balance_eth,
        min(transaction_timestamp) AS first_transaction_at,
        max(transaction_timestamp) AS last_transaction_at, actual_tx_count > 0 AS is_active,
        {RUN_TIME} AS updated_at
    FROM staged_wallets w LEFT JOIN staged s ON s.wallet_address = w.wallet_address
    GROUP BY 1, 2, 3
), dimension AS (
    SELECT w.*, actual_tx_count, total_sent_eth, total_received_eth, net_balance_eth, is_active,
        first_transaction_at, last_transaction_at
    FROM staged_wallets w JOIN activity USING (wallet_id)
)"""

STAGE_WALLETS = f"WITH {WALLET_MARTS} SELECT * FROM staged_wallets"

STAGE_TRANSACTIONS = f"WITH {STAGED} SELECT * FROM staged"

TRANSACTION_TIMELINE = f"""
WITH {STAGED}
SELECT *, if(value_eth > 0, value_eth, 0) AS value_eth_sanitized,
    sum(if(value_eth > 0, value_eth, 0)) OVER ({_TIME_ORDER}) AS cumulative_volume_eth,
    row_number() OVER (PARTITION BY wallet_address
        ORDER BY transaction_timestamp DESC NULLS FIRST, transaction_id DESC) AS txn_rank_desc,
    lag(transaction_timestamp) OVER ({_TIME_ORDER}) AS prev_tx_timestamp
FROM staged
"""

RAW_RUNNING_VOLUME = f"""
WITH {STAGED}
SELECT transaction_id, wallet_address, transaction_timestamp,
    sum(value_eth) OVER ({_TIME_ORDER}) AS cumulative_volume_eth,
    lag(transaction_timestamp) OVER ({_TIME_ORDER}) AS prev_tx_timestamp
FROM staged
"""

WALLET_ACTIVITY = f"WITH {WALLET_MARTS} SELECT * FROM activity"

WALLET_DIMENSION = f"WITH {WALLET_MARTS} SELECT * FROM dimension"

DAILY_SUMMARY = (
    f"WITH {STAGED}, {summary('summary', 'staged', RUN_TIME)} SELECT * FROM summary"
)


def _initial_and_incremental_sql(initial_build_at: str) -> str:
    return f"""{staged("staged_then", f"loaded_at <= {initial_build_at}")}, {STAGED},
{summary("summary_then", "staged_then", initial_build_at)}, {summary("summary", "staged", RUN_TIME)}"""


REFRESH_DAILY_SUMMARY = f"""
WITH {_initial_and_incremental_sql(_LAST_BUILD)}, refreshed AS (
    SELECT * FROM summary WHERE transaction_date
        >= (SELECT coalesce(max(transaction_date), DATE '1970-01-01') FROM summary_then)
)
SELECT * FROM summary_then ANTI JOIN refreshed USING (transaction_date)
UNION ALL SELECT * FROM refreshed
"""

REPAIR_DAILY_SUMMARY = f"""
WITH {_initial_and_incremental_sql(_LAST_REPAIR)}, touched AS (
    SELECT transaction_timestamp::DATE AS transaction_date
    FROM (FROM staged_then UNION ALL FROM staged) GROUP BY 1, transaction_id HAVING count(*) = 1
)
SELECT * FROM summary_then ANTI JOIN touched USING (transaction_date)
UNION ALL SELECT * FROM summary SEMI JOIN touched USING (transaction_date)
"""

APPEND_NEW_TRANSACTIONS = f"""
WITH {_initial_and_incremental_sql(_LAST_BUILD)}
SELECT *, {_LAST_BUILD} AS updated_at FROM staged_then
UNION ALL
SELECT *, {RUN_TIME} FROM staged
WHERE transaction_id > (SELECT coalesce(max(transaction_id), 0) FROM staged_then)
"""

BUILD_MARTS = f"""
WITH {WALLET_MARTS}, {summary("summary", "staged", RUN_TIME)}, measured AS (
    SELECT ['stg_transactions', 'ods_transactions', 'transactions_append'] AS models,
        ['view', 'view', 'incremental'] AS kinds, count(*) AS row_count,
        sum(value_eth) AS control_total
    FROM staged
    UNION ALL SELECT ['stg_wallets', 'ods_wallets'], ['view', 'view'], count(*), NULL
    FROM staged_wallets
    UNION ALL SELECT ['int_wallet_transactions', 'fct_wallet_activity'], ['view', 'table'],
        count(*), sum(total_volume_eth)
    FROM activity
    UNION ALL SELECT ['dim_wallets'], ['table'], count(*), sum(net_balance_eth) FROM dimension
    UNION ALL SELECT ['int_daily_transactions', 'daily_transaction_summary'],
        ['view', 'incremental'], count(*), sum(total_volume_eth)
    FROM summary
)
SELECT unnest(models) AS model, unnest(kinds) AS kind, row_count, control_total FROM measured
"""

RELOAD_AND_REBUILD_MARTS = f"""
WITH {merged_transactions("raw_transactions")}, {merged_wallets("raw_wallets")},
dwh_transactions AS (FROM merged_transactions), dwh_wallets AS (FROM merged_wallets), {WALLET_MARTS}
SELECT address, dimension.* FROM dimension JOIN merged_wallets ON id = wallet_id
"""
