"""DuckDB SQL equivalents of the warehouse queries."""

from ledgerloom.queries.ingest_sql import (
    COUNTED_WALLETS,
    INGESTED,
    NATIVE_TRANSFERS,
    PAGES,
)
from ledgerloom.queries.snapshot_sql import (
    CURSOR,
    RUN_TIME,
    TRANSFER_COLUMNS,
    WATCHED,
    new_id_sql,
)

ACCEPTED_TRANSACTION = """coalesce(length(hash) BETWEEN 1 AND 66 AND greatest(
    length(wallet_address), length(from_address), length(to_address), 0) <= 42, false)"""
_ACCEPTED_WALLET = "coalesce(length(address) BETWEEN 1 AND 42, false)"


def _after_cursor_sql(column: str) -> str:
    return f"({CURSOR} IS NULL OR {column} > {CURSOR})"


def merged_transactions(source: str) -> str:
    """Build CTEs for the warehouse transactions after merging in the `source` relation."""
    return f"""transaction_offers AS (
    SELECT * REPLACE (coalesce(is_error, false) AS is_error) FROM {source}
    WHERE {ACCEPTED_TRANSACTION} QUALIFY doc_id = min(doc_id) OVER (PARTITION BY hash)
), merged_transactions AS (
    SELECT hash, id AS prior_id, id, {TRANSFER_COLUMNS}, tx_timestamp,
        if(hash IN (SELECT hash FROM transaction_offers), {RUN_TIME}, loaded_at) AS loaded_at
    FROM main.dwh_transactions
    UNION ALL
    SELECT hash, NULL, {new_id_sql("hash", "main.dwh_transactions")}, {TRANSFER_COLUMNS}, tx_timestamp,
        {RUN_TIME}
    FROM transaction_offers ANTI JOIN main.dwh_transactions USING (hash)
)"""


def merged_wallets(source: str) -> str:
    """Build CTEs for the warehouse wallets after merging in the `source` relation."""
    return f"""wallet_offers AS (
    SELECT * REPLACE (coalesce(transaction_count, 0) AS transaction_count) FROM {source}
    WHERE {_ACCEPTED_WALLET} QUALIFY doc_id = min(doc_id) OVER (PARTITION BY address)
), merged_wallets AS (
    SELECT address, id AS prior_id, id, transaction_count, added_at, last_updated, loaded_at
    FROM main.dwh_wallets ANTI JOIN wallet_offers USING (address)
    UNION ALL
    SELECT address, id, id, o.transaction_count, w.added_at, o.last_updated, {RUN_TIME}
    FROM main.dwh_wallets w JOIN wallet_offers o USING (address)
    UNION ALL
    SELECT address, NULL, {new_id_sql("address", "main.dwh_wallets")}, transaction_count, added_at,
        last_updated, {RUN_TIME}
    FROM wallet_offers ANTI JOIN main.dwh_wallets USING (address)
)"""


INCREMENTAL_SYNC = f"""
WITH {merged_transactions(f"(FROM raw_transactions WHERE {_after_cursor_sql('fetched_at')})")}
SELECT * FROM merged_transactions
"""

FULL_RELOAD = (
    f"WITH {merged_transactions('raw_transactions')} SELECT * FROM merged_transactions"
)

MERGE_WALLETS = f"WITH {merged_wallets('raw_wallets')} SELECT * FROM merged_wallets"

FETCH_AND_SYNC_CYCLE = f"""
WITH {WATCHED}, explorer_responses AS (
    SELECT * FROM main.explorer_responses WHERE lower(wallet_address) IN (FROM watched)
), {PAGES}, {NATIVE_TRANSFERS}, {INGESTED}, {COUNTED_WALLETS},
new_documents AS (SELECT *, hash AS doc_id FROM ingested WHERE {_after_cursor_sql("fetched_at")}),
new_wallets AS (
    SELECT *, address AS doc_id FROM counted_wallets WHERE {_after_cursor_sql("last_updated")}
), {merged_transactions("new_documents")}, {merged_wallets("new_wallets")}
SELECT (SELECT count(*) FROM watched) AS wallets_triggered,
    (SELECT count(*) FROM wallet_offers) AS wallets_loaded,
    (SELECT count(*) FROM transaction_offers) AS transactions_loaded,
    (SELECT count(*) FROM merged_wallets) AS total_wallets, count(*) AS total_transactions,
    coalesce(round(sum(value_eth), 4), 0)::DECIMAL(38,4) AS total_volume_eth,
    coalesce(avg(value_eth), 0)::DECIMAL(38,6) AS avg_value_eth,
    count(DISTINCT wallet_address) AS unique_wallets,
    count(*) FILTER (loaded_at > {RUN_TIME} - INTERVAL 5 MINUTE) AS recently_loaded
FROM merged_transactions
"""

WAREHOUSE_REJECTS = """
WITH fields AS (
    SELECT 'raw_transactions' AS source_table, doc_id, unnest([1, 2, 3, 4]) AS place,
        unnest(['hash', 'wallet_address', 'from_address', 'to_address']) AS column_name,
        unnest([hash, wallet_address, from_address, to_address]) AS bad_value
    FROM raw_transactions
    UNION ALL SELECT 'raw_wallets', doc_id, 1, 'address', address FROM raw_wallets
)
SELECT source_table, doc_id, if(bad_value <> '', 'too_long', 'missing_key') AS reason, column_name,
    bad_value
FROM fields
WHERE (place = 1 AND coalesce(bad_value, '') = '')
    OR length(bad_value) > if(column_name = 'hash', 66, 42)
QUALIFY place = min(place) OVER (PARTITION BY source_table, doc_id)
"""

LOAD_METRICS = f"""
WITH documents AS (
    SELECT 'raw_transactions' AS source_table, hash AS business_key, fetched_at AS written_at,
        {_after_cursor_sql("fetched_at")} AS is_new, {ACCEPTED_TRANSACTION} AS accepted,
        hash IN (SELECT hash FROM dwh_transactions) AS known
    FROM raw_transactions
    UNION ALL
    SELECT 'raw_wallets', address, last_updated, {_after_cursor_sql("last_updated")}, {_ACCEPTED_WALLET},
        address IN (SELECT address FROM dwh_wallets)
    FROM raw_wallets
)
SELECT source_table, count(accepted) AS source_rows, count(*) FILTER (is_new) AS extracted,
    count(*) FILTER (is_new AND NOT accepted) AS rejected,
    count(*) FILTER (is_new AND accepted) AS loaded,
    count(DISTINCT business_key) FILTER (is_new AND accepted AND NOT known) AS inserted,
    count(DISTINCT business_key) FILTER (is_new AND accepted AND known) AS matched,
    greatest({CURSOR}, (SELECT max(written_at) FROM documents WHERE is_new)) AS next_cursor
FROM (SELECT unnest(['raw_wallets', 'raw_transactions']) AS source_table)
    LEFT JOIN documents USING (source_table)
GROUP BY source_table
"""

RELATIONAL_BATCH_LOAD = """
SELECT * FROM dwh_transactions QUALIFY id = min(id) OVER (PARTITION BY hash)
"""

WALLET_STATS = """
SELECT address, transaction_count, count(t.id) AS actual_tx_count,
    coalesce(sum(value_eth) FILTER (from_address = address), 0) AS total_sent_eth,
    coalesce(sum(value_eth) FILTER (to_address = address), 0) AS total_received_eth
FROM dwh_wallets w LEFT JOIN dwh_transactions t ON wallet_address = address
GROUP BY w.id, address, transaction_count
"""

OVERALL_STATS = """
SELECT (SELECT count(*) FROM dwh_wallets) AS total_wallets, count(*) AS total_transactions,
    coalesce(sum(value_eth), 0) AS total_volume_eth,
    coalesce(avg(value_eth), 0) AS avg_transaction_eth
FROM dwh_transactions
"""

LOAD_STATISTICS = """
WITH measured AS (
    SELECT (SELECT count(*) FROM dwh_wallets) AS total_wallets, count(*) AS total_transactions,
        count(DISTINCT wallet_address) AS unique_wallets,
        round(sum(value_eth), 4)::DECIMAL(38,4) AS volume, avg(value_eth) AS average,
        count(*) FILTER (
            loaded_at > (SELECT max(loaded_at) FROM dwh_transactions) - INTERVAL 5 MINUTE) AS fresh
    FROM dwh_transactions
)
SELECT 'sync' AS report, total_wallets, total_transactions, unique_wallets,
    coalesce(volume, 0) AS total_volume_eth, coalesce(average, 0)::DECIMAL(38,6) AS avg_value_eth,
    fresh AS recently_loaded
FROM measured
UNION ALL
SELECT 'reload', total_wallets, total_transactions, unique_wallets, volume,
    average::DECIMAL(36,4)::DECIMAL(38,6), NULL
FROM measured
"""

TOP_WALLETS = """
SELECT (row_number() OVER (
        ORDER BY sum(value_eth) DESC NULLS FIRST, wallet_address NULLS LAST
    ))::INTEGER AS volume_rank,
    wallet_address, count(*) AS tx_count, sum(value_eth) AS total_volume
FROM dwh_transactions GROUP BY wallet_address QUALIFY volume_rank <= 10
"""

AMOUNTS_TO_WEI = """
SELECT id, replace(value_eth::VARCHAR, '.', '')::DECIMAL(38,0) AS value_wei,
    value_eth AS restored_eth
FROM dwh_transactions
"""

ADD_SURROGATE_KEY = """
SELECT id,
    sha256(coalesce(strlen(wallet_address) || ':' || wallet_address, '-')
        || coalesce(strlen(from_address) || ':' || from_address, '-')
        || coalesce(strlen(to_address) || ':' || to_address, '-')) AS surrogate_key,
    min(id) OVER (PARTITION BY wallet_address, from_address, to_address) AS first_id
FROM dwh_transactions
"""
