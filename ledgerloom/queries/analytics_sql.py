"""DuckDB SQL reference implementations of the exact analytics queries."""

from ledgerloom.queries.ingest_sql import LENIENT_TRANSFERS, PAGES
from ledgerloom.queries.snapshot_sql import WALLET_TRANSACTIONS, STAGED, wei_to_eth

_SENDS = "from_address = wallet_address"
_RECEIVES = "to_address = wallet_address"
_SANITIZED = "if(value_eth > 0, value_eth, 0)"
_FEE = "gas_used::HUGEINT * gas_price"

TWO_SIDED_WALLET_FLOWS = f"""
WITH {STAGED}, ends AS (
    SELECT * REPLACE (from_address AS wallet_address) FROM staged
    UNION SELECT * REPLACE (to_address AS wallet_address) FROM staged
), flows AS (
    SELECT id AS wallet_id, lower(address) AS address, count(transaction_id) AS transfer_count,
        coalesce(sum({_SANITIZED}) FILTER ({_SENDS} AND is_error IS NOT TRUE), 0) AS sent_eth,
        coalesce(sum({_SANITIZED}) FILTER ({_RECEIVES} AND is_error IS NOT TRUE), 0)
            AS received_eth,
        coalesce(sum({_FEE}) FILTER ({_SENDS}), 0) AS fees
    FROM dwh_wallets LEFT JOIN ends ON wallet_address = lower(address) GROUP BY 1, 2
)
SELECT wallet_id, address AS wallet_address, transfer_count, sent_eth, received_eth,
    {wei_to_eth("fees")} AS fees_eth, received_eth - sent_eth - fees_eth AS net_eth
FROM flows
"""

DAILY_WALLET_BALANCES = f"""
WITH {WALLET_TRANSACTIONS}, calendar AS (
    SELECT wallet_address, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM owned GROUP BY wallet_address
), flows AS (
    SELECT wallet_address, day AS balance_date, count(transaction_id) AS transaction_count,
        coalesce(sum(value_eth) FILTER ({_SENDS}), 0) AS sent_eth,
        coalesce(sum(value_eth) FILTER ({_RECEIVES}), 0) AS received_eth
    FROM calendar LEFT JOIN owned USING (wallet_address, day) GROUP BY ALL
)
SELECT *, sum(received_eth - sent_eth) OVER (PARTITION BY wallet_address ORDER BY balance_date)
    AS net_balance_eth
FROM flows
"""

TOP_COUNTERPARTIES = f"""
WITH {STAGED}, pairs AS (
    SELECT wallet_address, if({_SENDS}, to_address, from_address) AS counterparty,
        count(*) AS transfer_count, coalesce(sum({_SANITIZED}) FILTER ({_SENDS}), 0) AS sent_eth,
        coalesce(sum({_SANITIZED}) FILTER ({_RECEIVES}), 0) AS received_eth
    FROM staged WHERE from_address <> '' AND to_address <> '' AND ({_SENDS}) <> ({_RECEIVES})
    GROUP BY ALL
)
SELECT wallet_address, (row_number() OVER (PARTITION BY wallet_address
        ORDER BY sent_eth + received_eth DESC, counterparty))::INTEGER AS counterparty_rank,
    * EXCLUDE (wallet_address)
FROM pairs QUALIFY counterparty_rank <= 5
"""


def _token_total_sql(side: str) -> str:
    """Build SQL for a wallet's token total, which is null if an approximate sum shows overflow."""
    return f"""CASE WHEN any_value(rough_{side}) < 1e20
        THEN sum(if(rough_{side} < 1e20, {side}, 0)) END AS {side}_amount"""


WALLET_TOKEN_FLOWS = f"""
WITH {PAGES}, {LENIENT_TRANSFERS}, transfers AS (
    SELECT wallet_address, lower(contract_address) AS contract_address, amount,
        coalesce(if({_SENDS}, amount, 0), 0) AS sent,
        coalesce(if({_RECEIVES}, amount, 0), 0) AS received
    FROM lenient_transfers WHERE api_action = 'tokentx' AND contract_address <> ''
    QUALIFY row_number() OVER (
        PARTITION BY wallet_address, lower(contract_address), hash, from_address, to_address,
            value_raw
        ORDER BY fetched_at DESC, response_id DESC, item_index DESC) = 1
), sized AS (
    SELECT *, sum(sent::DOUBLE) OVER token AS rough_sent,
        sum(received::DOUBLE) OVER token AS rough_received
    FROM transfers WINDOW token AS (PARTITION BY wallet_address, contract_address)
)
SELECT wallet_address, contract_address, count(*) AS transfer_count,
    count(*) - count(amount) AS oversized_count, {_token_total_sql("sent")}, {_token_total_sql("received")},
    received_amount - sent_amount AS net_amount
FROM sized GROUP BY 1, 2
"""

DAILY_GAS_FEES = f"""
WITH {STAGED}, days AS (
    SELECT transaction_timestamp::DATE AS transaction_date, count(*) AS priced_transactions,
        sum({_FEE}) AS fees, coalesce(sum({_FEE}) FILTER (is_error), 0) AS wasted,
        sum(gas_used) AS gas, list(gas_price ORDER BY gas_price) AS prices
    FROM staged WHERE transaction_timestamp IS NOT NULL AND {_FEE} IS NOT NULL GROUP BY 1
)
SELECT transaction_date, priced_transactions, {wei_to_eth("fees")} AS total_fee_eth,
    {wei_to_eth("wasted")} AS failed_fee_eth, fees / nullif(gas, 0) / 1e9 AS weighted_price_gwei,
    prices[(priced_transactions + 1) // 2] AS median_gas_price
FROM days
"""

LATEST_WALLET_TRANSACTIONS = f"""
WITH {STAGED}
SELECT wallet_address, row_number() OVER (PARTITION BY wallet_address
        ORDER BY transaction_timestamp DESC NULLS FIRST, transaction_id DESC) AS txn_rank_desc,
    transaction_id, transaction_hash, transaction_timestamp,
    CASE WHEN {_SENDS} AND {_RECEIVES} THEN 'self' WHEN {_SENDS} THEN 'out'
        WHEN {_RECEIVES} THEN 'in' ELSE 'unrelated' END AS direction,
    value_eth, is_error
FROM staged WHERE wallet_address IS NOT NULL QUALIFY txn_rank_desc <= 100
"""

_GAPS = f"""{WALLET_TRANSACTIONS}, gaps AS (
    SELECT *, epoch_us(transaction_timestamp) - lag(epoch_us(transaction_timestamp)) OVER (
        PARTITION BY wallet_address ORDER BY transaction_timestamp, transaction_id) AS micros
    FROM owned
)"""

WALLET_CADENCE = f"""
WITH {_GAPS}, streaks AS (
    SELECT wallet_address, count(DISTINCT day) AS days FROM (
        SELECT *, day - (dense_rank() OVER (PARTITION BY wallet_address ORDER BY day))::INTEGER
            AS streak
        FROM owned
    ) GROUP BY wallet_address, streak
)
SELECT wallet_address, count(*) AS transaction_count, count(DISTINCT day) AS active_days,
    (SELECT max(days) FROM streaks s WHERE s.wallet_address = g.wallet_address)
        AS longest_streak_days,
    list(micros // 1000000 ORDER BY micros NULLS LAST)[(count(micros) + 1) // 2]
        AS median_gap_seconds,
    max(micros // 1000000) AS max_gap_seconds, DATE '2024-04-01' - max(day) AS dormant_days
FROM gaps g GROUP BY wallet_address
"""

WALLET_ACTIVITY_BURSTS = f"""
WITH {_GAPS}
SELECT wallet_address, min(transaction_timestamp) AS started_at,
    max(transaction_timestamp) AS ended_at, count(*) AS transaction_count,
    count(*) FILTER (is_error) AS failed_count, sum({_SANITIZED}) AS volume_eth
FROM (
    SELECT *, count(*) FILTER (micros > 1800000000) OVER (
        PARTITION BY wallet_address ORDER BY transaction_timestamp) AS burst
    FROM gaps
) GROUP BY wallet_address, burst
"""

WALLET_COHORT_RETENTION = f"""
WITH {WALLET_TRANSACTIONS}, weeks AS (
    SELECT DISTINCT wallet_address, date_trunc('week', day)::DATE AS week,
        min(date_trunc('week', day)::DATE) OVER (PARTITION BY wallet_address) AS cohort_week
    FROM owned
), calendar AS (
    SELECT cohort_week, count(DISTINCT wallet_address) AS cohort_size,
        unnest(generate_series(cohort_week, (SELECT max(week) FROM weeks), INTERVAL 7 DAY))::DATE
            AS week
    FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
    count(wallet_address) AS active_wallets, active_wallets / cohort_size AS retention
FROM calendar LEFT JOIN weeks USING (cohort_week, week) GROUP BY 1, 2, 3
"""

ROLLING_ACTIVE_WALLETS = f"""
WITH {WALLET_TRANSACTIONS}, active AS (
    SELECT DISTINCT wallet_address, day, min(day) OVER (PARTITION BY wallet_address) AS first_day
    FROM owned
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date
    FROM active
)
SELECT activity_date, count(DISTINCT wallet_address) FILTER (day = activity_date) AS active_1d,
    count(DISTINCT wallet_address) FILTER (day > activity_date - 7) AS active_7d,
    count(DISTINCT wallet_address) AS active_30d,
    count(DISTINCT wallet_address) FILTER (first_day = activity_date) AS new_wallets
FROM calendar LEFT JOIN active ON day BETWEEN activity_date - 29 AND activity_date GROUP BY 1
"""

APPROX_HEAVY_ADDRESSES = """
WITH ends AS (
    SELECT doc_id, lower(from_address) AS address FROM raw_transactions
    UNION SELECT doc_id, lower(to_address) FROM raw_transactions
)
SELECT address, count(*) AS approx_count, (SELECT count(*) FROM raw_transactions) AS total_documents
FROM ends WHERE address <> '' GROUP BY address HAVING 200 * approx_count >= total_documents
"""

TOKEN_CATALOG = f"""
WITH {PAGES}, {LENIENT_TRANSFERS}, legs AS (
    SELECT * REPLACE (lower(contract_address) AS contract_address),
        row_number() OVER (ORDER BY fetched_at, response_id, item_index) AS arrival
    FROM lenient_transfers WHERE api_action = 'tokentx' AND contract_address <> ''
    QUALIFY row_number() OVER (
        PARTITION BY lower(contract_address), hash, from_address, to_address, value_raw
        ORDER BY fetched_at DESC, response_id DESC, item_index DESC) = 1
), contracts AS (
    SELECT contract_address, arg_max(token_name, arrival) AS token_name,
        arg_max(token_symbol, arrival) AS token_symbol, count(*) AS transfer_count,
        min(tx_timestamp) AS first_transfer_at, max(tx_timestamp) AS last_transfer_at
    FROM legs GROUP BY 1
)
SELECT *, token_symbol <> '' AND row_number() OVER (PARTITION BY lower(token_symbol)
    ORDER BY transfer_count DESC, contract_address) > 1 AS is_lookalike
FROM contracts
"""

_MOVED = f"""{STAGED}, moved AS (
    SELECT transaction_id AS id, from_address, to_address, value_eth,
        epoch_us(transaction_timestamp) AS micros
    FROM staged WHERE value_eth > 0 AND is_error IS NOT TRUE AND transaction_timestamp IS NOT NULL
        AND from_address IS DISTINCT FROM to_address
)"""

PASS_THROUGH_TRANSFERS = f"""
WITH {_MOVED}, latest AS (
    SELECT p.from_address AS address, r.id AS receipt_id, p.id AS payment_id,
        r.value_eth AS received_eth, p.value_eth AS sent_eth, p.micros - r.micros AS held
    FROM moved p JOIN moved r ON r.to_address = p.from_address AND r.micros <= p.micros
    WHERE p.from_address <> ''
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY r.micros DESC, r.id DESC) = 1
)
SELECT * EXCLUDE (held), held // 1000000 AS held_seconds FROM latest
WHERE held <= 86400000000 AND round(sent_eth / received_eth, 9) BETWEEN 0.9 AND 1
QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY held, payment_id) = 1
"""

FIFO_LOTS = f"""
WITH {_MOVED}, payments AS (
    SELECT from_address AS address, id, micros, value_eth,
        sum(value_eth) OVER (PARTITION BY from_address ORDER BY micros, id) AS paid
    FROM moved WHERE from_address <> '' AND from_address IN (SELECT lower(address) FROM dwh_wallets)
), lots AS (
    SELECT to_address AS address, id, micros, value_eth FROM moved
    UNION ALL
    SELECT address, NULL, NULL, max(shortfall) FROM (
        SELECT address, paid - (SELECT coalesce(sum(r.value_eth), 0) FROM moved r
            WHERE r.to_address = p.address AND r.micros <= p.micros) AS shortfall
        FROM payments p
    ) WHERE shortfall > 0 GROUP BY address
), receipts AS (
    SELECT *, sum(value_eth) OVER (PARTITION BY address ORDER BY micros NULLS FIRST, id) AS received
    FROM lots
)
SELECT address AS wallet_address, p.id AS payment_id, r.id AS receipt_id,
    least(paid, received) - greatest(paid - p.value_eth, received - r.value_eth) AS amount_eth,
    (p.micros - r.micros) // 1000000 AS held_seconds
FROM payments p JOIN receipts r USING (address) WHERE amount_eth > 0
"""
