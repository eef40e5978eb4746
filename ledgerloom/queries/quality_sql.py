"""DuckDB SQL equivalents of the data quality checks, anomaly monitors and audits."""

from ledgerloom.queries.ingest_sql import NATIVE_TRANSFERS, PAGES
from ledgerloom.queries.marts_sql import WALLET_MARTS, summary
from ledgerloom.queries.snapshot_sql import (
    CURRENT_TRANSACTIONS,
    CURSOR,
    RUN_TIME,
    STAGED,
    WATCHED,
)

_MODELS = f"""{WALLET_MARTS}, {summary("daily_transaction_summary", "staged", RUN_TIME)},
stg_wallets AS (FROM staged_wallets), ods_wallets AS (FROM staged_wallets),
stg_transactions AS (FROM staged), ods_transactions AS (FROM staged),
transactions_append AS (FROM staged), int_wallet_transactions AS (FROM activity),
fct_wallet_activity AS (FROM activity), dim_wallets AS (FROM dimension),
int_daily_transactions AS (FROM daily_transaction_summary)"""


def _select_per_column(columns: str, select_template: str) -> str:
    """Union one SELECT per "relation.column" in `columns`, each labeled with both names."""
    queries = []
    for qualified_name in columns.split():
        relation, column = qualified_name.split(".")
        select_body = select_template.format(relation=relation, column=column)
        queries.append(
            f"SELECT '{relation}' AS relation, '{column}' AS column_name, {select_body}"
        )
    return "\nUNION ALL ".join(queries)


_KEYS = """dwh_wallets.id dwh_wallets.address dwh_transactions.id dwh_transactions.hash
    stg_wallets.wallet_id stg_wallets.wallet_address ods_wallets.wallet_id
    ods_wallets.wallet_address stg_transactions.transaction_id stg_transactions.transaction_hash
    ods_transactions.transaction_id ods_transactions.transaction_hash
    int_daily_transactions.transaction_date daily_transaction_summary.transaction_date
    fct_wallet_activity.wallet_id dim_wallets.wallet_id transactions_append.transaction_id"""
_REQUIRED = f"""{_KEYS} dwh_wallets.transaction_count dwh_wallets.loaded_at
    dwh_transactions.loaded_at stg_transactions.transaction_timestamp
    ods_transactions.transaction_timestamp int_wallet_transactions.wallet_id
    int_wallet_transactions.wallet_address fct_wallet_activity.wallet_address
    transactions_append.transaction_hash"""
_COUNT_REPEATED = """'unique' AS check_kind, count(*) AS failures
    FROM (SELECT 1 FROM {relation} GROUP BY {column} HAVING count({column}) > 1)"""
_COUNT_NULL = "'not_null', count(*) FROM {relation} WHERE {column} IS NULL"

QUALITY_REPORT = f"""
WITH {_MODELS}, counted AS (
    {_select_per_column(_KEYS, _COUNT_REPEATED)}
    UNION ALL {_select_per_column(_REQUIRED, _COUNT_NULL)}
    UNION ALL SELECT 'stg_transactions', 'is_error', 'accepted_values', count(DISTINCT is_error)
    FROM stg_transactions WHERE is_error NOT IN (true, false)
    UNION ALL SELECT 'fct_wallet_activity', 'wallet_id', 'relationships', count(*)
    FROM fct_wallet_activity ANTI JOIN dim_wallets USING (wallet_id)
)
SELECT relation, column_name, check_kind, 'error' AS severity, failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM counted
"""

_UNIQUE_COLUMNS = """raw_transactions.hash raw_wallets.address dwh_transactions.id
    dwh_transactions.hash dwh_wallets.id dwh_wallets.address stg_wallets.wallet_address"""
_LIST_REPEATED = """{column}::VARCHAR AS key_value, count(*) AS occurrences
    FROM {relation} GROUP BY {column} HAVING count({column}) > 1"""

CHECK_UNIQUE = f"WITH {_MODELS} {_select_per_column(_UNIQUE_COLUMNS, _LIST_REPEATED)}"

_WAREHOUSE_REQUIRED = """dwh_wallets.id dwh_wallets.address dwh_wallets.transaction_count
    dwh_wallets.loaded_at dwh_transactions.id dwh_transactions.hash dwh_transactions.loaded_at"""

CHECK_NOT_NULL = f"""
WITH {STAGED}
{_select_per_column(_WAREHOUSE_REQUIRED, "id AS row_id FROM {relation} WHERE {column} IS NULL")}
UNION ALL SELECT 'stg_transactions', 'transaction_timestamp', transaction_id
FROM staged WHERE transaction_timestamp IS NULL
"""

CHECK_ACCEPTED_VALUES = """
SELECT 'wallet_requests' AS relation, 'route' AS column_name, route AS bad_value,
    count(*) AS occurrences
FROM wallet_requests WHERE route NOT IN ('register', 'fetch', 'lookup') GROUP BY route
UNION ALL SELECT 'explorer_responses', 'api_action', api_action, count(*)
FROM explorer_responses WHERE api_action NOT IN ('txlist', 'tokentx') GROUP BY api_action
"""

CHECK_RELATIONSHIPS = f"""
WITH {_MODELS}
SELECT 'fct_wallet_activity' AS relation, 'wallet_id' AS column_name,
    wallet_id::VARCHAR AS orphan_value, count(*) AS child_rows
FROM fct_wallet_activity ANTI JOIN dim_wallets USING (wallet_id) GROUP BY wallet_id
UNION ALL SELECT 'stg_transactions', 'wallet_address', wallet_address, count(*)
FROM staged ANTI JOIN staged_wallets USING (wallet_address)
WHERE wallet_address IS NOT NULL GROUP BY wallet_address
UNION ALL SELECT 'dwh_wallets', 'address', address, count(*)
FROM dwh_wallets ANTI JOIN raw_wallets USING (address) GROUP BY address
"""


def _score_series_sql(series: str) -> str:
    """Build SQL that flags anomalies in `points`, partitioned and ordered as given in `series`."""
    return f"""
SELECT * EXCLUDE (baseline), list_avg(baseline) AS baseline_mean,
    if(list_min(baseline) = list_max(baseline), 0, list_stddev_samp(baseline)) AS baseline_stddev,
    if(list_min(baseline) = list_max(baseline), metric_value <> baseline[1],
        round(abs(metric_value - baseline_mean) / baseline_stddev, 6) > 3) AS is_anomaly
FROM (
    SELECT *, CASE WHEN count(metric_value) OVER earlier >= 7
        THEN list(metric_value) FILTER (metric_value IS NOT NULL) OVER earlier END AS baseline
    FROM points WINDOW earlier AS ({series} ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)"""


def _daily_buckets_sql(through: str = "NULL") -> str:
    return f"""{STAGED}, dated AS (
    SELECT * RENAME (
            transaction_id AS id, transaction_hash AS hash, transaction_timestamp AS tx_timestamp),
        transaction_timestamp::DATE AS bucket_date
    FROM staged WHERE transaction_timestamp IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(bucket_date), greatest(max(bucket_date), {through}),
        INTERVAL 1 DAY))::DATE AS bucket_date
    FROM dated
)"""


VOLUME_ANOMALIES = f"""
WITH points AS (
    SELECT run_id, started_at, (
        SELECT count(*) FROM dwh_wallets WHERE added_at IS NULL OR added_at <= started_at
    )::DOUBLE AS metric_value
    FROM monitor_runs
) {_score_series_sql("ORDER BY started_at, run_id")}
"""

DIMENSION_ANOMALIES = f"""
WITH {STAGED}, wallets AS (
    SELECT coalesce(added_at, '-infinity') AS present_from, (
        SELECT coalesce(min(coalesce(s.loaded_at, '-infinity')), 'infinity') FROM staged s
        WHERE wallet_address = lower(address)
    ) AS active_from
    FROM dwh_wallets
), points AS (
    SELECT *, (
        SELECT count(*) FROM wallets
        WHERE present_from <= started_at AND (active_from <= started_at) = is_active
    )::DOUBLE AS metric_value
    FROM (SELECT run_id, unnest([true, false]) AS is_active, started_at FROM monitor_runs)
) {_score_series_sql("PARTITION BY is_active ORDER BY started_at, run_id")}
"""

FRESHNESS_ANOMALIES = f"""
WITH {_daily_buckets_sql()}, gaps AS (
    SELECT bucket_date,
        epoch_us(tx_timestamp) - lag(epoch_us(tx_timestamp)) OVER (ORDER BY tx_timestamp) AS gap
    FROM (SELECT DISTINCT bucket_date, tx_timestamp FROM dated)
), points AS (
    SELECT bucket_date, max(gap) / 1e6 AS metric_value
    FROM days LEFT JOIN gaps USING (bucket_date) GROUP BY ALL
) {_score_series_sql("ORDER BY bucket_date")}
"""

EVENT_FRESHNESS_ANOMALIES = f"""
WITH {_daily_buckets_sql("DATE '2024-03-31'")}, points AS (
    SELECT bucket_date, (epoch_us(bucket_date + INTERVAL 1 DAY) - (
        SELECT max(epoch_us(tx_timestamp)) FROM dated WHERE dated.bucket_date <= days.bucket_date
    )) / 1e6 AS metric_value
    FROM days
) {_score_series_sql("ORDER BY bucket_date")}
"""

_TEXTS = ("hash", "wallet_address", "from_address", "to_address")
_NUMBERS = ("id", "value_eth", "gas_used", "gas_price", "block_number")
_ALL = (*_TEXTS, *_NUMBERS, "is_error", "tx_timestamp", "loaded_at")
_PROFILE = (
    (_ALL, "null_count", "count(id) - count({0})"),
    (_ALL, "null_rate", "(count(id) - count({0})) / nullif(count(id), 0)"),
    (_TEXTS, "min_length", "min(length({0}))"),
    (_TEXTS, "max_length", "max(length({0}))"),
    (_TEXTS, "mean_length", "avg(length({0}))"),
    (_TEXTS, "empty_count", "count(*) FILTER ({0} = '')"),
    (_NUMBERS, "min", "min({0})"),
    (_NUMBERS, "max", "max({0})"),
    (_NUMBERS, "mean", "avg({0})"),
    (_NUMBERS, "stddev", "stddev_samp({0})"),
    (_NUMBERS, "zero_count", "count(*) FILTER ({0} = 0)"),
)
_PROFILE_POINTS = "\nUNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{metric}' AS metric, bucket_date,
        ({aggregate.format(column)})::DOUBLE AS metric_value
    FROM days LEFT JOIN dated USING (bucket_date) GROUP BY bucket_date"""
    for columns, metric, aggregate in _PROFILE
    for column in columns
)

ALL_COLUMNS_ANOMALIES = f"""
WITH {_daily_buckets_sql()}, points AS ({_PROFILE_POINTS})
{_score_series_sql("PARTITION BY column_name, metric ORDER BY bucket_date")}
"""

COLUMN_ANOMALIES = f"""
WITH {_daily_buckets_sql()}, points AS (
    SELECT unnest(['average', 'null_count']) AS metric, bucket_date,
        unnest([avg(value_eth), count(id) - count(value_eth)]) AS metric_value
    FROM days LEFT JOIN dated USING (bucket_date) GROUP BY bucket_date
) {_score_series_sql("PARTITION BY metric ORDER BY bucket_date")}
"""

_MONITORS = (
    ("volume_anomalies", "error", "started_at", VOLUME_ANOMALIES),
    ("freshness_anomalies", "error", "bucket_date", FRESHNESS_ANOMALIES),
    ("event_freshness_anomalies", "warn", "bucket_date", EVENT_FRESHNESS_ANOMALIES),
    ("all_columns_anomalies", "warn", "bucket_date", ALL_COLUMNS_ANOMALIES),
    ("column_anomalies", "warn", "bucket_date", COLUMN_ANOMALIES),
    ("dimension_anomalies", "error", "started_at", DIMENSION_ANOMALIES),
)

ANOMALY_REPORT = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS monitor, '{severity}' AS severity, count(*) AS points,
    count(is_anomaly) AS scored_points, count(*) FILTER (is_anomaly) AS anomalies,
    max({time_column}::DATE) FILTER (is_anomaly) AS last_anomaly_date,
    CASE WHEN anomalies = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END
        AS status
FROM ({monitor_sql})""" for name, severity, time_column, monitor_sql in _MONITORS
)

RECONCILE_RAW_AND_WAREHOUSE = f"""
WITH {CURRENT_TRANSACTIONS}, {STAGED}, compared AS (
    SELECT coalesce(hash, transaction_hash) AS hash, doc_id, transaction_id AS id, fetched_at,
        concat_ws(',',
            if(lower(r.wallet_address) IS DISTINCT FROM s.wallet_address, 'wallet_address', NULL),
            if(lower(r.from_address) IS DISTINCT FROM s.from_address, 'from_address', NULL),
            if(lower(r.to_address) IS DISTINCT FROM s.to_address, 'to_address', NULL),
            if(r.value_eth IS DISTINCT FROM s.value_eth, 'value_eth', NULL),
            if(r.gas_used IS DISTINCT FROM s.gas_used, 'gas_used', NULL),
            if(r.gas_price IS DISTINCT FROM s.gas_price, 'gas_price', NULL),
            if(r.block_number IS DISTINCT FROM s.block_number, 'block_number', NULL),
            if((r.is_error IS TRUE) <> (s.is_error IS TRUE), 'is_error', NULL),
            if(tx_timestamp IS DISTINCT FROM transaction_timestamp, 'tx_timestamp', NULL)
        ) AS unequal
    FROM current_transactions r FULL JOIN staged s ON hash = transaction_hash
)
SELECT hash,
    CASE WHEN doc_id IS NULL THEN 'warehouse_only' WHEN id IS NOT NULL THEN 'differs'
        WHEN {CURSOR} IS NULL OR fetched_at > {CURSOR} THEN 'pending' ELSE 'missed' END AS finding,
    doc_id, id, if(doc_id IS NULL OR id IS NULL, NULL, unequal) AS differing_columns
FROM compared WHERE hash <> '' AND (doc_id IS NULL OR id IS NULL OR unequal <> '')
"""

LATE_ARRIVAL_AUDIT = """
WITH first_loads AS (
    SELECT *, loaded_at::DATE > tx_timestamp::DATE AS late,
        floor((epoch_us(loaded_at) - epoch_us(tx_timestamp)) / 1e6)::BIGINT AS delay
    FROM dwh_transactions WHERE loaded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY loaded_at, id) = 1
)
SELECT tx_timestamp::DATE AS transaction_date, count(*) AS transaction_count,
    count(*) FILTER (late) AS late_count,
    coalesce(sum(value_eth) FILTER (late), 0) AS late_volume_eth,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_seconds,
    max(delay) AS max_delay_seconds
FROM first_loads WHERE tx_timestamp IS NOT NULL GROUP BY 1
"""

FETCH_COVERAGE_GAPS = f"""
WITH {PAGES}, blocks AS (
    SELECT response_id, min(try_cast(item ->> 'blockNumber' AS BIGINT)) AS lowest,
        max(try_cast(item ->> 'blockNumber' AS BIGINT)) AS highest
    FROM items
    WHERE api_action = 'txlist' AND regexp_full_match(item ->> 'blockNumber', '[0-9]{{1,18}}')
    GROUP BY ALL
)
SELECT response_id, wallet_address, fetched_at,
    max(highest) OVER (PARTITION BY wallet_address ORDER BY fetched_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_seen_block,
    lowest AS next_seen_block
FROM pages JOIN blocks USING (response_id)
QUALIFY item_count >= 100 AND lowest > last_seen_block
"""

WALLET_FETCH_STATUS = f"""
WITH {PAGES}, {WATCHED}, fetches AS (
    SELECT *, bool_or(outcome = 'ok') OVER (
        PARTITION BY wallet_address ORDER BY fetched_at DESC, response_id DESC) AS made_good
    FROM pages WHERE api_action = 'txlist'
)
SELECT address AS wallet_address, count(response_id) AS fetches, max(fetched_at) AS last_fetch_at,
    max(fetched_at) FILTER (outcome = 'ok') AS last_success_at,
    count(*) FILTER (NOT made_good) AS failures_since
FROM watched LEFT JOIN fetches ON wallet_address = address GROUP BY address
"""

TOKEN_AMOUNTS_IN_MARTS = f"""
WITH {STAGED}, {CURRENT_TRANSACTIONS}
SELECT s.wallet_address, count(*) AS transaction_count, count(d.hash) AS token_rows,
    sum(s.value_eth) AS reported_volume_eth,
    coalesce(sum(s.value_eth) FILTER (d.hash IS NULL), 0) AS native_volume_eth
FROM staged s LEFT JOIN current_transactions d
    ON d.hash = s.transaction_hash AND d.value_eth = s.value_eth AND d.contract_address <> ''
    AND (d.token_name = 'ETH' AND d.token_symbol = 'ETH') IS NOT TRUE
    AND d.value_wei IS DISTINCT FROM replace(d.value_eth::VARCHAR, '.', '')::HUGEINT
WHERE s.wallet_address IS NOT NULL GROUP BY 1 HAVING token_rows > 0
"""

UNFETCHED_BLOCK_RANGES = f"""
WITH {PAGES}, numbered AS MATERIALIZED (
    SELECT response_id, item ->> 'blockNumber' AS block FROM items
    WHERE api_action = 'txlist' AND regexp_full_match(item ->> 'blockNumber', '[0-9]{{1,18}}')
), covered AS (
    SELECT wallet_address, if(item_count >= 100, min(block::BIGINT), 0) AS lowest,
        max(block::BIGINT) AS highest
    FROM numbered JOIN pages USING (response_id) GROUP BY response_id, wallet_address, item_count
)
SELECT DISTINCT * FROM (
    SELECT wallet_address, (SELECT coalesce(max(o.highest), 0) FROM covered o
        WHERE o.wallet_address = c.wallet_address AND o.lowest < c.lowest) AS start_block,
        lowest AS end_block
    FROM covered c
) WHERE start_block < end_block
"""

_CHAIN_FACTS = """from_address, to_address, value_eth, gas_used, gas_price, block_number, is_error,
    tx_timestamp"""
_VARYING = ", ".join(
    f"if(count(DISTINCT [{column}]) > 1, '{column}', NULL)"
    for column in _CHAIN_FACTS.replace(",", "").split()
)

PAGE_DISAGREEMENTS = f"""
WITH {PAGES}, {NATIVE_TRANSFERS}
SELECT hash, count(DISTINCT ({_CHAIN_FACTS})) AS versions,
    concat_ws(',', {_VARYING}) AS differing_columns,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM native_transfers GROUP BY hash HAVING versions > 1
"""
