"""DuckDB SQL equivalents of the ingest queries."""

from ledgerloom.queries.snapshot_sql import (
    CURRENT_TRANSACTIONS,
    CURRENT_WALLETS,
    RUN_TIME,
    WATCHED,
    wei_to_eth,
)

PAGES = """envelopes AS (
    SELECT DISTINCT response_id, lower(wallet_address) AS wallet_address, api_action, fetched_at,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS envelope
    FROM explorer_responses
), outcomes AS (
    SELECT *, CASE
        WHEN envelope IS NULL THEN 'unreadable'
        WHEN (envelope ->> 'status') = '1' AND json_type(envelope, 'result') = 'ARRAY' THEN 'ok'
        WHEN (envelope ->> 'status') IS DISTINCT FROM '1'
            AND json_type(envelope, 'result') = 'VARCHAR'
            AND contains(lower(envelope ->> 'result'), 'rate limit') THEN 'rate_limited'
        ELSE 'error' END AS outcome
    FROM envelopes
), pages AS (
    SELECT *, if(outcome = 'ok', json_array_length(envelope, 'result'), 0)::INTEGER AS item_count
    FROM outcomes
), items AS (
    SELECT response_id, wallet_address, api_action, fetched_at,
        unnest(range(item_count))::INTEGER AS item_index,
        unnest(json_extract(envelope, '$.result[*]')) AS item
    FROM pages WHERE outcome = 'ok'
)"""

NATIVE_TRANSFERS = f"""sound_native AS MATERIALIZED (
    SELECT * FROM items
    WHERE api_action = 'txlist' AND (item ->> 'hash') <> '' AND (item ->> 'from') IS NOT NULL
        AND regexp_full_match(item ->> 'value', '[0-9]{{1,38}}')
        AND regexp_full_match(item ->> 'gasUsed', '[0-9]{{1,18}}')
        AND regexp_full_match(item ->> 'gasPrice', '[0-9]{{1,18}}')
        AND regexp_full_match(item ->> 'blockNumber', '[0-9]{{1,18}}')
        AND regexp_full_match(item ->> 'timeStamp', '[0-9]{{1,10}}')
), native_transfers AS (
    SELECT response_id, item_index, item ->> 'hash' AS hash, wallet_address,
        lower(item ->> 'from') AS from_address, nullif(lower(item ->> 'to'), '') AS to_address,
        {wei_to_eth("item ->> 'value'")} AS value_eth,
        (item ->> 'gasUsed')::BIGINT AS gas_used, (item ->> 'gasPrice')::BIGINT AS gas_price,
        (item ->> 'blockNumber')::BIGINT AS block_number,
        coalesce((item ->> 'isError') = '1', false) AS is_error,
        (item ->> 'value')::DECIMAL(38,0) AS value_wei,
        make_timestamp((item ->> 'timeStamp')::BIGINT * 1000000) AS tx_timestamp, fetched_at
    FROM sound_native
)"""

# Scale the amount by truncating its digit string: `kept` is the amount in units of 10^-19.
LENIENT_TRANSFERS = f"""defaulted AS (
    SELECT *, coalesce(item ->> 'value', '0') AS units, coalesce(item ->> 'gasUsed', '0') AS gas,
        coalesce(item ->> 'gasPrice', '0') AS price, coalesce(item ->> 'blockNumber', '0') AS block,
        coalesce(item ->> 'timeStamp', '0') AS seconds,
        if(api_action = 'txlist', '18', coalesce(item ->> 'tokenDecimal', '18')) AS decimals
    FROM items WHERE api_action IN ('txlist', 'tokentx')
), sound_lenient AS MATERIALIZED (
    SELECT * FROM defaulted
    WHERE (item ->> 'hash') <> '' AND regexp_full_match(units, '[0-9]+')
        AND regexp_full_match(gas, '[0-9]{{1,18}}') AND regexp_full_match(price, '[0-9]{{1,18}}')
        AND regexp_full_match(block, '[0-9]{{1,18}}')
        AND regexp_full_match(seconds, '[0-9]{{1,10}}')
        AND regexp_full_match(decimals, '[0-9]{{1,3}}')
), shifted AS (
    SELECT *, '00' || ltrim(left(
        units || repeat('0', 19), greatest(length(units) + 19 - decimals::INTEGER, 0)), '0') AS kept
    FROM sound_lenient
), scaled AS (
    SELECT *, CASE WHEN length(kept) <= 41
        THEN kept[:-2]::HUGEINT + (right(kept, 1) >= '5')::INTEGER END AS wei
    FROM shifted
), lenient_transfers AS (
    SELECT response_id, item_index, item ->> 'hash' AS hash, wallet_address,
        nullif(lower(item ->> 'from'), '') AS from_address,
        nullif(lower(item ->> 'to'), '') AS to_address,
        coalesce(nullif(ltrim(units, '0'), ''), '0') AS value_raw,
        CASE WHEN length(wei::VARCHAR) <= 38 THEN {wei_to_eth("wei")} END AS amount,
        gas::BIGINT AS gas_used, price::BIGINT AS gas_price, block::BIGINT AS block_number,
        make_timestamp(seconds::BIGINT * 1000000) AS tx_timestamp,
        if(api_action = 'txlist', 'ETH', coalesce(item ->> 'tokenName', '')) AS token_name,
        if(api_action = 'txlist', 'ETH', coalesce(item ->> 'tokenSymbol', '')) AS token_symbol,
        if(api_action = 'txlist', NULL, coalesce(item ->> 'contractAddress', ''))
            AS contract_address,
        fetched_at, api_action,
        api_action = 'txlist' AND coalesce((item ->> 'isError') = '1', false) AS is_error
    FROM scaled
)"""

_LATEST_WRITE_FILTER = """QUALIFY row_number() OVER (
    PARTITION BY hash ORDER BY fetched_at DESC, response_id DESC, item_index DESC) = 1"""

INGESTED = f"""{CURRENT_TRANSACTIONS},
last_writes AS (SELECT * FROM native_transfers {_LATEST_WRITE_FILTER}),
ingested AS (
    SELECT * EXCLUDE (doc_id) FROM current_transactions ANTI JOIN last_writes USING (hash)
    UNION ALL BY NAME
    SELECT w.* EXCLUDE (response_id, item_index),
        c.value_raw, c.token_name, c.token_symbol, c.contract_address
    FROM last_writes w LEFT JOIN current_transactions c ON c.hash = w.hash
)"""

COUNTED_WALLETS = f"""{CURRENT_WALLETS}, first_fetches AS (
    SELECT wallet_address AS address, min(fetched_at) AS first_at
    FROM pages WHERE api_action = 'txlist' GROUP BY ALL
), last_successes AS (
    SELECT wallet_address AS address, fetched_at AS success_at,
        (SELECT count(*) FROM native_transfers n WHERE n.response_id = p.response_id) AS saved
    FROM pages p WHERE api_action = 'txlist' AND outcome = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY wallet_address ORDER BY fetched_at DESC, response_id DESC) = 1
), counted_wallets AS (
    SELECT address,
        coalesce(saved, if(doc_id IS NULL, 0, transaction_count))::INTEGER AS transaction_count,
        if(doc_id IS NULL, first_at, added_at) AS added_at,
        coalesce(success_at, if(doc_id IS NULL, first_at, last_updated)) AS last_updated,
        balance_eth, doc_id IS NULL AS is_new
    FROM current_wallets FULL JOIN first_fetches USING (address)
        LEFT JOIN last_successes USING (address)
)"""

_CRAWLED = f"""{PAGES}, {LENIENT_TRANSFERS}, {CURRENT_TRANSACTIONS},
last_writes AS (SELECT * FROM lenient_transfers {_LATEST_WRITE_FILTER}),
last_tokens AS (SELECT * FROM lenient_transfers WHERE api_action = 'tokentx' {_LATEST_WRITE_FILTER}),
crawled AS (
    SELECT * EXCLUDE (doc_id) FROM current_transactions ANTI JOIN last_writes USING (hash)
    UNION ALL BY NAME
    SELECT w.* EXCLUDE (response_id, item_index, api_action, amount, contract_address),
        w.amount AS value_eth, c.value_wei,
        coalesce(t.contract_address, c.contract_address) AS contract_address
    FROM last_writes w LEFT JOIN last_tokens t ON t.hash = w.hash
        LEFT JOIN current_transactions c ON c.hash = w.hash
)"""

EXPLORER_FETCH = f"""
WITH {WATCHED}, requests AS (
    SELECT address AS wallet_address, unnest(['txlist', 'tokentx']) AS api_action FROM watched
), newest AS (
    SELECT lower(wallet_address) AS wallet_address, api_action, response_id, body
    FROM explorer_responses
    QUALIFY row_number() OVER (PARTITION BY lower(wallet_address), api_action
        ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT *, body IS NOT NULL AS answered
FROM requests LEFT JOIN newest USING (wallet_address, api_action)
"""

TRIAGE_RESPONSES = f"""
WITH {PAGES}
SELECT response_id, wallet_address, api_action, outcome,
    CASE WHEN outcome IN ('rate_limited', 'error')
        THEN coalesce(envelope ->> 'message', 'Unknown error') END AS error_message,
    item_count
FROM pages
"""

DECODE_NATIVE_TRANSFERS = (
    f"WITH {PAGES}, {NATIVE_TRANSFERS} SELECT * FROM native_transfers"
)

DECODE_TOKEN_TRANSFERS = f"""
WITH {PAGES}, {LENIENT_TRANSFERS}
SELECT * EXCLUDE (api_action, is_error) FROM lenient_transfers WHERE api_action = 'tokentx'
"""

INGEST_WALLET_FETCHES = (
    f"WITH {PAGES}, {NATIVE_TRANSFERS}, {INGESTED} SELECT * FROM ingested"
)

RECORD_FETCH_COUNTS = f"""
WITH {PAGES}, {NATIVE_TRANSFERS}, {COUNTED_WALLETS} SELECT * FROM counted_wallets
"""

CRAWL_NATIVE_AND_TOKEN_TRANSFERS = f"WITH {_CRAWLED} SELECT * FROM crawled"

DISCOVER_WALLETS = f"""
WITH {_CRAWLED}, {CURRENT_WALLETS}, seen AS (
    SELECT from_address AS address FROM lenient_transfers
    UNION SELECT to_address FROM lenient_transfers
), taking_part AS (
    SELECT hash, from_address AS address FROM crawled UNION SELECT hash, to_address FROM crawled
), found AS (
    SELECT address, count(hash) AS transfers FROM seen LEFT JOIN taking_part USING (address)
    WHERE length(address) = 42 GROUP BY ALL
)
SELECT address, coalesce(transfers, transaction_count)::INTEGER AS transaction_count,
    if(doc_id IS NULL, {RUN_TIME}, added_at) AS added_at,
    if(transfers IS NULL, last_updated, {RUN_TIME}) AS last_updated,
    CASE WHEN doc_id IS NULL THEN 'inserted' WHEN transfers IS NULL THEN 'untouched'
        ELSE 'updated' END AS outcome
FROM current_wallets FULL JOIN found USING (address)
"""
