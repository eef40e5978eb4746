"""Generate a small random ledger with frequent ties, duplicates, nulls and invalid values.

All data is synthetic, including the deliberately malformed response bodies.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from ledgerloom import schemas
from tests.support import A, B, C, D, E, at

ADDRESSES = [
    *[A] * 8,
    *[B, C, D, E] * 3,
    *(f"0x{i:040x}" for i in range(6)),
    A.upper(),
    "0x" + "B" * 40,
    "0x" + "É" * 39 + "\N{COIN}",
    f"\t{C}\N{NO-BREAK SPACE}",
    f"{D}\n",
    "0xshort",
    "",
    None,
]
AMOUNTS = [
    None,
    "0",
    "1",
    "1",
    "-2.5",
    "1E-18",
    "0." + "3" * 18,
    "9876543.210987654321012345",
]
# Boundary cases: the sync cursor, the replayed builds, midnight and New York's DST gap.
TIMESTAMPS = [
    "03-25 00:00",
    "03-01 12:00",
    "03-23 12:00",
    "03-10 02:30",
    "02-29 23:59:59.999999",
]
NUMBERS = [
    "0",
    "007",
    "21000",
    "9" * 18,
    "9" * 19,
    "",
    "-1",
    "1.5",
    "1e3",
    "12\n",
    "٣",
    42,
    None,
]
UNITS = [*NUMBERS, "9" * 38, "1" + "0" * 38, "5" * 78, "1500000", "49", "50", 10**30]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>Bad gateway</html>",
    '[{"status":"1","result":[]}]',
    '{"status":"1","result":[{"hash":"h1"}',
    '{"status":"1","result":[]} and more',
    '{"status":"1","result":[]}{"status":"1","result":[]}',
    "{'status':'1','result':[]}",
    "{}",
    '{"status":"1","result":"[]"}',
    '{"status":"1","result":"rate limit"}',
    '{"status":"0","message":"rate limit","result":[]}',
    '{"status":"0","result":{"note":"rate limit"}}',
    '{"status":"0","result":["rate limit"]}',
    '{"result":"Max RATE Limit reached","message":null}',
    '{"status":0,"message":"","result":""}',
    ' {\n "result" : [ ] ,\t"status" : 1 }\n',
]


def tables(seed: int) -> dict[schemas.Table, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        if rng.random() < 0.25:
            return at(choice(TIMESTAMPS))
        minutes = choice([0, 0, 29, 30, 60, 61, 1439])
        offset = timedelta(minutes=minutes, microseconds=choice([0, 0, 1, 500000]))
        return (
            at("02-15 00:00")
            + timedelta(days=choice([*range(20), *range(23, 44)]))
            + offset
        )

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_hash() -> str:
        edge_cases = ["", "H1", "h1 ", "h" * 66, "h" * 67]
        return choice(edge_cases) if rng.random() < 0.06 else f"h{rng.randrange(400)}"

    def make_transfer() -> dict:
        wallet = choice(ADDRESSES)
        amount = choice(AMOUNTS)
        return {
            "hash": random_hash(),
            "wallet_address": wallet,
            "from_address": choice([wallet, choice(ADDRESSES)]),
            "to_address": choice([wallet, choice(ADDRESSES)]),
            "value_eth": amount and Decimal(amount),
            "gas_used": maybe_null(choice([0, 21000, 21000, 3_000_000])),
            "gas_price": maybe_null(choice([0, 10**9, 25 * 10**9, 6 * 10**14])),
            "block_number": maybe_null(rng.randrange(100)),
            "is_error": choice([True, False, False, None]),
            "tx_timestamp": maybe_null(random_timestamp()),
        }

    def make_raw_fields() -> dict:
        return {
            "fetched_at": maybe_null(random_timestamp()),
            "value_wei": maybe_null(Decimal(choice([0, -5, 10**38 - 1]))),
            "value_raw": maybe_null("12"),
            "token_name": maybe_null(choice(["", 'A "quoted"\nname \\ \N{COIN}'])),
            "token_symbol": maybe_null("OLD"),
            "contract_address": maybe_null(E),
        }

    def make_wallet() -> dict:
        return {
            "transaction_count": maybe_null(rng.randrange(5)),
            "added_at": maybe_null(random_timestamp()),
            "last_updated": maybe_null(random_timestamp()),
        }

    def make_result_item(wallet: str, block: int):
        if rng.random() < 0.004:
            return choice([None, 7, "text", [], '{"hash":"h1"}'])
        record = {
            "hash": random_hash(),
            "from": choice([wallet, choice(ADDRESSES)]),
            "to": choice([wallet, choice(ADDRESSES)]),
            "value": choice(["0", "1500000", "1234567890123456789"]),
            "gasUsed": "21000",
            "gasPrice": "1000000000",
            "blockNumber": str(block + rng.randrange(3)),
            "timeStamp": choice(["1710037800", "0", "9999999999"]),
            "isError": choice(["0", "1", 1, "", None]),
            "contractAddress": choice([C, C.upper(), D, "", None]),
            "tokenName": maybe_null("Ωmega"),
            "tokenSymbol": maybe_null("OMG"),
            "tokenDecimal": choice(
                ["0", "6", "018", "20", "60", "999", "1000", "", None]
            ),
        }
        if rng.random() < 0.3:
            record[choice(["gasUsed", "gasPrice", "timeStamp"])] = choice(NUMBERS)
        if rng.random() < 0.1:
            del record[choice(list(record))]
        return record

    def make_response(response_id: int) -> dict:
        wallet = choice(
            [address for address in ADDRESSES if address is not None]
            + ["0x" + "f" * 40]
        )
        action = choice(["txlist", "txlist", "txlist", "tokentx", "tokentx", "TXLIST"])
        fetched_at = random_timestamp()
        block = 10 * fetched_at.timetuple().tm_yday + rng.randrange(30)
        items = [
            make_result_item(wallet, block)
            for _ in range(choice([0, 1, 2, 3, 4, 5, 6, 100]))
        ]
        # Limit very large amounts to token transfers so the ETH total cannot overflow its column.
        for item in items:
            if action == "tokentx" and isinstance(item, dict) and rng.random() < 0.5:
                item["value"] = choice(UNITS)
        body = json.dumps(
            {"result": items, "status": "1"}, ensure_ascii=choice([True, False])
        )
        return {
            "response_id": response_id,
            "wallet_address": wallet,
            "api_action": action,
            "fetched_at": fetched_at,
            "body": (
                MALFORMED_BODIES[response_id]
                if response_id < len(MALFORMED_BODIES)
                else body
            ),
        }

    def make_request(request_id: int) -> dict:
        return {
            "request_id": request_id,
            "route": choice(
                ["register", "register", "fetch", "lookup", "Register", ""]
            ),
            "address": choice([*ADDRESSES, *(f"0X{i:040X}" for i in range(250, 262))]),
            "requested_at": random_timestamp(),
        }

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(1, 10 * count), count)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    wallet_addresses = sorted(
        {address for address in ADDRESSES if address is not None} - {E}
    )
    return {
        schemas.DWH_TRANSACTIONS: [
            {
                "id": row_id,
                **make_transfer(),
                "loaded_at": maybe_null(random_timestamp()),
            }
            for row_id in sample_ids(500)
        ],
        schemas.DWH_WALLETS: [
            {
                "id": row_id,
                "address": address,
                **make_wallet(),
                "loaded_at": maybe_null(random_timestamp()),
            }
            for row_id, address in zip(
                sample_ids(len(wallet_addresses)), wallet_addresses, strict=True
            )
        ],
        schemas.RAW_TRANSACTIONS: [
            {
                "doc_id": f"{doc_id:024x}",
                **make_transfer(),
                **make_raw_fields(),
                "hash": maybe_null(random_hash()),
            }
            for doc_id in sample_ids(400)
        ],
        schemas.RAW_WALLETS: [
            {"doc_id": f"{doc_id:024x}", "address": choice(ADDRESSES), **make_wallet()}
            | {"balance_eth": maybe_null(0.0)}
            for doc_id in sample_ids(45)
        ],
        schemas.EXPLORER_RESPONSES: with_duplicates(
            [make_response(i) for i in range(90)]
        ),
        schemas.WALLET_REQUESTS: with_duplicates(
            [make_request(i) for i in sample_ids(150)]
        ),
        schemas.SYNC_STATE: [
            {"state_id": "other", "synced_at": at("01-01 00:00")},
            {
                "state_id": "last_sync",
                "synced_at": at("03-25 00:00") if seed % 2 else None,
            },
        ],
        schemas.MONITOR_RUNS: [
            {"run_id": run_id, "started_at": random_timestamp()}
            for run_id in sample_ids(40)
        ],
    }
