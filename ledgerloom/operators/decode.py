"""Decode raw explorer API responses into typed transfers.

`parse_responses` parses each body once. `read_items` then returns one row per item with a `reason`
that is null if the item is valid, so one invalid item never causes its whole page to be dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import is_non_empty
from ledgerloom.functions.amounts import ETH_DECIMALS, scale_base_units
from ledgerloom.functions.json_text import parse_json_object, json_type
from ledgerloom.functions.times import from_epoch_seconds
from ledgerloom.operators.keyed import first_per_key, split_by_key_filter
from ledgerloom.schemas import (
    ADDRESS_COLUMNS,
    RESPONSE_COLUMNS,
    TRANSFER_COLUMNS,
    WEI,
    ddl,
)

# Explorer API action names for the two feeds, and the field names of an item.
NATIVE_ACTION = "txlist"
TOKEN_ACTION = "tokentx"
ITEM_FIELDS = (
    "hash",
    "from",
    "to",
    "value",
    "gasUsed",
    "gasPrice",
    "blockNumber",
    "timeStamp",
    "isError",
    "contractAddress",
    "tokenName",
    "tokenSymbol",
    "tokenDecimal",
)
PAGE_SIZE = 100
RATE_LIMIT_TEXT = "rate limit"
DEFAULT_ERROR_MESSAGE = "Unknown error"

# Maximum number of digits each numeric field can have without overflowing its column type.
_MAX_DIGITS = {"gasUsed": 18, "gasPrice": 18, "blockNumber": 18, "timeStamp": 10}
_MAX_WEI_DIGITS = 38
_MAX_DECIMALS_DIGITS = 3


def is_native() -> Column:
    return F.col("api_action") == NATIVE_ACTION


def is_token() -> Column:
    return F.col("api_action") == TOKEN_ACTION


def succeeded() -> Column:
    return F.col("outcome") == "ok"


def filter_by_feed(responses: DataFrame, action: str) -> DataFrame:
    """Filter responses to one feed. A literal action lets Spark prune the other feed's rules."""
    return responses.filter(F.col("api_action") == action).withColumn(
        "api_action", F.lit(action)
    )


def parse_responses(
    responses: DataFrame, fields: Sequence[str] = ITEM_FIELDS
) -> DataFrame:
    """Parse each raw response into a page with `outcome`, `error_message`, `item_count` and `items`.

    The outcome is `unreadable` unless the body is one complete JSON object; `ok` for status "1"
    with a result array; `rate_limited` for any other status whose result string mentions the rate
    limit; and `error` otherwise. Items contain the given `fields` as strings. There is no shuffle,
    so duplicate responses remain; they are harmless under last-write-wins semantics.
    """
    item_type = f"struct<{ddl(dict.fromkeys(fields, 'string'))}>"
    item_array_type = f"array<{item_type}>"
    body = F.col("body")
    envelope = F.col("envelope")
    other_result = F.col("other_result")
    # Error strings and arrays with non-object elements must be parsed again as a variant.
    variant_result = F.when(
        envelope.isNotNull() & envelope["result"].isNull(),
        parse_json_object(body, "result variant")["result"],
    )
    # The variant identifies object elements, but only the raw JSON preserves long numbers exactly.
    mixed_result = F.zip_with(
        other_result.try_cast(item_array_type),
        parse_json_object(body, "result array<string>")["result"],
        lambda item, text: F.when(item.isNotNull(), F.from_json(text, item_type)),
    )
    result = F.coalesce(envelope["result"], F.col("mixed_result"))
    result_text = F.when(
        json_type(other_result) == "text", other_result.try_cast("string")
    )
    is_status_ok = envelope["status"].eqNullSafe("1")
    outcome = (
        F.when(envelope.isNull(), "unreadable")
        .when(is_status_ok & result.isNotNull(), "ok")
        .when(
            ~is_status_ok & F.lower(result_text).contains(RATE_LIMIT_TEXT),
            "rate_limited",
        )
        .otherwise("error")
    )
    message = F.coalesce(envelope["message"], F.lit(DEFAULT_ERROR_MESSAGE))
    return (
        responses.withColumn("wallet_address", F.lower("wallet_address"))
        .withColumn(
            "envelope",
            parse_json_object(
                body, f"status string, message string, result {item_array_type}"
            ),
        )
        .withColumn("other_result", variant_result)
        .withColumn("mixed_result", F.when(other_result.isNotNull(), mixed_result))
        .withColumn("outcome", outcome)
        .select(
            *RESPONSE_COLUMNS,
            "outcome",
            F.when(F.col("outcome").isin("rate_limited", "error"), message).alias(
                "error_message"
            ),
            F.when(succeeded(), F.size(result)).otherwise(0).alias("item_count"),
            F.when(succeeded(), result).alias("items"),
        )
    )


def read_pages(responses: DataFrame, fields: Sequence[str] = ITEM_FIELDS) -> DataFrame:
    """Deduplicate responses and parse them into pages, shuffling only potential duplicates."""
    duplicate_ids = responses.groupBy("response_id").count().filter(F.col("count") > 1)
    candidates, unique_responses = split_by_key_filter(
        responses, duplicate_ids, "response_id"
    )
    deduplicated = first_per_key(
        candidates, list(RESPONSE_COLUMNS), F.col("response_id")
    )
    return parse_responses(unique_responses.unionByName(deduplicated), fields)


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response, omitting the items, which feed monitoring does not need."""
    return parse_responses(responses, ["hash"]).drop("items").distinct()


def is_number(text: Column, max_digits: int | None = None) -> Column:
    """Check whether `text` consists only of ASCII digits; false for null."""
    return text.isNotNull() & text.rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z")


def block_number(item: Column) -> Column:
    text = item["blockNumber"]
    return F.when(is_number(text, _MAX_DIGITS["blockNumber"]), text.try_cast("bigint"))


def _first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first failed validation rule, or null if all pass."""
    return F.coalesce(
        *(F.when(~condition, reason) for reason, condition in rules.items())
    )


def _is_known_feed() -> Column:
    return F.col("api_action").isin(NATIVE_ACTION, TOKEN_ACTION)


def read_items(pages: DataFrame, lenient: bool = False) -> DataFrame:
    """Explode pages into one typed row per item; an empty page yields a row with a null `item_index`.

    ETH items use the wallet service's strict validation: they require a hash, a sender and every
    numeric field, and populate `value_wei`. Token items (or all items, if `lenient`) use the
    crawl's rules: missing numbers default to 0, `value_raw` holds an amount of any size, and the
    asset columns are populated. `amount` is scaled to token units using the item's own decimals,
    and is null if it does not fit the column type.
    """
    item, is_token_item = F.col("item"), is_token()
    strict = F.lit(False) if lenient else is_native()
    numeric_default = F.when(~strict, "0")
    numeric_fields = {
        name: F.coalesce(item[name], numeric_default)
        for name in ("value", *_MAX_DIGITS)
    }
    base_units = numeric_fields["value"]
    decimals = F.coalesce(
        F.when(is_token_item, item["tokenDecimal"]), F.lit(str(ETH_DECIMALS))
    )
    rules = {
        "missing_hash": is_non_empty(item["hash"]),
        "missing_from": ~strict | item["from"].isNotNull(),
        "bad_value": is_number(base_units)
        & (~strict | (F.length(base_units) <= _MAX_WEI_DIGITS)),
        **{
            f"bad_{name}": is_number(numeric_fields[name], limit)
            for name, limit in _MAX_DIGITS.items()
        },
        "bad_tokenDecimal": strict | is_number(decimals, _MAX_DECIMALS_DIGITS),
    }
    items = F.posexplode_outer(F.when(_is_known_feed(), F.col("items"))).alias(
        "item_index", "item"
    )
    validated = pages.select(
        *RESPONSE_COLUMNS, "outcome", "error_message", items
    ).withColumn(
        "reason", F.when(F.col("item_index").isNotNull(), _first_failed_rule(rules))
    )

    # Invalid items may contain out-of-range numbers, which must not raise an error.
    exponent = F.when(F.length(decimals) <= _MAX_DECIMALS_DIGITS, decimals)
    raw_timestamp = numeric_fields["timeStamp"]
    seconds = F.when(
        F.length(raw_timestamp) <= _MAX_DIGITS["timeStamp"],
        raw_timestamp.try_cast("bigint"),
    )

    def get_asset_field(field: str, eth_value: str | None) -> Column:
        return F.when(is_token_item, F.coalesce(item[field], F.lit(""))).when(
            ~strict, eth_value
        )

    return validated.withColumns(
        {
            "hash": item["hash"],
            "from_address": F.when(
                strict | (item["from"] != ""), F.lower(item["from"])
            ),
            "to_address": F.when(item["to"] != "", F.lower(item["to"])),
            "amount": scale_base_units(base_units, exponent),
            "value_wei": F.when(strict, base_units.try_cast(WEI)),
            "value_raw": F.when(
                ~strict, F.regexp_replace(base_units, r"\A0+(?=[0-9])", "")
            ),
            "gas_used": numeric_fields["gasUsed"].try_cast("bigint"),
            "gas_price": numeric_fields["gasPrice"].try_cast("bigint"),
            "block_number": numeric_fields["blockNumber"].try_cast("bigint"),
            "tx_timestamp": from_epoch_seconds(seconds),
            "is_error": ~is_token_item & item["isError"].eqNullSafe("1"),
            "token_name": get_asset_field("tokenName", "ETH"),
            "token_symbol": get_asset_field("tokenSymbol", "ETH"),
            "contract_address": get_asset_field("contractAddress", None),
            "item": F.when(F.col("reason").isNotNull(), F.to_json(item)),
        }
    )


def _is_valid_item() -> Column:
    return F.col("item_index").isNotNull() & F.col("reason").isNull()


def _is_first_in_page() -> Column:
    return F.coalesce("item_index", F.lit(0)) == 0


def get_valid_items(items: DataFrame) -> DataFrame:
    """Return the items that were successfully decoded into transfers."""
    return items.filter(_is_valid_item()).drop(
        "outcome", "error_message", "reason", "item"
    )


def native_transfers(items: DataFrame) -> DataFrame:
    """Return the ETH transfers from items read with strict validation."""
    transfers = (
        get_valid_items(items)
        .filter(is_native())
        .withColumnRenamed("amount", "value_eth")
    )
    return transfers.select(
        "response_id",
        "item_index",
        "hash",
        *TRANSFER_COLUMNS,
        "value_wei",
        "tx_timestamp",
        "fetched_at",
    )


def get_token_transfers(items: DataFrame) -> DataFrame:
    chain_columns = ("gas_used", "gas_price", "block_number", "tx_timestamp")
    asset_columns = ("token_name", "token_symbol", "contract_address")
    columns = (
        "hash",
        *ADDRESS_COLUMNS,
        "value_raw",
        "amount",
        *chain_columns,
        *asset_columns,
        "fetched_at",
    )
    return (
        get_valid_items(items)
        .filter(is_token())
        .select("response_id", "item_index", *columns)
    )


def get_invalid_items(items: DataFrame) -> DataFrame:
    """Return the distinct invalid items with their response, index, failure reason and fields."""
    invalid_items = items.filter(F.col("reason").isNotNull())
    return invalid_items.select(
        *RESPONSE_COLUMNS, "item_index", "reason", "item"
    ).distinct()


def get_item_responses(items: DataFrame) -> DataFrame:
    """Return the distinct source responses of the items, with their outcome and error message."""
    return (
        items.filter(_is_first_in_page())
        .select(*RESPONSE_COLUMNS, "outcome", "error_message")
        .distinct()
    )


def filter_first_or_invalid_items(items: DataFrame) -> DataFrame:
    """Keep each page's first item for `get_item_responses` and invalid items for `get_invalid_items`."""
    filtered = items.filter(_is_first_in_page() | F.col("reason").isNotNull())
    return filtered.select(
        *RESPONSE_COLUMNS, "outcome", "error_message", "item_index", "reason", "item"
    )


def summarize_native_fetches(items: DataFrame) -> DataFrame:
    """Return one row per ETH feed response; `saved` is its valid item count, or null if it failed."""
    response_count = F.count_if(_is_first_in_page())
    saved_count = F.when(
        F.bool_or(succeeded()),
        (F.count_if(_is_valid_item()) / response_count).cast("int"),
    )
    return (
        items.filter(is_native())
        .groupBy(*RESPONSE_COLUMNS)
        .agg(saved_count.alias("saved"))
    )
