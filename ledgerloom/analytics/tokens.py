"""Token analytics by wallet and by contract, based on the explorer's token transfer feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import is_non_empty
from ledgerloom.functions.amounts import exact_difference, zero_if_null
from ledgerloom.operators.keyed import join_lookup
from ledgerloom.operators.raw_store import ARRIVAL_ORDER
from ledgerloom.operators.staging import is_receiver, is_sender
from ledgerloom.sources.scratch import materialize

# The hash alone is not a unique key because one transaction can contain several token transfers.
_TRANSFER_KEY = ("contract_address", "hash", "from_address", "to_address", "value_raw")


def _filter_with_contract(token_transfers: DataFrame) -> DataFrame:
    normalized = token_transfers.withColumn(
        "contract_address", F.lower("contract_address")
    )
    return normalized.filter(is_non_empty(F.col("contract_address")))


def compute_wallet_token_flows(token_transfers: DataFrame) -> DataFrame:
    """Compute each wallet's flows per token contract. Amounts and totals that overflow are null.

    Transfers repeated across overlapping pages are deduplicated, keeping the latest record.
    """
    amount = F.col("amount")
    return (
        _filter_with_contract(token_transfers)
        .groupBy("wallet_address", *_TRANSFER_KEY)
        .agg(F.max_by(amount, F.struct(*ARRIVAL_ORDER)).alias("amount"))
        .groupBy("wallet_address", "contract_address")
        .agg(
            F.count("*").alias("transfer_count"),
            F.count_if(amount.isNull()).alias("oversized_count"),
            F.try_sum(zero_if_null(F.when(is_sender(), amount))).alias("sent_amount"),
            F.try_sum(zero_if_null(F.when(is_receiver(), amount))).alias(
                "received_amount"
            ),
        )
        .withColumn(
            "net_amount",
            exact_difference(F.col("received_amount"), F.col("sent_amount")),
        )
    )


def build_token_catalog(token_transfers: DataFrame) -> DataFrame:
    """Return each token contract's latest name and symbol, transfer count and transfer time range.

    Anyone can deploy a contract with an existing symbol. `is_lookalike` flags all but the contract
    with the most transfers for each case-insensitive symbol, breaking ties by lowest address.
    """
    latest_record = F.max(
        F.struct(*ARRIVAL_ORDER, "token_name", "token_symbol", "tx_timestamp")
    )
    contracts = materialize(
        _filter_with_contract(token_transfers)
        .groupBy(*_TRANSFER_KEY)
        .agg(latest_record.alias("seen"))
        .groupBy("contract_address")
        .agg(
            F.max("seen")["token_name"].alias("token_name"),
            F.max("seen")["token_symbol"].alias("token_symbol"),
            F.count("*").alias("transfer_count"),
            F.min("seen.tx_timestamp").alias("first_transfer_at"),
            F.max("seen.tx_timestamp").alias("last_transfer_at"),
        )
    )
    normalized = contracts.withColumn(
        "symbol", F.nullif(F.lower("token_symbol"), F.lit(""))
    )
    top_contract = F.min(F.struct(-F.col("transfer_count"), "contract_address"))[
        "contract_address"
    ]
    owners = normalized.groupBy("symbol").agg(top_contract.alias("owner"))
    is_lookalike = F.coalesce(F.col("owner") != F.col("contract_address"), F.lit(False))
    flagged = join_lookup(normalized, owners, "symbol").withColumn(
        "is_lookalike", is_lookalike
    )
    return flagged.drop("symbol", "owner")
