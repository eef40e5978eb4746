"""A copy of the warehouse optimized for address lookups and block-range queries.

Parquet has no indexes, but scans can skip row groups using min/max statistics. Transactions are
therefore stored in four sort orders, one per lookup type, each range-partitioned across files.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import matching, prefilter_by_keys
from ledgerloom.plans.marts import register_statistics_views
from ledgerloom.schemas import DWH_TRANSACTIONS, DWH_WALLETS, Table
from ledgerloom.sources.store import Marks, Store, Upsert, range_partition

# Maps each role that an address can have in a transaction to its column.
ROLES = {"wallet": "wallet_address", "sender": "from_address", "receiver": "to_address"}
# Maximum number of addresses to push down as an IN filter; larger sets use a join.
MAX_LISTED_ADDRESSES = 1000


def sorted_copy(column: str) -> Table:
    return replace(
        DWH_TRANSACTIONS, name=f"transactions_by_{column}", sorted_by=(column,)
    )


def index_for_search(
    wallets: DataFrame,
    transactions: DataFrame,
    store: Store,
    marks: Marks | None = None,
) -> None:
    """Upsert a batch of warehouse rows by ID and register statistics views over all stored rows.

    Only the new batch is written, so it becomes searchable without rewriting earlier batches.
    """
    sorted_tables = map(sorted_copy, [*ROLES.values(), "block_number"])
    writes = [
        Upsert(table, range_partition(table, transactions)) for table in sorted_tables
    ]
    store.commit(Upsert(DWH_WALLETS, wallets), *writes, marks=marks)
    register_statistics_views(
        store.read(DWH_WALLETS), store.read(sorted_copy(ROLES["wallet"]))
    )


def find_by_address(store: Store, role: str, *addresses: str) -> DataFrame:
    """Return transactions where one of a few addresses has the given role (case-sensitive)."""
    return store.read(sorted_copy(ROLES[role])).filter(
        F.col(ROLES[role]).isin(list(addresses))
    )


def find_by_addresses(store: Store, role: str, addresses: DataFrame) -> DataFrame:
    """Like `find_by_address`, but take a DataFrame with an `address` column.

    The DataFrame can be of any size and may contain duplicates.
    """
    column = ROLES[role]
    lookup_keys = addresses.select(F.col("address").alias(column)).dropna().distinct()
    if (
        len(key_rows := lookup_keys.take(MAX_LISTED_ADDRESSES + 1))
        <= MAX_LISTED_ADDRESSES
    ):
        return find_by_address(store, role, *(address for (address,) in key_rows))
    return matching(
        prefilter_by_keys(store.read(sorted_copy(column)), lookup_keys, column),
        lookup_keys,
        column,
    )


def find_by_blocks(store: Store, start_block: int, end_block: int) -> DataFrame:
    """Return the transactions from `start_block` to `end_block`, inclusive."""
    return store.read(sorted_copy("block_number")).filter(
        F.col("block_number").between(start_block, end_block)
    )
