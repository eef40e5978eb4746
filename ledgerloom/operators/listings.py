"""Ranking and stable pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ordered import with_window_measures, running_sum
from ledgerloom.operators.statistics import row_count

# Pages up to this row position use a top-k query; deeper pages number the whole table in parallel.
MAX_TOP_K = 10_000


def _rank_top_rows(
    rows: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top rows with their rank. Each task, and the window, keeps only `limit` rows."""
    top_rows = rows.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_wallets(transactions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top watched wallets by volume, nulls first. Addresses are case-sensitive."""
    totals = transactions.groupBy("wallet_address").agg(
        F.count("*").alias("tx_count"), F.sum("value_eth").alias("total_volume")
    )
    order_by = [F.desc_nulls_first("total_volume"), F.asc_nulls_last("wallet_address")]
    return _rank_top_rows(totals, order_by, limit, "volume_rank")


def paginate_documents(
    documents: DataFrame, key: str, limit: int = 100, skip: int = 0
) -> DataFrame:
    """Return a page of raw documents sorted by key, nulls last, with positions and the total count.

    The document ID breaks ties, so consecutive pages never overlap or miss a document.
    """
    if limit < 0 or skip < 0:
        raise ValueError("limit and skip cannot be negative")
    order_by = [F.col(key).isNull(), F.col(key), F.col("doc_id")]
    if skip + limit <= MAX_TOP_K:
        ranked = _rank_top_rows(documents, order_by, skip + limit, "place")
    else:
        single_group = documents.withColumn("list", F.lit(0))
        ranked = with_window_measures(
            single_group, "list", order_by, {"place": running_sum(F.lit(1))}
        )
    return ranked.filter(F.col("place").between(skip + 1, skip + limit)).select(
        F.col("place").cast("bigint").alias("list_position"),
        *documents.columns,
        row_count(documents).alias("total_count"),
    )
