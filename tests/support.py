"""Helpers for building test tables and comparing results. All addresses and hashes are synthetic."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.operators.staging import stage_transactions
from ledgerloom.schemas import Table
from ledgerloom.sources.store import Store

A, B, C, D, E = ("0x" + letter * 40 for letter in "abcde")
NOW = datetime(2024, 4, 1)

SNAPSHOT_TABLES = (
    schemas.RAW_TRANSACTIONS,
    schemas.RAW_WALLETS,
    schemas.DWH_TRANSACTIONS,
    schemas.DWH_WALLETS,
    schemas.EXPLORER_RESPONSES,
    schemas.BACKFILL_RESPONSES,
    schemas.WALLET_REQUESTS,
    schemas.DOCUMENT_DUMP,
    schemas.SYNC_STATE,
    schemas.MONITOR_RUNS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    schemas.TIME: pa.timestamp("us"),
    schemas.AMOUNT: pa.decimal128(38, 18),
    schemas.WEI: pa.decimal128(38, 0),
}


def at(text: str) -> datetime:
    """Parse a timestamp in 2024, e.g. at("01-31 09:30")."""
    return datetime.fromisoformat(f"2024-{text}")


def make_date(text: str) -> date:
    """Parse a date in 2024, e.g. make_date("01-31")."""
    return at(text).date()


def transfer(
    id, wallet=A, sender=A, receiver=B, value="1", time="01-01 10:00", **other
) -> dict:
    """Build a warehouse transaction row."""
    return {
        "id": id,
        "hash": f"h{id}",
        "wallet_address": wallet,
        "from_address": sender,
        "to_address": receiver,
        "value_eth": None if value is None else Decimal(value),
        "gas_used": 21000,
        "gas_price": 10**9,
        "is_error": False,
        "tx_timestamp": at(time) if isinstance(time, str) else time,
        "loaded_at": at("01-03 00:00"),
    } | other


def item(hash, **fields) -> dict:
    """Build an explorer page item with valid defaults."""
    defaults = {"from": A, "to": B, "value": "1", "gasUsed": "21000", "gasPrice": "7"}
    return {
        "hash": hash,
        **defaults,
        "blockNumber": "5",
        "timeStamp": "1704067200",
    } | fields


def response(
    id, result, wallet=A, action="txlist", time="03-30 10:00", **other
) -> dict:
    """Build an explorer response: a success if `result` is a list of items, otherwise an error."""
    status = "1" if isinstance(result, list) else "0"
    return {
        "response_id": id,
        "wallet_address": wallet,
        "api_action": action,
        "fetched_at": at(time),
        "body": json.dumps({"status": status, "message": "NOTE", "result": result}),
    } | other


def create_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def staged(spark: SparkSession, transfers: Iterable[Mapping]) -> DataFrame:
    return stage_transactions(create_df(spark, schemas.DWH_TRANSACTIONS, transfers))


def write_snapshot(
    snapshot_dir: Path, tables: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Write a snapshot with the given rows and return its path. All other tables are empty."""
    snapshot_dir.mkdir(exist_ok=True)
    for table in SNAPSHOT_TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            snapshot_dir / f"{table.name}.parquet",
        )
    return str(snapshot_dir)


def write_landing_file(
    landing_dir: Path, table: Table, rows: Iterable[Mapping]
) -> None:
    """Add a file to a table's landing directory atomically, since a stream may be reading it."""
    table_dir = landing_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def run_sql(snapshot_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a snapshot and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in SNAPSHOT_TABLES:
            path = f"{snapshot_dir}/{table.name}.parquet"
            conn.sql(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{path}')"
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples sorted by their non-float values, nulls last."""

    def sort_key(row: tuple) -> list:
        sort_values = [0 if isinstance(value, float) else value for value in row]
        return [(value is None, 0 if value is None else value) for value in sort_values]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_result(
    result_df: DataFrame, schema: str, expected: Iterable[Iterable]
) -> None:
    """Assert that the columns in `schema` ("name type, ...") have the expected types and rows."""
    expected_dtypes = [tuple(column.split()) for column in schema.split(", ")]
    selected_df = result_df.select(*(name for name, _ in expected_dtypes))
    assert selected_df.dtypes == expected_dtypes
    assert_same_rows(selected_df.collect(), expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_before_commit(store: Store) -> AbstractContextManager:
    """Make jobs on the store fail after writing all files but before committing any."""
    return mock.patch.object(store._files, "create_text", side_effect=Stopped)
