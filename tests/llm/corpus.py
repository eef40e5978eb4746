"""Helpers for building small test corpora. All words, pages and URLs are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that could collide with the operators' temporary columns.
CLASHING_NAMES = (
    *(
        "doc",
        "variant",
        "position",
        "first",
        "count",
        "row",
        "id",
        "rest",
        "words",
        "token",
    ),
    *("start", "length", "size", "digest", "payload", "_work0", "_WORK1", "odd.name"),
)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def words(seed: object, count: int) -> list[str]:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = Random(str(seed))
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def join_words(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    row_type = pa.struct({"doc_id": pa.int64(), "text": pa.string()})
    batch = pa.RecordBatch.from_struct_array(pa.array(list(rows), row_type))
    return spark.createDataFrame(pa.Table.from_batches([batch]))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("untouched") for name in CLASHING_NAMES})


def assert_clashing_columns_unchanged(rows: list) -> None:
    assert {row[name] for row in rows for name in CLASHING_NAMES} == {"untouched"}


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def run_sql(data_dir: Path, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "labels"):
            conn.sql(
                f"create view {name} as from read_parquet('{data_dir}/{name}.parquet')"
            )
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
