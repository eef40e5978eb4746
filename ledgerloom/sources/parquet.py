"""Batch and streaming readers for Parquet tables with declared schemas."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import Table, ddl


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def scan(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<folder>/<table>.parquet`, which may be one file or a folder of files."""
    return spark.read.schema(table.ddl).parquet(table_path(folder, table))


def scan_stream(
    spark: SparkSession, folder: str, table: Table, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read `<folder>/<table>.parquet` as a file stream."""
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    pattern = f"{folder}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(pattern)


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Save `df` as a new catalog table bucketed by `key`, and read it back.

    The data is shuffled once, on write. With transactions bucketed by `hash`, downstream staging,
    uniqueness checks and reconciliation all run within buckets.
    """
    df.repartition(buckets, key).write.bucketBy(buckets, key).saveAsTable(
        name, "parquet"
    )
    return df.sparkSession.table(name)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = (
        f"cast(null as {dtype}) as `{name}`" for name, dtype in table.columns.items()
    )
    return spark.sql(f"select {', '.join(null_exprs)} where false")


def create_literal_df(
    spark: SparkSession, columns: dict[str, str], rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame (e.g. a report or cursor) from a literal, without a Python worker."""
    string_rows = [
        {name: str(value) for name, value in row.items() if value is not None}
        for row in rows
    ]
    string_schema = ddl(dict.fromkeys(columns, "string"))
    parsed = F.from_json(
        F.lit(json.dumps(string_rows)), f"array<struct<{string_schema}>>"
    )
    return Table("literal", columns).conform(
        spark.sql("select 1").select(F.inline(parsed))
    )
