"""Read and write JSON Lines exports of the raw store.

Each export is written to a new subfolder and then published by a numbered pointer file in
`_exports`. This replaces the previous export atomically and leaves it readable if the job fails.
Nothing is deleted; superseded subfolders are left to a retention job.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.documents import (
    KINDS,
    document_json,
    exported_type,
    json_name,
)
from ledgerloom.operators.keyed import union_all
from ledgerloom.schemas import RAW_TRANSACTIONS, RAW_WALLETS, Table, ddl
from ledgerloom.sources.files import HadoopFiles

# An export contains one folder per document kind.
FOLDERS = {RAW_TRANSACTIONS: "transactions", RAW_WALLETS: "wallets"}


@contextmanager
def new_export(spark: SparkSession, export: str) -> Iterator[str]:
    """Yield a new subfolder of `export` and publish it as current if the block succeeds."""
    files = HadoopFiles(spark)
    version = _count_published_exports(files, export) + 1
    subfolder = f"{version:010d}-{uuid4().hex[:12]}"
    yield f"{export}/{subfolder}"
    files.create_text(_pointer_path(export, version), subfolder)


def get_current_export_path(spark: SparkSession, export: str) -> str:
    """Return the latest published subfolder, or `export` itself for a dump from another tool."""
    files = HadoopFiles(spark)
    version = _count_published_exports(files, export)
    return (
        f"{export}/{files.read_text(_pointer_path(export, version))}"
        if version
        else export
    )


def export_documents(documents_df: DataFrame, table: Table, folder: str) -> None:
    """Write a raw table's documents as JSON Lines to a new export folder."""
    documents_df.select(document_json(table)).write.text(f"{folder}/{FOLDERS[table]}")


def read_export(spark: SparkSession, table: Table, export: str) -> DataFrame:
    """Read an export with the table's column names, leaving decimals and timestamps as strings."""
    fields = {
        json_name(name): exported_type(dtype) for name, dtype in table.columns.items()
    }
    reader = spark.read.schema(ddl(fields)).option("mode", "FAILFAST")
    return reader.json(
        f"{get_current_export_path(spark, export)}/{FOLDERS[table]}"
    ).toDF(*table.columns)


def read_dump_lines(spark: SparkSession, export: str) -> DataFrame:
    """Read the unparsed transaction and wallet lines as `document_dump` rows.

    Line IDs are unique but not consecutive. They follow the input splits, which a retried task
    reads in the same order.
    """
    folder = get_current_export_path(spark, export)
    lines_df = union_all(
        spark.read.text(f"{folder}/{FOLDERS[kind.table]}").select(
            F.lit(label).alias("doc_kind"), F.col("value").alias("json_text")
        )
        for label, kind in KINDS.items()
    )
    return lines_df.select(F.monotonically_increasing_id().alias("line_id"), "*")


def _count_published_exports(files: HadoopFiles, export: str) -> int:
    return files.count(f"{export}/_exports/*.txt")


def _pointer_path(export: str, version: int) -> str:
    return f"{export}/_exports/{version:010d}.txt"
