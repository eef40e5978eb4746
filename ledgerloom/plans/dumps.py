"""Jobs that export raw documents to JSON Lines and parse them back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.documents import SCANNED_COLUMNS, parse_documents
from ledgerloom.schemas import DOCUMENT_DUMP, Table
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.json_lines import (
    FOLDERS,
    export_documents,
    new_export,
    read_dump_lines,
)
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Replace, Store

# Quarantine table for the lines rejected by the latest scan.
MALFORMED_LINES = Table("unsound_lines", {**DOCUMENT_DUMP.columns, "reason": "string"})


def export_raw_documents(raw: Store, export_path: str) -> None:
    """Write both raw tables as the current export, including duplicates and rows without a key."""
    spark = raw.spark
    with new_export(spark, export_path) as output_dir:
        run_in_parallel(
            spark,
            lambda table: export_documents(raw.read(table), table, output_dir),
            FOLDERS,
        )


def scan_document_dump(dump: DataFrame | str, raw: Store) -> DataFrame:
    """Return a dump's valid lines as typed rows, and quarantine malformed lines with a reason.

    `dump` is a DataFrame of lines or the path to a directory with the export layout.
    """
    lines = read_dump_lines(raw.spark, dump) if isinstance(dump, str) else dump
    is_malformed = F.col("reason").isNotNull()
    parsed = parse_documents(lines).withColumn(
        "json_text", F.when(is_malformed, F.col("json_text"))
    )
    parsed = materialize(parsed)
    raw.commit(Replace(MALFORMED_LINES, parsed.filter(is_malformed)))
    return parsed.filter(~is_malformed).select(*SCANNED_COLUMNS)
