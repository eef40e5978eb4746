"""Tests for JSON Lines scans and exports. Inputs are synthetic, and many deliberately malformed."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from unittest import mock

import pytest
from ledgerloom.plans import dumps
from ledgerloom.queries.raw_store import scan_document_dump
from ledgerloom.schemas import (
    AMOUNT,
    DOCUMENT_DUMP,
    RAW_TRANSACTIONS,
    RAW_WALLETS,
    TIME,
)
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.json_lines import read_export
from ledgerloom.sources.store import Replace, Store
from tests.support import Stopped, at, create_df, rows_of


def scan_lines(spark, store, doc_kind, lines):
    rows = [
        {"line_id": n, "doc_kind": doc_kind, "json_text": line}
        for n, line in enumerate(lines)
    ]
    return dumps.scan_document_dump(create_df(spark, DOCUMENT_DUMP, rows), store)


def test_amounts_are_parsed_without_float_precision_loss(spark, store):
    amounts = {
        "1.234567890123456789": "1.234567890123456789",
        "12.345678901234567891e-1": "1.234567890123456789",
        "0.00000000000000000049999999999999999999999999": "0",
        '"-5E-19"': "-1E-18",
        '"0E+50"': "0",
        "7": "7",
    }
    lines = [f'{{"value_eth":{literal},"hash":"h"}}' for literal in amounts]
    parsed_rows = rows_of(
        scan_lines(spark, store, "transaction", lines), "line_id", "value_eth"
    )
    assert parsed_rows == list(enumerate(map(Decimal, amounts.values())))


def test_malformed_lines_are_quarantined_with_a_reason(spark, store):
    reasons = {
        '{"hash":"h"': "not_a_json_object",
        '{"hash":"h"}]': "not_a_json_object",
        '{"hash":""}': "missing_key",
        '{"hash":5}': "missing_key",
        '{"hash":"h","to_address":{}}': "bad_to_address",
        '{"hash":"h","value_eth":"NaN"}': "bad_value_eth",
        '{"hash":"h","value_eth":"1,5"}': "bad_value_eth",
        '{"hash":"h","value_eth":1e20}': "bad_value_eth",
        '{"hash":"h","gas_used":1.5}': "bad_gas_used",
        '{"hash":"h","gas_price":9223372036854775808}': "bad_gas_price",
        '{"hash":"h","block_number":""}': "bad_block_number",
        '{"hash":"h","is_error":"no"}': "bad_is_error",
        '{"hash":"h","timestamp":"2024-02-30T00:00:00"}': "bad_timestamp",
        '{"hash":"h","timestamp":"2024-02-03T00:00:00Z"}': "bad_timestamp",
    }
    assert scan_lines(spark, store, "transaction", reasons).isEmpty()
    assert (
        dict(rows_of(store.read(dumps.MALFORMED_LINES), "json_text", "reason"))
        == reasons
    )


def test_scan_applies_defaults_and_ignores_extra_fields(spark, store):
    line = '{"address":" a ","added_at":"2024-03-10T02:30:00.5",'
    line += '"gas_used":"x","notes":{"n":1,"n":2}}'
    parsed_df = scan_lines(spark, store, "wallet", [line])
    columns = "doc_key", "transaction_count", "added_at", "last_updated", "is_error"
    assert rows_of(parsed_df, *columns) == [
        (" a ", 0, at("03-10 02:30:00.5"), None, None)
    ]
    assert scan_lines(spark, store, "Wallet", [line]).isEmpty()


def test_export_is_atomic_and_preserves_existing_files(spark, store, tmp_path):
    export_dir = tmp_path / "data"
    (export_dir / "wallets").mkdir(parents=True)
    (export_dir / "wallets" / "dump.json").write_text('{"address":"foreign"}')

    def export_wallet(address):
        store.commit(
            Replace(RAW_WALLETS, create_df(spark, RAW_WALLETS, [{"address": address}]))
        )
        dumps.export_raw_documents(store, str(export_dir))

    def read_addresses():
        return rows_of(read_export(spark, RAW_WALLETS, str(export_dir)), "address")

    assert read_addresses() == [("foreign",)]
    export_wallet("first")
    existing_paths = {export_dir / "wallets" / "dump.json", *export_dir.rglob("*")}
    with mock.patch.object(
        HadoopFiles, "create_text", side_effect=Stopped
    ), pytest.raises(Stopped):
        dumps.export_raw_documents(
            Store(spark, str(tmp_path / "empty")), str(export_dir)
        )
    assert read_addresses() == [("first",)]
    export_wallet("second")
    assert read_addresses() == [("second",)] and existing_paths <= set(
        export_dir.rglob("*")
    )


def read_value(value, column_type):
    """Convert a JSON value to the column type in plain Python, raising an error if it is invalid."""
    if column_type == TIME:
        return datetime.fromisoformat(value)
    if column_type == AMOUNT and Decimal(value).is_finite():
        return Decimal(value).quantize(
            Decimal("1E-18"), ROUND_HALF_UP, Context(prec=38)
        )
    if column_type in ("int", "bigint") and re.fullmatch("-?[0-9]+", str(value)):
        return int(value)
    if type(value) is {"string": str, "boolean": bool}.get(column_type):
        return value
    raise ValueError(value)
