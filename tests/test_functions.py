"""Tests comparing column functions with plain Python results."""

import sys
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import addresses, amounts, keys, times
from ledgerloom.functions.json_text import parse_json_object
from ledgerloom.schemas import AMOUNT, TIME, Table
from tests.support import A, at, create_df

EXACT_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)
MAX_AMOUNT = Decimal("99999999999999999999.999999999999999999")


def evaluate(spark, column_fn, dtypes, inputs):
    """Evaluate a column function on each tuple of arguments and return the results."""
    columns = {f"argument_{n}": dtype for n, dtype in enumerate(dtypes)}
    rows = [dict(zip(columns, args, strict=True)) for args in inputs]
    result_df = create_df(spark, Table("arguments", columns), rows).select(
        column_fn(*map(F.col, columns))
    )
    return [row[0] for row in result_df.collect()]


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(addresses.WHITE_SPACE) == spaces - set(separators)


def test_lenient_address_normalization_and_strict_validation(spark):
    non_hex = "0x" + "z" * 39 + "\N{COIN}"
    mixed_case = "0x" + "aB" * 20
    cases = {
        A: (A, A),
        mixed_case: (mixed_case.lower(), mixed_case),
        A.upper(): (A, None),
        f"\t{A}\N{IDEOGRAPHIC SPACE}": (A, None),
        f"{A}\n": (A, None),
        non_hex: (non_hex, None),
        A[:-1]: (None, None),
        "": (None, None),
        None: (None, None),
    }

    def normalize_and_validate(address):
        return F.array(
            addresses.normalize_address(address), addresses.validate_address(address)
        )

    assert list(
        map(tuple, evaluate(spark, normalize_and_validate, ["string"], zip(cases)))
    ) == list(cases.values())


def test_wei_conversion_is_exact_over_the_whole_range(spark):
    values = [
        MAX_AMOUNT,
        MAX_AMOUNT.copy_negate(),
        Decimal("1E-18"),
        Decimal(0),
        Decimal("-1.5"),
    ]
    wei = evaluate(spark, amounts.to_wei, [AMOUNT], zip(values))
    assert wei == [value.scaleb(18, EXACT_CONTEXT) for value in values]
    restored = evaluate(
        spark, lambda v: amounts.from_wei(amounts.to_wei(v)), [AMOUNT], zip(values)
    )
    assert restored == values


def test_sums_and_differences_preserve_wei_precision(spark):
    values = map(Decimal, ["1E-18", "-7.5", "49999999999999999999.999999999999999999"])
    pairs = list(product(values, repeat=2))
    sums = evaluate(spark, amounts.exact_sum, [AMOUNT] * 2, pairs)
    assert sums == [EXACT_CONTEXT.add(*pair) for pair in pairs]
    differences = evaluate(
        spark, amounts.exact_difference, [AMOUNT] * 2, [*pairs, (MAX_AMOUNT, None)]
    )
    assert differences == [*(EXACT_CONTEXT.subtract(*pair) for pair in pairs), None]


def test_base_units_are_scaled_by_token_decimals(spark):
    cases = {
        ("1500000", 6): Decimal("1.5"),
        ("49", 20): Decimal(0),
        ("50", 20): Decimal("1E-18"),
        ("9" * 38, 18): MAX_AMOUNT,
        ("9" * 39, 19): None,
        ("1" + "0" * 77, 60): Decimal(10**17),
        ("1" + "0" * 20, 0): None,
        ("7", 999): Decimal(0),
    }
    scaled = evaluate(spark, amounts.scale_base_units, ["string", "int"], cases)
    assert scaled == list(cases.values())


@pytest.mark.parametrize("places", [4, 6])
def test_rounded_mean_avoids_double_rounding(spark, places):
    totals = [
        "0.000001499999999999",
        "0.0000015",
        "-0.0000015",
        "0.000149999",
        "-0.00015",
        "1E+19",
    ]
    cases = [(Decimal(total), 3) for total in totals]
    unit = Decimal(1).scaleb(-places)
    expected = [
        EXACT_CONTEXT.divide(total, count).quantize(unit, context=EXACT_CONTEXT)
        for total, count in cases
    ]

    def mean(total, count):
        return amounts.rounded_mean(total, count, places)

    assert evaluate(spark, mean, [AMOUNT, "bigint"], [*cases, (None, 0)]) == [
        *expected,
        None,
    ]


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamps = [
        at("03-10 02:30:00.5"),
        at("11-03 01:30"),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    iso_strings = evaluate(spark, times.iso_text, [TIME], zip(timestamps))
    assert iso_strings == [ts.isoformat() for ts in timestamps]
    hours = evaluate(
        spark, lambda ts: times.floor_time(ts, 3600), [TIME], zip(timestamps)
    )
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_surrogate_keys_distinguish_nulls_field_boundaries_and_order(spark):
    values = list(product([None, "", "-", "a", "A", "a ", "1:a", "aa"], repeat=3))
    surrogate_keys = evaluate(spark, keys.surrogate_key, ["string"] * 3, values * 2)
    assert len(set(surrogate_keys)) == len(values)
    assert {len(key) for key in surrogate_keys} == {64}


def test_document_ids_sort_by_timestamp(spark):
    documents = [
        (at("01-01 00:00"), "z"),
        (at("01-01 00:00:01"), "a"),
        (at("02-01 00:00"), ""),
    ]
    ids = evaluate(spark, keys.document_id, [TIME, "string"], documents)
    assert ids == sorted(ids)
    assert {len(doc_id) for doc_id in ids} == {24}


def test_parse_json_object_requires_single_complete_object(spark):
    # Synthetic inputs: all but the first two are deliberately invalid.
    valid = ['{"a":"x"}', ' {"b":[1],\n"a":"x"} ']
    invalid = ['{"a":"x"', '{"a":"x"} y', '{"a":"x"},{}', '[{"a":"x"}]', "{'a':'x'}"]
    invalid += ["null", "", None]
    inputs = zip(valid + invalid)
    parsed = evaluate(
        spark, lambda text: parse_json_object(text, "a string"), ["string"], inputs
    )
    assert parsed == [("x",)] * len(valid) + [None] * len(invalid)
