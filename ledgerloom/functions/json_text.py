"""Strict JSON parsing with native Spark expressions that run in the JVM."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_TYPE_MAPPING = (
    "VOID:null,STRING:text,BOOLEAN:boolean,BIGINT:number,DECIMAL:number,DOUBLE:number"
)
# Use a random field name so the sentinel cannot collide with input fields.
_END_SENTINEL = f"end_{uuid4().hex}"


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse into a struct of `fields`, or null if the input is not one complete JSON object.

    A field that does not match its declared type is parsed as null.
    """
    return _parse_complete_json(
        text,
        f"struct<{fields}, {_END_SENTINEL} boolean>",
        lambda obj: obj.dropFields(_END_SENTINEL),
    )


def parse_json_fields(text: Column) -> Column:
    """Parse into a map of variants, or null if the input is not one complete JSON object."""
    return _parse_complete_json(text, "map<string, variant>", lambda obj: obj)


def _parse_complete_json(
    text: Column, data_type: str, postprocess: Callable[[Column], Column]
) -> Column:
    """Parse JSON, rejecting the truncated objects and trailing content that `from_json` accepts.

    The input is wrapped in a two-element array ending in a sentinel that the input cannot forge.
    The object is complete only if the parser reaches the sentinel as the second element.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    pair = F.from_json(wrapped, f"array<{data_type}>", _STANDARD_JSON)
    valid_pairs = F.filter(
        F.array(pair),
        lambda arr: (F.size(arr) == 2) & ~F.get(arr, 1)[_END_SENTINEL].isNull(),
    )
    # Apply `postprocess` inside a higher-order function, or Spark would reparse for every field.
    return F.get(F.transform(valid_pairs, lambda arr: postprocess(F.get(arr, 0))), 0)


def json_type(value: Column) -> Column:
    """Classify a variant as null, text, boolean, number or nested. Missing values count as null."""
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "(", 1
    )
    type_mapping = F.str_to_map(F.lit(_JSON_TYPE_MAPPING))
    return F.coalesce(F.try_element_at(type_mapping, spark_type), F.lit("nested"))
