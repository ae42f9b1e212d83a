"""Strict JSON parsing.

Left to itself, `from_json` forgives what a message contract can't: it keeps the leading fields of
a cut message, ignores text after the value, and accepts single quotes and a bare NaN.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, NumericType, StructType

from tickflow.functions.evaluation import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# A member name that no message holds, like the boundary between the parts of a mail.
_SENTINEL = uuid.uuid4().hex

# JSON types by the first letters of a variant's SQL type. Every other SQL type is a number.
_JSON_TYPES = {
    "STRI": "string",
    "BOOL": "boolean",
    "OBJE": "object",
    "ARRA": "array",
    "VOID": "null",
}


def parse_json_strict(text: Column, ddl: str) -> Column:
    """Text that is exactly one JSON value, as the given type; anything else gives null.

    The parser stops after the first value and never sees trailing text. So the text is parsed as
    the first member of an object whose second member is the boundary. The boundary is reached, in
    second place, only if the text is one complete value.
    """
    wrapped = F.concat(
        F.lit('{"members":{"value":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    parsed = F.from_json(
        wrapped, f"members map<string,{ddl}>, error string", _STRICT_JSON_OPTIONS
    )

    def value_if_whole(result: Column) -> Column:
        members = result["members"]
        is_whole = result["error"].isNull() & (
            F.get(F.map_keys(members), 1) == _SENTINEL
        )
        return F.when(is_whole, F.get(F.map_values(members), 0))

    return let(parsed, value_if_whole)


def decode_utf8(payload: Column) -> Column:
    """Bytes as text, or null if they aren't valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def object_ddl(fields: Iterable[str], types: Mapping[str, str]) -> str:
    """The type of a JSON object. Fields without an entry in `types` are text."""
    members = (f"`{name}`:{types.get(name, 'string')}" for name in fields)
    return f"struct<{','.join(members)}>"


def json_type(value: Column) -> Column:
    """A variant's type: string, number, boolean, object, array, or null for no value."""
    by_prefix = F.create_map(
        *(F.lit(part) for pair in _JSON_TYPES.items() for part in pair)
    )
    found = F.try_element_at(by_prefix, F.substring(F.schema_of_variant(value), 1, 4))
    return F.when(value.isNull(), "null").otherwise(F.coalesce(found, F.lit("number")))


def json_number(value: Column) -> Column:
    """A variant's number as a double. Any other value gives null, quoted digits included."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def cast_variant(value: Column, kind: DataType) -> Column:
    """A variant as the given type. A mistyped number, list or object is null, at any depth."""
    if isinstance(kind, StructType):
        members = (
            cast_variant(
                F.try_variant_get(value, f'$["{field.name}"]', "variant"),
                field.dataType,
            )
            for field in kind
        )
        return F.when(json_type(value) == "object", F.struct(*members).cast(kind))
    if isinstance(kind, ArrayType):
        return F.transform(
            value.try_cast("array<variant>"),
            lambda v: cast_variant(v, kind.elementType),
        )
    if isinstance(kind, IntegralType):
        return F.when(json_number(value) % 1 == 0, value.try_cast(kind))
    return (json_number(value) if isinstance(kind, NumericType) else value).try_cast(
        kind
    )
