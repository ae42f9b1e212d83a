"""Parsing and serialisation of tick messages: UTF-8 JSON objects with twelve fields."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.functions.json_values import (
    json_number,
    let,
    object_ddl,
    parse_json_strict,
    decode_utf8,
)
from tickflow.schemas import MESSAGE_FIELDS, NUMBER_FIELDS

_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def parse_tick(payload: Column, variant_fields: Collection[str] = ()) -> Column:
    """Parse a payload into a message struct, or null if it isn't a single UTF-8 JSON object.

    Missing fields are null and extra fields are ignored. A non-numeric value in a numeric field
    becomes null and sets `has_bad_number`. Only these messages and malformed ones need the second,
    slower parse that checks each value's type.

    Args:
        variant_fields: String fields to keep as variants so their JSON type can be validated later,
            plus any additional fields to read as variants.
    """
    fields = dict.fromkeys((*MESSAGE_FIELDS, *variant_fields))

    def parse(number_type: str) -> Column:
        types = dict.fromkeys(variant_fields, "variant") | dict.fromkeys(
            NUMBER_FIELDS, number_type
        )
        return parse_json_strict(decode_utf8(payload), object_ddl(fields, types))

    def mark_valid(message: Column) -> Column:
        return message.withField("has_bad_number", F.lit(False))

    def nullify_bad_numbers(message: Column) -> Column:
        cleaned = message.withField("has_bad_number", F.lit(True))
        for name in NUMBER_FIELDS:
            cleaned = cleaned.withField(name, json_number(message[name]))
        return cleaned

    return F.coalesce(
        let(parse("double"), mark_valid), let(parse("variant"), nullify_bad_numbers)
    )


def encode_tick(*fields: Column | str) -> Column:
    """Serialise the fields as a UTF-8 JSON object, including null fields."""
    return F.to_json(F.struct(*fields), _JSON_WRITE_OPTIONS).cast("binary")


def event_id(*cols: Column | str) -> Column:
    """Hash the columns into a deterministic 128-bit event ID, so reruns send the same IDs."""
    return F.substring(
        F.sha2(F.to_json(F.struct(*cols), _JSON_WRITE_OPTIONS), 256), 1, 32
    )
