"""PII formats: how each is detected, validated and encoded for permutation.

A format encodes a valid value as mixed-radix digits and decodes it again. Every digit combination
maps to a valid value with the same layout, so the permuted output is always valid.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.functions.evaluation import let
from tickflow.llm.columns import interleave, matches, total

# The 73,049 days from 1900 to 2099, as the product of two radices.
FIRST_DAY = "1900-01-01"
DAY_RADICES = (17, 4297)
# Maps each IBAN length to the country codes that use it.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE GI IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}


@dataclass(frozen=True)
class PiiFormat:
    """Detection, validation and encoding rules for one PII format.

    Attributes:
        kind: PII type name. Equal values of the same kind get equal pseudonyms in any layout.
        pattern: Regex that matches candidate values.
        is_valid: Checks whether a candidate is a valid value.
        places: Encodes a valid value as an array of (`digit`, `radix`) structs.
        render: Rebuilds the value from replacement digits.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    places: Callable[[Column], Column]
    render: Callable[[Column, Column], Column]


def _standalone_pattern(pattern: str) -> str:
    """Prevent `pattern` from matching inside a word, decimal or longer dotted or dashed code."""
    return rf"(?<!\w)(?<!\d[./-])(?:{pattern})(?!\w|[./-]\d)"


def _place(digit: Column, radix: Column | int) -> Column:
    return F.struct(
        digit.cast("long").alias("digit"), F.lit(radix).cast("long").alias("radix")
    )


def _extract_numbers(value: Column, pattern: str) -> Column:
    return matches(value, pattern).cast("array<long>")


def _replace_numbers(value: Column, pattern: str, numbers: Column) -> Column:
    return interleave(F.split(value, pattern), numbers.cast("array<string>"))


def _digit_extractor(pattern: str) -> Callable[[Column], Column]:
    return lambda value: F.transform(
        _extract_numbers(value, pattern), lambda digit: _place(digit, 10)
    )


def _card_format() -> PiiFormat:
    """Build the Luhn-validated payment card format, preserving the leading network digit."""
    payload_pattern = r"(?<!^)\d(?!$)"
    check_digit_pattern = r"\d$"

    def compute_check_digit(value: Column) -> Column:
        def apply_luhn_weight(digit: Column, index: Column) -> Column:
            return F.when((index % 2 == 0) & (digit < 9), 2 * digit % 9).otherwise(
                digit
            )

        return F.pmod(
            -total(
                F.transform(
                    F.reverse(_extract_numbers(value, r"\d(?!$)")), apply_luhn_weight
                )
            ),
            10,
        )

    def render(value: Column, digits: Column) -> Column:
        replaced = _replace_numbers(value, payload_pattern, digits)
        return let(
            replaced,
            lambda card: _replace_numbers(
                card, check_digit_pattern, F.array(compute_check_digit(card))
            ),
        )

    return PiiFormat(
        "card",
        _standalone_pattern(
            r"[1-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
        ),
        lambda value: compute_check_digit(value)
        == _extract_numbers(value, check_digit_pattern)[0],
        _digit_extractor(payload_pattern),
        render,
    )


def _iban_format() -> PiiFormat:
    """Build the checksum-validated IBAN format, preserving letters (country and bank codes)."""
    payload_pattern = r"(?<=.{4})\d"

    def compute_check_digits(value: Column) -> Column:
        def update_remainder(acc: Column, char: Column) -> Column:
            return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

        chars = matches(
            F.concat(F.substr(value, F.lit(5)), value.substr(1, 2), F.lit("00")), r"\w"
        )
        return F.format_string(
            "%02d", 98 - F.aggregate(chars, F.lit(0), update_remainder)
        )

    def render(value: Column, digits: Column) -> Column:
        replaced = _replace_numbers(value, payload_pattern, digits)
        return let(
            replaced,
            lambda account: F.overlay(account, compute_check_digits(account), 3),
        )

    iban_pattern = "|".join(
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    return PiiFormat(
        "iban",
        r"(?=[A-Z]{2}\d)" + _standalone_pattern(iban_pattern),
        lambda value: compute_check_digits(value) == value.substr(3, 2),
        _digit_extractor(payload_pattern),
        render,
    )


def _phone_format() -> PiiFormat:
    """Build the North American and international phone format, preserving the country code."""
    nanp_pattern = (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1(?:[ .-]?\d){10}"
    )
    national_digit_pattern = r"(?<!\+|\+[2-9])\d"
    return PiiFormat(
        "phone",
        _standalone_pattern(rf"{nanp_pattern}|\+[2-9]\d(?:[ .-]?\d){{6,13}}"),
        lambda value: F.size(_extract_numbers(value, r"\d")).between(8, 15),
        _digit_extractor(national_digit_pattern),
        lambda value, digits: _replace_numbers(value, national_digit_pattern, digits),
    )


def _ssn_format() -> PiiFormat:
    """Build the US SSN format: all parts are nonzero, and the area is below 900 and not 666."""

    def encode(value: Column) -> Column:
        area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
        area_rank = area - 1 - (area > 666).cast("long")
        return F.array(
            _place(area_rank, 898), _place(group - 1, 99), _place(serial - 1, 9999)
        )

    def render(_: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("long")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    return PiiFormat(
        "ssn",
        _standalone_pattern(r"\d{3}-\d\d-\d{4}"),
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        encode,
        render,
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 address format, preserving the number of digits in each octet."""

    def lower_bound(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def encode_octet(octet: Column) -> Column:
        return _place(
            octet - lower_bound(octet),
            F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )

    def render(value: Column, digits: Column) -> Column:
        octets = F.zip_with(
            _extract_numbers(value, r"\d+"),
            digits,
            lambda octet, digit: lower_bound(octet) + digit,
        )
        return _replace_numbers(value, r"\d+", octets)

    return PiiFormat(
        "ip",
        _standalone_pattern(r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}"),
        lambda value: F.array_max(_extract_numbers(value, r"\d+")) < 256,
        lambda value: F.transform(_extract_numbers(value, r"\d+"), encode_octet),
        render,
    )


def _date_format(layout: str, pattern: str) -> PiiFormat:
    """Build a format for calendar dates in the supported range starting at `FIRST_DAY`."""
    high_radix, low_radix = DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        parts = (
            value.substr(layout.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        )
        return F.datediff(F.concat_ws("-", *parts).try_cast("date"), F.lit(FIRST_DAY))

    def render(_: Column, digits: Column) -> Column:
        days = (digits[0] * low_radix + digits[1]).cast("int")
        return F.date_format(F.date_add(F.lit(FIRST_DAY), days), layout)

    return PiiFormat(
        "date",
        pattern,
        lambda value: to_day_offset(value).between(0, high_radix * low_radix - 1),
        lambda value: F.array(
            _place(to_day_offset(value) / low_radix, high_radix),
            _place(to_day_offset(value) % low_radix, low_radix),
        ),
        render,
    )


def _email_format() -> PiiFormat:
    """Build the email format, replacing ASCII letters and digits outside the top-level domain."""
    payload_pattern = r"[A-Za-z0-9](?=.*\.)"

    def ascii_base(char: Column) -> Column:
        return F.ascii(F.when(char < "A", "0").when(char < "a", "A").otherwise("a"))

    def encode_char(char: Column) -> Column:
        radix = F.when(char < "A", 10).otherwise(26)
        return _place(F.ascii(char) - ascii_base(char), radix)

    def render(value: Column, digits: Column) -> Column:
        old_chars = matches(value, payload_pattern)
        new_chars = F.zip_with(
            old_chars, digits, lambda char, digit: F.char(ascii_base(char) + digit)
        )
        return interleave(F.split(value, payload_pattern), new_chars)

    local_char = r"[\w.%+\p{L}-]"
    domain_label = r"[A-Za-z0-9-]{1,63}+"
    return PiiFormat(
        "email",
        rf"(?<!{local_char}){local_char}{{1,64}}+@(?:{domain_label}\.){{1,8}}[A-Za-z]{{2,63}}",
        lambda value: F.length(value) <= 254,
        lambda value: F.transform(matches(value, payload_pattern), encode_char),
        render,
    )


PII_FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _phone_format(),
    _ssn_format(),
    _ipv4_format(),
    _date_format(
        "yyyy-MM-dd",
        _standalone_pattern(r"\d{4}-\d\d-\d\d") + r"|(?<!\w)\d{4}-\d\d-\d\d(?=T\d)",
    ),
    _date_format("dd.MM.yyyy", _standalone_pattern(r"\d\d\.\d\d\.\d{4}")),
    _date_format("MM/dd/yyyy", _standalone_pattern(r"\d\d/\d\d/\d{4}")),
)
