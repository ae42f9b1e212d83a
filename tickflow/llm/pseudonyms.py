"""Replace PII with format-preserving pseudonyms.

Masking teaches a model to emit mask tokens and loses the link between documents that mention the
same account. Instead, each validated value is mapped through a keyed permutation of all valid
values with its layout. The mapping is one-to-one, consistent across documents and runs, and needs
no lookup table. It uses only built-in SQL functions and runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.evaluation import prevent_inlining, let
from tickflow.llm.columns import interleave, matches, unique_column_names
from tickflow.llm.feistel import permute
from tickflow.llm.personal_formats import PII_FORMATS, PiiFormat

# Every format contains one of these characters. Checking for them is far cheaper than a full match.
_PII_PREFILTER_PATTERN = "[0-9@]"


def pseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    reverse: bool = False,
) -> DataFrame:
    """Replace PII in `text` with same-length pseudonyms and record the replacements.

    Matches that fail validation, such as a card number with a bad check digit or February 30, are
    left unchanged. As with any permutation, a value maps to itself with probability 1/N, where N is
    the number of valid values with its layout. Null text stays null, and null or empty text has no
    pseudonyms. All rows are preserved, including duplicates. An existing `pseudonyms` column is
    overwritten.

    Args:
        docs: Input documents. Other columns are passed through.
        key: Secret key. Anyone who has it can recover the original values, as can anyone who can
            read the query plan (e.g. in an event log), which contains a digest of the key.
        formats: PII formats to detect. The first matching format takes precedence.
        reverse: Restore the original values in text that was pseudonymised with the same key.

    Returns:
        `docs` with a `pseudonyms` column: the `kind` and new `value` of each replacement, in order.
    """
    pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    candidates = F.when(
        F.col("text").rlike(_PII_PREFILTER_PATTERN), matches(F.col("text"), pattern)
    )
    (temp_col,) = unique_column_names(docs, "replaced")
    replace_match = partial(_pseudonymise_match, formats, key, reverse)
    with_replacements = docs.withColumn(
        temp_col,
        prevent_inlining(
            F.transform(F.coalesce(candidates, F.array()), lambda x: replace_match(x))
        ),
    )
    replacements = F.col(temp_col)
    rewritten_text = interleave(F.split("text", pattern), replacements["value"])
    output_columns = {
        "text": F.when(F.size(replacements) > 0, rewritten_text).otherwise(
            F.col("text")
        ),
        "pseudonyms": F.filter(replacements, lambda x: x["kind"].isNotNull()),
    }
    return with_replacements.withColumns(output_columns).drop(temp_col)


def _pseudonymise_match(
    formats: Sequence[PiiFormat], key: str, reverse: bool, value: Column
) -> Column:
    """Return a match's `kind` and new `value`. Invalid matches are unchanged, with a null kind."""

    def try_parse(index: int, fmt: PiiFormat) -> Column:
        fields = F.lit(index).alias("format"), F.lit(fmt.kind).alias("kind")
        parsed = F.struct(*fields, fmt.places(value).alias("places"))
        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), parsed)
        )

    def build_pseudonym(parsed: Column) -> Column:
        def render(digits: Column) -> Column:
            branches = (
                F.when(parsed["format"] == index, fmt.render(value, digits))
                for index, fmt in enumerate(formats)
            )
            return F.coalesce(*branches, value)

        places = parsed["places"]
        digits = permute(places["digit"], places["radix"], key, parsed["kind"], reverse)
        return F.struct(
            parsed["kind"].alias("kind"), let(digits, render).alias("value")
        )

    return let(
        F.coalesce(*(try_parse(*entry) for entry in enumerate(formats))),
        build_pseudonym,
    )
