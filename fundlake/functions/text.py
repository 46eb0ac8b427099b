"""Strict parsing of raw text. Parsers do not trim, and return null for malformed input."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, translate, trim, when

from fundlake.functions import ColumnOrName, as_column

# Anchor with \z because $ also matches before a trailing newline.
_PLAIN_DECIMAL = r"\A-?[0-9]++(\.[0-9]++)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null or empty. Whitespace-only text is not considered blank."""
    text = as_column(text)
    return text.isNull() | (text == "")


def blank_to_null(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text != "", text)


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Check whether text matches ASCII ``[-]digits[.digits]``: no spaces, commas or exponents."""
    return as_column(text).rlike(_PLAIN_DECIMAL)


def parse_decimal(text: ColumnOrName, decimal_type: str) -> Column:
    """Parse a plain decimal, rounding to ``decimal_type``; null if malformed or out of range."""
    return when(is_plain_decimal(text), as_column(text).try_cast(decimal_type))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format; null if malformed or not a valid date."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def as_code(text: ColumnOrName) -> Column:
    """Trim spaces and uppercase ASCII letters, for matching against a list of codes.

    Avoids ``upper``, which also maps some non-ASCII letters, such as the dotless i, to ASCII.
    """
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return coalesce(*(when(cond, label) for label, cond in conditions.items()))


def all_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels of all true conditions."""
    return array_compact(
        array(*(when(cond, label) for label, cond in conditions.items()))
    )
