"""Parsing helpers for the feed's string columns.

Numeric parsing is lenient because exports contain values such as ``2 pcs`` and ``n/a``: a field
parses to its numeric prefix, or to 0 if it has none. Parsing never raises an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiplag.functions.conditions import all_of

# A number is optional whitespace and an optional sign, followed by an integer or real literal.
SIGN = r"^\s*([+-]?)"
INTEGER_DIGITS = r"\d+"
REAL_DIGITS = r"(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

SMALLEST_INTEGER = -(2**63)
LARGEST_INTEGER = 2**63 - 1


def all_non_empty(*columns: str) -> Column:
    """Return true if no column is null or empty, else false. Whitespace counts as non-empty."""
    return all_of(text.isNotNull() & (text != "") for text in map(F.col, columns))


def leading_integer(column: str) -> Column:
    """Parse a string's integer prefix, clamped to 64 bits: ``3.7`` gives 3 and ``two`` gives 0.

    Strings already in canonical integer form skip the regular expression.
    """
    text = F.col(column)
    direct_cast = F.when(text != "", text).try_cast("bigint")
    prefix = _leading_number(text, INTEGER_DIGITS).try_cast("bigint")
    limit = F.when(text.rlike(r"^\s*-"), SMALLEST_INTEGER).when(
        text.isNotNull(), LARGEST_INTEGER
    )
    return F.when(direct_cast.cast("string") == text, direct_cast).otherwise(
        F.coalesce(prefix, limit)
    )


def optional_id(column: str) -> Column:
    """Parse an id like ``leading_integer``, but return null instead of 0 for an empty field."""
    return F.when(all_non_empty(column), leading_integer(column))


def leading_real(column: str) -> Column:
    """Parse a numeric prefix as a double: ``5e-2`` is 0.05, ``1,204.50`` is 1 and ``NaN`` is 0.

    Plain decimals are cast directly, so only other strings incur the cost of prefix extraction.
    """
    text = F.col(column)
    prefix = _leading_number(text, REAL_DIGITS)
    return (
        F.when(text.rlike(r"^-?\d++\.?\d*+\z"), text)
        .otherwise(prefix)
        .try_cast("double")
    )


def _leading_number(text: Column, digits_pattern: str) -> Column:
    """Extract the sign and leading digits, inserting a zero between them."""
    return F.regexp_replace(text, rf"(?s){SIGN}({digits_pattern})?.*", r"$1\0$2")
