"""Parsing of cell ids and taxi ids written as text, as native Spark expressions.

Trips carry H3 cell ids in base 16, the zone lookup carries them in base 10, and the
forget list carries taxi ids as decimal text. Each parser returns a ``bigint`` column
that is NULL when the text is not a well-formed id, so a bad value never matches a
lookup key by accident (``conv`` alone reads ``'12zz'`` as 18).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex cell text: optional surrounding white space and 0x prefix, then 1 to 16 hex digits.
HEX_CELL_PATTERN = r"^\s*(?:0[xX])?([0-9a-fA-F]{1,16})\s*$"
# Decimal cell key of the lookup: optional surrounding white space, 1 to 19 digits.
DECIMAL_CELL_PATTERN = r"^\s*([0-9]{1,19})\s*$"
# Taxi id of the forget list: optional surrounding white space and sign, then digits.
TAXI_ID_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_hex_cell(c: str | Column) -> Column:
    """Hex cell text to its 64-bit value; NULL unless 1-16 hex digits below 2^63.

    Surrounding white space and a 0x or 0X prefix are allowed. Plain hex text takes
    a cheap path; anything else goes through one regular expression, where an
    invalid text yields '' (which ``conv`` maps to NULL) and a value of 2^63 or more
    does not fit a bigint, which ``try_cast`` maps to NULL. This runs on both ends
    of every trip, and Catalyst copies it into the inferred join filters.
    """
    text = _col(c)
    # Fast path for the usual text, bare hex digits: unhex is NULL on any other
    # character, and 15 digits stay below 2^60, so no range check is needed.
    plain = F.length(text).between(1, 15) & F.unhex(text).isNotNull()
    digits = F.regexp_extract(text, HEX_CELL_PATTERN, 1)
    return F.when(plain, F.conv(text, 16, 10).cast("bigint")).otherwise(
        F.conv(digits, 16, 10).try_cast("bigint")
    )


def parse_decimal_cell(c: str | Column) -> Column:
    """Decimal cell key to bigint; NULL unless 1-19 digits with a value below 2^63."""
    return F.regexp_extract(_col(c), DECIMAL_CELL_PATTERN, 1).try_cast("bigint")


def parse_taxi_id_strict(c: str | Column) -> Column:
    """Forget-list text to a bigint taxi id.

    NULL text stays NULL. Any other text must be a signed decimal integer that fits
    64 bits, or the query fails: silently skipping a malformed request would keep the
    trips of someone who asked to be removed.
    """
    text = _col(c)
    digits = F.regexp_extract(text, TAXI_ID_PATTERN, 1)
    value = F.when(digits != "", digits.try_cast("bigint"))
    return (
        F.when(text.isNull(), F.lit(None).cast("bigint"))
        .when(value.isNotNull(), value)
        .otherwise(
            F.raise_error(F.concat(F.lit("malformed forget-list entry: '"), text, F.lit("'")))
        )
    )
