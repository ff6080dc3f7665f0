"""Checks and conversions of numeric text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A coordinate is an optional sign, digits, one '.' or ',', digits; nothing
# else. \z anchors at the very end: with $ a trailing newline would pass.
COORDINATE_PATTERN = r"^[+-]?[0-9]+[.,][0-9]+\z"
# A plain decimal: optional sign, digits, optionally '.' and digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A handset price band: digits, optionally '.' and zeros ('4.0' is 4).
PRICE_BAND_PATTERN = r"^[0-9]+(\.0+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_ok(c: Column | str) -> Column:
    """True when the whole text is a decimal number with a fractional part.

    NULL and empty text are not ok; there is no range check, so '999.9'
    passes while '50', '.5', '5.' and '1e3' do not.
    """
    c = _col(c)
    return F.coalesce(c.rlike(COORDINATE_PATTERN), F.lit(False))


def parse_coordinate(c: Column | str) -> Column:
    """Degrees from coordinate text, reading ',' as the decimal point.

    Text that fails :func:`decimal_text_ok` gives NULL.
    """
    c = _col(c)
    return F.when(
        decimal_text_ok(c), F.translate(c, ",", ".").try_cast("double")
    )


def parse_plain_decimal(c: Column | str) -> Column:
    """A double when the whole text is a plain decimal, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))


def parse_price_band(c: Column | str) -> Column:
    """An integer band from text such as '4' or '4.0', else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(PRICE_BAND_PATTERN),
        F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("int"),
    )
