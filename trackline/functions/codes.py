"""Administrative codes, numbers and positions held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackline.functions.text import strip_whitespace
from trackline.schemas import CODE_SENTINELS

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
_PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def pad_code(col: Column, width: int) -> Column:
    """Normalise a code to fixed-width text.

    Every '.0' is removed (so '1.05' becomes '15'), surrounding white space is stripped,
    '', 'nan', 'None' and '<NA>' become null, and the rest is left-filled with zeros to
    ``width`` characters, the zeros going after a leading sign. Longer codes are kept whole.
    """
    text = strip_whitespace(F.replace(col.cast("string"), F.lit(".0"), F.lit("")))
    text = F.when(~text.isin(*CODE_SENTINELS), text)
    signed = text.startswith("-") | text.startswith("+")
    filled = F.when(
        signed, F.concat(F.substring(text, 1, 1), F.lpad(F.substring(text, 2, width), width - 1, "0"))
    ).otherwise(F.lpad(text, width, "0"))
    return F.when(F.length(text) >= width, text).otherwise(filled)


def to_number(col: Column) -> Column:
    """A double when the trimmed text is a plain decimal number, else null ('nan', 'inf', '1d')."""
    text = strip_whitespace(col)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def position_part(col: Column, index: int) -> Column:
    """The ``index``-th comma-separated part of a position text, as a number."""
    return to_number(F.get(F.split(col, ","), index))


def latitude_of(position_text: Column) -> Column:
    return position_part(position_text, 0)


def longitude_of(position_text: Column) -> Column:
    return position_part(position_text, 1)


def count_missing(*cols: Column) -> Column:
    """Number of null values among the given columns, per row."""
    total = F.lit(0)
    for c in cols:
        total = total + c.isNull().cast("int")
    return total


def nan_to_null(col: Column) -> Column:
    """Turn a floating NaN into a true null."""
    return F.when(~F.isnan(col), col)
