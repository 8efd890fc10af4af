"""Strict number parsing: text becomes a number only when all of it is a number.

Spark's own casts trim, accept decimals or raise under ANSI mode; these helpers decide by
pattern first and then use ``try_cast``, so the result never depends on the caller's
ANSI setting and a value out of range becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as ASCII space, tab, LF, VT, FF and CR (Java's \s).
OUTER_SPACE = r"^\s+|\s+\z"

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"


def _as(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_int(col: Column | str, *, signed: bool = True, trim: bool = False, type_name: str = "int") -> Column:
    """Integer value of text that is (optionally signed) decimal digits within range, else null."""
    text = _as(col)
    if trim:
        text = F.regexp_replace(text, OUTER_SPACE, "")
    pattern = SIGNED_DIGITS if signed else DIGITS
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def strict_long(col: Column | str, *, signed: bool = True, trim: bool = False) -> Column:
    return strict_int(col, signed=signed, trim=trim, type_name="bigint")


def trimmed_int32(col: Column | str) -> Column:
    """Outer whitespace trimmed, then an optional sign and digits within 32 bits; else null."""
    return strict_int(col, signed=True, trim=True)
