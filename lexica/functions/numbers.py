"""Parsing of numbers stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, or a signed
# NaN / Infinity: the forms a stored weight or score may take.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
SPECIAL_PATTERN = r"\A[+-]?(?:NaN|Infinity)\z"


def strip_spaces(text: Column) -> Column:
    """Remove surrounding space characters only (tabs and others stay)."""
    return F.trim(text)


def parse_weight(raw: Column) -> Column:
    """Double value of a stored weight, or null when it is not a number.

    Accepts decimal numbers (optional sign and exponent), NaN and Infinity
    after removing surrounding spaces.  Never raises, also under ANSI mode.
    """
    text = strip_spaces(raw)
    numeric = text.rlike(DECIMAL_PATTERN) | text.rlike(SPECIAL_PATTERN)
    return F.when(numeric, text.cast("double"))


def parse_decimal(raw: Column) -> Column:
    """Double value of a decimal number (no NaN or Infinity), else null."""
    text = strip_spaces(raw)
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def is_decimal(raw: Column) -> Column:
    """True when the text, without surrounding spaces, is a decimal number."""
    return F.coalesce(strip_spaces(raw).rlike(DECIMAL_PATTERN), F.lit(False))
