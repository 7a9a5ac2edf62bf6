"""Parsing of uploaded CSV cells, which arrive as text exactly as a headed CSV reader gives them.

A cell is *missing* when it is null or exactly one of the missing-value tokens below
(no trimming, case-sensitive). Other cells must parse strictly: one malformed cell fails the
whole file's job, so parsing returns null for a bad cell and callers count the nulls.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twenty strings that a sampling or forcing CSV uses for "no value".
MISSING_TOKENS = (
    "", " ", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL",
    "null", "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, derived from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()

# Optional white space, optional sign, digits with single underscores between them.
INTEGER_PATTERN = r"^(?U)\s*[+-]?\p{Nd}+(_\p{Nd}+)*\s*$"
# Decimal numbers: digits with optional point and exponent, or inf / infinity / nan.
_DIGITS = r"\p{Nd}+(_\p{Nd}+)*"
DECIMAL_PATTERN = (
    r"^(?U)\s*[+-]?("
    rf"(({_DIGITS})(\.({_DIGITS})?)?|\.({_DIGITS}))([eE][+-]?{_DIGITS})?"
    r"|(?i:inf|infinity|nan))\s*$"
)
# Most cells are plain ASCII numbers, which a cast reads as they are; the patterns above take many times as long.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_missing(cell: Column) -> Column:
    """True for null cells and the missing-value tokens."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def _ascii_number_text(cell: Column) -> Column:
    text = F.translate(cell, _DIGITS_FROM, _DIGITS_TO)
    return F.regexp_replace(F.regexp_replace(text, "_", ""), r"(?U)^\s+|\s+$", "")


def parse_integer(cell: Column) -> Column:
    """The integer value of a strictly formed integer cell, else null."""
    return F.when(cell.rlike(PLAIN_INTEGER), cell.try_cast("bigint")).when(cell.rlike(INTEGER_PATTERN), _ascii_number_text(cell).try_cast("bigint"))


def parse_decimal(cell: Column) -> Column:
    """The double value of a decimal-number cell (inf and nan included), else null."""
    text = F.lower(_ascii_number_text(cell))
    unsigned = F.regexp_replace(text, r"^[+-]", "")
    negative = text.startswith("-")
    special = (
        F.when(unsigned.isin("inf", "infinity"), F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .when(unsigned == "nan", F.lit(float("nan")))
    )
    return F.when(cell.rlike(PLAIN_DECIMAL), cell.try_cast("double")).when(cell.rlike(DECIMAL_PATTERN), F.coalesce(special, text.try_cast("double")))
