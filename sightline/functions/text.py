"""Column expressions for the string rules review and account data rely on.

Collected review fields follow Python string semantics (``str.strip``,
``float``), which differ from Spark's ``trim`` and ``cast``.  The helpers here
re-create those semantics with built-in, JVM-side expressions so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts (what str.strip() removes):
# tab, LF, VT, FF, CR, the four information separators, space, NEL, NBSP,
# OGHAM SPACE MARK, EN QUAD .. HAIR SPACE, LINE/PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A Java regex character class matching exactly PY_WHITESPACE.
PY_WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Python float() syntax after stripping: optional sign, then digits with
# single underscores between them, an optional fraction and exponent, or one of
# the special words inf, infinity, nan (any case).  (?U) makes \d match every
# Unicode decimal digit, as Python does.  Repeated groups are possessive: they
# never give digits back, so long runs of digits take no stack.
PY_FLOAT_REGEX = (
    "(?U)\\A[+-]?(?:"
    "(?:\\d(?:_?\\d)*+(?:\\.(?:\\d(?:_?\\d)*+)?)?|\\.\\d(?:_?\\d)*+)"
    "(?:[eE][+-]?\\d(?:_?\\d)*+)?"
    "|(?i:infinity|inf|nan))\\z"
)

# Navermap ratings: the first run of Unicode digits with an optional fraction.
UNSIGNED_NUMBER_REGEX = "(?U)(\\d+(?:\\.\\d+)?)"


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, built from the Unicode
    database, so ``translate`` can normalise digits Python's float() accepts."""
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def py_strip(c: Column) -> Column:
    """``str.strip()``: remove Python whitespace from both ends."""
    return F.btrim(c, F.lit(PY_WHITESPACE))


def is_py_float(c: Column) -> Column:
    """True when ``float(c)`` would succeed on the (already stripped) text."""
    return F.coalesce(c.rlike(PY_FLOAT_REGEX), F.lit(False))


def py_float(c: Column) -> Column:
    """``float(c)`` for stripped text, null where Python would raise."""
    normalised = F.translate(F.regexp_replace(c, "_", ""), _DIGITS_FROM, _DIGITS_TO)
    lowered = F.lower(normalised)
    special = (
        F.when(lowered.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(lowered.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .when(lowered.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
    )
    number = F.coalesce(special, normalised.try_cast("double"))
    return F.when(is_py_float(c), number)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def remove_one_suffix(c: Column, suffix: str) -> Column:
    """Remove one trailing occurrence of ``suffix`` (like ``str.removesuffix``)."""
    return F.regexp_replace(c, re.escape(suffix) + "\\z", "")


def python_float_repr(c: Column) -> Column:
    """Shortest round-trip text of a double, as Python's ``repr(float)``
    prints it for ordinary ratings: ``4.0``, ``4.5``, ``1e+16``, ``nan``."""
    text = c.cast("string")
    # Spark writes 1.0E7 and 5.0E-4 where Python writes plain decimals
    digits = F.regexp_replace(text.try_cast("decimal(38,21)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    plain = F.when(text.contains("E"), digits).when(text.rlike("^-?[0-9]+$"), F.concat(text, F.lit(".0"))).otherwise(text)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .when((F.abs(c) >= F.lit(1e16)) | ((F.abs(c) < F.lit(1e-4)) & (c != 0)), _sci_repr(c))
        .otherwise(plain)
    )


def _sci_repr(c: Column) -> Column:
    # Spark prints 1.0E16; Python prints 1e+16.  Rewrite mantissa and exponent.
    text = c.cast("string")
    mantissa = F.regexp_extract(text, "^(-?[0-9.]+)E", 1)
    mantissa = F.regexp_replace(mantissa, "\\.0$", "")
    exponent = F.regexp_extract(text, "E(-?[0-9]+)$", 1).cast("int")
    exp_text = F.when(exponent < 0, F.concat(F.lit("-"), F.lpad(F.abs(exponent).cast("string"), 2, "0"))).otherwise(
        F.concat(F.lit("+"), F.lpad(exponent.cast("string"), 2, "0"))
    )
    return F.concat(mantissa, F.lit("e"), exp_text)
