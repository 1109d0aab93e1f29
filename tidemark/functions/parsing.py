"""Null-on-failure parsers for delivery text.

Every parser is a ``Callable[[Column], Column]``: it maps a text column to a typed
column that is null exactly when the text cannot be parsed.  They are plain Spark
expressions (regular-expression gates plus ``try_*`` casts), so they stay inside
whole-stage code generation and never raise under ANSI mode.  A caller may plug any
other parser of the same shape into :func:`tidemark.operators.quality.classify`.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Parser = Callable[[Column], Column]

# Grammar of integer text after trimming surrounding spaces: optional sign, digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Grammar of decimal text: optional sign, digits with at most one dot, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Digits of each timestamp field, from years to seconds.
TIMESTAMP_FIELDS = {
    "yyyy": "[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "([01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
# Grammar accepted by the truncating integer parser: an optional fraction after the digits.
TRUNCATABLE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Text read as a boolean, in lower case.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")


def parse_int(text: Column) -> Column:
    """32-bit integer from text such as ``' 12'`` or ``'+4'``; null for ``'2.5'``, ``'1e2'``."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Finite double from decimal text; null for ``'NaN'``, ``'Infinity'``, ``'12,50'``."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & finite, value)


def timestamp_parser(layout: str = TIMESTAMP_FORMAT) -> Parser:
    """A parser of wall-clock ``timestamp_ntz`` from text that has exactly ``layout``.

    A layout places ``yyyy``, ``MM`` and ``dd``, and where wanted ``HH``, ``mm`` and ``ss``,
    among fixed characters (``dd/MM/yyyy HH:mm``); times left out are zero.  The date must
    exist.  No trimming, no other layout and no time zone: the value is built from its
    fields, so the session time zone never shifts it.
    """
    pattern = re.escape(layout)
    for field, digits in TIMESTAMP_FIELDS.items():
        pattern = pattern.replace(field, digits)

    def part(text: Column, field: str) -> Column:
        start = layout.find(field)
        return F.substring(text, start + 1, len(field)).cast("int") if start >= 0 else F.lit(0)

    def parse(text: Column) -> Column:
        built = F.try_make_timestamp_ntz(*(part(text, field) for field in TIMESTAMP_FIELDS))
        return F.when(text.rlike(f"^{pattern}\\z"), built)

    return parse


parse_timestamp = timestamp_parser()


def first_parsed(*parsers: Parser) -> Parser:
    """A parser that takes the value of the first of ``parsers`` that accepts the text."""
    return lambda text: F.coalesce(*(parse(text) for parse in parsers))


def parse_boolean(text: Column) -> Column:
    """Boolean from yes/no text such as ``' Yes '``, ``'T'`` or ``'0'``; null for anything else."""
    word = F.lower(F.trim(text))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def parse_int_truncating(text: Column) -> Column:
    """Integer parser that truncates a fraction toward zero (``'2.5'`` is 2, ``'-3.7'`` is -3).

    Only an optional sign, digits and an optional dot with digits are accepted; the
    truncated value must fit 32 bits.
    """
    trimmed = F.trim(text)
    whole = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1)
    return F.when(trimmed.rlike(TRUNCATABLE_PATTERN), whole.try_cast("int"))


PARSERS: dict[str, Parser] = {
    "int": parse_int,
    "double": parse_double,
    "boolean": parse_boolean,
    "timestamp": parse_timestamp,
}
