"""Splitting texts into words, as bytes, inside tasks.

Texts travel to Python as UTF-8 bytes (``encoded``): splitting and case folding of bytes
touch ASCII only, which is what both word definitions here ask for, and are several times
faster than regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII = bytes(range(128))
#: Lower-cases A-Z and turns every ASCII character that is neither a letter nor a digit into a space.
FOLD_TO_ALPHANUMERIC = bytes(
    ord(chr(c).lower()) if c in ASCII and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256)
)


def encoded(column: str | Column) -> Column:
    """The text as UTF-8 bytes; null stays null."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def plain_words(text: bytes) -> list[bytes]:
    """Everything between ASCII white space (space, tab, line breaks), unchanged."""
    return text.split()


def folded_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(FOLD_TO_ALPHANUMERIC).split()
