"""Column expressions for reading and normalising invoice text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters treated as white space when splitting tokens or stripping
# values: U+0009 to U+000D, U+001C to U+0020, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex class for one character that is not white space (as above).
NON_SPACE = r"[^\t-\r\x1c-\x20\x85\p{Z}]"
# Java regex for one run of white space.
SPACE_RUN = r"[\t-\r\x1c-\x20\x85\p{Z}]+"

# Default field patterns (Java syntax); group 1 of the leftmost match is the value.
#   vendor_name   first run of non-line-break characters at the start of the text
#                 or right after a line feed
#   phone_number  ddd-ddd-dddd with Unicode decimal digits, possibly inside a longer number
#   email         a whole white-space-delimited token with an interior '@'
#   bank_account  the digits right after 'IBAN' and exactly one space
FIELD_PATTERNS: dict[str, str] = {
    "vendor_name": r"(?:\A|\n)([^\n\r]+)",
    "phone_number": r"(\p{Nd}{3}-\p{Nd}{3}-\p{Nd}{4})",
    "email": rf"(?<!{NON_SPACE})({NON_SPACE}+@{NON_SPACE}+)",
    "bank_account": r"IBAN (\p{Nd}+)",
}

FIELD_NAMES = tuple(FIELD_PATTERNS)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (all 29 characters, not only spaces)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def name_key(c: Column | str) -> Column:
    """Case-folded, stripped name: the key invoices use to find their vendor."""
    return F.lower(strip(c))


def first_match(text: Column | str, pattern: str) -> Column:
    """Group 1 of the leftmost match of ``pattern``, or null when there is none."""
    return F.nullif(F.regexp_extract(col_(text), pattern, 1), F.lit(""))


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: two nulls agree, null against any string differs."""
    return ~a.eqNullSafe(b)


def tokens(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    parts = F.split(col_(text), SPACE_RUN)
    return F.filter(parts, lambda t: t != F.lit(""))


def ascii_lower(c: Column | str) -> Column:
    """Lower-case only the ASCII letters A to Z."""
    return F.translate(col_(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
