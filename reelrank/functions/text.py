"""Text rules for rating lines and catalog uploads.

Rating lines look like ``userId::movieId::rating[::timestamp]`` and catalog
lines like ``movieId::title[::genre1|genre2]``.  The rules below make Spark's
string functions behave like the original line parser:

* a number is an optional sign and ASCII digits, nothing else (no spaces, no
  decimal point), and must fit a 32-bit signed int; leading zeros are fine;
* lines are trimmed of the characters U+0000 to U+0020 at both ends, the way
  Java's ``String.trim`` does, while every other character is kept.

Spark's own ``try_cast`` would accept `` 3`` and ``trim`` strips only spaces,
so both are wrapped here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the fields of a rating or catalog line.
FIELD_SEPARATOR = "::"

# An int token: optional sign, then ASCII digits only.  \z anchors at the very
# end, so a trailing newline does not slip through as it would with $.
INT_TOKEN_PATTERN = r"^[+-]?[0-9]+\z"

# Characters U+0000 through U+0020, the set Java's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x00, 0x21))

# Catalog bodies are split into lines at every run of CR and LF characters.
LINE_BREAKS = r"[\r\n]+"


def int_token(token: Column) -> Column:
    """``token`` as an int when it is a well-formed 32-bit int, else null."""
    return F.when(token.rlike(INT_TOKEN_PATTERN), token.try_cast("int"))


def strip_control(text: Column) -> Column:
    """Remove U+0000..U+0020 from both ends of ``text``."""
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))


def split_catalog_body(body: Column) -> Column:
    """The non-blank lines of a catalog body, each trimmed, in order.

    Trimming every piece and dropping the empty ones gives the same lines as
    trimming the whole body first, so the body itself is not trimmed twice.
    Null bodies give null.
    """
    pieces = F.split(body, LINE_BREAKS)
    trimmed = F.transform(pieces, strip_control)
    return F.filter(trimmed, lambda line: line != F.lit(""))
