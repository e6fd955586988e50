"""Strict text parsing.

Spark's own casts are lenient: ``CAST('2024' AS TIMESTAMP_NTZ)`` is midnight on
2024-01-01 and ``CAST('12d' AS DOUBLE)`` is 12.0.  Raw exports need the opposite,
so every parser here first checks the exact accepted shape with a regular
expression and only then casts with ``try_cast``, which turns impossible
calendar values (2025-02-30, month 13, hour 24) into NULL instead of failing.
All of it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
))

# Accepted time shapes: YYYY-MM-DD HH:MM:SS, the same with T, or YYYY-MM-DD.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# A finite decimal number, optionally signed, with an optional exponent.
DECIMAL_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number written in digits only.
WHOLE_SHAPE = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove outer white space of any kind; NULL stays NULL.

    ``btrim`` with an explicit character set is a plain scan from both ends,
    about twice as fast as an equivalent regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _parsed(c: Column | str, shape: str, kind: str) -> Column:
    """Text of a shape as another type, without its outer white space.

    Most texts have none.  They are recognised as they are, because looking for white
    space of any kind costs more than the rest.
    """
    c, t = _col(c), strip_spaces(c)
    return F.when(c.rlike(whole_text(shape)), c.try_cast(kind)).when(t.rlike(shape), t.try_cast(kind))


def whole_text(shape: str) -> str:
    """The shape up to the very end of a text; ``$`` also matches before a last line break."""
    return shape.replace("$", r"\z")


def parse_timestamp(c: Column | str) -> Column:
    """Parse time text into TIMESTAMP_NTZ; anything but the accepted shapes is NULL."""
    return _parsed(c, TIMESTAMP_SHAPE, "timestamp_ntz")


def parse_decimal(c: Column | str) -> Column:
    """Parse number text into DOUBLE; empty, non-numeric, NaN and infinite text is NULL."""
    return _parsed(c, DECIMAL_SHAPE, "double")


def parse_whole_number(c: Column | str) -> Column:
    """Parse digits-only text into BIGINT; NULL when not digits or out of range."""
    return _parsed(c, WHOLE_SHAPE, "bigint")


def blank_to_null(c: Column | str) -> Column:
    """Trim outer white space and turn empty text into NULL."""
    return _blank_to_null(strip_spaces(c))
