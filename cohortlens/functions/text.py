"""Parsing helpers for delivered text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding spaces; an empty cell becomes NULL."""
    return F.nullif(F.trim(col_of(c)), F.lit(""))


PLAIN_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def plain_number(c: Column | str) -> Column:
    """Plain decimal text to double, infinite where it is too large; other text (``12d``, ``0x1p3``, ``NaN``) becomes NULL."""
    return F.when(col_of(c).cast("string").rlike(PLAIN_NUMBER), col_of(c).try_cast("double"))


def finite(c: Column | str) -> Column:
    """The number, or NULL for infinities and NaN."""
    return F.when(F.abs(col_of(c)) < F.lit(float("inf")), col_of(c))


def parse_number(c: Column | str) -> Column:
    """Plain decimal text to a finite double; anything else becomes NULL."""
    return finite(plain_number(c))


INTEGER_LIKE = r"^[+-]?[0-9]+(\.0*)?$"


def match_key(c: Column | str) -> Column:
    """Key under which a cell value is compared with a coding value.

    Integer-like text compares as a number (``1.0`` equals ``1`` equals ``01``);
    any other text compares exactly.  The two kinds carry different prefixes so
    that they never collide.
    """
    v = col_of(c)
    # Most codes are short whole numbers; only the others need a decimal.
    as_int = F.coalesce(v.try_cast("long").cast("string"), v.try_cast("decimal(38,6)").cast("decimal(38,0)").cast("string"))
    return F.when(v.rlike(INTEGER_LIKE), F.concat(F.lit("n:"), as_int)).otherwise(F.concat(F.lit("t:"), v))


def parse_iso_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date; anything else (``+``, junk) becomes NULL."""
    v = col_of(c)
    return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(v, "yyyy-MM-dd"))
