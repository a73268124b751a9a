"""Text expressions: byte lengths, empty-to-null, number text and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_length(c: Column | str) -> Column:
    """Length in UTF-8 bytes, as the declared column limits count it."""
    return F.octet_length(col_of(c))


def empty_to_null(c: Column | str) -> Column:
    """An empty string is stored as null."""
    return F.nullif(col_of(c), F.lit(""))


def decimal_text(c: Column | str) -> Column:
    """A decimal as plain text with no trailing zeros after the point, no point when
    nothing follows it and no zero before it: 100.50 is 100.5, 0.50 is .5, -0.25 is
    -.25, 12.00 is 12 and zero is 0.  Null stays null."""
    text = col_of(c).cast("string")
    trimmed = F.regexp_replace(text, r"(\.\d*[1-9])0+$|\.0+$", "$1")
    return F.regexp_replace(trimmed, r"^(-?)0\.", "$1.")


def csv_field(c: Column | str) -> Column:
    """A value as one CSV field: null is empty; a value holding a comma, double quote
    or line break is enclosed in double quotes with inner quotes doubled."""
    text = col_of(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = text.rlike('[,"\\r\\n]')
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_line(*fields: Column) -> Column:
    """Fields already rendered as text joined with commas (no null can drop out)."""
    return F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])


def digits_of_tail(c: Column | str, tail: int = 10) -> Column:
    """Digits of the last ``tail`` characters, null when there are none or the text
    is shorter than ``tail``: the line number taken from an error backtrace."""
    text = col_of(c)
    last = F.when(F.length(text) >= tail, F.substring(text, -tail, tail))
    return F.nullif(F.regexp_replace(last, r"\D", ""), F.lit(""))
