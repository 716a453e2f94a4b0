"""Expressions that read and write the text forms of flights and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.flights import is_finite

# A plain integer: optional sign, then digits.
PLAIN_INTEGER = r"[+-]?[0-9]+"
# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# What may end a received line: carriage returns and line feeds.
LINE_END = "\r\n"
# A field in double quotes, with the comma before it.
ENCLOSED_FIELD = r'(^|,)"([^,]*)"(?=,|\z)'


def strip_line_end(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return F.rtrim(c, F.lit(LINE_END))


def unquote_fields(line: Column) -> Column:
    """Remove one pair of double quotes around each field between commas, keeping the
    text otherwise exact."""
    return F.when(line.contains('"'), F.regexp_replace(line, ENCLOSED_FIELD, "$1$2")).otherwise(line)


def decimal_value(column: Column) -> Column:
    """A plain decimal number as a double; anything else (NA, empty, inf) is null."""
    return F.when(column.rlike(PLAIN_DECIMAL), column.try_cast("double"))


def integer_value(column: Column) -> Column:
    """A plain decimal number truncated toward zero to an int (1.00 is 1)."""
    return decimal_value(column).try_cast("int")


def are_plain_integers(columns: list[Column]) -> Column:
    """Whether every column is a plain integer, found in one pass over them all."""
    joined = F.concat(*[part for column in columns for part in (column, F.lit(","))])
    return F.coalesce(joined.rlike(f"^({PLAIN_INTEGER},){{{len(columns)}}}\\z"), F.lit(False))


def number_text(column: str | Column) -> Column:
    """Write a number as CSV text: NA when missing or not finite, whole numbers
    without a decimal point, other values in their shortest plain decimal form."""
    def text(d: Column) -> Column:
        whole = d == F.floor(d)
        plain = d.cast("string")
        trimmed = F.regexp_replace(
            F.regexp_replace(d.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", "")
        return (F.when(~is_finite(d), F.lit("NA"))
                .when(whole & (F.abs(d) < F.lit(9.0e18)), d.cast("long").cast("string"))
                .when(~plain.contains("E"), plain)
                .otherwise(F.coalesce(trimmed, plain)))

    # As an array function, the rule stays out of generated code: written out for each
    # column of a wide table, it makes methods too large for Java to compile.
    c = F.col(column) if isinstance(column, str) else column
    return F.get(F.transform(F.array(c.cast("double")), text), F.lit(0))


def csv_field(column: str | Column) -> Column:
    """Quote a text field that holds a comma or a double quote, doubling inner quotes."""
    c = F.col(column) if isinstance(column, str) else column
    needs = c.contains(",") | c.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(c)


def hundredths_text(total: Column, count: Column) -> Column:
    """total / count rounded to the nearest hundredth, halves away from zero,
    written with exactly two decimals; computed in exact integer arithmetic."""
    num = F.abs(total) * 200 + count
    den = count * 2
    cents = ((num - num % den) / den).cast("long")
    negative = (total < 0) & (cents > 0)
    body = F.concat(
        (cents / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad((cents % 100).cast("string"), 2, "0"),
    )
    return F.when(negative, F.concat(F.lit("-"), body)).otherwise(body)
