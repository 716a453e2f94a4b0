"""Typing raw flight lines into flight records.

A line is the 19 comma-separated fields of a flight.  Lines arrive as messages
of a topic (``msg_offset``, ``value``), as a folder of text files, or as CSV.
All parsing is built-in column expressions, so the same code types a batch
table and a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.text import are_plain_integers, decimal_value, integer_value, strip_line_end, unquote_fields
from skyledger.schema import FLIGHT_COLUMNS, FLIGHT_TYPES, LINE_SCHEMA

N_FIELDS = len(FLIGHT_COLUMNS)
# What names a message of a topic.
MESSAGE_ID = ("msg_partition", "msg_offset")
# Positions (0-based) of the fields that must be plain integers: the date parts.
DATE_FIELDS = (0, 1, 2, 3)
# Positions of the fields that must be non-empty: carrier, origin and dest.
REQUIRED_TEXT_FIELDS = (8, 15, 16)
# The first field of a header line, compared ignoring case.
HEADER_FIRST_FIELD = "year"
# Quoted CSV sections: a double quote, then text where a quote only appears doubled.
QUOTED_SECTION = r'"[^"]*(?:""[^"]*)*"'

_STRING_FIELDS = T.StructType([T.StructField(f"f{i}", T.StringType(), True)
                               for i in range(N_FIELDS)])


def _typed(fields: list[Column], valid: bool = True) -> list[Column]:
    """Typed flight columns from the 19 unquoted text fields.  Of ``valid`` fields the
    date parts are known to be plain integers and need no second look."""
    out = []
    for i, (name, field) in enumerate(zip(FLIGHT_COLUMNS, fields)):
        kind = FLIGHT_TYPES[name]
        if isinstance(kind, T.StringType):
            out.append(field.alias(name))
        elif valid and i in DATE_FIELDS:
            out.append(field.try_cast("int").alias(name))
        elif isinstance(kind, T.IntegerType):
            out.append(integer_value(field).alias(name))
        else:
            out.append(decimal_value(field).alias(name))
    return out


def _fields_valid(fields: list[Column]) -> Column:
    ok = are_plain_integers([fields[i] for i in DATE_FIELDS])
    for i in REQUIRED_TEXT_FIELDS:
        ok = ok & F.coalesce(fields[i] != "", F.lit(False))
    return ok


def _split_once(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Strip the line end and split each line once into ``_line`` and ``_parts``
    (unquoted fields); later expressions index the array instead of splitting
    the line again for every field."""
    stripped = lines.select(*keep, strip_line_end("value").alias("_line"))
    # In a generator, the split stays below later filters; a plain projection
    # would be copied into each of them.
    return stripped.select(*keep, F.inline(F.array(F.struct(
        "_line", F.split(unquote_fields(F.col("_line")), ",", -1).alias("_parts")))))


def _plain_fields() -> tuple[Column, list[Column]]:
    parts = F.col("_parts")
    return F.size(parts), [F.get(parts, i) for i in range(N_FIELDS)]


def line_reason() -> Column:
    """Why a split line (``_line``, ``_parts``) cannot become a flight; null if it can.

    blank, header, short (< 19 fields), long (> 19), else bad_field (a date part
    is not an integer, or carrier, origin or dest is empty).
    """
    line = F.col("_line")
    n, fields = _plain_fields()
    first = F.substring_index(line, ",", 1)
    return (F.when(F.trim(F.regexp_replace(line, r"\s", " ")) == "", F.lit("blank"))
            .when(F.lower(first) == HEADER_FIRST_FIELD, F.lit("header"))
            .when(n < N_FIELDS, F.lit("short"))
            .when(n > N_FIELDS, F.lit("long"))
            .when(~_fields_valid(fields), F.lit("bad_field")))


def typed_lines(lines: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Kept lines of a ``value`` column as typed flights (no quoting; split on every comma)."""
    n, fields = _plain_fields()
    ok = (n == N_FIELDS) & _fields_valid(fields)
    return _split_once(lines, keep).where(ok).select(*keep, *_typed(fields))


def parse_flight_lines(feed: DataFrame) -> DataFrame:
    """Flight records from feed messages, one per distinct kept msg_offset.

    Malformed lines are dropped before the de-duplicating shuffle, so junk
    never crosses the network; replayed copies of a message are exact, so any
    copy may stand for it.
    """
    return typed_lines(feed.select("msg_offset", "value")).dropDuplicates(["msg_offset"])


def quarantine(feed: DataFrame, message_id: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Rejected messages with the raw value and the first reason that applies;
    one for each distinct ``message_id``."""
    split = _split_once(feed.select(*message_id, "value", F.col("value").alias("_raw")),
                        (*message_id, "_raw"))
    n, fields = _plain_fields()
    # Most lines are good, and no reason is looked for in them.
    rejected = ~F.coalesce((n == N_FIELDS) & _fields_valid(fields), F.lit(False))
    return (split.where(rejected).select(*message_id, F.col("_raw").alias("value"), line_reason().alias("reason"))
            .where(F.col("reason").isNotNull()).dropDuplicates([*message_id])
            .select("msg_offset", "value", "reason"))


def csv_field_count(line: Column) -> Column:
    """Number of CSV fields: commas outside double-quoted sections, plus one."""
    return F.size(F.split(F.regexp_replace(line, QUOTED_SECTION, ""), ",", -1))


def typed_csv_lines(lines: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Kept lines of a ``value`` column as typed flights, read as quote-aware CSV.

    A comma inside double quotes belongs to its field, quotes are removed and a
    doubled quote inside them is one quote character.  Otherwise the rules of
    ``typed_lines`` apply.
    """
    line = strip_line_end("value")
    parsed = F.from_csv(line, _STRING_FIELDS.simpleString(),
                        {"escape": '"', "quote": '"', "mode": "PERMISSIVE"})
    # In a generator, a line is read once; a plain projection would read it again for each field.
    staged = lines.select(*keep, F.inline(F.array(F.struct(line.alias("_line"), parsed.alias("_f")))))
    fields = [F.coalesce(F.col(f"_f.f{i}"), F.lit("")) for i in range(N_FIELDS)]
    header = F.lower(fields[0]) == HEADER_FIRST_FIELD
    ok = (csv_field_count(F.col("_line")) == N_FIELDS) & ~header & _fields_valid(fields)
    return staged.where(ok).select(*keep, *_typed(fields))


def parse_flight_csv(feed: DataFrame) -> DataFrame:
    """Flight records from feed messages read as quote-aware CSV, one per distinct
    kept msg_offset."""
    return typed_csv_lines(feed).dropDuplicates(["msg_offset"])


def strict_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Like ``typed_lines`` but a malformed line other than a header or a blank
    line fails the job, naming the reason and the line."""
    split = _split_once(lines, keep)
    reason = line_reason()
    checked = split.where(~F.coalesce(reason.isin("header", "blank"), F.lit(False))).withColumn(
        "_check", F.when(reason.isNotNull(),
                         F.raise_error(F.concat(F.lit("malformed flight line ("), reason,
                                                F.lit("): "), F.col("_line")))))
    n, fields = _plain_fields()
    return checked.where(F.col("_check").isNull()).select(*keep, *_typed(fields))


def read_flight_lines(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Flights from a folder of flight text lines.  Headers and malformed lines
    are dropped, or with ``strict`` a malformed line fails the job."""
    lines = spark.read.schema(LINE_SCHEMA).text(path)
    return strict_lines(lines) if strict else typed_lines(lines, keep=())


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Flights from CSV files with a header, typed by the declared schema.

    Quote-aware; ``NA`` is a missing value.  Every line gives a flight: a number
    that cannot be read is null and the rest of its line stays.
    """
    fields = (spark.read.schema(_STRING_FIELDS).option("header", True).option("enforceSchema", True)
              .option("escape", '"').option("nullValue", "NA").csv(path))
    return fields.select(*_typed([F.col(name) for name in fields.columns], valid=False))
