"""Column expressions that read one CSV line into fields and typed values.

All of these are native Spark expressions (split, regexp, try_cast), so parsing runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.schema import DATA_COLUMNS, DOUBLE_COLUMNS, INT_COLUMNS

# A field that starts with a double quote runs to its closing quote; a quote elsewhere is text.
_FIELD = ',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'

INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_ASCII_SPACE_EDGES = r"^\s+|\s+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas outside quoted fields, keeping empty and trailing fields.

    Lines without a quote take the plain split.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(_split_with_quotes(line))


def _split_with_quotes(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes from a field and undouble quotes inside it."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def field_texts(line: Column) -> Column:
    """The fields of a CSV line without their enclosing quotes.

    Only lines that hold a quote are searched for quotes field by field, which takes most of the time.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(F.transform(_split_with_quotes(line), unquote))


def field_text(texts: Column, position: int) -> Column:
    """Text of the field at a zero-based position of `field_texts`: null when missing or empty."""
    return F.nullif(F.get(texts, position), F.lit(""))


def parse_int(text: Column) -> Column:
    """An optional sign and ASCII digits within 32-bit range; anything else is null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def trim_ascii_space(text: Column) -> Column:
    return F.regexp_replace(text, _ASCII_SPACE_EDGES, "")


def parse_double(text: Column) -> Column:
    """A decimal or exponent number, or NaN, Inf, -Inf, with surrounding white space allowed."""
    core = trim_ascii_space(text)
    return (
        F.when(text.rlike(DECIMAL_TEXT), core.try_cast("double"))
        .when(core == "NaN", F.lit(float("nan")))
        .when(core == "Inf", F.lit(float("inf")))
        .when(core == "-Inf", F.lit(float("-inf")))
    )


def typed_value(name: str, text: Column) -> Column:
    """Convert a field's text to the declared type of column `name`."""
    if name in INT_COLUMNS:
        return parse_int(text)
    if name in DOUBLE_COLUMNS:
        return parse_double(text)
    return text


def text_columns(texts: Column) -> list[Column]:
    """The twelve columns as text from `field_texts`, bound by position."""
    return [field_text(texts, i).alias(name) for i, name in enumerate(DATA_COLUMNS)]


def typed_from_text() -> list[Column]:
    """The twelve text columns converted to their declared types."""
    return [typed_value(name, F.col(name)).alias(name) for name in DATA_COLUMNS]


def flag_number(text: Column) -> Column:
    """Integer value of a flag text that passes the flag rule (its decimal value truncated)."""
    return F.coalesce(trim_ascii_space(text).try_cast("double"), F.lit(0.0)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a UTC wall-clock timestamp (without time zone): its date part."""
    return F.to_date(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from `start` to `end`, both wall-clock timestamps without time zone."""

    def of_day(time: Column) -> Column:
        return F.hour(time) * 3600 + F.minute(time) * 60 + F.date_part(F.lit("SECOND"), time)

    return F.datediff(end, start) * 86_400 + of_day(end) - of_day(start)
