"""Column expressions for parsing CSV lines and casting their fields.

Spark's CSV reader applies one header to all files, supports a single null marker and does not
expose per-record field counts. Uploads need all three handled, so their lines are parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and DataFrame libraries.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

TYPES = ("boolean", "bigint", "double", "string")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+"'
_DELIMITED_FIELD_PATTERN = rf',("{_QUOTED_CONTENT_PATTERN}(?=,|\z)|[^,]*+)'
_COMPLETE_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}|(?!"))[^,\n]*+'
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?:{_COMPLETE_FIELD_PATTERN},)*+{_COMPLETE_FIELD_PATTERN}\z"
)
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_malformed(record: Column) -> Column:
    """Check whether a record with quotes has an unclosed quoted field or an unquoted newline."""
    return record.contains('"') & ~record.rlike(_COMPLETE_RECORD_PATTERN)


def toggles_quote_state(line: Column) -> Column:
    """Check whether a line opens or closes a multiline quoted field."""
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    closes_quote = line.rlike(rf"\A{_QUOTED_CONTENT_PATTERN}(?:,|\z)")
    return (n_quotes % 2 == 1) & (is_malformed(line) | closes_quote)


def split_fields(line: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_DELIMITED_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def nullify_missing(field: Column) -> Column:
    """Replace any marker in ``NULL_VALUES`` with null."""
    return F.when(~field.isin(*NULL_VALUES), field)


def cast_field(field: Column, type_name: str) -> Column:
    """Cast a field to boolean, bigint, double or string; missing or invalid values become null."""
    match type_name:
        case "boolean":
            return F.when(field.rlike(_BOOLEAN_PATTERN), field.try_cast("boolean"))
        case "bigint":
            return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))
        case "double":
            return F.when(field.rlike(_NUMBER_PATTERN), field.try_cast("double"))
        case "string":
            return nullify_missing(field)
    raise ValueError(f"A CSV column cannot have the type {type_name!r}.")
