"""Strict parsing of text fields.

Spark's own cast also accepts `inf`, `1d` and hexadecimal floats, so numbers are validated against
a regex first. Possessive quantifiers keep matching time linear on very long lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"
JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

# Strings that represent a missing value in CSV files, in addition to an empty field.
NULL_MARKERS = ("NA", "NaN", "null")

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_content(text: Column) -> Column:
    """Check for any character other than ASCII whitespace. Null input yields null."""
    return text.rlike(r"\S")


def number(text: Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """Parse text matching `pattern` as a double, else return null. Overflow yields infinity."""
    return F.when(is_full_match(text, pattern), text.try_cast("double"))


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def parse_csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into unquoted fields, or return null if blank or badly quoted."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CSV_FIELD_PATTERN}),")
    )
    return (
        F.when(~has_content(line), None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(
            is_full_match(line, f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"),
            F.transform(fields, unquote),
        )
    )
