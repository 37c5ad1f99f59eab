"""Text normalization and strict parsing of numbers, dates and CSV fields."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# An RFC 4180 field: either fully quoted with inner quotes doubled, or containing no commas or quotes.
# Possessive quantifiers keep matching linear-time and avoid stack overflows on very long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'

# A yyyy-MM-dd date. Year 0000 is rejected because the calendar has no year 0.
_ISO_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert ASCII letters to uppercase."""
    trimmed = F.trim(text)
    is_ascii = F.octet_length(trimmed) == F.length(trimmed)
    return F.when(is_ascii, F.upper(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    )


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string, including any trailing line terminator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for other formats and invalid dates."""
    return F.when(full_match(text, _ISO_DAY), text.try_cast("date"))


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Parse a line into unquoted fields, or return null unless it has exactly `num_fields` RFC 4180 fields.

    Spark's CSV reader repairs malformed quoting instead of reporting it, so lines are parsed here.
    Lines without quotes, nearly all in practice, use a plain split as a fast path.
    """
    pattern = r"\A" + ",".join([_CSV_FIELD] * num_fields) + r"\z"
    raw_fields = (
        F.regexp_extract(line, pattern, group) for group in range(1, num_fields + 1)
    )
    unquoted_fields = (
        F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))
        for field in raw_fields
    )
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(
        ~line.contains('"'), F.when(comma_count == num_fields - 1, F.split(line, ","))
    ).when(line.rlike(pattern), F.array(*unquoted_fields))
