"""Text functions: CSV field splitting and row fingerprints, as built-in Spark expressions.

Landed CSV lines are split with one regular expression per line (JVM side, no Python
UDF): a field is either a double-quoted run, in which ``""`` stands for one quote, or any
run of characters without a comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field and the comma before it, for a line that is given a comma at its start, so
# that no match is empty.  Quotes protect commas anywhere in a field; a quote without a
# partner is text.  The repeats never give back what they took, so a field of any length
# needs no stack.
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"|[^,"]++|")*+)'
# A whole field enclosed in double quotes, whatever characters it holds.
_QUOTED_PATTERN = r'(?s)^"(.*)"\z'
# Text of a whole number: an optional minus sign and digits.
_INTEGER_PATTERN = r"^-?[0-9]+$"
# The text an unquoted field holds to mean NULL.
NULL_TEXT = "NULL"


def strip_line_break(line: Column) -> Column:
    """Drop the carriage return that a CRLF file leaves at the end of each line."""
    return F.regexp_replace(line, r"\r\z", "")


def split_csv_fields(line: Column) -> Column:
    """Split one CSV line into an array of field texts, applying the NULL rules.

    Quotes enclose a field and are removed (keeping commas and spaces inside); an unquoted
    ``NULL`` or empty field becomes NULL; ``""`` is the empty string; other text, including
    ``null`` and unquoted spaces, is kept as is.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), strip_line_break(line)), F.lit(_FIELD_PATTERN), 1)

    def clean(field: Column) -> Column:
        quoted = field.rlike(_QUOTED_PATTERN) & (F.length(field) >= 2)
        unquoted = F.replace(F.regexp_extract(field, _QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
        return (
            F.when(quoted, unquoted)
            .when((field == F.lit(NULL_TEXT)) | (field == F.lit("")), F.lit(None).cast("string"))
            .otherwise(field)
        )

    return F.transform(raw, clean)


def field_at(fields: Column, position: int) -> Column:
    """The field at a 1-based position, or NULL when the line has fewer fields."""
    return F.try_element_at(fields, F.lit(position))


def is_int64_text(text: Column) -> Column:
    """True when the text is an optional minus and digits that fit a 64-bit integer."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def fingerprint(*columns: str) -> Column:
    """A SHA-256 fingerprint that is equal for two rows exactly when all values are equal.

    Each value is written as its text prefixed by its length, and NULL as ``~``, so
    ``(NULL, 'a')`` and ``('a', NULL)`` differ and no two different rows share an input.
    """
    parts = []
    for c in columns:
        text = F.col(c).cast("string")
        parts.append(F.when(text.isNull(), F.lit("~")).otherwise(F.concat(F.char_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat_ws("|", *parts), 256)
