"""Column expressions for parsing delimited log lines."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    octet_length,
    rtrim,
    sha2,
    split,
    substring,
    unhex,
    when,
)

# Padding that log producers leave around fields: all characters from U+0000 through U+0020 (space).
TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim(text: Column) -> Column:
    """Remove spaces and control characters from both ends. Non-breaking spaces are part of the value and are kept."""
    return btrim(text, lit(TRIM_CHARS))


def digest(*columns: str) -> Column:
    """Return a SHA-256 hash of the columns, to shuffle instead of their full values.

    Nulls hash equal to each other and differently from any string.
    """
    values = (col(name).cast("string") for name in columns)
    parts = (
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    )
    return unhex(sha2(concat(*parts), 256))


def strip_ends(text: Column) -> Column:
    """Remove the first and last character, or return null if the string has fewer than two."""
    return when(length(text) >= 2, substring(text, 2, length(text) - 2))


@dataclass(frozen=True)
class LineFormat:
    """A delimited text format. Trailing empty fields are not counted."""

    separator: str
    min_fields: int
    max_fields: int | None = None

    def field_count(self, line: Column) -> Column:
        """Return the number of fields, or 0 if the line is empty or contains only separators."""
        content = nullif(rtrim(line, lit(self.separator)), lit(""))
        return coalesce(array_size(split(content, re.escape(self.separator))), lit(0))

    def accepts(self, field_count: Column) -> Column:
        """Check whether a line with this many fields is well-formed."""
        has_min_fields = field_count >= self.min_fields
        return (
            has_min_fields
            if self.max_fields is None
            else has_min_fields & (field_count <= self.max_fields)
        )

    def is_well_formed(self, line: Column) -> Column:
        """Evaluate the equivalent of ``accepts(field_count(line))`` in one regex match, without splitting the line."""
        separator = re.escape(self.separator)
        field_pattern = f"[^{separator}]*+{separator}"

        def min_fields_pattern(count: int) -> str:
            return f"(?:{field_pattern}){{{count - 1}}}{separator}*+[^{separator}]"

        max_fields_lookahead = (
            ""
            if self.max_fields is None
            else f"(?!{min_fields_pattern(self.max_fields + 1)})"
        )
        return line.rlike(
            rf"\A{max_fields_lookahead}{min_fields_pattern(self.min_fields)}"
        )

    def field(self, line: Column, position: int) -> Column:
        """Return the required field at a zero-based position, untrimmed, or null if the line has too few fields."""
        return get(
            split(line, re.escape(self.separator), self.min_fields + 1), position
        )
