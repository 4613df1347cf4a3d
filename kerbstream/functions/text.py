"""Text splitting and numeric parsing, with stricter validation than Spark's casts."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    encode,
    lit,
    make_valid_utf8,
    replace,
    rtrim,
    split,
    try_validate_utf8,
    when,
)

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def split_all(text: Column, separator: str) -> Column:
    """Split on every ``separator``, keeping all empty fields."""
    return split(text, re.escape(separator))


def split_pieces(text: Column, separator: str = " ") -> Column:
    """Split on a single-character ``separator`` and drop trailing empty fields.

    An empty string yields one empty field. A string of only separators yields an empty array.
    """
    return (
        when(~text.endswith(separator), split_all(text, separator))
        .when(rtrim(text, lit(separator)) == "", array())
        .otherwise(split_all(rtrim(text, lit(separator)), separator))
    )


def lines_of(text: Column) -> Column:
    """Split file content into lines on LF or CRLF. Empty content yields an empty array."""
    lines = split_all(replace(text, lit("\r\n"), lit("\n")), "\n")
    is_last_empty = text.endswith("\n") | (text == "")
    return F.slice(lines, 1, array_size(lines) - is_last_empty.cast("int"))


def is_single_line(text: Column) -> Column:
    """Return whether ``text`` can be written as a single line of a text file."""
    return ~text.contains("\n") & ~text.contains("\r")


def trim_controls(text: Column) -> Column:
    """Trim characters up to U+0020 from both ends. Non-breaking spaces are preserved."""
    return btrim(text, lit(_SPACE_AND_CONTROLS))


def without_apostrophes(text: Column) -> Column:
    return replace(text, lit("'"))


def utf8_or_null(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are malformed."""
    return try_validate_utf8(data.cast("string"))


def utf8_with_replacement(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def utf16_sort_key(text: Column) -> Column:
    """Return a sort key that orders text by UTF-16 code units instead of Spark's code point order."""
    return encode(text, "UTF-16BE")


def to_int(text: Column) -> Column:
    """Parse 1 to 9 ASCII digits with an optional sign. Return null for any other input."""
    return _cast_if_matches(text, r"[+-]?[0-9]{1,9}", "int")


def to_long(text: Column) -> Column:
    """Parse ASCII digits with an optional sign. Return null for any other input or on 64-bit overflow."""
    return _cast_if_matches(text, r"[+-]?[0-9]+", "bigint")


def to_double(text: Column) -> Column:
    """Parse a decimal with no exponent and no leading or trailing point. Return null for any other input."""
    return _cast_if_matches(text, r"[+-]?[0-9]+(\.[0-9]+)?", "double")


def to_epoch_ms(text: Column) -> Column:
    """Parse 1 to 13 ASCII digits as epoch milliseconds. Return null for any other input."""
    return _cast_if_matches(text, r"[0-9]{1,13}", "bigint")


def to_epoch_seconds(text: Column) -> Column:
    """Parse 1 to 10 ASCII digits as epoch seconds. Return null for any other input."""
    return _cast_if_matches(text, r"[0-9]{1,10}", "bigint")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
