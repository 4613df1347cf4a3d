"""Parsing lines of text into typed records and words."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    inline,
    posexplode,
    size,
    struct,
    when,
)

from kerbstream.functions import text

REJECT_REASON_COL = "reject_reason"


class Field:
    """A field's zero-based position in a line, and the converters that parse its text into a value or null."""

    def __init__(self, position: int, *converters: Callable[[Column], Column]):
        self.position = position
        self._steps = converters

    def read(self, tokens: Column) -> Column:
        value = get(tokens, self.position)
        for converter in self._steps:
            value = converter(value)
        return value


@dataclass(frozen=True)
class RecordFormat:
    """A delimited text format with named fields. Quoting is not supported and extra fields are ignored."""

    separator: str
    fields: Mapping[str, Field]

    def field(self, name: str, line: Column) -> Column:
        """Parse a single field of ``line``, returning null if it is missing or invalid."""
        return self.fields[name].read(text.split_all(line, self.separator))

    def parse(self, df: DataFrame, line_col: str = "line") -> DataFrame:
        """Add a column per field, and ``reject_reason``, which is null for a valid line."""
        tokens = col("_pieces")
        record = struct(
            *(field.read(tokens).alias(name) for name, field in self.fields.items())
        )
        last_position = max(field.position for field in self.fields.values())
        reject_reason = coalesce(
            when(tokens.isNull(), "no text"),
            when(size(tokens) <= last_position, "too few fields"),
            *(when(col(name).isNull(), f"bad {name}") for name in self.fields),
        )
        # Emit the fields through a generator so they are parsed once, not again by each downstream filter.
        return (
            df.withColumn("_pieces", text.split_all(col(line_col), self.separator))
            .select("*", inline(array(record)))
            .withColumn(REJECT_REASON_COL, reject_reason)
            .drop("_pieces")
        )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows of a parsed DataFrame."""
    return parsed_df.where(col(REJECT_REASON_COL).isNull()).drop(REJECT_REASON_COL)


def rejected(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and ``reject_reason`` for the invalid rows of a parsed DataFrame."""
    return parsed_df.where(col(REJECT_REASON_COL).isNotNull()).select(
        *columns, REJECT_REASON_COL
    )


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Explode each line into its space-separated words, as ``word`` and a zero-based ``word_pos``."""
    tokens = text.split_pieces(col(line_col))
    return lines.select("*", posexplode(tokens).alias("word_pos", "word")).drop(
        line_col
    )


def parse_timestamped_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``<epoch ms> word word ...`` lines into ``event_ms`` and ``words``, dropping malformed lines."""
    tokens = col("_pieces")
    record = struct(
        text.to_epoch_ms(get(tokens, 0)).alias("event_ms"),
        F.slice(tokens, 2, array_size(tokens)).alias("words"),
    )
    return (
        lines.withColumn("_pieces", text.split_pieces(col(line_col)))
        .select("*", inline(array(record)))
        .where(col("event_ms").isNotNull())
        .drop(line_col, "_pieces")
    )
