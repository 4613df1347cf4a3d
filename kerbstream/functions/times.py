"""Duration and UTC timestamp helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    translate,
    unix_seconds,
    when,
)

# Sentinel bounds in epoch milliseconds: beyond any real time, but within Spark's timestamp range.
MAX_TIME_MS = 10**15
MIN_TIME_MS = -MAX_TIME_MS

_UNIT_MS = {
    "millisecond": 1,
    "second": 1_000,
    "minute": 60_000,
    "hour": 3_600_000,
    "day": 86_400_000,
}
_UTC_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def duration_to_ms(duration: str) -> int:
    """Convert a duration such as ``"30 minutes"`` to milliseconds."""
    amount, _, unit = duration.strip().partition(" ")
    unit_ms = _UNIT_MS.get(unit.removesuffix("s"))
    if not amount.isdecimal() or unit_ms is None:
        raise ValueError(f"expected a duration such as '10 seconds', got {duration!r}")
    return int(amount) * unit_ms


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``. Negative values round toward negative infinity."""
    return number - pmod(number, lit(step))


def parse_utc(text: Column) -> Column:
    """Parse a valid UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format. Return null for any other input."""
    return when(
        text.rlike(_UTC_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def minute_key(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmm`` in UTC."""
    return translate(substring_index(_format_utc(time), ":", 2), "-: ", "")


def hour_bucket(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd--HH`` in UTC."""
    return replace(substring_index(_format_utc(time), ":", 1), lit(" "), lit("--"))


def _format_utc(time: Column) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")
