"""Record formats for the delimited text feeds."""

from kerbstream.functions.text import (
    to_double,
    to_epoch_ms,
    to_epoch_seconds,
    to_int,
    trim_controls,
    without_apostrophes,
)
from kerbstream.functions.times import parse_utc
from kerbstream.operators.records import Field, RecordFormat

# 'monitor','camera','car','kind','yyyy-MM-dd HH:mm:ss',lane,speed
CAMERA_EXPORT = RecordFormat(
    ",",
    {
        "monitor_id": Field(0, without_apostrophes),
        "car_id": Field(2, without_apostrophes),
        "event_time": Field(4, without_apostrophes, parse_utc),
        "speed": Field(6, to_int),
    },
)

# The same fields as strings, for forwarding without validation.
CAMERA_EXPORT_TEXT = RecordFormat(
    ",",
    {
        "monitor_id": Field(0, without_apostrophes),
        "car_id": Field(2, without_apostrophes),
        "time_text": Field(4, without_apostrophes),
        "speed_text": Field(6),
    },
)

TRAFFIC_MESSAGE = RecordFormat(
    "\t",
    {
        "monitor_id": Field(0),
        "car_id": Field(1),
        "event_time": Field(2, parse_utc),
        "speed": Field(3, to_int),
    },
)

CALL_RECORD = RecordFormat(
    ",",
    {
        "sid": Field(0, trim_controls),
        "call_out": Field(1, trim_controls),
        "call_in": Field(2, trim_controls),
        "call_type": Field(3, trim_controls),
        "call_time": Field(4, trim_controls, to_epoch_ms),
        "duration": Field(
            5, trim_controls, to_int, lambda seconds: seconds.cast("bigint")
        ),
    },
)

ORDER_EVENT = RecordFormat(
    ",",
    {
        "oid": Field(0),
        "status": Field(1),
        "pay_id": Field(2),
        "time": Field(3, to_epoch_seconds),
    },
)

SCORE = RecordFormat(
    " ",
    {
        "person_id": Field(0, to_int),
        "person_name": Field(1),
        "score": Field(2, to_double),
    },
)
