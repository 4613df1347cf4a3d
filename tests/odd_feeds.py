"""Small edge-case feeds with ties, boundary values, nulls, hot keys and malformed lines.

All license plates, names, phone numbers, logins and corrupted lines are synthetic test data.
"""

import os
import random
from collections.abc import Sequence
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path
from time import gmtime, strftime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# 2025-04-01 00:00 UTC.
START_MS = 1_743_465_600_000
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

SCHEMAS = {
    "traffic_passes": {
        "seq": "int64",
        "arrived_at": TIMESTAMP_TYPE,
        "monitor_id": "string",
        "car_id": "string",
        "event_time": TIMESTAMP_TYPE,
        "speed": "int32",
    },
    "traffic_raw": {"seq": "int64", "file_name": "string", "line": "string"},
    "topic_records": {
        "offset_no": "int64",
        "topic": "string",
        "partition_no": "int64",
        "appended_at": TIMESTAMP_TYPE,
        "msg_key": "binary",
        "msg_value": "binary",
    },
    "car_owners": {
        "seq": "int64",
        "loaded_at": TIMESTAMP_TYPE,
        "car_id": "string",
        "owner_name": "string",
    },
    "city_snapshots": {
        "seq": "int64",
        "loaded_at": TIMESTAMP_TYPE,
        "monitor_id": "string",
        "city": "string",
    },
    "wide_cells": {
        "row_key": "string",
        "col_family": "string",
        "qualifier": "string",
        "cell_ts": "int64",
        "cell_value": "string",
    },
    "text_lines": {
        "seq": "int64",
        "arrived_at": TIMESTAMP_TYPE,
        "feed": "string",
        "line": "string",
    },
    "timed_lines": {"seq": "int64", "line": "string"},
    "call_lines": {"seq": "int64", "line": "string"},
    "order_lines": {"seq": "int64", "line": "string"},
    "score_lines": {"seq": "int64", "line": "string"},
    "login_events": {
        "login_id": "int64",
        "username": "string",
        "login_type": "string",
        "login_time": "int64",
    },
    "documents": {"text": "string"},
}

_MONITORS = ["001"] * 5 + ["002", "002", "003", "004", "1", "+1", " 001", "", "é", None]
_CARS = ["HOT-1"] * 5 + ["A-1", "A-1", "a-1", "B-2", "UNREAD", "", "车", None]
_SPEEDS = [0, 0, -1, 30, 31, 50, 50, 50, 80, 81, 100, 101, 255, None]
_SPEED_TEXTS = [
    "50",
    "50",
    "100",
    "101",
    "+101",
    "0101",
    "-1",
    " 101 ",
    "101.5",
    "",
    "n/a",
    "9" * 22,
    "٣",
    "7\n",
]
_BAD_TIMES = [
    "2025-02-30 00:00:00",
    "2025-04-01 24:00:00",
    "2025-4-1 0:00:00",
    "2025-04-01T00:00:00",
    "",
]
_WORDS = ["hot"] * 6 + [
    "a",
    "b",
    "asd",
    "ASD",
    "",
    "xabcx",
    "ABC",
    "a,b",
    "\t",
    "é",
    "é",
    "ｚ",
    "😀",
    " ",
]
_GAPS_MS = [0, 0, 1, 499, 500, 999, 1_000, 1_000, 2_000, 3_000, 5_000, 10_000, 10_001]


def make_feed_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build a feed's Arrow table from tuples, with timestamps given in epoch microseconds."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows],
        pa.schema(SCHEMAS[name]),
    )


def deliver(folder: Path, name: str, rows: pa.Table | Sequence[tuple]) -> None:
    """Append a Parquet file to a feed, with a later modification time than its existing files."""
    feed_dir = folder / f"{name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(feed_dir.iterdir()))
    temp_path = feed_dir / "_draft"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_feed_table(name, rows), temp_path
    )
    backdate_file(temp_path, file_index)
    temp_path.rename(feed_dir / f"part-{file_index}.parquet")


def backdate_file(path: Path, file_index: int) -> None:
    """Set modification times one second apart, since the file stream source reads the oldest file first."""
    os.utime(path, (START_MS / 1000 + file_index,) * 2)


def write_shuffled(folder: Path, seed: int = 0) -> None:
    for name, table in tables(seed).items():
        permutation = random.Random(seed).sample(range(table.num_rows), table.num_rows)
        for start in range(2):
            deliver(folder, name, table.take(permutation[start::2]))


def split_feed(name: str, n_batches: int, seed: int = 0) -> list[pa.Table]:
    """Split a feed into batches in arrival order. ``topic_records`` uses the time boundaries of ``traffic_passes``."""
    table = tables(seed)[name]
    boundaries = [table.num_rows * i // n_batches for i in range(1, n_batches)]
    if name == "topic_records":
        cutoffs = [
            batch["arrived_at"][-1]
            for batch in split_feed("traffic_passes", n_batches, seed)[:-1]
        ]
        boundaries = [
            pc.sum(pc.less_equal(table["appended_at"], cutoff)).as_py()
            for cutoff in cutoffs
        ]
    return [
        table.slice(start, end - start)
        for start, end in pairwise([0, *boundaries, table.num_rows])
    ]


@cache
def tables(seed: int = 0) -> dict[str, pa.Table]:
    """Return all feed tables by name, with rows in arrival order."""
    generator = _FeedGenerator(seed)
    return {name: make_feed_table(name, getattr(generator, name)()) for name in SCHEMAS}


class _FeedGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def traffic_passes(self) -> list[tuple]:
        def make_row(ms: int, arrived_us: int) -> tuple:
            event_us = self._pick(
                [self._lagging(ms) * 1000] * 20
                + [ms * 1000 + 1, 946_684_800_000_000, None]
            )
            return (
                arrived_us,
                self._pick(_MONITORS),
                self._pick(_CARS),
                event_us,
                self._pick(_SPEEDS),
            )

        times_ms = self._clock(240, pauses=[1_800_000, 1_790_000, 600_000])
        rows = [
            make_row(ms, arrived_us)
            for ms, arrived_us in zip(times_ms, self._micros(times_ms))
        ]
        return self._numbered(
            [(row[0], *copy[1:]) for row, copy in zip(rows, self._with_copies(rows))]
        )

    def traffic_raw(self) -> list[tuple]:
        def make_line(ms: int) -> str:
            monitor, car, timestamp, speed = self._sighting(ms)
            return (
                f"'{monitor}','7','{car}','car','{timestamp}',1,{speed}"
                + self._pick(["", "", ",more", ",,"])
            )

        lines = self._with_copies(
            [self._damaged(make_line(ms)) for ms in self._clock(150)]
        )
        return self._numbered(
            [
                (self._pick(["a.txt", "a.txt", "b c+d%20é.txt", "z"]), line)
                for line in lines
            ]
        )

    def topic_records(self) -> list[tuple]:
        def make_row(offset: int, appended_us: int) -> tuple:
            topic = self._pick(["traffic", "traffic", "city_config", "Traffic"])
            if topic == "city_config":
                text = f"{self._pick(_MONITORS)} {self._pick(['Ash', 'Elm', 'Oak', '', ' Ash', 'Elm x'])}"
            else:
                text = "\t".join(self._sighting(appended_us // 1000))
            value = self._pick(
                [text.encode()] * 12
                + [text.encode()[:3], text.encode() + b"\xff\xe2\x82", b"", None]
            )
            return (
                offset,
                topic,
                self._pick([0, 1]),
                appended_us,
                self._pick([b"1", b"", b"\xc3", None]),
                value,
            )

        times_us = self._micros(
            self._clock(200, pauses=[1_800_000, 1_790_000, 600_000])
        )
        rows = [make_row(3 * i, appended_us) for i, appended_us in enumerate(times_us)]
        return [row for row in rows for _ in range(self._pick([1, 1, 1, 2]))]

    def car_owners(self) -> list[tuple]:
        return self._entries(_CARS, ["Ann", "Bo", "bo", "Cy", "", None], 40)

    def city_snapshots(self) -> list[tuple]:
        return self._entries(_MONITORS, ["Ash", "Elm", "ELM", "Oak", "", None], 50)

    def wide_cells(self) -> list[tuple]:
        def make_cell_key() -> tuple:
            qualifier = self._pick(["", "a", "B", "ｚ", "😀", "é"])
            family = self._pick(["profile", "alike"])
            return (
                self._pick([*_CARS[:-1], "UNSEEN"]),
                family,
                qualifier,
                self._pick([1, 2, 3]),
            )

        cells = {
            make_cell_key(): self._pick(["x", "x|y", "|x||x|", "||", " x ", "", None])
            for _ in range(150)
        }
        return self._with_copies([(*key, value) for key, value in cells.items()])

    def text_lines(self) -> list[tuple]:
        edge_case_lines = ["", "  ", "a\nb", "a\r", None]
        lines = self._with_copies(
            [self._pick([self._words()] * 9 + edge_case_lines) for _ in range(90)]
        )
        arrivals = self._micros(self._clock(90))
        return self._numbered(
            [
                (arrived_us, self._pick(["a", "a", "b", "A"]), line)
                for arrived_us, line in zip(arrivals, lines)
            ]
        )

    def timed_lines(self) -> list[tuple]:
        return self._lines(
            [
                f"{self._time_text(self._lagging(ms))} {self._words()}"
                for ms in self._dense_clock(250)
            ]
        )

    def call_lines(self) -> list[tuple]:
        def make_line(ms: int) -> str:
            phone_prefix = self._pick("123")
            fields = [
                self._pick(["st-1", "st-1", "st-2", "ST-1", "", " st-1"]),
                self._pick([f"{phone_prefix}{self._random.randrange(30)}"] * 9 + [""]),
                f"{phone_prefix}{self._random.randrange(30)}",
                self._pick(["success"] * 4 + ["fail", "SUCCESS"]),
                self._time_text(self._lagging(ms)),
                self._pick(["0", "7", "7", "+30", "-1", "999999999", "1.5"]),
            ]
            return self._pick([",", ",", " ,\t"]).join(fields)

        return self._lines(
            [make_line(ms) for ms in self._dense_clock(200)]
            + [f"st-1,99,99,success,{START_MS},1"] * 3
        )

    def order_lines(self) -> list[tuple]:
        def make_line(epoch_seconds: int) -> str:
            status = self._pick(
                ["create"] * 5 + ["pay"] * 3 + ["cancel", "PAY", " pay"]
            )
            timestamp = self._time_text(
                epoch_seconds - self._pick([0, 0, 0, 1, 300, 900])
            )
            order_id = self._pick(["probe"] * 4 + ["o1", "o2", "O1", ""])
            return f"{order_id},{status},{self._pick(['', 'p1', 'p2'])},{timestamp}"

        gaps = (self._pick([0, 0, 0, 1, 299, 300, 300, 900]) for _ in range(250))
        return self._lines(
            [*map(make_line, accumulate(gaps, initial=START_MS // 1000))]
        )

    def score_lines(self) -> list[tuple]:
        ids = ["1", "001", "+1", "-1", "2", "x1", "1234567890"]
        scores = [
            "60",
            "60.0",
            "60.01",
            "+88.5",
            "99",
            "-1",
            "71,5",
            "70.",
            ".5",
            "1e3",
            "90 more",
            "",
        ]
        return self._lines(
            [
                " ".join(map(self._pick, (ids, ["Ann", "é", ""], scores)))
                for _ in range(90)
            ]
        )

    def login_events(self) -> list[tuple]:
        def make_row(login_id: int, ms: int) -> tuple:
            login_type = self._pick(
                ["fail"] * 9 + ["success"] * 2 + ["FAIL", "locked", None]
            )
            username = self._pick(["svc"] * 4 + ["ann", "ann", "Ann", "", None])
            return login_id, username, login_type, self._pick([ms] * 20 + [None])

        times_ms = self._clock(250, pauses=[590_000, 600_000, 300_000] * 8)
        ids = self._random.sample(range(-100, 1000), len(times_ms))
        return self._with_copies(
            [
                make_row(login_id, self._lagging(ms))
                for login_id, ms in zip(ids, times_ms)
            ]
        )

    def documents(self) -> list[tuple]:
        line_endings = ["\n", "\r\n", "\n\n", "\r", "", " \n"]
        texts = [
            "".join(self._words() + self._pick(line_endings) for _ in range(3))
            for _ in range(20)
        ]
        return [(text,) for text in [*texts, texts[0], "", "\n", "\r\n", "  ", None]]

    def _clock(self, count: int, pauses: Sequence[int] = ()) -> list[int]:
        gaps = [self._pick(_GAPS_MS) for _ in range(count - 1 - len(pauses))] + list(
            pauses
        )
        return list(accumulate(self._random.sample(gaps, len(gaps)), initial=START_MS))

    def _dense_clock(self, count: int) -> list[int]:
        """Return timestamps on a second boundary or one millisecond before it."""
        return [START_MS + i // 2 * 1000 - self._pick([0, 1]) for i in range(count)]

    def _micros(self, times_ms: list[int]) -> list[int]:
        return sorted(ms * 1000 + self._pick([0, 0, 0, 1, 999]) for ms in times_ms)

    def _lagging(self, ms: int) -> int:
        return ms - self._pick(
            [0] * 6 + [1_000, 2_000, 3_000, 4_000, 5_000, 7_000, 13_000]
        )

    def _time_text(self, timestamp: int) -> str:
        return self._pick(
            [str(timestamp)] * 25
            + [f"+{timestamp}", f"{timestamp}.5", f"{timestamp}0", ""]
        )

    def _words(self) -> str:
        return " ".join(self._random.choices(_WORDS, k=self._random.randrange(7)))

    def _sighting(self, ms: int) -> tuple[str, str, str, str]:
        timestamp = self._pick(
            [strftime("%Y-%m-%d %H:%M:%S", gmtime(ms // 1000))] * 20 + _BAD_TIMES
        )
        return (
            self._pick(_MONITORS[:-1]),
            self._pick([*_CARS[:-1], "O'1"]),
            timestamp,
            self._pick(_SPEED_TEXTS),
        )

    def _entries(self, keys: list, values: list, count: int) -> list[tuple]:
        load_times_ms = sorted(
            START_MS + self._pick([1, 60_000, 1_900_000, 3_000_000])
            for _ in range(count)
        )
        return self._numbered(
            [(ms * 1000, self._pick(keys), self._pick(values)) for ms in load_times_ms]
        )

    def _damaged(self, line: str) -> str | None:
        return self._pick([line] * 25 + [line[: len(line) // 3], "", None])

    def _lines(self, lines: list[str]) -> list[tuple]:
        return self._numbered(
            [(line,) for line in self._with_copies([*map(self._damaged, lines)])]
        )

    def _with_copies(self, rows: list) -> list:
        """Randomly replace some rows with duplicates of recent rows."""
        return [
            rows[max(0, i - self._pick([0] * 12 + [1, 9]))] for i in range(len(rows))
        ]

    def _numbered(self, rows: list[tuple]) -> list[tuple]:
        seq_numbers = accumulate((self._pick([1, 2, 10**12]) for _ in rows), initial=-5)
        return [(seq, *row) for seq, row in zip(seq_numbers, rows)]
