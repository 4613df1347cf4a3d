"""Helpers for comparing results and running operators batch by batch."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from kerbstream.sinks.tables import AppendTable, TableCatalog
from kerbstream.sources.generated import create_literal_df
from kerbstream.storage import SharedPath
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import Run
from kerbstream.streaming.progress import advance_watermark

SECOND = 1_000_000


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each feed in ``data_dir``."""
    conn = duckdb.connect(
        config={"threads": 2, "memory_limit": "2GB", "temp_directory": ""}
    )
    conn.execute("SET TimeZone = 'UTC'")
    for path in data_dir.glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def run_sql(data_dir: Path, sql: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_records_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the records read by tasks during ``action``. Creates ``log_dir`` for the Spark event log."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def output(spark: SparkSession, run: Run, table_name: str) -> DataFrame:
    return AppendTable(SharedPath(spark, run.destination) / table_name).read()


def make_pass(
    seq: int,
    second: float,
    monitor: str | None = "001",
    car: str | None = "A-1",
    speed: int | None = 50,
):
    return seq, round(second * SECOND), monitor, car, round(second * SECOND), speed


def make_topic_record(
    offset: int, text: str, topic: str = "traffic", partition: int = 0, second: int = 0
):
    return offset, topic, partition, second * SECOND, None, text.encode()


def flat(batches: Iterable[Iterable[tuple]]) -> list[tuple]:
    return [row for batch in batches for row in batch]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats to about nine significant digits."""
    extra = Counter(map(_to_hashable, actual))
    missing = Counter(map(_to_hashable, expected))
    extra, missing = sorted((extra - missing).elements(), key=_non_float_key), sorted(
        (missing - extra).elements(), key=_non_float_key
    )
    rows_match = len(extra) == len(missing) and all(map(_is_close, extra, missing))
    assert rows_match, f"extra {extra[:5]}, missing {missing[:5]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    with connect(data_dir) as conn:
        expected = conn.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def run_in_batches(
    spark: SparkSession,
    work_dir: Path,
    batches: Sequence[Sequence[tuple]],
    schema: str,
    process_batch: Callable[[DataFrame, BatchState], DataFrame],
    clock: Column | None = None,
    slack: str = "0 seconds",
) -> list[list[tuple]]:
    """Run ``process_batch`` on each batch in order and return each result. The last batch marks the end of input."""
    catalog = TableCatalog(SharedPath(spark, work_dir / "carry"))
    results = []
    for batch_id, batch in enumerate(batches):
        state = BatchState(catalog, batch_id, is_last=batch_id == len(batches) - 1)
        batch_df = create_literal_df(spark, batch, schema)
        if clock is not None:
            advance_watermark(batch_df, clock, slack, state)
        results.append(collect_rows(process_batch(batch_df, state)))
        state.close()
    return results


def _to_hashable(row: tuple) -> tuple:
    return tuple(
        _to_hashable(value) if isinstance(value, list | tuple) else value
        for value in row
    )


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
