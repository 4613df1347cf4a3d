import json
import uuid

import pytest
from pyspark.sql.functions import col, length

from kerbstream.plans import (
    delivery,
    delivery_sql,
    layout,
    word_windows,
    word_windows_sql,
)
from kerbstream.sinks.console import build_console_writer
from kerbstream.sinks.jdbc import JdbcTable
from kerbstream.sinks.key_value import HASH, KeyValueSink
from kerbstream.sinks.tables import AppendTable, KeyedTable
from kerbstream.sinks.wide_column import WideColumnSink, as_int32
from kerbstream.sources import feeds
from kerbstream.sources.generated import create_literal_df, generate_range
from kerbstream.storage import SharedPath
from kerbstream.streaming.job import Run, StreamJob
from tests import odd_feeds
from tests.support import assert_matches_sql, collect_rows


@pytest.fixture(scope="module")
def database_url(spark, tmp_path_factory):
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM. No server is started."""
    spark.sparkContext.setSystemProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    return "jdbc:derby:memory:sinks;create=true"


def create_tables(spark, url, table_name, columns_ddl):
    for name in (table_name, f"{table_name}_staging"):
        JdbcTable(spark, url, table_name, []).execute(
            f"CREATE TABLE {name} ({columns_ddl})"
        )


def make_recording_client(log_dir, failing_call=None):
    """Return a fake client class that logs every method call, using one file per connection."""

    class RecordingClient:
        def __init__(self):
            self._log = log_dir / uuid.uuid4().hex

        @classmethod
        def connect(cls, batch_id):
            return cls()

        def __getattr__(self, method_name):
            def record_call(*args, **kwargs):
                with self._log.open("a") as log_file:
                    print(
                        json.dumps(
                            [method_name, *map(repr, (*args, *kwargs.values()))]
                        ),
                        file=log_file,
                    )
                if method_name == failing_call:
                    raise ConnectionError("the store is down")
                return self

            return record_call

    return RecordingClient


def read_recorded_calls(log_dir):
    return [
        [tuple(json.loads(line)) for line in path.read_text().splitlines()]
        for path in log_dir.iterdir()
    ]


def test_append_table_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(SharedPath(spark, tmp_path))
    table.write(spark.range(1), 0)
    with pytest.raises(Exception, match="disk full"):
        table.write(
            spark.range(9).where("id < 5 OR raise_error('disk full') IS NULL"), 1
        )
    table.write(spark.range(7, 8), 0)
    assert collect_rows(AppendTable(SharedPath(spark, tmp_path)).read()) == [(0,)]


def test_append_table_expires_only_batches_written_by_same_instance(spark, tmp_path):
    AppendTable(SharedPath(spark, tmp_path)).write(spark.range(1), 0)
    table = AppendTable(SharedPath(spark, tmp_path))
    for batch_id in (0, 1, 2):
        table.write(spark.range(1), batch_id)
    table.expire_before(2)
    assert table.batch_ids() == [0, 2]


@pytest.mark.parametrize("version", [None, "version"])
def test_keyed_table_returns_latest_rows_before_and_after_compaction(
    spark, tmp_path, version
):
    table = KeyedTable(SharedPath(spark, tmp_path), ["key"], version, merge_every=2)
    expected = {}
    for batch_id, row_version in enumerate([3, 1, 5, 2, 4]):
        keys = ["always", None, f"only {batch_id}"]
        for _ in range(2):
            table.write(
                create_literal_df(
                    spark,
                    [(key, row_version) for key in keys],
                    "key string, version int",
                ),
                batch_id,
            )
        expected |= {
            key: max(row_version, expected.get(key, 0)) if version else row_version
            for key in keys
        }
        assert sorted(collect_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )


def test_word_counts_are_upserted_into_database(spark, odd_dir, database_url):
    create_tables(spark, database_url, "wc", "word VARCHAR(1000), n BIGINT")
    counts_df = delivery.word_count_table_upsert(
        spark, odd_dir, Run(files_per_batch=1), jdbc_url=database_url
    )
    assert_matches_sql(counts_df, delivery_sql.WORD_COUNT_TABLE_UPSERT, odd_dir)


def test_closed_windows_are_written_to_database(spark, odd_dir, database_url):
    columns_ddl = (
        "window_start_ms BIGINT, window_end_ms BIGINT, word VARCHAR(1000), n BIGINT"
    )
    create_tables(spark, database_url, "word_windows", columns_ddl)
    counts_df = word_windows.word_tumbling_count(spark, odd_dir, jdbc_url=database_url)
    assert_matches_sql(counts_df, word_windows_sql.WORD_TUMBLING_COUNT, odd_dir)


def test_jdbc_upsert_is_idempotent_and_tolerates_stale_staging_rows(
    spark, database_url
):
    create_tables(spark, database_url, "levels", "name VARCHAR(10), n INT")
    table = JdbcTable(spark, database_url, "levels", ["name"])
    table.write(create_literal_df(spark, [("a", 9), ("b", 9)], "name string, n int"), 0)
    table.execute("INSERT INTO levels_staging VALUES ('a', 1), ('c', 1)")
    for _ in range(2):
        table.write(
            create_literal_df(spark, [("a", 1), ("c", 1)], "name string, n int"), 1
        )
    assert sorted(collect_rows(table.read())) == [("a", 1), ("b", 9), ("c", 1)]


def test_each_task_reuses_one_connection_across_arrow_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    entries_df = session.range(4, numPartitions=2).select(
        "id", (col("id") * 2).alias("double")
    )
    KeyValueSink(make_recording_client(tmp_path), "wc", [HASH]).write(entries_df, 0)
    assert sorted(read_recorded_calls(tmp_path)) == [
        [("hset", "'wc'", "{'0': '0'}"), ("hset", "'wc'", "{'1': '2'}"), ("close",)],
        [("hset", "'wc'", "{'2': '4'}"), ("hset", "'wc'", "{'3': '6'}"), ("close",)],
    ]


def test_connection_is_closed_when_write_fails(spark, tmp_path):
    sink = KeyValueSink(make_recording_client(tmp_path, failing_call="mset"), "wc")
    with pytest.raises(Exception, match="the store is down"):
        sink.write(create_literal_df(spark, [("a", 1)], "k string, v int"), 0)
    assert [[call[0] for call in calls] for calls in read_recorded_calls(tmp_path)] == [
        ["hset", "mset", "close"]
    ]


@pytest.mark.parametrize(
    ("value", "stored"), [(None, b"\xff"), ("", b""), ("é", b"\xc3\xa9")]
)
def test_wide_column_sink_writes_cell_version_and_distinguishes_null_from_empty(
    spark, tmp_path, value, stored
):
    cells_df = create_literal_df(
        spark, [("A-1", "profile", "", 7, value)], feeds.WIDE_CELLS.schema
    )
    WideColumnSink(
        make_recording_client(tmp_path), "cars", "cell_value", "cell_ts"
    ).write(cells_df, 0)
    assert read_recorded_calls(tmp_path) == [
        [
            ("table", "'cars'"),
            ("batch", "7"),
            ("put", "b'A-1'", repr({b"profile:": stored})),
            ("send",),
            ("close",),
        ]
    ]


def test_as_int32_encodes_four_byte_signed_integers(spark):
    numbers = [0, 258, -1, 2**31 - 1]
    encoded_df = create_literal_df(spark, [(n,) for n in numbers], "n bigint").select(
        as_int32(col("n"))
    )
    assert collect_rows(encoded_df) == [(n.to_bytes(4, signed=True),) for n in numbers]


def test_numbers_are_written_to_one_file_per_partition(spark, tmp_path):
    layout.export_numbers(generate_range(spark, 1, 10), str(tmp_path / "out"))
    lines_per_file = [
        sorted(path.read_text().split())
        for path in sorted(tmp_path.glob("out/partition_no=*/part-*"))
    ]
    assert lines_per_file == [
        ["(4,1)", "(8,1)"],
        ["(1,1)", "(5,1)", "(9,1)"],
        ["(10,1)", "(2,1)", "(6,1)"],
        ["(3,1)", "(7,1)"],
    ]


def test_archive_files_respect_size_limit(spark, tmp_path):
    odd_feeds.deliver(
        tmp_path, "text_lines", [(seq, 0, "a", "x" * 1023) for seq in range(2500)]
    )
    delivery.hourly_line_archive(
        spark, tmp_path, Run(str(tmp_path / "out")), file_mib=1
    )
    sizes_kib = [
        path.stat().st_size // 1024
        for path in tmp_path.glob("out/main/hour_bucket=1970-01-01--00/part-*")
    ]
    assert sorted(sizes_kib) == [452, 1024, 1024]


def test_archive_files_stay_near_size_limit_with_variable_line_lengths(spark, tmp_path):
    lines = [*["", "é" * 40] * 15_000, *["x" * 300_000] * 90, "y" * 2**24, ""]
    odd_feeds.deliver(
        tmp_path, "text_lines", [(seq, 0, "a", line) for seq, line in enumerate(lines)]
    )
    archived_df = delivery.hourly_line_archive(
        spark, tmp_path, Run(str(tmp_path / "out")), file_mib=10
    )
    # File names contain a random ID, so sort by suffix (.c000, .c001, ...) to get the write order.
    files = sorted(tmp_path.glob("out/main/*/part-*"), key=lambda path: path.suffixes)
    sizes_mib = [path.stat().st_size / 2**20 for path in files]
    assert all(9 < size <= 10 for size in sizes_mib[:2])
    assert sorted(collect_rows(archived_df.select(length("line")))) == sorted(
        (len(line),) for line in lines
    )


def test_console_writer_prints_each_output_under_its_label(spark, tmp_path, capsys):
    odd_feeds.deliver(tmp_path, "text_lines", [(4711, 0, "a", "hello")])
    job = StreamJob(spark, tmp_path, Run())
    lines_df = job.read(feeds.TEXT_LINES)
    job.execute(
        build_console_writer(
            {"numbers": lines_df.select("seq"), "texts": lines_df.select("line")}
        )
    )
    numbers_output, texts_output = capsys.readouterr().out.split("texts, batch 0:")
    assert (
        numbers_output.startswith("numbers, batch 0:")
        and "4711" in numbers_output
        and "hello" in texts_output
    )
