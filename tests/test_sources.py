import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from kerbstream.plans import ingest, scores, words
from kerbstream.sources import feeds
from kerbstream.sources.files import delimited_format
from kerbstream.sources.generated import create_literal_df
from kerbstream.sources.line_store import LineStore
from kerbstream.sources.lines import records_to_lines, open_line_stream
from kerbstream.sources.segments import read_segments
from kerbstream.sources.topics import from_kafka_columns, subscribe_to_kafka
from tests import odd_feeds
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing zone").mkdir()
    return tmp_path / "landing zone"


def test_watched_folder_ingests_each_file_once_regardless_of_age(spark, landing, run):
    (landing / "a b+c%20é.txt").write_text("x\n\nx\n")
    (landing / "_unfinished").write_text("not yet\n")
    ingest.watched_folder_ingest(spark, str(landing), run)
    (landing / "second").write_text(" y \n")
    odd_feeds.backdate_file(landing / "second", 0)
    expected = [("a b+c%20é.txt", line) for line in ("x", "", "x")] + [
        ("second", " y ")
    ]
    assert_same_rows(
        collect_rows(ingest.watched_folder_ingest(spark, str(landing), run)), expected
    )


def test_line_capture_preserves_order_across_splits_and_restarts(spark, landing, run):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = [f"w{i % 7}-{i}" for i in range(300)]
    for file_name, file_lines in (("b", lines[:200]), ("a", lines[200:])):
        (landing / file_name).write_text("\n".join(file_lines))
        captured_df = ingest.line_feed_capture(session, str(landing), run)
    assert sorted(collect_rows(captured_df.select("seq", "line"))) == list(
        enumerate(lines, 1)
    )
    assert (
        words.running_word_count(
            spark, {"text_lines": f"{run.destination}/main"}
        ).count()
        == 300
    )


def test_word_count_reads_text_files_line_by_line(spark, landing):
    (landing / "one.txt").write_bytes(b"a b \r\n\nb\rc\n")
    counts_df = words.word_count_batch(spark, str(landing), text_files=True)
    assert dict(collect_rows(counts_df)) == {"a": 1, "b": 1, "": 1, "b\rc": 1}


def test_delimited_file_is_parsed_into_typed_table_and_rejects(
    spark, tmp_path, landing, caplog
):
    (landing / "scores").write_text('001;"Ann;88.5;extra\n2;;-1\nx;Bo;1\n3;Cy\n')
    with caplog.at_level("INFO", "kerbstream"):
        scores.score_file_table(
            spark,
            str(landing),
            separator=";",
            view="marks",
            rejects_path=str(tmp_path / "bad"),
        )
    assert collect_rows(spark.sql("SELECT * FROM marks")) == [
        (1, '"Ann', 88.5),
        (2, "", -1.0),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "bad"))
    assert collect_rows(rejected_df) == [
        ("x;Bo;1", "bad person_id"),
        ("3;Cy", "too few fields"),
    ]
    assert "struct<person_id:int,person_name:string,score:double>" in caplog.text
    with pytest.raises(ValueError, match="must be one of"):
        delimited_format("tags array<string>", ",")


def add_segment(store_dir: Path, name: str, *parts: list[str]) -> list[tuple]:
    segment_dir = store_dir / f"segment=x{name.encode().hex().upper()}"
    segment_dir.mkdir()
    for part_no, lines in enumerate(parts):
        pq.write_table(
            pa.table({"line": lines}), segment_dir / f"part-{part_no}.parquet"
        )
    return [(name, line_no, line) for line_no, line in enumerate(sum(parts, []), 1)]


def test_line_store_streaming_and_batch_reads_match(spark, landing, run):
    expected = add_segment(landing, "z/é", ["a", "", "a"], ["two\nlines"])
    ingest.segment_store_ingest(spark, str(landing), run)
    expected += add_segment(landing, "", ["added later"])
    assert_same_rows(
        collect_rows(ingest.segment_store_ingest(spark, str(landing), run)), expected
    )
    assert_same_rows(
        collect_rows(read_segments(spark, LineStore(str(landing)), partitions=1)),
        expected,
    )


def test_custom_reader_runs_in_parallel_and_closes_on_failure(spark, landing):
    @dataclass
    class SquaresReader:
        broken: bool
        schema = "n int, square int"

        def segments(self):
            return ["0", "10"]

        def splits(self, segment):
            return [int(segment), int(segment) + 5]

        def read(self, split):
            try:
                yield from ((n, n * n) for n in range(split, split + 5))
                assert not self.broken
            finally:
                (landing / f"closed-{self.broken}-{split}").touch()

    squares_df = read_segments(spark, SquaresReader(broken=False), partitions=3)
    assert squares_df.rdd.getNumPartitions() == 3
    assert sorted(collect_rows(squares_df)) == [(n, n * n) for n in range(20)]
    with pytest.raises(Exception, match="AssertionError"):
        read_segments(spark, SquaresReader(broken=True), partitions=1).collect()
    assert (landing / "closed-True-0").exists()


def test_stream_offset_size_does_not_grow_with_segment_count(
    spark, tmp_path, landing, run
):
    for i in range(30):
        add_segment(landing, f"export-{i}", ["a"])
    assert ingest.segment_store_ingest(spark, str(landing), run).count() == 30
    assert (tmp_path / "out/checkpoint/stream/offsets/0").read_text().splitlines()[
        -1
    ] == '{"listings": 1}'


def test_cancelled_stream_stops_and_is_fully_reread_on_restart(spark, landing, run):
    class UnboundedReader:
        schema = "n int"

        def segments(self):
            return ["only"]

        def splits(self, segment):
            return [0]

        def read(self, split):
            (landing / "started").touch()
            while not (landing / "may-end").exists():
                time.sleep(0.01)
                yield pa.record_batch({"n": pa.array([0], pa.int32())})
            yield pa.record_batch({"n": pa.array([1], pa.int32())})

    with ThreadPoolExecutor() as pool:
        future = pool.submit(ingest.segment_store_ingest, spark, UnboundedReader(), run)
        while not (landing / "started").exists() and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.stop()
    (landing / "may-end").touch()
    assert collect_rows(ingest.segment_store_ingest(spark, UnboundedReader(), run)) == [
        (1,)
    ]


def test_kafka_columns_are_converted_to_topic_records_and_lines(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = create_literal_df(
        spark, [(None, b"caf\xe9", "words", 2, 41, datetime.now(UTC))], schema
    )
    records_df = from_kafka_columns(kafka_df)
    assert records_df.schema == StructType.fromDDL(feeds.TOPIC_RECORDS.schema)
    assert collect_rows(records_to_lines(records_df)) == [("words-2", "caf�", 41)]
    with pytest.raises(ValueError, match="expected kafka://"):
        subscribe_to_kafka(spark, "kafka://broker.invalid:9092")


def test_socket_and_folder_sources_have_same_schema(spark, landing):
    assert (
        open_line_stream(spark, "socket://host.invalid:9").dtypes
        == open_line_stream(spark, str(landing)).dtypes
    )


def test_missing_feed_error_includes_feed_name(spark):
    with pytest.raises(ValueError, match="'documents'"):
        words.word_count_batch(spark, {})
