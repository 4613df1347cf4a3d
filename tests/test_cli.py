import pytest

from kerbstream.catalog import discover_jobs
from kerbstream.cli import main
from tests import odd_feeds
from tests.support import collect_rows


@pytest.fixture
def source(tmp_path):
    passes = [(1, 0, "001", "A-1", 0, 40), (2, 1_000_000, "002", "A-1", 0, 80)]
    odd_feeds.deliver(tmp_path, "traffic_passes", passes)
    return tmp_path


def test_every_job_has_a_command_with_help(capsys):
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "--destination" in capsys.readouterr().out


def test_streaming_job_accepts_window_and_run_options(spark, source, capsys):
    path_args = [
        "--source",
        str(source),
        "--destination",
        f"{source}/out",
        "--checkpoint",
        f"{source}/state",
    ]
    window_args = ["--size", "2 seconds", "--slide", "1 second"]
    main(
        [
            "car_sliding_avg_speed",
            *path_args,
            *window_args,
            "--until",
            "end",
            "--show",
            "5",
        ]
    )
    output_df = spark.read.parquet(f"{source}/out/main").select(
        "window_start_ms", "avg_speed"
    )
    assert sorted(collect_rows(output_df)) == [(-1000, 40.0), (0, 60.0), (1000, 80.0)]
    assert "avg_speed" in capsys.readouterr().out and (source / "state/stream").exists()


def test_batch_job_accepts_named_feeds_and_numeric_lists(spark, source):
    feed_arg = f"traffic_passes={source}/traffic_passes.parquet"
    main(
        [
            "watermark_delay_profile",
            "--feeds",
            feed_arg,
            "--destination",
            f"{source}/out",
            "--delays-ms",
            "5",
            "6",
        ]
    )
    assert {row.delay_ms for row in spark.read.parquet(f"{source}/out").collect()} == {
        5,
        6,
    }


def test_rules_option_accepts_import_path(spark, source):
    rules = "kerbstream.plans.custom_rules:MEAN"
    main(
        [
            "monitor_custom_aggregate",
            "--source",
            str(source),
            "--destination",
            f"{source}/out",
            "--rules",
            rules,
        ]
    )
    assert sorted(collect_rows(spark.read.parquet(f"{source}/out"))) == [
        ("001", 40.0),
        ("002", 80.0),
    ]


def test_export_does_not_overwrite_existing_destination(spark, source):
    with pytest.raises(Exception, match="already exists"):
        main(
            ["rebalanced_export", "--source", str(source), "--destination", str(source)]
        )
    assert (source / "traffic_passes.parquet/part-0.parquet").exists()
