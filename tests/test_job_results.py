"""Every job with a reference SQL query matches it, regardless of how the input is stored or batched."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from kerbstream.catalog import discover_jobs, is_stream_job
from kerbstream.streaming.job import Run, Until
from tests import odd_feeds
from tests.support import assert_matches_sql


def get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


JOBS = discover_jobs()
REFERENCE_SQL = {
    name: sql for name, job in JOBS.items() if (sql := get_reference_sql(job))
}
CASES = [
    (name, scenario)
    for name in REFERENCE_SQL
    for scenario in ("generated", "odd", "empty", "restarted")
    if scenario != "restarted" or is_stream_job(JOBS[name])
]
# These jobs accept arbitrarily late rows.
CASES += [
    (name, "disordered")
    for name in (
        "car_trajectory",
        "city_lookup_config_stream",
        "city_lookup_refreshing",
        "city_minute_traffic",
        "login_failure_matches",
        "login_failure_streaks",
        "monitor_flow_cells",
        "order_payment_timeouts",
        "owner_lookup_watched_file",
        "traffic_topic_ingest",
    )
]

# Some jobs load these lookup feeds only once, at startup.
ARRAY_RESULT_JOBS = ("car_owners", "city_snapshots")


def check_stored(spark, name: str, folder: Path) -> None:
    assert_matches_sql(JOBS[name](spark, str(folder)), REFERENCE_SQL[name], folder)


def check_restarted(spark, name: str, folder: Path, seed: int = 0) -> None:
    """Check the result of stopping after a third of the edge-case feeds and restarting with the other two batches."""
    feed_batches = {
        feed: odd_feeds.split_feed(feed, 1 if feed in ARRAY_RESULT_JOBS else 3, seed)
        for feed in odd_feeds.SCHEMAS
    }
    for batch_slice, until in (
        (slice(0, 1), Until.CAUGHT_UP),
        (slice(1, None), Until.END),
    ):
        for feed, tables in feed_batches.items():
            for table in tables[batch_slice]:
                odd_feeds.deliver(folder, feed, table)
        result_df = JOBS[name](
            spark, str(folder), Run(str(folder / "out"), until=until, files_per_batch=1)
        )
    assert_matches_sql(result_df, REFERENCE_SQL[name], folder)


def check_disordered(spark, name: str, folder: Path) -> None:
    """Check the result with edge-case feeds split round-robin into three batches, each spanning the full time range."""
    for feed, table in odd_feeds.tables().items():
        for offset in range(3):
            odd_feeds.deliver(folder, feed, table[offset::3])
    assert_matches_sql(
        JOBS[name](spark, str(folder), Run(files_per_batch=1)),
        REFERENCE_SQL[name],
        folder,
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory, generated_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since a single job on so few rows leaves most cores idle."""
    folders = {"generated": generated_dir, "odd": odd_dir, "empty": empty_dir}
    streaming_checks = {"restarted": check_restarted, "disordered": check_disordered}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_case(name: str, scenario: str):
        if scenario in streaming_checks:
            return pool.submit(
                streaming_checks[scenario],
                spark.newSession(),
                name,
                tmp_path_factory.mktemp(name),
            )
        return pool.submit(check_stored, spark.newSession(), name, folders[scenario])

    yield {
        (case["name"], case["scenario"]): submit_case(**case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "scenario"), CASES)
def test_job_matches_reference_sql(outcomes, name, scenario):
    outcomes[name, scenario].result()
