"""Jobs that detect attacks from failed logins.

An attempt is processed once the feed's event time has advanced ``delay`` past it. Later arrivals are
not dropped: the user's attempts are reprocessed, and invalidated alerts are emitted as retractions
to the ``withdrawn`` output. The jobs return the alerts that have not been retracted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit, size

from kerbstream.operators.patterns import ID, KEY, TIME, find_bursts, find_streaks
from kerbstream.operators.revisions import match_with_retractions
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import MAIN, RETRACTED, Run, StreamJob


def login_failure_matches(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    min_failures: int = 3,
    within: str = "10 seconds",
    consecutive: bool = False,
    nested: bool = True,
    delay: str = "1 minute",
) -> DataFrame:
    """Report every sequence of ``min_failures`` or more failures by one user that spans less than ``within``.

    A successful login breaks a sequence only if ``consecutive`` is true. All overlapping matches are
    reported unless ``nested`` is false, which keeps only the longest match ending at each failure.
    """

    def find_matches(attempts: DataFrame, state: BatchState) -> DataFrame:
        is_break = col("succeeded") if consecutive else None
        return find_bursts(
            attempts, min_failures, within, state, is_break=is_break, nested=nested
        )

    def format_alerts(matches: DataFrame) -> DataFrame:
        ids = col("events")[ID]
        return matches.select(
            col(KEY).alias("username"),
            element_at(ids, 1).alias("first_id"),
            element_at(ids, -1).alias("last_id"),
            size("events").alias("n_failures"),
            ids.alias("login_ids"),
            col("events")[TIME].alias("login_times"),
        )

    is_relevant = lit(consecutive) | ~col("succeeded")
    return _detect_alerts(
        StreamJob(spark, source, run), is_relevant, find_matches, format_alerts, delay
    )


def login_failure_streaks(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    min_failures: int = 3,
    within: str = "10 minutes",
    delay: str = "1 minute",
) -> DataFrame:
    """Emit one alert per failure streak that has ``min_failures`` failures spanning less than ``within``.

    The alert is emitted on a successful login or at the end of the input, as indicated by ``then_succeeded``.
    """

    def find_matches(attempts: DataFrame, state: BatchState) -> DataFrame:
        return find_streaks(
            attempts.withColumnRenamed("succeeded", "is_break"),
            min_failures,
            within,
            state,
        )

    def format_alerts(matches: DataFrame) -> DataFrame:
        return matches.withColumnsRenamed(
            {KEY: "username", "n_events": "n_failures", "is_broken": "then_succeeded"}
        )

    return _detect_alerts(
        StreamJob(spark, source, run), lit(True), find_matches, format_alerts, delay
    )


def _detect_alerts(
    job: StreamJob,
    is_relevant: Column,
    find_matches: Callable[[DataFrame, BatchState], DataFrame],
    format_alerts: Callable[[DataFrame], DataFrame],
    delay: str,
) -> DataFrame:
    def process_batch(
        attempts: DataFrame, state: BatchState
    ) -> dict[str, DataFrame | None]:
        matches, retracted = match_with_retractions(
            attempts.where(is_relevant),
            lambda events: find_matches(events, state),
            state,
        )
        return {
            MAIN: format_alerts(matches),
            RETRACTED: None if retracted is None else format_alerts(retracted),
        }

    return job.process(
        _read_login_attempts(job), process_batch, clock=col(TIME), slack=delay
    ).standing(MAIN)


def _read_login_attempts(job: StreamJob) -> DataFrame:
    has_required_fields = col("username").isNotNull() & col("login_time").isNotNull()
    return (
        job.read(feeds.LOGIN_EVENTS)
        .where(has_required_fields & col("login_type").isin("fail", "success"))
        .select(
            col("username").alias(KEY),
            col("login_time").alias(TIME),
            col("login_id").alias(ID),
            (col("login_type") == "success").alias("succeeded"),
        )
    )
