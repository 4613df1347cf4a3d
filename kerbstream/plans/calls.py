"""Jobs that load base station call records into a table and query them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, timestamp_millis

from kerbstream.operators import measures
from kerbstream.operators.changelog import count_changelog
from kerbstream.operators.closings import assign_open_windows
from kerbstream.operators.graphs import find_connected_components
from kerbstream.operators.records import filter_valid_records, rejected
from kerbstream.operators.running import with_running_aggregates
from kerbstream.operators.time_windows import TimeWindows
from kerbstream.plans.formats import CALL_RECORD
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.storage import cut_lineage
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import MAIN, REJECTED, Run, StreamJob

# Temporary view of valid calls registered by the streaming jobs. ``row_time`` is the call time as a timestamp.
VIEW = "calls"

HOPPING_TALK_TIME = f"""
    SELECT unix_millis(window.start) AS window_start_ms, unix_millis(window.end) AS window_end_ms, sid,
        sum(duration) FILTER (WHERE call_type = 'success') AS total_duration
    FROM {VIEW}
    GROUP BY window(row_time, '10 seconds', '5 seconds'), sid
    HAVING total_duration IS NOT NULL
"""


def call_record_load(
    spark: SparkSession, source: Source, run: Run = Run(), *, delay: str = "2 seconds"
) -> DataFrame:
    """Load call records into a typed table, routing invalid lines to the ``rejected`` output with a reason.

    The ``calls`` view has a watermark on ``row_time`` with the given ``delay``.
    """
    job = StreamJob(spark, source, run)
    lines = job.read(feeds.CALL_LINES)
    _parse_timestamped_calls(lines).withWatermark(
        "row_time", delay
    ).createOrReplaceTempView(VIEW)

    def process_batch(batch: DataFrame, _: BatchState) -> dict[str, DataFrame]:
        return {
            MAIN: parse_valid_calls(batch),
            REJECTED: rejected(CALL_RECORD.parse(batch), "seq", "line"),
        }

    return job.process(lines, process_batch).output()


def successful_calls(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Emit the station, caller and callee of each successful call as it arrives."""
    job = _create_job_with_view(spark, source, run)
    query = f"SELECT seq, sid, call_out, call_in, call_type FROM {VIEW} WHERE call_type = 'success'"
    return job.append(spark.sql(query))


def station_call_counts(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Upsert the total and successful call counts for each station."""
    job = _create_job_with_view(spark, source, run)
    query = f"""
        SELECT sid, count(*) AS n_calls, count_if(call_type = 'success') AS n_successful
        FROM {VIEW}
        GROUP BY sid
    """
    return job.upsert(spark.sql(query), ["sid"])


def station_call_changelog(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Publish each station's successful call count as a changelog, with one update per call."""
    job = _create_job_with_view(spark, source, run)

    def process_batch(calls: DataFrame, state: BatchState) -> DataFrame:
        running_counts = with_running_aggregates(
            state.cache(calls),
            ["sid"],
            ["seq"],
            {"n_successful": measures.count()},
            state,
        )
        return count_changelog(running_counts, "n_successful").select(
            "seq", "is_add", "sid", "n_successful"
        )

    successes = spark.sql(f"SELECT seq, sid FROM {VIEW} WHERE call_type = 'success'")
    return job.process(successes, process_batch, ordered_by="seq").output()


def station_tumbling_calls(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "5 seconds",
    delay: str = "2 seconds",
) -> DataFrame:
    """Compute the count and total duration of successful calls per station in tumbling event-time windows."""
    return _successful_calls_per_window(
        _create_job_with_view(spark, source, run), TimeWindows(size), delay
    )


def station_hopping_duration(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    size: str = "10 seconds",
    slide: str = "5 seconds",
    delay: str = "2 seconds",
) -> DataFrame:
    """Sum the duration of successful calls per station in sliding event-time windows.

    A late call still contributes to any of its windows that remain open.
    """
    job = _create_job_with_view(spark, source, run)
    return _successful_calls_per_window(job, TimeWindows(size, slide), delay).drop(
        "n_calls"
    )


def call_window_query(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    query: str | None = None,
    delay: str = "2 seconds",
) -> DataFrame:
    """Run a SQL aggregation over ``row_time`` windows of the ``calls`` view (default: hopping-window talk time).

    Each window is emitted once, using Spark's native watermark. The watermark only advances between
    batches, so a call more than ``delay`` late may still be counted.
    """
    job = StreamJob(spark, source, run)
    job.watermarked(
        _parse_timestamped_calls(job.read(feeds.CALL_LINES)), "row_time", delay
    ).createOrReplaceTempView(VIEW)
    return job.append(spark.sql(query or HOPPING_TALK_TIME))


def station_peak_calls(spark: SparkSession, source: Source) -> DataFrame:
    """Find each station's peak number of concurrent successful calls and when it was first reached.

    Intended for capacity planning. A call is active from its start time (inclusive) to its end time (exclusive).
    """
    calls = parse_valid_calls(feeds.read_table(spark, source, feeds.CALL_LINES))
    start_delta = struct(col("call_time").alias("ms"), lit(1).alias("change"))
    end_delta = struct(
        (col("call_time") + col("duration") * 1000).alias("ms"), lit(-1).alias("change")
    )
    deltas = (
        calls.where("call_type = 'success' AND duration > 0")
        .select("sid", inline(array(start_delta, end_delta)))
        .groupBy("sid", "ms")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = with_running_aggregates(
        cut_lineage(deltas), ["sid"], ["ms"], {"n_calls": measures.total("change")}
    )
    peak = F.min(struct(-col("n_calls"), "ms"))
    return concurrency.groupBy("sid").agg(
        F.max("n_calls").alias("peak_calls"), peak["ms"].alias("peak_ms")
    )


def caller_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group phone numbers into connected components, using successful calls as edges."""
    calls = parse_valid_calls(feeds.read_table(spark, source, feeds.CALL_LINES))
    edges = calls.where(
        "call_type = 'success' AND call_out != '' AND call_in != ''"
    ).select("call_out", "call_in")
    return find_connected_components(edges).withColumnRenamed("node", "phone_number")


def parse_valid_calls(lines: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of call lines, dropping invalid records."""
    return filter_valid_records(CALL_RECORD.parse(lines)).drop("line")


def _parse_timestamped_calls(lines: DataFrame) -> DataFrame:
    return parse_valid_calls(lines).withColumn(
        "row_time", timestamp_millis("call_time")
    )


def _create_job_with_view(spark: SparkSession, source: Source, run: Run) -> StreamJob:
    job = StreamJob(spark, source, run)
    _parse_timestamped_calls(job.read(feeds.CALL_LINES)).createOrReplaceTempView(VIEW)
    return job


def _successful_calls_per_window(
    job: StreamJob, windows: TimeWindows, delay: str
) -> DataFrame:
    calls = job.spark.sql(
        f"SELECT seq, sid, call_time, duration, call_type = 'success' AS succeeded FROM {VIEW}"
    )
    aggregates = {
        "n_calls": measures.count(),
        "total_duration": measures.total("duration"),
    }

    def process_batch(batch: DataFrame, state: BatchState) -> DataFrame:
        # Failed calls also advance the watermark, so filter them out only after computing it.
        successful_spans = assign_open_windows(
            batch, windows, "seq", "call_time", delay, state
        ).where("succeeded")
        return windows.aggregate(successful_spans, ["sid"], aggregates, state)

    return job.process(calls, process_batch, ordered_by="seq").output()
