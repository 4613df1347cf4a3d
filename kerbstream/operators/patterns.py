"""Pattern matching over each key's events in event-time order.

When streaming, events are buffered until ``state.frontier`` passes them, so arrival order doesn't affect
matching. An event that arrives behind the frontier is reported as late, unless ``revisions`` handles it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from kerbstream.functions.times import floor_to_multiple, duration_to_ms
from kerbstream.operators import measures
from kerbstream.operators.count_windows import (
    LAST_ROW_NO_COL,
    ROW_NO_COL,
    assign_count_windows,
    last_rows,
)
from kerbstream.operators.running import with_running_aggregates
from kerbstream.session import compute_task_count
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState

# Input column names expected by these operators. The event ID breaks ties on time.
KEY, TIME, ID = "key", "time_ms", "event_id"


def find_bursts(
    events: DataFrame,
    min_events: int,
    within: str,
    state: BatchState = FULL_TABLE_STATE,
    *,
    is_break: Column | None = None,
    nested: bool = True,
) -> DataFrame:
    """Find every sequence of ``min_events`` or more consecutive events that spans less than ``within``.

    Returns ``key`` and an ``events`` array of ``(time_ms, event_id)``. Duplicate events count once.

    Each key is split into time buckets of length ``within``. A burst is matched in the bucket of its last
    event, which also gets the previous bucket's events. No group is larger than twice the longest burst.

    :param is_break: marks events that are excluded from bursts and that no burst may span.
    :param nested: if false, return only the longest burst ending at each event.
    """
    within_ms = duration_to_ms(within)
    if min_events < 1 or within_ms < 1:
        raise ValueError("a burst needs at least one event and a positive time limit")
    if is_break is None:
        due_events = _release_due_events(
            events.select(KEY, TIME, ID), state
        ).withColumn("breaks", lit(0))
    else:
        due_events = _segment_by_breaks(
            events.select(KEY, TIME, ID, is_break.alias("is_break")), state
        )
    recent_events = state.resume(
        "recent-events", due_events.withColumn("is_new", lit(True))
    )
    unexpired_events = recent_events.where(col(TIME) > state.frontier - within_ms)
    state.save("recent-events", unexpired_events.withColumn("is_new", lit(False)))

    bucket_start = floor_to_multiple(col(TIME), within_ms)
    buckets = (
        recent_events.withColumn(
            "cell", explode(array(bucket_start, bucket_start + within_ms))
        )
        .groupBy("cell", KEY, "breaks")
        .agg(sort_array(collect_set(struct(TIME, ID, "is_new"))).alias("seen"))
        .where(size("seen") >= min_events)
    )
    last_event = col("last")
    burst_events = F.filter(
        "seen",
        lambda event: (event <= last_event)
        & (last_event[TIME] - event[TIME] < within_ms),
    )
    longest_bursts = (
        buckets.withColumn("last", explode("seen"))
        .where(last_event["is_new"] & (last_event[TIME] >= col("cell")))
        .select(
            KEY,
            last_event[ID].alias(ID),
            transform(burst_events, lambda event: event.dropFields("is_new")).alias(
                "events"
            ),
        )
        .where(size("events") >= min_events)
    )
    if not nested:
        return longest_bursts.drop(ID)
    # A long burst expands into many nested bursts, so repartition by event before exploding to avoid skew.
    return (
        longest_bursts.repartition(compute_task_count(events.sparkSession), ID)
        .withColumn("length", explode(sequence(lit(min_events), size("events"))))
        .select(KEY, F.slice("events", -col("length"), col("length")).alias("events"))
    )


def _segment_by_breaks(events: DataFrame, state: BatchState) -> DataFrame:
    """Return the due non-break events, with a per-key count of preceding ``breaks``."""
    due_events = state.cache(_release_due_events(events, state).distinct())
    segmented_df = with_running_aggregates(
        due_events,
        [KEY],
        [TIME, ID],
        {"breaks": measures.total(col("is_break").cast("int"))},
        state,
    )
    return state.cache_for_saving(segmented_df.where(~col("is_break")).drop("is_break"))


def find_streaks(
    events: DataFrame,
    min_events: int,
    within: str,
    state: BatchState = FULL_TABLE_STATE,
) -> DataFrame:
    """Find uninterrupted runs that contain ``min_events`` consecutive events spanning less than ``within``.

    An event whose ``is_break`` is true ends a run and isn't part of it. Duplicate events count once.
    A run is emitted at a break or at the end of the input, as ``key``, ``first_id``, ``n_events``,
    ``first_time``, ``last_time`` and ``is_broken``.
    """
    if min_events < 1:
        raise ValueError("a streak needs at least one event")
    due_events = _release_due_events(
        events.select(KEY, TIME, ID, "is_break"), state
    ).distinct()
    recent_events = state.cache(
        state.resume("streak-ends", due_events.withColumn("is_new", lit(True)))
    )
    running_counts = {
        "breaks": measures.total(col("is_break").cast("int")),
        ROW_NO_COL: measures.count(),
    }
    numbered_df = state.cache_for_saving(
        with_running_aggregates(
            recent_events, [KEY], [TIME, ID], running_counts
        ).withColumn("streak", col("breaks") - col("is_break").cast("int"))
    )

    # Streak numbers restart at 0 in every batch, so streak 0 continues the previous batch's open streak.
    partial_streaks = state.resume(
        "open-streaks",
        _aggregate_streak_parts(numbered_df, min_events, duration_to_ms(within)),
    )
    streaks = state.cache_for_saving(
        partial_streaks.groupBy(KEY, "streak").agg(
            F.min("first").alias("first"),
            F.sum("n_events").alias("n_events"),
            *(
                F.max(name).alias(name)
                for name in ("last_time", "is_dense", "is_broken")
            ),
        )
    )
    if not state.is_last:
        open_streaks = streaks.where(~col("is_broken"))
        trailing_events = last_rows(numbered_df, [KEY], min_events - 1).join(
            open_streaks, [KEY, "streak"], "semi"
        )
        state.save("open-streaks", open_streaks.withColumn("streak", lit(0)))
        state.save(
            "streak-ends",
            trailing_events.select(
                KEY, TIME, ID, "is_break", lit(False).alias("is_new")
            ),
        )
        streaks = streaks.where("is_broken")
    return streaks.where("is_dense").select(
        KEY,
        col("first")[ID].alias("first_id"),
        "n_events",
        col("first")[TIME].alias("first_time"),
        "last_time",
        "is_broken",
    )


def _aggregate_streak_parts(
    numbered_df: DataFrame, min_events: int, within_ms: int
) -> DataFrame:
    """Aggregate each streak over sliding windows of ``min_events`` rows. An event counts only in the window it ends."""
    is_streak_event = ~col("is_break")
    is_last_in_window = col(ROW_NO_COL) == col(LAST_ROW_NO_COL)
    is_counted = is_streak_event & is_last_in_window & col("is_new")
    is_dense = (count_if(is_streak_event) == min_events) & (
        F.max(TIME) - F.min(TIME) < within_ms
    )
    return (
        assign_count_windows(numbered_df, min_events, 1)
        .where(is_streak_event | is_last_in_window)
        .groupBy(KEY, "streak", LAST_ROW_NO_COL)
        .agg(
            struct(F.min(TIME).alias(TIME), min_by(ID, ROW_NO_COL).alias(ID)).alias(
                "first"
            ),
            count_if(is_counted).alias("n_events"),
            F.max(when(is_streak_event, col(TIME))).alias("last_time"),
            is_dense.alias("is_dense"),
            F.max("is_break").alias("is_broken"),
        )
        .drop(LAST_ROW_NO_COL)
    )


def match_responses(
    events: DataFrame, timeout: str, state: BatchState = FULL_TABLE_STATE
) -> DataFrame:
    """Match each request with its response, if one occurred before the timeout.

    An event whose ``is_answer`` is false opens a request, unless its key already has one pending. A response
    strictly within ``timeout`` closes the request; otherwise it times out. Returns ``key``,
    ``event_id`` and ``time_ms`` of each closed request, and ``answer_ms``, which is null on timeout.

    No request is pending after a response, so the segments between responses are independent and
    are processed in parallel. Among requests with the same timestamp in a segment, only the first can count.
    """
    timeout_ms = duration_to_ms(timeout)
    due_events = state.resume(
        "unanswered",
        _release_due_events(events.select(KEY, TIME, ID, "is_answer"), state),
    )
    reverse_order_df = due_events.withColumns(
        {"_time": bitwise_not(TIME), "_id": bitwise_not(ID)}
    )
    next_response = measures.latest(when(col("is_answer"), struct(TIME, ID)))

    def append_unless_pending(acc: Column, event: Column) -> Column:
        has_pending_request = event[TIME] < element_at(acc, -1)[TIME] + timeout_ms
        return when(has_pending_request, acc).otherwise(concat(acc, array(event)))

    attempts = col("attempts")
    requests = aggregate(
        F.slice(attempts, 2, size(attempts)),
        F.slice(attempts, 1, 1),
        append_unless_pending,
    )
    response_ms = col("answer")[TIME]
    requests_df = state.cache(
        with_running_aggregates(
            reverse_order_df, [KEY], ["_time", "_id"], {"answer": next_response}
        )
        .where(~col("is_answer"))
        .groupBy(KEY, "answer", TIME)
        .agg(F.min(ID).alias(ID))
        .groupBy(KEY, "answer")
        .agg(sort_array(collect_list(struct(TIME, ID))).alias("attempts"))
        .select(KEY, "answer", inline(requests))
        .select(
            KEY,
            ID,
            TIME,
            when(response_ms < col(TIME) + timeout_ms, response_ms).alias("answer_ms"),
        )
    )
    is_closed = col("answer_ms").isNotNull() | (
        col(TIME) + timeout_ms <= state.frontier
    )
    state.save(
        "unanswered",
        requests_df.where(~is_closed).select(
            KEY, TIME, ID, lit(False).alias("is_answer")
        ),
    )
    return requests_df if state.is_last else requests_df.where(is_closed)


def _release_due_events(events: DataFrame, state: BatchState) -> DataFrame:
    if state.passed is not None:
        is_late = col(TIME) < state.passed
        events, state.late = events.where(~is_late), events.where(is_late)
    return state.release("early-events", events, col(TIME))
