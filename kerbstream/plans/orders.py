"""Order payment timeout and reconciliation jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lit, when

from kerbstream.functions.times import duration_to_ms
from kerbstream.operators.patterns import ID, KEY, TIME, match_responses
from kerbstream.operators.records import filter_valid_records, rejected
from kerbstream.operators.revisions import match_with_retractions
from kerbstream.plans.formats import ORDER_EVENT
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import MAIN, REJECTED, RETRACTED, Run, StreamJob

PAYMENT_TIMEOUT = "15 minutes"
TIMEOUTS = "timeouts"


def order_payment_timeouts(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    timeout: str = PAYMENT_TIMEOUT,
    delay: str = "1 minute",
) -> DataFrame:
    """Write orders paid within ``timeout`` to the ``main`` output and the rest to ``timeouts``.

    An event is processed once the log's event time has advanced ``delay`` past it, so an order can time
    out without receiving another event. Later arrivals are not dropped: the order is reprocessed, and
    invalidated outcomes are emitted as retractions to ``withdrawn``. Invalid lines go to ``rejected``.
    Returns the outcomes that have not been retracted.
    """
    job = StreamJob(spark, source, run)

    def process_batch(
        parsed: DataFrame, state: BatchState
    ) -> dict[str, DataFrame | None]:
        keyed_events = _to_keyed_events(filter_valid_records(state.cache(parsed)))
        resolved_orders, retracted = match_with_retractions(
            keyed_events, lambda events: match_responses(events, timeout, state), state
        )
        return {
            MAIN: _to_order_outcomes(resolved_orders.where("answer_ms IS NOT NULL")),
            TIMEOUTS: _to_order_outcomes(resolved_orders.where("answer_ms IS NULL")),
            RETRACTED: None if retracted is None else _to_order_outcomes(retracted),
            REJECTED: rejected(parsed, "seq", "line"),
        }

    event_time_ms = when(_is_create_or_pay(), col("time") * 1000)
    job.process(
        ORDER_EVENT.parse(job.read(feeds.ORDER_LINES)),
        process_batch,
        clock=event_time_ms,
        slack=delay,
    )
    return job.standing(MAIN, TIMEOUTS)


def payment_reconciliation(
    spark: SparkSession, source: Source, *, timeout: str = PAYMENT_TIMEOUT
) -> DataFrame:
    """Reconcile each order's first create event with its payments to find late, duplicate and orphaned payments."""
    events = filter_valid_records(
        ORDER_EVENT.parse(feeds.read_table(spark, source, feeds.ORDER_LINES))
    ).where(_is_create_or_pay())
    is_payment = col("status") == "pay"
    payment_delay_ms = (col("first_pay") - col("first_create")) * 1000
    payment_status = (
        when(col("first_create").isNull(), "no_order")
        .when(col("first_pay").isNull(), "unpaid")
        .when(payment_delay_ms < 0, "early")
        .when(payment_delay_ms < duration_to_ms(timeout), "on_time")
        .otherwise("late")
    )
    orders = events.groupBy("oid").agg(
        F.min(when(~is_payment, col("time"))).alias("first_create"),
        F.min(when(is_payment, col("time"))).alias("first_pay"),
        count_distinct(when(is_payment, col("pay_id"))).alias("n_payments"),
    )
    return orders.withColumn("verdict", payment_status)


def _to_keyed_events(events: DataFrame) -> DataFrame:
    return events.where(_is_create_or_pay()).select(
        col("oid").alias(KEY),
        (col("time") * 1000).alias(TIME),
        col("seq").alias(ID),
        (col("status") == "pay").alias("is_answer"),
    )


def _to_order_outcomes(resolved_orders: DataFrame) -> DataFrame:
    return resolved_orders.select(
        col(ID).alias("create_seq"),
        col(KEY).alias("oid"),
        when(col("answer_ms").isNull(), "timeout").otherwise("paid").alias("outcome"),
        _ms_to_seconds(TIME).alias("create_time"),
        coalesce(_ms_to_seconds("answer_ms"), lit(0)).alias("pay_time"),
    )


def _is_create_or_pay() -> Column:
    return col("status").isin("create", "pay")


def _ms_to_seconds(column_name: str) -> Column:
    return expr(f"{column_name} div 1000")
