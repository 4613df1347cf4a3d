"""Car route and road network analysis jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    unix_micros,
    unix_millis,
)

from kerbstream.functions.times import duration_to_ms
from kerbstream.operators import measures
from kerbstream.operators.graphs import compute_hop_distances
from kerbstream.operators.lookups import Lookup
from kerbstream.operators.routing import union_optional
from kerbstream.operators.running import concat_in_order, with_running_aggregates
from kerbstream.operators.sessions import sessionise
from kerbstream.operators.statistics import mean_and_median
from kerbstream.plans.enrichment import UNKNOWN_CITY, load_latest_city_lookup
from kerbstream.plans.inputs import read_pass_stream, read_pass_table
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.storage import cut_lineage
from kerbstream.streaming.carry import BatchState
from kerbstream.streaming.job import Run, StreamJob

log = logging.getLogger(__name__)

# Sentinel a camera reports for an unreadable plate. Many cars share it, so it has no meaningful route.
UNREAD_PLATE = "UNREAD"
LONG_STOP = "30 minutes"

_ROUTE_COLUMNS = ("seq", "car_id", "monitor_id", "event_time")
_ROUTE_ORDER = ["event_time", "seq"]
_LINK_KEY = ["from_monitor", "to_monitor"]


def car_trajectory(spark: SparkSession, source: Source, run: Run = Run()) -> DataFrame:
    """Maintain each car's route as a string of tab-terminated monitor IDs in event-time order.

    A late pass can fall in the middle of a route, so routes are rebuilt for every car in the batch.
    """
    job = StreamJob(spark, source, run)
    table = job.keyed_table(["car_id"])

    def process_batch(passes: DataFrame, state: BatchState) -> DataFrame:
        state.extend("passes", ["car_id"], state.cache(passes))
        passes = union_optional(passes, state.history("passes", ["car_id"], passes))
        waypoints = passes.withColumn("route", concat("monitor_id", lit("\t")))
        routes = concat_in_order(
            waypoints,
            ["car_id"],
            _ROUTE_ORDER,
            "route",
            "",
            {"n_passes": measures.count()},
        )
        return routes.select("car_id", "n_passes", "route")

    job.process(read_pass_stream(job, *_ROUTE_COLUMNS), process_batch, sink=table)
    return table.read()


def car_trips(
    spark: SparkSession, source: Source, *, long_stop: str = LONG_STOP
) -> DataFrame:
    """Sessionise each car's passes into trips, splitting on gaps longer than ``long_stop``."""
    passes = feeds.read_table(spark, source, feeds.TRAFFIC_PASSES).where(
        (col("car_id") != UNREAD_PLATE)
        & col("monitor_id").isNotNull()
        & col("event_time").isNotNull()
    )
    waypoint = struct(*_ROUTE_ORDER, "monitor_id")
    aggregations = {
        "origin": measures.least(waypoint),
        "destination": measures.maximum(waypoint),
        "n_passes": measures.count(),
        "n_speeds": measures.total(col("speed").isNotNull().cast("int")),
        "speed_sum": measures.total("speed"),
    }
    return sessionise(passes, ["car_id"], "event_time", long_stop, aggregations).select(
        "car_id",
        unix_millis("first_time").alias("start_ms"),
        unix_millis("last_time").alias("end_ms"),
        col("origin.monitor_id").alias("first_monitor"),
        col("destination.monitor_id").alias("last_monitor"),
        "n_passes",
        try_divide("speed_sum", "n_speeds").alias("avg_speed"),
    )


def city_trip_matrix(
    spark: SparkSession, source: Source, *, long_stop: str = LONG_STOP
) -> DataFrame:
    """Build a city origin-destination matrix of trip count, distinct cars and average duration in seconds."""
    city_lookup = load_latest_city_lookup(spark, source, col("monitor_id"))
    trips = car_trips(spark, source, long_stop=long_stop)
    trips_with_origin = city_lookup.enrich(
        trips, "first_monitor", "from_city", UNKNOWN_CITY
    )
    return (
        city_lookup.enrich(trips_with_origin, "last_monitor", "to_city", UNKNOWN_CITY)
        .groupBy("from_city", "to_city")
        .agg(
            count("*").alias("n_trips"),
            count_distinct("car_id").alias("n_cars"),
            (avg(col("end_ms") - col("start_ms")) / 1000).alias("avg_seconds"),
        )
    )


def road_link_times(
    spark: SparkSession, source: Source, *, long_stop: str = LONG_STOP
) -> DataFrame:
    """Compute traffic volume and travel time for each link (a pair of consecutively passed monitors)."""
    moves = cut_lineage(
        build_car_moves(
            read_pass_table(spark, source, *_ROUTE_COLUMNS), long_stop
        ).select(*_LINK_KEY, "car_id", "seconds")
    )
    car_counts = moves.groupBy(*_LINK_KEY).agg(count_distinct("car_id").alias("n_cars"))
    return (
        mean_and_median(moves, _LINK_KEY, "seconds")
        .join(car_counts, _LINK_KEY)
        .select(
            *_LINK_KEY,
            col("n").alias("n_moves"),
            "n_cars",
            col("mean").alias("avg_seconds"),
            col("median").alias("median_seconds"),
        )
    )


def implausible_moves(
    spark: SparkSession,
    source: Source,
    *,
    times_faster: float = 3.0,
    min_moves: int = 5,
    long_stop: str = LONG_STOP,
) -> DataFrame:
    """Return moves more than ``times_faster`` times as fast as their link's median.

    These suggest misread or cloned plates. Links with fewer than ``min_moves`` moves lack a reliable median and are skipped.
    """
    moves = build_car_moves(
        read_pass_table(spark, source, *_ROUTE_COLUMNS), long_stop
    ).drop("left_at")
    keyed_moves = cut_lineage(moves).withColumn("link", struct(*_LINK_KEY))
    median_lookup = Lookup(
        mean_and_median(keyed_moves, ["link"], "seconds").where(col("n") >= min_moves),
        "link",
        "median",
    )
    return (
        median_lookup.enrich(keyed_moves, "link", "median_seconds")
        .where(col("seconds") * times_faster < col("median_seconds"))
        .select("seq", "car_id", *_LINK_KEY, "seconds", "median_seconds")
    )


def monitor_hops(
    spark: SparkSession,
    source: Source,
    *,
    origin: str = "001",
    long_stop: str = LONG_STOP,
) -> DataFrame:
    """Compute the hop distance from ``origin`` to each reachable monitor over the observed links."""
    links = build_car_moves(
        read_pass_table(spark, source, *_ROUTE_COLUMNS), long_stop
    ).select(*_LINK_KEY)
    return compute_hop_distances(links, origin).withColumnRenamed("node", "monitor_id")


def next_monitor_model(
    spark: SparkSession,
    source: Source,
    *,
    train_before: str = "2025-04-01 01:00:00",
    long_stop: str = LONG_STOP,
) -> DataFrame:
    """Train on moves that start before ``train_before`` (UTC) and predict the next monitor for the rest.

    The model is a first-order Markov chain. Prediction accuracy is logged.
    """
    moves = cut_lineage(
        build_car_moves(
            read_pass_table(spark, source, *_ROUTE_COLUMNS), long_stop
        ).drop("car_id", "seconds")
    )
    is_training = col("left_at") < lit(f"{train_before}Z").cast("timestamp")
    model = Lookup(get_most_frequent_destinations(moves.where(is_training)), *_LINK_KEY)
    test_moves = moves.where(~is_training).select(
        "seq", "from_monitor", col("to_monitor").alias("actual_monitor")
    )
    predictions = model.enrich(test_moves, "from_monitor", "predicted_monitor")
    log.info(
        "share of right next-monitor predictions: %s", prediction_accuracy(predictions)
    )
    return predictions


def build_car_moves(passes: DataFrame, long_stop: str = LONG_STOP) -> DataFrame:
    """Pair each car's consecutive passes that are at different monitors and at most ``long_stop`` apart.

    Returns ``car_id``, ``from_monitor``, ``to_monitor``, the travel time in ``seconds``, and the first
    pass's ``seq`` and event time (as ``left_at``).
    """
    identified_passes = passes.where(col("car_id") != UNREAD_PLATE)
    lag_measures = {
        "from_seq": measures.latest("seq").before(),
        "from_monitor": measures.latest("monitor_id").before(),
        "left_at": measures.latest("event_time").before(),
    }
    travel_us = unix_micros("event_time") - unix_micros("left_at")
    return (
        with_running_aggregates(
            identified_passes, ["car_id"], _ROUTE_ORDER, lag_measures
        )
        .where(
            (col("from_monitor") != col("monitor_id"))
            & (travel_us <= duration_to_ms(long_stop) * 1000)
        )
        .select(
            "car_id",
            "from_monitor",
            col("monitor_id").alias("to_monitor"),
            (travel_us / 1e6).alias("seconds"),
            col("from_seq").alias("seq"),
            "left_at",
        )
    )


def get_most_frequent_destinations(moves: DataFrame) -> DataFrame:
    """Return the most frequent ``to_monitor`` for each ``from_monitor``, breaking ties by lowest ID."""
    top_destination = F.min(struct(-col("count"), "to_monitor"))["to_monitor"]
    return (
        moves.groupBy(*_LINK_KEY)
        .count()
        .groupBy("from_monitor")
        .agg(top_destination.alias("to_monitor"))
    )


def prediction_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of correct predictions, or None for empty input. Null predictions count as incorrect."""
    is_correct = col("predicted_monitor").eqNullSafe(col("actual_monitor"))
    return predictions.agg(avg(is_correct.cast("int"))).first()[0]
