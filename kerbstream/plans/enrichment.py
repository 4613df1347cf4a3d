"""Enrich passes with owners and cities from static lookup tables or ones updated while a job runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, get

from kerbstream.functions import text
from kerbstream.operators.as_of import lookup_as_of
from kerbstream.operators.lookups import Lookup
from kerbstream.operators.routing import connect, get_latest_records, union_tagged
from kerbstream.plans.inputs import read_pass_table, read_topic_stream
from kerbstream.plans.speed import SPEED_LIMIT, SPEED_JUMP_THRESHOLD, flag_speed_jumps
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.sources.files import read_key_value_pairs
from kerbstream.sources.topics import RECORD_ID
from kerbstream.storage import cut_lineage
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState
from kerbstream.streaming.job import Run, StreamJob

# Default values for passes with no match in the lookup table.
UNKNOWN_OWNER = "not found name"
UNKNOWN_CITY = "not found city"

_LOAD_ORDER = ["loaded_at", "seq"]


def owner_lookup_static(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Enrich each pass with the owner name from a static lookup table, using the latest record per car."""
    job = StreamJob(spark, source, run)
    owners_df = (
        feeds.read_table(spark, source, feeds.CAR_OWNERS)
        .select("seq", "car_id", "owner_name")
        .dropna()
    )
    owner_lookup = Lookup(
        get_latest_records(owners_df, ["car_id"], ["seq"]), "car_id", "owner_name"
    )

    def process_batch(passes_df: DataFrame, _: BatchState) -> DataFrame:
        return owner_lookup.enrich(passes_df, "car_id", "owner_name", UNKNOWN_OWNER)

    return job.process(
        job.read(feeds.TRAFFIC_PASSES).select("seq", "car_id"), process_batch
    ).output()


def city_lookup_int_key(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Enrich each pass with its city, using the integer monitor ID as the join key to ignore zero padding."""
    job = StreamJob(spark, source, run)
    monitor_no = text.to_int(col("monitor_id"))
    city_lookup = load_latest_city_lookup(spark, source, monitor_no)

    def process_batch(passes_df: DataFrame, _: BatchState) -> DataFrame:
        return city_lookup.enrich(passes_df, "monitor_no", "city", UNKNOWN_CITY)

    return job.process(
        job.read(feeds.TRAFFIC_PASSES).select("seq", monitor_no.alias("monitor_no")),
        process_batch,
    ).output()


def city_lookup_refreshing(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    cities_file: str | None = None
) -> DataFrame:
    """Enrich each pass with its city as of arrival time, from a lookup table refreshed while the job runs.

    Each refresh is an upsert, so a monitor missing from it keeps its last known city. Refreshes come from
    a feed or, if ``cities_file`` is set, a text file of ``monitor city`` lines that is re-read every batch.
    """
    job = StreamJob(spark, source, run)
    if cities_file is None:
        return _enrich_with_city_as_of(
            job, job.read(feeds.CITY_SNAPSHOTS, paced=False), _LOAD_ORDER
        )

    def process_batch(passes_df: DataFrame, state: BatchState) -> DataFrame:
        # Entries restored from state have no file position ("place"), so the current file takes precedence.
        entries_df = state.resume("cities", read_key_value_pairs(spark, cities_file))
        city_lookup = Lookup(
            get_latest_records(entries_df, ["key"], ["place", "value"]),
            "key",
            "value",
            keep=state.cache,
        )
        state.save("cities", city_lookup.entries("key", "value"))
        return city_lookup.enrich(passes_df, "monitor_id", "city", UNKNOWN_CITY)

    return job.process(
        job.read(feeds.TRAFFIC_PASSES).select("seq", "monitor_id"), process_batch
    ).output()


def city_lookup_config_stream(
    spark: SparkSession, source: Source, run: Run = Run(), *, topic: str = "city_config"
) -> DataFrame:
    """Enrich each pass with its city as of arrival time, from a topic of ``monitor city`` messages."""
    job = StreamJob(spark, source, run)
    order_cols = ["appended_at", *RECORD_ID]
    fields = text.split_pieces(text.utf8_or_null(col("msg_value")))
    updates_df = read_topic_stream(job, topic, paced=False).select(
        *order_cols, get(fields, 0).alias("monitor_id"), get(fields, 1).alias("city")
    )
    return _enrich_with_city_as_of(job, updates_df, order_cols)


def owner_lookup_watched_file(
    spark: SparkSession, source: Source, run: Run = Run()
) -> DataFrame:
    """Enrich each pass with its owner as of arrival time, and also emit each owner record loaded.

    The ``kind`` column is ``lookup`` for passes and ``loaded`` for owner records.
    """
    job = StreamJob(spark, source, run)

    def process_batch(batch_df: DataFrame, state: BatchState) -> DataFrame:
        passes_df, owners_df = _split_passes_and_updates(
            state.cache(batch_df), "car_id"
        )
        enriched_df = _enrich_with_owner_as_of(passes_df, owners_df, state)
        columns = ["seq", "car_id", "owner_name"]
        return union_tagged(
            {
                "loaded": owners_df.select(columns),
                "lookup": enriched_df.select(columns),
            },
            "kind",
        )

    combined_df = _union_passes_and_updates(
        job, "car_id", job.read(feeds.CAR_OWNERS, paced=False).dropna()
    )
    return job.process(combined_df, process_batch).output()


def owner_speeding_report(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = SPEED_LIMIT,
    rise: int = SPEED_JUMP_THRESHOLD
) -> DataFrame:
    """Aggregate speeding and speed jumps per owner, attributing each pass to the owner as of arrival time."""
    passes_df = flag_speed_jumps(
        read_pass_table(spark, source, "seq", "arrived_at", "car_id", "speed"), rise
    )
    owners_df = feeds.read_table(spark, source, feeds.CAR_OWNERS)
    return (
        _enrich_with_owner_as_of(
            cut_lineage(passes_df.drop("previous_speed")), owners_df
        )
        .groupBy("owner_name")
        .agg(
            count_distinct("car_id").alias("n_cars"),
            count("*").alias("n_passes"),
            count_if(col("speed") > limit).alias("n_overspeed"),
            count_if("is_jump").alias("n_jumps"),
            F.max("speed").alias("max_speed"),
        )
    )


def load_latest_city_lookup(
    spark: SparkSession, snapshots_source: Source, monitor_key: Column
) -> Lookup:
    """Load the latest city snapshot as a lookup, keyed by an expression over ``monitor_id``."""
    snapshots_df = feeds.read_table(spark, snapshots_source, feeds.CITY_SNAPSHOTS)
    latest_df = snapshots_df.where(
        col("loaded_at") == snapshots_df.select(F.max("loaded_at")).scalar()
    )
    entries_df = latest_df.select("seq", monitor_key.alias("monitor"), "city").dropna()
    return Lookup(
        get_latest_records(entries_df, ["monitor"], ["seq"]), "monitor", "city"
    )


def _enrich_with_city_as_of(
    job: StreamJob, updates_df: DataFrame, update_order: Sequence[str]
) -> DataFrame:
    def process_batch(batch_df: DataFrame, state: BatchState) -> DataFrame:
        enriched_df = lookup_as_of(
            *_split_passes_and_updates(state.cache(batch_df), "monitor_id"),
            "monitor_id",
            "city",
            fact_time="arrived_at",
            fact_id="seq",
            update_order=update_order,
            default=UNKNOWN_CITY,
            carry=state,
        )
        return enriched_df.drop("arrived_at")

    return job.process(
        _union_passes_and_updates(job, "monitor_id", updates_df), process_batch
    ).output()


def _enrich_with_owner_as_of(
    passes_df: DataFrame, owners_df: DataFrame, state: BatchState = FULL_TABLE_STATE
) -> DataFrame:
    return lookup_as_of(
        passes_df,
        owners_df,
        "car_id",
        "owner_name",
        fact_time="arrived_at",
        fact_id="seq",
        update_order=_LOAD_ORDER,
        default=UNKNOWN_OWNER,
        carry=state,
    )


def _union_passes_and_updates(
    job: StreamJob, join_key: str, updates_df: DataFrame
) -> DataFrame:
    """Union passes and updates into one stream, so each batch sees every update that precedes its passes."""
    passes_df = job.read(feeds.TRAFFIC_PASSES).select("seq", "arrived_at", join_key)
    return connect({"pass": passes_df, "update": updates_df}, "side")


def _split_passes_and_updates(
    df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    is_pass = col("side") == "pass"
    return df.where(is_pass).select("seq", "arrived_at", join_key), df.where(~is_pass)
