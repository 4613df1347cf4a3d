"""Jobs for the wide-column car profile store, which has license plates as row keys and versioned cells."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from kerbstream.functions.text import split_pieces
from kerbstream.operators import measures
from kerbstream.operators.lookups import semi_join_keys
from kerbstream.operators.routing import get_latest_records
from kerbstream.operators.running import with_running_aggregates
from kerbstream.plans.inputs import read_pass_table
from kerbstream.sinks.wide_column import CELL_KEY, WideColumnSink, connect_to_hbase
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.storage import cut_lineage
from kerbstream.streaming.job import Run, StreamJob


def wide_row_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest cells of each observed car, with their pipe-separated values exploded into rows."""
    cells = get_latest_records(
        feeds.read_table(spark, source, feeds.WIDE_CELLS), CELL_KEY, ["cell_ts"]
    )
    exploded_values = posexplode(split_pieces(col("cell_value"), "|")).alias(
        "piece_pos", "piece"
    )
    return _filter_to_seen_cars(cells.where(col("cell_value") != ""), source).select(
        *CELL_KEY, exploded_values
    )


def wide_row_qualifiers(spark: SparkSession, source: Source) -> DataFrame:
    """List the column qualifiers of each observed car, numbered from 0 in the store's byte order."""
    cells = feeds.read_table(spark, source, feeds.WIDE_CELLS).where(
        col("qualifier") != ""
    )
    qualifiers = cut_lineage(
        _filter_to_seen_cars(cells.select(*CELL_KEY).distinct(), source)
    )
    numbered = with_running_aggregates(
        qualifiers, ["row_key"], ["col_family", "qualifier"], {"n": measures.count()}
    )
    return numbered.select(*CELL_KEY, (col("n") - 1).cast("int").alias("name_pos"))


def wide_cell_upsert(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    hbase_host: str | None = None,
    hbase_table: str = "car_profiles",
) -> DataFrame | None:
    """Upsert batches of cells into a table, keeping each cell's latest version regardless of arrival order.

    If ``hbase_host`` is set, write the cells to HBase and return None.
    """
    job = StreamJob(spark, source, run)
    if hbase_host:
        table = WideColumnSink(
            partial(connect_to_hbase, hbase_host), hbase_table, "cell_value", "cell_ts"
        )
    else:
        table = job.keyed_table(CELL_KEY, version="cell_ts")
    job.deliver(job.read(feeds.WIDE_CELLS), table)
    return None if hbase_host else table.read()


def _filter_to_seen_cars(cells: DataFrame, source: Source) -> DataFrame:
    return semi_join_keys(
        cells, "row_key", read_pass_table(cells.sparkSession, source, "car_id")
    )
