"""Count-based windows, sized by number of rows rather than by duration."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from kerbstream.functions.times import floor_to_multiple
from kerbstream.operators.measures import total
from kerbstream.operators.routing import union_optional
from kerbstream.operators.running import with_running_aggregates
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState

ROW_NO_COL = "row_no"
LAST_ROW_NO_COL = "last_row_no"


def aggregate_count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    size: int,
    slide: int,
    aggregates: Mapping[str, Column],
    carry: BatchState = FULL_TABLE_STATE,
    *,
    items: str | None = None,
) -> DataFrame:
    """At every ``slide``-th row of a key, aggregate that row and up to ``size - 1`` preceding rows.

    ``aggregates`` may reference ``row_no``, the 1-based row number within the key. The result contains the
    keys, ``last_row_no``, a 1-based ``window_no`` and the aggregates. In streaming mode, each key's row
    count and last ``size`` rows are kept in state.

    :param items: an array column whose elements are treated as the rows, under the same column name.
        They are numbered before the array is exploded, which shuffles far fewer rows.
    """
    if size < 1 or slide < 1:
        raise ValueError("a count window needs a size and a slide of at least 1")
    state_name = "recent-" + "-".join(aggregates)
    saved_state_df = carry.load_keys(state_name, keys, df)
    counts_df = None if saved_state_df is None else saved_state_df.drop("last_rows")
    numbered_df = _add_row_numbers(df, counts_df, keys, order_cols, items)
    buffered_df = (
        None
        if saved_state_df is None
        else saved_state_df.select(*keys, inline("last_rows"))
    )
    combined_df = union_optional(
        numbered_df.withColumn("_is_new", lit(True)), buffered_df
    )
    if not carry.is_last:
        combined_df = carry.cache(combined_df)
        last_rows_agg = collect_list(struct(*numbered_df.drop(*keys).columns)).alias(
            "last_rows"
        )
        new_state_df = (
            last_rows(combined_df, keys, size)
            .groupBy(*keys)
            .agg(F.max(ROW_NO_COL).alias(ROW_NO_COL), last_rows_agg)
        )
        carry.save_keys(state_name, keys, new_state_df)

    should_emit = bool_or(col("_is_new") & (col(ROW_NO_COL) == col(LAST_ROW_NO_COL)))
    return (
        assign_count_windows(combined_df, size, slide)
        .groupBy(LAST_ROW_NO_COL, *keys)
        .agg(
            should_emit.alias("_is_due"),
            *(column.alias(name) for name, column in aggregates.items()),
        )
        .where("_is_due")
        .select(
            *keys,
            LAST_ROW_NO_COL,
            expr(f"{LAST_ROW_NO_COL} div {slide}").alias("window_no"),
            *aggregates,
        )
    )


def assign_count_windows(numbered_df: DataFrame, size: int, slide: int) -> DataFrame:
    """Emit each row once per window containing its ``row_no``. Windows are identified by ``last_row_no``."""
    first_end = floor_to_multiple(col(ROW_NO_COL) + (slide - 1), slide)
    if size == slide:
        return numbered_df.withColumn(LAST_ROW_NO_COL, first_end)
    max_end = col(ROW_NO_COL) + (size - 1)
    window_ends = when(first_end <= max_end, sequence(first_end, max_end, lit(slide)))
    return numbered_df.withColumn(LAST_ROW_NO_COL, explode(window_ends))


def last_rows(numbered_df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Keep the ``n`` rows with the highest ``row_no`` per key. Spark prunes rows before the shuffle."""
    reverse_row_no = row_number().over(
        Window.partitionBy(*keys).orderBy(desc(ROW_NO_COL))
    )
    return (
        numbered_df.withColumn("_from_end", reverse_row_no)
        .where(col("_from_end") <= n)
        .drop("_from_end")
    )


def _add_row_numbers(
    df: DataFrame,
    counts_df: DataFrame | None,
    keys: Sequence[str],
    order_cols: Sequence[str],
    items: str | None,
) -> DataFrame:
    """Add ``row_no``, continuing from each key's ``row_no`` in ``counts_df``."""
    increment = lit(1) if items is None else array_size(items)
    numbered_df = with_running_aggregates(
        union_optional(df.withColumn(ROW_NO_COL, increment), counts_df),
        keys,
        order_cols,
        {ROW_NO_COL: total(ROW_NO_COL)},
    )
    if items is None:
        return numbered_df
    exploded_df = numbered_df.select(
        "*", increment.alias("_size"), posexplode(items).alias("_place", "_item")
    )
    row_no = col(ROW_NO_COL) - col("_size") + col("_place") + 1
    return exploded_df.withColumns({ROW_NO_COL: row_no, items: col("_item")}).select(
        *numbered_df.columns
    )
