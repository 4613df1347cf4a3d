"""Running aggregates and ordered string aggregation, computed in slices to handle skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from kerbstream.functions.times import floor_to_multiple
from kerbstream.operators.measures import Measure, merge_aggregates, values
from kerbstream.operators.routing import union_optional
from kerbstream.operators.slicing import SLICE_COL, TASK_COL, plan_slices
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState

_TICKS_PER_SLICE = 1024


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
    state: BatchState = FULL_TABLE_STATE,
) -> DataFrame:
    """Add a column per measure with its running aggregate within each key.

    Equivalent to a window function over ``partitionBy(keys).orderBy(order_by)``, but a hot key, or a
    whole unkeyed table, is distributed across all tasks. ``order_by`` must be unique within a key.

    A row whose first ``order_by`` column is null is a *seed*: it is aggregated before all others and isn't
    returned. Each slice of a hot key gets a seed that aggregates the preceding slices. When streaming,
    one seed per key holds the aggregate of all previous batches.
    """
    slice_plan = plan_slices(df, keys, order_by)
    state_name = "running-" + "-".join(measures)
    df = union_optional(
        df.withColumns(values(measures)), state.load_keys(state_name, keys, df)
    )
    if not state.is_last:
        state.save_keys(
            state_name,
            keys,
            df.groupBy(*keys).agg(*merge_aggregates(measures, order_by)),
        )
    if not slice_plan.hot_hashes:
        return _scan(df, keys, order_by, measures)
    sliced_df = slice_plan.assign(df)
    seeded_df = union_optional(
        sliced_df,
        _compute_slice_seeds(
            sliced_df.where(slice_plan.is_hot), keys, order_by, measures
        ),
    )
    return _scan(
        slice_plan.spread(seeded_df), [*keys, TASK_COL], order_by, measures
    ).drop(SLICE_COL, TASK_COL)


def with_running_aggregates_by_tick(
    df: DataFrame, time_col: str, tick_interval: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Like :func:`with_running_aggregates` without keys, for at most one row per ``tick_interval`` of ``time_col``.

    Slices are fixed time ranges, so the data doesn't need to be sampled.
    """
    sliced_df = df.withColumns(
        {
            **values(measures),
            SLICE_COL: floor_to_multiple(
                col(time_col), tick_interval * _TICKS_PER_SLICE
            ),
        }
    )
    seeded_df = union_optional(
        sliced_df, _compute_slice_seeds(sliced_df, [], [time_col], measures)
    )
    return _scan(seeded_df, [SLICE_COL], [time_col], measures).drop(SLICE_COL)


def with_running_aggregates_by_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Like :func:`with_running_aggregates`, for groups that are each known to fit in a single task."""
    return _scan(df.withColumns(values(measures)), partition_by, order_by, measures)


def concat_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    text_col: str,
    separator: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one row per key with its ``text_col`` values concatenated in order, and its ``measures``.

    Hot keys are pre-aggregated per slice, so the final task only concatenates the partial strings.
    """
    slice_plan = plan_slices(df, keys, order_by)
    df = df.withColumns(values(measures))
    if slice_plan.hot_hashes:
        df = (
            slice_plan.spread(slice_plan.assign(df))
            .groupBy(*keys, TASK_COL, SLICE_COL)
            .agg(
                ordered_string_agg(text_col, order_by, separator).alias(text_col),
                *merge_aggregates(measures, order_by)
            )
        )
        order_by = [SLICE_COL]
    return df.groupBy(*keys).agg(
        ordered_string_agg(text_col, order_by, separator).alias(text_col),
        *merge_aggregates(measures, order_by)
    )


def ordered_string_agg(
    text_col: str, order_by: Sequence[str], separator: str
) -> Column:
    """Concatenate a group's ``text_col`` values, sorted by ``order_by``. The group must be of bounded size."""
    return array_join(
        sort_array(collect_list(struct(*order_by, text_col)))[text_col], separator
    )


def _compute_slice_seeds(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = sliced_df.groupBy(*keys, SLICE_COL).agg(
        *merge_aggregates(measures, order_by)
    )
    return slice_totals.withColumns(
        {
            name: measure.merge(col(name)).over(preceding_slices)
            for name, measure in measures.items()
        }
    )


def _scan(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    window_spec = Window.partitionBy(*partition_by).orderBy(*order_by)

    def build_running_aggregate(name: str, measure: Measure) -> Column:
        frame = window_spec.rowsBetween(
            Window.unboundedPreceding, 0 if measure.includes_current else -1
        )
        return measure.merge(col(name)).over(frame)

    aggregated_df = df.withColumns(
        {
            name: build_running_aggregate(name, measure)
            for name, measure in measures.items()
        }
    )
    return aggregated_df.where(col(order_by[0]).isNotNull())
