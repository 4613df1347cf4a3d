"""User-defined aggregates, running aggregates and folds.

Aggregations defined as column expressions run in the JVM. Use Python functions for logic that
expressions can't represent; they process one value at a time and never hold a key's rows in memory.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from kerbstream.operators.measures import Measure, merge_aggregates, values
from kerbstream.operators.routing import union_optional
from kerbstream.operators.running import with_running_aggregates
from kerbstream.operators.slicing import SLICE_COL, TASK_COL, plan_slices
from kerbstream.operators.tasks import map_tuples
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState

_STATE_COL = "_state"
_MAX_KEYS_IN_MEMORY = 100_000
_BLOCK_ITEMS = 64


@dataclass(frozen=True)
class ColumnAccumulator:
    """An aggregation defined with column expressions.

    ``parts`` maps the value column to named measures, which define each value's contribution and how
    partial aggregates merge. ``result`` takes those as keyword arguments and returns the output columns.
    """

    parts: Callable[[Column], Mapping[str, Measure]]
    result: Callable[..., Sequence[Column]]

    def measures(self, value_col: str) -> dict[str, Measure]:
        return {
            f"part_{name}": measure
            for name, measure in self.parts(col(value_col)).items()
        }

    def columns(self, value_col: str) -> Sequence[Column]:
        return self.result(
            **{
                name.removeprefix("part_"): col(name)
                for name in self.measures(value_col)
            }
        )


@dataclass(frozen=True, kw_only=True)
class Accumulator:
    """An aggregation defined with Python functions. The input, state and result types may all differ.

    The state can be any picklable object. ``result`` returns a tuple matching ``result_schema``.
    Providing ``merge`` declares that the aggregation is order-independent.
    """

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]
    result_schema: str
    merge: Callable[[Any, Any], Any] | None = None


@dataclass(frozen=True)
class ColumnFold:
    """An associative function that combines an earlier and a later struct into one. It need not be commutative."""

    rule: Callable[[Column, Column], Column]


def aggregate(
    df: DataFrame, key: str, value_col: str, rules: ColumnAccumulator | Accumulator
) -> DataFrame:
    """Aggregate ``value_col`` by key. Only partial aggregates are shuffled, not input rows."""
    if isinstance(rules, ColumnAccumulator):
        measures = rules.measures(value_col)
        return (
            df.withColumns(values(measures))
            .groupBy(key)
            .agg(*merge_aggregates(measures))
            .select(key, *rules.columns(value_col))
        )
    if rules.merge is None:
        raise ValueError("an aggregate over rows in no order needs a rule to merge")

    def finalise_partials(partials: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, state in _merge_adjacent_partials(rules, partials):
            yield group_key, *rules.result(state)

    partials_df = _accumulate_per_task(df, [key], value_col, rules)
    return map_tuples(
        _repartition_and_sort(partials_df, key),
        finalise_partials,
        _schema(df, [key], rules.result_schema),
    )


def accumulate(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    rules: ColumnAccumulator | Accumulator,
    carry: BatchState = FULL_TABLE_STATE,
) -> DataFrame:
    """Return each row's ``order_col`` and ``key`` with the key's running aggregate up to that row.

    Mergeable aggregations split hot keys into slices across all tasks. Others may be order-dependent
    and are inherently sequential, so each key is streamed through a single task.
    """
    if isinstance(rules, ColumnAccumulator):
        return with_running_aggregates(
            df, [key], [order_col], rules.measures(value_col), carry
        ).select(order_col, key, *rules.columns(value_col))
    saved_state_df = carry.load_keys(f"accumulated-{value_col}", [key], df)
    df = df.select(
        key, order_col, value_col, lit(None).cast("binary").alias(_STATE_COL)
    )
    schema = _schema(df, [order_col, key, _STATE_COL], rules.result_schema).toNullable()
    if rules.merge is None:
        sorted_df = _repartition_and_sort(
            union_optional(df, saved_state_df), key, order_col
        )
        scanned_df = carry.cache_for_saving(
            map_tuples(sorted_df, partial(_scan, rules), schema)
        )
        new_state_df = scanned_df.where(isnotnull(_STATE_COL)).select(key, _STATE_COL)
    else:
        sorted_df, new_state_df = _build_seeded_slices(df, saved_state_df, rules)
        scanned_df = map_tuples(sorted_df, partial(_scan, rules), schema)
    carry.save_keys(f"accumulated-{value_col}", [key], new_state_df)
    return scanned_df.where(isnull(_STATE_COL)).drop(_STATE_COL)


def _scan(rules: Accumulator, sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the running result for each value, then repeat each key's last result with its pickled state."""
    for group_key, group_rows in groupby(sorted_rows, itemgetter(0)):
        state, result = rules.create(), None
        for _, order_value, value, seed_state in group_rows:
            if seed_state is None:
                state = rules.add(state, value)
                result = rules.result(state)
                yield order_value, group_key, None, *result
            else:
                state = pickle.loads(seed_state)
        if result is not None:
            yield None, group_key, pickle.dumps(state), *result


def _build_seeded_slices(
    df: DataFrame, saved_state_df: DataFrame | None, rules: Accumulator
) -> tuple[DataFrame, DataFrame]:
    """Return sorted slices, each seeded with the merged state of earlier slices, and each key's final state."""
    key, order_col, value_col, _ = df.columns

    def merge_preceding_slices(partials: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, key_partials in groupby(partials, itemgetter(0)):
            state = rules.create()
            for slice_no, slice_partials in groupby(key_partials, itemgetter(1)):
                if slice_no > 0:
                    yield group_key, slice_no, pickle.dumps(state)
                state = reduce(
                    rules.merge,
                    (pickle.loads(row[-1]) for row in slice_partials),
                    state,
                )

    def merge_all_slices(partials: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, state in _merge_adjacent_partials(rules, partials):
            yield group_key, 0, pickle.dumps(state)

    slice_plan = plan_slices(df, [key], [order_col])
    sliced_df = slice_plan.assign(df)
    partials_df = union_optional(
        _accumulate_per_task(sliced_df, [key, SLICE_COL], value_col, rules),
        saved_state_df,
    )
    seeded_df = union_optional(sliced_df, saved_state_df)
    if slice_plan.hot_hashes:
        hot_partials_df = union_optional(
            _accumulate_per_task(
                sliced_df.where(slice_plan.is_hot), [key, SLICE_COL], value_col, rules
            ),
            saved_state_df,
        )
        seeds_df = map_tuples(
            _repartition_and_sort(
                hot_partials_df.where(slice_plan.is_hot), key, SLICE_COL
            ),
            merge_preceding_slices,
            hot_partials_df.schema,
        )
        seeded_df = union_optional(seeded_df, seeds_df)
    sorted_df = (
        slice_plan.spread(seeded_df)
        .sortWithinPartitions(key, order_col)
        .select(df.columns)
    )
    return sorted_df, map_tuples(
        _repartition_and_sort(partials_df, key), merge_all_slices, partials_df.schema
    )


def fold(
    df: DataFrame,
    key: str,
    order_col: str,
    rule: ColumnFold | Callable[[tuple, tuple], tuple],
    *,
    associative: bool = False,
) -> DataFrame:
    """Left-fold each key's rows, sorted by ``order_col``. ``rule`` receives the other columns as structs or tuples.

    Hot keys are folded in slices across all tasks if ``rule`` is a :class:`ColumnFold` or is declared
    ``associative``. Otherwise the fold is inherently sequential, and each key is streamed through a single task.
    """
    output_cols = [key, *(name for name in df.columns if name not in (key, order_col))]
    if isinstance(rule, ColumnFold):
        return _fold_columns(
            df.select(key, order_col, struct(*output_cols[1:]).alias("_item")), rule
        )
    fold_values = partial(_fold_in_blocks if associative else reduce, rule)

    def fold_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, group_rows in groupby(sorted_rows, itemgetter(0, 1)):
            yield *group_key, *fold_values(row[2:] for row in group_rows)

    def fold_slices(sorted_df: DataFrame) -> DataFrame:
        selected_df = sorted_df.select(SLICE_COL, *output_cols)
        return map_tuples(selected_df, fold_partition, selected_df.schema)

    if associative and (slice_plan := plan_slices(df, [key], [order_col])).hot_hashes:
        df = fold_slices(
            slice_plan.spread(slice_plan.assign(df)).sortWithinPartitions(
                key, order_col
            )
        )
        order_col = SLICE_COL
    return fold_slices(
        _repartition_and_sort(df, key, order_col).withColumn(SLICE_COL, lit(0))
    ).drop(SLICE_COL)


def _fold_columns(df: DataFrame, column_fold: ColumnFold) -> DataFrame:
    key, order_col, item_col = df.columns
    item_type = df.schema[item_col].dataType.toNullable()

    def fold_array(items: Column) -> Column:
        tail = F.slice(items, 2, size(items))
        return F.aggregate(
            tail, items[0], lambda acc, x: column_fold.rule(acc, x).cast(item_type)
        )

    def fold_groups(grouped: GroupedData, sort_col: str) -> DataFrame:
        # Fold in blocks first, because a growing result such as concatenated text is copied at every step.
        sorted_items = sort_array(
            collect_list(
                struct(sort_col, col(item_col).cast(item_type).alias(item_col))
            )
        )[item_col]
        block_size = greatest(sqrt(size(item_col)).cast("int"), lit(_BLOCK_ITEMS))
        blocks = transform(
            sequence(lit(1), size(item_col), block_size),
            lambda start: F.slice(item_col, start, block_size),
        )
        folded_df = grouped.agg(sorted_items.alias(item_col)).withColumn(
            item_col, transform(blocks, fold_array)
        )
        return folded_df.withColumn(item_col, fold_array(col(item_col)))

    slice_plan = plan_slices(df, [key], [order_col])
    if slice_plan.hot_hashes:
        df = fold_groups(
            slice_plan.spread(slice_plan.assign(df)).groupBy(key, TASK_COL, SLICE_COL),
            order_col,
        )
        order_col = SLICE_COL
    return fold_groups(df.groupBy(key), order_col).select(key, f"{item_col}.*")


def _fold_in_blocks(
    rule: Callable[[tuple, tuple], tuple], items: Iterable[tuple]
) -> tuple:
    """Fold with a tree reduction, because a growing result such as concatenated text is copied at every step."""
    partials = [reduce(rule, block) for block in batched(items, _BLOCK_ITEMS)]
    return partials[0] if len(partials) == 1 else _fold_in_blocks(rule, partials)


def _accumulate_per_task(
    df: DataFrame, keys: list[str], value_col: str, rules: Accumulator
) -> DataFrame:
    def aggregate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        states: dict[tuple, Any] = {}
        for row in rows:
            group_key = row[:-1]
            states[group_key] = rules.add(
                states[group_key] if group_key in states else rules.create(), row[-1]
            )
            if len(states) == _MAX_KEYS_IN_MEMORY:
                yield from (
                    (*group_key, pickle.dumps(state))
                    for group_key, state in states.items()
                )
                states = {}
        yield from (
            (*group_key, pickle.dumps(state)) for group_key, state in states.items()
        )

    return map_tuples(
        df.select(*keys, value_col),
        aggregate_partition,
        _schema(df, keys, f"{_STATE_COL} binary"),
    )


def _merge_adjacent_partials(
    rules: Accumulator, partials: Iterator[tuple]
) -> Iterator[tuple]:
    """Merge the pickled states (last column) of consecutive rows with the same key (first column)."""
    for group_key, group_rows in groupby(partials, itemgetter(0)):
        yield group_key, reduce(
            rules.merge, (pickle.loads(row[-1]) for row in group_rows)
        )


def _repartition_and_sort(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, *order_cols)


def _schema(
    df: DataFrame, selected_cols: list[str], extra_fields_ddl: str
) -> StructType:
    return StructType(
        [*df.select(*selected_cols).schema, *StructType.fromDDL(extra_fields_ddl)]
    )
