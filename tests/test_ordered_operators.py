"""Check running aggregates, count windows and folds against sequential Python implementations."""

import random
from collections import defaultdict
from functools import reduce

import pytest
from pyspark.sql.functions import col, concat_ws, count, struct

from kerbstream.operators import measures
from kerbstream.operators.accumulators import (
    Accumulator,
    ColumnFold,
    accumulate,
    aggregate,
    fold,
)
from kerbstream.operators.changelog import as_changelog
from kerbstream.operators.count_windows import aggregate_count_windows
from kerbstream.operators.running import concat_in_order, with_running_aggregates
from kerbstream.sources.generated import create_literal_df
from tests.support import assert_same_rows, flat, collect_rows, run_in_batches

SCHEMA = "seq bigint, key string, value bigint"
_pick = random.Random(3).choice
ROWS = [
    (
        seq,
        _pick(["hot"] * 20 + [None] * 8 + [f"k{n}" for n in range(30)]),
        _pick([None, *range(-3, 9)]),
    )
    for seq in range(-100, 500, 2)
]
BATCHES = [ROWS[:7], [], ROWS[7:180], ROWS[180:]]
SHUFFLED_ROWS = random.Random(4).sample(ROWS, len(ROWS))

DISTINCT_VALUES = Accumulator(
    create=set,
    add=lambda seen, value: seen.add(value) or seen,
    merge=lambda left, right: left | right,
    result=lambda seen: (len(seen),),
    result_schema="n_distinct int",
)


def iter_running_values(keyed=True):
    """Yield each row with all values up to and including it, restricted to its key if `keyed`."""
    values_by_key = defaultdict(list)
    for seq, key, value in ROWS:
        values = values_by_key[key if keyed else ()]
        values.append(value)
        yield (seq, key, value), list(values)


def get_all_values_by_key():
    return {row[1]: values for row, values in iter_running_values()}


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, tmp_path, keys):
    aggregates = {
        "n": measures.count(),
        "total": measures.total("value"),
        "least": measures.least("value"),
        "previous": measures.latest("value").before(),
    }
    expected = []
    for row, values in iter_running_values(bool(keys)):
        non_null = [value for value in values if value is not None]
        previous = next(
            (value for value in reversed(values[:-1]) if value is not None), None
        )
        expected.append(
            (
                *row,
                len(values),
                sum(non_null) if non_null else None,
                min(non_null, default=None),
                previous,
            )
        )

    def process_batch(df, state):
        return with_running_aggregates(df, keys, ["seq"], aggregates, state)

    assert_same_rows(
        collect_rows(
            with_running_aggregates(
                create_literal_df(spark, SHUFFLED_ROWS, SCHEMA),
                keys,
                ["seq"],
                aggregates,
            )
        ),
        expected,
    )
    assert_same_rows(
        flat(run_in_batches(spark, tmp_path, BATCHES, SCHEMA, process_batch)), expected
    )


def test_rejects_duplicate_state_name_across_operators(spark, tmp_path):
    def process_batch(df, state):
        counts_df = with_running_aggregates(
            df, ["key"], ["seq"], {"n": measures.count()}, state
        )
        return with_running_aggregates(
            counts_df.drop("n"), [], ["seq"], {"n": measures.count()}, state
        )

    with pytest.raises(ValueError, match="both keep their state"):
        run_in_batches(spark, tmp_path, BATCHES, SCHEMA, process_batch)


@pytest.mark.parametrize(("size", "slide"), [(1, 1), (4, 3), (2, 5)])
def test_count_windows(spark, tmp_path, size, slide):
    def process_batch(df, state):
        return aggregate_count_windows(
            df, ["key"], ["seq"], size, slide, {"n_known": count("value")}, state
        )

    expected = [
        (
            row[1],
            len(values),
            len(values) // slide,
            sum(value is not None for value in values[-size:]),
        )
        for row, values in iter_running_values()
        if len(values) % slide == 0
    ]
    assert_same_rows(
        flat(run_in_batches(spark, tmp_path, BATCHES, SCHEMA, process_batch)), expected
    )


def test_concat_in_order(spark):
    df = create_literal_df(spark, SHUFFLED_ROWS, SCHEMA).withColumn(
        "text", col("seq").cast("string")
    )
    expected = [
        (key, "|".join(str(row[0]) for row in ROWS if row[1] == key))
        for key in get_all_values_by_key()
    ]
    assert_same_rows(
        collect_rows(concat_in_order(df, ["key"], ["seq"], "text", "|", {})), expected
    )


def test_changelog_retracts_previous_value(spark):
    updates_df = create_literal_df(
        spark, [("a", 5, None), ("a", 7, 5)], "key string, total int, previous int"
    )
    changelog_df = as_changelog(updates_df, "total", col("previous")).drop("previous")
    assert collect_rows(changelog_df) == [
        ("a", 5, True),
        ("a", 5, False),
        ("a", 7, True),
    ]


def test_custom_aggregate_with_a_mutable_accumulator(spark):
    result_df = aggregate(
        create_literal_df(spark, SHUFFLED_ROWS, SCHEMA), "key", "value", DISTINCT_VALUES
    )
    assert dict(collect_rows(result_df)) == {
        key: len(set(values)) for key, values in get_all_values_by_key().items()
    }


def test_custom_aggregate_when_task_exceeds_in_memory_key_limit(spark):
    df = spark.range(240_000, numPartitions=1).select(
        (col("id") % 120_000).alias("key"), "id"
    )
    assert collect_rows(
        aggregate(df, "key", "id", DISTINCT_VALUES).groupBy("n_distinct").count()
    ) == [(2, 120_000)]


def test_running_accumulator(spark, tmp_path):
    def process_batch(df, state):
        return accumulate(
            df.repartition(2), "key", "seq", "value", DISTINCT_VALUES, state
        )

    expected = [(*row[:2], len(set(values))) for row, values in iter_running_values()]
    assert_same_rows(
        flat(run_in_batches(spark, tmp_path, BATCHES, SCHEMA, process_batch)), expected
    )


def test_accumulator_without_merge_processes_hot_key_in_order(spark, tmp_path):
    accumulator = Accumulator(
        create=str,
        add="{}{},".format,
        result=lambda text: (text,),
        result_schema="text string",
    )

    def process_batch(df, state):
        return accumulate(df.repartition(2), "key", "seq", "value", accumulator, state)

    expected = [
        (*row[:2], "".join(f"{value}," for value in values))
        for row, values in iter_running_values()
    ]
    assert_same_rows(
        flat(run_in_batches(spark, tmp_path, BATCHES, SCHEMA, process_batch)), expected
    )
    with pytest.raises(ValueError, match="needs a rule to merge"):
        aggregate(create_literal_df(spark, ROWS, SCHEMA), "key", "value", accumulator)


def test_column_fold_preserves_order_for_hot_key(spark):
    df = spark.range(20_000).selectExpr(
        "-id AS seq", "least(id, 2) AS key", "string(id) AS v"
    )
    folded_df = fold(
        df, "key", "seq", ColumnFold(lambda a, b: struct(concat_ws(",", a.v, b.v)))
    )
    assert dict(collect_rows(folded_df)) == {
        0: "0",
        1: "1",
        2: ",".join(map(str, range(19_999, 1, -1))),
    }


@pytest.mark.parametrize(
    ("rule", "associative"),
    [
        (lambda a, b: (f"{a[0]},{b[0]}",), True),
        (lambda a, b: (f"({a[0]},{b[0]})",), False),
    ],
    ids=["associative", "strictly from the left"],
)
def test_fold(spark, rule, associative):
    string_rows = [(seq, key, str(value)) for seq, key, value in SHUFFLED_ROWS]
    df = create_literal_df(spark, string_rows, "seq int, key string, v string")
    expected = [
        (key, *reduce(rule, [(str(value),) for value in values]))
        for key, values in get_all_values_by_key().items()
    ]
    assert_same_rows(
        collect_rows(fold(df, "key", "seq", rule, associative=associative)), expected
    )
