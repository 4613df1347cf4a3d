import statistics

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import array, col, when

from kerbstream.operators.accumulators import Accumulator
from kerbstream.operators.routing import Branches, connect, union_tagged
from kerbstream.operators.statistics import fit_linear_regressions, mean_and_median
from kerbstream.operators.table_functions import TableFunction
from kerbstream.operators.tasks import iterate
from kerbstream.plans import custom_rules, layout, word_windows, words
from kerbstream.sources.generated import create_literal_df, generate_range
from tests import odd_feeds
from tests.support import make_pass, assert_same_rows, collect_rows


def test_row_is_routed_to_every_tagged_branch(spark):
    tags = array(when(col("n") % 2 == 0, "even"), when(col("n") < 0, "negative"))
    branches = Branches(generate_range(spark, -2, 2), tags)
    assert collect_rows(branches.pick("even")) == [(-2,), (0,), (2,)]
    assert collect_rows(branches.pick("even", "negative")) == [(-2,), (-1,), (0,), (2,)]


def test_parity_split_handles_negative_numbers(spark):
    split_df = layout.split_numbers(generate_range(spark, -2, 1))
    assert sorted(collect_rows(split_df)) == [
        (-2, "first"),
        (-1, "second"),
        (0, "first"),
        (1, "second"),
    ]


def test_union_rejects_type_mismatch_and_connect_accepts_different_schemas(spark):
    int_df = create_literal_df(spark, [(1,)], "n int")
    bigint_df = create_literal_df(spark, [(2,)], "n bigint")
    with pytest.raises(TypeError, match="different columns"):
        union_tagged({"small": int_df, "wide": bigint_df}, "origin")
    assert collect_rows(connect({"a": int_df, "b": bigint_df.toDF("m")}, "side")) == [
        ("a", 1, None),
        ("b", None, 2),
    ]


def test_iteration_terminates_independently_per_row(spark):
    def halve(batch):
        return pa.record_batch(
            [pc.divide(batch["value"], 2), pc.add(batch["steps"], 1)],
            schema=batch.schema,
        )

    df = create_literal_df(
        spark, [(2**40, 0), (3, 0), (0, 0), (None, 0)], "value bigint, steps bigint"
    )
    result_df = iterate(df, halve, lambda batch: pc.greater(batch["value"], 1))
    assert_same_rows(collect_rows(result_df), [(1, 40), (1, 1), (0, 1), (None, 1)])


def test_mean_and_median(spark):
    groups = {
        "one": [4],
        "even": [1, 2, 9, 9],
        "odd": [1, 1, 2, 8, 9],
        "tied": [1, 5, 5, 6],
    }
    df = create_literal_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value int",
    )
    expected = [
        (key, len(values), statistics.fmean(values), statistics.median(values))
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(mean_and_median(df, ["key"], "value")), expected)


def test_linear_regression_excludes_keys_with_undefined_slope(spark):
    points = [
        ("exact", 1, 5.0),
        ("exact", 3, 1.0),
        ("upright", 2, 1.0),
        ("upright", 2, 9.0),
    ]
    points += [
        ("noisy", 0, 1.0),
        ("noisy", 0, -1.0),
        ("noisy", 1, 4.0),
        ("noisy", 1, 2.0),
    ]
    fits_df = fit_linear_regressions(
        create_literal_df(spark, points, "key string, x int, y double"),
        ["key"],
        "x",
        "y",
    )
    assert_same_rows(
        collect_rows(fits_df),
        [("exact", 2, 7.0, -2.0, 0.0), ("noisy", 4, 0.0, 3.0, 1.0)],
    )


def test_word_jobs_accept_custom_functions_and_options(spark, tmp_path):
    odd_feeds.deliver(
        tmp_path,
        "text_lines",
        [(1, 0, "a", "ab ab c"), (2, 0, "a", None), (3, 0, "a", "ab")],
    )
    length_udtf = TableFunction.from_python(
        "word string, n bigint",
        lambda line: ((word, len(word)) for word in (line or "").split()),
    )
    assert dict(
        collect_rows(
            words.table_function_word_count(spark, tmp_path, function=length_udtf)
        )
    ) == {"ab": 6, "c": 1}
    sums_df = word_windows.word_last_ten_sums(
        spark, tmp_path, value="seq * 10", size=2, slide=3
    )
    assert collect_rows(sums_df) == [("ab", 3, 3, 0, 40)]
    additions_df = words.word_count_changelog(spark, tmp_path, additions_only=True)
    assert sorted(collect_rows(additions_df.select("word", "n"))) == [
        ("ab", 1),
        ("ab", 2),
        ("ab", 3),
        ("c", 1),
    ]


def test_custom_fold_defaults_to_left_fold(spark, tmp_path):
    odd_feeds.deliver(
        tmp_path,
        "traffic_passes",
        [(seq, 0, str(seq), "A-1", 0, 1) for seq in range(100)],
    )
    folded_df = custom_rules.car_ordered_fold(
        spark, tmp_path, rule=lambda a, b: (b[0], a[1] - b[1])
    )
    assert collect_rows(folded_df) == [("A-1", "99", -98)]


def test_order_dependent_accumulator_resumes_after_restart(
    spark, tmp_path, deliver, run
):
    moving_average = Accumulator(
        create=float,
        add=lambda mean, speed: (mean + speed) / 2,
        result=lambda mean: (mean,),
        result_schema="v double",
    )
    for passes in (
        [make_pass(2, 0, speed=20), make_pass(1, 0, speed=80)],
        [make_pass(3, 0, speed=90)],
    ):
        deliver("traffic_passes", passes)
        result_df = custom_rules.car_running_accumulator(
            spark, tmp_path, run, rules=moving_average
        )
    assert sorted(collect_rows(result_df)) == [
        (1, "A-1", 40),
        (2, "A-1", 30),
        (3, "A-1", 60),
    ]


def test_window_function_receives_all_passes_regardless_of_selected_columns(
    spark, tmp_path, deliver
):
    deliver(
        "traffic_passes",
        [
            make_pass(1, 0, car=None, speed=90),
            make_pass(2, 0, speed=10),
            make_pass(3, 0, car="B"),
        ],
    )
    windows_df = custom_rules.window_apply_median(
        spark, tmp_path, columns=("car_id", "monitor_id", "speed")
    )
    assert collect_rows(windows_df) == [(0, 10_000, "001", 3, 50.0)]
