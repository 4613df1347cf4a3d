"""Scalability tests: hot keys are distributed across tasks and query plans stay efficient."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from kerbstream.operators import measures
from kerbstream.operators.accumulators import accumulate
from kerbstream.operators.running import with_running_aggregates
from kerbstream.operators.slicing import SLICE_COL, SlicePlan, plan_slices
from kerbstream.operators.time_windows import TimeWindows
from kerbstream.plans import (
    custom_rules,
    disorder,
    orders,
    routes,
    speed,
    speed_sql,
    words,
)
from kerbstream.plans.inputs import read_pass_table
from kerbstream.sinks.files import export_hash_partitioned
from kerbstream.streaming.job import Run
from tests.support import make_pass, assert_matches_sql, get_query_plan, collect_rows

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Skewed data: 90% of rows share a key, 90% share a speed, and nearly all ``seq`` values lie in a narrow range."""
    return spark.range(N_ROWS).selectExpr(
        "if(id < 10, id - 1000000000000L, id) AS seq",
        "if(id % 10 = 0, string(id), 'hot') AS key",
        "if(id % 10 = 1, id % 200, 50) AS speed",
    )


def get_max_group_fraction(df, group_col):
    return df.groupBy(group_col).count().agg(F.max("count")).first()[0] / N_ROWS


@pytest.mark.parametrize(
    ("keys", "order"), [(["key"], ["seq"]), ([], ["seq"]), (["key"], ["speed", "seq"])]
)
def test_running_aggregates_distribute_hot_key_evenly(spark, skewed, keys, order):
    counts_df = with_running_aggregates(skewed, keys, order, {"n": measures.count()})
    assert (
        get_max_group_fraction(counts_df, spark_partition_id())
        < 1.25 / spark.sparkContext.defaultParallelism
    )


def test_export_distributes_hot_key_across_files(spark, skewed, tmp_path):
    exported_df = export_hash_partitioned(skewed, "key", 5, str(tmp_path / "out"))
    assert (
        get_max_group_fraction(exported_df, "_metadata.file_path")
        < 1.25 / spark.sparkContext.defaultParallelism
    )


def test_running_aggregate_without_hot_keys_shuffles_once(skewed):
    assert plan_slices(skewed, ["seq"], ["speed"]).hot_hashes == []
    assert (
        get_query_plan(
            with_running_aggregates(skewed, ["seq"], ["speed"], {"n": measures.count()})
        ).count("Exchange")
        == 1
    )


def test_projection_count_stays_low_with_thousands_of_slices(spark):
    boundaries_json = (
        "[" + ",".join(f'{{"id": {10 * i}}}' for i in range(1, 4000)) + "]"
    )
    sliced_df = SlicePlan([], ["id"], 4000, [0], boundaries_json).assign(
        spark.range(40_000)
    )
    assert collect_rows(sliced_df.selectExpr(f"every({SLICE_COL} = id div 10)")) == [
        (True,)
    ]
    assert get_query_plan(sliced_df).count("Project") <= 13


def test_sliding_average_prunes_columns_and_explodes_after_last_shuffle(spark, odd_dir):
    passes_df = read_pass_table(spark, odd_dir, "arrived_at", "car_id", "speed")
    averages_df = speed.sliding_avg_speed(
        passes_df, TimeWindows("30 minutes", "10 seconds")
    )
    plan = get_query_plan(averages_df)
    assert (
        "PushedFilters: [IsNotNull(arrived_at), IsNotNull(car_id), IsNotNull(speed)]"
        in plan
    )
    assert "ReadSchema: struct<arrived_at:timestamp,car_id:string,speed:int>" in plan
    assert plan.rindex("explode(sequence") < plan.index("Exchange")
    assert_matches_sql(averages_df, speed_sql.CAR_SLIDING_AVG_SPEED, odd_dir)


def test_sliding_ranking_stores_all_rows_in_under_two_bits_per_row(
    spark, tmp_path, deliver
):
    # The licence plates are synthetic.
    randrange = random.Random(3).randrange
    passes = [
        make_pass(
            seq, seq / 100, car=f"{randrange(16**8):08X}", speed=randrange(60, 70)
        )
        for seq in range(10_000)
    ]
    deliver("traffic_passes", passes)
    speed.sliding_speed_ranking(spark, tmp_path, Run(str(tmp_path / "out")))

    stored_df = spark.read.parquet(str(tmp_path / "out/main"))
    assert stored_df.count() == 360 * len(passes)
    passes_by_speed = sorted(passes, key=lambda row: row[-1])
    expected = [
        (rank, car_id, speed_kmh)
        for rank, (*_, car_id, _, speed_kmh) in enumerate(passes_by_speed, 1)
    ]
    assert (
        sorted(
            collect_rows(
                stored_df.where("window_start_ms = 0").select(
                    "speed_rank", "car_id", "speed"
                )
            )
        )
        == expected
    )
    assert stored_df.where(col("car_id") == expected[0][1]).count() == 360
    n_bytes = sum(
        path.stat().st_size for path in (tmp_path / "out").rglob("*") if path.is_file()
    )
    assert n_bytes * 8 < 2 * 360 * len(passes)


@pytest.mark.parametrize(
    "job",
    [
        words.word_count_batch,
        routes.car_trips,
        orders.payment_reconciliation,
        speed.speed_flow_model,
        disorder.watermark_delay_profile,
        custom_rules.monitor_custom_aggregate,
        custom_rules.car_ordered_fold,
    ],
)
def test_batch_jobs_run_in_jvm_with_partial_aggregation(spark, odd_dir, job):
    plan = get_query_plan(job(spark, odd_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert "partial_" in plan


def test_default_running_accumulator_runs_in_jvm(skewed):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_query_plan(accumulate(skewed, "key", "seq", "speed", custom_rules.MEAN)),
    )
