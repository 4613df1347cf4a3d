"""Medians, linear regressions and frequent items, each partially aggregated before any shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    greatest,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    spark_partition_id,
    sqrt,
    when,
)

from kerbstream.session import compute_task_count

# A frequent-items sketch stays within its error bound if it tracks _TRACKED_PER_ERROR / error items.
_TRACKED_PER_ERROR = 4


def mean_and_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's ``n``, ``mean`` and exact ``median``. Only distinct values are sorted."""
    key_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(key_window.orderBy(value_col)),
                "all": F.sum("count").over(key_window),
            }
        )
    )
    count_below = col("up_to") - col("count")
    is_middle = (2 * count_below <= col("all")) & (col("all") <= 2 * col("up_to"))
    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("n"),
        (F.sum(col(value_col) * col("count")) / F.sum("count")).alias("mean"),
        avg(when(is_middle, col(value_col))).alias("median"),
    )


def fit_linear_regressions(
    points: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` by least squares for each key whose ``x`` varies.

    Also returns ``n_points`` and ``rmse``, the root mean squared error.
    """
    slope = regr_slope(y, x)
    sum_squared_errors = greatest(regr_syy(y, x) - slope * regr_sxy(y, x), lit(0.0))
    return (
        points.groupBy(*keys)
        .agg(
            count("*").alias("n_points"),
            regr_intercept(y, x).alias("intercept"),
            slope.alias("slope"),
            sqrt(sum_squared_errors / count("*")).alias("rmse"),
            (F.min(x) < F.max(x)).alias("x_varies"),
        )
        .where("x_varies")
        .drop("x_varies")
    )


def find_frequent_items(
    df: DataFrame, item_col: str, rare_share: float, frequent_share: float
) -> DataFrame:
    """Find the frequent values of ``item_col`` in a single pass with bounded memory.

    Returns every value whose relative frequency is at least ``frequent_share``, and none below
    ``rare_share``. The error in ``estimate`` is at most half the difference between the two thresholds,
    multiplied by ``total``, the exact row count.
    """
    if not 0 < rare_share < frequent_share <= 1:
        raise ValueError("the shares must satisfy 0 < rare_share < frequent_share <= 1")
    error_bound = (frequent_share - rare_share) / 2
    top_k = math.ceil(1 / rare_share)
    max_items_tracked = max(top_k, math.ceil(_TRACKED_PER_ERROR / error_bound))
    # Merge sketches in two stages, so that no single task merges a sketch from every input partition.
    sketches = df.groupBy(
        spark_partition_id() % math.isqrt(compute_task_count(df.sparkSession) * 8)
    ).agg(
        call_function(
            "approx_top_k_accumulate", col(item_col), lit(max_items_tracked)
        ).alias("sketch"),
        count("*").alias("total"),
    )
    # Spark can't combine zero sketches; grouping by a constant makes empty input return no rows instead.
    merged_sketch = sketches.groupBy(lit("all")).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return merged_sketch.select(
        inline(top_items).alias(item_col, "estimate"), "total"
    ).where(col("estimate") >= (rare_share + error_bound) * col("total"))
