"""Range-partitioning hot keys into ordered slices, so that no task gets all rows of a skewed key.

Hot keys and slice boundaries are estimated from a sample of fixed size per task. The sample only
affects how work is distributed: results are the same for any boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from kerbstream.session import compute_task_count

SLICE_COL = "_slice"
TASK_COL = "_task"

_SAMPLE_PER_TASK = 200
# A key is hot when it alone accounts for at least this fraction of an average task's rows.
_HOT_KEY_TASK_FRACTION = 0.25


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for the rows of hot keys. Without keys, all rows are treated as one hot key."""

    keys: Sequence[str]
    order: Sequence[str]
    count: int
    hot_hashes: Sequence[int] = ()
    cuts_json: str = "[]"

    @cached_property
    def is_hot(self) -> Column:
        return _key_hash(self.keys).isin(list(self.hot_hashes))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, which increases with the sort order for hot keys and is 0 for all others."""
        if not self.hot_hashes:
            return df.withColumn(SLICE_COL, lit(0))
        boundaries = sort_array(
            from_json(lit(self.cuts_json), ArrayType(df.select(*self.order).schema))
        )
        sort_key = when(self.is_hot, struct(*self.order))
        df = df.withColumns(
            {SLICE_COL: lit(0), "_cuts": boundaries, "_place": sort_key}
        )
        # Binary search over the boundaries, with one projection per step.
        for power in reversed(range((self.count - 1).bit_length())):
            candidate_slice = f"{SLICE_COL} + {2**power}"
            df = df.withColumn(
                SLICE_COL,
                expr(
                    f"if(_place >= get(_cuts, {candidate_slice} - 1), {candidate_slice}, {SLICE_COL})"
                ),
            )
        return df.drop("_cuts", "_place")

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Add ``_task`` and repartition by it. Each slice of a key goes to a different partition."""
        partition_id = pmod(
            shiftright(_key_hash(self.keys), 1) + col(SLICE_COL), lit(self.count)
        )
        return sliced_df.withColumn(TASK_COL, partition_id).repartitionById(
            self.count, TASK_COL
        )


def plan_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicePlan:
    """Find the hot keys of ``df``, at most four per task, and boundaries that split rows evenly by ``order_by``."""
    n_rows = df.count()
    n_tasks = compute_task_count(df.sparkSession, n_rows)
    if n_rows == 0 or n_tasks == 1:
        return SlicePlan(keys, order_by, n_tasks)
    # In the sorted sample, a hash is hot if it appears again this many positions later.
    hot_key_offset = f"int(size(hashes) * {_HOT_KEY_TASK_FRACTION} / {n_tasks})"
    hot_hashes, boundaries_json = (
        df.sample(fraction=min(1.0, n_tasks * _SAMPLE_PER_TASK / n_rows), seed=1)
        .select(_key_hash(keys).alias("hash"), struct(*order_by).alias("place"))
        .selectExpr(
            "sort_array(collect_list(hash)) AS hashes",
            "sort_array(collect_list(place)) AS places",
        )
        .selectExpr(
            f"array_distinct(filter(hashes, (hash, i) -> hash = get(hashes, i + {hot_key_offset})))",
            f"to_json(transform(sequence(1, {n_tasks - 1}), i -> get(places, int(i / {n_tasks} * size(places)))))",
        )
        .first()
    )
    return SlicePlan(keys, order_by, n_tasks, hot_hashes, boundaries_json)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.hash(*keys) if keys else lit(0)
