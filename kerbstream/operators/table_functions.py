"""User-defined table functions that expand a value, or a whole window, into zero or more rows."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct, udf
from pyspark.sql.types import ArrayType, StructType

from kerbstream.operators import measures
from kerbstream.operators.time_windows import END, WINDOW_START_COL, TimeWindows
from kerbstream.session import register_pickle_by_value
from kerbstream.streaming.carry import FULL_TABLE_STATE, BatchState


@dataclass(frozen=True)
class TableFunction:
    """A function that maps argument columns to an array of structs, together with its result schema."""

    result_schema: str
    rule: Callable[..., Column]

    @classmethod
    def from_python(
        cls, result_schema: str, func: Callable[..., Iterable[tuple]]
    ) -> "TableFunction":
        """Wrap a Python generator of tuples in a UDF, for logic that can't be written as column expressions."""
        register_pickle_by_value()
        array_udf = udf(
            lambda *args: list(func(*args)),
            f"array<struct<{result_schema}>>",
            useArrow=True,
        )
        return cls(result_schema, array_udf)

    def __call__(self, *args: Column) -> Column:
        """Return a generator column for ``select`` that emits the function's rows, cast to ``result_schema``."""
        return inline(
            self.rule(*args).cast(ArrayType(StructType.fromDDL(self.result_schema)))
        )


def apply_to_windows(
    spans: DataFrame,
    windows: TimeWindows,
    key: str,
    columns: Sequence[str],
    table_function: TableFunction,
    state: BatchState = FULL_TABLE_STATE,
) -> DataFrame:
    """Call ``table_function(key, start_ms, end_ms, rows)`` for each closed window and key.

    ``rows`` holds all of the window's rows as a sorted array of ``struct(*columns, n)``, where ``n``
    counts identical rows. Its size depends on the cardinality of ``columns``, not the key's row count.
    """
    counts_df = windows.aggregate(
        spans, list(dict.fromkeys([key, *columns])), {"n": measures.count()}, state
    )
    grouped_df = counts_df.groupBy(WINDOW_START_COL, END, key).agg(
        sort_array(collect_list(struct(*columns, "n"))).alias("rows")
    )
    return grouped_df.select(
        WINDOW_START_COL,
        END,
        key,
        table_function(*map(col, (key, WINDOW_START_COL, END, "rows"))),
    )
