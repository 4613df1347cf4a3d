"""Mergeable aggregates, which let a group be split and its partial results combined later."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    last,
    lit,
    max_by,
    struct,
    when,
)


@dataclass(frozen=True, eq=False)
class Measure:
    """A per-row value and the aggregate function that merges values or partial results. Nulls are ignored."""

    value: Column
    merge: Callable[[Column], Column]
    needs_order: bool = False
    includes_current: bool = True

    def before(self) -> "Measure":
        """Exclude the current row from a running aggregate. The first row of each key then gets null."""
        return replace(self, includes_current=False)


def count() -> Measure:
    return total(lit(1))


def total(value: Column | str) -> Measure:
    return Measure(_column(value), F.sum)


def least(value: Column | str) -> Measure:
    return Measure(_column(value), F.min)


def maximum(value: Column | str) -> Measure:
    return Measure(_column(value), F.max)


def latest(value: Column | str) -> Measure:
    """Return a measure for the last non-null value. Requires an operator that orders its rows."""
    return Measure(
        _column(value), lambda column: last(column, ignorenulls=True), needs_order=True
    )


def values(measures: Mapping[str, Measure]) -> dict[str, Column]:
    """Return each measure's input column, keyed by measure name."""
    return {name: measure.value for name, measure in measures.items()}


def merge_aggregates(
    measures: Mapping[str, Measure], order_by: Sequence[str] = ()
) -> list[Column]:
    """Return the ``groupBy`` aggregates that merge the columns produced by :func:`values`."""

    def build_merge_expr(column: Column, measure: Measure) -> Column:
        if not measure.needs_order:
            return measure.merge(column)
        if not order_by:
            raise ValueError("latest() needs an operator that orders its rows")
        sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
        return coalesce(
            max_by(column, when(column.isNotNull(), sort_key)), any_value(column, True)
        )

    return [
        build_merge_expr(col(name), measure).alias(name)
        for name, measure in measures.items()
    ]


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
