"""Correcting pattern matches when events arrive late.

On-time events are processed incrementally. A late event triggers a replay of all stored events for
its key, and the differences are emitted as new matches or retractions. A job can therefore use a short
watermark delay and still converge on the results of a fully ordered input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbstream.operators.patterns import KEY, TIME
from kerbstream.streaming.carry import BatchState

_SIGN_COL = "_sign"


def match_with_retractions(
    events: DataFrame,
    match_pattern: Callable[[DataFrame], DataFrame],
    state: BatchState,
) -> tuple[DataFrame, DataFrame | None]:
    """Apply a ``patterns`` operator, which must use the same ``state``. Return new matches and any retractions."""
    state.extend("events", [KEY], events)
    late_keys = events.where(col(TIME) < lit(state.passed)).select(KEY).distinct()
    if state.passed is None or state.cache(late_keys).isEmpty():
        matches = state.cache_for_saving(match_pattern(events))
        state.extend("results", [KEY], matches.withColumn(_SIGN_COL, lit(1)))
        return matches, None

    # Events at or after the frontier are still buffered by the pattern operator, so they are not replayed.
    replay_events = state.history("events", [KEY], late_keys).where(
        col(TIME) < state.passed
    )
    state.forget(late_keys)
    matches = match_pattern(events.unionByName(replay_events))
    negated_prior_matches = state.history("results", [KEY], late_keys).withColumn(
        _SIGN_COL, -col(_SIGN_COL)
    )
    grouped_matches = (
        matches.withColumn(_SIGN_COL, lit(1))
        .unionByName(negated_prior_matches)
        .groupBy(matches.columns)
    )
    changes = state.cache(
        grouped_matches.agg(F.sum(_SIGN_COL).cast("int").alias(_SIGN_COL)).where(
            col(_SIGN_COL) != 0
        )
    )
    state.extend("results", [KEY], changes)
    return changes.where(col(_SIGN_COL) > 0).drop(_SIGN_COL), changes.where(
        col(_SIGN_COL) < 0
    ).drop(_SIGN_COL)
