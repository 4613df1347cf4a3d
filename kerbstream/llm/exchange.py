"""Exchange clustering for class bigram models (Martin, Liermann and Ney, 1998).

Each unit moves to the class that maximises the likelihood of the training bigrams. As in Uszkoreit
and Brants (2008), tasks evaluate moves for a subset of the units in parallel, and the class counts are
then recomputed. A step that lowers the likelihood is discarded, and later steps use a smaller subset.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from kerbstream.llm.contexts import unpack_neighbours
from kerbstream.llm.tables import temporary_tables
from kerbstream.session import register_pickle_by_value

_UNITS_PER_BATCH = 256


def run_exchange_clustering(
    contexts: DataFrame, n_units: int, n_classes: int, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units from ``count_contexts`` and return their class assignments and the class bigram counts.

    Each unit must occur equally often in both bigram positions, which holds when texts start and end with the same word.
    """
    register_pickle_by_value()
    with temporary_tables(contexts.sparkSession) as materialise:
        contexts = materialise(contexts)
        classes = np.resize(
            np.arange(n_classes, dtype=np.min_scalar_type(n_classes)), n_units
        )
        counts = _count_class_bigrams(contexts, classes, n_classes)
        n_buckets = 2
        for step in range(n_steps):
            candidates = contexts.where(
                pmod(F.hash("unit", lit(step // n_buckets)), lit(n_buckets))
                == step % n_buckets
            )
            proposed_classes = _propose_moves(candidates, classes, counts)
            proposed_counts = _count_class_bigrams(
                contexts, proposed_classes, n_classes
            )
            if log_likelihood(proposed_counts) >= log_likelihood(counts):
                classes, counts = proposed_classes, proposed_counts
            else:
                n_buckets *= 2
    return classes, counts


def log_likelihood(counts: np.ndarray) -> float:
    """Return the part of the training log-likelihood that depends on the classes."""
    return _x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(axis=1)).sum()


def choose_best_class(
    counts: np.ndarray,
    current: int,
    after: np.ndarray,
    before: np.ndarray,
    n_self_loops: float,
) -> int:
    """Return the best class for a unit in class ``current``. Ties favour the current class.

    ``after`` and ``before`` count the other adjacent units by class. ``n_self_loops`` counts its bigrams with itself.
    """
    return int(
        choose_best_classes(
            counts,
            np.array([current]),
            after[None],
            before[None],
            np.array([n_self_loops]),
        )[0]
    )


def choose_best_classes(
    counts: np.ndarray,
    current: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    n_self_loops: np.ndarray,
) -> np.ndarray:
    """Vectorised ``choose_best_class`` with one row per unit. Each move is evaluated independently."""
    rows = np.arange(len(current))
    is_current = current[:, None] == np.arange(len(counts))
    to_others = after * ~is_current
    from_others = before * ~is_current
    current_row = counts[current] - after
    current_col = counts.T[current] - before

    gains = _row_likelihood_deltas(counts, to_others) + _row_likelihood_deltas(
        counts.T, from_others
    )
    gains += _x_log_x_delta(current_col, after[rows, current, None]) + _x_log_x_delta(
        current_row, before[rows, current, None]
    )
    gains[rows, current] = (
        _x_log_x_delta(current_row, to_others)
        + _x_log_x_delta(current_col, from_others)
    ).sum(axis=1)

    intra_class = after + before + n_self_loops[:, None]
    unit_counts = (after.sum(axis=1) + n_self_loops)[:, None]
    gains += _x_log_x_delta(np.diag(counts) - intra_class * is_current, intra_class)
    gains -= 2 * _x_log_x_delta(
        counts.sum(axis=1) - unit_counts * is_current, unit_counts
    )
    return np.where(
        gains.max(axis=1) > gains[rows, current], gains.argmax(axis=1), current
    )


def _row_likelihood_deltas(counts: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Sum the change in x log x from adding each profile to each row of ``counts``, excluding the diagonal.

    Profiles mostly hold small counts, so each distinct (class, count) pair is computed only once.
    """
    rows, classes = np.divmod(np.flatnonzero(profiles > 0), len(counts))
    pairs = pa.array(
        profiles[rows, classes].astype(np.int64) * len(counts) + classes
    ).dictionary_encode()
    increments, columns = np.divmod(pairs.dictionary.to_numpy(), len(counts))
    deltas = _x_log_x_delta(counts[:, columns], increments)
    deltas[columns, np.arange(len(columns))] = 0
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    totals = np.zeros(profiles.shape)
    totals[rows[starts]] = np.add.reduceat(
        deltas.take(pairs.indices.to_numpy(), axis=1), starts, axis=1
    ).T
    return totals


def _count_class_bigrams(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_classes**2)
        for batch in batches:
            lengths, neighbours, frequencies = unpack_neighbours(batch, "after")
            flat_indices = np.repeat(
                classes[batch["unit"].to_numpy()].astype(np.intp) * n_classes, lengths
            )
            flat_indices += classes.take(neighbours)
            totals += np.bincount(flat_indices, frequencies, len(totals))
        yield pa.record_batch(
            {"place": np.arange(len(totals)), "value": totals.astype(np.int64)}
        )

    counts = np.zeros((n_classes, n_classes))
    partial_counts = contexts.select("unit", "after", "after_counts").mapInArrow(
        count_partition, "place long, value long"
    )
    cells = partial_counts.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    counts.flat[cells["place"].to_numpy()] = cells["value"].to_numpy()
    return counts


def _propose_moves(
    candidates: DataFrame, classes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    def find_batch_moves(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        units = batch["unit"].to_numpy()
        best = classes[units]
        for start in range(0, len(units), _UNITS_PER_BATCH):
            chunk = slice(start, start + _UNITS_PER_BATCH)
            best[chunk] = choose_best_classes(
                counts, *_build_context_profiles(batch[chunk], classes, len(counts))
            )
        has_moved = best != classes[units]
        return units[has_moved], best[has_moved]

    moves = _map_pairs(candidates, find_batch_moves).toArrow()
    proposed_classes = classes.copy()
    proposed_classes[moves["place"].to_numpy()] = moves["value"].to_numpy()
    return proposed_classes


def _build_context_profiles(
    batch: pa.RecordBatch, classes: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return ``current``, ``after``, ``before`` and ``n_self_loops`` for ``choose_best_classes``."""
    units, profiles = batch["unit"].to_numpy(), []
    for side in ("after", "before"):
        lengths, neighbours, frequencies = unpack_neighbours(batch, side)
        flat_indices = np.repeat(np.arange(len(units)) * n_classes, lengths)
        self_loops = np.flatnonzero(neighbours == np.repeat(units, lengths))
        n_self_loops = np.bincount(
            flat_indices[self_loops] // n_classes, frequencies[self_loops], len(units)
        )
        flat_indices += classes.take(neighbours)
        class_counts = np.bincount(
            flat_indices, frequencies, len(units) * n_classes
        ).reshape(-1, n_classes)
        class_counts[np.arange(len(units)), classes[units]] -= n_self_loops
        profiles.append(class_counts)
    return classes[units], *profiles, n_self_loops


def _map_pairs(
    contexts: DataFrame, batch_fn: Callable[[pa.RecordBatch], Iterable]
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [np.asarray(column, np.int64) for column in batch_fn(batch)],
                ["place", "value"],
            )

    return contexts.mapInArrow(process_partition, "place long, value long")


def _x_log_x_delta(values: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(values + increments) - _x_log_x(values)


def _x_log_x(values: np.ndarray) -> np.ndarray:
    logs = np.maximum(values, 1.0)
    return np.multiply(np.log(logs, out=logs), values, out=logs)
