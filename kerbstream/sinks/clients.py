"""Write to external stores using one Python client connection per task."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from kerbstream.operators.tasks import map_with_resource
from kerbstream.sinks.tables import force_evaluation


def send_batches(
    df: DataFrame,
    connect: Callable[[], Any],
    send: Callable[[Any, pa.RecordBatch], None],
) -> None:
    """Call ``send(connection, batch)`` for each Arrow batch of ``df``. Connections are closed even on failure."""

    def send_and_count(connection: Any, batch: pa.RecordBatch) -> pa.RecordBatch:
        send(connection, batch)
        return pa.record_batch({"n_sent": [batch.num_rows]})

    force_evaluation(map_with_resource(df, connect, send_and_count, "n_sent bigint"))
