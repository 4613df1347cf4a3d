"""State persisted between micro-batches stays small, and replaying a batch is idempotent."""

from pyspark.sql.functions import col

from kerbstream.operators import measures
from kerbstream.operators.running import with_running_aggregates
from kerbstream.sinks.tables import TableCatalog
from kerbstream.sources.generated import create_literal_df
from kerbstream.storage import SharedPath
from kerbstream.streaming.carry import BatchState
from tests.support import collect_rows, run_in_batches


def test_buffered_row_is_written_once_and_removed_after_release(spark, tmp_path):
    tables = TableCatalog(SharedPath(spark, tmp_path))

    def run_batch(batch_id):
        state = BatchState(tables, batch_id, is_last=False)
        state.advance_to(batch_id - 1)
        released = collect_rows(
            state.release(
                "waiting",
                create_literal_df(spark, [(batch_id,)], "ms bigint"),
                col("ms"),
            )
        )
        state.close()
        return released

    for batch_id in range(6):
        assert (
            run_batch(batch_id)
            == run_batch(batch_id)
            == ([(batch_id - 2,)] if batch_id >= 2 else [])
        )
    assert sorted(collect_rows(tables["waiting"].read())) == [(3,), (4,), (5,)]


def test_batch_writes_state_only_for_updated_keys(spark, tmp_path):
    def process_batch(df, state):
        return with_running_aggregates(
            df, ["key"], ["seq"], {"n": measures.count()}, state
        )

    batches = [[(seq, f"k{seq}") for seq in range(50)], [(50, "k7")], []]
    assert run_in_batches(
        spark, tmp_path, batches, "seq int, key string", process_batch
    )[1] == [(50, "k7", 2)]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "carry/running-n/batch_id=1"))
    ) == [("k7", 2)]


def test_retains_only_state_versions_needed_for_restart(spark, tmp_path):
    tables = TableCatalog(SharedPath(spark, tmp_path))
    for batch_id in range(4):
        BatchState(tables, batch_id, is_last=False).save("open", spark.range(batch_id))
    assert tables["open"].batch_ids() == [2, 3]
    assert BatchState(tables, 3, is_last=False).load("open").count() == 2
