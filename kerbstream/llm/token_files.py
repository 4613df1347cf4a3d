"""Write a corpus as binary files of token ids, and read it back.

A corpus is a directory of shards (see ``token_shards``) with a Parquet table ``manifest`` that lists
them in order. Each task attempt writes shards under unique names, and Spark commits the manifest
rows of only one attempt. Orphaned shards from failed or speculative attempts are therefore never read.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id, xxhash64

from kerbstream.llm import ragged
from kerbstream.llm.documents import doc_id, text_or_empty
from kerbstream.llm.encoder import Encoder
from kerbstream.llm.token_shards import ShardReader, ShardWriter
from kerbstream.llm.udfs import (
    make_batch_builder,
    prepare_session,
    share,
    iter_text_blocks,
)
from kerbstream.session import register_pickle_by_value, compute_task_count
from kerbstream.storage import SharedPath

_MANIFEST_SCHEMA = "part int, number int, name string, n_docs long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_SHARD_DOCS = 2**20
_DOCS_PER_READ = 2**14
_TOKENS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame, output_dir: str, encoder: Encoder, shard_tokens: int = 2**28
) -> DataFrame:
    """Encode ``docs`` into ``output_dir`` in ascending ``doc_id`` order, and return the result of ``read_manifest``.

    Every row is written, and null or empty text is encoded as just the end token. Null ids sort first,
    and ties are broken by text hash. Each task streams one range of ids, and rolls over to a new shard
    once the current one reaches ``shard_tokens``. No document spans two shards.

    The directory must not already contain a corpus, and must be accessible to PyArrow on the executors.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    root = SharedPath(spark, output_dir)
    root.make_folder()
    location = str(root)
    encoder_bc = share(spark, encoder)
    to_batch = make_batch_builder(_MANIFEST_SCHEMA)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches)
        for shard_index, first_block in enumerate(blocks):
            with ShardWriter(location, encoder_bc.value.id_type) as shard:
                for block in chain([first_block], blocks):
                    shard.append(
                        block["doc_id"], *encoder_bc.value.encode(block["text"])
                    )
                    if shard.n_tokens >= shard_tokens or shard.n_docs >= _SHARD_DOCS:
                        break
            sort_key = {
                "part": [TaskContext.get().partitionId()],
                "number": [shard_index],
            }
            yield to_batch(
                {
                    **sort_key,
                    "name": [shard.name],
                    "n_docs": [shard.n_docs],
                    "n_tokens": [shard.n_tokens],
                }
            )

    # The text hash and input partition id let range partitioning split rows with the same id, or the same id and text.
    sort_cols = ["doc_id", "text_hash", "origin"]
    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    keyed = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_docs = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_docs.mapInArrow(write_shards, _MANIFEST_SCHEMA).write.parquet(
        str(root / "manifest")
    )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each shard's ``name``, ``n_docs``, ``n_tokens`` and ``start`` (its token offset in the corpus)."""
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{corpus_dir}/manifest")
    start = F.sum("n_tokens").over(Window.orderBy("part", "number")) - col("n_tokens")
    return shards.select("name", "n_docs", "n_tokens", start.alias("start"))


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    register_pickle_by_value()
    location = str(SharedPath(spark, corpus_dir))
    to_batch = make_batch_builder(_DOCUMENTS_SCHEMA)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from map(
                to_batch,
                _read_shard_documents(
                    ShardReader(f"{location}/{entry['name']}"), entry["start"]
                ),
            )

    return (
        read_manifest(spark, corpus_dir)
        .repartition(compute_task_count(spark))
        .mapInArrow(read_shards, _DOCUMENTS_SCHEMA)
    )


def _read_shard_documents(shard: ShardReader, base_offset: int) -> Iterator[dict]:
    for first in range(0, len(shard), _DOCS_PER_READ):
        boundaries = shard.offsets(first, min(first + _DOCS_PER_READ, len(shard)))
        for block in ragged.block_slices(np.diff(boundaries), _TOKENS_PER_READ):
            offsets = boundaries[block.start : block.stop + 1]
            start = first + block.start
            stop = first + block.stop
            yield {
                "doc_id": shard.doc_ids(start, stop),
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ragged.to_binaries(
                    shard.ids(start, stop).astype("<u4"), offsets - offsets[0]
                ),
            }
