"""Corpus vocabulary, word counts, and the mapping from words to clustering units.

Every frequent word gets its own unit, with no upper limit. Rare and unseen words are hashed by suffix
into a fixed number of units. Tasks look up the most frequent words in a size-bounded lexicon.
Frequent words that don't fit are stored in an overflow table, which is joined to the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    xxhash64,
)

from kerbstream.llm import ragged
from kerbstream.llm.documents import text_or_empty
from kerbstream.llm.strings import StringIndex, Strings
from kerbstream.llm.tables import broadcast_if_small, store
from kerbstream.llm.udfs import map_blocks

_SUFFIX_BYTES = 3
# Words below this count have too few neighbours to be clustered individually.
_FREQUENT_COUNT = 10


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded, ASCII-lowercased words of a block of texts. Each text ends with an empty token."""

    distinct: pa.BinaryArray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        block = Strings.of(texts).lower()
        words, offsets = block.words()
        starts, ends = (
            np.insert(positions, offsets[1:], block.ends)
            for positions in (words.starts, words.ends)
        )
        encoded = Strings(block.data, starts, ends).to_arrow().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.intp),
            offsets + np.arange(len(offsets)),
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``word`` (UTF-8 bytes), including the empty end-of-text token."""

    def count_block(block: pa.RecordBatch) -> Iterator[dict]:
        tokens = Tokens.of(block["text"])
        yield {"word": tokens.distinct, "count": np.bincount(tokens.numbers)}

    block_counts = map_blocks(
        docs.select(text_or_empty()), count_block, "word binary, count long"
    )
    return block_counts.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, sorted by descending ``counts``. The first ``n_frequent`` each have their own unit."""

    index: StringIndex
    counts: np.ndarray
    n_frequent: int
    n_endings: int

    @classmethod
    def of(
        cls, vocabulary: DataFrame, n_suffix_buckets: int, max_bytes: int
    ) -> "Lexicon":
        """Collect the most frequent words from ``count_words`` that fit in ``max_bytes``, checking the size first."""
        # One row per distinct count, so at most sqrt(2n) rows for n tokens.
        sizes = vocabulary.groupBy("count").agg(
            F.sum(octet_length("word") + 24).alias("bytes")
        )
        cumulative_sizes = sizes.withColumn(
            "bytes", F.sum("bytes").over(Window.orderBy(desc("count")))
        )
        min_count = (
            cumulative_sizes.where(col("bytes") <= max_bytes)
            .agg(F.min("count"))
            .first()[0]
        )
        top_words = vocabulary.where(col("count") >= lit(min_count)).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        index = StringIndex()
        counts = top_words["count"].to_numpy()
        index.add(top_words["word"].combine_chunks().cast(pa.binary()))
        return cls(
            index,
            counts,
            int(np.count_nonzero(counts >= _FREQUENT_COUNT)),
            n_suffix_buckets,
        )

    @property
    def n_units(self) -> int:
        return self.n_frequent + self.n_endings

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. Words not in the lexicon have count 0. See also ``look_up_all``."""
        ranks = self.index.find(words)
        strings = Strings.of(words)
        suffixes = Strings(
            strings.data,
            np.maximum(strings.starts, strings.ends - _SUFFIX_BYTES),
            strings.ends,
        )
        suffix_units = self.n_frequent + (suffixes.hashes() % self.n_endings).astype(
            np.int64
        )
        counts = np.zeros(len(words), np.int64)
        counts[ranks >= 0] = self.counts[ranks[ranks >= 0]]
        return (
            np.where((ranks >= 0) & (ranks < self.n_frequent), ranks, suffix_units),
            counts,
        )


@dataclass(frozen=True)
class Overflow:
    """A table of ``word``, ``count`` and ``unit`` for the ``n_words`` frequent words that don't fit in the lexicon."""

    table: DataFrame
    n_words: int

    @classmethod
    def of(cls, vocabulary: DataFrame, lexicon: Lexicon) -> "Overflow":
        """Assign consecutive unit ids in ascending word order, starting after the lexicon's units."""
        words = vocabulary.where(is_overflow_word(lexicon))
        if words.isEmpty():
            return cls(words.withColumn("unit", lit(None).cast("long")), 0)
        # The upper bits of the id hold the partition id, and the lower 33 hold the row number within the partition.
        ordered = store(
            words.orderBy("word").withColumn("id", monotonically_increasing_id())
        )
        ordered = ordered.withColumn("part", shiftright("id", 33))
        partition_stats = ordered.groupBy("part").agg(
            count("*").alias("size"), F.max("id").alias("last_id")
        )
        last_unit = lexicon.n_units - 1 + F.sum("size").over(Window.orderBy("part"))
        id_offsets = partition_stats.select(
            "part", (last_unit - col("last_id")).alias("shift")
        )
        table = store(
            ordered.join(broadcast(id_offsets), "part").selectExpr(
                "word", "count", "id + shift AS unit"
            )
        )
        return cls(table, table.count())

    def attach(self, texts: DataFrame, lexicon: Broadcast) -> DataFrame:
        """Add an ``overflow`` column with the entries for the words in each ``text``. No-op if the table is empty."""
        if not self.n_words:
            return texts

        def find_missing_words(block: pa.RecordBatch) -> Iterator[dict]:
            tokens = Tokens.of(block["text"])
            is_missing = (lexicon.value.index.find(tokens.distinct) < 0)[tokens.numbers]
            pairs = np.unique(
                (ragged.row_indices(np.diff(tokens.offsets)) << 32 | tokens.numbers)[
                    is_missing
                ]
            )
            yield {
                "digest": block["digest"].take(pairs >> 32),
                "word": tokens.distinct.take(pairs & 0xFFFFFFFF),
            }

        # Hash collisions on the join key are harmless: entries are looked up by word, so extra ones go unused.
        keyed = texts.withColumn("digest", xxhash64("text"))
        missing = map_blocks(
            keyed.select("digest", "text"),
            find_missing_words,
            "digest long, word binary",
        )
        matched = missing.join(broadcast_if_small(self.table), "word").distinct()
        entries = matched.groupBy("digest").agg(
            collect_list(struct("word", "count", "unit")).alias("overflow")
        )
        return keyed.join(entries.hint("merge"), "digest", "left").drop("digest")


def is_overflow_word(lexicon: Lexicon) -> Column:
    """Return a predicate on ``count`` that selects frequent words missing from the lexicon."""
    is_frequent = col("count") >= _FREQUENT_COUNT
    return (
        is_frequent & (col("count") < int(lexicon.counts[-1]))
        if len(lexicon.counts)
        else is_frequent
    )


def look_up_all(
    words: pa.BinaryArray, lexicon: Lexicon, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Extend ``Lexicon.look_up`` with the entries that ``Overflow.attach`` added to the words' source block."""
    units, counts = lexicon.look_up(words)
    if "overflow" in block.schema.names:
        entries = block["overflow"].flatten()
        indices = pc.index_in(words, entries.field("word"))
        matched = entries.take(indices.drop_null())
        is_matched = indices.is_valid().to_numpy(zero_copy_only=False)
        units[is_matched], counts[is_matched] = (
            matched.field("unit").to_numpy(),
            matched.field("count").to_numpy(),
        )
    return units, counts
