"""Detection of benchmark contamination in training documents, using only Spark's built-in functions.

Uses winnowing (Schleimer, Wilkerson and Aiken, 2003): the minimum of each run of consecutive k-gram
hashes is selected as a fingerprint. A passage that covers a whole run gets the same fingerprint
regardless of its position, so joining both sides on fingerprint finds every shared passage of that
length. Each candidate match is then extended to the surrounding words and verified by comparing text.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbstream.llm.documents import ascii_lower, row_key, text_or_empty
from kerbstream.llm.tables import broadcast_if_small, store, temporary_tables
from kerbstream.operators.lookups import BROADCAST_BYTES, Lookup

WINDOW_WORDS = 10
GRAM_WORDS = 5

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Texts are winnowed in overlapping segments to keep rows small. The low bits of a k-gram's hash
# store its position in the segment, which also breaks ties consistently on both sides of the join.
_SEGMENT_WORDS = 1024


@dataclass(frozen=True)
class Winnowing:
    """Finds every shared passage of at least ``guarantee`` words, using k-grams of ``gram`` words."""

    guarantee: int
    gram: int

    def gram_hashes(self) -> dict[str, Column]:
        """Combine the word ``hashes`` into k-gram hashes for the runs at ``start`` and ``start - 1``."""

        def hash_at(offset: int) -> Column:
            word_hashes = ", ".join(
                f"get(hashes, start + {offset + i})" for i in range(self.gram)
            )
            return expr(
                f"(xxhash64({word_hashes}) & -{_SEGMENT_WORDS}) + (start + {offset})"
            )

        return {
            self._column(offset): hash_at(offset) for offset in range(-1, self._run)
        }

    def least(self, shift: int = 0) -> Column:
        """Return the fingerprint of the run at ``start + shift``: the minimum of its ``gram_hashes``."""
        run_hashes = [col(self._column(shift + offset)) for offset in range(self._run)]
        return F.least(*run_hashes) if len(run_hashes) > 1 else run_hashes[0]

    def new_fingerprint(self) -> Column:
        """Return the fingerprint of the run at ``start``, or null if out of bounds or equal to the previous one."""
        in_bounds = col("start").between(0, size("words") - self.guarantee)
        return when(
            in_bounds & ((col("start") == 0) | (self.least() != self.least(-1))),
            self.least(),
        )

    def _column(self, offset: int) -> str:
        return f"gram_{self.gram}_{offset + 1}"

    @property
    def _run(self) -> int:
        return self.guarantee - self.gram + 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for every row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window`` consecutive words of a benchmark item (``item_id``, ``text``), or all words
    of a shorter item. A word is a hit if it falls within a match of any window. ``spans`` are the
    maximal runs of hits, as zero-based ``start`` and ``end`` (exclusive) word offsets, and
    ``item_ids`` are the sorted ids of the items with a matching window.

    Null and empty texts have no words in either input. Rows with the same ``item_id`` are one item.
    An item with a null id produces hits but is not listed. ``gram`` affects only performance, not results.
    """
    word_counts, hits = _search(docs, benchmark, window, gram, broadcast_bytes)
    enriched = Lookup(hits, "key", "hit", broadcast_bytes, keep=lambda df: df).enrich(
        word_counts, "key", "hit"
    )
    positions = coalesce("hit.places", array())
    return enriched.select(
        "key.doc_id",
        col("n_words").cast("long"),
        size(positions).cast("long").alias("n_hit"),
        coalesce("hit.item_ids", array()).alias("item_ids"),
        _positions_to_spans(positions).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` reports no hits, preserving all columns."""
    _, hits = _search(docs, benchmark, window, GRAM_WORDS, broadcast_bytes)
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(hits.select("key"), broadcast_bytes), "key", "anti"
    ).select("row.*")


def _search(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Scan ``docs`` once. Return every row's ``key`` and ``n_words``, and the ``hit`` for each contaminated key."""
    if not 0 < window <= _SEGMENT_WORDS // 2 or gram < 1:
        raise ValueError(
            f"window must be from 1 to {_SEGMENT_WORDS // 2} words, and gram at least 1"
        )
    with temporary_tables(docs.sparkSession) as materialize:
        items = materialize(
            _split_into_segments(benchmark, col("item_id"), window).withColumn(
                "guarantee", _guarantee_threshold(window)
            )
        )
        guarantees = {window, *items.agg(collect_set("guarantee")).first()[0]}
        schemes = [
            Winnowing(guarantee, min(gram, guarantee))
            for guarantee in sorted(guarantees)
        ]
        windows = materialize(
            reduce(
                DataFrame.union,
                (_fingerprint_windows(items, scheme, window) for scheme in schemes),
            )
        )

        anchors = windows.groupBy("fingerprint").agg(
            collect_set(struct("before", "length")).alias("reaches")
        )
        anchors = broadcast_if_small(materialize(anchors), broadcast_bytes)
        candidates = store(
            _find_candidate_windows(
                _split_into_segments(docs, row_key(), window), schemes, anchors, window
            )
        )

        passage_items = windows.groupBy("passage").agg(
            collect_set("item_id").alias("item_ids")
        )
        passages = candidates.where("passage IS NOT NULL")
        enriched = Lookup(
            passage_items, "passage", "item_ids", broadcast_bytes, materialize
        ).enrich(passages, "passage", "item_ids")
        hits = store(_aggregate_hits(enriched.where("item_ids IS NOT NULL")))
    return candidates.where("passage IS NULL").select("key", "n_words"), hits


def _split_into_segments(texts: DataFrame, key: Column, window: int) -> DataFrame:
    """Split each text into one or more word segments, overlapping so that every window fits within a segment."""
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    offsets = sequence(
        lit(0), greatest(size("all") - window, lit(0)), lit(_SEGMENT_WORDS - window + 1)
    )
    return (
        texts.select(key.alias("key"), words.alias("all"))
        .withColumn("base", explode(offsets))
        .selectExpr(
            "key",
            "size(all) AS n_words",
            "base",
            f"slice(all, base + 1, {_SEGMENT_WORDS}) AS words",
        )
        .withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    )


def _guarantee_threshold(window: int) -> Column:
    """Return an item's guarantee threshold. Short items round down to a power of two to limit the scheme count."""
    power_of_two = F.pow(2, F.length(F.bin("n_words")) - 1).cast("int")
    return when(col("n_words") >= window, window).when(col("n_words") > 0, power_of_two)


def _fingerprint_windows(items: DataFrame, scheme: Winnowing, window: int) -> DataFrame:
    """Return each window's ``passage``, ``fingerprint`` and the selected k-gram's word offset (``before``)."""
    start = col("start")
    length = F.least("n_words", lit(window))
    starts = explode(sequence(lit(0), size("words") - length))
    runs = items.where(col("guarantee") == scheme.guarantee).withColumn("start", starts)
    return runs.withColumns(scheme.gram_hashes()).select(
        col("key").alias("item_id"),
        _unpack_hash(scheme.least()).alias("fingerprint"),
        (_unpack_position(scheme.least()) - start).alias("before"),
        length.alias("length"),
        _extract_passage(start, length).alias("passage"),
    )


def _find_candidate_windows(
    segments: DataFrame, schemes: list[Winnowing], anchors: DataFrame, window: int
) -> DataFrame:
    """Return the ``passage`` and ``start`` of every candidate window around a matching fingerprint.

    A sentinel row with start -1 and a null passage preserves each document through the join. These
    steps avoid higher-order functions so that codegen compiles them into one loop over a segment's words.
    """
    min_start = when(col("base") == 0, -1).otherwise(0)
    runs = segments.withColumn("start", explode(sequence(min_start, size("words") - 1)))
    hashed = runs.withColumns(
        {
            name: hashes
            for scheme in schemes
            for name, hashes in scheme.gram_hashes().items()
        }
    )
    fingerprints = posexplode(
        array(*(scheme.new_fingerprint() for scheme in schemes))
    ).alias("scheme", "chosen")
    fingerprinted = hashed.select("*", fingerprints).where(
        "chosen IS NOT NULL OR (start < 0 AND scheme = 0)"
    )

    # Keep only the words near each fingerprint, since the join requires a shuffle if the benchmark is very large.
    slice_start = greatest(_unpack_position(col("chosen")) - window + 1, lit(0))
    trimmed = fingerprinted.withColumn(
        "words", F.slice("words", slice_start + 1, 2 * window - 1)
    )
    joined = trimmed.join(
        anchors, _unpack_hash(col("chosen")) == col("fingerprint"), "left"
    )
    candidates = joined.where("chosen IS NULL OR reaches IS NOT NULL").select(
        "*", inline_outer("reaches")
    )
    start = _unpack_position(col("chosen")) - col("before")
    length = col("length")
    in_bounds = candidates.where(
        isnull("chosen") | (start - slice_start).between(0, size("words") - length)
    )
    passage = _extract_passage(start - slice_start, length).alias("passage")
    return in_bounds.select(
        "key", "n_words", (col("base") + start).alias("start"), length, passage
    )


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    """Collect hit positions and item ids per document. These are bounded by document length and benchmark size."""
    aggregated = (
        matches.withColumn("item_id", explode_outer("item_ids"))
        .groupBy("key")
        .agg(
            collect_set(struct("start", "length")).alias("windows"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    positions = flatten(
        transform(
            "windows", lambda span: sequence(span.start, span.start + span.length - 1)
        )
    )
    hit = struct(
        sort_array(array_distinct(positions)).alias("places"),
        sort_array("item_ids").alias("item_ids"),
    )
    return aggregated.select("key", hit.alias("hit"))


def _positions_to_spans(positions: Column) -> Column:
    first_positions = F.filter(
        positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
    )
    last_positions = F.filter(
        positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        first_positions,
        last_positions,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _extract_passage(start: Column, length: Column) -> Column:
    return array_join(F.slice("words", start + 1, length), " ")


def _unpack_hash(packed_hash: Column) -> Column:
    return shiftright(packed_hash, _SEGMENT_WORDS.bit_length() - 1)


def _unpack_position(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND(_SEGMENT_WORDS - 1).cast("int")
