"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles, with no false negatives.

Sets are compared in tiles: bounded groups of sets from two adjacent size bands, in which bitmaps
bound each overlap before any exact intersection (see ``tiles``). Tiling a whole band would take
quadratic time, so lossless filters first select the candidates:

1. Identical sets are deduplicated, and sets with too little corpus overlap are pruned (``shingle_sets``).
2. Two similar sets must share one of their rarest shingles, early enough to still reach the required
   overlap (the prefix and positional filters of Xiao et al., 2008). Each (shingle, band) bucket
   selects a pivot, and all sets with the same pivot form a neighbourhood.
3. Each neighbourhood is split into blocks, and each block forms a tile with the pivot. Block pairs are
   compared only if their sets remain unconnected, so a large near-duplicate cluster takes linear time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbstream.llm import ragged
from kerbstream.llm.documents import deduplicate_by_group, with_duplicate_groups
from kerbstream.llm.shingle_sets import (
    SET_KEY_FIELD,
    select_texts_with_owner,
    compute_set_keys,
    compute_shingle_sets,
    compute_shingle_stats,
)
from kerbstream.llm.tables import broadcast_if_small, store, temporary_tables
from kerbstream.llm.tiles import LINKS_SCHEMA, find_links_in_tiles
from kerbstream.llm.udfs import map_blocks
from kerbstream.operators.graphs import find_component_roots
from kerbstream.operators.lookups import (
    BROADCAST_BYTES,
    Materialiser,
    Lookup,
    semi_join_keys,
)

# Shingles in at most this many sets rank as equally rare, which keeps the frequency table small.
_RARE_THRESHOLD = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width``
    words is a single shingle. A null or blank text has no shingles and matches nothing, not even a
    duplicate of its own row. Shingles are compared as 64-bit hashes.

    A block holds about ``block_sets`` sets, or fewer if they exceed ``block_shingles``. These two
    settings and ``broadcast_bytes`` affect performance only, never the result.
    """

    width: int = 5
    percent: int = 75
    block_sets: int = 256
    block_shingles: int = 2**19
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

        ``component_id`` is the smallest id in the row's connected component. It is null only if every
        id in the component is null. Rows with the same id are linked only if their texts are similar.
        """
        return self._grouped(docs).selectExpr(
            "key.doc_id",
            "n_shingles",
            "leader.doc_id AS component_id",
            "group_size AS component_size",
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row per connected component, the one with the smallest id, with all its columns."""
        return deduplicate_by_group(docs, self._grouped(docs), self.broadcast_bytes)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and the mapping from rows to sets.

        The pairs have ``first_id``, ``second_id`` and ``similarity``. The mapping has ``doc_id`` and
        ``set_id``, the smallest id with an identical set, which identifies the set in the pairs.
        Unlike ``components``, the output grows quadratically with the size of a near-duplicate cluster.
        """
        with temporary_tables(docs.sparkSession) as materialise:
            stats, sets, members = self._gather(docs, materialise)
            set_groups = with_duplicate_groups(
                stats, "set_key", self.broadcast_bytes
            ).withColumn("set_id", col("leader.doc_id"))
            set_ids = (
                set_groups.select("set_key", "set_id").distinct().join(sets, "set_key")
            )
            id_lookup = self._lookup(set_ids, "id", "set_id", materialise)
            multi_block = members.where("n_blocks > 1").withColumn("label", col("id"))
            cross_block_tiles = _assign_block_pair_tiles(
                multi_block, _hash_to_block(col("n_blocks")), col("n_blocks")
            )
            matches = self._compare(
                sets,
                _assign_pivot_tiles(members).union(cross_block_tiles),
                materialise,
                spanning=False,
            )
            links = materialise(
                matches.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
                ).distinct()
            )
            pair_ids = array_sort(array("a", "b"))
            links = id_lookup.enrich(
                id_lookup.enrich(links, "a", "a"), "b", "b"
            ).select(pair_ids[0], pair_ids[1], "similarity")
            return store(
                links.toDF("first_id", "second_id", "similarity")
            ), set_groups.select("key.doc_id", "set_id")

    def _grouped(self, docs: DataFrame) -> DataFrame:
        with temporary_tables(docs.sparkSession) as materialise:
            stats, sets, members = self._gather(docs, materialise)
            labels = self._lookup(
                self._label(sets, members, materialise), "set_key", "label", store
            )
        return with_duplicate_groups(
            labels.enrich(stats, "set_key", "label"), "label", self.broadcast_bytes
        )

    def _gather(
        self, docs: DataFrame, materialise: Materialiser
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return per-row shingle statistics, the candidate sets, and their neighbourhoods with ``n_blocks``."""
        stats = compute_shingle_stats(
            docs, self.width, self.broadcast_bytes, materialise
        )
        sets = materialise(self._contending_sets(docs, stats, materialise))
        members = materialise(self._neighbourhoods(sets, materialise))
        block_counts = members.groupBy("pivot").agg(
            self._blocks_for(F.sum("weight")).alias("n_blocks")
        )
        block_count_lookup = self._lookup(
            block_counts.where("n_blocks > 1"), "pivot", "n_blocks", materialise
        )
        return (
            stats,
            sets,
            block_count_lookup.enrich(members, "pivot", "n_blocks", lit(1)),
        )

    def _contending_sets(
        self, docs: DataFrame, stats: DataFrame, materialise: Materialiser
    ) -> DataFrame:
        """Read one document per distinct set with enough shared shingles, and assign each set an id."""
        candidates = stats.where(
            f"n_shingles > 0 AND 100 * n_shared >= {self.percent} * n_shingles"
        )
        owners = candidates.groupBy("set_key").agg(F.min("owner")).drop("set_key")
        texts = semi_join_keys(
            select_texts_with_owner(docs).drop("key"),
            "owner",
            owners,
            self.broadcast_bytes,
            materialise,
        )

        def build_sets(block: pa.RecordBatch) -> Iterator[dict]:
            hashes, offsets = compute_shingle_sets(block["text"], self.width)
            yield {
                "set_key": compute_set_keys(hashes, offsets),
                "size": np.diff(offsets),
                "shingles": ragged.to_lists(hashes, offsets),
            }

        sets = map_blocks(
            texts, build_sets, f"{SET_KEY_FIELD}, size long, shingles array<long>"
        )
        return (
            sets.where("size > 0")
            .dropDuplicates(["set_key"])
            .withColumn("id", monotonically_increasing_id())
        )

    def _prefixes(self, sets: DataFrame, materialise: Materialiser) -> DataFrame:
        """Return each set's rarest shingles. ``reach`` caps the size of a set that first matches at that shingle."""
        elements = sets.select("id", "size", explode("shingles").alias("shingle"))
        frequent = (
            elements.groupBy("shingle").count().where(col("count") > _RARE_THRESHOLD)
        )
        with_counts = self._lookup(frequent, "shingle", "count", materialise).enrich(
            elements, "shingle", "count"
        )
        position = (
            row_number().over(Window.partitionBy("id").orderBy("count", "shingle")) - 1
        )
        size = col("size")
        remaining = col("size") - col("position")
        max_match_size = floor(remaining * (100 + self.percent) / self.percent) - size
        prefixes = with_counts.withColumn("position", position).where(
            100 * remaining >= self.percent * size
        )
        return prefixes.select(
            "id", "size", "shingle", "position", max_match_size.alias("reach")
        )

    def _neighbourhoods(self, sets: DataFrame, materialise: Materialiser) -> DataFrame:
        """Return the ``id`` and ``weight`` of the sets assigned to each ``pivot``.

        A pair shares a bucket in the size band of its smaller set. The pivot is the set with the fewest
        rarer shingles, which in a near-duplicate cluster is the one most similar to all the others.
        """
        # Bands are slightly wider than the maximum size ratio, so rounding can't put a pair two bands apart.
        band = floor(log(100 / self.percent + 0.001, "size"))
        bucket_keys = posexplode(
            array(xxhash64("shingle", band), xxhash64("shingle", band - 1))
        )
        postings = materialise(
            self._prefixes(sets, materialise)
            .select("*", bucket_keys.alias("step_down", "meeting"))
            .drop("shingle")
        )
        smaller_by_bucket = postings.where("step_down = 0 AND reach >= size").groupBy(
            "meeting"
        )
        summary = expr(
            "struct(min_by(id, struct(position, id)) AS pivot, min(size) AS size, max(reach) AS reach)"
        )
        bucket_lookup = self._lookup(
            smaller_by_bucket.agg(summary.alias("met")), "meeting", "met", materialise
        )
        candidates = bucket_lookup.enrich(postings, "meeting", "met").where(
            "reach >= met.size AND size <= met.reach"
        )
        weight = greatest("size", lit(self.block_shingles // self.block_sets))
        return (
            candidates.where("id != met.pivot")
            .select("met.pivot", "id", weight.alias("weight"))
            .distinct()
        )

    def _label(
        self, sets: DataFrame, members: DataFrame, materialise: Materialiser
    ) -> DataFrame:
        """Assign each ``set_key`` the ``label`` of its connected component."""
        intra_block_roots = self._connect(
            sets, _assign_pivot_tiles(members), materialise
        )
        labelled = intra_block_roots.enrich(
            sets.select("set_key", "id"), "id", "label", col("id")
        )

        multi_block = materialise(
            intra_block_roots.enrich(
                members.where("n_blocks > 1"), "id", "label", col("id")
            )
        )
        if multi_block.isEmpty():
            return labelled
        cross_block_roots = self._connect(
            sets, self._tiles_across_blocks(multi_block, materialise), materialise
        )
        return cross_block_roots.enrich(labelled, "label", "label", col("label"))

    def _tiles_across_blocks(
        self, members: DataFrame, materialise: Materialiser
    ) -> DataFrame:
        """Pair the blocks outside a neighbourhood's largest component with each other and with the blocks inside it."""
        component_weights = members.groupBy("pivot", "label").agg(
            F.sum("weight").alias("weight")
        )
        layout = struct(
            max_by("label", struct("weight", "label")).alias("main"),
            self._blocks_for(F.max("weight")).alias("n_main"),
            self._blocks_for(F.sum("weight") - F.max("weight")).alias("n_other"),
        )
        layouts = self._lookup(
            component_weights.groupBy("pivot").agg(layout.alias("layout")),
            "pivot",
            "layout",
            materialise,
        )
        is_main = expr("label = layout.main")
        n_main = col("layout.n_main")
        n_other = col("layout.n_other")
        block = when(is_main, n_other + _hash_to_block(n_main)).otherwise(
            _hash_to_block(n_other)
        )
        multi_component = layouts.enrich(members, "pivot", "layout").where(n_other > 0)
        return _assign_block_pair_tiles(
            multi_component, block, when(is_main, n_other).otherwise(n_other + n_main)
        )

    def _connect(
        self, sets: DataFrame, assignments: DataFrame, materialise: Materialiser
    ) -> Lookup:
        """Map labels that are linked within any tile to their connected component's root."""
        links = self._compare(sets, assignments, materialise, spanning=True)
        return find_component_roots(
            links.select("a", "b"), self.broadcast_bytes, materialise
        )

    def _compare(
        self,
        sets: DataFrame,
        assignments: DataFrame,
        materialise: Materialiser,
        spanning: bool,
    ) -> DataFrame:
        """Find links among the sets assigned to the same ``tile``, starting from its pivot."""
        tiled_sets = sets.join(
            broadcast_if_small(materialise(assignments), self.broadcast_bytes), "id"
        )
        is_not_pivot = col("id") != col("tile")[0]
        members = sort_array(
            collect_list(struct(is_not_pivot, "id", "label", "shingles"))
        )
        tiles = (
            tiled_sets.repartition("tile")
            .groupBy("tile")
            .agg(members.alias("members"))
            .select("members")
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                find_links_in_tiles(batch["members"], self.percent, spanning)
                for batch in batches
            )

        return tiles.mapInArrow(process_partition, LINKS_SCHEMA)

    def _blocks_for(self, weight: Column) -> Column:
        return ceil(weight / self.block_shingles)

    def _lookup(
        self, entries: DataFrame, key: str, value: str, materialise: Materialiser
    ) -> Lookup:
        return Lookup(entries, key, value, self.broadcast_bytes, materialise)


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    tile = array("pivot", _hash_to_block(col("n_blocks")))
    assignments = members.select(
        tile.alias("tile"), explode(array("id", "pivot")).alias("id")
    ).distinct()
    return assignments.withColumn("label", col("id"))


def _assign_block_pair_tiles(
    members: DataFrame, block: Column, n_paired_blocks: Column
) -> DataFrame:
    """Assign each member to the tiles that pair its ``block`` with the first ``n_paired_blocks`` blocks."""
    paired = members.withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
    tile = array("pivot", least(block, "other"), greatest(block, "other"))
    return paired.select(tile.alias("tile"), "id", "label")


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "id"), n_blocks)
