"""Graph algorithms implemented as iterative joins. Each iteration is checkpointed, so executor loss costs only one."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, xxhash64

from kerbstream.operators.lookups import BROADCAST_BYTES, Materialiser, Lookup
from kerbstream.storage import cut_lineage


def compute_hop_distances(edges: DataFrame, origin: str) -> DataFrame:
    """Return each ``node`` reachable from ``origin`` over directed ``(source, target)`` edges, with its minimum ``hops``."""
    edges = cut_lineage(edges.toDF("source", "target").distinct())
    visited = edges.sparkSession.sql("SELECT ? AS node, 0 AS hops", [origin])
    for hops in count():
        frontier = visited.where(col("hops") == hops)
        if frontier.isEmpty():
            return visited
        outgoing_edges = edges.join(frontier, col("source") == col("node"), "semi")
        neighbours = outgoing_edges.select(
            col("target").alias("node"), lit(hops + 1).alias("hops")
        )
        visited = cut_lineage(
            visited.unionByName(neighbours)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"))
        )


def find_connected_components(
    edges: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Label each ``node`` of undirected ``(a, b)`` edges with its component's ``group_id`` (minimum node) and ``group_size``."""
    node_roots = find_component_roots(edges, broadcast_bytes).entries("node", "root")
    summary = struct(F.min("node").alias("group_id"), F.count("*").alias("group_size"))
    components = Lookup(
        node_roots.groupBy("root").agg(summary.alias("group")),
        "root",
        "group",
        broadcast_bytes,
    )
    return components.enrich(node_roots, "root", "group").select("node", "group.*")


def find_component_roots(
    edges: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
    keep: Materialiser = cut_lineage,
) -> Lookup:
    """Map every node of undirected ``(a, b)`` edges to the root node of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020) until no edges remain. Every node merges into a node with a lower hash up to two
    hops away, with a new hash seed in each iteration. A star or a clique takes one iteration, and any
    other graph, even a long chain, shrinks by a constant factor per iteration.
    """
    edges = keep(_deduplicate_undirected_edges(edges.toDF("a", "b")))
    contractions: list[Lookup] = []
    while not contractions or not edges.isEmpty():
        seed = len(contractions)
        min_neighbours = Lookup(
            _find_min_hash_neighbours(edges, seed),
            "node",
            "near",
            broadcast_bytes,
            keep,
        )
        two_hops = min_neighbours.enrich(
            min_neighbours.entries("node", "near"), "near", "far"
        )
        leaders = two_hops.withColumn(
            "leader",
            least(_hash_sort_key("near", seed), _hash_sort_key("far", seed))["node"],
        )
        contraction = Lookup(leaders, "node", "leader", broadcast_bytes, keep)
        contractions.append(contraction)
        contracted_edges = contraction.enrich(
            contraction.enrich(edges, "a", "new_a"), "b", "new_b"
        ).select("new_a", "new_b")
        edges = keep(
            _deduplicate_undirected_edges(contracted_edges.toDF("a", "b")).where(
                col("a") != col("b")
            )
        )

    # Unwind the contractions in reverse order, assigning each node its leader's root.
    roots = contractions.pop()
    while contractions:
        node_roots = roots.enrich(
            contractions.pop().entries("node", "leader"),
            "leader",
            "root",
            col("leader"),
        )
        roots = Lookup(node_roots, "node", "root", broadcast_bytes, keep)
    return roots


def _deduplicate_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    bidirectional_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    return bidirectional_edges.groupBy("node").agg(
        F.min(_hash_sort_key("other", seed))["node"].alias("near")
    )


def _hash_sort_key(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
    )
