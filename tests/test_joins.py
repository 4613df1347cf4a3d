"""Check lookups and graph algorithms against plain Python, using both broadcast and shuffle joins."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr, timestamp_micros

from kerbstream.operators.as_of import lookup_as_of
from kerbstream.operators.graphs import find_connected_components, compute_hop_distances
from kerbstream.operators.lookups import BROADCAST_BYTES, Lookup, semi_join_keys
from kerbstream.sources.generated import create_literal_df
from tests.support import (
    assert_same_rows,
    flat,
    get_query_plan,
    collect_rows,
    run_in_batches,
)

parametrize_join_strategies = pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffle"]
)

_pick = random.Random(7).choice
_KEYS = ["hot"] * 30 + [None] * 10 + [f"k{n}" for n in range(20)]
FACT_ROWS = [(row_id, _pick(_KEYS)) for row_id in range(200)]
LOOKUP_ENTRIES = {"hot": "H", "k1": "one", "k2": "", "unused": "U"}


@parametrize_join_strategies
def test_lookup(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup = Lookup(
        create_literal_df(session, LOOKUP_ENTRIES.items(), "k string, v string"),
        "k",
        "v",
        broadcast_bytes,
    )
    enriched_df = lookup.enrich(
        create_literal_df(session, FACT_ROWS, "id int, key string"),
        "key",
        "value",
        "none",
    )
    assert ("Broadcast" in get_query_plan(enriched_df)) == (broadcast_bytes > 0)
    assert_same_rows(
        collect_rows(enriched_df),
        [(*fact, LOOKUP_ENTRIES.get(fact[1], "none")) for fact in FACT_ROWS],
    )


@parametrize_join_strategies
def test_semi_join_keys(spark, broadcast_bytes):
    keys_df = create_literal_df(
        spark, [("hot",), ("hot",), ("k3",), (None,)], "plate string"
    )
    matched_df = semi_join_keys(
        create_literal_df(spark, FACT_ROWS, "id int, key string"),
        "key",
        keys_df,
        broadcast_bytes,
    )
    assert_same_rows(
        collect_rows(matched_df),
        [fact for fact in FACT_ROWS if fact[1] in ("hot", "k3")],
    )


@parametrize_join_strategies
def test_lookup_as_of(spark, tmp_path, broadcast_bytes):
    rows = [
        (n, key, n // 4 * 500, n % 3 == 0, None if n % 7 == 0 else f"v{n}")
        for n, key in FACT_ROWS
    ]

    def get_expected_value(key, micros):
        prior_values = [
            row[4]
            for row in rows
            if row[3] and key and row[1] == key and row[2] <= micros and row[4]
        ]
        return prior_values[-1] if prior_values else "none"

    def process_batch(df, state):
        timestamped_df = df.withColumn("at", timestamp_micros("micros"))
        return lookup_as_of(
            timestamped_df.where("NOT is_update").select("id", "key", "at"),
            timestamped_df.where("is_update"),
            "key",
            "value",
            fact_time="at",
            fact_id="id",
            update_order=["at", "id"],
            default="none",
            carry=state,
            broadcast_bytes=broadcast_bytes,
        ).select("id", "value")

    schema = "id int, key string, micros bigint, is_update boolean, value string"
    batches = [rows[:60], rows[60:140], rows[140:]]
    batch_outputs = run_in_batches(
        spark, tmp_path, batches, schema, process_batch, expr("micros div 1000")
    )
    assert_same_rows(
        flat(batch_outputs),
        [(row[0], get_expected_value(*row[1:3])) for row in rows if not row[3]],
    )


@parametrize_join_strategies
def test_lookup_as_of_with_many_versions_of_one_key(spark, broadcast_bytes):
    def make_events_df(start, step):
        return spark.range(start, 2_000, step).selectExpr(
            "id", "'hot' AS key", "timestamp_micros(id) AS at"
        )

    result_df = lookup_as_of(
        make_events_df(0, 1),
        make_events_df(3, 3).withColumnRenamed("id", "value"),
        "key",
        "value",
        fact_time="at",
        fact_id="id",
        update_order=["at"],
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        collect_rows(result_df.select("id", "value")),
        [(n, n - n % 3 or None) for n in range(2_000)],
    )


def test_hop_distances_use_shortest_directed_path(spark):
    edges_df = create_literal_df(
        spark, [*pairwise("xabbcdea"), ("a", "c")], "s string, t string"
    )
    assert dict(collect_rows(compute_hop_distances(edges_df, "a"))) == {
        "a": 0,
        "b": 1,
        "c": 1,
        "d": 2,
        "e": 3,
    }
    assert collect_rows(compute_hop_distances(edges_df, "nowhere")) == [("nowhere", 0)]


@parametrize_join_strategies
def test_connected_components_of_long_chain_star_and_self_loop(spark, broadcast_bytes):
    components = [random.Random(8).sample(range(300), 300), range(1000, 1100), [5000]]
    edges = [
        *pairwise(components[0]),
        *((1050, leaf) for leaf in components[1]),
        (5000, 5000),
    ]
    result_df = find_connected_components(
        create_literal_df(spark, edges, "a int, b int"), broadcast_bytes
    )
    assert_same_rows(
        collect_rows(result_df),
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )
