import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstream.llm.jaccard_join import JaccardJoin
from kerbstream.llm.shingle_sets import compute_shingle_stats
from kerbstream.llm.tables import store
from kerbstream.llm.tiles import build_bitmaps, intersection_size, overlap_bounds
from tests.llm.corpus import (
    ascii_lower,
    documents,
    min_doc_id,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_rows


def apply_random_edits(base_words: list[str], seed: int, n_edits: int) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(base_words)), n_edits))
    return " ".join(
        f"edit{seed % 7}" if i in edit_positions else word
        for i, word in enumerate(base_words)
    )


def make_distinct_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


TEXTS = [
    # Jaccard similarities at and just below 3/4, for both subsets and partially overlapping sets.
    *(
        make_distinct_words(start, count)
        for start, count in [
            (0, 7),
            (0, 8),
            (100, 78),
            (100, 104),
            (300, 11),
            (301, 11),
        ]
    ),
    # A transitive chain of near-duplicates whose first and last documents share no shingles.
    *(make_distinct_words(1000 + 5 * step, 50) for step in range(14)),
    *(apply_random_edits(words(1, 90), seed, seed % 5) for seed in range(90)),
    *(
        apply_random_edits(words(size, size), seed, 1 + seed % 3)
        for size in (6, 20, 45, 70, 140)
        for seed in range(5)
    ),
    *(
        f"{generate_text(9, 60)} {generate_text(seed, seed % 25, 'bb')}"
        for seed in range(40)
    ),
    *[
        "Few  WORDS",
        "few words",
        "few words more",
        "la " * 9,
        "la " * 50,
        generate_text(1, 29_000),
    ],
]
ROWS = [
    *make_edge_case_rows(),
    *zip(random.Random(0).sample(range(1000), len(TEXTS)), TEXTS),
]


def build_shingle_sets(width: int) -> list[frozenset]:
    tokenized_docs = [ascii_lower(text).encode().split() for _, text in ROWS]
    return [
        frozenset(zip(*(tokens[offset:] for offset in range(min(width, len(tokens))))))
        for tokens in tokenized_docs
    ]


def expected(
    width: int = 5, threshold_percent: int = 75
) -> tuple[list[tuple], list[int | None]]:
    """Return the expected rows and each connected component's minimum ID, using an all-pairs comparison."""
    shingle_sets, labels = build_shingle_sets(width), list(range(len(ROWS)))
    for a, b in combinations(range(len(ROWS)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_ids = {
        label: min_doc_id(
            row[0] for row, row_label in zip(ROWS, labels) if row_label == label
        )
        for label in labels
    }
    rows = [
        (row[0], len(shingles), min_ids[label], labels.count(label))
        for row, shingles, label in zip(ROWS, shingle_sets, labels)
    ]
    return rows, list(min_ids.values())


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_sets=3),
        JaccardJoin(width=2, percent=90, block_sets=8, broadcast_bytes=0),
    ],
    ids=["production", "tiny blocks", "other settings without broadcasts"],
)
def test_connected_components_match_brute_force(spark, join):
    assert_same_rows(
        collect_rows(join.components(documents(spark, ROWS))),
        expected(join.width, join.percent)[0],
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    shingle_sets = build_shingle_sets(5)
    canonical_ids = {
        shingles: min_doc_id(
            row[0] for row, other in zip(ROWS, shingle_sets) if other == shingles
        )
        for shingles in shingle_sets
        if shingles
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(canonical_ids, 2)
        if (n := len(a & b)) and 7 * n >= 3 * (len(a) + len(b))
    ]
    pairs_df, members_df = JaccardJoin(block_sets=8).pairs(documents(spark, ROWS))
    assert_same_rows(
        collect_rows(pairs_df),
        [
            (*sorted([canonical_ids[a], canonical_ids[b]]), len(a & b) / len(a | b))
            for a, b in similar_pairs
        ],
    )
    assert_same_rows(
        collect_rows(members_df),
        [
            (row[0], canonical_ids.get(shingles, row[0]))
            for row, shingles in zip(ROWS, shingle_sets)
        ],
    )


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = JaccardJoin().drop_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")),
        [(doc_id,) for doc_id in expected()[1]],
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"bucket_bytes": 30_000, "fan_out": 3}],
    ids=["one level", "three levels"],
)
def test_shingle_stats_count_shingles_shared_with_other_rows(spark, options):
    shingle_sets = build_shingle_sets(5)
    id_counts = Counter(doc_id for doc_id, _ in ROWS)
    doc_freqs = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    expected_counts = {
        row[0]: sum(doc_freqs[shingle] > 1 for shingle in shingles)
        for row, shingles in zip(ROWS, shingle_sets)
        if id_counts[row[0]] == 1
    }
    stats_df = compute_shingle_stats(documents(spark, ROWS), 5, 2**20, store, **options)
    assert (
        expected_counts.items()
        <= dict(collect_rows(stats_df.select("key.doc_id", "n_shared"))).items()
    )


@settings(deadline=None)
@given(*[st.sets(st.integers(-300, 300), min_size=1)] * 2)
def test_bitmap_bound_never_underestimates_overlap(first, second):
    sorted_arrays = [np.array(sorted(elements)) for elements in (first, second)]
    sizes = np.array([len(first), len(second)])
    signatures = build_bitmaps(np.concatenate(sorted_arrays), sizes)
    assert (
        overlap_bounds(signatures[0], signatures[1:], sizes.sum())
        >= intersection_size(*sorted_arrays)
        == len(first & second)
    )


@pytest.mark.parametrize("size", [40, 20_000])
def test_bitmap_filter_prunes_unrelated_sets_of_any_size(size):
    hashes = np.random.default_rng(0).integers(2**62, size=2 * size)
    signatures = build_bitmaps(hashes, np.array([size, size]))
    assert overlap_bounds(signatures[0], signatures[1:], 2 * size) < 6 / 7 * size
