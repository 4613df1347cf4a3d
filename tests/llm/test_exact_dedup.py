import re
from collections import defaultdict

import pytest

from kerbstream.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from kerbstream.llm.fingerprints import BASE, PRIMES
from tests.llm.corpus import documents, min_doc_id, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows

LONG_TEXT = generate_text(5, 400)
ROWS = [
    *make_edge_case_rows(),
    *enumerate(
        [
            LONG_TEXT,
            LONG_TEXT.replace(" ", " \r\n"),
            f"{LONG_TEXT}.",
            f"{LONG_TEXT}!",
            f" {LONG_TEXT}",
            LONG_TEXT.upper(),
        ]
    ),
    (None, LONG_TEXT),
    *((doc_id, "one of many copies") for doc_id in range(100, 160)),
    *((doc_id, f"same length {doc_id}") for doc_id in range(200, 220)),
]


def normalised(text: str | None) -> bytes:
    return re.sub(r"[ \t-\r]+", " ", text or "").encode()


def expected() -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[normalised(text)].append(doc_id)
    return [
        (
            doc_id,
            min_doc_id(doc_ids),
            len(doc_ids),
            i == doc_ids.index(min_doc_id(doc_ids)),
            text,
        )
        for text, doc_ids in ids_by_text.items()
        for i, doc_id in enumerate(doc_ids)
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_bytes": 100, "primes": (3,), "broadcast_bytes": 0}],
    ids=["production", "colliding fingerprints without broadcasts"],
)
def test_groups_duplicates_by_normalised_text(spark, options):
    actual_df = find_exact_duplicates(
        documents(spark, ROWS), {"normalised": lambda text: text}, **options
    )
    assert_same_rows(collect_rows(actual_df), expected())


@pytest.mark.parametrize("chunk_bytes", [7, 4096])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    rows = list(enumerate(["", "é" * 9, LONG_TEXT]))
    actual_df = compute_fingerprints(
        documents(spark, rows), chunk_bytes=chunk_bytes
    ).select("key.doc_id", "fingerprint")

    def compute_expected_fingerprint(data: bytes) -> list[int]:
        return [
            *(
                sum(byte * pow(BASE, i, p) for i, byte in enumerate(data)) % p
                for p in PRIMES
            ),
            len(data),
        ]

    assert dict(collect_rows(actual_df)) == {
        doc_id: compute_expected_fingerprint(normalised(text)) for doc_id, text in rows
    }


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_rows = [
        (doc_id, text)
        for doc_id, _, _, is_canonical, text in expected()
        if is_canonical
    ]
    assert_same_rows(
        [(row.doc_id, normalised(row.text)) for row in deduplicated_df.collect()],
        expected_rows,
    )
