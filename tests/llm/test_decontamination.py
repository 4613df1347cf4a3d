import random
import re
from itertools import groupby

import pytest

from kerbstream.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_rows

ITEM = words(7, 30, "bb")
LONG_ITEM = words(8, 2100, "cc")
RNG = random.Random(0)
# A two-word vocabulary produces many hash ties and coincidental matches.
TWO_WORD_VOCAB_TEXTS = [" ".join(RNG.choices("pq", k=40)) for _ in range(25)]
ITEMS = [
    (1, " ".join(ITEM)),
    (1, "a second text of the same item that is long enough"),
    (2, " ".join(ITEM[5:20])),
    (3, " ".join(LONG_ITEM)),
    *(
        (10 + size, " ".join(f"s{size}w{i}" for i in range(size)))
        for size in (1, 3, 7, 9)
    ),
    *enumerate([None, "", "?!", "é", "o " * 12, *TWO_WORD_VOCAB_TEXTS[:3]], 20),
    (None, "an item without an id"),
]
PASSAGES = [
    *(
        " ".join(ITEM[start : start + size])
        for start in range(0, 20, 3)
        for size in (9, 10, 11)
    ),
    ",\n".join(ITEM).upper(),
    " ".join([*ITEM[:14], "changed", *ITEM[15:]]),
    *(" ".join(LONG_ITEM[start : start + 10]) for start in (1010, 1015, 1020, 2090)),
    *(
        f"{generate_text(1, prefix_length)} {' '.join(ITEM[:10])}"
        for prefix_length in (1014, 1015, 1016, 1023, 2030)
    ),
    *(f"{text} and again {text}" for _, text in ITEMS[4:] if text),
    "s9w0 s9w1 s9w2 s9w3 s9w4 s9w5 s9w6 s9w7 cut",
    *TWO_WORD_VOCAB_TEXTS,
]
ROWS = [
    *make_edge_case_rows(),
    *enumerate(PASSAGES),
    (1, PASSAGES[1]),
    (1, "a clean text with the same id"),
    (None, PASSAGES[2]),
]


def tokenize_text(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", ascii_lower(text)))


def brute_force_contamination(
    doc_id: int | None, text: str | None, ngram_index: dict[tuple, set]
) -> tuple:
    tokens = tokenize_text(text)
    matched_positions = set()
    item_ids = set()
    for size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(tokens) - size + 1):
            if (ngram := tokens[start : start + size]) in ngram_index:
                matched_positions.update(range(start, start + size))
                item_ids.update(ngram_index[ngram])
    spans = [
        list(span)
        for is_match, span in groupby(
            range(len(tokens)), matched_positions.__contains__
        )
        if is_match
    ]
    return (
        doc_id,
        len(tokens),
        len(matched_positions),
        sorted(item_ids - {None}),
        [(span[0], span[-1] + 1) for span in spans],
    )


def expected(ngram_size: int = 10) -> list[tuple]:
    ngram_index = {}
    for item_id, tokens in ((item_id, tokenize_text(text)) for item_id, text in ITEMS):
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + ngram_size], set()).add(
                item_id
            )
    return [
        brute_force_contamination(doc_id, text, ngram_index) for doc_id, text in ROWS
    ]


@pytest.fixture
def benchmark_items(spark):
    return documents(spark, ITEMS, "item_id long, text string")


@pytest.mark.parametrize(
    "options", [{}, {"window": 6, "gram": 2, "broadcast_bytes": 0}]
)
def test_finds_all_benchmark_ngram_occurrences(spark, benchmark_items, options):
    actual_df = find_contamination(documents(spark, ROWS), benchmark_items, **options)
    assert_same_rows(collect_rows(actual_df), expected(options.get("window", 10)))


def test_drops_only_contaminated_rows(spark, benchmark_items):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, benchmark_items)
    assert clean_df.dtypes == docs_df.dtypes
    expected_rows = [
        row for row, (_, _, n_matched, _, _) in zip(ROWS, expected()) if not n_matched
    ]
    assert_same_rows(collect_rows(clean_df.select("doc_id", "text")), expected_rows)
