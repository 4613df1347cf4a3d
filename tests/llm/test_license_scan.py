import random
import re

import pyarrow as pa
import pytest

from kerbstream.llm.license_scan import LicenseScanner
from kerbstream.llm.license_templates import TEMPLATES, Template
from kerbstream.llm.minhash import (
    collision_probability,
    least_similarity,
    rows_per_band,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows

SCANNER = LicenseScanner()


def test_scan_returns_licenses_and_most_restrictive_category_per_row(spark):
    cases = {
        "RELEASED under\nthe mit  license!": (["MIT"], "permissive"),
        "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non-commercial"),
        "This work is licensed under the GNU General Public License, version 3.": (
            ["GPL-3.0"],
            "copyleft",
        ),
        f"{generate_text(1, 400_000)} All rights reserved": (
            ["All-Rights-Reserved"],
            "proprietary",
        ),
        "Licensed under CC BY-SA 4.0. Code released under the MIT License.": (
            ["CC-BY-SA-4.0", "MIT"],
            "copyleft",
        ),
        "The rights of all are reserved under the license of the MIT campus": (
            [],
            None,
        ),
    }
    result_df = SCANNER.scan(
        documents(spark, [*enumerate(cases), *make_edge_case_rows()])
    ).drop("matches")
    unmatched_rows = [(doc_id, [], None) for doc_id, _ in make_edge_case_rows()]
    assert_same_rows(
        collect_rows(result_df),
        [
            *((doc_id, *expected) for doc_id, expected in enumerate(cases.values())),
            *unmatched_rows,
        ],
    )


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_template_matches_with_correct_span_at_every_alignment(template):
    texts = [
        f"{generate_text(seed, seed, 'bb')} {template.text} {generate_text(seed, seed % 3 * 9)}"
        for seed in range(12)
    ]
    for text, (match,) in zip(texts, SCANNER.scan_block(pa.array(texts))):
        assert (match["license"], match["containment"]) == (template.license, 1)
        assert text.encode()[match["start"] : match["end"]].decode() == template.text


def test_reworded_copies_match_iff_exact_containment_meets_threshold():
    template = max(TEMPLATES, key=lambda template: len(template.text))
    words = re.findall(r"\w+", template.text.lower())
    shingles = set(zip(words, words[1:], words[2:]))
    texts = []
    containments = []
    for seed in range(400):
        changed_indices = random.Random(seed).sample(range(len(words)), 1 + seed % 5)
        variant = [
            "other" if i in changed_indices else word for i, word in enumerate(words)
        ]
        texts.append(
            f"{generate_text(seed, seed % 17)} {' '.join(variant)} {generate_text(seed, 20)}"
        )
        containments.append(
            len(shingles & set(zip(variant, variant[1:], variant[2:]))) / len(shingles)
        )
    results = LicenseScanner([template]).scan_block(pa.array(texts))
    assert [[match["containment"] for match in matches] for matches in results] == [
        [c] * (c >= 0.8) for c in containments
    ]


# These notices are synthetic test data.
LICENSE_TEXT_VARIANTS = {
    "Licensed under the Apache License 2.0": "Apache-2.0",
    "Licensed under the terms of the MIT License": "MIT",
    "Licensed under MIT License": "MIT",
    "Released under an MIT licence": "MIT",
    "Distributed under the terms of the Apache Software License 2.0": "Apache-2.0",
    "Licensed under the terms of the GNU General Public License v. 3": "GPL-3.0",
    "Licensed under GNU Lesser General Public License": "LGPL",
    "Licensed under a CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
    "This is free and unencumbered code released into the public domain": "Unlicense",
    "All rights are reserved": "All-Rights-Reserved",
    "Licensed under the Zlib License": None,
    "Licensed under the Apache License 1.0": None,
    "Licensed under CC BY-ND 4.0": None,
    "Licensed under CC BY-SA 3.0": None,
    "Released under the MIT dome": None,
    "All rights not reserved": None,
}


@pytest.mark.parametrize(("notice", "license"), LICENSE_TEXT_VARIANTS.items())
def test_short_notice_tolerates_word_edits_outside_license_name(notice, license):
    texts = [
        f"{generate_text(seed, seed, 'bb')} {notice} {generate_text(seed, seed % 3 * 9)}"
        for seed in range(12)
    ]
    for text, matches in zip(texts, SCANNER.scan_block(pa.array(texts))):
        actual = [
            (match["license"], text.encode()[match["start"] : match["end"]].decode())
            for match in matches
        ]
        assert actual == ([(license, notice)] if license else [])


def test_does_not_match_scattered_fragments_or_across_documents():
    texts = [
        f"Released under the {generate_text(1, 30)} under the MIT License",
        "All",
        "rights reserved",
    ]
    assert SCANNER.scan_block(pa.array(texts)) == [[], [], []]


def test_reports_every_occurrence_of_a_notice():
    (matches,) = SCANNER.scan_block(pa.array(["All rights reserved. " * 2000]))
    assert [match["start"] for match in matches] == list(range(0, 21 * 2000, 21))


def test_lsh_bands_meet_target_recall_for_any_template_length():
    for n_shingles in range(1, 300):
        similarity = least_similarity(n_shingles, -(-4 * n_shingles // 5))
        assert (
            collision_probability(similarity, rows_per_band(similarity, 0.999)) >= 0.999
        )
    with pytest.raises(ValueError, match="recall"):
        LicenseScanner(recall=1 - 1e-9)
    with pytest.raises(ValueError, match="at least 3 words"):
        LicenseScanner([Template("X", "permissive", "too short")])
