"""Licence notice detection anywhere in a text, tolerant of minor rewording.

MinHash LSH retrieves candidate templates for each window of the text (see ``minhash``). Each
candidate is verified by counting its shingles in the text around the window. Short templates are
also matched word by word (see ``short_notices``).
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_intersect, get, lit, sort_array

from kerbstream.llm.documents import doc_id, text_or_empty
from kerbstream.llm.license_templates import CATEGORIES, TEMPLATES, Template
from kerbstream.llm.minhash import WINDOW, WindowIndex
from kerbstream.llm.short_notices import ShortNotice, normalise_words
from kerbstream.llm.strings import LETTER_OR_DIGIT, Strings, shingles
from kerbstream.llm.udfs import text_udf

SHINGLE_WORDS = 3

_MATCHES_SCHEMA = "array<struct<license: string, category: string, containment: double, start: long, end: long>>"


@dataclass(frozen=True)
class _Match:
    """A shingle span, ``first`` to ``last`` inclusive, containing ``n_found`` of a template's shingles or words."""

    containment: float
    n_found: int
    template: int
    first: int
    last: int
    by_words: bool = False


class _ShingledBlock:
    """Shingle hashes and offsets for a block of texts."""

    def __init__(self, texts: pa.Array):
        self._texts = Strings.of(texts).lower()
        self._words, self.word_offsets = self._texts.words(LETTER_OR_DIGIT)
        self.word_hashes = self._words.hashes()
        self.hashes, self.offsets = shingles(
            self.word_hashes, self.word_offsets, SHINGLE_WORDS
        )

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def around(
        self, word_hash: np.uint64, radius: int
    ) -> Iterator[tuple[int, int, str]]:
        """Yield (text index, first word position, passage) for the ``radius`` words either side of each occurrence."""
        positions = np.flatnonzero(self.word_hashes == word_hash)
        for position, text_idx in zip(
            positions,
            (np.searchsorted(self.word_offsets, positions, "right") - 1).tolist(),
        ):
            text_start, text_end = self.word_offsets[text_idx : text_idx + 2]
            first = max(text_start, position - radius)
            last = min(text_end - 1, position + radius)
            passage = self._texts.data[
                self._words.starts[first] : self._words.ends[last]
            ]
            yield text_idx, int(first - text_start), passage.decode(errors="replace")

    def byte_span(self, text_idx: int, match: _Match) -> dict[str, int]:
        first_word = self.word_offsets[text_idx]
        text_start = self._texts.starts[text_idx]
        return {
            "start": int(self._words.starts[first_word + match.first] - text_start),
            "end": int(
                self._words.ends[first_word + match.last + SHINGLE_WORDS - 1]
                - text_start
            ),
        }


class LicenseScanner:
    """Finds text spans that contain at least ``min_containment`` of a template's distinct shingles.

    Shingles are three words long. ASCII case, punctuation and line breaks are ignored. A span may exceed
    the template's length by a fraction of ``1 - min_containment``. A copy with substituted words is
    retrieved with probability at least ``recall``, and every candidate is verified exactly.

    Templates too short to tolerate one changed word fall back to ``ShortNotice`` matching in spans
    with no shingle match. ``containment`` is then the fraction of the template's words matched.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_containment: float = 0.8,
        recall: float = 0.999,
    ):
        shingled = _ShingledBlock(
            pa.array([template.text for template in templates], pa.string())
        )
        if not templates or np.diff(shingled.word_offsets).min() < SHINGLE_WORDS:
            raise ValueError(
                f"there must be templates, each of at least {SHINGLE_WORDS} words"
            )
        template_shingles = [shingled.of_text(i) for i in range(len(templates))]
        self._templates = templates
        self._sets = [set(hashes.tolist()) for hashes in template_shingles]
        self._shingles = template_shingles
        self._needed = [
            math.ceil(round(min_containment * len(distinct), 9))
            for distinct in self._sets
        ]
        self._stretches = [
            math.ceil(round((2 - min_containment) * len(hashes), 9))
            for hashes in template_shingles
        ]
        self._index = WindowIndex(template_shingles, self._needed, recall)
        short_indices = (
            i
            for i, distinct in enumerate(self._sets)
            if len(distinct) - SHINGLE_WORDS < self._needed[i]
        )
        notices = (
            (i, ShortNotice(templates[i], min_containment)) for i in short_indices
        )
        self._short = {i: notice for i, notice in notices if notice.anchor}
        self._anchors = Strings.of(
            pa.array([notice.anchor for notice in self._short.values()], pa.string())
        ).hashes()
        self._name_words = {
            word for notice in self._short.values() for word in notice.name_words
        }

    def matches(self, text: Column | str) -> Column:
        """Return a text's notices in order: ``license``, ``category``, ``containment``, ``start`` and ``end``.

        Positions are zero-based UTF-8 byte offsets, and ``end`` is exclusive. Overlapping matches, such
        as two versions of a licence, are resolved by highest containment, then longest template, then
        first match. A null text has no notices.
        """
        return text_udf(
            lambda texts: pa.array(self.scan_block(texts)), _MATCHES_SCHEMA
        )(text)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, sorted ``licenses``, their most restrictive ``category`` and ``matches`` for every row.

        Texts with no notices get empty arrays and a null category.
        """
        scanned = docs.select(doc_id(), self.matches(text_or_empty()).alias("matches"))
        return scanned.select(
            "doc_id",
            sort_array(array_distinct("matches.license")).alias("licenses"),
            get(
                array_intersect(lit(list(reversed(CATEGORIES))), "matches.category"), 0
            ).alias("category"),
            "matches",
        )

    def scan_block(self, texts: pa.Array) -> list[list[dict]]:
        """Return the notices for each text in a block, in the format described in ``matches``."""
        shingled = _ShingledBlock(texts)
        verified = defaultdict(list)
        collisions = self._index.search(shingled.hashes, shingled.offsets).tolist()
        for (text_idx, template_idx), hits in groupby(collisions, lambda row: row[:2]):
            verified[text_idx].extend(
                self._verify(
                    shingled.of_text(text_idx), template_idx, [row[2] for row in hits]
                )
            )
        for text_idx, match in self._reworded(shingled):
            verified[text_idx].append(match)

        results: list[list[dict]] = [[] for _ in range(len(texts))]
        for text_idx, matches in verified.items():
            for match in _select_non_overlapping(matches):
                template = self._templates[match.template]
                fields = {
                    "license": template.license,
                    "category": template.category,
                    "containment": match.containment,
                }
                results[text_idx].append(fields | shingled.byte_span(text_idx, match))
        return results

    def _reworded(self, shingled: _ShingledBlock) -> Iterator[tuple[int, _Match]]:
        """Match short notices around their anchor words, since a rewording may share no shingles with its template."""
        for (template_idx, notice), anchor in zip(self._short.items(), self._anchors):
            for text_idx, start, passage in shingled.around(anchor, notice.stretch):
                for n_found, first, last in notice.find(
                    normalise_words(passage), self._name_words
                ):
                    if n_found >= SHINGLE_WORDS:
                        span = start + first, start + last - SHINGLE_WORDS + 1
                        yield text_idx, _Match(
                            n_found / len(notice.words),
                            n_found,
                            template_idx,
                            *span,
                            by_words=True,
                        )

    def _verify(
        self, hashes: np.ndarray, template_idx: int, window_starts: list[int]
    ) -> Iterator[_Match]:
        """Scan around the candidate windows and yield each span that meets the containment threshold."""
        shingle_set = self._sets[template_idx]
        max_span = self._stretches[template_idx]
        hits, counts, scan_end = deque(), Counter(), 0
        for window_start in window_starts:
            start = max(scan_end, window_start - max_span)
            scan_end = window_start + WINDOW + max_span
            for pos, shingle in enumerate(hashes[start:scan_end].tolist(), start):
                if shingle not in shingle_set:
                    continue
                hits.append((pos, shingle))
                counts[shingle] += 1
                while hits[0][0] <= pos - max_span or counts[hits[0][1]] > 1:
                    counts -= Counter([hits.popleft()[1]])
                if len(counts) >= self._needed[template_idx]:
                    first = hits[0][0]
                    pattern = self._shingles[template_idx]
                    # Extend exact matches to the template's end, as trailing repeated shingles don't raise the count.
                    last = (
                        first + len(pattern) - 1
                        if np.array_equal(hashes[first:][: len(pattern)], pattern)
                        else pos
                    )
                    yield _Match(
                        len(counts) / len(shingle_set),
                        len(counts),
                        template_idx,
                        first,
                        last,
                    )


def _select_non_overlapping(matches: list[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them in text order."""

    def sort_key(match: _Match) -> tuple:
        return (
            match.by_words,
            -match.containment,
            -match.n_found,
            match.last - match.first,
            match.first,
        )

    selected, covered = [], set()
    for match in sorted(matches, key=sort_key):
        positions = range(match.first, match.last + 1)
        if covered.isdisjoint(positions):
            covered.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
