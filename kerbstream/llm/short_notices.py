"""Word-level matching for notices so short that a single changed word would break too many of their shingles.

Short notices for different licences differ by only a word or two, so the licence name must be intact.
"""

import math
import re
from collections.abc import Iterator, Set

from kerbstream.llm.license_templates import FILLERS, SYNONYMS, Template

# Allows for an inserted phrase such as "terms of the".
EXTRA_WORDS = 3


def normalise_words(text: str) -> list[str]:
    """Tokenise text the same way as the scanner, and map synonyms to their canonical form."""
    words = (
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    )
    return [SYNONYMS.get(word, word) for word in words]


class ShortNotice:
    """Matches text with at least ``min_containment`` of a template's words in order, including its first word and name.

    Within the licence name, only ``FILLERS`` may be inserted or omitted. Every match contains the ``anchor`` word.
    """

    def __init__(self, template: Template, min_containment: float):
        self.words = normalise_words(template.text)
        name = normalise_words(template.name or template.text)
        name_starts = [
            pos
            for pos in range(len(self.words))
            if self.words[pos : pos + len(name)] == name
        ]
        if not name_starts:
            raise ValueError(f"the name {template.name!r} is not part of its template")
        self.name_words = set(name) - FILLERS
        self.anchor = max(
            sorted(self.name_words - set(SYNONYMS.values())), key=len, default=None
        )
        self.stretch = len(self.words) + EXTRA_WORDS
        self._name = range(name_starts[0], name_starts[0] + len(name))
        self._needed = math.ceil(round(min_containment * len(self.words), 9))

    def find(
        self, words: list[str], all_name_words: Set[str]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the number of matched template words and the first and last word positions for each match.

        Insertions from ``all_name_words`` are rejected, since they could indicate a different licence.
        """
        matches = {
            (1, pos, pos) for pos, word in enumerate(words) if word == self.words[0]
        }
        for template_pos, expected in enumerate(self.words[1:], 1):
            can_skip = (
                FILLERS.issuperset
                if template_pos in self._name[1:]
                else all_name_words.isdisjoint
            )
            extended = {
                (n_matched + 1, first, pos)
                for n_matched, first, last in matches
                for pos in range(last + 1, min(first + self.stretch, len(words)))
                if words[pos] == expected and can_skip(words[last + 1 : pos])
            }
            matches = (
                extended
                if template_pos in self._name and expected not in FILLERS
                else matches | extended
            )
        return (match for match in sorted(matches) if match[0] >= self._needed)
