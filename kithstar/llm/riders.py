"""Detect license riders: nearby sentences that can add conditions to an unmodified license.

No denylist of restrictive words could be complete, so detection uses an allowlist. Within a scope,
every sentence is a rider unless it is covered by a notice, or is a title or a copyright line.
"""

import re
from collections.abc import Iterable
from typing import Literal, get_args

import numpy as np

from kithstar.llm.wording import Passage

Scope = Literal["sentence", "paragraph", "text"]
SCOPES = get_args(Scope)

# A line with only comment markers or a horizontal rule separates paragraphs like a blank line.
_BLANK_LINE = re.compile(r"\n[^\w\n]*\n")
_COPYRIGHT_SIGNS = ("copyright", "©")
# Lowercase words allowed between the years and names of a copyright line.
_COPYRIGHT_STOPWORDS = frozenset(
    "and authors by c contributors developers of others present the".split()
)


class UnmatchedWords:
    """The words of a text that are not covered by its notices, titles or copyright lines."""

    def __init__(
        self,
        passage: Passage,
        unmatched_mask: np.ndarray,
        licenses: Iterable[str],
        scope: Scope,
    ) -> None:
        self._passage = passage
        self._units = passage.sentences
        self._unexplained = np.flatnonzero(unmatched_mask)
        self._loose = np.zeros(0, int)
        self._title = set(Passage(" ".join(["the license", *licenses])).words)
        if scope != "sentence":
            self._loose = np.flatnonzero(
                unmatched_mask & ~_heading_mask(passage, self._title)
            )
            breaks = _BLANK_LINE.finditer(passage.text) if scope == "paragraph" else []
            starts = [start for start, _ in passage.spans]
            self._units = np.searchsorted([match.start() for match in breaks], starts)

    def is_title(self, start: int, end: int) -> bool:
        """Return whether the words in this range only name the detected licenses."""
        return all(self._passage.words[i] in self._title for i in range(start, end))

    def other_words(self, start: int, end: int) -> int:
        """Count the words in this range that are not covered by any notice."""
        return len(_positions_in_range(self._unexplained, start, end))

    def rider(self, start: int, end: int) -> tuple[int, int] | None:
        """Return the code point span of the next rider in scope, else the previous one, or None."""
        low, high = np.searchsorted(
            self._units, [self._units[start], self._units[end - 1] + 1]
        )
        after = _positions_in_range(self._loose, end, high)
        before = _positions_in_range(self._loose, low, start)
        for position in (*after[:1], *before[-1:]):
            first, last = self._passage.sentences_around(position, position + 1)
            return self._passage.spans[first][0], self._passage.spans[last - 1][1]
        return None


def _positions_in_range(positions: np.ndarray, start: int, end: int) -> np.ndarray:
    return positions[slice(*np.searchsorted(positions, [start, end]))]


def _heading_mask(passage: Passage, title_words: set[str]) -> np.ndarray:
    """Return a mask of the words on copyright lines or lines containing only title words."""
    lines = [Passage(line) for line in passage.text.split("\n")]
    is_heading = [
        title_words.issuperset(line.words) or _is_copyright_line(line) for line in lines
    ]
    return np.repeat(is_heading, [len(line.words) for line in lines])


def _is_copyright_line(line: Passage) -> bool:
    """Return whether the line is a copyright sign plus one sentence of years, names and addresses."""
    if line.words[0] not in _COPYRIGHT_SIGNS:
        return False
    names = Passage(
        " ".join(part for part in line.text.split() if not re.search("@|://", part))
    )
    return all(
        names.may_fill_slot(i)
        and (names.words[i] in _COPYRIGHT_STOPWORDS or not names.text[start].islower())
        for i, (start, _) in enumerate(names.spans[1:], start=1)
    )
