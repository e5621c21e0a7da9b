"""Text templates with variable slots, and exact word-level diffs against a passage.

In a template, `a|b` matches either word, `[some words]` makes each word optional, and `<name>` is a
slot for a few arbitrary words within one sentence. Case, punctuation and line breaks are ignored.
Everything else is required, and any mismatch counts as an edit.
"""

import re
from bisect import bisect_left
from dataclasses import dataclass, field
from itertools import groupby, pairwise, product
from typing import NamedTuple

import numpy as np

SLOT_WORDS = 8

_WORD = r"\d+(?:\.\d+)*|[^\W\d_]+|©"
_MARKUP = re.compile(rf"[\[\]]|<\w+>|(?:{_WORD})(?:\|(?:{_WORD}))*")
_SENTENCE_BOUNDARY = re.compile(r"[.!?][\"')]*\s|\n[^\n]*\n")
# A full stop after one of these, or after an initial, can be part of a name.
_ABBREVIATIONS = frozenset(["co", "corp", "inc", "ltd"])
# One edit outweighs all match rewards, so matches only break ties between equal edit counts.
_EDIT_COST = 1 << 16


class Passage:
    """Tokenized text: normalised `words`, code point `spans` and sentence indices (`sentences`)."""

    def __init__(self, text: str) -> None:
        matches = list(re.finditer(_WORD, text))
        self.text = text
        self.spans = [match.span() for match in matches]
        self.words = [_normalize_word(match[0]) for match in matches]
        is_start = (
            _is_sentence_start(a[0], text[a.end() : b.start()], b[0])
            for a, b in pairwise(matches)
        )
        self.sentences = np.cumsum([0, *is_start])

    def sentences_around(self, start: int, end: int) -> tuple[int, int]:
        """Expand a word range to sentence boundaries."""
        first = self.sentences[start]
        last = self.sentences[end - 1]
        return tuple(np.searchsorted(self.sentences, [first, last + 1]).tolist())

    def line_start(self, index: int) -> int:
        """Return the index of the first word on the same line as the word at `index`."""
        return bisect_left(
            self.spans, (self.text.rfind("\n", 0, self.spans[index][0]), 0)
        )

    def may_fill_slot(self, index: int) -> bool:
        """Return whether the word has no adjacent sentence boundary, as names cannot span one."""
        return not any(
            self.sentences[i] != self.sentences[i + 1]
            and len(self.words[i]) > 1
            and self.words[i] not in _ABBREVIATIONS
            for i in range(max(index - 1, 0), min(index + 1, len(self.words) - 1))
        )


class _TemplatePosition(NamedTuple):
    choices: tuple[str, ...]
    optional: bool
    slot: str = ""


@dataclass
class TemplateDiff:
    """The diff between a template and a passage's words from `start` to `end`."""

    start: int
    end: int
    edits: int = 0
    missing: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    in_slots: list[str] = field(default_factory=list)


class Wording:
    """A parsed template. `required` holds the first alternative for each required word."""

    def __init__(self, markup: str) -> None:
        self.places, optional = [], False
        for token in _MARKUP.findall(markup):
            if token in "[]":
                optional = token == "["
            elif token.startswith("<"):
                self.places += [_TemplatePosition((), True, token)] * SLOT_WORDS
            else:
                self.places.append(
                    _TemplatePosition(
                        tuple(map(_normalize_word, token.split("|"))), optional
                    )
                )
        self._fixed = [pos.choices for pos in self.places if not pos.optional]
        self.required = [choices[0] for choices in self._fixed]
        if not self.required:
            raise ValueError(f"The wording {markup!r} has no fixed word")

    @property
    def synonyms(self) -> dict[str, str]:
        """A mapping from each required word's other alternatives to its first (canonical) one."""
        return {
            synonym: canonical
            for canonical, *synonyms in self._fixed
            for synonym in synonyms
        }

    def cues(self, max_edits: int) -> set[tuple[str, ...]]:
        """Return phrases such that any passage within `max_edits` edits contains at least one.

        They come from `max_edits` + 1 disjoint n-grams of required words, and each edit can break
        only one n-gram.
        """
        groups = groupby(self.places, lambda pos: pos.optional)
        runs = [
            [pos.choices for pos in run] for optional, run in groups if not optional
        ]
        for size in range(len(self.required) // (max_edits + 1), 0, -1):
            ngrams = [
                run[i - size : i]
                for run in runs
                for i in range(size, len(run) + 1, size)
            ]
            if len(ngrams) > max_edits:
                break
        ngrams.sort(key=lambda ngram: -sum(len(choices[0]) for choices in ngram))
        return {
            phrase for ngram in ngrams[: max_edits + 1] for phrase in product(*ngram)
        }

    def lacking(self, words: set[str]) -> int:
        """Count the required words missing from `words`, a lower bound on the edit distance."""
        return sum(words.isdisjoint(choices) for choices in self._fixed)

    def compare(self, passage: Passage, start: int, end: int) -> TemplateDiff:
        """Return the diff for the span in this word range with the smallest edit distance."""
        words = passage.words[start:end]
        pair_costs = np.where(self._fits(passage, start, end), -1, _EDIT_COST)
        insert_costs = np.arange(len(words) + 1) * _EDIT_COST
        cost = [np.zeros_like(insert_costs)]
        for pos, pair_cost in zip(self.places, pair_costs, strict=True):
            row = cost[-1] + (0 if pos.optional else _EDIT_COST)
            row[1:] = np.minimum(row[1:], cost[-1][:-1] + pair_cost)
            cost.append(np.minimum.accumulate(row - insert_costs) + insert_costs)

        # Break ties by taking the longest span, so that a substituted last word is reported.
        j = len(words) - int(cost[-1][::-1].argmin())
        i = len(self.places)
        diff = TemplateDiff(start, start + j)
        while i:
            pos, cell_cost = self.places[i - 1], cost[i][j]
            is_skip = cell_cost == cost[i - 1][j] + (0 if pos.optional else _EDIT_COST)
            is_pair = (
                j > 0 and cell_cost == cost[i - 1][j - 1] + pair_costs[i - 1][j - 1]
            )
            is_match = is_pair and pair_costs[i - 1][j - 1] < 0
            consumes_pos = bool(is_pair or is_skip)
            consumes_word = bool(is_pair or not is_skip)
            missing = (
                [pos.choices[0]]
                if consumes_pos and not (is_match or pos.optional)
                else []
            )
            added = [words[j - 1]] if consumes_word and not is_match else []
            diff.missing[:0], diff.added[:0] = missing, added
            diff.edits += bool(missing or added)
            if is_match and pos.slot:
                diff.in_slots.insert(0, words[j - 1])
            i, j = i - consumes_pos, j - consumes_word
        diff.start += j
        return diff

    def _fits(self, passage: Passage, start: int, end: int) -> np.ndarray:
        """Return a boolean match matrix of template positions x words.

        Leading and trailing optional positions never match across a sentence boundary.
        """
        words = passage.words[start:end]
        sentences = passage.sentences[start:end]
        slot_eligible = [passage.may_fill_slot(i) for i in range(start, end)]
        matches = np.array(
            [[word in pos.choices for word in words] for pos in self.places]
        )
        matches[[bool(pos.slot) for pos in self.places]] = slot_eligible
        required_indices = [i for i, pos in enumerate(self.places) if not pos.optional]
        matches[: required_indices[0], :-1] &= np.diff(sentences) == 0
        matches[required_indices[-1] + 1 :, 1:] &= np.diff(sentences) == 0
        return matches


def _normalize_word(word: str) -> str:
    """Lowercase a word and normalise its spelling: 3.0 becomes 3, and licence becomes license."""
    return word.lower().removesuffix(".0").replace("licenc", "licens")


def _is_sentence_start(prev_word: str, separator: str, word: str) -> bool:
    """Return whether `word` follows end punctuation, a blank line or a non-wrapping line break."""
    is_hard_break = (
        "\n" in separator and word[0].isupper() and not (prev_word + word).isupper()
    )
    return is_hard_break or _SENTENCE_BOUNDARY.search(separator) is not None
