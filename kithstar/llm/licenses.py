"""License detection using conditional compression.

The words around a cue (a short anchor phrase from a template) form a candidate block. The block is
compressed with zstandard, both without a dictionary and with each template as a raw dictionary. A
template that the block quotes greatly reduces its compressed size. Templates are ranked by bytes
saved, and only the top candidates are diffed against the block word by word.

A false "permissive" is the most harmful error, so only variations that a template explicitly allows
are accepted. Any other difference, or any extra word in the notice's sentence, leaves the finding
unconfirmed and is reported for review.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kithstar.llm.batches import map_texts
from kithstar.llm.columns import pack_row
from kithstar.llm.license_templates import TEMPLATES, LicenseTemplate
from kithstar.llm.riders import SCOPES, Scope, UnmatchedWords
from kithstar.llm.spdx import TERMS, UNKNOWN, LicenseExpression, parse_expression
from kithstar.llm.wording import TemplateDiff, Passage, Wording

MIN_SIMILARITY = 0.8
TOP_CANDIDATES = 8

# Fractions of the bytes a template saves on its own text. Every candidate must exceed the first;
# a template that exceeds the second is a candidate no matter how many longer ones outrank it.
_MIN_SAVING, _SURE_SAVING = 0.2, 0.8
_MAX_CACHED_BLOCKS = 256
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "search_log": 2,
    "min_match": 6,
}
# The prefilter lowercases ASCII letters, keeps digits, and maps every other byte to a space.
_PREFILTER_BYTE_TABLE = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
_REST_OF_LINE_PATTERN = re.compile(r"[^\r\n]*")
_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "saved_bytes": pa.int32(),
        "similarity": pa.float64(),
        "missing_words": pa.list_(pa.string()),
        "added_words": pa.list_(pa.string()),
        "slot_words": pa.list_(pa.string()),
        "other_words": pa.int32(),
        "rider": pa.struct({"start": pa.int32(), "end": pa.int32()}),
        "confirmed": pa.bool_(),
    }
)


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    scope: Scope = "sentence",
) -> DataFrame:
    """Add `licenses`, `terms` and `findings` columns, replacing any with the same names.

    A finding is a text span (a half-open range of code points) that requires edits to at most
    1 - min_similarity of a template's required words. It is `confirmed` only if it requires no
    edits and its sentence has no `other_words` (words not matched by any notice); otherwise its
    terms are unknown. An SPDX line produces one finding per license it names, each with the terms
    of the whole expression. If several templates match, the one with the most matched words is
    chosen, with ties broken by fewest edits and then by template order.

    `licenses` is the sorted list of confirmed licenses, excluding any also found in modified form.
    `terms` holds the strictest terms across all findings, or null if there are no findings.

    By default only the notice's own sentences are checked, which suits notices embedded in prose.
    With `scope` set to "paragraph" (for source headers) or "text" (for license files), any extra
    sentence in scope other than a title or copyright line leaves the finding unconfirmed. `rider`
    is the span of the next such sentence, falling back to the last one before the notice.

    Texts are searched in full, without a shuffle. Every input row is returned, including
    duplicates. Null and empty texts have no findings.
    """
    if not templates or any(template.terms not in TERMS for template in templates):
        raise ValueError(
            f"At least one template is needed, and terms must be among {TERMS}"
        )
    if scope not in SCOPES:
        raise ValueError(f"The scope must be among {SCOPES}")
    entries = [_Entry.of(template, min_similarity) for template in templates]

    def scan_batches(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(entries, scope)
        for texts in batches:
            flagged_texts = zip(texts, scanner.may_have_cues(texts), strict=True)
            results = [
                scanner.findings(doc) if may_match else []
                for doc, may_match in flagged_texts
            ]
            yield pa.array(results, pa.list_(_FINDING_TYPE))

    schema = from_arrow_type(pa.list_(_FINDING_TYPE)).simpleString()
    findings = map_texts(docs.sparkSession, F.col(text), schema, scan_batches).alias(
        "findings"
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["license"]
    modified = F.filter("findings", lambda finding: finding["similarity"] < 1)[
        "license"
    ]
    found_terms = F.array_intersect(F.lit(list(TERMS)), F.col("findings.terms"))
    return docs.select(
        pack_row(docs, "licenses", "terms", "findings"), findings
    ).select(
        "row.*",
        F.sort_array(F.array_except(confirmed, modified)).alias("licenses"),
        F.try_element_at(found_terms, F.lit(-1)).alias("terms"),
        "findings",
    )


class _Entry(NamedTuple):
    """A template, its parsed wording, and the maximum number of edits allowed in a finding."""

    template: LicenseTemplate
    wording: Wording
    edits: int

    @classmethod
    def of(cls, template: LicenseTemplate, min_similarity: float) -> "_Entry":
        wording = Wording(template.wording)
        num_words = len(wording.required)
        max_edits = sum(
            (num_words - n) / num_words >= min_similarity for n in range(1, num_words)
        )
        return cls(template, wording, max_edits)

    @property
    def span(self) -> int:
        """The maximum number of words a finding can cover."""
        return len(self.wording.places) + self.edits


class _Match(NamedTuple):
    """A candidate that meets the similarity threshold. Fields are ordered to sort best first."""

    lack_of_support: int
    edits: int
    number: int
    saving: int
    comparison: TemplateDiff
    expression: LicenseExpression
    wording_end: int


class _TemplateRanker:
    """Ranks templates using one compressor each, with the required words as its dictionary.

    Each word is encoded as an 8-byte hash, with synonyms normalized to their first variant. As a
    result, only words quoted from the template save bytes, and "NC" carries the same weight as
    "International".
    """

    def __init__(self, wordings: Sequence[Wording]) -> None:
        self._synonyms = {
            word: canonical for w in wordings for word, canonical in w.synonyms.items()
        }
        self._plain = _compressor(b"")
        dictionaries = [self._coded(wording.required) for wording in wordings]
        self._compressors = [_compressor(dictionary) for dictionary in dictionaries]
        pairs = zip(self._compressors, dictionaries, strict=True)
        savings = [
            _size(self._plain, data) - _size(compressor, data)
            for compressor, data in pairs
        ]
        self._full_savings = np.array(savings)

    def winners(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return (template index, bytes saved) for the top candidates.

        Templates are ranked by bytes saved minus the shortfall from the savings on their own text.
        """
        block = self._coded(words)
        sizes = [_size(compressor, block) for compressor in self._compressors]
        savings = _size(self._plain, block) - np.array(sizes)
        shortfalls = np.maximum(self._full_savings - savings, 0)
        order = np.argsort(shortfalls - savings, kind="stable")
        ratios = (savings / np.maximum(self._full_savings, 1))[order]
        best = order[
            ratios
            > np.where(
                np.arange(len(order)) < TOP_CANDIDATES, _MIN_SAVING, _SURE_SAVING
            )
        ]
        return list(zip(best.tolist(), savings[best].tolist(), strict=True))

    def _coded(self, words: Sequence[str]) -> bytes:
        canonical_words = (self._synonyms.get(word, word).encode() for word in words)
        return b"".join(map(xxhash.xxh3_64_digest, canonical_words))


class _LicenseScanner:
    """Per-task scanner that holds the cue index and template compressors."""

    def __init__(self, entries: Sequence[_Entry], scope: Scope) -> None:
        self._scope = scope
        ranker = _TemplateRanker([entry.wording for entry in entries])
        self._entries = entries
        self._winners = lru_cache(_MAX_CACHED_BLOCKS)(ranker.winners)
        notices = (
            entry.template for entry in entries if entry.template.kind == "notice"
        )
        self._known = {template.license: template.terms for template in notices}
        # Maps first word -> cue -> maximum span, in words, of any notice containing that cue.
        self._cues: dict[str, dict[tuple[str, ...], int]] = {}
        for entry in sorted(entries, key=lambda entry: entry.span):
            for cue in entry.wording.cues(entry.edits):
                self._cues.setdefault(cue[0], {})[cue] = entry.span
        self._longest = max(entry.span for entry in entries)
        patterns = (
            _build_prefilter_pattern(cue)
            for cues in self._cues.values()
            for cue in cues
        )
        self._screen = "|".join(sorted(patterns))

    def may_have_cues(self, texts: list[bytes]) -> list[bool]:
        """Prefilter texts. False means the text has no cue and does not need to be tokenized."""
        normalized = pa.array(
            (text.translate(_PREFILTER_BYTE_TABLE) for text in texts), pa.large_binary()
        )
        return pc.match_substring_regex(normalized, self._screen).to_pylist()

    def findings(self, text: bytes) -> list[dict]:
        passage = Passage(text.decode(errors="replace"))
        matches = sorted(
            self._matches(passage), key=lambda match: match.comparison.start
        )
        if not matches:
            return []
        unmatched_mask = np.ones(len(passage.words), bool)
        for match in matches:
            unmatched_mask[match.comparison.start : match.comparison.end] = (
                match.edits > 0
            )
        license_names = {
            name for match in matches for name in match.expression.licenses
        }
        unmatched = UnmatchedWords(passage, unmatched_mask, license_names, self._scope)
        return [
            finding
            for match in matches
            for finding in self._report(passage, match, unmatched)
        ]

    def _matches(self, passage: Passage) -> Iterator[_Match]:
        """Yield the best match in each candidate block, then search the words on either side."""
        cues = list(self._find_cues(passage.words))
        candidate_mask = np.zeros(len(passage.words), bool)
        for _, low, high in cues:
            candidate_mask[max(0, low) : high] = True
        boundaries = np.flatnonzero(
            np.diff(candidate_mask, prepend=False, append=False)
        ).tolist()
        pending = list(zip(boundaries[::2], boundaries[1::2], strict=True))
        while pending:
            start, end = pending.pop()
            window_end = min(end, start + 2 * self._longest)
            midpoint = start + self._longest
            window_cues = cues[
                bisect_left(cues, (start,)) : bisect_left(cues, (window_end,))
            ]
            best = (
                self._best_match(passage, start, window_end, window_cues)
                if window_cues
                else None
            )
            low, high = (
                (best.comparison.start, best.comparison.end)
                if best
                else (start, midpoint)
            )
            if window_end < end and low >= midpoint:
                # The window may have truncated this match, so start the next window at the match.
                pending += [(start, low), (low, end)]
            elif best:
                yield best
                pending += [(start, low), (high, end)]
            elif window_end < end:
                pending.append((midpoint, end))

    def _find_cues(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield each cue's start position and the word range that could contain its notice."""
        for pos, word in enumerate(words):
            for cue, span in self._cues.get(word, {}).items():
                if tuple(words[pos : pos + len(cue)]) == cue:
                    yield pos, pos + len(cue) - span, pos + span

    def _best_match(
        self, passage: Passage, start: int, end: int, cues: list
    ) -> _Match | None:
        """Return the best match for the whole block, falling back to the ranges around each cue.

        Unrelated legal text in a block can push absent templates to the top of the ranking, so
        every match is also re-ranked on its own sentences.
        """

        def find_best_in_range(low: int, high: int) -> list[_Match]:
            return sorted(
                self._compare_winners(passage, max(start, low), min(end, high))
            )[:1]

        blocks = [(start, end), *((low, high) for _, low, high in cues)]
        blocks += [passage.sentences_around(pos, pos + 1) for pos, *_ in cues]
        for block in dict.fromkeys(
            (max(start, low), min(end, high)) for low, high in blocks
        ):
            for best in find_best_in_range(*block):
                sentence_range = passage.sentences_around(
                    best.comparison.start, best.comparison.end
                )
                return min(
                    [best, *find_best_in_range(*sentence_range)],
                    key=lambda match: match[:3],
                )
        return None

    def _compare_winners(
        self, passage: Passage, start: int, end: int
    ) -> Iterator[_Match]:
        block = passage.words[start:end]
        for template_index, saved_bytes in self._winners(tuple(block)):
            template, wording, max_edits = self._entries[template_index]
            if wording.lacking(set(block)) > max_edits:
                continue
            diff = wording.compare(passage, start, end)
            if diff.edits > max_edits:
                continue
            score = diff.end - diff.start - len(diff.added + diff.in_slots) - diff.edits
            expression = LicenseExpression([template.license], template.terms, 0)
            _, wording_end = passage.spans[diff.end - 1]
            if template.kind == "tag":
                line = _REST_OF_LINE_PATTERN.match(passage.text, wording_end)[0]
                expression = parse_expression(line, self._known)
                num_words = len(Passage(line).words)
                diff.end, score = diff.end + num_words, score + num_words
            yield _Match(
                -score,
                diff.edits,
                template_index,
                saved_bytes,
                diff,
                expression,
                wording_end,
            )

    def _report(
        self, passage: Passage, match: _Match, unmatched: UnmatchedWords
    ) -> Iterator[dict]:
        (template, wording, _), diff = self._entries[match.number], match.comparison
        low, high = passage.sentences_around(diff.start, diff.end)
        if template.kind == "tag":
            low = passage.line_start(diff.start)
            high = diff.end
        num_unmatched = unmatched.other_words(low, diff.start) + unmatched.other_words(
            diff.end, high
        )
        if unmatched.is_title(low, high):
            num_unmatched = 0
        rider = unmatched.rider(low, high)
        is_exact = not (
            diff.edits or num_unmatched or rider or template.kind == "excerpt"
        )
        terms = match.expression.terms if is_exact else UNKNOWN
        for name in match.expression.licenses or [template.license]:
            yield {
                "license": name,
                "terms": terms,
                "start": passage.spans[diff.start][0],
                "end": match.wording_end + match.expression.length,
                "saved_bytes": match.saving,
                "similarity": 1 - diff.edits / len(wording.required),
                "missing_words": diff.missing,
                "added_words": diff.added,
                "slot_words": diff.in_slots,
                "other_words": num_unmatched,
                "rider": rider,
                "confirmed": terms != UNKNOWN,
            }


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(
        dict_data=raw_dict or None, compression_params=params
    )


def _size(compressor: zstandard.ZstdCompressor, block: bytes) -> int:
    # Pad the input: zstandard skips matching in the final bytes and stores incompressible blocks raw.
    return len(compressor.compress(block + bytes(64)))


def _build_prefilter_pattern(cue: tuple[str, ...]) -> str:
    """Build a regex that matches the normalized form of any text containing the cue."""
    tokens = " ".join(cue).encode().translate(_PREFILTER_BYTE_TABLE).decode().split()
    pattern = re.sub(r"(?: \+)?(\d+)(?: \+)?", r" *\1(?: 0)? *", " +".join(tokens))
    return pattern.replace("licens", "licen[cs]")
