"""Pure-Python reference for word-level language identification with full Viterbi backpointers."""

import math
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

# Scores are in units of 1/64 nat: 16 quantization steps for each of four n-gram lengths.
UNIT = 64


def tokenize(text):
    """Yield (start, end, script, lowercased word) tuples. Assumes no combining marks."""
    offset = 0
    for script, chars in groupby(
        text, lambda c: c.isalpha() and unicodedata.name(c).split()[0]
    ):
        token = "".join(chars)
        if script:
            yield offset, offset + len(token), script, token.lower()
        offset += len(token)


@cache
def buckets_of(word):
    padded, buckets = f"\0{word}\0", []
    for start in range(len(word) + 1):
        state = 0
        for char in padded[start : start + 4]:
            state = ((state ^ state >> 15) + ord(char) + 1) * 0x9E3779B1 % 2**32
            buckets.append(state >> 15)
    return buckets


def reference_viterbi(emission_scores, switch_penalty):
    totals, backpointers = {}, []
    for scores in emission_scores:
        best_label = min(
            totals, key=lambda label: (-totals[label], label), default=None
        )
        switch_score = totals[best_label] - switch_penalty if totals else 0
        self_loops = {
            label for label in scores if totals.get(label, -math.inf) >= switch_score
        }
        backpointers.append(
            {label: label if label in self_loops else best_label for label in scores}
        )
        totals = {
            label: (totals[label] if label in self_loops else switch_score)
            + scores[label]
            for label in scores
        }
    labels = [min(totals, key=lambda label: (-totals[label], label), default=None)]
    for predecessors in reversed(backpointers):
        labels.append(predecessors[labels[-1]])
    return labels[-2::-1]


class ReferenceModel:
    def __init__(self, examples):
        self._seen = Counter()
        self._ngrams = Counter()
        letter_counts = defaultdict(Counter)
        for lang, text in set(examples):
            for *_, script, word in tokenize(text):
                self._seen.update((lang, script, bucket) for bucket in buckets_of(word))
                self._ngrams[lang] += len(buckets_of(word))
                letter_counts[lang][script] += len(word)
        self._writers = defaultdict(list)
        for lang, scripts in letter_counts.items():
            for script in (
                name for name in scripts if scripts[name] > 0.02 * scripts.total()
            ):
                self._writers[script].append(lang)
        self._scores = cache(self._score_word)

    def _score_word(self, script, word):
        def compute_weight(lang, bucket):
            frequency = self._seen[lang, script, bucket] / self._ngrams[lang]
            return round(16 * math.log1p(frequency / 1e-6))

        langs = self._writers[script]
        buckets = buckets_of(word)
        totals = {
            lang: sum(compute_weight(lang, bucket) for bucket in buckets)
            for lang in langs
        } or {"und": 0}
        best_score = max(totals.values())
        return {
            lang: max(total - best_score, -6 * UNIT) for lang, total in totals.items()
        }

    def identify(self, text):
        words = list(tokenize(text))
        if not words:
            return "und", 0.0, []
        scores = [self._scores(script, word) for *_, script, word in words]
        labels = reference_viterbi(scores, 10 * UNIT)

        letter_counts = Counter()
        weighted_counts = Counter()
        spans = []
        for (start, end, _, word), word_scores, label in zip(
            words, scores, labels, strict=True
        ):
            letter_counts[label] += len(word)
            weighted_counts[label] += len(word) * math.exp(word_scores[label] / UNIT)
            extends_span = spans and spans[-1][2] == label
            spans.append((spans.pop()[0] if extends_span else start, end, label))
        best_lang = min(self._ngrams, key=lambda lang: (-letter_counts[lang], lang))
        return best_lang, weighted_counts[best_lang] / letter_counts.total(), spans
