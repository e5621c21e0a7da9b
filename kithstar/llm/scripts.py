"""Split a batch of texts into single-script words, and words into character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Unicode ranges of the major scripts. All other letters are treated as one additional script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script IDs: 0 for non-letters, then one per script above, then one for all other letters.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
NUM_BUCKETS = 1 << _BUCKET_BITS

_COMBINING_MARK = 255
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: runs of same-script letters and their combining marks.

    Each word has a `text` index, a `start` offset in code points, and a `form` index. A form is a
    distinct lowercased word with a `form_length` and a `form_script`. `form_letters` holds the
    concatenated code points of all forms.
    """

    text: np.ndarray
    start: np.ndarray
    form: np.ndarray
    form_length: np.ndarray
    form_script: np.ndarray
    form_letters: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    """Split UTF-8 texts into words."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    text_starts = np.cumsum([1, *(len(text) + 1 for text in decoded)])

    charset = np.flatnonzero(np.bincount(code_points)).tolist()
    to_script = np.zeros(charset[-1] + 1, np.uint8)
    to_lower = np.zeros(charset[-1] + 1, np.uint32)
    to_script[charset] = [_get_script_id(code_point) for code_point in charset]
    to_lower[charset] = [ord(chr(code_point).lower()[0]) for code_point in charset]
    scripts = to_script.take(code_points)
    if _COMBINING_MARK in to_script:
        base_indices = np.where(scripts == _COMBINING_MARK, 0, np.arange(len(scripts)))
        scripts = scripts[np.maximum.accumulate(base_indices)]

    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    starts = boundaries[scripts[boundaries] > 0]
    ends = boundaries[scripts[boundaries - 1] > 0]
    letters = to_lower.take(code_points[scripts > 0])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]) * letters.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()

    form_ids = encoded.indices.to_numpy()
    form_to_word = np.zeros(len(encoded.dictionary), np.int64)
    form_to_word[form_ids] = np.arange(len(form_ids))
    lengths = (ends - starts)[form_to_word]
    form_letters = np.frombuffer(
        encoded.dictionary.buffers()[2], np.uint32, lengths.sum()
    )
    text_ids = np.searchsorted(text_starts, starts, side="right") - 1
    start = starts - text_starts[text_ids]
    return Words(
        text_ids, start, form_ids, lengths, scripts[starts[form_to_word]], form_letters
    )


def ngram_buckets(words: Words) -> Iterator[np.ndarray]:
    """For each n, yield the hash buckets of the n-grams at every position of every form.

    Each form has a boundary marker at both ends, and n-grams start at the leading marker and at
    each letter. An n-gram that would run past the trailing marker gets the sentinel `NUM_BUCKETS`.
    """
    delimited = np.insert(
        words.form_letters, np.cumsum(words.form_length) - words.form_length, 0
    )
    padded = np.pad(delimited, (0, MAX_NGRAM_LENGTH))
    hashes = np.zeros(len(delimited), np.uint32)
    in_bounds = np.ones(len(delimited), bool)
    for offset in range(MAX_NGRAM_LENGTH):
        letters = padded[offset : offset + len(delimited)]
        hashes = ((hashes ^ (hashes >> 15)) + letters + 1) * _HASH_MULTIPLIER
        yield np.where(in_bounds, hashes >> (32 - _BUCKET_BITS), NUM_BUCKETS)
        if offset:
            in_bounds &= letters != 0


def _get_script_id(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))[0]
    if category != "L":
        return _COMBINING_MARK if category == "M" else 0
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        if any(low <= code_point <= high for low, high in ranges):
            return script_id
    return SCRIPT_COUNT - 1
