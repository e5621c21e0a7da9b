"""Pre-tokenization at spaces that are always token boundaries, so each word is encoded once."""

import numpy as np
import pyarrow as pa

# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = list(b" \t\n\x0b\x0c\r\xc2\xe1\xe2\xe3")


def pretokenize(
    texts: list[bytes], split_on_spaces: bool = True
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order, and each text's word offset followed by the total word count.

    A word starts at the beginning of a text, or at a single space before a non-whitespace character
    in the same text. If `split_on_spaces` is false, each non-empty text is one word.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    if split_on_spaces:
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        starts_word = ~is_boundary[spaces + 1] & ~np.isin(
            data[spaces + 1], _WHITESPACE_LEAD_BYTES
        )
        is_boundary[spaces[starts_word & (data[spaces - 1] != ord(" "))]] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)
