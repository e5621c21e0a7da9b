"""Token IDs and token counts from a byte-level BPE vocabulary.

A space followed by a visible character always starts a new token. Texts are pre-tokenized into
words at those spaces, and each distinct word in a batch is encoded only once.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession

from kithstar.llm.batches import map_texts
from kithstar.llm.vocabularies import vocabulary_path
from kithstar.llm.words import pretokenize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Equivalent pattern that matches whitespace in chunks, so long runs don't overflow the regex stack.
_STRIDING_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:(?:\s{64}){64})*\s+(?!\S)")
_SLICE_BYTES = 2 << 20
# Delimits words that are encoded in one call. Its inner spaces ensure that no word contains it.
_SEPARATOR = "\x01 \x02 \x03"


def token_ids(
    spark: SparkSession, text: Column | str, vocabulary: str | None = None
) -> Column:
    """Return the token IDs of the whole text, followed by the end-of-text ID (the first unused ID).

    `vocabulary` is a file of BPE ranks on the machine that submits the job. It defaults to
    `DEFAULT_VOCABULARY` in the directory set by the TOKENIZER_DIR environment variable.
    """
    ranks = vocabulary_path(vocabulary, DEFAULT_VOCABULARY).read_bytes()

    def encode_batches(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        bpe = _load_encoding(ranks)
        for texts in batches:
            word_tokens, word_ids, offsets = _encode_words(texts, bpe)
            ids = np.insert(
                word_tokens.take(word_ids).flatten(), offsets[1:], bpe.max_token_value
            )
            yield pa.ListArray.from_arrays(
                offsets + np.arange(len(offsets)), ids.astype(np.int32)
            )

    return map_texts(spark, text, "array<int>", encode_batches, _SLICE_BYTES)


def token_count(
    spark: SparkSession, text: Column | str, vocabulary: str | None = None
) -> Column:
    """Return the length of `token_ids` without materializing the ID arrays."""
    ranks = vocabulary_path(vocabulary, DEFAULT_VOCABULARY).read_bytes()

    def count_tokens(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        bpe = _load_encoding(ranks)
        for texts in batches:
            *_, offsets = _encode_words(texts, bpe)
            yield pa.array(np.diff(offsets) + 1)

    return map_texts(spark, text, "bigint", count_tokens, _SLICE_BYTES)


class RankTokenizer:
    """A tokenizer backed by a BPE ranks file, with the interface of those in `vocabularies`."""

    keeps_words_apart = True

    def __init__(self, path: Path) -> None:
        self._bpe = bpe = _load_encoding(path.read_bytes())
        tokens_by_id = {
            bpe.encode_single_token(token): token for token in bpe.token_byte_values()
        }
        token_bytes = [
            tokens_by_id.get(token_id, b"") for token_id in range(bpe.max_token_value)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token IDs of each word. Words are expected to start with a space."""
        return pa.array(map(self._bpe.encode_ordinary, words), pa.list_(pa.int32()))


def _load_encoding(rank_data: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_data.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {_SEPARATOR: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "bpe",
        pat_str=_STRIDING_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _encode_words(
    texts: list[bytes], bpe: tiktoken.Encoding
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return (token IDs per distinct word, dictionary index per word, token offset per text)."""
    words, text_word_offsets = pretokenize(texts)
    distinct = pa.ListArray.from_arrays(
        [0, len(words.dictionary)], words.dictionary.cast("binary")
    )
    joined = (
        pc.binary_join(distinct, _SEPARATOR.encode())[0]
        .as_py()
        .decode(errors="replace")
    )
    ids = bpe.encode_to_numpy(joined + _SEPARATOR, allowed_special="all")
    separator_indices = np.flatnonzero(ids == bpe.max_token_value)
    offsets = np.concatenate(
        [[0], separator_indices - np.arange(len(separator_indices))]
    )

    word_ids = words.indices.to_numpy()
    token_offsets = np.concatenate([[0], np.cumsum(np.diff(offsets).take(word_ids))])
    word_tokens = pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))
    return word_tokens, word_ids, token_offsets[text_word_offsets]
