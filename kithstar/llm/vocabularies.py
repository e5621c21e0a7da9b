"""A common interface to pretrained tokenizers that exposes each token's byte representation."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WORD_BATCH_SIZE = 256


def vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `default_name` in the TOKENIZER_DIR directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a vocabulary file, or set TOKENIZER_DIR to the folder that has one"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))


class ByteLevelTokenizer:
    """Wrapper for a byte-level `tokenizers` file. Special tokens are encoded as plain text."""

    def __init__(self, path: Path) -> None:
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not isinstance(tokenizer.decoder, tokenizers.decoders.ByteLevel):
            raise ValueError(f"{path} has no byte-level vocabulary")
        byte_map = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
        )
        tokens = (
            tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())
        )
        token_bytes = [
            token.translate(byte_map).encode("latin-1", "replace") for token in tokens
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        splits_words = getattr(tokenizer.pre_tokenizer, "use_regex", False)
        self.keeps_words_apart = splits_words and tokenizer.normalizer is None

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. Words are expected to start with a space."""
        self._tokenizer.encode_special_tokens = True
        ids, counts = [], [[0]]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            counts.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            np.cumsum(np.concatenate(counts)), np.array(ids, np.int32)
        )


class PieceTokenizer:
    """Wrapper for a SentencePiece model that prepends a space (U+2581) to every input."""

    def __init__(self, path: Path) -> None:
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        pieces = enumerate(model.id_to_piece(list(range(len(model)))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(i)
                else piece.replace("▁", " ").encode()
            )
            for i, piece in pieces
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.keeps_words_apart = not any(
            b" " in token.lstrip(b" ") for token in token_bytes
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. Words must start with the space the model adds."""
        encoded = self._model.encode([word[1:] for word in words], num_threads=1)
        offsets = np.cumsum([0, *map(len, encoded)])
        return pa.ListArray.from_arrays(offsets, np.fromiter(chain(*encoded), np.int32))
